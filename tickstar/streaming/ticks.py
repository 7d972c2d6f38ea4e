"""Topic -> raw price log, as a stream.

Every micro-batch is stamped with the query's batch time (``current_timestamp``
is fixed per micro-batch and recorded in the offset log, so a replayed batch
gets the same time), validated, and written as its own load with dynamic
partition overwrite: a batch replayed after a failure between its write and
its commit replaces its own rows instead of adding them again. The checkpoint
is committed after each write, so a restart resumes at the first uncommitted
batch.
"""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import DataFrame, functions as F
from pyspark.sql.streaming import StreamingQuery

from tickstar.functions import is_json_object, iso_utc_text
from tickstar.functions.json import append_json_key
from tickstar.plans.loading import RawLogs

INGESTION_KEY = "INGESTION_TIME"


def _micro_loads(batch: DataFrame, batch_size: int) -> DataFrame:
    """Split one micro-batch into loads of at most ``batch_size`` messages.

    A load is a run of ``batch_size`` consecutive offsets of one topic
    partition, counted from the partition's first offset in the batch, so it
    never holds more messages than that. Loads are numbered by run, then
    partition, and get the batch time plus their number in microseconds: load
    times are distinct and never decrease with the offset within a partition.
    The first offsets, one row per topic partition, are joined back; no sort or
    window is needed, so a busy partition is not funnelled into one task.
    """
    partition = F.col("topic_partition")
    firsts = batch.groupBy("topic_partition").agg(F.min("msg_offset").alias("_first"))
    partitions = batch.agg(F.max(partition)).first()[0]
    run = F.floor((F.col("msg_offset") - F.col("_first")) / batch_size)
    number = run * ((partitions or 0) + 1) + partition
    return (batch.join(firsts, "topic_partition")
            .withColumn("ingestion_time", F.timestamp_micros(F.unix_micros("loaded_at") + number)).drop("_first"))


def stamp_messages(batch: DataFrame) -> DataFrame:
    """Validate each message and add ``INGESTION_TIME`` to its payload.

    A message that is not exactly one JSON object fails the batch (and so the
    stream) rather than being loaded.
    """
    valid = is_json_object("value")
    message = F.concat(F.lit("malformed message at partition "), F.col("topic_partition").cast("string"),
                       F.lit(" offset "), F.col("msg_offset").cast("string"))
    checked = batch.withColumn("_valid", valid).withColumn(
        "value", F.when(F.col("_valid"), F.col("value")).otherwise(F.raise_error(message).cast("string")))
    stamp = F.concat(F.lit('"'), iso_utc_text("ingestion_time", fraction="always"), F.lit('"'))
    return checked.select(append_json_key("value", INGESTION_KEY, stamp).alias("record_content"), "ingestion_time")


def ticks_to_raw(messages: DataFrame, raw: RawLogs, checkpoint: str, *, name: str = "ticks",
                 batch_size: int | None = None, trigger: dict | None = None,
                 on_written: Callable[[int], None] | None = None) -> StreamingQuery:
    """Start the stream that appends topic messages to the raw price log.

    ``messages`` is a streaming DataFrame from ``topic.subscribe``. With
    ``batch_size`` each micro-batch is split into loads of at most that many
    messages; without it a micro-batch is one load. ``trigger`` takes
    ``DataStreamWriter.trigger`` keywords (default: every 10 seconds).
    ``on_written`` is called with the batch id after a batch's rows are
    written and before the batch commits.
    """
    stamped = messages.withColumn("loaded_at", F.current_timestamp())

    def write_batch(batch: DataFrame, batch_id: int) -> None:
        if batch_size:
            loads = _micro_loads(batch, batch_size)
        else:
            loads = batch.withColumn("ingestion_time", F.col("loaded_at"))
        raw.write_load("prices", stamp_messages(loads), f"{name}-{batch_id:010d}")
        if on_written is not None:
            on_written(batch_id)

    return (stamped.writeStream.foreachBatch(write_batch)
            .option("checkpointLocation", checkpoint)
            .trigger(**(trigger or {"processingTime": "10 seconds"}))
            .start())
