"""Topic messages that did not reach the raw price log in time, from both as streams."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, functions as F
from pyspark.sql.streaming import StreamingQuery

from tickstar import schemas
from tickstar.functions import leaf_text
from tickstar.streaming.clock import timed, without_ticks


def _never_null(text: Column) -> Column:
    """The text as a column declared without nulls, as a join's stored state must have the same types in every batch."""
    return F.coalesce(text, F.lit(""))


def poll_key(message: str) -> Column:
    """Text that is equal for messages of the same poll: equal ticker, event time and poll time, null like null."""
    tick = F.from_json(message, "ticker string, event_time string, processing_time string")
    return _never_null(F.to_json(F.struct(*(leaf_text(tick[name]).alias(name) for name in ("ticker", "event_time", "processing_time")))))


def unloaded_messages(messages: DataFrame, log: DataFrame, clock: DataFrame, folder: str, checkpoint: str, limit: str = "10 minutes",
                      lateness: str = "0 seconds", trigger: dict | None = None) -> StreamingQuery:
    """Start the stream that writes every message without a timely row in the log.

    ``messages`` is the topic and ``log`` the raw price log, both as streams; ``clock`` is a stream
    of times (see ``tickstar.streaming.clock``). A message is loaded in time if the log has a row of
    the same poll whose load time is at most ``limit`` before or after its publishing time. The
    others are written to ``folder`` as Parquet rows, each once, when their limit has passed.
    ``lateness`` is how much out of order rows may arrive.
    """
    # The clock's rows have keys of their own, and no constant ones: from those Spark would
    # conclude which rows can't match, and drop them before they have moved the time on.
    moment = _never_null(F.col("clock_time").cast("string"))
    sent = timed(messages.withColumn("sent_key", poll_key("value")), "published_at", clock.withColumn("sent_key", moment), lateness)
    loaded = timed(log.select(F.col("ingestion_time").alias("loaded_at"), poll_key("record_content").alias("loaded_key")),
                   "loaded_at", clock.withColumn("loaded_key", moment), lateness)
    in_time = F.expr(f"sent_key = loaded_key AND loaded_at BETWEEN published_at - INTERVAL {limit} AND published_at + INTERVAL {limit}")
    missing = without_ticks(sent.join(loaded, in_time, "left").where("loaded_key IS NULL"), "topic_partition", "published_at")
    return (missing.select(*schemas.TICK_TOPIC.fieldNames()).writeStream.format("parquet").option("checkpointLocation", checkpoint)
            .trigger(**(trigger or {"processingTime": "10 seconds"})).start(folder))
