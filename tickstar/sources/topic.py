"""The tick topic: unkeyed JSON messages.

With a broker, messages go through Spark's Kafka connector. Without one, a
folder of topic records (``topic_partition, msg_offset, published_at, value``)
stands in for the topic; subscribers read it as a file stream. Both carry the
message in the same ``value`` column, so the jobs do not change with the transport.
"""

from __future__ import annotations

import uuid
from dataclasses import dataclass, field

from pyspark.sql import DataFrame, SparkSession, functions as F

from tickstar import schemas


@dataclass
class Topic:
    """Where a topic lives: Kafka options, or a folder stand-in.

    ``folder`` holds topic records as Parquet; ``glob`` narrows the files read.
    """
    name: str = "stock_prices"
    kafka: dict[str, str] | None = None
    folder: str | None = None
    glob: str | None = None
    reader_options: dict[str, str] = field(default_factory=dict)


def publish(messages: DataFrame, topic: Topic, batch: str | None = None) -> str | None:
    """Write each row's ``value`` as one unkeyed message.

    Returns the folder written for the stand-in, ``None`` for Kafka. There, offsets begin
    at the publishing time in microseconds, so that later messages get higher ones.
    Publishing a finished ``batch`` again does nothing; Kafka has no such check, so a
    repeated batch is sent twice.
    """
    if topic.kafka is not None:
        (messages.select(F.lit(None).cast("string").alias("key"), F.col("value").cast("string"))
         .write.format("kafka").options(**topic.kafka).option("topic", topic.name).save())
        return None
    if topic.folder is None:
        raise ValueError("a topic needs Kafka options or a folder")
    target = f"{topic.folder.rstrip('/')}/{topic.name}-{batch or uuid.uuid4().hex}"
    done, fs = _hadoop_path(messages.sparkSession, f"{target}/_SUCCESS")
    if not fs.exists(done):
        row_of_task = F.monotonically_increasing_id().bitwiseAND(F.lit((1 << 33) - 1))
        (messages.select(F.spark_partition_id().alias("topic_partition"),
                         (F.unix_micros(F.current_timestamp()) + row_of_task).alias("msg_offset"),
                         F.current_timestamp().alias("published_at"), F.col("value").cast("string").alias("value"))
         .write.mode("overwrite").parquet(target))
    return target


def _hadoop_path(spark: SparkSession, path: str):
    found = spark.sparkContext._jvm.org.apache.hadoop.fs.Path(path)
    return found, found.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration())


def read_published(spark: SparkSession, folder: str) -> DataFrame:
    """Topic records published to a folder stand-in."""
    return spark.read.schema(schemas.TICK_TOPIC).option("recursiveFileLookup", True).parquet(folder)


def subscribe(spark: SparkSession, topic: Topic, max_files_per_trigger: int | None = None) -> DataFrame:
    """The topic as a stream from the earliest offset, ``value`` as UTF-8 text.

    Columns: ``topic_partition, msg_offset, published_at, value``. Progress is
    tracked by the query's checkpoint, so a restart resumes where the last
    committed batch ended.
    """
    if topic.kafka is not None:
        stream = (spark.readStream.format("kafka").options(**topic.kafka)
                  .option("subscribe", topic.name).option("startingOffsets", "earliest")
                  .options(**topic.reader_options).load())
        return stream.select(F.col("partition").alias("topic_partition"), F.col("offset").alias("msg_offset"),
                             F.col("timestamp").alias("published_at"), F.col("value").cast("string"))
    if topic.folder is None:
        raise ValueError("a topic needs Kafka options or a folder")
    folder, fs = _hadoop_path(spark, topic.folder)
    fs.mkdirs(folder)  # nothing has been published yet where it is missing
    reader = (spark.readStream.schema(schemas.TICK_TOPIC).option("recursiveFileLookup", True)
              .options(**topic.reader_options))
    if topic.glob:
        reader = reader.option("pathGlobFilter", topic.glob)
    if max_files_per_trigger:
        reader = reader.option("maxFilesPerTrigger", max_files_per_trigger)
    return reader.parquet(topic.folder)
