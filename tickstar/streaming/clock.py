"""Time for streams that act when nothing happens.

Spark moves a stream's time on by the rows that it reads. A feed that falls silent would
stop its own time, so streams that watch for silence also read a clock. In service that is
``running_clock``. Replays of stored messages use ``stored_clock`` and set it to the end of the
replay once all messages are read.
"""

from __future__ import annotations

import datetime as dt
from collections.abc import Callable

from pyspark.sql import DataFrame, SparkSession, functions as F
from pyspark.sql.streaming import StreamingQuery


def running_clock(spark: SparkSession) -> DataFrame:
    """The present time, once a second, as ``clock_time``."""
    return spark.readStream.format("rate").option("rowsPerSecond", 1).load().select(F.col("timestamp").alias("clock_time"))


def stored_clock(spark: SparkSession, folder: str) -> DataFrame:
    """The times that ``set_clock`` has stored in ``folder``."""
    path = spark.sparkContext._jvm.org.apache.hadoop.fs.Path(folder)
    path.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration()).mkdirs(path)
    return spark.readStream.schema("clock_time timestamp").parquet(folder)


def set_clock(spark: SparkSession, folder: str, time: dt.datetime) -> None:
    spark.createDataFrame([(time,)], "clock_time timestamp").coalesce(1).write.mode("append").parquet(folder)


def timed(rows: DataFrame, time: str, clock: DataFrame, lateness: str = "0 seconds") -> DataFrame:
    """``rows`` with their stream's time kept by ``time`` and by the clock, whose rows lack the other columns."""
    ticks = clock.withColumnRenamed("clock_time", time)
    return rows.unionByName(ticks, allowMissingColumns=True).withWatermark(time, lateness)


def without_ticks(rows: DataFrame, column: str, time: str) -> DataFrame:
    """Rows that have ``column``.

    The condition also reads the time, so that Spark does not apply it before rows have moved
    the time on.
    """
    return rows.where(F.col(time) < F.when(F.col(column).isNotNull(), F.lit(dt.datetime(9999, 1, 1))))


def replay(spark: SparkSession, folder: str, end: dt.datetime, start: Callable[[DataFrame], StreamingQuery]) -> None:
    """Run a stream over all stored messages, then again from its checkpoint with the clock at ``end``."""
    start(stored_clock(spark, folder)).awaitTermination()
    set_clock(spark, folder, end)
    start(stored_clock(spark, folder)).awaitTermination()
