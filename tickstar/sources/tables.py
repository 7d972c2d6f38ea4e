"""Input tables: one Parquet dataset per feed under a data folder."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.types import StructType

# Feed tables a data folder holds, by name.
FEEDS = ("price_json", "company_json", "minute_bars", "company_profiles", "watchlist",
         "tick_topic", "landed_lines")


def table_path(data_dir: str, name: str) -> str:
    return f"{data_dir.rstrip('/')}/{name}.parquet"


def read_table(spark: SparkSession, data_dir: str, name: str) -> DataFrame:
    """The feed table ``name`` under ``data_dir``."""
    return spark.read.parquet(table_path(data_dir, name))


def read_stream(spark: SparkSession, data_dir: str, name: str, schema: StructType,
                max_files_per_trigger: int | None = None) -> DataFrame:
    """The feed table ``name`` as a file stream with a fixed schema.

    A table stored as a folder is streamed as it is; a table stored as one
    file is streamed from its parent folder, narrowed to that file's name.
    """
    path = table_path(data_dir, name)
    reader = spark.readStream.schema(schema)
    if max_files_per_trigger:
        reader = reader.option("maxFilesPerTrigger", max_files_per_trigger)
    if _is_dir(spark, path):
        return reader.parquet(path)
    return reader.option("pathGlobFilter", f"{name}.parquet").parquet(data_dir)


def _is_dir(spark: SparkSession, path: str) -> bool:
    jvm = spark.sparkContext._jvm
    hpath = jvm.org.apache.hadoop.fs.Path(path)
    fs = hpath.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration())
    return bool(fs.exists(hpath) and fs.getFileStatus(hpath).isDirectory())
