"""Tables the operators read, and intermediate tables in the cluster's shared folder."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from tickstar.session import run_dir
from tickstar.sources.tables import table_path

# A word, for expressions that run inside Spark: anything but space, tab and line ends.
WORD = r"[^\x20\x09-\x0D]++"


# Rows that Spark sends to a Python worker at once. Its usual 10,000 are too many for whole texts.
BATCH_ROWS = 1000


def bound_batches(spark: SparkSession) -> None:
    """Make the session send texts to Python workers in batches of at most BATCH_ROWS rows."""
    setting = "spark.sql.execution.arrow.maxRecordsPerBatch"
    if not 0 < int(spark.conf.get(setting)) <= BATCH_ROWS:
        spark.conf.set(setting, str(BATCH_ROWS))


def read(spark: SparkSession, data_dir: str, name: str) -> DataFrame:
    bound_batches(spark)
    return spark.read.parquet(table_path(data_dir, name))


def stored(df: DataFrame, label: str) -> DataFrame:
    """``df`` written once to the shared folder and read back.

    Later steps read the files, so a lost executor costs them no recomputation and
    every reader sees the same rows.
    """
    path = f"{run_dir(df.sparkSession, label)}/table"
    df.write.parquet(path)
    return df.sparkSession.read.schema(df.schema).parquet(path)


def whole_text(name: str = "text") -> Column:
    """The text, with null read as empty."""
    return F.coalesce(F.col(name), F.lit(""))


def word_count(text: Column) -> Column:
    return F.regexp_count(text, F.lit(WORD)).cast("long")
