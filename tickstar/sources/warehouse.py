"""The three storage layers and their Parquet tables.

A warehouse is a root folder with one folder per layer (``raw``, ``staging``,
``analytics``) and one Parquet folder per table. Layers are also declared as
catalog databases and tables as external Parquet tables, so SQL users can
query them by name; the folders stay authoritative, and reads list them afresh.

Readers find a replaced table's old rows or its new ones at any time, and a merge into
some partitions that was stopped is finished by ``recover``. Assume one writer per table.
"""

from __future__ import annotations

import datetime as dt
import re
import uuid
from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, SparkSession, functions as F, types as T
from pyspark.sql.utils import AnalysisException

from tickstar import schemas

LAYERS = ("raw", "staging", "analytics")

# Declared tables: (layer, name) -> (schema, partition columns).
STAGED_PRICES_LAYOUT = ["trade_date"]
RAW_LAYOUT = ["load_date", "load_batch"]
TABLES: dict[tuple[str, str], tuple[T.StructType, list[str]]] = {
    ("raw", "stock_prices_json"): (schemas.RAW_LOG, RAW_LAYOUT),
    ("raw", "company_info_json"): (schemas.RAW_LOG, RAW_LAYOUT),
    ("staging", "stg_stock_prices"): (schemas.STG_STOCK_PRICES, STAGED_PRICES_LAYOUT),
    ("staging", "stg_company_info"): (schemas.STG_COMPANY_INFO, []),
    ("analytics", "dim_company"): (schemas.DIM_COMPANY, []),
    ("analytics", "fact_stock_prices"): (schemas.FACT_STOCK_PRICES, []),
}


# Bookkeeping tables of landed-file loads: (layer, name) -> schema, laid out
# like the raw logs.
LANDING_LEDGER_SCHEMA = T.StructType([
    T.StructField("feed", T.StringType()), T.StructField("file_path", T.StringType()),
    T.StructField("status", T.StringType()), T.StructField("first_bad_line", T.IntegerType()),
    T.StructField("lines", T.LongType()), T.StructField("ingestion_time", T.TimestampType()),
])
# Raw rows that came from a landed file also store their place in it. The declared
# tables leave these two columns out.
LANDED_LOG_SCHEMA = T.StructType(schemas.RAW_LOG.fields + [
    T.StructField("file_path", T.StringType()), T.StructField("line_no", T.IntegerType()),
    T.StructField("load_date", T.DateType()), T.StructField("load_batch", T.StringType()),
])
AUX_TABLES: dict[tuple[str, str], tuple[T.StructType, list[str]]] = {
    ("raw", "landing_files"): (LANDING_LEDGER_SCHEMA, RAW_LAYOUT),
}
_LAYOUT_TYPES = {"trade_date": T.DateType(), "load_date": T.DateType(), "load_batch": T.StringType()}


# Today's UTC date, whatever the session's zone.
_UTC_TODAY = "date_from_unix_date(CAST(unix_seconds(current_timestamp()) DIV 86400 AS INT))"


def stored_schema(layer: str, name: str) -> T.StructType | None:
    """Schema of a known table as stored, layout columns included."""
    entry = TABLES.get((layer, name)) or AUX_TABLES.get((layer, name))
    if entry is None:
        return None
    schema, layout = entry
    return T.StructType(schema.fields + [T.StructField(c, _LAYOUT_TYPES[c]) for c in layout])


def with_trade_date(df: DataFrame) -> DataFrame:
    """Add the staged-price partition column: the bar's wall-clock date."""
    return df.withColumn("trade_date", F.to_date("trade_timestamp"))


def with_load_layout(df: DataFrame, load_batch: str | Column) -> DataFrame:
    """Add the raw-log partition columns: the UTC date of the load and the load's id.

    Every load (a batch append or one micro-batch of a stream) owns its
    partitions, so writing a load again replaces it instead of duplicating it.
    """
    return df.withColumns({
        "load_date": F.to_date(F.convert_timezone(None, F.lit("UTC"), F.col("ingestion_time"))),
        "load_batch": F.lit(load_batch),
    })


def _gathered(df: DataFrame, partition_by: Sequence[str]) -> DataFrame:
    """Staged prices with each trade date's rows together, so a date gets few files.

    Adaptive execution still splits a date that is too large for one task.
    """
    return df.hint("rebalance", "trade_date") if list(partition_by) == STAGED_PRICES_LAYOUT else df


class Warehouse:
    """Tables under ``root``, registered in the catalog under ``prefix`` + layer."""

    def __init__(self, spark: SparkSession, root: str, prefix: str = ""):
        self.spark = spark
        self.root = root.rstrip("/")
        self.prefix = prefix
        self._declared: set[tuple[str, str]] = set()

    # -- names and paths -------------------------------------------------
    def database(self, layer: str) -> str:
        return f"{self.prefix}{layer}"

    def path(self, layer: str, name: str) -> str:
        """The folder with the table's current files."""
        versions = self.versions(layer, name)
        return f"{self.root}/{layer}/{versions[-1] if versions else name}"

    def versions(self, layer: str, name: str) -> list[str]:
        """Folders that have replaced the table's first one, oldest first."""
        path, fs = self._hadoop_path(f"{self.root}/{layer}/_{name}.versions")
        return sorted(f.getPath().getName() for f in fs.listStatus(path)) if fs.exists(path) else []

    def _hadoop_path(self, path: str):
        found = self.spark.sparkContext._jvm.org.apache.hadoop.fs.Path(path)
        return found, found.getFileSystem(self.spark.sparkContext._jsc.hadoopConfiguration())

    def qualified(self, layer: str, name: str) -> str:
        return f"`{self.database(layer)}`.`{name}`"

    # -- declaration -----------------------------------------------------
    def declare_layers(self) -> None:
        """Create the three layer databases if absent (idempotent)."""
        for layer in LAYERS:
            if ("", layer) in self._declared:
                continue
            self._declared.add(("", layer))
            self.spark.sql(f"CREATE DATABASE IF NOT EXISTS `{self.database(layer)}` "
                           f"LOCATION '{self.root}/{layer}'")

    def declare(self, layer: str, name: str) -> None:
        """Create a declared table, empty, if absent (idempotent).

        Rows inserted into a raw table without a load time get the current one.
        """
        if (layer, name) in self._declared:
            return
        schema, partition_by = TABLES[(layer, name)]
        self.declare_layers()
        cols = ", ".join(f"`{f.name}` {f.dataType.simpleString()}" for f in schema.fields)
        if partition_by == RAW_LAYOUT:
            cols = cols.replace("`ingestion_time` timestamp", "`ingestion_time` timestamp DEFAULT current_timestamp()")
        extra = ""
        if partition_by == STAGED_PRICES_LAYOUT:
            cols += ", `trade_date` date"
        elif partition_by == RAW_LAYOUT:
            cols += f", `load_date` date DEFAULT {_UTC_TODAY}, `load_batch` string DEFAULT 'inserted'"
        if partition_by:
            extra = " PARTITIONED BY (" + ", ".join(f"`{c}`" for c in partition_by) + ")"
        self.spark.sql(f"CREATE TABLE IF NOT EXISTS {self.qualified(layer, name)} ({cols}) "
                       f"USING parquet{extra} LOCATION '{self.path(layer, name)}'")
        self._declared.add((layer, name))

    def _sync_catalog(self, layer: str, name: str, partition_by: Sequence[str],
                      load_batch: str | None = None, dates: Sequence[dt.date | None] = (None,)) -> None:
        if (layer, name) not in TABLES:
            return
        self.declare(layer, name)
        if load_batch is not None and list(partition_by) == RAW_LAYOUT:
            self._add_load_partitions(layer, name, load_batch)
        elif list(partition_by) == STAGED_PRICES_LAYOUT and None not in dates:
            written = " ".join(f"PARTITION (trade_date = '{d}')" for d in dates)
            self.spark.sql(f"ALTER TABLE {self.qualified(layer, name)} ADD IF NOT EXISTS {written}")
        elif partition_by:
            self.spark.catalog.recoverPartitions(f"{self.database(layer)}.{name}")
        self.spark.catalog.refreshTable(f"{self.database(layer)}.{name}")

    def _add_load_partitions(self, layer: str, name: str, load_batch: str) -> None:
        """Register the partitions one load wrote, found by a glob on its id.

        This costs one listing per load date the load touched, however many
        loads the table already holds.
        """
        jvm = self.spark.sparkContext._jvm
        pattern = jvm.org.apache.hadoop.fs.Path(f"{self.path(layer, name)}/load_date=*/load_batch={load_batch}")
        fs = pattern.getFileSystem(self.spark.sparkContext._jsc.hadoopConfiguration())
        found = fs.globStatus(pattern) or []
        for status in found:
            load_date = status.getPath().getParent().getName().split("=", 1)[1]
            if not re.fullmatch(r"\d{4}-\d{2}-\d{2}", load_date):
                self.spark.catalog.recoverPartitions(f"{self.database(layer)}.{name}")
                return
            self.spark.sql(f"ALTER TABLE {self.qualified(layer, name)} ADD IF NOT EXISTS "
                           f"PARTITION (load_date = '{load_date}', load_batch = '{load_batch}')")

    def finished(self, folder: str) -> bool:
        """Whether a write to the folder has ended well."""
        path, fs = self._hadoop_path(f"{folder}/_SUCCESS")
        return bool(fs.exists(path))

    def folders(self, folder: str) -> list[str]:
        """The partition folders within a folder; none if it does not exist."""
        path, fs = self._hadoop_path(folder)
        found = [status.getPath() for status in fs.listStatus(path)] if fs.exists(path) else []
        return [str(p) for p in found if "=" in p.getName()]

    # -- reads -----------------------------------------------------------
    def exists(self, layer: str, name: str) -> bool:
        path, fs = self._hadoop_path(self.path(layer, name))
        return bool(fs.exists(path))

    def read(self, layer: str, name: str, schema: T.StructType | None = None) -> DataFrame:
        """A stored table's rows (partition columns included)."""
        reader = self.spark.read
        schema = schema or stored_schema(layer, name)
        if schema is not None:
            reader = reader.schema(schema)
        return reader.parquet(self.path(layer, name))

    def read_or_none(self, layer: str, name: str) -> DataFrame | None:
        if not self.exists(layer, name):
            return None
        try:
            return self.read(layer, name)
        except AnalysisException:
            return None

    # -- writes ----------------------------------------------------------
    def write_version(self, df: DataFrame, layer: str, name: str, partition_by: Sequence[str] = ()) -> str:
        """Write ``df``, which may read the table, as a new version that nobody reads yet."""
        version = f"{name}-{len(self.versions(layer, name)) + 1:06d}-{uuid.uuid4().hex[:8]}"
        writer = _gathered(df, partition_by).write
        if partition_by:
            writer = writer.partitionBy(*partition_by)
        writer.parquet(f"{self.root}/{layer}/{version}")
        return version

    def switch(self, layer: str, name: str, version: str, partition_by: Sequence[str] = ()) -> None:
        """Make a written version the table. The switch is the creation of one empty file.

        The old version's files stay for readers that have begun with them.
        """
        path, fs = self._hadoop_path(f"{self.root}/{layer}/_{name}.versions/{version}")
        fs.create(path, False).close()
        if (layer, name) in TABLES:
            self.spark.sql(f"DROP TABLE IF EXISTS {self.qualified(layer, name)}")
            self._declared.discard((layer, name))
        self._sync_catalog(layer, name, partition_by)

    def overwrite(self, df: DataFrame, layer: str, name: str, partition_by: Sequence[str] = ()) -> None:
        """Replace the whole table by ``df``, which may read it; a run that fails or stops leaves it as it was."""
        self.switch(layer, name, self.write_version(df, layer, name, partition_by), partition_by)

    def overwrite_partitions(self, df: DataFrame, layer: str, name: str, partition_by: Sequence[str],
                             load_batch: str | None = None, dates: Sequence[dt.date | None] = (None,)) -> None:
        """Replace only the partitions present in ``df``; others stay as they are.

        Each partition's old files go just before its new ones come, so use this where a
        repeated run writes the same rows again, as for a raw-log load, and ``merge_partitions``
        elsewhere. Pass a load's ``load_batch``, or the trade ``dates`` written, so that only
        those partitions are registered.
        """
        (_gathered(df, partition_by).write.mode("overwrite").option("partitionOverwriteMode", "dynamic")
         .partitionBy(*partition_by).parquet(self.path(layer, name)))
        self._sync_catalog(layer, name, partition_by, load_batch, dates)

    def merge_partitions(self, df: DataFrame, layer: str, name: str, partition_by: Sequence[str],
                         dates: Sequence[dt.date | None] = (None,)) -> None:
        """Replace the partitions present in ``df``, which may read them, and survive a stop at any point.

        The new rows are first stored beside the table and named in a note, which stays until
        all partitions are replaced. ``recover`` does what a note left behind says.
        """
        pending = f"{self.root}/{layer}/_{name}.merges/{uuid.uuid4().hex}"
        df.write.parquet(pending)
        note, fs = self._merge_note(layer, name)
        unfinished, _ = self._hadoop_path(f"{note}.new")
        out = fs.create(unfinished, True)
        out.writeUTF(pending)
        out.close()
        fs.rename(unfinished, note)
        self._finish_merge(pending, layer, name, partition_by, dates)

    def _merge_note(self, layer: str, name: str):
        return self._hadoop_path(f"{self.root}/{layer}/_{name}.merging")

    def _finish_merge(self, pending: str, layer: str, name: str, partition_by: Sequence[str], dates: Sequence[dt.date | None]) -> None:
        self.overwrite_partitions(self.spark.read.parquet(pending), layer, name, partition_by, dates=dates)
        note, fs = self._merge_note(layer, name)
        fs.delete(note, False)

    def recover(self, layer: str, name: str, partition_by: Sequence[str]) -> bool:
        """Finish a merge that was stopped while partitions were being replaced; True if there was one."""
        note, fs = self._merge_note(layer, name)
        if not fs.exists(note):
            return False
        opened = fs.open(note)
        pending = opened.readUTF()
        opened.close()
        self._finish_merge(pending, layer, name, partition_by, (None,))
        return True

    def append(self, df: DataFrame, layer: str, name: str,
               partition_by: Sequence[str] = ()) -> None:
        writer = df.write.mode("append")
        if partition_by:
            writer = writer.partitionBy(*partition_by)
        writer.parquet(self.path(layer, name))
        self._sync_catalog(layer, name, partition_by)

    def describe_layers(self) -> DataFrame:
        """Columns of the declared tables present in the catalog: one row per
        ``(layer, table_name, column_name)`` with Spark type names.

        Layout-only partition columns are left out. This reads catalog
        metadata, a few rows per table, not table data.
        """
        rows = []
        for layer in LAYERS:
            db = self.database(layer)
            present = {t.name for t in self.spark.catalog.listTables(db)}
            for (tlayer, name), (schema, _) in TABLES.items():
                if tlayer != layer or name not in present:
                    continue
                declared = set(schema.fieldNames())
                for col in self.spark.catalog.listColumns(f"{db}.{name}"):
                    if col.name in declared:
                        rows.append((layer, name, col.name, col.dataType))
        return self.spark.createDataFrame(
            rows, "layer string, table_name string, column_name string, data_type string")
