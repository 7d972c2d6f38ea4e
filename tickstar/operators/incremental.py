"""Incremental maintenance: high-water mark, cursor filter and upsert."""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame, functions as F


def high_water_mark(target: DataFrame, col: str = "ingestion_time") -> DataFrame:
    """One row, ``mark``: the greatest ``col`` of the target, NULL when empty."""
    return target.agg(F.max(col).alias("mark"))


def mark_value(target: DataFrame | None, col: str = "ingestion_time") -> dt.datetime | None:
    """The high-water mark as a value (one aggregate row), NULL for no target."""
    if target is None:
        return None
    return high_water_mark(target, col).first()["mark"]


def high_water_filter(df: DataFrame, mark: dt.datetime | None, col: str = "ingestion_time") -> DataFrame:
    """Rows strictly newer than the mark; everything when the mark is NULL.

    The mark is a literal, so the comparison reaches the scan as a pushed
    filter (row groups below the mark are skipped) and, on a table laid out
    by load date, as a partition filter.
    """
    if mark is None:
        return df
    newer = F.col(col) > F.lit(mark)
    if "load_date" in df.columns:
        # A raw log laid out by load date: skip whole partitions older than the mark.
        newer = newer & (F.col("load_date") >= F.lit(mark.astimezone(dt.timezone.utc).date()))
    return df.where(newer)


def upsert(target: DataFrame, changes: DataFrame, key: str) -> DataFrame:
    """Target rows whose key is not among the changes, plus every change row whole.

    Keys match null-safely, so a NULL key replaces rather than duplicates.
    Nothing is deleted and rows are never merged field by field. Applying the
    same changes twice gives the same result.
    """
    change_keys = changes.select(F.col(key).alias("_change_key"))
    kept = target.join(change_keys, target[key].eqNullSafe(change_keys["_change_key"]), "left_anti")
    return kept.unionByName(changes.select(*target.columns))


# Reference SQL (DuckDB, over ``price_json``): the mark of staged prices built
# from rows loaded before 2026-03-09 12:00 UTC. A bar's winner carries its
# latest load time, so the staged table's greatest load time is the raw log's.
MARK_BEFORE_CUT_SQL = """
SELECT timezone('UTC', max(ingestion_time)) AS mark FROM price_json
WHERE ingestion_time < TIMESTAMPTZ '2026-03-09 12:00:00+00:00'
"""
