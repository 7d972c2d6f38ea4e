"""Refresh jobs: build, store and check the star schema.

Staged prices are laid out by trade date. An incremental run merges only the
trade dates its changes touch; a merge that was stopped is finished before the
next one. A full refresh, the company table and the marts are written as new
versions, and a table switches to its new version in one step, so readers find the
old rows or the new ones, and a row that fails to parse leaves everything as it was.
"""

from __future__ import annotations

import datetime as dt
import time
from collections.abc import Callable
from dataclasses import dataclass
from typing import TypeVar

from pyspark import StorageLevel
from pyspark.sql import DataFrame, functions as F, types as T

from tickstar import schemas
from tickstar.operators.dedup import latest_per_key, version_order
from tickstar.operators.incremental import high_water_filter, mark_value, upsert
from tickstar.operators.parse import CONTENT_MD5, VERSION_TIME, price_versions
from tickstar.operators.quality import check_suite
from tickstar.plans.models import dim_company, fact_stock_prices, staged_company_changes
from tickstar.session import shared_dir
from tickstar.sources.warehouse import STAGED_PRICES_LAYOUT, Warehouse, stored_schema, with_trade_date

PRICES = ("staging", "stg_stock_prices")
COMPANIES = ("staging", "stg_company_info")
DIM = ("analytics", "dim_company")
FACT = ("analytics", "fact_stock_prices")

CHECKS = ("analytics", "check_report")

R = TypeVar("R")


@dataclass
class RunStats:
    """What one refresh of a staged table did."""
    mark: dt.datetime | None
    candidates: int
    inserted: int
    replaced: int
    staged_rows: int


VERSIONED_PRICES = schemas.PRICE_COLUMNS + [VERSION_TIME, CONTENT_MD5]


def _versioned_prices_schema() -> T.StructType:
    base = stored_schema(*PRICES)
    return T.StructType(base.fields + [T.StructField(VERSION_TIME, T.TimestampNTZType()),
                                       T.StructField(CONTENT_MD5, T.StringType())])


def _with_version(changes: DataFrame) -> DataFrame:
    """Add the version-ordering columns, NULL, where the changes lack them."""
    missing = {VERSION_TIME: "timestamp_ntz", CONTENT_MD5: "string"}
    return changes.withColumns({c: F.lit(None).cast(t) for c, t in missing.items() if c not in changes.columns})


def _date_filter(dates: list[dt.date | None]) -> F.Column:
    known = [d for d in dates if d is not None]
    cond = F.col("trade_date").isin(known) if known else F.lit(False)
    if len(known) != len(dates):
        cond = cond | F.col("trade_date").isNull()
    return cond


class StarSchema:
    """The staged tables and marts of one warehouse."""

    def __init__(self, warehouse: Warehouse):
        self.wh = warehouse
        self.spark = warehouse.spark
        # Merges are checkpointed to the shared folder; fail early without one.
        shared_dir(self.spark)
        # Row counts this instance has written, so that a sequence of runs
        # (one writer) does not count them again between runs.
        self._rows: dict[tuple[str, str], int] = {}

    # -- reads -------------------------------------------------------------
    def staged_prices(self) -> DataFrame:
        return self.wh.read(*PRICES, schema=None).select(*schemas.PRICE_COLUMNS)

    def staged_companies(self) -> DataFrame:
        return self.wh.read(*COMPANIES).select(*schemas.COMPANY_COLUMNS)

    def dim(self) -> DataFrame:
        return self.wh.read(*DIM).select(*schemas.DIM_COLUMNS)

    def fact(self) -> DataFrame:
        return self.wh.read(*FACT).select(*schemas.FACT_COLUMNS)

    def mark(self, table: tuple[str, str]) -> dt.datetime | None:
        """The staged table's greatest load time; NULL when it is missing or empty."""
        return mark_value(self.wh.read_or_none(*table))

    def _stored_prices(self) -> DataFrame | None:
        """Staged prices with the columns that order their versions."""
        return self.wh.read(*PRICES, schema=_versioned_prices_schema()) if self.wh.exists(*PRICES) else None

    # -- staged prices -----------------------------------------------------
    def refresh_prices(self, raw: DataFrame, full_refresh: bool = False,
                       with_stats: bool = False) -> RunStats | None:
        """Full refresh, or upsert of the raw rows loaded after the high-water mark.

        A missing or empty staged table makes the run a full refresh.
        """
        self.wh.recover(*PRICES, STAGED_PRICES_LAYOUT)
        mark = None if full_refresh else self.mark(PRICES)
        versions = price_versions(high_water_filter(raw, mark))
        if mark is None:
            candidates = versions.count() if with_stats else -1
            changes = latest_per_key(versions, ["transaction_id"], version_order()).select(*VERSIONED_PRICES)
            self.wh.overwrite(with_trade_date(changes), *PRICES, partition_by=STAGED_PRICES_LAYOUT)
            if not with_stats:
                return None
            self._rows[PRICES] = rows = self.staged_prices().count()
            return RunStats(mark, candidates, rows, 0, rows)
        # Incremental: the new rows are few; keep them parsed for the passes below.
        versions = with_trade_date(versions).persist(StorageLevel.MEMORY_AND_DISK)
        try:
            # One pass gives the touched trade dates (bounded by the calendar)
            # and the candidate count.
            per_date = versions.groupBy("trade_date").agg(F.count(F.lit(1)).alias("n")).collect()
            candidates = sum(r["n"] for r in per_date)
            changes = latest_per_key(versions, ["transaction_id"], version_order()).select(*VERSIONED_PRICES)
            before = self._rows.pop(PRICES, None)
            inserted, replaced = self.upsert_prices(changes, with_stats, [r["trade_date"] for r in per_date])
            if not with_stats:
                return None
            # Upserts never delete: the table grows by exactly the inserted keys.
            staged_rows = before + inserted if before is not None else self.staged_prices().count()
            self._rows[PRICES] = staged_rows
            return RunStats(mark, candidates, inserted, replaced, staged_rows)
        finally:
            versions.unpersist()

    def upsert_prices(self, changes: DataFrame, with_stats: bool = False,
                      dates: list[dt.date | None] | None = None) -> tuple[int, int]:
        """Merge one-row-per-bar changes into staged prices, rewriting touched dates only.

        Returns (inserted, replaced); the counts are -1 unless ``with_stats``.
        ``dates`` lists the trade dates of the changes when the caller already
        has them.
        """
        self._rows.pop(PRICES, None)
        self.wh.recover(*PRICES, STAGED_PRICES_LAYOUT)
        existing = self._stored_prices()
        changes = with_trade_date(_with_version(changes)).persist(StorageLevel.MEMORY_AND_DISK)
        try:
            if dates is None:
                # One row per touched trade date: bounded by the calendar, not the data.
                dates = [r["trade_date"] for r in changes.select("trade_date").distinct().collect()]
            if not dates:
                return 0, 0
            inserted = replaced = -1
            if existing is None:
                merged = changes
                if with_stats:
                    inserted, replaced = changes.count(), 0
            else:
                touched = existing.where(_date_filter(dates))
                if with_stats:
                    present = touched.select("transaction_id", F.lit(1).alias("_present"))
                    counts = changes.join(present, "transaction_id", "left").agg(
                        F.count(F.lit(1)).alias("n"), F.count("_present").alias("replaced")).first()
                    replaced, inserted = counts["replaced"], counts["n"] - counts["replaced"]
                merged = upsert(touched.select(*changes.columns), changes, "transaction_id")
            self.wh.merge_partitions(merged, *PRICES, STAGED_PRICES_LAYOUT, dates)
            return inserted, replaced
        finally:
            changes.unpersist()

    def merge_price_versions(self, versions: DataFrame) -> None:
        """Merge parsed tick versions so each bar keeps its greatest version.

        Unlike ``upsert_prices``, an older version never replaces a newer
        stored one, whatever order versions arrive in; the ordering columns
        are stored alongside the staged columns for later merges. Only the
        trade dates the versions touch are rewritten.
        """
        self._rows.pop(PRICES, None)
        self.wh.recover(*PRICES, STAGED_PRICES_LAYOUT)
        keep = [*VERSIONED_PRICES, "trade_date"]
        best = with_trade_date(latest_per_key(versions, ["transaction_id"], version_order())).select(*keep)
        best = best.persist(StorageLevel.MEMORY_AND_DISK)
        try:
            dates = [r["trade_date"] for r in best.select("trade_date").distinct().collect()]
            if not dates:
                return
            merged, stored = best, self._stored_prices()
            if stored is not None:
                merged = latest_per_key(stored.where(_date_filter(dates)).select(*keep).unionByName(best),
                                        ["transaction_id"], version_order())
            self.wh.merge_partitions(merged, *PRICES, STAGED_PRICES_LAYOUT, dates)
        finally:
            best.unpersist()

    # -- staged companies --------------------------------------------------
    def refresh_companies(self, raw: DataFrame, full_refresh: bool = False) -> None:
        """Full refresh, or upsert of the profiles loaded after the high-water mark."""
        self.wh.switch(*COMPANIES, self._new_companies(raw, full_refresh))

    def _new_companies(self, raw: DataFrame, full_refresh: bool) -> str:
        """The company table's next version, written whole; a bad profile fails here."""
        mark = None if full_refresh else self.mark(COMPANIES)
        changes = staged_company_changes(raw, mark)
        existing = None if mark is None else self.wh.read_or_none(*COMPANIES)
        if existing is None:
            merged = changes
        else:
            merged = upsert(existing.select(*schemas.COMPANY_COLUMNS), changes, "ticker")
        return self.wh.write_version(merged, *COMPANIES)

    # -- marts and checks --------------------------------------------------
    def publish_marts(self) -> None:
        """Replace the dimension, then the fact built from the stored dimension."""
        self.wh.overwrite(dim_company(self.staged_companies()), *DIM)
        self.wh.overwrite(fact_stock_prices(self.staged_prices(), self.dim()), *FACT)

    def check(self) -> DataFrame:
        """The six-check report on the stored marts."""
        return check_suite(self.dim(), self.fact())

    def refresh(self, raw_prices: DataFrame, raw_companies: DataFrame,
                full_refresh: bool = False) -> DataFrame:
        """Staged tables, then marts, then checks; returns the stored check report.

        Companies are written before staged prices are replaced and take effect after them,
        so a row that fails to parse leaves all tables as they were.
        """
        companies = self._new_companies(raw_companies, full_refresh)
        self.refresh_prices(raw_prices, full_refresh)
        self.wh.switch(*COMPANIES, companies)
        self.publish_marts()
        self.wh.overwrite(self.check(), *CHECKS)
        return self.wh.read(*CHECKS)


def with_retry(step: Callable[[], R], retries: int = 1, delay_seconds: float = 300.0) -> R:
    """Run ``step``, retrying after ``delay_seconds`` up to ``retries`` times."""
    for attempt in range(retries + 1):
        try:
            return step()
        except Exception:
            if attempt == retries:
                raise
            time.sleep(delay_seconds)
    raise AssertionError("unreachable")
