"""Incremental maintenance: marks, upserts, partition rewrites and replays."""

from __future__ import annotations

import datetime as dt
import os
import re

from pyspark.sql import functions as F

from helpers import raw_frame, rows
from tickstar import jobs
from tickstar.operators.incremental import high_water_filter, mark_value, upsert
from tickstar.operators.parse import parse_prices
from tickstar.plans import models
from tickstar.plans.refresh import PRICES, StarSchema
from tickstar.sources.tables import read_table

UTC = dt.timezone.utc


def _tick(ticker, day, close, poll):
    # Made-up tick document in the feed's layout.
    return (f'{{"Close": {close}, "Volume": 1.0, "ticker": "{ticker}", '
            f'"event_time": "{day} 09:30:00-05:00", "processing_time": "{day}T14:30:{poll:02d}"}}')


def _partition_files(star: StarSchema) -> dict[str, float]:
    root = re.sub(r"^file:(//)?", "", star.wh.path(*PRICES))
    out = {}
    for d in os.listdir(root):
        if d.startswith("trade_date="):
            for f in os.listdir(os.path.join(root, d)):
                out[os.path.join(d, f)] = os.path.getmtime(os.path.join(root, d, f))
    return out


def test_only_touched_dates_are_rewritten(spark):
    star = StarSchema(jobs.new_warehouse(spark, "touched"))
    star.refresh_prices(raw_frame(spark, [("2026-03-02 15:00:00", _tick("A", "2026-03-02", 1.0, 1)),
                                          ("2026-03-03 15:00:00", _tick("A", "2026-03-03", 2.0, 1))]))
    before = _partition_files(star)
    star.refresh_prices(raw_frame(spark, [("2026-03-02 15:00:00", _tick("A", "2026-03-02", 1.0, 1)),
                                          ("2026-03-03 15:00:00", _tick("A", "2026-03-03", 2.0, 1)),
                                          ("2026-03-04 15:00:00", _tick("A", "2026-03-03", 9.0, 2))]))
    after = _partition_files(star)
    untouched = {k: v for k, v in before.items() if k.startswith("trade_date=2026-03-02")}
    assert untouched and all(after.get(k) == v for k, v in untouched.items())
    assert not any(k in after for k in before if k.startswith("trade_date=2026-03-03"))
    closes = {r.trade_timestamp.date().isoformat(): r.close_price for r in star.staged_prices().collect()}
    assert closes == {"2026-03-02": 1.0, "2026-03-03": 9.0}


def test_row_at_the_mark_is_skipped(spark):
    raw = raw_frame(spark, [("2026-03-02 15:00:00", _tick("A", "2026-03-02", 1.0, 1)),
                            ("2026-03-02 15:00:00", _tick("B", "2026-03-02", 1.0, 1)),
                            ("2026-03-02 16:00:00", _tick("C", "2026-03-02", 1.0, 1))])
    target = models.stg_stock_prices(raw.where(F.col("record_content").contains('"A"')))
    mark = mark_value(target)
    kept = {r.ticker for r in parse_prices(high_water_filter(raw, mark)).collect()}
    assert kept == {"C"}


def test_empty_table_is_a_first_run(spark):
    star = StarSchema(jobs.new_warehouse(spark, "empty_first"))
    raw = raw_frame(spark, [("2026-03-02 15:00:00", _tick("A", "2026-03-02", 1.0, 1))])
    star.refresh_prices(raw.where(F.lit(False)))
    assert star.staged_prices().count() == 0
    star.refresh_prices(raw)
    assert star.staged_prices().count() == 1


def test_upsert_is_idempotent_and_null_safe(spark):
    schema = "k string, v int"
    target = spark.createDataFrame([("a", 1), (None, 2), ("b", 3)], schema)
    changes = spark.createDataFrame([("a", 10), (None, 20), ("c", 30)], schema)
    once = upsert(target, changes, "k")
    twice = upsert(once, changes, "k")
    expected = {("a", 10), (None, 20), ("b", 3), ("c", 30)}
    assert {tuple(r) for r in once.collect()} == expected == {tuple(r) for r in twice.collect()}


def test_incremental_equals_full_refresh(spark, sf01):
    assert jobs.reconcile_incremental_full_job(spark, sf01).count() == 0


def test_company_refresh_replaces_whole_rows(spark):
    star = StarSchema(jobs.new_warehouse(spark, "companies"))
    # Made-up profile envelopes.
    old = '{"ticker": "A", "raw_data": {"longName": "Old", "website": "https://a.example"}}'
    new = '{"ticker": "A", "raw_data": {}}'
    star.refresh_companies(raw_frame(spark, [("2026-03-02 00:01:00", old)]))
    star.refresh_companies(raw_frame(spark, [("2026-03-02 00:01:00", old), ("2026-03-03 00:01:00", new)]))
    (row,) = star.staged_companies().collect()
    assert row.company_name is None and row.website is None


def test_daily_replay_ends_at_the_full_refresh(spark, odd_dir):
    report = rows(jobs.daily_refresh_replay_job(spark, odd_dir))
    assert len(report) == 15
    full = models.stg_stock_prices(read_table(spark, odd_dir, "price_json"))
    assert report[-1]["staged_rows"] == full.count()
    total = 0
    for r in report:
        total += r["inserted"]
        assert r["staged_rows"] == total
        assert r["inserted"] + r["replaced"] <= r["candidates"]


def test_backfill_keeps_other_rows(spark, odd_dir):
    staged = jobs.backfill_staged_prices_job(spark, odd_dir)
    full = models.stg_stock_prices(read_table(spark, odd_dir, "price_json"))
    keys = staged.select("transaction_id")
    assert keys.distinct().count() == keys.count()
    assert full.join(staged, "transaction_id", "left_anti").count() == 0
    loaded = staged.where(F.col("ingestion_time") == F.lit(jobs.BACKFILL_LOAD_TIME))
    bars = read_table(spark, odd_dir, "minute_bars").select("ticker", "bar_time").distinct()
    assert loaded.count() == bars.count()
