"""The raw price log: live feed, compaction and default load times."""

from __future__ import annotations

import datetime as dt
from collections import Counter

import pytest

from helpers import as_set, rows
from tickstar import jobs, schemas
from tickstar.functions import json_field
from tickstar.operators import ingest
from tickstar.plans import models
from tickstar.sources.tables import read_table


def _log(df):
    return Counter((r.record_content, r.ingestion_time) for r in df.select("record_content", "ingestion_time").collect())


def test_live_feed_ends_with_each_listed_symbols_last_bar(spark, odd_dir):
    got = rows(jobs.live_price_feed_job(spark, odd_dir))
    bars = read_table(spark, odd_dir, "minute_bars").join(
        ingest.listed_symbols(read_table(spark, odd_dir, "watchlist")), "ticker", "left_semi")
    want = rows(ingest.nan_to_null_bars(ingest.last_bar(bars)))
    cols = schemas.MINUTE_BARS.fieldNames()
    assert as_set(got, cols) == as_set(want, cols) and len(got) == len(want) > 0
    assert all(r["published"] == r["loaded"] >= 1 for r in got)


def test_compaction_report(spark, odd_dir):
    got = rows(jobs.compact_raw_log_job(spark, odd_dir))
    assert sum(r["messages"] for r in got) == read_table(spark, odd_dir, "price_json").count()
    assert all(1 <= r["files_after"] <= r["files_before"] for r in got) and any(r["files_after"] < r["files_before"] for r in got)


def test_the_raw_table_supplies_missing_load_times(spark, odd_dir):
    start = dt.datetime.now()
    got = _log(jobs.default_load_time_job(spark, odd_dir))
    given = _log(read_table(spark, odd_dir, "price_json"))
    added = got - given
    assert not given - got
    times = {at for _, at in added}
    assert len(times) == 1 and start <= times.pop() <= dt.datetime.now()
    assert Counter(text for text, _ in added.elements()) == Counter(r.value for r in read_table(spark, odd_dir, "tick_topic").collect())


def test_tick_fields_are_read_as_text(spark, odd_dir):
    names = {"ticker": "ticker", "event_time": "event_time", "processing_time": "processing_time", "Close": "close_text"}
    one_by_one = read_table(spark, odd_dir, "price_json").select(
        *(json_field("record_content", key).alias(name) for key, name in names.items()), "ingestion_time")
    assert Counter(jobs.json_field_job(spark, odd_dir).collect()) == Counter(one_by_one.collect())


def _staged(df):
    return Counter(models.stg_stock_prices(df.select("record_content", "ingestion_time")).collect())


def test_archive_report(spark, odd_dir):
    got = jobs.archive_superseded_messages_job(spark, odd_dir).collect()
    given = Counter(r.ingestion_time.date() for r in read_table(spark, odd_dir, "price_json").collect())
    assert {r.load_date: r.kept + r.archived for r in got} == given and len(got) == len(given)
    assert {r.load_date for r in got if r.archived} <= {d for d in given if d < dt.date(2026, 3, 7)} and any(r.archived for r in got)
