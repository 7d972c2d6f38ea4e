"""Bar and profile sources, and the messages built from them."""

from __future__ import annotations

import datetime as dt
import json
import math

from pyspark.sql import functions as F

from tickstar import jobs, schemas
from tickstar.operators import ingest
from tickstar.sources.tables import read_table

UTC = dt.timezone.utc
NAN = float("nan")


def _bars(spark):
    # Made-up bars: a symbol whose last bar is all NaN, one with an infinity,
    # a bar outside the New York day and a repeated symbol listing.
    rows = [
        ("AAA", dt.datetime(2026, 3, 13, 13, 30, tzinfo=UTC), 1.0, 2.0, 0.5, 1.5, 100.0),
        ("AAA", dt.datetime(2026, 3, 13, 19, 59, tzinfo=UTC), NAN, NAN, NAN, NAN, NAN),
        ("BBB", dt.datetime(2026, 3, 13, 13, 30, tzinfo=UTC), 3.0, float("inf"), 2.0, 3.5, 2.5),
        ("BBB", dt.datetime(2026, 3, 14, 4, 30, tzinfo=UTC), 9.0, 9.0, 9.0, 9.0, 9.0),
        ("ZZZ", dt.datetime(2026, 3, 13, 13, 30, tzinfo=UTC), 5.0, 5.0, 5.0, 5.0, 5.0),
    ]
    return spark.createDataFrame(rows, schemas.MINUTE_BARS)


def _watchlist(spark):
    return spark.createDataFrame([("AAA", "Tech"), ("AAA", "Other"), ("BBB", None), ("GONE", "Tech"),
                                  (None, None)], "ticker string, theme string")


def test_bar_scan_one_new_york_day(spark):
    got = ingest.bar_scan(_bars(spark), _watchlist(spark), dt.date(2026, 3, 13)).collect()
    assert sorted((r.ticker, r.bar_time.hour) for r in got) == [("AAA", 13), ("AAA", 19), ("BBB", 13)]


def test_last_bar_keeps_a_nan_final_bar(spark):
    got = {r.ticker: r for r in ingest.last_bar(_bars(spark)).collect()}
    assert math.isnan(got["AAA"].Close) and got["AAA"].bar_time.hour == 19
    assert got["BBB"].bar_time.day == 14


def test_nan_to_null(spark):
    out = ingest.nan_to_null_bars(_bars(spark))
    assert out.count() == 5
    for c in schemas.BAR_MEASURES:
        assert out.where(F.isnan(c)).count() == 0
    assert out.where(F.col("High") == float("inf")).count() == 1


def test_skip_missing_symbols(spark):
    profiles = spark.createDataFrame([("AAA", "{}")], "ticker string, info string")
    got = {(r.ticker, r.feed) for r in ingest.skip_missing_symbols(_watchlist(spark), _bars(spark), profiles).collect()}
    assert got == {("GONE", "bars"), ("GONE", "profiles"), ("BBB", "profiles")}


def test_publish_last_bars(spark):
    poll = dt.datetime(2026, 3, 13, 20, tzinfo=UTC)
    messages, missing = ingest.publish_last_bars(_bars(spark), _watchlist(spark), dt.date(2026, 3, 13), poll)
    got = {r.ticker: r for r in messages.collect()}
    assert set(got) == {"AAA", "BBB"}
    a = json.loads(got["AAA"].value)
    assert list(a) == ingest.TICK_MESSAGE_KEYS and a["Close"] is None
    assert a["event_time"] == "2026-03-13 15:59:00-04:00" and a["processing_time"] == "2026-03-13T20:00:00"
    assert [r.ticker for r in missing.collect()] == ["GONE"]


def test_tick_record_poll_time_text(spark):
    poll = dt.datetime(2026, 3, 13, 20, 0, 0, 123456, tzinfo=UTC)
    row = ingest.tick_record(_bars(spark), poll).where("ticker = 'AAA'").orderBy("bar_time").first()
    assert row.event_time == "2026-03-13 09:30:00-04:00"
    assert row.processing_time == "2026-03-13T20:00:00.123456"


def test_profile_envelope_keeps_the_object(spark, odd_dir):
    profiles = read_table(spark, odd_dir, "company_profiles")
    info = {r.ticker: r.info for r in profiles.collect()}
    stamp = dt.datetime(2026, 3, 14, 0, 0, 30, 500000, tzinfo=UTC)
    for r in ingest.profile_envelope(profiles, stamp).collect():
        doc = json.loads(r.record_content)
        assert list(doc) == ["ticker", "raw_data", "extracted_at"]
        assert doc["ticker"] == r.ticker and doc["extracted_at"] == "2026-03-14T00:00:30.500000+00:00"
        assert json.dumps(doc["raw_data"]) == json.dumps(json.loads(info[r.ticker]))


def test_ingestion_stamp(spark, odd_dir):
    out = jobs.ingestion_stamp_job(spark, odd_dir)
    topic = {(r.topic_partition, r.msg_offset): r.value for r in read_table(spark, odd_dir, "tick_topic").collect()}
    for r in out.collect():
        doc = json.loads(r.record_content)
        assert list(doc)[-1] == "INGESTION_TIME" and doc.pop("INGESTION_TIME") == "2026-03-13T21:00:00.000000+00:00"
        assert json.dumps(doc) == json.dumps(json.loads(topic[(r.topic_partition, r.msg_offset)]))


def test_json_encode_round_trip(spark, odd_dir):
    bars = {(r.ticker, r.bar_time): r for r in ingest.nan_to_null_bars(read_table(spark, odd_dir, "minute_bars")).collect()}
    for r in jobs.json_encode_job(spark, odd_dir).collect():
        doc = json.loads(r.value)
        assert list(doc) == ["ticker", "bar_time", "Open", "High", "Low", "Close", "Volume"]
        src = bars[(r.ticker, r.bar_time)]
        assert dt.datetime.fromisoformat(doc["bar_time"]).replace(tzinfo=None) == src.bar_time
        assert all(doc[c] == getattr(src, c) for c in schemas.BAR_MEASURES)


def test_topic_write_reads_back_every_row(spark, odd_dir):
    back = jobs.topic_write_job(spark, odd_dir)
    assert back.count() == read_table(spark, odd_dir, "minute_bars").count()
    assert back.where(F.col("bar_time").isNull()).count() == 0
