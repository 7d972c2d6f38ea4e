"""Recovery of stored tables, value rules at their edges, and the newer reports."""

import datetime as dt
import json
import math
import os
from collections import defaultdict

import pytest
from helpers import UTC, as_set, raw_frame, rows
from pyspark.sql import functions as F

from tickstar import jobs, schemas
from tickstar.functions import bar_key, json_encode, try_double
from tickstar.operators import reports
from tickstar.plans import models
from tickstar.plans.refresh import PRICES, StarSchema
from tickstar.sources import landing
from tickstar.sources.tables import read_table
from tickstar.sources.warehouse import STAGED_PRICES_LAYOUT
from tickstar.streaming import corrections


def tick(close, polled, ticker="AAA", at="2026-03-02 09:30:00-05:00"):
    return json.dumps({"Close": close, "ticker": ticker, "event_time": at, "processing_time": polled})


def profile(ticker, cap):
    return json.dumps({"ticker": ticker, "raw_data": {"marketCap": cap}, "extracted_at": "2026-03-02T00:00:00+00:00"})


LOADED = "2026-03-02T15:00:00"


def test_emptied_table_is_refreshed_in_full(spark):
    star = StarSchema(jobs.new_warehouse(spark, "emptied"))
    raw = raw_frame(spark, [(LOADED, tick(1.0, LOADED))])
    star.refresh_prices(raw)
    star.wh.overwrite(star._stored_prices().limit(0), *PRICES, partition_by=STAGED_PRICES_LAYOUT)
    star.refresh_prices(raw)
    assert star.staged_prices().count() == 1


def stop_while_partitions_are_replaced(star, monkeypatch):
    """Let the next merge delete its old files and then fail before the new ones come."""
    def stop(df, layer, name, partition_by, load_batch=None, dates=(None,)):
        folder, fs = star.wh._hadoop_path(star.wh.path(layer, name))
        replaced = {f"trade_date={r[0] or '__HIVE_DEFAULT_PARTITION__'}" for r in df.select("trade_date").distinct().collect()}
        for status in fs.listStatus(folder):
            if status.getPath().getName() in replaced:
                fs.delete(status.getPath(), True)
        raise RuntimeError("stopped between two files")

    monkeypatch.setattr(star.wh, "overwrite_partitions", stop)


def test_a_stopped_merge_loses_no_bar(spark, monkeypatch):
    star = StarSchema(jobs.new_warehouse(spark, "interrupted"))
    later = "2026-03-02T15:30:00"
    raw = raw_frame(spark, [(LOADED, tick(1.0, LOADED)), (LOADED, tick(2.0, LOADED, "BBB"))])
    both = raw.unionByName(raw_frame(spark, [(later, tick(3.0, later))]))
    star.refresh_prices(raw)
    with monkeypatch.context() as patch, pytest.raises(RuntimeError):
        stop_while_partitions_are_replaced(star, patch)
        star.refresh_prices(both)
    assert star.staged_prices().count() == 0 and star.wh.recover(*PRICES, STAGED_PRICES_LAYOUT)
    star.refresh_prices(both)
    assert {(r["ticker"], r["close_price"]) for r in rows(star.staged_prices())} == {("AAA", 3.0), ("BBB", 2.0)}
    assert not star.wh.recover(*PRICES, STAGED_PRICES_LAYOUT)


def test_a_stream_stopped_within_a_merge_ends_like_a_full_refresh(spark, odd_dir, monkeypatch):
    star = StarSchema(jobs.new_warehouse(spark, "stopped_stream"))
    raw = read_table(spark, odd_dir, "price_json")
    raw.repartition(3, "ingestion_time").write.parquet(f"{star.wh.root}/log")

    def run():
        log = spark.readStream.schema(schemas.RAW_LOG).option("maxFilesPerTrigger", 1).parquet(f"{star.wh.root}/log")
        corrections.stream_late_corrections(log, star, f"{star.wh.root}/_ck", trigger={"availableNow": True}).awaitTermination()

    merge, merges = star.wh.overwrite_partitions, []

    def stop_in_the_second(*args, **kwargs):
        merges.append(args)
        if len(merges) == 2:
            stop_while_partitions_are_replaced(star, monkeypatch)
            star.wh.overwrite_partitions(*args, **kwargs)
        merge(*args, **kwargs)

    monkeypatch.setattr(star.wh, "overwrite_partitions", stop_in_the_second)
    with pytest.raises(Exception, match="stopped between"):
        run()
    monkeypatch.setattr(star.wh, "overwrite_partitions", merge)
    run()
    assert as_set(rows(star.staged_prices()), schemas.PRICE_COLUMNS) == as_set(rows(models.stg_stock_prices(raw)), schemas.PRICE_COLUMNS)


def test_readers_find_a_table_while_it_is_replaced(spark):
    wh = jobs.new_warehouse(spark, "replaced")
    wh.overwrite(spark.range(3), "analytics", "numbers")
    before = wh.read("analytics", "numbers")
    version = wh.write_version(wh.read("analytics", "numbers").where("id > 0"), "analytics", "numbers")
    assert wh.read("analytics", "numbers").count() == 3
    wh.switch("analytics", "numbers", version)
    assert before.count() == 3 and wh.read("analytics", "numbers").count() == 2


def test_bad_profile_leaves_staged_prices_as_they_were(spark):
    star = StarSchema(jobs.new_warehouse(spark, "bad_profile"))
    star.refresh(raw_frame(spark, [(LOADED, tick(1.0, LOADED))]), raw_frame(spark, [(LOADED, profile("AAA", 5))]))
    later = "2026-03-03T15:00:00"
    with pytest.raises(Exception, match="marketCap"):
        star.refresh(raw_frame(spark, [(later, tick(2.0, later))]), raw_frame(spark, [(later, profile("AAA", "n/a"))]))
    assert [r["close_price"] for r in rows(star.staged_prices())] == [1.0]


def test_older_poll_never_replaces_a_newer_one_after_a_batch_build(spark):
    from tickstar.operators.parse import price_versions

    star = StarSchema(jobs.new_warehouse(spark, "mixed_writers"))
    star.refresh_prices(raw_frame(spark, [(LOADED, tick(2.0, "2026-03-02T14:59:00"))]))
    star.merge_price_versions(price_versions(raw_frame(spark, [(LOADED, tick(1.0, "2026-03-02T14:58:00"))])))
    assert [r["close_price"] for r in rows(star.staged_prices())] == [2.0]


def test_staged_prices_have_few_files_per_date(spark):
    lines = [(LOADED, tick(1.0, LOADED, f"T{i}", f"2026-03-0{2 + i % 5} 09:30:00-05:00")) for i in range(400)]
    star = StarSchema(jobs.new_warehouse(spark, "layout"))
    spark.conf.set("spark.sql.shuffle.partitions", "40")
    try:
        star.refresh_prices(raw_frame(spark, lines).repartition(20))
    finally:
        spark.conf.set("spark.sql.shuffle.partitions", "8")
    assert star._stored_prices().select(F.input_file_name()).distinct().count() == 5


def test_number_text(spark):
    texts = ["12.5", " 1e3 ", ".5", "5.", "-Infinity", "12.5d", "12f", "0x1p3", "1e", "NaN", "", None]
    got = [r.v for r in spark.createDataFrame([(t,) for t in texts], "t string").select(try_double("t").alias("v")).collect()]
    assert got == [12.5, 1000.0, 0.5, 5.0, -math.inf] + [None] * 7


def test_infinities_survive_json(spark):
    row = spark.createDataFrame([("Infinity", math.inf, -math.inf, None)], "ticker string, Open double, Low double, Close double")
    text = row.select(json_encode("ticker", "Open", "Low", "Close", numbers=["Open", "Low", "Close"])).first()[0]
    assert json.loads(text) == {"ticker": "Infinity", "Open": math.inf, "Low": -math.inf, "Close": None}


def test_keys_do_not_depend_on_the_session_zone(spark):
    bars = "SELECT 'A' AS ticker, TIMESTAMP_NTZ '2026-03-08 02:30:00' AS trade_timestamp UNION ALL SELECT 'A', TIMESTAMP_NTZ '2026-03-08 03:30:00'"
    utc = {r[0] for r in spark.sql(bars).select(bar_key()).collect()}
    spark.conf.set("spark.sql.session.timeZone", "America/New_York")
    try:
        assert {r[0] for r in spark.sql(bars).select(bar_key()).collect()} == utc and len(utc) == 2
    finally:
        spark.conf.set("spark.sql.session.timeZone", "UTC")


def test_landing_validation_at_the_edges(spark):
    lines = [("landing/prices/a.json", 1, json.dumps({"ticker": "A", "event_time": "2026-13-45 09:30:00"})),
             ("landing/companies/b.json", 1, profile("A", 1e30)), ("landing/companies/b.json", 2, profile("A", "12d"))]
    got = landing.classify_lines(spark.createDataFrame(lines, "file_path string, line_no int, line string")).collect()
    assert {(r.file_path[8], r.line_no): r.status for r in got} == {("p", 1): "bad_event_time", ("c", 1): "ok", ("c", 2): "bad_market_cap"}


def test_vwap_and_outliers_match_brute_force(spark, odd_dir):
    staged = models.stg_stock_prices(read_table(spark, odd_dir, "price_json")).cache()
    days, series = defaultdict(list), defaultdict(list)
    for r in staged.collect():
        if r.ticker is not None and r.trade_timestamp is not None and r.close_price != 0:
            series[r.ticker].append(r)
            if math.isfinite(r.close_price):
                days[r.ticker, r.trade_timestamp.date()].append(r)
    got = {(r.ticker, r.trade_date): r for r in reports.intraday_vwap(staged).collect()}
    assert got.keys() == days.keys()
    for key, bars in days.items():
        volume = sum(b.volume for b in bars)
        assert (got[key].bars, got[key].volume) == (len(bars), volume)
        assert got[key].vwap == (pytest.approx(sum(b.close_price * b.volume for b in bars) / volume) if volume else None)
    want = set()
    for bars in series.values():
        past = []
        for b in sorted(bars, key=lambda b: b.trade_timestamp):
            if len(past) >= 5 and abs(b.close_price - past[-1]) > 1.5 * (max(past[-5:]) - min(past[-5:])):
                want.add((b.transaction_id, past[-1]))
            if math.isfinite(b.close_price):
                past.append(b.close_price)
    assert {(r.transaction_id, r.previous_close) for r in reports.bar_outlier_report(staged, recent=5).collect()} == want and want


def test_stale_profiles(spark):
    log = raw_frame(spark, [("2026-03-10T00:01:00", profile("A", 1)), ("2026-03-12T23:59:59", profile("A", 1)), ("2026-03-15T00:00:00", profile("B", 1))])
    listed = spark.createDataFrame([("A",), ("A",), ("B",), ("a",)], "ticker string")
    got = {r.ticker: r.days_since for r in reports.stale_profile_report(log, listed, dt.date(2026, 3, 14)).collect()}
    assert got == {"A": 2, "B": None, "a": None}
