"""Whole jobs over the odd tables: layers, the daily run and published messages."""

from __future__ import annotations

import json

from pyspark.sql import functions as F

from tickstar import jobs, schemas
from tickstar.operators import ingest
from tickstar.plans.refresh import StarSchema
from tickstar.sources.tables import read_table


def test_layer_scan_lists_declared_tables(spark, odd_dir):
    got = {(r.layer, r.table_name, r.column_name, r.data_type) for r in jobs.layer_scan_job(spark, odd_dir).collect()}
    expected = set()
    for layer, name, schema in [("raw", "stock_prices_json", schemas.RAW_LOG),
                                ("raw", "company_info_json", schemas.RAW_LOG),
                                ("staging", "stg_stock_prices", schemas.STG_STOCK_PRICES),
                                ("staging", "stg_company_info", schemas.STG_COMPANY_INFO),
                                ("analytics", "dim_company", schemas.DIM_COMPANY),
                                ("analytics", "fact_stock_prices", schemas.FACT_STOCK_PRICES)]:
        expected |= {(layer, name, f.name, f.dataType.simpleString()) for f in schema.fields}
    assert got == expected


def test_load_company_profiles(spark, odd_dir):
    loaded = jobs.load_company_profiles_job(spark, odd_dir).collect()
    profiles = {r.ticker: r.info for r in
                ingest.profile_scan(read_table(spark, odd_dir, "company_profiles"),
                                    read_table(spark, odd_dir, "watchlist")).collect()}
    assert sorted(r.ticker for r in loaded) == sorted(profiles)
    for r in loaded:
        doc = json.loads(r.record_content)
        assert list(doc) == ["ticker", "raw_data", "extracted_at"]
        assert json.dumps(doc["raw_data"]) == json.dumps(json.loads(profiles[r.ticker]))
        assert doc["extracted_at"] == "2026-03-14T00:00:30+00:00"
        assert r.ingestion_time == jobs.PROFILE_LOADED_AT.replace(tzinfo=None)


def test_daily_batch_run_equals_a_full_refresh_with_new_profiles(spark, odd_dir):
    report = {(r.model, r.column, r.check): (r.failures, r.passed)
              for r in jobs.daily_batch_run_job(spark, odd_dir).collect()}
    fetched = ingest.profile_scan(read_table(spark, odd_dir, "company_profiles"), read_table(spark, odd_dir, "watchlist"))
    envelopes = ingest.profile_envelope(fetched, jobs.PROFILE_EXTRACTED_AT).select(
        "record_content", F.lit(jobs.PROFILE_LOADED_AT).cast("timestamp").alias("ingestion_time"))
    companies = read_table(spark, odd_dir, "company_json").unionByName(envelopes)
    star = StarSchema(jobs.new_warehouse(spark, "daily_compare"))
    full = {(r.model, r.column, r.check): (r.failures, r.passed)
            for r in star.refresh(read_table(spark, odd_dir, "price_json"), companies, full_refresh=True).collect()}
    assert report == full and len(report) == 6


def test_publish_last_bars_job(spark, odd_dir):
    messages = jobs.publish_last_bars_job(spark, odd_dir).collect()
    bars = ingest.bar_scan(read_table(spark, odd_dir, "minute_bars"), read_table(spark, odd_dir, "watchlist"),
                           jobs.BAR_DAY)
    assert sorted(r.ticker for r in messages) == sorted({r.ticker for r in bars.collect()})
    for r in messages:
        doc = json.loads(r.value)
        assert list(doc) == ingest.TICK_MESSAGE_KEYS and doc["ticker"] == r.ticker


def test_json_decode_marks_invalid_lines(spark, odd_dir):
    decoded = {(r.file_path, r.line_no): (r.is_valid, r.ticker) for r in jobs.json_decode_job(spark, odd_dir).collect()}
    lines = read_table(spark, odd_dir, "landed_lines").collect()
    assert len(decoded) == len({(r.file_path, r.line_no) for r in lines})
    for r in lines:
        text = r.line.lstrip("\ufeff").rstrip()
        try:
            ok = isinstance(json.loads(text), dict)
        except ValueError:
            ok = False
        assert decoded[(r.file_path, r.line_no)][0] == ok


def test_daily_run_retries_once_then_fails_loudly():
    import pytest

    from tickstar.plans.refresh import with_retry

    calls = []

    def flaky():
        calls.append(1)
        if len(calls) == 1:
            raise RuntimeError("first attempt fails")
        return "done"

    assert with_retry(flaky, retries=1, delay_seconds=0) == "done" and len(calls) == 2
    calls.clear()

    def broken():
        calls.append(1)
        raise RuntimeError("load failed")

    with pytest.raises(RuntimeError):
        with_retry(broken, retries=1, delay_seconds=0)
    assert len(calls) == 2
