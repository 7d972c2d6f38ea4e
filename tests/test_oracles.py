"""Spark queries compared with their reference SQL run on DuckDB."""

from __future__ import annotations

import datetime as dt
import math
import os

import duckdb
import pytest
from pyspark.sql import functions as F

from tickstar import jobs
from tickstar.operators import incremental, ingest, market, parse, quality, reports
from tickstar.plans import models
from tickstar.sources import landing

TABLES = ["price_json", "company_json", "minute_bars", "company_profiles", "watchlist", "tick_topic",
          "landed_lines"]

CASES = [
    (jobs.parse_prices_job, parse.PARSED_PRICES_SQL),
    (jobs.parse_companies_job, parse.PARSED_COMPANIES_SQL),
    (jobs.default_zero_job, parse.PARSED_MEASURES_SQL),
    (jobs.surrogate_key_job, parse.BAR_AND_COMPANY_KEYS_SQL),
    (jobs.stg_stock_prices_job, models.STAGED_PRICES_SQL),
    (jobs.latest_per_bar_job, models.STAGED_PRICES_SQL),
    (jobs.incremental_refresh_job, models.STAGED_PRICES_SQL),
    (jobs.upsert_job, models.STAGED_PRICES_SQL),
    (jobs.stream_late_corrections_job, models.STAGED_PRICES_SQL),
    (jobs.stg_company_info_job, models.STAGED_COMPANIES_SQL),
    (jobs.latest_per_ticker_job, models.STAGED_COMPANIES_SQL),
    (jobs.incremental_company_refresh_job, models.STAGED_COMPANIES_SQL),
    (jobs.dim_company_job, models.DIM_COMPANY_SQL),
    (jobs.table_overwrite_job, models.DIM_COMPANY_SQL),
    (jobs.fact_stock_prices_job, models.FACT_STOCK_PRICES_SQL),
    (jobs.dimension_lookup_job, models.FACT_COMPANY_KEYS_SQL),
    (jobs.high_water_mark_job, incremental.MARK_BEFORE_CUT_SQL),
    (jobs.check_unique_job, quality.BAR_KEYS_WITH_VERSIONS_SQL),
    (jobs.check_not_null_job, quality.FACTS_WITHOUT_COMPANY_SQL),
    (jobs.check_relationships_job, quality.BARS_OF_UNKNOWN_TICKERS_SQL),
    (jobs.check_suite_job, quality.CHECK_SUITE_SQL),
    (jobs.refresh_star_schema_job, quality.CHECK_SUITE_SQL),
    (jobs.bar_gap_report_job, reports.BAR_GAP_REPORT_SQL),
    (jobs.unknown_ticker_report_job, reports.UNKNOWN_TICKER_REPORT_SQL),
    (jobs.latest_close_per_company_job, reports.LATEST_CLOSE_PER_COMPANY_SQL),
    (jobs.bar_scan_job, ingest.BAR_SCAN_SQL),
    (jobs.profile_scan_job, ingest.PROFILE_SCAN_SQL),
    (jobs.skip_missing_symbols_job, ingest.SYMBOLS_WITHOUT_DATA_SQL),
    (jobs.last_bar_job, ingest.LAST_BAR_SQL),
    (jobs.nan_to_null_job, ingest.NAN_FREE_BARS_SQL),
    (jobs.json_nested_field_job, parse.PROFILE_FIELDS_SQL),
    (jobs.strict_cast_job, parse.MARKET_CAPS_SQL),
    (jobs.parse_event_time_job, parse.EVENT_TIMES_SQL),
    (jobs.zeroed_bar_audit_job, reports.ZEROED_BARS_SQL),
    (jobs.json_key_inventory_job, reports.JSON_KEY_COUNTS_SQL),
    (jobs.format_timestamp_job, ingest.BAR_TIME_TEXTS_SQL),
    (jobs.topic_read_job, ingest.TOPIC_MESSAGES_SQL),
    (jobs.stream_last_bar_job, ingest.LAST_BAR_SQL),
    (jobs.tick_record_job, ingest.TICK_RECORDS_SQL),
    (jobs.ingestion_stamp_job, ingest.STAMPED_MESSAGES_SQL),
    (jobs.profile_envelope_job, ingest.PROFILE_ENVELOPES_SQL),
    (jobs.high_water_filter_job, parse.TICKS_AFTER_MARK_SQL),
    (jobs.ndjson_write_job, parse.PROFILE_DOCUMENTS_SQL),
    (jobs.backfill_staged_prices_job, models.BACKFILLED_PRICES_SQL),
    (jobs.json_decode_job, landing.DECODED_LINES_SQL),
    (jobs.landing_validation_job, landing.LINE_STATUS_SQL),
    (jobs.price_candles_job, market.PRICE_CANDLES_SQL),
    (jobs.sector_daily_returns_job, market.SECTOR_DAILY_RETURNS_SQL),
    (jobs.company_history_job, market.COMPANY_HISTORY_SQL),
    (jobs.point_in_time_fact_job, market.POINT_IN_TIME_FACT_SQL),
    (jobs.raw_load_job, landing.RAW_PRICE_LOAD_SQL),
    (jobs.landing_to_raw_job, landing.LOADED_ONCE_SQL),
]


def _norm(v):
    if isinstance(v, dt.datetime) and v.tzinfo is not None:
        return v.astimezone(dt.timezone.utc).replace(tzinfo=None)
    if isinstance(v, float) and math.isnan(v):
        return "NaN"
    return v


def _duck(data_dir):
    con = duckdb.connect()
    con.execute("SET TimeZone = 'UTC'")
    for t in TABLES:
        con.execute(f"CREATE VIEW {t} AS SELECT * FROM read_parquet('{os.path.join(data_dir, t)}.parquet')")
    return con


@pytest.mark.parametrize("which", ["odd", "sf01"])
@pytest.mark.parametrize("job,sql", CASES, ids=[c[0].__name__ for c in CASES])
def test_matches_reference_sql(spark, request, which, job, sql):
    data_dir = request.getfixturevalue({"odd": "odd_dir", "sf01": "sf01"}[which])
    df = job(spark, data_dir)
    if "mean_change" in df.columns:
        df = df.withColumn("mean_change", F.round("mean_change", 9))
    got = sorted((tuple(_norm(x) for x in r) for r in df.collect()), key=repr)
    want = sorted((tuple(_norm(x) for x in r) for r in _duck(data_dir).execute(sql).fetchall()), key=repr)
    assert len(got) == len(want)
    assert got == want
