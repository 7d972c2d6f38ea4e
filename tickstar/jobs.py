"""Published queries: one function per query, ``(spark, data_dir) -> DataFrame``.

``data_dir`` holds the feed tables as Parquet (``price_json``,
``company_json``, ``minute_bars``, ``company_profiles``, ``watchlist``,
``tick_topic``, ``landed_lines``). A query that stores tables builds them in a
new warehouse under the session's shared folder (``spark.checkpoint.dir``)
and returns what it reads back, so every call starts from empty storage.
Parameters default to the values the queries are specified with.
"""

from __future__ import annotations

import datetime as dt
import uuid

from pyspark.sql import DataFrame, SparkSession, functions as F

from tickstar import schemas
from tickstar.functions import (bar_key, company_key, exchange_clock_text, iso_utc_text, json_field,
                                json_nested_field, leaf_text, parse_event_time, strict_integer, try_double,
                                try_integer)
from tickstar.operators import ingest, market, profiles, quality, reports, series, signals
from tickstar.operators.dedup import latest_version
from tickstar.operators.incremental import high_water_filter, high_water_mark, mark_value
from tickstar.operators.lookup import dimension_lookup
from tickstar.operators.parse import company_versions, parse_companies, parse_prices, price_versions
from tickstar.plans import loading, models
from tickstar.plans.refresh import StarSchema, with_retry
from tickstar.session import run_dir
from tickstar.sources import landing, topic
from tickstar.sources.tables import read_stream, read_table
from tickstar.sources.warehouse import RAW_LAYOUT, Warehouse, with_load_layout
from tickstar.streaming import bars as bars_stream, candles, clock, corrections, silence, ticks

UTC = dt.timezone.utc


def new_warehouse(spark: SparkSession, label: str) -> Warehouse:
    """An empty warehouse for one run, with its own catalog databases."""
    tag = uuid.uuid4().hex[:8]
    return Warehouse(spark, run_dir(spark, label), prefix=f"{label}_{tag}_")


def _prices(spark: SparkSession, data_dir: str) -> DataFrame:
    return read_table(spark, data_dir, "price_json")


def _companies(spark: SparkSession, data_dir: str) -> DataFrame:
    return read_table(spark, data_dir, "company_json")


def _dimension(spark: SparkSession, data_dir: str) -> DataFrame:
    return models.dim_company(models.stg_company_info(_companies(spark, data_dir)))


def _built_star(spark: SparkSession, data_dir: str, label: str) -> StarSchema:
    star = StarSchema(new_warehouse(spark, label))
    star.refresh_prices(_prices(spark, data_dir), full_refresh=True)
    star.refresh_companies(_companies(spark, data_dir), full_refresh=True)
    star.publish_marts()
    return star


# -- parsing ---------------------------------------------------------------

def parse_prices_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every raw tick as typed columns and its bar key; bad numbers become 0."""
    return parse_prices(_prices(spark, data_dir))


def parse_companies_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every raw profile envelope as typed columns, without defaults."""
    return parse_companies(_companies(spark, data_dir))


# -- models ----------------------------------------------------------------

def stg_stock_prices_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """Full refresh of staged prices, stored by trade date, read back."""
    star = StarSchema(new_warehouse(spark, "stg_stock_prices"))
    star.refresh_prices(_prices(spark, data_dir), full_refresh=True)
    return star.staged_prices()


def stg_company_info_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """Full refresh of staged companies, stored, read back."""
    star = StarSchema(new_warehouse(spark, "stg_company_info"))
    star.refresh_companies(_companies(spark, data_dir), full_refresh=True)
    return star.staged_companies()


def dim_company_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """The company dimension, stored in the analytics layer, read back."""
    wh = new_warehouse(spark, "dim_company")
    wh.overwrite(_dimension(spark, data_dir), "analytics", "dim_company")
    return wh.read("analytics", "dim_company")


def fact_stock_prices_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """The price fact, stored in the analytics layer, read back."""
    return _built_star(spark, data_dir, "fact_stock_prices").fact()


def star_schema_fact(spark: SparkSession, data_dir: str) -> DataFrame:
    """The price fact computed straight from the raw logs, with no writes."""
    return models.fact_stock_prices(models.stg_stock_prices(_prices(spark, data_dir)), _dimension(spark, data_dir))


def latest_per_bar_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """Last-ingested version per bar key among parsed raw ticks."""
    versions = price_versions(_prices(spark, data_dir))
    return latest_version(versions, ["transaction_id"]).select(*schemas.PRICE_COLUMNS)


def latest_per_ticker_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """Last-ingested profile per ticker among parsed raw profiles."""
    versions = company_versions(_companies(spark, data_dir))
    return latest_version(versions, ["ticker"]).select(*schemas.COMPANY_COLUMNS)


def dimension_lookup_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """Each staged bar's company key from a left join on ticker."""
    facts = models.stg_stock_prices(_prices(spark, data_dir))
    return dimension_lookup(facts, _dimension(spark, data_dir)).select("transaction_id", "ticker", "company_pk")


def surrogate_key_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """Bar and company keys for every distinct (ticker, bar time) of the raw ticks."""
    pairs = parse_prices(_prices(spark, data_dir)).select("ticker", "trade_timestamp").distinct()
    return pairs.select("ticker", "trade_timestamp", bar_key().alias("transaction_id"),
                        company_key().alias("company_pk"))


# -- checks ----------------------------------------------------------------

def check_unique_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """Bar keys held by more than one raw version, with their counts."""
    return quality.check_unique(parse_prices(_prices(spark, data_dir)), "transaction_id")


def check_not_null_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """Fact rows without a company key."""
    return quality.check_not_null(star_schema_fact(spark, data_dir), "company_pk")


def check_relationships_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """Staged bars whose ticker is absent from the company dimension."""
    staged = models.stg_stock_prices(_prices(spark, data_dir))
    orphans = quality.check_relationships(staged, "ticker", _dimension(spark, data_dir), "ticker")
    return orphans.select("transaction_id", F.col("ticker").alias("value"))


def check_suite_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """The six declared checks of the stored star schema."""
    return _built_star(spark, data_dir, "check_suite").check()


def refresh_star_schema_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """Full refresh of all four tables from the raw logs, then the check report."""
    star = StarSchema(new_warehouse(spark, "refresh_star_schema"))
    return star.refresh(_prices(spark, data_dir), _companies(spark, data_dir), full_refresh=True)


# -- column functions over the raw logs -------------------------------------

def parse_event_time_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """Each distinct event-time text of the raw ticks as a wall-clock timestamp."""
    texts = _prices(spark, data_dir).select(json_field("record_content", "event_time").alias("event_time"))
    return texts.distinct().select("event_time", parse_event_time("event_time").alias("trade_timestamp"))


def json_field_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """Top-level tick fields of every raw row as text, case-sensitive."""
    tick = F.from_json("record_content", schemas.TICK_TEXT)
    fields = [("ticker", "ticker"), ("event_time", "event_time"), ("processing_time", "processing_time"), ("Close", "close_text")]
    return (_prices(spark, data_dir).select(tick.alias("tick"), "ingestion_time")
            .select(*(leaf_text(f"tick.{key}").alias(name) for key, name in fields), "ingestion_time"))


def json_nested_field_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """Nested ``raw_data`` profile fields of every raw envelope as text."""
    profile = F.from_json("record_content", schemas.PROFILE_TEXT)
    fields = [("ticker", "ticker"), ("raw_data.longName", "long_name"), ("raw_data.sector", "sector"),
              ("raw_data.industry", "industry"), ("raw_data.website", "website")]
    return (_companies(spark, data_dir).select(profile.alias("profile"), "ingestion_time")
            .select(*(leaf_text(f"profile.{path}").alias(name) for path, name in fields), "ingestion_time"))


def strict_cast_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """Each raw profile's market cap as a 64-bit integer; non-numeric text fails."""
    rc = "record_content"
    return _companies(spark, data_dir).select(
        json_field(rc, "ticker").alias("ticker"), "ingestion_time",
        strict_integer(json_nested_field(rc, "raw_data", "marketCap"), "marketCap").alias("market_cap"))


def try_double_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """Each raw tick's Close text as a 64-bit float, NULL on failure or NaN."""
    text = json_field("record_content", "Close")
    return _prices(spark, data_dir).select(text.alias("close_text"), try_double(text).alias("close_value"),
                                           "ingestion_time")


def try_integer_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """Each raw tick's Volume text as a 64-bit integer, rounded half away from zero."""
    text = json_field("record_content", "Volume")
    return _prices(spark, data_dir).select(text.alias("volume_text"), try_integer(text).alias("volume"),
                                           "ingestion_time")


def default_zero_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """The five parsed tick measures with NULL replaced by zero."""
    return parse_prices(_prices(spark, data_dir)).select(
        "close_price", "open_price", "high_price", "low_price", "volume", "ingestion_time")


# -- incremental maintenance -------------------------------------------------

PRICE_CUT = dt.datetime(2026, 3, 9, 12, 0, tzinfo=UTC)
COMPANY_CUT = dt.datetime(2026, 3, 8, 0, 0, tzinfo=UTC)


def _before(df: DataFrame, cut: dt.datetime) -> DataFrame:
    return df.where(F.col("ingestion_time") < F.lit(cut))


def _staged_before(spark: SparkSession, data_dir: str, label: str,
                   cut: dt.datetime = PRICE_CUT) -> StarSchema:
    star = StarSchema(new_warehouse(spark, label))
    star.refresh_prices(_before(_prices(spark, data_dir), cut), full_refresh=True)
    return star


def high_water_mark_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """The greatest load time of staged prices built from rows before the cut."""
    star = _staged_before(spark, data_dir, "high_water_mark")
    return high_water_mark(star.staged_prices())


def high_water_filter_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """Parsed raw ticks loaded strictly after the staged table's mark, repeats kept."""
    star = _staged_before(spark, data_dir, "high_water_filter")
    mark = mark_value(star.staged_prices())
    return parse_prices(high_water_filter(_prices(spark, data_dir), mark))


def upsert_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """Staged prices before the cut, upserted with those built from the rest."""
    star = _staged_before(spark, data_dir, "upsert")
    raw = _prices(spark, data_dir)
    changes = models.stg_stock_prices(raw.where(F.col("ingestion_time") >= F.lit(PRICE_CUT)))
    star.upsert_prices(changes)
    return star.staged_prices()


def incremental_refresh(spark: SparkSession, data_dir: str, cut: dt.datetime = PRICE_CUT,
                        label: str = "incremental_refresh") -> StarSchema:
    """Stage the rows before ``cut``, then refresh incrementally with all rows, marts and checks included."""
    star = StarSchema(new_warehouse(spark, label))
    raw_prices, raw_companies = _prices(spark, data_dir), _companies(spark, data_dir)
    star.refresh_prices(_before(raw_prices, cut))
    star.refresh_companies(_before(raw_companies, cut))
    star.refresh(raw_prices, raw_companies)
    return star


def incremental_refresh_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """Staged prices after an incremental second run."""
    return incremental_refresh(spark, data_dir).staged_prices()


def incremental_company_refresh_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """Staged companies after an incremental second run: newer loads replace whole rows."""
    star = StarSchema(new_warehouse(spark, "incremental_company_refresh"))
    raw = _companies(spark, data_dir)
    star.refresh_companies(_before(raw, COMPANY_CUT))
    star.refresh_companies(raw)
    return star.staged_companies()


def reconcile_incremental_full_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """Differences between incrementally maintained and fully refreshed staged prices."""
    incremental = incremental_refresh(spark, data_dir, label="reconcile_incremental").staged_prices()
    full = StarSchema(new_warehouse(spark, "reconcile_full"))
    full.refresh_prices(_prices(spark, data_dir), full_refresh=True)
    return reports.reconcile(incremental, full.staged_prices(), "transaction_id")


REPLAY_START = dt.datetime(2026, 3, 2, tzinfo=UTC)


def daily_refresh_replay_job(spark: SparkSession, data_dir: str, runs: int = 15) -> DataFrame:
    """Replay the daily schedule; one row per run with what it inserted and replaced."""
    star = StarSchema(new_warehouse(spark, "daily_refresh_replay"))
    raw = _prices(spark, data_dir)
    rows = []
    for k in range(1, runs + 1):
        end = REPLAY_START + dt.timedelta(days=k)
        s = star.refresh_prices(raw.where(F.col("ingestion_time") < F.lit(end)), with_stats=True)
        rows.append((end, s.candidates, s.inserted, s.replaced, s.staged_rows))
    return spark.createDataFrame(
        rows, "run_end timestamp, candidates bigint, inserted bigint, replaced bigint, staged_rows bigint")


BACKFILL_LOAD_TIME = dt.datetime(2026, 3, 16, tzinfo=UTC)


def backfill_staged_prices_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """Staged prices with every minute bar upserted over the polled versions."""
    star = StarSchema(new_warehouse(spark, "backfill_staged_prices"))
    star.refresh_prices(_prices(spark, data_dir), full_refresh=True)
    bars = read_table(spark, data_dir, "minute_bars")
    star.upsert_prices(ingest.bars_as_staged_prices(bars, BACKFILL_LOAD_TIME))
    return star.staged_prices()


COMPANY_OVERWRITE_CUT = dt.datetime(2026, 3, 8, tzinfo=UTC)


def table_overwrite_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """The company dimension stored twice under one name; the second write replaces the first."""
    wh = new_warehouse(spark, "table_overwrite")
    raw = _companies(spark, data_dir)
    wh.overwrite(models.dim_company(models.stg_company_info(_before(raw, COMPANY_OVERWRITE_CUT))),
                 "analytics", "dim_company")
    wh.overwrite(models.dim_company(models.stg_company_info(raw)), "analytics", "dim_company")
    return wh.read("analytics", "dim_company")


def layer_scan_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """Declared layers and tables with their columns, after loading raw and building the models."""
    wh = new_warehouse(spark, "layer_scan")
    wh.declare_layers()
    for name in ("stock_prices_json", "company_info_json"):
        wh.declare("raw", name)
    raw = loading.RawLogs(wh)
    raw.write_load("prices", _prices(spark, data_dir), "import-price_json")
    raw.write_load("companies", _companies(spark, data_dir), "import-company_json")
    StarSchema(wh).refresh(raw.read("prices"), raw.read("companies"))
    return wh.describe_layers()


# -- reports ---------------------------------------------------------------

def bar_gap_report_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """Session minutes without a staged bar, per symbol and trading day."""
    return reports.bar_gap_report(models.stg_stock_prices(_prices(spark, data_dir)))


def intraday_vwap_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """Volume-weighted average price per symbol and trading day."""
    return reports.intraday_vwap(models.stg_stock_prices(_prices(spark, data_dir)))


def bar_outlier_report_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """Bars whose close jumps beyond 1.5 times the range of the symbol's last 20 closes."""
    return reports.bar_outlier_report(models.stg_stock_prices(_prices(spark, data_dir)))


def stale_profile_report_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """Days since the last profile load of every listed symbol, as of 2026-03-14."""
    return reports.stale_profile_report(_companies(spark, data_dir), _watchlist(spark, data_dir), dt.date(2026, 3, 14))


def price_candles_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """Five-minute, hourly and daily candles of the staged bars."""
    return market.price_candles(models.stg_stock_prices(_prices(spark, data_dir)))


def sector_daily_returns_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """Average daily price change per sector, with gainers and losers."""
    return market.sector_daily_returns(star_schema_fact(spark, data_dir), _dimension(spark, data_dir))


def company_history_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """The periods in which each company's profile stayed the same."""
    return market.company_history(_companies(spark, data_dir))


def point_in_time_fact_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every staged bar with the company attributes known at its trade time."""
    return market.point_in_time_fact(models.stg_stock_prices(_prices(spark, data_dir)), company_history_job(spark, data_dir))


def correlated_symbols_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """Each symbol's five peers whose hourly returns move most closely with its own."""
    return signals.correlated_symbols(price_candles_job(spark, data_dir))


def volume_forecast_job(spark: SparkSession, data_dir: str, day: dt.date = dt.date(2026, 3, 13)) -> DataFrame:
    """The day's bars beside the volume that earlier days make usual."""
    return signals.volume_forecast(models.stg_stock_prices(_prices(spark, data_dir)), day)


def strategy_backtest_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """A moving-average strategy replayed over every symbol, beside holding it."""
    return signals.strategy_backtest(models.stg_stock_prices(_prices(spark, data_dir)))


def price_drawdowns_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """Each symbol's greatest fall from an earlier peak."""
    return series.price_drawdowns(models.stg_stock_prices(_prices(spark, data_dir)))


def filled_minute_series_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """A close for every symbol and session minute, the last known one carried forward."""
    return series.filled_minute_series(models.stg_stock_prices(_prices(spark, data_dir)))


def feed_latency_report_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """How long bars take to reach the raw price log, per trading hour."""
    return series.feed_latency_report(_prices(spark, data_dir))


def profile_attributes_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every attribute of the company profiles as a row, nested ones included."""
    return profiles.profile_attributes(_profiles(spark, data_dir))


def json_key_inventory_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """How many raw rows carry each JSON key, per feed."""
    return reports.json_key_inventory(_prices(spark, data_dir), _companies(spark, data_dir))


def latest_close_per_company_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """Each company's latest staged close."""
    return reports.latest_close_per_company(star_schema_fact(spark, data_dir), _dimension(spark, data_dir))


def zeroed_bar_audit_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """Bars zeroed by an empty last version although an earlier one had a price."""
    return reports.zeroed_bar_audit(price_versions(_prices(spark, data_dir)))


def unknown_ticker_report_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """Fact rows without a company key, per ticker."""
    return reports.unknown_ticker_report(star_schema_fact(spark, data_dir))


def approx_distinct_bars_per_ticker_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimated distinct bars per symbol in the raw log."""
    return reports.approx_distinct_bars_per_ticker(parse_prices(_prices(spark, data_dir)))


def distinct_bars_in_range_job(spark: SparkSession, data_dir: str, first: dt.date = dt.date(2026, 3, 9),
                               last: dt.date = dt.date(2026, 3, 13)) -> DataFrame:
    """Estimated distinct bars per symbol loaded in a range of days, from stored daily sketches."""
    wh = new_warehouse(spark, "distinct_bars_in_range")
    wh.overwrite(reports.bar_sketches(parse_prices(_prices(spark, data_dir))), "analytics", "bar_sketches", partition_by=["load_date"])
    return reports.distinct_bars_in_range(wh.read("analytics", "bar_sketches"), first, last)


def approx_version_quantiles_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """Approximate quantiles of raw versions per bar key."""
    return reports.approx_version_quantiles(parse_prices(_prices(spark, data_dir)))


# -- bar and profile sources -------------------------------------------------

BAR_DAY = dt.date(2026, 3, 13)
POLL_TIME = dt.datetime(2026, 3, 13, 20, 0, 0, 123456, tzinfo=UTC)
PUBLISH_POLL_TIME = dt.datetime(2026, 3, 13, 20, 0, tzinfo=UTC)
ENVELOPE_TIME = dt.datetime(2026, 3, 14, 0, 0, 30, 500000, tzinfo=UTC)
STAMP_TIME = dt.datetime(2026, 3, 13, 21, 0, tzinfo=UTC)


def _bars(spark: SparkSession, data_dir: str) -> DataFrame:
    return read_table(spark, data_dir, "minute_bars")


def _watchlist(spark: SparkSession, data_dir: str) -> DataFrame:
    return read_table(spark, data_dir, "watchlist")


def _profiles(spark: SparkSession, data_dir: str) -> DataFrame:
    return read_table(spark, data_dir, "company_profiles")


def bar_scan_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """One exchange day of minute bars for the listed symbols."""
    return ingest.bar_scan(_bars(spark, data_dir), _watchlist(spark, data_dir), BAR_DAY)


def profile_scan_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """The profile text of each listed symbol."""
    return ingest.profile_scan(_profiles(spark, data_dir), _watchlist(spark, data_dir))


def skip_missing_symbols_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """Listed symbols without bars or without a profile."""
    return ingest.skip_missing_symbols(_watchlist(spark, data_dir), _bars(spark, data_dir),
                                       _profiles(spark, data_dir))


def last_bar_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """Each symbol's final bar, NaN measures included."""
    return ingest.last_bar(_bars(spark, data_dir))


def nan_to_null_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """Minute bars with NaN measures turned into NULL."""
    return ingest.nan_to_null_bars(_bars(spark, data_dir))


def tick_record_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """Minute bars with exchange-clock event time and the poll time."""
    return ingest.tick_record(_bars(spark, data_dir), POLL_TIME)


def format_timestamp_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """Bar instants as exchange-clock text with offset and as ISO-8601 UTC text."""
    return _bars(spark, data_dir).select("ticker", "bar_time",
                                         exchange_clock_text("bar_time").alias("exchange_text"),
                                         iso_utc_text("bar_time").alias("iso_text"))


def json_encode_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """Each NaN-free bar as one JSON object with explicit nulls."""
    bars = ingest.nan_to_null_bars(_bars(spark, data_dir))
    return bars.select("ticker", "bar_time", ingest.encode_bar().alias("value"))


def profile_envelope_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """Each profile wrapped as {ticker, raw_data, extracted_at}."""
    return ingest.profile_envelope(_profiles(spark, data_dir), ENVELOPE_TIME)


def ingestion_stamp_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """Topic messages stamped with their load time, as column and payload key."""
    topic = read_table(spark, data_dir, "tick_topic")
    stamped = ingest.ingestion_stamp(topic, STAMP_TIME)
    return stamped.select("topic_partition", "msg_offset", "record_content", "ingestion_time")


def publish_last_bars_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """One tick message per listed symbol for the day's last bar, published to the topic."""
    wh = new_warehouse(spark, "publish_last_bars")
    messages, missing = ingest.publish_last_bars(_bars(spark, data_dir), _watchlist(spark, data_dir),
                                                 BAR_DAY, PUBLISH_POLL_TIME)
    messages = messages.checkpoint()
    topic.publish(messages, topic.Topic(folder=f"{wh.root}/topic"))
    wh.overwrite(missing, "raw", "symbols_without_bars")
    return messages


def topic_write_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """Bars published as JSON messages, read back from the topic."""
    wh = new_warehouse(spark, "topic_write")
    bars = ingest.nan_to_null_bars(_bars(spark, data_dir))
    folder = topic.publish(bars.select(ingest.encode_bar().alias("value")), topic.Topic(folder=f"{wh.root}/topic"))
    back = topic.read_published(spark, folder)
    key = F.from_json("value", "ticker string, bar_time string")
    return back.select(key["ticker"].alias("ticker"), key["bar_time"].cast("timestamp").alias("bar_time"), "value")


def topic_read_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """The tick topic drained as a stream from the earliest offset."""
    wh = new_warehouse(spark, "topic_read")
    messages = read_stream(spark, data_dir, "tick_topic", schemas.TICK_TOPIC)
    out = f"{wh.root}/raw/topic_messages"
    query = (messages.writeStream.format("parquet").option("checkpointLocation", f"{wh.root}/_checkpoints/topic")
             .trigger(availableNow=True).start(out))
    query.awaitTermination()
    return spark.read.schema(schemas.TICK_TOPIC).parquet(out)


def live_price_feed_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """Latest bars published to the topic as a stream, and loaded into the raw price log from it."""
    wh = new_warehouse(spark, "live_price_feed")
    raw, feed, now = loading.RawLogs(wh), topic.Topic(folder=f"{wh.root}/topic"), {"availableNow": True}
    bars = read_stream(spark, data_dir, "minute_bars", schemas.MINUTE_BARS)
    _drain(bars_stream.publish_last_bars(bars, _watchlist(spark, data_dir), feed, f"{wh.root}/_checkpoints/publisher", now))
    _drain(ticks.ticks_to_raw(topic.subscribe(spark, feed), raw, f"{wh.root}/_checkpoints/subscriber", trigger=now))
    return reports.live_prices(topic.read_published(spark, feed.folder), raw.read("prices"))


def ndjson_write_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """Raw profile documents landed as gzip NDJSON, read back line by line."""
    wh = new_warehouse(spark, "ndjson_write")
    folder = landing.write_ndjson(_companies(spark, data_dir), f"{wh.root}/landing/companies",
                                  "record_content", prefix="company_meta_batch")
    return spark.read.text(folder).select(F.col("value").alias("line"))


# -- landed files ------------------------------------------------------------

RAW_LOAD_TIME = dt.datetime(2026, 3, 14, tzinfo=UTC)


def _landed(spark: SparkSession, data_dir: str) -> DataFrame:
    return read_table(spark, data_dir, "landed_lines").select("file_path", "line_no", "line", "landed_at")


def json_decode_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """Each landed line decoded: valid JSON object or not, and its ticker."""
    return landing.classify_lines(_landed(spark, data_dir)).select("file_path", "line_no", "is_valid", "ticker")


def landing_validation_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """Each landed line classified as loadable or not; failures go to quarantine."""
    wh = new_warehouse(spark, "landing_validation")
    classified = landing.classify_lines(_landed(spark, data_dir)).checkpoint()
    wh.overwrite(classified.where(F.col("status") != "ok"), "raw", "landing_quarantine")
    return classified.select("file_path", "line_no", "feed", "status", "copies")


def raw_load_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """Landed price files appended to the raw price log, whole files or nothing."""
    raw = loading.RawLogs(new_warehouse(spark, "raw_load"))
    loaded, rejected = raw.load_landed(_landed(spark, data_dir), RAW_LOAD_TIME, once=False, feeds=("prices",))
    raw.wh.overwrite(rejected, "raw", "rejected_files")
    return loaded.select("file_path", "line_no", "record_content", "ingestion_time")


def landing_to_raw_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every landed file loaded once into its feed's raw log."""
    raw = loading.RawLogs(new_warehouse(spark, "landing_to_raw"))
    loaded, rejected = raw.load_landed(_landed(spark, data_dir), RAW_LOAD_TIME, once=True)
    raw.wh.overwrite(rejected, "raw", "rejected_files")
    return loaded


def compact_raw_log_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """The raw price log, loaded hour by hour, merged into few files per load date."""
    raw = loading.RawLogs(new_warehouse(spark, "compact_raw_log"))
    hourly = with_load_layout(_prices(spark, data_dir), F.date_format("ingestion_time", "HH"))
    raw.wh.overwrite_partitions(hourly, *loading.RAW_TABLES["prices"], partition_by=RAW_LAYOUT)
    before = raw.files("prices").select("load_date", F.col("files").alias("files_before"))
    raw.compact("prices")
    return (raw.files("prices").join(before, "load_date")
            .select("load_date", "messages", "loads", "files_before", F.col("files").alias("files_after")))


def archive_superseded_messages_job(spark: SparkSession, data_dir: str, now: dt.datetime = dt.datetime(2026, 3, 14, tzinfo=UTC),
                                    age: dt.timedelta = dt.timedelta(days=7)) -> DataFrame:
    """Per load date, the messages that the raw price log keeps and those moved to its archive."""
    raw = loading.RawLogs(new_warehouse(spark, "archive_superseded_messages"))
    raw.write_load("prices", _prices(spark, data_dir), "import-price_json")
    raw.archive_superseded(now - age)
    rows = raw.read("prices").select("load_date", F.lit(False).alias("moved")).unionByName(
        raw.archived().select("load_date", F.lit(True).alias("moved")))
    return rows.groupBy("load_date").agg(F.count_if(~F.col("moved")).alias("kept"), F.count_if("moved").alias("archived"))


def default_load_time_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """The raw price log after a load with load times and one of topic messages without."""
    raw = loading.RawLogs(new_warehouse(spark, "default_load_time"))
    raw.wh.declare(*loading.RAW_TABLES["companies"])
    raw.write_load("prices", _prices(spark, data_dir), "import-price_json")
    raw.insert("prices", read_table(spark, data_dir, "tick_topic").select(F.col("value").alias("record_content")))
    return raw.read("prices").select("record_content", "ingestion_time")


PROFILE_EXTRACTED_AT = dt.datetime(2026, 3, 14, 0, 0, 30, tzinfo=UTC)
PROFILE_LOADED_AT = dt.datetime(2026, 3, 14, 0, 1, tzinfo=UTC)


def load_company_profiles(spark: SparkSession, raw: loading.RawLogs, profiles: DataFrame,
                          watchlist: DataFrame, extracted_at: dt.datetime = PROFILE_EXTRACTED_AT,
                          loaded_at: dt.datetime = PROFILE_LOADED_AT, load_id: str | None = None) -> DataFrame:
    """Fetch, wrap, land and load today's profiles; returns the loaded raw rows.

    Listed symbols without a profile are recorded as skipped; a rejected
    landing file fails the run. Loading again under the same ``load_id``
    replaces the first attempt.
    """
    fetched = ingest.profile_scan(profiles, watchlist)
    skipped = ingest.listed_symbols(watchlist).join(fetched.select("ticker"), "ticker", "left_anti")
    raw.wh.overwrite(skipped, "raw", "skipped_profiles")
    envelopes = ingest.profile_envelope(fetched, extracted_at)
    folder = landing.write_ndjson(envelopes, f"{raw.wh.root}/landing/companies", "record_content",
                                  prefix="company_meta_batch")
    loaded, rejected = raw.load_landed(landing.read_lines(spark, folder), loaded_at, feeds=("companies",), load_id=load_id)
    bad = rejected.count()
    if bad:
        raise RuntimeError(f"profile load failed: {bad} landing file(s) rejected")
    return loaded.select(json_field("record_content", "ticker").alias("ticker"), "record_content",
                         "ingestion_time")


def load_company_profiles_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """Today's profiles of the listed symbols, landed and appended to the raw profile log."""
    raw = loading.RawLogs(new_warehouse(spark, "load_company_profiles"))
    return load_company_profiles(spark, raw, _profiles(spark, data_dir), _watchlist(spark, data_dir))


def daily_batch_run(spark: SparkSession, wh: Warehouse, profiles: DataFrame, watchlist: DataFrame,
                    retries: int = 1, retry_delay_seconds: float = 300.0) -> DataFrame:
    """The daily run on a warehouse: load profiles, refresh incrementally, check.

    A failing step is retried once after five minutes; if it fails again, the
    later steps do not run. A retried profile load replaces its first attempt.
    """
    raw, star, load_id = loading.RawLogs(wh), StarSchema(wh), loading.new_load_id("profiles")
    with_retry(lambda: load_company_profiles(spark, raw, profiles, watchlist, load_id=load_id), retries, retry_delay_seconds)
    return with_retry(lambda: star.refresh(raw.read("prices"), raw.read("companies")), retries, retry_delay_seconds)


def daily_batch_run_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """The daily entry point over raw logs holding the given price and profile logs."""
    wh = new_warehouse(spark, "daily_batch_run")
    raw = loading.RawLogs(wh)
    raw.write_load("prices", _prices(spark, data_dir), "import-price_json")
    raw.write_load("companies", _companies(spark, data_dir), "import-company_json")
    return daily_batch_run(spark, wh, _profiles(spark, data_dir), _watchlist(spark, data_dir))


# -- streams ---------------------------------------------------------------

# Later than any message: a replay's clock is set to it when all messages are read.
END_OF_TIME = dt.datetime(2100, 1, 1, tzinfo=UTC)


def _drain(query) -> None:
    query.awaitTermination()


def stream_ticks_to_raw_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """The tick topic drained into the raw price log, one load per micro-batch."""
    raw = loading.RawLogs(new_warehouse(spark, "stream_ticks_to_raw"))
    messages = read_stream(spark, data_dir, "tick_topic", schemas.TICK_TOPIC)
    _drain(ticks.ticks_to_raw(messages, raw, f"{raw.wh.root}/_checkpoints/ticks",
                              trigger={"availableNow": True}))
    return raw.read("prices").select("record_content", "ingestion_time")


def stream_micro_batch_job(spark: SparkSession, data_dir: str, batch_size: int = 10) -> DataFrame:
    """The tick topic drained into the raw price log in loads of at most ten messages."""
    raw = loading.RawLogs(new_warehouse(spark, "stream_micro_batch"))
    messages = read_stream(spark, data_dir, "tick_topic", schemas.TICK_TOPIC)
    _drain(ticks.ticks_to_raw(messages, raw, f"{raw.wh.root}/_checkpoints/ticks", batch_size=batch_size,
                              trigger={"availableNow": True}))
    return raw.read("prices").select("record_content", "ingestion_time")


def stream_last_bar_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """Each symbol's latest bar after draining the bar table as a stream."""
    wh = new_warehouse(spark, "stream_last_bar")
    stream = read_stream(spark, data_dir, "minute_bars", schemas.MINUTE_BARS)
    _drain(bars_stream.stream_last_bar(stream, wh, f"{wh.root}/_checkpoints/last_bar",
                                       trigger={"availableNow": True}))
    return bars_stream.current_bars(wh)


def stream_late_corrections_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """Staged prices maintained from the raw price log read as a stream."""
    star = StarSchema(new_warehouse(spark, "stream_late_corrections"))
    stream = read_stream(spark, data_dir, "price_json", schemas.RAW_LOG)
    _drain(corrections.stream_late_corrections(stream, star, f"{star.wh.root}/_checkpoints/corrections",
                                               trigger={"availableNow": True}))
    return star.staged_prices()


def symbol_silence_alerts_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """Listed symbols without messages for 15 minutes or longer of the day's session."""
    wh = new_warehouse(spark, "symbol_silence_alerts")
    alerts = f"{wh.root}/analytics/silence_alerts"

    def start(times: DataFrame):
        return silence.silence_alerts(
            read_stream(spark, data_dir, "tick_topic", schemas.TICK_TOPIC), _watchlist(spark, data_dir),
            read_stream(spark, data_dir, "watchlist", schemas.WATCHLIST), times, alerts, f"{wh.root}/_checkpoints/silence", BAR_DAY,
            trigger={"availableNow": True})

    clock.replay(spark, f"{wh.root}/clock", END_OF_TIME, start)
    return spark.read.schema(silence.ALERTS).parquet(alerts)


def stream_candles_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """Five-minute candles of the tick topic, ten minutes being allowed for late messages."""
    wh = new_warehouse(spark, "stream_candles")
    stored = f"{wh.root}/analytics/live_candles"

    def start(times: DataFrame):
        return candles.stream_candles(read_stream(spark, data_dir, "tick_topic", schemas.TICK_TOPIC), times, stored,
                                      f"{wh.root}/_checkpoints/candles", trigger={"availableNow": True})

    clock.replay(spark, f"{wh.root}/clock", END_OF_TIME, start)
    return spark.read.schema(candles.CANDLES).parquet(stored)
