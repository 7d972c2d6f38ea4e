"""Ingestion steps: scans of the bar and profile sources, bar cleaning and the
messages the producers publish.
"""

from __future__ import annotations

import datetime as dt
from zoneinfo import ZoneInfo

from pyspark.sql import DataFrame, functions as F

from tickstar import schemas
from tickstar.functions import (bar_key, default_zero, exchange_clock_text, iso_utc_text,
                                json_encode, json_string, nan_to_null, wall_clock)
from tickstar.functions.json import append_json_key
from tickstar.operators.dedup import latest_per_key


def listed_symbols(watchlist: DataFrame) -> DataFrame:
    """Distinct non-null tickers of a symbol list."""
    return watchlist.select("ticker").where(F.col("ticker").isNotNull()).distinct()


def exchange_day_bounds(day: dt.date, zone: str = schemas.EXCHANGE_ZONE) -> tuple[dt.datetime, dt.datetime]:
    """The UTC instants where ``day`` starts and ends on the exchange clock."""
    tz = ZoneInfo(zone)
    start = dt.datetime.combine(day, dt.time(), tz)
    end = dt.datetime.combine(day + dt.timedelta(days=1), dt.time(), tz)
    return start.astimezone(dt.timezone.utc), end.astimezone(dt.timezone.utc)


def bar_scan(bars: DataFrame, watchlist: DataFrame, day: dt.date) -> DataFrame:
    """One exchange day of bars for the listed symbols, columns unchanged.

    The day becomes a range of instants, which reaches the scan as a pushed
    filter; the symbol list is reduced to distinct tickers before the
    semi-join, so a symbol listed twice yields its bars once.
    """
    start, end = exchange_day_bounds(day)
    in_day = bars.where((F.col("bar_time") >= F.lit(start)) & (F.col("bar_time") < F.lit(end)))
    return in_day.join(listed_symbols(watchlist), "ticker", "left_semi")


def profile_scan(profiles: DataFrame, watchlist: DataFrame) -> DataFrame:
    """The profile of each listed symbol, ``info`` unchanged as text."""
    return profiles.join(listed_symbols(watchlist), "ticker", "left_semi")


def skip_missing_symbols(watchlist: DataFrame, bars: DataFrame, profiles: DataFrame) -> DataFrame:
    """Listed symbols a feed has no row for: ``ticker, feed`` (``bars`` or ``profiles``).

    Each feed is first reduced to its distinct tickers (a map-side combined
    aggregate), so the anti-join never sees a hot symbol's rows.
    """
    listed = listed_symbols(watchlist)

    def missing(feed: DataFrame, name: str) -> DataFrame:
        present = feed.select("ticker").distinct()
        return listed.join(present, "ticker", "left_anti").select("ticker", F.lit(name).alias("feed"))

    return missing(bars, "bars").unionByName(missing(profiles, "profiles"))


def last_bar(bars: DataFrame) -> DataFrame:
    """The bar with the greatest bar time per ticker, NaN measures included.

    ``max_by`` is combined map-side, so each task ships one candidate per
    symbol however many bars a symbol has.
    """
    cols = bars.columns
    latest = bars.groupBy("ticker").agg(F.max_by(F.struct(*cols), "bar_time").alias("b"))
    return latest.select(*[F.col(f"b.{c}").alias(c) for c in cols])


def nan_to_null_bars(bars: DataFrame) -> DataFrame:
    """Every NaN measure becomes NULL; infinities and NULLs stay."""
    return bars.select(*[nan_to_null(c).alias(c) if c in schemas.BAR_MEASURES else F.col(c)
                         for c in bars.columns])


def tick_record(bars: DataFrame, polled_at: dt.datetime | F.Column) -> DataFrame:
    """Bars with ``event_time`` on the exchange clock and one poll time per poll."""
    return bars.withColumns({
        "event_time": exchange_clock_text("bar_time"),
        "processing_time": iso_utc_text(F.lit(polled_at), zone_suffix=None),
    })


def encode_bar() -> F.Column:
    """A bar as JSON: ticker, ISO-8601 bar time, the five measures, nulls explicit."""
    return json_encode(F.col("ticker"), iso_utc_text("bar_time").alias("bar_time"),
                       *[F.col(c) for c in schemas.BAR_MEASURES], numbers=schemas.BAR_MEASURES)


TICK_MESSAGE_KEYS = ["Open", "High", "Low", "Close", "Volume", "ticker", "event_time", "processing_time"]


def tick_messages(bars: DataFrame, polled_at: dt.datetime | F.Column) -> DataFrame:
    """Bars with ``value``, the tick message: NaN-free measures, keys in order, explicit nulls."""
    ticks = tick_record(nan_to_null_bars(bars), polled_at)
    return ticks.withColumn("value", json_encode(*TICK_MESSAGE_KEYS, numbers=schemas.BAR_MEASURES))


def publish_last_bars(bars: DataFrame, watchlist: DataFrame, day: dt.date,
                      polled_at: dt.datetime) -> tuple[DataFrame, DataFrame]:
    """One tick message per listed symbol: its latest bar of ``day``.

    Returns (messages, symbols without bars).
    """
    latest = last_bar(bar_scan(bars, watchlist, day))
    messages = tick_messages(latest, polled_at)
    missing = listed_symbols(watchlist).join(latest.select("ticker"), "ticker", "left_anti")
    return messages, missing


def profile_envelope(profiles: DataFrame, extracted_at: dt.datetime) -> DataFrame:
    """``{ticker, raw_data, extracted_at}`` per profile as JSON text.

    ``info`` is spliced in as it is, so every key, nested list, null and bare
    ``NaN``/``Infinity`` token of the profile survives unquoted.
    """
    stamp = iso_utc_text(F.lit(extracted_at))
    content = F.concat(F.lit('{"ticker": '), json_string("ticker"),
                       F.lit(', "raw_data": '), F.col("info"),
                       F.lit(', "extracted_at": "'), stamp, F.lit('"}'))
    return profiles.select("ticker", content.alias("record_content"))


def ingestion_stamp(df: DataFrame, loaded_at: dt.datetime | F.Column, payload: str | None = "value",
                    key: str = "INGESTION_TIME") -> DataFrame:
    """Stamp the load time as ``ingestion_time`` and, in ``payload``, as ``key``.

    The payload becomes ``record_content``: the object's text with one member
    appended (ISO-8601 with microseconds and ``+00:00``); everything else is
    kept byte for byte.
    """
    at = loaded_at if isinstance(loaded_at, F.Column) else F.lit(loaded_at)
    out = df.withColumn("ingestion_time", at.cast("timestamp"))
    if payload is None:
        return out
    stamp = F.concat(F.lit('"'), iso_utc_text(F.col("ingestion_time"), fraction="always"), F.lit('"'))
    return out.withColumn("record_content", append_json_key(payload, key, stamp))


def bars_as_staged_prices(bars: DataFrame, loaded_at: dt.datetime) -> DataFrame:
    """Minute bars as staged price rows loaded at ``loaded_at``, one per bar key.

    NaN and NULL measures become 0, the volume is rounded half away from zero,
    and the bar time is kept on the exchange wall clock. Copies of a bar
    collapse to one row; when two instants share a wall clock (the hour the
    clock falls back), the later instant is kept.
    """
    def measure(c: str):
        return default_zero(nan_to_null(F.col(c)), 0.0)

    rows = bars.select(
        "ticker",
        measure("Close").alias("close_price"), measure("Open").alias("open_price"),
        measure("High").alias("high_price"), measure("Low").alias("low_price"),
        default_zero(F.col("Volume").try_cast("decimal(38,0)").try_cast("bigint"), 0).alias("volume"),
        wall_clock("bar_time", schemas.EXCHANGE_ZONE).alias("trade_timestamp"),
        F.lit(loaded_at).cast("timestamp").alias("ingestion_time"),
        "bar_time",
    ).withColumn("transaction_id", bar_key())
    return latest_per_key(rows, ["transaction_id"], [F.col("bar_time").desc()]).select(*schemas.PRICE_COLUMNS)


# Reference SQL (DuckDB, over views of the feed tables) for the bar and
# profile sources, with their default parameters, used by the tests. Bar
# instants are returned as UTC wall-clock timestamps.
BAR_SCAN_SQL = """
SELECT b.ticker, timezone('UTC', b.bar_time) AS bar_time, b."Open", b."High", b."Low", b."Close", b."Volume"
FROM minute_bars AS b
WHERE CAST(timezone('America/New_York', b.bar_time) AS DATE) = DATE '2026-03-13'
  AND b.ticker IN (SELECT ticker FROM watchlist WHERE ticker IS NOT NULL)
"""

PROFILE_SCAN_SQL = """
SELECT p.ticker, p.info FROM company_profiles AS p
WHERE p.ticker IN (SELECT ticker FROM watchlist WHERE ticker IS NOT NULL)
"""

SYMBOLS_WITHOUT_DATA_SQL = """
WITH listed AS (SELECT DISTINCT ticker FROM watchlist WHERE ticker IS NOT NULL)
SELECT ticker, 'bars' AS feed FROM listed
WHERE NOT EXISTS (SELECT 1 FROM minute_bars AS b WHERE b.ticker = listed.ticker)
UNION ALL
SELECT ticker, 'profiles' AS feed FROM listed
WHERE NOT EXISTS (SELECT 1 FROM company_profiles AS p WHERE p.ticker = listed.ticker)
"""

LAST_BAR_SQL = """
SELECT ticker, timezone('UTC', bar_time) AS bar_time, "Open", "High", "Low", "Close", "Volume" FROM minute_bars
QUALIFY row_number() OVER (PARTITION BY ticker ORDER BY bar_time DESC) = 1
"""

# NaN is tested on the value's text: DuckDB folds isnan() away when a Parquet
# file's column statistics leave NaN out.
NAN_FREE_BARS_SQL = """
SELECT ticker, timezone('UTC', bar_time) AS bar_time,
       CASE WHEN CAST("Open" AS VARCHAR) = 'nan' THEN NULL ELSE "Open" END AS "Open",
       CASE WHEN CAST("High" AS VARCHAR) = 'nan' THEN NULL ELSE "High" END AS "High",
       CASE WHEN CAST("Low" AS VARCHAR) = 'nan' THEN NULL ELSE "Low" END AS "Low",
       CASE WHEN CAST("Close" AS VARCHAR) = 'nan' THEN NULL ELSE "Close" END AS "Close",
       CASE WHEN CAST("Volume" AS VARCHAR) = 'nan' THEN NULL ELSE "Volume" END AS "Volume"
FROM minute_bars
"""

# Bar instants on the exchange clock with their offset, and as ISO-8601 UTC.
BAR_TIME_TEXTS_SQL = """
WITH t AS (
    SELECT ticker, bar_time,
           timezone('America/New_York', bar_time) AS local_time,
           timezone('UTC', bar_time) AS utc_time
    FROM minute_bars
), o AS (
    SELECT *, date_diff('minute', utc_time, local_time) AS offset_minutes FROM t
)
SELECT ticker, utc_time AS bar_time,
       strftime(local_time, '%Y-%m-%d %H:%M:%S')
           || CASE WHEN offset_minutes < 0 THEN '-' ELSE '+' END
           || lpad(CAST(abs(offset_minutes) // 60 AS VARCHAR), 2, '0') || ':'
           || lpad(CAST(abs(offset_minutes) % 60 AS VARCHAR), 2, '0') AS exchange_text,
       strftime(utc_time, '%Y-%m-%dT%H:%M:%S')
           || CASE WHEN strftime(utc_time, '%f') <> '000000' THEN '.' || strftime(utc_time, '%f') ELSE '' END
           || '+00:00' AS iso_text
FROM o
"""

# Messages of the tick topic, unchanged.
TOPIC_MESSAGES_SQL = """
SELECT topic_partition, msg_offset, timezone('UTC', published_at) AS published_at, value FROM tick_topic
"""

# Bars with exchange-clock event time and the default poll time.
TICK_RECORDS_SQL = f"""
SELECT b.ticker, timezone('UTC', b.bar_time) AS bar_time, b."Open", b."High", b."Low", b."Close", b."Volume",
       t.exchange_text AS event_time, '2026-03-13T20:00:00.123456' AS processing_time
FROM minute_bars AS b
JOIN ({BAR_TIME_TEXTS_SQL}) AS t ON t.ticker = b.ticker AND t.bar_time = timezone('UTC', b.bar_time)
"""

# Topic messages stamped with the default load time, as column and payload key.
STAMPED_MESSAGES_SQL = """
SELECT topic_partition, msg_offset,
       regexp_replace(rtrim(value), '\\}$', '')
           || ', "INGESTION_TIME": "2026-03-13T21:00:00.000000+00:00"}' AS record_content,
       TIMESTAMP '2026-03-13 21:00:00' AS ingestion_time
FROM tick_topic
"""

# Each profile wrapped with the default extraction time.
PROFILE_ENVELOPES_SQL = """
SELECT ticker,
       '{"ticker": ' || to_json(ticker) || ', "raw_data": ' || info
           || ', "extracted_at": "2026-03-14T00:00:30.500000+00:00"}' AS record_content
FROM company_profiles
"""
