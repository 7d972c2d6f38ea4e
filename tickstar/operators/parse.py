"""Parsing of the raw logs into typed rows.

Each document is parsed once with ``from_json`` against a schema that declares
only the keys the models read, so the parser neither materialises nor
validates anything else.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, functions as F

from tickstar import schemas
from tickstar.functions import (bar_key, default_zero, leaf_text, parse_event_time, read_time,
                                strict_integer, try_double, try_integer)

# Columns carried along with each parsed version to order versions of one key:
# load time, then poll or extraction time, then the content hash.
VERSION_TIME = "version_time"
CONTENT_MD5 = "content_md5"


def price_versions(raw: DataFrame, keep: Sequence[str] = ()) -> DataFrame:
    """Every raw tick parsed, with its version-ordering columns and those to ``keep``.

    ``raw`` has ``record_content`` and ``ingestion_time``. Bad numbers become
    0, the bar time keeps its wall clock, and ``transaction_id`` is the bar
    key. ``version_time`` is the payload's poll time and ``content_md5`` the
    hash of the document; both only order versions of the same bar.
    """
    j = F.from_json("record_content", schemas.TICK_TEXT)
    parsed = raw.select(j.alias("j"), "ingestion_time", "record_content", *keep)
    text = {name: leaf_text(F.col(f"j.{name}")) for name in schemas.TICK_TEXT.fieldNames()}
    return parsed.select(
        text["ticker"].alias("ticker"),
        default_zero(try_double(text["Close"]), 0.0).alias("close_price"),
        default_zero(try_double(text["Open"]), 0.0).alias("open_price"),
        default_zero(try_double(text["High"]), 0.0).alias("high_price"),
        default_zero(try_double(text["Low"]), 0.0).alias("low_price"),
        default_zero(try_integer(text["Volume"]), 0).cast("bigint").alias("volume"),
        parse_event_time(text["event_time"]).alias("trade_timestamp"),
        "ingestion_time",
        read_time(text["processing_time"]).alias(VERSION_TIME),
        F.md5("record_content").alias(CONTENT_MD5), *keep,
    ).withColumn("transaction_id", bar_key())


def parse_prices(raw: DataFrame) -> DataFrame:
    """One typed row per raw tick, repeats kept, in the staged column order."""
    return price_versions(raw).select(*schemas.PRICE_COLUMNS)


def company_versions(raw: DataFrame) -> DataFrame:
    """Every raw profile envelope parsed, with its version-ordering columns.

    Paths are case-sensitive and nothing is defaulted; ``market_cap`` is
    rounded half away from zero and fails the job on non-numeric text.
    """
    j = F.from_json("record_content", schemas.PROFILE_TEXT)
    parsed = raw.select(j.alias("j"), "ingestion_time", "record_content")

    def data(name: str):
        return leaf_text(F.col(f"j.raw_data.{name}"))

    return parsed.select(
        leaf_text(F.col("j.ticker")).alias("ticker"),
        data("longName").alias("company_name"),
        data("sector").alias("sector"),
        data("industry").alias("industry"),
        strict_integer(data("marketCap"), "marketCap").alias("market_cap"),
        data("currency").alias("currency"),
        data("website").alias("website"),
        "ingestion_time",
        # Extraction times carry an offset: order them as instants.
        leaf_text(F.col("j.extracted_at")).try_cast("timestamp").alias(VERSION_TIME),
        F.md5("record_content").alias(CONTENT_MD5),
    )


def parse_companies(raw: DataFrame) -> DataFrame:
    """One typed row per raw profile envelope, repeats kept."""
    return company_versions(raw).select(*schemas.COMPANY_COLUMNS)


# Reference SQL (DuckDB, over a view ``price_json``) for ``price_versions``:
# every raw tick with its ordering columns. Used by the tests as an
# independent statement of the parsing rules. Instants are returned as UTC
# wall-clock timestamps, as a UTC Spark session collects them.
PRICE_VERSIONS_SQL = r"""
WITH j AS (
    SELECT record_content, timezone('UTC', ingestion_time) AS ingestion_time,
           json_extract_string(record_content, '$.ticker') AS ticker,
           json_extract_string(record_content, '$.Close') AS c,
           json_extract_string(record_content, '$.Open') AS o,
           json_extract_string(record_content, '$.High') AS h,
           json_extract_string(record_content, '$.Low') AS l,
           json_extract_string(record_content, '$.Volume') AS v,
           json_extract_string(record_content, '$.event_time') AS et,
           json_extract_string(record_content, '$.processing_time') AS pt
    FROM price_json
), p AS (
    SELECT ticker,
           coalesce(CASE WHEN isnan(try_cast(c AS DOUBLE)) THEN NULL ELSE try_cast(c AS DOUBLE) END, 0.0) AS close_price,
           coalesce(CASE WHEN isnan(try_cast(o AS DOUBLE)) THEN NULL ELSE try_cast(o AS DOUBLE) END, 0.0) AS open_price,
           coalesce(CASE WHEN isnan(try_cast(h AS DOUBLE)) THEN NULL ELSE try_cast(h AS DOUBLE) END, 0.0) AS high_price,
           coalesce(CASE WHEN isnan(try_cast(l AS DOUBLE)) THEN NULL ELSE try_cast(l AS DOUBLE) END, 0.0) AS low_price,
           coalesce(try_cast(try_cast(v AS DECIMAL(38, 0)) AS BIGINT), 0) AS volume,
           CAST(substr(et, 1, 19) AS TIMESTAMP) AS trade_timestamp,
           ingestion_time,
           try_cast(pt AS TIMESTAMP) AS version_time,
           md5(record_content) AS content_md5
    FROM j
)
SELECT *,
       md5(coalesce(ticker, '{null_part}') || '-' ||
           coalesce(strftime(trade_timestamp, '%Y-%m-%d %H:%M:%S.%g'), '{null_part}'))
           AS transaction_id
FROM p
""".replace("{null_part}", schemas.NULL_KEY_PART)

PARSED_PRICES_SQL = f"""
SELECT ticker, close_price, open_price, high_price, low_price, volume, trade_timestamp, ingestion_time,
       transaction_id
FROM ({PRICE_VERSIONS_SQL}) AS versions
"""

# Reference SQL (DuckDB, over a view ``company_json``) for ``company_versions``.
COMPANY_VERSIONS_SQL = r"""
WITH j AS (
    SELECT record_content, timezone('UTC', ingestion_time) AS ingestion_time,
           json_extract_string(record_content, '$.ticker') AS ticker,
           json_extract_string(record_content, '$.raw_data.longName') AS company_name,
           json_extract_string(record_content, '$.raw_data.sector') AS sector,
           json_extract_string(record_content, '$.raw_data.industry') AS industry,
           json_extract_string(record_content, '$.raw_data.marketCap') AS market_cap_text,
           json_extract_string(record_content, '$.raw_data.currency') AS currency,
           json_extract_string(record_content, '$.raw_data.website') AS website,
           json_extract_string(record_content, '$.extracted_at') AS extracted_at
    FROM company_json
)
SELECT ticker, company_name, sector, industry,
       CAST(CAST(market_cap_text AS DECIMAL(38, 0)) AS BIGINT) AS market_cap,
       currency, website, ingestion_time,
       try_cast(extracted_at AS TIMESTAMPTZ) AS version_time,
       md5(record_content) AS content_md5
FROM j
"""

PARSED_COMPANIES_SQL = f"""
SELECT ticker, company_name, sector, industry, market_cap, currency, website, ingestion_time
FROM ({COMPANY_VERSIONS_SQL}) AS versions
"""

# The five parsed measures of every raw tick.
PARSED_MEASURES_SQL = f"""
SELECT close_price, open_price, high_price, low_price, volume, ingestion_time
FROM ({PRICE_VERSIONS_SQL}) AS versions
"""

# Bar and company keys of every distinct (ticker, bar time).
BAR_AND_COMPANY_KEYS_SQL = f"""
SELECT DISTINCT ticker, trade_timestamp, transaction_id,
       md5(coalesce(ticker, '{schemas.NULL_KEY_PART}')) AS company_pk
FROM ({PRICE_VERSIONS_SQL}) AS versions
"""

# Nested profile fields of every raw envelope, as text.
PROFILE_FIELDS_SQL = """
SELECT json_extract_string(record_content, '$.ticker') AS ticker,
       json_extract_string(record_content, '$.raw_data.longName') AS long_name,
       json_extract_string(record_content, '$.raw_data.sector') AS sector,
       json_extract_string(record_content, '$.raw_data.industry') AS industry,
       json_extract_string(record_content, '$.raw_data.website') AS website,
       timezone('UTC', ingestion_time) AS ingestion_time
FROM company_json
"""

# Market cap of every raw envelope as a 64-bit integer; non-numeric text fails.
MARKET_CAPS_SQL = """
SELECT json_extract_string(record_content, '$.ticker') AS ticker,
       timezone('UTC', ingestion_time) AS ingestion_time,
       CAST(CAST(json_extract_string(record_content, '$.raw_data.marketCap') AS DECIMAL(38, 0)) AS BIGINT)
           AS market_cap
FROM company_json
"""

# Each distinct event-time text with its wall-clock timestamp.
EVENT_TIMES_SQL = """
SELECT DISTINCT json_extract_string(record_content, '$.event_time') AS event_time,
       CAST(substr(json_extract_string(record_content, '$.event_time'), 1, 19) AS TIMESTAMP) AS trade_timestamp
FROM price_json
"""

# Parsed raw ticks loaded after the mark of staged prices built before
# 2026-03-09 12:00 UTC (that mark is the greatest load time before the cut).
TICKS_AFTER_MARK_SQL = f"""
SELECT * FROM ({PARSED_PRICES_SQL}) AS parsed
WHERE ingestion_time > (SELECT timezone('UTC', max(ingestion_time)) FROM price_json
                        WHERE ingestion_time < TIMESTAMPTZ '2026-03-09 12:00:00+00:00')
"""

# Raw profile documents, each one landed NDJSON line.
PROFILE_DOCUMENTS_SQL = "SELECT record_content AS line FROM company_json"
