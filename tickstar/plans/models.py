"""The four models: staged prices, staged companies, company dimension, price fact.

Each is a plain DataFrame function; storage and scheduling live in
``tickstar.plans.refresh``.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame, functions as F

from tickstar import schemas
from tickstar.functions import company_key
from tickstar.operators.dedup import latest_per_key, latest_version
from tickstar.operators.incremental import high_water_filter
from tickstar.operators.lookup import dimension_lookup
from tickstar.operators.parse import (COMPANY_VERSIONS_SQL, PRICE_VERSIONS_SQL, company_versions,
                                      price_versions)


def staged_price_changes(raw: DataFrame, mark: dt.datetime | None = None) -> DataFrame:
    """Raw ticks loaded after ``mark``, parsed and reduced to one row per bar.

    The winner of a bar is its last-ingested version (ties: later poll time,
    then larger content hash), kept whole: a later empty version yields zeros.
    """
    versions = price_versions(high_water_filter(raw, mark))
    return latest_version(versions, ["transaction_id"]).select(*schemas.PRICE_COLUMNS)


def stg_stock_prices(raw: DataFrame) -> DataFrame:
    """Full refresh: one typed row per bar over the whole raw price log."""
    return staged_price_changes(raw, None)


def staged_company_changes(raw: DataFrame, mark: dt.datetime | None = None) -> DataFrame:
    """Raw profiles loaded after ``mark``, parsed, one row per ticker (NULL is one).

    The winning profile is kept whole, so a newer NULL replaces an older value.
    """
    versions = company_versions(high_water_filter(raw, mark))
    return latest_version(versions, ["ticker"]).select(*schemas.COMPANY_COLUMNS)


def stg_company_info(raw: DataFrame) -> DataFrame:
    """Full refresh: the current profile per ticker over the whole raw profile log."""
    return staged_company_changes(raw, None)


def dim_company(stg_companies: DataFrame) -> DataFrame:
    """One row per ticker with its surrogate key; load time and history dropped.

    The latest row per ticker is taken again, so a staged table written by any
    means still yields unique keys; on a staged table it is a cheap pass over
    one row per symbol.
    """
    latest = latest_per_key(stg_companies, ["ticker"], [F.col("ingestion_time").desc()])
    return latest.withColumn("company_pk", company_key("ticker")).select(*schemas.DIM_COLUMNS)


def fact_stock_prices(stg_prices: DataFrame, dim: DataFrame) -> DataFrame:
    """One row per staged bar with its company key and close price."""
    return dimension_lookup(stg_prices, dim).select(*schemas.FACT_COLUMNS)


# Reference SQL (DuckDB, over views ``price_json`` and ``company_json``) for
# the four models, used by the tests as an independent statement of them.
STAGED_PRICES_SQL = f"""
SELECT ticker, close_price, open_price, high_price, low_price, volume, trade_timestamp, ingestion_time,
       transaction_id
FROM ({PRICE_VERSIONS_SQL}) AS versions
QUALIFY row_number() OVER (PARTITION BY transaction_id
                           ORDER BY ingestion_time DESC, version_time DESC NULLS LAST, content_md5 DESC) = 1
"""

STAGED_COMPANIES_SQL = f"""
SELECT ticker, company_name, sector, industry, market_cap, currency, website, ingestion_time
FROM ({COMPANY_VERSIONS_SQL}) AS versions
QUALIFY row_number() OVER (PARTITION BY ticker
                           ORDER BY ingestion_time DESC, version_time DESC NULLS LAST, content_md5 DESC) = 1
"""

DIM_COMPANY_SQL = f"""
SELECT md5(coalesce(ticker, '{schemas.NULL_KEY_PART}')) AS company_pk,
       ticker, company_name, sector, industry, market_cap, currency, website
FROM ({STAGED_COMPANIES_SQL}) AS staged
"""

FACT_STOCK_PRICES_SQL = f"""
SELECT p.transaction_id, c.company_pk, p.ticker, p.close_price, p.trade_timestamp
FROM ({STAGED_PRICES_SQL}) AS p
LEFT JOIN ({DIM_COMPANY_SQL}) AS c ON p.ticker = c.ticker
"""

# Each staged bar's company key.
FACT_COMPANY_KEYS_SQL = f"SELECT transaction_id, ticker, company_pk FROM ({FACT_STOCK_PRICES_SQL}) AS fact"


def _bar_measure_sql(col: str) -> str:
    # NaN is tested on the value's text: DuckDB folds isnan() away when a
    # Parquet file's column statistics leave NaN out.
    return f"""coalesce(CASE WHEN CAST("{col}" AS VARCHAR) = 'nan' THEN NULL ELSE "{col}" END, 0.0)"""


# Staged prices with every minute bar upserted over them, loaded at
# 2026-03-16 00:00 UTC; a bar key keeps the later instant.
BACKFILLED_PRICES_SQL = f"""
WITH staged AS ({STAGED_PRICES_SQL}),
bars AS (
    SELECT ticker,
           {_bar_measure_sql("Close")} AS close_price, {_bar_measure_sql("Open")} AS open_price,
           {_bar_measure_sql("High")} AS high_price, {_bar_measure_sql("Low")} AS low_price,
           coalesce(try_cast(try_cast(CASE WHEN CAST("Volume" AS VARCHAR) = 'nan' THEN NULL ELSE "Volume" END
                                      AS DECIMAL(38, 0)) AS BIGINT), 0) AS volume,
           timezone('America/New_York', bar_time) AS trade_timestamp,
           TIMESTAMP '2026-03-16 00:00:00' AS ingestion_time,
           bar_time
    FROM minute_bars
), keyed AS (
    SELECT *, md5(coalesce(ticker, '{schemas.NULL_KEY_PART}') || '-' ||
                  coalesce(strftime(trade_timestamp, '%Y-%m-%d %H:%M:%S.%g'), '{schemas.NULL_KEY_PART}'))
                  AS transaction_id
    FROM bars
    QUALIFY row_number() OVER (PARTITION BY transaction_id ORDER BY bar_time DESC) = 1
)
SELECT * FROM staged WHERE transaction_id NOT IN (SELECT transaction_id FROM keyed)
UNION ALL
SELECT ticker, close_price, open_price, high_price, low_price, volume, trade_timestamp, ingestion_time,
       transaction_id
FROM keyed
"""
