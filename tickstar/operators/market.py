"""Market analysis over the star schema: candles, sector returns and profile history."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window, functions as F

from tickstar import schemas
from tickstar.functions import company_key, wall_clock
from tickstar.operators.dedup import latest_version
from tickstar.operators.parse import COMPANY_VERSIONS_SQL, company_versions
from tickstar.plans.models import DIM_COMPANY_SQL, FACT_STOCK_PRICES_SQL, STAGED_PRICES_SQL

PROFILE_ATTRIBUTES = ["company_name", "sector", "industry", "currency", "website"]


def _is_price(name: str) -> Column:
    """Neither zero, which stands for a missing price, nor infinite."""
    return (F.col(name) != 0) & (F.abs(name) < float("inf"))


def price_candles(staged: DataFrame) -> DataFrame:
    """Five-minute, hourly and daily candles per ticker, on the wall clock.

    Bars without a ticker, a time or one of the four prices are left out. Bars are first
    combined into five-minute candles; only those are rolled up into the longer spans.
    """
    prices = ["open_price", "high_price", "low_price", "close_price"]
    time = F.col("trade_timestamp")
    bars = staged.where(F.col("ticker").isNotNull() & time.isNotNull())
    for name in prices:
        bars = bars.where(_is_price(name))
    five = F.expr("trade_timestamp - make_dt_interval(0, 0, minute(trade_timestamp) % 5, extract(SECOND FROM trade_timestamp))")
    first, last = F.struct(time.alias("at"), F.col("open_price").alias("price")), F.struct(time.alias("at"), F.col("close_price").alias("price"))
    short = bars.groupBy("ticker", five.alias("start")).agg(
        F.min(first).alias("first"), F.max(last).alias("last"), F.max("high_price").alias("high"), F.min("low_price").alias("low"),
        F.sum("volume").alias("volume"), F.count(F.lit(1)).alias("bars"))
    spans = F.expr("""explode(array(
        struct('5min' AS span, start AS candle_start),
        struct('1hour' AS span, start - make_dt_interval(0, 0, minute(start)) AS candle_start),
        struct('1day' AS span, CAST(to_date(start) AS timestamp_ntz) AS candle_start)))""")
    return (short.withColumn("s", spans).groupBy("ticker", "s.span", "s.candle_start").agg(
        F.min("first")["price"].alias("open_price"), F.max("high").alias("high_price"), F.min("low").alias("low_price"),
        F.max("last")["price"].alias("close_price"), F.sum("volume").alias("volume"), F.sum("bars").alias("bars")))


def sector_daily_returns(fact: DataFrame, dim: DataFrame) -> DataFrame:
    """Per sector and date: the companies' average change since their previous close.

    Sectors are compared without surrounding blanks and case; companies without one form a
    NULL group. Fact rows without a company, a time or a price are left out, and a
    company's first date has no change.
    """
    closes = (fact.where(F.col("company_pk").isNotNull() & F.col("trade_timestamp").isNotNull() & _is_price("close_price"))
              .groupBy("company_pk", F.to_date("trade_timestamp").alias("trade_date"))
              .agg(F.max_by("close_price", "trade_timestamp").alias("close")))
    before = F.lag("close").over(Window.partitionBy("company_pk").orderBy("trade_date"))
    changes = closes.withColumn("before", before).where("before IS NOT NULL")
    sectors = dim.select("company_pk", F.lower(F.trim("sector")).alias("sector"))
    return (changes.join(sectors, "company_pk").groupBy("sector", "trade_date").agg(
        F.count(F.lit(1)).alias("companies"), F.avg(F.col("close") / F.col("before") - 1).alias("mean_change"),
        F.count_if(F.col("close") > F.col("before")).alias("gainers"), F.count_if(F.col("close") < F.col("before")).alias("losers")))


def company_history(raw: DataFrame) -> DataFrame:
    """One row per period in which a company's profile stayed the same.

    A period starts where the name, sector, industry, currency or website differs from the
    profile loaded before; NULL equals NULL. The market cap is that of the period's last
    load. ``valid_to`` is NULL for the current period. A NULL ticker is one company.
    """
    versions = latest_version(company_versions(raw), ["ticker", "ingestion_time"])
    profile = F.struct(*PROFILE_ATTRIBUTES)
    by_load = Window.partitionBy("ticker").orderBy("ingestion_time")
    started = (~profile.eqNullSafe(F.lag(profile).over(by_load))).cast("int")
    periods = (versions.select("ticker", "ingestion_time", "market_cap", profile.alias("profile"), started.alias("started"))
               .withColumn("period", F.sum("started").over(by_load)).groupBy("ticker", "period")
               .agg(F.min("ingestion_time").alias("valid_from"), F.first("profile").alias("profile"),
                    F.max(F.struct("ingestion_time", "market_cap"))["market_cap"].alias("market_cap")))
    valid_to = F.lead("valid_from").over(Window.partitionBy("ticker").orderBy("valid_from"))
    return periods.withColumn("valid_to", valid_to).select(
        company_key("ticker").alias("company_pk"), "ticker", "profile.company_name", "profile.sector", "profile.industry",
        "market_cap", "profile.currency", "profile.website", "valid_from", "valid_to")


def point_in_time_fact(staged: DataFrame, history: DataFrame) -> DataFrame:
    """Every staged bar with the company attributes known at its trade time.

    The bar time is read on the exchange clock; in a skipped or repeated hour the offset
    before the change holds. Bars without a ticker, a time or a fitting period get NULLs,
    never a later profile.
    """
    traded = F.convert_timezone(F.lit(schemas.EXCHANGE_ZONE), F.lit("UTC"), F.col("trade_timestamp"))
    bars = staged.select("transaction_id", "ticker", "trade_timestamp", "close_price", traded.alias("traded"))
    known = history.select(F.col("ticker").alias("known_ticker"), F.col("valid_from").alias("known_since"),
                           wall_clock("valid_from", "UTC").alias("since"), wall_clock("valid_to", "UTC").alias("until"),
                           "company_name", "sector", "industry", "currency")
    fits = (F.col("ticker") == F.col("known_ticker")) & (F.col("since") <= F.col("traded")) & (
        F.col("until").isNull() | (F.col("until") > F.col("traded")))
    return bars.join(known, fits, "left").select("transaction_id", "ticker", "trade_timestamp", "close_price", "known_since",
                                                 "company_name", "sector", "industry", "currency")


# Reference SQL (DuckDB, over views of the raw logs), used by the tests.
PRICE_CANDLES_SQL = f"""
WITH bars AS (
    SELECT * FROM ({STAGED_PRICES_SQL}) AS staged
    WHERE ticker IS NOT NULL AND trade_timestamp IS NOT NULL
      AND least(abs(open_price), abs(high_price), abs(low_price), abs(close_price)) > 0
      AND greatest(abs(open_price), abs(high_price), abs(low_price), abs(close_price)) < 'infinity'::DOUBLE
), placed AS (
    SELECT *, '5min' AS span, time_bucket(INTERVAL 5 MINUTE, trade_timestamp) AS candle_start FROM bars
    UNION ALL SELECT *, '1hour', date_trunc('hour', trade_timestamp) FROM bars
    UNION ALL SELECT *, '1day', date_trunc('day', trade_timestamp)::TIMESTAMP FROM bars
)
SELECT ticker, span, candle_start, arg_min(open_price, trade_timestamp) AS open_price, max(high_price) AS high_price,
       min(low_price) AS low_price, arg_max(close_price, trade_timestamp) AS close_price,
       sum(volume)::BIGINT AS volume, count(*) AS bars
FROM placed GROUP BY ticker, span, candle_start
"""

# The mean is rounded, since the order of a sum decides its last digits.
SECTOR_DAILY_RETURNS_SQL = f"""
WITH closes AS (
    SELECT company_pk, trade_timestamp::DATE AS trade_date, arg_max(close_price, trade_timestamp) AS close
    FROM ({FACT_STOCK_PRICES_SQL}) AS fact
    WHERE company_pk IS NOT NULL AND trade_timestamp IS NOT NULL
      AND close_price <> 0 AND abs(close_price) < 'infinity'::DOUBLE
    GROUP BY ALL
), changes AS (
    SELECT *, lag(close) OVER (PARTITION BY company_pk ORDER BY trade_date) AS before FROM closes
)
SELECT lower(trim(sector)) AS sector, trade_date, count(*) AS companies, round(avg(close / before - 1), 9) AS mean_change,
       count(*) FILTER (WHERE close > before) AS gainers, count(*) FILTER (WHERE close < before) AS losers
FROM changes JOIN ({DIM_COMPANY_SQL}) AS dim USING (company_pk)
WHERE before IS NOT NULL GROUP BY ALL
"""

COMPANY_HISTORY_SQL = f"""
WITH versions AS (
    SELECT *, concat_ws('|', to_json(company_name), to_json(sector), to_json(industry), to_json(currency), to_json(website)) AS profile
    FROM ({COMPANY_VERSIONS_SQL}) AS parsed
    QUALIFY row_number() OVER (PARTITION BY ticker, ingestion_time ORDER BY version_time DESC NULLS LAST, content_md5 DESC) = 1
), starts AS (
    SELECT *, profile IS DISTINCT FROM lag(profile) OVER (PARTITION BY ticker ORDER BY ingestion_time) AS started FROM versions
), numbered AS (
    SELECT *, count(*) FILTER (WHERE started) OVER (PARTITION BY ticker ORDER BY ingestion_time) AS period FROM starts
), closed AS (
    SELECT *, last_value(market_cap) OVER (PARTITION BY ticker, period ORDER BY ingestion_time
                                           ROWS BETWEEN UNBOUNDED PRECEDING AND UNBOUNDED FOLLOWING) AS last_cap
    FROM numbered
)
SELECT md5(coalesce(ticker, '{schemas.NULL_KEY_PART}')) AS company_pk, ticker, company_name, sector, industry,
       last_cap AS market_cap, currency, website, ingestion_time AS valid_from,
       lead(ingestion_time) OVER (PARTITION BY ticker ORDER BY ingestion_time) AS valid_to
FROM closed WHERE started
"""

POINT_IN_TIME_FACT_SQL = f"""
SELECT p.transaction_id, p.ticker, p.trade_timestamp, p.close_price, h.valid_from AS known_since,
       h.company_name, h.sector, h.industry, h.currency
FROM ({STAGED_PRICES_SQL}) AS p
LEFT JOIN ({COMPANY_HISTORY_SQL}) AS h
  ON h.ticker = p.ticker AND h.valid_from <= timezone('UTC', timezone('America/New_York', p.trade_timestamp))
 AND (h.valid_to IS NULL OR h.valid_to > timezone('UTC', timezone('America/New_York', p.trade_timestamp)))
"""
