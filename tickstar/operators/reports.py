"""Operational reports over the raw logs and the star schema.

All are grouped aggregations that combine map-side before their shuffle, so a
symbol holding a large share of the rows costs one partial row per task, not
one oversized group.
"""

from __future__ import annotations

import datetime as dt
from functools import reduce

from pyspark.sql import DataFrame, Window, functions as F

from tickstar.functions import json_field, nested_object_keys, object_keys, wall_clock
from tickstar.operators.parse import CONTENT_MD5, VERSION_TIME
from tickstar.schemas import BAR_MEASURES, SESSION_MINUTES

_SESSION_START_S = 9 * 3600 + 30 * 60
_SESSION_END_S = 16 * 3600


def bar_gap_report(staged: DataFrame) -> DataFrame:
    """Per (ticker, trade date): session minutes with a staged bar and without.

    Bars whose wall clock is from 09:30:00 up to 16:00:00 count as in session;
    the date's other bars count as outside. Rows with a NULL ticker or bar
    time are ignored.
    """
    ts = F.col("trade_timestamp")
    second_of_day = F.hour(ts) * 3600 + F.minute(ts) * 60 + F.second(ts)
    in_session = (second_of_day >= _SESSION_START_S) & (second_of_day < _SESSION_END_S)
    return (staged.where(F.col("ticker").isNotNull() & ts.isNotNull())
            .groupBy("ticker", F.to_date(ts).alias("trade_date"))
            .agg(F.count_if(in_session).alias("in_session"),
                 F.count_if(~in_session).alias("outside_session"))
            .select("ticker", "trade_date", "in_session",
                    (F.lit(SESSION_MINUTES) - F.col("in_session")).cast("bigint").alias("missing_minutes"),
                    "outside_session"))


def _priced(staged: DataFrame) -> DataFrame:
    """Staged bars with a symbol, a time and a price."""
    return staged.where("ticker IS NOT NULL AND trade_timestamp IS NOT NULL AND close_price != 0")


def intraday_vwap(staged: DataFrame) -> DataFrame:
    """Per (ticker, trade date): bars, volume and the volume-weighted average close.

    Bars without a price and infinite closes are left out. The average is NULL on a
    day without volume.
    """
    close, volume = F.col("close_price"), F.sum("volume")
    return (_priced(staged).where(F.abs(close) < float("inf"))
            .groupBy("ticker", F.to_date("trade_timestamp").alias("trade_date"))
            .agg(F.count(F.lit(1)).alias("bars"), volume.alias("volume"),
                 F.try_divide(F.sum(close * F.col("volume")), volume.cast("double")).alias("vwap")))


def bar_outlier_report(staged: DataFrame, recent: int = 20, multiple: float = 1.5) -> DataFrame:
    """Bars whose close differs from the previous one by over ``multiple`` times the recent range.

    The range is that of the ``recent`` nearest earlier finite closes of the symbol; bars
    with fewer are not judged. An infinite close is always a jump. Only earlier bars
    count, so a verdict never changes with later ones.
    """
    finite = F.abs("close_price") < float("inf")
    own = Window.partitionBy("ticker", "finite").orderBy("trade_timestamp").rowsBetween(1 - recent, 0)
    earlier = Window.partitionBy("ticker").orderBy("trade_timestamp").rowsBetween(Window.unboundedPreceding, -1)
    upto = F.struct(F.count("close_price").over(own).alias("n"), F.col("close_price").alias("previous_close"),
                    (F.max("close_price").over(own) - F.min("close_price").over(own)).alias("recent_range"))
    judged = (_priced(staged).withColumn("finite", finite).withColumn("upto", F.when(F.col("finite"), upto))
              .withColumn("recent", F.last("upto", ignorenulls=True).over(earlier)))
    jump = F.abs(F.col("close_price") - F.col("recent.previous_close"))
    return (judged.where((F.col("recent.n") == recent) & (jump > multiple * F.col("recent.recent_range")))
            .select("transaction_id", "ticker", "trade_timestamp", "close_price", "recent.previous_close", "recent.recent_range"))


def stale_profile_report(raw_companies: DataFrame, watchlist: DataFrame, day: dt.date) -> DataFrame:
    """Per listed symbol: its last profile load up to ``day`` (UTC) and the days since.

    Both are NULL for a symbol that was never loaded.
    """
    end = dt.datetime.combine(day + dt.timedelta(days=1), dt.time(), dt.timezone.utc)
    loads = (raw_companies.where(F.col("ingestion_time") < F.lit(end))
             .groupBy(json_field("record_content", "ticker").alias("ticker")).agg(F.max("ingestion_time").alias("last_load")))
    days = F.date_diff(F.lit(day), F.to_date(wall_clock("last_load", "UTC")))
    return watchlist.select("ticker").distinct().join(loads, "ticker", "left").withColumn("days_since", days)


def json_key_inventory(raw_prices: DataFrame, raw_companies: DataFrame) -> DataFrame:
    """How many raw rows carry each JSON key: tick keys and profile ``raw_data`` keys.

    Keys are exact text; a key repeated inside one object counts once for it.
    """
    def count_keys(raw: DataFrame, source: str, keys) -> DataFrame:
        return (raw.select(F.explode(keys).alias("key_name"))
                .groupBy("key_name").agg(F.count(F.lit(1)).alias("rows"))
                .select(F.lit(source).alias("source"), "key_name", "rows"))

    return count_keys(raw_prices, "prices", object_keys("record_content")).unionByName(
        count_keys(raw_companies, "companies", nested_object_keys("record_content", "raw_data")))


def latest_close_per_company(fact: DataFrame, dim: DataFrame) -> DataFrame:
    """Each company's staged close with the greatest bar time."""
    latest = (fact.where(F.col("company_pk").isNotNull() & F.col("trade_timestamp").isNotNull())
              .groupBy("company_pk")
              .agg(F.max_by(F.struct("trade_timestamp", "close_price"), "trade_timestamp").alias("last")))
    return (dim.select("company_pk", "ticker", "company_name")
            .join(latest, "company_pk")
            .select("company_pk", "ticker", "company_name", "last.trade_timestamp", "last.close_price"))


def live_prices(messages: DataFrame, raw: DataFrame) -> DataFrame:
    """Per ticker: the latest bar in the raw price log, and its messages in topic and log."""
    tick = F.from_json("record_content", "ticker string, event_time string, Open double, High double, Low double, Close double, Volume double")
    bar = F.struct(F.col("t.event_time").cast("timestamp").alias("bar_time"), *(F.col(f"t.{m}").alias(m) for m in BAR_MEASURES))
    loaded = (raw.select(tick.alias("t")).groupBy("t.ticker")
              .agg(F.max_by(bar, bar["bar_time"]).alias("bar"), F.count(F.lit(1)).alias("loaded")))
    published = messages.groupBy(json_field("value", "ticker").alias("ticker")).agg(F.count(F.lit(1)).alias("published"))
    return published.join(loaded, "ticker").select("ticker", "bar.*", "published", "loaded")


def zeroed_bar_audit(versions: DataFrame) -> DataFrame:
    """Bars whose winning version has a zero close although another version had a price.

    ``versions`` are parsed ticks with their ordering columns. One grouped pass
    finds, per bar, the version count, the winner and the latest version whose
    close is not zero, in the order the staged table uses.
    """
    order = F.struct("ingestion_time", VERSION_TIME, CONTENT_MD5)
    good = F.col("close_price") != 0
    per_bar = versions.groupBy("transaction_id").agg(
        F.count(F.lit(1)).alias("versions"),
        F.max_by(F.struct("ticker", "trade_timestamp", "close_price"), order).alias("winner"),
        F.max_by(F.struct(F.col("close_price").alias("close"), F.col("ingestion_time").alias("at")),
                 F.when(good, order)).alias("last_good"))
    return (per_bar.where((F.col("winner.close_price") == 0) & F.col("last_good").isNotNull())
            .select("transaction_id", "winner.ticker", "winner.trade_timestamp", "versions",
                    F.col("last_good.close").alias("last_good_close"),
                    F.col("last_good.at").alias("last_good_ingestion_time")))


def unknown_ticker_report(fact: DataFrame) -> DataFrame:
    """Fact rows without a company key, per ticker (NULL is one group)."""
    ts = F.col("trade_timestamp")
    return (fact.where(F.col("company_pk").isNull()).groupBy("ticker")
            .agg(F.count(F.lit(1)).alias("bars"), F.min(ts).alias("first_trade"),
                 F.max(ts).alias("last_trade")))


def approx_distinct_bars_per_ticker(parsed: DataFrame, rsd: float = 0.01) -> DataFrame:
    """HyperLogLog++ estimate of distinct bar times per non-null ticker.

    Sketches are built per task and merged, so the shuffle carries one small
    sketch per ticker per task. ``rsd`` 0.01 keeps estimates well within 5%.
    """
    return (parsed.where(F.col("ticker").isNotNull()).groupBy("ticker")
            .agg(F.approx_count_distinct("trade_timestamp", rsd).cast("double").alias("bars_estimate")))


def bar_sketches(parsed: DataFrame) -> DataFrame:
    """One small sketch of the bar times loaded per symbol and UTC load date, to be stored.

    Sketches merge, so counts over many dates need no second look at the raw log.
    """
    load_date = F.to_date(F.convert_timezone(None, F.lit("UTC"), F.col("ingestion_time")))
    return (parsed.where("ticker IS NOT NULL").groupBy(load_date.alias("load_date"), "ticker")
            .agg(F.hll_sketch_agg(F.col("trade_timestamp").cast("string"), 14).alias("bars")))


def distinct_bars_in_range(sketches: DataFrame, first: dt.date, last: dt.date) -> DataFrame:
    """Estimated distinct bars per symbol among the messages loaded from ``first`` to ``last``, both included.

    A bar loaded on several of the dates counts once. Estimates are within 3 % in nearly all cases.
    """
    merged = F.hll_sketch_estimate(F.hll_union_agg("bars"))
    return sketches.where(F.col("load_date").between(first, last)).groupBy("ticker").agg(merged.alias("bars_estimate"))


def approx_version_quantiles(parsed: DataFrame, quantiles: tuple[float, ...] = (0.5, 0.9, 0.99),
                             accuracy: int = 10_000) -> DataFrame:
    """Approximate quantiles of versions per bar key, with the exact maximum.

    ``percentile_approx`` with ``accuracy`` 10,000 has a rank error of at most
    1/10,000 of the keys, well inside 1%.
    """
    counts = parsed.groupBy("transaction_id").agg(F.count(F.lit(1)).alias("c"))
    summary = counts.agg(
        F.percentile_approx("c", list(quantiles), accuracy).alias("values"),
        F.max("c").alias("max_versions"))
    qs = F.array(*[F.lit(float(q)) for q in quantiles])
    return (summary.select(F.explode(F.arrays_zip(qs.alias("quantile"), F.col("values").alias("versions"))).alias("q"),
                           "max_versions")
            .select(F.col("q.quantile").alias("quantile"), F.col("q.versions").cast("bigint").alias("versions"),
                    F.col("max_versions").cast("bigint").alias("max_versions")))


def reconcile(left: DataFrame, right: DataFrame, key: str,
              left_name: str = "incremental", right_name: str = "full") -> DataFrame:
    """Keys on one side only, or on both with any column differing (NULL equals NULL)."""
    cols = [c for c in left.columns if c != key]
    l = left.select(F.col(key).alias("_k"), F.lit(True).alias("_l"), *[F.col(c).alias(f"l_{c}") for c in cols])
    r = right.select(F.col(key).alias("_k"), F.lit(True).alias("_r"), *[F.col(c).alias(f"r_{c}") for c in cols])
    both = l.join(r, "_k", "full_outer")
    same = reduce(lambda a, b: a & b, [F.col(f"l_{c}").eqNullSafe(F.col(f"r_{c}")) for c in cols])
    side = (F.when(F.col("_r").isNull(), F.lit(f"{left_name}_only"))
            .when(F.col("_l").isNull(), F.lit(f"{right_name}_only"))
            .when(~same, F.lit("different")))
    return both.select(F.col("_k").alias(key), side.alias("side")).where(F.col("side").isNotNull())


def _over_models(select: str) -> str:
    from tickstar.plans.models import DIM_COMPANY_SQL, FACT_STOCK_PRICES_SQL, STAGED_PRICES_SQL
    return (f"WITH staged AS ({STAGED_PRICES_SQL}), dim AS ({DIM_COMPANY_SQL}), "
            f"fact AS ({FACT_STOCK_PRICES_SQL}) {select}")


# Reference SQL (DuckDB, over views of the raw logs) for the exact reports,
# used by the tests as an independent statement of them.
BAR_GAP_REPORT_SQL = _over_models("""
SELECT ticker, CAST(trade_timestamp AS DATE) AS trade_date,
       count(*) FILTER (WHERE CAST(trade_timestamp AS TIME) >= TIME '09:30:00'
                          AND CAST(trade_timestamp AS TIME) < TIME '16:00:00') AS in_session,
       390 - count(*) FILTER (WHERE CAST(trade_timestamp AS TIME) >= TIME '09:30:00'
                                AND CAST(trade_timestamp AS TIME) < TIME '16:00:00') AS missing_minutes,
       count(*) FILTER (WHERE NOT (CAST(trade_timestamp AS TIME) >= TIME '09:30:00'
                                   AND CAST(trade_timestamp AS TIME) < TIME '16:00:00')) AS outside_session
FROM staged
WHERE ticker IS NOT NULL AND trade_timestamp IS NOT NULL
GROUP BY ticker, CAST(trade_timestamp AS DATE)
""")

UNKNOWN_TICKER_REPORT_SQL = _over_models("""
SELECT ticker, count(*) AS bars, min(trade_timestamp) AS first_trade, max(trade_timestamp) AS last_trade
FROM fact WHERE company_pk IS NULL GROUP BY ticker
""")

LATEST_CLOSE_PER_COMPANY_SQL = _over_models("""
SELECT d.company_pk, d.ticker, d.company_name, f.trade_timestamp, f.close_price
FROM dim AS d
JOIN fact AS f ON f.company_pk = d.company_pk
WHERE f.trade_timestamp IS NOT NULL
QUALIFY row_number() OVER (PARTITION BY d.company_pk ORDER BY f.trade_timestamp DESC) = 1
""")


def _over_versions(select: str) -> str:
    from tickstar.operators.parse import PRICE_VERSIONS_SQL
    return f"WITH versions AS ({PRICE_VERSIONS_SQL}) {select}"


ZEROED_BARS_SQL = _over_versions("""
, ranked AS (
    SELECT *, row_number() OVER w AS rn, count(*) OVER (PARTITION BY transaction_id) AS n_versions
    FROM versions
    WINDOW w AS (PARTITION BY transaction_id
                 ORDER BY ingestion_time DESC, version_time DESC NULLS LAST, content_md5 DESC)
), good AS (
    SELECT transaction_id, close_price, ingestion_time,
           row_number() OVER (PARTITION BY transaction_id
                              ORDER BY ingestion_time DESC, version_time DESC NULLS LAST, content_md5 DESC) AS g
    FROM versions WHERE close_price <> 0
)
SELECT r.transaction_id, r.ticker, r.trade_timestamp, r.n_versions AS versions,
       g.close_price AS last_good_close, g.ingestion_time AS last_good_ingestion_time
FROM ranked AS r JOIN good AS g ON g.transaction_id = r.transaction_id AND g.g = 1
WHERE r.rn = 1 AND r.close_price = 0
""")

JSON_KEY_COUNTS_SQL = """
SELECT 'prices' AS source, k AS key_name, count(*) AS "rows"
FROM (SELECT unnest(list_distinct(json_keys(record_content))) AS k FROM price_json)
GROUP BY k
UNION ALL
SELECT 'companies' AS source, k AS key_name, count(*) AS "rows"
FROM (SELECT unnest(list_distinct(json_keys(record_content, '$.raw_data'))) AS k FROM company_json
      WHERE json_type(record_content, '$.raw_data') = 'OBJECT')
GROUP BY k
"""
