"""Price series per symbol: greatest falls, gap-free minutes, and how late bars arrive.

A symbol's series is worked on in pieces of one trading day. What a day needs to know of the
days before it is one value, found from one row per day, so that a symbol with very many bars
is spread over as many tasks as it has days.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window, functions as F

from tickstar import schemas
from tickstar.functions import leaf_text, wall_clock

_BEFORE = (Window.unboundedPreceding, -1)


def priced(staged: DataFrame) -> DataFrame:
    """Bars with a ticker, a time and a positive finite close, as ``ticker, day, at, price``."""
    price = F.col("close_price")
    bars = staged.where(F.col("ticker").isNotNull() & F.col("trade_timestamp").isNotNull() & (price > 0) & (price < float("inf")))
    return bars.select("ticker", F.to_date("trade_timestamp").alias("day"), F.col("trade_timestamp").alias("at"), price.alias("price"))


def price_drawdowns(staged: DataFrame) -> DataFrame:
    """Each symbol's greatest fall from an earlier peak, as a share of the peak, with both times.

    Of equal falls the one that ends first counts, and of its peaks the latest. A symbol whose
    close never falls has a drawdown of 0 and no times.
    """
    bars = priced(staged)
    peak = F.max(F.struct("price", "at"))
    within_day = peak.over(Window.partitionBy("ticker", "day").orderBy("at").rowsBetween(Window.unboundedPreceding, 0))
    daily = bars.groupBy("ticker", "day").agg(peak.alias("high"))
    earlier = daily.select("ticker", "day", F.max("high").over(Window.partitionBy("ticker").orderBy("day").rowsBetween(*_BEFORE)).alias("earlier"))
    falls = (bars.withColumn("within_day", within_day).join(earlier, ["ticker", "day"])
             .withColumn("peak", F.greatest("within_day", "earlier")))
    # The greatest of these has the deepest fall and, among equals, the earliest end.
    fall = F.struct((1 - F.col("price") / F.col("peak.price")).alias("share"), (-F.unix_micros(F.col("at").cast("timestamp"))).alias("soonest"),
                    "peak", F.struct("price", "at").alias("trough"))
    worst = falls.groupBy("ticker").agg(F.max(fall).alias("worst"))

    def if_fallen(name: str) -> Column:
        return F.when(F.col("worst.share") > 0, F.col(f"worst.{name}"))

    return worst.select("ticker", if_fallen("peak.at").alias("peak_time"), if_fallen("peak.price").alias("peak_price"),
                        if_fallen("trough.at").alias("trough_time"), if_fallen("trough.price").alias("trough_price"),
                        F.col("worst.share").alias("drawdown"))


def filled_minute_series(staged: DataFrame) -> DataFrame:
    """A close for every symbol and session minute of every trading day, carried forward where none was traded.

    Days on which any symbol traded in the session are trading days. A symbol's minutes before
    its first bar have no price.
    """
    clock = F.date_format("at", "HH:mm:ss")
    bars = priced(staged).where((clock >= schemas.SESSION_OPEN) & (clock < schemas.SESSION_CLOSE))
    minute = F.expr("at - make_dt_interval(0, 0, 0, extract(SECOND FROM at))")
    last = F.max_by("price", "at")
    traded = bars.groupBy("ticker", "day", minute.alias("minute")).agg(last.alias("traded_price"))
    closes = bars.groupBy("ticker", "day").agg(last.alias("day_close"))
    # As many as the calendar has, whatever the data's size.
    days = sorted(r.day for r in closes.select("day").distinct().collect())
    listed = closes.select("ticker").distinct().select("ticker", F.explode(F.lit(days) if days else F.array().cast("array<date>")).alias("day"))
    carried = F.last("day_close", ignorenulls=True).over(Window.partitionBy("ticker").orderBy("day").rowsBetween(*_BEFORE))
    opening = listed.join(closes, ["ticker", "day"], "left").select("ticker", "day", carried.alias("carried"))
    opens = f"CAST(day AS timestamp_ntz) + INTERVAL '{schemas.SESSION_OPEN}' HOUR TO SECOND"
    minutes = F.expr(f"explode(sequence({opens}, {opens} + INTERVAL {schemas.SESSION_MINUTES - 1} MINUTE, INTERVAL 1 MINUTE))")
    so_far = F.last("traded_price", ignorenulls=True).over(
        Window.partitionBy("ticker", "day").orderBy("minute").rowsBetween(Window.unboundedPreceding, 0))
    return (opening.select("*", minutes.alias("minute")).join(traded, ["ticker", "day", "minute"], "left")
            .select("ticker", "minute", F.coalesce(so_far, "carried").alias("close_price"), F.col("traded_price").isNotNull().alias("traded")))


def feed_latency_report(raw: DataFrame) -> DataFrame:
    """Per trading hour, how long after its time a bar first reached the raw log: median, 95 % and longest delay.

    A bar is a ticker and an instant, however many messages carry it and whatever offset they
    write. Hours are those of the exchange clock.
    """
    tick = F.from_json("record_content", "ticker string, event_time string")
    bars = (raw.select(leaf_text(tick["ticker"]).alias("ticker"), leaf_text(tick["event_time"]).cast("timestamp").alias("at"), "ingestion_time")
            .where("ticker IS NOT NULL AND at IS NOT NULL").groupBy("ticker", "at").agg(F.min("ingestion_time").alias("loaded")))
    local = wall_clock("at", schemas.EXCHANGE_ZONE)
    delays = bars.select(F.to_date(local).alias("trade_date"), F.hour(local).alias("trade_hour"),
                         ((F.unix_micros("loaded") - F.unix_micros("at")) / 1_000_000).alias("delay"))

    def reached_by(share: float) -> Column:
        return F.expr(f"percentile_disc({share}) WITHIN GROUP (ORDER BY delay)")

    return delays.groupBy("trade_date", "trade_hour").agg(
        F.count(F.lit(1)).alias("bars"), reached_by(0.5).alias("median_seconds"), reached_by(0.95).alias("p95_seconds"),
        F.max("delay").alias("max_seconds"))
