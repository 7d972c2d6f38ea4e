"""Trading signals from the staged bars: related symbols, usual volumes, a strategy's replay."""

from __future__ import annotations

import datetime as dt
import math
from collections.abc import Sequence

import numpy as np
import pandas as pd
from pyspark.sql import Column, DataFrame, Window, functions as F

from tickstar.operators.series import priced

# Symbols compared in one task: two blocks of this size.
SYMBOL_BLOCK = 512
# Bars of one symbol replayed in one task.
BAR_BLOCK = 4096
# Volumes are compared in steps of a hundredth of their logarithm.
LOG_STEPS = 100


def hourly_returns(candles: DataFrame) -> DataFrame:
    """``ticker, hour, change``: each hourly candle's close against that of the hour before on the same date.

    ``hour`` counts the wall clock's hours since 1970. Candles without one an hour earlier are left out.
    """
    date = F.to_date("candle_start")
    hourly = candles.where("span = '1hour'").select(
        "ticker", date.alias("date"), (F.datediff(date, F.lit("1970-01-01")) * 24 + F.hour("candle_start")).alias("hour"), "close_price")
    by_hour = Window.partitionBy("ticker", "date").orderBy("hour")
    before = hourly.withColumns({"hour_before": F.lag("hour").over(by_hour), "close_before": F.lag("close_price").over(by_hour)})
    return before.where("hour_before = hour - 1").select("ticker", "hour", (F.col("close_price") / F.col("close_before") - 1).alias("change"))


def _correlations(x: np.ndarray, y: np.ndarray, least_hours: int) -> tuple[np.ndarray, np.ndarray]:
    """Pearson's coefficient of every row of x with every row of y over the hours known to both, and their number.

    Unknown hours are NaN. The coefficient is -inf for too few hours or if one row is constant there.
    """
    def parts(rows: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        # A coefficient does not change with a shift; values around 0 keep the sums exact.
        return (~np.isnan(rows)).astype(float), np.nan_to_num(rows - np.nanmean(rows, axis=1, keepdims=True))

    (known_x, dx), (known_y, dy) = parts(x), parts(y)
    hours = known_x @ known_y.T
    sum_x, sum_y = dx @ known_y.T, known_x @ dy.T
    square_x, square_y = hours * (dx**2 @ known_y.T), hours * (known_x @ (dy**2).T)
    spread_x, spread_y = square_x - sum_x**2, square_y - sum_y**2
    # Where little is left of the sums, rounding may decide: those few pairs are computed one by one.
    enough = hours >= least_hours
    unsure = enough & ((spread_x <= square_x / 1000) | (spread_y <= square_y / 1000))
    with np.errstate(all="ignore"):
        found = np.where(enough & ~unsure, (hours * (dx @ dy.T) - sum_x * sum_y) / np.sqrt(spread_x * spread_y), -np.inf)
    for i, j in np.argwhere(unsure):
        both = ~np.isnan(x[i]) & ~np.isnan(y[j])
        a, b = x[i, both], y[j, both]
        if np.ptp(a) > 0 and np.ptp(b) > 0:
            a, b = a - a.mean(), b - b.mean()
            found[i, j] = (a @ b) / math.sqrt((a @ a) * (b @ b))
    return np.where(np.isfinite(found), np.round(np.clip(found, -1, 1), 9), -np.inf), hours.astype(np.int64)


def correlated_symbols(candles: DataFrame, peers: int = 5, least_hours: int = 20, block: int = SYMBOL_BLOCK) -> DataFrame:
    """For every symbol the ``peers`` others whose hourly returns correlate most with its own.

    Two symbols are compared over the hours in which both have a return, ``least_hours`` or
    more, unless one's returns are all equal there. Of equal coefficients, rounded to nine
    decimals, the symbol first by code point ranks first. Every pair of symbols is compared,
    as matrices of ``block`` symbols each; a pair of blocks passes on only its best peers.
    """
    lines = (hourly_returns(candles).groupBy("ticker").agg(F.collect_list("hour").alias("hours"), F.collect_list("change").alias("changes"))
             .where((F.size("hours") >= least_hours) & (F.array_min("changes") < F.array_max("changes"))).checkpoint())
    blocks = max(1, math.ceil(lines.count() / block))
    own, other = F.pmod(F.xxhash64("ticker"), F.lit(blocks)), F.explode(F.sequence(F.lit(0), F.lit(blocks - 1)))
    dealt = lines.withColumn("own", own).withColumn("other", other).select(
        "*", F.least("own", "other").alias("one"), F.greatest("own", "other").alias("two"))

    def compare(key: tuple, group: pd.DataFrame) -> pd.DataFrame:
        group = group.sort_values("ticker", ignore_index=True)
        calendar = np.unique(np.concatenate(group["hours"].to_list()))
        returns = np.full((len(group), len(calendar)), np.nan)
        for row, (hours, changes) in enumerate(zip(group["hours"], group["changes"], strict=True)):
            returns[row, np.searchsorted(calendar, hours)] = changes
        tickers, sides = group["ticker"].to_numpy(), [np.flatnonzero(group["own"] == k) for k in key]
        found, hours = _correlations(returns[sides[0]], returns[sides[1]], least_hours)
        if key[0] == key[1]:
            found = np.maximum(found, found.T)
            np.fill_diagonal(found, -np.inf)
        views = [(*sides, found, hours)] if key[0] == key[1] else [(*sides, found, hours), (*sides[::-1], found.T, hours.T)]
        best = []
        for rows, columns, found, hours in views:
            # Columns are in the tickers' order, which a stable sort keeps among equals.
            top = np.argsort(-found, axis=1, kind="stable")[:, :peers]
            at, rank = np.nonzero(np.isfinite(np.take_along_axis(found, top, axis=1)))
            to = top[at, rank]
            best.append(pd.DataFrame({"ticker": tickers[rows[at]], "peer": tickers[columns[to]],
                                      "correlation": found[at, to], "hours": hours[at, to]}))
        return pd.concat(best)

    best = dealt.groupBy("one", "two").applyInPandas(compare, "ticker string, peer string, correlation double, hours bigint")
    rank = F.row_number().over(Window.partitionBy("ticker").orderBy(F.desc("correlation"), "peer"))
    return best.withColumn("rank", rank).where(F.col("rank") <= peers).select("ticker", "rank", "peer", "correlation", "hours")


def _median_step(counts: DataFrame, keys: Sequence[str | Column], name: str) -> DataFrame:
    """Per key the (lower) median of ``step``, each counted ``n`` times."""
    so_far = F.sum("n").over(Window.partitionBy(*keys).orderBy("step"))
    steps = counts.groupBy(*keys, "step").agg(F.sum("n").alias("n"))
    placed = steps.withColumns({"so_far": so_far, "total": F.sum("n").over(Window.partitionBy(*keys))})
    return placed.where("2 * so_far >= total").groupBy(*keys).agg(F.min("step").alias(name))


def volume_forecast(staged: DataFrame, day: dt.date) -> DataFrame:
    """The bars of ``day`` with the volume that their symbol and time of day usually have, and their ratio to it.

    Learned from the bars of earlier days: a symbol's median volume, times what bars of that
    half-hour usually have of it. Symbols without earlier bars are taken for a median bar of all
    symbols; without any earlier bars, 1 is expected. Bars without a ticker, a time or a volume
    are left out. Volumes are counted by logarithm, so a busy symbol needs little memory.
    """
    bars = staged.where("ticker IS NOT NULL AND trade_timestamp IS NOT NULL AND volume > 0").withColumns({
        "half_hour": F.hour("trade_timestamp") * 2 + F.floor(F.minute("trade_timestamp") / 30),
        "step": F.round(F.log("volume") * LOG_STEPS).cast("int")})
    date = F.to_date("trade_timestamp")
    counts = bars.where(date < F.lit(day)).groupBy("ticker", "half_hour", "step").agg(F.count(F.lit(1)).alias("n")).checkpoint()
    usual = _median_step(counts, ["ticker"], "usual")
    around = counts.join(usual, "ticker").select("half_hour", (F.col("step") - F.col("usual")).alias("step"), "n")
    by_time = _median_step(around, ["half_hour"], "shift")  # 48 rows at most
    overall = _median_step(counts.withColumn("all", F.lit(True)), ["all"], "usual").first()
    steps = F.coalesce("usual", F.lit(overall.usual if overall else 0)) + F.coalesce("shift", F.lit(0))
    return (bars.where(date == F.lit(day)).join(usual, "ticker", "left").join(F.broadcast(by_time), "half_hour", "left")
            .withColumn("expected_volume", F.exp(steps / LOG_STEPS))
            .select("transaction_id", "ticker", "trade_timestamp", "volume", "expected_volume",
                    (F.col("volume") / F.col("expected_volume")).alias("surprise")))


def strategy_backtest(staged: DataFrame, short: int = 5, long: int = 20, block: int = BAR_BLOCK) -> DataFrame:
    """A moving-average strategy replayed per symbol, beside simply holding the symbol.

    From a symbol's ``long``-th bar on, each bar but the last decides whether the symbol is held
    until the next one: if the mean close of the latest ``short`` bars exceeds that of the latest
    ``long`` by more than a billionth. Symbols with ``long`` bars or fewer are left out, and so are
    bars without a positive, finite close. Bars are numbered per symbol and replayed in blocks, each
    with the bars before it that its means need, so that a busy symbol is spread over many tasks.
    """
    bars = priced(staged)
    days = bars.groupBy("ticker", "day").agg(F.count(F.lit(1)).alias("bars"))
    earlier = F.sum("bars").over(Window.partitionBy("ticker").orderBy("day").rowsBetween(Window.unboundedPreceding, -1))
    days = days.select("ticker", "day", F.coalesce(earlier, F.lit(0)).alias("earlier"))
    within_day = F.row_number().over(Window.partitionBy("ticker", "day").orderBy("at"))
    numbered = bars.withColumn("within_day", within_day).join(days, ["ticker", "day"]).select(
        "ticker", "price", (F.col("earlier") + F.col("within_day")).alias("n"))
    # A bar is also needed by the decision before it and by the next ``long`` ones.
    dealt = numbered.withColumn("block", F.explode(F.expr(f"sequence((n - 1) div {block}, (n + {long}) div {block})")))
    in_order = Window.partitionBy("ticker", "block").orderBy("n")

    def mean(count: int) -> Column:
        return F.avg("price").over(in_order.rowsBetween(1 - count, 0))

    decided = dealt.withColumns({"following": F.lead("price").over(in_order),
                                 "held": (F.col("n") >= long) & (mean(short) > mean(long) * (1 + 1e-9))})
    decided = decided.withColumn("held_before", F.coalesce(F.lag("held").over(in_order), F.lit(False)))
    decided = decided.where(f"n div {block} = block AND n >= {long}")
    decides, growth = F.col("following").isNotNull(), F.col("following") / F.col("price")
    totals = decided.groupBy("ticker").agg(
        F.count_if(decides).alias("decisions"), F.count_if(decides & F.col("held") & ~F.col("held_before")).alias("entries"),
        F.product(F.when(decides & F.col("held"), growth).otherwise(1.0)).alias("strategy_growth"),
        (F.max_by("price", "n") / F.min_by("price", "n")).alias("hold_growth"))
    return totals.where("decisions > 0")
