"""Related symbols, usual volumes and the strategy's replay, compared with plain Python."""

from __future__ import annotations

import datetime as dt
import math
import random
import statistics
from collections import defaultdict
from itertools import permutations

import pytest
from tickstar import jobs
from tickstar.operators import signals
from tickstar.plans import models
from tickstar.sources.tables import read_table

CANDLES = "ticker string, span string, candle_start timestamp_ntz, close_price double"
STAGED = "transaction_id string, ticker string, trade_timestamp timestamp_ntz, close_price double, volume bigint"
HOUR = dt.timedelta(hours=1)


def peers(candles, k=5, least=20):
    closes = {(t, at): price for t, span, at, price in candles if span == "1hour"}
    returns = defaultdict(dict)
    for (ticker, at), price in closes.items():
        if at.hour and (ticker, at - HOUR) in closes:
            returns[ticker][at] = price / closes[ticker, at - HOUR] - 1
    found = defaultdict(list)
    for a, b in permutations(returns, 2):
        both = sorted(returns[a].keys() & returns[b].keys())
        x, y = [returns[a][h] for h in both], [returns[b][h] for h in both]
        if len(both) >= least and len(set(x)) > 1 and len(set(y)) > 1:
            found[a].append((-round(statistics.correlation(x, y), 9), b, len(both)))
    return {(a, n + 1): (b, -c, hours) for a, best in found.items() for n, (c, b, hours) in enumerate(sorted(best)[:k])}


def check_peers(got, want):
    assert len(got) == len(want)
    for r in got:
        peer, correlation, hours = want[r.ticker, r.rank]
        assert (r.peer, r.hours) == (peer, hours) and r.correlation == pytest.approx(correlation, abs=2e-9)


def test_peers_match_brute_force(spark, sf001):
    candles = jobs.price_candles_job(spark, sf001).select("ticker", "span", "candle_start", "close_price").collect()
    want = peers(candles)
    assert want
    check_peers(jobs.correlated_symbols_job(spark, sf001).collect(), want)


@pytest.mark.parametrize("block", [3, 512])
def test_peers_with_ties_gaps_and_constant_returns(spark, block):
    pick, candles = random.Random(4), []
    for n in range(14):
        price = 100.0
        for hour in range(48):
            at = dt.datetime(2026, 3, 2 + hour // 8, 9 + hour % 8)
            # 0 to 2 are alike, 3 stands still, 4 doubles every hour, 5 moves only once.
            price *= {3: 1, 4: 2, 5: 1 + (hour == 12)}.get(n, 1 + pick.uniform(-0.01, 0.01))
            if n < 6 or pick.random() < 0.9:
                candles.append((f"T{n:02}", "1hour", at, candles[hour][3] * 2**n if n in (1, 2) else price))
    candles += [("T00", "5min", dt.datetime(2026, 3, 2, 9), 1.0), ("NEW", "1hour", dt.datetime(2026, 3, 2, 9), 1.0)]
    want = peers(candles, 4, 15)
    assert want["T00", 1][:2] == ("T01", 1.0) and want["T00", 2][:2] == ("T02", 1.0) and ("T03", 1) not in want
    check_peers(signals.correlated_symbols(spark.createDataFrame(candles, CANDLES), 4, 15, block).collect(), want)
    assert signals.correlated_symbols(spark.createDataFrame([], CANDLES)).count() == 0


def test_forecast_is_as_good_as_each_symbols_median(spark, sf01):
    day = dt.date(2026, 3, 13)
    staged = models.stg_stock_prices(read_table(spark, sf01, "price_json")).where(
        "ticker IS NOT NULL AND trade_timestamp IS NOT NULL AND volume > 0").collect()
    earlier = defaultdict(list)
    for r in staged:
        if r.trade_timestamp.date() < day:
            earlier[r.ticker].append(r.volume)
    got = jobs.volume_forecast_job(spark, sf01).collect()
    today = {r.transaction_id: (r.ticker, r.trade_timestamp, r.volume) for r in staged if r.trade_timestamp.date() == day}
    assert {r.transaction_id: (r.ticker, r.trade_timestamp, r.volume) for r in got} == today and len(got) == len(today)
    assert all(0 < r.expected_volume < math.inf and r.surprise == pytest.approx(r.volume / r.expected_volume) for r in got)
    known = [r for r in got if len(earlier[r.ticker]) >= 20]
    error = statistics.mean(abs(math.log(r.expected_volume / r.volume)) for r in known)
    plain = statistics.mean(abs(math.log(statistics.median(earlier[r.ticker]) / r.volume)) for r in known)
    assert error <= 1.1 * plain


def test_forecast_learns_symbol_and_time_and_nothing_later(spark):
    def bar(ticker, day, hour, volume):
        return f"{ticker}{day}{hour}", ticker, dt.datetime(2026, 3, day, hour), 1.0, volume

    bars = [bar(t, d, h, v * (4 if h == 9 else 1)) for t, v in (("A", 100), ("B", 10_000)) for d in (2, 3, 4) for h in (9, 10, 11, 12)]
    bars += [bar("A", 5, 9, 7), bar("B", 5, 12, 7), bar("NEW", 5, 10, 2**62), bar("A", 5, 10, 0), bar(None, 5, 10, 5)]
    forecast = lambda rows: {r.transaction_id: r.expected_volume for r in signals.volume_forecast(spark.createDataFrame(rows, STAGED), dt.date(2026, 3, 5)).collect()}
    got = forecast(bars)
    assert got == {"A59": pytest.approx(400, rel=0.02), "B512": pytest.approx(10_000, rel=0.02), "NEW510": pytest.approx(400, rel=0.02)}
    assert forecast([*reversed(bars), bar("A", 6, 9, 10**9)]) == got
    assert forecast(bars[-5:]) == {"A59": 1, "B512": 1, "NEW510": 1} and forecast([]) == {}


def backtests(bars, short=5, long=20):
    lines, want = defaultdict(list), {}
    for ticker, at, price in sorted(b for b in bars if None not in b and 0 < b[2] < math.inf):
        lines[ticker].append(price)
    for ticker, line in lines.items():
        held = [statistics.fmean(line[n - short : n]) > statistics.fmean(line[n - long : n]) * (1 + 1e-9) for n in range(long, len(line))]
        if held:
            growth = math.prod(line[n] / line[n - 1] for n, hold in zip(range(long, len(line)), held, strict=True) if hold)
            entries = sum(hold and not before for hold, before in zip(held, [False, *held], strict=False))
            want[ticker] = len(held), entries, pytest.approx(growth), pytest.approx(line[-1] / line[long - 1])
    return want


def test_backtest_matches_brute_force(spark, sf001):
    staged = models.stg_stock_prices(read_table(spark, sf001, "price_json")).collect()
    want = backtests([(r.ticker, r.trade_timestamp, r.close_price) for r in staged])
    assert want and {r.ticker: tuple(r)[1:] for r in jobs.strategy_backtest_job(spark, sf001).collect()} == want


@pytest.mark.parametrize("block", [1, 7, 4096])
def test_backtest_is_the_same_in_blocks_of_any_size(spark, block):
    pick = random.Random(1)
    bars = [(t, dt.datetime(2026, 3, 2 + n // 30, 10, n % 30), pick.uniform(9, 11)) for t, count in (("A", 100), ("B", 9), ("C", 8), ("D", 45)) for n in range(count)]
    bars += [("FLAT", dt.datetime(2026, 3, 2, 10, n), 0.1) for n in range(20)] + [("A", None, 1.0), (None, bars[0][1], 1.0), ("C", dt.datetime(2026, 3, 3), 0.0)]
    rows = spark.createDataFrame([(None, t, at, price, 1) for t, at, price in bars], STAGED)
    got = {r.ticker: tuple(r)[1:] for r in signals.strategy_backtest(rows, 3, 8, block).collect()}
    assert got == backtests(bars, 3, 8) and got.keys() == {"A", "B", "D", "FLAT"}
