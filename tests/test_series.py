"""Price series, feed delays and profile attributes, compared with plain Python."""

from __future__ import annotations

import datetime as dt
import json
import math
from collections import defaultdict
from zoneinfo import ZoneInfo

import pytest
from helpers import UTC
from tickstar import jobs
from tickstar.operators import profiles, series
from tickstar.plans import models
from tickstar.sources.tables import read_table

OPEN, CLOSE = dt.time(9, 30), dt.time(16)
STAGED = "ticker string, trade_timestamp timestamp_ntz, close_price double"


@pytest.fixture(scope="module")
def closes(spark, odd_dir):
    staged = models.stg_stock_prices(read_table(spark, odd_dir, "price_json")).collect()
    return [(r.ticker, r.trade_timestamp, r.close_price) for r in staged]


def by_ticker(bars):
    out = defaultdict(list)
    for ticker, at, price in sorted((b for b in bars if None not in b), key=lambda b: b[:2]):
        if 0 < price < math.inf:
            out[ticker].append((at, price))
    return out


def drawdowns(bars):
    want = set()
    for ticker, line in by_ticker(bars).items():
        best = (0.0, None, None, None, None)
        peak = line[0]
        for at, price in line:
            if price >= peak[1]:
                peak = at, price
            elif 1 - price / peak[1] > best[0]:
                best = 1 - price / peak[1], *peak, at, price
        want.add((ticker, *best[1:], best[0]))
    return want


def test_drawdowns_match_brute_force(spark, odd_dir, closes):
    assert set(map(tuple, jobs.price_drawdowns_job(spark, odd_dir).collect())) == drawdowns(closes)


def test_drawdowns_with_ties_and_without_falls(spark):
    def line(ticker, *prices):
        return [(ticker, dt.datetime(2026, 3, 2 + n // 3, 10, n), float(p)) for n, p in enumerate(prices)]

    bars = [*line("TIE", 8, 8, 4, 2, 4, 1, 8, 1), *line("UP", 1, 2, 2, 3), *line("ONE", 5), *line("ODD", 0, 4, math.inf, 3), (None, dt.datetime(2026, 3, 2), 1.0)]
    got = series.price_drawdowns(spark.createDataFrame(bars, STAGED)).collect()
    assert set(map(tuple, got)) == drawdowns(bars) and len(got) == 4


def filled(bars):
    lines = {t: [b for b in line if OPEN <= b[0].time() < CLOSE] for t, line in by_ticker(bars).items()}
    days = sorted({at.date() for line in lines.values() for at, _ in line})
    want = {}
    for ticker, line in lines.items():
        price, rest = None, list(line)
        for day in days if line else ():
            for n in range(390):
                minute, traded = dt.datetime.combine(day, OPEN) + dt.timedelta(minutes=n), False
                while rest and rest[0][0] < minute + dt.timedelta(minutes=1):
                    price, traded = rest.pop(0)[1], True
                want[ticker, minute] = price, traded
    return want


def test_filled_minutes_match_brute_force(spark, odd_dir, closes):
    got = jobs.filled_minute_series_job(spark, odd_dir).collect()
    want = filled(closes)
    assert {(r.ticker, r.minute): (r.close_price, r.traded) for r in got} == want and len(got) == len(want) > 0


def test_filled_minutes_of_sparse_bars(spark):
    bars = [("A", dt.datetime(2026, 3, 3, 9, 29, 59), 9.0), ("A", dt.datetime(2026, 3, 3, 9, 31, 5), 1.0), ("A", dt.datetime(2026, 3, 3, 9, 31, 50), 2.0),
            ("B", dt.datetime(2026, 3, 2, 15, 59, 59), 3.0), ("B", dt.datetime(2026, 3, 6, 16), 4.0), ("C", dt.datetime(2026, 3, 2, 12), 0.0)]
    got = series.filled_minute_series(spark.createDataFrame(bars, STAGED)).collect()
    assert {(r.ticker, r.minute): (r.close_price, r.traded) for r in got} == filled(bars) and len(got) == 4 * 390
    assert series.filled_minute_series(spark.createDataFrame([], STAGED)).count() == 0


def test_feed_delays_match_brute_force(spark, odd_dir):
    first = {}
    for r in read_table(spark, odd_dir, "price_json").collect():
        tick = json.loads(r.record_content)
        if tick.get("ticker") is not None and tick.get("event_time") is not None:
            at = dt.datetime.fromisoformat(tick["event_time"]).astimezone(UTC)
            key = tick["ticker"], at
            first[key] = min(first.get(key, r.ingestion_time), r.ingestion_time)
    hours = defaultdict(list)
    for (_, at), loaded in first.items():
        local = at.astimezone(ZoneInfo("America/New_York"))
        hours[local.date(), local.hour].append((loaded - at.replace(tzinfo=None)) / dt.timedelta(seconds=1))
    want = {}
    for key, delays in hours.items():
        delays.sort()
        want[key] = (len(delays), *(delays[math.ceil(len(delays) * share / 100) - 1] for share in (50, 95, 100)))
    got = {(r.trade_date, r.trade_hour): tuple(r)[2:] for r in jobs.feed_latency_report_job(spark, odd_dir).collect()}
    assert got.keys() == want.keys() and all(got[k] == pytest.approx(want[k]) for k in want)


def attributes(value, path=""):
    if isinstance(value, dict | list) and value:
        for key, inner in value.items() if isinstance(value, dict) else enumerate(value):
            step = f"[{key}]" if isinstance(value, list) else f".{key}" if path else key
            yield from attributes(inner, path + step)
    elif path:
        kind = {dict: "object", list: "list", str: "string", bool: "boolean", type(None): "null"}.get(type(value), "number")
        text = value if kind == "string" else str(value).lower() if kind == "boolean" else None
        yield path, kind, text, repr(float(value)) if kind == "number" else None


def check_attributes(table):
    want = {(r.ticker, *a) for r in table.collect() for a in attributes(json.loads(r.info))}
    got = [(r.ticker, r.path, r.type, r.text, None if r.number is None else repr(r.number)) for r in profiles.profile_attributes(table).collect()]
    assert set(got) == want and len(got) == len(want)


def test_profile_attributes_match_brute_force(spark, odd_dir):
    check_attributes(read_table(spark, odd_dir, "company_profiles"))
    assert jobs.profile_attributes_job(spark, odd_dir).columns == ["ticker", "path", "type", "text", "number"]


def test_attributes_of_odd_profiles(spark):
    # Made-up profiles: numbers that JSON lacks, quoted look-alikes, empty and deep values.
    texts = ['{}', '{"a": NaN, "b": -Infinity, "c": [Infinity, -1.5e3, {"d": [[], {}, [null]]}], "e": "x: NaN, \\\\"}',
             '{"k.1": {"K": "\\"NaN\\" é \\u00e9 "}, "k": -2, "t": true, "f": [false, ""], "n": 12345678901234567890123}']
    check_attributes(spark.createDataFrame([(f"T{i}", t) for i, t in enumerate(texts)], "ticker string, info string"))
    assert profiles.profile_attributes(spark.createDataFrame([], "ticker string, info string")).count() == 0
