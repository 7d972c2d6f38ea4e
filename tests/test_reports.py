"""Reports compared with brute-force versions over the odd tables."""

from __future__ import annotations

import datetime as dt
import json

import brute
from helpers import as_set, rows
from tickstar import jobs
from tickstar.operators.parse import parse_prices
from tickstar.sources.tables import read_table


def _raw(spark, data_dir, name):
    return [(r.record_content, r.ingestion_time) for r in read_table(spark, data_dir, name).collect()]


def test_bar_gap_report(spark, odd_dir):
    staged = brute.staged_prices(_raw(spark, odd_dir, "price_json"))
    groups = {}
    for r in staged:
        if r["ticker"] is None or r["trade_timestamp"] is None:
            continue
        ts = r["trade_timestamp"]
        g = groups.setdefault((r["ticker"], ts.date()), [0, 0])
        g[0 if dt.time(9, 30) <= ts.time() < dt.time(16, 0) else 1] += 1
    expected = {(t, d, a, 390 - a, b) for (t, d), (a, b) in groups.items()}
    got = as_set(rows(jobs.bar_gap_report_job(spark, odd_dir)),
                 ["ticker", "trade_date", "in_session", "missing_minutes", "outside_session"])
    assert got == expected


def test_json_key_inventory(spark, odd_dir):
    expected = {}
    for rc, _ in _raw(spark, odd_dir, "price_json"):
        for k in set(json.loads(rc)):
            expected[("prices", k)] = expected.get(("prices", k), 0) + 1
    for rc, _ in _raw(spark, odd_dir, "company_json"):
        raw = json.loads(rc).get("raw_data")
        for k in set(raw if isinstance(raw, dict) else {}):
            expected[("companies", k)] = expected.get(("companies", k), 0) + 1
    got = {(r.source, r.key_name): r.rows for r in jobs.json_key_inventory_job(spark, odd_dir).collect()}
    assert got == expected


def test_zeroed_bar_audit(spark, odd_dir):
    parsed = [brute.parse_price(rc, it) for rc, it in _raw(spark, odd_dir, "price_json")]
    by_key = {}
    for row, order in parsed:
        by_key.setdefault(row["transaction_id"], []).append((order, row))
    expected = set()
    for key, versions in by_key.items():
        winner = max(versions, key=lambda v: v[0])[1]
        good = [v for v in versions if v[1]["close_price"] != 0]
        if winner["close_price"] == 0 and good:
            last = max(good, key=lambda v: v[0])[1]
            expected.add((key, winner["ticker"], winner["trade_timestamp"], len(versions), last["close_price"],
                          last["ingestion_time"]))
    got = as_set(rows(jobs.zeroed_bar_audit_job(spark, odd_dir)),
                 ["transaction_id", "ticker", "trade_timestamp", "versions", "last_good_close",
                  "last_good_ingestion_time"])
    assert got == expected


def test_unknown_ticker_report(spark, odd_dir):
    fact = rows(jobs.fact_stock_prices_job(spark, odd_dir))
    expected = {}
    for r in fact:
        if r["company_pk"] is None:
            e = expected.setdefault(r["ticker"], [0, None, None])
            e[0] += 1
            ts = r["trade_timestamp"]
            if ts is not None:
                e[1] = ts if e[1] is None else min(e[1], ts)
                e[2] = ts if e[2] is None else max(e[2], ts)
    got = {r.ticker: [r.bars, r.first_trade, r.last_trade] for r in jobs.unknown_ticker_report_job(spark, odd_dir).collect()}
    assert got == expected


def test_approximate_reports_within_bounds(spark, odd_dir):
    parsed = [brute.parse_price(rc, it)[0] for rc, it in _raw(spark, odd_dir, "price_json")]
    distinct = {}
    for r in parsed:
        if r["ticker"] is not None:
            s = distinct.setdefault(r["ticker"], set())
            if r["trade_timestamp"] is not None:
                s.add(r["trade_timestamp"])
    est = {r.ticker: r.bars_estimate for r in jobs.approx_distinct_bars_per_ticker_job(spark, odd_dir).collect()}
    assert set(est) == set(distinct)
    for t, s in distinct.items():
        assert abs(est[t] - len(s)) <= 0.05 * len(s)
    counts = {}
    for r in parsed:
        counts[r["transaction_id"]] = counts.get(r["transaction_id"], 0) + 1
    c = sorted(counts.values())
    n = len(c)
    for r in jobs.approx_version_quantiles_job(spark, odd_dir).collect():
        below = sum(1 for x in c if x < r.versions)
        at_or_below = sum(1 for x in c if x <= r.versions)
        assert below <= (r.quantile + 0.01) * n and at_or_below >= (r.quantile - 0.01) * n
        assert r.max_versions == c[-1]


def test_latest_close_per_company(spark, odd_dir):
    fact = rows(jobs.fact_stock_prices_job(spark, odd_dir))
    best = {}
    for r in fact:
        if r["company_pk"] is not None and r["trade_timestamp"] is not None:
            if r["company_pk"] not in best or r["trade_timestamp"] > best[r["company_pk"]][0]:
                best[r["company_pk"]] = (r["trade_timestamp"], r["close_price"])
    got = {r.company_pk: (r.trade_timestamp, r.close_price)
           for r in jobs.latest_close_per_company_job(spark, odd_dir).collect()}
    assert got == best


def test_distinct_bars_of_a_range_of_load_dates(spark, sf001):
    parsed = parse_prices(read_table(spark, sf001, "price_json")).where("ticker IS NOT NULL").collect()
    for first, last in ((9, 13), (2, 13), (4, 4), (20, 21)):
        bars = {}
        for r in parsed:
            if first <= r.ingestion_time.day <= last:
                bars.setdefault(r.ticker, set()).update({r.trade_timestamp} - {None})
        got = jobs.distinct_bars_in_range_job(spark, sf001, dt.date(2026, 3, first), dt.date(2026, 3, last)).collect()
        assert {r.ticker for r in got} == set(bars) and len(got) == len(bars)
        assert all(abs(r.bars_estimate - len(bars[r.ticker])) <= 0.03 * len(bars[r.ticker]) for r in got)
