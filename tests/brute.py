"""Plain-Python versions of the parsing and dedup rules, row by row.

Used only by the tests, on small inputs, as an independent statement of what
the Spark jobs must return.
"""

from __future__ import annotations

import datetime as dt
import decimal
import hashlib
import json
import math
import re

NULL_PART = "_dbt_utils_surrogate_key_null_"
_NUMBER = re.compile(r"^[+-]?(\d+\.?\d*|\.\d+)([eE][+-]?\d+)?$")
_SPECIAL = {"nan": math.nan, "+nan": math.nan, "-nan": math.nan, "infinity": math.inf, "+infinity": math.inf,
            "-infinity": -math.inf, "inf": math.inf, "+inf": math.inf, "-inf": -math.inf}
_EVENT = re.compile(r"^(\d{4}-\d{2}-\d{2} \d{2}:\d{2}:\d{2})([+-]\d{2}:\d{2})?$")


def text(v):
    """A JSON value as text: a string's content or a number's own text."""
    if v is None:
        return None
    if isinstance(v, str):
        return v
    if isinstance(v, bool):
        return "true" if v else "false"
    if isinstance(v, float):
        if math.isnan(v):
            return "NaN"
        if math.isinf(v):
            return "Infinity" if v > 0 else "-Infinity"
        return repr(v)
    if isinstance(v, int):
        return str(v)
    return json.dumps(v)


def to_double(t):
    if t is None:
        return None
    s = t.strip()
    if s.lower() in _SPECIAL:
        x = _SPECIAL[s.lower()]
    elif _NUMBER.match(s):
        x = float(s)
    else:
        return None
    return None if math.isnan(x) else x


def to_bigint(t):
    if t is None:
        return None
    s = t.strip()
    if not _NUMBER.match(s):
        return None
    d = decimal.Decimal(s)
    if d.adjusted() >= 19:
        return None
    n = int(d.quantize(decimal.Decimal(1), rounding=decimal.ROUND_HALF_UP,
                       context=decimal.Context(prec=60)))
    return n if -(2 ** 63) <= n < 2 ** 63 else None


def event_time(t):
    if t is None:
        return None
    m = _EVENT.match(t)
    if not m:
        raise ValueError(f"malformed event_time {t!r}")
    return dt.datetime.strptime(m.group(1), "%Y-%m-%d %H:%M:%S")


def read_time(t):
    if t is None:
        return None
    try:
        return dt.datetime.fromisoformat(t).replace(tzinfo=None)
    except ValueError:
        return None


def read_instant(t):
    """ISO text with an optional offset as a UTC instant (naive text is UTC)."""
    if t is None:
        return None
    try:
        v = dt.datetime.fromisoformat(t)
    except ValueError:
        return None
    return v.astimezone(dt.timezone.utc).replace(tzinfo=None) if v.tzinfo else v


def md5(s: str) -> str:
    return hashlib.md5(s.encode("utf-8")).hexdigest()


def bar_key(ticker, ts):
    ts_text = ts.strftime("%Y-%m-%d %H:%M:%S.%f")[:-3] if ts is not None else None
    return md5(f"{ticker if ticker is not None else NULL_PART}-{ts_text if ts_text is not None else NULL_PART}")


def company_key(ticker):
    return md5(ticker if ticker is not None else NULL_PART)


def parse_price(record_content: str, ingestion_time):
    d = json.loads(record_content)
    ticker = text(d.get("ticker"))
    ts = event_time(text(d.get("event_time")))

    def measure(name):
        x = to_double(text(d.get(name)))
        return 0.0 if x is None else x

    vol = to_bigint(text(d.get("Volume")))
    row = {
        "ticker": ticker, "close_price": measure("Close"), "open_price": measure("Open"),
        "high_price": measure("High"), "low_price": measure("Low"), "volume": 0 if vol is None else vol,
        "trade_timestamp": ts, "ingestion_time": ingestion_time, "transaction_id": bar_key(ticker, ts),
    }
    order = (ingestion_time, _nulls_first(read_time(text(d.get("processing_time")))), md5(record_content))
    return row, order


def _nulls_first(t):
    return (0, dt.datetime.min) if t is None else (1, t)


def parse_company(record_content: str, ingestion_time):
    d = json.loads(record_content)
    raw = d.get("raw_data")
    raw = raw if isinstance(raw, dict) else {}
    cap = text(raw.get("marketCap"))
    market_cap = to_bigint(cap) if cap is not None else None
    if cap is not None and market_cap is None:
        raise ValueError(f"marketCap {cap!r}")
    row = {
        "ticker": text(d.get("ticker")), "company_name": text(raw.get("longName")),
        "sector": text(raw.get("sector")), "industry": text(raw.get("industry")), "market_cap": market_cap,
        "currency": text(raw.get("currency")), "website": text(raw.get("website")),
        "ingestion_time": ingestion_time,
    }
    order = (ingestion_time, _nulls_first(read_instant(text(d.get("extracted_at")))), md5(record_content))
    return row, order


def latest(parsed, key):
    best = {}
    for row, order in parsed:
        k = row[key]
        if k not in best or order > best[k][1]:
            best[k] = (row, order)
    return [row for row, _ in best.values()]


def staged_prices(raw_rows):
    return latest([parse_price(rc, it) for rc, it in raw_rows], "transaction_id")


def staged_companies(raw_rows):
    return latest([parse_company(rc, it) for rc, it in raw_rows], "ticker")


def dim_company(staged):
    return [{"company_pk": company_key(r["ticker"]), **{k: v for k, v in r.items() if k != "ingestion_time"}}
            for r in staged]


def fact(staged_p, dim):
    pk = {r["ticker"]: r["company_pk"] for r in dim if r["ticker"] is not None}
    return [{"transaction_id": r["transaction_id"], "company_pk": pk.get(r["ticker"]),
             "ticker": r["ticker"], "close_price": r["close_price"], "trade_timestamp": r["trade_timestamp"]}
            for r in staged_p]
