"""Deterministic surrogate keys."""

from __future__ import annotations

from pyspark.sql import Column, functions as F, types as T

from tickstar.functions.json import _col
from tickstar.functions.time import key_timestamp_text
from tickstar.schemas import NULL_KEY_PART


def _part_text(c: Column, dtype: T.DataType | None) -> Column:
    if isinstance(dtype, (T.TimestampNTZType, T.TimestampType)):
        return key_timestamp_text(c)
    if isinstance(dtype, T.StringType):
        return c
    return c.cast("string")


def surrogate_key(*cols: Column | str, types: list[T.DataType] | None = None) -> Column:
    """Lowercase hex MD5 of the parts as text, joined by ``-``.

    A NULL part is replaced by a fixed placeholder, so the key is never NULL.
    Timestamps are rendered ``yyyy-MM-dd HH:mm:ss.SSS``. Pass ``types`` for
    parts that are not string columns; timestamp parts must be declared so.
    """
    types = types or [T.StringType()] * len(cols)
    parts = [F.coalesce(_part_text(_col(c), t), F.lit(NULL_KEY_PART)) for c, t in zip(cols, types)]
    return F.md5(F.concat_ws("-", *parts))


def bar_key(ticker: Column | str = "ticker", trade_timestamp: Column | str = "trade_timestamp") -> Column:
    """Key of a bar: (ticker, bar time on the exchange wall clock)."""
    return surrogate_key(ticker, trade_timestamp, types=[T.StringType(), T.TimestampNTZType()])


def company_key(ticker: Column | str = "ticker") -> Column:
    """Key of a company: its ticker."""
    return surrogate_key(ticker)
