"""Shared test helpers."""

from __future__ import annotations

import datetime as dt
import math

from pyspark.sql import DataFrame

UTC = dt.timezone.utc


def rows(df: DataFrame, cols: list[str] | None = None) -> list[dict]:
    cols = cols or df.columns
    return [r.asDict() for r in df.select(*cols).collect()]


def _norm(v):
    if isinstance(v, float) and math.isnan(v):
        return "NaN"
    return v


def as_set(records: list[dict], cols: list[str]) -> set[tuple]:
    return {tuple(_norm(r[c]) for c in cols) for r in records}


def as_multiset(records: list[dict], cols: list[str]) -> dict[tuple, int]:
    out: dict[tuple, int] = {}
    for r in records:
        t = tuple(_norm(r[c]) for c in cols)
        out[t] = out.get(t, 0) + 1
    return out


def raw_frame(spark, lines: list[tuple[str, str]]) -> DataFrame:
    """A raw log from ``(ingestion_time ISO text in UTC, record_content)`` pairs."""
    data = [(rc, dt.datetime.fromisoformat(t).replace(tzinfo=UTC)) for t, rc in lines]
    return spark.createDataFrame(data, "record_content string, ingestion_time timestamp")
