"""Alerts on listed symbols whose messages stop during the trading session.

Each symbol has a little state: since when it is quiet, and whether that was reported. A
timer goes off once the silence has lasted too long, so an alert needs no further message.
"""

from __future__ import annotations

import datetime as dt
from collections.abc import Iterator
from zoneinfo import ZoneInfo

import pandas as pd
from pyspark.sql import DataFrame, functions as F
from pyspark.sql.streaming import StreamingQuery
from pyspark.sql.streaming.state import GroupState, GroupStateTimeout

from tickstar import schemas
from tickstar.functions import json_field
from tickstar.operators.ingest import listed_symbols
from tickstar.streaming.clock import timed, without_ticks

ALERTS = "ticker string, quiet_since timestamp, alert_at timestamp"
_MICROS = 1_000_000


def session_bounds(day: dt.date) -> tuple[dt.datetime, dt.datetime]:
    """The instants at which the day's trading session opens and closes."""
    zone = ZoneInfo(schemas.EXCHANGE_ZONE)
    return tuple(dt.datetime.combine(day, dt.time.fromisoformat(clock), zone) for clock in (schemas.SESSION_OPEN, schemas.SESSION_CLOSE))


def silence_alerts(messages: DataFrame, watchlist: DataFrame, listings: DataFrame, clock: DataFrame, folder: str, checkpoint: str,
                   day: dt.date, limit: dt.timedelta = dt.timedelta(minutes=15), lateness: str = "0 seconds",
                   trigger: dict | None = None) -> StreamingQuery:
    """Start the stream that writes an alert for every silence of ``limit`` or longer.

    ``messages`` is the topic as a stream, ``watchlist`` the listed symbols, ``listings`` the
    same table as a stream, which opens each symbol's session, and ``clock`` a stream of
    times (see ``tickstar.streaming.clock``). A message counts for the symbol in its JSON text if it
    was published in the session; ``lateness`` is how much out of order messages may arrive. A
    symbol is quiet from the opening to its first message, between two messages, and from the
    last one to the close. Alerts are Parquet rows in ``folder``, each written once.
    """
    opens, closes = session_bounds(day)
    first, last, span = (round(x * _MICROS) for x in (opens.timestamp(), closes.timestamp(), limit.total_seconds()))

    def watch(key: tuple, batches: Iterator[pd.DataFrame], state: GroupState) -> Iterator[pd.DataFrame]:
        quiet_since, reported = state.get if state.exists else (first, False)
        alerts = []

        def report() -> None:
            nonlocal reported
            if not reported:
                alerts.append(quiet_since)
            reported = True

        now = state.getCurrentWatermarkMs() * 1000
        times = [] if state.hasTimedOut else sorted(t for batch in batches for t in batch["micros"].tolist())
        for time in times:
            if time - quiet_since >= span:
                report()
            if time > quiet_since:
                quiet_since, reported = time, False
        due = quiet_since + span
        if due <= last and due < now:
            report()
        state.update((quiet_since, reported))
        if due <= last and not reported:
            # Timers count milliseconds; this one goes off when no earlier message can come.
            state.setTimeoutTimestamp(max(due // 1000 + 1, now // 1000 + 1))
        if alerts:
            start = pd.to_datetime(pd.Series(alerts), unit="us", utc=True)
            yield pd.DataFrame({"ticker": key[0], "quiet_since": start, "alert_at": start + limit})

    published = F.col("published_at")
    listed = listed_symbols(watchlist).withColumnRenamed("ticker", "listed")
    heard = (messages.select("published_at", json_field("value", "ticker").alias("sender"))
             .join(listed, F.col("sender") == F.col("listed"), "left")
             .select("published_at", F.when((published >= F.lit(opens)) & (published < F.lit(closes)), F.col("listed")).alias("ticker")))
    opened = listings.where("ticker IS NOT NULL").select(F.lit(opens).alias("published_at"), "ticker")
    events = without_ticks(timed(heard.unionByName(opened), "published_at", clock, lateness), "ticker", "published_at")
    alerts = (events.select("ticker", "published_at", F.unix_micros("published_at").alias("micros")).groupBy("ticker")
              .applyInPandasWithState(watch, ALERTS, "quiet_since long, reported boolean", "append", GroupStateTimeout.EventTimeTimeout))
    return (alerts.writeStream.format("parquet").option("checkpointLocation", checkpoint)
            .trigger(**(trigger or {"processingTime": "10 seconds"})).start(folder))
