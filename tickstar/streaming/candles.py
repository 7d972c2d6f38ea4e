"""Five-minute candles from the live topic, each emitted once, when it can no longer change.

A bar's messages form a session that ends when the time for late messages of its candle is over.
Until then the stream's state holds the last message of each bar; after that the bars are added up
to their candle and dropped.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame, functions as F
from pyspark.sql.streaming import StreamingQuery

from tickstar import schemas
from tickstar.functions import default_zero, leaf_text, try_double, try_integer
from tickstar.streaming.clock import timed, without_ticks

CANDLES = ("ticker string, candle_start timestamp, open_price double, high_price double, low_price double, close_price double, "
           "volume long, bars long")
PRICES = ["open_price", "high_price", "low_price", "close_price"]
_SPAN = 300


def tick_bars(messages: DataFrame) -> DataFrame:
    """Topic messages with their bar's instant, prices and volume; bad numbers become null."""
    tick = F.from_json("value", schemas.TICK_TEXT)
    text = {name: leaf_text(tick[name]) for name in schemas.TICK_TEXT.fieldNames()}
    return messages.select(
        "published_at", "topic_partition", "msg_offset", text["ticker"].alias("ticker"), text["event_time"].cast("timestamp").alias("bar_time"),
        *(try_double(text[key]).alias(name) for key, name in zip(("Open", "High", "Low", "Close"), PRICES, strict=True)),
        try_integer(text["Volume"]).cast("bigint").alias("volume"))


def last_messages(ticks: DataFrame, allowed: int) -> DataFrame:
    """The last published message of each bar, once ``allowed`` seconds have passed since its candle's start.

    Messages published later do not count. Bad numbers become 0.
    """
    start = F.expr(f"timestamp_seconds(unix_seconds(bar_time) - pmod(unix_seconds(bar_time), {_SPAN}))")
    # Microseconds left to publish. Not null without a bar time, so that Spark infers no condition
    # that would drop a clock's rows before they have moved the time on.
    left = F.coalesce(F.unix_micros("candle_start") + allowed * 1_000_000 - F.unix_micros("published_at"), F.lit(-1))
    counted = ticks.withColumn("candle_start", start).withColumn("left", left).where("left >= 0")
    # All sessions of a bar end at the same moment and so are one. A stream's time has milliseconds:
    # this is its first moment in which no message counts any more.
    session = F.session_window("published_at", F.expr("make_interval(0, 0, 0, 0, 0, 0, cast(left + 1000 AS decimal(20, 0)) / 1000000)"))
    # Never null, whichever of the inputs has rows: the stored state's schema must stay the same.
    numbers = F.struct(*(default_zero(F.col(name), 0.0).alias(name) for name in PRICES), default_zero(F.col("volume"), 0).cast("bigint").alias("volume"))
    last = F.max_by(numbers, F.struct("published_at", "topic_partition", "msg_offset"))
    return (counted.groupBy(session, "ticker", "candle_start", "bar_time").agg(last.alias("last"))
            .select(F.window_time("session_window").alias("closed_at"), "ticker", "candle_start", "bar_time", "last.*"))


def candles_of(bars: DataFrame) -> DataFrame:
    """One row per ticker and candle from its bars; those with a zero or infinite price are left out."""
    priced = bars.where(" AND ".join(f"{price} != 0 AND abs({price}) != double('infinity')" for price in PRICES))
    return priced.groupBy("closed_at", "ticker", "candle_start").agg(
        F.min_by("open_price", "bar_time").alias("open_price"), F.max("high_price").alias("high_price"), F.min("low_price").alias("low_price"),
        F.max_by("close_price", "bar_time").alias("close_price"), F.try_sum("volume").alias("volume"), F.count(F.lit(1)).alias("bars")).drop("closed_at")


def stream_candles(messages: DataFrame, clock: DataFrame, folder: str, checkpoint: str, lateness: dt.timedelta = dt.timedelta(minutes=10),
                   disorder: str = "0 seconds", trigger: dict | None = None) -> StreamingQuery:
    """Start the stream that writes each symbol's candles.

    ``messages`` is the topic as a stream; ``clock`` is a stream of times (see
    ``tickstar.streaming.clock``). A message counts if it was published at most ``lateness`` after its
    candle's end, and of a bar's messages the last published one. Bars with a zero or infinite
    price are left out. ``disorder`` is how much out of order messages may arrive. Candles are
    Parquet rows in ``folder``.
    """
    ticks = without_ticks(timed(tick_bars(messages), "published_at", clock, disorder), "ticker", "published_at")
    candles = candles_of(last_messages(ticks, _SPAN + int(lateness.total_seconds())))
    return (candles.writeStream.format("parquet").option("checkpointLocation", checkpoint)
            .trigger(**(trigger or {"processingTime": "10 seconds"})).start(folder))
