"""Streams with timers and time limits, compared with plain Python over all messages at once."""

from __future__ import annotations

import datetime as dt
import json
import math
from collections import defaultdict

import pytest
from pyspark.sql import functions as F

from helpers import UTC
from tickstar import jobs, schemas
from tickstar.sources.tables import read_table
from tickstar.streaming import candles, clock, silence, unloaded

NOW = {"availableNow": True}
LIMIT = dt.timedelta(minutes=15)
OPENS, CLOSES = dt.datetime(2026, 3, 13, 13, 30), dt.datetime(2026, 3, 13, 20)
SPLITS = [None, 5]


def in_order(spark, messages, folder, files):
    """The messages as a stream of so many files, oldest first, one per trigger."""
    times = [r[0] for r in messages.select("published_at").orderBy("published_at").collect()]
    size = len(times) // files + 1
    for n in range(files):
        part = times[n * size : (n + 1) * size]
        later = F.lit(True) if n == files - 1 else F.col("published_at") < F.lit(times[(n + 1) * size])
        messages.where((F.col("published_at") >= F.lit(part[0])) & later).coalesce(1).write.mode("append").parquet(folder)
    return lambda: spark.readStream.schema(schemas.TICK_TOPIC).option("maxFilesPerTrigger", 1).parquet(folder)


def number(value):
    try:
        value = float(value)
    except (TypeError, ValueError):
        return 0.0
    return 0.0 if math.isnan(value) else value


def expected_alerts(messages, listed):
    want = set()
    for ticker in listed - {None}:
        times = sorted(m.published_at for m in messages if json.loads(m.value).get("ticker") == ticker and OPENS <= m.published_at < CLOSES)
        for quiet, heard in zip([OPENS, *times], [*times, CLOSES]):
            if heard - quiet >= LIMIT:
                want.add((ticker, quiet, quiet + LIMIT))
    return want


def test_silence_alerts_match_brute_force(spark, odd_dir):
    got = [tuple(r) for r in jobs.symbol_silence_alerts_job(spark, odd_dir).collect()]
    listed = {r.ticker for r in read_table(spark, odd_dir, "watchlist").collect()}
    want = expected_alerts(read_table(spark, odd_dir, "tick_topic").collect(), listed)
    assert set(got) == want and len(got) == len(want) > 0


def test_silence_is_reported_before_the_next_message_and_once(spark):
    wh = jobs.new_warehouse(spark, "silence_test")
    listed = spark.createDataFrame([("A", None), ("A", "Tech"), ("QUIET", None)], schemas.WATCHLIST)
    listed.coalesce(1).write.parquet(f"{wh.root}/watchlist")

    def send(offset, at, ticker):
        spark.createDataFrame([(0, offset, at.replace(tzinfo=UTC), json.dumps({"ticker": ticker}))], schemas.TICK_TOPIC).write.mode("append").parquet(f"{wh.root}/topic")

    def alerts():
        silence.silence_alerts(spark.readStream.schema(schemas.TICK_TOPIC).parquet(f"{wh.root}/topic"), listed,
                               spark.readStream.schema(schemas.WATCHLIST).parquet(f"{wh.root}/watchlist"), clock.stored_clock(spark, f"{wh.root}/clock"),
                               f"{wh.root}/alerts", f"{wh.root}/_ck", dt.date(2026, 3, 13), trigger=NOW).awaitTermination()
        return sorted((r.ticker, r.quiet_since) for r in spark.read.schema(silence.ALERTS).parquet(f"{wh.root}/alerts").collect())

    minute = dt.timedelta(minutes=1)
    send(1, OPENS + minute, "A")
    assert alerts() == []
    # A message of another symbol is enough to show that A and QUIET are silent.
    send(2, OPENS + 20 * minute, "OTHER")
    first = [("A", OPENS + minute), ("QUIET", OPENS)]
    assert alerts() == first and alerts() == first
    send(3, OPENS + 30 * minute, "A")
    assert alerts() == first
    clock.set_clock(spark, f"{wh.root}/clock", (CLOSES + minute).replace(tzinfo=UTC))
    assert alerts() == sorted([*first, ("A", OPENS + 30 * minute)])


def expected_candles(messages):
    last = {}
    for m in sorted(messages, key=lambda m: (m.published_at, m.topic_partition, m.msg_offset)):
        tick = json.loads(m.value)
        if tick.get("ticker") is None or tick.get("event_time") is None:
            continue
        at = dt.datetime.fromisoformat(tick["event_time"]).astimezone(UTC).replace(tzinfo=None)
        start = at.replace(minute=at.minute // 5 * 5, second=0, microsecond=0)
        if m.published_at <= start + dt.timedelta(minutes=15):
            last[tick["ticker"], at] = start, tick
    bars = defaultdict(list)
    for (ticker, _), (start, tick) in sorted(last.items()):
        prices = [number(tick.get(k)) for k in ("Open", "High", "Low", "Close")]
        if all(p != 0 and math.isfinite(p) for p in prices):
            volume = number(tick.get("Volume"))
            bars[ticker, start].append((*prices, int(math.copysign(math.floor(abs(volume) + 0.5), volume)) if math.isfinite(volume) else 0))
    return {(*key, b[0][0], max(x[1] for x in b), min(x[2] for x in b), b[-1][3], sum(x[4] for x in b), len(b)) for key, b in bars.items()}


@pytest.mark.parametrize("files", SPLITS)
def test_candles_match_brute_force(spark, odd_dir, files):
    topic = read_table(spark, odd_dir, "tick_topic")
    if files is None:
        got = jobs.stream_candles_job(spark, odd_dir)
    else:
        wh = jobs.new_warehouse(spark, "candles_test")
        messages = in_order(spark, topic, f"{wh.root}/topic", files)
        clock.replay(spark, f"{wh.root}/clock", jobs.END_OF_TIME, lambda times: candles.stream_candles(
            messages(), times, f"{wh.root}/candles", f"{wh.root}/_ck", trigger=NOW))
        got = spark.read.schema(candles.CANDLES).parquet(f"{wh.root}/candles")
    got, want = [tuple(r) for r in got.collect()], expected_candles(topic.collect())
    assert set(got) == want and len(got) == len(want) > 0


def test_an_emitted_candle_does_not_come_again(spark):
    wh = jobs.new_warehouse(spark, "candles_late")
    clock.stored_clock(spark, f"{wh.root}/clock")

    def send(offset, minute, bar, close):
        # Made-up prices.
        tick = {"ticker": "A", "event_time": f"2026-03-13 14:{bar:02}:00+00:00", "Open": close, "High": close, "Low": close, "Close": close, "Volume": 1}
        sent = dt.datetime(2026, 3, 13, 14, minute, tzinfo=UTC)
        spark.createDataFrame([(0, offset, sent, json.dumps(tick))], schemas.TICK_TOPIC).write.mode("append").parquet(f"{wh.root}/topic")

    def emitted():
        query = candles.stream_candles(spark.readStream.schema(schemas.TICK_TOPIC).parquet(f"{wh.root}/topic"), clock.stored_clock(spark, f"{wh.root}/clock"),
                                       f"{wh.root}/candles", f"{wh.root}/_ck", trigger=NOW)
        query.awaitTermination()
        found = spark.read.schema(candles.CANDLES).parquet(f"{wh.root}/candles").collect()
        return sorted((r.candle_start.minute, r.close_price, r.bars) for r in found)

    send(1, 1, 0, 10.0)
    send(2, 15, 1, 11.0)
    assert emitted() == []
    send(3, 16, 15, 12.0)
    assert emitted() == [(0, 11.0, 2)]
    # Published in time, but read after the candle was closed.
    send(4, 2, 2, 13.0)
    clock.set_clock(spark, f"{wh.root}/clock", jobs.END_OF_TIME)
    assert emitted() == [(0, 11.0, 2), (15, 12.0, 1)]


def test_unloaded_messages(spark):
    wh = jobs.new_warehouse(spark, "unloaded_test")
    start = dt.datetime(2026, 3, 13, 14, tzinfo=UTC)

    def minutes(n):
        return start + dt.timedelta(minutes=n)

    def text(ticker, poll="p"):
        return json.dumps({"ticker": ticker, "event_time": None, "processing_time": poll})

    # Made-up messages: loaded in time, retried, late, missing, without a ticker, loaded twice.
    sent = [(0, 1, minutes(0), text("A")), (0, 2, minutes(1), text("A")), (0, 3, minutes(2), text("LATE")), (0, 4, minutes(3), text("GONE")),
            (0, 5, minutes(4), text(None)), (0, 6, minutes(5), text("TWICE")), (0, 7, minutes(6), text("A", "q"))]
    log = [(text("A"), minutes(10)), (text("LATE"), minutes(12.1)), (text(None), minutes(4)), (text("TWICE"), minutes(5)), (text("TWICE"), minutes(6))]
    spark.createDataFrame(sent, schemas.TICK_TOPIC).write.parquet(f"{wh.root}/topic")
    spark.createDataFrame(log, schemas.RAW_LOG).write.parquet(f"{wh.root}/log")

    def run():
        unloaded.unloaded_messages(
            spark.readStream.schema(schemas.TICK_TOPIC).parquet(f"{wh.root}/topic"), spark.readStream.schema(schemas.RAW_LOG).parquet(f"{wh.root}/log"),
            clock.stored_clock(spark, f"{wh.root}/clock"), f"{wh.root}/out", f"{wh.root}/_ck", trigger=NOW).awaitTermination()
        return sorted(r.msg_offset for r in spark.read.schema(schemas.TICK_TOPIC).parquet(f"{wh.root}/out").collect())

    assert run() == []
    clock.set_clock(spark, f"{wh.root}/clock", minutes(14))
    assert run() == [3, 4]
    clock.set_clock(spark, f"{wh.root}/clock", minutes(60))
    assert run() == [3, 4, 7] and run() == [3, 4, 7]
