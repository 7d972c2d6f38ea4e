"""Streams over split inputs, compared with the batch results."""

from __future__ import annotations

import json
import re

from pyspark.sql import functions as F

from helpers import as_set, rows
from tickstar import jobs, schemas
from tickstar.operators import ingest
from tickstar.operators.parse import price_versions
from tickstar.plans import models
from tickstar.plans.refresh import StarSchema
from tickstar.sources.tables import read_table
from tickstar.streaming import bars as bars_stream, corrections, ticks


def _split(df, folder, n, order=None):
    """Write ``df`` as ``n`` files under ``folder``, optionally in a given order."""
    if order is not None:
        df = df.repartitionByRange(n, order)
    else:
        df = df.repartition(n)
    df.write.parquet(folder)
    return folder


def test_stream_last_bar_over_split_input(spark, odd_dir):
    wh = jobs.new_warehouse(spark, "stream_last_bar_test")
    bars = read_table(spark, odd_dir, "minute_bars")
    # Newest bars first, so older bars arrive after newer ones.
    folder = _split(bars, f"{wh.root}/bars", 5, F.col("bar_time").desc())
    stream = spark.readStream.schema(schemas.MINUTE_BARS).option("maxFilesPerTrigger", 1).parquet(folder)
    bars_stream.stream_last_bar(stream, wh, f"{wh.root}/_ck", trigger={"availableNow": True}).awaitTermination()
    got = rows(bars_stream.current_bars(wh))
    expected = rows(ingest.last_bar(bars))
    cols = schemas.MINUTE_BARS.fieldNames()
    assert as_set(got, cols) == as_set(expected, cols) and len(got) == len(expected)


def test_late_corrections_over_any_split(spark, odd_dir):
    star = StarSchema(jobs.new_warehouse(spark, "late_corrections_test"))
    raw = read_table(spark, odd_dir, "price_json")
    folder = _split(raw, f"{star.wh.root}/raw_in", 6, F.col("ingestion_time").desc())
    stream = spark.readStream.schema(schemas.RAW_LOG).option("maxFilesPerTrigger", 1).parquet(folder)
    checkpoint = f"{star.wh.root}/_ck"
    corrections.stream_late_corrections(stream, star, checkpoint, trigger={"availableNow": True}).awaitTermination()
    got = as_set(rows(star.staged_prices()), schemas.PRICE_COLUMNS)
    assert got == as_set(rows(models.stg_stock_prices(raw)), schemas.PRICE_COLUMNS)
    # A replay of every batch changes nothing.
    star.merge_price_versions(price_versions(raw))
    assert as_set(rows(star.staged_prices()), schemas.PRICE_COLUMNS) == got


def _strip_stamp(record_content):
    doc = json.loads(record_content)
    doc.pop("INGESTION_TIME")
    return json.dumps(doc)


def test_micro_batch_laws(spark, odd_dir):
    out = rows(jobs.stream_micro_batch_job(spark, odd_dir, batch_size=10))
    topic = read_table(spark, odd_dir, "tick_topic").collect()
    assert len(out) == len(topic)
    per_time = {}
    for r in out:
        per_time[r["ingestion_time"]] = per_time.get(r["ingestion_time"], 0) + 1
    assert max(per_time.values()) <= 10
    assert sorted(_strip_stamp(r["record_content"]) for r in out) == \
        sorted(json.dumps(json.loads(t.value)) for t in topic)


def test_micro_loads_follow_offsets(spark, odd_dir):
    topic = read_table(spark, odd_dir, "tick_topic").withColumn("loaded_at", F.current_timestamp())
    loads = ticks._micro_loads(topic, 10).collect()
    by_part = {}
    for r in sorted(loads, key=lambda r: (r.topic_partition, r.msg_offset)):
        by_part.setdefault(r.topic_partition, []).append(r.ingestion_time)
    for times in by_part.values():
        assert times == sorted(times)


def test_folding_keeps_every_symbols_latest_bar(spark, odd_dir):
    wh = jobs.new_warehouse(spark, "fold_test")
    given = read_table(spark, odd_dir, "minute_bars")
    cols = schemas.MINUTE_BARS.fieldNames()
    cut = given.selectExpr("percentile(unix_seconds(bar_time), 0.6)").first()[0]

    def send(bars):
        bars.repartition(2).write.mode("append").parquet(f"{wh.root}/bars")
        stream = spark.readStream.schema(schemas.MINUTE_BARS).option("maxFilesPerTrigger", 1).parquet(f"{wh.root}/bars")
        bars_stream.stream_last_bar(stream, wh, f"{wh.root}/_ck", trigger={"availableNow": True}).awaitTermination()

    def stored():
        return rows(bars_stream.stored_bars(wh), ["ticker"])

    bars_stream.fold_bars(wh)
    send(given.where(F.unix_seconds("bar_time") < cut))
    # An emission that is being written does not stop the fold, and is not lost.
    half = f"{wh.root}/analytics/last_bar_emissions/segment=0/batch=2"
    given.limit(1).write.parquet(half)
    path, fs = wh._hadoop_path(f"{half}/_SUCCESS")
    fs.delete(path, False)
    before = as_set(rows(bars_stream.current_bars(wh)), cols)
    for _ in range(2):
        bars_stream.fold_bars(wh)
        assert as_set(rows(bars_stream.current_bars(wh)), cols) == before
    send(given.where(F.unix_seconds("bar_time") >= cut))
    assert as_set(rows(bars_stream.current_bars(wh)), cols) == as_set(rows(ingest.last_bar(given)), cols)
    bars_stream.fold_bars(wh)
    assert as_set(rows(bars_stream.current_bars(wh)), cols) == as_set(rows(ingest.last_bar(given)), cols)
    assert len(stored()) == given.select("ticker").distinct().count()
