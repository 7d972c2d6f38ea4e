"""Latest bar per symbol, as a stream.

A streaming aggregation keeps one row of state per symbol: ``max_by`` over the
bar time, so an older bar arriving late never replaces a newer one. In update
mode each trigger emits only the symbols with new input. Every emission is stored
in a folder of its own, so a stop at any moment loses nothing and the stream never
touches what is stored. ``fold_bars`` merges all finished emissions into one row per
symbol; from then on readers take those rows and only the emissions after them.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, functions as F, types as T
from pyspark.sql.streaming import StreamingQuery

from tickstar import schemas
from tickstar.operators.dedup import latest_per_key
from tickstar.operators.ingest import last_bar, listed_symbols, tick_messages
from tickstar.session import shared_dir
from tickstar.sources.topic import Topic, publish
from tickstar.sources.warehouse import Warehouse

FOLDED_BARS = ("analytics", "last_bars")
# Emissions are stored by the thousand, so that readers list only the newest of them.
_SEGMENT = 1000
_EMITTED = T.StructType(schemas.MINUTE_BARS.fields + [T.StructField("batch", T.LongType())])


def _emissions(warehouse: Warehouse) -> str:
    return f"{warehouse.root}/analytics/last_bar_emissions"


def stream_last_bar(bars: DataFrame, warehouse: Warehouse, checkpoint: str,
                    interval: str = "10 seconds", trigger: dict | None = None) -> StreamingQuery:
    """Start the stream that keeps each symbol's latest bar current.

    ``bars`` is a streaming DataFrame of minute bars. ``current_bars`` reads the
    result.
    """
    shared_dir(warehouse.spark)

    def emit(batch: DataFrame, batch_id: int) -> None:
        target = f"{_emissions(warehouse)}/segment={batch_id // _SEGMENT}/batch={batch_id}"
        if warehouse.finished(target):
            # A repeated trigger: its rows are stored, but must be read for the state to be kept.
            batch.write.format("noop").mode("overwrite").save()
        else:
            batch.write.mode("overwrite").parquet(target)

    # The same aggregate as the batch last_bar; in update mode its state is
    # one row per symbol.
    return (last_bar(bars).writeStream.outputMode("update").foreachBatch(emit)
            .option("checkpointLocation", checkpoint)
            .trigger(**(trigger or {"processingTime": interval}))
            .start())


def stored_bars(warehouse: Warehouse) -> DataFrame:
    """The folded bars and all later emissions, with the ``batch`` that emitted each."""
    folded = warehouse.read_or_none(*FOLDED_BARS)
    upto = -1 if folded is None else folded.agg(F.max("folded_upto")).first()[0]
    bars = warehouse.spark.createDataFrame([], _EMITTED) if folded is None else folded.select(*_EMITTED.fieldNames())
    segments = [s for s in warehouse.folders(_emissions(warehouse)) if int(s.rsplit("=", 1)[1]) >= upto // _SEGMENT]
    if not segments:
        return bars
    schema = T.StructType(_EMITTED.fields + [T.StructField("segment", T.LongType())])
    later = warehouse.spark.read.schema(schema).option("basePath", _emissions(warehouse)).parquet(*segments)
    return bars.unionByName(later.where(F.col("batch") > upto).select(*_EMITTED.fieldNames()))


def _latest(stored: DataFrame) -> DataFrame:
    return latest_per_key(stored, ["ticker"], [F.col("batch").desc()])


def current_bars(warehouse: Warehouse) -> DataFrame:
    """Each symbol's latest bar: its row in the greatest batch that has one."""
    return _latest(stored_bars(warehouse)).select(*schemas.MINUTE_BARS.fieldNames())


def fold_bars(warehouse: Warehouse) -> None:
    """Merge all finished emissions into one row per symbol.

    The stream may run meanwhile: an emission that is not finished is left for the next fold.
    Readers find the same bars before, during and after it, and a fold that is stopped changes
    nothing. Folded emissions stay on disk, unread, until they are cleaned up.
    """
    segments = warehouse.folders(_emissions(warehouse))
    newest = max(segments, key=lambda s: int(s.rsplit("=", 1)[1]), default=None)
    # The stream finishes one emission before it begins the next.
    done = [int(b.rsplit("=", 1)[1]) for b in warehouse.folders(newest) if warehouse.finished(b)] if newest else []
    upto = max(done) if done else (int(newest.rsplit("=", 1)[1]) * _SEGMENT - 1 if newest else -1)
    if upto < 0:
        return
    folded = _latest(stored_bars(warehouse).where(F.col("batch") <= upto)).withColumn("folded_upto", F.lit(upto).cast("long"))
    warehouse.overwrite(folded, *FOLDED_BARS)


def publish_last_bars(bars: DataFrame, watchlist: DataFrame, topic: Topic, checkpoint: str,
                      trigger: dict | None = None) -> StreamingQuery:
    """Start the stream that publishes listed symbols' latest bars to the topic.

    After each trigger, every symbol of ``watchlist`` with new bars sends one tick
    message, with the trigger's time as its poll time. A repeated trigger sends the
    same messages as one batch.
    """
    def send(batch: DataFrame, batch_id: int) -> None:
        # Every partition must be read for its state to be kept, whatever is sent of it.
        batch.persist().count()
        listed = batch.join(listed_symbols(watchlist), "ticker", "left_semi")
        publish(tick_messages(listed, F.col("polled_at")), topic, batch=f"{batch_id:010d}")
        batch.unpersist()

    return (last_bar(bars).withColumn("polled_at", F.current_timestamp()).writeStream.outputMode("update")
            .foreachBatch(send).option("checkpointLocation", checkpoint)
            .trigger(**(trigger or {"processingTime": "10 seconds"}))
            .start())
