"""Staged prices kept current from the raw price log read as a stream.

No watermark: a late correction is accepted at any age, because the state that
decides the winner is the staged table itself, not the stream's state store.
Each micro-batch is parsed, reduced to one version per bar, and merged into the
trade dates it touches, keeping per bar the greatest version by (load time,
poll time, content hash) among the stored row and the batch. The merge is a
maximum, so a replayed batch changes nothing.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql.streaming import StreamingQuery

from tickstar.operators.parse import price_versions
from tickstar.plans.refresh import StarSchema


def stream_late_corrections(raw: DataFrame, star: StarSchema, checkpoint: str,
                            trigger: dict | None = None) -> StreamingQuery:
    """Start the stream; ``raw`` is a streaming DataFrame of the raw price log."""
    def merge(batch: DataFrame, batch_id: int) -> None:
        star.merge_price_versions(price_versions(batch))

    return (raw.writeStream.foreachBatch(merge)
            .option("checkpointLocation", checkpoint)
            .trigger(**(trigger or {"processingTime": "10 seconds"}))
            .start())
