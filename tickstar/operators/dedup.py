"""Top-1 per key: keep the last version of every key."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window, functions as F

from tickstar.operators.parse import CONTENT_MD5, VERSION_TIME

# Version order shared by both feeds: latest load, then latest poll or
# extraction time (missing last), then the larger content hash.
def version_order() -> list[Column]:
    return [F.col("ingestion_time").desc(), F.col(VERSION_TIME).desc_nulls_last(),
            F.col(CONTENT_MD5).desc()]


def latest_per_key(df: DataFrame, keys: Sequence[str], order: Sequence[Column]) -> DataFrame:
    """Keep the first row of each key group under ``order``.

    A NULL key is one group. ``row_number() = 1`` is planned with a partial
    ``WindowGroupLimit`` before the shuffle, so every map task already drops
    the versions it can see are beaten, and only per-key winners are
    exchanged; groups are one key each, so a hot symbol does not make one
    group large.
    """
    w = Window.partitionBy(*keys).orderBy(*order)
    return df.withColumn("_rank", F.row_number().over(w)).where(F.col("_rank") == 1).drop("_rank")


def latest_version(df: DataFrame, keys: Sequence[str]) -> DataFrame:
    """The last-ingested version per key, ordering columns dropped afterwards."""
    return latest_per_key(df, keys, version_order()).drop(VERSION_TIME, CONTENT_MD5)
