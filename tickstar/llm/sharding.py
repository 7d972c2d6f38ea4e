"""Byte-balanced shards of documents whose equal texts stay together.

Equal texts form one indivisible group. Heavy groups are items of their own; the others are
gathered by the hash of their text into a fixed number of cells. The byte totals of both are
divided among the shards by Karmarkar-Karp differencing. Within a shard, rows are numbered in
lanes chosen by document, so the copies of a frequent text are spread over many tasks. Only
the totals of heavy groups, cells and lanes reach Spark's driver, however many documents there are.
"""

from __future__ import annotations

import heapq

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from tickstar.llm.tables import read, stored, whole_text

CELLS = 4096
LANES = 2048


def difference_partition(sizes: dict[int, int], parts: int) -> dict[int, int]:
    """Assign each key to one of ``parts`` parts with nearly equal sums.

    Every key starts as a partial partition holding it alone. The two partial partitions
    with the largest spread (largest minus smallest sum) are combined again and again, the
    heaviest part of one with the lightest of the other, until one partition is left.
    """
    heap = []
    for order, (key, size) in enumerate(sorted(sizes.items(), key=lambda x: (-x[1], x[0]))):
        heap.append((-size, order, [(0, [])] * (parts - 1) + [(size, [key])]))
    heapq.heapify(heap)
    order = len(heap)
    while len(heap) > 1:
        _, _, left = heapq.heappop(heap)
        _, _, right = heapq.heappop(heap)
        joined = sorted(((a + b, x + y) for (a, x), (b, y) in zip(left, reversed(right), strict=True)), key=lambda p: p[0])
        low = joined[0][0]
        joined = [(total - low, keys) for total, keys in joined]
        heapq.heappush(heap, (-joined[-1][0], order, joined))
        order += 1
    return {key: part for part, (_, keys) in enumerate(heap[0][2] if heap else []) for key in keys}


def balanced_shards(docs: DataFrame, shards: int, key: str = "doc_id", text: str = "text") -> DataFrame:
    """One row per document: key, size, text_crc32, shard, and its slot in the shard, gapless from 0.

    The size is the text's UTF-8 bytes plus 1. A null text counts as an empty one. Repeated
    rows get slots of their own. A group larger than a shard's share stays whole. Columns other than the key and the text are ignored.
    """
    spark, body = docs.sparkSession, whole_text(text)
    rows = docs.select(
        F.col(key), (F.octet_length(body) + 1).cast("long").alias("size"),
        F.crc32(body.cast("binary")).alias("text_crc32"),
        F.xxhash64(body).alias("group"))
    cell = F.pmod("group", F.lit(CELLS)).cast("int").alias("cell")
    groups = stored(rows.groupBy("group").agg(F.sum("size").alias("bytes")), "text-groups")
    items = {r["cell"]: r["bytes"] for r in groups.groupBy(cell).agg(F.sum("bytes").alias("bytes")).collect()}
    # Fewer than CELLS groups can hold over 1 / CELLS of all bytes. Items from CELLS up are such groups.
    heavy = groups.where(F.col("bytes") > sum(items.values()) / CELLS).select("group", "bytes", cell).orderBy("group").collect()
    for item, r in enumerate(heavy, CELLS):
        items[r["cell"]] -= r["bytes"]
        items[item] = r["bytes"]
    shard_by_item = difference_partition(items, shards)
    # At most CELLS rows in each table here and LANES rows a shard below, so all broadcasts are safe at any input size.
    shard_of = F.broadcast(spark.createDataFrame([(i, s) for i, s in shard_by_item.items() if i < CELLS], "cell int, cell_shard int"))
    own_shard = F.broadcast(spark.createDataFrame([(r["group"], shard_by_item[i]) for i, r in enumerate(heavy, CELLS)], "group long, own_shard int"))
    lane = F.pmod(F.xxhash64(key, "text_crc32"), F.lit(LANES)).cast("int")
    placed = rows.withColumn("cell", cell).join(shard_of, "cell").join(own_shard, "group", "left").select(
        key, "size", "text_crc32", F.coalesce("own_shard", "cell_shard").alias("shard"), lane.alias("lane"))
    filled, first_slots = [0] * shards, []
    for shard, number, n in sorted(placed.groupBy("shard", "lane").count().collect()):
        first_slots.append((shard, number, filled[shard]))
        filled[shard] += n
    first_slots = F.broadcast(spark.createDataFrame(first_slots, "shard int, lane int, first_slot long"))
    in_lane = Window.partitionBy("shard", "lane").orderBy(key, "text_crc32", "size")
    return (placed.withColumn("in_lane", F.row_number().over(in_lane)).join(first_slots, ["shard", "lane"])
            .select(key, "size", "text_crc32", "shard", (F.col("first_slot") + F.col("in_lane") - 1).alias("slot")))


def shard_documents(spark, data_dir: str) -> DataFrame:
    """All documents in eight shards of near-equal bytes."""
    out = balanced_shards(read(spark, data_dir, "documents"), 8)
    return out.select("doc_id", "size", "text_crc32", F.lit("bytes").alias("law"), "shard", "slot",
                      F.lit(None).cast("int").alias("grown_shard"))
