"""Near-duplicate documents: SuperMinHash signatures, banding, exact checks, union-find.

Documents with equal shingle sets form a class, and one member stands for it. Classes that
agree in a band of their signatures are candidates. In every band bucket the smallest class
is the hub; all pairs of a bucket lie within their hub's group. Groups are split into
chunks of bounded size. A chunk links its members by comparing whole shingle sets, testing a
pair only if union-find has not joined its members yet. Members without a link to the
group's main component visit the other chunks. Connected components over the links are
found by star contractions in Spark.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tickstar.llm.tables import read, stored
from tickstar.llm.words import blocks, mix64, shingles, span_hashes, split_words

SIGNATURE = 251  # a prime, so that every shingle's ranks are a permutation
BAND_ROWS = 5  # 50 bands: two sets of similarity 0.8 miss each other once in 400 million
CHUNK = 512
ANCHORS = 8
_EMPTY = np.uint64(2**64 - 1)


def super_min_hashes(hashes: np.ndarray, owners: np.ndarray, n: int) -> np.ndarray:
    """SuperMinHash signatures of n sets, given as shingle hashes with their set's number.

    A shingle offers each signature place a rank from a permutation of its own, plus a
    random fraction; a place keeps the smallest offer. Ranks are handed out from low to
    high, so a set is done as soon as all its places are taken. The ranks at two places
    are never equal, which lowers the estimate's variance below that of plain MinHash.
    """
    lowest = np.full(n * SIGNATURE, _EMPTY)
    step = (hashes % np.uint64(SIGNATURE - 1)).astype(np.int64) + 1
    place = ((hashes >> np.uint64(32)) % np.uint64(SIGNATURE)).astype(np.int64)
    base = owners * SIGNATURE
    for rank in range(SIGNATURE):
        fraction = mix64(hashes + np.uint64((rank + 1) * 0x9E3779B97F4A7C15 % 2**64)) >> np.uint64(8)
        np.minimum.at(lowest, base + place, np.uint64(rank << 56) | fraction)
        open_sets = (lowest.reshape(n, SIGNATURE) == _EMPTY).any(axis=1)
        left = open_sets[base // SIGNATURE]
        if not left.any():
            break
        if not left.all():
            hashes, step, place, base = hashes[left], step[left], place[left], base[left]
        place = (place + step) % SIGNATURE
    return lowest.reshape(n, SIGNATURE)


def _signatures(docs: DataFrame, words: int) -> DataFrame:
    """row_key, doc_id, n_shingles, set_id and band hashes of every document."""

    def sign(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for block in blocks(batches, "text"):
            hashes, owners = shingles(split_words(block.column("text")), words)
            bounds = np.searchsorted(owners, np.arange(block.num_rows + 1))
            signature = super_min_hashes(hashes, owners, block.num_rows)
            bands = SIGNATURE // BAND_ROWS
            folded = np.zeros((block.num_rows, bands), dtype=np.uint64)
            for r in range(BAND_ROWS):
                folded = mix64(folded + signature[:, r : bands * BAND_ROWS : BAND_ROWS])
            folded = mix64(folded + np.arange(bands, dtype=np.uint64)).view(np.int64)
            lengths = np.where(np.diff(bounds) > 0, bands, 0)
            offsets = np.concatenate([[0], np.cumsum(lengths)])
            sets = mix64(span_hashes(hashes, bounds[:-1], bounds[1:]) + np.diff(bounds).astype(np.uint64)).view(np.int64)
            yield pa.RecordBatch.from_arrays([
                block.column("row_key"), block.column("doc_id"), pa.array(np.diff(bounds), pa.int64()), pa.array(sets),
                pa.ListArray.from_arrays(pa.array(offsets, pa.int32()), pa.array(folded[lengths > 0].ravel()))],
                ["row_key", "doc_id", "n_shingles", "set_id", "bands"])

    return docs.mapInArrow(sign, "row_key long, doc_id long, n_shingles long, set_id long, bands array<long>")


def _root(parent: list[int], x: int) -> int:
    while parent[x] != x:
        parent[x] = parent[parent[x]]
        x = parent[x]
    return x


def link_sets(hashes: np.ndarray, owners: np.ndarray, n: int, percent: int, pivots: list[int] | None = None) -> list[int]:
    """Union-find roots of n sets, linked from a Jaccard similarity of ``percent`` / 100 up.

    One set after the other is compared with all sets at once, first from the smaller
    components, until what is left lies in one component. With ``pivots``, just those
    sets are compared with all.
    """
    parent = list(range(n))
    sizes = np.bincount(owners, minlength=n)
    vocabulary, ids = np.unique(hashes, return_inverse=True)
    bounds = np.searchsorted(owners, np.arange(n + 1))
    inside, done = np.zeros(len(vocabulary), dtype=np.int64), np.zeros(n, dtype=bool)
    queue = list(pivots) if pivots is not None else None
    while True:
        if queue is not None:
            if not queue:
                break
            at = queue.pop()
        else:
            roots = np.array([_root(parent, i) for i in range(n)])
            left = np.flatnonzero((roots != np.bincount(roots).argmax()) & ~done)
            if not len(left):
                break
            at = int(left[0])
        done[at] = True
        own = ids[bounds[at] : bounds[at + 1]]
        inside[own] = 1
        sums = np.concatenate([[0], np.cumsum(inside[ids])])
        inside[own] = 0
        shared = sums[bounds[1:]] - sums[bounds[:-1]]
        for other in np.flatnonzero((100 * shared >= percent * (sizes + sizes[at] - shared)) & (shared > 0)).tolist():
            a, b = sorted((_root(parent, at), _root(parent, other)))
            parent[b] = a
    return [_root(parent, i) for i in range(n)]


def _link_groups(members: DataFrame, words: int, percent: int) -> DataFrame:
    """Links (a, b) within each (hub, chunk, party), and which members stay loose.

    Members have set_id, text, anchor and visitor. With visitors, only they are compared.
    """

    def link(group: pa.Table) -> pa.Table:
        rows = group.select(["hub", "set_id", "anchor", "visitor"]).to_pandas()
        first = ~rows.duplicated("set_id").to_numpy()
        rows, texts = rows[first], group.column("text").combine_chunks().filter(pa.array(first))
        hashes, owners = shingles(split_words(texts), words)
        visitors = np.flatnonzero(rows["visitor"]).tolist()
        roots = np.array(link_sets(hashes, owners, len(rows), percent, visitors or None))
        # The component with most anchors is the group's main one if it has over half of them.
        anchored = np.bincount(roots[rows["anchor"].to_numpy()], minlength=len(rows))
        main = anchored.argmax() if 2 * anchored.max() > rows["anchor"].sum() else -1
        sets = rows["set_id"].to_numpy()
        return pa.table({"hub": rows["hub"].to_numpy(), "a": sets, "b": sets[roots], "loose": roots != main})

    return members.groupBy("hub", "chunk", "party").applyInArrow(link, "hub long, a long, b long, loose boolean")


def components(edges: DataFrame) -> DataFrame:
    """Each linked node with the smallest node of its connected component, from edges (a, b).

    Alternates large-star and small-star steps until the edges stop changing. Every step
    is an aggregation and a join on nodes, so no component is gathered in one place.
    """
    edges = edges.where("a != b").select(F.greatest("a", "b").alias("a"), F.least("a", "b").alias("b")).distinct()
    before = None
    while True:
        edges = stored(edges, "links")
        state = edges.agg(F.count("*").alias("n"), F.sum(F.xxhash64("a", "b").cast("decimal(38,0)")).alias("h")).first()
        if state == before:
            return edges.select(F.col("a").alias("node"), F.col("b").alias("root"))
        before = state
        both = edges.unionByName(edges.select(F.col("b").alias("a"), F.col("a").alias("b")))
        least = both.groupBy("a").agg(F.least(F.min("b"), F.first("a")).alias("m"))
        large = both.join(least, "a").where("b > a").select(F.col("b").alias("a"), F.col("m").alias("b")).distinct()
        least = large.groupBy("a").agg(F.min("b").alias("m"))
        small = large.join(least, "a").select(F.explode(F.array(
            F.struct(F.col("a"), F.col("m").alias("b")), F.struct(F.col("b").alias("a"), F.col("m").alias("b")))).alias("e"))
        edges = small.select("e.a", "e.b").where("a != b").distinct()


def near_duplicates(docs: DataFrame, words: int = 5, percent: int = 80, chunk: int = CHUNK) -> DataFrame:
    """row_key, doc_id, n_shingles, component_id, kept and chosen_key for every row of (doc_id, text).

    Two documents are linked if the Jaccard similarity of their sets of ``words``-word
    shingles is at least ``percent`` / 100. A to Z are read in lower case. A text with fewer
    words is one shingle. Null, empty and blank texts have none and are linked with nothing.
    The component_id is the smallest doc_id reachable over links, and kept is true where it
    is the row's own. Repeated rows share their fate. The component_id is null only where
    no document of the component has an id. row_key is ``row_key()`` of the row, to join
    the verdict back. chosen_key is the row_key of one document of the component: that with
    the smallest doc_id, or if several have it or none has an id, that with the smallest
    row_key among them. Other columns are ignored. ``chunk`` bounds the texts compared in one task.
    """
    lower = F.translate("text", "ABCDEFGHIJKLMNOPQRSTUVWXYZ", "abcdefghijklmnopqrstuvwxyz")
    texts = docs.select(row_key().alias("row_key"), "doc_id", lower.alias("text"))
    signed = stored(_signatures(texts, words), "signatures")

    banded = signed.select("set_id", F.explode("bands").alias("band"))
    hubs = banded.groupBy("band").agg(F.min("set_id").alias("hub"), F.max("set_id").alias("last")).where("hub != last")
    near = banded.join(hubs.select("band", "hub"), "band").select("hub", "set_id").distinct()
    near = stored(near, "candidates")
    chunks = near.groupBy("hub").agg(F.count("*").alias("n")).withColumn("chunks", F.ceil(F.col("n") / chunk))
    spread = F.pmod(F.xxhash64("set_id"), F.col("n"))
    anchor = (spread < ANCHORS) & (F.col("chunks") > 1)
    own_chunk = F.pmod(F.xxhash64("set_id", F.lit(1)), F.col("chunks"))
    placed = near.join(chunks, "hub").select("hub", "set_id", "chunks", anchor.alias("anchor"), own_chunk.alias("own"))
    stand_ins = signed.groupBy("set_id").agg(F.min("row_key").alias("row_key"))
    needed = placed.join(stand_ins, "set_id").join(texts.select("row_key", "text"), "row_key").drop("row_key")
    needed = stored(needed, "candidate-texts")

    everywhere = F.sequence(F.lit(0).cast("long"), F.col("chunks") - 1)
    residents = needed.withColumn("chunk", F.explode(F.when(F.col("anchor"), everywhere).otherwise(F.array("own")))).withColumns(
        {"visitor": F.lit(False), "party": F.lit(0).cast("long")})
    linked = stored(_link_groups(residents, words, percent), "chunk-links")
    loose = linked.where("loose").select("hub", F.col("a").alias("set_id")).distinct()
    # Visitors go round in parties of bounded size, so a group of loose members fits in memory too.
    parties = loose.groupBy("hub").agg(F.ceil(F.count("*") / chunk).alias("parties"))
    guests = (needed.where("chunks > 1").join(loose, ["hub", "set_id"]).join(parties, "hub")
              .withColumn("party", F.pmod(F.xxhash64("set_id", F.lit(2)), F.col("parties"))).drop("parties")
              .withColumn("chunk", F.explode(everywhere)).where("anchor OR chunk != own").withColumn("visitor", F.lit(True)))
    visited = guests.select("hub", "chunk", "party").distinct()
    hosts = residents.where("chunks > 1").drop("party").join(visited, ["hub", "chunk"])
    calls = _link_groups(guests.unionByName(hosts.select(guests.columns)), words, percent)
    roots = components(linked.select("a", "b").unionByName(calls.select("a", "b")))

    # Texts without shingles are linked with nothing, not even with each other.
    alone = F.when(F.col("n_shingles") == 0, F.col("row_key"))
    rooted = (signed.join(roots, F.col("set_id") == F.col("node"), "left")
              .select("row_key", "doc_id", "n_shingles", F.coalesce(alone, "root", "set_id").alias("root")))
    chosen = F.min(F.struct(F.isnull("doc_id").alias("no_id"), "doc_id", "row_key"))["row_key"]
    smallest = rooted.groupBy("root").agg(F.min("doc_id").alias("component_id"), chosen.alias("chosen_key"))
    return rooted.join(smallest, "root").select("row_key", "doc_id", "n_shingles", "component_id",
                                                F.col("doc_id").eqNullSafe(F.col("component_id")).alias("kept"), "chosen_key")


def row_key() -> Column:
    """A row's identity by document id and text."""
    return F.xxhash64("doc_id", "text")


def group_documents(spark, data_dir: str) -> DataFrame:
    """Near-duplicate groups of all documents, on two-word shingles."""
    return near_duplicates(read(spark, data_dir, "documents"), words=2).drop("row_key", "chosen_key")
