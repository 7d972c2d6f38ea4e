"""Mixing sources to target weights with nested hash thresholds.

Each document has a fixed hash. A source's budget is met by whole repeats of the source
plus the documents whose hash lies below a threshold. The threshold comes from histograms:
words are summed by source and hash bucket, the bucket in which the budget runs out is
found, and only that bucket is divided further. No rows are sorted, the same documents are
taken on every run, and a larger budget only ever adds documents.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from tickstar.llm.tables import read, stored, whole_text, word_count

LEVEL_BITS = 12
LEVELS = 4


def share_out(sizes: dict, weights: dict, total: float, most: float, least: float = 0.0) -> dict:
    """Split ``total`` by weight; every source gets ``least`` to ``most`` times its size.

    What a capped source can't take is shared again by weight among the others, and what
    a source gets above its weight's share to reach its least is taken from them.
    """
    targets, free = {}, dict(sizes)
    while free:
        left = total - sum(targets.values())
        unit = left / sum(weights[s] for s in free)
        above = [s for s in free if unit * weights[s] > most * free[s]]
        below = [s for s in free if unit * weights[s] < least * free[s]]
        if not above and not below:
            return targets | {s: unit * weights[s] for s in free}
        # Only the side that is further off is final: settling it moves the others' shares its way.
        excess = sum(unit * weights[s] - most * free[s] for s in above)
        lack = sum(least * free[s] - unit * weights[s] for s in below)
        bound, settled = (most, above) if excess > lack or not below else (least, below)
        for s in settled:
            targets[s] = float(bound * free.pop(s))
    return targets


def with_position(docs: DataFrame, key: str, text: str) -> DataFrame:
    """Add each document's size in words and its fixed position between 0 and 2^48."""
    return docs.withColumns({
        "_size": word_count(whole_text(text)),
        "_position": F.shiftrightunsigned(F.xxhash64(F.col(key), F.col(text)), 64 - LEVEL_BITS * LEVELS)})


def mixing_plan(docs: DataFrame, weigh, share: float, most: float = 2.0, key: str = "doc_id",
                text: str = "text", source: str = "source", least: float = 0.0) -> DataFrame:
    """One row per source: source, source_size, target, whole repeats, and the hash threshold.

    ``weigh`` maps the list of sources, ordered by code point with null last, to their
    weights. The targets add up to ``share`` times the size of all documents, and each is
    ``least`` to ``most`` times its source's size. With a ``least`` of 1, every document is
    taken at least once. Null is a source of its own; null texts have size 0. An empty table
    gives an empty plan.
    """
    spark = docs.sparkSession
    narrow = docs.select(F.col(key), F.col(text), F.col(source).alias("source"))
    sized = stored(with_position(narrow, key, text).select("source", "_size", "_position"), "mixing-sizes")
    sizes = {r["source"]: r["size"] for r in sized.groupBy("source").agg(F.sum("_size").alias("size")).collect()}
    names = sorted(sizes, key=lambda s: (s is None, (s or "").encode()))
    targets = share_out(sizes, dict(zip(names, weigh(names), strict=True)), share * sum(sizes.values()), most, least)
    repeats = {s: int(targets[s] // sizes[s]) if sizes[s] else int(least) for s in names}
    left = {s: targets[s] - repeats[s] * sizes[s] for s in names}
    threshold = dict.fromkeys(names, 0)
    schema = "source string, _prefix long, _left double"
    for level in range(1, LEVELS + 1):
        edge = spark.createDataFrame([(s, threshold[s] >> LEVEL_BITS * (LEVELS - level + 1), float(left[s])) for s in names], schema)
        bucket = F.shiftright("_position", LEVEL_BITS * (LEVELS - level))
        inside = (sized.withColumn("_bucket", bucket).withColumnRenamed("source", "_source")
                  .join(edge, F.col("_source").eqNullSafe(F.col("source")) & (F.shiftright("_bucket", LEVEL_BITS) == F.col("_prefix"))))
        sums = inside.groupBy("source", "_left", "_bucket").agg(F.sum("_size").alias("_words"))
        upto = F.sum("_words").over(Window.partitionBy("source").orderBy("_bucket"))
        found = (sums.withColumn("_upto", upto).where(F.col("_upto") > F.col("_left"))
                 .groupBy("source").agg(F.min(F.struct("_bucket", "_upto", "_words")).alias("b")).collect())
        for row in found:
            name, edge_bucket = row["source"], row["b"]
            left[name] -= edge_bucket["_upto"] - edge_bucket["_words"]
            threshold[name] = edge_bucket["_bucket"] << LEVEL_BITS * (LEVELS - level)
            if level == LEVELS and 2 * left[name] > edge_bucket["_words"]:
                threshold[name] += 1
    plan = [(s, int(sizes[s]), float(targets[s]), repeats[s], threshold[s]) for s in names]
    return spark.createDataFrame(plan, "source string, source_size long, target double, _repeats int, _threshold long")


def mixed(docs: DataFrame, plan: DataFrame, key: str = "doc_id", text: str = "text", source: str = "source") -> DataFrame:
    """``docs`` with size, source_size, target and the number of times the mix takes each row (``copies``).

    Input columns with these names are replaced; others may have any name.
    """
    added = ["size", "source_size", "target", "copies"]
    kept = docs.drop(*[c for c in added if c in docs.columns and c not in (key, text, source)])
    # The whole row travels as one column, so that its names can't clash with the plan's.
    rows = kept.select(F.struct(*(F.col(f"`{c}`") for c in kept.columns)).alias("row"), F.col(f"`{source}`").alias("_source"),
                       F.col(f"`{key}`").alias("_key"), F.col(f"`{text}`").alias("_text"))
    taken = F.col("_repeats") + (F.col("_position") < F.col("_threshold")).cast("int")
    return (with_position(rows, "_key", "_text").join(plan, F.col("_source").eqNullSafe(F.col("source")))
            .select("row.*", F.col("_size").alias("size"), "source_size", "target", taken.alias("copies")))


def three_one_two(names: list) -> list[int]:
    """Weights 3, 1, 2, repeating in the order of the sources."""
    return [(3, 1, 2)[i % 3] for i in range(len(names))]


def mix_documents(spark, data_dir: str) -> DataFrame:
    """All documents with the words that a mix of 150% of the corpus takes from each."""
    docs = read(spark, data_dir, "documents")
    out = mixed(docs, mixing_plan(docs, three_one_two, 1.5))
    return out.select("doc_id", "size", "source_size", "target", (F.col("size") * F.col("copies")).alias("taken"))
