"""How filters interact: what each one removes, in every order in which they can be applied.

A document's fate depends only on which filters it fails, so documents are first counted by
that combination. For every order, a document goes at the smallest position among the filters
that it fails: the min-plus product of the combinations (0 for a failed filter, infinity for a
passed one) and the filters' positions. The counts, scattered to these steps, give everything
else.
"""

from __future__ import annotations

from collections.abc import Iterator, Sequence
from itertools import permutations

import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tickstar.llm.statistics import repeated
from tickstar.llm.tables import read, stored
from tickstar.llm.words import blocks, split_words

_SYMBOLS = np.isin(np.arange(256), list(b"#$%&*|"))
TEXT_FILTERS = ("too_short", "too_repetitive", "too_loud", "has_symbols")
REPORT = ("filter_order string, step int, kept long, removed long, redundant long, unique_fails long, "
          "good_lost long, toxic_lost long, shapley long")


def removal_steps(fails: np.ndarray, positions: np.ndarray) -> np.ndarray:
    """For each combination and each order, the step (from 0) that removes it; the number of filters if none does."""
    n = positions.shape[1]
    costs = np.where(fails, 0, n)
    return np.minimum((costs[:, None, :] + positions[None, :, :]).min(axis=2), n)


def interactions(fails: np.ndarray, counts: np.ndarray, names: str) -> pd.DataFrame:
    """The report on documents counted by combination of failed filters.

    ``fails`` has a row per combination and a column per filter; ``counts`` has, for each
    combination, its documents and how many of those are good and toxic.
    """
    n = len(names)
    orders = np.array(list(permutations(range(n))))
    steps = removal_steps(fails, np.argsort(orders, axis=1))
    removed = np.zeros((len(orders), n + 1, counts.shape[1]), dtype=np.int64)
    np.add.at(removed, (np.arange(len(orders))[None, :], steps), counts[:, None, :])
    removed = removed[:, :n]
    documents = removed[:, :, 0]
    failing = fails.T @ counts[:, 0]
    alone = (fails & (fails.sum(axis=1) == 1)[:, None]).T @ counts[:, 0]
    shapley = np.zeros(n, dtype=np.int64)
    np.add.at(shapley, orders, documents)
    columns = {
        "filter_order": np.repeat(["".join(names[f] for f in order) for order in orders], n),
        "step": np.tile(np.arange(1, n + 1), len(orders)), "kept": counts[:, 0].sum() - documents.cumsum(axis=1),
        "removed": documents, "redundant": failing[orders] - documents, "unique_fails": alone[orders],
        "good_lost": removed[:, :, 1], "toxic_lost": removed[:, :, 2], "shapley": shapley[orders]}
    return pd.DataFrame({name: values.ravel() for name, values in columns.items()})


def audited(documents: DataFrame, filters: dict[str, str], part: str = "part", good: str = "good", toxic: str = "toxic") -> DataFrame:
    """One row per part, order of the filters and step, with counts of the part's documents.

    ``documents`` has one row per document. ``filters`` names, by a letter each, boolean
    columns that are true where a document fails; null counts as false, also in ``good`` and
    ``toxic``. A null part is the empty string. kept is what is left after the step, removed
    what it takes, redundant what fails its filter but went before, unique_fails what fails
    only its filter; good_lost and toxic_lost are counts of removed; shapley is what its
    filter removes over all orders. An empty table has no parts and gives no rows.
    """
    names = "".join(filters)
    flags = [F.coalesce(F.col(f"`{column}`"), F.lit(False)).alias(f"fails_{letter}") for letter, column in filters.items()]
    counted = documents.groupBy(F.coalesce(F.col(f"`{part}`"), F.lit("")).alias("part"), *flags).agg(
        F.count(F.lit(1)).alias("documents"), F.count_if(F.col(f"`{good}`")).alias("good"), F.count_if(F.col(f"`{toxic}`")).alias("toxic"))

    def report(key: tuple, rows: pd.DataFrame) -> pd.DataFrame:
        fails = rows[[f"fails_{letter}" for letter in names]].to_numpy(dtype=bool)
        out = interactions(fails, rows[["documents", "good", "toxic"]].to_numpy(dtype=np.int64), names)
        out.insert(0, "part", key[0])
        return out

    # At most 2^filters rows per part are left here.
    return counted.groupBy("part").applyInPandas(report, f"part string, {REPORT}")


def text_failures(texts: pa.Array) -> list[np.ndarray]:
    """For every text, whether it fails each of TEXT_FILTERS; a null text is empty.

    They are: under 200 words; less than half of the words distinct; more than 3 of 100
    characters capital letters; any of the characters # $ % & * |.
    """
    words = split_words(texts)

    def per_text(flags: np.ndarray, edges: np.ndarray = words.text_starts) -> np.ndarray:
        return np.diff(np.concatenate([[0], np.cumsum(flags, dtype=np.int64)])[edges])

    _, seen = repeated(words.owners, words.hashes)
    distinct = words.counts - per_text(seen, words.first)
    capitals = per_text((words.data >= 65) & (words.data <= 90))
    characters = per_text((words.data & 0xC0) != 0x80)
    return [words.counts < 200, 100 * distinct < 50 * words.counts, 100 * capitals > 3 * characters, per_text(_SYMBOLS[words.data]) > 0]


def with_failures(docs: DataFrame, keep: Sequence[str] = ("lang",)) -> DataFrame:
    """doc_id, the ``keep`` columns, TEXT_FILTERS, and ``is_copy``: a smaller doc_id has the same text.

    Copies are looked for in the whole table. A document without an id is no copy; rows that
    repeat a text's smallest doc_id aren't copies either. A null text is empty.
    """
    kept = [F.col(f"`{name}`").alias(f"keep_{i}") for i, name in enumerate(keep)]
    fields = [f"keep_{i} {docs.schema[name].dataType.simpleString()}" for i, name in enumerate(keep)]
    text = F.coalesce(F.col("text"), F.lit(""))
    flags = ", ".join(f"{name} boolean" for name in TEXT_FILTERS)

    def judge(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for block in blocks(batches, "text"):
            others = [name for name in block.schema.names if name != "text"]
            yield pa.RecordBatch.from_arrays([*map(block.column, others), *map(pa.array, text_failures(block.column("text")))],
                                             [*others, *TEXT_FILTERS])

    rows = docs.select("doc_id", *kept, F.unhex(F.sha2(text, 256)).alias("digest"), text.alias("text"))
    judged = stored(rows.mapInArrow(judge, ", ".join([f"doc_id {docs.schema['doc_id'].dataType.simpleString()}", *fields, "digest binary", flags])),
                    "judged-documents")
    # Joined on text and id together, so that a text with many copies is spread over all tasks.
    first = judged.groupBy("digest").agg(F.min("doc_id").alias("doc_id")).where("doc_id IS NOT NULL").withColumn("is_first", F.lit(True))
    return judged.join(first, ["digest", "doc_id"], "left").select(
        "doc_id", *(F.col(f"keep_{i}").alias(name) for i, name in enumerate(keep)), *TEXT_FILTERS,
        (F.col("doc_id").isNotNull() & F.col("is_first").isNull()).alias("is_copy"))


def audit_filters(spark, data_dir: str) -> DataFrame:
    """The report on five filters of all documents, by language."""
    labels = read(spark, data_dir, "labels").groupBy("doc_id").agg(
        F.bool_or(F.col("quality") == 1).alias("good"), F.bool_or(F.col("toxic") == 1).alias("toxic"))
    documents = with_failures(read(spark, data_dir, "documents")).join(labels, "doc_id", "left")
    return audited(documents, dict(zip("ABCDE", (*TEXT_FILTERS, "is_copy"), strict=True)), part="lang")
