"""Removal of long word sequences that occur more than once in a corpus.

Every run of ``window`` words gets a Rabin-Karp hash. Documents are read in blocks; each
block sends its distinct hashes to the hash range they fall in, where Spark gathers and
counts them. Each block gets one bit per hash back: does another block have it too? The
repeated windows of a document then merge into maximal intervals, which are cut out.

Hashes have 64 bits: among n windows, a false match has a chance of about n^2 / 2^65.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

from tickstar.llm.tables import read
from tickstar.llm.words import Words, blocks, mix64, span_hashes, split_words, windows

WINDOW_WORDS = 35
BLOCK_BYTES = 4 << 20
RANGES_PER_PARTITION = 4


def _block_id(rows: pa.Array) -> int:
    """An id that depends on the block's rows alone, so both passes agree on it."""
    hashes = mix64(rows.to_numpy().view(np.uint64))
    return int(mix64(span_hashes(hashes, np.array([0]), np.array([len(hashes)]))).view(np.int64)[0])


def _covered(words: Words, at: np.ndarray, repeated: np.ndarray, window: int) -> np.ndarray:
    """Flags of the words that lie in a repeated window."""
    edges = np.zeros(len(words.hashes) + 1, dtype=np.int64)
    np.add.at(edges, at[repeated], 1)
    np.add.at(edges, at[repeated] + window, -1)
    return np.cumsum(edges[:-1]) > 0


def _without(words: Words, covered: np.ndarray, texts: pa.Array) -> tuple[pa.Array, pa.Array]:
    """The texts without their covered words, and the removed intervals in word positions."""
    kept, intervals = texts.to_pylist(), [[] for _ in range(len(texts))]
    opens = covered.copy()
    opens[1:] &= ~covered[:-1]
    opens[words.first[:-1][words.counts > 0]] = covered[words.first[:-1][words.counts > 0]]
    closes = covered.copy()
    closes[:-1] &= ~covered[1:] | opens[1:]
    owners = words.owners
    for a, b in zip(np.flatnonzero(opens).tolist(), np.flatnonzero(closes).tolist(), strict=True):
        intervals[owners[a]].append((a, b + 1))
    for i, spans in enumerate(intervals):
        if spans:
            at, parts = words.text_starts[i], []
            for a, b in spans:
                parts.append(words.data[at : words.starts[a]])
                at = words.starts[b] if b < words.first[i + 1] else words.text_starts[i + 1]
            parts.append(words.data[at : words.text_starts[i + 1]])
            kept[i] = np.concatenate(parts).tobytes().decode()
            intervals[i] = [{"start": a - int(words.first[i]), "end": b - int(words.first[i])} for a, b in spans]
    return pa.array(kept, pa.string()), pa.array(intervals, pa.list_(pa.struct([("start", pa.int64()), ("end", pa.int64())])))


def without_repeats(docs: DataFrame, window: int = WINDOW_WORDS, text: str = "text") -> DataFrame:
    """``docs`` without words covered by a ``window``-word sequence that also starts anywhere else.

    Sequences are compared on the input, within one text and between texts, and every copy
    is removed. Adds n_words, n_removed and removed (intervals of word positions, end
    excluded); input columns with these names are replaced. The white space around what is
    kept stays as it was. Null texts stay null, texts shorter than the window unchanged;
    repeated rows are repeated texts. Other columns are kept, whatever they hold.
    """
    added = ["n_words", "n_removed", "removed"]
    docs = docs.drop(*[c for c in added if c != text])
    names, place = docs.columns, docs.columns.index(text)
    # Both passes read the same columns, so they see the same blocks. Whole rows tell blocks of
    # copied texts apart; Spark can't hash maps.
    hashed = [F.col(f"`{f.name}`") for f in docs.schema if "map<" not in f.dataType.simpleString()]
    row_id = len(names)
    read_rows = docs.select("*", F.xxhash64(*hashed).alias(max(names, key=len) + "_id"))
    ranges = RANGES_PER_PARTITION * int(docs.sparkSession.conf.get("spark.sql.shuffle.partitions"))
    width = (1 << 64) // ranges + 1
    limits = np.array([r * width for r in range(1, ranges)], dtype=np.uint64)

    def send(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for block in blocks(batches, place, BLOCK_BYTES):
            hashes = np.unique(windows(split_words(block.column(place)), window)[0])
            parts = np.split(hashes, np.searchsorted(hashes, limits))
            sent = [(r, part.tobytes()) for r, part in enumerate(parts) if len(part)]
            if sent:
                yield pa.RecordBatch.from_arrays([pa.array([r for r, _ in sent], pa.int32()), pa.array([_block_id(block.column(row_id))] * len(sent), pa.int64()),
                                                  pa.array([h for _, h in sent], pa.binary())], ["range", "block", "hashes"])

    def count(gathered: pa.Table) -> pa.Table:
        sent = [np.frombuffer(h, dtype=np.uint64) for h in gathered.column("hashes").to_pylist()]
        hashes = np.concatenate(sent)
        order = np.argsort(hashes, kind="stable")
        same = hashes[order][1:] == hashes[order][:-1]
        shared = np.zeros(len(hashes), dtype=bool)
        shared[order[1:]] = same
        shared[order[:-1]] |= same
        answers = [np.packbits(part).tobytes() for part in np.split(shared, np.cumsum([len(s) for s in sent])[:-1])]
        return pa.table({"block": gathered.column("block"), "range": gathered.column("range"),
                         "n": pa.array([len(s) for s in sent], pa.int64()), "shared": pa.array(answers, pa.binary())})

    def gather(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for block in blocks(batches, place, BLOCK_BYTES):
            rows = pa.StructArray.from_arrays(block.columns[:row_id], names=[f"c{i}" for i in range(len(names))])
            rows = pa.ListArray.from_arrays(pa.array([0, len(rows)], pa.int32()), rows)
            yield pa.RecordBatch.from_arrays([pa.array([_block_id(block.column(row_id))], pa.int64()), rows], ["block", "rows"])

    def cut(held: pa.Table, answers: pa.Table) -> pa.Table:
        by_range = {a["range"]: np.unpackbits(np.frombuffer(a["shared"], dtype=np.uint8), count=a["n"]) for a in answers.to_pylist()}
        shared = np.concatenate([np.zeros(0, dtype=np.uint8), *(by_range[r] for r in sorted(by_range))]).astype(bool)
        out = []
        for rows in held.column("rows").combine_chunks():
            columns = rows.values.flatten()
            words = split_words(columns[place])
            hashes, at = windows(words, window)
            distinct, where, counts = np.unique(hashes, return_inverse=True, return_counts=True)
            if len(distinct) != len(shared):
                raise RuntimeError("the documents changed between two reads")
            covered = _covered(words, at, (shared | (counts > 1))[where], window)
            columns[place], intervals = _without(words, covered, columns[place])
            removed = np.diff(np.concatenate([[0], np.cumsum(covered)])[words.first])
            out.append(pa.table([*columns, pa.array(words.counts, pa.int64()), pa.array(removed, pa.int64()), intervals],
                                [*names, *added]))
        return pa.concat_tables(out) if out else None

    answers = (read_rows.mapInArrow(send, "range int, block long, hashes binary")
               .groupBy("range").applyInArrow(count, "block long, range int, n long, shared binary"))
    rows = T.ArrayType(T.StructType([T.StructField(f"c{i}", f.dataType) for i, f in enumerate(docs.schema)]))
    held = read_rows.mapInArrow(gather, T.StructType([T.StructField("block", T.LongType()), T.StructField("rows", rows)]))
    interval = T.StructType([T.StructField("start", T.LongType()), T.StructField("end", T.LongType())])
    schema = T.StructType([*(T.StructField(f.name, f.dataType) for f in docs.schema), T.StructField("n_words", T.LongType()),
                           T.StructField("n_removed", T.LongType()), T.StructField("removed", T.ArrayType(interval))])
    return held.groupBy("block").cogroup(answers.groupBy("block")).applyInArrow(cut, schema)


def remove_repeats(spark, data_dir: str) -> DataFrame:
    """Word counts of all documents before and after, and a digest of the words that stay."""
    out = without_repeats(read(spark, data_dir, "documents").select("doc_id", "text"))
    kept = F.trim(F.regexp_replace(F.coalesce("text", F.lit("")), r"[\x20\x09-\x0D]+", " "))
    return out.select("doc_id", "n_words", "n_removed", F.sha2(kept, 256).alias("kept_sha256"))
