"""Counts that describe a whole text, and the ratios that quality models learn from."""

from __future__ import annotations

from collections.abc import Callable, Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tickstar.llm.words import blocks, byte_span_hashes, mix64, split_words, windows

COUNTS = ("n_words", "word_chars", "n_symbols", "n_dup_lines", "n_repeat_words", "n_distinct_words",
          "n_lines", "n_upper", "n_digits", "n_marks", "n_wide")
FEATURES = ("log_words", "word_length", "symbol_share", "dup_line_share", "repeat_share", "distinct_share",
            "words_per_line", "upper_share", "digit_share", "mark_share", "wide_share")
_SYMBOLS = np.isin(np.arange(256), list(b"#*$%&|<>"))
_MARKS = np.isin(np.arange(256), list(b".,;:!?\"'()-"))
_CODES = np.arange(256)


def repeated(owners: np.ndarray, hashes: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Flags of entries whose hash occurs again in the same text, and of all but each hash's first."""
    keys = mix64(hashes + mix64(owners.astype(np.uint64)))
    order = np.argsort(keys, kind="stable")
    same = keys[order][1:] == keys[order][:-1]
    again, later = np.zeros(len(keys), dtype=bool), np.zeros(len(keys), dtype=bool)
    later[order[1:]] = same
    again[order[1:]] = same
    again[order[:-1]] |= same
    return again, later


def text_counts(texts: pa.Array) -> np.ndarray:
    """One row per text with the COUNTS, as 64-bit integers; a null text is empty."""
    words = split_words(texts)
    data, bounds, n = words.data, words.text_starts, len(words.first) - 1

    def per_text(flags: np.ndarray, edges: np.ndarray = bounds) -> np.ndarray:
        sums = np.zeros(len(flags) + 1, dtype=np.int64)
        np.cumsum(flags, out=sums[1:])
        return np.diff(sums[edges])

    starts_char = (data & 0xC0) != 0x80
    in_word = np.zeros(len(data) + 1, dtype=np.int8)
    in_word[words.starts] += 1
    in_word[words.ends] -= 1
    in_word = np.cumsum(in_word[:-1], dtype=np.int8).astype(bool)

    breaks = np.flatnonzero(data == 0x0A)
    line_starts = np.sort(np.concatenate([bounds[:-1], breaks + 1]), kind="stable")
    line_owner = np.searchsorted(bounds[1:], line_starts, side="right")
    # A break at a text's very end opens an empty line there, which the next text's start repeats.
    line_ends = np.minimum(np.append(line_starts[1:], len(data)), bounds[1:][np.minimum(line_owner, n - 1)]) if n else line_starts
    spoken = np.searchsorted(words.starts, line_ends) > np.searchsorted(words.starts, line_starts)
    line_starts, line_ends, line_owner = line_starts[spoken], line_ends[spoken], line_owner[spoken]
    line_ends = line_ends - (data[line_ends - 1] == 0x0A)
    _, dup_lines = repeated(line_owner, byte_span_hashes(data, line_starts, line_ends))

    owners = words.owners
    _, seen_word = repeated(owners, words.hashes)
    triples, at = windows(words, 3)
    again, _ = repeated(owners[at], triples)
    covered = np.zeros(len(owners), dtype=bool)
    for step in range(3):
        covered[at[again] + step] = True
    return np.stack([
        words.counts, per_text(starts_char & in_word), per_text(_SYMBOLS[data]),
        np.bincount(line_owner[dup_lines], minlength=n), per_text(covered, words.first),
        words.counts - per_text(seen_word, words.first), np.bincount(line_owner, minlength=n),
        per_text((data >= 65) & (data <= 90)), per_text((data >= 48) & (data <= 57)), per_text(_MARKS[data]),
        per_text(data >= 0xC0)], axis=1).astype(np.int64)


def text_features(counts: np.ndarray) -> np.ndarray:
    """The FEATURES of rows of COUNTS; shares of an empty text are 0."""
    c = dict(zip(COUNTS, counts.T.astype(np.float64), strict=True))
    words, chars, lines = (np.maximum(c[k], 1) for k in ("n_words", "word_chars", "n_lines"))
    return np.stack([np.log1p(c["n_words"]), c["word_chars"] / words, c["n_symbols"] / chars, c["n_dup_lines"] / lines,
                     c["n_repeat_words"] / words, c["n_distinct_words"] / words, c["n_words"] / lines, c["n_upper"] / chars,
                     c["n_digits"] / chars, c["n_marks"] / chars, c["n_wide"] / chars], axis=1)


def with_counts(docs: DataFrame, score: Callable[[np.ndarray], np.ndarray] | None = None,
                keep: tuple[str, ...] = ("doc_id",), text: str = "text") -> DataFrame:
    """The ``keep`` columns of every row with its text's COUNTS and, given a model, its ``score``."""
    fields = [docs.schema[c] for c in keep]
    schema = ", ".join([*(f"`{f.name}` {f.dataType.simpleString()}" for f in fields), *(f"{c} long" for c in COUNTS), "score double"])

    def describe(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for block in blocks(batches, "_text"):
            counts = text_counts(block.column("_text"))
            scores = score(text_features(counts)) if score else np.zeros(len(counts))
            yield pa.RecordBatch.from_arrays([*(block.column(c) for c in keep), *map(pa.array, counts.T), pa.array(scores)],
                                             [*keep, *COUNTS, "score"])

    return docs.select(*keep, F.col(text).alias("_text")).mapInArrow(describe, schema)


def labelled_sample(docs: DataFrame, labels: DataFrame, rows: int) -> tuple[np.ndarray, np.ndarray]:
    """Features and 0/1 labels of at most ``rows`` documents, chosen by the hash of their id.

    ``labels`` has doc_id and label; null labels are left out. The sample alone is sent to
    Spark's driver, so its size bounds what fitting takes there, also where an id has many rows.
    """
    chosen = labels.where("label IS NOT NULL").select("doc_id", "label").orderBy(F.xxhash64("doc_id"), "doc_id").limit(rows)
    sample = with_counts(docs.select("doc_id", "text").join(F.broadcast(chosen), "doc_id"), keep=("doc_id", "label"))
    sample = sample.orderBy("doc_id", *COUNTS, "label").limit(rows).toPandas()
    return text_features(sample[list(COUNTS)].to_numpy()), sample["label"].to_numpy(dtype=np.float64)
