"""Exact token counts at every place where a text can be cut, from one pass over the corpus.

The tokenizer never joins text across white space, so the count of a prefix is that of the
words before its last one plus the tokens complete in the last. This recurrence fills a table
for each text, with an entry wherever a token ends between two characters, also inside words.
Questions about budgets and truncation are then look-ups in the table; no text is encoded twice.
"""

from __future__ import annotations

import os
from collections.abc import Iterable, Iterator
from itertools import accumulate, pairwise

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tickstar.llm.tables import read
from tickstar.llm.words import blocks, text_bytes

# Distinct pieces a task remembers before it starts afresh; bounds its memory, not what it counts.
REMEMBERED = 400_000
_SPACE = np.isin(np.arange(256), list(b" \t\n\v\f\r"))


def load_tokenizer(path: str):
    """A tokenizer file for use within one task's thread."""
    os.environ["TOKENIZERS_PARALLELISM"] = "false"
    from tokenizers import Tokenizer

    return Tokenizer.from_file(path)


class WordCuts(dict):
    """The number of each word seen so far, and where its tokens end.

    Word k has ``totals[k]`` tokens. Its places to cut are those from ``first[k]`` to ``first[k + 1]``:
    after ``ends`` bytes of the word, ``counts`` tokens are complete.
    """

    def __init__(self, tokenizer_file: str):
        super().__init__()
        self.tokenizer = load_tokenizer(tokenizer_file)
        self.forget()

    def forget(self) -> None:
        self.clear()
        self.totals, self.ends, self.counts = (np.zeros(0, dtype=np.int64) for _ in range(3))
        self.first = np.zeros(1, dtype=np.int64)

    def learn(self, words: Iterable[bytes]) -> None:
        missing = list(set(words).difference(self))
        if len(self) + len(missing) > REMEMBERED:
            self.forget()
            missing = list(set(words))
        texts = [w.decode() for w in missing]
        totals, sizes, ends, counts = [], [], [], []
        for word, text, encoded in zip(missing, texts, self.tokenizer.encode_batch(texts, add_special_tokens=False), strict=True):
            total = len(encoded)
            cuts = _cuts(text, encoded.offsets) if total > 1 else []
            totals.append(total)
            sizes.append(len(cuts) + (total > 0))
            ends.extend(end for end, _ in cuts)
            counts.extend(count for _, count in cuts)
            if total:
                ends.append(len(word))
                counts.append(total)
        self.update(zip(missing, range(len(self), len(self) + len(missing)), strict=True))
        self.first = np.concatenate([self.first, self.first[-1] + np.cumsum(sizes, dtype=np.int64)])
        self.totals, self.ends, self.counts = (
            np.concatenate([old, np.array(new, dtype=np.int64)])
            for old, new in ((self.totals, totals), (self.ends, ends), (self.counts, counts)))


def _cuts(word: str, offsets: list[tuple[int, int]]) -> list[tuple[int, int]]:
    """(bytes, tokens) wherever a token but the last ends between two characters of the word."""
    # Tokens that share a character have overlapping offsets.
    found = [(end, n + 1) for n, ((_, end), (start, _)) in enumerate(pairwise(offsets)) if start >= end]
    if word.isascii():
        return found
    width = [0, *accumulate(len(c.encode()) for c in word)]
    return [(width[end], n) for end, n in found]


def prefix_table(texts: pa.Array, known: WordCuts) -> tuple[pa.Array, pa.Array]:
    """For every text, where its tokens end in bytes, and how many are complete there."""
    # bytes.split() parts exactly at space, tab, newline, vertical tab, form feed and return.
    split = [(t or "").encode().split() for t in texts.to_pylist()]
    words = [w for text in split for w in text]
    known.learn(words)
    numbers = np.fromiter(map(known.__getitem__, words), dtype=np.int64, count=len(words))
    bounds = np.concatenate([[0], np.cumsum([len(text) for text in split], dtype=np.int64)])

    data, text_starts = text_bytes(texts)
    opens = ~_SPACE[data]
    opens[1:] &= _SPACE[data[:-1]]
    begins = text_starts[text_starts < len(data)]
    opens[begins] = ~_SPACE[data[begins]]
    starts = np.flatnonzero(opens) - np.repeat(text_starts[:-1], np.diff(bounds))
    running = np.concatenate([[0], np.cumsum(known.totals[numbers])])
    before = running[:-1] - np.repeat(running[bounds[:-1]], np.diff(bounds))

    sizes = known.first[numbers + 1] - known.first[numbers]
    upto = np.concatenate([[0], np.cumsum(sizes)])
    entry = np.arange(upto[-1]) + np.repeat(known.first[numbers] - upto[:-1], sizes)
    offsets = pa.array(upto[bounds], pa.int32())
    return (pa.ListArray.from_arrays(offsets, pa.array(np.repeat(starts, sizes) + known.ends[entry], pa.int32())),
            pa.ListArray.from_arrays(offsets, pa.array(np.repeat(before, sizes) + known.counts[entry], pa.int32())))


def token_prefixes(docs: DataFrame, tokenizer_file: str, key: str = "doc_id", text: str = "text") -> DataFrame:
    """One row per document: key, n_bytes, prefix_ends and prefix_tokens.

    After prefix_ends[i] bytes of the text, prefix_tokens[i] of its tokens are complete. There is an
    entry wherever a token ends between two characters; at the ends of words the count is also that
    of encoding the prefix by itself. Counts are those of the tokenizer file without begin or end
    tokens; special strings inside a text count as the tokenizer's default has it. A null or blank
    text has no entries. Other columns are ignored. The file must suit the recurrence: a tokenizer
    that drops white space.
    """
    tokenizer_file = os.path.abspath(tokenizer_file)
    key_type = docs.schema[key].dataType.simpleString()

    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        known = WordCuts(tokenizer_file)
        for block in blocks(batches, "text"):
            yield pa.RecordBatch.from_arrays(
                [block.column("key"), block.column("n_bytes"), *prefix_table(block.column("text"), known)],
                [key, "n_bytes", "prefix_ends", "prefix_tokens"])

    rows = docs.select(F.col(key).alias("key"), F.coalesce(F.octet_length(text), F.lit(0)).cast("long").alias("n_bytes"),
                       F.col(text).alias("text"))
    return rows.mapInArrow(count, f"`{key}` {key_type}, n_bytes long, prefix_ends array<int>, prefix_tokens array<int>")


def token_count(prefixes: Column) -> Column:
    """Tokens of the whole text."""
    return F.coalesce(F.try_element_at(prefixes, F.lit(-1)), F.lit(0)).cast("long")


def bytes_within(ends: Column, prefixes: Column, budget: int) -> Column:
    """How many leading bytes of the text the first ``budget`` tokens fill: where to truncate."""
    fitting = F.size(F.filter(prefixes, lambda n: n <= budget))
    return F.coalesce(F.get(ends, fitting - 1), F.lit(0)).cast("long")


def count_tokens(spark, data_dir: str) -> DataFrame:
    """Token counts of all documents and whether they exceed a window of 2,048 tokens."""
    file = os.path.join(os.environ["TOKENIZER_DIR"], "word_bpe_49k.json")
    out = token_prefixes(read(spark, data_dir, "documents"), file)
    n_tokens = token_count(F.col("prefix_tokens"))
    return out.select("doc_id", "n_bytes", n_tokens.alias("n_tokens"), (n_tokens > 2048).alias("over_limit"),
                      bytes_within(F.col("prefix_ends"), F.col("prefix_tokens"), 2048).alias("bytes_within_limit"))
