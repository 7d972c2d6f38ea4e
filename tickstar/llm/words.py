"""Words of whole texts and their hashes, computed on Arrow batches with numpy.

A word is a maximal run of bytes other than space, tab, newline, vertical tab, form feed
and carriage return. Hashes depend on the words' bytes alone, so equal words have equal
hashes in every task, run and machine.
"""

from __future__ import annotations

import hashlib
from collections.abc import Iterable, Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa

BLOCK_BYTES = 2 << 20
# Longer spans are hashed one by one.
_LONG_SPAN = 256
_BASE = np.uint64(0x9E3779B97F4A7C15)
_INVERSE = np.uint64(pow(0x9E3779B97F4A7C15, -1, 1 << 64))
_SPACE = np.zeros(256, dtype=bool)
_SPACE[[0x20, 0x09, 0x0A, 0x0B, 0x0C, 0x0D]] = True


def mix64(values: np.ndarray) -> np.ndarray:
    """A bijection of 64-bit integers that spreads every input bit over the output."""
    x = values.astype(np.uint64, copy=True)
    x ^= x >> np.uint64(30)
    x *= np.uint64(0xBF58476D1CE4E5B9)
    x ^= x >> np.uint64(27)
    x *= np.uint64(0x94D049BB133111EB)
    x ^= x >> np.uint64(31)
    return x


# _FIRST_BYTES[n] keeps the first n bytes of a little-endian 64-bit integer.
_FIRST_BYTES = np.array([(1 << 8 * n) - 1 for n in range(9)], dtype=np.uint64)


def powers(base: np.uint64, n: int) -> np.ndarray:
    """base^0 .. base^(n-1), modulo 2^64."""
    out = np.full(n, base, dtype=np.uint64)
    out[:1] = 1
    return np.cumprod(out, dtype=np.uint64)


def span_hashes(values: np.ndarray, starts: np.ndarray, ends: np.ndarray) -> np.ndarray:
    """Polynomial hash of values[start:end] for every span, from one running sum.

    The sum of value * base^position over a span, divided by base^start, does not depend
    on where the span lies: a Rabin-Karp hash without a loop over the spans' elements.
    """
    sums = np.zeros(len(values) + 1, dtype=np.uint64)
    np.cumsum(values * powers(_BASE, len(values)), out=sums[1:])
    shift = powers(_INVERSE, len(values) + 1)
    return (sums[ends] - sums[starts]) * shift[starts]


def byte_span_hashes(data: np.ndarray, starts: np.ndarray, ends: np.ndarray) -> np.ndarray:
    """Hash of every byte span: eight bytes at a time are mixed into it, for all spans at once."""
    padded = np.concatenate([data, np.zeros(8, dtype=np.uint8)])
    eight_from = np.ndarray(len(data) + 1, dtype="<u8", buffer=padded, strides=(1,))
    lengths = ends - starts
    hashes = mix64(lengths.astype(np.uint64) + _BASE)
    rows = np.flatnonzero(lengths <= _LONG_SPAN)
    for offset in range(0, _LONG_SPAN, 8):
        rows = rows[lengths[rows] > offset]
        if len(rows) == 0:
            break
        chunk = eight_from[starts[rows] + offset] & _FIRST_BYTES[np.minimum(lengths[rows] - offset, 8)]
        hashes[rows] = mix64(hashes[rows] ^ chunk)
    for row in np.flatnonzero(lengths > _LONG_SPAN):
        digest = hashlib.blake2b(data[starts[row] : ends[row]].tobytes(), digest_size=8).digest()
        hashes[row] = int.from_bytes(digest, "little")
    return hashes


@dataclass
class Words:
    """The words of a block of texts, in order: byte spans, hashes, and each text's words."""

    data: np.ndarray
    text_starts: np.ndarray
    starts: np.ndarray
    ends: np.ndarray
    hashes: np.ndarray
    first: np.ndarray

    @property
    def counts(self) -> np.ndarray:
        return np.diff(self.first)

    @property
    def owners(self) -> np.ndarray:
        """The text index of every word."""
        return np.repeat(np.arange(len(self.first) - 1), self.counts)


def text_bytes(texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """The UTF-8 bytes of all texts, one after the other, and where each begins (plus the end)."""
    column = texts.fill_null("").cast(pa.large_string())
    offsets = np.frombuffer(column.buffers()[1], dtype=np.int64)[column.offset : column.offset + len(column) + 1]
    if len(column) == 0 or column.buffers()[2] is None:
        return np.zeros(0, dtype=np.uint8), np.zeros(len(column) + 1, dtype=np.int64)
    data = np.frombuffer(column.buffers()[2], dtype=np.uint8)[offsets[0] : offsets[-1]]
    return data, offsets - offsets[0]


def split_words(texts: pa.Array) -> Words:
    """Find and hash the words of every text; null texts have none."""
    data, bounds = text_bytes(texts)
    inside = ~_SPACE[data]
    opens, closes = inside.copy(), inside.copy()
    opens[1:] &= ~inside[:-1]
    closes[:-1] &= ~inside[1:]
    edges = np.unique(bounds[(bounds > 0) & (bounds < len(data))])
    opens[edges] = inside[edges]
    closes[edges - 1] = inside[edges - 1]
    starts, ends = np.flatnonzero(opens), np.flatnonzero(closes) + 1
    hashes = byte_span_hashes(data, starts, ends)
    return Words(data, bounds, starts, ends, hashes, np.searchsorted(starts, bounds))


def windows(words: Words, size: int) -> tuple[np.ndarray, np.ndarray]:
    """Hashes of all runs of ``size`` words within one text, and the index of each one's first word."""
    at = np.arange(max(0, len(words.hashes) - size + 1))
    at = at[at + size <= np.repeat(words.first[1:], words.counts)[: len(at)]]
    return mix64(span_hashes(words.hashes, at, at + size)), at


def shingles(words: Words, size: int) -> tuple[np.ndarray, np.ndarray]:
    """Every text's distinct ``size``-word shingles as (hash, text index), ordered by text, then hash.

    A text with fewer words has one shingle, its whole word sequence; one without words has none.
    """
    hashes, at = windows(words, size)
    owners = words.owners[at]
    short = np.flatnonzero((words.counts > 0) & (words.counts < size))
    whole = mix64(span_hashes(words.hashes, words.first[short], words.first[short + 1]) + words.counts[short].astype(np.uint64))
    hashes, owners = np.concatenate([hashes, whole]), np.concatenate([owners, short])
    order = np.lexsort((hashes, owners))
    hashes, owners = hashes[order], owners[order]
    fresh = np.ones(len(hashes), dtype=bool)
    fresh[1:] = (hashes[1:] != hashes[:-1]) | (owners[1:] != owners[:-1])
    return hashes[fresh], owners[fresh]


def blocks(batches: Iterable[pa.RecordBatch], column: str | int, max_bytes: int = BLOCK_BYTES) -> Iterator[pa.RecordBatch]:
    """Slices of the batches whose texts hold about ``max_bytes`` at most, or one longer text."""
    for batch in batches:
        _, bounds = text_bytes(batch.column(column))
        at = 0
        while at < batch.num_rows:
            stop = max(at + 1, int(np.searchsorted(bounds, bounds[at] + max_bytes, side="right")) - 1)
            yield batch.slice(at, stop - at)
            at = stop
