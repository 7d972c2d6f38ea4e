"""Threshold-scaled sketches: every shingle hash below a fixed share of the hash space.

Whether a shingle is kept depends on its hash alone. The sketch of a union is therefore the
union of the sketches, and the share of one sketch found in another estimates how much of
one text the other contains, whatever their lengths.
"""

from __future__ import annotations

import base64
from collections.abc import Iterator

import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import DoubleType, StringType

from tickstar.llm.words import blocks, shingles, split_words

SHINGLE_WORDS = 5
KEPT_SHARE = 1 / 4
# Six bytes a hash: the fixed share leaves 46 bits that tell shingles apart.
_HASH_BYTES = 6
_THRESHOLD = int(KEPT_SHARE * (1 << 8 * _HASH_BYTES)).to_bytes(_HASH_BYTES, "big")


def sketches(texts: pa.Array, shingle_words: int = SHINGLE_WORDS, share: float = KEPT_SHARE) -> list[bytes]:
    """The sorted kept hashes of every text, as big-endian bytes."""
    hashes, owners = shingles(split_words(texts), shingle_words)
    kept = hashes >> np.uint64(64 - 8 * _HASH_BYTES)
    # A text keeps its smallest hash in any case, so no text with words has an empty sketch.
    smallest = np.ones(len(owners), dtype=bool)
    smallest[1:] = owners[1:] != owners[:-1]
    below = (kept < np.uint64(int(share * (1 << 8 * _HASH_BYTES)))) | smallest
    raw = np.ascontiguousarray(kept[below].astype(">u8")).view(np.uint8).reshape(-1, 8)[:, 8 - _HASH_BYTES :].tobytes()
    bounds = _HASH_BYTES * np.searchsorted(owners[below], np.arange(len(texts) + 1))
    return [raw[a:b] for a, b in zip(bounds[:-1], bounds[1:], strict=True)]


def fingerprinted(rows: DataFrame, columns: dict[str, str], shingle_words: int = SHINGLE_WORDS,
                  share: float = KEPT_SHARE) -> DataFrame:
    """Replace text columns by their fingerprints: ``columns`` maps each text to its new name.

    A fingerprint is the Base64 text of the sketch. Equal texts have equal fingerprints.
    A text with fewer words than a shingle is one shingle; null, empty and blank texts have
    the empty fingerprint. All other columns are kept, but for those that already have a new name.
    """
    fields = [f for f in rows.schema.fields if f.name not in {*columns, *columns.values()}]
    rows = rows.select(*(F.col(f"`{name}`") for name in [*(f.name for f in fields), *columns]))
    schema = ", ".join([*(f"`{f.name}` {f.dataType.simpleString()}" for f in fields), *(f"`{c}` string" for c in columns.values())])

    def draw(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for block in blocks(batches, next(iter(columns))):
            drawn = [pa.array([base64.b64encode(s).decode() for s in sketches(block.column(c), shingle_words, share)], pa.string())
                     for c in columns]
            yield pa.RecordBatch.from_arrays([*(block.column(f.name) for f in fields), *drawn],
                                             [*(f.name for f in fields), *columns.values()])

    return rows.mapInArrow(draw, schema)


def _likeness(a: str, b: str) -> float:
    left, right = (np.frombuffer(base64.b64decode(x), dtype=f"S{_HASH_BYTES}") if x else [] for x in (a, b))
    if not len(left) or not len(right):
        return float(len(left) == len(right))
    x, y = {*left.tolist()}, {*right.tolist()}
    return len(x & y) / min(len(x), len(y))


@F.pandas_udf(DoubleType())
def likeness(left: pd.Series, right: pd.Series) -> pd.Series:
    """Estimated containment of the smaller text in the larger, 0 to 1; two empty ones are alike."""
    return pd.Series([_likeness(a or "", b or "") for a, b in zip(left, right, strict=True)], dtype="float64")


def merged(fingerprint: Column) -> Column:
    """Aggregate: the fingerprint of all texts of a group together, for fingerprints with the usual share."""
    return _merge(fingerprint)


@F.pandas_udf(StringType())
def _merge(fingerprints: pd.Series) -> str:
    raw = b"".join(base64.b64decode(x) for x in fingerprints if x)
    hashes = sorted({raw[i : i + _HASH_BYTES] for i in range(0, len(raw), _HASH_BYTES)})
    # Small texts keep a hash above the threshold; together they would weigh too much.
    hashes = [h for h in hashes if h < _THRESHOLD] or hashes[:1]
    return base64.b64encode(b"".join(hashes)).decode()
