"""Hierarchical packing of token sequences into windows of several lengths.

Every document becomes token ids plus an end id. Full windows are cut off its front; the
rest is routed to the shortest window tier that holds it. Tiers are packed from the longest
down: each sequence opens with the longest piece left, and its gap is filled with the
largest shorter pieces that fit, at last with a cut from a longer one. Windows are powers of
two, so a full sequence of any tier needs no padding. Sequences of one tier are dealt into
step groups that hold the same number of tokens.

Each task packs the rows it reads. Nothing is shuffled, memory holds one block of
documents, and a repeated task gives the same sequences.
"""

from __future__ import annotations

import json
import os
from collections import defaultdict
from collections.abc import Iterator
from functools import lru_cache

import numpy as np
import pyarrow as pa
import tiktoken
from pyspark import TaskContext
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tickstar.llm.tables import read
from tickstar.llm.tokens import load_tokenizer
from tickstar.llm.words import blocks

WINDOWS = (1024, 512, 256, 128)
STEP_TOKENS = 8192
_ID_BYTES = 4
# How byte-level BPE parts a text before it merges bytes.
_WORDS = r"'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+|\s+(?!\S)|\s+"


def _byte_characters() -> dict[str, int]:
    """The character that byte-level vocabularies write for each byte: itself if printable, else one from 256 on."""
    printable = [*range(33, 127), *range(161, 173), *range(174, 256)]
    others = [byte for byte in range(256) if byte not in printable]
    return {chr(byte): byte for byte in printable} | {chr(256 + n): byte for n, byte in enumerate(others)}


@lru_cache(maxsize=1)
def byte_level_encoding(tokenizer_file: str) -> tiktoken.Encoding:
    """A byte-level BPE file as an encoding that works on bytes, several times faster than the file's own library.

    Both merge the same pairs in the same order, as the ids of such a file follow the order of its merges.
    """
    with open(tokenizer_file, encoding="utf-8") as file:
        spec = json.load(file)
    before, model = spec["pre_tokenizer"], spec["model"]
    merged = [model["vocab"]["".join(m.split(" ") if isinstance(m, str) else m)] for m in model["merges"]]
    usual = (before["type"], before["add_prefix_space"], before.get("use_regex", True)) == ("ByteLevel", False, True)
    if not usual or spec["normalizer"] or merged != sorted(merged):
        raise ValueError("not a plain byte-level BPE file")
    special = {token["content"]: token["id"] for token in spec["added_tokens"]}
    value = _byte_characters()
    ranks = {bytes(map(value.__getitem__, token)): rank for token, rank in model["vocab"].items() if token not in special}
    return tiktoken.Encoding("byte-level", pat_str=_WORDS, mergeable_ranks=ranks, special_tokens=special)


def token_ids(text: str, tokenizer_file: str) -> bytes:
    """The ids of a text, as little-endian 32-bit integers."""
    try:
        ids = byte_level_encoding(tokenizer_file).encode_to_numpy(text, allowed_special="all")
    except ValueError:  # more white space in a row than the encoding can part, several 100,000 characters
        ids = np.array(load_tokenizer(tokenizer_file).encode(text, add_special_tokens=False).ids)
    return ids.astype("<u4").tobytes()


class Packer:
    """Packs pieces (document, start, length) into sequences; documents are any values."""

    def __init__(self, windows: tuple[int, ...] = WINDOWS, step_tokens: int = STEP_TOKENS):
        self.windows, self.step_tokens = sorted(windows, reverse=True), step_tokens
        self.by_length: dict[int, list] = defaultdict(list)
        self.lengths = 0  # bit n is set while a piece of n tokens waits
        self.waiting = 0
        self.sequences = 0
        self.per_tier: dict[int, int] = defaultdict(int)
        self.out: list[tuple] = []

    def put(self, doc, start: int, length: int) -> None:
        self.by_length[length].append((doc, start))
        self.lengths |= 1 << length
        self.waiting += length

    def take(self, length: int) -> tuple:
        pieces = self.by_length[length]
        doc, start = pieces.pop()
        if not pieces:
            self.lengths ^= 1 << length
        self.waiting -= length
        return doc, start, length

    def add(self, doc, length: int) -> None:
        """Cut full windows off a document's front and leave the rest to its tier."""
        longest = self.windows[0]
        whole = length - length % longest
        for start in range(0, whole, longest):
            self.close(longest, [(doc, start, longest)])
        if length > whole:
            self.put(doc, whole, length - whole)

    def close(self, window: int, pieces: list[tuple]) -> None:
        step = self.per_tier[window] * window // self.step_tokens
        self.per_tier[window] += 1
        offset = 0
        for doc, start, length in pieces:
            self.out.append((doc, start, length, self.sequences, offset, window, step))
            offset += length
        self.sequences += 1

    def fill(self, window: int) -> None:
        """One full sequence of ``window`` tokens out of the waiting pieces."""
        gap, pieces = window, []
        while gap:
            fitting = self.lengths & ((2 << gap) - 1)
            if fitting:
                pieces.append(self.take(fitting.bit_length() - 1))
            else:
                doc, start, length = self.take((self.lengths & -self.lengths).bit_length() - 1)
                pieces.append((doc, start, gap))
                self.put(doc, start + gap, length - gap)
            gap -= pieces[-1][2]
        self.close(window, pieces)

    def pack(self, last: bool) -> list[tuple]:
        """The sequences that can be filled now; with ``last``, all that is left.

        The very last tokens go to sequences of ever smaller powers of two.
        """
        while self.waiting >= self.windows[0]:
            longest = self.lengths.bit_length() - 1
            self.fill(min(w for w in self.windows if w >= longest))
        while last and self.waiting:
            self.fill(1 << self.waiting.bit_length() - 1)
        done, self.out = self.out, []
        return done


def packed(docs: DataFrame, tokenizer_file: str, end_id: int = 0, key: str = "doc_id", text: str = "text",
           windows: tuple[int, ...] = WINDOWS, step_tokens: int = STEP_TOKENS) -> DataFrame:
    """One row per piece of a document: its ids and its place in a sequence.

    Columns: key, start and length in the document's ids, ids (little-endian 32-bit),
    doc_tokens, sequence_id, offset, window (the sequence's length) and step (its group
    within the task and tier). A null or empty text is the end id alone; repeated rows are
    packed separately; other columns are ignored. ``windows`` must be powers of two.
    """
    tokenizer_file = os.path.abspath(tokenizer_file)
    key_type = docs.schema[key].dataType.simpleString()
    end = end_id.to_bytes(_ID_BYTES, "little")
    schema = (f"`{key}` {key_type}, start long, length long, ids binary, doc_tokens long, sequence_id long, "
              "offset long, window int, step long")

    def pack(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        first_id = TaskContext.get().partitionId() << 36
        packer = Packer(windows, step_tokens)
        arrow_key = None

        def rows(last: bool) -> pa.RecordBatch:
            done = packer.pack(last)
            columns = list(zip(*done, strict=True)) if done else [()] * 7
            ids = [doc[1][_ID_BYTES * s : _ID_BYTES * (s + n)] for doc, s, n, *_ in done]
            return pa.RecordBatch.from_arrays([
                pa.array([doc[0] for doc in columns[0]], arrow_key), pa.array(columns[1], pa.int64()), pa.array(columns[2], pa.int64()),
                pa.array(ids, pa.binary()), pa.array([len(doc[1]) // _ID_BYTES for doc in columns[0]], pa.int64()),
                pa.array([first_id + s for s in columns[3]], pa.int64()), pa.array(columns[4], pa.int64()),
                pa.array(columns[5], pa.int32()), pa.array(columns[6], pa.int64())],
                [key, "start", "length", "ids", "doc_tokens", "sequence_id", "offset", "window", "step"])

        for block in blocks(batches, "text"):
            arrow_key = block.schema.field("key").type
            for doc, content in zip(block.column("key").to_pylist(), block.column("text").to_pylist(), strict=True):
                ids = token_ids(content or "", tokenizer_file) + end
                packer.add((doc, ids), len(ids) // _ID_BYTES)
            yield rows(last=False)
        if arrow_key is not None:
            yield rows(last=True)

    return docs.select(F.col(key).alias("key"), F.col(text).alias("text")).mapInArrow(pack, schema)


def pack_documents(spark, data_dir: str) -> DataFrame:
    """All documents packed into sequences of at most 1,024 tokens."""
    file = os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_50k.json")
    return packed(read(spark, data_dir, "documents"), file).select(
        "doc_id", "start", "length", F.crc32("ids").alias("ids_crc32"), "doc_tokens", "sequence_id", "offset", "window", "step")
