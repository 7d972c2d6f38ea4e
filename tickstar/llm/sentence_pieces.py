"""Exact encoding with a merge-type SentencePiece model, by backtracking, and decoding.

Merging picks pieces by score, not by length, so taking the longest piece everywhere can go
wrong. But a sequence of pieces is the one that merging gives if, and only if, merging the
text of every two neighbours gives those two again. The encoder therefore takes the longest
piece at each place, checks it against its left neighbour by merging the two again, and steps
back to a shorter one where that fails. A place from which no sequence led on is marked, so
that it is never tried twice.
"""

from __future__ import annotations

import os
import re
from collections.abc import Iterator
from functools import lru_cache

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tickstar.llm.tables import read
from tickstar.llm.words import blocks

SPACE = "▁"
# Distinct stretches of text, and pairs of neighbours, that a worker remembers before it
# starts afresh. They bound its memory, not what it encodes.
REMEMBERED = 300_000
_REMEMBERED_LENGTH = 64
_NEVER = float("-inf")


def _id_bytes(ids: list[int]) -> bytes:
    return np.array(ids, dtype="<i4").tobytes()


class PieceIds(dict):
    """The id of every piece as a little-endian 32-bit integer; other characters have those of their bytes."""

    def __init__(self, model):
        byte_ids = [model.piece_to_id(f"<0x{byte:02X}>") for byte in range(256)]
        reserved = (model.is_control, model.is_unknown, model.is_byte)
        usual = [i for i in range(model.get_piece_size()) if not any(kind(i) for kind in reserved)]
        if not all(map(model.is_byte, byte_ids)) or any(map(model.is_unused, usual)):
            raise ValueError("the model must have a piece for every byte and no unused pieces")
        super().__init__((model.id_to_piece(i), _id_bytes([i])) for i in usual)
        self.byte_ids = byte_ids
        self.scores = {model.id_to_piece(i): model.get_score(i) for i in usual}

    def __missing__(self, character: str) -> bytes:
        return _id_bytes([self.byte_ids[byte] for byte in character.encode()])


class PieceEncoder(dict):
    """Ids of stretches of text, remembered. When it is full, those not met again are forgotten first."""

    def __init__(self, model_file: str):
        import ahocorasick
        from sentencepiece import SentencePieceProcessor

        super().__init__()
        self.model = SentencePieceProcessor(model_file=model_file)
        self.piece_ids = PieceIds(self.model)
        self.scores = self.piece_ids.scores
        self.earlier: dict[str, bytes] = {}
        # Read backwards, a text shows at each place the pieces that begin there, the longest first.
        self.backwards = ahocorasick.Automaton()
        for piece in self.scores:
            self.backwards.add_word(piece[::-1], piece)
        self.backwards.make_automaton()
        self.pairs: dict[tuple[str, str], bool] = {}
        # Where no piece reaches over the start of a word, a tab or a line end, the stretches
        # between them can be encoded on their own.
        over = re.compile(rf"[^{SPACE}]{SPACE}|.[\t\n]|[\t\n].", re.DOTALL)
        apart = not any(map(over.search, self.scores))
        self.stretches = re.compile(rf"{SPACE}*[^{SPACE}\t\n]+|{SPACE}+|[\t\n]+" if apart else r".+", re.DOTALL)

    def merged(self, text: str) -> list[str]:
        """The pieces of a short text: join the best-scored neighbours, the leftmost first, while any can be."""
        parts, score_of = list(text), self.scores.get
        scores = [score_of(a + b, _NEVER) for a, b in zip(parts, parts[1:])]
        while scores and (best := max(scores)) != _NEVER:
            at = scores.index(best)
            parts[at : at + 2] = [parts[at] + parts[at + 1]]
            del scores[at]
            if at:
                scores[at - 1] = score_of(parts[at - 1] + parts[at], _NEVER)
            if at < len(scores):
                scores[at] = score_of(parts[at] + parts[at + 1], _NEVER)
        return parts

    def compatible(self, left: str, right: str) -> bool:
        """Whether merging leaves the two as they are; an empty ``left`` stands for the text's start."""
        return self.merged(left + right) == ([left, right] if left else [right])

    def shorter(self, piece: str) -> str:
        """The longest piece, or else the one character, that ``piece`` begins with."""
        return next(piece[:n] for n in range(len(piece) - 1, 0, -1) if n == 1 or piece[:n] in self.scores)

    def longest_from(self, text: str) -> list[str]:
        """The longest piece that begins at each place, or the character there if none does."""
        found, last = list(text), -1
        for end, piece in self.backwards.iter(text[::-1]):
            if end != last:
                found[-1 - end] = piece
                last = end
        return found

    def split(self, text: str) -> list[str]:
        """The pieces that merging makes of the whole text."""
        longest, pairs = self.longest_from(text), self.pairs
        failed = None  # once needed, a bit for every place, set if no sequence leads on from it
        taken, at, piece = [""], 0, longest[0]
        while True:
            pair = taken[-1], piece
            fits = pairs.get(pair)
            if fits is None:
                fits = pairs[pair] = self.compatible(*pair)
            end = at + len(piece)
            if fits and not (failed and failed[end >> 3] >> (end & 7) & 1):
                taken.append(piece)
                if end == len(text):
                    return taken[1:]
                at, piece = end, longest[end]
                continue
            while len(piece) == 1:
                failed = failed or bytearray(len(text) // 8 + 1)
                failed[at >> 3] |= 1 << (at & 7)
                piece = taken.pop()
                at -= len(piece)
            piece = self.shorter(piece)

    def __missing__(self, text: str) -> bytes:
        ids = self.earlier.get(text)
        if ids is None:
            ids = b"".join(map(self.piece_ids.__getitem__, self.split(text)))
        if len(text) <= _REMEMBERED_LENGTH:
            self[text] = ids
        return ids

    def encode(self, text: str) -> np.ndarray:
        """The ids of a whole text, as 32-bit integers."""
        if len(self) > REMEMBERED:
            self.earlier = dict(self)
            self.clear()
        if len(self.pairs) > REMEMBERED:
            self.pairs.clear()
        stretches = self.stretches.findall(self.model.normalize(text))
        return np.frombuffer(b"".join(map(self.__getitem__, stretches)), dtype="<i4")


@lru_cache(maxsize=1)
def _encoder(model_file: str) -> PieceEncoder:
    """The worker process's encoder, so that its next task starts with what this one has learnt."""
    return PieceEncoder(model_file)


def encoded(docs: DataFrame, model_file: str, key: str = "doc_id", text: str = "text") -> DataFrame:
    """One row per document: key, ids and decoded, the text that the ids decode to.

    The ids equal those of the sentencepiece library without begin, end or sampling. Characters
    without a piece become their bytes. A null text counts as empty and has no ids; repeated
    rows are kept; other columns are ignored. ``model_file`` must be readable on every executor.
    """
    model_file = os.path.abspath(model_file)

    def encode(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        encoder = _encoder(model_file)
        for block in blocks(batches, "text"):
            ids = [encoder.encode(t or "") for t in block.column("text").to_pylist()]
            bounds = np.cumsum([0, *map(len, ids)])
            yield pa.RecordBatch.from_arrays([
                block.column("key"), pa.ListArray.from_arrays(pa.array(bounds, pa.int32()), pa.array(np.concatenate(ids))),
                pa.array([encoder.model.decode(i.tolist()) for i in ids], pa.string())], [key, "ids", "decoded"])

    schema = f"`{key}` {docs.schema[key].dataType.simpleString()}, ids array<int>, decoded string"
    return docs.select(F.col(f"`{key}`").alias("key"), F.col(f"`{text}`").alias("text")).mapInArrow(encode, schema)


def encode_documents(spark, data_dir: str) -> DataFrame:
    """Token counts of all documents, with digests of their ids and of the decoded texts."""
    out = encoded(read(spark, data_dir, "documents"), os.path.join(os.environ["TOKENIZER_DIR"], "piece_bpe_32k.model"))
    return out.select("doc_id", F.size("ids").cast("long").alias("n_tokens"),
                      F.sha2(F.concat_ws(",", F.col("ids").cast("array<string>")), 256).alias("ids_sha256"),
                      F.sha2("decoded", 256).alias("decoded_sha256"))
