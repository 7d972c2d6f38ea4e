import hashlib
import os
import random

import pytest
from samples import rows

from tickstar.llm.sentence_pieces import PieceEncoder, encode_documents, encoded

ODD = ["a", "th", " ", "  ", "▁", "é", "é", "ß", "\n", "\t", "\r", "中", "aaaa", "==", "\U0001f600", "\x00", "<s>", "<0x41>", "ing", "://", "　"]


@pytest.fixture(scope="module")
def model_file():
    return os.path.join(os.environ["TOKENIZER_DIR"], "piece_bpe_32k.model")


@pytest.fixture(scope="module")
def encoder(model_file):
    return PieceEncoder(model_file)


def test_ids_equal_the_librarys_on_random_texts(encoder):
    pick = random.Random(5)
    pieces = [p.replace("▁", " ") for p in encoder.scores]
    for n in range(6000):
        text = "".join(pick.choice(ODD if n % 2 else pieces) for _ in range(pick.randrange(30)))
        assert encoder.encode(text).tolist() == encoder.model.encode(text), text


def test_a_long_text_without_spaces(encoder):
    pick = random.Random(6)
    text = "".join(pick.choice("abcdefgh") for _ in range(60_000))
    assert encoder.encode(text).tolist() == encoder.model.encode(text)


def test_backtracking_matches_merging(encoder):
    for word in ["▁hello", "aaaaaaaaaaa", "▁▁▁▁▁x", "unbelievablest", "====>>>=="]:
        assert encoder.split(word) == encoder.merged(word)


def test_a_full_memory_changes_no_ids(encoder, monkeypatch):
    from tickstar.llm import sentence_pieces

    monkeypatch.setattr(sentence_pieces, "REMEMBERED", 20)
    for _, text, *_ in rows():
        assert encoder.encode(text or "").tolist() == encoder.model.encode(text or "")


def test_every_row_is_encoded_and_decoded(docs, no_docs, model_file, encoder):
    got = sorted(((r.doc_id, r.ids, r.decoded) for r in encoded(docs, model_file).collect()), key=repr)
    ids = [(i, encoder.model.encode(t or "")) for i, t, *_ in rows()]
    assert got == sorted(((i, x, encoder.model.decode(x)) for i, x in ids), key=repr)
    assert encoded(no_docs, model_file).count() == 0


def test_digests_of_all_documents(spark, sf001, encoder):
    def sha(text):
        return hashlib.sha256(text.encode()).hexdigest()

    table = spark.read.parquet(f"{sf001}/documents.parquet").collect()
    ids = {r.doc_id: encoder.model.encode(r.text or "") for r in table}
    want = {i: (len(x), sha(",".join(map(str, x))), sha(encoder.model.decode(x))) for i, x in ids.items()}
    assert {r.doc_id: (r.n_tokens, r.ids_sha256, r.decoded_sha256) for r in encode_documents(spark, sf001).collect()} == want
