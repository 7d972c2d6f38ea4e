import os
import random
from collections import Counter, defaultdict
from zlib import crc32

import numpy as np
import pytest
from samples import WORD, prose, rows, table

from tickstar.llm.mixing import mixed, mixing_plan, share_out, three_one_two
from tickstar.llm.packing import Packer, packed, token_ids
from tickstar.llm.sharding import CELLS, balanced_shards, difference_partition
from tickstar.llm.tokens import load_tokenizer


def test_differencing_balances_indivisible_groups():
    sizes = {i: 1000 + 37 * i % 611 for i in range(200)}
    parts = difference_partition(sizes, 8)
    sums = Counter()
    for key, part in parts.items():
        sums[part] += sizes[key]
    assert parts.keys() == sizes.keys() and max(sums.values()) - min(sums.values()) <= 5
    assert sorted(difference_partition({0: 8, 1: 7, 2: 6, 3: 5, 4: 4}, 2).values()).count(0) in (2, 3)


def test_shards_hold_every_row_once(docs, no_docs):
    got = balanced_shards(docs, 8).collect()
    want = Counter((r[0], len((r[1] or "").encode()) + 1, crc32((r[1] or "").encode())) for r in rows())
    assert Counter((r.doc_id, r["size"], r.text_crc32) for r in got) == want
    slots, shards = defaultdict(list), defaultdict(set)
    for r in got:
        slots[r.shard].append(r.slot)
        shards[r.text_crc32].add(r.shard)
    assert all(sorted(s) == list(range(len(s))) for s in slots.values())
    assert all(len(s) == 1 for s in shards.values())
    assert balanced_shards(no_docs, 8).count() == 0


def test_heavy_texts_of_one_hash_cell_part(spark):
    """Two texts that make up all bytes go to different shards, though their hashes fall in one cell."""
    cells = defaultdict(list)
    for r in spark.range(2000).selectExpr("'text ' || id AS text", f"pmod(xxhash64('text ' || id), {CELLS}) AS cell").collect():
        cells[r.cell].append(r.text)
    pair = next(c for c in cells.values() if len(c) > 1)[:2]
    got = balanced_shards(spark.createDataFrame([(i, pair[i % 2]) for i in range(100)], "doc_id long, text string"), 2).collect()
    assert Counter(r.shard for r in got) == {0: 50, 1: 50}


def test_capped_shares_go_to_the_others():
    assert share_out({"a": 10, "b": 100, "c": 100}, {"a": 3, "b": 1, "c": 2}, 150, 2) == {"a": 20.0, "b": 130 / 3, "c": 260 / 3}
    assert share_out({"a": 10, "b": 0}, {"a": 1, "b": 1}, 50, 2) == {"a": 20.0, "b": 0.0}


def test_shares_keep_to_their_least():
    assert share_out({"a": 100, "b": 100, "c": 100}, {"a": 3, "b": 1, "c": 2}, 450, 2, 1) == {"a": 200.0, "b": 100.0, "c": 150.0}
    assert share_out({"a": 10, "b": 100, "c": 0}, {"a": 9, "b": 1, "c": 1}, 110, 2, 1) == {"a": 10.0, "b": 100.0, "c": 0.0}


def test_mix_meets_its_targets(spark):
    data = [(i, prose(20 + i % 9, i), (None, "b", "a", "c")[i % 4 if i % 3 else 0], None, None, "clash", None) for i in range(2000)]
    docs = table(spark, data)
    got = mixed(docs, mixing_plan(docs, three_one_two, 1.5)).collect()
    again = mixed(docs.repartition(7), mixing_plan(docs.repartition(5), three_one_two, 1.5)).collect()
    assert sorted((r.doc_id, r.copies) for r in got) == sorted((r.doc_id, r.copies) for r in again)
    taken, target = Counter(), {}
    for r in got:
        assert r["size"] == 20 + r.doc_id % 9 and 0 <= r.copies <= 2
        taken[r.source] += r["size"] * r.copies
        target[r.source] = r.target
    assert all(abs(taken[s] - target[s]) <= 28 for s in target)
    assert sum(target.values()) == pytest.approx(1.5 * sum(r["size"] for r in got))


def test_mix_of_awkward_rows(docs, no_docs):
    got = mixed(docs, mixing_plan(docs, three_one_two, 1.5)).collect()
    assert Counter((r.doc_id, r["size"]) for r in got) == Counter((r[0], len(WORD.findall(r[1] or ""))) for r in rows())
    assert mixed(no_docs, mixing_plan(no_docs, three_one_two, 1.5)).count() == 0


def test_packer_fills_gaps_without_padding():
    packer = Packer()
    lengths = [(i * 7919) % 3000 + 1 for i in range(500)]
    for i, n in enumerate(lengths):
        packer.add(i, n)
    pieces = packer.pack(last=True)
    sequences, starts = Counter(), defaultdict(list)
    for doc, start, length, sequence, offset, _, _ in pieces:
        assert offset == sequences[sequence]
        sequences[sequence] += length
        starts[doc].append((start, length))
    assert all(n & (n - 1) == 0 and n <= 1024 for n in sequences.values())
    for i, n in enumerate(lengths):
        at = 0
        for start, length in sorted(starts[i]):
            assert start == at
            at += length
        assert at == n
    steps = Counter()
    for _, _, length, _, _, window, step in pieces:
        steps[window, step] += length
    assert max(steps.values()) == 8192


def test_packed_ids_are_the_tokenizers(docs, no_docs):
    from tokenizers import Tokenizer

    file = os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_50k.json")
    extra = ["a  b", "a   b \n c", " lead", "trail  ", "x   y", "a<|endoftext|> b", "\n\n x", "it's  \t tab"]
    session = docs.sparkSession
    both = docs.select("doc_id", "text").where("doc_id >= 0").distinct().unionByName(
        session.createDataFrame([(1000 + i, t) for i, t in enumerate(extra)], "doc_id long, text string"))
    whole = defaultdict(list)
    for r in packed(both, file).collect():
        assert len(r.ids) == 4 * r.length
        whole[r.doc_id].append((r.start, bytes(r.ids)))
    tokenizer = Tokenizer.from_file(file)
    for r in both.collect():
        ids = [*tokenizer.encode(r.text or "", add_special_tokens=False).ids, 0]
        assert b"".join(b for _, b in sorted(whole[r.doc_id])) == b"".join(i.to_bytes(4, "little") for i in ids)
    assert packed(no_docs, file).count() == 0


def test_ids_equal_the_tokenizers_own():
    file = os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_50k.json")
    tokenizer, pick = load_tokenizer(file), random.Random(8)
    odd = ["a", "'s", " ", "  ", "\n", "\t", "\r\n", "é", "é", "<|endoftext|>", "\xa0", "　", "\x1c", "中", "ab", "the", "12", "²", "!!", "\x00", "\U0001f600"]
    texts = ["".join(pick.choice(odd) for _ in range(pick.randrange(20))) for _ in range(4000)]
    texts += [t or "" for _, t, *_ in rows()] + [" " * 1_000_000 + "after a gap"]
    for text in texts:
        want = tokenizer.encode(text, add_special_tokens=False).ids
        assert np.frombuffer(token_ids(text, file), dtype="<u4").tolist() == want


def test_mixing_allows_any_other_column_names(docs):
    named = docs.selectExpr("doc_id", "text", "source", "1 AS _repeats", "2 AS _source", "3 AS `a.b`", "4 AS _size", "5 AS row")
    out = mixed(named, mixing_plan(named, three_one_two, 1.5))
    assert out.columns[:8] == named.columns and out.count() == docs.count()
    assert tuple(out.first())[3:8] == (1, 2, 3, 4, 5)
