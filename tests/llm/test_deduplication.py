from collections import Counter, defaultdict
from itertools import combinations

import numpy as np
import pyarrow as pa
import pytest
from samples import WORD, prose, rows, table

from tickstar.llm.near_duplicates import link_sets, near_duplicates, super_min_hashes
from tickstar.llm.substrings import without_repeats
from tickstar.llm.words import mix64, split_words


def kept_words(texts, window):
    split = [WORD.findall(t or "") for t in texts]
    seen = Counter(tuple(w[i : i + window]) for w in split for i in range(len(w) - window + 1))
    out = []
    for w in split:
        gone = {i + k for i in range(len(w) - window + 1) if seen[tuple(w[i : i + window])] > 1 for k in range(window)}
        out.append([x for i, x in enumerate(w) if i not in gone])
    return out


@pytest.mark.parametrize("window", [1, 5, 35])
def test_repeats_match_brute_force(docs, window):
    want = Counter((i, tuple(k)) for (i, *_), k in zip(rows(), kept_words([r[1] for r in rows()], window), strict=True))
    got = without_repeats(docs, window).collect()
    assert Counter((r.doc_id, tuple(WORD.findall(r.text or ""))) for r in got) == want
    words = {r[0]: len(WORD.findall(r[1] or "")) for r in rows()}
    assert all(r.n_words == words[r.doc_id] and r.n_removed == sum(s.end - s.start for s in r.removed) for r in got)


def test_repeats_keep_other_text_and_columns(docs, no_docs):
    got = {r.doc_id: r for r in without_repeats(docs).collect()}
    source = {r[0]: r for r in rows()}
    untouched = [r for r in got.values() if not r.n_removed]
    assert untouched and all(r.text == source[r.doc_id][1] for r in untouched)
    assert all((r.lang, r.row_key) == (source[i][3], source[i][6]) for i, r in got.items())
    assert without_repeats(no_docs).count() == 0


def shingle_set(text, size):
    w = WORD.findall((text or "").translate({c: c + 32 for c in range(65, 91)}))
    return {tuple(w[i : i + size]) for i in range(max(1, len(w) - size + 1))} if w else set()


def brute_components(data, size, percent=80):
    sets = [shingle_set(r[1], size) for r in data]
    root = list(range(len(data)))
    find = lambda x: x if root[x] == x else find(root[x])
    for a, b in combinations(range(len(data)), 2):
        shared = len(sets[a] & sets[b])
        if shared and 100 * shared >= percent * len(sets[a] | sets[b]):
            root[find(a)] = find(b)
    groups = defaultdict(list)
    for i, r in enumerate(data):
        # Repeated rows are one document, with or without words.
        groups[find(i) if sets[i] else ("none", r[0], r[1])].append(r[0])
    least = {k: min((i for i in v if i is not None), default=None) for k, v in groups.items()}
    return Counter((r[0], len(sets[i]), least[find(i) if sets[i] else ("none", r[0], r[1])]) for i, r in enumerate(data))


@pytest.mark.parametrize("size", [2, 5])
def test_near_duplicates_match_brute_force(docs, size):
    got = near_duplicates(docs, size).collect()
    assert Counter((r.doc_id, r.n_shingles, r.component_id) for r in got) == brute_components(rows(), size)
    assert all(r.kept == (r.doc_id == r.component_id) for r in got)


def test_large_groups_are_linked_across_chunks(spark):
    """Copies with ever more edits: some reach the group through few others only."""
    data = []
    for i in range(90):
        words = prose(120, 1, 10_000).split()
        for k in range(i % 16):
            words[(7 * k + i) % 120] = f"x{i}-{k}"
        data.append((i, " ".join(words), None, None, None, None, None))
    got = near_duplicates(table(spark, data), 2, chunk=16).collect()
    assert Counter((r.doc_id, r.n_shingles, r.component_id) for r in got) == brute_components(data, 2)


def test_no_documents(no_docs):
    assert near_duplicates(no_docs).count() == 0


def test_signatures_estimate_similarity():
    pool = mix64(np.arange(1500, dtype=np.uint64))
    a, b = pool[:1000], pool[500:]
    signature = super_min_hashes(np.concatenate([a, b]), np.repeat([0, 1], 1000), 2)
    assert abs((signature[0] == signature[1]).mean() - 1 / 3) < 0.1


def test_links_reach_through_a_chain():
    sets = [range(0, 100), range(5, 105), range(10, 110), range(15, 115), range(500, 600)]
    hashes = np.concatenate([np.array(s, dtype=np.uint64) for s in sets])
    assert link_sets(hashes, np.repeat(np.arange(5), 100), 5, 90) == [0, 0, 0, 0, 4]


def test_repeats_do_not_depend_on_arrow_batches(spark):
    """Wide columns beside the text change where Arrow cuts batches, not what is found."""
    data = [(i, prose(60, i % 40), "s" * (i * 37 % 900), None, None, None, None) for i in range(120)]
    spark.conf.set("spark.sql.execution.arrow.maxBytesPerBatch", 9_000)
    try:
        got = {r.doc_id: r.n_removed for r in without_repeats(table(spark, data)).collect()}
    finally:
        spark.conf.unset("spark.sql.execution.arrow.maxBytesPerBatch")
    assert got == dict.fromkeys(range(120), 60)


def test_many_loose_members_visit_in_parties(spark):
    """Texts that share a band with a hub but few links: every chunk gets several parties of visitors."""
    data = []
    for i in range(120):
        words = prose(60, 3, 10_000).split()
        for k in range(8 + i % 5):
            words[(11 * k + 5 * (i // 2)) % 60] = f"x{i // 2}-{k}"
        data.append((i, " ".join(words), None, None, None, None, None))
    got = near_duplicates(table(spark, data), 2, chunk=8).collect()
    assert Counter((r.doc_id, r.n_shingles, r.component_id) for r in got) == brute_components(data, 2)


def test_words_that_agree_modulo_powers_of_two_have_different_hashes():
    # Polynomial hashes of these two are equal modulo 2^64, whatever their base.
    x, y = "a", "b"
    for _ in range(10):
        x, y = x + y, y + x
    assert len(set(split_words(pa.array([f"{x} {y}"])).hashes)) == 2


def test_word_hashes_depend_on_their_bytes_alone():
    words = [prose(1, i) * (1 + i % 90) for i in range(300)] + ["é" * n for n in range(1, 300)]
    together = split_words(pa.array([" ".join(words)])).hashes
    alone = np.concatenate([split_words(pa.array([w])).hashes for w in words])
    assert (together == alone).all() and len(set(together)) == len(set(words))
