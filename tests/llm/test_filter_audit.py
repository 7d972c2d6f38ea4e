import re
from itertools import permutations

from samples import WORD, rows

from tickstar.llm.filter_audit import TEXT_FILTERS, audit_filters, audited, with_failures


def failures(docs):
    """Per document, the letters of the filters that it fails, from whole texts."""
    first = {}
    for i, text in docs:
        if i is not None:
            first[text or ""] = min(i, first.get(text or "", i))
    out = []
    for i, text in docs:
        text = text or ""
        words = WORD.findall(text)
        fails = {"A": len(words) < 200, "B": 100 * len(set(words)) < 50 * len(words), "C": 100 * len(re.findall("[A-Z]", text)) > 3 * len(text),
                 "D": bool(re.search("[#$%&*|]", text)), "E": i is not None and i > first[text]}
        out.append("".join(f for f, failed in fails.items() if failed))
    return out


def replay(parts):
    """Apply the filters in every order to lists of (failed letters, good, toxic)."""
    want = {}
    for part, docs in parts.items():
        removed_by = dict.fromkeys("ABCDE", 0)
        for order in permutations("ABCDE"):
            left = docs
            for step, f in enumerate(order, 1):
                gone, left = [d for d in left if f in d[0]], [d for d in left if f not in d[0]]
                removed_by[f] += len(gone)
                want[part, "".join(order), step] = (len(left), len(gone), sum(f in d[0] for d in docs) - len(gone), sum(d[0] == f for d in docs),
                                                    sum(d[1] for d in gone), sum(d[2] for d in gone))
        for key, counts in want.items():
            if key[0] == part:
                want[key] = (*counts, removed_by[key[1][key[2] - 1]])
    return want


def test_report_matches_a_replay_of_all_orders(docs, no_docs):
    flagged = with_failures(docs, keep=("source",)).selectExpr("*", "doc_id % 3 = 0 AS good", "doc_id % 5 = 0 AS toxic")
    letters = dict(zip("ABCDE", (*TEXT_FILTERS, "is_copy"), strict=True))
    got = {tuple(r)[:3]: tuple(r)[3:] for r in audited(flagged, letters, part="source").collect()}
    parts = {}
    for (i, _, source, *_), failed in zip(rows(), failures([r[:2] for r in rows()]), strict=True):
        parts.setdefault(source or "", []).append((failed, i is not None and i % 3 == 0, i is not None and i % 5 == 0))
    assert got == replay(parts)
    assert audited(with_failures(no_docs).selectExpr("*", "false AS good", "false AS toxic"), letters, part="lang").count() == 0


def test_all_documents(spark, sf001):
    def read(name):
        return spark.read.parquet(f"{sf001}/{name}.parquet").collect()

    labels = {r.doc_id: (r.quality == 1, r.toxic == 1) for r in read("labels")}
    table, parts = read("documents"), {}
    for r, failed in zip(table, failures([(r.doc_id, r.text) for r in table]), strict=True):
        parts.setdefault(r.lang or "", []).append((failed, *labels.get(r.doc_id, (False, False))))
    assert {tuple(r)[:3]: tuple(r)[3:] for r in audit_filters(spark, sf001).collect()} == replay(parts)
