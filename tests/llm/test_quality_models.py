from collections import Counter
from zlib import crc32

import numpy as np
from samples import WORD, rows

from tickstar.llm.quality_model import fit_additive, learn_quality, score_documents, scored
from tickstar.llm.quality_rules import fit_forest, judged, learn_rules
from tickstar.llm.statistics import labelled_sample


def base_counts(text):
    text = text or ""
    words = WORD.findall(text)
    triples = Counter(tuple(words[i : i + 3]) for i in range(len(words) - 2))
    repeated = {i + k for i in range(len(words) - 2) if triples[tuple(words[i : i + 3])] > 1 for k in range(3)}
    lines = [x for x in text.split("\n") if WORD.search(x)]
    return len(words), sum(map(len, words)), sum(c in "#*$%&|<>" for c in text), len(lines) - len(set(lines)), len(repeated)


def labels_of(docs):
    """Made-up labels: texts of few distinct words are bad."""
    return docs.selectExpr("doc_id", "CAST(doc_id % 7 != 0 AS int) AS label").where("doc_id IS NOT NULL").distinct()


def test_base_statistics_match_brute_force(spark):
    data = [*((r[0], r[1]) for r in rows()), (100, "a b\n\na b\n a b\na b"), (101, "\n"), (102, "x <b>|*\nx <b>|*\n"), (103, "\nq\nq")]
    docs = spark.createDataFrame(data, "doc_id long, text string")
    got = judged(docs, learn_rules(docs, labels_of(docs))).collect()
    want = Counter((i, *base_counts(t)) for i, t in data)
    assert Counter((r.doc_id, r.n_words, r.word_chars, r.n_symbols, r.n_dup_lines, r.n_repeat_words) for r in got) == want
    for r in got:
        assert r.base_failed == (r.n_words < 50 or 100 * r.n_repeat_words > 50 * r.n_words)
        assert not (r.base_failed and r.kept)


def noisy_rule(n=4000, seed=3):
    draw = np.random.default_rng(seed)
    x = draw.normal(size=(n, 4))
    return x, ((x[:, 0] > 0) ^ (x[:, 1] > 0)).astype(float), (x[:, 2] + draw.normal(scale=0.3, size=n) < 0).astype(float)


def test_additive_model_learns_interactions_on_held_out_rows():
    x, either, _ = noisy_rule()
    model = fit_additive(x[:3000], either[:3000], pair_rounds=40)
    assert ((model(x[3000:]) >= 0.5) == either[3000:]).mean() > 0.9


def test_trees_learn_and_keep_their_direction():
    x, _, falling = noisy_rule()
    forest = fit_forest(x[:3000], falling[:3000], np.array([0, 0, -1, 0]))
    assert ((forest(x[3000:]) >= 0.5) == falling[3000:]).mean() > 0.85
    line = np.repeat(x[:50], 40, axis=0)
    line[:, 2] = np.tile(np.linspace(-3, 3, 40), 50)
    assert (np.diff(forest(line).reshape(50, 40), axis=1) <= 1e-12).all()


def test_models_without_labels_give_defined_scores(docs, no_docs):
    model = learn_quality(no_docs, labels_of(no_docs))
    got = scored(docs, model).collect()
    assert len(got) == len(rows()) and all(r.score == 0.5 and r.predicted == 1 for r in got)
    assert judged(no_docs, learn_rules(no_docs, labels_of(no_docs))).count() == 0


def test_held_out_labels_have_no_influence(spark, sf001, tmp_path):
    def is_held_out(doc_id):
        return crc32(str(doc_id).encode()) % 3 == 1

    labels = [tuple(r) for r in spark.read.parquet(f"{sf001}/labels.parquet").select("doc_id", "quality", "toxic").collect()]
    turned = [(i, 1 - q if is_held_out(i) else q, t) for i, q, t in labels]
    assert turned != labels
    scores = []
    for name, rows_ in (("given", labels), ("turned", turned)):
        spark.read.parquet(f"{sf001}/documents.parquet").write.parquet(f"{tmp_path}/{name}/documents.parquet")
        spark.createDataFrame(rows_, "doc_id long, quality int, toxic int").write.parquet(f"{tmp_path}/{name}/labels.parquet")
        scores.append({r.doc_id: (r.held_out, r.score, r.predicted) for r in score_documents(spark, f"{tmp_path}/{name}").collect()})
    assert scores[0] == scores[1]
    assert all(held_out == is_held_out(i) and predicted == (score >= 0.5) for i, (held_out, score, predicted) in scores[0].items())


def test_the_sample_is_bounded_where_an_id_has_many_rows(spark):
    docs = spark.createDataFrame([(1, f"text {n}") for n in range(300)], "doc_id long, text string")
    features, labels = labelled_sample(docs, spark.createDataFrame([(1, 1)], "doc_id long, label int"), rows=10)
    assert len(features) == len(labels) == 10
