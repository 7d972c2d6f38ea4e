from collections import Counter

from samples import prose, table

import corpus_pipeline


def test_stages_take_effect_and_keep_the_columns(spark, tmp_path):
    passage = prose(60, 50, 5000)
    good = [prose(200, i, 5000) for i in range(60)]
    texts = [*good, good[0], good[1] + " end", f"{good[2][:500]} {passage}", f"{passage} {prose(90, 77, 5000)}", *("spam spam # | " * (40 + i) for i in range(40)), None, ""]
    data = [(i, t, "ab"[i % 2], None, None, None, None) for i, t in enumerate(texts)]
    docs = table(spark, data).selectExpr("*", "length(text) AS n_chars")
    docs.write.parquet(f"{tmp_path}/documents.parquet")
    spark.createDataFrame([(i, int(i < 64)) for i in range(104)], "doc_id long, quality int").write.parquet(f"{tmp_path}/labels.parquet")
    seen = []
    for _, stage in corpus_pipeline.STAGES[:-1]:
        docs = corpus_pipeline.stored(stage(spark, docs, str(tmp_path)), "test")
        assert len(docs.columns) == 8
        seen.append([(r.doc_id, r.text) for r in docs.collect()])
    accepted, distinct, cut, mixed = seen
    assert {i for i, _ in accepted} == set(range(64))
    assert {i for i, _ in distinct} == set(range(64)) - {60, 61}
    assert len(cut) == len(distinct) and not any(passage[:200] in t for _, t in cut)
    assert {i for i, _ in mixed} == {i for i, _ in cut} and len(mixed) > 1.3 * len(cut)
    pieces = corpus_pipeline.run(spark, str(tmp_path))
    assert {r.doc_id for r in pieces.select("doc_id").distinct().collect()} == {i for i, _ in mixed}


def test_repeated_rows_stay_once_with_their_text(spark, tmp_path):
    """Rows delivered twice, copies without ids and two versions under one id leave one whole text each."""
    texts = [prose(120, i, 5000) for i in range(6)]
    data = [(0, texts[0], "a"), (0, texts[0], "a"), (1, texts[1], "b"), (1, texts[1], "a"), (None, texts[2], None), (None, texts[2], None),
            (None, f"{texts[2]} end", None), (3, texts[3], "a"), (3, f"{texts[3]} end", "a"), (4, texts[4], "a"), (None, texts[5], "a"), (5, texts[5], "a"),
            (6, "", "a"), (7, "", "a")]
    docs = table(spark, [(*row, None, None, None, None) for row in data]).selectExpr("*", "length(text) AS n_chars")
    distinct = corpus_pipeline.drop_near_duplicates(spark, docs, str(tmp_path))
    cut = corpus_pipeline.cut_repeated_passages(spark, corpus_pipeline.stored(distinct, "test"), str(tmp_path)).collect()
    assert sorted((r.doc_id is None, r.doc_id or 0) for r in cut) == [(False, i) for i in (0, 1, 3, 4, 5, 6, 7)] + [(True, 0)]
    assert sorted(r.text.removesuffix(" end") for r in cut) == sorted([*texts, "", ""])


def test_source_mix_weighs_the_whole_corpus(spark, tmp_path):
    """The heaviest source doubles, the lightest stays as it is, and a source without words is kept."""
    data = [(i, prose(20, i), "abc"[i % 3], None, None, None, None) for i in range(600)] + [(600, "", "d", None, None, None, None)]
    mix = corpus_pipeline.repeat_by_source(spark, table(spark, data), str(tmp_path)).collect()
    taken = Counter(r.source for r in mix)
    assert (taken["a"], taken["b"], taken["d"]) == (400, 200, 1) and abs(taken["c"] - 300) <= 1
    assert {r.doc_id for r in mix} == set(range(601))


def test_no_documents(spark, no_docs, tmp_path):
    docs = no_docs.selectExpr("*", "length(text) AS n_chars")
    spark.createDataFrame([], "doc_id long, quality int").write.parquet(f"{tmp_path}/labels.parquet")
    for _, stage in corpus_pipeline.STAGES:
        docs = stage(spark, docs, str(tmp_path))
    assert docs.count() == 0
