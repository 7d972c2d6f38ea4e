"""Checks: each must fail on data planted to break it."""

from __future__ import annotations

from tickstar.operators import quality


def _keys(spark, values):
    return spark.createDataFrame([(v,) for v in values], "k string")


def test_check_unique(spark):
    got = {(r.value, r.n) for r in quality.check_unique(_keys(spark, ["a", "a", "b", None, None]), "k").collect()}
    assert got == {("a", 2)}


def test_check_not_null(spark):
    assert quality.check_not_null(_keys(spark, ["a", "a", "b", None, None]), "k").count() == 2


def test_check_relationships(spark):
    orphans = quality.check_relationships(_keys(spark, ["a", "z", None]), "k", _keys(spark, ["a"]), "k")
    assert [r.k for r in orphans.collect()] == ["z"]


def test_check_suite_counts_each_rule(spark):
    dim = spark.createDataFrame([("p1",), ("p1",), (None,)], "company_pk string")
    fact = spark.createDataFrame([("t1", "p1"), ("t1", None), (None, "p9"), ("t3", "p1")],
                                 "transaction_id string, company_pk string")
    got = {(r.model, r.column, r.check): (r.failures, r.passed) for r in quality.check_suite(dim, fact).collect()}
    assert got == {
        ("dim_company", "company_pk", "unique"): (1, False),
        ("dim_company", "company_pk", "not_null"): (1, False),
        ("fact_stock_prices", "transaction_id", "unique"): (1, False),
        ("fact_stock_prices", "transaction_id", "not_null"): (1, False),
        ("fact_stock_prices", "company_pk", "not_null"): (1, False),
        ("fact_stock_prices", "company_pk", "relationships"): (1, False),
    }


def test_lookup_keeps_facts_without_a_match(spark):
    from tickstar.operators.lookup import dimension_lookup

    facts = spark.createDataFrame([("t1", "A"), ("t2", "Z"), ("t3", None)], "transaction_id string, ticker string")
    dim = spark.createDataFrame([("A", "pa"), (None, "pn")], "ticker string, company_pk string")
    got = {(r.transaction_id, r.company_pk) for r in dimension_lookup(facts, dim).collect()}
    assert got == {("t1", "pa"), ("t2", None), ("t3", None)}
