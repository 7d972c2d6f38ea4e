"""Physical plans keep the properties the jobs rely on at scale."""

from __future__ import annotations

import datetime as dt
import re

from tickstar import jobs
from tickstar.operators.quality import check_suite
from tickstar.plans import models
from tickstar.sources.tables import read_table

UTC = dt.timezone.utc


def _plan(df) -> str:
    return df._jdf.queryExecution().executedPlan().toString()


def _final_plan(df) -> str:
    df.collect()
    return df._jdf.queryExecution().executedPlan().toString()


def test_staged_prices_read_two_columns_and_limit_before_the_shuffle(spark, odd_dir):
    plan = _plan(models.stg_stock_prices(read_table(spark, odd_dir, "price_json")))
    assert "ReadSchema: struct<record_content:string,ingestion_time:timestamp>" in plan
    final = re.search(r"WindowGroupLimit .*Final", plan).start()
    partial = re.search(r"WindowGroupLimit .*Partial", plan).start()
    # The tree prints top-down: the only hash exchange sits between the final
    # top-1 (after the shuffle) and the partial one (before it).
    exchanges = [m.start() for m in re.finditer(r"Exchange hashpartitioning\(transaction_id", plan)]
    assert len(exchanges) == 1 and final < exchanges[0] < partial


def test_fact_broadcasts_the_bounded_dimension(spark, odd_dir):
    star = jobs._built_star(spark, odd_dir, "plan_fact")
    fact = models.fact_stock_prices(star.staged_prices(), star.dim())
    plan = _final_plan(fact)
    assert "BroadcastHashJoin" in plan and "LeftOuter" in plan
    assert "SortMergeJoin" not in plan


def test_checks_scan_only_key_columns_and_share_the_null_scan(spark, odd_dir):
    star = jobs._built_star(spark, odd_dir, "plan_checks")
    plan = _plan(check_suite(star.dim(), star.fact()))
    schemas_read = re.findall(r"ReadSchema: (struct<[^>]*>)", plan)
    assert set(schemas_read) <= {"struct<company_pk:string>", "struct<transaction_id:string>",
                                 "struct<transaction_id:string,company_pk:string>"}
    # The fact's two not-null counts come from one scan of both key columns.
    assert schemas_read.count("struct<transaction_id:string,company_pk:string>") == 1
    assert "PushedFilters: [IsNotNull(transaction_id)]" in plan
