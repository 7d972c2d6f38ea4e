"""Data-quality checks. Each returns its violating rows; no rows means a pass."""

from __future__ import annotations

from functools import reduce

from pyspark.sql import DataFrame, functions as F


def check_unique(df: DataFrame, col: str) -> DataFrame:
    """Non-null values of ``col`` that occur more than once: ``value, n``.

    A plain grouped count: it is combined map-side before the shuffle, so a
    value held by a third of all rows costs one partial count per task.
    """
    return (df.where(F.col(col).isNotNull())
            .groupBy(F.col(col).alias("value"))
            .agg(F.count(F.lit(1)).alias("n"))
            .where(F.col("n") > 1))


def check_not_null(df: DataFrame, col: str) -> DataFrame:
    """Rows whose ``col`` is NULL."""
    return df.where(F.col(col).isNull())


def check_relationships(child: DataFrame, col: str, parent: DataFrame, field: str) -> DataFrame:
    """Child rows whose non-null ``col`` equals no parent ``field``."""
    parent_keys = parent.select(F.col(field).alias("_parent_key")).where(F.col("_parent_key").isNotNull())
    return (child.where(F.col(col).isNotNull())
            .join(parent_keys, F.col(col) == F.col("_parent_key"), "left_anti"))


def _report(model: str, column: str, check: str, failures) -> DataFrame:
    return failures.select(F.lit(model).alias("model"), F.lit(column).alias("column"),
                           F.lit(check).alias("check"), F.col("failures").cast("bigint").alias("failures"))


def _violations(df: DataFrame) -> DataFrame:
    return df.agg(F.count(F.lit(1)).alias("failures"))


def check_suite(dim: DataFrame, fact: DataFrame) -> DataFrame:
    """The six declared checks of the star schema, one report row each.

    ``failures`` counts distinct duplicated values for ``unique``, NULL rows
    for ``not_null`` and orphan rows for ``relationships``; ``passed`` is
    ``failures = 0``. Each not-null count is a conditional count, and the two
    on the fact share one scan; each check reads only its own columns.
    """
    # Both not-null counts of the fact in one pass, emitted as two report rows.
    fact_nulls = fact.agg(F.count_if(F.col("transaction_id").isNull()).alias("tid"),
                          F.count_if(F.col("company_pk").isNull()).alias("pk")).select(F.explode(F.array(
                              F.struct(F.lit("transaction_id").alias("column"), F.col("tid").alias("failures")),
                              F.struct(F.lit("company_pk").alias("column"), F.col("pk").alias("failures")))).alias("r"))
    fact_null_rows = fact_nulls.select(F.lit("fact_stock_prices").alias("model"), "r.column",
                                       F.lit("not_null").alias("check"), F.col("r.failures").cast("bigint").alias("failures"))
    dim_nulls = dim.agg(F.count_if(F.col("company_pk").isNull()).alias("failures"))
    rows = [
        _report("dim_company", "company_pk", "unique", _violations(check_unique(dim, "company_pk"))),
        _report("dim_company", "company_pk", "not_null", dim_nulls),
        _report("fact_stock_prices", "transaction_id", "unique",
                _violations(check_unique(fact, "transaction_id"))),
        fact_null_rows,
        _report("fact_stock_prices", "company_pk", "relationships",
                _violations(check_relationships(fact, "company_pk", dim, "company_pk"))),
    ]
    return reduce(DataFrame.unionByName, rows).withColumn("passed", F.col("failures") == 0)


def _over_models(select: str) -> str:
    from tickstar.operators.parse import PARSED_PRICES_SQL
    from tickstar.plans.models import DIM_COMPANY_SQL, FACT_STOCK_PRICES_SQL, STAGED_PRICES_SQL
    return (f"WITH parsed AS ({PARSED_PRICES_SQL}), staged AS ({STAGED_PRICES_SQL}), "
            f"dim AS ({DIM_COMPANY_SQL}), fact AS ({FACT_STOCK_PRICES_SQL}) {select}")


# Reference SQL (DuckDB, over views of the raw logs) for the checks as they
# are applied to the star schema, used by the tests.
BAR_KEYS_WITH_VERSIONS_SQL = _over_models("""
SELECT transaction_id AS value, count(*) AS n FROM parsed
WHERE transaction_id IS NOT NULL GROUP BY transaction_id HAVING count(*) > 1
""")

FACTS_WITHOUT_COMPANY_SQL = _over_models("SELECT * FROM fact WHERE company_pk IS NULL")

BARS_OF_UNKNOWN_TICKERS_SQL = _over_models("""
SELECT s.transaction_id, s.ticker AS value FROM staged AS s
WHERE s.ticker IS NOT NULL AND NOT EXISTS (SELECT 1 FROM dim AS d WHERE d.ticker = s.ticker)
""")

CHECK_SUITE_SQL = _over_models("""
SELECT model, "column", "check", failures, failures = 0 AS passed FROM (
SELECT 'dim_company' AS model, 'company_pk' AS "column", 'unique' AS "check",
       (SELECT count(*) FROM (SELECT company_pk FROM dim WHERE company_pk IS NOT NULL
                              GROUP BY company_pk HAVING count(*) > 1)) AS failures
UNION ALL SELECT 'dim_company', 'company_pk', 'not_null', (SELECT count(*) FROM dim WHERE company_pk IS NULL)
UNION ALL SELECT 'fact_stock_prices', 'transaction_id', 'unique',
       (SELECT count(*) FROM (SELECT transaction_id FROM fact WHERE transaction_id IS NOT NULL
                              GROUP BY transaction_id HAVING count(*) > 1))
UNION ALL SELECT 'fact_stock_prices', 'transaction_id', 'not_null',
       (SELECT count(*) FROM fact WHERE transaction_id IS NULL)
UNION ALL SELECT 'fact_stock_prices', 'company_pk', 'not_null', (SELECT count(*) FROM fact WHERE company_pk IS NULL)
UNION ALL SELECT 'fact_stock_prices', 'company_pk', 'relationships',
       (SELECT count(*) FROM fact AS f WHERE f.company_pk IS NOT NULL
          AND NOT EXISTS (SELECT 1 FROM dim AS d WHERE d.company_pk = f.company_pk))
) AS report
""")
