"""Dimension lookup for the price fact."""

from __future__ import annotations

from pyspark.sql import DataFrame

def dimension_lookup(facts: DataFrame, dim: DataFrame, on: str = "ticker",
                     key: str = "company_pk") -> DataFrame:
    """Left equi-join of facts to the dimension, fetching ``key``.

    Facts without a match, or with a NULL ``on``, get a NULL key; none is
    dropped and, as dimension values of ``on`` are unique, none multiplied.
    The dimension holds one row per symbol; the planner broadcasts it when its
    measured size is under ``spark.sql.autoBroadcastJoinThreshold`` (adaptive
    execution re-checks the size at run time) and otherwise shuffles both
    sides, where adaptive skew handling splits the partition of a hot symbol.
    """
    return facts.join(dim.select(on, key), on, "left")

