"""Open-ended company profiles as one row per attribute."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, functions as F

_STRING = r'"(?:[^"\\]++|\\.)*+"'
# A bare NaN or Infinity after anything but quoted text; the first group is what comes before it.
_BARE_NUMBER = rf'\G((?:[^"NI-]++|{_STRING}|-(?!Infinity))*+)(NaN|-?Infinity)'
# JSON has no such numbers. They are read as strings that begin with this character.
_MARK = "\x00"


def _nesting(text: Column) -> Column:
    """How many objects and lists lie within each other at most."""
    brackets = F.regexp_replace(F.regexp_replace(text, _STRING, ""), r"[^\[\]{}]++", "")
    steps = F.transform(F.split(brackets, ""), lambda b: F.when(b.isin("[", "{"), 1).when(b.isin("]", "}"), -1).otherwise(0))
    deepest = F.aggregate(steps, F.struct(F.lit(0).alias("now"), F.lit(0).alias("most")), lambda seen, step: F.struct(
        (seen["now"] + step).alias("now"), F.greatest(seen["most"], seen["now"] + step).alias("most")))
    return deepest["most"]


def profile_attributes(profiles: DataFrame) -> DataFrame:
    """Every single value inside each profile's ``info``, at any depth, with its path, type and value.

    Keys are joined by dots and list positions, from 0, stand in brackets. Empty objects and
    lists have a row of their own; an empty profile has none. Bare NaN and infinities are numbers.
    """
    spark = profiles.sparkSession
    text = F.regexp_replace("info", _BARE_NUMBER, r'$1"\\u0000$2"')
    depth = profiles.agg(F.max(_nesting(F.col("info")))).first()[0] or 0
    rows = profiles.select("ticker", F.lit("").alias("path"), F.parse_json(text).alias("value"))
    for _ in range(depth):
        inner = spark.tvf.variant_explode_outer(F.col("value").outer()).toDF("pos", "key", "inner")
        step = F.when(F.col("key").isNotNull(), F.concat(F.when(F.col("path") == "", "").otherwise("."), "key")).when(
            F.col("pos").isNotNull(), F.concat(F.lit("["), "pos", F.lit("]"))).otherwise("")
        rows = rows.lateralJoin(inner).select(
            "ticker", F.concat("path", step).alias("path"), F.when(F.col("pos").isNull(), F.col("value")).otherwise(F.col("inner")).alias("value"))
    kind = F.schema_of_variant("value")
    content = F.try_variant_get("value", "$", "string")
    bare = (kind == "STRING") & content.startswith(_MARK)
    named = (F.when(bare, "number").when(kind == "STRING", "string").when(kind == "BOOLEAN", "boolean").when(kind == "VOID", "null")
             .when(kind.startswith("OBJECT"), "object").when(kind.startswith("ARRAY"), "list").otherwise("number"))
    return rows.where("path != ''").select("ticker", "path", named.alias("type"), content.alias("content"), bare.alias("bare")).select(
        "ticker", "path", "type", F.when(F.col("type").isin("string", "boolean"), F.col("content")).alias("text"),
        F.when(F.col("type") == "number", F.when(F.col("bare"), F.substring("content", 2, 9)).otherwise(F.col("content")).cast("double")).alias("number"))
