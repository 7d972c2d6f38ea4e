"""Raw documents to packed training sequences, in five stages.

Every stage takes (spark, docs, data_dir) and returns a DataFrame. ``run`` writes each
stage's result to the cluster's shared folder and reads it again as the next one's input,
so a stage never repeats the work of those before it.
"""

from __future__ import annotations

import os

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from tickstar.llm.mixing import mixed, mixing_plan, three_one_two
from tickstar.llm.near_duplicates import near_duplicates, row_key
from tickstar.llm.packing import packed
from tickstar.llm.quality_model import learn_quality, scored
from tickstar.llm.substrings import without_repeats
from tickstar.llm.tables import bound_batches, read, stored


def _whole_row(docs: DataFrame):
    """All columns as one, so that no added column can clash with them."""
    return F.struct(*(F.col(f"`{c}`") for c in docs.columns)).alias("row")


def drop_low_quality(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """Documents that the quality classifier, fitted to the labelled ones, accepts.

    Null and empty texts are scored like any other; repeated rows are judged alike. Without
    labels every document stays.
    """
    labels = read(spark, data_dir, "labels").select("doc_id", F.col("quality").alias("label"))
    model = learn_quality(docs, labels)
    return scored(docs.select("text", _whole_row(docs)), model, keep=("row",)).where("predicted = 1").select("row.*")


def drop_near_duplicates(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """One row, of the document with the smallest doc_id, of each group of near-duplicates.

    Of rows with the same doc_id and text one stays, chosen by the other columns.
    """
    bound_batches(spark)
    documents = near_duplicates(docs).groupBy(F.col("row_key").alias("_key"), "chosen_key").agg(F.count("*").alias("rows"))
    several = stored(documents.where("_key != chosen_key OR rows > 1"), "grouped-documents")
    # Stored by itself, so that Spark knows how few they are and doesn't move all documents to find them.
    repeated = stored(several.where("_key = chosen_key").select("_key"), "repeated-documents")
    single = docs.join(several, row_key() == F.col("_key"), "left_anti")
    copies = docs.join(repeated, row_key() == F.col("_key"), "left_semi").select(
        _whole_row(docs), row_key().alias("key"), F.xxhash64(F.to_json(_whole_row(docs))).alias("order"))
    first = copies.withColumn("n", F.row_number().over(Window.partitionBy("key").orderBy("order"))).where("n = 1")
    return single.unionByName(first.select("row.*"))


def cut_repeated_passages(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """All documents, without the passages that they share. n_chars follows the text.

    Null texts stay null; a text that is all shared passages becomes empty or blank and stays.
    """
    bound_batches(spark)
    return without_repeats(docs).withColumn("n_chars", F.char_length("text").cast("long")).select(*docs.columns)


def repeat_by_source(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """Half as many words again as there are, mixed by source weight, with every document once or more.

    A null source is a source of its own; null, empty and blank texts stay once.
    """
    plan = mixing_plan(docs, three_one_two, share=1.5, most=2.0, least=1.0)
    taken = mixed(docs.select("doc_id", "text", "source", _whole_row(docs)), plan)
    return taken.select("row", F.explode(F.sequence(F.lit(1), "copies"))).select("row.*")


def pack_sequences(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """The pieces of all documents in sequences of up to 1,024 tokens, with their token ids.

    A null or empty text is its end token alone; repeated rows are packed each.
    """
    bound_batches(spark)
    return packed(docs, os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_50k.json"))


STAGES = [
    ("quality classifier", drop_low_quality),
    ("near-duplicates", drop_near_duplicates),
    ("repeated passages", cut_repeated_passages),
    ("source mix", repeat_by_source),
    ("packing", pack_sequences),
]


def run(spark: SparkSession, data_dir: str) -> DataFrame:
    """All stages over the documents table; returns the packed pieces."""
    docs = read(spark, data_dir, "documents")
    for name, stage in STAGES[:-1]:
        docs = stored(stage(spark, docs, data_dir), name.replace(" ", "-"))
    return STAGES[-1][1](spark, docs, data_dir)
