"""From raw documents to packed training sequences.

Every stage takes a Spark session, the documents that the stage before it left
and the folder of the input tables, and returns the documents that stay. The
last one returns where each document lies in the training sequences.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from lakeform.llm import language_id, line_dedup, mixing, near_dedup, packing
from lakeform.llm.storage import stored


def keep_known_languages(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drop documents without a letter and those in no clear language; fill in missing languages."""
    model = language_id.train(docs.select(F.col("lang").alias("label"), "text"))
    judged = language_id.identify(docs, model).where((F.col("lang_pred") != language_id.UNKNOWN) & ~F.col("ambiguous"))
    return judged.withColumn("lang", F.coalesce("lang", "lang_pred")).select(*docs.columns)


def drop_shared_lines(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Keep every line that several documents share in one of them only."""
    return line_dedup.drop_shared_lines(docs).withColumn("n_chars", F.char_length("text").cast("long")).select(*docs.columns)


def keep_one_of_each_group(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drop near-duplicates of an earlier document."""
    dropped = near_dedup.near_duplicates(docs).where(~F.col("kept")).select("doc_id").distinct()
    return docs.join(dropped, "doc_id", "left_anti").select(*docs.columns)


def mix_domains(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drop or repeat documents so that good, poor and toxic text have their target shares."""
    labels = spark.read.parquet(f"{sf_dir}/labels.parquet")
    return mixing.mixed_documents(docs, mixing.labelled_domains(docs, labels))


def pack_sequences(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Place every document in training sequences."""
    return packing.packed_documents(docs)


STAGES = [
    ("language", keep_known_languages),
    ("lines", drop_shared_lines),
    ("near duplicates", keep_one_of_each_group),
    ("mixing", mix_domains),
    ("packing", pack_sequences),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """All stages over the ``documents`` table; each one's result is stored before the next begins."""
    docs = spark.read.parquet(f"{sf_dir}/documents.parquet")
    for name, stage in STAGES:
        docs = stored(stage(spark, docs, sf_dir), name.replace(" ", "-"))
    return docs
