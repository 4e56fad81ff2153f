"""From raw documents to packed training sequences: quality selection, near-duplicate
removal, replacement of personal data, tokenising and packing."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from lakeshore.llm.ngram_join import near_duplicates
from lakeshore.llm.packing import pack_table
from lakeshore.llm.resampling import resample
from lakeshore.llm.surrogates import replace_personal_data, session_key
from lakeshore.session import checkpoint_root, work_dir

#: Most document ids that are broadcast; beyond it they are joined by a shuffle.
BROADCAST_IDS = 1_000_000


def _without(docs: DataFrame, ids: DataFrame, key: str = "doc_id") -> DataFrame:
    """``docs`` less those whose ``key`` is in ``ids``."""
    checkpoint_root(docs.sparkSession)
    ids = ids.distinct().checkpoint()
    return docs.join(F.broadcast(ids) if ids.count() <= BROADCAST_IDS else ids, key, "left_anti")


def keep_good(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Documents that importance resampling draws. Those of the quality classifier's
    poor side go; null and empty texts count as poor."""
    kept = resample(docs, spark.read.parquet(f"{sf_dir}/labels.parquet")).select("doc_id")
    return _without(docs, docs.select("doc_id").join(kept, "doc_id", "left_anti"))


def keep_one_of_each_group(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """One document of each group of near-duplicates, the one with the smallest id.
    Rows that share an id but not a text are documents of their own; texts without
    words all stay."""
    checkpoint_root(spark)
    if docs.groupBy("doc_id").count().where("count > 1 or doc_id is null").isEmpty():
        rows = docs.withColumn("_row", F.col("doc_id"))
    else:
        # Rows are numbered in the order of their ids, and stored so that the numbers stay.
        ordered = docs.orderBy(F.col("doc_id").asc_nulls_last(), F.xxhash64("text"))
        rows = ordered.withColumn("_row", F.monotonically_increasing_id()).checkpoint()
    groups = near_duplicates(rows.select(F.col("_row").alias("doc_id"), "text"))
    return _without(rows, groups.where("doc_id <> component_id").select(F.col("doc_id").alias("_row")), "_row").drop("_row")


def hide_personal_data(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """All documents, with surrogates for personal data and ``n_chars`` brought up to date."""
    replaced = replace_personal_data(docs, session_key(spark))
    return replaced.withColumn("n_chars", F.length("text").cast("long")).select(docs.columns)


def pack_sequences(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """The place of every piece of every document in the training sequences."""
    return pack_table(docs)


STAGES = [
    ("quality", keep_good),
    ("near duplicates", keep_one_of_each_group),
    ("personal data", hide_personal_data),
    ("packing", pack_sequences),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """All stages over the documents table; each writes Parquet that the next one reads."""
    docs, folder = spark.read.parquet(f"{sf_dir}/documents.parquet"), work_dir(spark, "corpus")
    for number, (_, stage) in enumerate(STAGES):
        stage(spark, docs, sf_dir).write.parquet(f"{folder}/{number}")
        docs = spark.read.parquet(f"{folder}/{number}")
    return docs
