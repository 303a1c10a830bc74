"""From raw documents to a training corpus, in stages that each write their result.

Quality rules first, since what they reject needn't be compared; then near copies,
so that the later stages see each text once; then benchmark items, personal data
and the mix.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from parley.llm import leaks, mixing, near, private, quality
from parley.session import run_dir


def _key() -> Column:
    return F.xxhash64("doc_id", "text")


def reject_poor(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drop documents that fail the quality rules, and boilerplate lines from the others."""
    return quality.clean_documents(docs)


def drop_copies(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Keep one document of each group of near copies."""
    kept = near.near_copies(docs, width=5).filter("kept").select("key").distinct()
    return docs.withColumn("key", _key()).join(kept, "key", "left_semi").dropDuplicates(["key"]).drop("key")


def drop_leaks(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drop documents that hold a benchmark item."""
    found = leaks.find_leaks(docs, spark.read.parquet(f"{sf_dir}/benchmark.parquet")).select("doc_id").distinct()
    return docs.join(found, docs["doc_id"].eqNullSafe(found["doc_id"]), "left_anti")


def redact_private(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Put placeholders where personal data and credentials were."""
    return private.redact(docs)


def sample_mix(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Draw the documents of the mix."""
    drawn = mixing.mix(docs).filter("sampled").select("key").distinct()
    return docs.withColumn("key", _key()).join(drawn, "key", "left_semi").drop("key")


STAGES = [
    ("quality rules", reject_poor),
    ("near copies", drop_copies),
    ("benchmark items", drop_leaks),
    ("personal data", redact_private),
    ("source mix", sample_mix),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Apply all stages to the documents below a folder and return the corpus."""
    folder = run_dir(spark, "corpus")
    docs = spark.read.parquet(f"{sf_dir}/documents.parquet")
    for place, (_, stage) in enumerate(STAGES):
        stage(spark, docs, sf_dir).write.parquet(f"{folder}/{place}")
        docs = spark.read.parquet(f"{folder}/{place}")
    return docs
