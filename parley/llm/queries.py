"""The text operators applied to the stored tables below a folder."""

from __future__ import annotations

import os

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from parley.llm import divergence, leaks, licences, likelihood, lines, mixing, near, private, quality, tokens


def _documents(spark: SparkSession, root: str) -> DataFrame:
    return spark.read.parquet(f"{root}/documents.parquet")


def section_tokens(spark: SparkSession, root: str) -> DataFrame:
    """Tokens of every line of every document, for budgets and for packing by section."""
    return tokens.count_section_tokens(_documents(spark, root))


def benchmark_leaks(spark: SparkSession, root: str) -> DataFrame:
    """Documents that hold a benchmark item, also an edited one, and where."""
    return leaks.find_leaks(_documents(spark, root), spark.read.parquet(f"{root}/benchmark.parquet"))


def document_licences(spark: SparkSession, root: str) -> DataFrame:
    """The licences that each document names or carries."""
    return licences.find_licences(_documents(spark, root)).select("doc_id", "licences", "licence_sentences")


def text_likelihoods(spark: SparkSession, root: str) -> DataFrame:
    """How probable each text is under a model of the other texts, to find garbled and off-topic ones."""
    return likelihood.score_texts(_documents(spark, root), os.path.join(os.environ["TOKENIZER_DIR"], "piece_bpe_32k.model"))


def near_copies(spark: SparkSession, root: str) -> DataFrame:
    """Groups of documents that are nearly the same, and the one of each to keep."""
    return near.near_copies(_documents(spark, root)).drop("key")


def document_quality(spark: SparkSession, root: str) -> DataFrame:
    """Which documents are worth training on, with the measures behind each verdict."""
    return quality.judge_quality(_documents(spark, root)).drop("key", "common_lines")


def private_spans(spark: SparkSession, root: str) -> DataFrame:
    """Where documents hold personal data or credentials."""
    return private.digest_private(_documents(spark, root))


def source_mix(spark: SparkSession, root: str) -> DataFrame:
    """Which documents go into a mix in which rare sources, languages and topics weigh more."""
    return mixing.mix(_documents(spark, root)).drop("key")


def repeated_lines(spark: SparkSession, root: str) -> DataFrame:
    """How many lines each document loses to earlier ones, and a digest of the text that stays."""
    documents = _documents(spark, root).select("doc_id", "text", F.size(F.split(F.coalesce("text", F.lit("")), "\n")).cast("long").alias("n_lines"))
    return lines.drop_repeated_lines(documents).select(
        "doc_id", "n_lines", "n_dropped", F.sha2(F.coalesce("text", F.lit("")).cast("binary"), 256).alias("kept_sha256"))


def source_divergence(spark: SparkSession, root: str) -> DataFrame:
    """How far the vocabularies of the sources lie apart, to find mislabelled and generated ones."""
    return divergence.source_divergence(_documents(spark, root))
