"""Prepares a document corpus for training, stage after stage.

Each stage reads what the one before has kept, written as Parquet. All but the last
return documents: the language stage drops texts in no language, line removal keeps
one of nearly equal lines over all documents, near-duplicate removal keeps one
document of each group, and mixing repeats or leaves out documents so that sources
meet their targets. The last stage encodes the mix.
"""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from civicledger.llm import bpe, language, lines, mixing, simhash
from civicledger.session import work_dir
from civicledger.sources.tables import table_path


def language_stage(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    return language.keep_identified(docs)


def line_stage(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    kept = lines.drop_repeated_lines(docs).select(docs.columns)
    return kept.withColumn("n_chars", F.length("text")) if "n_chars" in docs.columns else kept


def near_duplicate_stage(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    return simhash.keep_one_per_group(docs)


def mixing_stage(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    return mixing.repeat_to_targets(docs)


def encoding_stage(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    return bpe.encoded_documents(docs)


STAGES: list[tuple[str, Callable[[SparkSession, DataFrame, str], DataFrame]]] = [
    ("language", language_stage),
    ("lines", line_stage),
    ("near_duplicates", near_duplicate_stage),
    ("mixing", mixing_stage),
    ("encoding", encoding_stage),
]


def run(spark: SparkSession, data_dir: str) -> DataFrame:
    """The encoded corpus from the documents in ``data_dir``."""
    docs = spark.read.parquet(table_path(data_dir, "documents"))
    folder = work_dir(spark, "corpus")
    for name, stage in STAGES:
        stage(spark, docs, data_dir).write.parquet(f"{folder}/{name}")
        docs = spark.read.parquet(f"{folder}/{name}")
    return docs
