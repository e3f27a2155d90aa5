"""From raw documents to token ids: filter, deduplicate, decontaminate and encode a corpus.

Each stage takes the session, the documents that the stage before it kept, and the folder of the
corpus tables (``labels`` and ``benchmark`` are read from there). All stages but the last return
the columns of ``documents``.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from keycell.llm.bpe import bpe_round_trip
from keycell.llm.decontamination import drop_leaks
from keycell.llm.near_duplicates import drop_near_duplicates
from keycell.llm.quality import drop_low_quality
from keycell.llm.shared import saved
from keycell.llm.toxicity import score_toxicity, train_toxicity


def drop_toxic(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """Documents that a classifier, trained on the labelled ones, does not find toxic."""
    model = train_toxicity(docs, spark.read.parquet(f"{data_dir}/labels.parquet"))
    return score_toxicity(docs, model).filter("NOT toxic").select(*docs.columns)


def keep_good(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """Documents that pass all quality rules."""
    return drop_low_quality(docs)


def keep_one_of_each(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """One document of each group that shares 80 % of its five-word shingles."""
    return drop_near_duplicates(docs, percent=80)


def drop_benchmark_leaks(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """Documents without ten words in a row from a benchmark item."""
    return drop_leaks(docs, spark.read.parquet(f"{data_dir}/benchmark.parquet"))


def encode(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """Token ids of each document, and the text they stand for, in place of the text."""
    return bpe_round_trip(docs)


STAGES = [
    ("toxicity", drop_toxic),
    ("quality_rules", keep_good),
    ("near_duplicates", keep_one_of_each),
    ("decontamination", drop_benchmark_leaks),
    ("encoding", encode),
]


def run(spark: SparkSession, data_dir: str) -> DataFrame:
    """Apply all stages to the table ``documents``; each writes Parquet that the next one reads."""
    docs = spark.read.parquet(f"{data_dir}/documents.parquet")
    for name, stage in STAGES:
        docs, _ = saved(stage(spark, docs, data_dir), name)
    return docs
