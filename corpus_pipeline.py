"""Cleans a corpus for language-model training, stage by stage.

STAGES lists the stages in order. Each is a function of (spark, docs, source
folder) that returns the documents it keeps, with the columns of ``documents``;
the last one returns the sampled mix. ``run`` applies them to the ``documents`` table of a folder
and writes every stage's result to the shared checkpoint folder, so a lost
executor or a failed stage never sends the work back to the start.
"""

from __future__ import annotations

import uuid

from pyspark.sql import DataFrame, SparkSession

from starmart.llm import contamination, mixing, quality, repeats, simhash
from starmart.llm.jobs import table
from starmart.session import checkpoint_root


def quality_rules(spark: SparkSession, docs: DataFrame, source_dir: str) -> DataFrame:
    """Documents that pass the quality rules and come from hosts that mostly do."""
    return quality.keep_good(docs)


def near_duplicates(spark: SparkSession, docs: DataFrame, source_dir: str) -> DataFrame:
    """One document of each group of near copies."""
    return simhash.keep_one_per_group(docs, shingle=3, max_distance=3)


def repeated_passages(spark: SparkSession, docs: DataFrame, source_dir: str) -> DataFrame:
    """Texts without passages that earlier documents hold; documents left without text go."""
    return repeats.drop_repeats(docs, length=50)


def benchmark_passages(spark: SparkSession, docs: DataFrame, source_dir: str) -> DataFrame:
    """Documents without benchmark passages."""
    return contamination.drop_contaminated(docs, table(spark, source_dir, "benchmark"))


def mixing_weights(spark: SparkSession, docs: DataFrame, source_dir: str) -> DataFrame:
    """Documents sampled towards flatter shares of sources, languages and topics, with their number of copies."""
    return mixing.sample_mix(docs).select("row.*", "topic", "expected", "copies")


STAGES = [
    ("quality rules", quality_rules),
    ("near duplicates", near_duplicates),
    ("repeated passages", repeated_passages),
    ("benchmark passages", benchmark_passages),
    ("mixing weights", mixing_weights),
]


def run(spark: SparkSession, source_dir: str) -> DataFrame:
    """The documents of ``source_dir`` after all stages."""
    folder = f"{checkpoint_root(spark).rstrip('/')}/corpus-{uuid.uuid4().hex}"
    docs = table(spark, source_dir, "documents")
    for number, (_, stage) in enumerate(STAGES):
        path = f"{folder}/{number}"
        stage(spark, docs, source_dir).write.parquet(path)
        docs = spark.read.parquet(path)
    return docs
