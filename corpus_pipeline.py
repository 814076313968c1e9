"""The corpus pipeline: from raw documents to shuffled training shards.

Each stage takes (spark, docs, table_dir) and returns a DataFrame, which ``run`` writes to the cluster's shared folder and
reads again as the next stage's documents. A run that fails can go on from the last stage written."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from sensilab.llm.decontamination import remove_contaminated
from sensilab.llm.mixing import mix_sources
from sensilab.llm.native import stored
from sensilab.llm.near_duplicates import keep_one_of_each
from sensilab.llm.sharding import shuffle_into_shards
from sensilab.llm.toxicity import remove_toxic
from sensilab.session import table


def toxicity(spark: SparkSession, docs: DataFrame, table_dir: str) -> DataFrame:
    """Documents that aren't toxic."""
    return remove_toxic(docs, table(spark, table_dir, "labels"))


def near_duplicates(spark: SparkSession, docs: DataFrame, table_dir: str) -> DataFrame:
    """One document of each group of near duplicates."""
    return keep_one_of_each(docs)


def decontamination(spark: SparkSession, docs: DataFrame, table_dir: str) -> DataFrame:
    """Documents that don't repeat the benchmark."""
    return remove_contaminated(docs, table(spark, table_dir, "benchmark"))


def mixing(spark: SparkSession, docs: DataFrame, table_dir: str) -> DataFrame:
    """Documents repeated so that large sources weigh less, in random order."""
    return mix_sources(docs).select(*docs.columns)


def sharding(spark: SparkSession, docs: DataFrame, table_dir: str) -> DataFrame:
    """Documents with their place in eight shards of equal row count."""
    return shuffle_into_shards(docs, shards=8)


STAGES = [
    ("toxicity", toxicity),
    ("near_duplicates", near_duplicates),
    ("decontamination", decontamination),
    ("mixing", mixing),
    ("sharding", sharding),
]


def run(spark: SparkSession, table_dir: str) -> DataFrame:
    """All stages, one after the other, over the table ``documents``."""
    docs = table(spark, table_dir, "documents")
    for name, stage in STAGES:
        docs = stored(stage(spark, docs, table_dir), name)
    return docs
