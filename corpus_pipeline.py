"""From landed documents to training data, stage by stage.

Low-quality documents go, one document of each near-duplicate group stays,
documents that hold benchmark items go, the sources are mixed to their weights,
and the result is tokenized. Every stage is written before the next one reads it.
"""

from __future__ import annotations

import uuid

from pyspark.sql import DataFrame, SparkSession

from shopscore.llm.decontaminate import drop_leaks
from shopscore.llm.mixing import take_mix
from shopscore.llm.packed_ids import packed_ids
from shopscore.llm.quality import keep_good
from shopscore.llm.simhash import keep_one_per_group
from shopscore.llm.text import small_batches
from shopscore.session import checkpoint_root
from shopscore.sources.tables import read_table


def good_documents(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Documents that the quality classifier accepts."""
    return keep_good(docs, read_table(spark, sf_dir, "labels"))


def distinct_documents(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """One document of each group of near copies."""
    return keep_one_per_group(docs)


def clean_documents(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Documents that hold no benchmark item."""
    return drop_leaks(docs, read_table(spark, sf_dir, "benchmark"))


def mixed_documents(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Documents in the proportions of their sources' weights; some appear twice."""
    return take_mix(docs)


def token_ids(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Place and checksum of every document in the packed token ids."""
    return packed_ids(docs)


STAGES = [
    ("quality", good_documents),
    ("near_duplicates", distinct_documents),
    ("decontamination", clean_documents),
    ("source_mix", mixed_documents),
    ("token_ids", token_ids),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Apply all stages to the documents in ``sf_dir`` and return the last one's result."""
    folder = f"{checkpoint_root(spark).rstrip('/')}/corpus/{uuid.uuid4().hex}"
    docs = read_table(spark, sf_dir, "documents")
    for name, stage in STAGES:
        with small_batches(spark):
            stage(spark, docs, sf_dir).write.parquet(f"{folder}/{name}")
        docs = spark.read.parquet(f"{folder}/{name}")
    return docs
