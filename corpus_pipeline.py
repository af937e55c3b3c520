"""Prepare a corpus for training: from raw documents to even shards.

``run`` applies ``STAGES`` in order to the ``documents`` table of a folder.  Every
stage is written as Parquet and read again before the next one, so a lost executor
costs one stage's work at most.  The last stage adds each document's place.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from loanlens.llm import decontaminate, jobs, mixing, passage_quality, sharding, simhash
from loanlens.session import stage


def good_documents(spark: SparkSession, docs: DataFrame, tables_dir: str) -> DataFrame:
    """Drop documents that the quality model rejects."""
    model = jobs.quality_model(spark, jobs.load(spark, tables_dir, "documents"), tables_dir)
    return passage_quality.with_quality(docs, model).filter("predicted = 1").select(*docs.columns)


def distinct_documents(spark: SparkSession, docs: DataFrame, tables_dir: str) -> DataFrame:
    """Keep one document of each near-duplicate group."""
    return simhash.keep_first_of_group(docs, shingle_words=3, max_bits=2)


def clean_of_benchmarks(spark: SparkSession, docs: DataFrame, tables_dir: str) -> DataFrame:
    """Drop documents that hold too much of a benchmark item."""
    return decontaminate.drop_contaminated(docs, jobs.load(spark, tables_dir, "benchmark"))


def mixed_sources(spark: SparkSession, docs: DataFrame, tables_dir: str) -> DataFrame:
    """Sample documents to balanced source, language and topic weights."""
    mixed = mixing.sample_mixture(docs.withColumn("topic", jobs.content_kind("text")), ["source", "lang", "topic"], share=0.8)
    return mixed.filter("sampled").select(*docs.columns)


def sharded(spark: SparkSession, docs: DataFrame, tables_dir: str) -> DataFrame:
    """Place every document in one of 40 shards of near equal size."""
    return sharding.assign_shards(docs, shards=40)


STAGES = [
    ("quality classifier", good_documents),
    ("near-duplicates", distinct_documents),
    ("benchmark decontamination", clean_of_benchmarks),
    ("source mixing", mixed_sources),
    ("sharding", sharded),
]


def run(spark: SparkSession, tables_dir: str) -> DataFrame:
    """All stages over the folder's documents; returns the sharded result."""
    docs = jobs.load(spark, tables_dir, "documents")
    for name, apply in STAGES:
        docs = stage(apply(spark, docs, tables_dir), spark, name.replace(" ", "-"))
    return docs
