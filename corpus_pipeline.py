"""Clean a document table for language-model training, stage by stage.

Each stage takes ``(spark, docs, sf_dir)``, works on all that the stage before
kept, and returns documents with the columns it was given; the last returns
the finished mix.  ``sf_dir`` holds the label and benchmark tables.
"""

from __future__ import annotations

import uuid

from pyspark.sql import DataFrame, SparkSession

from spanscore.llm.common import table
from spanscore.llm.decontamination import drop_contaminated
from spanscore.llm.mixing import mixed
from spanscore.llm.near_duplicates import drop_near_duplicates
from spanscore.llm.secrets import mask_secrets
from spanscore.llm.toxicity import drop_toxic
from spanscore.session import shared_dir


def remove_toxic(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drop documents that the toxicity classifier rejects."""
    return drop_toxic(docs, table(spark, sf_dir, "labels"))


def remove_near_duplicates(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Keep one document of each near-duplicate group."""
    return drop_near_duplicates(docs)


def remove_benchmark_copies(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drop documents that hold a benchmark passage."""
    return drop_contaminated(docs, table(spark, sf_dir, "benchmark"))


def hide_secrets(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Replace secrets in the texts by a mask."""
    return mask_secrets(docs)


def mix_sources(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Mix the sources to their target weights, shuffled and dealt to shards."""
    return mixed(docs)


STAGES = [
    ("toxicity", remove_toxic),
    ("near duplicates", remove_near_duplicates),
    ("benchmark decontamination", remove_benchmark_copies),
    ("secrets", hide_secrets),
    ("source mix", mix_sources),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Apply all stages to the documents; each result is written and read again.

    The stages' tables stay in a new folder under the shared work folder.
    """
    docs = table(spark, sf_dir, "documents")
    folder = f"{shared_dir(spark)}/corpus-{uuid.uuid4().hex}"
    for number, (_, stage) in enumerate(STAGES):
        stage(spark, docs, sf_dir).write.parquet(f"{folder}/{number}")
        docs = spark.read.parquet(f"{folder}/{number}")
    return docs
