"""From raw documents to token ids: the steps that prepare a training corpus.

Run it with ``spark-submit --py-files crmlake.zip corpus_pipeline.py INPUT OUTPUT``,
where INPUT is the folder that holds ``documents.parquet`` and the archive holds
the ``crmlake`` package.
"""

from __future__ import annotations

import sys

from pyspark.sql import DataFrame, SparkSession

from crmlake.llm import mixing, near_copies, pieces, quality, repeats
from crmlake.session import new_work_dir


def keep_good(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Documents that pass the quality rules."""
    return quality.drop_rejected(docs)


def drop_near_copies(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """One document of every class of near copies."""
    return near_copies.drop_near_copies(docs)


def drop_repeated_passages(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Texts without the passages that earlier documents hold."""
    return repeats.drop_repeats(docs)


def mix(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Documents drawn towards the target weights, each once at most."""
    return mixing.draw_once(docs)


def encode(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Token ids of every document."""
    return pieces.encode(docs, pieces.read_model())


STAGES = [
    ("quality rules", keep_good),
    ("near copies", drop_near_copies),
    ("repeated passages", drop_repeated_passages),
    ("mixing", mix),
    ("encoding", encode),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """All stages over ``documents``, each written to the shared folder before the next reads it."""
    docs = spark.read.parquet(f"{sf_dir}/documents.parquet")
    folder = new_work_dir(spark, "corpus")
    for number, (_, stage) in enumerate(STAGES):
        stage(spark, docs, sf_dir).write.parquet(f"{folder}/{number}")
        docs = spark.read.parquet(f"{folder}/{number}")
    return docs


if __name__ == "__main__":
    run(SparkSession.builder.appName("corpus").getOrCreate(), sys.argv[1]).write.parquet(sys.argv[2])
