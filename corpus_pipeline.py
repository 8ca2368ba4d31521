"""A corpus pipeline: from raw documents to sharded training data.

Every stage takes the documents that the one before kept and returns documents again. A
stage's result is written as Parquet and read by the next, so a lost executor or a restart
repeats one stage at most.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from changerisk.config import run_dir
from changerisk.llm import decontamination, mixing, sharding, simhash, toxicity
from changerisk.sources.tables import read_table


def drop_toxic(spark: SparkSession, docs: DataFrame, tables_dir: str) -> DataFrame:
    """Leave out documents that the model, learned from the labelled ones, calls toxic."""
    model = toxicity.learn_toxicity(docs, read_table(spark, tables_dir, "labels"))
    return toxicity.score_toxicity(docs, model).where("toxicity < 0.5").select(*docs.columns)


def drop_near_duplicates(spark: SparkSession, docs: DataFrame, tables_dir: str) -> DataFrame:
    """Keep one document of every group of near copies: the one with the smallest id."""
    return simhash.drop_near_duplicates(docs).select(*docs.columns)


def drop_contaminated(spark: SparkSession, docs: DataFrame, tables_dir: str) -> DataFrame:
    """Leave out documents of which a twentieth or more is benchmark text."""
    found = decontamination.find_contamination(docs, read_table(spark, tables_dir, "benchmark"))
    return found.where(~F.col("contaminated")).select(*docs.columns)


def mix(spark: SparkSession, docs: DataFrame, tables_dir: str) -> DataFrame:
    """Take every document as often as its source's share of the mix asks: up to twice."""
    copies = F.explode(F.array_repeat(F.lit(0), F.col("copies")))
    return mixing.mix_sources(docs).select(*docs.columns, copies.alias("_copy")).drop("_copy")


def shard(spark: SparkSession, docs: DataFrame, tables_dir: str) -> DataFrame:
    """Give every document its shard and its place in it."""
    return sharding.assign_shards(docs)


STAGES = [
    ("toxicity", drop_toxic),
    ("near_duplicates", drop_near_duplicates),
    ("decontamination", drop_contaminated),
    ("mix", mix),
    ("shards", shard),
]


def run(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Apply all stages to the ``documents`` table and return the sharded documents."""
    docs = read_table(spark, tables_dir, "documents")
    folder = run_dir(spark, "corpus")
    for name, stage in STAGES:
        path = f"{folder}/{name}"
        stage(spark, docs, tables_dir).write.parquet(path)
        docs = spark.read.parquet(path)
    return docs
