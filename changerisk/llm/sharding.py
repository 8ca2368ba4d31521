"""Jump consistent hashing: stable keys to shards without a ring table.

A key's shard is a pure function of the key and the number of shards. Appending one
shard moves only the keys that land in it, about one in ``shards + 1``.
"""

from __future__ import annotations

import numpy as np
import pandas as pd
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import pandas_udf

from changerisk.operators.ordering import hash_bucket, running_totals
from changerisk.sources.tables import read_table

SHARDS = 16
# Multiplier of the linear congruential generator in the published algorithm.
_MULTIPLIER = np.uint64(2862933555777941757)


def jump(keys: np.ndarray, shards: int) -> np.ndarray:
    """The shard of each unsigned 64-bit key, in [0, shards)."""
    state = keys.astype(np.uint64)
    shard = np.zeros(len(state), dtype=np.int64)
    live = np.arange(len(state))  # keys that may still jump to a later shard
    while len(live):
        state[live] = state[live] * _MULTIPLIER + np.uint64(1)
        draw = (state[live] >> np.uint64(33)).astype(np.float64) + 1.0
        target = np.floor((shard[live] + 1) * (2.0**31 / draw))
        moves = target < shards
        live = live[moves]
        shard[live] = target[moves].astype(np.int64)
    return shard


def shard_of(key_hash: Column, shards: int) -> Column:
    """The shard of a 64-bit hash column, as a column."""

    @pandas_udf("int")
    def place(h: pd.Series) -> pd.Series:
        return pd.Series(jump(h.to_numpy().view(np.uint64), shards))

    return place(key_hash)


def assign_shards(df: DataFrame, key: str = "doc_id", shards: int = SHARDS) -> DataFrame:
    """Add ``shard``, ``slot`` and ``grown_shard`` to every row.

    ``slot`` numbers the rows of a shard from 0 without gaps, in a fixed random order,
    and ``grown_shard`` is the shard after one more is appended. Rows with equal keys
    share a shard, and so do rows without a key. Existing columns of these three names
    are replaced. Ranks are taken within small buckets of the hash, so a shard is never
    gathered in one task.
    """
    base = df.drop("shard", "slot", "grown_shard").withColumn("_key_hash", F.xxhash64(key))
    base = base.withColumn("shard", shard_of(F.col("_key_hash"), shards))
    base = base.withColumn("grown_shard", shard_of(F.col("_key_hash"), shards + 1))
    order = [F.col("_key_hash"), F.col(key)]
    ranked = running_totals(base, ["shard"], order, hash_bucket(F.col("_key_hash")), rank="slot")
    return ranked.withColumn("slot", F.col("slot") - 1).select(
        *[c for c in df.columns if c not in ("shard", "slot", "grown_shard")],
        "shard", "slot", "grown_shard",
    )


def document_shards(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Every document's shard and slot, with the size and checksum of its text.

    ``size`` is the UTF-8 length plus 1. A null text counts as an empty one.
    """
    text = F.encode(F.coalesce("text", F.lit("")), "UTF-8")
    docs = read_table(spark, tables_dir, "documents").select(
        "doc_id",
        (F.length(text) + 1).cast("long").alias("size"),
        F.crc32(text).alias("text_crc32"),
        F.lit("key").alias("law"),
    )
    return assign_shards(docs).select(
        "doc_id", "size", "text_crc32", "law", "shard", "slot", "grown_shard"
    )
