"""Near-duplicate documents by SimHash, with Pigeonring filtering of candidate pairs.

A fingerprint is a ring of equal segments. If two fingerprints differ in at most ``d`` of
64 bits, then from some segment on every chain of ``j`` segments differs in at most
``d * j / SEGMENTS`` bits. The first segments of such a chain are therefore equal, which
gives the join key; the longer chains discard most pairs before all 64 bits are compared.
"""

from __future__ import annotations

import numpy as np
import pandas as pd
import xxhash
from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import pandas_udf

from changerisk.config import materialize
from changerisk.llm.components import component_roots
from changerisk.sources.tables import read_table

SHINGLE = 3
DISTANCE = 2
SEGMENTS = 16
_BITS = 64 // SEGMENTS
# Up to this many fingerprints under one key are compared pair by pair.
PAIRWISE = 64
_BLOCK = 1 << 16


def simhash(text: str | None, shingle: int = SHINGLE) -> int:
    """The 64-bit SimHash of a text's word shingles; 0 without words.

    A-Z count as lower case. Shingles are hashed by XXH64 with seed 42 and count as often
    as they occur. A text of fewer words is one shingle.
    """
    words = (text or "").encode().lower().split()
    if not words:
        return 0
    line = b" ".join(words)
    ends = np.cumsum([len(w) + 1 for w in words]) - 1
    starts = np.concatenate([[0], ends[:-1] + 1]).tolist()
    ends = ends[min(shingle, len(words)) - 1:].tolist()
    hashes = np.array([xxhash.xxh64_intdigest(line[a:b], 42) for a, b in zip(starts, ends)], ">u8")
    ones = np.zeros(64, np.int64)
    for i in range(0, len(hashes), _BLOCK):
        bits = np.unpackbits(hashes[i:i + _BLOCK].view(np.uint8)).reshape(-1, 64)
        ones += bits.sum(axis=0, dtype=np.int64)
    return int(np.packbits(2 * ones > len(hashes)).view(">u8")[0])


def simhash_of(text: str) -> Column:
    """``simhash`` of a column as signed longs."""

    @pandas_udf("long")
    def prints(texts: pd.Series) -> pd.Series:
        return pd.Series(np.array([simhash(t) for t in texts], np.uint64).view(np.int64))

    return prints(text)


def _rotated(bits: Column, start: int) -> Column:
    """The ring of segments read from segment ``start``."""
    by = start * _BITS
    return F.shiftleft(bits, by).bitwiseOR(F.shiftrightunsigned(bits, 64 - by)) if by else bits


def _chain_ends(distance: int) -> list[tuple[int, int]]:
    """(segments, budget) of the longest chain for each budget, by length."""
    budget = [distance * j // SEGMENTS for j in range(1, SEGMENTS + 1)]
    return [(j, b) for j, b in enumerate(budget, 1) if j == SEGMENTS or budget[j] > b]


def near_links(prints: DataFrame, distance: int = DISTANCE) -> DataFrame:
    """Links ``a``, ``b`` that join all distinct fingerprints within ``distance`` bits.

    Fingerprints under one key are compared with each other if they are few. Under a
    crowded key each goes to the values within half the distance of it: fingerprints that
    meet at a value are within the distance, and all that are within it meet somewhere.
    Linking each to the least one there keeps all connections without listing all pairs.
    """
    if distance != 2:
        raise ValueError("crowded keys are linked through single-bit neighbours: the distance must be 2")
    chains = _chain_ends(distance)
    equal = chains[0][0] * _BITS
    ring = F.array(*[
        F.struct(F.lit(i).alias("start"), F.shiftrightunsigned(_rotated(F.col("fingerprint"), i), 64 - equal).alias("chain"))
        for i in range(SEGMENTS)
    ])
    keyed = prints.select("fingerprint", F.inline(ring))
    under_key = Window.partitionBy("start", "chain")
    keyed = keyed.withColumn("n", F.count(F.lit(1)).over(under_key)).where("n > 1")

    def close(a, b, start):
        # the rotation by a column: 64 - 0 shifts by 0, which leaves the bits as they are
        ring = F.call_function("shiftleft", a.bitwiseXOR(b), start * _BITS).bitwiseOR(
            F.call_function("shiftrightunsigned", a.bitwiseXOR(b), (64 - start * _BITS) % 64))
        tests = [F.bit_count(F.call_function("shiftrightunsigned", ring, F.lit(64 - j * _BITS))) <= most
                 for j, most in chains[1:]]
        out = tests[0]
        for t in tests[1:]:
            out = out & t
        return out

    groups = keyed.where(F.col("n") <= PAIRWISE).groupBy("start", "chain").agg(
        F.sort_array(F.collect_list("fingerprint")).alias("group"))
    pairs = groups.select("start", "group", F.explode("group").alias("a")).select(
        "a", F.explode(F.filter("group", lambda b: (b > F.col("a")) & close(F.col("a"), b, F.col("start")))).alias("b"))

    crowded = keyed.where(F.col("n") > PAIRWISE).select("fingerprint").distinct()
    flips = [F.lit(0)] + [F.lit(1 << i if i < 63 else -(1 << 63)) for i in range(64)]
    met = crowded.select("fingerprint", F.explode(F.array(
        *[F.col("fingerprint").bitwiseXOR(f) for f in flips])).alias("value"))
    stars = met.select(F.min("fingerprint").over(Window.partitionBy("value")).alias("a"), F.col("fingerprint").alias("b"))
    return pairs.union(stars.where("a < b"))


def near_duplicates(docs: DataFrame, key: str = "doc_id") -> DataFrame:
    """Group documents whose fingerprints are linked within ``DISTANCE`` bits.

    Returns one row per row of ``docs``: the key, ``text_hash``, ``fingerprint`` (long),
    ``component_id`` (the least key reachable, itself included) and ``first``: whether the
    row is the one to keep of its group. Exact repeats of that row are ``first`` too. Null
    and wordless texts have fingerprint 0 and are linked like any other. Rows without a
    key are kept only if their whole group has none.
    """
    signed = materialize(docs.select(
        F.col(key).alias("key"), F.xxhash64("text").alias("text_hash"),
        simhash_of("text").alias("fingerprint")))
    row = F.struct(F.col("key").isNull().alias("no_key"), "key", "text_hash")
    prints = materialize(signed.groupBy("fingerprint").agg(F.min(row).alias("least")))
    roots = component_roots(near_links(prints.select("fingerprint")))
    rooted = prints.join(roots, prints["fingerprint"] == roots["a"], "left").select(
        "fingerprint", "least", F.coalesce("root", "fingerprint").alias("root"))
    firsts = rooted.groupBy("root").agg(F.min("least").alias("kept"))
    groups = rooted.join(firsts, "root").select("fingerprint", "kept")
    return signed.join(groups, "fingerprint").select(
        F.col("key").alias(key), "text_hash", "fingerprint",
        F.col("kept.key").alias("component_id"), (F.col("kept") == row).alias("first"))


def drop_near_duplicates(docs: DataFrame, key: str = "doc_id") -> DataFrame:
    """Keep one document of every near-duplicate group, with all its columns."""
    kept = near_duplicates(docs, key).where("first").select(
        F.col(key).alias("_key"), F.col("text_hash").alias("_kept_hash")).distinct()
    hashed = docs.withColumn("_hash", F.xxhash64("text"))
    same = F.col(key).eqNullSafe(F.col("_key")) & (F.col("_hash") == F.col("_kept_hash"))
    return hashed.join(kept, same, "left_semi").dropDuplicates([key, "_hash"]).drop("_hash")


def document_groups(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Fingerprint and near-duplicate group of every document."""
    docs = read_table(spark, tables_dir, "documents").select("doc_id", "text")
    digits = F.lower(F.lpad(F.hex("fingerprint"), 16, "0"))
    return near_duplicates(docs).select("doc_id", digits.alias("fingerprint"), "component_id")
