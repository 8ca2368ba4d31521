"""Mix sources to target weights by fitting a subset sum to each source's budget.

A source's budget is spent in whole copies of the source first. What remains is filled by
document lengths: the number of documents of each exact length is known, a proportional
share of each length is taken, and a bounded-knapsack table picks the lengths that fill
the last gap. Which documents of a length are taken is decided by a seeded hash.
"""

from __future__ import annotations

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from changerisk.config import materialize
from changerisk.operators.ordering import hash_bucket, running_totals
from changerisk.sources.tables import read_table

WEIGHTS = (3, 1, 2)  # by position of the source's name, repeating
BUDGET = 1.5  # words of the mix per word of the input
MAX_COPIES = 2
SEED = 11


def fill_budget(sizes: np.ndarray, counts: np.ndarray, budget: int, seed: int = SEED) -> np.ndarray:
    """How many items of each size to take so that their sum is at most ``budget`` and near it.

    ``sizes`` are distinct and positive. Lengths are first taken in proportion, rounded down.
    What that leaves out is handed out in a seeded order, in which a length comes the sooner
    the more it was rounded, so long and short items have the same chance. A reserve of one
    longest item remains. It is filled as closely as the items left allow, by a bounded
    knapsack that keeps one bit per sum.
    """
    sizes, counts = np.asarray(sizes, np.int64), np.asarray(counts, np.int64)
    total = int(sizes @ counts) if len(sizes) else 0
    if budget >= total:
        return counts.copy()
    take = np.array([int(c) * budget // total for c in counts], np.int64)
    left = budget - int(sizes @ take)
    reserve = int(sizes.max())
    rounded = np.array([int(c) * budget % total for c in counts]) / total
    with np.errstate(divide="ignore"):
        order = np.argsort(np.random.default_rng(seed).random(len(sizes)) / rounded, kind="stable")
    for i in order:
        if left - sizes[i] < reserve:  # to go on with shorter ones would prefer them
            break
        if take[i] < counts[i]:
            take[i] += 1
            left -= int(sizes[i])
    reach, steps = 1, []  # bit s of ``reach``: some choice of items sums to s
    mask = (1 << (left + 1)) - 1
    for i in order:
        free, part = min(int(counts[i] - take[i]), left // int(sizes[i])), 1
        while free > 0 and not reach >> left & 1:
            part = min(part, free)
            steps.append((i, part, reach))
            reach |= (reach << (part * int(sizes[i]))) & mask
            free, part = free - part, part * 2
    at = reach.bit_length() - 1
    for i, part, before in reversed(steps):
        if not before >> at & 1:
            take[i] += part
            at -= part * int(sizes[i])
    return take


def source_targets(totals: DataFrame, weights=WEIGHTS, budget=BUDGET, most=MAX_COPIES) -> DataFrame:
    """Add ``source_no`` and ``target`` to per-source totals (``source``, ``source_size``).

    The budget is shared by weight. A source that would get more than ``most`` times its
    size gets exactly that, and the rest is shared again. Sorted by the share at which a
    source is full, the full ones come first, so running sums give the final share. There
    is one row per source, which is why one window over all of them is enough.
    """
    by_name = Window.orderBy(F.col("source").asc_nulls_last())
    cycle = F.array(*[F.lit(float(w)) for w in weights])
    t = totals.withColumn("source_no", F.row_number().over(by_name) - 1)
    t = t.withColumn("_weight", F.get(cycle, F.col("source_no") % len(weights)))
    t = t.withColumn("_most", F.col("source_size") * float(most))
    full_first = Window.orderBy(F.col("_most") / F.col("_weight"), "source_no")
    before = full_first.rowsBetween(Window.unboundedPreceding, -1)
    onward = full_first.rowsBetween(Window.currentRow, Window.unboundedFollowing)
    everything = Window.partitionBy()
    t = t.withColumn(
        "_share",
        (F.sum("source_size").over(everything) * float(budget)
         - F.coalesce(F.sum("_most").over(before), F.lit(0.0)))
        / F.sum("_weight").over(onward),
    )
    fits = F.col("_share") * F.col("_weight") < F.col("_most")  # true from the first such row on
    place = F.when(fits, F.struct(F.col("_most") / F.col("_weight"), "source_no"))
    t = t.withColumn("_final", F.min_by("_share", place).over(everything))
    target = F.least("_most", F.coalesce(F.col("_final") * F.col("_weight"), F.col("_most")))
    return t.select("source", "source_no", "source_size", target.alias("target"))


def _quotas(lengths: pd.DataFrame, seed: int) -> pd.DataFrame:
    """Copies for all documents of one source, and how many of each length get one more."""
    size, n = lengths["size"].to_numpy(np.int64), lengths["n"].to_numpy(np.int64)
    whole = int(size @ n)
    target = int(round(float(lengths["target"].iloc[0])))
    copies, rest = divmod(target, whole) if whole else (1, 0)
    out = lengths[["source_no", "size"]].copy()
    out["copies"], out["extra"] = copies, 0
    words = size > 0
    out.loc[words, "extra"] = fill_budget(size[words], n[words], rest, seed)
    return out


def mix_sources(docs: DataFrame, key: str = "doc_id", seed: int = SEED) -> DataFrame:
    """Add ``size``, ``source_size``, ``target`` and ``copies`` to every document.

    ``size`` is the number of words (0 for a null text), ``copies`` how often the mix
    takes the document. A null source is a source of its own. Repeated rows are documents
    of their own. Existing columns of these names are replaced.
    """
    made = ["size", "source_size", "target", "copies"]
    words = F.regexp_count("text", F.lit(r"[^\x20\x09-\x0D]+"))
    sized = docs.drop(*made).withColumn("size", F.coalesce(words, F.lit(0)).cast("long"))
    lengths = materialize(sized.groupBy("source", "size").agg(F.count(F.lit(1)).alias("n")))
    totals = lengths.groupBy("source").agg(F.sum(F.col("size") * F.col("n")).alias("source_size"))
    targets = materialize(source_targets(totals))
    same_source = F.col("l.source").eqNullSafe(F.col("t.source"))
    quotas = materialize(
        lengths.alias("l").join(targets.alias("t"), same_source)
        .select("source_no", "size", "n", "target")
        .groupBy("source_no")
        .applyInPandas(lambda rows: _quotas(rows.sort_values("size"), seed), "source_no int, size long, copies int, extra long")
    )
    quotas = quotas.join(targets.drop("source"), "source_no").join(
        targets.select("source_no", "source"), "source_no"
    ).select(F.col("source").alias("_source"), F.col("size").alias("_size"), "source_no",
             "source_size", "target", F.col("copies").alias("_all"), F.col("extra").alias("_extra"))
    hashed = sized.withColumn("_draw", F.xxhash64(F.lit(seed), key)).join(
        quotas, F.col("source").eqNullSafe(F.col("_source")) & (F.col("size") == F.col("_size"))
    )
    ranked = running_totals(hashed, ["source_no", "size"], [F.col("_draw"), F.col(key)],
                            hash_bucket(F.col("_draw"), 6), rank="_rank")
    return ranked.select(
        *[c for c in docs.columns if c not in made], "size", "source_size", "target",
        (F.col("_all") + (F.col("_rank") <= F.col("_extra")).cast("int")).alias("copies"),
    )


def document_mix(spark: SparkSession, tables_dir: str) -> DataFrame:
    """How many words the mix takes from every document, beside its source's target."""
    docs = read_table(spark, tables_dir, "documents").select("doc_id", "source", "text")
    return mix_sources(docs).select(
        "doc_id", "size", "source_size", "target",
        (F.col("size") * F.col("copies")).alias("taken"),
    )
