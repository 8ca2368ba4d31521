"""Exact-size, repeatable class sampling as joins.

Every draw is a row (group keys, draw number) whose class and position come
from seeded hashes. Rows of each class are numbered 0..s-1 within their group
by a distributed ranking, so filling a draw is an equi-join on
``(group, class, index)``. No group is collected anywhere, and reruns give the
same sample.

For expanding folds the labelled rows of fold f are not a fixed table: defects
of fold f are exactly the changes with ``defect_from <= f``, a prefix when
changes are ordered by ``defect_from``; clean rows are the changes with
``clean_from <= f`` (a prefix by ``clean_from``) less those that became defects
by then. Defect draws index the prefix directly; clean draws index the clean
prefix and are redrawn when they hit a row that is no longer clean, which keeps
them uniform over the clean rows. Draws that miss several times are filled from a list
of the rows that are clean in their fold, made only for the folds concerned.

All folds together draw far more rows than there are. So the draws of a project that fits a
task are made there (``fold_groups``, ``FoldDraws``), and only larger projects join them.
Both ways draw the same rows.
"""

from __future__ import annotations

from collections.abc import Iterator, Sequence

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from changerisk.config import materialize
from changerisk.functions.hashing import hash_after, index_below, order_key, uniform, uniform_after
from changerisk.operators.ordering import hash_bucket, running_totals


def index_rows(df: DataFrame, keys: Sequence[str], seed: int, name: str = "idx",
               order: Sequence[Column] | None = None, bucket: Column | None = None) -> DataFrame:
    """Number rows 0..s-1 within each group, by default in a seeded random order.

    The order of a group is independent of the order of the same rows in another group.
    """
    h = order_key(seed, *[F.col(k) for k in keys], F.col("change_id"))
    d = df.withColumn("_h", h)
    order = order or [F.col("_h"), F.col("change_id")]
    bucket = bucket if bucket is not None else hash_bucket(F.col("_h"))
    out = running_totals(d, keys, order, bucket, rank=name)
    return out.withColumn(name, F.col(name) - 1).drop("_h")


def draw_classes(groups: DataFrame, keys: Sequence[str], k: int, p1: Column | float,
                 seed: int) -> DataFrame:
    """``k`` independent class draws per group: class 1 with probability ``p1``."""
    p = p1 if isinstance(p1, Column) else F.lit(float(p1))
    d = groups.select(*keys, F.explode(F.sequence(F.lit(1), F.lit(k))).alias("draw"),
                      p.alias("_p1"))
    u = uniform(seed, *[F.col(c) for c in keys], F.col("draw"))
    return d.withColumn("cls", (u < F.col("_p1")).cast("int")).drop("_p1")


def class_quotas(groups: DataFrame, keys: Sequence[str], k: int,
                 weights: tuple[float, float], seed: int) -> DataFrame:
    """Per group and class, how many of ``k`` draws fall on it (both classes listed)."""
    p1 = weights[1] / (weights[0] + weights[1])
    draws = draw_classes(groups, keys, k, p1, seed)
    per = draws.groupBy(*keys).agg(F.sum("cls").cast("long").alias("_d1"))
    return per.select(
        *keys,
        F.explode(F.array(
            F.struct(F.lit(0).alias("target"), (F.lit(k) - F.col("_d1")).alias("draws")),
            F.struct(F.lit(1).alias("target"), F.col("_d1").alias("draws")),
        )).alias("_q"),
    ).select(*keys, "_q.target", "_q.draws")


def fill_draws(draws: DataFrame, indexed: DataFrame, sizes: DataFrame, keys: Sequence[str],
               seed: int, cls: str = "cls", label: str = "target") -> DataFrame:
    """Fill each draw (keys, draw, cls) with a uniform row of that class, with replacement.

    ``indexed`` has (keys, label, idx, ...); ``sizes`` (keys, label, size).
    Draws of a class absent from the group are dropped.
    """
    k = list(keys)
    j = draws.join(
        sizes.withColumnRenamed(label, cls), [*k, cls]
    ).withColumn(
        "idx", index_below(seed, F.col("size"), *[F.col(c) for c in k], F.col(cls), F.col("draw"))
    )
    rows = indexed.withColumnRenamed(label, cls)
    return j.drop("size").join(rows, [*k, cls, "idx"]).drop("idx").withColumnRenamed(cls, label)


def class_sizes(df: DataFrame, keys: Sequence[str], label: str = "target") -> DataFrame:
    return df.groupBy(*keys, label).agg(F.count(F.lit(1)).alias("size"))


def stratified_sample(df: DataFrame, keys: Sequence[str], per_class: int, seed: int,
                      label: str = "target") -> DataFrame:
    """Exactly ``per_class`` uniform draws with replacement from each present class."""
    sizes = class_sizes(df, keys, label)
    indexed = index_rows(df, [*keys, label], seed)
    draws = sizes.select(*keys, F.col(label).alias("cls"),
                         F.explode(F.sequence(F.lit(1), F.lit(per_class))).alias("draw"))
    return fill_draws(draws, indexed, sizes, keys, seed + 1, label=label)


def weighted_resample(df: DataFrame, keys: Sequence[str], k: int, weights: tuple[float, float],
                      seed: int, label: str = "target") -> DataFrame:
    """``k`` class draws per group (as :func:`class_quotas`), each filled with replacement.

    Draws of an absent class are lost; the rest are numbered 1.. within the group.
    """
    groups = df.select(*keys).distinct()
    p1 = weights[1] / (weights[0] + weights[1])
    draws = draw_classes(groups, keys, k, p1, seed)
    sizes = class_sizes(df, keys, label)
    indexed = index_rows(df, [*keys, label], seed)
    filled = fill_draws(draws, indexed, sizes, keys, seed + 1, label=label)
    w = Window.partitionBy(*keys).orderBy("draw")
    return filled.withColumn("draw", F.row_number().over(w).cast("int"))


def undersample(df: DataFrame, keys: Sequence[str], seed: int,
                label: str = "target") -> DataFrame:
    """Keep every row of the rarer class and as many distinct, uniformly chosen rows of
    the commoner one. Groups with one class give no rows."""
    sizes = class_sizes(df, keys, label)
    per = sizes.groupBy(*keys).agg(
        F.count(F.lit(1)).alias("_classes"),
        F.min("size").alias("_keep"),
    ).where(F.col("_classes") == 2)
    ranked = index_rows(df.join(per, list(keys)), [*keys, label], seed, name="_r")
    return ranked.where(F.col("_r") < F.col("_keep")).drop("_r", "_keep", "_classes")


# --- expanding folds ------------------------------------------------------------------

def fold_index(history: DataFrame, folds: DataFrame, seed: int, extra: Sequence[str] = ()) -> dict:
    """Index tables for drawing labelled training rows of expanding folds.

    ``history`` is the output of ``folds.label_history`` (plus any ``extra``
    columns to carry). Returns ``defects`` (project, r, change_id, ...),
    ``clean`` (project, r, change_id, defect_from, ...) and ``counts``
    (project, fold, n1, k0, n0).
    """
    cols = ["change_id", "defect_from", *extra]
    h = order_key(seed, F.col("change_id"))
    defects = history.where(F.col("defect_from").isNotNull()).withColumn("_h", h)
    defects = running_totals(
        defects, ["project"], [F.col("defect_from"), F.col("_h"), F.col("change_id")],
        F.col("defect_from").cast("long"), rank="r",
    ).select("project", (F.col("r") - 1).alias("r"), *cols)
    clean = history.where(F.col("clean_from").isNotNull()).withColumn("_h", h)
    clean = running_totals(
        clean, ["project"], [F.col("clean_from"), F.col("_h"), F.col("change_id")],
        F.col("clean_from").cast("long"), rank="r",
    ).select("project", (F.col("r") - 1).alias("r"), F.col("clean_from").alias("_from"), *cols)

    events = history.select(
        "project", F.col("defect_from").alias("fold"), F.lit(1).alias("_d"), F.lit(0).alias("_c"),
        F.lit(0).alias("_cd"),
    ).where(F.col("fold").isNotNull()).unionByName(
        history.where(F.col("clean_from").isNotNull()).select(
            "project", F.col("clean_from").alias("fold"), F.lit(0).alias("_d"),
            F.lit(1).alias("_c"), F.lit(0).alias("_cd"),
        )
    ).unionByName(
        # a clean-prefix row that has become a defect by fold f no longer counts as clean
        history.where(F.col("clean_from").isNotNull() & F.col("defect_from").isNotNull()).select(
            "project", F.greatest("clean_from", "defect_from").alias("fold"), F.lit(0).alias("_d"),
            F.lit(0).alias("_c"), F.lit(1).alias("_cd"),
        )
    )
    per_fold = events.groupBy("project", "fold").agg(
        F.sum("_d").alias("_d"), F.sum("_c").alias("_c"), F.sum("_cd").alias("_cd")
    )
    table = folds.select("project", "fold").join(per_fold, ["project", "fold"], "left").na.fill(
        0, ["_d", "_c", "_cd"]
    )
    counts = running_totals(
        table, ["project"], [F.col("fold")], F.floor(F.col("fold") / 4096).cast("long"),
        sums={"n1": F.col("_d"), "k0": F.col("_c"), "_gone": F.col("_cd")},
    ).select("project", "fold", "n1", "k0", (F.col("k0") - F.col("_gone")).alias("n0"))
    return {"defects": defects, "clean": clean, "counts": materialize(counts)}


ATTEMPTS = 6  # tries of a clean draw after its first


def draw_fold_rows(index: dict, draws: DataFrame, seed: int, attempts: int = ATTEMPTS) -> DataFrame:
    """Fill fold draws (project, fold, draw, cls) with uniform labelled training rows.

    Defect draws index the defect prefix of the fold. Clean draws try positions of the
    clean prefix until one is still clean in that fold. After ``attempts`` more tries than
    the first, the few left over take a position in the list of their fold's clean rows.
    Draws for a class with no rows in the fold are dropped.
    """
    key = ["project", "fold", "draw"]
    by_draw = [F.col(c) for c in key]
    d = draws.join(index["counts"], ["project", "fold"])

    ones = d.where("cls = 1 and n1 > 0").withColumn("r", index_below(seed, F.col("n1"), *by_draw))
    from_defects = ones.drop("n1", "k0", "n0").join(
        index["defects"].drop("defect_from"), ["project", "r"]).withColumn("label", F.lit(1))

    clean = index["clean"]
    places = clean.select("project", "r", "defect_from")
    still_clean = F.col("defect_from").isNull() | (F.col("defect_from") > F.col("fold"))

    def tried(rows: DataFrame) -> DataFrame:
        position = index_below(seed + 1, F.col("k0"), *by_draw, F.col("_try"))
        return rows.withColumn("r", position).join(places, ["project", "r"]).withColumn("_clean", still_clean)

    zeros = d.where("cls = 0 and n0 > 0").drop("n1")
    first = tried(zeros.withColumn("_try", F.lit(0)))
    missed = materialize(first.where("not _clean").select(*zeros.columns))
    more = tried(missed.withColumn("_try", F.explode(F.sequence(F.lit(1), F.lit(attempts)))))
    later = more.where("_clean").groupBy(*key, "cls").agg(F.min_by("r", "_try").alias("r"))
    left = materialize(missed.join(later.select(*key), key, "left_anti"))
    found = first.where("_clean").select(*key, "cls", "r").unionByName(later)
    from_clean = found.join(clean.drop("defect_from"), ["project", "r"])

    short = left.select("project", "fold").distinct()
    listed = clean.join(short.withColumnRenamed("fold", "_fold"), "project").withColumnRenamed("_fold", "fold")
    listed = listed.where((F.col("_from") <= F.col("fold")) & still_clean)
    numbered = running_totals(listed, ["project", "fold"], [F.col("r")],
                              F.floor(F.col("r") / 65536).cast("long"), rank="_place")
    last = left.withColumn("_place", 1 + index_below(seed + 2, F.col("n0"), *by_draw)).drop("k0", "n0")
    from_list = last.join(numbered.drop("defect_from"), ["project", "fold", "_place"]).drop("_place")
    from_clean = from_clean.unionByName(from_list.select(*from_clean.columns)).withColumn("label", F.lit(0))
    return from_defects.unionByName(from_clean.drop("_from")).drop("r")


# --- draws of folds within a task -------------------------------------------------------

CLEAN, DEFECT, RECENT, FOLD = range(4)  # kinds of rows of a group
_NEVER = 2**31 - 1
_BLOCK = 4096


def large_projects(folds: DataFrame, rows: int) -> DataFrame | None:
    """Projects whose last fold trains on more than ``rows`` changes, or None."""
    large = folds.groupBy("project").agg(F.max("cut").alias("_n")).where(F.col("_n") > rows).select("project")
    return None if large.isEmpty() else materialize(large)


def fold_groups(history: DataFrame, folds: DataFrame, per_group: int, order_seed: int, seeds: Sequence[int],
                extra: Sequence[Column] = ()) -> DataFrame:
    """Rows of groups (project, group) of neighbouring folds: the folds, and all that they can draw from.

    ``since`` is a fold, or the first one that a change belongs to, and ``until`` the first one
    that it no longer does. ``seeds`` are those of the class, defect, clean and last draws.
    """
    listed = F.array(
        F.when(F.col("clean_from").isNotNull(), F.struct(
            F.lit(CLEAN).alias("kind"), F.col("clean_from").alias("since"), F.coalesce("defect_from", F.lit(_NEVER)).alias("until"))),
        F.when(F.col("defect_from").isNotNull(), F.struct(
            F.lit(DEFECT).alias("kind"), F.col("defect_from").alias("since"), F.lit(_NEVER).alias("until"))))
    group = F.floor(F.col("fold") / per_group).cast("int")
    last = folds.groupBy("project").agg(F.max(group).alias("_last"))
    first = F.floor(F.col("since") / per_group).cast("int")
    rows = history.join(last, "project").select(
        "project", "_last", "change_id", order_key(order_seed, F.col("change_id")).alias("place"), *extra,
        F.inline(F.array_compact(listed)))
    rows = rows.where(first <= F.col("_last")).withColumn("group", F.explode(F.sequence(first, "_last"))).drop("_last")
    wanted = folds.select(
        "project", group.alias("group"), F.lit(FOLD).alias("kind"), F.col("fold").cast("int").alias("since"), F.lit(_NEVER).alias("until"),
        F.lit(0).cast("long").alias("change_id"), F.lit(0).cast("long").alias("place"),
        F.array(*[order_key(v, F.col("project"), F.col("fold")) for v in seeds]).alias("seeds"))
    return rows.unionByName(wanted, allowMissingColumns=True)


class FoldDraws:
    """The draws of a group's folds. Rows of either class have numbers in the order of ``fold_index``."""

    def __init__(self, batches: Iterator[pa.RecordBatch], keep=lambda batch: None):
        """``keep`` takes what else is needed of each batch."""
        columns, self.seeds = [], {}
        for batch in batches:
            columns.append([batch[c].to_numpy().astype(t) for c, t in (
                ("change_id", "i8"), ("place", "i8"), ("since", "i4"), ("kind", "i1"), ("until", "i4"))])
            keep(batch)
            folds = batch.filter(batch["seeds"].is_valid())
            self.seeds.update(zip(folds["since"].to_pylist(), folds["seeds"].to_pylist()))
            self.project = batch["project"][0].as_py()
        change_id, place, since, kind, until = (np.concatenate(c) for c in zip(*columns))
        del columns
        self.order = np.lexsort((change_id, place, since, kind))
        self.edges = np.searchsorted(kind[self.order], (CLEAN, DEFECT, RECENT, FOLD))
        self.change_id, since = change_id[self.order], since[self.order]
        self.clean_since, self.defect_since, self.recent_fold = (since[a:b] for a, b in zip(self.edges[:-1], self.edges[1:]))
        self.clean_until = until[self.order[:self.edges[1]]]
        leaving = np.flatnonzero(self.clean_until != _NEVER)
        gone = np.maximum(self.clean_since, self.clean_until)[leaving]
        by_fold = np.argsort(gone, kind="stable")
        self.leaving, self.gone = leaving[by_fold], gone[by_fold]
        self.counted, self.gone_in_block = 0, np.zeros(1 + len(self.clean_until) // _BLOCK, np.int64)

    def still_clean(self, fold: int, listed: int, which: np.ndarray) -> np.ndarray:
        """The numbers of the fold's clean rows at the places ``which`` in their list.

        Rows that are gone are counted per block and once for all folds, if those rise.
        """
        passed = np.searchsorted(self.gone, fold, side="right")
        if passed < self.counted:
            self.counted, self.gone_in_block[:] = 0, 0
        self.gone_in_block += np.bincount(self.leaving[self.counted:passed] // _BLOCK, minlength=len(self.gone_in_block))
        self.counted = passed
        starts = np.arange(len(self.gone_in_block)) * _BLOCK
        ends = np.cumsum(np.clip(listed - starts, 0, _BLOCK) - self.gone_in_block)
        block, at = np.searchsorted(ends, which, side="right"), np.empty(len(which), np.int64)
        for b in np.unique(block):
            left = np.flatnonzero(self.clean_until[starts[b]:min(starts[b] + _BLOCK, listed)] > fold)
            at[block == b] = starts[b] + left[which[block == b] - (ends[b] - len(left))]
        return at

    def rows(self, fold: int, draws: np.ndarray, share: float) -> tuple[np.ndarray, np.ndarray, np.ndarray, np.ndarray]:
        """The draws that get a clean row, its number, the draws that get a defect, and its number.

        ``share`` is that of defects in the class weights.
        """
        by_class, by_defect, by_clean, by_last = self.seeds[fold]
        fold = np.int32(fold)  # of another type, each search would convert all rows first
        defects = np.searchsorted(self.defect_since, fold, side="right")
        listed = np.searchsorted(self.clean_since, fold, side="right")
        clean = listed - np.searchsorted(self.gone, fold, side="right")
        wanted = uniform_after(by_class, draws) < share
        ones = draws[wanted] if defects else draws[:0]
        zeros = draws[~wanted] if clean else draws[:0]
        tried = hash_after(by_clean, zeros)
        at, missed = np.zeros(len(zeros), np.int64), np.arange(len(zeros))
        for attempt in range(ATTEMPTS + 1):
            at[missed] = (uniform_after(tried[missed], attempt) * listed).astype(np.int64)
            missed = missed[self.clean_until[at[missed]] <= fold]
            if not len(missed):
                break
        else:
            at[missed] = self.still_clean(fold, listed, (uniform_after(by_last, zeros[missed]) * clean).astype(np.int64))
        return zeros, at, ones, (uniform_after(by_defect, ones) * defects).astype(np.int64)


# Rows of a project that one task may hold without their features: 1 GB while they are sorted.
ROWS_IN_TASK = 20_000_000
FOLDS_IN_TASK = 10_000


def resample_folds(history: DataFrame, folds: DataFrame, k: int, seed: int) -> DataFrame:
    """Per fold, ``k`` draws with replacement at equal class weights: (project, fold, draw, change_id, label).

    Draws of a class that the fold lacks are lost; the rest are numbered from 1.
    """

    def draw(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        group = FoldDraws(batches)
        for fold in sorted(group.seeds):
            zeros, clean, ones, defects = group.rows(fold, np.arange(1, k + 1), 0.5)
            order = np.argsort(np.concatenate([zeros, ones]))
            ids = group.change_id[np.concatenate([clean, group.edges[1] + defects])][order]
            n = len(order)
            yield pa.RecordBatch.from_arrays(
                [pa.array([group.project] * n, pa.string()), pa.array(np.full(n, fold, np.int32)), pa.array(np.arange(1, n + 1, dtype=np.int32)),
                 pa.array(ids), pa.array((order >= len(zeros)).astype(np.int32))], names=["project", "fold", "draw", "change_id", "label"])

    def in_place(history: DataFrame, folds: DataFrame) -> DataFrame:
        groups = fold_groups(history, folds, FOLDS_IN_TASK, seed, (seed, seed + 7, seed + 8, seed + 9))
        return groups.groupBy("project", "group").applyInArrow(draw, "project string, fold int, draw int, change_id long, label int")

    large = large_projects(folds, ROWS_IN_TASK)
    if large is None:
        return in_place(history, folds)
    small, (history, folds) = ([d.join(large, "project", how) for d in (history, folds)] for how in ("left_anti", "left_semi"))
    draws = draw_classes(folds.select("project", "fold"), ["project", "fold"], k, 0.5, seed)
    filled = draw_fold_rows(fold_index(history, folds, seed), draws, seed + 7)
    w = Window.partitionBy("project", "fold").orderBy("draw")
    joined = filled.withColumn("draw", F.row_number().over(w).cast("int")).select("project", "fold", "draw", "change_id", "label")
    return in_place(*small).unionByName(joined)
