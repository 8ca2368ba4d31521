"""Running sums and ranks within large groups, without sending a group to one task.

A plain ``Window.partitionBy(group).orderBy(...)`` puts a whole group in one task,
and one project may hold a third of all rows. Here each group is cut into
buckets by an expression that never decreases along the sort order (a day of
the commit time, a band of the effort). The window runs within
``(group, bucket)``; the totals of earlier buckets come from a small table of
bucket totals, joined back by key.
"""

from __future__ import annotations

from collections.abc import Mapping, Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

_BUCKET = "_bucket"


def running_totals(
    df: DataFrame,
    keys: Sequence[str],
    order: Sequence[Column],
    bucket: Column,
    sums: Mapping[str, Column] | None = None,
    prior_sums: Mapping[str, Column] | None = None,
    rank: str | None = None,
    totals: Mapping[str, Column] | None = None,
) -> DataFrame:
    """Add running totals per group in ``order``.

    ``sums`` are inclusive (this row and all before it), ``prior_sums`` exclusive
    (all rows before it, 0 for the first) and ``rank`` is the 1-based position.
    ``totals`` are whole-group sums attached to every row of the group.
    ``bucket`` must be non-decreasing along ``order`` within a group and
    ``order`` must be a total order for the results to be deterministic.
    """
    sums = dict(sums or {})
    prior_sums = dict(prior_sums or {})
    totals = dict(totals or {})
    keys = list(keys)
    base = df.withColumn(_BUCKET, bucket)
    parts = [*keys, _BUCKET]

    vals = {f"_v_{n}": c for n, c in {**sums, **prior_sums, **totals}.items()}
    base = base.select("*", *[c.alias(n) for n, c in vals.items()])

    bucket_totals = base.groupBy(*parts).agg(
        F.count(F.lit(1)).alias("_n_tot"),
        *[F.sum(n).alias(f"{n}_tot") for n in vals],
    )
    w_prev = Window.partitionBy(*keys).orderBy(_BUCKET).rowsBetween(
        Window.unboundedPreceding, -1
    )
    w_group = Window.partitionBy(*keys)
    offsets = bucket_totals.select(
        *parts,
        *[F.sum(f"_v_{n}_tot").over(w_group).alias(n) for n in totals],
        F.coalesce(F.sum("_n_tot").over(w_prev), F.lit(0)).alias("_n_off"),
        *[
            F.coalesce(F.sum(f"{n}_tot").over(w_prev), F.lit(0)).alias(f"{n}_off")
            for n in vals
        ],
    )

    w_all = Window.partitionBy(*parts).orderBy(*order)
    w_incl = w_all.rowsBetween(Window.unboundedPreceding, Window.currentRow)
    w_excl = w_all.rowsBetween(Window.unboundedPreceding, -1)
    local = base
    if rank:
        local = local.withColumn("_n_loc", F.row_number().over(w_all))
    for n in sums:
        local = local.withColumn(f"_l_{n}", F.sum(f"_v_{n}").over(w_incl))
    for n in prior_sums:
        local = local.withColumn(
            f"_l_{n}", F.coalesce(F.sum(f"_v_{n}").over(w_excl), F.lit(0))
        )

    out = local.join(offsets, parts)
    if rank:
        out = out.withColumn(rank, (F.col("_n_loc") + F.col("_n_off")).cast("long"))
    for n in {**sums, **prior_sums}:
        out = out.withColumn(n, F.col(f"_l_{n}") + F.col(f"_v_{n}_off"))
    drop = [c for c in out.columns if c.startswith("_l_") or c.startswith("_v_")]
    return out.drop(_BUCKET, "_n_loc", "_n_off", "_n_tot", *drop)


def day_bucket(ts: str | Column = "timestamp", width: int = 86400) -> Column:
    """Bucket of an epoch-seconds column, ``width`` seconds wide."""
    c = F.col(ts) if isinstance(ts, str) else ts
    return F.floor(c / F.lit(width)).cast("long")


def with_seq(
    df: DataFrame,
    keys: Sequence[str] = ("project",),
    time_col: str = "timestamp",
    tie_col: str = "change_id",
    name: str = "seq",
) -> DataFrame:
    """0-based position within each group, ordered by ``(time_col, tie_col)``."""
    out = running_totals(
        df, keys, [F.col(time_col), F.col(tie_col)], day_bucket(time_col), rank=name
    )
    return out.withColumn(name, F.col(name) - 1)


def hash_bucket(c: Column, bits: int = 10) -> Column:
    """Bucket of a 64-bit hash by its top bits; non-decreasing in the hash."""
    return F.shiftright(c, 64 - bits)
