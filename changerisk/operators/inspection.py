"""Effort-limited review: rank changes, spend a budget, count what is found.

Two walks are supported:

- ranked: flagged changes first, cheapest first, stopping at the first
  unflagged change or after the change whose running effort reaches the budget;
- in order: rows in their given order (a prediction file's line order), every
  row counted as inspected, until the running cost reaches the budget.

Both keep the first row even at budget 0 and include the row that crosses the
budget, so a row is inspected when it is first or the cost of all earlier rows
is below the budget. Running sums come from :func:`running_totals`, so a large
group is spread over many tasks.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from changerisk.functions.columns import f1, risk_score, safe_div
from changerisk.operators.ordering import running_totals

# Effort bands per doubling of the effort: the bucket of the ranked walk.
_BANDS_PER_DOUBLING = 16
_FLAG_SPAN = 1 << 24


def budget_for(limit: float | Column, total: Column, share_below_one: bool = True) -> Column:
    """Effort budget: a limit below 1 is a share of the total, 1 or more is absolute.

    With ``share_below_one=False`` the limit is always a share.
    """
    lim = limit if isinstance(limit, Column) else F.lit(float(limit))
    if not share_below_one:
        return lim * total
    return F.when(lim < 1, lim * total).otherwise(lim)


def _effort_band(effort: Column) -> Column:
    e = F.greatest(effort, F.lit(0.0))
    return F.floor(F.log2(e + 1.0) * _BANDS_PER_DOUBLING).cast("long")


def rank_for_review(
    df: DataFrame,
    keys: Sequence[str],
    tie: Sequence[str] = ("timestamp", "change_id"),
    prediction: str = "prediction",
    effort: str = "effort",
    target: str = "target",
) -> DataFrame:
    """Rank rows for review and add running effort and hit counts.

    Adds ``risk_score``, ``rank`` (1-based, by prediction descending, effort
    ascending, then ``tie``), ``prior_effort`` (effort of all better-ranked rows),
    ``defects_so_far`` (rows with target 1 up to this one) and the group totals
    ``total_effort``, ``group_rows`` and ``group_defects``.
    """
    pred = F.coalesce(F.col(prediction), F.lit(0))
    d = df.withColumn("risk_score", risk_score(pred, F.col(effort)))
    order = [pred.desc(), F.col(effort).asc(), *[F.col(t).asc() for t in tie]]
    bucket = (1 - pred).cast("long") * _FLAG_SPAN + _effort_band(F.col(effort))
    return running_totals(
        d, keys, order, bucket,
        sums={"defects_so_far": (F.col(target) == 1).cast("long")},
        prior_sums={"prior_effort": F.col(effort)},
        rank="rank",
        totals={
            "total_effort": F.col(effort),
            "group_rows": F.lit(1).cast("long"),
            "group_defects": (F.col(target) == 1).cast("long"),
        },
    )


def mark_ranked_inspection(ranked: DataFrame, budget: Column) -> DataFrame:
    """Add ``budget``, ``inspected`` and ``first_hit`` to rows from :func:`rank_for_review`."""
    inspected = (F.col("risk_score") != 0) & (
        (F.col("rank") == 1) | (F.col("prior_effort") < F.col("budget"))
    )
    return (
        ranked.withColumn("budget", budget.cast("double"))
        .withColumn("inspected", inspected)
        .withColumn("first_hit", F.col("inspected") & (F.col("defects_so_far") == 1))
    )


def ranked_metrics(marked: DataFrame, keys: Sequence[str], target: str = "target") -> DataFrame:
    """Per group: inspected count, precision, recall, F1, share inspected, first-hit median.

    Every group with rows yields a row, even when nothing was inspected.
    """
    hit = F.col("inspected") & (F.col(target) == 1)
    agg = marked.groupBy(*keys).agg(
        F.count(F.lit(1)).alias("changes"),
        F.count_if(F.col(target) == 1).alias("defects"),
        F.first("budget").alias("budget"),
        F.count_if("inspected").alias("inspected"),
        F.count_if(hit).alias("_hits"),
        F.median(F.when(F.col("first_hit"), F.col("rank"))).alias("first_hit_rank_median"),
    )
    return with_rates(agg, "changes")


def with_rates(agg: DataFrame, rows_col: str) -> DataFrame:
    """precision, recall, F1 and share inspected from ``_hits``, ``inspected`` and ``defects``."""
    precision = safe_div(F.col("_hits"), F.col("inspected"))
    recall = safe_div(F.col("_hits"), F.col("defects"))
    return (
        agg.withColumn("precision", precision)
        .withColumn("recall", recall)
        .withColumn("f1", f1(F.col("precision"), F.col("recall")))
        .withColumn("pci", safe_div(F.col("inspected"), F.col(rows_col)))
        .drop("_hits")
    )


def walk_in_order(
    df: DataFrame,
    keys: Sequence[str],
    order: Sequence[Column],
    bucket: Column,
    cost: Column,
    churn: Column,
) -> DataFrame:
    """Running cost and hit counts for a walk in a fixed order (the audit walk).

    Adds ``cost``, ``cum_cost``, ``prior_cost``, ``position``, ``hits_so_far``
    (flagged defects up to this row), and the group totals ``total_churn``,
    ``total_cost``, ``group_rows`` and ``group_defects``.
    """
    hit = ((F.col("prediction") == 1) & (F.col("target") == 1)).cast("long")
    d = df.withColumn("cost", cost.cast("double"))
    return running_totals(
        d, keys, order, bucket,
        sums={"cum_cost": F.col("cost"), "hits_so_far": hit},
        prior_sums={"prior_cost": F.col("cost")},
        rank="position",
        totals={
            "total_churn": churn.cast("double"),
            "total_cost": F.col("cost"),
            "group_rows": F.lit(1).cast("long"),
            "group_defects": (F.col("target") == 1).cast("long"),
        },
    )


def mark_walk_inspection(walked: DataFrame, budget: Column) -> DataFrame:
    """Add ``budget``, ``inspected`` and ``false_alarm`` to rows from :func:`walk_in_order`.

    ``false_alarm`` marks a flagged clean row with no flagged defect before it.
    """
    return (
        walked.withColumn("budget", budget.cast("double"))
        .withColumn(
            "inspected",
            (F.col("position") == 1) | (F.col("prior_cost") < F.col("budget")),
        )
        .withColumn(
            "false_alarm",
            (F.col("prediction") == 1) & (F.col("target") == 0) & (F.col("hits_so_far") == 0),
        )
    )


def walk_metrics(marked: DataFrame, keys: Sequence[str]) -> DataFrame:
    """Per group: budget, budget_reached, inspected, precision, recall, F1, pci and IFA.

    IFA counts inspected false alarms before the first inspected flagged defect.
    """
    hit = F.col("inspected") & (F.col("prediction") == 1) & (F.col("target") == 1)
    agg = marked.groupBy(*keys).agg(
        F.first("budget").alias("budget"),
        (F.first("total_cost") >= F.first("budget")).alias("budget_reached"),
        F.count_if("inspected").alias("inspected"),
        F.count_if(hit).alias("_hits"),
        F.count_if(F.col("target") == 1).alias("defects"),
        F.count(F.lit(1)).alias("_rows"),
        F.count_if(F.col("inspected") & F.col("false_alarm")).alias("ifa"),
    )
    return with_rates(agg, "_rows").drop("_rows", "defects")
