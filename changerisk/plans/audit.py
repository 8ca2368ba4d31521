"""Audit of prediction files: accuracy, class recalls, faded recalls and effort metrics.

A prediction file lists changes with their true label, predicted label and
size. Its line order is the inspection order: a reviewer reads lines in turn,
spending each line's review cost (``loc``, or ``la + ld`` when missing), until a
share of the file's total churn is spent.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from changerisk.config import DEFAULTS
from changerisk.operators.inspection import (
    budget_for,
    mark_walk_inspection,
    walk_in_order,
    walk_metrics,
)
from changerisk.operators.recalls import class_recalls as class_recall_counts
from changerisk.operators.recalls import faded_recalls
from changerisk.sources.tables import read_table

KEY = ["file_name"]
_LINE_BLOCK = 4096


def predictions(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The audit rows of all prediction files."""
    return read_table(spark, tables_dir, "audit_predictions")


def review_cost() -> Column:
    return F.coalesce(F.col("loc"), F.col("la") + F.col("ld"))


def walk_lines(df: DataFrame) -> DataFrame:
    """Walk each file in line order with running cost and hits."""
    return walk_in_order(
        df, KEY, [F.col("line_no")], F.floor(F.col("line_no") / _LINE_BLOCK).cast("long"),
        cost=review_cost(), churn=F.col("la") + F.col("ld"),
    )


def walk_ranked(df: DataFrame) -> DataFrame:
    """Walk each file flagged rows first, cheapest first, then by line."""
    cost = review_cost()
    band = F.floor(F.log2(F.greatest(cost, F.lit(0.0)) + 1.0) * 16).cast("long")
    bucket = (1 - F.col("prediction")).cast("long") * (1 << 24) + band
    return walk_in_order(
        df, KEY, [F.col("prediction").desc(), cost.asc(), F.col("line_no").asc()], bucket,
        cost=cost, churn=F.col("la") + F.col("ld"),
    )


def _share_budget(limit) -> Column:
    return budget_for(limit, F.col("total_churn"), share_below_one=False)


EFFORT_COLUMNS = [
    "budget", "budget_reached", "inspected", "precision", "recall", "f1", "pci", "ifa",
]


def audit_files(df: DataFrame) -> DataFrame:
    """Per file: accuracy, class recalls and in-order effort metrics at 99% of churn."""
    recalls = class_recall_counts(df, KEY)
    effort = walk_metrics(mark_walk_inspection(walk_lines(df), _share_budget(DEFAULTS.audit_limit)), KEY)
    return recalls.join(effort, KEY).select(
        "file_name", "rows", "accuracy", "recall_defect", "recall_clean", *EFFORT_COLUMNS
    )


def prediction_audit(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The audit of every prediction file in the table."""
    return audit_files(predictions(spark, tables_dir))


def report_files(df: DataFrame) -> DataFrame:
    """The audit of every file with its mean faded recall gap and g-mean."""
    return audit_files(df).join(mean_faded_recalls(df).drop("rows"), KEY)


AUDIT_LIMITS = (0.1, 0.2, 0.5, 0.99, 1.0)


def audit_effort_curve(
    spark: SparkSession, tables_dir: str, limits: Sequence[float] = AUDIT_LIMITS
) -> DataFrame:
    """Per file and limit, in-order effort metrics at several shares of total churn."""
    walked = walk_lines(predictions(spark, tables_dir)).withColumn(
        "limit", F.explode(F.array(*[F.lit(float(x)) for x in limits]))
    )
    marked = mark_walk_inspection(walked, _share_budget(F.col("limit")))
    return walk_metrics(marked, [*KEY, "limit"]).select("file_name", "limit", *EFFORT_COLUMNS)


def audit_inspection_rows(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Per row: cost, running cost, inspected at 99% of churn, hits so far, false alarm."""
    marked = mark_walk_inspection(
        walk_lines(predictions(spark, tables_dir)), _share_budget(DEFAULTS.audit_limit)
    )
    return marked.select(
        "file_name", "line_no", "cost", "cum_cost", "inspected", "hits_so_far", "false_alarm"
    )


def audit_ranked_order(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Per file: the 99% churn metrics when flagged, cheap rows are reviewed first."""
    marked = mark_walk_inspection(
        walk_ranked(predictions(spark, tables_dir)), _share_budget(DEFAULTS.audit_limit)
    )
    return walk_metrics(marked, KEY).select("file_name", *EFFORT_COLUMNS)


def class_recalls(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Per file: class counts, accuracy and the recall of each class."""
    return class_recall_counts(predictions(spark, tables_dir), KEY).select(
        "file_name", "defects", "clean", "accuracy", "recall_defect", "recall_clean"
    )


def file_faded_recalls(df: DataFrame, theta: float = DEFAULTS.fading, start: DataFrame | None = None,
                       state: bool = False) -> DataFrame:
    """Faded recalls in line order; see :func:`faded_recalls` for ``start`` and ``state``."""
    return faded_recalls(
        df, KEY, [F.col("line_no")], F.floor(F.col("line_no") / _LINE_BLOCK).cast("long"), theta, start, state
    )


def prequential_recalls(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Per row, faded per-class recalls in line order, their gap and geometric mean."""
    return file_faded_recalls(predictions(spark, tables_dir)).select(
        "file_name", "line_no", "target", "prediction", "r0", "r1", "recall_gap", "gmean"
    )


def mean_faded_recalls(df: DataFrame) -> DataFrame:
    """Per file, mean faded recall gap and mean g-mean over all rows."""
    return file_faded_recalls(df).groupBy("file_name").agg(
        F.count(F.lit(1)).alias("rows"),
        F.avg("recall_gap").alias("mean_recall_gap"),
        F.avg("gmean").alias("mean_gmean"),
    )


def prequential_summary(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The mean faded recalls of every prediction file in the table."""
    return mean_faded_recalls(predictions(spark, tables_dir))


_WALK_SQL = """
WITH p AS (
  SELECT *, coalesce(loc, la + ld) AS cost FROM audit_predictions
), w AS (
  SELECT *,
    sum(cost) OVER (PARTITION BY file_name ORDER BY line_no ROWS UNBOUNDED PRECEDING) AS cum_cost,
    coalesce(sum(cost) OVER (PARTITION BY file_name ORDER BY line_no
             ROWS BETWEEN UNBOUNDED PRECEDING AND 1 PRECEDING), 0) AS prior_cost,
    row_number() OVER (PARTITION BY file_name ORDER BY line_no) AS position,
    sum(CASE WHEN prediction = 1 AND target = 1 THEN 1 ELSE 0 END)
      OVER (PARTITION BY file_name ORDER BY line_no ROWS UNBOUNDED PRECEDING) AS hits_so_far,
    0.99 * sum(la + ld) OVER (PARTITION BY file_name) AS budget,
    sum(cost) OVER (PARTITION BY file_name) AS total_cost
  FROM p
), m AS (
  SELECT *, position = 1 OR prior_cost < budget AS inspected,
         prediction = 1 AND target = 0 AND hits_so_far = 0 AS false_alarm
  FROM w
)"""

# DuckDB: per row running cost and marks of the in-order audit walk.
AUDIT_INSPECTION_ROWS_SQL = _WALK_SQL + """
SELECT file_name, line_no, cost, cum_cost, inspected, CAST(hits_so_far AS BIGINT) AS hits_so_far,
       false_alarm
FROM m
"""

# DuckDB: per file audit of accuracy, recalls and in-order effort metrics.
PREDICTION_AUDIT_SQL = _WALK_SQL + """, agg AS (
  SELECT file_name, count(*) AS rows,
    count(*) FILTER (WHERE prediction = target) / count(*) AS accuracy,
    count(*) FILTER (WHERE target = 1) AS defects, count(*) FILTER (WHERE target = 0) AS clean,
    count(*) FILTER (WHERE prediction = 1 AND target = 1) AS tp,
    count(*) FILTER (WHERE prediction = 0 AND target = 0) AS tn,
    any_value(budget) AS budget, any_value(total_cost) >= any_value(budget) AS budget_reached,
    count(*) FILTER (WHERE inspected) AS inspected,
    count(*) FILTER (WHERE inspected AND prediction = 1 AND target = 1) AS hits,
    count(*) FILTER (WHERE inspected AND false_alarm) AS ifa
  FROM m GROUP BY file_name
), r AS (
  SELECT *, CASE WHEN inspected = 0 THEN 0 ELSE hits / inspected END AS precision,
         CASE WHEN defects = 0 THEN 0 ELSE hits / defects END AS recall FROM agg
)
SELECT file_name, rows, accuracy,
       CASE WHEN defects = 0 THEN NULL ELSE tp / defects END AS recall_defect,
       CASE WHEN clean = 0 THEN NULL ELSE tn / clean END AS recall_clean,
       budget, budget_reached, inspected, precision, recall,
       CASE WHEN precision + recall = 0 THEN 0 ELSE 2 * precision * recall / (precision + recall) END
         AS f1,
       inspected / rows AS pci, ifa
FROM r
"""

# DuckDB: per file class counts, accuracy and class recalls.
CLASS_RECALLS_SQL = """
SELECT file_name, count(*) FILTER (WHERE target = 1) AS defects,
       count(*) FILTER (WHERE target = 0) AS clean,
       count(*) FILTER (WHERE prediction = target) / count(*) AS accuracy,
       CASE WHEN count(*) FILTER (WHERE target = 1) = 0 THEN NULL ELSE
         count(*) FILTER (WHERE prediction = 1 AND target = 1) / count(*) FILTER (WHERE target = 1)
       END AS recall_defect,
       CASE WHEN count(*) FILTER (WHERE target = 0) = 0 THEN NULL ELSE
         count(*) FILTER (WHERE prediction = 0 AND target = 0) / count(*) FILTER (WHERE target = 0)
       END AS recall_clean
FROM audit_predictions GROUP BY file_name
"""
