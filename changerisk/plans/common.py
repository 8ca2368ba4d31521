"""Inputs shared by the jobs."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from changerisk.functions.columns import review_effort, stand_in_prediction
from changerisk.sources.change_log import current_changes
from changerisk.sources.tables import read_table


def changes(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Current typed change rows (one per change) from the ``commits`` feed."""
    return current_changes(read_table(spark, tables_dir, "commits"))


def with_stand_in(df: DataFrame) -> DataFrame:
    """Add the model-free ``prediction`` and the review ``effort``."""
    return df.withColumn("prediction", stand_in_prediction()).withColumn(
        "effort", review_effort()
    )


def excluded_counts(df: DataFrame, keys) -> DataFrame:
    """Per group, the changes left out of review because their effort is null."""
    return df.groupBy(*keys).agg(F.count_if(F.col("effort").isNull()).alias("excluded"))


def _nan_null(c: str) -> str:
    # DuckDB may fold isnan() to false from Parquet column statistics, so test the text form
    return f"CASE WHEN lower(CAST({c} AS VARCHAR)) LIKE '%nan' THEN NULL ELSE {c} END AS {c}"


_NUMERIC = ("ns", "nd", "nf", "entrophy", "la", "ld", "lt", "ndev", "age", "nuc",
            "exp", "rexp", "sexp")

# Ties at the latest delivery time go to the greatest row in this column order,
# with nulls lowest, as Spark orders structs.
_TIE_ORDER = ("project", "commit_hash", "timestamp", "fix", *_NUMERIC, "target", "daystofix")

# DuckDB: the current typed row of every change, as the ``changes`` relation.
# Start a query with this and continue with ``, next AS (...) SELECT ...``.
CURRENT_CHANGES_SQL = f"""
WITH typed AS (
  SELECT change_id, project, commit_hash, timestamp,
         CASE WHEN lower(trim(fix)) IN ('true', 't', '1') THEN 1
              WHEN lower(trim(fix)) IN ('false', 'f', '0') THEN 0 END AS fix,
         {', '.join(_nan_null(c) for c in _NUMERIC)},
         CAST(containsbug AS INT) AS target,
         {_nan_null('daystofix')},
         ingested_at
  FROM commits
), ranked_deliveries AS (
  SELECT *, row_number() OVER (PARTITION BY change_id ORDER BY ingested_at DESC,
           {', '.join(c + ' DESC NULLS LAST' for c in _TIE_ORDER)}) AS rn,
         count(*) OVER (PARTITION BY change_id) AS deliveries,
         min(ingested_at) OVER (PARTITION BY change_id) AS first_ingested_at,
         max(ingested_at) OVER (PARTITION BY change_id) AS last_ingested_at
  FROM typed
), changes AS (
  SELECT change_id, project, commit_hash, timestamp, fix, {', '.join(_NUMERIC)},
         target, daystofix, deliveries, first_ingested_at, last_ingested_at
  FROM ranked_deliveries WHERE rn = 1
)"""

# DuckDB: ``changes`` plus the stand-in prediction and the review effort, as ``scored``.
SCORED_CHANGES_SQL = CURRENT_CHANGES_SQL + """, scored AS (
  SELECT *, CAST(coalesce(la, 0) + 4 * coalesce(ld, 0) >= 300 AS INT) AS prediction,
         (la + ld) * CASE WHEN lt * nf = 0 THEN 1 ELSE lt * nf END / 2.0 AS effort
  FROM changes
)"""
