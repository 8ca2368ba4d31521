"""The delivered change log: current typed rows, quality counts and corrections."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from changerisk.config import FEATURES, NUMERIC_FEATURES
from changerisk.functions.columns import nan_to_null, parse_flag

# Columns of the current change table, in order.
CURRENT_COLUMNS = [
    "change_id", "project", "commit_hash", "timestamp", "fix", *NUMERIC_FEATURES,
    "target", "daystofix", "deliveries", "first_ingested_at", "last_ingested_at",
]


def typed_deliveries(commits: DataFrame) -> DataFrame:
    """Parse one delivery row: ``fix`` and the label as 0/1, NaN features as null."""
    return commits.select(
        "change_id", "project", "commit_hash", "timestamp",
        parse_flag("fix").alias("fix"),
        *[nan_to_null(c).alias(c) for c in NUMERIC_FEATURES],
        F.col("containsbug").cast("int").alias("target"),
        nan_to_null("daystofix").alias("daystofix"),
        "ingested_at",
    )


def latest_delivery_aggs(typed: DataFrame) -> list:
    """Aggregates that reduce a change's deliveries to its current row.

    The current row is the delivery with the greatest ``ingested_at``; ties are
    broken by the remaining columns so that reruns pick the same row. Every
    aggregate is order-free, so batches can be merged in any order.
    """
    payload = [c for c in typed.columns if c not in ("change_id", "ingested_at")]
    return [
        F.max(F.struct("ingested_at", *payload)).alias("_latest"),
        F.count(F.lit(1)).alias("deliveries"),
        F.min("ingested_at").alias("first_ingested_at"),
        F.max("ingested_at").alias("last_ingested_at"),
    ]


def flatten_latest(agg: DataFrame) -> DataFrame:
    cols = [c for c in CURRENT_COLUMNS if c not in
            ("change_id", "deliveries", "first_ingested_at", "last_ingested_at")]
    return agg.select(
        "change_id", *[F.col(f"_latest.{c}").alias(c) for c in cols],
        "deliveries", "first_ingested_at", "last_ingested_at",
    ).select(*CURRENT_COLUMNS)


def current_changes(commits: DataFrame) -> DataFrame:
    """One current, typed row per change from the delivery feed."""
    typed = typed_deliveries(commits)
    return flatten_latest(typed.groupBy("change_id").agg(*latest_delivery_aggs(typed)))


def has_null_feature(prefix: str = "") -> "F.Column":
    """True when any of the 14 model features is null."""
    cond = F.lit(False)
    for c in FEATURES:
        cond = cond | F.col(prefix + c).isNull()
    return cond


def change_log_quality(commits: DataFrame) -> DataFrame:
    """Per project, validation counts over all deliveries.

    ``repeated_rows`` counts rows beyond the first of each group of identical rows,
    ``corrected`` the changes whose deliveries disagree on the label, ``odd_fix``
    flags not spelled exactly True/False.
    """
    flagged = quarantine_flags(commits)
    per_row = flagged.groupBy("project").agg(
        F.count(F.lit(1)).alias("rows"),
        F.count_if(F.col("odd_fix")).alias("odd_fix"),
        F.count_if(F.col("null_fix")).alias("null_fix"),
        F.count_if(F.col("null_feature")).alias("null_feature"),
        F.count_if(F.col("nan_entrophy")).alias("nan_entrophy"),
        F.count_if(F.col("negative_age")).alias("negative_age"),
    )
    # identical rows: group by every column; null-safe because grouping treats
    # nulls as equal
    repeats = (
        commits.groupBy(*commits.columns).count()
        .groupBy("project")
        .agg(F.sum(F.col("count") - 1).alias("repeated_rows"))
    )
    per_change = (
        commits.groupBy("project", "change_id")
        .agg((F.min(F.col("containsbug").cast("int"))
              != F.max(F.col("containsbug").cast("int"))).alias("disagree"))
        .groupBy("project")
        .agg(F.count(F.lit(1)).alias("changes"), F.count_if("disagree").alias("corrected"))
    )
    out = per_row.join(repeats, "project").join(per_change, "project")
    return out.select(
        "project", "rows", "changes", "repeated_rows", "corrected", "odd_fix",
        "null_fix", "null_feature", "nan_entrophy", "negative_age",
    )


def quarantine_flags(commits: DataFrame) -> DataFrame:
    """Each delivery with one boolean column per validation rule it breaks."""
    null_feature = F.lit(False)
    for c in NUMERIC_FEATURES:
        null_feature = null_feature | F.col(c).isNull()
    return commits.select(
        "*",
        (F.col("fix").isNotNull() & ~F.col("fix").isin("True", "False")).alias("odd_fix"),
        F.col("fix").isNull().alias("null_fix"),
        null_feature.alias("null_feature"),
        F.coalesce(F.isnan("entrophy"), F.lit(False)).alias("nan_entrophy"),
        F.coalesce(F.col("age") < 0, F.lit(False)).alias("negative_age"),
    ).withColumn(
        "quarantine",
        F.col("odd_fix") | F.col("null_fix") | F.col("null_feature")
        | F.col("nan_entrophy") | F.col("negative_age"),
    )


def label_corrections(commits: DataFrame) -> DataFrame:
    """Changes first delivered as clean and later corrected to defect.

    ``clean_at`` is the earliest clean delivery; ``corrected_at`` the earliest defect
    delivery after it, whose ``daystofix`` is reported.
    """
    d = commits.select(
        "change_id", "project", "ingested_at", "containsbug",
        nan_to_null("daystofix").alias("daystofix"),
    )
    clean = (
        d.where(~F.col("containsbug"))
        .groupBy("change_id")
        .agg(F.min("ingested_at").alias("clean_at"))
    )
    fixed = d.where(F.col("containsbug")).join(clean, "change_id").where(
        F.col("ingested_at") > F.col("clean_at")
    )
    first = fixed.groupBy("change_id", "clean_at").agg(
        F.min(F.struct("ingested_at", "daystofix", "project")).alias("_c")
    )
    return first.select(
        "change_id",
        F.col("_c.project").alias("project"),
        "clean_at",
        F.col("_c.ingested_at").alias("corrected_at"),
        ((F.unix_micros(F.col("_c.ingested_at")) - F.unix_micros("clean_at"))
         / F.lit(86400.0 * 1e6)).alias("lag_days"),
        F.col("_c.daystofix").alias("daystofix"),
    )
