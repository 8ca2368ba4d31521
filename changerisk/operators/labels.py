"""Delayed labels: what is known about a change at a given clock.

At clock T a change is a defect (1) once its fix time is at or before T, clean
(0) once its commit is at least the waiting time before T, and unknown
otherwise. Both bounds are inclusive. A defect that is not fixed yet looks
clean once the waiting time has passed.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from changerisk.functions.columns import fix_time


def observed_label(clock: Column, waiting_seconds: int,
                   timestamp: str = "timestamp", timestamp_fix: str = "timestamp_fix") -> Column:
    """The label known at ``clock``: 1, 0 or null."""
    return (
        F.when(F.col(timestamp_fix) <= clock, F.lit(1))
        .when(F.col(timestamp) <= clock - F.lit(waiting_seconds), F.lit(0))
        .otherwise(F.lit(None).cast("int"))
    )


def label_as_of(changes: DataFrame, waiting_seconds: int) -> DataFrame:
    """Label every change at its project's clock, the project's latest commit time."""
    clocks = changes.groupBy("project").agg(F.max("timestamp").alias("clock"))
    d = changes.withColumn("timestamp_fix", fix_time()).join(clocks, "project")
    return d.withColumn("observed", observed_label(F.col("clock"), waiting_seconds))
