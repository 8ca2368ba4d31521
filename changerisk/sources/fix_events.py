"""The fix-event feed: one fix record per repaired change."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

FIX_COLUMNS = [
    "change_id", "project", "fix_count", "first_fixed_at", "last_fixed_at", "first_fix_id",
    "first_received_at",
]


def fix_record_aggs() -> list:
    """Aggregates of a change's fix events; copies of an event change none of them."""
    return [
        F.max("project").alias("project"),
        F.count_distinct("fix_id").alias("fix_count"),
        F.min("fixed_at").alias("first_fixed_at"),
        F.max("fixed_at").alias("last_fixed_at"),
        F.min(F.struct("fixed_at", "fix_id")).getField("fix_id").alias("first_fix_id"),
        F.min("received_at").alias("first_received_at"),
    ]


def fix_records(events: DataFrame) -> DataFrame:
    """Reduce fix events to one record per change.

    ``fix_count`` counts distinct events, so redelivered copies count once; the
    first fix is the one with the least ``fixed_at``, ties to the smaller id.
    """
    return events.groupBy("change_id").agg(*fix_record_aggs()).select(*FIX_COLUMNS)
