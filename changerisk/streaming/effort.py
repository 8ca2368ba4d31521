"""Streaming monthly review metrics over the change-log feed.

The current row per change comes from a streaming aggregation (update mode).
Each micro-batch finds the (project, month) groups it touches, both the new
month of each updated change and the month it was in before, replaces the
changes in a table bucketed by group, and recomputes the monthly review
metrics of the touched buckets. Late or corrected deliveries therefore revise
their months, and no month is dropped for lateness.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from changerisk.config import materialize, run_dir
from changerisk.functions.columns import month_start
from changerisk.plans.common import with_stand_in
from changerisk.plans.review import EVALUATION_COLUMNS, evaluate_ranked
from changerisk.streaming.changes import current_change_updates
from changerisk.streaming.common import (
    BUCKET, key_bucket, read_buckets, run_available, stream_table, upsert_by_key, write_buckets,
)

GROUP = ["project", "month"]
# What the monthly metrics need of a change, besides its month.
REVIEWED_COLUMNS = ["change_id", "project", "timestamp", "la", "ld", "lt", "nf", "target"]


def _group_bucket():
    return key_bucket(GROUP, 64)


def effort_batch(spark: SparkSession, updates: DataFrame, batch_id: int, work: str) -> None:
    by_change, by_group = f"{work}/by_change", f"{work}/by_group"
    new = materialize(updates.select(*REVIEWED_COLUMNS, month_start("timestamp").alias("month")).withColumn(
        BUCKET, _group_bucket()))
    keys = new.select("change_id")
    places = new.select(BUCKET)
    old = read_buckets(spark, by_change, batch_id)
    if old is not None:  # groups that changes have left
        places = places.union(old.join(keys, "change_id", "left_semi").select(_group_bucket()))
    touched = [r[0] for r in places.distinct().collect()]
    upsert_by_key(spark, new.select("change_id", *GROUP), by_change, ["change_id"], batch_id)
    if not touched:
        return
    rows = new
    kept = read_buckets(spark, by_group, batch_id, touched)
    if kept is not None:
        rows = materialize(kept.select(*new.columns).join(keys, "change_id", "left_anti").unionByName(new))
    write_buckets(spark, rows, by_group, batch_id, touched)
    metrics = evaluate_ranked(with_stand_in(rows.drop(BUCKET)), GROUP)
    write_buckets(spark, metrics.withColumn(BUCKET, _group_bucket()), f"{work}/out", batch_id, touched)


def run_stream_effort(spark: SparkSession, deliveries: DataFrame, work: str) -> None:
    def handler(batch: DataFrame, batch_id: int) -> None:
        effort_batch(spark, batch, batch_id, work)

    run_available(current_change_updates(deliveries), handler, f"{work}/checkpoint", "update")


def stream_effort_evaluation(spark: SparkSession, tables_dir: str, work: str | None = None,
                             max_files: int | None = None) -> DataFrame:
    """Per project and month, 20%-effort review metrics kept up to date from the feed."""
    work = work or run_dir(spark, "stream-effort")
    run_stream_effort(spark, stream_table(spark, tables_dir, "commits", max_files), work)
    return read_buckets(spark, f"{work}/out").select(*GROUP, *EVALUATION_COLUMNS)
