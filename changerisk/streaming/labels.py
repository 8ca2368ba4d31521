"""Streaming delayed labels from commit and fix-event streams.

Both feeds are read as one stream. Two tables are kept: per change its latest delivery and
its first fix, and per project its clock, the latest commit time. A fix belongs to its change,
whatever project the change is delivered under later, and may come before the change does.
Every merge is a max or min, so the order of deliveries doesn't matter. A label follows from
the two tables: 1 once the first fix is at or before the project's clock, 0 once the commit is
at least the waiting time older than the clock, else unknown. Only commits move a clock. Labels
that turn from 0 to 1 in a micro-batch are written to a log of corrections.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from changerisk.config import DEFAULTS, materialize, run_dir
from changerisk.operators.labels import observed_label
from changerisk.streaming.common import (
    BUCKET, merge_by_key, read_buckets, run_available, stream_table, write_batch_partition,
)

LABEL_COLUMNS = ["change_id", "project", "timestamp", "fixed_at", "clock", "label"]


def event_stream(commits: DataFrame, fixes: DataFrame) -> DataFrame:
    """Commits and fix events as one stream of (kind, change_id, project, time, ...)."""
    c = commits.select(
        F.lit("commit").alias("kind"), "change_id", "project", "timestamp",
        F.lit(None).cast("long").alias("fixed_at"), "ingested_at",
    )
    f = fixes.select(
        F.lit("fix").alias("kind"), "change_id", "project",
        F.lit(None).cast("long").alias("timestamp"), "fixed_at",
        F.col("received_at").alias("ingested_at"),
    )
    return c.unionByName(f)


def label_batch(spark: SparkSession, batch: DataFrame, batch_id: int, work: str,
                waiting_seconds: int) -> None:
    batch = materialize(batch)
    latest = F.when(F.col("kind") == "commit", F.struct("ingested_at", "project", "timestamp"))
    known = batch.groupBy("change_id").agg(F.max(latest).alias("latest"), F.min("fixed_at").alias("fixed_at"))
    merge_by_key(spark, known, f"{work}/changes", ["change_id"], {"latest": "max", "fixed_at": "min"}, batch_id)
    clocks = batch.where("kind = 'commit'").groupBy("project").agg(F.max("timestamp").alias("clock"))
    merge_by_key(spark, clocks, f"{work}/clocks", ["project"], {"clock": "max"}, batch_id)

    before, after = (current_labels(spark, work, waiting_seconds, at) for at in (batch_id, batch_id + 1))
    if before is not None:
        turned = after.where("fixed_at is not null and label = 1").join(
            before.where("label = 0").select("change_id"), "change_id")
        write_batch_partition(turned.select("change_id", "project", "fixed_at", "clock"), f"{work}/corrections", batch_id)


def current_labels(spark: SparkSession, work: str, waiting_seconds: int = DEFAULTS.waiting_seconds,
                   before: int | None = None) -> DataFrame | None:
    """One row per change with its label now, or as of the micro-batches before ``before``."""
    changes, clocks = (read_buckets(spark, f"{work}/{name}", before) for name in ("changes", "clocks"))
    if changes is None or clocks is None:
        return None
    rows = changes.where("latest is not null").select("change_id", "latest.project", "latest.timestamp", "fixed_at")
    label = observed_label(F.col("clock"), waiting_seconds, "timestamp", "fixed_at")
    return rows.join(clocks.drop(BUCKET), "project").withColumn("label", label).select(*LABEL_COLUMNS)


def run_stream_labels(spark: SparkSession, events: DataFrame, work: str,
                      waiting_seconds: int = DEFAULTS.waiting_seconds) -> None:
    def handler(batch: DataFrame, batch_id: int) -> None:
        label_batch(spark, batch, batch_id, work, waiting_seconds)

    run_available(events, handler, f"{work}/checkpoint")


def stream_labels(spark: SparkSession, tables_dir: str, work: str | None = None,
                  max_files: int | None = None) -> DataFrame:
    """Each change's observed label, kept as commits and fix events stream in."""
    work = work or run_dir(spark, "stream-labels")
    events = event_stream(
        stream_table(spark, tables_dir, "commits", max_files),
        stream_table(spark, tables_dir, "fix_events", max_files),
    )
    run_stream_labels(spark, events, work)
    return current_labels(spark, work)
