"""Streaming upserts of the change log and the fix-event feed.

The per-key aggregates (latest delivery, delivery counts, fix records) live in
Structured Streaming's state store, keyed by ``change_id``, with no watermark:
a delivery may arrive late by any amount and none is dropped. In update mode
each micro-batch emits the complete current row of every change it touched,
and the sink replaces those rows by key, which makes replays harmless.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from changerisk.config import materialize, run_dir
from changerisk.sources import change_log as cl
from changerisk.sources.fix_events import FIX_COLUMNS
from changerisk.streaming.common import (
    adaptive_planning, read_buckets, run_available, stream_table, upsert_by_key,
)


def current_change_updates(deliveries: DataFrame) -> DataFrame:
    """Streaming current rows per change (update mode)."""
    typed = cl.typed_deliveries(deliveries)
    return cl.flatten_latest(typed.groupBy("change_id").agg(*cl.latest_delivery_aggs(typed)))


def run_change_upsert(spark: SparkSession, deliveries: DataFrame, table: str,
                      checkpoint: str, buckets: int = 64) -> None:
    """Keep ``table`` equal to the current change table of every delivery seen so far."""
    def handler(batch: DataFrame, batch_id: int) -> None:
        rows = materialize(batch)
        with adaptive_planning(batch):
            upsert_by_key(spark, rows, table, ["change_id"], batch_id, buckets)

    run_available(current_change_updates(deliveries), handler, checkpoint, "update")


def stream_change_upsert(spark: SparkSession, tables_dir: str, work: str | None = None,
                         max_files: int | None = None) -> DataFrame:
    """Read the change-log feed as a stream and keep the current row per change in a table."""
    work = work or run_dir(spark, "stream-change-upsert")
    run_change_upsert(spark, stream_table(spark, tables_dir, "commits", max_files),
                      f"{work}/table", f"{work}/checkpoint")
    return read_buckets(spark, f"{work}/table").select(*cl.CURRENT_COLUMNS)


def fix_record_updates(events: DataFrame) -> DataFrame:
    """Streaming fix records per change; the set of event ids drops redelivered copies."""
    agg = events.groupBy("change_id").agg(
        F.max("project").alias("project"),
        F.collect_set("fix_id").alias("_ids"),
        F.min("fixed_at").alias("first_fixed_at"),
        F.max("fixed_at").alias("last_fixed_at"),
        F.min(F.struct("fixed_at", "fix_id")).alias("_first"),
        F.min("received_at").alias("first_received_at"),
    )
    return agg.select(
        "change_id", "project", F.size("_ids").cast("long").alias("fix_count"),
        "first_fixed_at", "last_fixed_at", F.col("_first.fix_id").alias("first_fix_id"),
        "first_received_at",
    )


def run_fix_events(spark: SparkSession, events: DataFrame, table: str, checkpoint: str,
                   buckets: int = 64) -> None:
    def handler(batch: DataFrame, batch_id: int) -> None:
        rows = materialize(batch)
        with adaptive_planning(batch):
            upsert_by_key(spark, rows, table, ["change_id"], batch_id, buckets)

    run_available(fix_record_updates(events), handler, checkpoint, "update")


def stream_fix_events(spark: SparkSession, tables_dir: str, work: str | None = None,
                      max_files: int | None = None) -> DataFrame:
    """Read fix events as a stream, drop copies and keep each change's fix record current."""
    work = work or run_dir(spark, "stream-fix-events")
    run_fix_events(spark, stream_table(spark, tables_dir, "fix_events", max_files),
                   f"{work}/table", f"{work}/checkpoint")
    return read_buckets(spark, f"{work}/table").select(*FIX_COLUMNS)
