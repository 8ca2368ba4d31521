"""Streaming audits of prediction files and faded recalls.

Rows of a file may arrive in any micro-batch and any order. For faded recalls the state after
every line is kept, so a micro-batch recomputes a file only from the earliest line on that it
brings. The audit depends on a file's total churn; it logs each micro-batch and recomputes
the touched files from all their rows.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from changerisk.config import materialize, run_dir
from changerisk.plans import audit
from changerisk.streaming.common import (
    BUCKET, key_bucket, read_buckets, recompute_touched, run_available, stream_table, write_buckets,
)

KEY = ["file_name"]
BUCKETS = 64


def prequential_batch(spark: SparkSession, batch: DataFrame, batch_id: int, out: str) -> None:
    """Add lines to their files and walk on from the last line before them."""
    columns = ["file_name", "line_no", "target", "prediction"]
    rows = batch.select(*columns).dropDuplicates(["file_name", "line_no"])
    rows = new = materialize(rows.withColumn(BUCKET, key_bucket(KEY, BUCKETS)))
    touched = [r[0] for r in new.select(BUCKET).distinct().collect()]
    if not touched:
        return
    start, old = None, read_buckets(spark, out, batch_id, touched)
    if old is not None:
        old = old.join(new.groupBy("file_name").agg(F.min("line_no").alias("_from")), "file_name", "left")
        before = F.col("_from").isNull() | (F.col("line_no") < F.col("_from"))
        after = old.where(~before).join(new, ["file_name", "line_no"], "left_anti")
        rows = after.select(*columns, BUCKET).unionByName(new)
        last = F.max_by(F.struct("rows0", "hits0", "rows1", "hits1"), "line_no").alias("_last")
        start = old.where(before & F.col("_from").isNotNull()).groupBy("file_name").agg(last).select("file_name", "_last.*")
    walked = audit.file_faded_recalls(rows, start=start, state=True)
    if old is not None:
        walked = walked.unionByName(old.where(before).drop("_from"))
    write_buckets(spark, walked, out, batch_id, touched)


def file_audit(rows: DataFrame) -> DataFrame:
    """The prediction audit of whole files (rows deduplicated by line)."""
    return audit.audit_files(rows.dropDuplicates(["file_name", "line_no"]))


def stream_prequential(spark: SparkSession, tables_dir: str, work: str | None = None,
                       max_files: int | None = None) -> DataFrame:
    """Faded per-class recalls per file, kept up to date as prediction rows stream in."""
    work = work or run_dir(spark, "stream-prequential")

    def handler(batch: DataFrame, batch_id: int) -> None:
        prequential_batch(spark, batch, batch_id, f"{work}/out")

    run_available(stream_table(spark, tables_dir, "audit_predictions", max_files), handler, f"{work}/checkpoint")
    return read_buckets(spark, f"{work}/out").select(
        "file_name", "line_no", "target", "prediction", "r0", "r1", "recall_gap", "gmean")


def stream_prediction_audit(spark: SparkSession, tables_dir: str, work: str | None = None,
                            max_files: int | None = None) -> DataFrame:
    """Per-file audit (accuracy, recalls, in-order effort metrics) kept up to date."""
    work = work or run_dir(spark, "stream-prediction-audit")

    def handler(batch: DataFrame, batch_id: int) -> None:
        recompute_touched(spark, batch, batch_id, f"{work}/log", f"{work}/out", KEY, file_audit, BUCKETS)

    run_available(stream_table(spark, tables_dir, "audit_predictions", max_files), handler, f"{work}/checkpoint")
    return read_buckets(spark, f"{work}/out").drop(BUCKET)
