"""Streaming parse of CSV export lines whose header may arrive after its data lines.

Per micro-batch N, with everything from batches before N read from partitions
``batch_id < N`` (so a replay of N sees exactly what it saw the first time):

- header lines of batch N join the headers seen before;
- data lines of batch N whose file has a header are parsed now, the others are
  parked as pending;
- pending lines of earlier batches whose header arrives in batch N are parsed now.

Parsed rows and quarantined lines go to batch N's own partitions, which a
replay overwrites. The parsing is the batch parser's, so the final output
equals the batch job's.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from changerisk.config import materialize, run_dir
from changerisk.sources.csv_exports import PARSED_COLUMNS, parse_change_csv
from changerisk.streaming.common import read_before, run_available, stream_table, write_batch_partition

LINE_COLUMNS = ["file_name", "line_no", "line"]


def parse_batch(spark: SparkSession, batch: DataFrame, batch_id: int, work: str) -> None:
    lines = materialize(batch.select(*LINE_COLUMNS))
    new_headers = lines.where(F.col("line_no") == 1)
    data = lines.where(F.col("line_no") > 1)
    old_headers = read_before(spark, f"{work}/headers", batch_id)
    old_pending = read_before(spark, f"{work}/pending", batch_id)

    headers = new_headers if old_headers is None else old_headers.select(*LINE_COLUMNS).unionByName(
        new_headers
    )
    known = headers.select("file_name").distinct()
    ready = data.join(known, "file_name", "left_semi")
    parked = data.join(known, "file_name", "left_anti")
    if old_pending is not None:
        first_seen = new_headers.select("file_name").distinct()
        if old_headers is not None:
            first_seen = first_seen.join(old_headers.select("file_name"), "file_name", "left_anti")
        ready = ready.unionByName(
            old_pending.select(*LINE_COLUMNS).join(first_seen, "file_name", "left_semi")
        )
    ready = materialize(ready)
    files = ready.select("file_name").distinct()
    to_parse = ready.unionByName(headers.join(files, "file_name", "left_semi"))
    rows, quarantine, _ = parse_change_csv(to_parse)

    write_batch_partition(new_headers, f"{work}/headers", batch_id)
    write_batch_partition(parked, f"{work}/pending", batch_id)
    write_batch_partition(rows, f"{work}/rows", batch_id)
    write_batch_partition(quarantine, f"{work}/quarantine", batch_id)


def run_csv_ingest(spark: SparkSession, lines: DataFrame, work: str) -> None:
    def handler(batch: DataFrame, batch_id: int) -> None:
        parse_batch(spark, batch, batch_id, work)

    run_available(lines, handler, f"{work}/checkpoint")


def read_parsed(spark: SparkSession, work: str) -> DataFrame:
    """The parsed change rows so far, one per (file_name, line_no)."""
    return spark.read.parquet(f"{work}/rows").dropDuplicates(["file_name", "line_no"]).select(
        *PARSED_COLUMNS
    )


def read_quarantine(spark: SparkSession, work: str) -> DataFrame:
    return spark.read.parquet(f"{work}/quarantine").dropDuplicates(["file_name", "line_no"]).drop(
        "batch_id"
    )


def stream_csv_ingest(spark: SparkSession, tables_dir: str, work: str | None = None,
                      max_files: int | None = None) -> DataFrame:
    """Parse CSV export lines arriving as a stream into typed change rows."""
    work = work or run_dir(spark, "stream-csv-ingest")
    run_csv_ingest(spark, stream_table(spark, tables_dir, "change_csv_lines", max_files), work)
    return read_parsed(spark, work)
