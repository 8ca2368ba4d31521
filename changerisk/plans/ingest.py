"""Ingest jobs: the current change table, fix records, CSV exports, quality and exports.

The change log arrives as a feed of deliveries: a change may be delivered
again, corrected, or re-sent with different spellings. The current table keeps
one typed row per change, the latest delivery winning. Tables are written as
numbered versions under a folder; a merge reads the latest complete version and
writes the next one, so a stopped run never leaves a half-written current table.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from changerisk.config import run_dir
from changerisk.functions.columns import fix_time as fix_time_col
from changerisk.operators.folds import sequenced
from changerisk.sources import change_log as cl
from changerisk.sources.csv_exports import parse_change_csv
from changerisk.sources.fix_events import FIX_COLUMNS, fix_record_aggs, fix_records
from changerisk.sources.sinks import read_change_csv_export, write_change_csv
from changerisk.sources.tables import read_table
from changerisk.plans.common import CURRENT_CHANGES_SQL, changes


# --- versioned tables -------------------------------------------------------------------

def _fs(spark: SparkSession, path: str):
    jvm = spark._jvm
    p = jvm.org.apache.hadoop.fs.Path(path)
    return p.getFileSystem(spark._jsc.hadoopConfiguration()), p


def latest_version(spark: SparkSession, table_dir: str) -> tuple[int, str | None]:
    """The number and path of the newest complete version (one with ``_SUCCESS``)."""
    fs, root = _fs(spark, table_dir)
    if not fs.exists(root):
        return -1, None
    best = -1
    for st in fs.listStatus(root):
        name = st.getPath().getName()
        if name.startswith("v=") and name[2:].isdigit():
            n = int(name[2:])
            ok = fs.exists(spark._jvm.org.apache.hadoop.fs.Path(st.getPath(), "_SUCCESS"))
            if ok and n > best:
                best = n
    return best, (f"{table_dir.rstrip('/')}/v={best}" if best >= 0 else None)


def _write_next(spark: SparkSession, table_dir: str, df: DataFrame, keys=("change_id",)) -> str:
    n, _ = latest_version(spark, table_dir)
    path = f"{table_dir.rstrip('/')}/v={n + 1}"
    df.repartition(*keys).write.mode("overwrite").parquet(path)
    return path


def read_current(spark: SparkSession, table_dir: str) -> DataFrame | None:
    _, path = latest_version(spark, table_dir)
    return spark.read.parquet(path) if path else None


# --- change log -------------------------------------------------------------------------

def ingest_change_log(spark: SparkSession, tables_dir: str) -> DataFrame:
    """One current, typed row per change from all deliveries of the change log."""
    return changes(spark, tables_dir)


def merge_deliveries(spark: SparkSession, table_dir: str, deliveries: DataFrame) -> str:
    """Merge new deliveries into the current change table; returns the new version's path.

    The latest ``ingested_at`` wins; counts and first/last times combine. Merging
    batches in any order gives the same rows (``deliveries`` counts what was merged).
    """
    typed = cl.typed_deliveries(deliveries)
    payload = [c for c in typed.columns if c not in ("change_id", "ingested_at")]
    new = typed.groupBy("change_id").agg(*cl.latest_delivery_aggs(typed))
    old = read_current(spark, table_dir)
    if old is not None:
        old_state = old.select(
            "change_id",
            F.struct(F.col("last_ingested_at").alias("ingested_at"), *payload).alias("_latest"),
            "deliveries", "first_ingested_at", "last_ingested_at",
        )
        new = new.unionByName(old_state).groupBy("change_id").agg(
            F.max("_latest").alias("_latest"),
            F.sum("deliveries").alias("deliveries"),
            F.min("first_ingested_at").alias("first_ingested_at"),
            F.max("last_ingested_at").alias("last_ingested_at"),
        )
    return _write_next(spark, table_dir, cl.flatten_latest(new))


def change_log_quality(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Per project: deliveries, changes, repeats, corrections, bad flags, missing and odd values."""
    return cl.change_log_quality(read_table(spark, tables_dir, "commits"))


def quarantined_deliveries(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The deliveries that break a validation rule, with one flag per rule."""
    return cl.quarantine_flags(read_table(spark, tables_dir, "commits")).where("quarantine")


def label_corrections(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Changes first delivered as clean and later corrected to defect."""
    return cl.label_corrections(read_table(spark, tables_dir, "commits"))


def export_change_log(spark: SparkSession, tables_dir: str, out_dir: str | None = None) -> DataFrame:
    """Write each project's current change log as headed CSV in time order; read it back."""
    out = out_dir or f"{run_dir(spark, 'export')}/changes"
    write_change_csv(sequenced(changes(spark, tables_dir)), out)
    return read_change_csv_export(spark, out)


# --- fix events -------------------------------------------------------------------------

def ingest_fix_events(spark: SparkSession, tables_dir: str) -> DataFrame:
    """One fix record per repaired change; redelivered events count once."""
    return fix_records(read_table(spark, tables_dir, "fix_events"))


def merge_fix_events(spark: SparkSession, table_dir: str, events: DataFrame) -> str:
    """Merge later fix events into the fix table without double counting.

    The table keeps each change's distinct event ids so that a copy arriving in
    a later batch is recognised.
    """
    new = events.groupBy("change_id").agg(
        *fix_record_aggs(), F.collect_set("fix_id").alias("fix_ids")
    ).drop("fix_count")
    old = read_current(spark, table_dir)
    if old is not None:
        new = new.unionByName(old.drop("fix_count")).groupBy("change_id").agg(
            F.max("project").alias("project"),
            F.min("first_fixed_at").alias("first_fixed_at"),
            F.max("last_fixed_at").alias("last_fixed_at"),
            F.min(F.struct("first_fixed_at", "first_fix_id")).getField("first_fix_id")
            .alias("first_fix_id"),
            F.min("first_received_at").alias("first_received_at"),
            F.array_distinct(F.flatten(F.collect_list("fix_ids"))).alias("fix_ids"),
        )
    out = new.withColumn("fix_count", F.size("fix_ids").cast("long"))
    return _write_next(spark, table_dir, out.select(*FIX_COLUMNS, "fix_ids"))


def fix_time_reconciliation(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Per change: fix time from the change log against the first fix in the event feed."""
    log = changes(spark, tables_dir).select(
        "change_id", F.col("project").alias("_lp"), fix_time_col().alias("log_fix")
    ).where(F.col("log_fix").isNotNull())
    ev = ingest_fix_events(spark, tables_dir).select(
        "change_id", F.col("project").alias("_ep"), F.col("first_fixed_at").alias("event_fix"),
        "fix_count",
    )
    j = log.join(ev, "change_id", "full")
    status = (
        F.when(F.col("log_fix").isNotNull() & F.col("event_fix").isNotNull(), "both")
        .when(F.col("log_fix").isNotNull(), "log_only")
        .otherwise("events_only")
    )
    return j.select(
        "change_id", F.coalesce("_lp", "_ep").alias("project"), "log_fix", "event_fix",
        status.alias("status"),
        (F.col("event_fix") - F.col("log_fix")).alias("diff_seconds"),
        F.coalesce(F.col("fix_count") > 1, F.lit(False)).alias("reopened"),
    )


# --- CSV exports ------------------------------------------------------------------------

def ingest_csv_exports(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Typed change rows parsed from staged CSV export lines."""
    rows, _, _ = parse_change_csv(read_table(spark, tables_dir, "change_csv_lines"))
    return rows


def write_csv_ingest(lines: DataFrame, out_dir: str) -> None:
    """Parse export lines and write the change rows, the quarantine and per-file counts."""
    rows, quarantine, counts = parse_change_csv(lines)
    rows.write.mode("overwrite").parquet(f"{out_dir}/changes")
    quarantine.write.mode("overwrite").parquet(f"{out_dir}/quarantine")
    counts.write.mode("overwrite").parquet(f"{out_dir}/counts")


# DuckDB: the current change table.
INGEST_CHANGE_LOG_SQL = CURRENT_CHANGES_SQL + """
SELECT change_id, project, commit_hash, timestamp, fix, ns, nd, nf, entrophy, la, ld, lt, ndev,
       age, nuc, exp, rexp, sexp, target, daystofix, deliveries, first_ingested_at,
       last_ingested_at
FROM changes
"""

# DuckDB: one fix record per change.
INGEST_FIX_EVENTS_SQL = """
SELECT change_id, max(project) AS project, count(DISTINCT fix_id) AS fix_count,
       min(fixed_at) AS first_fixed_at, max(fixed_at) AS last_fixed_at,
       arg_min(fix_id, (fixed_at, fix_id)) AS first_fix_id, min(received_at) AS first_received_at
FROM fix_events GROUP BY change_id
"""

# DuckDB: per project validation counts over the delivered change log.
CHANGE_LOG_QUALITY_SQL = """
WITH rep AS (
  SELECT project, sum(c - 1) AS repeated_rows FROM (
    SELECT project, count(*) AS c FROM commits
    GROUP BY change_id, project, commit_hash, timestamp, fix, ns, nd, nf, entrophy, la, ld, lt,
             ndev, age, nuc, exp, rexp, sexp, containsbug, daystofix, ingested_at)
  GROUP BY project
), per_change AS (
  SELECT project, count(*) AS changes,
         count(*) FILTER (WHERE mn <> mx) AS corrected FROM (
    SELECT project, change_id, min(CAST(containsbug AS INT)) AS mn,
           max(CAST(containsbug AS INT)) AS mx FROM commits GROUP BY project, change_id)
  GROUP BY project
), per_row AS (
  SELECT project, count(*) AS rows,
    count(*) FILTER (WHERE fix IS NOT NULL AND fix NOT IN ('True', 'False')) AS odd_fix,
    count(*) FILTER (WHERE fix IS NULL) AS null_fix,
    count(*) FILTER (WHERE ns IS NULL OR nd IS NULL OR nf IS NULL OR entrophy IS NULL
      OR la IS NULL OR ld IS NULL OR lt IS NULL OR ndev IS NULL OR age IS NULL OR nuc IS NULL
      OR exp IS NULL OR rexp IS NULL OR sexp IS NULL) AS null_feature,
    count(*) FILTER (WHERE lower(CAST(entrophy AS VARCHAR)) LIKE '%nan') AS nan_entrophy,
    count(*) FILTER (WHERE age < 0) AS negative_age
  FROM commits GROUP BY project
)
SELECT r.project, rows, changes, CAST(repeated_rows AS BIGINT) AS repeated_rows, corrected,
       odd_fix, null_fix, null_feature, nan_entrophy, negative_age
FROM per_row r JOIN rep USING (project) JOIN per_change USING (project)
"""
