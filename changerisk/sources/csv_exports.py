"""CSV change-log exports: staged text lines to typed change rows plus a quarantine.

Each file has one header line naming its columns in any order, with or without a
leading blank; unknown columns are ignored. A data line is valid when it has
exactly as many fields as the header and every known field parses. Blank lines
are skipped; every other line that fails goes to quarantine with its raw text.
Parsing is column expressions over the lines joined to their file's header, so
it runs in the JVM and scales with the number of lines.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from changerisk.config import NUMERIC_FEATURES
from changerisk.operators.ordering import running_totals

# Patterns of valid field text.
_INT = r"^[+-]?[0-9]+$"
_NUM = r"^[+-]?([0-9]+\.?[0-9]*|\.[0-9]+)([eE][+-]?[0-9]+)?$"
_HASH = r"^[0-9a-fA-F]{40}$"
_FLAG = r"^(?i)(true|false)$"

REQUIRED = ["fix", *NUMERIC_FEATURES, "containsbug", "timestamp"]
OPTIONAL = ["commit_hash", "daystofix"]

PARSED_COLUMNS = [
    "file_name", "line_no", "project", "commit_hash", "timestamp", "fix", *NUMERIC_FEATURES,
    "target", "daystofix",
]


def read_csv_lines(spark: SparkSession, paths: str | Sequence[str]) -> DataFrame:
    """Read CSV files as ``(file_name, line_no, line)`` rows.

    A large file is read in splits by many tasks. Lines are counted within their split, and
    the counts of a file's earlier splits are added, so no task numbers a whole file. In a
    folder partitioned by ``file_name`` that is the name, else the file's path is.
    """
    raw = spark.read.text(paths)
    name = F.col("file_name").cast("string") if "file_name" in raw.columns else F.col("_metadata.file_path")
    placed = raw.select(
        name.alias("file_name"), F.col("_metadata.file_path").alias("_path"),
        F.col("_metadata.file_block_start").alias("_split"), F.monotonically_increasing_id().alias("_place"),
        F.col("value").alias("line"),
    )
    numbered = running_totals(placed, ["_path"], [F.col("_place")], F.col("_split"), rank="line_no")
    return numbered.select("file_name", F.col("line_no").cast("int").alias("line_no"), "line")


def project_of(file_name: Column) -> Column:
    """The project of an export file: its last path part less ``.csv`` and the final ``-NNN``."""
    return F.regexp_extract(file_name, r"([^/]+)-[0-9]+\.csv$", 1)


def _field(name: str) -> Column:
    """The field under a header name; null if the file or a short line lacks it."""
    return F.get("_fields", F.array_position(F.col("_names"), F.lit(name)).cast("int") - 1)


def _finite(c: Column) -> Column:
    d = c.try_cast("double")
    return d.isNotNull() & ~F.isnan(d) & (F.abs(d) != float("inf"))


def _flag(v: Column) -> Column:
    return F.when(F.lower(v) == "true", 1).when(F.lower(v) == "false", 0)


def parse_change_csv(lines: DataFrame) -> tuple[DataFrame, DataFrame, DataFrame]:
    """Parse staged export lines.

    Returns ``(rows, quarantine, counts)``: typed rows keyed by
    ``(file_name, line_no)``; quarantined lines with their raw text and a reason;
    and per file the numbers of valid, quarantined and skipped lines.
    """
    lines = lines.dropDuplicates(["file_name", "line_no"])
    headers = lines.where(F.col("line_no") == 1).select(
        "file_name", F.transform(F.split("line", ","), lambda x: F.trim(x)).alias("_names")
    )
    blank = F.trim(F.col("line")) == ""
    data = lines.where((F.col("line_no") > 1) & ~blank).join(headers, "file_name", "left")
    # Generators keep the split fields and the values found by name as columns of their own.
    # The filters below would otherwise copy the splitting into every use.
    fields = F.transform(F.split("line", ","), lambda x: F.trim(x))
    data = data.select("*", F.explode(F.array(fields)).alias("_fields"))
    named = F.struct(*[_field(c).alias(f"_text_{c}") for c in REQUIRED + OPTIONAL])
    data = data.select("*", F.inline(F.array(named)))

    vals = {c: F.col(f"_text_{c}") for c in REQUIRED + OPTIONAL}
    checks = [
        ("no_header", F.col("_names").isNull()),
        ("field_count", F.size("_fields") != F.size("_names")),
        ("timestamp", ~F.coalesce(vals["timestamp"].rlike(_INT), F.lit(False))),
        ("fix", ~F.coalesce(vals["fix"].rlike(_FLAG), F.lit(False))),
        ("containsbug", ~F.coalesce(vals["containsbug"].rlike(_FLAG), F.lit(False))),
    ]
    for c in NUMERIC_FEATURES:
        v = vals[c]
        checks.append((c, ~F.coalesce(v.rlike(_NUM) & _finite(v), F.lit(False))))
    dv = vals["daystofix"]
    checks.append(
        ("daystofix", dv.isNotNull() & (dv != "") & ~F.coalesce(dv.rlike(_NUM) & _finite(dv), F.lit(False)))
    )
    hv = vals["commit_hash"]
    checks.append(("commit_hash", hv.isNotNull() & ~F.coalesce(hv.rlike(_HASH), F.lit(False))))

    reason = F.lit(None).cast("string")
    for name, bad in reversed(checks):
        reason = F.when(bad, F.lit(name)).otherwise(reason)
    marked = data.withColumn("_reason", reason)

    rows = marked.where(F.col("_reason").isNull()).select(
        "file_name", "line_no", project_of(F.col("file_name")).alias("project"),
        hv.alias("commit_hash"),
        vals["timestamp"].try_cast("long").alias("timestamp"),
        _flag(vals["fix"]).alias("fix"),
        *[vals[c].try_cast("double").alias(c) for c in NUMERIC_FEATURES],
        _flag(vals["containsbug"]).alias("target"),
        F.when(dv != "", dv.try_cast("double")).alias("daystofix"),
    )
    quarantine = marked.where(F.col("_reason").isNotNull()).select(
        "file_name", "line_no", "line", F.col("_reason").alias("reason")
    )
    counts = lines.groupBy("file_name").agg(
        F.count_if((F.col("line_no") > 1) & blank).alias("skipped")
    ).join(
        marked.groupBy("file_name").agg(
            F.count_if(F.col("_reason").isNull()).alias("valid"),
            F.count_if(F.col("_reason").isNotNull()).alias("quarantined"),
        ),
        "file_name", "left",
    ).select(
        "file_name", F.coalesce("valid", F.lit(0)).alias("valid"),
        F.coalesce("quarantined", F.lit(0)).alias("quarantined"), "skipped",
    )
    return rows.select(*PARSED_COLUMNS), quarantine, counts
