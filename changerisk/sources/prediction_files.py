"""Headed prediction CSV files, as classifiers and notebooks deliver them.

Columns are found by their names, in any order, with or without blanks around names and
values; further columns are ignored. A row's place in its file is its inspection order.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from changerisk.sources.csv_exports import read_csv_lines

LABELS, SIZES, COST = ["target", "prediction"], ["la", "ld"], "loc"


def parse_predictions(lines: DataFrame) -> tuple[DataFrame, DataFrame]:
    """Typed rows, and the lines that aren't predictions with their raw text.

    ``lines`` has ``file_name``, ``line_no`` from 1 and ``line``; line 1 names the columns.
    The rows' ``line_no`` counts from the first line after it. A row needs 0 or 1 as
    ``target`` and ``prediction`` (also written 1.0) and numbers for ``la`` and ``ld``; an empty
    or missing ``loc`` is null. Blank lines are skipped.
    """
    def fields(line):
        return F.transform(F.split(line, ","), lambda x: F.trim(x, F.lit(' \t\r"')))

    headers = lines.where("line_no = 1").select("file_name", fields("line").alias("_names"))
    data = lines.where((F.col("line_no") > 1) & (F.trim("line") != "")).join(headers, "file_name", "left")
    data = data.select("*", F.explode(F.array(fields("line"))).alias("_fields"))  # split once

    def value(name):
        number = F.get("_fields", F.array_position("_names", F.lit(name)).cast("int") - 1).try_cast("double")
        return F.when(~F.isnan(number) & (F.abs(number) != float("inf")), number)

    rows = data.select(
        "file_name", "line_no", "line", F.inline(F.array(F.struct(*[value(c).alias(c) for c in [*LABELS, *SIZES, COST]]))))
    good = F.lit(True)
    for c in LABELS:
        good = good & F.coalesce(F.col(c).isin(0.0, 1.0), F.lit(False))
    for c in SIZES:
        good = good & F.col(c).isNotNull()
    return rows.where(good).select(
        "file_name", (F.col("line_no") - 1).alias("line_no"), *[F.col(c).cast("int").alias(c) for c in LABELS], *SIZES, COST,
    ), rows.where(~good).select("file_name", "line_no", "line")


def read_predictions(spark: SparkSession, paths: str | Sequence[str]) -> DataFrame:
    """The rows of prediction CSV files, ready for an audit."""
    return parse_predictions(read_csv_lines(spark, paths))[0]
