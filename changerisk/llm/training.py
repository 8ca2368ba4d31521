"""Rows to learn from: hold-out folds and bounded samples of labelled rows."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from changerisk.functions.hashing import uniform


def fold(key: str, folds: int) -> Column:
    """A stable fold number from the key's text; 0 for a null key."""
    return F.coalesce(F.crc32(F.col(key).cast("string").cast("binary")) % folds, F.lit(0))


def balanced_sample(df: DataFrame, label: str, key: str, per_label: int, seed: int = 7) -> DataFrame:
    """About ``per_label`` rows of every label, chosen by a hash of the key.

    A label with fewer rows keeps them all, and rows without a label are left out. Reruns
    give the same rows. Labels are classes to learn, so their counts are few.
    """
    counts = df.where(F.col(label).isNotNull()).groupBy(label).agg(F.count(F.lit(1))).collect()
    if not counts:
        return df.limit(0)
    number = F.create_map(*[F.lit(v) for row in counts for v in row])
    return df.where(uniform(seed, F.col(key)) * F.try_element_at(number, F.col(label)) < per_label)
