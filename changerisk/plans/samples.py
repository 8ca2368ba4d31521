"""Sampling jobs: class quotas, stratified and weighted resampling, undersampling.

All draws are seeded hashes, so a rerun gives the same sample. The default
resample size and class weights are those of the boosting back-test.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from changerisk.config import DEFAULTS, Settings
from changerisk.operators import folds as fo
from changerisk.operators import sampling as sa
from changerisk.plans.common import changes

CLASS_WEIGHTS = (1.0, 3.0)


def class_quotas(spark: SparkSession, tables_dir: str, s: Settings = DEFAULTS) -> DataFrame:
    """Per project, how 2052 class draws at weights 1:3 split between clean and defect."""
    groups = changes(spark, tables_dir).select("project").distinct()
    return sa.class_quotas(groups, ["project"], s.max_sample_size, CLASS_WEIGHTS, s.seed)


def stratified_sample(spark: SparkSession, tables_dir: str, s: Settings = DEFAULTS,
                      per_class: int = 500) -> DataFrame:
    """Per project, exactly 500 uniform draws with replacement from each class."""
    drawn = sa.stratified_sample(changes(spark, tables_dir), ["project"], per_class, s.seed)
    return drawn.select("project", "target", F.col("draw").cast("int").alias("draw"), "change_id")


def weighted_resample(spark: SparkSession, tables_dir: str, s: Settings = DEFAULTS) -> DataFrame:
    """Per project, 2052 draws with replacement with defects at about three quarters."""
    drawn = sa.weighted_resample(
        changes(spark, tables_dir), ["project"], s.max_sample_size, CLASS_WEIGHTS, s.seed
    )
    return drawn.select("project", "draw", "change_id", "target")


def undersample_majority(spark: SparkSession, tables_dir: str, s: Settings = DEFAULTS) -> DataFrame:
    """Per project, all changes of the rarer class and as many distinct ones of the other."""
    kept = sa.undersample(changes(spark, tables_dir), ["project"], s.seed)
    return kept.select("project", "change_id", "target")


def fold_undersample(spark: SparkSession, tables_dir: str, s: Settings = DEFAULTS) -> DataFrame:
    """Per monthly fold, its training changes balanced by undersampling the commoner class."""
    train = fo.monthly_fold_rows(changes(spark, tables_dir)).where(F.col("role") == "train")
    kept = sa.undersample(train, ["project", "fold"], s.seed)
    return kept.select("project", "fold", "change_id", "target")


def fold_resample(spark: SparkSession, tables_dir: str, s: Settings = DEFAULTS) -> DataFrame:
    """Per expanding fold, 2052 labelled training changes drawn at equal class weights."""
    hist, folds = fo.label_history(changes(spark, tables_dir), s.start, s.step, s.waiting_seconds)
    return sa.resample_folds(hist, folds, s.max_sample_size, s.seed)
