"""Column names, default parameters and session helpers."""

from __future__ import annotations

import tempfile
import uuid
from contextlib import contextmanager
from dataclasses import dataclass

from pyspark.sql import SparkSession

# The 14 model features, in model order.
FEATURES = [
    "fix", "ns", "nd", "nf", "entrophy", "la",
    "ld", "lt", "ndev", "age", "nuc", "exp", "rexp", "sexp",
]

# The 13 numeric features (every feature but the ``fix`` flag).
NUMERIC_FEATURES = [f for f in FEATURES if f != "fix"]

SECONDS_PER_DAY = 86400


@dataclass(frozen=True)
class Settings:
    """Default parameters of the back-tests and evaluations.

    The boosting constants (``th``, ``m``, ``l0``, ``l1``) and the sizes below are
    the tuned values of the published online back-test setup.
    """

    # expanding folds
    start: int = 3000
    step: int = 199
    # delayed labels
    waiting_days: int = 137
    # recent predicted rate
    tail_size: int = 87
    # boosting: target rate, base of the boost curve and the two boost gains
    th: float = 0.42155874754520467
    m: float = 1.68225716862144
    l0: float = 4.535763643507429
    l1: float = 2.4256762128653366
    n_updates: int = 18
    max_sample_size: int = 2052
    # prequential fading factor
    fading: float = 0.99
    # review budgets
    effort_limit: float = 0.2
    audit_limit: float = 0.99
    seed: int = 2023

    @property
    def waiting_seconds(self) -> int:
        return self.waiting_days * SECONDS_PER_DAY


DEFAULTS = Settings()


def shared_dir(spark: SparkSession) -> str:
    """The shared folder for checkpoints and intermediate tables.

    Uses the cluster's ``spark.checkpoint.dir``. Only a local session without one
    gets a fresh folder of its own, which is then set as the checkpoint folder.
    """
    sc = spark.sparkContext
    base = sc.getCheckpointDir() or spark.conf.get("spark.checkpoint.dir", None)
    if base:
        if sc.getCheckpointDir() is None:
            sc.setCheckpointDir(base)
        return base.rstrip("/")
    if not sc.master.startswith("local"):
        raise RuntimeError(
            "spark.checkpoint.dir must name a shared folder on a cluster"
        )
    base = tempfile.mkdtemp(prefix="changerisk-")
    sc.setCheckpointDir(base)
    spark.conf.set("spark.checkpoint.dir", base)
    return base


def run_dir(spark: SparkSession, name: str) -> str:
    """A new name under the shared folder for the files of one run of one job.

    Spark's writers make the folder, in the file system that the path belongs to.
    """
    return f"{shared_dir(spark)}/{name}-{uuid.uuid4().hex[:12]}"


@contextmanager
def _shuffles_removed(spark: SparkSession):
    """Within this, a query's shuffle files go when it ends, not when the driver next collects garbage.

    Only for queries whose result is written, as nothing reads their shuffles again.
    """
    name = "spark.sql.classic.shuffleDependency.fileCleanup.enabled"
    before = spark.conf.get(name, "false")
    spark.conf.set(name, "true")
    try:
        yield
    finally:
        spark.conf.set(name, before)


def materialize(df):
    """Write ``df`` once to the shared checkpoint folder and continue from the copy.

    Cuts the lineage (and the plan) of multi-step jobs; a lost executor then
    recomputes from the copy, not from the raw tables.
    """
    shared_dir(df.sparkSession)
    with _shuffles_removed(df.sparkSession):
        return df.select("*").checkpoint(eager=True)  # a query of its own, so ``df`` keeps its shuffles


def store(df):
    """As :func:`materialize`, for wide tables: compressed Parquet takes a fraction of the space."""
    folder = run_dir(df.sparkSession, "rows")
    with _shuffles_removed(df.sparkSession):
        df.write.option("compression", "zstd").parquet(folder)
    return df.sparkSession.read.schema(df.schema).parquet(folder)
