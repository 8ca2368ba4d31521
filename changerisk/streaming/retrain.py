"""Score each micro-batch with models trained only on earlier batches, then learn from it.

Commits and fix events arrive as one stream. For micro-batch N the history is
what batches before N wrote (partitions ``batch_id < N``), so a replay of N
trains and scores exactly as the first run did. Per project, the history's
changes are labelled as of the project's clock with the fixes seen so far and
the waiting time, a naive Bayes model is fitted on the known labels, and the
changes delivered in batch N are scored. Then batch N joins the history.

A stored feed is replayed: its deliveries are added to the stream's folder one
period after the other, and the stream runs after each, as it would have then.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from changerisk.config import DEFAULTS, FEATURES, materialize, run_dir
from changerisk.operators import gnb
from changerisk.operators.labels import observed_label
from changerisk.sources import change_log as cl
from changerisk.sources.change_log import has_null_feature
from changerisk.sources.tables import read_table
from changerisk.streaming.common import (
    path_exists, read_before, run_available, stream_table, write_batch_partition,
)

SCORE_COLUMNS = [
    "change_id", "project", "batch_id", "probability", "prediction", "trained_on",
]


def _deliveries(commits: DataFrame, fixes: DataFrame) -> DataFrame:
    """Commits and fix events as one stream carrying the full delivery row."""
    c = commits.withColumn("kind", F.lit("commit")).withColumn(
        "fixed_at", F.lit(None).cast("long")
    )
    f = fixes.select(
        F.lit("fix").alias("kind"), "change_id", "project", "fixed_at",
        F.col("received_at").alias("ingested_at"),
    )
    return c.unionByName(f, allowMissingColumns=True)


def retrain_batch(spark: SparkSession, batch: DataFrame, batch_id: int, work: str,
                  waiting_seconds: int) -> None:
    commits = batch.where(F.col("kind") == "commit").drop("kind", "fixed_at")
    fixes = batch.where(F.col("kind") == "fix").select("change_id", "fixed_at")
    new_changes = materialize(cl.current_changes(commits))

    hist_changes = read_before(spark, f"{work}/changes", batch_id)
    hist_fixes = read_before(spark, f"{work}/fixes", batch_id)
    scored = None
    if hist_changes is not None:
        current = hist_changes.drop("batch_id")
        # the latest delivery of each change seen so far
        current = cl.flatten_latest(current.groupBy("change_id").agg(
            F.max(F.struct(F.col("last_ingested_at").alias("ingested_at"),
                           *[c for c in cl.CURRENT_COLUMNS if c not in (
                               "change_id", "deliveries", "first_ingested_at",
                               "last_ingested_at")])).alias("_latest"),
            F.sum("deliveries").alias("deliveries"),
            F.min("first_ingested_at").alias("first_ingested_at"),
            F.max("last_ingested_at").alias("last_ingested_at"),
        ))
        first_fix = (hist_fixes.groupBy("change_id").agg(F.min("fixed_at").alias("fixed_at"))
                     if hist_fixes is not None else None)
        clocks = current.groupBy("project").agg(F.max("timestamp").alias("clock"))
        d = current.join(clocks, "project")
        if first_fix is not None:
            d = d.join(first_fix, "change_id", "left")
        else:
            d = d.withColumn("fixed_at", F.lit(None).cast("long"))
        labelled = d.withColumn(
            "label", observed_label(F.col("clock"), waiting_seconds, "timestamp", "fixed_at")
        ).where(F.col("label").isNotNull() & ~has_null_feature())
        train = labelled.drop("target").withColumnRenamed("label", "target")
        model = materialize(gnb.fit(train, ["project"], features=FEATURES))
        trained_on = train.groupBy("project").agg(F.count(F.lit(1)).alias("trained_on"))
        scored = gnb.score(new_changes.where(~has_null_feature()), model, ["project"]).join(
            trained_on, "project", "left"
        )
    if scored is None:
        scored = new_changes.where(~has_null_feature()).select(
            "change_id", "project", F.lit(None).cast("double").alias("probability"),
            F.lit(None).cast("int").alias("prediction"),
            F.lit(None).cast("long").alias("trained_on"),
        )
    write_batch_partition(
        scored.select(*[c for c in SCORE_COLUMNS if c != "batch_id"]), f"{work}/scores", batch_id
    )
    write_batch_partition(new_changes, f"{work}/changes", batch_id)
    write_batch_partition(fixes, f"{work}/fixes", batch_id)


def run_score_retrain(spark: SparkSession, events: DataFrame, work: str,
                      waiting_seconds: int = DEFAULTS.waiting_seconds) -> None:
    def handler(batch: DataFrame, batch_id: int) -> None:
        retrain_batch(spark, batch, batch_id, work, waiting_seconds)

    run_available(events, handler, f"{work}/checkpoint")


def stream_score_retrain(spark: SparkSession, tables_dir: str, work: str | None = None,
                         periods: int = 5, waiting_seconds: int = DEFAULTS.waiting_seconds) -> DataFrame:
    """Scores of every delivered change by the model of the deliveries before its period.

    The periods hold about equally many commits each. Changes of the first one, and of
    projects without a labelled history, have no score.
    """
    work = work or run_dir(spark, "stream-score-retrain")
    commits, fixes = read_table(spark, tables_dir, "commits"), read_table(spark, tables_dir, "fix_events")
    arrival = {"commits": (commits, "ingested_at"), "fix_events": (fixes, "received_at")}
    shares = [i / periods for i in range(1, periods)]
    cuts = commits.select(F.percentile_approx("ingested_at", shares, 10000)).first()[0] or []
    feed = f"{work}/feed"
    for period, (low, high) in enumerate(zip([None, *cuts], [*cuts, None])):
        for name, (rows, at) in arrival.items():
            after = F.lit(True) if low is None else F.col(at) > low
            until = F.lit(True) if high is None else F.col(at) <= high
            path = f"{feed}/{name}.parquet/period={period}"
            if not path_exists(spark, f"{path}/_SUCCESS"):  # else a run before this one has delivered it
                rows.where(after & until).write.mode("overwrite").parquet(path)
        events = _deliveries(*[stream_table(spark, feed, name).drop("period") for name in arrival])
        run_score_retrain(spark, events, work, waiting_seconds)
    return spark.read.parquet(f"{work}/scores").select(*SCORE_COLUMNS)
