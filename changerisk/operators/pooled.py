"""What all other projects teach about defects, at any clock, without listing their changes.

A change counts as clean from the end of its waiting time until its fix, and as a defect from
its fix on. So each change is two or three events in time that add it to a class or take it
out again. Running sums of these events over all projects, less those over the own project,
are the training data of a naive Bayes model at every clock. The cost grows with changes plus
clocks, not with their product.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from changerisk.config import FEATURES, materialize
from changerisk.functions.columns import fix_time
from changerisk.operators.ordering import running_totals
from changerisk.sources.change_log import has_null_feature

_HOUR, _MONTH = 3600, 30 * 86400
# So few clocks (of all projects together) fit in every task, as do the sums between them.
_FEW_CLOCKS = 1000


def label_events(changes: DataFrame, waiting_seconds: int, carry: Sequence[str] = ()) -> DataFrame:
    """When each change enters (``sign`` 1) or leaves (-1) the training rows of a class."""
    waited = (F.col("timestamp") + waiting_seconds).cast("double")

    def event(time, target, sign):
        return F.struct(time.alias("time"), F.lit(target).alias("target"), F.lit(sign).alias("sign"))

    fixed = F.col("_fix")
    events = F.array(
        F.when(fixed.isNull() | (fixed > waited), event(waited, 0, 1)),
        F.when(fixed > waited, event(fixed, 0, -1)),
        F.when(fixed.isNotNull(), event(F.greatest(fixed, F.col("timestamp").cast("double")), 1, 1)),
    )
    rows = changes.withColumn("_fix", fix_time())
    return rows.select("project", *carry, F.inline(F.array_compact(events)))


def others_moments(changes: DataFrame, clocks: DataFrame, waiting_seconds: int,
                   features: Sequence[str] = FEATURES, own: DataFrame | None = None) -> DataFrame:
    """Per (project, clock), class and feature: ``n``, ``mean`` and ``m2`` of other projects' changes.

    ``clocks`` has ``project`` and ``clock`` in epoch seconds. Changes count with the label
    known at the clock; those with a null feature are left out. A class that no other project
    has at a clock gives no rows. ``own`` may hold the changes of the projects in ``clocks``, so
    that they needn't be found among all.
    """
    complete = changes.where(~has_null_feature())
    center = complete.agg(*[F.avg(f).alias(f) for f in features]).first()  # keeps sums of squares small
    center = {f: F.lit(float(center[f] or 0.0)) for f in features}
    events = label_events(complete, waiting_seconds, features)
    own_events = events if own is None else label_events(own.where(~has_null_feature()), waiting_seconds, features)
    clocks = materialize(clocks.select("project", F.col("clock").cast("double").alias("clock")).distinct())
    few = clocks.select("clock").distinct().count() <= _FEW_CLOCKS
    deviation = {f: F.col(f) - c for f, c in center.items()}
    sums = {"n": F.col("sign").cast("long"),
            **{f"s_{f}": F.col("sign") * d for f, d in deviation.items()},
            **{f"q_{f}": F.col("sign") * d * d for f, d in deviation.items()}}

    def until(events: DataFrame, keys: list[str], width: int, prefix: str, in_place: bool = False) -> DataFrame:
        """Per clock and class, the sums of all events up to it, over all projects or within ``keys``.

        Events are added up between one clock and the next where their stretch of time is, so
        that only these sums are put in order. With ``in_place``, each task first adds up the
        events that it has, and the clocks go to all tasks instead.
        """
        part = [*keys, "_part"]
        listed = clocks.select(*keys, "clock", F.floor(F.col("clock") / width).alias("_part")).groupBy(*part).agg(
            F.sort_array(F.collect_set("clock")).alias("_clocks"))
        dealt = events.withColumn("_part", F.floor(F.col("time") / width))
        dealt = dealt.join(F.broadcast(listed), part, "left") if in_place else dealt.repartition(*part).join(listed, part, "left")
        passed = F.size(F.filter("_clocks", lambda c: c < F.col("time")))
        steps = dealt.withColumn("_passed", F.coalesce(passed, F.lit(0))).groupBy(
            *part, "_passed", "target").agg(*[F.sum(v).alias(c) for c, v in sums.items()])
        reads = listed.select(*part, F.posexplode("_clocks").alias("_passed", "clock")).select(
            "*", F.explode(F.array(F.lit(0), F.lit(1))).alias("target"), *[F.lit(0).alias(c) for c in sums])
        total = running_totals(
            steps.withColumn("clock", F.lit(None).cast("double")).unionByName(reads), [*keys, "target"],
            [F.col("_part"), F.col("_passed"), F.col("clock").asc_nulls_first()], F.floor(F.col("_part") / 64).cast("long"),
            sums={f"{prefix}_{c}": F.col(c) for c in sums})
        return total.where(F.col("clock").isNotNull()).select(*keys, "clock", "target", *[f"{prefix}_{c}" for c in sums])

    every = until(events, [], _MONTH if few else _HOUR, "all", in_place=few)
    both = until(own_events, ["project"], _MONTH, "own").join(every, ["clock", "target"])
    rest = both.select("project", F.col("clock").cast("long").alias("clock"), "target",
                       *[(F.col(f"all_{c}") - F.col(f"own_{c}")).alias(c) for c in sums]).where("n > 0")
    n = F.col("n")
    return rest.select("project", "clock", "target", "n", F.inline(F.array(*[
        F.struct(F.lit(f).alias("feature"), (c + F.col(f"s_{f}") / n).alias("mean"),
                 F.greatest(F.col(f"q_{f}") - F.col(f"s_{f}") * F.col(f"s_{f}") / n, F.lit(0.0)).alias("m2"))
        for f, c in center.items()]))).select("project", "clock", "target", "feature", "n", "mean", "m2")
