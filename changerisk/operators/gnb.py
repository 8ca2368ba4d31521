"""Gaussian naive Bayes as DataFrames: moments, fit, merge and scoring for many groups.

A model is a table of per-class, per-feature moments keyed by the group keys
(a project, a fold): ``n``, ``mean`` and ``m2`` (sum of squared deviations).
Moments merge exactly (Chan et al.'s pairwise update), so a model can grow
batch by batch and any split or order of batches gives the same model. Scores
come from the joint log-likelihood of each class:
``log prior + sum(-0.5 log(2 pi v) - (x - mean)^2 / (2 v))``, where ``v`` is the
class variance plus ``1e-9`` times the largest pooled feature variance of the
group.
"""

from __future__ import annotations

import math
from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from changerisk.config import FEATURES

SMOOTHING = 1e-9
MODEL_COLUMNS = ["target", "feature", "n", "prior", "mean", "variance", "smoothed_variance"]


def _unpivot(wide: DataFrame, keys: Sequence[str], label: str, features: Sequence[str]) -> DataFrame:
    """Wide per-class moments (``mean_<f>``, ``m2_<f>``) to one row per feature."""
    items = F.array(*[
        F.struct(F.lit(f).alias("feature"), F.col(f"mean_{f}").alias("mean"),
                 F.col(f"m2_{f}").alias("m2"))
        for f in features
    ])
    return wide.select(*keys, F.col(label).alias("target"), "n", F.explode(items).alias("_m")).select(
        *keys, "target", F.col("_m.feature").alias("feature"), "n",
        F.col("_m.mean").alias("mean"), F.col("_m.m2").alias("m2"),
    )


def moments(
    df: DataFrame, keys: Sequence[str], label: str = "target",
    features: Sequence[str] = FEATURES,
) -> DataFrame:
    """Per (keys, class, feature): ``n``, ``mean`` and ``m2``.

    One wide aggregation (partial on the map side) per (keys, class); rows with a
    null feature must be removed first.
    """
    aggs = [F.count(F.lit(1)).alias("n")]
    for f in features:
        x = F.col(f).cast("double")
        aggs += [F.avg(x).alias(f"mean_{f}"), (F.var_pop(x) * F.count(x)).alias(f"m2_{f}")]
    wide = df.groupBy(*keys, label).agg(*aggs)
    return _unpivot(wide, keys, label, features)


def merge_moments(a: DataFrame, b: DataFrame, keys: Sequence[str]) -> DataFrame:
    """Merge two moment tables: the model of both batches, each keeping full weight."""
    k = [*keys, "target", "feature"]
    j = a.alias("a").join(b.alias("b"), k, "full")
    na, nb = F.coalesce(F.col("a.n"), F.lit(0)), F.coalesce(F.col("b.n"), F.lit(0))
    ma, mb = F.coalesce(F.col("a.mean"), F.lit(0.0)), F.coalesce(F.col("b.mean"), F.lit(0.0))
    n = na + nb
    delta = mb - ma
    mean = ma + delta * nb / n
    m2 = (F.coalesce(F.col("a.m2"), F.lit(0.0)) + F.coalesce(F.col("b.m2"), F.lit(0.0))
          + delta * delta * na * nb / n)
    return j.select(*k, n.alias("n"), mean.alias("mean"), m2.alias("m2"))


def combine_moments(parts: DataFrame, keys: Sequence[str]) -> DataFrame:
    """Merge all batches of a moment table at once (several rows per key and class).

    The same result as merging the batches pairwise, in any order.
    """
    k = [*keys, "target", "feature"]
    tot = parts.groupBy(*k).agg(
        F.sum("n").alias("_n"), (F.sum(F.col("n") * F.col("mean")) / F.sum("n")).alias("_mean")
    )
    dev = F.col("mean") - F.col("_mean")
    return parts.join(tot, k).groupBy(*k).agg(
        F.first("_n").alias("n"), F.first("_mean").alias("mean"),
        F.sum(F.col("m2") + F.col("n") * dev * dev).alias("m2"),
    )


def model_from_moments(mom: DataFrame, keys: Sequence[str]) -> DataFrame:
    """Priors, variances and smoothed variances from a moment table."""
    k = list(keys)
    # A group has a few rows, so they meet once and all its totals are taken there.
    group, feature = Window.partitionBy(*k), Window.partitionBy(*k, "feature")
    out = mom.select(*k, "target", "feature", "n", "mean", "m2").dropna(subset=k).repartition(*k)
    out = out.withColumn("_gn", F.sum("n").over(feature)).withColumn(
        "_mu", F.sum(F.col("n") * F.col("mean")).over(feature) / F.col("_gn"))
    # pooled variance per feature over both classes, for the smoothing term
    pooled = F.sum(F.col("m2") + F.col("n") * (F.col("mean") - F.col("_mu")) ** 2).over(feature) / F.col("_gn")
    out = out.withColumn("_var", pooled).withColumn("_eps", F.max("_var").over(group) * SMOOTHING)
    variance = F.greatest(F.col("m2") / F.col("n"), F.lit(0.0))
    return out.select(
        *k, "target", "feature", F.col("n").cast("long").alias("n"),
        (F.col("n") / F.col("_gn")).alias("prior"),
        "mean", variance.alias("variance"), (variance + F.col("_eps")).alias("smoothed_variance"),
    )


def fit(
    df: DataFrame, keys: Sequence[str], label: str = "target", features: Sequence[str] = FEATURES
) -> DataFrame:
    """Fit one model per group on rows with no null feature."""
    return model_from_moments(moments(df, keys, label, features), keys)


def _wide_model(model: DataFrame, keys: Sequence[str], features: Sequence[str]) -> DataFrame:
    """One row per group: per class, the log prior and arrays of means and variances."""
    pos = {f: i for i, f in enumerate(features)}
    order = F.create_map(*[x for f in features for x in (F.lit(f), F.lit(pos[f]))])
    ranked = model.withColumn("_pos", order[F.col("feature")])
    per_class = ranked.groupBy(*keys, "target").agg(
        F.log(F.first("prior")).alias("_lp"),
        F.sort_array(F.collect_list(F.struct("_pos", "mean", "smoothed_variance"))).alias("_mv"),
    )
    aggs = []
    for c in (0, 1):
        is_c = F.col("target") == c
        aggs.append(F.max(F.when(is_c, F.col("_lp"))).alias(f"_lp{c}"))
        aggs.append(F.max(F.when(is_c, F.col("_mv.mean"))).alias(f"_m{c}"))
        aggs.append(F.max(F.when(is_c, F.col("_mv.smoothed_variance"))).alias(f"_v{c}"))
    return per_class.groupBy(*keys).agg(*aggs)


def log_likelihood(c: int, features: Sequence[str]) -> Column:
    """Joint log-likelihood of class ``c`` for a row joined to its wide model.

    One array expression over the features, so the plan stays small however
    many features there are.
    """
    x = F.array(*[F.col(f).cast("double") for f in features])
    terms = F.zip_with(
        F.arrays_zip(F.col(f"_m{c}").alias("m"), F.col(f"_v{c}").alias("v")), x,
        lambda mv, xi: -0.5 * F.log(F.lit(2 * math.pi) * mv["v"])
        - F.try_divide((xi - mv["m"]) * (xi - mv["m"]), 2 * mv["v"]),
    )
    return F.col(f"_lp{c}") + F.aggregate(terms, F.lit(0.0), lambda acc, t: acc + t)


def score(
    df: DataFrame, model: DataFrame, keys: Sequence[str], features: Sequence[str] = FEATURES
) -> DataFrame:
    """Add ``probability`` of class 1, ``prediction`` (probability >= 0.5) and ``likelier``.

    ``likelier`` is the class with the greater log-likelihood, a tie going to 0.
    A one-class group gives that class with probability 1 or 0. Rows of groups
    without a model get nulls.
    """
    j = df.join(_wide_model(model, keys, features), list(keys), "left")
    has0, has1 = F.col("_lp0").isNotNull(), F.col("_lp1").isNotNull()
    j = j.withColumn("_ll0", log_likelihood(0, features)).withColumn(
        "_ll1", log_likelihood(1, features)
    )
    prob = (
        F.when(has0 & has1, 1.0 / (1.0 + F.exp(F.col("_ll0") - F.col("_ll1"))))
        .when(has1, F.lit(1.0))
        .when(has0, F.lit(0.0))
    )
    likelier = (
        F.when(has0 & has1, (F.col("_ll1") > F.col("_ll0")).cast("int"))
        .when(has1, F.lit(1))
        .when(has0, F.lit(0))
    )
    out = j.withColumn("probability", prob).withColumn(
        "prediction", (F.col("probability") >= 0.5).cast("int")
    ).withColumn("likelier", likelier)
    return out.drop("_lp0", "_lp1", "_m0", "_m1", "_v0", "_v1", "_ll0", "_ll1")
