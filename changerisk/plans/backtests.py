"""Back-tests: retrain on each fold, predict the next changes, and evaluate.

- Online (expanding folds, delayed labels): per fold, fit naive Bayes on the
  changes labelled at the fold's clock (plainly, or with boosted resampling),
  score the fold's test changes, then track faded per-class recalls in time
  order against the eventual truth.
- Monthly (sliding monthly folds): per fold, fit logistic regression on two
  training months (optionally undersampled), label the two test months, and
  review 20% of their effort.
"""

from __future__ import annotations

from dataclasses import replace

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from changerisk.config import DEFAULTS, FEATURES, SECONDS_PER_DAY, Settings, materialize, run_dir, store
from changerisk.functions.columns import month_start, review_effort
from changerisk.operators import boosting
from changerisk.operators import folds as fo
from changerisk.operators import gnb, logistic
from changerisk.operators import sampling as sa
from changerisk.operators.inspection import ranked_metrics
from changerisk.operators.pooled import others_moments
from changerisk.operators.recalls import faded_recalls
from changerisk.plans.common import changes
from changerisk.plans.models import fold_models
from changerisk.plans.review import evaluate_ranked, inspect_ranked
from changerisk.sources.change_log import has_null_feature
from changerisk.sources.csv_exports import parse_change_csv
from changerisk.sources.sinks import load_models, save_models

FOLD_KEYS = ["project", "fold"]
_SEQ_BLOCK = 4096


def _online_inputs(spark: SparkSession, tables_dir: str, s: Settings):
    hist, folds = fo.label_history(
        changes(spark, tables_dir), s.start, s.step, s.waiting_seconds, carry=FEATURES
    )
    kept = hist.where(~has_null_feature())
    return hist, kept, folds


def _test_rows(kept: DataFrame) -> DataFrame:
    return kept.where(F.col("test_fold").isNotNull()).withColumn("fold", F.col("test_fold"))


def _with_recalls(scored: DataFrame, s: Settings) -> DataFrame:
    """Faded recalls per project over scored changes in ``seq`` order; unscored rows get nulls."""
    have = scored.where(F.col("prediction").isNotNull())
    rec = faded_recalls(
        have, ["project"], [F.col("seq")], F.floor(F.col("seq") / _SEQ_BLOCK).cast("long"),
        s.fading,
    ).select("change_id", "r0", "r1", "recall_gap", "gmean")
    return scored.join(rec, "change_id", "left")


SCORE_COLUMNS = ["change_id", "project", "seq", "fold", "probability", "prediction", "target"]
BACKTEST_COLUMNS = [*SCORE_COLUMNS, "r0", "r1", "recall_gap", "gmean"]


def online_gnb_backtest(spark: SparkSession, tables_dir: str, s: Settings = DEFAULTS) -> DataFrame:
    """Score each fold's test changes with that fold's plain naive Bayes model, then
    track faded recalls against the eventual truth."""
    _, kept, folds = _online_inputs(spark, tables_dir, s)
    model = materialize(fold_models(kept, folds))
    scored = gnb.score(_test_rows(kept), model, FOLD_KEYS).select(*SCORE_COLUMNS)
    return _with_recalls(store(scored), s).select(*BACKTEST_COLUMNS)


def _summary(rows: DataFrame) -> DataFrame:
    return rows.where(F.col("prediction").isNotNull()).groupBy("project").agg(
        F.count(F.lit(1)).alias("scored"),
        F.countDistinct("fold").alias("folds"),
        F.avg("recall_gap").alias("mean_recall_gap"),
        F.avg("gmean").alias("mean_gmean"),
    )


def online_gnb_summary(spark: SparkSession, tables_dir: str, s: Settings = DEFAULTS) -> DataFrame:
    """Per project, mean recall gap and mean g-mean of the plain naive Bayes back-test."""
    return _summary(online_gnb_backtest(spark, tables_dir, s))


WAITING_DAYS = (30, 60, 90, 137, 180, 365)


def waiting_time_tuning(spark: SparkSession, tables_dir: str, s: Settings = DEFAULTS,
                        candidates: tuple[int, ...] = WAITING_DAYS) -> DataFrame:
    """Per project and candidate waiting time, the naive Bayes back-test's recalls next to what
    the labels cost: clean labels that were wrong and changes without a label.

    ``best`` marks each project's time of the greatest mean g-mean, the shorter one of equals.
    """
    # One run over all candidates: each has a copy of every project, with ids of its own in the same order.
    options = F.explode(F.array(*[F.struct(F.lit(i).alias("i"), F.lit(days).alias("days")) for i, days in enumerate(candidates)]))
    copies = changes(spark, tables_dir).select("*", options.alias("_o")).withColumn(
        "change_id", F.col("change_id") * len(candidates) + F.col("_o.i")).withColumn(
        "project", F.concat(F.col("_o.days"), F.lit("/"), F.col("project")))
    hist, folds = fo.label_history(copies, s.start, s.step, F.col("_o.days") * SECONDS_PER_DAY, carry=FEATURES)
    kept = hist.where(~has_null_feature())
    scored = store(gnb.score(_test_rows(kept), fold_models(kept, folds), FOLD_KEYS).select(*SCORE_COLUMNS))
    noise = fo.fold_label_counts(hist, folds).groupBy("project").agg(
        F.sum("mislabelled").alias("mislabelled"), F.sum("train_unknown").alias("unlabelled"))
    runs = noise.join(_summary(_with_recalls(scored, s)), "project", "left").select(
        F.expr("substring(project, instr(project, '/') + 1)").alias("project"),
        F.substring_index("project", "/", 1).cast("int").alias("waiting_days"),
        F.coalesce("scored", F.lit(0)).alias("scored"), "mean_recall_gap", "mean_gmean", "mislabelled", "unlabelled")
    by_outcome = Window.partitionBy("project").orderBy(F.col("mean_gmean").desc_nulls_last(), "waiting_days")
    return runs.withColumn("best", F.row_number().over(by_outcome) == 1)  # a row per candidate


COLD_START_COLUMNS = [
    "change_id", "project", "train_rows", "probability", "prediction", "target", "r0", "r1", "recall_gap", "gmean",
]


def cold_start_backtest(spark: SparkSession, tables_dir: str, s: Settings = DEFAULTS) -> DataFrame:
    """Back-test projects too small for folds of their own with models of all other projects.

    Each calendar month's changes are scored by one naive Bayes model of what was known of
    the other projects at the month's first instant.
    """
    log = store(changes(spark, tables_dir).select(
        "change_id", "project", "timestamp", "target", "daystofix", *FEATURES).dropna(subset=["project", "timestamp"]))
    # Stored, so that Spark knows its size and only copies it to all tasks while it is small.
    small = store(log.groupBy("project").agg(F.count("*").alias("_n")).where(F.col("_n") <= s.start).select("project"))
    seqd = fo.sequenced(log.join(small, "project"))
    test = seqd.where(~has_null_feature()).withColumn("clock", F.unix_timestamp(month_start("timestamp")))
    keys = ["project", "clock"]
    moments = materialize(others_moments(log, test.select(*keys).distinct(), s.waiting_seconds, own=seqd))
    sizes = moments.where(F.col("feature") == FEATURES[0]).groupBy(*keys).agg(F.sum("n").cast("long").alias("train_rows"))
    scored = gnb.score(test, gnb.model_from_moments(moments, keys), keys).join(sizes, keys, "left").select(
        "change_id", "project", "seq", "train_rows", "probability", "prediction", "target")
    return _with_recalls(materialize(scored), s).withColumn(
        "train_rows", F.coalesce("train_rows", F.lit(0).cast("long"))).select(*COLD_START_COLUMNS)


def _boosted_inputs(spark: SparkSession, tables_dir: str, s: Settings):
    """Usable changes, folds and recent tails; the same for every sampling seed."""
    hist, kept, folds = _online_inputs(spark, tables_dir, s)
    seqd = hist.select("project", "seq", "change_id", *FEATURES)
    tail = fo.recent_tail(seqd, folds, s.start, s.step, s.tail_size).where(~has_null_feature())
    return kept, folds, store(tail)


def _boosted_scores(inputs: tuple, s: Settings) -> tuple[DataFrame, DataFrame]:
    """Each fold's boosted model and its scores of the fold's test changes."""
    kept, folds, tail = inputs
    moments, _ = boosting.boosted_fit(kept, folds, tail, s)
    model = gnb.model_from_moments(moments, FOLD_KEYS)
    return model, store(gnb.score(_test_rows(kept), model, FOLD_KEYS).select(*SCORE_COLUMNS))


def online_backtest(spark: SparkSession, tables_dir: str, s: Settings = DEFAULTS) -> DataFrame:
    """Per fold, a boosted resampling naive Bayes model trained on delayed labels scores
    the fold's test changes; faded recalls follow in time order."""
    _, scored = _boosted_scores(_boosted_inputs(spark, tables_dir, s), s)
    return _with_recalls(scored, s).select(*BACKTEST_COLUMNS)


def online_backtest_seed_spread(spark: SparkSession, tables_dir: str, s: Settings = DEFAULTS,
                                seeds: int = 5) -> DataFrame:
    """Per project, the least, median and greatest outcome of the online back-test over
    sampling seeds, as one seed is only one draw of a random procedure."""
    inputs = _boosted_inputs(spark, tables_dir, s)
    runs = None
    for seed in range(s.seed, s.seed + seeds):
        _, scored = _boosted_scores(inputs, replace(s, seed=seed))
        run = materialize(_summary(_with_recalls(scored, s)))
        runs = run if runs is None else runs.unionByName(run)
    spread = [
        f(c).alias(f"{name}_{what}")
        for c, name in (("mean_recall_gap", "recall_gap"), ("mean_gmean", "gmean"))
        for what, f in (("min", F.min), ("median", F.median), ("max", F.max))
    ]
    return runs.groupBy("project").agg(
        F.count(F.lit(1)).cast("int").alias("seeds"), F.max("folds").alias("folds"),
        F.max("scored").alias("scored"), *spread)


def _replayed(backtest: str, models: DataFrame, first: DataFrame, again: DataFrame, value: str) -> DataFrame:
    """Compare two runs' scores of the same test changes, per fold with a model."""
    key = [*FOLD_KEYS, "change_id"]
    pairs = first.where(F.col("prediction").isNotNull()).select(*key, "prediction", value).join(
        again.select(*key, F.col("prediction").alias("_prediction"), F.col(value).alias("_value")), key, "left")
    compared = pairs.groupBy(*FOLD_KEYS).agg(
        F.count("_prediction").alias("scored"),
        F.count_if(~F.col("prediction").eqNullSafe(F.col("_prediction"))).alias("differing"),
        F.max(F.abs(F.col(value) - F.col("_value"))).alias("max_difference"))
    return models.select(*FOLD_KEYS).distinct().join(compared, FOLD_KEYS, "left").na.fill(
        0, ["scored", "differing", "max_difference"]).select(F.lit(backtest).alias("backtest"), "*")


def backtest_model_replay(spark: SparkSession, tables_dir: str, s: Settings = DEFAULTS,
                          path: str | None = None) -> DataFrame:
    """Save the models of both back-tests, load them again, and compare their scores of every
    fold's test changes with those of the first run."""
    folder = path or run_dir(spark, "backtest-models")
    inputs = _boosted_inputs(spark, tables_dir, s)
    model, first = _boosted_scores(inputs, s)
    save_models(model, f"{folder}/online", FOLD_KEYS)
    saved = load_models(spark, f"{folder}/online")
    online = _replayed("online", saved, first, gnb.score(_test_rows(inputs[0]), saved, FOLD_KEYS), "probability")

    coverage, rows, train = _effort_inputs(spark, tables_dir, s)
    ok = coverage.where(F.col("status") == "ok").select(*FOLD_KEYS)
    fitted = materialize(logistic.fit(train.join(ok, FOLD_KEYS), FOLD_KEYS))
    test = rows.where((F.col("role") == "test") & ~has_null_feature()).join(ok, FOLD_KEYS)
    save_models(fitted, f"{folder}/effort", FOLD_KEYS)
    saved = load_models(spark, f"{folder}/effort")
    effort = _replayed("effort", saved, logistic.classify(test, fitted, FOLD_KEYS),
                       logistic.classify(test, saved, FOLD_KEYS), "margin")
    return online.unionByName(effort)


def online_backtest_summary(spark: SparkSession, tables_dir: str, s: Settings = DEFAULTS) -> DataFrame:
    """Per project, mean recall gap and mean g-mean over the changes the online back-test scored."""
    return _summary(online_backtest(spark, tables_dir, s))


def boosted_fit(spark: SparkSession, tables_dir: str, s: Settings = DEFAULTS) -> DataFrame:
    """Per expanding fold, the boosted model after all rounds, with its final recent
    predicted rate and class boosts."""
    moments, rates = boosting.boosted_fit(*_boosted_inputs(spark, tables_dir, s), s)
    model = gnb.model_from_moments(moments, FOLD_KEYS)
    return model.join(rates, FOLD_KEYS)


def _fold_medians(per_fold: DataFrame, marked: DataFrame) -> DataFrame:
    med = per_fold.groupBy("project").agg(
        F.count(F.lit(1)).alias("folds"),
        *[F.median(c).alias(c) for c in ("recall", "precision", "f1", "pci")],
        F.median(F.col("inspected").cast("double")).alias("inspected"),
    )
    pooled = marked.groupBy("project").agg(
        F.median(F.when(F.col("first_hit"), F.col("rank"))).alias("first_hit_rank_median")
    )
    return med.join(pooled, "project", "left")


def online_effort_backtest(spark: SparkSession, tables_dir: str, s: Settings = DEFAULTS) -> DataFrame:
    """The ranked 20% effort review applied to each expanding fold's online predictions,
    with medians across folds per project."""
    rows = online_backtest(spark, tables_dir, s).where(F.col("prediction").isNotNull())
    feats = changes(spark, tables_dir).select("change_id", "timestamp", "la", "ld", "lt", "nf")
    df = rows.join(feats, "change_id").withColumn("effort", review_effort())
    marked = store(inspect_ranked(df, FOLD_KEYS, s.effort_limit))
    per_fold = ranked_metrics(marked, FOLD_KEYS)
    return _fold_medians(per_fold, marked)


# --- monthly folds --------------------------------------------------------------------

def _monthly_inputs(current: DataFrame):
    """The monthly folds and their rows, each with a change's features and outcome only."""
    current = store(current.select("change_id", "project", "timestamp", "target", *FEATURES))
    table = fo.monthly_fold_table(fo.monthly_groups(current))
    rows = store(fo.monthly_fold_rows(current))
    return table, rows


def _monthly_evaluation(table: DataFrame, rows: DataFrame, train: DataFrame, s: Settings) -> tuple:
    ok = table.where(F.col("status") == "ok").select(*FOLD_KEYS)
    model = materialize(logistic.fit(train.join(ok, FOLD_KEYS), FOLD_KEYS))
    test = rows.where(F.col("role") == "test")
    labelled = store(logistic.classify(test, model, FOLD_KEYS).select(
        *FOLD_KEYS, "change_id", "timestamp", "target", "prediction", review_effort().alias("effort")))
    marked = store(inspect_ranked(labelled, FOLD_KEYS, s.effort_limit))
    per_fold = evaluate_ranked(labelled, FOLD_KEYS, s.effort_limit, marked)
    out = table.select(*FOLD_KEYS, "status").join(per_fold, FOLD_KEYS, "left")
    ok_only = F.col("status") == "ok"
    out = out.select(
        *FOLD_KEYS, "status", "changes",
        *[F.when(ok_only, F.col(c)).alias(c) for c in ("inspected", "precision", "recall", "f1", "pci",
                                       "first_hit_rank_median")],
    )
    return out, marked.join(ok, FOLD_KEYS), model


def monthly_logistic_backtest(spark: SparkSession, tables_dir: str, s: Settings = DEFAULTS) -> DataFrame:
    """Per monthly fold: logistic regression on the two training months, 20% effort review
    of the two test months."""
    table, rows = _monthly_inputs(changes(spark, tables_dir))
    train = rows.where(F.col("role") == "train")
    out, _, _ = _monthly_evaluation(table, rows, train, s)
    return out


def _fold_coverage(table: DataFrame, kept: DataFrame) -> DataFrame:
    """Per monthly fold, its usable changes and whether they allow an evaluation.

    ``kept`` holds the fold rows without a null feature. ``status`` is ``ok`` for a fold
    with both classes to train on and something to test.
    """
    train, test = F.col("role") == "train", F.col("role") == "test"
    counts = kept.groupBy(*FOLD_KEYS).agg(
        F.count_if(train & (F.col("target") == 0)).alias("train_clean"),
        F.count_if(train & (F.col("target") == 1)).alias("train_defects"),
        F.count_if(test).alias("test_rows"))
    names = ["train_clean", "train_defects", "test_rows"]
    status = (F.when(F.col("train_clean") + F.col("train_defects") == 0, "empty_train")
              .when(F.col("test_rows") == 0, "empty_test")
              .when((F.col("train_clean") == 0) | (F.col("train_defects") == 0), "one_class")
              .otherwise("ok"))
    folds = table.select(*FOLD_KEYS).join(counts, FOLD_KEYS, "left").na.fill(0, names)
    return folds.withColumn("status", status)


def _effort_inputs(spark: SparkSession, tables_dir: str, s: Settings):
    return _effort_inputs_of(changes(spark, tables_dir), s)


def _effort_inputs_of(current: DataFrame, s: Settings):
    """Fold coverage, all fold rows, and the balanced training rows of the effort back-test."""
    table, rows = _monthly_inputs(current)
    kept = rows.where(~has_null_feature())
    train = sa.undersample(kept.where(F.col("role") == "train"), FOLD_KEYS, s.seed)
    return materialize(_fold_coverage(table, kept)), rows, train


def effort_backtest(spark: SparkSession, tables_dir: str, s: Settings = DEFAULTS) -> DataFrame:
    """Per monthly fold: undersample the training months, fit logistic regression, rank the
    test changes by predicted risk and effort, and review 20% of the effort."""
    out, _, _ = _monthly_evaluation(*_effort_inputs(spark, tables_dir, s), s)
    return out


def effort_backtest_medians(spark: SparkSession, tables_dir: str, s: Settings = DEFAULTS) -> DataFrame:
    """Per project, medians over its usable monthly folds of the effort back-test metrics,
    and the median of all first-hit ranks pooled."""
    out, marked, _ = _monthly_evaluation(*_effort_inputs(spark, tables_dir, s), s)
    return _fold_medians(out.where(F.col("status") == "ok"), marked)


def csv_effort_backtest(lines: DataFrame, s: Settings = DEFAULTS) -> DataFrame:
    """The effort back-test of change logs in CSV files, with the medians of every file.

    ``lines`` is what ``read_csv_lines`` gives. Each file is a log of its own, every valid
    line one change, and changes of equal time keep the order of their lines. A file too
    short for an evaluated fold has null medians; one without a valid line has no row.
    """
    rows, _, _ = parse_change_csv(lines)
    log = materialize(rows.withColumn("project", F.col("file_name")).withColumn(
        "change_id", F.col("line_no").cast("long")).drop("file_name", "line_no"))
    coverage, fold_rows, train = _effort_inputs_of(log, s)
    out, marked, _ = _monthly_evaluation(coverage, fold_rows, train, s)
    medians = _fold_medians(out.where(F.col("status") == "ok"), marked).withColumnRenamed("folds", "evaluated")
    sizes = log.groupBy("project").agg(F.count(F.lit(1)).alias("changes"))
    folds = coverage.groupBy("project").agg(F.count(F.lit(1)).alias("folds"))
    return sizes.join(folds, "project", "left").join(medians, "project", "left").na.fill(0, ["folds", "evaluated"]).select(
        F.col("project").alias("file_name"), "changes", "folds", "evaluated",
        "recall", "precision", "f1", "pci", "inspected", "first_hit_rank_median")


def effort_backtest_fold_status(spark: SparkSession, tables_dir: str, s: Settings = DEFAULTS) -> DataFrame:
    """Per monthly fold, whether the effort back-test could evaluate it and, if not, why."""
    coverage, rows, train = _effort_inputs(spark, tables_dir, s)
    evaluated = F.col("status") == "ok"
    ok = coverage.where(evaluated).select(*FOLD_KEYS)
    model = logistic.fit(train.join(ok, FOLD_KEYS), FOLD_KEYS)
    test = rows.where(F.col("role") == "test").join(ok, FOLD_KEYS)
    flagged = logistic.classify(test, model, FOLD_KEYS).groupBy(*FOLD_KEYS).agg(
        F.count_if(F.col("prediction") == 1).alias("flagged"))
    return coverage.join(flagged, FOLD_KEYS, "left").select(
        *FOLD_KEYS, "train_clean", "train_defects", "test_rows", evaluated.alias("evaluated"), "flagged",
        F.when(F.col("flagged") == 0, "none_flagged").otherwise(F.col("status")).alias("status"))
