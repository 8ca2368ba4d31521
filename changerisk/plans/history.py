"""Fix times, delayed labels and time-ordered folds of each project's changes.

Labels arrive late: a defect is known only once it is fixed, and a change is
taken as clean only once a waiting time has passed without a fix. These jobs
label changes as of a clock, list expanding and monthly folds, and describe
each change's label history across the expanding folds.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from changerisk.config import DEFAULTS, FEATURES, Settings, materialize, store
from changerisk.functions.columns import clean_boost, defect_boost, fix_time as fix_time_col
from changerisk.functions.columns import stand_in_prediction
from changerisk.operators import folds as fo
from changerisk.operators import gnb
from changerisk.operators.labels import label_as_of as label_rows
from changerisk.operators.pooled import others_moments
from changerisk.plans.common import CURRENT_CHANGES_SQL, changes
from changerisk.plans.models import fold_gnb_moments


def fix_time(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Each change's fix time in epoch seconds (defects with a fix delay only)."""
    return changes(spark, tables_dir).select(
        "change_id", "project", "timestamp", "target", fix_time_col().alias("timestamp_fix")
    )


def label_as_of(spark: SparkSession, tables_dir: str, s: Settings = DEFAULTS) -> DataFrame:
    """Each change labelled as seen at its project's latest commit time."""
    return label_rows(changes(spark, tables_dir), s.waiting_seconds).select(
        "change_id", "project", "timestamp", "clock", "target", "observed"
    )


def training_set(spark: SparkSession, tables_dir: str, s: Settings = DEFAULTS) -> DataFrame:
    """Changes with a known label at the project's clock, that label as ``target``."""
    labelled = label_rows(changes(spark, tables_dir), s.waiting_seconds)
    return labelled.where(F.col("observed").isNotNull()).select(
        "change_id", "project", "timestamp", *FEATURES, F.col("observed").alias("target")
    )


def expanding_folds(spark: SparkSession, tables_dir: str, s: Settings = DEFAULTS) -> DataFrame:
    """Each project's expanding folds: cut, test range, sizes and training clock."""
    seqd = fo.sequenced(changes(spark, tables_dir))
    return fo.expanding_fold_table(seqd, s.start, s.step).select(
        "project", "fold", "cut", "test_first_seq", "test_last_seq", "train_rows", "test_rows",
        "clock",
    )


def label_history(spark: SparkSession, tables_dir: str, s: Settings = DEFAULTS) -> DataFrame:
    """Per change: the first expanding fold in which it trains as clean and as a defect."""
    hist, _ = fo.label_history(changes(spark, tables_dir), s.start, s.step, s.waiting_seconds)
    return hist.select("change_id", "project", "seq", "test_fold", "clean_from", "defect_from")


def fold_training_rows(spark: SparkSession, tables_dir: str, s: Settings = DEFAULTS) -> DataFrame:
    """Every expanding fold's training changes whose label is known at its clock."""
    hist, _ = fo.label_history(changes(spark, tables_dir), s.start, s.step, s.waiting_seconds)
    return fo.training_rows(hist)


def fold_label_counts(spark: SparkSession, tables_dir: str, s: Settings = DEFAULTS) -> DataFrame:
    """Per expanding fold: training changes labelled defect, clean or unknown."""
    hist, folds = fo.label_history(changes(spark, tables_dir), s.start, s.step, s.waiting_seconds)
    return fo.fold_label_counts(hist, folds)


def online_fold_latency(spark: SparkSession, tables_dir: str, s: Settings = DEFAULTS) -> DataFrame:
    """Per expanding fold: training changes still unlabelled at its clock, and how many of
    them turn out defective."""
    hist, folds = fo.label_history(changes(spark, tables_dir), s.start, s.step, s.waiting_seconds)
    return fo.fold_latency(hist, folds, s.start, s.step)


def recent_tail(spark: SparkSession, tables_dir: str, s: Settings = DEFAULTS) -> DataFrame:
    """Per expanding fold, its last 87 training changes, labelled or not."""
    seqd = fo.sequenced(changes(spark, tables_dir))
    folds = fo.expanding_fold_table(seqd, s.start, s.step)
    return fo.recent_tail(seqd, folds, s.start, s.step, s.tail_size).select(
        "project", F.col("fold").cast("int").alias("fold"), "change_id", "seq"
    )


def boost_factors(spark: SparkSession, tables_dir: str, s: Settings = DEFAULTS) -> DataFrame:
    """Per expanding fold: the recent predicted rate over its tail and the class boosts."""
    seqd = fo.sequenced(changes(spark, tables_dir))
    folds = fo.expanding_fold_table(seqd, s.start, s.step)
    tail = fo.recent_tail(seqd, folds, s.start, s.step, s.tail_size)
    ma = tail.groupBy("project", "fold").agg(
        F.avg(stand_in_prediction().cast("double")).alias("ma")
    )
    return ma.select(
        "project", F.col("fold").cast("int").alias("fold"), "ma",
        clean_boost(F.col("ma"), s.th, s.m, s.l0).alias("obf0"),
        defect_boost(F.col("ma"), s.th, s.m, s.l1).alias("obf1"),
    )


def monthly_groups(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Each project's changes bucketed by calendar month, empty months kept in place."""
    return fo.monthly_groups(changes(spark, tables_dir))


def monthly_folds(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Each project's sliding monthly folds with counts and a status."""
    return fo.monthly_fold_table(fo.monthly_groups(changes(spark, tables_dir)))


def monthly_fold_rows(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Every monthly fold's training and test changes with their eventual labels."""
    return fo.monthly_fold_rows(changes(spark, tables_dir)).select(
        "project", "fold", "change_id", "role", "target"
    )


def cross_project_history(
    spark: SparkSession, tables_dir: str, s: Settings = DEFAULTS
) -> DataFrame:
    """Per expanding fold, the naive Bayes model of its own labelled training rows together with
    all other projects' changes, labelled as of the fold's clock.

    ``n`` counts the rows of a class and ``own_n`` those of the fold's project among them.
    """
    current = store(changes(spark, tables_dir).select("change_id", "project", "timestamp", "target", "daystofix", *FEATURES))
    hist, folds = fo.label_history(current, s.start, s.step, s.waiting_seconds, carry=FEATURES)
    keys = ["project", "fold"]
    own = fold_gnb_moments(hist, folds)
    others = others_moments(current, folds.select("project", "clock"), s.waiting_seconds)
    others = folds.select(*keys, F.col("clock").cast("long").alias("clock")).join(others, ["project", "clock"]).drop("clock")
    own, others = materialize(own), materialize(others)
    model = gnb.model_from_moments(gnb.merge_moments(own, others, keys), keys)
    own_n = own.select(*keys, "target", "feature", F.col("n").alias("own_n"))
    return model.join(own_n, [*keys, "target", "feature"], "left").select(
        *keys, *gnb.MODEL_COLUMNS, F.coalesce("own_n", F.lit(0)).cast("long").alias("own_n"))


def dataset_profile(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Per project: changes, months spanned, class counts, time range, rows missing features."""
    current = changes(spark, tables_dir)
    null_feature = F.lit(False)
    for c in FEATURES:
        null_feature = null_feature | F.col(c).isNull()
    months = fo.monthly_groups(current).groupBy("project").agg(
        F.count(F.lit(1)).cast("int").alias("months")
    )
    prof = current.groupBy("project").agg(
        F.count(F.lit(1)).alias("rows"),
        F.count_if(F.col("target") == 1).alias("defects"),
        F.count_if(F.col("target") == 0).alias("clean"),
        F.min("timestamp").alias("first_timestamp"),
        F.max("timestamp").alias("last_timestamp"),
        F.count_if(null_feature).alias("missing_features"),
    )
    return prof.join(months, "project").select(
        "project", "rows", "months", "defects", "clean", "first_timestamp", "last_timestamp",
        "missing_features",
    )


def project_catalog(spark: SparkSession, tables_dir: str, s: Settings = DEFAULTS) -> DataFrame:
    """Per repository: attributes, change counts and how many folds it yields."""
    from changerisk.sources.tables import read_table

    repos = read_table(spark, tables_dir, "repositories")
    current = changes(spark, tables_dir)
    counts = current.groupBy("project").agg(
        F.count(F.lit(1)).alias("_changes"), F.count_if(F.col("target") == 1).alias("_defects")
    )
    months = fo.monthly_groups(current).groupBy("project").agg(
        F.count(F.lit(1)).cast("int").alias("_months")
    )
    out = repos.join(counts, "project", "left").join(months, "project", "left")
    n = F.coalesce(F.col("_changes"), F.lit(0)).cast("long")
    m = F.coalesce(F.col("_months"), F.lit(0)).cast("int")
    return out.select(
        "project", "repo_id", "language", "archived",
        n.alias("changes"),
        F.coalesce(F.col("_defects"), F.lit(0)).cast("long").alias("defects"),
        m.alias("months"),
        fo.fold_count(n, s.start, s.step).cast("long").alias("expanding_folds"),
        F.greatest(m - 5, F.lit(0)).cast("long").alias("monthly_folds"),
    )


def fix_delay_profile(spark: SparkSession, tables_dir: str, s: Settings = DEFAULTS) -> DataFrame:
    """Per project: defects, how many get fixed, how many after the waiting time, fix delays."""
    defect = F.col("target") == 1
    days = F.when(defect, F.col("daystofix"))
    return changes(spark, tables_dir).groupBy("project").agg(
        F.count_if(defect).alias("defects"),
        F.count(days).alias("with_fix"),
        F.count_if(days * 86400 > s.waiting_seconds).alias("late_fix"),
        (F.count_if(defect) - F.count(days)).alias("never_fixed"),
        F.avg(days).alias("mean_days"),
        F.median(days).alias("median_days"),
    )


def fix_delay_quantiles(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Per project: approximate quantiles of days to fix over fixed defects."""
    d = changes(spark, tables_dir).where(
        (F.col("target") == 1) & F.col("daystofix").isNotNull()
    )
    qs = F.percentile_approx("daystofix", [0.5, 0.9, 0.95, 0.99], 10000)
    agg = d.groupBy("project").agg(F.count(F.lit(1)).alias("n"), qs.alias("_q"))
    return agg.select(
        "project", "n", *[F.col("_q")[i].alias(n) for i, n in enumerate(("q50", "q90", "q95", "q99"))]
    )


# DuckDB: fix times of all changes.
FIX_TIME_SQL = CURRENT_CHANGES_SQL + """
SELECT change_id, project, timestamp, target,
       CASE WHEN target = 1 AND daystofix IS NOT NULL THEN timestamp + 86400 * daystofix END
         AS timestamp_fix
FROM changes
"""

# DuckDB: labels as of each project's latest commit time (137-day wait).
LABEL_AS_OF_SQL = CURRENT_CHANGES_SQL + """, f AS (
  SELECT *, CASE WHEN target = 1 AND daystofix IS NOT NULL THEN timestamp + 86400 * daystofix END
              AS timestamp_fix,
         max(timestamp) OVER (PARTITION BY project) AS clock
  FROM changes
)
SELECT change_id, project, timestamp, clock, target,
       CASE WHEN timestamp_fix <= clock THEN 1
            WHEN timestamp <= clock - 11836800 THEN 0 END AS observed
FROM f
"""

def _seq_sql(start: int, step: int) -> str:
    return CURRENT_CHANGES_SQL + f""", s AS (
  SELECT *, row_number() OVER (PARTITION BY project ORDER BY timestamp, change_id) - 1 AS seq,
         count(*) OVER (PARTITION BY project) AS n,
         CASE WHEN target = 1 AND daystofix IS NOT NULL THEN timestamp + 86400 * daystofix END
           AS timestamp_fix
  FROM changes
), folds AS (
  SELECT project, n, fold, {start} + {step} * fold AS cut
  FROM (SELECT DISTINCT project, n FROM s WHERE n > {start}),
       LATERAL (SELECT unnest(range(0, CAST(ceil((n - {start}) / {step}.0) AS BIGINT))) AS fold)
), fc AS (
  SELECT f.*, s.timestamp AS clock FROM folds f JOIN s ON s.project = f.project AND s.seq = f.cut - 1
)"""

def expanding_folds_sql(start: int = DEFAULTS.start, step: int = DEFAULTS.step) -> str:
    """DuckDB: expanding folds."""
    return _seq_sql(start, step) + f"""
SELECT project, CAST(fold AS INT) AS fold, CAST(cut AS BIGINT) AS cut,
       CAST(cut AS BIGINT) AS test_first_seq,
       CAST(least(cut + {step - 1}, n - 1) AS BIGINT) AS test_last_seq,
       CAST(cut AS BIGINT) AS train_rows,
       CAST(least(cut + {step - 1}, n - 1) - cut + 1 AS BIGINT) AS test_rows, clock
FROM fc
"""

def label_history_sql(start: int = DEFAULTS.start, step: int = DEFAULTS.step,
                      wait: int = DEFAULTS.waiting_seconds) -> str:
    """DuckDB: first clean and first defect fold of every change, by direct search."""
    return _seq_sql(start, step) + f""", h AS (
  SELECT s.change_id, s.project, s.seq,
         CASE WHEN s.seq >= {start} THEN CAST(floor((s.seq - {start}) / {step}) AS INT) END
           AS test_fold,
         (SELECT min(fold) FROM fc WHERE fc.project = s.project AND s.seq < fc.cut
            AND s.timestamp <= fc.clock - {wait}) AS clean_from,
         (SELECT min(fold) FROM fc WHERE fc.project = s.project AND s.seq < fc.cut
            AND s.timestamp_fix <= fc.clock) AS defect_from
  FROM s WHERE s.n > {start}
)
SELECT change_id, project, CAST(seq AS BIGINT) AS seq, test_fold,
       CAST(clean_from AS INT) AS clean_from, CAST(defect_from AS INT) AS defect_from
FROM h
"""

def fold_label_counts_sql(start: int = DEFAULTS.start, step: int = DEFAULTS.step,
                          wait: int = DEFAULTS.waiting_seconds) -> str:
    """DuckDB: per expanding fold, label counts by enumerating fold and change pairs."""
    return _seq_sql(start, step) + f""", pairs AS (
  SELECT fc.project, fc.fold, fc.cut, s.target,
         CASE WHEN s.timestamp_fix <= fc.clock THEN 1
              WHEN s.timestamp <= fc.clock - {wait} THEN 0 END AS label
  FROM fc JOIN s ON s.project = fc.project AND s.seq < fc.cut
), tests AS (
  SELECT fc.project, fc.fold, count(*) FILTER (WHERE s.target = 1) AS test_defect
  FROM fc JOIN s ON s.project = fc.project AND s.seq >= fc.cut AND s.seq < fc.cut + {step}
  GROUP BY ALL
)
SELECT p.project, CAST(p.fold AS INT) AS fold,
       count(*) FILTER (WHERE label = 1) AS train_defect,
       count(*) FILTER (WHERE label = 0) AS train_clean,
       count(*) FILTER (WHERE label IS NULL) AS train_unknown,
       CAST(any_value(t.test_defect) AS BIGINT) AS test_defect,
       count(*) FILTER (WHERE label = 0 AND target = 1) AS mislabelled
FROM pairs p JOIN tests t ON p.project = t.project AND p.fold = t.fold
GROUP BY p.project, p.fold
"""

def online_fold_latency_sql(start: int = DEFAULTS.start, step: int = DEFAULTS.step,
                            wait: int = DEFAULTS.waiting_seconds) -> str:
    """DuckDB: unlabelled training changes per fold by enumerating fold and change pairs."""
    return _seq_sql(start, step) + f""", pairs AS (
  SELECT fc.project, fc.fold, fc.cut, fc.clock, s.target,
         coalesce(s.timestamp_fix <= fc.clock, false) OR s.timestamp <= fc.clock - {wait} AS known
  FROM fc JOIN s ON s.project = fc.project AND s.seq < fc.cut
)
SELECT project, CAST(fold AS INT) AS fold, any_value(clock) AS clock, any_value(cut) AS train_rows,
       count(*) FILTER (WHERE NOT known) AS unlabelled,
       count(*) FILTER (WHERE NOT known AND target = 1) AS unlabelled_defects
FROM pairs GROUP BY project, fold
"""

# DuckDB: monthly groups with empty months kept.
MONTHLY_GROUPS_SQL = CURRENT_CHANGES_SQL + """, m AS (
  SELECT project, (year(make_timestamp(timestamp * 1000000)) - 1970) * 12
                  + month(make_timestamp(timestamp * 1000000)) - 1 AS mn, target
  FROM changes
), b AS (SELECT project, min(mn) AS lo, max(mn) AS hi FROM m GROUP BY project
), spine AS (
  SELECT project, lo, unnest(range(lo, hi + 1)) AS mn FROM b
)
SELECT sp.project, make_timestamp(CAST(1970 + sp.mn // 12 AS BIGINT), CAST(sp.mn % 12 + 1 AS BIGINT),
       1, 0, 0, 0) AS month,
       CAST(sp.mn - sp.lo AS INT) AS month_index,
       count(m.project) AS rows, count(*) FILTER (WHERE m.target = 1) AS defects
FROM spine sp LEFT JOIN m ON sp.project = m.project AND sp.mn = m.mn
GROUP BY sp.project, sp.mn, sp.lo
"""

# DuckDB: per project profile.
DATASET_PROFILE_SQL = CURRENT_CHANGES_SQL + """, m AS (
  SELECT project, (year(make_timestamp(timestamp * 1000000)) - 1970) * 12
                  + month(make_timestamp(timestamp * 1000000)) - 1 AS mn FROM changes
)
SELECT c.project, count(*) AS rows,
       CAST(any_value(mm.months) AS INT) AS months,
       count(*) FILTER (WHERE target = 1) AS defects, count(*) FILTER (WHERE target = 0) AS clean,
       min(timestamp) AS first_timestamp, max(timestamp) AS last_timestamp,
       count(*) FILTER (WHERE fix IS NULL OR ns IS NULL OR nd IS NULL OR nf IS NULL
         OR entrophy IS NULL OR la IS NULL OR ld IS NULL OR lt IS NULL OR ndev IS NULL
         OR age IS NULL OR nuc IS NULL OR exp IS NULL OR rexp IS NULL OR sexp IS NULL)
         AS missing_features
FROM changes c JOIN (SELECT project, max(mn) - min(mn) + 1 AS months FROM m GROUP BY project) mm
  ON c.project = mm.project
GROUP BY c.project
"""

# DuckDB: per project fix delay profile.
FIX_DELAY_PROFILE_SQL = CURRENT_CHANGES_SQL + """
SELECT project, count(*) FILTER (WHERE target = 1) AS defects, count(days) AS with_fix,
       count(*) FILTER (WHERE days * 86400 > 11836800) AS late_fix,
       count(*) FILTER (WHERE target = 1) - count(days) AS never_fixed,
       avg(days) AS mean_days, median(days) AS median_days
FROM (SELECT *, CASE WHEN target = 1 THEN daystofix END AS days FROM changes) GROUP BY project
"""
