"""Time-ordered folds: expanding folds over a project's change sequence, and
sliding folds over its calendar months.

Expanding folds: fold f of a project with n changes has ``cut = start + step*f``,
trains on ``seq < cut`` and tests ``[cut, cut + step)``; there are
``ceil((n - start) / step)`` folds. Listing every training row of every fold
takes about n^2 / (2 step) rows, so a change is instead described by the first
fold in which it trains as clean (``clean_from``) and as a defect
(``defect_from``). Fold clocks never go back, so its label in fold f is 1 if
``f >= defect_from``, else 0 if ``f >= clean_from``, else unknown.

Monthly folds: over months numbered 0..M-1, fold i (4 <= i <= M - 2) trains on
months i-4 and i-3, skips two, and tests months i and i+1.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from changerisk.config import materialize, store
from changerisk.functions.columns import fix_time, month_number, month_of_number
from changerisk.operators.ordering import running_totals, with_seq

# Rows that one task lists, on average, when every fold's training rows are asked for.
LISTED_IN_TASK = 10_000_000


def sequenced(changes: DataFrame) -> DataFrame:
    """Changes with their 0-based ``seq`` per project in (timestamp, change_id) order.

    The result is stored: every fold job starts from it. The changes are stored before they are
    put in order, so the shuffles of both steps never lie on disk together.
    """
    return store(with_seq(store(changes), ["project"]))


def fold_count(n, start: int, step: int):
    """Number of expanding folds of a project with ``n`` changes."""
    return F.when(n > start, F.floor((n - start + step - 1) / step)).otherwise(0).cast("int")


def expanding_fold_table(seqd: DataFrame, start: int, step: int) -> DataFrame:
    """One row per (project, fold) with cut, test range, sizes and clock.

    The clock is the latest commit time of the training prefix, which is the
    time of the change at ``seq = cut - 1``.
    """
    if start < 1 or step < 1:
        raise ValueError("start and step must be positive")
    sizes = seqd.groupBy("project").agg(F.count(F.lit(1)).alias("n"))
    folds = (
        sizes.withColumn("folds", fold_count(F.col("n"), start, step))
        .where(F.col("folds") > 0)
        .select("project", "n", "folds",
                F.explode(F.sequence(F.lit(0), F.col("folds") - 1)).alias("fold"))
        .withColumn("cut", (F.lit(start) + F.lit(step) * F.col("fold")).cast("long"))
    )
    clocks = seqd.select("project", F.col("seq").alias("_last"), F.col("timestamp").alias("clock"))
    out = folds.join(
        clocks, (folds.project == clocks.project) & (clocks._last == folds.cut - 1)
    ).drop(clocks.project)
    return out.select(
        "project", F.col("fold").cast("int").alias("fold"), "cut",
        F.col("cut").alias("test_first_seq"),
        F.least(F.col("cut") + step - 1, F.col("n") - 1).alias("test_last_seq"),
        F.col("cut").alias("train_rows"),
        (F.least(F.col("cut") + step - 1, F.col("n") - 1) - F.col("cut") + 1).alias("test_rows"),
        "clock", "folds",
    )


def _folds_before(queries: DataFrame, folds: DataFrame) -> DataFrame:
    """For each query row (project, _qid, _kind, _value): folds whose clock is below the value.

    Fold clocks are non-decreasing, so that count is also the least fold whose
    clock reaches the value. Folds and queries are merged in one ordered walk.
    """
    fold_rows = folds.select(
        "project", F.col("clock").cast("double").alias("_value"), F.lit(1).alias("_is_fold"),
        F.lit("").alias("_kind"), F.col("fold").cast("long").alias("_qid"),
    )
    q = queries.select("project", "_value", F.lit(0).alias("_is_fold"), "_kind", "_qid")
    walked = running_totals(
        fold_rows.unionByName(q), ["project"],
        [F.col("_value"), F.col("_is_fold"), F.col("_kind"), F.col("_qid")],
        F.floor(F.col("_value") / 86400).cast("long"),
        sums={"_before": F.col("_is_fold").cast("long")},
    )
    return walked.where(F.col("_is_fold") == 0).select("project", "_qid", "_kind", "_before")


def label_history(
    changes: DataFrame, start: int, step: int, waiting_seconds: int | Column, carry=()
) -> tuple[DataFrame, DataFrame]:
    """Per change of a project with folds: seq, test_fold, clean_from, defect_from.

    Returns ``(history, folds)``. ``clean_from`` is the least fold that holds the
    change in training with its commit at least ``waiting_seconds`` before the
    fold's clock; ``defect_from`` the least fold that holds it after its fix.
    ``carry`` names further change columns to keep (such as the features).
    """
    waited = (F.col("timestamp") + F.lit(waiting_seconds)).cast("double")
    seqd = sequenced(changes.select(
        "change_id", "project", "timestamp", "target", fix_time().alias("timestamp_fix"), waited.alias("_waited"), *carry))
    folds = materialize(expanding_fold_table(seqd, start, step))
    per_project = folds.select("project", "folds").distinct()
    rows = seqd.join(per_project, "project")

    queries = rows.select(
        "project", F.col("change_id").alias("_qid"), F.lit("c").alias("_kind"),
        F.col("_waited").alias("_value"),
    ).unionByName(
        rows.where(F.col("timestamp_fix").isNotNull()).select(
            "project", F.col("change_id").alias("_qid"), F.lit("d").alias("_kind"),
            F.col("timestamp_fix").alias("_value"),
        )
    )
    before = _folds_before(queries, folds).groupBy("_qid").agg(
        F.max(F.when(F.col("_kind") == "c", F.col("_before"))).alias("_g_clean"),
        F.max(F.when(F.col("_kind") == "d", F.col("_before"))).alias("_g_defect"),
    )
    f_min = F.when(F.col("seq") < start, F.lit(0)).otherwise(
        F.floor((F.col("seq") - start) / step) + 1
    )

    def first_fold(g):
        f = F.greatest(f_min, g)
        return F.when(g.isNotNull() & (f < F.col("folds")), f).cast("int")

    hist = rows.join(before, rows.change_id == before._qid, "left").select(
        "change_id", "project", "seq", "timestamp", "timestamp_fix", "target", "folds",
        F.when(F.col("seq") >= start, F.floor((F.col("seq") - start) / step))
        .cast("int").alias("test_fold"),
        first_fold(F.col("_g_clean")).alias("clean_from"),
        first_fold(F.col("_g_defect")).alias("defect_from"),
        *carry,
    )
    return store(hist), folds


def training_rows(history: DataFrame) -> DataFrame:
    """Every (project, fold, change) whose label is known in that fold, with the label.

    The rows grow with the square of a project's changes, so the changes are dealt to as many
    tasks as their rows need.
    """
    known = F.least("clean_from", "defect_from")
    total = history.agg(F.sum(F.col("folds") - known)).first()[0] or 0
    dealt = history.where(known.isNotNull()).repartition(1 + total // LISTED_IN_TASK, "change_id")
    return dealt.select(
        "project", "change_id", "seq", "defect_from",
        F.explode(F.sequence(known, F.col("folds") - 1)).alias("fold"),
    ).select(
        "project", F.col("fold").cast("int").alias("fold"), "change_id", "seq",
        F.when(F.col("defect_from").isNotNull() & (F.col("fold") >= F.col("defect_from")), 1)
        .otherwise(0).alias("label"),
    )


def fold_label_counts(history: DataFrame, folds: DataFrame) -> DataFrame:
    """Per (project, fold): training changes labelled defect, clean or unknown, and more.

    Built from per-fold counts of first-known and first-defect folds and their
    running sums over folds, so its cost is linear in the changes.
    """
    known = F.least("clean_from", "defect_from")
    events = history.select(
        "project", known.alias("fold"), F.lit(1).alias("_known"),
        F.lit(0).alias("_defect"), F.col("target").alias("_known_t1"), F.lit(0).alias("_test1"),
    ).where(F.col("fold").isNotNull()).unionByName(
        history.where(F.col("defect_from").isNotNull()).select(
            "project", F.col("defect_from").alias("fold"), F.lit(0).alias("_known"),
            F.lit(1).alias("_defect"), F.lit(0).alias("_known_t1"), F.lit(0).alias("_test1"),
        )
    ).unionByName(
        history.where(F.col("test_fold").isNotNull()).select(
            "project", F.col("test_fold").alias("fold"), F.lit(0).alias("_known"),
            F.lit(0).alias("_defect"), F.lit(0).alias("_known_t1"),
            F.col("target").alias("_test1"),
        )
    )
    per_fold = events.groupBy("project", "fold").agg(
        *[F.sum(c).alias(c) for c in ("_known", "_defect", "_known_t1", "_test1")]
    )
    table = folds.select("project", "fold", "cut").join(per_fold, ["project", "fold"], "left")
    table = table.na.fill(0, ["_known", "_defect", "_known_t1", "_test1"])
    cum = running_totals(
        table, ["project"], [F.col("fold")], F.floor(F.col("fold") / 4096).cast("long"),
        sums={"_ck": F.col("_known"), "_cd": F.col("_defect"), "_ct1": F.col("_known_t1")},
    )
    return cum.select(
        "project", "fold",
        F.col("_cd").cast("long").alias("train_defect"),
        (F.col("_ck") - F.col("_cd")).cast("long").alias("train_clean"),
        (F.col("cut") - F.col("_ck")).cast("long").alias("train_unknown"),
        F.col("_test1").cast("long").alias("test_defect"),
        (F.col("_ct1") - F.col("_cd")).cast("long").alias("mislabelled"),
    )


def fold_latency(history: DataFrame, folds: DataFrame, start: int, step: int) -> DataFrame:
    """Per (project, fold): training changes without a label yet, and the defects among them.

    Running sums over folds of the changes that enter training and that get a label.
    """
    entered = F.when(F.col("seq") < start, 0).otherwise(F.floor((F.col("seq") - start) / step) + 1)
    moves = history.select("project", F.explode(F.array(
        F.struct(entered.cast("int").alias("fold"), F.lit(1).alias("_open"), F.col("target").alias("_defects")),
        F.struct(F.least("clean_from", "defect_from").alias("fold"), F.lit(-1).alias("_open"),
                 (-F.col("target")).alias("_defects")),
    )).alias("_m")).select("project", "_m.*")
    per_fold = moves.groupBy("project", "fold").agg(F.sum("_open").alias("_open"), F.sum("_defects").alias("_defects"))
    table = folds.join(per_fold, ["project", "fold"], "left").na.fill(0, ["_open", "_defects"])
    return running_totals(
        table, ["project"], [F.col("fold")], F.floor(F.col("fold") / 4096).cast("long"),
        sums={"unlabelled": F.col("_open"), "unlabelled_defects": F.col("_defects")},
    ).select("project", F.col("fold").cast("int").alias("fold"), "clock", F.col("cut").cast("long").alias("train_rows"),
             F.col("unlabelled").cast("long").alias("unlabelled"),
             F.col("unlabelled_defects").cast("long").alias("unlabelled_defects"))


def recent_tail(seqd: DataFrame, folds: DataFrame, start: int, step: int, size: int) -> DataFrame:
    """The last ``size`` training changes of every fold: ``cut - size <= seq < cut``."""
    per_project = folds.select("project", "folds").distinct()
    lo = F.when(F.col("seq") < start, F.lit(0)).otherwise(F.floor((F.col("seq") - start) / step) + 1)
    hi = F.least(F.floor((F.col("seq") + size - start) / step), F.col("folds") - 1)
    rows = seqd.join(per_project, "project").withColumn("_lo", lo.cast("int")).withColumn(
        "_hi", hi.cast("int")
    )
    return rows.where(F.col("_lo") <= F.col("_hi")).select(
        "*", F.explode(F.sequence("_lo", "_hi")).alias("fold")
    ).drop("_lo", "_hi", "folds")


def monthly_groups(changes: DataFrame) -> DataFrame:
    """Per project, one row per calendar month from its first to its last, empty ones included."""
    d = changes.withColumn("_mn", month_number("timestamp"))
    counts = d.groupBy("project", "_mn").agg(
        F.count(F.lit(1)).alias("rows"), F.count_if(F.col("target") == 1).alias("defects")
    )
    bounds = counts.groupBy("project").agg(F.min("_mn").alias("_lo"), F.max("_mn").alias("_hi"))
    spine = bounds.select(
        "project", "_lo", F.explode(F.sequence("_lo", "_hi")).alias("_mn")
    )
    out = spine.join(counts, ["project", "_mn"], "left")
    return out.select(
        "project",
        month_of_number(F.col("_mn")).alias("month"),
        (F.col("_mn") - F.col("_lo")).cast("int").alias("month_index"),
        F.coalesce("rows", F.lit(0)).cast("long").alias("rows"),
        F.coalesce("defects", F.lit(0)).cast("long").alias("defects"),
    )


def monthly_fold_table(groups: DataFrame) -> DataFrame:
    """Per project and monthly fold: months, row and defect counts and a status."""
    w = Window.partitionBy("project").orderBy("month_index")
    g = groups.select(
        "project", "month_index", "month",
        F.lag("month", 4).over(w).alias("train_month"),
        (F.lag("rows", 4).over(w) + F.lag("rows", 3).over(w)).alias("train_rows"),
        (F.lag("defects", 4).over(w) + F.lag("defects", 3).over(w)).alias("train_defects"),
        (F.col("rows") + F.lead("rows", 1).over(w)).alias("test_rows"),
        (F.col("defects") + F.lead("defects", 1).over(w)).alias("test_defects"),
    )
    g = g.where(F.col("train_rows").isNotNull() & F.col("test_rows").isNotNull())
    status = (
        F.when((F.col("train_rows") == 0) | (F.col("test_rows") == 0), "empty")
        .when((F.col("train_defects") == 0) | (F.col("train_defects") == F.col("train_rows")),
              "one_class")
        .otherwise("ok")
    )
    return g.select(
        "project", F.col("month_index").cast("int").alias("fold"), "train_month",
        F.col("month").alias("test_month"), "train_rows", "train_defects", "test_rows",
        "test_defects", status.alias("status"),
    )


def monthly_fold_rows(changes: DataFrame) -> DataFrame:
    """Every (project, fold, change, role): a change of month k trains in folds k+3 and
    k+4 and is tested in folds k-1 and k, for each fold that exists."""
    d = changes.withColumn("_mn", month_number("timestamp"))
    bounds = d.groupBy("project").agg(F.min("_mn").alias("_lo"), F.max("_mn").alias("_hi"))
    d = d.join(bounds, "project").withColumn("_k", F.col("_mn") - F.col("_lo")).withColumn(
        "_m", F.col("_hi") - F.col("_lo") + 1
    )
    roles = F.array(
        *[F.struct(F.lit(r).alias("role"), F.lit(o).alias("offset"))
          for r, o in (("train", 3), ("train", 4), ("test", -1), ("test", 0))]
    )
    x = d.select("*", F.explode(roles).alias("_r")).withColumn(
        "fold", (F.col("_k") + F.col("_r.offset")).cast("int")
    )
    x = x.where((F.col("fold") >= 4) & (F.col("fold") <= F.col("_m") - 2))
    return x.select("project", "fold", "change_id", F.col("_r.role").alias("role"), "target",
                    *[c for c in changes.columns if c not in ("project", "change_id", "target")])
