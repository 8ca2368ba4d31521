"""Expanding folds, fold sampling and the models, with small fold sizes so that every
project of the small tables yields folds; checked against DuckDB and brute force."""

import time
from pathlib import Path

import numpy as np
import pandas as pd
import pytest
from pyspark.sql import functions as F

from changerisk.config import FEATURES, Settings, materialize, store
from changerisk.operators import gnb
from changerisk.operators import folds as fo
from changerisk.operators import sampling as sa
from changerisk.plans import backtests, history
from changerisk.plans.common import changes
from compare import duckdb_frame, frames_equal, spark_frame

SMALL = Settings(start=300, step=97, n_updates=3, max_sample_size=300)


@pytest.mark.parametrize("job,sql,key", [
    ("expanding_folds", history.expanding_folds_sql, ["project", "fold"]),
    ("label_history", history.label_history_sql, ["change_id"]),
    ("fold_label_counts", history.fold_label_counts_sql, ["project", "fold"]),
    ("online_fold_latency", history.online_fold_latency_sql, ["project", "fold"]),
])
def test_small_folds_match_sql(spark, sf01, job, sql, key):
    got = spark_frame(getattr(history, job)(spark, sf01, SMALL))
    assert len(got) > 0
    want = duckdb_frame(sf01, sql(SMALL.start, SMALL.step, *(
        [SMALL.waiting_seconds] if job != "expanding_folds" else [])))
    frames_equal(got, want, key)


@pytest.fixture(scope="module")
def fold_inputs(spark, sf01):
    hist, folds = fo.label_history(changes(spark, sf01), SMALL.start, SMALL.step,
                                   SMALL.waiting_seconds, carry=FEATURES)
    return hist.cache(), folds.cache()


def test_fold_draws_are_labelled_training_rows(fold_inputs):
    hist, folds = fold_inputs
    index = sa.fold_index(hist, folds, 7)
    draws = sa.draw_classes(folds.select("project", "fold"), ["project", "fold"], 400, 0.5, 3)
    got = sa.draw_fold_rows(index, draws, 11).select("project", "fold", "draw", "change_id", "label")
    g = got.toPandas()
    h = hist.select("change_id", "seq", "clean_from", "defect_from").toPandas().set_index("change_id")
    j = g.join(h, on="change_id")
    # brute force: the label of the drawn change at the fold
    defect = j.defect_from.notna() & (j.defect_from <= j.fold)
    clean = ~defect & j.clean_from.notna() & (j.clean_from <= j.fold)
    assert (j.label == 1).eq(defect).all()
    assert (j.label == 0).eq(clean).all()
    # every draw of a class present in its fold is filled exactly once
    d = draws.toPandas()
    counts = spark_frame(fo.fold_label_counts(hist, folds))
    d = d.merge(counts, on=["project", "fold"])
    present = np.where(d.cls == 1, d.train_defect > 0, d.train_clean > 0)
    assert len(g) == int(present.sum())
    assert not g.duplicated(["project", "fold", "draw"]).any()


def test_fold_draws_spread_over_clean_rows(spark):
    # one fold of 40 clean rows; 20 defective rows share the clean prefix and
    # must be skipped, so every draw lands on the 40 valid rows about equally
    rows = [(i, "p", i, 0, None) for i in range(40)] + [(100 + i, "p", i, 0, 0) for i in range(20)]
    hist = spark.createDataFrame(rows, "change_id long, project string, seq long, "
                                       "clean_from int, defect_from int")
    folds = spark.createDataFrame([("p", 0)], "project string, fold int")
    index = sa.fold_index(hist, folds, 5)
    draws = sa.draw_classes(folds, ["project", "fold"], 8000, 0.0, 1)
    got = sa.draw_fold_rows(index, draws, 2, attempts=2).toPandas()
    assert len(got) == 8000 and (got.label == 0).all()
    assert set(got.change_id) == set(range(40))
    share = got.change_id.value_counts() / 8000
    assert share.max() < 1 / 40 * 1.5 and share.min() > 1 / 40 * 0.5


def _bayes(train, rows):
    """Brute-force Gaussian naive Bayes: log-likelihood of classes 0 and 1 for each row."""
    x = train[FEATURES].to_numpy(float)
    smoothing = 1e-9 * x.var(axis=0).max()
    out = []
    for c in (0, 1):
        own = x[train.target.to_numpy() == c]
        v = own.var(axis=0) + smoothing
        fit = -0.5 * np.log(2 * np.pi * v) - (rows - own.mean(axis=0)) ** 2 / (2 * v)
        out.append(np.log(len(own) / len(x)) + fit.sum(axis=1))
    return np.array(out)


def test_naive_bayes_matches_brute_force(spark, sf001):
    kept = changes(spark, sf001).na.drop(subset=FEATURES)
    rows = kept.select("project", "change_id", "target", *FEATURES).toPandas()
    scored = gnb.score(kept, gnb.fit(kept, ["project"]), ["project"])
    got = scored.select("change_id", "probability", "likelier").toPandas().set_index("change_id")
    checked = 0
    for _, part in rows.groupby("project"):
        if part.target.nunique() == 2:
            clean, defect = _bayes(part, part[FEATURES].to_numpy(float))
            mine = got.loc[part.change_id]
            with np.errstate(over="ignore"):
                np.testing.assert_allclose(mine.probability, 1 / (1 + np.exp(clean - defect)), rtol=1e-6, atol=1e-9)
            clear = np.abs(clean - defect) > 1e-6
            assert (mine.likelier.to_numpy() == (defect > clean))[clear].all()
            checked += len(part)
    assert checked > 0


def test_draws_are_filled_when_one_clean_row_is_left(spark):
    # 5,000 changes looked clean at first, and all but one have turned out defective
    rows = [(i, "p", i, 0, None if i == 77 else 0) for i in range(5000)]
    hist = spark.createDataFrame(rows, "change_id long, project string, seq long, "
                                       "clean_from int, defect_from int")
    folds = spark.createDataFrame([("p", 0)], "project string, fold int")
    draws = sa.draw_classes(folds, ["project", "fold"], 300, 0.0, 1)
    got = sa.draw_fold_rows(sa.fold_index(hist, folds, 5), draws, 2).toPandas()
    assert len(got) == 300 and set(got.change_id) == {77}


def test_folds_draw_the_same_rows_within_a_task_and_by_joins(spark, monkeypatch):
    # most clean rows turn out defective from fold to fold, so many draws miss again and again
    rows = [(i, "p", i // 4000, i % 5 + i // 4000 if i % 50 else None) for i in range(12_000)]
    hist = spark.createDataFrame(rows, "change_id long, project string, clean_from int, defect_from int")
    folds = spark.createDataFrame([("p", f, 12_000) for f in range(8)], "project string, fold int, cut long")
    key, got = ["fold", "draw"], {}
    for most in (0, 20_000):
        monkeypatch.setattr(sa, "ROWS_IN_TASK", most)
        drawn = sa.resample_folds(hist, folds, 500, 3)
        got[most] = drawn.toPandas().sort_values(key).reset_index(drop=True)
    # the last step draws, so that no drawn row is sent on
    assert "FlatMapGroupsInArrow" in drawn._jdf.queryExecution().sparkPlan().toString().split("\n")[0]
    assert got[0].groupby("fold").size().tolist()[1:] == [500] * 7
    pd.testing.assert_frame_equal(got[20_000], got[0])


def test_folds_undersample_independently(spark):
    # two folds share 400 clean changes and keep 100 each: a quarter of a quarter in both
    rows = [("p", f, i, 0) for f in (1, 2) for i in range(400)]
    rows += [("p", f, 1000 + i, 1) for f in (1, 2) for i in range(100)]
    df = spark.createDataFrame(rows, "project string, fold int, change_id long, target int")
    kept = sa.undersample(df, ["project", "fold"], 3).toPandas()
    assert kept.groupby(["fold", "target"]).size().tolist() == [100] * 4
    clean = kept[kept.target == 0]
    both = set(clean[clean.fold == 1].change_id) & set(clean[clean.fold == 2].change_id)
    assert 8 <= len(both) <= 42


def _newton(x, y):
    """Brute-force Newton solution of the penalised logistic objective."""
    xb = np.hstack([x, np.ones((len(x), 1))])
    w = np.zeros(xb.shape[1])
    pen = np.ones(xb.shape[1])
    pen[-1] = 0
    for _ in range(200):
        m = xb @ w
        p = 1 / (1 + np.exp(-m))
        g = xb.T @ (p - (y + 1) / 2) + pen * w
        h = (xb * (p * (1 - p))[:, None]).T @ xb + np.diag(pen)
        step = np.linalg.solve(h, g)
        w -= step
        if np.abs(step).max() < 1e-13:
            break
    return w


def test_naive_bayes_model_shuffles_its_moments_once(spark):
    rows = [("a", c, f, 5 + c, float(c), 2.0) for c in (0, 1) for f in ("x", "y")]
    moments = spark.createDataFrame(rows, "g string, target int, feature string, n long, mean double, m2 double")
    plan = gnb.model_from_moments(moments, ["g"])._jdf.queryExecution().executedPlan().toString()
    assert plan.count("Exchange hashpartitioning") == 1


@pytest.mark.parametrize("keep", [materialize, store])
def test_stored_steps_leave_no_shuffle_files(spark, keep):
    disk = spark._jvm.org.apache.spark.SparkEnv.get().blockManager().diskBlockManager()

    def shuffles():
        return {f for folder in disk.localDirs() for f in Path(folder.getPath()).rglob("shuffle_*.data")}

    before = shuffles()
    counted = spark.range(1000).groupBy((F.col("id") * 7 % 10).alias("k")).count()
    kept = keep(counted)
    until = time.time() + 20
    while shuffles() - before and time.time() < until:  # Spark removes them in the background
        time.sleep(0.2)
    assert not shuffles() - before
    assert sorted(kept.collect()) == sorted(counted.collect())


def test_fold_status_explains_every_fold(spark, sf01):
    got = spark_frame(backtests.effort_backtest_fold_status(spark, sf01))
    folds = spark_frame(history.monthly_folds(spark, sf01))
    assert set(zip(got.project, got.fold)) == set(zip(folds.project, folds.fold))
    rows = spark_frame(history.monthly_fold_rows(spark, sf01).join(
        changes(spark, sf01).na.drop(subset=FEATURES).select("change_id"), "change_id"))
    train = rows[rows.role == "train"].groupby(["project", "fold"]).target.agg(["size", "sum"])
    for r in got.itertuples():
        n, defects = train.loc[(r.project, r.fold)] if (r.project, r.fold) in train.index else (0, 0)
        assert (r.train_clean, r.train_defects) == (n - defects, defects)
        assert r.evaluated == (0 < defects < n and r.test_rows > 0) == (r.status in ("ok", "none_flagged"))


def test_months_ignore_the_session_time_zone(spark):
    from changerisk.functions.columns import month_number, month_start

    spark.conf.set("spark.sql.session.timeZone", "America/Los_Angeles")
    try:
        # 1970-01-01 00:00, 1969-12-31 23:59:59 and 2020-03-01 00:00, all UTC
        df = spark.createDataFrame([(0,), (-1,), (1583020800,)], "timestamp long")
        got = df.select(month_number(), month_start().cast("long")).collect()
        assert [tuple(r) for r in got] == [(0, 0), (-1, -2678400), (602, 1583020800)]
    finally:
        spark.conf.set("spark.sql.session.timeZone", "UTC")


def test_online_backtest_small_folds(spark, sf01):
    rows = backtests.online_backtest(spark, sf01, SMALL).toPandas()
    folds = spark_frame(history.expanding_folds(spark, sf01, SMALL))
    assert len(rows) > 0
    scored = rows[rows.prediction.notna()]
    # every scored change lies in its fold's test range
    m = scored.merge(folds, on=["project", "fold"])
    assert len(m) == len(scored)
    assert (m.seq.between(m.test_first_seq, m.test_last_seq)).all()
    assert scored.r0.between(0, 1).all() and scored.r1.between(0, 1).all()
    assert np.allclose(scored.gmean, np.sqrt(scored.r0 * scored.r1))
    again = backtests.online_backtest(spark, sf01, SMALL).toPandas()
    frames_equal(again, rows, ["change_id"], rel=1e-12)


def test_seed_spread_is_ordered(spark, sf001):
    s = Settings(start=100, step=97, n_updates=2, max_sample_size=100)
    got = spark_frame(backtests.online_backtest_seed_spread(spark, sf001, s, seeds=3))
    one = spark_frame(backtests.online_backtest_summary(spark, sf001, s)).set_index("project")
    assert len(got) == len(one) > 0 and (got.seeds == 3).all()
    for r in got.itertuples():
        assert 0 <= r.gmean_min <= r.gmean_median <= r.gmean_max <= 1
        assert r.recall_gap_min <= one.loc[r.project].mean_recall_gap <= r.recall_gap_max
        assert r.scored == one.loc[r.project].scored


def test_saved_models_score_as_before(spark, sf001):
    s = Settings(start=100, step=97, n_updates=2, max_sample_size=100)
    got = spark_frame(backtests.backtest_model_replay(spark, sf001, s))
    assert set(got.backtest) == {"online", "effort"} and got.scored.sum() > 0
    assert (got.differing == 0).all() and got.max_difference.max() <= 1e-6


def test_training_rows_are_listed_by_many_tasks(spark, monkeypatch):
    monkeypatch.setattr(fo, "LISTED_IN_TASK", 5000)
    history = spark.range(1000).selectExpr(
        "id AS change_id", "'a' AS project", "id AS seq", "100 AS folds", "0 AS clean_from", "CAST(NULL AS INT) AS defect_from")
    rows = fo.training_rows(history.coalesce(1)).groupBy(F.spark_partition_id()).count().toPandas()["count"]
    assert rows.sum() == 100_000 and rows.max() < 20_000


def test_monthly_folds_carry_only_what_they_use(spark, sf001):
    _, rows = backtests._monthly_inputs(changes(spark, sf001))
    assert set(rows.columns) == {"project", "fold", "role", "change_id", "timestamp", "target", *FEATURES}
