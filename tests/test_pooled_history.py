"""Models of all other projects' history against lists of those projects' changes."""

from pathlib import Path

import numpy as np
import pandas as pd
import pytest
from pyspark.sql import functions as F

from changerisk.config import FEATURES, Settings
from changerisk.operators import folds as fo
from changerisk.operators import pooled
from changerisk.operators.pooled import others_moments
from changerisk.plans import backtests, history
from changerisk.plans.common import changes
from compare import spark_frame
from helpers import change_rows

SMALL = Settings(start=700, step=211)
WAIT = SMALL.waiting_seconds


@pytest.fixture(scope="module")
def current(spark, sf01):
    rows = changes(spark, sf01).toPandas()
    rows["fixed"] = np.where((rows.target == 1) & rows.daystofix.notna(), rows.timestamp + 86400.0 * rows.daystofix, np.inf)
    return rows


def known(rows, clock):
    """Rows with a label at the clock, and the label."""
    rows = rows.dropna(subset=FEATURES)
    rows = rows[rows.timestamp <= clock]
    label = np.where(rows.fixed <= clock, 1, np.where(rows.timestamp <= clock - WAIT, 0, -1))
    return rows[label >= 0], label[label >= 0]


def test_months_of_small_projects_are_scored_by_the_others(spark, sf01, current):
    sizes = current.groupby("project").size()
    start = int(sizes.sort_values().iloc[1])  # two projects are small
    got = spark_frame(backtests.cold_start_backtest(spark, sf01, Settings(start=start))).set_index("change_id")
    test = current[current.project.isin(sizes[sizes <= start].index)].dropna(subset=FEATURES)
    assert 0 < len(test) and set(got.index) == set(test.change_id)
    month = pd.to_datetime(test.timestamp, unit="s").dt.to_period("M").dt.start_time
    checked = 0
    for (project, start), rows in test.groupby(["project", month]):
        clock = int(start.timestamp())
        train, label = known(current[current.project != project], clock)
        mine = got.loc[rows.change_id]
        assert (mine.train_rows == len(train)).all()
        if len(set(label)) < 2:
            assert mine.probability.isna().all() if not len(train) else (mine.probability == label[0]).all()
            continue
        x = train[FEATURES].to_numpy(float)
        smooth, joint = 1e-9 * x.var(axis=0).max(), []
        for c in (0, 1):
            mean, var = x[label == c].mean(axis=0), x[label == c].var(axis=0) + smooth
            z = rows[FEATURES].to_numpy(float)
            joint.append(np.log((label == c).mean()) - 0.5 * (np.log(2 * np.pi * var) + (z - mean) ** 2 / var).sum(axis=1))
        want = 1 / (1 + np.exp(np.clip(joint[0] - joint[1], -700, 700)))
        assert np.allclose(mine.probability, want, atol=1e-6)
        checked += 1
    assert checked > 5
    scored = got[got.prediction.notna()]
    assert scored.gmean.notna().all() and got[got.prediction.isna()].gmean.isna().all()


def test_fold_models_hold_own_and_other_history(spark, sf01, current):
    got = spark_frame(history.cross_project_history(spark, sf01, SMALL))
    folds = fo.label_history(changes(spark, sf01), SMALL.start, SMALL.step, WAIT)[1].toPandas()
    assert set(zip(got.project, got.fold)) == set(zip(folds.project, folds.fold))
    for f in folds.sample(6, random_state=0).itertuples():
        mine = current[current.project == f.project].sort_values(["timestamp", "change_id"]).head(f.cut)
        own, own_label = known(mine, f.clock)
        other, other_label = known(current[current.project != f.project], f.clock)
        rows = pd.concat([own, other])[FEATURES].astype(float)
        label = np.concatenate([own_label, other_label])
        for c in set(label):
            model = got[(got.project == f.project) & (got.fold == f.fold) & (got.target == c)].set_index("feature").loc[FEATURES]
            assert (model.n == (label == c).sum()).all() and (model.own_n == (own_label == c).sum()).all()
            assert np.allclose(model["mean"], rows[label == c].mean(), rtol=1e-9, atol=1e-9)
            assert np.allclose(model.variance, rows[label == c].var(ddof=0), rtol=1e-6, atol=1e-9)


def test_a_change_moves_between_classes_at_the_second(spark):
    day = 86400
    rows = change_rows(spark, [
        {"change_id": 1, "project": "a", "timestamp": 0, "target": 1, "daystofix": 200.0, "la": 3.0},  # clean, then a defect
        {"change_id": 2, "project": "a", "timestamp": 10 * day, "target": 1, "daystofix": 1.0, "la": 5.0},
        {"change_id": 3, "project": "a", "timestamp": 0, "la": None},
        {"change_id": 4, "project": "b", "timestamp": 0, "la": 100.0},
    ])
    clocks = [11 * day - 1, 11 * day, WAIT - 1, WAIT, 200 * day - 1, 200 * day]
    got = others_moments(rows, spark.createDataFrame([(p, c) for c in clocks for p in "bz"], "project string, clock long"), WAIT)
    la = {(r["project"], r["clock"], r["target"]): (r["n"], r["mean"]) for r in got.where("feature = 'la'").collect()}
    b = {k[1:]: v for k, v in la.items() if k[0] == "b"}
    want = {(11 * day, 1): (1, 5.0), (WAIT - 1, 1): (1, 5.0), (WAIT, 1): (1, 5.0), (WAIT, 0): (1, 3.0),
                               (200 * day - 1, 1): (1, 5.0), (200 * day - 1, 0): (1, 3.0), (200 * day, 1): (2, 4.0)}
    assert b.keys() == want.keys() and all(b[k] == pytest.approx(want[k]) for k in want)
    assert la["z", WAIT, 0] == pytest.approx((2, 51.5))  # a project without changes learns from all


def test_no_copy_of_the_changes_is_kept(spark):
    def kept():
        return sum(f.stat().st_size for f in Path(spark.conf.get("spark.checkpoint.dir")).rglob("*") if f.is_file())

    rows = change_rows(spark, [{"change_id": i, "project": "ab"[i % 2], "timestamp": i, "la": float(i * i % 7919)} for i in range(5000)])
    before = kept()
    got = others_moments(rows, spark.createDataFrame([("a", WAIT + 999)], "project string, clock long"), WAIT)
    assert got.where("feature = 'la'").first()["n"] == 500
    assert kept() - before < 20_000


def test_own_changes_given_apart_and_many_clocks_give_the_same_models(spark, monkeypatch):
    rng = np.random.default_rng(5)
    day = 86400
    rows = change_rows(spark, [
        {"change_id": i, "project": "abc"[i % 3], "timestamp": int(rng.integers(0, 900 * day)), "target": int(rng.integers(0, 2)),
         "daystofix": float(rng.integers(0, 400)) if i % 5 else None, "la": float(rng.integers(0, 50)) if i % 7 else None}
        for i in range(400)])
    clocks = spark.createDataFrame([(p, int(c) * 50 * day) for p in "az" for c in range(-1, 25)], "project string, clock long")

    def models(**kw):
        got = others_moments(rows, clocks, WAIT, **kw).where("feature in ('la', 'ns')")
        return {tuple(r[:4]): pytest.approx(tuple(r[4:])) for r in got.select("project", "clock", "target", "feature", "n", "mean", "m2").collect()}

    few = models(own=rows.where("project = 'a'"))
    monkeypatch.setattr(pooled, "_FEW_CLOCKS", 0)
    many = models()
    assert len(few) > 50 and few.keys() == many.keys()
    assert all(few[k].expected == many[k] for k in few)


def test_only_small_projects_are_put_in_order(spark, monkeypatch):
    """Changes without a project or a time are left out, those without a size only count for the project."""
    rows = change_rows(spark, [{"change_id": i, "project": "small" if i % 10 == 0 else "large", "timestamp": i * 86400 * 9,
                                "target": i % 2, "daystofix": 3.0} for i in range(100)])
    odd = change_rows(spark, [{"change_id": 100, "timestamp": 5}, {"change_id": 101, "project": "small"},
                              {"change_id": 102, "project": "small", "timestamp": 9, "la": None}])
    odd = odd.withColumn("project", F.when(F.col("change_id") != 100, F.col("project"))).withColumn(
        "timestamp", F.when(F.col("change_id") != 101, F.col("timestamp")))
    ordered = []
    monkeypatch.setattr(backtests, "changes", lambda *a: rows.unionByName(odd))
    monkeypatch.setattr(fo, "sequenced", lambda df, f=fo.sequenced: ordered.append(f(df)) or ordered[-1])
    got = backtests.cold_start_backtest(spark, "", Settings(start=20)).collect()
    assert {r.change_id for r in got} == {i for i in range(0, 100, 10)}
    assert [sorted(r.change_id for r in df.collect()) for df in ordered] == [[*range(0, 100, 10), 102]]
