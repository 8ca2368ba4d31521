"""Values of the samplers, fold tables, models and writers against hand-worked rows and brute force."""

import itertools

import numpy as np
import pandas as pd
import pytest
from pyspark.sql import functions as F

from changerisk.config import DEFAULTS, FEATURES, Settings
from changerisk.functions.columns import  nan_to_null, parse_flag
from changerisk.operators import gnb
from changerisk.operators import folds as fo
from changerisk.operators import sampling as sa
from changerisk.plans import audit, backtests, history, ingest, samples
from changerisk.plans.common import changes
from compare import frames_equal, spark_frame
from helpers import change_rows

WAIT = DEFAULTS.waiting_seconds


@pytest.fixture(scope="module")
def current(spark, sf001):
    return changes(spark, sf001).toPandas()


# --- columns ---

def test_flags_and_missing_numbers(spark):
    texts = ["True", " True", "TRUE", "t", "1", "False", "false ", "f", "0", "yes", "", None]
    rows = spark.createDataFrame([(x, v) for x, v in zip(texts, [1.5, float("nan"), None] * 4)], "x string, v double")
    got = rows.select(parse_flag("x"), nan_to_null("v")).collect()
    assert [r[0] for r in got] == [1, 1, 1, 1, 1, 0, 0, 0, 0, None, None, None]
    assert [r[1] for r in got] == [1.5, None, None] * 4


def test_an_even_chance_is_flagged_but_not_likelier(spark):
    rows = change_rows(spark, [{"change_id": i, "target": i % 2, "la": float(i // 2)} for i in range(8)])
    scored = gnb.score(rows, gnb.fit(rows, ["project"]), ["project"]).collect()
    assert {(r.probability, r.prediction, r.likelier) for r in scored} == {(0.5, 1, 0)}


# --- labels, folds and profiles ---

def test_training_set_holds_known_labels(spark, sf001, current):
    got = history.training_set(spark, sf001).toPandas().set_index("change_id")
    clock = current.groupby("project").timestamp.transform("max")
    fixed = np.where(current.target == 1, current.timestamp + 86400 * current.daystofix, np.nan)
    label = np.where(fixed <= clock, 1, np.where(current.timestamp <= clock - WAIT, 0, -1))
    want = pd.Series(label, current.change_id)[lambda x: x >= 0]
    assert got.target.to_dict() == want.to_dict()


def test_months_without_changes_keep_their_place(spark):
    days = {1: "2024-01-31", 2: "2024-02-01", 3: "2024-02-29", 4: "2024-05-05", 5: "2024-06-30", 6: "2024-07-01", 7: "2024-08-01"}
    rows = change_rows(spark, [{"change_id": i, "timestamp": int(pd.Timestamp(d).timestamp()), "target": int(i in (2, 5))}
                               for i, d in days.items()])
    groups = fo.monthly_groups(rows)
    assert [(r.month_index, r.month.month, r.rows, r.defects) for r in groups.orderBy("month").collect()] == [
        (0, 1, 1, 0), (1, 2, 2, 1), (2, 3, 0, 0), (3, 4, 0, 0), (4, 5, 1, 0), (5, 6, 1, 1), (6, 7, 1, 0), (7, 8, 1, 0)]
    folds = {r.fold: r for r in fo.monthly_fold_table(groups).collect()}
    assert {f: (r.train_month.month, r.test_month.month, r.train_rows, r.test_rows, r.status) for f, r in folds.items()} == {
        4: (1, 5, 3, 2, "ok"), 5: (2, 6, 2, 2, "ok"), 6: (3, 7, 0, 2, "empty")}
    roles = {(r.fold, r.role, r.change_id) for r in fo.monthly_fold_rows(rows).collect()}
    assert roles == {(4, "train", 1), (4, "train", 2), (4, "train", 3), (4, "test", 4), (4, "test", 5),
                     (5, "train", 2), (5, "train", 3), (5, "test", 5), (5, "test", 6), (6, "test", 6), (6, "test", 7)}


def test_profile_and_recent_tail(spark, sf001, current):
    profile = history.dataset_profile(spark, sf001).toPandas().set_index("project")
    for project, rows in current.groupby("project"):
        month = pd.to_datetime(rows.timestamp, unit="s").dt.to_period("M")
        got = profile.loc[project]
        assert (got["rows"], got.defects, got.clean) == (len(rows), (rows.target == 1).sum(), (rows.target == 0).sum())
        assert got.months == month.max().ordinal - month.min().ordinal + 1
        assert (got.first_timestamp, got.last_timestamp) == (rows.timestamp.min(), rows.timestamp.max())
        assert got.missing_features == rows[FEATURES].isna().any(axis=1).sum()
    s = Settings(start=60, step=17, tail_size=30)
    tail = history.recent_tail(spark, sf001, s).toPandas()
    want = []
    for project, rows in current.sort_values(["timestamp", "change_id"]).groupby("project"):
        for fold, cut in enumerate(range(s.start, len(rows), s.step)):
            want += [(project, fold, c, cut - 30 + i) for i, c in enumerate(rows.change_id.iloc[cut - 30:cut])]
    assert want and sorted(map(tuple, tail.values.tolist())) == sorted(want)


def test_prequential_summary_is_the_mean_over_lines(spark, sf001):
    lines = audit.prequential_recalls(spark, sf001).toPandas().groupby("file_name")
    got = audit.prequential_summary(spark, sf001).toPandas().set_index("file_name").sort_index()
    assert (got["rows"] == lines.size()).all()
    assert np.allclose(got.mean_recall_gap, lines.recall_gap.mean()) and np.allclose(got.mean_gmean, lines.gmean.mean())


# --- samples ---

@pytest.fixture(scope="module")
def skewed(spark):
    """300 clean changes and 20 defects in one project, only clean ones in another."""
    rows = [{"change_id": i, "target": int(i < 20)} for i in range(320)] + [
        {"change_id": 1000 + i, "project": "clean"} for i in range(5)]
    return change_rows(spark, rows)


def near(count, draws, share):
    return abs(count - draws * share) <= 5 * np.sqrt(draws * share * (1 - share))


def test_class_quotas_ignore_class_sizes(spark, sf001):
    got = samples.class_quotas(spark, sf001).toPandas().pivot(index="project", columns="target", values="draws")
    assert (got.sum(axis=1) == 2052).all() and all(near(n, 2052, 0.75) for n in got[1])
    assert got[1].nunique() > 1  # every project draws for itself


def test_samples_with_replacement_are_uniform_within_classes(skewed):
    drawn = sa.stratified_sample(skewed, ["project"], 500, 3).toPandas()
    sizes = drawn.groupby(["project", "target"]).size()
    assert sizes.to_dict() == {("p", 0): 500, ("p", 1): 500, ("clean", 0): 500}
    assert (drawn[drawn.project == "p"].target == (drawn[drawn.project == "p"].change_id < 20)).all()
    counts = drawn[(drawn.project == "p") & (drawn.target == 1)].change_id.value_counts()
    assert len(counts) == 20 and all(near(n, 500, 1 / 20) for n in counts)
    again = sa.stratified_sample(skewed.repartition(5), ["project"], 500, 3).toPandas()
    frames_equal(again[["project", "target", "draw", "change_id"]], drawn[["project", "target", "draw", "change_id"]],
                 ["project", "target", "draw"])

    weighted = sa.weighted_resample(skewed, ["project"], 2052, (1.0, 3.0), 3).toPandas()
    mine = weighted[weighted.project == "p"]
    assert len(mine) == 2052 and near((mine.target == 1).sum(), 2052, 0.75)
    other = weighted[weighted.project == "clean"]
    assert near(len(other), 2052, 0.25) and set(other.change_id) == set(range(1000, 1005))  # draws of defects are lost

    kept = sa.undersample(skewed, ["project"], 3).toPandas()
    kept = kept[kept.project == "p"]
    assert set(range(20)) <= set(kept.change_id) and len(kept) == 40 and kept.change_id.is_unique


# --- models ---


def test_a_fold_of_the_effort_backtest_by_hand(spark, sf01):
    table, rows, train = backtests._effort_inputs(spark, sf01, DEFAULTS)
    out, _, model = backtests._monthly_evaluation(table, rows, train, DEFAULTS)
    out, model = out.toPandas(), model.toPandas().set_index(["project", "fold"])
    test = rows.where("role = 'test'").toPandas()
    checked = 0
    for r in out[(out.status == "ok") & (out.inspected > 1)].head(5).itertuples():
        group = test[(test.project == r.project) & (test.fold == r.fold)].copy()
        m = model.loc[r.project, r.fold]
        size = (group["lt"] * group["nf"]).where(lambda s: s != 0, 1.0)
        group["effort"] = (group.la + group.ld) * size / 2
        group["flag"] = group[FEATURES].to_numpy(float) @ np.array(m.coefficients) + m.intercept > 0
        group = group.dropna(subset=["effort"]).sort_values(  # without a feature a change isn't flagged
            ["flag", "effort", "timestamp", "change_id"], ascending=[False, True, True, True])
        before = group.effort.cumsum() - group.effort
        inspected = group.flag & ((before < 0.2 * group.effort.sum()) | (np.arange(len(group)) == 0))
        hits = (inspected & (group.target == 1)).sum()
        assert r.changes == len(group) and r.inspected == inspected.sum() and r.precision == pytest.approx(hits / inspected.sum())
        assert r.recall == pytest.approx(hits / max((group.target == 1).sum(), 1)) and r.pci == pytest.approx(inspected.mean())
        checked += 1
    assert checked


# --- writers and merges ---


@pytest.mark.parametrize("name,merge,batch,at", [
    ("commits", ingest.merge_deliveries, ingest.ingest_change_log, "ingested_at"),
    ("fix_events", ingest.merge_fix_events, ingest.ingest_fix_events, "received_at")])
def test_merging_batches_in_any_order_gives_the_current_table(spark, sf001, tmp_path, name, merge, batch, at):
    feed = spark.read.parquet(f"{sf001}/{name}.parquet")
    parts = [feed.where(F.pmod(F.unix_micros(at), F.lit(3)) == i) for i in range(3)]
    want = spark_frame(batch(spark, sf001))
    for order in itertools.islice(itertools.permutations(range(3)), 0, 6, 3):
        table = f"{tmp_path}/{order[0]}"
        for i in order:
            merge(spark, table, parts[i])
        # a version that was never finished isn't read
        (tmp_path / str(order[0]) / "v=99").mkdir()
        frames_equal(spark_frame(ingest.read_current(spark, table).select(*want.columns)), want, ["change_id"])
