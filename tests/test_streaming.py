"""Streaming jobs over several micro-batches give what the batch jobs give at once."""

import datetime

import numpy as np
import pytest
from pyspark.sql import functions as F

from changerisk.plans import audit, ingest
from changerisk.streaming import audit as stream_audit
from changerisk.streaming import changes, common, csv_ingest, effort, labels, retrain
from compare import frames_equal, spark_frame

TABLES = {"commits": "change_id", "fix_events": "fix_id", "audit_predictions": "line_no",
          "change_csv_lines": "line_no"}


@pytest.fixture(scope="module")
def feed(spark, tmp_path_factory):
    """The smallest tables in three files each, rows dealt at random, so that many come late."""
    import os

    root = os.environ.get("TEST_DATA_DIR")
    if not root:
        pytest.skip("TEST_DATA_DIR is not set")
    folder = str(tmp_path_factory.mktemp("feed"))
    for name, key in TABLES.items():
        rows = spark.read.parquet(f"{root}/sf0.001/{name}.parquet")
        if name == "commits":  # one change moves to another project with its last delivery
            last = rows.orderBy(F.desc("ingested_at"), "change_id").limit(1)
            moved = last.withColumn("project", F.lit("moved")).withColumn(
                "ingested_at", F.col("ingested_at") + F.expr("interval 1 day"))
            rows = rows.unionByName(moved)
        rows.repartition(3, F.hash(key, F.rand(1))).write.parquet(f"{folder}/{name}.parquet")
    return folder


@pytest.mark.parametrize("stream,batch,key", [
    (csv_ingest.stream_csv_ingest, ingest.ingest_csv_exports, ["file_name", "line_no"]),
    (changes.stream_change_upsert, ingest.ingest_change_log, ["change_id"]),
    (changes.stream_fix_events, ingest.ingest_fix_events, ["change_id"]),
    (stream_audit.stream_prediction_audit, audit.prediction_audit, ["file_name"]),
    (stream_audit.stream_prequential, audit.prequential_recalls, ["file_name", "line_no"]),
])
def test_stream_equals_batch(spark, feed, stream, batch, key):
    want = batch(spark, feed)
    got = stream(spark, feed, max_files=1)
    frames_equal(spark_frame(got.select(*want.columns)), spark_frame(want), key)


@pytest.fixture(scope="module")
def odd_feed(spark, feed, tmp_path_factory):
    """Rows that come twice and rows without a key, time, project or size, made up for the tests."""
    folder = str(tmp_path_factory.mktemp("odd-feed"))
    for name, columns in {"commits": ["change_id", "project", "timestamp", "la", "containsbug"],
                          "fix_events": ["change_id", "project", "fixed_at", "fix_id"]}.items():
        rows = spark.read.parquet(f"{feed}/{name}.parquet")
        rows = rows.select(*[F.when(F.xxhash64(F.lit(c), TABLES[name]) % 9 != 0, F.col(c)).alias(c) if c in columns else c
                             for c in rows.columns])
        rows.union(rows.where("change_id % 3 = 0")).repartition(4).write.parquet(f"{folder}/{name}.parquet")
    return folder


@pytest.mark.parametrize("stream,batch", [
    (changes.stream_change_upsert, ingest.ingest_change_log),
    (changes.stream_fix_events, ingest.ingest_fix_events),
])
def test_streams_keep_odd_rows_and_store_updates_as_they_come(spark, odd_feed, monkeypatch, stream, batch):
    frame, plans = type(spark.range(1)), []

    def checkpoint(df, *args, f=frame.checkpoint, **kw):
        plans.append(df._jdf.queryExecution().executedPlan().toString())
        return f(df, *args, **kw)

    def rows(df):
        return sorted(str([round(v, 9) if isinstance(v, float) else v for v in r]) for r in df.collect())

    want = batch(spark, odd_feed)
    with monkeypatch.context() as m:
        m.setattr(frame, "checkpoint", checkpoint)
        got = stream(spark, odd_feed)
    assert rows(got.select(*want.columns)) == rows(want)
    # the updates hold each change once, so they needn't be sent around to find repeats
    assert plans and not any("Exchange" in p for p in plans)


@pytest.mark.parametrize("stream", [changes.stream_change_upsert, changes.stream_fix_events])
def test_a_batch_writes_one_file_for_each_small_bucket(spark, odd_feed, tmp_path, stream):
    stream(spark, odd_feed, f"{tmp_path}/w")
    folders = [f.parent for f in (tmp_path / "w/table/data").rglob("*.parquet")]
    assert len(folders) == len(set(folders)) > 40


def test_monthly_metrics_keep_only_the_columns_they_need(spark, feed, tmp_path):
    effort.stream_effort_evaluation(spark, feed, f"{tmp_path}/w", max_files=2)
    by_change, by_group = (common.read_buckets(spark, f"{tmp_path}/w/{t}") for t in ("by_change", "by_group"))
    assert set(by_change.columns) == {"change_id", "project", "month", common.BUCKET}
    assert set(by_group.columns) == {*effort.REVIEWED_COLUMNS, "month", common.BUCKET}


def test_stream_labels_match_brute_force(spark, feed, tmp_path):
    got = {r.change_id: r for r in labels.stream_labels(spark, feed, f"{tmp_path}/w", max_files=1).collect()}
    commits = sorted(spark.read.parquet(f"{feed}/commits.parquet").collect(), key=lambda r: r.ingested_at)
    fixed, clock, home = {}, {}, {}
    for r in commits:
        clock[r.project] = max(clock.get(r.project, r.timestamp), r.timestamp)
        home[r.change_id] = r
    for r in spark.read.parquet(f"{feed}/fix_events.parquet").collect():
        fixed[r.change_id] = min(fixed.get(r.change_id, r.fixed_at), r.fixed_at)
    assert set(got) == set(home)
    for change, r in home.items():
        now = clock[r.project]
        want = 1 if fixed.get(change, now + 1) <= now else 0 if r.timestamp <= now - 137 * 86400 else None
        assert (got[change].project, got[change].label) == (r.project, want)
    # a restart finds nothing new and changes nothing
    again = labels.stream_labels(spark, feed, f"{tmp_path}/w", max_files=1)
    assert {r.change_id: r for r in again.collect()} == got


COMMIT = "kind string, change_id long, project string, timestamp long, fixed_at long, ingested_at timestamp"


def test_a_fix_stays_with_a_change_that_moves_and_a_stopped_batch_leaves_no_trace(spark, tmp_path, monkeypatch):
    day, year = 86400, 365 * 86400

    def at(n):
        return datetime.datetime(2024, 1, n)

    batches = [
        [("fix", 3, "a", None, 5 * day, at(1)), ("commit", 1, "a", 0, None, at(1)), ("commit", 2, "a", 0, None, at(1))],
        [("commit", 9, "a", year, None, at(2)), ("fix", 1, "a", None, 2 * day, at(2))],
        [("commit", 1, "b", 0, None, at(3)), ("commit", 8, "b", year, None, at(3)), ("commit", 3, "b", 0, None, at(3))],
        [("fix", 2, "a", None, 3 * day, at(4))],
    ]
    frames = [spark.createDataFrame(b, COMMIT) for b in batches]

    def final(order, work, stop_in=()):
        for i, k in enumerate(order):
            if i in stop_in:  # between writing the files and switching to them
                with monkeypatch.context() as m:
                    m.setattr(common, "_places", lambda *a, f=common._places: (_ for _ in ()).throw(OSError("stopped")) if len(a) == 3 and f"{work}/clocks" in a else f(*a))
                    with pytest.raises(OSError):
                        labels.label_batch(spark, frames[k], i, work, 137 * day)
            labels.label_batch(spark, frames[k], i, work, 137 * day)
        return sorted((r.change_id, r.project, r.fixed_at, r.label) for r in labels.current_labels(spark, work, 137 * day).collect())

    want = [(1, "b", 2 * day, 1), (2, "a", 3 * day, 1), (3, "b", 5 * day, 1), (8, "b", None, None), (9, "a", None, None)]
    assert final([0, 1, 2, 3], f"{tmp_path}/a") == want
    corrected = spark.read.parquet(f"{tmp_path}/a/corrections").collect()
    assert {(r.batch_id, r.change_id) for r in corrected} == {(3, 2)}
    assert final([3, 2, 1, 0], f"{tmp_path}/b", stop_in=(1, 2)) == want


def test_tables_in_buckets_show_whole_batches_only(spark, tmp_path):
    table = f"{tmp_path}/t"

    def rows(*pairs):
        return spark.createDataFrame(pairs, "k long, v string")

    def now(before=None):
        return sorted((r.k, r.v) for r in common.read_buckets(spark, table, before).collect())

    common.upsert_by_key(spark, rows((1, "a"), (2, "a")), table, ["k"], 0, buckets=4)
    common.upsert_by_key(spark, rows((2, "b"), (3, "b")), table, ["k"], 1, buckets=4)
    assert now() == [(1, "a"), (2, "b"), (3, "b")] and now(before=1) == [(1, "a"), (2, "a")]
    common.upsert_by_key(spark, rows((2, "c")), table, ["k"], 1, buckets=4)  # the same batch again
    assert now() == [(1, "a"), (2, "c")]


def test_late_lines_change_only_what_follows_them(spark, tmp_path):
    rng = np.random.default_rng(0)
    lines = [(f, i, int(t), int(p)) for f in "ab" for i, (t, p) in enumerate(rng.integers(0, 2, (60, 2)), 1)]
    frame = spark.createDataFrame(lines, "file_name string, line_no int, target int, prediction int")
    want = sorted(map(tuple, audit.file_faded_recalls(frame).collect()))
    parts = [frame.where("line_no % 2 = 0 or line_no > 40"), frame.where("file_name = 'a' and line_no = 31"),
             frame.where("line_no % 2 = 1 and line_no < 41")]
    for i, part in enumerate(parts):
        stream_audit.prequential_batch(spark, part, i, f"{tmp_path}/out")
    got = common.read_buckets(spark, f"{tmp_path}/out").select(*audit.file_faded_recalls(frame).columns).collect()
    assert np.allclose([r[2:] for r in sorted(map(tuple, got))], [r[2:] for r in want])


def test_scores_come_from_earlier_deliveries_only(spark, feed, tmp_path):
    got = spark_frame(retrain.stream_score_retrain(spark, feed, f"{tmp_path}/all", periods=3))
    again = spark_frame(retrain.stream_score_retrain(spark, feed, f"{tmp_path}/all", periods=3))
    frames_equal(again, got, ["change_id", "batch_id"])  # a second run delivers nothing again
    first = got[got.batch_id == 0]
    assert first.probability.isna().all() and got.probability.notna().any()
    # without the last period, the scores of the others stay as they are
    commits = spark.read.parquet(f"{feed}/commits.parquet")
    cut = commits.select(F.percentile_approx("ingested_at", 2 / 3, 10000)).first()[0]
    for name, at in (("commits", "ingested_at"), ("fix_events", "received_at")):
        spark.read.parquet(f"{feed}/{name}.parquet").where(F.col(at) <= cut).write.parquet(f"{tmp_path}/cut/{name}.parquet")
    part = spark_frame(retrain.stream_score_retrain(spark, f"{tmp_path}/cut", f"{tmp_path}/part", periods=2))
    both = got.merge(part, on=["change_id", "batch_id"], suffixes=("", "_part"))
    same = both[both.batch_id == 1]
    assert len(same) and (same.probability - same.probability_part).abs().fillna(0).max() < 1e-9
