"""Prediction-file audit, class recalls and faded recalls."""

import numpy as np
import pandas as pd
import pytest
from changerisk.plans import audit
from compare import duckdb_frame, frames_equal, spark_frame

# target, prediction, la, ld, loc (a made-up prediction file)
LINES = [(0, 1, 1, 1, 2), (1, 1, 1, 1, 2), (0, 1, 2, 1, 3), (1, 1, 4, 4, 8),
         (1, 1, 5, 2, 7), (1, 0, 0, 0, 0), (0, 0, 5, 5, 10)]


@pytest.fixture(scope="module")
def audit_dir(spark, tmp_path_factory):
    d = tmp_path_factory.mktemp("audit")
    pdf = pd.DataFrame(
        [("f.csv", i + 1, t, p, float(la), float(ld), float(loc))
         for i, (t, p, la, ld, loc) in enumerate(LINES)],
        columns=["file_name", "line_no", "target", "prediction", "la", "ld", "loc"],
    ).astype({"line_no": "int32", "target": "int32", "prediction": "int32"})
    pdf.to_parquet(d / "audit_predictions.parquet")
    return str(d)


def test_hand_worked_audit(spark, audit_dir):
    row = audit.prediction_audit(spark, audit_dir).collect()[0]
    assert row.accuracy == pytest.approx(4 / 7)
    assert row.recall_clean == pytest.approx(1 / 3)
    assert row.recall_defect == pytest.approx(3 / 4)
    assert row.budget == pytest.approx(31.68)
    assert row.inspected == 7 and row.ifa == 1
    assert row.precision == pytest.approx(3 / 7) and row.f1 == pytest.approx(6 / 11)


def test_hand_worked_curve(spark, audit_dir):
    rows = {r.limit: r for r in audit.audit_effort_curve(spark, audit_dir).collect()}
    r = rows[0.2]
    assert r.budget == pytest.approx(6.4) and r.inspected == 3
    assert r.precision == pytest.approx(1 / 3) and r.recall == pytest.approx(1 / 4)
    assert r.f1 == pytest.approx(2 / 7) and r.ifa == 1


def test_prequential_matches_sequential_loop(spark, odd):
    got = spark_frame(audit.prequential_recalls(spark, odd))
    rows = []
    for f, g in pd.read_parquet(f"{odd}/audit_predictions.parquet").sort_values(
            ["file_name", "line_no"]).groupby("file_name"):
        n = np.zeros(2)
        h = np.zeros(2)
        for r in g.itertuples():
            c = int(r.target)
            n[c] = 1 + 0.99 * n[c]
            h[c] = int(r.prediction == c) + 0.99 * h[c]
            rr = h / (n + 1e-12)
            rows.append((f, r.line_no, r.target, r.prediction, rr[0], rr[1],
                         abs(rr[0] - rr[1]), np.sqrt(rr[0] * rr[1])))
    want = pd.DataFrame(rows, columns=list(got.columns))
    frames_equal(got, want, ["file_name", "line_no"], rel=1e-9, abs_=1e-12)


@pytest.mark.parametrize("job,key", [("prediction_audit", ["file_name"]),
                                     ("audit_inspection_rows", ["file_name", "line_no"]),
                                     ("class_recalls", ["file_name"])])
def test_audit_jobs_match_sql(spark, sf01, job, key):
    got = spark_frame(getattr(audit, job)(spark, sf01))
    frames_equal(got, duckdb_frame(sf01, getattr(audit, f"{job.upper()}_SQL")), key)


def test_ranked_order_and_summary_run(spark, sf001):
    assert audit.audit_ranked_order(spark, sf001).count() > 0
    s = audit.prequential_summary(spark, sf001).toPandas()
    assert (s.mean_gmean.between(0, 1)).all()
