"""Back-tests of logs in CSV files and over several waiting times."""

from dataclasses import replace

import pytest
from pyspark.sql import functions as F

from changerisk.config import DEFAULTS, NUMERIC_FEATURES
from changerisk.plans import backtests, history
from changerisk.sources.csv_exports import read_csv_lines

MONTH = 31 * 86400


def log_lines(names, months, blank=""):
    """Ten changes a month; the five defective ones add 100 lines each, the others one."""
    lines = [",".join(blank + n for n in names)]
    for month in range(months):
        for i in range(10):
            row = {"fix": "True" if i % 3 else "False", "timestamp": month * MONTH + 86400 + i, "containsbug": i % 2 == 1}
            row |= {f: 0 for f in NUMERIC_FEATURES} | {"la": 100 if i % 2 else 1, "author_tz": "x"}
            lines.append(",".join(str(row[n]) for n in names))
    return lines


def test_logs_in_csv_files_are_backtested_one_by_one(spark, tmp_path):
    names = ["fix", *NUMERIC_FEATURES, "containsbug", "timestamp"]
    files = {"a.csv": log_lines(names, 8), "b.csv": log_lines([*names[::-1], "author_tz"], 8, " ") + ["", "broken,line"],
             "short.csv": log_lines(names, 2), "empty.csv": [",".join(names)]}
    for name, lines in files.items():
        (tmp_path / name).write_text("\n".join(lines) + "\n")
    got = {r.file_name.rsplit("/", 1)[-1]: r for r in backtests.csv_effort_backtest(read_csv_lines(spark, str(tmp_path))).collect()}
    assert set(got) == {"a.csv", "b.csv", "short.csv"}
    for name in ("a.csv", "b.csv"):
        # a fold tests 20 changes; a defective one costs 50, a clean one 0.5, so 20% of the effort is 101
        changes, folds, evaluated, recall, precision, f1, pci, inspected, first = got[name][1:]
        assert (changes, folds, evaluated, inspected, first) == (80, 3, 3, 3, 1)
        assert (recall, precision, pci) == (0.3, 1, 0.15) and f1 == pytest.approx(6 / 13)
    assert tuple(got["short.csv"][1:4]) == (20, 0, 0) and set(got["short.csv"][4:]) == {None}


def test_waiting_times_give_what_single_runs_give(spark, sf001):
    s = replace(DEFAULTS, start=30, step=20)
    got = backtests.waiting_time_tuning(spark, sf001, s, (30, 137)).collect()
    best = {}
    for days in (30, 137):
        one = replace(s, waiting_days=days)
        outcome = {r.project: r for r in backtests.online_gnb_summary(spark, sf001, one).collect()}
        noise = history.fold_label_counts(spark, sf001, one).groupBy("project").agg(
            F.sum("mislabelled").alias("wrong"), F.sum("train_unknown").alias("unknown")).collect()
        rows = {r.project: r for r in got if r.waiting_days == days}
        assert noise and set(rows) == {r.project for r in noise}
        for r in noise:
            row, want = rows[r.project], outcome.get(r.project)
            assert (row.mislabelled, row.unlabelled, row.scored) == (r.wrong, r.unknown, want.scored if want else 0)
            assert row.mean_gmean == (pytest.approx(want.mean_gmean) if want else None)
            best.setdefault(r.project, []).append((-1 if row.mean_gmean is None else row.mean_gmean, -days))
    assert {(r.project, -r.waiting_days) for r in got if r.best} == {(p, max(runs)[1]) for p, runs in best.items()}
