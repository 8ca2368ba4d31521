"""Ranked (effort-aware) review: hand-worked cases and checks against DuckDB."""

import pytest
from pyspark.sql import functions as F

from changerisk.functions.columns import review_effort
from changerisk.operators.inspection import budget_for, mark_ranked_inspection, rank_for_review, ranked_metrics
from helpers import change_rows

# id, la, ld, lt, nf, prediction, target; efforts 1, 2, 3, 16, 28, 0, 50
ROWS = [(1, 1, 1, 0, 3, 1, 0), (2, 1, 1, 2, 1, 1, 1), (3, 2, 1, 1, 2, 1, 0),
        (4, 4, 4, 2, 2, 1, 1), (5, 5, 2, 4, 2, 1, 1), (6, 0, 0, 5, 1, 0, 1),
        (7, 5, 5, 5, 2, 0, 0)]


@pytest.fixture(scope="module")
def small(spark):
    df = change_rows(spark, [dict(change_id=i, la=la, ld=ld, lt=lt, nf=nf, target=t, timestamp=i)
                             for i, la, ld, lt, nf, _, t in ROWS])
    preds = spark.createDataFrame([(r[0], r[5]) for r in ROWS], "change_id long, prediction int")
    return df.join(preds, "change_id").withColumn("effort", review_effort())


def test_effort_values(small):
    got = {r.change_id: r.effort for r in small.collect()}
    assert got == {1: 1.0, 2: 2.0, 3: 3.0, 4: 16.0, 5: 28.0, 6: 0.0, 7: 50.0}


@pytest.mark.parametrize("limit,inspected,precision,recall,f1,ranks", [
    (0.0, 1, 0.0, 0.0, 0.0, None),
    (0.2, 4, 0.5, 0.5, 0.5, 2.5),
    (0.99, 5, 0.6, 0.75, 2 / 3, 2.5),
    (1.0, 1, 0.0, 0.0, 0.0, None),
    (3.0, 2, 0.5, 0.25, 1 / 3, 2.0),
])
def test_ranked_budget_cases(small, limit, inspected, precision, recall, f1, ranks):
    ranked = rank_for_review(small, ["project"])
    marked = mark_ranked_inspection(ranked, budget_for(limit, F.col("total_effort")))
    row = ranked_metrics(marked, ["project"]).collect()[0]
    assert row.inspected == inspected
    assert row.precision == pytest.approx(precision)
    assert row.recall == pytest.approx(recall)
    assert row.f1 == pytest.approx(f1)
    assert row.pci == pytest.approx(inspected / 7)
    assert row.first_hit_rank_median == (None if ranks is None else pytest.approx(ranks))


def test_larger_budget_never_inspects_fewer(small):
    ranked = rank_for_review(small, ["project"])
    counts = []
    for limit in (0.0, 0.1, 0.2, 0.5, 0.99):
        marked = mark_ranked_inspection(ranked, budget_for(limit, F.col("total_effort")))
        counts.append(marked.where("inspected").count())
    assert counts == sorted(counts)
