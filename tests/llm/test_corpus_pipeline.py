"""The corpus pipeline on small made-up rows: odd values, clashing columns, empty tables."""

import numpy as np
import pytest

import corpus_pipeline

WORDS = "the and of river stone light under over seven house green walks slowly maybe cloud".split()
SCHEMA = "doc_id long, text string, lang string, source string, shard int, copies string, size string, toxicity double"


def prose(seed, n=60):
    return " ".join(np.random.default_rng(seed).choice(WORDS, n))


@pytest.fixture(scope="module")
def tables(spark, tmp_path_factory):
    folder = str(tmp_path_factory.mktemp("tables"))
    rest = ("kept", "kept", 7.0)
    rows = [(i, prose(i) + (" blargface snotwit" if i % 5 == 0 else ""), "en", "ab"[i % 2], 3, *rest) for i in range(60)]
    rows += [(100, prose(1), "en", "a", 3, *rest), (101, None, None, None, None, *rest), (102, "", "en", "a", 3, *rest),
             (103, prose(900), "en", None, 3, *rest), (None, prose(77), "en", "b", 3, *rest), rows[7]]
    spark.createDataFrame(rows, SCHEMA).write.parquet(f"{folder}/documents.parquet")
    labels = [(i, int(i % 5 == 0)) for i in range(60)] + [(1, None), (None, 1)]
    spark.createDataFrame(labels, "doc_id long, toxic int").write.parquet(f"{folder}/labels.parquet")
    spark.createDataFrame([(1, prose(900)), (2, None)], "item_id long, text string").write.parquet(f"{folder}/benchmark.parquet")
    return folder


def test_every_stage_decides_and_keeps_the_columns(spark, tables, tmp_path):
    docs, ids = spark.read.parquet(f"{tables}/documents.parquet"), {}
    columns = docs.columns
    for name, stage in corpus_pipeline.STAGES:
        stage(spark, docs, tables).write.parquet(f"{tmp_path}/{name}")
        docs = spark.read.parquet(f"{tmp_path}/{name}")
        ids[name] = [r.doc_id for r in docs.select("doc_id").collect()]
        if name != "shards":
            assert docs.columns == columns
    clean = {i for i in range(60) if i % 5}
    assert set(ids["toxicity"]) == clean | {100, 101, 102, 103, None}
    assert set(ids["near_duplicates"]) == (clean | {101, 103, None}) and len(ids["near_duplicates"]) == len(clean) + 3
    assert set(ids["decontamination"]) == clean | {101, None}
    assert set(ids["mix"]) <= set(ids["decontamination"]) and len(ids["mix"]) > len(ids["decontamination"])
    assert sorted(map(str, ids["shards"])) == sorted(map(str, ids["mix"]))


def test_empty_tables_pass_through(spark, tables, tmp_path):
    for name in ("documents", "labels", "benchmark"):
        spark.read.parquet(f"{tables}/{name}.parquet").limit(0).write.parquet(f"{tmp_path}/{name}.parquet")
    assert corpus_pipeline.run(spark, str(tmp_path)).count() == 0
