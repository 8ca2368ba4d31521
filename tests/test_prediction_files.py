"""Prediction CSV files, including ones that many tasks read in splits."""

import numpy as np

from changerisk.plans import audit
from changerisk.sources.csv_exports import read_csv_lines
from changerisk.sources.prediction_files import parse_predictions, read_predictions
from compare import frames_equal, spark_frame


def test_lines_keep_their_place_across_splits(spark, tmp_path):
    lines = [f"{i}," + "x" * (i % 37) for i in range(5000)]
    (tmp_path / "one.csv").write_text("\n".join(lines))
    (tmp_path / "two.csv").write_text("\r\n".join(lines[:9]) + "\r\n")
    spark.conf.set("spark.sql.files.maxPartitionBytes", 10_000)
    spark.conf.set("spark.sql.files.openCostInBytes", 10)
    try:
        read = read_csv_lines(spark, str(tmp_path))
        assert read.count() == 5009 and spark.read.text(str(tmp_path)).rdd.getNumPartitions() > 5
        got = read.toPandas().sort_values("line_no")
    finally:
        spark.conf.unset("spark.sql.files.maxPartitionBytes")
        spark.conf.unset("spark.sql.files.openCostInBytes")
    for name, want in (("one.csv", lines), ("two.csv", lines[:9])):
        mine = got[got.file_name.str.endswith(name)]
        assert mine.line.tolist() == want and mine.line_no.tolist() == list(range(1, len(want) + 1))


def test_a_file_gives_the_report_of_its_rows(spark, tmp_path):
    rng = np.random.default_rng(2)
    rows = [("f.csv", i, int(rng.integers(0, 2)), int(rng.integers(0, 2)), float(rng.integers(0, 99)), 1 / 3,
             None if i % 5 == 0 else float(i)) for i in range(1, 400)]
    text = [" loc , note,ld,prediction, target,la"]
    text += [f"{'' if loc is None else loc},x, {ld!r} ,{p},{t}.0,{la!r}" for _, _, t, p, la, ld, loc in rows]
    folder = tmp_path / "file_name=f.csv"
    folder.mkdir()
    (folder / "part.csv").write_text("\n".join(text) + "\n\n")
    table = spark.createDataFrame(rows, "file_name string, line_no int, target int, prediction int, la double, ld double, loc double")
    got = read_predictions(spark, str(tmp_path))
    frames_equal(spark_frame(got), spark_frame(table), ["file_name", "line_no"])
    frames_equal(spark_frame(audit.report_files(got)), spark_frame(audit.report_files(table)), ["file_name"])


def test_lines_that_are_no_predictions_are_set_aside(spark):
    lines = ["target,prediction,la,ld", "1,0,2,3", "", "2,0,1,1", "1,,1,1", "0,1,NaN,1", "0,1", "0,1,4,5,6"]
    frame = spark.createDataFrame([("a", i, x) for i, x in enumerate(lines, 1)] + [("no header", 2, "1,1,1,1")],
                                  "file_name string, line_no int, line string")
    rows, rejected = parse_predictions(frame)
    assert sorted((r.line_no, r.target, r.prediction, r.la, r.ld, r.loc) for r in rows.collect()) == [
        (1, 1, 0, 2.0, 3.0, None), (7, 0, 1, 4.0, 5.0, None)]
    assert sorted((r.file_name, r.line_no) for r in rejected.collect()) == [
        ("a", 4), ("a", 5), ("a", 6), ("a", 7), ("no header", 2)]
