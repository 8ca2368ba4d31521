"""Parsing of headed change-log exports, with lines damaged on purpose."""

from changerisk.config import NUMERIC_FEATURES
from changerisk.plans import ingest
from changerisk.sources.csv_exports import parse_change_csv, read_csv_lines

NUMBERS = ",".join(str(i) for i in range(len(NUMERIC_FEATURES)))
HEADER = f"fix,{','.join(NUMERIC_FEATURES)},containsbug,timestamp"
FILES = {
    "exports/a/my-app-001.csv": [HEADER, f"True,{NUMBERS},false,100", "", f" false , {NUMBERS} , TRUE , 200 ",
                                 f"maybe,{NUMBERS},True,300", "True,1,2", f"True,{NUMBERS},True,1.5", "   "],
    # other order, blanks before the names, an unknown column, and both optional ones
    "exports/b/lib-7.csv": [f"timestamp, author_tz, commit_hash, daystofix, containsbug, fix, {', '.join(NUMERIC_FEATURES)}",
                            f"1,+2,{'a' * 40},2.5e0,True,False,{NUMBERS}", f"2,+2,{'a' * 40},,False,False,{NUMBERS}",
                            f"3,+2,xyz,,False,False,{NUMBERS}", f"4,+2,{'a' * 40},n/a,True,False,{NUMBERS}",
                            f"5,+2,{'a' * 40},,True,False,{NUMBERS.replace('3', 'NaN', 1)}"],
}


def staged(spark):
    rows = [(f, i, line) for f, lines in FILES.items() for i, line in enumerate(lines, 1)]
    return spark.createDataFrame(rows + rows[:3], "file_name string, line_no int, line string")


def test_lines_are_parsed_by_header_name_or_set_aside(spark):
    rows, quarantine, counts = parse_change_csv(staged(spark))
    got = {(r.project, r.line_no): r for r in rows.collect()}
    assert set(got) == {("my-app", 2), ("my-app", 4), ("lib", 2), ("lib", 3)}
    first, second, third = got["my-app", 2], got["my-app", 4], got["lib", 2]
    assert (first.fix, first.target, first.timestamp, first.commit_hash, first.daystofix) == (1, 0, 100, None, None)
    assert (second.fix, second.target, second.timestamp) == (0, 1, 200)
    assert (third.fix, third.target, third.timestamp, third.daystofix) == (0, 1, 1, 2.5)
    assert got["lib", 3].daystofix is None
    for r in got.values():
        assert [r[c] for c in NUMERIC_FEATURES] == list(range(len(NUMERIC_FEATURES)))
    bad = {(r.file_name[-7:], r.line_no): (r.reason, r.line) for r in quarantine.collect()}
    a, b = FILES.values()
    assert bad == {("001.csv", 5): ("fix", a[4]), ("001.csv", 6): ("field_count", a[5]), ("001.csv", 7): ("timestamp", a[6]),
                   ("lib-7.csv"[-7:], 4): ("commit_hash", b[3]), ("lib-7.csv"[-7:], 5): ("daystofix", b[4]),
                   ("lib-7.csv"[-7:], 6): (NUMERIC_FEATURES[3], b[5])}
    assert {r.file_name: (r.valid, r.quarantined, r.skipped) for r in counts.collect()} == dict(
        zip(FILES, [(2, 3, 2), (2, 3, 0)]))


def test_each_line_is_split_once(spark):
    rows, _, _ = parse_change_csv(staged(spark))
    plan = rows._jdf.queryExecution().optimizedPlan().toString()
    assert plan.count("split(line") <= 2  # the header's names and the fields


def test_files_are_read_and_written(spark, tmp_path):
    for name, lines in FILES.items():
        path = tmp_path / name
        path.parent.mkdir(parents=True)
        path.write_text("\n".join(lines) + "\n")
    lines = read_csv_lines(spark, [f"{tmp_path}/exports/a", f"{tmp_path}/exports/b"])
    ingest.write_csv_ingest(lines, f"{tmp_path}/out")
    sizes = [spark.read.parquet(f"{tmp_path}/out/{t}").count() for t in ("changes", "quarantine", "counts")]
    assert sizes == [4, 6, 2]
