"""Reports and maintenance over stored summaries, on four hand-made rows."""

from __future__ import annotations

from datetime import datetime

from wavescan import schema as S
from wavescan.operators import reports, tables
from wavescan.operators.paths import resolve_paths


def row(file, csns, pocs, verdict, qualified, hour):
    return (
        csns, datetime(2025, 5, 2, hour), datetime(2025, 5, 2, hour, 30), qualified, ["dev0"], "P", ["51920"], pocs,
        ["F1"], ["R1"], ["A"], [2], [10.0], [10.0], [5.0], [15.0], [3], verdict, file,
    )


def stored(spark):
    rows = [
        row("f1", ["E1"], ["ICU"], "pass", 7_000_000, 1),
        row("f1", ["E1"], ["ICU"], "pass", 7_000_000, 1),
        row("f2", ["E1"], ["ICU", "OR"], "mean_crit_unmet", 0, 2),
        row("f3", ["E1", "E2"], ["ER"], "pass", 3_000_000, 3),
        row("f4", ["E3"], ["ICU"], "pass", 1_000_000, 4),
    ]
    return spark.createDataFrame(rows, S.SUMMARY_SCHEMA)


def cohort(spark, ids=("E1", "E2")):
    return spark.createDataFrame([(c,) for c in ids], "csn string")


def test_dedup_and_duplicates(spark):
    df = stored(spark)
    assert tables.deduplicate(df).count() == 4
    report = tables.dedup_report(df).collect()[0]
    assert (report.removed_rows, report.total_rows) == (1, 5)
    dups = tables.duplicate_rows(df).collect()
    assert [r.file for r in dups] == ["f1", "f1"]


def test_compare_runs_as_multisets(spark):
    df = stored(spark)
    assert tables.compare_runs(df, df).count() == 0
    diff = tables.compare_runs(df, tables.deduplicate(df)).collect()
    assert [(r.side, r.file) for r in diff] == [("first_only", "f1")]
    diff = tables.compare_runs(tables.deduplicate(df), df).collect()
    assert [(r.side, r.file) for r in diff] == [("second_only", "f1")]


def test_cohort_totals(spark):
    merged = tables.deduplicate(stored(spark))
    got = reports.cohort_totals(merged, cohort(spark)).collect()
    assert len(got) == 1
    r = got[0]
    assert (r.csn, r.files, r.total_qualified_us, r.rows, r.points_of_care) == (
        "E1", ["f1", "f2"], 7_000_000, 2, ["ICU", "ICU,OR"],
    )


def test_qualification_report_and_locations(spark):
    merged = tables.deduplicate(stored(spark))
    r = reports.qualification_report(merged).collect()[0]
    assert (r.passing_rows, r.total_rows, r.passing_csns) == (3, 4, 3)
    assert sorted(x.point_of_care for x in reports.qualifying_locations(merged).collect()) == ["ER", "ICU"]


def test_nth_file(spark):
    merged = tables.deduplicate(stored(spark))
    c = cohort(spark, ("E1",))
    assert [r.file for r in reports.nth_file(merged, c, 0).collect()] == ["f1"]
    assert [r.file for r in reports.nth_file(merged, c, -2).collect()] == ["f1"]
    assert reports.nth_file(merged, c, 2).count() == 0


def test_timeline_positions(spark):
    got = reports.encounter_timeline(stored(spark), cohort(spark, ("E1",))).collect()
    assert sorted((r.position, r.file) for r in got) == [(1, "f1"), (2, "f1"), (3, "f2")]


def test_unnest_channels(spark):
    got = tables.channel_rows(stored(spark)).collect()
    assert len(got) == 5 and got[0].position == 0 and got[0].channel_id == 2


def test_path_resolution(spark):
    base = stored(spark).limit(1).collect()[0]
    rows = [tuple(base[:-1]) + (f,) for f in ("a.parquet", "b.parquet", "y/b.parquet", "c.parquet")]
    summary = spark.createDataFrame(rows, S.SUMMARY_SCHEMA)
    listing = spark.createDataFrame([("/x/a.parquet",), ("/x/b.parquet",), ("/y/b.parquet",), ("/x/ab.parquet",)], "path string")
    got = {r.stored_file: (r.file, r.match_count) for r in resolve_paths(summary, listing).collect()}
    assert got == {
        "a.parquet": ("/x/a.parquet", 1),
        "b.parquet": ("b.parquet", 2),
        "y/b.parquet": ("/y/b.parquet", 1),
        "c.parquet": ("c.parquet", 0),
    }
