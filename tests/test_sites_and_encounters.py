"""Site reports, whole stays and refreshed summaries on small rows made up here."""

from __future__ import annotations

from datetime import date

import pytest

from helpers import at, golden_rows, message, messages_df, replace
from wavescan import schema as S
from wavescan.operators import pressure, sites
from wavescan.operators.paths import backlog
from wavescan.operators.summary import scan_tables
from wavescan.operators.tables import refresh
from wavescan.sources.tables import as_summary


def test_acquisition_counts_rejected_and_qualifying_files(spark):
    bad = [replace([r], 0, file="/mnt/icu/x-w-2025-02-30.parquet", data="x")[0] for r in golden_rows()]
    m = messages_df(spark, [*golden_rows(), *bad])
    got = {r.month: tuple(r)[3:] for r in sites.acquisition_report(m, scan_tables(m)).collect()}
    # Channels 2 and 3 of P and the ECG channel: means 12.67 and 25 qualify, -0.5 does not.
    assert got == {date(2025, 5, 1): (1, 0, 1, 1, 7_000_000), None: (1, 1, 0, 0, 0)}


def test_survey_ranks_signals_within_a_facility(spark):
    m = messages_df(spark, [*golden_rows(), message("P", "7", None, 1, 2, "int", None)])
    got = {(r.wave_id, r.channel_id): tuple(r)[3:] for r in sites.signal_survey(m, scan_tables(m, ["P"]), ["P"]).collect()}
    assert got == {
        ("51920", "1"): (1, 0, 90.0, 90.0, 90.0, 3),
        ("51920", "2"): (1, 1, 15.0, 3.0, 30.0, 1),
        ("51920", "3"): (1, 1, 25.0, 25.0, 25.0, 1),
        ("7", None): (1, 0, None, None, None, 3),
    }


def _summary(spark, *rows):
    full = [tuple({"file": f, "wave_label": w, "qualified_us": q}.get(c) for c in S.SUMMARY_COLUMNS) for f, w, q in rows]
    return spark.createDataFrame(full, S.SUMMARY_SCHEMA)


def test_refresh_replaces_rescanned_pairs_only(spark):
    stored = _summary(spark, ("a", "P", 1), ("a", "P", 2), ("a", "Q", 3), ("b", "P", 4), ("b", "P", 4))
    later = _summary(spark, ("a", "P", 5), ("a", "P", 6), ("c", "P", 7))
    new = refresh(stored, later)
    want = [("a", "P", 5), ("a", "P", 6), ("a", "Q", 3), ("b", "P", 4), ("c", "P", 7)]
    assert sorted((r.file, r.wave_label, r.qualified_us) for r in new.collect()) == want
    assert refresh(new, later).exceptAll(new).isEmpty()


def test_first_scanner_layout_is_read(spark):
    stored = _summary(spark, ("a", "P", 1))
    old = stored.withColumnsRenamed({new: old for old, new in S.ORIGINAL_SUMMARY_NAMES.items()})
    assert "icp time" in old.columns and as_summary(old).collect() == stored.collect()


def test_raised_minutes_join_across_midnight_and_end_at_a_pause(spark):
    day = 24 * 60 * 60_000_000
    minute = 60_000_000
    given = [(day - minute, 25.0), (day, 30.0), (day + minute, 22.0), (day + 2 * minute, 23.0), (day + 4 * minute, 24.0), (day + 5 * minute, None)]
    rows = spark.createDataFrame([("E1", *r) for r in given] + [("E2", day, 40.0)], "csn string, minute long, icp_mean double")
    got = sorted((r.csn, r.start_minute.isoformat(), r.minutes, r.mean_pressure, r.peak_pressure, r.dose) for r in pressure.raised_episodes(rows).collect())
    assert got == [
        ("E1", "1970-01-01T23:59:00", 2, 27.5, 30.0, 11.0),
        ("E1", "1970-01-02T00:02:00", 1, 23.0, 23.0, 1.0),
        ("E1", "1970-01-02T00:04:00", 1, 24.0, 24.0, 2.0),
        ("E2", "1970-01-02T00:00:00", 1, 40.0, 40.0, 18.0),
    ]


def test_backlog_keeps_paths_that_stored_names_cannot_tell_apart(spark):
    listing = spark.createDataFrame([("/a/x-2025-05-02.parquet",), ("/b/x-2025-05-02.parquet",), ("/a/y.parquet",), ("/a/yy.parquet",), ("/a/yy.parquet",), (None,)], "path string")
    stored = spark.createDataFrame([("x-2025-05-02.parquet",), ("y.parquet",), ("y.parquet",), ("gone.parquet",), (None,)], "file string")
    got = sorted((r.path, r.status, str(r.file_date)) for r in backlog(stored, listing).collect())
    assert got == [("/a/x-2025-05-02.parquet", "ambiguous", "2025-05-02"), ("/a/yy.parquet", "unscanned", "None"), ("/b/x-2025-05-02.parquet", "ambiguous", "2025-05-02")]
    known = stored.union(spark.createDataFrame([("b/x-2025-05-02.parquet",)], "file string"))
    assert {r.path for r in backlog(known, listing).collect()} == {"/a/x-2025-05-02.parquet", "/a/yy.parquet"}
