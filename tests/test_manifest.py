"""Catalogue selection, dating, remapping, CSV round trip and reconciliation."""

from __future__ import annotations

import datetime as dt
import uuid

from wavescan import schema as S
from wavescan.operators import manifest as man
from wavescan.plans.storage import shared_root
from wavescan.sources.manifest import read_manifest, write_manifest

ROWS = [
    ("P", 5, r"Z:\icu\a-w-2025-05-02.parquet"),
    ("ECG", 1, r"Z:\icu\a-w-2025-05-02.parquet"),
    ("P", 1, r"Z:\icu\b-w-2025-05-01.parquet"),
    ("P", 1, r"Z:\icu\c-w-2025-6-3.parquet"),
    ("P", 1, r"Z:\icu\d-w-2025-05-02-copy.parquet"),
    ("P", 1, r"Z:\icu\e-w-2025-06-31.parquet"),
    ("P", 1, r"Z:\parquet\f-w-2025-05-03.parquet"),
    ("P", 1, r"Z:\Z:\g-w-2025-05-04.parquet"),
]


def manifest(spark, rows=ROWS):
    return spark.createDataFrame(rows, S.MANIFEST_SCHEMA)


def test_selection(spark):
    got = {r.path: r.file_date for r in man.select_files(manifest(spark), "P", "2025-05-01", "Z:", "/mnt").collect()}
    assert got == {
        "/mnt/icu/a-w-2025-05-02.parquet": dt.date(2025, 5, 2),
        "/mnt/icu/c-w-2025-6-3.parquet": dt.date(2025, 6, 3),
        "/mnt/parquet/f-w-2025-05-03.parquet": dt.date(2025, 5, 3),
        "/mnt/Z:/g-w-2025-05-04.parquet": dt.date(2025, 5, 4),
    }


def test_no_label_filter_reads_each_file_once(spark):
    paths = [r.path for r in man.select_files(manifest(spark), None, "2025-05-01", "Z:", "/mnt").collect()]
    assert paths.count("/mnt/icu/a-w-2025-05-02.parquet") == 1


def test_label_filter_is_exact(spark):
    rows = [("X", 1, "a"), ("X ", 1, "b"), ("x", 1, "c"), (None, 1, "d")]
    assert [r.file for r in man.filter_label(manifest(spark, rows), "X").collect()] == ["a"]
    assert man.filter_label(manifest(spark, rows), None).count() == 4


def test_remap_keeps_original(spark):
    out = man.remap_paths(manifest(spark), "Z:", "/Volumes").where("original_file like '%g-w%'").collect()[0]
    assert out.file == "/Volumes/Z:/g-w-2025-05-04.parquet"
    assert out.original_file == r"Z:\Z:\g-w-2025-05-04.parquet"


def test_csv_round_trip(spark):
    # Made-up catalogue rows with awkward text: quotes, commas, spaces, backslashes, Unicode.
    rows = ROWS + [("Lab \"q\", x ", None, r"Z:\a b\ü-w-2025-07-01.parquet"), (None, 3, r"Z:\n")]
    path = f"{shared_root(spark)}/test-manifest-{uuid.uuid4().hex}"
    write_manifest(manifest(spark, rows), path, single_file=True)
    back = read_manifest(spark, path).collect()
    assert sorted(map(tuple, back), key=str) == sorted(rows, key=str)


def test_reconcile_statuses(spark):
    msgs = spark.createDataFrame(
        [("/V/a.parquet", "P"), ("/V/a.parquet", "P"), ("/V/a.parquet", "E"), ("/V/b.parquet", "P"), ("/V/d.parquet", "R")],
        "file string, wave_label string",
    )
    listed = manifest(spark, [("P", 2, r"Z:\a.parquet"), ("P", None, r"Z:\b.parquet"), ("P", 1, r"Z:\c.parquet"), ("E", 5, r"Z:\a.parquet")])
    got = {(r.file, r.label): r.status for r in man.reconcile(listed, msgs, "Z:", "/V").collect()}
    assert got == {
        ("/V/a.parquet", "P"): "ok",
        ("/V/a.parquet", "E"): "count_mismatch",
        ("/V/b.parquet", "P"): "count_missing",
        ("/V/c.parquet", "P"): "missing_file",
        ("/V/d.parquet", "R"): "unlisted",
    }


def test_csv_keeps_null_empty_and_quoted_texts_apart(spark, tmp_path):
    rows = [("", 1, "a"), (None, 2, "b"), ('""', 3, ""), ('say "x"', None, None)]
    path = write_manifest(spark.createDataFrame(rows, S.MANIFEST_SCHEMA), str(tmp_path / "csv"))
    assert sorted(map(tuple, read_manifest(spark, path).collect()), key=repr) == sorted(rows, key=repr)
