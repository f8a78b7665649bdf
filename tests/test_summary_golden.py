"""The per-file summary on a hand-computed file, and one change at a time to it."""

from __future__ import annotations

import pytest

from helpers import GOLDEN_FILE, golden_rows, messages_df, replace
from wavescan import schema as S
from wavescan.operators import summary as su


def run(spark, rows, labels=None):
    tables = su.scan_tables(messages_df(spark, rows), labels)
    summary = {r.wave_label: r for r in su.file_summary(tables).collect()}
    rejects = {r.file: r for r in su.rejects(tables).collect()}
    return summary, rejects


def test_golden_file(spark):
    summary, rejects = run(spark, golden_rows())
    assert rejects == {}
    p, ecg = summary["P"], summary["ECG"]
    assert p.channel_ids == [2, 3, 1]
    assert p.channel_means == [16.0, 25.0, 90.0]
    assert p.channel_medians == [15.0, 25.0, 90.0]
    assert p.channel_mins == [3.0, 25.0, 90.0]
    assert p.channel_maxs == [30.0, 25.0, 90.0]
    assert p.channel_rows == [3, 1, 1]
    assert p.verdict == S.PASS
    assert p.qualified_us == 7_000_000
    assert ecg.channel_ids == [1]
    assert ecg.channel_means == [-0.5]
    assert ecg.verdict == S.FAIL
    assert ecg.qualified_us == 0
    for row in (p, ecg):
        assert (row.end_time - row.start_time).total_seconds() == 10
        assert row.csns == ["E1"] and row.points_of_care == ["ICU"] and row.beds == ["A"]
        assert row.rooms == ["R1"] and row.facilities == ["F1"] and row.device_attributes == ["dev0"]
        assert row.file == GOLDEN_FILE
    assert p.wave_ids == ["51920"] and ecg.wave_ids == ["100"]


@pytest.mark.parametrize(
    "index, changes, reason",
    [
        (1, {"data": "1,x"}, S.BAD_SAMPLE),
        (1, {"data": "1,2,"}, S.BAD_SAMPLE),
        (1, {"data": ""}, S.BAD_SAMPLE),
        (1, {"data": "1.5"}, S.BAD_SAMPLE),
        (5, {"data": "1d"}, S.BAD_SAMPLE),
        (1, {"data": "1,−2"}, S.BAD_SAMPLE),
        (1, {"channel_id": "x"}, S.BAD_CHANNEL),
        (1, {"channel_id": "99999999999"}, S.BAD_CHANNEL),
    ],
)
def test_one_change_rejects(spark, index, changes, reason):
    summary, rejects = run(spark, replace(golden_rows(), index, **changes))
    assert summary == {}
    assert rejects[GOLDEN_FILE].reason == reason


def test_narrow_integer_type_out_of_range(spark):
    rows = [replace([r], 0, data_type="int8")[0] if r[1] == "P" else r for r in golden_rows()]
    rows = replace(rows, 0, data="80,300")
    _, rejects = run(spark, rows)
    assert rejects[GOLDEN_FILE].reason == S.BAD_SAMPLE


def test_unsupported_type(spark):
    rows = [replace([r], 0, data_type="double")[0] if r[1] == "P" else r for r in golden_rows()]
    _, rejects = run(spark, rows)
    assert rejects[GOLDEN_FILE].reason == S.BAD_TYPE


def test_configured_label_missing(spark):
    summary, rejects = run(spark, golden_rows(), labels=["P", "RESP"])
    assert summary == {}
    assert rejects[GOLDEN_FILE].reason == S.MISSING_LABEL


def test_mixed_types_decode_as_double(spark):
    rows = replace(replace(golden_rows(), 0, data_type="float"), 1, data="20,40,30,30.5")
    summary, rejects = run(spark, rows)
    assert rejects == {}
    assert summary["P"].verdict == S.PASS


def test_unselected_label_is_not_decoded_but_sets_bounds(spark):
    rows = replace(golden_rows(), 5, data="x")
    summary, rejects = run(spark, rows, labels=["P"])
    assert rejects == {}
    assert list(summary) == ["P"]
    assert (summary["P"].end_time - summary["P"].start_time).total_seconds() == 10


def test_null_payload_counts_as_row_and_span(spark):
    rows = replace(golden_rows(), 3, data=None)
    summary, _ = run(spark, rows)
    p = summary["P"]
    # Channel 2 keeps three rows; its mean is over the two decoded messages.
    assert p.channel_rows[p.channel_ids.index(2)] == 3
    assert p.channel_means[p.channel_ids.index(2)] == pytest.approx(22.5)
    assert p.qualified_us == 7_000_000


def test_nan_payload_does_not_qualify(spark):
    summary, rejects = run(spark, replace(golden_rows(), 5, data="NaN"))
    assert rejects == {}
    assert summary["ECG"].verdict == S.FAIL


def test_negative_span_subtracts(spark):
    summary, _ = run(spark, replace(golden_rows(), 4, measurement_time=golden_rows()[0][10]))
    # Channel 3 now runs from second 2 to second 1: 5 s - 1 s.
    assert summary["P"].qualified_us == 4_000_000


def test_null_attribute_left_out(spark):
    summary, rejects = run(spark, replace(golden_rows(), 0, bed=None))
    assert rejects == {}
    assert summary["P"].beds == ["A"]


def test_empty_input(spark):
    summary, rejects = run(spark, [])
    assert summary == {} and rejects == {}


def test_missing_file_is_rejected(spark):
    msgs = messages_df(spark, golden_rows())
    paths = spark.createDataFrame([(GOLDEN_FILE,), ("/mnt/icu/none-w-2025-05-03.parquet",)], "path string")
    found, rejected = su.summarize(msgs, scanned_paths=paths)
    assert found.count() == 2
    assert {(r.file, r.reason) for r in rejected.collect()} == {("/mnt/icu/none-w-2025-05-03.parquet", S.MISSING_FILE)}


def test_results_ignore_partitioning(spark):
    msgs = messages_df(spark, golden_rows() * 3)
    a = su.file_summary(su.scan_tables(msgs.repartition(1))).collect()
    b = su.file_summary(su.scan_tables(msgs.repartition(5))).collect()
    assert sorted(a) == sorted(b)
    p = [r for r in a if r.wave_label == "P"][0]
    assert sum(p.channel_rows) == 15


def test_label_selection_with_configured_labels(spark):
    from wavescan.operators.labels import label_selection

    msgs = messages_df(spark, golden_rows())
    got = {(r.wave_label, r.present) for r in label_selection(msgs, ["P", "RESP", "ecg"]).collect()}
    assert got == {("P", True), ("RESP", False), ("ecg", False)}
    got = {(r.wave_label, r.present) for r in label_selection(msgs).collect()}
    assert got == {("P", True), ("ECG", True)}


def test_only_configured_labels_are_summarised(spark):
    summary, rejects = run(spark, golden_rows(), labels=["ECG"])
    assert rejects == {} and list(summary) == ["ECG"]


def test_results_ignore_session_time_zone(spark):
    from datetime import datetime

    from helpers import message

    # Made-up messages across the spring clock change in New York.
    times = [
        (datetime(2025, 3, 9, 1, 59, 59), datetime(2025, 3, 9, 3, 0, 1)),
        (datetime(2025, 3, 9, 3, 0, 1), datetime(2025, 3, 9, 3, 0, 3)),
    ]
    payloads = ["10,12", "11"]
    rows = []
    for (start, end), data in zip(times, payloads):
        row = message("P", "51920", "1", 0, 0, "int", data)
        rows.append(row[:10] + (start, end) + row[12:])
    previous = spark.conf.get("spark.sql.session.timeZone")
    try:
        results = []
        for zone in ("UTC", "America/New_York"):
            spark.conf.set("spark.sql.session.timeZone", zone)
            results.append(sorted(su.file_summary(su.scan_tables(messages_df(spark, rows))).collect()))
    finally:
        spark.conf.set("spark.sql.session.timeZone", previous)
    assert results[0] == results[1]
    assert results[0][0].qualified_us == 3_602_000_000 + 2_000_000
