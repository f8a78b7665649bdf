"""Sample series and timestamps of one signal."""

from __future__ import annotations

import random
from datetime import timedelta

from helpers import BASE, at, golden_rows, message, messages_df, replace
from wavescan.operators import reports, series


def test_series_order_values_and_times(spark):
    out = series.sample_timestamps(messages_df(spark, golden_rows())).orderBy("sample_index").collect()
    assert [r.value for r in out] == [10, 20, 20, 40, 30, 30, 1, 5]
    assert [r.sample_time for r in out] == [at(s) for s in (2, 3, 3, 4, 5, 6, 7, 8)]
    assert [r.sample_index for r in out] == list(range(8))


def test_lone_sample_at_start(spark):
    out = series.sample_timestamps(messages_df(spark, golden_rows()), "51920", "3").collect()
    assert [(r.value, r.sample_time) for r in out] == [(25.0, at(2))]


def test_bad_signal_gives_no_rows(spark):
    rows = replace(golden_rows(), 1, data="20,x")
    assert series.sample_series(messages_df(spark, rows)).count() == 0


def test_null_payload_adds_nothing(spark):
    rows = replace(golden_rows(), 2, data=None)
    out = series.sample_series(messages_df(spark, rows)).orderBy("sample_index").collect()
    assert [r.value for r in out] == [20, 40, 30, 30, 1, 5]


def test_series_matches_brute_force_across_chunks_and_copies(spark):
    rng = random.Random(3)
    rows = []
    for i in range(120):
        start = None if i % 37 == 0 else BASE + timedelta(minutes=rng.randint(0, 300), seconds=rng.randint(0, 59))
        end = None if start is None else start + timedelta(seconds=rng.randint(-2, 5))
        data = None if i % 29 == 0 else ",".join(str(rng.randint(0, 40)) for _ in range(rng.randint(1, 5)))
        row = message("P", "51920", "2", 0, 0, "int", data)
        rows.append(row[:10] + (start, end) + row[12:])
    rows += [rows[5]] * 7 + [rows[6]] * 3  # made-up re-sent copies

    def order_key(r):
        return (r[10] is not None, r[10] or BASE, r[11] is not None, r[11] or BASE, r[13] is not None, r[13] or "")

    expected = []
    for r in sorted(rows, key=order_key):
        if r[13] is None:
            continue
        expected += [float(x) for x in r[13].split(",")]
    got = series.sample_series(messages_df(spark, rows)).orderBy("sample_index").collect()
    assert [r.sample_index for r in got] == list(range(len(expected)))
    assert [r.value for r in got] == expected


def test_channel_gaps_use_latest_earlier_end(spark):
    from datetime import timedelta

    from helpers import BASE, message

    def msg(start_s, end_s):
        row = message("P", "51920", "2", 0, 0, "int", "1")
        return row[:10] + (BASE + timedelta(seconds=start_s), BASE + timedelta(seconds=end_s)) + row[12:]

    rows = [
        msg(0, 10),
        msg(5, 4000),  # a long message covering the next ones, across an hour boundary
        msg(100, 110),
        msg(3990, 4000),
        msg(4100, 4110),  # 100 s after the latest earlier end (4000)
        msg(4100, 4110),  # a made-up repeat
        msg(4150, 4160),  # 40 s: below the threshold
    ]
    got = series.channel_gaps(messages_df(spark, rows), 60_000_000).collect()
    assert [(r.gap_start, r.gap_end, r.gap_us) for r in got] == [
        (BASE + timedelta(seconds=4000), BASE + timedelta(seconds=4100), 100_000_000)
    ]


def test_encounters_are_numbered_in_time_order_across_days(spark):
    """Made-up rows of one long stay, with ties, repeated rows and missing times."""
    rng = random.Random(9)
    rows = []
    for i in range(200):
        start = None if i % 23 == 0 else BASE + timedelta(hours=rng.randint(-90, 90))
        rows.append((["E1"], start, f"f{i % 40}", "P"))
    rows += rows[:9] + [(["E2"], BASE, "g", "P"), (["E1", "E2"], BASE, "h", "P")]
    summary = spark.createDataFrame(rows, "csns array<string>, start_time timestamp_ntz, file string, wave_label string").selectExpr(
        "*", "start_time AS end_time", "0L AS qualified_us", "'pass' AS verdict"
    )
    cohort = spark.createDataFrame([("E1",), ("E2",), ("E1",)], "csn string")
    got = reports.encounter_timeline(summary, cohort).orderBy("csn", "position").collect()
    own = sorted(((r[1] is not None, r[1] or BASE, r[2]) for r in rows if r[0] == ["E1"]))
    assert [(r.start_time is not None, r.start_time or BASE, r.file) for r in got if r.csn == "E1"] == own
    assert [r.position for r in got] == [*range(1, len(own) + 1), 1]
