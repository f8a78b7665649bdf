"""Exact channel medians against a brute-force median, and the approximate variants'
error bounds."""

from __future__ import annotations

import random
import statistics

from helpers import messages_df, message
from wavescan.operators import reports
from wavescan.operators import summary as su


def random_rows(seed: int):
    rng = random.Random(seed)
    rows = []
    for ch in ["1", "2", "3", None]:
        for i in range(rng.randint(1, 60)):
            r = rng.random()
            if r < 0.05:
                data = None
            elif r < 0.4:
                data = str(rng.randint(-3, 3))  # many ties
            else:
                data = ",".join(str(rng.randint(-50, 80)) for _ in range(rng.choice([1, 2, 4, 8])))
            rows.append(message("P", "51920", ch, i, i + 1, "int", data))
    # Made-up exact copies of one message, as a re-sent export would hold.
    rows += [rows[0]] * 25
    return rows


def brute_force(rows):
    by_channel = {}
    for r in rows:
        data = r[13]
        if data is None:
            by_channel.setdefault(r[3], [])
            continue
        vals = [float(x) for x in data.split(",")]
        by_channel.setdefault(r[3], []).append(sum(vals) / len(vals))
    return {ch: (statistics.median(v) if v else None) for ch, v in by_channel.items()}


def test_exact_median_matches_brute_force(spark):
    for seed in range(3):
        rows = random_rows(seed)
        got = {
            r.channel_id: r.channel_median
            for r in su.channel_statistics(su.scan_tables(messages_df(spark, rows))).collect()
        }
        assert got == brute_force(rows)


def test_approx_median_rank_bound(spark):
    rows = random_rows(7)
    got = {
        r.channel_id: r.channel_median
        for r in su.channel_statistics(su.scan_tables(messages_df(spark, rows), median_accuracy=1000)).collect()
    }
    for ch, med in got.items():
        means = sorted(
            sum(map(float, r[13].split(","))) / len(r[13].split(",")) for r in rows if r[3] == ch and r[13] is not None
        )
        if not means:
            assert med is None
            continue
        k = len(means)
        ranks = [i + 1 for i, v in enumerate(means) if v == med]
        assert ranks and min(abs(rk - (k + 1) / 2) for rk in ranks) <= 0.01 * k + 1


def test_approx_encounter_counts_exact_when_small(spark, data_dir):
    from wavescan.plans import folder

    summary = folder.file_summary(spark, str(data_dir / "sf0.01"))
    approx = {r.point_of_care: r.approx_encounters for r in reports.approx_encounter_counts(summary).collect()}
    exact = {r.point_of_care: r.encounters for r in reports.location_qualified_time(summary).collect()}
    assert approx.keys() == exact.keys()
    for poc, n in exact.items():
        if n < 20:
            assert approx[poc] == n
        else:
            assert abs(approx[poc] - n) <= 0.05 * n + 1
