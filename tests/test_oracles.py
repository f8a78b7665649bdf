"""Each job with a DuckDB statement returns the same rows as that statement, on the sf0.01
sample and on the small sample with nulls, repeated rows and repeated keys."""

from __future__ import annotations

import math

import duckdb
import pytest

from wavescan.oracles import all_statements
from wavescan.plans import folder

TABLES = ["wave_messages", "wave_manifest", "scan_results_first", "scan_results_second", "export_paths", "cohort_csns"]


def normalize(value):
    if isinstance(value, float):
        if math.isnan(value):
            return "NaN"
        return round(value, 6)
    if isinstance(value, (list, tuple)):
        return tuple(normalize(v) for v in value)
    if hasattr(value, "tolist"):
        return normalize(value.tolist())
    return value


def rows_of(records):
    """Rows sorted on values rounded to 6 decimals, kept at full precision."""
    rows = [tuple(r) for r in records]
    return sorted(rows, key=lambda r: repr(tuple(normalize(v) for v in r)))


def same(a, b) -> bool:
    """Equal values, floats within a relative 1e-9 (sums taken in another order)."""
    if isinstance(a, float) and isinstance(b, float):
        return (math.isnan(a) and math.isnan(b)) or math.isclose(a, b, rel_tol=1e-9, abs_tol=1e-12)
    if isinstance(a, (list, tuple)) and isinstance(b, (list, tuple)):
        return len(a) == len(b) and all(same(x, y) for x, y in zip(a, b))
    if hasattr(a, "tolist"):
        return same(a.tolist(), b)
    if hasattr(b, "tolist"):
        return same(a, b.tolist())
    return a == b


def connect(path):
    con = duckdb.connect()
    for t in TABLES:
        con.execute(f"CREATE VIEW {t} AS SELECT * FROM read_parquet('{path}/{t}.parquet')")
    return con


@pytest.mark.parametrize("sample", ["sf0.01", "odd"])
@pytest.mark.parametrize("name", sorted(all_statements()))
def test_job_matches_statement(spark, data_dir, name, sample):
    path = data_dir / sample
    expected_rel = connect(path).sql(all_statements()[name])
    expected = rows_of(expected_rel.fetchall())
    got_df = getattr(folder, name)(spark, str(path))
    assert got_df.columns == expected_rel.columns
    got = rows_of(got_df.collect())
    assert len(got) == len(expected)
    mismatched = [(g, e) for g, e in zip(got, expected) if not same(g, e)]
    assert not mismatched, mismatched[:2]
