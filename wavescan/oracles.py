"""DuckDB statements that state what some jobs return, for checking the Spark jobs.

Each statement is a .sql file beside the operators it checks, named after the job, and
reads the folder's tables registered as views under their names (wave_messages,
wave_manifest, scan_results_first, scan_results_second, export_paths, cohort_csns).
Jobs whose result includes free text have no statement. Statements marked as rounding
state floating-point aggregates whose last bits depend on summation order; tests compare
them after rounding, and they are left out of the exact set. What several statements begin with
is kept once, in `shared/`.
"""

from __future__ import annotations

from pathlib import Path

SQL_DIR = Path(__file__).resolve().parent / "operators"


ROUNDING_MARK = "-- rounding:"


def all_statements() -> dict[str, str]:
    """Job name -> DuckDB SQL, including statements whose floating-point results match the
    job's only after rounding (sums of means taken in another order)."""
    shared = {f"-- begins with: {p.stem}\n": p.read_text() for p in (SQL_DIR / "shared").glob("*.sql")}
    found = {p.stem: p.read_text() for p in sorted(SQL_DIR.glob("*.sql"))}
    for mark, text in shared.items():
        found = {name: statement.replace(mark, text) for name, statement in found.items()}
    return found


def oracle_queries() -> dict[str, str]:
    """Job name -> DuckDB SQL for the jobs whose results match exactly."""
    return {k: v for k, v in all_statements().items() if not v.startswith(ROUNDING_MARK)}
