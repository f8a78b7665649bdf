"""Merging stored scan runs and reporting on a cohort of encounters."""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.sql import DataFrame

from wavescan.operators.paths import resolve_paths
from wavescan.operators.reports import cohort_rows, cohort_totals
from wavescan.operators.tables import dedup_report, deduplicate, refresh, union_runs
from wavescan.sources.tables import write_table


@dataclass
class MergeOutput:
    union_path: str
    merged_path: str
    merged: DataFrame
    report: DataFrame


def summary_merge(first: DataFrame, second: DataFrame, out_dir: str) -> MergeOutput:
    """Append two runs (write the union), remove exact repeats (write the merged table) and
    write the counts of removed and total rows."""
    spark = first.sparkSession
    union_path = write_table(union_runs(first, second), f"{out_dir}/union")
    union = spark.read.parquet(union_path)
    merged_path = write_table(deduplicate(union), f"{out_dir}/merged")
    report_path = write_table(dedup_report(union), f"{out_dir}/report")
    return MergeOutput(union_path, merged_path, spark.read.parquet(merged_path), spark.read.parquet(report_path))


def import_runs(first: DataFrame, second: DataFrame, listing: DataFrame, out_dir: str) -> DataFrame:
    """Merge two runs and write the merged rows with their file names resolved against the
    archive's listing; returns them as written."""
    merged = summary_merge(first, second, out_dir).merged
    return first.sparkSession.read.parquet(write_table(resolve_paths(merged, listing), f"{out_dir}/resolved"))


def summary_refresh(stored: DataFrame, later: DataFrame, listing: DataFrame, out_dir: str) -> DataFrame:
    """Bring a stored summary up to date with a later run, files compared by their full paths;
    returns the refreshed table as written."""
    runs = [resolve_paths(run, listing).select(run.columns) for run in (stored, later)]
    return stored.sparkSession.read.parquet(write_table(refresh(*runs), f"{out_dir}/refreshed"))


def cohort_report(first: DataFrame, second: DataFrame, cohort: DataFrame, out_dir: str) -> DataFrame:
    """Merge two runs, then write the cohort's rows and its per-encounter totals; returns
    the totals as written."""
    spark = first.sparkSession
    merged = summary_merge(first, second, out_dir).merged
    write_table(cohort_rows(merged, cohort), f"{out_dir}/cohort_rows")
    totals_path = write_table(cohort_totals(merged, cohort), f"{out_dir}/cohort_totals")
    return spark.read.parquet(totals_path)
