"""The flagship scan: from the export catalogue to a written summary and rejects table.

Steps: read the catalogue (declared schema), select files by label, file-name date and
path remap, read each selected file once, summarise every (file, label), quarantine bad
files with reason codes, write both tables, report their counts.

The channel-level table behind both outputs is checkpointed to the shared folder, so
writing the summary and the rejects does not scan the messages twice.
"""

from __future__ import annotations

from collections.abc import Sequence
from dataclasses import dataclass

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from wavescan import schema as S
from wavescan.operators.joins import small_side
from wavescan.operators.manifest import select_files
from wavescan.operators.summary import file_summary, rejects, scan_tables
from wavescan.plans.storage import PublishedTables, Version, ensure_checkpoint_dir
from wavescan.sources.tables import of_selected_files

SCAN_TABLES = {"summary": S.SUMMARY_SCHEMA, "rejects": S.REJECT_SCHEMA}


@dataclass
class Selection:
    """File selection parameters of a scan."""

    label: str | None = S.DEFAULT_LABEL
    cutoff: str = S.DEFAULT_CUTOFF
    old: str = S.DEFAULT_OLD_PREFIX
    new: str = S.DEFAULT_NEW_PREFIX

    def apply(self, manifest: DataFrame) -> DataFrame:
        return select_files(manifest, self.label, self.cutoff, self.old, self.new)


@dataclass
class ScanOutput:
    """The published tables of a scan."""

    summary: DataFrame
    rejects: DataFrame

    def report(self) -> DataFrame:
        return batch_report(self.summary, self.rejects)


def batch_report(summary: DataFrame, rejected: DataFrame) -> DataFrame:
    """One row: summary_rows ((file, label) pairs) and rejected_files."""
    tagged = summary.select(F.lit(1).alias("s"), F.lit(0).alias("r")).unionByName(
        rejected.select(F.lit(0).alias("s"), F.lit(1).alias("r"))
    )
    return tagged.agg(
        F.coalesce(F.sum("s"), F.lit(0)).cast("bigint").alias("summary_rows"),
        F.coalesce(F.sum("r"), F.lit(0)).cast("bigint").alias("rejected_files"),
    )


def publish_scan(summary: DataFrame, rejected: DataFrame, out_dir: str) -> ScanOutput:
    """Write summary, rejects and their counts under `out_dir`, and publish all three at once.

    Until then, and if the run stops between the writes, readers see the tables of the run before.
    """
    spark = summary.sparkSession
    out = PublishedTables(spark, out_dir)
    before, folder = out.current(), out.new_folder()
    summary.write.parquet(f"{out_dir}/{folder}/summary")
    rejected.write.parquet(f"{out_dir}/{folder}/rejects")
    written = [spark.read.schema(s).parquet(f"{out_dir}/{folder}/{t}") for t, s in SCAN_TABLES.items()]
    batch_report(*written).write.parquet(f"{out_dir}/{folder}/report")
    out.publish(Version(before.number + 1, {t: {"all": f"{folder}/{t}"} for t in (*SCAN_TABLES, "report")}))
    return ScanOutput(*written)


def read_scan(spark: SparkSession, out_dir: str) -> ScanOutput:
    """The tables of the newest finished scan in `out_dir`; empty ones if there is none."""
    out = PublishedTables(spark, out_dir)
    return ScanOutput(*[out.read(t, s) for t, s in SCAN_TABLES.items()])


def scan_messages(
    messages: DataFrame,
    selected_paths: DataFrame,
    labels: Sequence[str] | None = None,
    lo: float = S.DEFAULT_LO,
    hi: float = S.DEFAULT_HI,
) -> tuple[DataFrame, DataFrame]:
    """(summary, rejects) for the selected paths (column `path`) of a message table.

    Each selected file is read once however often it is listed; listed files without rows
    are rejected as missing_file.
    """
    ensure_checkpoint_dir(messages.sparkSession)
    paths = small_side(selected_paths.select("path").distinct())
    picked = of_selected_files(messages, paths)
    tables = scan_tables(picked, labels, lo, hi, checkpoint=True)
    return file_summary(tables), rejects(tables, paths)


def waveform_scan(
    manifest: DataFrame,
    messages: DataFrame,
    out_dir: str,
    selection: Selection | None = None,
    labels: Sequence[str] | None = None,
    lo: float = S.DEFAULT_LO,
    hi: float = S.DEFAULT_HI,
) -> ScanOutput:
    """Select files from the catalogue, summarise them from a message table, and write the
    summary and rejects tables under `out_dir`."""
    chosen = (selection or Selection()).apply(manifest)
    summary, rejected = scan_messages(messages, chosen, labels, lo, hi)
    return publish_scan(summary, rejected, out_dir)
