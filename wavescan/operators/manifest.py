"""The export catalogue: choosing files to scan, and checking it against the exports.

Catalyst cannot prune files on a date written inside a file name, so file selection is
explicit: label filter, file-name date after a cutoff, and the remap of Windows paths to
the cluster's mount. The result is a small table of paths that the scan joins against.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from wavescan import schema as S
from wavescan.functions.paths import file_date, remap


def filter_label(manifest: DataFrame, label: str | None = S.DEFAULT_LABEL) -> DataFrame:
    """Rows whose label equals `label` exactly (case and spaces count); None keeps all."""
    if label is None:
        return manifest
    return manifest.where(F.col("label") == F.lit(label))


def with_file_date(manifest: DataFrame) -> DataFrame:
    """Add file_date read from the file name and drop rows that carry no valid date."""
    return manifest.withColumn("file_date", file_date(F.col("file"))).where(F.col("file_date").isNotNull())


def filter_after(dated: DataFrame, cutoff: str = S.DEFAULT_CUTOFF) -> DataFrame:
    """Rows dated strictly after `cutoff` (yyyy-MM-dd)."""
    return dated.where(F.col("file_date") > F.to_date(F.lit(cutoff)))


def remap_paths(
    manifest: DataFrame, old: str = S.DEFAULT_OLD_PREFIX, new: str = S.DEFAULT_NEW_PREFIX
) -> DataFrame:
    """Rewrite `file` for the cluster mount, keeping the stored value as original_file."""
    return manifest.withColumn("original_file", F.col("file")).withColumn(
        "file", remap(F.col("file"), old, new)
    )


def select_files(
    manifest: DataFrame,
    label: str | None = S.DEFAULT_LABEL,
    cutoff: str = S.DEFAULT_CUTOFF,
    old: str = S.DEFAULT_OLD_PREFIX,
    new: str = S.DEFAULT_NEW_PREFIX,
) -> DataFrame:
    """The files to scan: one row per distinct remapped path, with its file date.

    Repeated listings and several labels of one file give one row; count plays no part.
    """
    picked = filter_after(with_file_date(filter_label(manifest, label)), cutoff)
    paths = picked.select(remap(F.col("file"), old, new).alias("path"), "file_date")
    return paths.groupBy("path").agg(F.min("file_date").alias("file_date"))


def trial_files(selected_paths: DataFrame, n: int = 5) -> DataFrame:
    """The first `n` selected files by path: a small, repeatable batch for a trial run
    before a full scan (the limit is the purpose of this selection)."""
    return selected_paths.orderBy("path").limit(n)


def build_manifest(messages: DataFrame) -> DataFrame:
    """Rebuild the catalogue from the messages: label, row count and file per (file, label)
    with a non-null label, repeated rows counted each time."""
    return (
        messages.where(F.col("wave_label").isNotNull())
        .groupBy("file", "wave_label")
        .agg(F.count(F.lit(1)).alias("count"))
        .select(F.col("wave_label").alias("label"), "count", "file")
    )


def reconcile(
    manifest: DataFrame,
    messages: DataFrame,
    old: str = S.DEFAULT_OLD_PREFIX,
    new: str = S.DEFAULT_NEW_PREFIX,
) -> DataFrame:
    """Compare the catalogue with the exported messages, one row per (file, label) found in
    either: the listed count, the actual rows and a status.

    status is the first that applies: missing_file (the file has no rows at all),
    unlisted (the pair has no catalogue row), count_missing, count_mismatch, else ok.
    Labels match exactly, a null label matching a null label.
    """
    listed = (
        manifest.select(remap(F.col("file"), old, new).alias("file"), "label", "count")
        .groupBy("file", "label")
        .agg(F.max("count").alias("listed_count"), F.lit(True).alias("_listed"))
    )
    actual = (
        messages.groupBy("file", F.col("wave_label").alias("label"))
        .agg(F.count(F.lit(1)).alias("actual_rows"))
    )
    pairs = listed.alias("m").join(
        actual.alias("a"),
        (F.col("m.file") == F.col("a.file")) & F.col("m.label").eqNullSafe(F.col("a.label")),
        "full",
    )
    pairs = pairs.select(
        F.coalesce(F.col("m.file"), F.col("a.file")).alias("file"),
        F.when(F.col("m._listed"), F.col("m.label")).otherwise(F.col("a.label")).alias("label"),
        F.col("m.listed_count").alias("listed_count"),
        F.coalesce(F.col("a.actual_rows"), F.lit(0)).cast("bigint").alias("actual_rows"),
        F.coalesce(F.col("m._listed"), F.lit(False)).alias("_listed"),
    )
    file_has_rows = F.max("actual_rows").over(Window.partitionBy("file")) > 0
    status = (
        F.when(~file_has_rows, F.lit("missing_file"))
        .when(~F.col("_listed"), F.lit("unlisted"))
        .when(F.col("listed_count").isNull(), F.lit("count_missing"))
        .when(F.col("listed_count") != F.col("actual_rows"), F.lit("count_mismatch"))
        .otherwise(F.lit("ok"))
    )
    return pairs.select("file", "label", "listed_count", "actual_rows", status.alias("status"))
