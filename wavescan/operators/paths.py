"""Resolving stored file names against a directory listing of the export archive."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from wavescan.functions.paths import base_name, file_date


def matching_paths(summary: DataFrame, listing: DataFrame) -> DataFrame:
    """Each distinct stored `file` (as stored_file) with every listed path that equals it or ends
    with '/' + it."""
    stored = summary.select(F.col("file").alias("stored_file")).distinct()
    stored = stored.withColumn("_name", base_name(F.col("stored_file")))
    paths = listing.select("path").where(F.col("path").isNotNull()).withColumn("_name", base_name(F.col("path")))
    suffix_match = (F.col("path") == F.col("stored_file")) | F.col("path").endswith(
        F.concat(F.lit("/"), F.col("stored_file"))
    )
    return stored.join(paths, "_name").where(suffix_match)


def resolve_paths(summary: DataFrame, listing: DataFrame) -> DataFrame:
    """Replace each row's stored `file` by the one listed path that equals it or ends with
    '/' + it (whole names only, case sensitive), when exactly one does.

    Adds stored_file (the stored value) and match_count (distinct matching paths). The
    match is an equi-join on the base name with the suffix test as a residual condition,
    so it is a hash join rather than a nested loop; candidates are resolved once per
    distinct stored value and joined back, keeping repeated rows as they are.
    """
    candidates = matching_paths(summary, listing)
    resolved = candidates.groupBy("stored_file").agg(
        F.count_distinct("path").alias("match_count"), F.min("path").alias("_path")
    )
    joined = summary.join(resolved, summary["file"] == resolved["stored_file"], "left")
    count = F.coalesce(F.col("match_count"), F.lit(0)).cast("bigint")
    cols = [c for c in summary.columns if c != "file"]
    return joined.select(
        *[summary[c] for c in cols],
        F.when(count == 1, F.col("_path")).otherwise(summary["file"]).alias("file"),
        summary["file"].alias("stored_file"),
        count.alias("match_count"),
    )


def backlog(summaries: DataFrame, listing: DataFrame) -> DataFrame:
    """Listed paths that no stored summary row has certainly scanned: the files of the next batch.

    A path is scanned if a stored name matches it and no other path. It is `ambiguous` if names
    match it that match other paths too, else `unscanned`. Paths without a date stay in the list.
    """
    paths = listing.select("path").where(F.col("path").isNotNull()).distinct()
    matches = matching_paths(summaries, paths)
    counts = matches.groupBy("stored_file").agg(F.count("*").alias("paths"))
    found = matches.join(counts, "stored_file").groupBy("path").agg(F.min("paths").alias("fewest"))
    left = paths.join(found, "path", "left").where("fewest IS NULL OR fewest > 1")
    status = F.when(F.col("fewest").isNull(), "unscanned").otherwise("ambiguous")
    return left.select("path", status.alias("status"), file_date(F.col("path")).alias("file_date"))
