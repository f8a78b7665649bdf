"""Maintenance of stored scan results: union, deduplication, duplicates, run comparison.

Rows compare on all columns, arrays element by element. Copies of a row are found with
an aggregation (partial on the map side) rather than a window, so a row repeated a huge
number of times is counted without gathering its copies in one task, and the copies
that must be returned are regenerated from the count.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from wavescan.operators.joins import small_side
from wavescan.schema import MESSAGE_COLUMNS


def union_runs(*runs: DataFrame) -> DataFrame:
    """Append runs with the same columns, keeping every row."""
    out = runs[0]
    for other in runs[1:]:
        out = out.unionByName(other)
    return out


def deduplicate(df: DataFrame) -> DataFrame:
    """One copy of each distinct row."""
    return df.distinct()


def refresh(stored: DataFrame, later: DataFrame) -> DataFrame:
    """`stored` brought up to date with a later run: its rows of every (file, label) that the later
    run scanned give way to the later run's. One copy of each distinct row; doing it again with
    the same run changes nothing."""
    scanned = later.select(F.col("file").alias("_file"), F.col("wave_label").alias("_label")).distinct()
    same = F.col("file").eqNullSafe(F.col("_file")) & F.col("wave_label").eqNullSafe(F.col("_label"))
    return deduplicate(stored.join(scanned, same, "left_anti").unionByName(later))


def dedup_report(df: DataFrame) -> DataFrame:
    """One row: removed_rows (rows minus distinct rows) and total_rows."""
    counts = df.groupBy(*df.columns).agg(F.count(F.lit(1)).alias("_n"))
    return counts.agg(
        (F.sum("_n") - F.count(F.lit(1))).cast("bigint").alias("removed_rows"),
        F.coalesce(F.sum("_n"), F.lit(0)).cast("bigint").alias("total_rows"),
    ).select(F.coalesce("removed_rows", F.lit(0)).cast("bigint").alias("removed_rows"), "total_rows")


# Copies are regenerated in two levels of at most this many per generated row, so no
# single row ever holds an array as long as a hot row's count.
_CHUNK = 4096


def _replicate(counted: DataFrame, count_col: str, columns: list[str]) -> DataFrame:
    """Emit each row `count_col` times with generators instead of collecting the copies."""
    n = F.col(count_col).cast("bigint")
    full, rest = F.floor(n / _CHUNK).cast("int"), (n % _CHUNK).cast("int")
    chunks = F.concat(F.array_repeat(F.lit(_CHUNK), full), F.array_repeat(rest, F.when(rest > 0, 1).otherwise(0)))
    per_chunk = counted.select(*columns, F.explode(chunks).alias("_k"))
    return per_chunk.select(*columns, F.explode(F.array_repeat(F.lit(0), F.col("_k")))).select(*columns)


def duplicate_rows(df: DataFrame) -> DataFrame:
    """Every copy of each row that occurs more than once; single rows are left out."""
    cols = df.columns
    counted = df.groupBy(*cols).agg(F.count(F.lit(1)).alias("_n")).where(F.col("_n") > 1)
    return _replicate(counted, "_n", cols)


def compare_runs(first: DataFrame, second: DataFrame) -> DataFrame:
    """Multiset difference of two runs: a row seen a times in `first` and b times in
    `second` gives a - b rows marked first_only or b - a rows marked second_only. No rows
    means the runs agree."""
    cols = first.columns
    tagged = first.withColumn("_d", F.lit(1)).unionByName(second.select(*cols).withColumn("_d", F.lit(-1)))
    net = tagged.groupBy(*cols).agg(F.sum("_d").alias("_net")).where(F.col("_net") != 0)
    side = F.when(F.col("_net") > 0, F.lit("first_only")).otherwise(F.lit("second_only"))
    out = net.select(side.alias("side"), *cols, F.abs("_net").alias("_k"))
    return _replicate(out, "_k", ["side", *cols])


def channel_rows(summary: DataFrame) -> DataFrame:
    """Unnest a summary's aligned channel arrays into one row per channel position."""
    zipped = F.arrays_zip(
        F.col("channel_ids").alias("channel_id"),
        F.col("channel_means").alias("channel_mean"),
        F.col("channel_medians").alias("channel_median"),
        F.col("channel_mins").alias("channel_min"),
        F.col("channel_maxs").alias("channel_max"),
        F.col("channel_rows").alias("channel_rows"),
    )
    exploded = summary.select(
        "file", "wave_label", "start_time", "verdict", F.posexplode(zipped).alias("position", "_c")
    )
    return exploded.select(
        "file",
        "wave_label",
        "start_time",
        "verdict",
        F.col("position").cast("int").alias("position"),
        F.col("_c.channel_id").alias("channel_id"),
        F.col("_c.channel_mean").alias("channel_mean"),
        F.col("_c.channel_median").alias("channel_median"),
        F.col("_c.channel_min").alias("channel_min"),
        F.col("_c.channel_max").alias("channel_max"),
        F.col("_c.channel_rows").alias("channel_rows"),
    )


def duplicate_messages(messages: DataFrame) -> DataFrame:
    """Messages exported more than once (all columns equal), with their number of copies.

    Whole rows, payload included, are compared only for candidates: a first aggregation
    counts a 64-bit hash of each row (8 bytes per row cross the shuffle, partially
    aggregated), and only rows whose hash occurs more than once are grouped exactly.
    Hash collisions merely add candidates; the exact grouping decides.
    """
    row_hash = F.xxhash64(*[F.col(c) for c in MESSAGE_COLUMNS], F.lit("|")).alias("_h")
    hashed = messages.select(*MESSAGE_COLUMNS, row_hash)
    candidates = small_side(
        hashed.groupBy("_h").agg(F.count(F.lit(1)).alias("_n")).where(F.col("_n") > 1).select("_h")
    )
    return (
        hashed.join(candidates, "_h", "left_semi")
        .groupBy(*MESSAGE_COLUMNS)
        .agg(F.count(F.lit(1)).alias("copies"))
        .where(F.col("copies") > 1)
    )

