"""Joining the large message table with small derived tables.

The small side of these joins (selected paths, rejected files, qualifying channels, one
row per decoding group) is computed from other inputs, so the planner cannot know its
size before running it, and with adaptive execution the large side may already be
shuffled by the time the small side turns out to be small. So the small side is written
first and read back. That cuts its lineage and lets the planner choose by its real size in
bytes: a broadcast below `spark.sql.autoBroadcastJoinThreshold`, and above it a shuffle join,
whose hot partitions adaptive execution can split.
"""

from __future__ import annotations

from pyspark.sql import DataFrame

from wavescan.plans.storage import new_run_dir


def small_side(df: DataFrame) -> DataFrame:
    """`df` written as Parquet in the shared folder and read back."""
    if df.isStreaming:
        return df
    path = new_run_dir(df.sparkSession, "joined")
    df.write.parquet(path)
    return df.sparkSession.read.schema(df.schema).parquet(path)
