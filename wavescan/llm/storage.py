"""Intermediate tables of the text jobs, in the cluster's shared folder."""

from __future__ import annotations

from pyspark.sql import DataFrame

from wavescan.plans.storage import new_run_dir


def stored(df: DataFrame, name: str) -> DataFrame:
    """`df` written once as Parquet under `spark.checkpoint.dir` and read back.

    This cuts the lineage, survives lost executors, and lets the planner choose joins by the
    real size of the table.
    """
    path = new_run_dir(df.sparkSession, name)
    df.write.parquet(path)
    return df.sparkSession.read.schema(df.schema).parquet(path)
