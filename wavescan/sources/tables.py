"""Readers and writers of the engine's Parquet tables.

Every read declares its schema, so Spark prunes columns and pushes filters into the
Parquet scan and never infers types from the data.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from wavescan import schema as S
from wavescan.functions.paths import file_date

COHORT_SCHEMA = T.StructType([T.StructField("csn", T.StringType()), T.StructField("added_on", T.DateType())])
PATHS_SCHEMA = T.StructType([T.StructField("path", T.StringType())])


def read_messages(spark: SparkSession, path: str) -> DataFrame:
    """A compacted table of waveform messages (one row per message, with its `file`)."""
    return spark.read.schema(S.MESSAGE_SCHEMA).parquet(path)


def write_by_date(messages: DataFrame, path: str, tasks_per_date: int = 1) -> str:
    """Write messages in one folder for each date in their files' names, so that scans of selected
    files skip the other dates. A date's files are dealt to `tasks_per_date` tasks."""
    spread = F.pmod(F.xxhash64("file"), F.lit(tasks_per_date))
    dated = messages.withColumn("file_date", file_date(F.col("file")))
    dated.repartition("file_date", spread).sortWithinPartitions("file_date", "file").write.partitionBy("file_date").parquet(path)
    return path


def read_by_date(spark: SparkSession, path: str) -> DataFrame:
    """A message table stored by `write_by_date`, with the column `file_date`."""
    return spark.read.schema(T.StructType([*S.MESSAGE_SCHEMA.fields, T.StructField("file_date", T.DateType())])).parquet(path)


def of_selected_files(messages: DataFrame, paths: DataFrame) -> DataFrame:
    """The messages of the files named in `paths` (column `path`), each as often as it occurs.

    From a table stored by date, only the folders of the selected files' dates are read: their
    distinct dates, a few hundred for each year of recording, become a filter of the scan.
    """
    files = paths.select(F.col("path").alias("file"))
    if "file_date" in messages.columns:
        dates = [r[0] for r in files.select(file_date(F.col("file"))).distinct().collect()]
        undated = F.col("file_date").isNull() if None in dates else F.lit(False)
        messages = messages.where(F.col("file_date").isin([d for d in dates if d]) | undated).drop("file_date")
    return messages.join(files, "file", "left_semi")


def read_manifest_table(spark: SparkSession, path: str) -> DataFrame:
    """The export catalogue stored as Parquet: label, count, file."""
    return spark.read.schema(S.MANIFEST_SCHEMA).parquet(path)


def read_summary(spark: SparkSession, path: str) -> DataFrame:
    """A stored scan summary under the engine's column names.

    Stored results written by the scanner use its original names (csn, icp_time_us,
    wavelabel, include_exclude, ..., or the older "icp time", "include/exclude", ...); those are
    renamed. A table already written by this
    engine is returned as it is. Values and array element order are unchanged.
    """
    df = spark.read.parquet(path)
    return as_summary(df)


def as_summary(df: DataFrame) -> DataFrame:
    """Rename a stored summary's columns to the engine's names and fix the column order."""
    if "include_exclude" in df.columns:
        df = df.withColumnsRenamed(S.STORED_SUMMARY_NAMES)
    elif "include/exclude" in df.columns:
        df = df.withColumnsRenamed(S.ORIGINAL_SUMMARY_NAMES)
    return df.select(*[F.col(f.name).cast(f.dataType) for f in S.SUMMARY_SCHEMA.fields])


def read_export_paths(spark: SparkSession, path: str) -> DataFrame:
    """Directory listing of archived export files: one `path` per file."""
    return spark.read.schema(PATHS_SCHEMA).parquet(path)


def read_cohort(spark: SparkSession, path: str) -> DataFrame:
    """Encounters of a study cohort: csn, added_on."""
    return spark.read.schema(COHORT_SCHEMA).parquet(path)


def write_table(df: DataFrame, path: str, mode: str = "overwrite") -> str:
    """Write a DataFrame as Parquet and return the path."""
    df.write.mode(mode).parquet(path)
    return path
