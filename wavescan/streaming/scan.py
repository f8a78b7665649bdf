"""Summaries and catalogue counts kept current while messages arrive.

The scan is a Structured Streaming query whose foreachBatch sink reduces each micro-batch to the
summary's mergeable partial results, merges them into those of the days it touches, and derives the
summary and rejects of those days anew, with exact medians as in the batch job. Partial results,
summary and rejects are published together once for each micro-batch. One that is repeated after a
restart from the checkpoint is either found finished or starts from the tables before it.

The catalogue counts are a plain streaming aggregation in update mode, whose changed keys replace
the stored ones in the same way.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession

from wavescan import schema as S
from wavescan.operators.labels import normalize_labels
from wavescan.operators.manifest import build_manifest
from wavescan.operators.partial import merged, partial_results, partial_schemas, tables_from_partial
from wavescan.operators.summary import file_summary, rejects
from wavescan.plans.scan import SCAN_TABLES
from wavescan.plans.storage import PublishedTables
from wavescan.streaming.days import DailyTables


def read_message_stream(
    spark: SparkSession, folder: str, name_glob: str | None = None, max_files_per_trigger: int | None = None
) -> DataFrame:
    """Messages arriving as Parquet files in `folder` (only names matching `name_glob`
    when given), with the declared schema."""
    reader = spark.readStream.schema(S.MESSAGE_SCHEMA)
    if name_glob:
        reader = reader.option("pathGlobFilter", name_glob)
    if max_files_per_trigger:
        reader = reader.option("maxFilesPerTrigger", str(max_files_per_trigger))
    return reader.parquet(folder)


def streaming_scan(
    stream: DataFrame,
    out_dir: str,
    checkpoint_dir: str,
    labels: Sequence[str] | None = None,
    lo: float = S.DEFAULT_LO,
    hi: float = S.DEFAULT_HI,
    available_now: bool = True,
):
    """Start the streaming summary of `stream` into `out_dir`; returns the StreamingQuery.

    With `available_now`, the query processes everything available and stops. An output folder
    belongs to one checkpoint folder.
    """
    wanted = normalize_labels(labels)
    out = DailyTables(stream.sparkSession, out_dir, checkpoint_dir)
    schemas = partial_schemas(stream.sparkSession)

    def per_batch(batch: DataFrame, batch_id: int) -> None:
        if out.finished(batch_id):
            return
        folder = out.new_folder()
        arrived = {t: out.store(rows, f"{folder}/new_{t}") for t, rows in partial_results(batch, wanted).items()}
        days = {day for parts in arrived.values() for day in parts}
        both = {t: out.read(t, s, days).unionByName(out.rows(arrived[t], s)) for t, s in schemas.items()}
        tables = {t: out.store(rows, f"{folder}/{t}") for t, rows in merged(both).items()}
        scan = tables_from_partial({t: out.rows(tables[t], s) for t, s in schemas.items()}, wanted, lo, hi)
        tables["summary"] = out.store(file_summary(scan), f"{folder}/summary")
        tables["rejects"] = out.store(rejects(scan), f"{folder}/rejects")
        for t in arrived:
            out.files.remove(f"{out_dir}/{folder}/new_{t}")
        out.replace(batch_id, days, tables)

    writer = stream.writeStream.option("checkpointLocation", checkpoint_dir).foreachBatch(per_batch)
    if available_now:
        writer = writer.trigger(availableNow=True)
    return writer.start()


def read_streaming_scan(spark: SparkSession, out_dir: str) -> tuple[DataFrame, DataFrame]:
    """Current (summary, rejects) of a streaming scan."""
    out = PublishedTables(spark, out_dir)
    return tuple(out.read(table, schema) for table, schema in SCAN_TABLES.items())


def streaming_manifest_counts(stream: DataFrame, out_dir: str, checkpoint_dir: str, available_now: bool = True):
    """Start the streaming catalogue counts of `stream` into `out_dir`; returns the query."""
    counts = build_manifest(stream)
    out = DailyTables(stream.sparkSession, out_dir, checkpoint_dir)

    def per_batch(batch: DataFrame, batch_id: int) -> None:
        if out.finished(batch_id):
            return
        folder = out.new_folder()
        changed = out.store(batch, f"{folder}/changed")
        new = out.rows(changed, S.MANIFEST_SCHEMA)
        kept = out.read("counts", S.MANIFEST_SCHEMA, set(changed)).join(new, ["file", "label"], "left_anti")
        counted = out.store(kept.unionByName(new), f"{folder}/counts")
        out.files.remove(f"{out_dir}/{folder}/changed")
        out.replace(batch_id, set(changed), {"counts": counted})

    writer = (
        counts.writeStream.outputMode("update")
        .option("checkpointLocation", checkpoint_dir)
        .foreachBatch(per_batch)
    )
    if available_now:
        writer = writer.trigger(availableNow=True)
    return writer.start()


def read_manifest_counts(spark: SparkSession, out_dir: str) -> DataFrame:
    """Current catalogue counts: one row for each (file, label)."""
    return PublishedTables(spark, out_dir).read("counts", S.MANIFEST_SCHEMA)
