"""End-to-end jobs: streaming scan and counts, and every job on odd tables."""

from __future__ import annotations

from pathlib import Path

import pyarrow.parquet as pq
import pytest
from pyspark.sql import functions as F

from helpers import golden_rows, messages_df, replace, sorted_rows
from wavescan import schema as S
from wavescan.operators import manifest as man
from wavescan.operators import summary as su
from wavescan.plans.storage import new_run_dir
from wavescan.sources import tables as src
from wavescan.streaming import scan as streaming
from wavescan.streaming.days import DailyTables


def out_parts(out_dir, table):
    """Rows of a table in all Parquet files below its output folder."""
    return sum(pq.read_metadata(p).num_rows for p in Path(out_dir).glob(f"parts/*/{table}/*/*.parquet"))


def test_streaming_scan_in_several_batches_with_restart(spark, data_dir):
    root = new_run_dir(spark, "test-stream")
    messages = src.read_messages(spark, str(data_dir / "sf0.001" / "wave_messages.parquet"))
    # Split the table into files that arrive as separate micro-batches.
    parts = messages.withColumn("_part", F.pmod(F.xxhash64("file", "neuron_time"), F.lit(4)))
    for k in range(4):
        parts.where(F.col("_part") == k).drop("_part").write.parquet(f"{root}/in/part={k}")
    stream_dir = f"{root}/in"
    out_dir, ckpt = f"{root}/out", f"{root}/ckpt"

    def run(limit):
        stream = spark.readStream.schema(S.MESSAGE_SCHEMA).option("maxFilesPerTrigger", limit).option(
            "recursiveFileLookup", "true"
        ).parquet(stream_dir)
        streaming.streaming_scan(stream, out_dir, ckpt).awaitTermination()

    run(1)
    run(2)  # a restart from the same checkpoint finds nothing new and changes nothing
    found, rejected = streaming.read_streaming_scan(spark, out_dir)
    assert out_parts(out_dir, "summary") == found.count()  # no superseded row is left in storage
    tables = su.scan_tables(messages)
    assert sorted_rows(found) == sorted_rows(su.file_summary(tables))
    assert sorted_rows(rejected.select("file", "reason")) == sorted_rows(su.rejects(tables).select("file", "reason"))


def test_streaming_scan_starts_with_unlabelled_messages(spark):
    root = new_run_dir(spark, "test-stream-unlabelled")
    unlabelled = [replace([r], 0, wave_label=None)[0] for r in golden_rows()]
    for rows in (unlabelled, golden_rows()):
        messages_df(spark, rows).coalesce(1).write.mode("append").parquet(f"{root}/in")
        stream = streaming.read_message_stream(spark, f"{root}/in")
        streaming.streaming_scan(stream, f"{root}/out", f"{root}/ckpt").awaitTermination()
    found, rejected = streaming.read_streaming_scan(spark, f"{root}/out")
    want = su.file_summary(su.scan_tables(messages_df(spark, [*unlabelled, *golden_rows()])))
    assert sorted_rows(found) == sorted_rows(want) and found.count() == 2 and rejected.isEmpty()


def test_streaming_scan_stopped_before_a_batch_is_published(spark, monkeypatch):
    """The batch's tables are written but not published; after the restart it counts once."""
    root = new_run_dir(spark, "test-stream-stopped")
    rows = golden_rows()

    def run(part):
        messages_df(spark, part).coalesce(1).write.mode("append").parquet(f"{root}/in")
        stream = streaming.read_message_stream(spark, f"{root}/in")
        streaming.streaming_scan(stream, f"{root}/out", f"{root}/ckpt").awaitTermination()

    run(rows[:3])
    before = sorted_rows(streaming.read_streaming_scan(spark, f"{root}/out")[0])

    def stop(*_):
        raise RuntimeError("stopped on purpose")

    with monkeypatch.context() as patched:
        patched.setattr(DailyTables, "replace", stop)
        with pytest.raises(Exception, match="stopped on purpose"):
            run(rows[3:])
    assert sorted_rows(streaming.read_streaming_scan(spark, f"{root}/out")[0]) == before
    stream = streaming.read_message_stream(spark, f"{root}/in")
    streaming.streaming_scan(stream, f"{root}/out", f"{root}/ckpt").awaitTermination()
    want = su.file_summary(su.scan_tables(messages_df(spark, rows)))
    assert sorted_rows(streaming.read_streaming_scan(spark, f"{root}/out")[0]) == sorted_rows(want)
    with pytest.raises(Exception, match="another stream"):
        streaming.streaming_scan(stream, f"{root}/out", f"{root}/other").awaitTermination()


def test_streaming_counts_replace_changed_keys(spark):
    root = new_run_dir(spark, "test-stream-changed-counts")
    for part in (golden_rows()[:2], golden_rows()[2:]):
        messages_df(spark, part).coalesce(1).write.mode("append").parquet(f"{root}/in")
        stream = streaming.read_message_stream(spark, f"{root}/in")
        streaming.streaming_manifest_counts(stream, f"{root}/out", f"{root}/ckpt").awaitTermination()
    got = streaming.read_manifest_counts(spark, f"{root}/out")
    assert {(r.label, r["count"]) for r in got.collect()} == {("P", 5), ("ECG", 1)} and got.count() == 2


def test_streaming_manifest_counts(spark, data_dir):
    root = new_run_dir(spark, "test-stream-counts")
    stream = streaming.read_message_stream(spark, str(data_dir / "sf0.001"), "wave_messages.parquet")
    streaming.streaming_manifest_counts(stream, f"{root}/out", f"{root}/ckpt").awaitTermination()
    got = streaming.read_manifest_counts(spark, f"{root}/out")
    want = man.build_manifest(src.read_messages(spark, str(data_dir / "sf0.001" / "wave_messages.parquet")))
    assert sorted_rows(got) == sorted_rows(want)


def test_odd_tables_run_every_job(spark, data_dir):
    from wavescan.plans import folder

    odd = str(data_dir.parent / "odd") if (data_dir.parent / "odd").exists() else str(data_dir / "odd")
    for name in ["file_summary", "file_rejects", "sample_decoding", "cohort_totals", "path_resolution",
                 "manifest_reconciliation", "qualified_channel_series", "encounter_waveform_series"]:
        getattr(folder, name)(spark, odd).write.format("noop").mode("overwrite").save()
