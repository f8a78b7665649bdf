"""Scans that must survive stops, damaged files and differing exporters. All rows are made up."""

from __future__ import annotations

import os
import re
from datetime import datetime
from pathlib import Path

import pyarrow as pa
import pyarrow.parquet as pq
import pytest
from pyspark.sql import functions as F

from helpers import golden_rows, messages_df, sorted_rows
from wavescan import schema as S
from wavescan.operators import manifest as man
from wavescan.operators import summary as su
from wavescan.plans import exports, resumable, scan
from wavescan.plans.storage import PublishedTables, new_run_dir
from wavescan.sources import exports as export_files
from wavescan.sources import tables as src
from wavescan.sources.manifest import write_manifest

NAME = "{}-w-2025-05-02.parquet"
TIMES = ("NeuronTime", "MeasurementTime")


def export_table(rows=None, repeat=1):
    """One export file's content."""
    rows = (rows or golden_rows()) * repeat
    kinds = {c: pa.timestamp("us") if c in TIMES else pa.string() for c in S.EXPORT_COLUMNS}
    return pa.table({c: pa.array([r[i + 1] for r in rows], kinds[c]) for i, c in enumerate(S.EXPORT_COLUMNS)})


def catalogue_of(spark, root, names):
    rows = [("P", 5, "Z:\\icu\\" + NAME.format(n)) for n in names]
    return write_manifest(spark.createDataFrame(rows, S.MANIFEST_SCHEMA), f"{root}/catalogue", single_file=True)


def export_folder(spark, name):
    root = new_run_dir(spark, name).removeprefix("file:")
    Path(f"{root}/icu").mkdir(parents=True)
    return root


def test_exports_in_every_form_give_the_same_summary(spark):
    root = export_folder(spark, "test-forms")
    table = export_table()
    forms = {"ms": pa.timestamp("ms"), "us": pa.timestamp("us"), "ns": pa.timestamp("ns"), "usz": pa.timestamp("us", "UTC"), "nsz": pa.timestamp("ns", "America/New_York")}
    for name, kind in forms.items():
        own = table
        for c in TIMES:
            own = own.set_column(own.schema.get_field_index(c), c, own[c].cast(kind))
        own = own.select(own.column_names[::-1]).append_column("Extra", pa.array(range(len(own))))
        pq.write_table(own, f"{root}/icu/{NAME.format(name)}")
    odd_name = "a b+%41[1]"
    pq.write_table(table, f"{root}/icu/{NAME.format(odd_name)}")
    csv = catalogue_of(spark, root, [*forms, odd_name])
    zone = spark.conf.get("spark.sql.session.timeZone")
    spark.conf.set("spark.sql.session.timeZone", "Asia/Tokyo")
    try:
        out = exports.export_scan(spark, csv, f"{root}/out", scan.Selection(new=root, label="P"))
        assert out.rejects.isEmpty()
        got = out.summary.where("wave_label = 'P'").collect()
    finally:
        spark.conf.set("spark.sql.session.timeZone", zone)
    assert {r.file for r in got} == {f"{root}/icu/{NAME.format(n)}" for n in [*forms, odd_name]}
    want = su.file_summary(su.scan_tables(messages_df(spark, golden_rows()))).where("wave_label = 'P'").first()
    assert {tuple(map(repr, r[:-1])) for r in got} == {tuple(map(repr, want[:-1]))}
    assert want.start_time == datetime(2025, 5, 2, 10, 0, 0)


def test_damaged_exports_are_named_and_the_rest_is_scanned(spark):
    root = export_folder(spark, "test-damage")

    def path(name):
        return f"{root}/icu/{NAME.format(name)}"

    table = export_table(repeat=400)
    for n in ("good", "text", "short", "first", "data", "label"):
        pq.write_table(table, path(n), row_group_size=600, compression="zstd", use_dictionary=False)
    pq.write_table(table.slice(0, 0), path("empty"))
    pq.write_table(table.drop(["Data"]), path("absent"))
    at = table.schema.get_field_index("NeuronTime")
    pq.write_table(table.set_column(at, "NeuronTime", table["NeuronTime"].cast(pa.int64())), path("number"))
    Path(path("text")).write_bytes(b"made-up bytes, not a Parquet file")
    Path(path("short")).write_bytes(Path(path("short")).read_bytes()[:-40])

    def damage_page(name, column, group):
        """Overwrite the middle of one column's pages; the footer stays sound."""
        meta = pq.read_metadata(path(name)).row_group(group)
        chunk = next(meta.column(i) for i in range(meta.num_columns) if meta.column(i).path_in_schema == column)
        content = bytearray(Path(path(name)).read_bytes())
        middle = chunk.data_page_offset + chunk.total_compressed_size // 2
        content[chunk.data_page_offset : middle] = b"\xff" * (middle - chunk.data_page_offset)
        Path(path(name)).write_bytes(content)

    damage_page("first", "CSN", 0)
    damage_page("data", "Data", 3)
    damage_page("label", "WaveLabel", 2)
    names = ["good", "text", "short", "first", "data", "label", "empty", "absent", "number", "nowhere"]
    out = exports.export_scan(spark, catalogue_of(spark, root, names), f"{root}/out", scan.Selection(new=root, label="P"), files_per_group=4)
    reasons = {r.file: r.reason for r in out.rejects.collect()}
    unreadable = {path(n): S.UNREADABLE for n in ("text", "short", "first", "data", "label")}
    assert reasons == unreadable | {path("absent"): S.BAD_SCHEMA, path("number"): S.BAD_SCHEMA, path("nowhere"): S.MISSING_FILE}
    assert {r.file for r in out.summary.collect()} == {path("good")}
    assert not list(Path(f"{root}/out").glob("finished_groups/*/messages"))


def test_export_scan_continues_after_a_stop(spark, monkeypatch):
    root = export_folder(spark, "test-export-stop")
    names = [f"f{i}" for i in range(8)]
    for n in names:
        pq.write_table(export_table(), f"{root}/icu/{NAME.format(n)}")
    csv = catalogue_of(spark, root, names)
    read, batches = exports.read_exports, []

    def stop_at_second(spark, paths):
        batches.append(set(paths))
        if len(batches) == 2:
            raise RuntimeError("stopped on purpose")
        return read(spark, paths)

    monkeypatch.setattr(exports, "read_exports", stop_at_second)

    def run():
        return exports.export_scan(spark, csv, f"{root}/out", scan.Selection(new=root, label="P"), files_per_group=3)

    with pytest.raises(RuntimeError, match="on purpose"):
        run()
    assert scan.read_scan(spark, f"{root}/out").summary.isEmpty()
    out = run()
    assert not batches[0] & set().union(*batches[2:])  # the finished files are not read again
    assert out.summary.where("wave_label = 'P'").count() == len(names)


def test_resumable_scan_does_not_read_finished_parts_again(spark, data_dir):
    folder = str(data_dir / "sf0.01")
    manifest = src.read_manifest_table(spark, f"{folder}/wave_manifest.parquet")
    messages = src.read_messages(spark, f"{folder}/wave_messages.parquet")
    root = new_run_dir(spark, "test-resumable").removeprefix("file:")
    # Messages of one recording lie in several parts.
    messages.repartition(4).write.parquet(f"{root}/messages")
    parts = sorted(Path(f"{root}/messages").glob("*.parquet"))
    last, first = parts[-1].read_bytes(), parts[0].stat()
    parts[-1].write_bytes(b"made-up damage")

    def run():
        return resumable.resumable_scan(manifest, f"{root}/messages", f"{root}/out", files_per_group=1)

    with pytest.raises(Exception, match="parquet"):
        run()
    assert len(list(Path(f"{root}/out/finished_groups").iterdir())) == 3
    # The first part can no longer be read, though its name, size and time are the same.
    parts[-1].write_bytes(last)
    parts[0].write_bytes(b"\0" * first.st_size)
    os.utime(parts[0], ns=(first.st_atime_ns, first.st_mtime_ns))
    out = run()
    summary, rejected = scan.scan_messages(messages, man.select_files(manifest))
    assert sorted_rows(out.summary) == sorted_rows(summary)
    assert sorted_rows(out.rejects.select("file", "reason")) == sorted_rows(rejected.select("file", "reason"))
    assert sorted_rows(scan.read_scan(spark, f"{root}/out").summary) == sorted_rows(summary)


def test_readers_see_the_old_tables_until_all_new_ones_are_written(spark, monkeypatch):
    out_dir = new_run_dir(spark, "test-publish")
    tables = su.scan_tables(messages_df(spark, golden_rows()))
    summary, rejected = su.file_summary(tables), su.rejects(tables)
    scan.publish_scan(summary, rejected, out_dir)
    before = sorted_rows(scan.read_scan(spark, out_dir).summary)

    def stop(*_):
        raise RuntimeError("stopped on purpose")

    with monkeypatch.context() as patched:
        patched.setattr(scan, "batch_report", stop)  # summary and rejects are written by then
        with pytest.raises(RuntimeError, match="on purpose"):
            scan.publish_scan(summary.limit(0), rejected, out_dir)
    assert sorted_rows(scan.read_scan(spark, out_dir).summary) == before
    scan.publish_scan(summary.limit(0), rejected, out_dir)
    assert scan.read_scan(spark, out_dir).summary.isEmpty()
    counts = PublishedTables(spark, out_dir).read("report", scan.batch_report(summary, rejected).schema).first()
    assert tuple(counts) == (0, 0)


def test_tables_by_date_skip_the_dates_of_other_files(spark):
    root = new_run_dir(spark, "test-dates")
    files = [f"/m/a-w-2025-05-0{d}.parquet" for d in (1, 2, 3)] + ["/m/b-w-2025-05-02.parquet", "/m/undated.parquet"]
    rows = [(f, *r[1:]) for f in files for r in golden_rows()]
    src.write_by_date(messages_df(spark, rows), root, tasks_per_date=2)
    stored = src.read_by_date(spark, root)
    assert sorted_rows(stored.drop("file_date")) == sorted_rows(messages_df(spark, rows))
    for wanted in (files[1:2], files[3:], ["/m/none-2020-01-01.parquet"]):
        paths = spark.createDataFrame([(f,) for f in wanted], "path string")
        picked = src.of_selected_files(stored, paths)
        assert sorted_rows(picked) == sorted_rows(messages_df(spark, rows).where(F.col("file").isin(wanted)))
    plan = src.of_selected_files(stored, spark.createDataFrame([(files[1],)], "path string"))
    filters = re.search(r"PartitionFilters: \[([^\]]*)", plan._jdf.queryExecution().executedPlan().toString())
    assert "file_date" in filters[1]
    for part in Path(root.removeprefix("file:")).glob("file_date=*/*.parquet"):
        if part.parent.name != "file_date=2025-05-02":
            part.write_bytes(b"made-up damage, which nothing may read")
    assert plan.count() == len(golden_rows())


def test_exports_are_looked_up_in_few_tasks(spark, tmp_path):
    paths = [f"{tmp_path}/{i}.parquet" for i in range(export_files.LOOKUP_TASKS + 20)]
    for path in paths:
        Path(path).write_bytes(b"made up for the test, not Parquet")
    setting = "spark.sql.sources.parallelPartitionDiscovery.parallelism"
    before, tracker = spark.conf.get(setting), spark.sparkContext.statusTracker()
    spark.sparkContext.setJobGroup("lookup", "looking up exports")
    try:
        found = export_files.read_exports(spark, paths)
        stages = [tracker.getStageInfo(s) for j in tracker.getJobIdsForGroup("lookup") for s in tracker.getJobInfo(j).stageIds]
    finally:
        spark.sparkContext.setLocalProperty("spark.jobGroup.id", None)
    assert stages and max(s.numTasks for s in stages) <= export_files.LOOKUP_TASKS
    assert spark.conf.get(setting) == before and found.where("reason = 'unreadable'").count() == len(paths)
