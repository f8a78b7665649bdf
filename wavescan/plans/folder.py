"""Every job of the engine over one folder of standard tables, with default parameters.

The folder holds wave_messages.parquet (compacted exports), wave_manifest.parquet (the
export catalogue), scan_results_first.parquet and scan_results_second.parquet (two stored
scan runs of an older archive), export_paths.parquet (the archive's directory listing)
and cohort_csns.parquet (a study cohort). Each function takes (spark, folder) and returns
a DataFrame; jobs that write tables write them to a fresh folder under the shared
checkpoint folder and return what they wrote.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from wavescan import schema as S
from wavescan.functions.timing import micros_between
from wavescan.operators import manifest as man
from wavescan.operators import encounters, pressure, quality, reports, series, signal, sites, summary, tables
from wavescan.operators.joins import small_side
from wavescan.operators.labels import label_selection as label_selection_op
from wavescan.operators.paths import backlog, resolve_paths
from wavescan.plans import merge, resumable, scan
from wavescan.plans.storage import ensure_checkpoint_dir, new_run_dir
from wavescan.sources import tables as src
from wavescan.streaming import scan as streaming


def _messages(spark: SparkSession, folder: str) -> DataFrame:
    return src.read_messages(spark, f"{folder}/wave_messages.parquet")


def _written(spark: SparkSession, table: DataFrame, name: str) -> DataFrame:
    """`table` written under a new run folder, as it was written."""
    path = src.write_table(table, new_run_dir(spark, name))
    return spark.read.schema(table.schema).parquet(path)


def _manifest(spark: SparkSession, folder: str) -> DataFrame:
    return src.read_manifest_table(spark, f"{folder}/wave_manifest.parquet")


def _first(spark: SparkSession, folder: str) -> DataFrame:
    return src.read_summary(spark, f"{folder}/scan_results_first.parquet")


def _second(spark: SparkSession, folder: str) -> DataFrame:
    return src.read_summary(spark, f"{folder}/scan_results_second.parquet")


def _cohort(spark: SparkSession, folder: str) -> DataFrame:
    return src.read_cohort(spark, f"{folder}/cohort_csns.parquet")


def _tables(spark: SparkSession, folder: str) -> summary.ScanTables:
    return summary.scan_tables(_messages(spark, folder))


def _summary(spark: SparkSession, folder: str) -> DataFrame:
    return summary.file_summary(_tables(spark, folder))


# Decoding and per-message views ------------------------------------------------------


def sample_decoding(spark: SparkSession, folder: str) -> DataFrame:
    return signal.sample_decoding(_messages(spark, folder))


def message_means(spark: SparkSession, folder: str) -> DataFrame:
    m = _messages(spark, folder)
    return signal.message_means(m, summary.scan_tables(m))


def message_spans(spark: SparkSession, folder: str) -> DataFrame:
    return signal.message_spans(_messages(spark, folder))


def qualifying_messages(spark: SparkSession, folder: str) -> DataFrame:
    m = _messages(spark, folder)
    return signal.qualifying_messages(m, summary.scan_tables(m))


# Channel and label statistics ---------------------------------------------------------


def channel_statistics(spark: SparkSession, folder: str) -> DataFrame:
    return summary.channel_statistics(_tables(spark, folder))


def approx_channel_medians(spark: SparkSession, folder: str) -> DataFrame:
    t = summary.scan_tables(_messages(spark, folder), median_accuracy=1000)
    return summary.channel_statistics(t)


def channel_range_check(spark: SparkSession, folder: str) -> DataFrame:
    return summary.channel_range_check(_tables(spark, folder))


def qualified_time(spark: SparkSession, folder: str) -> DataFrame:
    return summary.qualified_time(_tables(spark, folder))


def label_verdicts(spark: SparkSession, folder: str) -> DataFrame:
    return summary.label_verdicts(_tables(spark, folder))


def channel_vectors(spark: SparkSession, folder: str) -> DataFrame:
    return summary.channel_vectors(_tables(spark, folder))


def attribute_sets(spark: SparkSession, folder: str) -> DataFrame:
    return summary.attribute_sets(_tables(spark, folder))


def file_summary(spark: SparkSession, folder: str) -> DataFrame:
    return _summary(spark, folder)


def file_time_bounds(spark: SparkSession, folder: str) -> DataFrame:
    return summary.file_time_bounds(_messages(spark, folder))


def label_selection(spark: SparkSession, folder: str) -> DataFrame:
    return label_selection_op(_messages(spark, folder))


def qualifying_recordings(spark: SparkSession, folder: str) -> DataFrame:
    return _summary(spark, folder).select("file", "wave_label", "verdict", "qualified_us")


def coverage_ratio(spark: SparkSession, folder: str) -> DataFrame:
    return reports.coverage_ratio(_summary(spark, folder))


def encounter_qualified_time(spark: SparkSession, folder: str) -> DataFrame:
    return reports.encounter_qualified_time(_summary(spark, folder))


def location_qualified_time(spark: SparkSession, folder: str) -> DataFrame:
    return reports.location_qualified_time(_summary(spark, folder))


def encounter_daily_qualified_time(spark: SparkSession, folder: str) -> DataFrame:
    m = _messages(spark, folder)
    rows = signal.qualifying_rows(m, summary.scan_tables(m)).withColumn(
        "span_us", micros_between(F.col("neuron_time"), F.col("measurement_time"))
    )
    return reports.encounter_daily_qualified_time(rows)


def _tables_once(messages: DataFrame, labels: list[str] | None = None) -> summary.ScanTables:
    """The scan's tables for jobs that use several of them: messages are summarised once."""
    return summary.scan_tables(messages, labels, checkpoint=True)


def encounter_daily_coverage(spark: SparkSession, folder: str) -> DataFrame:
    m = _messages(spark, folder)
    return encounters.daily_coverage(m, _tables_once(m))


def encounter_signal_trend(spark: SparkSession, folder: str) -> DataFrame:
    return encounters.signal_trend(_messages(spark, folder), _cohort(spark, folder))


def perfusion_pressure_trend(spark: SparkSession, folder: str) -> DataFrame:
    m = _messages(spark, folder)
    return pressure.perfusion_trend(pressure.minute_pressures(m, _tables_once(m)))


def raised_pressure_episodes(spark: SparkSession, folder: str) -> DataFrame:
    m = _messages(spark, folder)
    return pressure.raised_episodes(pressure.minute_pressures(m, _tables_once(m)))


def site_acquisition_report(spark: SparkSession, folder: str) -> DataFrame:
    m = _messages(spark, folder)
    return sites.acquisition_report(m, _tables_once(m))


def site_signal_survey(spark: SparkSession, folder: str) -> DataFrame:
    m, labels = _messages(spark, folder), [S.DEFAULT_LABEL]
    return sites.signal_survey(m, _tables_once(m, labels), labels)


def label_qualification_rates(spark: SparkSession, folder: str) -> DataFrame:
    return reports.label_qualification_rates(_summary(spark, folder))


def approx_encounter_counts(spark: SparkSession, folder: str) -> DataFrame:
    return reports.approx_encounter_counts(_summary(spark, folder))


# Catalogue ------------------------------------------------------------------------------


def manifest_label_filter(spark: SparkSession, folder: str) -> DataFrame:
    return man.filter_label(_manifest(spark, folder))


def manifest_file_dates(spark: SparkSession, folder: str) -> DataFrame:
    return man.with_file_date(_manifest(spark, folder))


def manifest_date_cutoff(spark: SparkSession, folder: str) -> DataFrame:
    return man.filter_after(man.with_file_date(_manifest(spark, folder)))


def path_remap(spark: SparkSession, folder: str) -> DataFrame:
    return man.remap_paths(_manifest(spark, folder))


def manifest_file_selection(spark: SparkSession, folder: str) -> DataFrame:
    return man.select_files(_manifest(spark, folder))


def manifest_trial_selection(spark: SparkSession, folder: str) -> DataFrame:
    return man.trial_files(man.select_files(_manifest(spark, folder)))


def message_scan(spark: SparkSession, folder: str) -> DataFrame:
    return src.of_selected_files(_messages(spark, folder), small_side(man.select_files(_manifest(spark, folder))))


def dated_message_scan(spark: SparkSession, folder: str) -> DataFrame:
    """The selected files' messages from a copy of the table stored by recording date."""
    table = src.write_by_date(_messages(spark, folder), new_run_dir(spark, "messages_by_date"))
    return src.of_selected_files(src.read_by_date(spark, table), small_side(man.select_files(_manifest(spark, folder))))


def manifest_reconciliation(spark: SparkSession, folder: str) -> DataFrame:
    return _written(spark, man.reconcile(_manifest(spark, folder), _messages(spark, folder)), "manifest_reconciliation")


def manifest_build(spark: SparkSession, folder: str) -> DataFrame:
    return _written(spark, man.build_manifest(_messages(spark, folder)), "manifest_build")


# The flagship scan ----------------------------------------------------------------------


def waveform_scan(spark: SparkSession, folder: str) -> DataFrame:
    ensure_checkpoint_dir(spark)
    out = scan.waveform_scan(_manifest(spark, folder), _messages(spark, folder), new_run_dir(spark, "waveform_scan"))
    return out.summary


def file_rejects(spark: SparkSession, folder: str) -> DataFrame:
    chosen = man.select_files(_manifest(spark, folder))
    return _written(spark, scan.scan_messages(_messages(spark, folder), chosen)[1], "file_rejects")


def batch_report(spark: SparkSession, folder: str) -> DataFrame:
    chosen = man.select_files(_manifest(spark, folder))
    found, rejected = scan.scan_messages(_messages(spark, folder), chosen)
    return scan.batch_report(found, rejected)


def resumable_scan(spark: SparkSession, folder: str) -> DataFrame:
    ensure_checkpoint_dir(spark)
    out_dir = new_run_dir(spark, "resumable_scan")
    return resumable.resumable_scan(_manifest(spark, folder), f"{folder}/wave_messages.parquet", out_dir).summary


def streaming_waveform_scan(spark: SparkSession, folder: str) -> DataFrame:
    ensure_checkpoint_dir(spark)
    out_dir = new_run_dir(spark, "streaming_scan")
    stream = streaming.read_message_stream(spark, folder, "wave_messages.parquet")
    streaming.streaming_scan(stream, f"{out_dir}/tables", f"{out_dir}/checkpoint").awaitTermination()
    return streaming.read_streaming_scan(spark, f"{out_dir}/tables")[0]


def streaming_manifest_counts(spark: SparkSession, folder: str) -> DataFrame:
    ensure_checkpoint_dir(spark)
    out_dir = new_run_dir(spark, "streaming_counts")
    stream = streaming.read_message_stream(spark, folder, "wave_messages.parquet")
    streaming.streaming_manifest_counts(stream, f"{out_dir}/tables", f"{out_dir}/checkpoint").awaitTermination()
    return streaming.read_manifest_counts(spark, f"{out_dir}/tables")


# Stored scan results ----------------------------------------------------------------------


def summary_scan(spark: SparkSession, folder: str) -> DataFrame:
    return _first(spark, folder)


def batch_union(spark: SparkSession, folder: str) -> DataFrame:
    return _written(spark, tables.union_runs(_first(spark, folder), _second(spark, folder)), "batch_union")


def deduplication(spark: SparkSession, folder: str) -> DataFrame:
    return _written(spark, tables.deduplicate(_first(spark, folder)), "deduplication")


def dedup_report(spark: SparkSession, folder: str) -> DataFrame:
    return tables.dedup_report(_first(spark, folder))


def duplicate_rows(spark: SparkSession, folder: str) -> DataFrame:
    return _written(spark, tables.duplicate_rows(_first(spark, folder)), "duplicate_rows")


def run_comparison(spark: SparkSession, folder: str) -> DataFrame:
    return tables.compare_runs(_first(spark, folder), _second(spark, folder))


def summary_channel_rows(spark: SparkSession, folder: str) -> DataFrame:
    return tables.channel_rows(_first(spark, folder))


def duplicate_messages(spark: SparkSession, folder: str) -> DataFrame:
    return tables.duplicate_messages(_messages(spark, folder))


def summary_merge(spark: SparkSession, folder: str) -> DataFrame:
    ensure_checkpoint_dir(spark)
    return merge.summary_merge(_first(spark, folder), _second(spark, folder), new_run_dir(spark, "summary_merge")).merged


def cohort_report(spark: SparkSession, folder: str) -> DataFrame:
    ensure_checkpoint_dir(spark)
    out_dir = new_run_dir(spark, "cohort_report")
    return merge.cohort_report(_first(spark, folder), _second(spark, folder), _cohort(spark, folder), out_dir)


def summary_refresh(spark: SparkSession, folder: str) -> DataFrame:
    listing = src.read_export_paths(spark, f"{folder}/export_paths.parquet")
    return merge.summary_refresh(_first(spark, folder), _second(spark, folder), listing, new_run_dir(spark, "summary_refresh"))


def path_resolution(spark: SparkSession, folder: str) -> DataFrame:
    listing = src.read_export_paths(spark, f"{folder}/export_paths.parquet")
    return _written(spark, resolve_paths(_first(spark, folder), listing), "path_resolution")


def scan_backlog(spark: SparkSession, folder: str) -> DataFrame:
    listing = src.read_export_paths(spark, f"{folder}/export_paths.parquet")
    stored = _first(spark, folder).select("file").union(_second(spark, folder).select("file"))
    return _written(spark, backlog(stored, listing), "scan_backlog")


def qualification_report(spark: SparkSession, folder: str) -> DataFrame:
    return reports.qualification_report(_first(spark, folder))


def qualifying_locations(spark: SparkSession, folder: str) -> DataFrame:
    return reports.qualifying_locations(_first(spark, folder))


def cohort_filter(spark: SparkSession, folder: str) -> DataFrame:
    return _written(spark, reports.cohort_rows(_first(spark, folder), _cohort(spark, folder)), "cohort_filter")


def cohort_totals(spark: SparkSession, folder: str) -> DataFrame:
    return reports.cohort_totals(_first(spark, folder), _cohort(spark, folder))


def encounter_timeline(spark: SparkSession, folder: str) -> DataFrame:
    return reports.encounter_timeline(_first(spark, folder), _cohort(spark, folder))


def nth_file_of_encounter(spark: SparkSession, folder: str) -> DataFrame:
    return reports.nth_file(_first(spark, folder), _cohort(spark, folder), n=-2)


# Data quality --------------------------------------------------------------------------------


def span_anomalies(spark: SparkSession, folder: str) -> DataFrame:
    return quality.span_anomalies(_messages(spark, folder))


def data_type_profile(spark: SparkSession, folder: str) -> DataFrame:
    return quality.data_type_profile(_messages(spark, folder))


# Sample series -------------------------------------------------------------------------------


def signal_selection(spark: SparkSession, folder: str) -> DataFrame:
    return series.select_signal(_messages(spark, folder))


def sample_series(spark: SparkSession, folder: str) -> DataFrame:
    return series.sample_series(_messages(spark, folder))


def sample_timestamps(spark: SparkSession, folder: str) -> DataFrame:
    return series.sample_timestamps(_messages(spark, folder))


def qualified_channel_series(spark: SparkSession, folder: str) -> DataFrame:
    m = _messages(spark, folder)
    return series.qualified_channel_series(m, summary.scan_tables(m))


def channel_gaps(spark: SparkSession, folder: str) -> DataFrame:
    m = _messages(spark, folder)
    return series.channel_gaps(signal.qualifying_rows(m, summary.scan_tables(m)))


def encounter_waveform_series(spark: SparkSession, folder: str) -> DataFrame:
    m = _messages(spark, folder)
    found = summary.file_summary(summary.scan_tables(m))
    picked = reports.nth_file(found, _cohort(spark, folder), n=-2)
    return series.encounter_series(m, picked)

