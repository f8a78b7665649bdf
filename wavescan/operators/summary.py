"""Per-file, per-label summary of waveform messages: the engine's core job.

Plan, chosen so that message payloads never cross a shuffle:

1. Decoding pass: reads only keys, type and payload, decodes each payload in place (JVM
   expressions) to a mean and two error flags, and aggregates at (channel, distinct mean)
   grain. Spark aggregates partially on the map side, so repeated messages and repeated
   means collapse before the shuffle; the value counts then give each channel's mean,
   min, max and exact median.
2. Attribute pass: never reads the payload; aggregates time bounds, counts, span sums,
   declared types and attribute sets at channel grain, partially on the map side.
3. Both per-channel parts are appended and hash-partitioned by file once. Label-level type
   checks, file time bounds and reject reasons are windows over that partitioning, and the
   label rows are an aggregation over it, so no further exchange is planned.

Rows of labels that are not summarised (and rows with a null label) are folded into a
single bounds-only group per file: they still set the file's time bounds but are never
decoded and can never cause a reject.
"""

from __future__ import annotations

from collections.abc import Sequence
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from wavescan import schema as S
from wavescan.functions import decode
from wavescan.functions.timing import micros_between
from wavescan.operators.labels import normalize_labels, selected
from wavescan.plans.storage import ensure_checkpoint_dir

ATTRIBUTES = [
    ("csn", "csns"),
    ("point_of_care", "points_of_care"),
    ("room_bed", "rooms"),
    ("bed", "beds"),
    ("facility", "facilities"),
    ("device_attributes", "device_attributes"),
    ("wave_id", "wave_ids"),
]
CHANNEL_KEY = ["file", "wave_label", "channel_id"]
LABEL_KEY = ["file", "wave_label"]


def _when_selected():
    sel = F.col("_sel")

    def when_sel(c: Column) -> Column:
        return F.when(sel, c)

    return sel, when_sel


def message_facts(messages: DataFrame, labels: Sequence[str] | None = None) -> DataFrame:
    """Per-message reduction: everything later stages need, without the payload.

    Columns: file, _sel, wave_label, channel_id, neuron_time, measurement_time,
    data_type, type_missing, message_mean, span_us, bad_double, bad_declared and the raw
    attribute columns. Label, channel and everything derived from the payload are null
    for rows of labels that are not summarised.
    """
    sel, when_sel = _when_selected()
    staged = messages.withColumn("_sel", selected(F.col("wave_label"), labels))
    decoded = _decoded(staged, when_sel)
    return decoded.select(
        "file",
        "_sel",
        when_sel(F.col("wave_label")).alias("wave_label"),
        when_sel(F.col("channel_id")).alias("channel_id"),
        "neuron_time",
        "measurement_time",
        when_sel(F.col("data_type")).alias("data_type"),
        F.when(sel, F.col("data_type").isNull()).alias("type_missing"),
        "message_mean",
        when_sel(micros_between(F.col("neuron_time"), F.col("measurement_time"))).alias("span_us"),
        "bad_double",
        "bad_declared",
        *[when_sel(F.col(src)).alias(src) for src, _ in ATTRIBUTES],
    )


def _decoded(staged: DataFrame, when_sel) -> DataFrame:
    """Add message_mean, bad_double and bad_declared to rows carrying _sel and data."""
    sel = F.col("_sel")
    data = F.col("data")
    staged = staged.withColumns(
        {
            "_own": when_sel(decode.accepted_type(F.col("data_type"))),
            "_vals": when_sel(decode.parsed_values(data)),
        }
    ).withColumn("_bad_declared", when_sel(decode.bad_declared(data, F.col("_own"))))
    fallback = F.when(sel & data.isNotNull(), decode.array_mean(decode.parsed_values(decode.normalized(data))))
    bad_double = decode.bad_double(data, F.col("_own"), F.col("_bad_declared"))
    return staged.withColumns(
        {
            "message_mean": F.coalesce(decode.array_mean(F.col("_vals")), fallback),
            "bad_double": when_sel(bad_double),
            "bad_declared": F.col("_bad_declared"),
        }
    ).drop("_own", "_vals", "_bad_declared")


CHANNEL_GROUP = ["file", "_sel", "wave_label", "channel_id"]


def value_counts(messages: DataFrame, labels: Sequence[str] | None = None) -> DataFrame:
    """Decoding pass: one row per (channel, distinct message mean) of summarised labels with
    its number of messages (_c) and whether any of them fails to decode.

    Only the key columns, the type and the payload are read. Repeated messages and
    repeated means collapse here, on the map side, before the shuffle.
    """
    _, when_sel = _when_selected()
    picked = messages.where(selected(F.col("wave_label"), labels)).select(
        "file", "wave_label", "channel_id", "data_type", "data"
    )
    staged = picked.withColumn("_sel", F.lit(True))
    decoded = _decoded(staged, when_sel)
    return decoded.groupBy(*CHANNEL_GROUP, "message_mean").agg(
        F.count(F.lit(1)).alias("_c"),
        F.bool_or("bad_double").alias("bad_double"),
        F.bool_or("bad_declared").alias("bad_declared"),
    )


def value_statistics(values: DataFrame) -> DataFrame:
    """Per channel, from its distinct means and their counts: mean, exact median, min and
    max of message means, and whether a message fails to decode.

    A running count over the channel's distinct non-null means, in value order, finds the
    middle value (or the two middle values, averaged). The sort holds distinct means, not
    messages: repeated messages and repeated means are already collapsed, and the window
    spills to disk if a channel has very many.
    """
    g = CHANNEL_GROUP
    mean, c = F.col("message_mean"), F.col("_c")
    counted = F.when(mean.isNotNull(), c).otherwise(F.lit(0))
    ordered = Window.partitionBy(*g).orderBy(mean.asc_nulls_first()).rowsBetween(Window.unboundedPreceding, 0)
    whole = Window.partitionBy(*g)
    ranked = values.select(
        *g,
        "message_mean",
        "_c",
        "bad_double",
        "bad_declared",
        F.sum(counted).over(ordered).alias("_through"),
        F.sum(counted).over(whole).alias("_k"),
    )
    r_lo = F.floor((F.col("_k") + 1) / 2)
    r_hi = F.floor(F.col("_k") / 2) + 1
    present = mean.isNotNull()
    stats = ranked.groupBy(*g).agg(
        (F.sum(F.when(present, mean * c)) / F.sum(F.when(present, c))).alias("channel_mean"),
        F.min(F.when(present & (F.col("_through") >= r_lo), mean)).alias("_v_lo"),
        F.min(F.when(present & (F.col("_through") >= r_hi), mean)).alias("_v_hi"),
        F.min(mean).alias("channel_min"),
        F.max(mean).alias("channel_max"),
        F.bool_or("bad_double").alias("bad_double"),
        F.bool_or("bad_declared").alias("bad_declared"),
    )
    return stats.select(
        *g,
        "channel_mean",
        ((F.col("_v_lo") + F.col("_v_hi")) / 2).alias("channel_median"),
        "channel_min",
        "channel_max",
        "bad_double",
        "bad_declared",
    )


def channel_attributes(messages: DataFrame, labels: Sequence[str] | None = None) -> DataFrame:
    """Attribute pass, no decoding: per channel its time bounds, message count, span sum,
    declared types and attribute sets. Rows of labels that are not summarised fold into one
    bounds-only group per file. The payload column is never read, and the aggregation is
    cheap enough to run in the scan's own tasks however few they are."""
    sel, when_sel = _when_selected()
    staged = messages.drop("data").withColumn("_sel", selected(F.col("wave_label"), labels))
    return staged.groupBy(
        "file",
        "_sel",
        when_sel(F.col("wave_label")).alias("wave_label"),
        when_sel(F.col("channel_id")).alias("channel_id"),
    ).agg(
        F.min("neuron_time").alias("start_time"),
        F.max("measurement_time").alias("end_time"),
        F.count(F.lit(1)).alias("channel_rows"),
        F.sum(when_sel(micros_between(F.col("neuron_time"), F.col("measurement_time")))).alias("span_sum"),
        F.min(when_sel(F.col("data_type"))).alias("type_min"),
        F.max(when_sel(F.col("data_type"))).alias("type_max"),
        F.bool_or(F.when(sel, F.col("data_type").isNull())).alias("type_missing"),
        *[F.collect_set(when_sel(F.col(src))).alias(dst) for src, dst in ATTRIBUTES],
    )


def merge_channel_parts(*parts: DataFrame) -> DataFrame:
    """Combine per-channel parts that share the channel key and have disjoint columns.

    The parts are appended and hash-partitioned by file once; the merge by channel and all
    later file-level stages then need no further exchange.
    """
    merged = parts[0]
    for p in parts[1:]:
        merged = merged.unionByName(p, allowMissingColumns=True)
    cols = [c for c in merged.columns if c not in CHANNEL_GROUP]
    return (
        merged.repartition("file")
        .groupBy(*CHANNEL_GROUP)
        .agg(*[F.first(c, ignorenulls=True).alias(c) for c in cols])
    )


def channel_table(messages: DataFrame, labels: Sequence[str] | None = None, median_accuracy: int | None = None) -> DataFrame:
    """One row per (file, _sel, wave_label, channel_id), hash-partitioned by file: the input
    of `tables_from_channels`.

    Two aggregations: a decoding pass at (channel, distinct mean) grain and a decode-free
    attribute pass at channel grain, each reading only its columns. The value counts give
    the mean, min, max and exact median; with `median_accuracy` the median is instead an
    approximate percentile per channel computed from the decoded messages.
    """
    wanted = normalize_labels(labels)
    attrs = channel_attributes(messages, wanted)
    if median_accuracy:
        facts = message_facts(messages.where(selected(F.col("wave_label"), wanted)), wanted)
        stats = facts.groupBy(*CHANNEL_GROUP).agg(
            F.avg("message_mean").alias("channel_mean"),
            F.percentile_approx("message_mean", 0.5, median_accuracy).alias("channel_median"),
            F.min("message_mean").alias("channel_min"),
            F.max("message_mean").alias("channel_max"),
            F.bool_or("bad_double").alias("bad_double"),
            F.bool_or("bad_declared").alias("bad_declared"),
        )
    else:
        stats = value_statistics(value_counts(messages, wanted))
    return merge_channel_parts(attrs, stats)


@dataclass
class ScanTables:
    """The intermediate tables of one summary run (all lazily evaluated).

    channels: one row per channel of a summarised label in a file that is not rejected,
        with its statistics, span sum, range check and attribute sets.
    labels: one row per (file, summarised label) of files not rejected: the summary.
    files: one row per file that has rows: time bounds, reject reason and detail.
    """

    channels: DataFrame
    labels: DataFrame
    files: DataFrame
    lo: float
    hi: float


def _label_table(channels: DataFrame) -> DataFrame:
    vec = F.sort_array(
        F.collect_list(
            F.struct(
                F.col("channel_mean"),
                F.col("channel_id"),
                F.col("channel_median"),
                F.col("channel_min"),
                F.col("channel_max"),
                F.col("channel_rows"),
            )
        )
    )
    q = F.col("qualifies")
    labels = channels.groupBy("file", "wave_label").agg(
        vec.alias("_vec"),
        F.count_if(q).alias("n_qualifying"),
        F.coalesce(
            F.sum(F.when(q & F.col("channel_id").isNotNull(), F.col("span_sum"))), F.lit(0)
        ).cast("bigint").alias("qualified_us"),
        F.first("file_start").alias("start_time"),
        F.first("file_end").alias("end_time"),
        *[F.array_sort(F.array_distinct(F.flatten(F.collect_list(dst)))).alias(dst) for _, dst in ATTRIBUTES],
    )
    v = F.col("_vec")
    return labels.select(
        "csns",
        "start_time",
        "end_time",
        "qualified_us",
        "device_attributes",
        "wave_label",
        "wave_ids",
        "points_of_care",
        "facilities",
        "rooms",
        "beds",
        F.transform(v, lambda x: x["channel_id"].try_cast("int")).alias("channel_ids"),
        F.transform(v, lambda x: x["channel_mean"]).alias("channel_means"),
        F.transform(v, lambda x: x["channel_median"]).alias("channel_medians"),
        F.transform(v, lambda x: x["channel_min"]).alias("channel_mins"),
        F.transform(v, lambda x: x["channel_max"]).alias("channel_maxs"),
        F.transform(v, lambda x: x["channel_rows"]).alias("channel_rows"),
        F.when(F.col("n_qualifying") > 0, F.lit(S.PASS)).otherwise(F.lit(S.FAIL)).alias("verdict"),
        "file",
        "n_qualifying",
    )


def scan_tables(
    messages: DataFrame,
    labels: Sequence[str] | None = None,
    lo: float = S.DEFAULT_LO,
    hi: float = S.DEFAULT_HI,
    checkpoint: bool = False,
    median_accuracy: int | None = None,
) -> ScanTables:
    """Build the channel, label and file tables of a summary run over `messages`.

    With `checkpoint`, the channel-level table (small: one row per channel) is written to
    the checkpoint folder, so several outputs derived from it scan the messages once.
    """
    wanted = normalize_labels(labels)
    channels = channel_table(messages, wanted, median_accuracy)
    return tables_from_channels(channels, wanted, lo, hi, checkpoint)


def tables_from_channels(
    channels: DataFrame,
    labels: Sequence[str] | None = None,
    lo: float = S.DEFAULT_LO,
    hi: float = S.DEFAULT_HI,
    checkpoint: bool = False,
    by_file: bool = True,
) -> ScanTables:
    """The label and file stages of a run, from one row per channel (`channel_table`).

    `by_file` says the channel rows are already hash-partitioned by file, as
    `channel_table` returns them; otherwise they are repartitioned first.
    """
    wanted = normalize_labels(labels)
    ch = channels if by_file else channels.repartition("file")

    sel = F.col("_sel")
    by_label = Window.partitionBy("file", "_sel", "wave_label")
    by_file = Window.partitionBy("file")

    decode_as = decode.group_decode_type(
        F.min("type_min").over(by_label),
        F.max("type_max").over(by_label),
        F.bool_or("type_missing").over(by_label),
    )
    ch = ch.withColumns(
        {
            "decode_as": decode_as,
            "_label_bad_double": F.bool_or("bad_double").over(by_label),
            "_label_bad_declared": F.bool_or("bad_declared").over(by_label),
            "bad_channel": sel & F.col("channel_id").isNotNull() & ~decode.is_int32_text(F.col("channel_id")),
        }
    )
    mixed = F.col("decode_as") == F.lit("double")
    label_bad_sample = F.col("decode_as").isNotNull() & F.when(mixed, F.col("_label_bad_double")).otherwise(
        F.col("_label_bad_declared")
    )
    ch = ch.withColumns(
        {
            "label_bad_sample": sel & F.coalesce(label_bad_sample, F.lit(False)),
            "label_bad_type": sel & F.col("decode_as").isNull(),
        }
    )

    def labels_where(flag: Column) -> Column:
        return F.array_sort(F.collect_set(F.when(flag, F.col("wave_label"))).over(by_file))

    file_level = {
        "file_start": F.min("start_time").over(by_file),
        "file_end": F.max("end_time").over(by_file),
        "_bad_channel_ids": F.array_sort(F.collect_set(F.when(F.col("bad_channel"), F.col("channel_id"))).over(by_file)),
        "_bad_sample_labels": labels_where(F.col("label_bad_sample")),
        "_bad_type_labels": labels_where(F.col("label_bad_type")),
        "_present": F.collect_set(F.when(sel, F.col("wave_label"))).over(by_file),
    }
    ch = ch.withColumns(file_level)
    if wanted:
        missing = F.array_sort(F.array_except(F.array(*[F.lit(w) for w in wanted]), F.col("_present")))
    else:
        missing = F.array().cast("array<string>")
    ch = ch.withColumn("_missing_labels", missing)

    checks = [
        (S.BAD_CHANNEL, "_bad_channel_ids", "channel ids that are not 32-bit integers: "),
        (S.BAD_SAMPLE, "_bad_sample_labels", "payloads that fail to decode in labels: "),
        (S.BAD_TYPE, "_bad_type_labels", "unsupported sample type in labels: "),
        (S.MISSING_LABEL, "_missing_labels", "configured labels absent: "),
    ]
    reason = F.lit(None).cast("string")
    for code, col, _ in reversed(checks):
        reason = F.when(F.size(col) > 0, F.lit(code)).otherwise(reason)
    detail = F.concat_ws(
        "; ",
        *[F.when(F.size(col) > 0, F.concat(F.lit(text), F.array_join(col, ", "))) for _, col, text in checks],
    )
    ch = ch.withColumns({"reason": reason, "detail": detail})
    if checkpoint:
        ensure_checkpoint_dir(ch.sparkSession)
        ch = ch.checkpoint()

    files = ch.groupBy("file").agg(
        F.first("file_start").alias("start_time"),
        F.first("file_end").alias("end_time"),
        F.first("reason").alias("reason"),
        F.first("detail").alias("detail"),
    )
    channels = ch.where(sel & F.col("reason").isNull()).withColumn(
        "qualifies", F.coalesce(F.col("channel_mean").between(F.lit(lo), F.lit(hi)), F.lit(False))
    )
    return ScanTables(channels=channels, labels=_label_table(channels), files=files, lo=lo, hi=hi)


def file_summary(tables: ScanTables) -> DataFrame:
    """The 19-column summary: one row per (file, summarised label) of files not rejected."""
    return tables.labels.select(*S.SUMMARY_COLUMNS)


def rejects(tables: ScanTables, scanned_paths: DataFrame | None = None) -> DataFrame:
    """One row per rejected file: file, reason, detail.

    `scanned_paths` (column `path`) are the files a run was asked to read; those with no
    rows at all are rejected as missing_file.
    """
    found = tables.files.where(F.col("reason").isNotNull()).select("file", "reason", "detail")
    if scanned_paths is None:
        return found
    missing = (
        scanned_paths.select(F.col("path").alias("file"))
        .distinct()
        .join(tables.files.select("file"), "file", "left_anti")
        .select(
            "file",
            F.lit(S.MISSING_FILE).alias("reason"),
            F.lit("no messages found for this path").alias("detail"),
        )
    )
    return found.unionByName(missing)


def summarize(
    messages: DataFrame,
    labels: Sequence[str] | None = None,
    lo: float = S.DEFAULT_LO,
    hi: float = S.DEFAULT_HI,
    scanned_paths: DataFrame | None = None,
) -> tuple[DataFrame, DataFrame]:
    """(summary, rejects) of a batch of messages.

    When `scanned_paths` is given, only messages of those paths are summarised and paths
    without rows are rejected as missing_file.
    """
    if scanned_paths is not None:
        messages = messages.join(
            scanned_paths.select(F.col("path").alias("file")).distinct(), "file", "left_semi"
        )
    tables = scan_tables(messages, labels, lo, hi)
    return file_summary(tables), rejects(tables, scanned_paths)


# Per-step views of the same run ------------------------------------------------------


def channel_statistics(tables: ScanTables) -> DataFrame:
    return tables.channels.select(
        *CHANNEL_KEY,
        "channel_mean",
        "channel_median",
        "channel_min",
        "channel_max",
        "channel_rows",
    )


def channel_range_check(tables: ScanTables) -> DataFrame:
    return tables.channels.select(*CHANNEL_KEY, "channel_mean", "qualifies")


def qualified_time(tables: ScanTables) -> DataFrame:
    return tables.labels.select(*LABEL_KEY, "qualified_us")


def label_verdicts(tables: ScanTables) -> DataFrame:
    return tables.labels.select(*LABEL_KEY, "verdict", F.col("n_qualifying").cast("bigint"))


def channel_vectors(tables: ScanTables) -> DataFrame:
    return tables.labels.select(
        *LABEL_KEY,
        "channel_ids",
        "channel_means",
        "channel_medians",
        "channel_mins",
        "channel_maxs",
        "channel_rows",
    )


def attribute_sets(tables: ScanTables) -> DataFrame:
    return tables.labels.select(*LABEL_KEY, *[dst for _, dst in ATTRIBUTES])


def file_time_bounds(messages: DataFrame) -> DataFrame:
    """Earliest start and latest end per file over all its rows, whatever their label."""
    return messages.groupBy("file").agg(
        F.min("neuron_time").alias("start_time"), F.max("measurement_time").alias("end_time")
    )
