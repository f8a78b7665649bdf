"""Message-level views: decoded samples, message means and spans, qualifying messages.

The decode type of a message depends on its whole group (file and label), so message-level
outputs join the messages with a per-group type table of one row per group. That table,
and the tables of rejected files and qualifying channels, are broadcast when a count
proves them small (see `joins.small_side`), and joined by shuffle otherwise.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from wavescan.functions import decode
from wavescan.functions.timing import micros_between
from wavescan.operators.joins import small_side
from wavescan.operators.labels import normalize_labels, selected
from wavescan.operators.summary import ScanTables

CHANNEL = ["file", "wave_label", "channel_id"]
MESSAGE_KEY = ["file", "wave_label", "channel_id", "neuron_time", "measurement_time"]


def group_decode_types(messages: DataFrame, group: Sequence[str]) -> DataFrame:
    """One row per group: decode_as ('double' for mixed groups, an accepted type name, or
    null when the single declared type is not accepted) and type_ok."""
    agg = messages.groupBy(*group).agg(
        F.min("data_type").alias("_tmin"),
        F.max("data_type").alias("_tmax"),
        F.bool_or(F.col("data_type").isNull()).alias("_tnull"),
    )
    decode_as = decode.group_decode_type(F.col("_tmin"), F.col("_tmax"), F.col("_tnull"))
    return agg.select(*group, decode_as.alias("decode_as")).withColumn(
        "type_ok", F.col("decode_as").isNotNull()
    )


def decode_in_groups(messages: DataFrame, group: Sequence[str], typed_by: DataFrame | None = None) -> DataFrame:
    """Add samples (array<double>), bad and type_ok to every message, typed by its group.

    bad is true when a token does not parse under the group's type; samples is null when
    the payload is null, bad, or the group's type is not accepted. A group whose type is
    not accepted is not decoded, so its messages are not bad. `typed_by`, when given, holds
    all messages of the groups (the types come from them) while only `messages` are
    decoded.
    """
    types = small_side(group_decode_types(messages if typed_by is None else typed_by, group))
    data = F.col("data")
    joined = messages.join(types, list(group), "left")
    bad = F.when(F.col("type_ok"), decode.bad_under(data, F.col("decode_as")))
    decoded = joined.withColumn("bad", F.coalesce(bad, F.lit(False))).withColumn(
        "_vals", F.when(F.col("type_ok") & ~F.col("bad"), decode.parsed_values(data))
    )
    samples = decode.decoded_values(data, F.col("_vals"))
    return decoded.withColumn("samples", samples).drop("_vals")


def sample_decoding(messages: DataFrame, labels: Sequence[str] | None = None) -> DataFrame:
    """Every message of the summarised labels with its decoded samples and error flags."""
    picked = messages.where(selected(F.col("wave_label"), normalize_labels(labels)))
    out = decode_in_groups(picked, ["file", "wave_label"])
    return out.select(*MESSAGE_KEY, "samples", "type_ok", "bad")


def message_spans(messages: DataFrame) -> DataFrame:
    """Every message with measurement_time - neuron_time in microseconds."""
    return messages.select(
        *MESSAGE_KEY, micros_between(F.col("neuron_time"), F.col("measurement_time")).alias("span_us")
    )


def accepted_messages(
    messages: DataFrame, tables: ScanTables, labels: Sequence[str] | None = None
) -> DataFrame:
    """Messages of summarised labels in files the run did not reject."""
    rejected = small_side(tables.files.where(F.col("reason").isNotNull()).select("file"))
    picked = messages.where(selected(F.col("wave_label"), normalize_labels(labels)))
    return picked.join(rejected, "file", "left_anti")


def message_means(messages: DataFrame, tables: ScanTables, labels: Sequence[str] | None = None) -> DataFrame:
    """Mean of every decoded message of an accepted file (null for a null payload)."""
    ok = accepted_messages(messages, tables, labels)
    mean = decode.payload_mean(F.col("data"))
    return ok.select(*MESSAGE_KEY, mean.alias("message_mean"))


def qualifying_channels(tables: ScanTables) -> DataFrame:
    """The qualifying channels with a non-null id, with a column `qualifies` that is true."""
    return tables.channels.where(F.col("qualifies") & F.col("channel_id").isNotNull()).select(*CHANNEL, "qualifies")


def qualifying_rows(messages: DataFrame, tables: ScanTables, labels: Sequence[str] | None = None) -> DataFrame:
    """Message rows (all columns, repeats kept) of qualifying channels with a non-null id in
    accepted files; rejected files have no qualifying channels."""
    ok = messages.where(selected(F.col("wave_label"), normalize_labels(labels)) & F.col("channel_id").isNotNull())
    qualifying = small_side(tables.channels.where(F.col("qualifies")).select("file", "wave_label", "channel_id"))
    return ok.join(qualifying, ["file", "wave_label", "channel_id"], "left_semi")


def qualifying_messages(
    messages: DataFrame, tables: ScanTables, labels: Sequence[str] | None = None
) -> DataFrame:
    """Every message (repeats kept) of a qualifying channel with a non-null id, whatever its
    own mean, with its mean and span."""
    picked = qualifying_rows(messages, tables, labels)
    mean = decode.payload_mean(F.col("data"))
    return picked.select(
        *MESSAGE_KEY,
        mean.alias("message_mean"),
        micros_between(F.col("neuron_time"), F.col("measurement_time")).alias("span_us"),
    )

