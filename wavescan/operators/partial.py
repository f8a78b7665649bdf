"""Mergeable partial results of the summary, for jobs that meet a recording's messages in pieces.

Both passes of the summary reduce messages to tables whose rows can be added up later: per channel
its time bounds, counts, sums and attribute sets, and per (channel, distinct mean) the number of
messages. Partial results of disjoint sets of messages therefore merge to those of all of them, in
any order, and exact medians still come out.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from wavescan import schema as S
from wavescan.operators.labels import normalize_labels
from wavescan.operators.summary import (
    ATTRIBUTES,
    CHANNEL_GROUP,
    ScanTables,
    channel_attributes,
    merge_channel_parts,
    tables_from_channels,
    value_counts,
    value_statistics,
)


def partial_results(messages: DataFrame, labels: Sequence[str] | None = None) -> dict[str, DataFrame]:
    """The partial results of some messages: `attributes` and `values`."""
    wanted = normalize_labels(labels)
    return {"attributes": channel_attributes(messages, wanted), "values": value_counts(messages, wanted)}


def partial_schemas(spark: SparkSession) -> dict[str, T.StructType]:
    """How stored partial results read back."""
    return {name: table.schema for name, table in partial_results(spark.createDataFrame([], S.MESSAGE_SCHEMA)).items()}


def merged(parts: dict[str, DataFrame]) -> dict[str, DataFrame]:
    """Partial results with one row for each key, from tables that may hold several."""
    attributes = parts["attributes"].groupBy(*CHANNEL_GROUP).agg(
        F.min("start_time").alias("start_time"),
        F.max("end_time").alias("end_time"),
        F.sum("channel_rows").alias("channel_rows"),
        F.sum("span_sum").alias("span_sum"),
        F.min("type_min").alias("type_min"),
        F.max("type_max").alias("type_max"),
        F.bool_or("type_missing").alias("type_missing"),
        *[F.array_distinct(F.flatten(F.collect_list(dst))).alias(dst) for _, dst in ATTRIBUTES],
    )
    values = parts["values"].groupBy(*CHANNEL_GROUP, "message_mean").agg(
        F.sum("_c").alias("_c"),
        F.bool_or("bad_double").alias("bad_double"),
        F.bool_or("bad_declared").alias("bad_declared"),
    )
    return {"attributes": attributes, "values": values}


def tables_from_partial(
    parts: dict[str, DataFrame],
    labels: Sequence[str] | None = None,
    lo: float = S.DEFAULT_LO,
    hi: float = S.DEFAULT_HI,
) -> ScanTables:
    """The channel, label and file tables of a run, from merged partial results."""
    channels = merge_channel_parts(parts["attributes"], value_statistics(parts["values"]))
    return tables_from_channels(channels, labels, lo, hi, checkpoint=True)
