"""Data-quality profiles of raw messages: time anomalies and declared sample types."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from wavescan.functions import decode


def span_anomalies(messages: DataFrame) -> DataFrame:
    """Per file with a negative-span or null-time message: counts of all messages and of
    negative, zero and null spans. Times compare as wall-clock values."""
    nt, mt = F.col("neuron_time"), F.col("measurement_time")
    counts = messages.groupBy("file").agg(
        F.count(F.lit(1)).alias("messages"),
        F.count_if(mt < nt).alias("negative_spans"),
        F.count_if(mt == nt).alias("zero_spans"),
        F.count_if(nt.isNull() | mt.isNull()).alias("null_spans"),
    )
    return counts.where((F.col("negative_spans") > 0) | (F.col("null_spans") > 0))


def data_type_profile(messages: DataFrame) -> DataFrame:
    """Per (file, label): distinct declared types (sorted), whether one is missing, and the
    type the group decodes as (null when its single type is not accepted)."""
    agg = messages.groupBy("file", "wave_label").agg(
        F.array_sort(F.collect_set("data_type")).alias("data_types"),
        F.bool_or(F.col("data_type").isNull()).alias("has_null_type"),
        F.min("data_type").alias("_tmin"),
        F.max("data_type").alias("_tmax"),
    )
    decode_as = decode.group_decode_type(F.col("_tmin"), F.col("_tmax"), F.col("has_null_type"))
    return agg.select("file", "wave_label", "data_types", "has_null_type", decode_as.alias("decode_as"))
