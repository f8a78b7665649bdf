"""Reports per site: where data acquisition fails, and which signal a site's monitors carry."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from wavescan.functions import decode
from wavescan.functions.paths import file_date
from wavescan.functions.timing import micros_between
from wavescan.operators.signal import CHANNEL, accepted_messages, qualifying_channels
from wavescan.operators.summary import ScanTables


def acquisition_report(messages: DataFrame, tables: ScanTables) -> DataFrame:
    """Per facility, care location and month of the file's date: files exported, rejected and
    holding qualifying signal, and the encounters and time of that signal.

    A file without a valid date has a null month; a file with several locations counts in each.
    Messages are summed up per channel and encounter before anything is joined to them.
    """
    site = ["facility", "point_of_care"]
    parts = messages.groupBy(*site, *CHANNEL, "csn").agg(
        F.sum(micros_between(F.col("neuron_time"), F.col("measurement_time"))).alias("_span")
    )
    rejected = tables.files.where(F.col("reason").isNotNull()).select("file", F.lit(True).alias("_rejected"))
    marked = parts.join(qualifying_channels(tables), CHANNEL, "left").join(rejected, "file", "left")
    month = F.trunc(file_date(F.col("file")), "month")
    return marked.groupBy(*site, month.alias("month")).agg(
        F.count_distinct("file").alias("files"),
        F.count_distinct(F.when(F.col("_rejected"), F.col("file"))).alias("rejected_files"),
        F.count_distinct(F.when(F.col("qualifies"), F.col("file"))).alias("qualifying_files"),
        F.count_distinct(F.when(F.col("qualifies"), F.col("csn"))).alias("encounters"),
        F.coalesce(F.sum(F.when(F.col("qualifies"), F.col("_span"))), F.lit(0)).cast("bigint").alias("qualified_us"),
    )


def signal_survey(messages: DataFrame, tables: ScanTables, labels: Sequence[str]) -> DataFrame:
    """Per facility, device wave id and channel: in how many files the signal occurs and
    qualifies, the range of its message means, and its rank within the facility.

    `mean_median` is one of the means, at most 0.01 % of their number from the middle; means
    that are null or NaN are left out. Signals that qualify in equally many files share a rank.
    """
    signal = ["facility", "wave_id", "channel_id"]
    ok = accepted_messages(messages, tables, labels)
    mean = decode.payload_mean(F.col("data"))
    means = ok.select(*signal, mean.alias("_mean")).withColumn("_mean", F.when(~F.isnan("_mean"), F.col("_mean")))
    values = means.groupBy(*signal).agg(
        F.percentile_approx("_mean", 0.5, 10_000).alias("mean_median"),
        F.min("_mean").alias("mean_min"),
        F.max("_mean").alias("mean_max"),
    )
    held = ok.select(*signal, "file", "wave_label").distinct().join(qualifying_channels(tables), CHANNEL, "left")
    files = held.groupBy(*[F.col(c).alias(f"_{c}") for c in signal]).agg(
        F.count_distinct("file").alias("files"),
        F.count_distinct(F.when(F.col("qualifies"), F.col("file"))).alias("qualifying_files"),
    )
    same = [F.col(c).eqNullSafe(F.col(f"_{c}")) for c in signal]
    rank = F.rank().over(Window.partitionBy("facility").orderBy(F.desc("qualifying_files")))
    return values.join(files, same).select(
        *signal, "files", "qualifying_files", "mean_median", "mean_min", "mean_max", rank.cast("bigint").alias("site_rank")
    )
