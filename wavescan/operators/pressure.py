"""Intracranial and arterial pressure of whole encounters, minute by minute."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from wavescan.functions.decode import payload_mean
from wavescan.functions.timing import down_to, epoch, micros_between, plus_micros
from wavescan.operators.encounters import DAY_US, MINUTE_US
from wavescan.operators.joins import small_side
from wavescan.operators.numbering import numbered
from wavescan.operators.signal import CHANNEL, qualifying_channels
from wavescan.operators.summary import ScanTables

#: Intracranial pressure is often recorded on a channel that does not name its kind.
INTRACRANIAL = ("Unspecified Invasive Blood Pressure Waveform (P)", "Intracranial Pressure Waveform (ICP)")
ARTERIAL = "Arterial Blood Pressure Waveform (ABP)"
#: Intracranial pressure in mmHg above which treatment is usually considered.
RAISED = 22.0


def minute_pressures(messages: DataFrame, tables: ScanTables, intracranial: Sequence[str] = INTRACRANIAL, arterial: str = ARTERIAL) -> DataFrame:
    """Per encounter and minute of message start: mean and number of the message means of each kind.

    Intracranial messages come from qualifying channels only, arterial ones from any channel of an
    accepted file. Every message counts the same, repeats each time; those without an encounter, a
    time or a mean are left out. `minute` is in microseconds since 1970.
    """
    rejected = small_side(tables.files.where(F.col("reason").isNotNull()).select("file"))
    used = messages.where(F.col("wave_label").isin(*intracranial, arterial) & F.col("csn").isNotNull() & F.col("neuron_time").isNotNull())
    used = used.join(rejected, "file", "left_anti").join(small_side(qualifying_channels(tables)), CHANNEL, "left")
    start = micros_between(epoch(), F.col("neuron_time"))
    means = used.select("csn", "wave_label", "qualifies", down_to(start, MINUTE_US).alias("minute"), payload_mean(F.col("data")).alias("mean")).where("NOT isnan(mean)")
    icp = F.when(F.col("wave_label").isin(*intracranial) & F.col("qualifies"), F.col("mean"))
    abp = F.when(F.col("wave_label") == arterial, F.col("mean"))
    return means.groupBy("csn", "minute").agg(
        F.avg(icp).alias("icp_mean"), F.avg(abp).alias("abp_mean"), F.count(icp).alias("icp_messages"), F.count(abp).alias("abp_messages")
    )


def perfusion_trend(minutes: DataFrame) -> DataFrame:
    """Cerebral perfusion pressure, arterial minus intracranial, in the minutes that have both."""
    both = minutes.where("icp_messages > 0 AND abp_messages > 0")
    perfusion = (F.col("abp_mean") - F.col("icp_mean")).alias("perfusion_mean")
    return both.select("csn", plus_micros(epoch(), F.col("minute")).alias("minute_start"), "icp_mean", "abp_mean", perfusion, "icp_messages", "abp_messages")


def raised_episodes(minutes: DataFrame, threshold: float = RAISED) -> DataFrame:
    """Per encounter, the unbroken runs of minutes with intracranial pressure above `threshold`:
    length, mean, peak and dose (the pressure above the threshold, summed over the minutes).

    A minute without messages ends an episode. Minutes are numbered day by day, so no task sorts a
    whole stay; within an episode, minute and number grow together.
    """
    raised = small_side(minutes.where(F.col("icp_mean") > threshold).select("csn", "minute", F.col("icp_mean").alias("pressure")))
    day = (down_to(F.col("minute"), DAY_US) / DAY_US).cast("long")
    placed = numbered(raised, ["csn"], day, [F.col("minute")], "place")
    runs = placed.groupBy("csn", (F.col("minute") - F.col("place") * MINUTE_US).alias("run")).agg(
        F.min("minute").alias("start"),
        F.count("*").alias("minutes"),
        F.avg("pressure").alias("mean_pressure"),
        F.max("pressure").alias("peak_pressure"),
        F.sum(F.col("pressure") - threshold).alias("dose"),
    )
    return runs.select("csn", plus_micros(epoch(), F.col("start")).alias("start_minute"), "minutes", "mean_pressure", "peak_pressure", "dose")
