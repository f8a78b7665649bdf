"""Which waveform labels of each file are summarised."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F


def normalize_labels(labels: Sequence[str] | None) -> list[str]:
    """Configured labels as a sorted distinct list; empty means every label of each file."""
    return sorted(set(labels or []))


def selected(label: Column, labels: Sequence[str] | None) -> Column:
    """Whether a row's label is summarised: any non-null label when none are configured,
    else an exact match (case and spaces count) with a configured one."""
    wanted = normalize_labels(labels)
    if not wanted:
        return label.isNotNull()
    return F.coalesce(label.isin(wanted), F.lit(False))


def label_selection(messages: DataFrame, labels: Sequence[str] | None = None) -> DataFrame:
    """One row per file and summarised label, with whether the file holds that label.

    With no configured labels: every distinct non-null label of the file, present. With
    configured labels: every configured label, present when some row has exactly that
    label; a file lacking one is rejected as missing_label. The configured labels are
    generated per file from a literal array, never joined.
    """
    wanted = normalize_labels(labels)
    if not wanted:
        return (
            messages.where(F.col("wave_label").isNotNull())
            .groupBy("file", "wave_label")
            .agg(F.lit(True).alias("present"))
        )
    per_file = messages.groupBy("file").agg(
        F.collect_set(F.when(selected(F.col("wave_label"), wanted), F.col("wave_label"))).alias("_have")
    )
    return per_file.select(
        "file",
        F.explode(F.array(*[F.lit(w) for w in wanted])).alias("wave_label"),
        "_have",
    ).select("file", "wave_label", F.array_contains("_have", F.col("wave_label")).alias("present"))
