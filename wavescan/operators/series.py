"""Sample series: one signal's samples in time order, each with its own timestamp.

Messages of a signal are ordered by (neuron_time, measurement_time, data), nulls first,
and their samples concatenated in payload order. The position of a message's first
sample is a prefix sum of sample counts over the preceding messages, computed on message
rows in bounded chunks (see `_explode_series`); only then are payloads exploded to
samples, so no sort ever carries one row per sample or a whole series.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from wavescan import schema as S
from wavescan.functions.timing import micros_between, spread_time
from wavescan.operators.joins import small_side
from wavescan.plans.storage import ensure_checkpoint_dir
from wavescan.operators.labels import normalize_labels, selected
from wavescan.operators.signal import decode_in_groups
from wavescan.operators.summary import ScanTables



def _message_order() -> list[Column]:
    return [
        F.col("neuron_time").asc_nulls_first(),
        F.col("measurement_time").asc_nulls_first(),
        F.col("data").asc_nulls_first(),
    ]


def select_signal(
    messages: DataFrame, wave_id: str = S.DEFAULT_WAVE_ID, channel_id: str = S.DEFAULT_CHANNEL_ID
) -> DataFrame:
    """Messages of one monitored signal: exact text match on wave id and channel id."""
    return messages.where((F.col("wave_id") == F.lit(wave_id)) & (F.col("channel_id") == F.lit(channel_id)))


# Messages are numbered in chunks of this much neuron_time; a window never spans more
# than one series' messages of one chunk.
CHUNK_US = 3_600_000_000
# Copies of one message are expanded in blocks of at most this many.
_COPY_BLOCK = 4096
_EPOCH = "1970-01-01 00:00:00"


def _placed_messages(
    messages: DataFrame, key: Sequence[str], group: Sequence[str], typed_by: DataFrame
) -> DataFrame:
    """The messages of each series `key` with their samples and the samples before them in their
    chunk of CHUNK_US of neuron_time (null times form the first chunk).

    The payload is dealt out once, by series and chunk. That partitioning serves all steps: identical
    messages, which are adjacent in the series and carry the same samples, become one row with
    `_copies`; each is decoded with the type of its `group`, taken from `typed_by`; and a running sum
    counts the samples. The result is stored once, without the payload's text.
    """
    start = micros_between(F.lit(_EPOCH).cast("timestamp_ntz"), F.col("neuron_time"))
    chunk = F.coalesce(F.floor(start / F.lit(CHUNK_US)), F.lit(-(2**63)).cast("bigint"))
    dealt = messages.select(*key, chunk.alias("_chunk"), "neuron_time", "measurement_time", "data")
    once = dealt.repartition(*key, "_chunk").groupBy(*dealt.columns).agg(F.count(F.lit(1)).alias("_copies"))
    decoded = decode_in_groups(once, group, typed_by=typed_by).withColumn("_n", F.coalesce(F.size("samples"), F.lit(0)).cast("bigint"))
    earlier = Window.partitionBy(*key, "_chunk").orderBy(*_message_order()).rowsBetween(Window.unboundedPreceding, -1)
    placed = decoded.withColumn("_local", F.coalesce(F.sum(F.col("_copies") * F.col("_n")).over(earlier), F.lit(0)))
    ensure_checkpoint_dir(placed.sparkSession)
    return placed.drop("data", "decode_as").checkpoint()


def _explode_series(placed: DataFrame, key: Sequence[str]) -> DataFrame:
    """Number the samples of each series `key` from 0 in message order and time them. A series with
    a message that fails to decode gives no rows.

    A small table of sample totals for each chunk gives every chunk's offset, to which a message's
    offset within the chunk is added. No task ever sorts a whole series. That table has one row for
    each recorded hour; where it is too large to broadcast, the samples are shuffled once more.
    """
    key = list(key)
    weight, failed = F.col("_copies") * F.col("_n"), F.col("bad") | ~F.col("type_ok")
    chunk_totals = placed.groupBy(*key, "_chunk").agg(F.sum(weight).alias("_w"), F.bool_or(failed).alias("_failed"))
    series = Window.partitionBy(*key)
    before_chunk = series.orderBy("_chunk").rowsBetween(Window.unboundedPreceding, -1)
    chunk_offsets = chunk_totals.select(
        *key,
        "_chunk",
        F.coalesce(F.sum("_w").over(before_chunk), F.lit(0)).alias("_chunk_offset"),
        F.bool_or("_failed").over(series).alias("_failed"),
    )
    chunk_offsets = small_side(chunk_offsets.where(~F.col("_failed")).drop("_failed"))
    placed = placed.join(chunk_offsets, [*key, "_chunk"])
    blocks = F.sequence(F.lit(0), F.ceil(F.col("_copies") / F.lit(_COPY_BLOCK)).cast("bigint") - 1)
    copies = placed.where(F.col("_n") > 0).select("*", F.explode(blocks).alias("_block")).select(
        "*",
        F.explode(
            F.sequence(
                F.col("_block") * _COPY_BLOCK,
                F.least(F.col("_copies"), (F.col("_block") + 1) * _COPY_BLOCK) - 1,
            )
        ).alias("_copy"),
    )
    exploded = copies.select(
        *key,
        "neuron_time",
        "measurement_time",
        (F.col("_chunk_offset") + F.col("_local") + F.col("_copy") * F.col("_n")).alias("_offset"),
        F.col("_n").alias("n"),
        F.posexplode("samples").alias("pos", "value"),
    )
    return exploded.select(
        *key,
        (F.col("_offset") + F.col("pos")).cast("bigint").alias("sample_index"),
        "value",
        F.col("neuron_time").alias("message_start"),
        F.col("measurement_time").alias("message_end"),
        F.col("pos").cast("int").alias("pos"),
        F.col("n").cast("int").alias("n"),
        spread_time(F.col("neuron_time"), F.col("measurement_time"), F.col("pos"), F.col("n")).alias("sample_time"),
    )


def _signal_series(signal: DataFrame) -> DataFrame:
    """Per file, the timed series of one signal's rows; a file whose signal fails to decode
    gives no rows. The signal's rows of a file form one decoding group."""
    return _explode_series(_placed_messages(signal, ["file"], ["file"], typed_by=signal), ["file"])


def sample_timestamps(
    messages: DataFrame, wave_id: str = S.DEFAULT_WAVE_ID, channel_id: str = S.DEFAULT_CHANNEL_ID
) -> DataFrame:
    """Per file, the signal's samples with sample_index, value, message bounds, position
    and count within the message, and an evenly spread sample_time."""
    return _signal_series(select_signal(messages, wave_id, channel_id))


def sample_series(
    messages: DataFrame, wave_id: str = S.DEFAULT_WAVE_ID, channel_id: str = S.DEFAULT_CHANNEL_ID
) -> DataFrame:
    """sample_timestamps without the per-sample time."""
    return sample_timestamps(messages, wave_id, channel_id).drop("sample_time")


def qualified_channel_series(
    messages: DataFrame, tables: ScanTables, labels: Sequence[str] | None = None
) -> DataFrame:
    """Timed samples of every qualifying channel with a non-null id in an accepted file,
    numbered from 0 within the channel; decoded with the (file, label) group's type."""
    key = ["file", "wave_label", "channel_id"]
    qualifying = small_side(tables.channels.where(F.col("qualifies") & F.col("channel_id").isNotNull()).select(*key))
    picked = messages.where(selected(F.col("wave_label"), normalize_labels(labels)))
    chosen = picked.join(qualifying, key, "left_semi")
    series = _explode_series(_placed_messages(chosen, key, ["file", "wave_label"], typed_by=picked), key)
    return series.select(*key, "sample_index", "value", "sample_time")


def encounter_series(
    messages: DataFrame,
    picked_files: DataFrame,
    wave_id: str = S.DEFAULT_WAVE_ID,
    channel_id: str = S.DEFAULT_CHANNEL_ID,
) -> DataFrame:
    """The timed signal series of each encounter's picked file (columns csn, file).

    Only the picked files' signal rows are decoded; encounters sharing a file each get the
    whole series.
    """
    picked = small_side(picked_files.select("csn", "file"))
    files = picked.select("file").distinct()
    series = _signal_series(select_signal(messages, wave_id, channel_id).join(files, "file", "left_semi"))
    return picked.join(series, "file").select(
        "csn", "file", "sample_index", "value", "sample_time"
    )


def channel_gaps(rows: DataFrame, min_gap_us: int = 60_000_000) -> DataFrame:
    """Stretches longer than `min_gap_us` in which no message of a channel covers the time.

    `rows` are messages (file, wave_label, channel_id, neuron_time, measurement_time).
    Ordered by (neuron_time, measurement_time), a gap ends at a message's start and begins
    at the latest end among all earlier messages of the channel. Messages with a missing
    time are left out and identical time pairs collapse first. The latest earlier end is
    a running maximum in two levels, per chunk of CHUNK_US and within a chunk, so no
    window holds a whole channel.
    """
    key = ["file", "wave_label", "channel_id"]
    times = (
        rows.where(F.col("neuron_time").isNotNull() & F.col("measurement_time").isNotNull())
        .select(*key, "neuron_time", "measurement_time")
        .distinct()
    )
    start = micros_between(F.lit(_EPOCH).cast("timestamp_ntz"), F.col("neuron_time"))
    times = times.withColumn("_chunk", F.floor(start / F.lit(CHUNK_US)))
    chunk_ends = times.groupBy(*key, "_chunk").agg(F.max("measurement_time").alias("_chunk_end"))
    earlier_chunks = Window.partitionBy(*key).orderBy("_chunk").rowsBetween(Window.unboundedPreceding, -1)
    before_chunk = chunk_ends.select(*key, "_chunk", F.max("_chunk_end").over(earlier_chunks).alias("_before"))
    earlier = (
        Window.partitionBy(*key, "_chunk")
        .orderBy("neuron_time", "measurement_time")
        .rowsBetween(Window.unboundedPreceding, -1)
    )
    placed = times.withColumn("_local", F.max("measurement_time").over(earlier)).join(before_chunk, [*key, "_chunk"])
    prev_end = F.greatest(F.col("_local"), F.col("_before"))
    gaps = placed.select(
        *key,
        prev_end.alias("gap_start"),
        F.col("neuron_time").alias("gap_end"),
        micros_between(prev_end, F.col("neuron_time")).alias("gap_us"),
    )
    return gaps.where(F.col("gap_us") > F.lit(min_gap_us))
