"""Periodic runs: stretches of a text in which the same words come again and again.

Words with the smallest period q form a run if they repeat at least LEAST_TURNS times and no
neighbouring word continues the repetition. Short periods are found by comparing all words with
those q places on. Longer ones are found scale by scale. A scale of s words covers the periods
from s / 2 to s: phrases of s words are hashed, and in each window of s / 2 phrases the one with
the smallest hash is kept. Inside a run the kept phrases repeat at the distance of the period, as
a phrase no shorter than the period recurs only there. So two successive places of one kept phrase
are a seed, which is extended word by word to both sides.
"""

from __future__ import annotations

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from wavescan.llm.words import NOT_SPACE, STEP, Block, map_blocks, mixed

#: Periods up to SHORT are scanned for directly. A run has at least LEAST_WORDS words and turns.
SHORT, LEAST_WORDS, LEAST_TURNS = 8, 6, 4
RUNS = "array<struct<start: long, length: long, period: long>>"


def stretches(same: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Starts and ends of the maximal stretches of true values."""
    edge = np.diff(np.concatenate([[0], same.view(np.int8), [0]]))
    return np.flatnonzero(edge == 1), np.flatnonzero(edge == -1)


def short_periods(words: np.ndarray, last: np.ndarray) -> list[np.ndarray]:
    """(start, end, period) of the repetitions with a period of at most SHORT. `last[i]` is the end
    of the text that word i lies in."""
    found = []
    for q in range(1, min(SHORT, len(words) - 1) + 1):
        begin, end = stretches((words[q:] == words[:-q]) & (last[q:] == last[:-q]))
        found.append(np.stack([begin, end + q, np.full(len(begin), q)]))
    return found


def kept_phrases(phrases: np.ndarray, window: int) -> np.ndarray:
    """The places that hold the smallest value of some `window` consecutive phrases, in order."""
    bits = np.uint64(max(1, int(len(phrases)).bit_length()))
    place = np.arange(len(phrases), dtype=np.uint64)
    least = (phrases >> bits << bits) | place  # of equal values the first counts
    width = 1
    while width < window:
        step = min(width, window - width)
        least = np.minimum(least[:-step], least[step:])
        width += step
    least = least[np.flatnonzero(np.diff(least, prepend=~least[:1]))]
    return (least & ((np.uint64(1) << bits) - np.uint64(1))).astype(np.int64)


def seeds(phrases: np.ndarray, size: int, last: np.ndarray) -> np.ndarray:
    """(start, end, period) of what successive places of kept phrases of `size` words show to
    repeat, for periods above size / 2 and up to `size`. Seeds of one repetition that touch are one."""
    kept = kept_phrases(phrases, size // 2)
    kept = kept[np.argsort(phrases[kept], kind="stable")]
    at, on = kept[:-1], kept[1:]
    gap = on - at
    good = (phrases[at] == phrases[on]) & (gap > size // 2) & (gap <= size) & (on + size <= last[at])
    at, gap = at[good], gap[good]
    order = np.lexsort((at, gap))
    at, gap = at[order], gap[order]
    new = np.ones(len(at), bool)
    new[1:] = (gap[1:] != gap[:-1]) | (at[1:] > at[:-1] + size)
    ends = np.flatnonzero(np.append(new[1:], True)) if len(at) else np.zeros(0, np.int64)
    return np.stack([at[new], at[ends] + gap[ends] + size, gap[new]])


def extended(words: np.ndarray, found: np.ndarray, reach: int, first: np.ndarray, last: np.ndarray) -> np.ndarray:
    """The same repetitions, grown to both sides as far as words repeat. Those that still do after
    `reach` words are left out: a run's seeds begin and end closer than that to its own ends."""
    start, end, q = found
    step = np.arange(1, reach + 1)
    grown = []
    for lo in range(0, len(start), max(1, (1 << 20) // reach)):
        a, b, p = (x[lo : lo + max(1, (1 << 20) // reach), None] for x in (start, end, q))
        back, on = a - step, b - 1 + step
        left = (back >= first[a]) & (words[np.maximum(back, 0)] == words[np.maximum(back, 0) + p])
        on_ = np.minimum(on, len(words) - 1)
        right = (on < last[a]) & (words[on_] == words[on_ - p])
        more = [np.where(x.all(1), reach, np.argmin(x, 1)) for x in (left, right)]
        closed = (more[0] < reach) & (more[1] < reach)
        grown.append(np.stack([a[:, 0] - more[0], b[:, 0] + more[1], p[:, 0]])[:, closed])
    return np.concatenate(grown, 1) if grown else found


def runs(words: np.ndarray, bounds: np.ndarray) -> np.ndarray:
    """(start, end, period) of all runs in several texts, by start and then period.

    `words` are hashes, `bounds[i]:bounds[i + 1]` those of text i. No run crosses texts.
    """
    n = np.diff(bounds)
    first, last = np.repeat(bounds[:-1], n), np.repeat(bounds[1:], n)
    found = short_periods(words, last)
    phrases, size = words, 1
    while size * 2 <= len(words):
        phrases, size = mixed(phrases[:-size] * STEP + phrases[size:]), size * 2
        if n.max() < LEAST_TURNS * (size // 2 + 1):
            break
        if size > SHORT:
            found.append(extended(words, seeds(phrases, size, last), size // 2 + 1, first, last))
    start, end, q = np.concatenate([np.zeros((3, 0), np.int64), *found], 1)
    long_enough = end - start >= np.maximum(LEAST_WORDS, LEAST_TURNS * q)
    start, end, q = start[long_enough], end[long_enough], q[long_enough]
    order = np.lexsort((q, end, start))
    start, end, q = start[order], end[order], q[order]
    # A stretch also repeats at the multiples of its period; the smallest one counts.
    smallest = np.ones(len(start), bool)
    smallest[1:] = (start[1:] != start[:-1]) | (end[1:] != end[:-1])
    start, end, q = start[smallest], end[smallest], q[smallest]
    order = np.lexsort((q, start))
    return np.stack([start, end, q])[:, order]


def joined(block: Block, starts: np.ndarray, ends: np.ndarray, bounds: np.ndarray) -> pa.Array:
    """The words from `starts` to `ends`, joined by single spaces within each text."""
    size = ends - starts + 1
    after = np.concatenate([[0], np.cumsum(size)])
    data = block.data[np.minimum(np.arange(after[-1]) + np.repeat(starts - after[:-1], size), max(0, len(block.data) - 1))] if len(starts) else np.zeros(0, np.uint8)
    data[after[1:] - 1] = 32
    keep = np.ones(len(data), bool)
    filled = np.diff(bounds) > 0
    keep[after[bounds[1:][filled]] - 1] = False  # no space after a text's last word
    offsets = after[bounds] - np.concatenate([[0], np.cumsum(filled)])
    return pa.LargeStringArray.from_buffers(len(bounds) - 1, pa.py_buffer(offsets.astype(np.int64)), pa.py_buffer(data[keep])).cast(pa.string())


def repeated_stretches(docs: DataFrame, text: str = "text", keep: list[str] | None = None) -> DataFrame:
    """The columns `keep` of `docs` (all by default) with the `runs` of each text, as (start, length,
    period) in words from 0 on, and `collapsed`: its words without the repeats, joined by spaces.

    Of each run the first period stays, unless another run removes it. Words are divided by white
    space and compared exactly, by 64-bit hashes. A null or empty text has no runs and an empty
    collapsed text. Each row is judged by its text alone. Columns of `docs` with those two names
    are replaced.
    """
    kept = [c for c in (docs.columns if keep is None else keep) if c not in ("runs", "collapsed")]

    def find(block: Block, _: pa.RecordBatch) -> list:
        starts, ends = block.runs(NOT_SPACE)
        bounds = block.per_text(starts)
        begin, end, q = runs(block.hashes(starts, ends, lower=False), bounds)
        change = np.zeros(len(starts) + 1, np.int64)
        np.add.at(change, begin + q, 1)
        np.add.at(change, end, -1)
        stay = np.cumsum(change)[:-1] == 0
        left = np.concatenate([[0], np.cumsum(stay)])[bounds]
        of = np.searchsorted(bounds, begin, "right") - 1
        each = pa.StructArray.from_arrays([pa.array(x.astype(np.int64)) for x in (begin - bounds[of], end - begin, q)], ["start", "length", "period"])
        per_text = np.searchsorted(of, np.arange(len(block) + 1)).astype(np.int32)
        return [pa.ListArray.from_arrays(pa.array(per_text), each), joined(block, starts[stay], ends[stay], left)]

    return map_blocks(docs, text, kept, f"runs {RUNS}, collapsed string", find)


def run_digests(found: DataFrame, key: str = "doc_id") -> DataFrame:
    """Per row of `repeated_stretches`: the number of runs, the longest one (the first of equals) with
    its exponent in thousandths, and checksums of all runs and of the collapsed text."""
    longest = F.array_min(F.transform("runs", lambda r: F.struct((-r["length"]).alias("rest"), r["start"].alias("start"), r["period"].alias("period"))))
    lines = F.array_join(F.transform("runs", lambda r: F.concat(F.concat_ws(",", *[r[c].cast("string") for c in ("start", "length", "period")]), F.lit("\n"))), "")
    found = found.withColumn("_longest", longest)
    start, length, period = F.col("_longest.start"), -F.col("_longest.rest"), F.col("_longest.period")
    return found.select(
        key,
        F.size("runs").cast("long").alias("n_runs"),
        start.alias("start"),
        length.alias("length"),
        period.alias("period"),
        F.floor(1000 * length / period).cast("long").alias("exponent_milli"),
        F.sha2(lines.cast("binary"), 256).alias("runs_sha256"),
        F.sha2(F.col("collapsed").cast("binary"), 256).alias("collapsed_sha256"),
    )
