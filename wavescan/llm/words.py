"""Words of whole texts as numpy arrays, for code that runs on Arrow batches in tasks.

Texts stay UTF-8 bytes. A word is a maximal run of bytes of one class within one text; it
is known by its 64-bit hash, and shingles of consecutive words by a hash of those. Work is
done in blocks of bounded size, so a task's memory depends on its longest text, not on the
number of rows it gets.
"""

from __future__ import annotations

from collections.abc import Callable, Iterator
from functools import lru_cache

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import types as T

BLOCK_BYTES = 1 << 20
BLOCK_ROWS = 4096
#: Odd multipliers of the rolling word hash, the shingle hash and the final mixing.
BASE, STEP, MIX = np.uint64(0x9E3779B97F4A7C15), np.uint64(0xD6E8FEB86659FD93), np.uint64(0xFF51AFD7ED558CCD)
SPACES = b"\x20\x09\x0a\x0b\x0c\x0d"


def byte_class(members: bytes) -> np.ndarray:
    """A table of 256 flags, set for the given bytes."""
    table = np.zeros(256, bool)
    table[list(members)] = True
    return table


NOT_SPACE = ~byte_class(SPACES)
LOWER = np.array([b + 32 if 65 <= b <= 90 else b for b in range(256)], np.uint8)


def mixed(h: np.ndarray) -> np.ndarray:
    """Spread every bit of a 64-bit hash over all its bits; different stays different."""
    h = h ^ (h >> np.uint64(33))
    h = h * MIX
    return h ^ (h >> np.uint64(29))


#: One random-looking odd 64-bit value for each byte.
BYTE_VALUE = mixed(np.arange(1, 257, dtype=np.uint64) * BASE) | np.uint64(1)


@lru_cache(2)
def _powers(n: int) -> tuple[np.ndarray, np.ndarray]:
    """Powers of BASE and of its inverse modulo 2**64."""
    inverse = np.uint64(pow(int(BASE), -1, 1 << 64))
    out = []
    for factor in (BASE, inverse):
        p = np.full(n, factor)
        p[0] = 1
        out.append(np.cumprod(p))
    return out[0], out[1]


class Block:
    """Consecutive rows: `rows` is their slice of the batch, `data` the bytes of their texts,
    `offsets[i]:offsets[i + 1]` those of the block's text i."""

    def __init__(self, rows: slice, data: np.ndarray, offsets: np.ndarray):
        self.rows, self.data, self.offsets = rows, data, offsets

    def __len__(self) -> int:
        return len(self.offsets) - 1

    def runs(self, table: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """Starts and ends of the maximal runs of bytes that `table` flags; no run crosses texts."""
        inside = np.zeros(len(self.data) + 2, bool)
        inside[1:-1] = table[self.data]
        edge = np.zeros(len(self.data) + 1, bool)
        edge[self.offsets] = True
        starts = np.flatnonzero(inside[1:] & (~inside[:-1] | edge))
        ends = np.flatnonzero(inside[:-1] & (~inside[1:] | edge))
        return starts, ends

    def per_text(self, starts: np.ndarray) -> np.ndarray:
        """`per_text(starts)[i]:[i + 1]` are the runs that lie in text i."""
        return np.searchsorted(starts, self.offsets)

    def hashes(self, starts: np.ndarray, ends: np.ndarray, lower: bool = True) -> np.ndarray:
        """A 64-bit hash of each run's bytes, with A-Z taken as a-z if `lower`."""
        value = BYTE_VALUE[LOWER] if lower else BYTE_VALUE
        out = np.empty(len(starts), np.uint64)
        i = 0
        while i < len(starts):
            first = starts[i]
            j = max(i + 1, int(np.searchsorted(starts, first + BLOCK_BYTES)))
            span = int(ends[j - 1] - first)
            size = BLOCK_BYTES * 2
            while size < span + 1:
                size *= 2
            power, inverse = _powers(size)
            total = np.zeros(span + 1, np.uint64)
            np.cumsum(value[self.data[first : first + span]] * power[:span], out=total[1:])
            out[i:j] = (total[ends[i:j] - first] - total[starts[i:j] - first]) * inverse[starts[i:j] - first]
            i = j
        return mixed(out)


def blocks(texts: pa.Array, max_bytes: int = BLOCK_BYTES, max_rows: int = BLOCK_ROWS) -> Iterator[Block]:
    """The texts of an Arrow column in blocks of at most `max_rows` rows and, unless one text
    is longer, `max_bytes` bytes. A null is an empty text here."""
    if len(texts) == 0:
        return
    if texts.null_count:
        texts = texts.fill_null("")
    texts = texts.cast(pa.large_string())
    _, where, data = texts.buffers()
    offsets = np.frombuffer(where, np.int64)[texts.offset : texts.offset + len(texts) + 1]
    data = np.frombuffer(data, np.uint8) if data else np.zeros(0, np.uint8)
    lo = 0
    while lo < len(texts):
        hi = int(np.searchsorted(offsets, offsets[lo] + max_bytes, "right")) - 1
        hi = min(max(hi, lo + 1), lo + max_rows, len(texts))
        yield Block(slice(lo, hi), data[offsets[lo] : offsets[hi]], offsets[lo : hi + 1] - offsets[lo])
        lo = hi


def shingles(hashes: np.ndarray, bounds: np.ndarray, width: int) -> tuple[np.ndarray, np.ndarray]:
    """Hashes of every `width` consecutive words of each text, a text with fewer words but not
    none giving its whole sequence as one; and the bounds of each text's shingles.
    `bounds[i]:bounds[i + 1]` are the words of text i."""
    n = np.diff(bounds)
    kept = np.where(n >= width, n - width + 1, np.minimum(n, 1))
    after = np.concatenate([[0], np.cumsum(kept)])
    at = np.arange(after[-1]) + np.repeat(bounds[:-1] - after[:-1], kept)
    have = np.repeat(np.minimum(n, width), kept)
    out = np.zeros(after[-1], np.uint64)
    padded = np.concatenate([hashes, np.zeros(width, np.uint64)])
    for i in range(width):
        out = out * STEP + np.where(i < have, padded[at + i], np.uint64(i + 1))
    return mixed(out), after


def lists(values: np.ndarray, bounds: np.ndarray) -> pa.Array:
    """An Arrow column of lists: `values[bounds[i]:bounds[i + 1]]` for row i."""
    return pa.ListArray.from_arrays(pa.array(bounds.astype(np.int32)), pa.array(values))


def map_blocks(
    df: DataFrame,
    text: str,
    keep: list[str],
    added: str,
    work: Callable[[Block, pa.RecordBatch], list],
    max_bytes: int = BLOCK_BYTES,
    max_rows: int = BLOCK_ROWS,
) -> DataFrame:
    """The columns `keep` of `df` and those that `work` returns for each block of its column
    `text`. `added` declares the new columns as in SQL; `work` gets the block and its rows."""
    new = T.StructType.fromDDL(added)
    source = df.select(*[df[c] for c in dict.fromkeys([*keep, text])])
    schema = T.StructType([source.schema[c] for c in keep] + new.fields)

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for block in blocks(batch.column(text), max_bytes, max_rows):
                rows = batch.slice(block.rows.start, len(block))
                columns = [rows.column(c) for c in keep] + list(work(block, rows))
                yield pa.RecordBatch.from_arrays(columns, names=[*keep, *new.names])

    return source.mapInArrow(run, schema)
