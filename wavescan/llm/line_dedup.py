"""Removing passages that repeat across documents, by content-defined chunks of lines.

A rolling hash over the hashes of two neighbouring lines says where a chunk begins: where it is
lower than the one before or after. So the same lines give the same chunks wherever they stand,
and of three lines two always make a chunk; a long line is a chunk by itself. Of chunks with
equal hashes the first stays. The others go if their bytes are equal too, together with the line
on either side if that is equal as well, as long as the repeated stretch is a passage.
"""

from __future__ import annotations

from collections.abc import Iterator
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from wavescan.llm.storage import stored
from wavescan.llm.words import NOT_SPACE, STEP, Block, blocks, byte_class, lists, map_blocks, mixed

#: Words of the shortest stretch that is removed, and of a line that is a chunk by itself. So 50
#: words are either three lines or hold such a line, and have a chunk of their own in any case.
PASSAGE = 25
NOT_BREAK = ~byte_class(b"\n")
NO_CHUNK = np.uint64(2**64 - 1)


class Lines(NamedTuple):
    """The lines with words of a block: their bytes `starts[i]:ends[i]`, their numbers of words, and
    the bounds of each text's lines."""

    raw: bytes
    starts: np.ndarray
    ends: np.ndarray
    words: np.ndarray
    bounds: np.ndarray

    @classmethod
    def of(cls, block: Block) -> Lines:
        starts, ends = block.runs(NOT_BREAK)
        begun, _ = block.runs(NOT_SPACE)
        words = np.searchsorted(begun, ends) - np.searchsorted(begun, starts)
        some = words > 0
        starts = starts[some]
        return cls(block.data.tobytes(), starts, ends[some], words[some], block.per_text(starts))

    def line(self, text: int, at: int) -> str | None:
        """Line `at` of a text; none outside it."""
        i = self.bounds[text] + at
        return self.raw[self.starts[i] : self.ends[i]].decode() if self.bounds[text] <= i < self.bounds[text + 1] else None


def chunks(block: Block, lines: Lines) -> tuple[np.ndarray, np.ndarray]:
    """The lines at which chunks begin, and the chunks' hashes."""
    hashes = block.hashes(lines.starts, lines.ends, lower=False)
    if not len(hashes):
        return np.zeros(0, np.int64), hashes
    long = lines.words >= PASSAGE
    last = np.zeros(len(hashes) + 1, bool)
    last[lines.bounds[1:]] = True  # the line after a text's last one
    pair = ~(long | np.append(long[1:], True) | last[1:])
    rolling = np.where(pair, mixed(hashes * STEP + np.append(hashes[1:], NO_CHUNK)), NO_CHUNK)
    around = np.concatenate([[NO_CHUNK], rolling, [NO_CHUNK]])
    at = np.flatnonzero(long | pair & ((rolling <= around[:-2]) | (rolling <= around[2:])))
    return at, np.where(long, hashes, rolling)[at]


def cut(block: Block, marks: list[list[dict] | None]) -> tuple[list[str], list[int]]:
    """The texts without the stretches of lines that equal the `passage` marked, and the words that
    went from each. A passage is the line before a chunk, the chunk's lines and the line after it."""
    lines = Lines.of(block)
    texts, gone = [], []
    for i, own in enumerate(marks):
        a, b = int(block.offsets[i]), int(block.offsets[i + 1])
        first = lines.bounds[i]
        same = np.zeros(lines.bounds[i + 1] - first, bool)
        for mark in own or ():
            begin, passage = mark["at"] - 1, mark["passage"]
            equal = [line is not None and line == lines.line(i, begin + k) for k, line in enumerate(passage)]
            if all(equal[1:-1]):
                same[[begin + k for k, e in enumerate(equal) if e]] = True
        edges = np.flatnonzero(np.diff(np.concatenate([[False], same, [False]])))
        kept, lost, done = [], 0, a
        for lo, hi in zip(edges[::2] + first, edges[1::2] + first, strict=True):
            if (words := int(lines.words[lo:hi].sum())) >= PASSAGE:
                kept.append(lines.raw[done : lines.starts[lo]])
                done, lost = min(int(lines.ends[hi - 1]) + 1, b), lost + words
        texts.append((b"".join(kept) + lines.raw[done:b]).decode())
        gone.append(lost)
    return texts, gone


def unused(docs: DataFrame, name: str) -> str:
    """`name`, made longer until no column of `docs` has it."""
    taken = {c.lower() for c in docs.columns}
    while name in taken:
        name += "_"
    return name


def without_repeats(docs: DataFrame, key: str = "doc_id", text: str = "text", removed: str = "words_removed") -> DataFrame:
    """`docs` with repeated passages cut from `text` and the count of words cut in `removed`.

    A passage is a stretch of whole lines; every one of 50 words or more is found, shorter ones from
    25 words on if they hold a chunk. Its first or last line can stay if a chunk's first occurrence
    stands in a shorter copy. The occurrence in the document with the smallest key stays,
    the first one in it, so every line that goes still stands somewhere. Texts without repeats come
    back unchanged, nulls as nulls; a text that only repeats others becomes empty. Rows that repeat
    both key and text count as one document. Rows and other columns stay as they are, but for a
    column named like `removed`, which is replaced.
    """
    docs = docs.drop(removed)
    row = F.xxhash64(key, text).alias("row")

    def split(block: Block, _: pa.RecordBatch) -> list:
        lines = Lines.of(block)
        at, hashes = chunks(block, lines)
        bounds = np.searchsorted(at, lines.bounds)
        at = at - np.repeat(lines.bounds[:-1], np.diff(bounds))
        return [lists(at.astype(np.int32), bounds), lists(hashes.view(np.int64), bounds)]

    found = map_blocks(docs.select(F.col(key).alias("key"), row, F.col(text).alias("text")), "text", ["key", "row"], "at array<int>, hash array<long>", split)
    found = stored(found.select("key", "row", F.inline(F.arrays_zip("at", "hash"))), "chunks")
    place = F.struct("key", "row", "at")
    repeated = found.groupBy("hash").agg(F.min(place).alias("first"), F.max(place).alias("last")).where("first <> last")
    repeated = stored(repeated.select("hash", "first"), "repeated")

    # The lines of each first occurrence and around it, for comparison.
    wanted = repeated.groupBy(F.col("first.row").alias("row")).agg(F.collect_list(F.struct("first.at", "hash")).alias("places"))
    holders = docs.select(row, F.col(text).alias("text")).join(wanted, "row").select("text", "places")

    def passages(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for block in blocks(batch.column("text")):
                lines, hashes, out = Lines.of(block), [], []
                for i, places in enumerate(batch.column("places").slice(block.rows.start, len(block)).to_pylist()):
                    for p in places:
                        size = 1 if lines.words[lines.bounds[i] + p["at"]] >= PASSAGE else 2
                        hashes.append(p["hash"])
                        out.append([lines.line(i, p["at"] + k) for k in range(-1, size + 1)])
                yield pa.RecordBatch.from_arrays([pa.array(hashes, pa.int64()), pa.array(out, pa.list_(pa.string()))], ["hash", "passage"])

    passage = stored(holders.mapInArrow(passages, "hash long, passage array<string>").dropDuplicates(["hash"]), "passages")
    others = found.join(repeated, "hash").where(~place.eqNullSafe(F.col("first"))).select("row", "at", "hash")
    own_row, own_marks, new_text = (unused(docs, name) for name in ("row", "marks", "new_text"))
    marks = others.distinct().join(passage, "hash").groupBy(F.col("row").alias(own_row)).agg(F.collect_list(F.struct("at", "passage")).alias(own_marks))

    def clean(block: Block, rows: pa.RecordBatch) -> list:
        texts, gone = cut(block, rows.column(own_marks).to_pylist())
        missing = rows.column(text).is_null().to_pylist()
        return [pa.array([None if m else t for t, m in zip(texts, missing, strict=True)], pa.string()), pa.array(gone, pa.int64())]

    joined = docs.withColumn(own_row, row).join(marks, own_row, "left").select(*docs.columns, own_marks)
    out = map_blocks(joined, text, [*docs.columns, own_marks], f"{new_text} string, `{removed}` long", clean)
    return out.withColumn(text, F.col(new_text)).select(*docs.columns, removed)


def documents_without_repeats(spark: SparkSession, folder: str) -> DataFrame:
    """All documents of the folder without the passages that repeat earlier ones."""
    return without_repeats(spark.read.parquet(f"{folder}/documents.parquet").select("doc_id", "text"))
