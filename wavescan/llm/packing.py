"""Packing documents into training sequences without padding, by powers of two.

A document of n tokens is split into pieces whose lengths are powers of two: as many of the
longest as fit, then the binary digits of the rest. Each piece is a sequence of its own, so no
sequence crosses documents, and sequences of one length form a bucket from which a training
batch is drawn.
"""

from __future__ import annotations

from collections.abc import Iterator
from pathlib import Path

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from wavescan.llm.tokens import encoder
from wavescan.llm.words import blocks

END_ID = 1
LONGEST = 2048
TOKENIZER = "word_bpe_49k.json"


def binary_lengths(n: int, longest: int = LONGEST) -> list[int]:
    """Powers of two up to `longest`, greatest first, that add up to `n`."""
    rest = n % longest
    return [longest] * (n // longest) + [1 << b for b in range(longest.bit_length() - 1, -1, -1) if rest >> b & 1]


def pack(docs: DataFrame, tokenizer_file: str, text: str = "text", key: str = "doc_id", longest: int = LONGEST) -> DataFrame:
    """One row per piece: the document's `key`, `start` (its tokens before the piece), `length`
    (also the name of its bucket), `tokens` (its ids, little-endian 32-bit), `doc_tokens`,
    `sequence_id` and `offset` (0, since a piece fills its sequence).

    Every document ends with the id END_ID, so a null or empty text gives one piece of one
    token. Repeated rows are packed each for itself. The pieces of one document need not be
    in consecutive sequences. `sequence_id` is unique in the result; it is stable when tasks
    are repeated as long as `docs` comes from files, as a stored table does.
    """
    if longest < 1 or longest & (longest - 1):
        raise ValueError("longest must be a power of two")
    definition = Path(tokenizer_file).read_text()
    source = docs.select(docs[key].alias("key"), docs[text].alias("text"))
    schema = T.StructType(
        [T.StructField(key, source.schema["key"].dataType)]
        + [T.StructField(c, T.LongType()) for c in ("start", "length", "doc_tokens")]
        + [T.StructField("tokens", T.BinaryType())]
    )

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for block in blocks(batch.column("text"), max_bytes=8 << 20):
                ids, bounds = encoder(definition).encode(block)
                ids = np.insert(ids, bounds[1:], END_ID).astype("<u4")
                total = np.diff(bounds) + 1
                parts = [binary_lengths(int(n), longest) for n in total]
                row = np.repeat(np.arange(len(parts)), [len(p) for p in parts])
                length = np.array([n for p in parts for n in p], np.int64)
                ends = np.cumsum(length)
                first = np.concatenate([[0], np.cumsum(total)])[row]
                data = pa.Array.from_buffers(pa.binary(), len(length), [None, pa.py_buffer(np.append(0, ends * 4).astype(np.int32)), pa.py_buffer(ids)])
                keys = batch.column("key").slice(block.rows.start, len(block)).take(pa.array(row))
                yield pa.RecordBatch.from_arrays([keys, *map(pa.array, (ends - length - first, length, total[row])), data], schema.names)

    pieces = source.mapInArrow(run, schema)
    return pieces.withColumns({"sequence_id": F.monotonically_increasing_id(), "offset": F.lit(0).cast("long")})


def packed_documents(spark: SparkSession, folder: str, tokenizer_dir: str | None = None) -> DataFrame:
    """Every piece of every document of the folder, with a checksum of its ids in their place."""
    return piece_digests(pack(spark.read.parquet(f"{folder}/documents.parquet"), tokenizer_path(tokenizer_dir)))


def piece_digests(pieces: DataFrame) -> DataFrame:
    """Packed pieces with `ids_crc32` in place of the ids."""
    return pieces.select("doc_id", "start", "length", F.crc32("tokens").alias("ids_crc32"), "doc_tokens", "sequence_id", "offset")


def tokenizer_path(folder: str | None = None) -> str:
    """The packing tokenizer's file in `folder`, which defaults to TOKENIZER_DIR."""
    import os

    return str(Path(folder or os.environ["TOKENIZER_DIR"]) / TOKENIZER)
