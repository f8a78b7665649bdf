"""A quality classifier on learned subword embeddings.

Every word and every character n-gram of a text is hashed to a learned vector. A text is the
average of its vectors, a softmax layer turns that into the probability of each label, and both
are trained together by stochastic gradient descent in numpy. As everything up to the softmax is
linear, a trained model is kept as one number per hash, so scoring a text is one sum.
"""

from __future__ import annotations

from dataclasses import dataclass

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from wavescan.llm.sampling import fold, labelled_sample
from wavescan.llm.words import BASE, BYTE_VALUE, NOT_SPACE, Block, lists, map_blocks

#: Number of hashes in bits, length of the vectors, n-gram lengths in bytes.
BITS, SIZE, LENGTHS = 16, 8, (1, 2, 3)
AGAIN = 0
TRAINING_ROWS, EPOCHS, BATCH, RATE = 3000, 12, 32, 2.0
FOLDS, HELD_OUT, GOOD = 5, 0, 0.3


def subwords(block: Block) -> tuple[np.ndarray, np.ndarray]:
    """The hash of every word and n-gram of the block, and the text each lies in. A word that
    repeats the one before it gives the hash AGAIN as well."""
    starts, ends = block.runs(NOT_SPACE)
    bounds = block.per_text(starts)
    words = block.hashes(starts, ends, lower=False)
    of = np.repeat(np.arange(len(block), dtype=np.int32), np.diff(bounds))
    again = (words[1:] == words[:-1]) & (of[1:] == of[:-1])
    row = np.repeat(np.arange(len(block), dtype=np.int32), np.diff(block.offsets))
    cells = [(words >> np.uint64(64 - BITS)).astype(np.int32), np.full(again.sum(), AGAIN, np.int32)]
    rows = [of, of[1:][again]]
    values = BYTE_VALUE[block.data]
    gram = np.zeros(len(values), np.uint64)
    for n in range(1, max(LENGTHS) + 1):
        gram = gram[: len(gram) - (n > 1)] * BASE + values[n - 1 :]
        inside = row[: len(gram)] == row[n - 1 :]
        cells.append((gram[inside] * BASE >> np.uint64(64 - BITS)).astype(np.int32))
        rows.append(row[: len(gram)][inside])
    return np.concatenate(cells), np.concatenate(rows)


@dataclass
class QualityModel:
    """What each hash adds to the log odds of label 1, averaged over a text, and the rest of them."""

    weight: np.ndarray
    bias: float

    def scores(self, block: Block) -> np.ndarray:
        cells, rows = subwords(block)
        total = np.bincount(rows, self.weight[cells], len(block)) / np.maximum(np.bincount(rows, minlength=len(block)), 1)
        return 1 / (1 + np.exp(-np.clip(total + self.bias, -30, 30)))


def train(cells: list[np.ndarray], counts: list[np.ndarray], labels: np.ndarray, seed: int = 1) -> QualityModel:
    """Fit vectors and softmax to texts given as distinct hashes with their counts."""
    draw = np.random.default_rng(seed)
    vectors = draw.uniform(-0.1, 0.1, (1 << BITS, SIZE)).astype(np.float32)
    layer, bias = draw.uniform(-0.5, 0.5, (SIZE, 2)).astype(np.float32), np.zeros(2, np.float32)
    share = [(c / c.sum()).astype(np.float32) for c in counts]
    steps = max(1, EPOCHS * -(-len(labels) // BATCH))
    step = 0
    for _ in range(EPOCHS if len(labels) else 0):
        order = draw.permutation(len(labels))
        for at in range(0, len(order), BATCH):
            rate = RATE * (1 - step / steps)
            step += 1
            texts = order[at : at + BATCH]
            of = np.repeat(np.arange(len(texts)), [len(cells[i]) for i in texts])
            cell, part = np.concatenate([cells[i] for i in texts]), np.concatenate([share[i] for i in texts])
            known = vectors[cell] * part[:, None]
            mean = np.stack([np.bincount(of, known[:, k], len(texts)) for k in range(SIZE)], 1)
            logits = mean @ layer + bias
            error = np.exp(logits - logits.max(1, keepdims=True))
            error /= error.sum(1, keepdims=True)
            error[np.arange(len(texts)), labels[texts]] -= 1
            back = (error @ layer.T).astype(np.float32)
            layer -= rate / len(texts) * (mean.T @ error)
            bias -= rate / len(texts) * error.sum(0)
            np.add.at(vectors, cell, -rate * part[:, None] * back[of])
    return QualityModel((vectors @ (layer[:, 1] - layer[:, 0])).astype(np.float64), float(bias[1] - bias[0]))


def fit_quality(docs: DataFrame, labels: DataFrame, label: str = "quality", key: str = "doc_id", text: str = "text", rows: int = TRAINING_ROWS, folds: int = FOLDS, held_out: int = HELD_OUT) -> QualityModel:
    """A model from at most `rows` labelled documents outside the held-out fold. Labels are 0 or 1."""
    usable = labels.where((fold(labels[key], folds) != held_out) & F.col(label).isin(0, 1)).select(key, label)
    sample = labelled_sample(docs.select(key, text), usable, key, rows)

    def collect(block: Block, _: pa.RecordBatch) -> list:
        cells, rows = subwords(block)
        both, counts = np.unique(rows.astype(np.int64) << BITS | cells, return_counts=True)
        bounds = np.searchsorted(both >> BITS, np.arange(len(block) + 1))
        return [lists((both & (1 << BITS) - 1).astype(np.int32), bounds), lists(counts.astype(np.int32), bounds)]

    found = map_blocks(sample, text, [key, "label"], "cells array<int>, counts array<int>", collect, max_rows=512).toArrow().sort_by(key)  # the order of training must not depend on tasks
    found = found.filter(pc.greater(pc.list_value_length(found["cells"]), 0)).combine_chunks()
    cells, counts = ([x.values.to_numpy() for x in found[c]] for c in ("cells", "counts"))
    return train(cells, counts, found["label"].to_numpy().astype(np.int64))


def score_quality(docs: DataFrame, model: QualityModel, text: str = "text", score: str = "score") -> DataFrame:
    """`docs` with a column `score`, from 0 to 1, higher for better texts.

    Each row is judged by its text alone; null and empty texts get the score of no evidence. A
    column of `docs` with that name is replaced.
    """
    docs = docs.drop(score)
    return map_blocks(docs, text, docs.columns, f"`{score}` double", lambda block, _: [pa.array(model.scores(block))])


def document_quality(spark: SparkSession, folder: str) -> DataFrame:
    """The quality of every document of the folder, and whether its fold was held out."""
    docs, labels = (spark.read.parquet(f"{folder}/{t}.parquet") for t in ("documents", "labels"))
    found = score_quality(docs.select("doc_id", "text"), fit_quality(docs, labels))
    return found.select("doc_id", (fold(F.col("doc_id"), FOLDS) == HELD_OUT).alias("held_out"), "score", (F.col("score") >= GOOD).cast("int").alias("predicted"))
