"""Language identification by nearest centroid.

A text is a vector of counts of its hashed letter n-grams, weighted by rarity and scaled to
length 1. Each language has several centroids, found by clustering its training texts. A text
gets the language of the centroid with the greatest cosine. Texts that lie further from it than
nearly all training texts of that centroid with as many different n-grams are rejected.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from wavescan.llm.sampling import fold, sample_of_each
from wavescan.llm.words import BASE, BYTE_VALUE, LOWER, Block, blocks, byte_class, lists, map_blocks

UNKNOWN = "und"
#: Vector size in bits, n-gram lengths in bytes, rows of a block (a block's vectors are dense).
BITS, LENGTHS, ROWS = 11, (1, 2, 3), 512
#: Centroids and training rows of each language; 250 rows take 2 MB where the model is fitted.
CLUSTERS, TRAINING_ROWS = 4, 250
#: A text is rejected when its greatest cosine is below MARGIN times this quantile of the training
#: cosines. Those come from whole texts and their beginnings of so many characters, and are taken
#: for all centroids together where one has fewer than ENOUGH.
MARGIN, QUANTILE, ENOUGH = 0.6, 0.01, 50
BEGINNINGS = tuple(1 << n for n in range(11))
FOLDS, HELD_OUT = 4, 2
LETTER = byte_class(bytes([*range(65, 91), *range(97, 123), *range(128, 256)]))
#: Anything but a letter counts as a space.
SHAPE = np.where(LETTER, LOWER, 32).astype(np.uint8)


def ngram_counts(block: Block) -> np.ndarray:
    """How often each text has each hashed n-gram."""
    values = BYTE_VALUE[SHAPE[block.data]]
    row = np.repeat(np.arange(len(block)) << BITS, np.diff(block.offsets))
    total = np.zeros(len(block) << BITS, np.float32)
    gram = np.zeros(len(values), np.uint64)
    for n in range(1, max(LENGTHS) + 1):
        gram = gram[: len(gram) - (n > 1)] * BASE + values[n - 1 :]
        if n in LENGTHS and len(gram):
            inside = row[: len(gram)] == row[n - 1 :]
            cell = ((gram * BASE) >> np.uint64(64 - BITS)).astype(np.int64) + row[: len(gram)]
            total += np.bincount(cell[inside], minlength=len(total))
    return total.reshape(len(block), -1)


@dataclass
class LanguageModel:
    """Weights of the vector's cells, unit centroids and the language of each, and the least
    cosine that is not rejected, by centroid and `richness`."""

    weight: np.ndarray
    centroids: np.ndarray
    languages: list[str]
    least: np.ndarray

    def vectors(self, counts: np.ndarray) -> np.ndarray:
        v = np.sqrt(counts) * self.weight
        return v / np.maximum(np.linalg.norm(v, axis=1, keepdims=True), 1e-9)

    def nearest(self, counts: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """For each text the index of its nearest centroid and the cosine with it."""
        if not self.languages:
            return np.zeros(len(counts), np.int64), np.zeros(len(counts))
        near = self.vectors(counts) @ self.centroids.T
        return near.argmax(1), np.clip(near.max(1), 0, 1)

    def calibrate(self, counts: list[np.ndarray]) -> None:
        """Set the least cosines from texts that must not be rejected."""
        which, near = (np.concatenate(x) for x in zip(*map(self.nearest, counts), strict=True))
        rich = np.concatenate([richness(c) for c in counts])
        self.least = np.zeros((len(self.languages), BITS + 1))
        for k in range(1, BITS + 1):
            everyone = near[rich == k]
            for i in range(len(self.languages)):
                own = near[(rich == k) & (which == i)]
                own = own if len(own) >= ENOUGH else everyone
                self.least[i, k] = MARGIN * np.quantile(own, QUANTILE) if len(own) else self.least[i, k - 1]


def richness(counts: np.ndarray) -> np.ndarray:
    """For each text the binary logarithm of its number of different n-grams, rounded down."""
    return np.log2(np.maximum((counts > 0).sum(1), 1)).astype(np.int64)


def clusters(vectors: np.ndarray, k: int, steps: int = 8) -> np.ndarray:
    """Up to `k` unit centroids by cosine k-means, begun with vectors far from each other."""
    picked = [vectors.mean(0)]
    for _ in range(min(k, len(vectors)) - 1):
        picked.append(vectors[np.argmin(np.max(vectors @ np.stack(picked).T, axis=1))])
    centroids = np.stack(picked)
    for _ in range(steps):
        of = np.argmax(vectors @ centroids.T, axis=1)
        centroids = np.stack([vectors[of == i].mean(0) for i in range(len(centroids)) if (of == i).any()])
        centroids /= np.maximum(np.linalg.norm(centroids, axis=1, keepdims=True), 1e-9)
    return centroids


def fit_languages(docs: DataFrame, key: str = "doc_id", text: str = "text", language: str = "lang", rows: int = TRAINING_ROWS, folds: int = FOLDS, held_out: int = HELD_OUT) -> LanguageModel:
    """A model from at most `rows` documents of each language outside the held-out fold."""
    labels = docs.where(fold(docs[key], folds) != held_out).select(key, language)
    sample = sample_of_each(docs.select(key, text), labels, key, rows)

    def count(block: Block, rows: pa.RecordBatch) -> list:
        counts = ngram_counts(block)
        whole = rows.column(text)
        return [lists(counts.ravel(), np.arange(len(block) + 1) << BITS), pc.utf8_slice_codeunits(whole, 0, BEGINNINGS[-1]), pa.array(has_letter(whole))]

    found = map_blocks(sample.where(F.col(text).isNotNull()), text, [key, "label"], "counts array<float>, beginning string, lettered boolean", count, max_rows=ROWS).toArrow().sort_by(key)  # the order of training must not depend on tasks
    names = np.array(found["label"].to_pylist(), object)
    counts = found["counts"].combine_chunks().flatten().to_numpy().reshape(len(names), 1 << BITS)
    lettered = found["lettered"].to_numpy()
    beginnings = found["beginning"].combine_chunks().filter(pa.array(lettered))
    names, counts = names[lettered], counts[lettered]
    seen = (counts > 0).sum(0)
    model = LanguageModel((np.log((1 + len(names)) / (1 + seen)) + 0.1).astype(np.float32), np.zeros((0, 1 << BITS), np.float32), [], np.zeros((0, BITS + 1)))
    if len(names):
        vectors = model.vectors(counts)
        parts = {name: clusters(vectors[names == name], CLUSTERS) for name in sorted(set(names))}
        model.centroids = np.concatenate(list(parts.values())).astype(np.float32)
        model.languages = [name for name, part in parts.items() for _ in part]
        short = [pc.utf8_slice_codeunits(beginnings, 0, n) for n in BEGINNINGS]
        model.calibrate([counts, *[ngram_counts(b) for part in short for b in blocks(part.filter(pa.array(has_letter(part))), max_rows=ROWS)]])
    return model


def average_languages(docs: DataFrame, text: str = "text", language: str = "lang") -> LanguageModel:
    """A model from every row of `docs`, with one centroid for each language. It rejects no text."""

    def add_up(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        total = {}
        for batch in batches:
            for block in blocks(batch.column("text"), max_rows=ROWS):
                counts = ngram_counts(block)
                vectors = np.sqrt(counts)
                vectors /= np.maximum(np.linalg.norm(vectors, axis=1, keepdims=True), 1e-9)
                rows = batch.slice(block.rows.start, len(block))
                names = np.where(has_letter(rows.column("text")), rows.column("language").to_numpy(zero_copy_only=False), None)
                for name in {n for n in names if n is not None}:
                    own = names == name
                    sums = np.stack([vectors[own].sum(0, dtype=np.float64), (counts[own] > 0).sum(0), np.full(1 << BITS, own.sum())])
                    total[name] = total.get(name, 0) + sums
        for name, sums in total.items():
            cells = pa.array(np.arange(1 << BITS, dtype=np.int32))
            yield pa.RecordBatch.from_arrays([pa.array([name] * (1 << BITS)), cells, *[pa.array(s) for s in sums]], ["language", "cell", "total", "seen", "texts"])

    source = docs.select(F.col(text).alias("text"), F.col(language).alias("language")).dropna()
    sums = source.mapInArrow(add_up, "language string, cell int, total double, seen double, texts double")
    found = sums.groupBy("language", "cell").agg(*[F.sum(c).alias(c) for c in ("total", "seen", "texts")]).toArrow().sort_by([("language", "ascending"), ("cell", "ascending")])
    total, seen, texts = (found[c].to_numpy().reshape(-1, 1 << BITS) for c in ("total", "seen", "texts"))
    weight = np.log((1 + texts[:, :1].sum()) / (1 + seen.sum(0))) + 0.1
    centroids = total * weight
    centroids /= np.maximum(np.linalg.norm(centroids, axis=1, keepdims=True), 1e-9)
    names = found["language"].to_pylist()[:: 1 << BITS]
    return LanguageModel(weight.astype(np.float32), centroids.astype(np.float32), names, np.zeros((len(names), BITS + 1)))


def has_letter(texts: pa.Array) -> np.ndarray:
    return pc.fill_null(pc.match_substring_regex(texts, r"\p{L}"), False).to_numpy(zero_copy_only=False)


def identify(docs: DataFrame, model: LanguageModel, text: str = "text") -> DataFrame:
    """`docs` with `lang_pred`, `score` (the cosine with the nearest centroid, from 0 to 1) and
    `rejected`.

    A null text and one without letters get the language `und` and the score 0, and are
    rejected; so is every text if the model has seen no language. Each row is judged by its text
    alone. Columns of `docs` with those three names are replaced.
    """
    docs = docs.drop("lang_pred", "score", "rejected")

    def judge(block: Block, rows: pa.RecordBatch) -> list:
        counts = ngram_counts(block)
        which, score = model.nearest(counts)
        known = has_letter(rows.column(text)) & bool(model.languages)
        names = [model.languages[i] if k else UNKNOWN for i, k in zip(which, known, strict=True)]
        score = np.where(known, score, 0.0)
        least = model.least[which, richness(counts)] if model.languages else 0.0
        return [pa.array(names, pa.string()), pa.array(score, pa.float64()), pa.array(~known | (score < least))]

    return map_blocks(docs, text, docs.columns, "lang_pred string, score double, rejected boolean", judge, max_rows=ROWS)


def document_languages(spark: SparkSession, folder: str) -> DataFrame:
    """The language of every document of the folder, and whether its fold was held out."""
    docs = spark.read.parquet(f"{folder}/documents.parquet")
    found = identify(docs.select("doc_id", "text"), fit_languages(docs))
    return found.select("doc_id", (fold(F.col("doc_id"), FOLDS) == HELD_OUT).alias("held_out"), "lang_pred", "score", "rejected")
