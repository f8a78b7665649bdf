"""A convolutional text classifier for toxic documents.

Words are hashed and have learned vectors. Filters over one, two and three consecutive words
slide over the whole text, and each filter's greatest response anywhere in it feeds a logistic
layer, so one toxic phrase counts as much in a long text as in a short one. The network is
trained on every labelled text: the texts are dealt into parts, each part takes one pass of gradient
descent from the shared network, and the changes are averaged before the next pass. The score from
which a text counts as toxic is calibrated for each language, which is told from the text.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass, field

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from wavescan.llm.language import ROWS, LanguageModel, average_languages, ngram_counts
from wavescan.llm.sampling import fold
from wavescan.llm.storage import stored
from wavescan.llm.words import Block, byte_class, lists, map_blocks

WIDTHS, FILTERS, SIZE = (1, 2, 3), 8, 8
#: Texts of a part, roughly. Words of fewer training texts than RARE, or than the share RARE_SHARE of
#: all, have one vector together, which stays zero; so the model's size does not follow the input's.
PART_ROWS, RARE, RARE_SHARE = 4000, 4, 2.5e-4
EPOCHS, BATCH, RATE = 6, 64, 0.1
#: Bytes of text judged at a time, whose responses stay in a processor's cache.
BLOCK = 1 << 18
FOLDS, HELD_OUT = 5, 0
#: One text in ASIDE only calibrates the cuts, for which log odds are rounded to 1 / STEPS.
ASIDE, STEPS = 5, 256
LETTERS = byte_class(bytes([*range(65, 91), *range(97, 123), *range(128, 256)]))


def word_hashes(block: Block) -> tuple[np.ndarray, np.ndarray]:
    """The hashes of the block's words, runs of letters, and the bounds of each text's words."""
    starts, ends = block.runs(LETTERS)
    return block.hashes(starts, ends), block.per_text(starts)


@dataclass
class ToxicityModel:
    """`known`: sorted hashes of the words with vectors; `vectors` begins with that of all others."""

    known: np.ndarray
    vectors: np.ndarray
    filters: list[np.ndarray]
    bias: np.ndarray
    layer: np.ndarray
    rest: np.ndarray
    languages: LanguageModel | None = None
    cut: dict[str, float] = field(default_factory=dict)

    @property
    def parameters(self) -> list[np.ndarray]:
        return [self.vectors, *self.filters, self.bias, self.layer, self.rest]

    def ids(self, hashes: np.ndarray) -> np.ndarray:
        at = np.minimum(np.searchsorted(self.known, hashes), len(self.known) - 1)
        return np.where(self.known[at] == hashes, at + 1, 0)

    def padded(self, ids: np.ndarray, bounds: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """The ids with room for the widest filter after each text, and where each text begins."""
        room = np.arange(len(bounds) - 1) * max(WIDTHS)
        out = np.zeros(len(ids) + len(room) * max(WIDTHS), np.int64)
        out[np.arange(len(ids)) + np.repeat(room, np.diff(bounds))] = ids
        return out, bounds[:-1] + room

    def responses(self, ids: np.ndarray) -> np.ndarray:
        """Every filter, one to a row, at every word."""
        out = np.repeat(self.bias[:, None], len(ids), axis=1)
        vectors = np.ascontiguousarray(self.vectors[ids].T)
        for k, weights in enumerate(self.filters):
            part = out[k * FILTERS : (k + 1) * FILTERS]
            for j, w in enumerate(weights):
                part[:, : len(ids) - j] += w.T @ vectors[:, j:]
        return out

    def odds(self, hashes: np.ndarray, bounds: np.ndarray) -> np.ndarray:
        """The log odds of each text before calibration."""
        ids, begin = self.padded(self.ids(hashes), bounds)
        return self.layer @ np.maximum(np.maximum.reduceat(self.responses(ids), begin, axis=1), 0) + self.rest[0] if len(begin) else np.zeros(0)

    def scores(self, block: Block) -> np.ndarray:
        odds = self.odds(*word_hashes(block))
        if self.languages and self.languages.languages:
            which, _ = self.languages.nearest(ngram_counts(block))
            odds = odds - np.array([self.cut.get(x, 0.0) for x in self.languages.languages])[which]
        return 1 / (1 + np.exp(-np.clip(odds, -30, 30)))


def untrained(words: np.ndarray, seed: int = 1) -> ToxicityModel:
    """A network with random weights and vectors for the words with the given sorted hashes."""
    draw = np.random.default_rng(seed)
    known = np.append(words, np.uint64(0xFFFFFFFFFFFFFFFF))
    vectors = draw.normal(0, 0.1, (len(known) + 1, SIZE)).astype(np.float32)
    vectors[0] = 0
    filters = [draw.normal(0, 0.3, (w, SIZE, FILTERS)).astype(np.float32) for w in WIDTHS]
    n = len(WIDTHS) * FILTERS
    return ToxicityModel(known, vectors, filters, np.zeros(n, np.float32), draw.normal(0, 0.3, n).astype(np.float32), np.zeros(1, np.float32))


def learn(model: ToxicityModel, past: list[np.ndarray], texts: list[np.ndarray], labels: np.ndarray, weight: np.ndarray, seed: int) -> None:
    """One pass over texts given as word ids. `past` holds the squared steps so far of each parameter."""
    order = np.random.default_rng(seed).permutation(len(texts))
    for at in range(0, len(order), BATCH):
        batch = order[at : at + BATCH]
        bounds = np.concatenate([[0], np.cumsum([len(texts[i]) for i in batch])])
        row, begin = model.padded(np.concatenate([texts[i] for i in batch]), bounds)
        got = model.responses(row)
        end = np.append(begin[1:], len(row))
        peak = np.stack([a + got[:, a:b].argmax(1) for a, b in zip(begin, end, strict=True)])
        top = np.maximum(got[np.arange(len(got)), peak], 0)
        error = (1 / (1 + np.exp(-np.clip(top @ model.layer + model.rest[0], -30, 30))) - labels[batch]) * weight[batch] / len(batch)
        back = error[:, None] * model.layer * (top > 0)
        steps, words, moves = [], [], []
        for k, weights in enumerate(model.filters):
            part = slice(k * FILTERS, (k + 1) * FILTERS)
            steps.append(np.zeros_like(weights))
            for j, w in enumerate(weights):
                word = row[np.minimum(peak[:, part] + j, len(row) - 1)]
                steps[k][j] = np.einsum("bfd,bf->df", model.vectors[word], back[:, part])
                words.append(word.ravel())
                moves.append((back[:, part, None] * w.T).reshape(-1, SIZE))
        touched, of = np.unique(np.concatenate(words), return_inverse=True)
        move = np.zeros((len(touched), SIZE), np.float32)
        np.add.at(move, of, np.concatenate(moves))
        move[touched == 0] = 0
        past[0][touched] += move * move
        model.vectors[touched] -= RATE * move / np.sqrt(past[0][touched])
        for p, s, q in zip(model.parameters[1:], [*steps, back.sum(0), top.T @ error, error.sum(keepdims=True)], past[1:], strict=True):
            q += s * s
            p -= RATE * s / np.sqrt(q)


def rows_of(arrays: list[np.ndarray]) -> np.ndarray:
    """All parameters in one table with SIZE columns."""
    flat = np.concatenate([a.ravel() for a in arrays])
    return np.append(flat, np.zeros(-len(flat) % SIZE, flat.dtype)).reshape(-1, SIZE)


def put_back(rows: np.ndarray, arrays: list[np.ndarray]) -> None:
    """Fill `arrays` from such a table."""
    flat, at = rows.ravel(), 0
    for a in arrays:
        a[...] = flat[at : at + a.size].reshape(a.shape)
        at += a.size


def trained_once(parts: DataFrame, model: ToxicityModel, past: list[np.ndarray], weight: np.ndarray, epoch: int) -> None:
    """Let every row of `parts` take one pass from `model`, and move `model` and `past` by the average
    change. A parameter's average is over the parts that changed it."""
    before = [rows_of(x) for x in (model.parameters, past)]

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        total, times = np.zeros((len(before[0]), 2 * SIZE)), np.zeros(len(before[0]), np.int64)
        for batch in batches:
            for part, words, sizes, labels in zip(*(batch.column(c) for c in ("part", "words", "sizes", "labels")), strict=True):
                put_back(before[0], model.parameters)
                put_back(before[1], past)
                y = labels.values.to_numpy()
                texts = np.split(words.values.to_numpy(), np.cumsum(sizes.values.to_numpy())[:-1])
                learn(model, past, texts, y.astype(np.float32), weight[y], seed=part.as_py() * EPOCHS + epoch)
                change = np.concatenate([rows_of(x) - b for x, b in zip((model.parameters, past), before, strict=True)], axis=1)
                total += change
                times += change.any(axis=1)
        at = np.flatnonzero(times)
        yield pa.RecordBatch.from_arrays([pa.array(at), pa.array(times[at]), *[pa.array(c) for c in total[at].astype(np.float32).T]], names)

    names = ["row", "times", *[f"c{i}" for i in range(2 * SIZE)]]
    changes = parts.mapInArrow(run, ", ".join(["row long", "times long", *[f"{c} float" for c in names[2:]]]))
    mean = [(F.sum(c) / F.sum("times")).cast("float").alias(c) for c in names[2:]]
    found = changes.groupBy("row").agg(*mean).toArrow()  # one row for each word vector of the model
    change = np.stack([found[c].to_numpy() for c in names[2:]], axis=1)
    at = found["row"].to_numpy()
    for rows, moved, arrays in zip(before, (change[:, :SIZE], change[:, SIZE:]), (model.parameters, past), strict=True):
        rows[at] += moved
        put_back(rows, arrays)


def best_cut(odds: np.ndarray, zeros: np.ndarray, ones: np.ndarray) -> float:
    """The log odds that divide the labels with the fewest errors, halfway to the next text. `zeros`
    and `ones` count the texts of each label with each of the sorted `odds`."""
    wrong = np.concatenate([[0], np.cumsum(ones)]) + zeros.sum() - np.concatenate([[0], np.cumsum(zeros)])
    edge = np.concatenate([[odds[0] - 1], (odds[1:] + odds[:-1]) / 2, [odds[-1] + 1]])
    return float(np.median(edge[wrong == wrong.min()]))


def calibrate(model: ToxicityModel, texts: DataFrame) -> None:
    """Set each language's cut from `texts` (text, label); languages with few texts of a label get that of all."""

    def judge(block: Block, _: pa.RecordBatch) -> list:
        which, _ = model.languages.nearest(ngram_counts(block))
        odds = np.clip(model.odds(*word_hashes(block)), -30, 30)
        return [pa.array(which.astype(np.int32)), pa.array(np.rint(odds * STEPS).astype(np.int32))]

    judged = map_blocks(texts, "text", ["label"], "language int, odds int", judge, BLOCK, ROWS)
    count = [F.count_if(F.col("label") == v).alias(f"n{v}") for v in (0, 1)]
    found = judged.groupBy("language", "odds").agg(*count).toArrow()  # bounded by the rounding
    language, odds, *counts = (found[c].to_numpy() for c in ("language", "odds", "n0", "n1"))

    def cut(own: np.ndarray) -> float:
        values, of = np.unique(odds[own], return_inverse=True)
        return best_cut(values / STEPS, *[np.bincount(of, n[own]) for n in counts])

    for i, name in enumerate(model.languages.languages if len(odds) else []):
        own = language == i
        model.cut[name] = cut(own if min(n[own].sum() for n in counts) >= 10 else np.ones(len(odds), bool))


def one_row(part: pa.Table) -> pa.Table:
    """The texts of a part in one row, in an order that does not depend on tasks."""
    part = part.append_column("size", pc.list_value_length(part["words"])).sort_by([("draw", "ascending"), ("label", "ascending"), ("size", "ascending")])
    columns = (part["words"].combine_chunks().flatten(), part["size"], part["label"])
    lists_ = [lists(c.to_numpy(), np.array([0, len(c)])) for c in columns]
    return pa.table([part["part"][:1].combine_chunks(), *lists_], names=["part", "words", "sizes", "labels"])


def fit_toxicity(docs: DataFrame, labels: DataFrame, label: str = "toxic", key: str = "doc_id", text: str = "text", folds: int = FOLDS, held_out: int = HELD_OUT, part_rows: int = PART_ROWS) -> ToxicityModel:
    """A model from all labelled documents outside the held-out fold. Labels are 0 or 1; of several for
    one key the smallest counts. A fifth of the documents only calibrates the cuts."""
    usable = labels.where((fold(labels[key], folds) != held_out) & F.col(label).isin(0, 1)).groupBy(key).agg(F.min(label).cast("int").alias("label"))
    open_docs = docs.where(fold(docs[key], folds) != held_out)
    labelled = open_docs.select(key, F.col(text).alias("text")).join(usable.hint("merge"), key)
    draw = F.xxhash64(key)
    labelled = stored(labelled.select((F.pmod(draw, F.lit(ASIDE)) == 0).alias("aside"), draw.alias("draw"), "label", "text"), "labelled")
    teaching = labelled.where("NOT aside")

    def different(block: Block, _: pa.RecordBatch) -> list:
        hashes, bounds = word_hashes(block)
        own = [np.unique(hashes[a:b]) for a, b in zip(bounds[:-1], bounds[1:], strict=True)]
        words, times = np.unique(np.concatenate(own), return_counts=True)
        return [pa.array(words.view(np.int64)), pa.array(times)]

    words = map_blocks(teaching, "text", [], "word long, times long", different)
    count = dict(teaching.groupBy("label").count().collect())  # at most two rows
    rows = sum(count.values())
    words = words.groupBy("word").agg(F.sum("times").alias("times")).where(F.col("times") >= max(RARE, RARE_SHARE * rows)).select("word").toArrow()["word"]
    model = untrained(np.sort(words.to_numpy().view(np.uint64)))

    def as_ids(block: Block, _: pa.RecordBatch) -> list:
        hashes, bounds = word_hashes(block)
        return [lists(model.ids(hashes).astype(np.int32), bounds)]

    n = max(1, round(rows / part_rows))
    weight = np.array([rows / 2 / max(1, count.get(v, 0)) for v in (0, 1)], np.float32)
    texts = map_blocks(teaching, "text", ["draw", "label"], "words array<int>", as_ids).where(F.size("words") > 0)
    texts = texts.withColumn("part", F.pmod(F.shiftright("draw", 8), F.lit(n)).cast("int")).repartition(n, "part")
    parts = stored(texts.groupBy("part").applyInArrow(one_row, "part int, words array<int>, sizes array<int>, labels array<int>"), "parts")
    past = [np.full_like(p, 1e-6) for p in model.parameters]
    for epoch in range(EPOCHS):
        trained_once(parts, model, past, weight, epoch)
    # Languages are learned from the same folds, so no held-out text is used.
    model.languages = average_languages(open_docs, text)
    calibrate(model, labelled.where("aside"))
    return model


def score_toxicity(docs: DataFrame, model: ToxicityModel, text: str = "text", score: str = "score") -> DataFrame:
    """`docs` with a column `score`, from 0 to 1, at least 0.5 for texts that count as toxic.

    Each row is judged by its whole text alone; null and empty texts get the score of a text in
    which no filter finds anything. A column of `docs` with that name is replaced.
    """
    docs = docs.drop(score)
    return map_blocks(docs, text, docs.columns, f"`{score}` double", lambda block, _: [pa.array(model.scores(block).astype(np.float64))], BLOCK, ROWS)


def document_toxicity(spark: SparkSession, folder: str) -> DataFrame:
    """The toxicity of every document of the folder, and whether its fold was held out."""
    docs, labels = (spark.read.parquet(f"{folder}/{t}.parquet") for t in ("documents", "labels"))
    found = score_toxicity(docs.select("doc_id", "text"), fit_toxicity(docs, labels))
    return found.select("doc_id", (fold(F.col("doc_id"), FOLDS) == HELD_OUT).alias("held_out"), "score", (F.col("score") >= 0.5).cast("int").alias("predicted"))
