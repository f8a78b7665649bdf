"""How well a language model predicts each document, by partial matching of byte contexts.

A text is its words, an EDGE after each and one more at its end. It is coded from its first byte to
its last, each byte in the longest context that the training texts know:

1. Contexts are the last ORDER symbols, the last ORDER - 1, and so on down to none, whatever words
   they lie in. Where a context never saw the byte that comes, an escape leads to the next shorter
   one, and the bytes that the longer one offered are excluded from it. Below the empty context all
   symbols not yet excluded are equally likely.
2. Longer repeats are known as phrases. Phrases of about PHRASE words end where a hash of two words
   says so, hence at the same words in every text. The shares of the training texts' phrases are
   blended with what the bytes say, whose weight is the probability of an escape. A phrase can thus
   come both ways, and nothing has to be excluded.

An escape is as likely as the share of symbols that were new in their context (method C). All
counts come from all training texts. Of words, phrases and symbols in their contexts, those with at
least the share COMMON or COMMON_SYMBOL of all occurrences are sent to the tasks, which are at most
one by that share; the rest are joined.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from wavescan.llm.sampling import fold
from wavescan.llm.storage import stored
from wavescan.llm.words import BASE, LOWER, NOT_SPACE, STEP, Block, blocks, lists, map_blocks, mixed

PHRASE, ORDER, COMMON, COMMON_SYMBOL = 16, 5, 1e-6, 1e-7
BLOCK = 4 << 20
#: Symbols whose contexts are put together at once; so many fit into a processor's cache.
PIECE = 1 << 15
#: The hash that stands for the end of a text, which counts as a word without letters.
END = np.uint64(1)
#: Codes hold a symbol and those before it in digits of 9 bits: each byte plus one, or EDGE. ORDER + 1
#: of them fit into 63 bits.
DIGIT, EDGE = 9, 257
BYTE_DIGIT = LOWER.astype(np.int16) + 1
#: Powers of ten below which an addend does not change a sum of doubles.
NEGLIGIBLE = 17
FOLDS, HELD_OUT = 5, 1


def tokens(block: Block) -> tuple[np.ndarray, np.ndarray]:
    """Hashes of the words of each text and the end after them, and the bounds of each text's."""
    starts, ends = block.runs(NOT_SPACE)
    bounds = block.per_text(starts)
    return np.insert(block.hashes(starts, ends), bounds[1:], END), bounds + np.arange(len(bounds))


def phrases(words: np.ndarray, bounds: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """The hash of every phrase, and where each begins."""
    before = np.concatenate([np.zeros(1, np.uint64), words[:-1]])
    before[bounds[:-1]] = 0
    last = mixed(before * STEP + words) % np.uint64(PHRASE) == 0
    last[bounds[1:] - 1] = True
    begin = np.concatenate([[0], np.flatnonzero(last)[:-1] + 1])
    size = np.diff(np.append(begin, len(words)))
    power = np.cumprod(np.full(size.max(), BASE))
    place = np.arange(len(words)) - np.repeat(begin, size)
    return mixed(np.add.reduceat(words * power[place], begin)), begin


def count_pieces(docs: DataFrame, text: str) -> DataFrame:
    """(key, phrase, times): every different word and phrase of `docs` by hash, with its occurrences."""

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for block in blocks(batch.column(0), 2 * BLOCK, 1 << 16):
                words, bounds = tokens(block)
                for is_phrase, hashes in ((False, words), (True, phrases(words, bounds)[0])):
                    key, times = np.unique(hashes, return_counts=True)
                    columns = [pa.array(key.view(np.int64)), pa.repeat(is_phrase, len(key)), pa.array(times.astype(np.int64))]
                    yield pa.RecordBatch.from_arrays(columns, ["key", "phrase", "times"])

    found = docs.select(text).mapInArrow(run, "key long, phrase boolean, times long")
    return found.groupBy("key", "phrase").agg(F.sum("times").alias("times"))


def symbols(block: Block) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """The digits of a block's texts with ORDER times EDGE before each, which of them are those
    EDGEs, and where each of the `tokens` ends."""
    starts, ends = block.runs(NOT_SPACE)
    bounds = block.per_text(starts)
    letters = np.concatenate([[0], np.cumsum(ends - starts)])
    text = np.arange(len(block))
    text_end = letters[bounds[1:]] + bounds[1:] + text + (text + 1) * ORDER
    of = np.repeat(text, np.diff(bounds))
    word_end = letters[1:] + np.arange(len(of)) + of + (of + 1) * ORDER
    before = np.zeros(text_end[-1] + 1, bool)
    before[(np.concatenate([[0], text_end[:-1] + 1])[:, None] + np.arange(ORDER)).ravel()] = True
    is_letter = ~before
    is_letter[word_end] = is_letter[text_end] = False
    digits = np.full(len(before), EDGE, np.int16)
    digits[is_letter] = BYTE_DIGIT[block.data[NOT_SPACE[block.data]]]
    return digits, before, np.insert(word_end, bounds[1:], text_end)


def in_context(digits: np.ndarray) -> Iterator[tuple[int, np.ndarray]]:
    """The code of each symbol with the ORDER before it, in pieces with their place."""
    for start in range(0, len(digits), PIECE):
        overlap = min(start, ORDER)
        digit = digits[start - overlap : start + PIECE].astype(np.int64)
        code = digit.copy()
        for n in range(1, ORDER + 1):
            code[n:] |= digit[:-n] << DIGIT * n
        yield start, code[overlap:]


def count_symbols(docs: DataFrame, text: str, training: Column) -> DataFrame:
    """(code, n): every different symbol of `docs` in its longest context, with its occurrences in
    training rows."""
    source = docs.select(docs[text].alias("text"), F.coalesce(training, F.lit(False)).alias("training"))

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            learn = batch.column("training").to_numpy(zero_copy_only=False)
            for block in blocks(batch.column("text"), BLOCK, 1 << 16):
                digits, before, _ = symbols(block)
                size = np.diff(np.append(np.flatnonzero(before)[::ORDER], len(before)))
                own, real = np.repeat(learn[block.rows], size), ~before
                # The last bit says whether the text is learned from.
                code = np.concatenate([(code << 1 | own[at : at + len(code)])[real[at : at + len(code)]] for at, code in in_context(digits)])
                code, n = np.unique(code, return_counts=True)
                yield pa.RecordBatch.from_arrays([pa.array(code >> 1), pa.array(n * (code & 1))], ["code", "n"])

    return source.mapInArrow(run, "code long, n long").groupBy("code").agg(F.sum("n").alias("n"))


def latest(code: str, digits: str) -> Column:
    """The last `digits` digits of a code."""
    return F.expr(f"{code} & (shiftleft(1L, int({DIGIT} * ({digits}))) - 1)")


def symbol_scores(codes: DataFrame) -> DataFrame:
    """(code, n, score): the log10 probability of each symbol of `codes` (code, n) in its context."""
    levels = F.explode(F.sequence(F.lit(1), F.lit(ORDER + 1))).alias("digits")
    trie = codes.where("n > 0").select("code", "n", levels).withColumn("code", latest("code", "digits"))
    trie = stored(trie.groupBy("code", "digits").agg(F.sum("n").alias("n")), "trie")
    context = F.shiftright("code", DIGIT).alias("context")
    shorter = trie.select(F.col("code").alias("shorter"), F.col("n").alias("below"))
    # `left`: what a shorter context still offers once the longer one's symbols are excluded from it.
    offers = trie.withColumn("shorter", F.when(F.col("digits") > 1, latest("code", "digits - 1"))).join(shorter, "shorter", "left")
    offers = offers.groupBy(context, (F.col("digits") - 1).alias("digits")).agg(F.sum("n").alias("total"), F.count("*").alias("kinds"), F.sum("below").alias("excluded"))
    below = offers.select(F.col("context").alias("under"), F.col("total").alias("under_total"), F.col("kinds").alias("under_kinds"))
    offers = offers.withColumn("under", F.when(F.col("digits") > 0, latest("context", "digits - 1"))).join(below, "under", "left")
    left = F.when(F.col("digits") > 0, F.col("under_total") - F.col("excluded") + F.col("under_kinds")).otherwise(F.greatest(F.lit(1), EDGE - F.col("kinds")))
    offers = stored(offers.select("context", "total", "kinds", left.alias("left")), "contexts")

    # Symbols that their longest context knows need no shorter one.
    longest = F.lit(ORDER + 1)
    chain = codes.select(F.col("code").alias("symbol"), F.explode(F.sequence(longest, F.when(F.col("n") > 0, longest).otherwise(1))).alias("level"))
    chain = chain.withColumn("code", latest("symbol", "level")).withColumn("context", F.shiftright("code", DIGIT))
    chain = chain.join(offers, "context").join(trie.select("code", "n"), "code", "left")
    longer = Window.partitionBy("symbol").orderBy(F.desc("level")).rowsBetween(Window.unboundedPreceding, -1)
    chain = chain.withColumn("done", F.count("n").over(longer) > 0).where("NOT done")
    step = F.coalesce(F.log10("n"), F.log10("kinds") - F.log10("left"))
    times = F.max(F.when(F.col("level") == ORDER + 1, F.col("n")))
    score = F.sum(step) - F.log10(F.max_by(F.col("total") + F.col("kinds"), "level"))
    return chain.groupBy(F.col("symbol").alias("code")).agg(F.coalesce(times, F.lit(0)).alias("n"), score.alias("score"))


@dataclass
class Totals:
    """Occurrences in the training texts and how many were different, of words and of phrases."""

    words: int
    kinds: int
    phrases: int
    phrase_kinds: int

    def base(self, times):
        """The probability of a word by its count alone, every count raised by one half."""
        return (times + 0.5) / (self.words + 0.5 * (self.kinds + 1))

    @property
    def new_phrase(self) -> float:
        return float(np.log10(self.phrase_kinds / (self.phrases + self.phrase_kinds))) if self.phrases else 0.0


def totals(counts: DataFrame) -> Totals:
    found = counts.groupBy("phrase").agg(F.sum("times"), F.count("*")).collect()  # two rows
    found = {r[0]: r[1:] for r in found}
    return Totals(*found.get(False, (0, 0)), *found.get(True, (0, 0)))


class Common:
    """Sorted hashes with their counts, found by hash."""

    def __init__(self, table: pa.Table):
        key = table["key"].to_numpy().view(np.uint64)
        order = np.argsort(key)
        self.key, self.times = key[order], table["times"].to_numpy()[order]

    def find(self, keys: np.ndarray) -> np.ndarray:
        """The count of each key, 0 for those not held."""
        if not len(self.key):
            return np.zeros(len(keys), np.int64)
        at = np.minimum(np.searchsorted(self.key, keys), len(self.key) - 1)
        return np.where(self.key[at] == keys, self.times[at], 0)


class CommonSymbols:
    """Scores of symbols in their contexts, found by code.

    Each has a place by its hash. Where several share one, the most frequent has it, and the others
    are looked for in the sorted codes.
    """

    def __init__(self, table: pa.Table):
        code, n, score = (table[c].to_numpy() for c in ("code", "n", "score"))
        self.shift = np.uint64(64 - max(10, (2 * len(code)).bit_length()))
        self.placed = np.zeros(1 << 64 - int(self.shift), np.int64)
        self.placed_score = np.zeros(len(self.placed))
        by_times = np.argsort(n)
        self.placed[self.place(code[by_times])] = code[by_times]
        has_place = self.placed[self.place(code)] == code
        self.placed_score[self.place(code[has_place])] = score[has_place]
        rest = np.flatnonzero(~has_place)
        rest = rest[np.argsort(code[rest])]
        self.code, self.score = np.append(code[rest], np.iinfo(np.int64).max), np.append(score[rest], 0.0)

    def place(self, codes: np.ndarray) -> np.ndarray:
        return (codes.view(np.uint64) * BASE >> self.shift).view(np.int64)

    def find(self, codes: np.ndarray) -> np.ndarray:
        """The score of each code, which is below 0, or 0 for those not held."""
        at = self.place(codes)
        found = np.where(self.placed[at] == codes, self.placed_score[at], 0.0)
        other = np.flatnonzero(found == 0)
        at = np.searchsorted(self.code, codes[other])
        found[other] = np.where(self.code[at] == codes[other], self.score[at], 0.0)
        return found


def spelled(block: Block, begin: np.ndarray, common: CommonSymbols) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """The summed scores of the `common` symbols of each phrase, where `begin` are the phrases' first
    tokens; and the codes of all other symbols, each with the number of its phrase."""
    digits, before, token_end = symbols(block)
    first = np.concatenate([[0], token_end[begin[1:] - 1] + 1])
    sums, codes, phrase = np.zeros(len(begin)), [], []
    for start, code in in_context(digits):
        score = common.find(code)
        skip = before[start : start + len(code)]
        other = np.flatnonzero((score == 0) & ~skip)
        score[skip] = 0
        lo, hi = np.searchsorted(first, start, "right"), np.searchsorted(first, start + len(code))
        sums[lo - 1 : hi] += np.add.reduceat(score, np.concatenate([[0], first[lo:hi] - start]))
        codes.append(code[other])
        phrase.append(np.searchsorted(first, start + other, "right") - 1)
    return sums, np.concatenate(codes), np.concatenate(phrase)


def code_lengths(docs: DataFrame, training: Column, text: str = "text", key: str = "doc_id", common: float = COMMON, common_symbol: float = COMMON_SYMBOL) -> DataFrame:
    """(key, n_tokens, n_known, train_tokens, base_score, score) for each row of `docs`.

    The model learns from the rows for which `training` is true. Words are divided by white space,
    A-Z counts as a-z, and the end of a text is a token as well. `score` is the log10 probability of
    the text; `base_score` that by single word counts; `n_known` counts the tokens that occur in
    training texts. A null text counts as empty and has one token, its end. Repeated rows are scored
    each for itself. Without training rows every byte is equally likely.
    """
    counts = stored(count_pieces(docs.where(training), text), "pieces")
    total = totals(counts)
    often = F.col("times") >= common * F.when(F.col("phrase"), total.phrases).otherwise(total.words)
    words, known_phrases = (Common(counts.where(kind & often).select("key", "times").toArrow()) for kind in (~F.col("phrase"), F.col("phrase")))
    codes = stored(count_symbols(docs, text, training), "symbols")
    n_symbols = codes.agg(F.sum("n")).first()[0] or 0
    scores = stored(symbol_scores(codes), "spelling")
    spelling = CommonSymbols(scores.where(F.col("n") >= max(1.0, common_symbol * n_symbols)).toArrow())
    all_phrases = max(1, total.phrases + total.phrase_kinds)

    def score(block: Block, rows: pa.RecordBatch) -> list:
        hashes, bounds = tokens(block)
        different, of = np.unique(hashes, return_inverse=True)
        times = words.find(different)
        base = np.where(times > 0, np.log10(total.base(times)), 0)[of]
        rare = (times == 0)[of]
        phrase, begin = phrases(hashes, bounds)
        known = known_phrases.find(phrase)
        text_of = np.searchsorted(bounds, begin, "right") - 1
        value, code, at = spelled(block, begin, spelling)
        value += total.new_phrase
        # A training text's phrases are known. Where bytes add nothing to their share, the rest of
        # the bytes is not needed.
        learned = rows.column("training").to_numpy(zero_copy_only=False)[text_of]
        needed = ~(learned & (value < -np.log10(all_phrases) - NEGLIGIBLE))[at]
        code, at = code[needed], at[needed]
        others = np.bincount(at, minlength=len(phrase))
        open_ = (known == 0) | (others > 0)
        blended = np.log10(np.maximum(known, 1) / all_phrases + 10**value)
        done = np.bincount(text_of, np.where(open_, 0, blended), len(block))
        each = pa.StructArray.from_arrays(
            [pa.array(phrase[open_].view(np.int64)), pa.array(known[open_]), pa.array(value[open_]), lists(code, np.concatenate([[0], np.cumsum(others[open_])]))],
            ["phrase", "times", "value", "symbols"],
        )
        per_text = np.searchsorted(text_of[open_], np.arange(len(block) + 1))
        sums = [np.add.reduceat(x, bounds[:-1]) for x in (~rare, base)]
        rare_words = lists(hashes[rare].view(np.int64), np.concatenate([[0], np.cumsum(rare)])[bounds])
        return [pa.array(np.diff(bounds)), pa.array(sums[0].astype(np.int64)), pa.array(sums[1]), pa.array(done), rare_words, pa.ListArray.from_arrays(pa.array(per_text.astype(np.int32)), each)]

    added = "n_tokens long, n_known long, base_score double, score double, words array<long>, open array<struct<phrase: long, times: long, value: double, symbols: array<long>>>"
    source = docs.select(docs[key].alias("key"), docs[text].alias("text"), F.coalesce(training, F.lit(False)).alias("training"))
    found = map_blocks(source, "text", ["key", "training"], added, score, max_bytes=BLOCK // 2, max_rows=1 << 16)
    found = stored(found.drop("training").withColumn("row", F.monotonically_increasing_id()), "scored")

    rare = counts.where(~often)
    opened = found.select("row", F.posexplode("open").alias("place", "of")).select("row", "place", "of.*")
    whole = opened.drop("symbols").join(rare.where("phrase").select(F.col("key").alias("phrase"), F.col("times").alias("found")), "phrase", "left")
    whole = whole.select("row", "place", F.coalesce("found", "times").alias("times"), "value")
    nothing = F.lit(-float(np.log10(EDGE)))
    single = opened.select("row", "place", F.explode("symbols").alias("code")).join(scores, "code", "left")
    single = single.select("row", "place", F.lit(0).cast("long").alias("times"), F.coalesce("score", nothing).alias("value"))
    by_phrase = whole.unionByName(single).repartition("row").groupBy("row", "place").agg(F.max("times").alias("times"), F.sum("value").alias("value"))
    blended = F.when(F.col("times") > 0, F.log10(F.col("times") / all_phrases + F.pow(F.lit(10.0), "value"))).otherwise(F.col("value"))
    by_phrase = by_phrase.groupBy("row").agg(F.sum(blended).alias("more_score"))

    times = F.coalesce("times", F.lit(0))
    by_word = found.select("row", F.explode("words").alias("key")).join(rare.where("NOT phrase").select("key", "times"), "key", "left")
    by_word = by_word.groupBy("row").agg(F.count("times").alias("more_n_known"), F.sum(F.log10(total.base(times))).alias("more_base_score"))
    found = found.drop("open", "words").join(by_phrase, "row", "left").join(by_word, "row", "left").withColumn("train_tokens", F.lit(total.words).cast("long"))
    added_up = {c: (F.col(c) + F.coalesce(f"more_{c}", F.lit(0))).alias(c) for c in ("n_known", "base_score", "score")}
    return found.select(F.col("key").alias(key), "n_tokens", added_up["n_known"], "train_tokens", added_up["base_score"], added_up["score"])


def document_code_lengths(spark: SparkSession, folder: str) -> DataFrame:
    """The log probability of every document of the folder, and whether its fold was held out."""
    docs = spark.read.parquet(f"{folder}/documents.parquet")
    held_out = fold(F.col("doc_id"), FOLDS) == HELD_OUT
    found = code_lengths(docs, ~held_out)
    return found.select("doc_id", held_out.alias("held_out"), *found.columns[1:])
