"""The language model against a plain version that walks contexts one by one, on texts made up here."""

from __future__ import annotations

import random
from collections import Counter, defaultdict
from math import isclose, log10

import numpy as np
import pyarrow as pa
import pytest
from pyspark.sql import functions as F

from wavescan.llm import code_length
from wavescan.llm.words import blocks


def made_up_texts():
    draw = random.Random(2)
    words = ["".join(draw.choice("abcé") for _ in range(draw.randint(1, 9))) for _ in range(120)]
    texts = [" ".join(draw.choice(words[: draw.choice([5, 120])]) for _ in range(draw.randint(1, 90))) for _ in range(40)]
    texts += [texts[3] + " tail", texts[4].upper(), "new " + texts[5], None, "", " \n", "zzz qqq zzz", "x" * 3000]
    return list(enumerate(texts))


def split_phrases(text):
    """Phrases as the library divides them: where one ends does not matter to how they are scored."""
    block = next(blocks(pa.array([text or ""])))
    hashes, bounds = code_length.tokens(block)
    _, begin = code_length.phrases(hashes, bounds)
    words = ["".join(c.lower() if c.isascii() else c for c in w) for w in (text or "").split()] + [""]
    return [tuple(words[a:b]) for a, b in zip(begin, [*begin[1:], len(words)], strict=True)]


def symbols_of(phrases):
    return [s for p in phrases for w in p for s in (*w.encode(), "edge")]


class PlainModel:
    def __init__(self, texts):
        self.phrases = Counter(p for t in texts for p in split_phrases(t))
        self.words = Counter(w for t in texts for p in split_phrases(t) for w in p)
        self.contexts = defaultdict(Counter)
        for text in texts:
            symbols = ["edge"] * code_length.ORDER + symbols_of(split_phrases(text))
            for i in range(code_length.ORDER, len(symbols)):
                for j in range(i - code_length.ORDER, i + 1):
                    self.contexts[tuple(symbols[j:i])][symbols[i]] += 1

    def symbol(self, context, s):
        score, excluded = 0.0, set()
        while True:
            offered = self.contexts.get(context)
            if offered:
                total = sum(n for x, n in offered.items() if x not in excluded) + len(offered)
                if s in offered:
                    return score + log10(offered[s] / total)
                score += log10(len(offered) / total)
                excluded = set(offered)
            if not context:
                return score - log10(257 - len(offered or ()))
            context = context[1:]

    def score(self, text):
        symbols, done = ["edge"] * code_length.ORDER, 0.0
        total = sum(self.phrases.values()) + len(self.phrases)
        for phrase in split_phrases(text):
            by_bytes = log10(len(self.phrases) / total) if total else 0.0
            for s in symbols_of([phrase]):
                by_bytes += self.symbol(tuple(symbols[-code_length.ORDER :]), s)
                symbols.append(s)
            done += log10(self.phrases[phrase] / total + 10**by_bytes) if phrase in self.phrases else by_bytes
        return done


@pytest.mark.parametrize("common", [1e-6, 0.01, 2.0])
def test_scores_equal_the_plain_version(documents, common):
    rows = [*made_up_texts(), (3, "a repeated key")]
    docs = documents(*rows)
    training = F.col("doc_id") % 3 > 0
    learned = [text for key, text in rows if key % 3 > 0]
    model = PlainModel(learned)
    n, kinds = sum(model.words.values()), len(model.words)
    got = sorted(code_length.code_lengths(docs, training, common=common, common_symbol=common).collect(), key=lambda r: (r.doc_id, r.n_tokens))
    want = []
    for key, text in rows:
        words = [w for p in split_phrases(text) for w in p]
        base = sum(log10((model.words[w] + 0.5) / (n + 0.5 * (kinds + 1))) for w in words)
        want.append((key, len(words), sum(w in model.words for w in words), n, base, model.score(text)))
    assert len(got) == len(want)
    for found, expected in zip(got, sorted(want), strict=True):
        assert tuple(found)[:4] == expected[:4]
        assert isclose(found.base_score, expected[4], rel_tol=1e-9) and isclose(found.score, expected[5], rel_tol=1e-9), (found, expected)


def test_spelling_probabilities_add_up():
    model = PlainModel(["ab abc b", "cab"])
    symbols = ["edge", *range(256)]
    for context in ((), ("edge",), (97,), ("edge", 97, 98), (200,)):
        assert isclose(sum(10 ** model.symbol(context, s) for s in symbols), 1, rel_tol=1e-9)


def test_a_new_word_is_likelier_after_the_word_that_its_like_followed(documents):
    learned = [(n, text) for n, text in enumerate(["one apple", "two berry"] * 3)]
    docs = documents(*learned, (10, "one applz"), (11, "two applz"))
    got = {r.doc_id: r.score for r in code_length.code_lengths(docs, F.col("doc_id") < 10).collect()}
    assert got[10] > got[11] + 0.1


def test_no_rows_and_no_training_rows(documents):
    docs = documents((1, "ab"), (None, None))
    assert code_length.code_lengths(docs.where("doc_id = 0"), F.lit(True)).isEmpty()
    got = {r.doc_id: r for r in code_length.code_lengths(docs, F.lit(False)).collect()}
    assert (got[1].n_tokens, got[1].n_known, got[1].train_tokens) == (2, 0, 0)
    assert isclose(got[1].score, -4 * np.log10(257)) and got[1].base_score == 0
