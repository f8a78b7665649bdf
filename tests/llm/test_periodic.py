"""Periodic runs against a plain version, on rows made up here."""

from __future__ import annotations

import hashlib
import random

import numpy as np

from wavescan.llm import periodic


def plain_runs(words):
    """All runs by comparing every word with all later ones."""
    found = {}
    for q in range(1, len(words) // 4 + 1):
        start = None
        for i in range(len(words) - q + 1):
            same = i < len(words) - q and words[i] == words[i + q]
            if same and start is None:
                start = i
            elif not same and start is not None:
                if i + q - start >= max(6, 4 * q):
                    found.setdefault((start, i + q - start), q)
                start = None
    return sorted((start, length, q) for (start, length), q in found.items())


def plain_collapsed(words, runs):
    dropped = {i for start, length, q in runs for i in range(start + q, start + length)}
    return " ".join(w for i, w in enumerate(words) if i not in dropped)


def made_up_words(draw, alphabet):
    words = []
    for _ in range(draw.randint(1, 5)):
        phrase = [draw.choice(alphabet) for _ in range(draw.choice([1, 2, 3, 7, 8, 9, 12, 16, 17, 31, 33, 64, 70]))]
        words += (phrase * 7)[: draw.randint(1, 6 * len(phrase))]
        words += [draw.choice(alphabet) for _ in range(draw.randint(0, 9))]
    return words


def test_runs_equal_the_plain_version():
    draw = random.Random(5)
    texts = [made_up_words(draw, range(1, draw.choice([2, 3, 5, 60]) + 1)) for _ in range(400)]
    texts[7:7] = [[], [1] * 5, [1] * 6, [1] * 700, []]
    bounds = np.concatenate([[0], np.cumsum([len(t) for t in texts])])
    value = np.random.default_rng(1).integers(0, 1 << 63, 61).astype(np.uint64)
    start, end, q = periodic.runs(value[np.array([w for t in texts for w in t], int)], bounds)
    of = np.searchsorted(bounds, start, "right") - 1
    for i, text in enumerate(texts):
        own = of == i
        got = list(zip((start[own] - bounds[i]).tolist(), (end - start)[own].tolist(), q[own].tolist(), strict=True))
        assert got == plain_runs(text), i


def test_texts_collapse_as_in_the_plain_version(documents):
    draw = random.Random(6)
    rows = [(1, None), (2, ""), (3, " \n\t"), (4, "One"), (None, "a a a a a a a"), (5, "x" * 50_000), (6, "A a " * 9), (6, "A a " * 9)]
    for key in range(10, 90):
        words = made_up_words(draw, ["é", "b", "漢c", "D", "d"])
        rows.append((key, draw.choice(["", " "]) + "".join(w + draw.choice([" ", "\n", " \t"]) for w in words)))
    found = periodic.repeated_stretches(documents(*rows)).select("doc_id", "runs", "collapsed", "score")
    want = []
    for key, text in rows:
        words = (text or "").split()
        runs = plain_runs(words)
        want.append((key, runs, plain_collapsed(words, runs)))
    got = [(r.doc_id, [tuple(x) for x in r.runs], r.collapsed) for r in found.collect()]
    assert sorted(got, key=repr) == sorted(want, key=repr)
    digests = {r.doc_id: r for r in periodic.run_digests(found).collect()}
    for key, runs, collapsed in want:
        r = digests[key]
        longest = min(((-length, start, q) for start, length, q in runs), default=None)
        expected = (longest[1], -longest[0], longest[2], 1000 * -longest[0] // longest[2]) if longest else (None,) * 4
        assert (r.start, r.length, r.period, r.exponent_milli) == expected and r.n_runs == len(runs)
        assert r.runs_sha256 == hashlib.sha256("".join(f"{a},{b},{c}\n" for a, b, c in runs).encode()).hexdigest()
        assert r.collapsed_sha256 == hashlib.sha256(collapsed.encode()).hexdigest()


def test_no_rows_give_no_rows(documents):
    assert periodic.repeated_stretches(documents((1, "a")).where("doc_id = 0")).isEmpty()
