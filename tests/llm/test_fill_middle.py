"""Fill-in-the-middle examples against a plain version, on rows made up here."""

from __future__ import annotations

import hashlib
import random
import re

import numpy as np
from pyspark.sql import functions as F

from wavescan.llm import fill_middle

SPACES = r"\x20\x09-\x0D"


def plain_version(key, text, seed=42):
    text = text or ""
    units = re.findall(f"[{SPACES}]*[^{SPACES}]+|[{SPACES}]+", text)
    digest = hashlib.sha256(f"{seed}:{'' if key is None else key}".encode()).hexdigest()
    h = [int(digest[8 * i : 8 * i + 8], 16) for i in range(4)]
    if not text or any(m in text for m in ("<P>", "<S>", "<M>")) or h[2] % 100 >= 50:
        return key, len(units), "plain", None, None, text
    a, b = sorted(x % (len(units) + 1) for x in h[:2])
    prefix, middle, suffix = ("".join(part) for part in (units[:a], units[a:b], units[b:]))
    if h[3] % 100 < 80:
        return key, len(units), "spm", len(prefix), len(middle), f"<S>{suffix}<P>{prefix}<M>{middle}"
    return key, len(units), "psm", len(prefix), len(middle), f"<P>{prefix}<S>{suffix}<M>{middle}"


def made_up_texts():
    draw = random.Random(8)
    rows = [(-1, None), (-2, ""), (-3, " \n\t "), (-4, "x" * 70_000), (None, "no key é"), (None, "no key é"), (-5, "a <S> b"), (-6, "tail   <S"), (-7, "a <")]
    for key in range(150):
        rows.append((key, "".join(draw.choice(["a", "é", "漢", "😀", " ", "\n", "\x0b", "<", " "]) for _ in range(draw.choice([1, 5, 60, 3000])))))
    return rows


def test_examples_equal_the_plain_version_and_can_be_undone(documents):
    rows = made_up_texts()
    found = fill_middle.fill_in_middle(documents(*rows))
    assert found.columns == ["doc_id", "n", "form", "prefix_chars", "middle_chars", "output"]
    got = found.withColumn("back", fill_middle.restored(F.col("output"), F.col("form"))).collect()
    assert sorted((tuple(r)[:-1] for r in got), key=repr) == sorted((plain_version(*r) for r in rows), key=repr)
    assert sorted(r.back for r in got) == sorted(text or "" for _, text in rows)
    assert {r.form for r in got} == {"plain", "spm", "psm"}


def test_skip_lists_reach_every_rank():
    draw = np.random.default_rng(4)
    sizes = np.array([0, 1, 16, 17, 0, 300, 5000])
    bounds = np.concatenate([[0], np.cumsum(sizes)])
    points = draw.integers(1, 9, bounds[-1])
    lists = fill_middle.SkipLists(points, bounds)
    assert len(lists.lanes) == 4
    for part in np.linspace(0, 1, 41):
        ranks = np.round(sizes * part).astype(int)
        want = [points[b : b + r].sum() for b, r in zip(bounds, ranks)]
        assert lists.points_before(ranks).tolist() == want


def test_no_rows_and_digests(spark, documents, tmp_path):
    assert fill_middle.fill_in_middle(documents((1, "a")).where("doc_id = 0")).isEmpty()
    rows = [r for r in made_up_texts() if r[0] is not None]
    documents(*rows).write.parquet(f"{tmp_path}/documents.parquet")
    got = {r.doc_id: r for r in fill_middle.documents_with_gaps(spark, str(tmp_path)).collect()}
    for key, text in rows:
        assert got[key].restored_sha256 == hashlib.sha256((text or "").encode()).hexdigest()
        assert got[key].output_sha256 == hashlib.sha256(plain_version(key, text)[-1].encode()).hexdigest()
