"""Text operators against brute force and exact round trips, on rows made up here."""

from __future__ import annotations

import os
import random
import re
import zlib
from pathlib import Path

import numpy as np
import pyarrow as pa
import pytest
from pyspark.sql import functions as F

from wavescan.llm import decontamination, language, licences, line_dedup, ngram_join, packing, pseudonyms, quality, topk, toxicity
from wavescan.llm.graph import components
from wavescan.llm.words import blocks


def prose(seed: int, words: int) -> list[str]:
    draw = random.Random(seed)
    return ["".join(draw.choice("abcdeé") for _ in range(draw.randint(1, 7))) for _ in range(words)]


ODD = [(1, None), (2, ""), (3, " \n\t"), (4, "One"), (5, "One"), (5, "One"), (None, "no id at all"), (6, "x" * 50_000)]


class TestPacking:
    def test_ids_come_back_whole(self, documents):
        from tokenizers import Tokenizer

        path = Path(os.environ["TOKENIZER_DIR"]) / packing.TOKENIZER
        rows = [*ODD, (7, "It's 12ab!! É́ “x”,y <|endoftext|> A b"), (8, " ".join(prose(1, 3000)))]
        got = packing.pack(documents(*rows), str(path)).collect()
        tokenizer = Tokenizer.from_file(str(path))
        want = {}
        for key, text in rows:
            ids = tokenizer.encode(text or "", add_special_tokens=False).ids + [packing.END_ID]
            want.setdefault(key, []).append(ids)
        for key, texts in want.items():
            pieces = sorted((r for r in got if r.doc_id == key), key=lambda r: r.start)
            ids = [i for r in pieces for i in np.frombuffer(r.tokens, "<u4").tolist()]
            assert sorted(ids) == sorted(i for t in texts for i in t)
            if len(texts) == 1:
                assert ids == texts[0] and {r.doc_tokens for r in pieces} == {len(ids)}
        assert all(r.length & (r.length - 1) == 0 and r.length <= 2048 and r.offset == 0 for r in got)
        assert len({r.sequence_id for r in got}) == len(got)
        digest = packing.piece_digests(packing.pack(documents((1, "a b c")), str(path))).first()
        assert digest.ids_crc32 == zlib.crc32(np.array([*tokenizer.encode("a b c", add_special_tokens=False).ids, 1], "<u4").tobytes())

    def test_lengths_are_binary(self):
        assert packing.binary_lengths(4096 + 5) == [2048, 2048, 4, 1]


def brute_components(rows):
    sets = {}
    for key, text in rows:
        words = "".join(c.lower() if c.isascii() else c for c in text or "").split()
        sets[key] = {tuple(words[i : i + 4]) for i in range(max(1, len(words) - 3))} if words else set()
    label = {k: k for k in sets}
    for _ in sets:
        for a, x in sets.items():
            for b, y in sets.items():
                if x and y and 100 * len(x & y) >= 85 * len(x | y):
                    label[a] = label[b] = min(label[a], label[b])
    return {k: (len(sets[k]), label[k]) for k in sets}


def test_near_duplicates_match_brute_force(documents):
    rows = [(1, None), (2, ""), (3, "One"), (4, "ONE"), (5, "one two")]
    draw = random.Random(3)
    for group in range(6):
        words = prose(group, 120)
        for i in range(7):
            rows.append((100 * group + 10 + i, " ".join(words)))
            for _ in range(draw.randint(0, 3)):
                words[draw.randrange(len(words))] = "changed" + str(draw.random())
    got = {r.doc_id: (r.n_shingles, r.component_id) for r in ngram_join.near_duplicates(documents(*rows)).collect()}
    assert got == brute_components(rows)
    assert ngram_join.near_duplicates(documents(*ODD)).count() == len(ODD)
    kept = ngram_join.one_of_each(documents(*rows))
    assert {r.doc_id for r in kept.collect()} == {k for k, (_, c) in brute_components(rows).items() if k == c}


def test_rows_that_share_a_key_are_linked_by_either_text(documents):
    """The first row of id 5 equals document 1, the second is a near copy of document 9."""
    one, other = " ".join(prose(31, 90)), prose(32, 90)
    near = " ".join([*other[:-1], "changed"])
    found = ngram_join.near_duplicates(documents((1, one), (5, one), (5, near), (9, " ".join(other)), (10, "else")))
    assert {(r.doc_id, r.component_id) for r in found.collect()} == {(1, 1), (5, 1), (9, 1), (10, 10)}


def test_empty_tables_give_empty_results(documents):
    none = documents((1, "a")).where("doc_id = 0")
    assert ngram_join.near_duplicates(none).isEmpty() and line_dedup.without_repeats(none).isEmpty()
    assert language.identify(none, language.fit_languages(none)).isEmpty()
    assert decontamination.contamination(none, none, item="doc_id").isEmpty()
    labels = none.selectExpr("doc_id", "1 AS quality", "1 AS toxic")
    assert quality.score_quality(none, quality.fit_quality(none, labels)).isEmpty()
    assert toxicity.score_toxicity(none, toxicity.fit_toxicity(none, labels)).isEmpty()


def test_components_follow_long_chains(spark):
    links = spark.createDataFrame([(i, i + 1) for i in range(40)] + [(90, 91), (91, 91)], "a long, b long")
    got = dict(components(links).collect())
    assert got == {i: 0 for i in range(41)} | {90: 90, 91: 90}


def test_contamination_matches_brute_force(spark, documents):
    item, short = prose(5, 20), ["Tiny", "item"]
    items = spark.createDataFrame([(10, " ".join(item)), (9, " ".join(short)), (8, "..."), (7, None), (9, " ".join(short))], "item_id long, text string")
    rows = [*ODD, (20, " ".join(prose(6, 30) + item[2:17] + ["end"])), (21, " ".join(item[:12])), (22, "a tiny-ITEM, b"), (23, ", ".join(item).upper())]
    got = {r.doc_id: r for r in decontamination.contamination(documents(*rows), items).collect()}
    assert (got[20].n_words, got[20].n_hit, got[20]["items"], got[20].contaminated) == (46, 15, ["10"], True)
    assert (got[21].n_hit, got[21].contaminated) == (0, False)
    assert (got[22].n_words, got[22].n_hit, got[22]["items"]) == (4, 2, ["9"])
    upper = [w.upper() == "".join(c.upper() if c.isascii() else c for c in w) for w in item]
    assert (got[23].n_hit == 20) == all(upper)
    assert got[1].n_words == 0 and not got[1].contaminated


def test_repeated_passages_go_once(documents):
    passage = " ".join(prose(8, 60))
    lines = "\n".join(" ".join(prose(50 + i, 12)) for i in range(8))
    rows = [*ODD, (10, f"first\n{passage}\nsecond"), (11, f"other\n\n{passage}\nlines"), (12, passage), (13, f"short\n{lines}"), (14, f"{lines}\nmore")]
    got = {r.doc_id: r for r in line_dedup.without_repeats(documents(*rows)).collect()}
    assert got[10].text == rows[len(ODD)][1] and got[11].text == "other\n\nlines" and got[12].text == ""
    assert got[11].words_removed == 60 and got[1].text is None and got[5].text == "One"
    assert got[13].text == f"short\n{lines}" and len(got[14].text) < len(lines) and got[14].text.endswith("more")


def shared_stretches(earlier, lines):
    """Line numbers of `lines` in stretches of 50 words or more that also stand in `earlier`."""
    found = set()
    for i in range(len(earlier)):
        for j in range(len(lines)):
            n = 0
            while i + n < len(earlier) and j + n < len(lines) and earlier[i + n] == lines[j + n]:
                n += 1
            if sum(len(line.split()) for line in lines[j : j + n]) >= 50:
                found |= set(range(j, j + n))
    return found


def test_whole_passages_of_short_lines_go(documents):
    draw, texts = random.Random(3), []
    fresh = iter(range(1000, 100_000))
    for size, per_line in [(5, 11), (4, 14), (6, 10), (12, 12), (3, 17), (2, 26), (1, 60), (30, 3)] * 6:
        passage = [" ".join(prose(next(fresh), per_line)) for _ in range(size)]
        for _ in range(2):
            around = [[" ".join(prose(next(fresh), draw.randint(1, 30))) for _ in range(draw.randint(0, 4))] for _ in range(2)]
            texts.append(around[0] + passage + around[1])
    got = {r.doc_id: r.text.split("\n") for r in line_dedup.without_repeats(documents(*[(i, "\n".join(t)) for i, t in enumerate(texts)])).collect()}
    for i in range(0, len(texts), 2):
        gone = shared_stretches(texts[i], texts[i + 1])
        assert got[i] == texts[i]
        assert [line for line in got[i + 1] if line] == [line for k, line in enumerate(texts[i + 1]) if k not in gone]


def test_every_removed_line_still_stands_somewhere(documents):
    draw = random.Random(4)
    few = [" ".join(prose(i, draw.choice([4, 9, 30]))) for i in range(12)]
    texts = ["\n".join(draw.choice(few) for _ in range(draw.randint(1, 20))) for _ in range(60)]
    got = [r.text for r in line_dedup.without_repeats(documents(*enumerate(texts))).collect()]
    assert {line for t in got for line in t.split("\n") if line} == {line for t in texts for line in t.split("\n")}
    assert sum(map(len, got)) < sum(map(len, texts)) / 3


def test_columns_named_like_those_of_the_job_stay(documents):
    rows = documents((1, "a"), (2, " ".join(prose(2, 30))), (3, " ".join(prose(2, 30)))).selectExpr("*", "'u' AS row", "'v' AS marks", "'w' AS new_text", "'x' AS key", "'y' AS hash")
    got = line_dedup.without_repeats(rows)
    assert got.columns == [*rows.columns, "words_removed"]
    assert {(r.row, r.marks, r.new_text, r.key, r.hash) for r in got.collect()} == {("u", "v", "w", "x", "y")}


def contamination_by_comparison(text, items):
    """Words, words hit and items found, by trying every window in every place."""
    def words(t):
        return re.findall(r"[^\x00-\x2F\x3A-\x60\x7B-\x7F]+", "".join(c.lower() if c.isascii() else c for c in t or ""))

    own, hit, listed = words(text), set(), set()
    for key, item in items:
        of_item = words(item)
        width = min(13, len(of_item))
        windows = {tuple(of_item[i : i + width]) for i in range(len(of_item) - width + 1)} if of_item else ()
        for at in range(len(own) - width + 1 if of_item else 0):
            if tuple(own[at : at + width]) in windows:
                hit |= set(range(at, at + width))
                listed.add(str(key))
    return len(own), len(hit), sorted(listed)


def test_contamination_matches_a_comparison_of_all_windows(spark, documents):
    draw = random.Random(6)
    # Few different words, so that shingles repeat within and across items and documents.
    items = [(i, " ".join(draw.choices("a b c".split(), k=draw.choice([0, 1, 2, 3, 9, 14, 20])))) for i in range(12, 40)]
    items = [(i, t) for i, t in items if len(t.split()) not in (1, 2) or i < 14]
    texts = [(i, " ".join(draw.choices("a b c D".split(), k=draw.randint(0, 60)))) for i in range(40)]
    texts += [(40 + i, f"x {t} y {t[4:]}") for i, (_, t) in enumerate(items)]
    found = decontamination.contamination(documents(*texts), spark.createDataFrame(items, "item_id long, text string"))
    assert {r.doc_id: (r.n_words, r.n_hit, r["items"]) for r in found.collect()} == {i: contamination_by_comparison(t, items) for i, t in texts}


def test_rare_languages_are_learned(spark):
    def text(letters, seed):
        draw = random.Random(seed)
        return " ".join("".join(draw.choice(letters) for _ in range(5)) for _ in range(40))

    rows = [(i, text("aeiou", i), "common") for i in range(400)] + [(i, text("xyzqk", i), "rare") for i in range(400, 403)]
    model = language.fit_languages(spark.createDataFrame(rows, "doc_id long, text string, lang string"), rows=20, folds=1, held_out=1)
    assert set(model.languages) == {"common", "rare"}


def test_texts_far_from_all_languages_are_rejected(spark):
    words = "the of and to in that it was for on are with they be at one have this from by hot but some what there we can out other were all your when up use how said an each she".split()

    def text(seed, n):
        draw = random.Random(seed)
        return " ".join(draw.choice(words) for _ in range(n))

    # The junk is made up for the test.
    draw = random.Random(7)
    junk = ["Все люди рождаются свободными и равными в своем достоинстве и правах", "人人生而自由,在尊严和权利上一律平等。", "".join(draw.choice("bcdfgjkqvxzBCDFGJKQVXZ019 ") for _ in range(400))]
    clean = [text(1000, 3), text(1001, 12), text(1002, 500), "the", "Was that it?"]
    model = language.fit_languages(spark.createDataFrame([(i, text(i, 5 + i), "en") for i in range(200)], "doc_id long, text string, lang string"))
    got = {r.text: r.rejected for r in language.identify(spark.createDataFrame([(t,) for t in junk + clean], "text string"), model).collect()}
    assert got == dict.fromkeys(junk, True) | dict.fromkeys(clean, False)


def test_language_of_unseen_texts(documents):
    def text(letters, seed):
        draw = random.Random(seed)
        return " ".join("".join(draw.choice(letters) for _ in range(5)) for _ in range(40))

    rows = [(i, text("aeiou" if i % 2 else "xyzqk", i)) for i in range(80)]
    docs = documents(*rows).withColumn("lang", F.when(F.col("doc_id") % 2 == 1, "vowels").otherwise("others"))
    model = language.fit_languages(docs)
    got = {r.doc_id: r for r in language.identify(documents((1, text("aeiou", 900)), (2, text("xyzqk", 901)), (3, None), (4, "12 !?")), model).collect()}
    assert [got[i].lang_pred for i in (1, 2, 3, 4)] == ["vowels", "others", "und", "und"]
    assert got[3].rejected and got[4].rejected and not got[1].rejected and 0 <= got[1].score <= 1


@pytest.mark.parametrize("name", ["quality", "toxicity"])
def test_classifiers_learn_a_marker(documents, name):
    # "blarg" is made up for the test and marks label 1.
    rows = [(i, " ".join([*prose(i, 30), *(["blarg"] * 3 if i % 2 else [])])) for i in range(400)]
    docs = documents(*rows)
    labels = docs.select("doc_id", (F.col("doc_id") % 2).alias("label"))
    if name == "quality":
        scored = quality.score_quality(docs, quality.fit_quality(docs, labels, "label"))
    else:
        scored = toxicity.score_toxicity(docs, toxicity.fit_toxicity(docs, labels, "label"))
    held = scored.where("crc32(cast(cast(doc_id AS string) AS binary)) % 5 = 0").collect()
    assert np.mean([(r.score >= 0.5) == r.doc_id % 2 for r in held]) > 0.95
    assert scored.columns.count("score") == 1


def test_toxicity_learns_from_all_parts(documents):
    """Each marker, made up for the test, stands in few texts of label 1, so all texts are needed to know all."""
    rows = [(i, " ".join([*prose(i, 30), *([f"blarg{'abcdefghij'[i // 2 % 10]}"] * 3 if i % 2 else [])])) for i in range(600)]
    docs = documents(*rows)
    labels = docs.select("doc_id", (F.col("doc_id") % 2).alias("toxic"))
    model = toxicity.fit_toxicity(docs, labels, part_rows=100)
    held = toxicity.score_toxicity(docs, model).where("crc32(cast(cast(doc_id AS string) AS binary)) % 5 = 0").collect()
    assert np.mean([(r.score >= 0.5) == r.doc_id % 2 for r in held]) > 0.95
    words = {w for i, t in rows for w in t.split() if w.startswith("blarg")}
    hashes, _ = toxicity.word_hashes(next(blocks(pa.array([" ".join(sorted(words))]))))
    assert len(hashes) == 10 and (model.ids(hashes) > 0).all()


def test_top_k_matches_brute_force(spark):
    draw = np.random.default_rng(2)
    rows = [(i, draw.normal(size=6).round(2).tolist()) for i in range(300)] + [(400 + i, [0.5] * 6) for i in range(60)]
    odd = [(500, None), (520, [float("nan")] * 6), (540, [1.0, None, 0.0, 0.0, 0.0, 0.0]), (560, []), (None, [1.0] * 6), (580, [1.0])]
    vectors = spark.createDataFrame(rows + odd, "vec_id long, embedding array<float>").repartition(3)
    got = {}
    for r in topk.top_k(vectors, vectors.where("vec_id % 20 = 0")).collect():
        got.setdefault(r.query_id, []).append((r.rank, r.vec_id, r.score))
    whole = {i: np.floor(64 * np.array(v, np.float32).astype(float)) for i, v in rows}
    for q in (i for i in whole if i % 20 == 0):
        best = sorted((-int(whole[q] @ v), i) for i, v in whole.items() if i != q)[:20]
        assert sorted(got.pop(q)) == [(n + 1, i, -s) for n, (s, i) in enumerate(best)]
    assert not got


def test_top_k_scores_very_long_vectors_exactly(spark):
    """Scores of some pairs need more than the 53 bits of a double."""
    draw = np.random.default_rng(3)
    rows = [(i, draw.normal(size=3).astype(np.float32).tolist()) for i in range(50)] + [(60, [3e6, -7.25, 1.0]), (61, [2999999.75, 3.5, -2.0]), (80, [-3e6, 0.015625, 5e6])]
    vectors = spark.createDataFrame(rows, "vec_id long, embedding array<float>")
    whole = {i: [int(np.floor(64 * x)) for x in v] for i, v in rows}
    got = {}
    for r in topk.top_k(vectors, vectors.where("vec_id % 20 = 0"), k=7).collect():
        got.setdefault(r.query_id, []).append((r.rank, r.vec_id, r.score))
    for q in (0, 20, 40, 60, 80):
        best = sorted((-sum(a * b for a, b in zip(whole[q], v, strict=True)), i) for i, v in whole.items() if i != q)[:7]
        assert sorted(got[q]) == [(n + 1, i, -s) for n, (s, i) in enumerate(best)]


def test_pseudonyms_keep_format_and_can_be_undone(documents):
    # All values are made up for the test.
    text = "card 4111 1111 1111 1111, bad 4111 1111 1111 1112, born 1980-02-29 or 29.02.1980, no date 2023-02-30, ip 10.0.0.1, +1 (212) 555-0100, jo.doe7@mail.example.com"
    rows = [*ODD, (10, text), (11, "again 4111111111111111")]
    key = b"test key"
    hidden = pseudonyms.pseudonymise(documents(*rows), key)
    got = {r.doc_id: r for r in hidden.collect()}
    new = got[10].text
    assert got[10].n_replaced == 6 and len(new.split()) == len(text.split())
    assert "4111 1111 1111 1112" in new and "2023-02-30" in new and "1980" not in new and "10.0.0.1," not in new and "jo.doe7" not in new
    card = "".join(c for c in new[5:24] if c.isdigit())
    assert card in got[11].text and pseudonyms.check_digit(card[:-1]) == card[-1]
    back = {r.doc_id: r.text for r in pseudonyms.pseudonymise(hidden, key, undo=True).collect()}
    assert back == dict(rows)
    assert sorted(pseudonyms.permuted(i, 37, key, "k") for i in range(37)) == list(range(37))


@pytest.mark.parametrize("form", ["{d:02}/{m:02}/{y}", "{m:02}/{d:02}/{y}", "{d}/{m}/{y}", "{m}/{d}/{y}", "{d}.{m}.{y}", "{y}/{m}/{d}", "{y}-{m:02}-{d:02}"])
def test_dates_are_permuted_within_their_form(form):
    given = {form.format(d=d, m=m, y=2023) for m in range(1, 13) for d in range(1, 29)}
    new = {text: pseudonyms.day(text, b"test key", False) for text in given}
    assert len(set(new.values())) == len(given)
    for text, other in new.items():
        assert [len(x) for x in re.findall(r"\d+", text)] == [len(x) for x in re.findall(r"\d+", other)]
        assert pseudonyms.day(other, b"test key", True) == text


@pytest.mark.parametrize(
    ("text", "values"),
    [  # All values are made up for the test.
        ("4111 1111 1111 1111 12/27", ["4111 1111 1111 1111"]),
        ("4111 1111 1111 1111 123", ["4111 1111 1111 1111"]),
        ("4111111111111111 123", ["4111111111111111"]),
        ("411111 1111111111 123", ["411111 1111111111"]),
        ("7 4111-1111-1111-1111 5500 0000 0000 0004", ["4111-1111-1111-1111", "5500 0000 0000 0004"]),
        ("123-45-6789 987-65-4321", ["123-45-6789", "987-65-4321"]),
        ("123-45-6789 1980-02-29", ["123-45-6789", "1980-02-29"]),
        ("123-45-6789 555-123-4567", ["123-45-6789", "555-123-4567"]),
        ("555 123 4567 555 123 4568", ["555 123 4567", "555 123 4568"]),
        ("+33 1 23 45 67 89 555-123-4567", ["+33 1 23 45 67 89", "555-123-4567"]),
        ("+49 30 123456 4111 1111 1111 1111", ["+49 30 123456", "4111 1111 1111 1111"]),
        ("born 02/29/1980, seen 12/25/2024", ["02/29/1980", "12/25/2024"]),
        ("5/7/2024 1980/02/29 1.2.2024", ["5/7/2024", "1980/02/29", "1.2.2024"]),
        ("2/29/1980 or 29/2/1980", ["2/29/1980", "29/2/1980"]),
        ("at 1980-02-29T10:00 or 1980-02-29T10:00:05Z", ["1980-02-29"]),
        ("files/2024/05/06/a.txt, 13/13/2024, 2/30/1980, 1980-02-29x", []),
        ("pay DE89 3704 0044 0532 0130 00 CODE 12", ["DE89 3704 0044 0532 0130 00"]),
        ("GB82WEST12345698765432, NL91 ABNA 0417 1643 00.", ["GB82WEST12345698765432", "NL91 ABNA 0417 1643 00"]),
        ("GB83WEST12345698765432", []),
        ("1 2 3 4 5 6 7 8 9 10 11 12 13 14 15 16 17 18 19 20", []),
    ],
)
def test_pseudonyms_of_values_side_by_side(text, values):
    key = b"test key"
    new, n = pseudonyms.replaced(text, key)
    want = text
    for value in values:
        want = want.replace(value, pseudonyms.replaced(value, key)[0])
    assert (new, n) == (want, sum(text.count(v) for v in values)) and not any(v in new for v in values)
    assert pseudonyms.replaced(new, key, undo=True) == (text, n)


def test_usual_notices_name_their_licence(spark):
    bsd = "Redistribution and use in source and binary forms, with or without\nmodification, are permitted provided that the following conditions are met:\n\n1. Redistributions of source code must retain the above copyright notice.\n"
    gnu = "# This library is free software; you can redistribute it and/or\n# modify it under the terms of the GNU {} General Public\n# License as published by the Free Software Foundation; either\n# version {} of the License, or (at your option) any later version.\nimport os"
    want = {
        "Released under the MIT License.": "MIT",
        "MIT License\n\nCopyright (c) 2020 Somebody": "MIT",
        "// SPDX-License-Identifier: MIT\nint x;": "MIT",
        "# SPDX-License-Identifier: GPL-2.0-or-later": "GPL-2.0",
        "Permission is hereby granted, free of charge, to any person\nobtaining a copy of this software and associated documentation\nfiles, to deal in the Software without restriction, including\nwithout limitation the rights to use, copy, modify, merge, publish,\ndistribute, sublicense, and/or sell copies of the Software": "MIT",
        "This work is licensed under the GNU Lesser General Public License, version 3.": "LGPL-3.0",
        gnu.format("Lesser", "2.1"): "LGPL-2.1",
        gnu.format("Affero", "3"): "AGPL-3.0",
        "GNU GENERAL PUBLIC LICENSE\n   Version 3, 29 June 2007\n\nEveryone is permitted to copy": "GPL-3.0",
        bsd: "BSD-2-Clause",
        bsd + "3. Neither the name of the copyright holder nor the names of its\n   contributors may be used to endorse or promote products derived from\n   this software without specific prior written permission.\n": "BSD-3-Clause",
        "Permission to use, copy, modify, and/or distribute this software for any\npurpose with or without fee is hereby granted": "ISC",
        "Licensed under CC BY-SA 4.0": "CC-BY-SA-4.0",
        "Released under the License": None,
        "Version 2.0": None,
        "er kam\nmit\ndem Zug": None,
    }
    rows = [(str(i), t) for i, t in enumerate(want)] + [(f"more{i}", "\n".join(prose(i, 50))) for i in range(20)]
    got = {r.text: r.licence for r in licences.licences(spark.createDataFrame(rows, "path string, text string")).collect()}
    assert {t: got[t] for t in want} == want


def test_unknown_licence_file_stops_inheritance(spark):
    rows = [("LICENSE", "Released under the MIT License."), ("a/LICENSE.txt", "All rights are mine."), ("a/b/x.py", "pass"), ("c/license_check.py", "pass"), ("c/x.py", "pass"), ("d/LICENSE", " "), ("d/x.py", "pass")]
    got = {r.path: (r.licence, r.inherited) for r in licences.licences(spark.createDataFrame(rows, "path string, text string")).collect()}
    assert got == {"LICENSE": ("MIT", False), "a/LICENSE.txt": ("unknown", False), "a/b/x.py": ("unknown", True)} | {p: ("MIT", True) for p in ("c/license_check.py", "c/x.py", "d/LICENSE", "d/x.py")}


def test_licences_are_inherited_from_the_nearest_directory(spark):
    rows = [
        ("a/LICENSE", "Licensed under the Apache License, Version 2.0."),
        ("a/b/COPYING", "intro\nThis work is licensed under the GNU General Public License, version 3."),
        ("a/x.txt", "words under the version"),
        ("a/b/c/d.txt", None),
        ("a/b/own.txt", "code\nLicensed under CC BY-NC 4.0.\n"),
        ("z.txt", ""),
        (None, "x"),
    ]
    got = {r.path: (r.licence, r.inherited) for r in licences.licences(spark.createDataFrame(rows, "path string, text string")).collect()}
    assert got == {
        "a/LICENSE": ("Apache-2.0", False),
        "a/b/COPYING": ("GPL-3.0", False),
        "a/x.txt": ("Apache-2.0", True),
        "a/b/c/d.txt": ("GPL-3.0", True),
        "a/b/own.txt": ("CC-BY-NC-4.0", False),
        "z.txt": (None, False),
        None: (None, False),
    }
