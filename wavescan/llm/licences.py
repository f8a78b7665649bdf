"""Which licence each file is under: by its own notice, or by that of the nearest directory.

Lines of a file, alone and up to eight together, are compared with templates of licence notices
by the cosine of their TF-IDF vectors. Files without a notice inherit the licence found in a licence file of their directory
or else of its nearest ancestor that has one. A licence file that is like no template makes the
licence below it unknown.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from wavescan.llm.storage import stored
from wavescan.llm.words import Block, blocks, byte_class, map_blocks

#: How licences are named, by SPDX identifier.
NAMES = {
    "Apache-2.0": ["Apache License, Version 2.0", "Apache License 2.0", "Apache 2.0", "Apache License Version 2.0, January 2004 http://www.apache.org/licenses/"],
    "GPL-3.0": ["GNU General Public License, version 3", "GNU General Public License v3.0", "GNU GPL v3", "GPLv3", "GNU General Public License Version 3, 29 June 2007"],
    "GPL-2.0": ["GNU General Public License, version 2", "GNU General Public License v2.0", "GNU GPL v2", "GPLv2", "GNU General Public License Version 2, June 1991"],
    "LGPL-3.0": ["GNU Lesser General Public License, version 3", "GNU Lesser General Public License v3.0", "GNU LGPL v3", "LGPLv3", "GNU Lesser General Public License Version 3, 29 June 2007"],
    "LGPL-2.1": ["GNU Lesser General Public License, version 2.1", "GNU Lesser General Public License v2.1", "GNU LGPL v2.1", "LGPLv2.1", "GNU Lesser General Public License Version 2.1, February 1999"],
    "LGPL-2.0": ["GNU Library General Public License, version 2", "GNU Library General Public License Version 2, June 1991"],
    "AGPL-3.0": ["GNU Affero General Public License, version 3", "GNU Affero General Public License v3.0", "GNU AGPL v3", "AGPLv3", "GNU Affero General Public License Version 3, 19 November 2007"],
    "MIT": ["MIT License"],
    "ISC": ["ISC License"],
    "BSD-2-Clause": ["BSD 2-Clause License", "Simplified BSD License"],
    "BSD-3-Clause": ["BSD 3-Clause License", "New BSD License", "Modified BSD License"],
    "MPL-2.0": ["Mozilla Public License, v. 2.0", "Mozilla Public License Version 2.0", "MPL 2.0"],
    "MPL-1.1": ["Mozilla Public License Version 1.1", "MPL 1.1"],
    "CC-BY-4.0": ["CC BY 4.0", "Creative Commons Attribution 4.0 International License"],
    "CC-BY-SA-4.0": ["CC BY-SA 4.0", "Creative Commons Attribution-ShareAlike 4.0 International License"],
    "CC-BY-NC-4.0": ["CC BY-NC 4.0", "Creative Commons Attribution-NonCommercial 4.0 International License"],
}
#: What a notice says around the name or the identifier.
PHRASES = ["{}", "The {}", "License: {}", "Licensed under {}", "Licensed under the {}", "Released under the {}", "This work is licensed under the {}", "This project is licensed under the terms of the {}", "This software is distributed under the {}", "Available under the {}"]
#: An identifier alone counts if it is no word, as "mit" is in German.
IDENTIFIED = ["{}", "SPDX-License-Identifier: {}", "License: {}"]
GNU = "This program is free software: you can redistribute it and/or modify it under the terms of the GNU {} as published by the Free Software Foundation, either version {} of the License, or (at your option) any later version."
#: Passages of whole licences and file headers, and the words in them that tell them from others.
PASSAGES = [
    ("Apache-2.0", 'Licensed under the Apache License, Version 2.0 (the "License"); you may not use this file except in compliance with the License. You may obtain a copy of the License at http://www.apache.org/licenses/LICENSE-2.0', "apache 2"),
    ("Apache-2.0", "you may not use this file except in compliance with the License", ""),
    *[(spdx, GNU.format(name, version), f"{name} {version}") for spdx, name, version in [("GPL-3.0", "General Public License", "3"), ("GPL-2.0", "General Public License", "2"), ("LGPL-3.0", "Lesser General Public License", "3"), ("LGPL-2.1", "Lesser General Public License", "2.1"), ("LGPL-2.0", "Library General Public License", "2"), ("AGPL-3.0", "Affero General Public License", "3")]],
    ("GPL-3.0", "under the terms of the GNU General Public License as published by the Free Software Foundation, either version 3", "general public 3"),
    ("MIT", "Permission is hereby granted, free of charge, to any person obtaining a copy of this software", "granted charge"),
    ("MIT", 'Permission is hereby granted, free of charge, to any person obtaining a copy of this software and associated documentation files (the "Software"), to deal in the Software without restriction, including without limitation the rights to use, copy, modify, merge, publish, distribute, sublicense, and/or sell copies of the Software, and to permit persons to whom the Software is furnished to do so, subject to the following conditions:', "granted sublicense"),
    ("ISC", "Permission to use, copy, modify, and/or distribute this software for any purpose with or without fee is hereby granted, provided that the above copyright notice and this permission notice appear in all copies.", "permission fee"),
    ("ISC", "Permission to use, copy, modify, and/or distribute this software for any purpose with or without fee is hereby granted", "permission fee"),
    ("BSD-2-Clause", "Redistribution and use in source and binary forms, with or without modification, are permitted provided that the following conditions are met:", "redistribution binary"),
    ("BSD-2-Clause", "Redistribution and use in source and binary forms, with or without modification, are permitted", "redistribution binary"),
    ("BSD-3-Clause", "Neither the name of the copyright holder nor the names of its contributors may be used to endorse or promote products derived from this software without specific prior written permission.", "neither endorse"),
    ("MPL-1.1", 'The contents of this file are subject to the Mozilla Public License Version 1.1 (the "License"); you may not use this file except in compliance with the License.', "mozilla 1"),
    ("MPL-2.0", "This Source Code Form is subject to the terms of the Mozilla Public License, v. 2.0. If a copy of the MPL was not distributed with this file, You can obtain one at https://mozilla.org/MPL/2.0/.", "mozilla 2"),
    ("MPL-2.0", "This Source Code Form is subject to the terms of the Mozilla Public License, v. 2.0", "mozilla 2"),
]
#: Each notice with its licence and the words without which a text does not mean that licence.
TEMPLATES = [
    *[(spdx, phrase.format(name), name) for spdx, names in NAMES.items() for name in names for phrase in PHRASES],
    *[(spdx, phrase.format(spdx + end), spdx) for spdx in NAMES for phrase in IDENTIFIED["-" not in spdx :] for end in (["", "-only", "-or-later"] if "GPL" in spdx else [""])],
    *PASSAGES,
]
#: The longer licence holds all of the shorter one.
SHORTER, LONGER = "BSD-2-Clause", "BSD-3-Clause"
UNKNOWN = "unknown"
SIMILAR = 0.8
#: A notice may be wrapped over so many lines; lines are compared so many at a time.
LINES, AT_ONCE = 8, 2048
LICENCE_FILE = r"(?i)^(licen[cs]e|copying)([._-].*)?$"
#: Names of files that hold a licence whatever they say, so no program such as license_check.py.
LICENCE_TEXT = r"^(?i:licen[cs]e|copying)([_-]([^.]|\.\d)*)?(\.(?i:txt|md|rst|html?)|\.[A-Z][\w.-]*)?$"
ALNUM = byte_class(bytes([*range(48, 58), *range(65, 91), *range(97, 123), *range(128, 256)]))
NOT_BREAK = ~byte_class(b"\n")


def word_table(texts: list[str], words: np.ndarray | None = None) -> tuple[np.ndarray, np.ndarray]:
    """The distinct words of all texts, or those given, and which text has which."""
    out = []
    for block in blocks(pa.array(texts)):
        starts, ends = block.runs(ALNUM)
        out.append((block.hashes(starts, ends), np.repeat(np.arange(block.rows.start, block.rows.stop), np.diff(block.per_text(starts)))))
    hashes, text = (np.concatenate(x) for x in zip(*out, strict=True))
    words = np.unique(hashes) if words is None else words
    has = np.zeros((len(words), len(texts)), np.float32)
    has[np.searchsorted(words, hashes), text] = 1
    return words, has


class Notices:
    """The templates as sets of words, and the weight of each word once it is known."""

    def __init__(self) -> None:
        names, texts, needed = zip(*TEMPLATES, strict=True)
        self.names = sorted(set(names), key=names.index)
        self.of = np.array([self.names.index(n) for n in names])
        self.words, self.has = word_table(list(texts))
        self.needs = word_table(list(needed), self.words)[1]
        self.weight, self.other = np.ones(len(self.words)), 1.0

    def lines(self, block: Block) -> tuple[np.ndarray, np.ndarray, np.ndarray, np.ndarray]:
        """The template words of each line, as pairs (line, word) without repeats; how many other
        words each line has; and the bounds of each text's lines."""
        line_starts, _ = block.runs(NOT_BREAK)
        starts, ends = block.runs(ALNUM)
        hashes = block.hashes(starts, ends)
        line = np.searchsorted(line_starts, starts, "right") - 1
        at = np.minimum(np.searchsorted(self.words, hashes), len(self.words) - 1)
        known = self.words[at] == hashes
        pairs = np.unique(line[known] * len(self.words) + at[known])
        return pairs // len(self.words), pairs % len(self.words), np.bincount(line[~known], minlength=len(line_starts)), block.per_text(line_starts)

    def weigh(self, seen: np.ndarray, lines: int) -> None:
        """Set the weights by how many of all lines hold each word."""
        self.weight = np.log((1 + lines) / (1 + seen)) + 1
        self.other = float(np.log(1 + lines) + 1)
        self.square = (self.weight**2).astype(np.float32)
        length = np.sqrt(self.square @ self.has)
        self.scaled = self.has * self.square[:, None] / length

    def best(self, block: Block) -> tuple[list[str | None], list[float]]:
        """For each text the licence whose notice some of its lines are most like, and the cosine."""
        line, word, others, bounds = self.lines(block)
        inside = np.bincount(line, self.square[word], len(others))
        # Of a notice over several lines, each consists mostly of template words.
        likely = np.flatnonzero((inside > 0) & (inside >= others * self.other**2))
        text = np.searchsorted(bounds, likely, "right") - 1
        score = np.zeros((len(block), len(self.names)), np.float32)
        kept = np.isin(line, likely)
        place, word = np.searchsorted(likely, line[kept]), word[kept]
        for a in range(0, len(likely), AT_ONCE):
            b = min(a + AT_ONCE + LINES - 1, len(likely))
            has = np.zeros((b - a, len(self.words)), np.float32)
            pairs = slice(*np.searchsorted(place, [a, b]))
            has[place[pairs] - a, word[pairs]] = 1
            begin = np.arange(min(AT_ONCE, b - a))
            window, more = has[begin], others[likely[a:b]][begin].astype(np.float64)
            for n in range(1, LINES + 1):
                total = window @ self.square + more * self.other**2
                near = window @ self.scaled / np.sqrt(total)[:, None]
                row, template = np.nonzero(near >= SIMILAR / 2)
                whole = (window @ self.needs >= self.needs.sum(0))[row, template]
                np.maximum.at(score, (text[a + begin[row[whole]]], self.of[template[whole]]), near[row[whole], template[whole]])
                # One line more, where the next one is likely too and of the same text.
                end = np.minimum(begin + n, b - a - 1)
                on = (begin + n < b - a) & (likely[a + end] == likely[a + begin] + n) & (text[a + end] == text[a + begin])
                begin, end = begin[on], end[on]
                if not len(begin):
                    break
                window, more = np.maximum(window[on], has[end]), more[on] + others[likely[a + end]]
        if len(block):
            score[score[:, self.names.index(LONGER)] >= SIMILAR, self.names.index(SHORTER)] = 0
        found = score.argmax(1)
        top = np.minimum(score.max(1), 1).astype(float).tolist()
        return [self.names[i] if x >= SIMILAR else None for i, x in zip(found, top, strict=True)], top


def word_weights(files: DataFrame, text: str) -> Notices:
    """The templates, weighted by counts over every line of every file."""
    notices = Notices()

    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        seen = np.zeros(len(notices.words) + 1, np.int64)
        for batch in batches:
            for block in blocks(batch.column(0)):
                _, word, others, _ = notices.lines(block)
                seen[:-1] += np.bincount(word, minlength=len(notices.words))
                seen[-1] += len(others)
        yield pa.RecordBatch.from_pydict({"word": pa.array(np.arange(len(seen))), "n": pa.array(seen)})

    total = dict(files.select(text).mapInArrow(count, "word long, n long").groupBy("word").sum("n").collect())  # one row for each template word
    seen = np.array([total.get(i, 0) for i in range(len(notices.words) + 1)])
    notices.weigh(seen[:-1], int(seen[-1]))
    return notices


def licences(files: DataFrame, path: str = "path", text: str = "text") -> DataFrame:
    """`files` with `licence`, `similarity` (of its closest lines to a template) and `inherited`.

    A file has its own licence if lines of it are like a template, and else that of the nearest
    directory above it with a licence file, if any; of several there the smallest path with a known
    licence counts. A licence file with any other text has the licence `unknown`.
    Of equally similar templates the first one counts. Null and empty texts have no notice, and a
    null path inherits nothing. Columns of `files` with the three new names are replaced.
    """
    files = files.drop("licence", "similarity", "inherited")
    notices = word_weights(files, text)
    judged = map_blocks(files, text, files.columns, "_own string, similarity double", lambda block, _: [pa.array(x, t) for x, t in zip(notices.best(block), (pa.string(), pa.float64()), strict=True)])
    name = F.element_at(F.split(path, "/"), -1)
    unknown = name.rlike(LICENCE_TEXT) & F.col(text).rlike(r"\S")
    judged = judged.withColumn("_own", F.coalesce("_own", F.when(unknown, UNKNOWN)))
    judged = stored(judged.withColumn("_directory", F.regexp_replace(path, r"/?[^/]*$", "")), "notices")

    named = judged.where(name.rlike(LICENCE_FILE) & F.col("_own").isNotNull())
    given = named.groupBy(F.col("_directory").alias("above")).agg(F.min_by("_own", F.struct(F.col("_own") == UNKNOWN, path)).alias("given"))
    parts = F.split("_directory", "/")
    above = F.transform(F.sequence(F.lit(0), F.size(parts)), lambda n: F.struct(n.alias("depth"), F.array_join(F.slice(parts, 1, n), "/").alias("above")))
    directories = judged.select("_directory").dropna().distinct().select("_directory", F.inline(above))
    nearest = directories.join(given, "above").groupBy("_directory").agg(F.max_by("given", "depth").alias("_given"))
    out = judged.join(nearest, "_directory", "left")
    return out.select(*files.columns, F.coalesce("_own", "_given").alias("licence"), "similarity", (F.col("_own").isNull() & F.col("_given").isNotNull()).alias("inherited"))
