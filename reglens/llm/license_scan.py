"""Licences of files, by their own notices or those of the nearest directory above.

A notice may stand anywhere in a text, also inside a line or across lines.  Every
run of words about as long as a known notice is compared with it by the cosine of
their word vectors, weighted by how rare a word is in the corpus.  A file with a
notice has that licence.  One without takes that of the nearest directory above
it that holds a licence file (``LICENSE``, ``COPYING`` and the like) with a
recognised notice.

A run can only reach the wanted cosine if it has one of the few words that carry
most of a notice's weight.  So only the passages around such words are compared,
each different one once, and only their words need weights.
"""

from __future__ import annotations

import re
from collections import Counter
from collections.abc import Iterator
from functools import partial
from math import log, sqrt

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from reglens.llm.batches import small
from reglens.llm.lineage import materialise

#: Titles, headers and telling clauses of licences by SPDX name.
NOTICES = [
    ("MIT", "MIT License"),
    ("MIT", "Released under the MIT License."),
    ("MIT", "Permission is hereby granted, free of charge, to any person obtaining a copy of this software"),
    ("Apache-2.0", "Licensed under the Apache License, Version 2.0."),
    ("Apache-2.0", "Apache License Version 2.0, January 2004"),
    ("GPL-1.0", "GNU GENERAL PUBLIC LICENSE Version 1, February 1989"),
    ("GPL-2.0", "GNU GENERAL PUBLIC LICENSE Version 2, June 1991"),
    ("GPL-2.0", "This program is licensed under the GNU General Public License, version 2."),
    ("GPL-2.0", "under the terms of the GNU General Public License as published by the Free Software Foundation; either version 2"),
    ("GPL-3.0", "GNU GENERAL PUBLIC LICENSE Version 3, 29 June 2007"),
    ("GPL-3.0", "This work is licensed under the GNU General Public License, version 3."),
    ("GPL-3.0", "under the terms of the GNU General Public License as published by the Free Software Foundation, either version 3"),
    ("LGPL-2.0", "GNU LIBRARY GENERAL PUBLIC LICENSE Version 2, June 1991"),
    ("LGPL-2.0", "under the terms of the GNU Library General Public License as published by the Free Software Foundation; either version 2"),
    ("LGPL-2.1", "GNU LESSER GENERAL PUBLIC LICENSE Version 2.1, February 1999"),
    ("LGPL-2.1", "Licensed under the GNU Lesser General Public License, version 2.1."),
    ("LGPL-2.1", "under the terms of the GNU Lesser General Public License as published by the Free Software Foundation; either version 2.1"),
    ("LGPL-3.0", "GNU LESSER GENERAL PUBLIC LICENSE Version 3, 29 June 2007"),
    ("LGPL-3.0", "Licensed under the GNU Lesser General Public License, version 3."),
    ("LGPL-3.0", "under the terms of the GNU Lesser General Public License as published by the Free Software Foundation, either version 3"),
    ("AGPL-3.0", "GNU AFFERO GENERAL PUBLIC LICENSE Version 3, 19 November 2007"),
    ("AGPL-3.0", "Licensed under the GNU Affero General Public License, version 3."),
    ("AGPL-3.0", "under the terms of the GNU Affero General Public License as published by the Free Software Foundation, either version 3"),
    ("GFDL-1.2", "GNU Free Documentation License Version 1.2, November 2002"),
    ("GFDL-1.3", "GNU Free Documentation License Version 1.3, 3 November 2008"),
    ("BSD-2-Clause", "Redistribution and use in source and binary forms, with or without modification, are permitted"),
    ("BSD-3-Clause", "may be used to endorse or promote products derived from this software without specific prior written permission"),
    ("BSD-3-Clause", "may not be used to endorse or promote products derived from this software without specific prior written permission"),
    ("BSD-4-Clause", "All advertising materials mentioning features or use of this software must display the following acknowledgement"),
    ("ISC", "ISC License"),
    ("ISC", "provided that the above copyright notice and this permission notice appear in all copies"),
    ("0BSD", "Permission to use, copy, modify, and/or distribute this software for any purpose with or without fee is hereby granted"),
    ("BSL-1.0", "Boost Software License - Version 1.0"),
    ("BSL-1.0", "Permission is hereby granted, free of charge, to any person or organization obtaining a copy of the software"),
    ("Zlib", "This software is provided 'as-is', without any express or implied warranty. In no event will the authors be held liable"),
    ("Unlicense", "This is free and unencumbered software released into the public domain."),
    ("Artistic-1.0", "You may make and give away verbatim copies of the source form of the Standard Version of this Package"),
    ("MPL-1.1", "Mozilla Public License Version 1.1"),
    ("MPL-2.0", "Mozilla Public License Version 2.0"),
    ("MPL-2.0", "This Source Code Form is subject to the terms of the Mozilla Public License, v. 2.0."),
    ("EPL-1.0", "Eclipse Public License - v 1.0"),
    ("EPL-2.0", "Eclipse Public License - v 2.0"),
    ("CC-BY-4.0", "Licensed under CC BY 4.0."),
    ("CC-BY-4.0", "This work is licensed under a Creative Commons Attribution 4.0 International License."),
    ("CC-BY-SA-4.0", "Licensed under CC BY-SA 4.0."),
    ("CC-BY-SA-4.0", "This work is licensed under a Creative Commons Attribution-ShareAlike 4.0 International License."),
    ("CC-BY-NC-4.0", "Licensed under CC BY-NC 4.0."),
    ("CC-BY-NC-4.0", "This work is licensed under a Creative Commons Attribution-NonCommercial 4.0 International License."),
    ("CC0-1.0", "CC0 1.0 Universal"),
    ("CC0-1.0", "To the extent possible under law, the author has dedicated this work to the public domain, CC0 1.0"),
]
#: Licences that have the clauses of another one and more.
EXTENDS = {"BSD-3-Clause": ["BSD-2-Clause"], "BSD-4-Clause": ["BSD-2-Clause", "BSD-3-Clause"], "ISC": ["0BSD"],
           "Artistic-1.0": ["BSD-3-Clause"]}
#: Words of licences' names; none may be missing where a notice has it.
NAMES = {"apache", "boost", "eclipse", "general", "isc", "mit", "mozilla"}
#: Licences with these words have several versions, so a notice must name its own.
VERSIONED = {"general", "mozilla", "eclipse"}
#: A word with one of these parts tells a licence from its siblings.
VARIANT = re.compile(r"(^|-)(affero|lesser|nc|nd|sa|noncommercial|noderivatives|sharealike)(-|$)")
#: A licence that the text itself declares, as in ``SPDX-License-Identifier: (MIT OR Apache-2.0)``.
DECLARED = r"SPDX-License-Identifier:[ \t]*\(?([A-Za-z0-9][A-Za-z0-9.+-]*(?: (?:OR|AND|WITH) [A-Za-z0-9][A-Za-z0-9.+-]*)*)"
LICENCE_FILE = r"(?i)^(licen[cs]e|copying|copyright|unlicense)([._-].*)?$"
WORD = re.compile(r"[a-z0-9]+(?:[.-][a-z0-9]+)*")
#: Versions 2 and 2.0 are one word.
WHOLE_VERSION = re.compile(r"(?<![0-9.])([0-9]+)\.0(?![0-9.]*[0-9])")
#: A version may follow a run of words at this distance, and a denial go before it.
AFTER, BEFORE = 2, 4
#: Different words that a task counts before it hands them on.
WORDS_HELD = 200_000


def words_of(text: str) -> list[str]:
    """The words of a text, by which notices are compared."""
    return WORD.findall(WHOLE_VERSION.sub(r"\1", text.lower()))


class Notices:
    """Known notices as weighted word vectors; ``found`` of ``texts`` documents have each of their words."""

    def __init__(self, notices: list[tuple[str, str]], found: dict[str, int], texts: int, least: float):
        self.texts, self.least = texts, least
        self.known = [(name, Counter(words_of(notice))) for name, notice in notices]
        self.reach = max((n.total() for _, n in self.known), default=0) + BEFORE
        # Without these words a run shares less than the wanted cosine with every notice (Cauchy-Schwarz).
        self.telling: set[str] = set()
        self.length: list[float] = []
        for _, counts in self.known:
            parts = {w: (n * self.weight(found.get(w, 0))) ** 2 for w, n in counts.items()}
            self.length.append(sqrt(sum(parts.values())))
            while sum(v for w, v in parts.items() if w not in self.telling) >= least * least * sum(parts.values()) > 0:
                self.telling.add(max((w for w in parts if w not in self.telling), key=lambda w: (parts[w], w)))

    def weight(self, found: int) -> float:
        """The weight of a word that so many documents have."""
        return log((self.texts + 1) / (found + 1)) + 1

    def passages(self, text: str) -> str | None:
        """The words around telling ones, a line for each passage that has enough words of some notice."""
        text = text.lower()
        if not any(word in text for word in self.telling):
            return None
        words, spans = words_of(text), []
        for at in (k for k, word in enumerate(words) if word in self.telling):
            if spans and at - self.reach <= spans[-1][1]:
                spans[-1][1] = at + self.reach
            else:
                spans.append([max(0, at - self.reach), at + self.reach])
        near = [words[first:end] for first, end in spans]
        return "\n".join(" ".join(p) for p in near if any(_has_enough(counts, p) for _, counts in self.known)) or None

    def best(self, passages: str, found: dict[str, int]) -> tuple[float, str] | None:
        """The closest notice of any run of words, if close enough; ties go to the longest, then the first name."""
        close: dict[str, tuple[float, int]] = {}
        for words in (line.split(" ") for line in passages.split("\n")):
            squares = [self.weight(found[w]) ** 2 for w in words]
            runs: dict[int, np.ndarray] = {}
            for (name, counts), length in zip(self.known, self.length):
                if not _has_enough(counts, words):
                    continue
                shared = np.cumsum([0.0, *(counts[w] * s for w, s in zip(words, squares))])
                n = counts.total()
                for size in range(max(2, n // 2), min(n + n // 4, len(words)) + 1):
                    if size not in runs:
                        runs[size] = _lengths(words, squares, size)
                    like = (shared[size:] - shared[:-size]) / (runs[size] * length)
                    for k in np.flatnonzero(like >= self.least).tolist():
                        rank = (-round(float(like[k]), 9), -n)
                        if rank < close.get(name, (0.0, 0)) and _is_meant(counts, words, k, k + size):
                            close[name] = rank
        covered = {general for name in close for general in EXTENDS.get(name, [])}
        (like, _), name = min(((rank, name) for name, rank in close.items() if name not in covered), default=((0.0, 0), ""))
        return (-like, name) if name else None


def _has_enough(counts: Counter, words: list[str]) -> bool:
    """Whether half of a notice's different words occur, and two at least."""
    return len(counts.keys() & set(words)) >= min(len(counts), max(2, len(counts) / 2))


def _is_meant(counts: Counter, words: list[str], first: int, end: int) -> bool:
    """Whether a run that is like a notice has its version and variant, and no denial before it."""
    run, after = set(words[first:end]), words[end:end + AFTER]
    numbers = {w for w in counts if w[0].isdigit()}
    other_version = not numbers <= run and (
        bool(VERSIONED & counts.keys()) or any(w[0].isdigit() and w not in numbers for w in [*run, *after]))
    variants = {w for w in counts if VARIANT.search(w)}
    # A run that has only a part of a licence's name would hide the word that goes before or after it.
    around = {w for w in words[max(0, first - 1):end + 1] if VARIANT.search(w)}
    return (_has_enough(counts, words[first:end]) and not other_version and variants == around and NAMES & counts.keys() <= run
            and ("not" in counts or "not" not in words[max(0, first - BEFORE):end]))


def _lengths(words: list[str], squares: list[float], size: int) -> np.ndarray:
    """The length of the vector of each run of ``size`` words."""
    inside, total, found = Counter(), 0.0, []
    for k, word in enumerate(words):
        total += squares[k] * (2 * inside[word] + 1)
        inside[word] += 1
        if k >= size:
            inside[words[k - size]] -= 1
            total -= squares[k - size] * (2 * inside[words[k - size]] + 1)
        if k >= size - 1:
            found.append(total)
    return np.sqrt(found)


def _count_words(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """How many texts have each word, in parts; the empty word stands for the texts themselves."""
    found: Counter = Counter()
    for batch in small(batches):
        found[""] += batch.num_rows
        for text in batch.column(0).to_pylist():
            found.update(set(words_of(text or "")))
        if len(found) > WORDS_HELD:
            yield pa.RecordBatch.from_pydict({"word": list(found), "n": list(found.values())})
            found = Counter()
    if found:
        yield pa.RecordBatch.from_pydict({"word": list(found), "n": list(found.values())})


def _find_passages(batches: Iterator[pa.RecordBatch], notices: Notices) -> Iterator[pa.RecordBatch]:
    for batch in small(batches):
        near = [notices.passages(text or "") for text in batch.column("_near").to_pylist()]
        yield batch.drop_columns(["_near"]).append_column("_near", pa.array(near, pa.string()))


def _match(batches: Iterator[pa.RecordBatch], notices: Notices) -> Iterator[pa.RecordBatch]:
    for batch in small(batches):
        best = [notices.best(near, {w["word"]: w["n"] for w in words}) or (None, None)
                for near, words in zip(batch.column("_near").to_pylist(), batch.column("words").to_pylist())]
        yield pa.RecordBatch.from_arrays([batch.column("_near"), pa.array([name for _, name in best], pa.string()),
                                          pa.array([like for like, _ in best], pa.float64())], ["_near", "_matched", "_like"])


def scan_licenses(files: DataFrame, path: str = "path", text: str = "text", least: float = 0.75,
                  notices: list[tuple[str, str]] = NOTICES) -> DataFrame:
    """The columns of ``files`` without the text, with ``license``, ``found_in`` and ``similarity``.

    ``found_in`` is ``file`` for a licence of its own, else the directory that the
    licence comes from; all three are null where there is none.  A file's own
    licence is the one it declares in an SPDX line (similarity 1), else that of
    the closest notice.  Of several licence files in one directory the closest
    match counts, then the first name.  Files without a path have only their own
    licence; null texts have none; repeated rows are judged alike; an empty table
    gives an empty one.  Columns of ``files`` named like the three new ones are
    replaced, all others are kept.
    """
    counts = materialise(files.select(F.col(text)).mapInArrow(_count_words, "word string, n long").groupBy("word").agg(
        F.sum("n").alias("n")))
    words = {w for _, notice in notices for w in words_of(notice)}
    found = {r["word"]: r["n"] for r in counts.where(F.col("word").isin("", *words)).collect()}
    known = Notices(notices, found, found.get("", 0), least)
    kept = files.drop(text, "license", "found_in", "similarity").columns
    slim = files.select(
        F.struct(*(F.col(f"`{c}`") for c in kept)).alias("_row"), F.col(path).cast("string").alias("_path"),
        F.nullif(F.regexp_extract(text, DECLARED, 1), F.lit("")).alias("_declared"), F.col(text).alias("_near"))
    nullable = type(slim.schema)([type(f)(f.name, f.dataType, True) for f in slim.schema])
    near = materialise(slim.mapInArrow(partial(_find_passages, notices=known), nullable))
    passages = near.where(F.col("_near").isNotNull()).select("_near").distinct()
    weighed = passages.select("_near", F.explode(F.array_distinct(F.split("_near", "[ \n]"))).alias("word")).join(
        counts, "word").groupBy("_near").agg(F.collect_list(F.struct("word", "n")).alias("words"))
    matches = weighed.mapInArrow(partial(_match, notices=known), "_near string, _matched string, _like double")
    # Texts without a passage stay out of the join, where they would all meet in one task.
    marked = materialise(near.where(F.col("_near").isNotNull()).join(matches, "_near").unionByName(
        near.where(F.col("_near").isNull()), allowMissingColumns=True).select(
        "_row", F.coalesce("_declared", "_matched").alias("_own"),
        F.when(F.col("_declared").isNotNull(), 1.0).otherwise(F.col("_like")).alias("_like"),
        F.regexp_replace("_path", r"/?[^/]*$", "").alias("_folder"), F.regexp_extract("_path", r"([^/]*)$", 1).alias("_name")))
    licensed = marked.where(F.col("_name").rlike(LICENCE_FILE) & F.col("_own").isNotNull()).groupBy(
        F.col("_folder").alias("above")).agg(F.min_by(F.struct(F.col("_own").alias("theirs"), F.col("_like").alias(
            "their_like")), F.struct(-F.col("_like"), "_own", "_name")).alias("given"))
    parts = F.split("_folder", "/")
    above = F.transform(F.sequence(F.lit(0), F.size(parts)), lambda n: F.struct(
        n.alias("depth"), F.array_join(F.slice(parts, 1, n), "/").alias("above")))
    folders = marked.where(F.col("_folder").isNotNull()).select("_folder").distinct().select(
        "_folder", F.inline(above)).join(licensed, "above").groupBy("_folder").agg(
        F.max_by(F.struct("above", "given.*"), "depth").alias("_from"))
    return marked.join(folders, "_folder", "left").select(
        "_row.*", F.coalesce("_own", "_from.theirs").alias("license"),
        F.when(F.col("_own").isNotNull(), "file").otherwise(F.col("_from.above")).alias("found_in"),
        F.coalesce("_like", "_from.their_like").alias("similarity"))
