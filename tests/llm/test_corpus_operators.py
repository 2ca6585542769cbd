"""Corpus operators against plain versions of their rules, on small rows made up here.

The texts, insults, licence lines and chat turns are invented for the tests.
"""

from __future__ import annotations

import os
import random
import re

import numpy as np
import pyarrow as pa
import pytest
from pyspark.sql import functions as F

from reglens.llm import (byte_pair_encoding, host_rules, huffman_ids, license_scan, multi_index_search, reply_trees,
                         repeated_passages, simhash_groups, source_mixing, toxicity)

DOCS = "doc_id long, text string, source string, id long, n long"
SYLLABLES = ["ka", "lo", "mi", "ru", "te", "so"]


def words(rng: random.Random, n: int) -> str:
    return " ".join("".join(rng.choices(SYLLABLES, k=rng.randint(1, 4))) for _ in range(n))


@pytest.fixture(scope="module")
def odd_texts() -> list[tuple]:
    """Repeats, near copies, shared passages, nulls, empty and long texts, white space of all kinds."""
    rng = random.Random(5)
    shared, texts = words(rng, 30), [None, "", " \t\n", "one", "a b", "å é x  y\n\n z ", "<|endoftext|> it's 12", "a " * 90]
    texts += [words(rng, rng.randint(5, 120)) for _ in range(25)]
    texts += [f"{words(rng, 12)}\n{shared}\t{words(rng, 9)}" for _ in range(6)] + texts[-3:] + [words(rng, 9_000)]
    return [(k, text, f"s{k % 3}" if k % 7 else None, 1, 2) for k, text in enumerate(texts)] + [(None, shared, None, 1, 2)]


@pytest.fixture(scope="module")
def docs(spark, odd_texts):
    return spark.createDataFrame(odd_texts, DOCS)


@pytest.fixture(scope="module")
def vocabulary() -> str:
    return os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_50k.json")


@pytest.mark.parametrize("largest_group", [100_000, 2])
def test_repeated_passages(docs, odd_texts, largest_group):
    seen, want = set(), {}
    for doc_id, text, *_ in sorted(odd_texts, key=lambda r: -1 if r[0] is None else r[0]):
        found = re.findall(r"[^\x20\x09-\x0D]+", text or "")
        keep = [True] * len(found)
        for k in range(len(found) - 19):
            window = tuple(found[k:k + 20])
            if window in seen:
                keep[k:k + 20] = [False] * 20
            seen.add(window)
        # Gaps stand between the words; one between two removed words goes with them.
        gaps = re.split(r"[^\x20\x09-\x0D]+", text or "")
        gone = [False, *(not k for k in keep), False]
        left = "".join(("" if gone[n] and gone[n + 1] else gap) + (found[n] if n < len(found) and keep[n] else "")
                       for n, gap in enumerate(gaps))
        want[doc_id] = (None if text is None else left, len(found), keep.count(False))
    got = repeated_passages.remove_repeats(docs, largest_group=largest_group)
    assert got.columns == ["doc_id", "text", "source", "id", "n", "n_words", "n_removed"]
    assert {r["doc_id"]: (r["text"], r["n_words"], r["n_removed"]) for r in got.collect()} == want
    assert sum(n for *_, n in want.values()) > 100


@pytest.mark.parametrize("largest_bucket", [20_000, 2])
def test_near_duplicate_groups(docs, odd_texts, largest_bucket):
    prints = {d: simhash_groups.fingerprint(t or "", 3) & (1 << 64) - 1 for d, t, *_ in odd_texts if d is not None}
    root = {d: d for d in prints}
    for _ in prints:
        for a in prints:
            root[a] = min(root[b] for b in prints if (prints[a] ^ prints[b]).bit_count() <= 3)
    got = simhash_groups.group_near_duplicates(docs.where("doc_id is not null"), largest_bucket=largest_bucket)
    assert {r["doc_id"]: (r["fingerprint"], r["component_id"]) for r in got.collect()} == {
        d: (f"{prints[d]:016x}", root[d]) for d in prints}
    kept = simhash_groups.one_of_each_group(docs.where("doc_id is not null"))
    assert sorted(r["doc_id"] for r in kept.collect()) == sorted(set(root.values()))


def test_one_copy_stays_whatever_its_id(spark):
    rows = [(None, "one two three four")] * 2 + [(3, "one two three four")] * 2 + [(4, "quite another text here"), (None, "and a third one")] * 2
    kept = simhash_groups.one_of_each_group(spark.createDataFrame(rows, "doc_id long, text string"))
    assert sorted(map(repr, kept.collect())) == sorted(map(repr, spark.createDataFrame(
        [(3, "one two three four"), (4, "quite another text here"), (None, "and a third one")], "doc_id long, text string").collect()))


def test_links_count_the_sign_bit_once():
    base = 0x0123456789ABCDEF
    flips = [(63, 0), (63, 5, 40), (63, 62, 61, 60, 59)]
    prints = np.array([p for bits in flips for p in (base, base ^ sum(1 << b for b in bits))], np.uint64).view(np.int64)
    linked, root = simhash_groups.link_bucket(np.repeat(np.arange(3), 2), prints, distance=3)
    assert (linked.tolist(), root.tolist()) == ([1, 3], [0, 2])


def test_thresholds_of_parts_add_up():
    rng = np.random.default_rng(1)
    for rows in (10, 10_000_000):
        plan = simhash_groups.plan_parts(rng.integers(-2**63, 2**63, 300), rows, 3)
        assert sum(e + 1 for _, e in plan) == 4


def test_planning_parts_compares_its_sample_in_little_memory():
    import tracemalloc

    sample = np.random.default_rng(5).integers(-2**63, 2**63, simhash_groups.SAMPLE)
    bits = np.unpackbits(sample[:700].view(np.uint8).reshape(-1, 8), axis=1)[:, :9].astype(np.float32)
    apart = (bits[:, None] != bits[None]).sum(axis=2)[~np.eye(700, dtype=bool)]
    assert simhash_groups.near_shares(bits, 3).tolist() == [(apart <= e).mean() for e in range(4)]
    tracemalloc.start()
    try:
        simhash_groups.plan_parts(sample, 40_000, 3)
        assert tracemalloc.get_traced_memory()[1] < 40e6
    finally:
        tracemalloc.stop()


def test_token_ids_are_those_of_the_library(spark, docs, odd_texts, vocabulary, tmp_path):
    from tokenizers import Tokenizer
    library = Tokenizer.from_file(vocabulary)
    want = {d: library.encode(t or "", add_special_tokens=False).ids for d, t, *_ in odd_texts}
    ids = byte_pair_encoding.encode(docs, vocabulary)
    assert {r["doc_id"]: np.frombuffer(r["ids"], "<u4").tolist() for r in ids.collect()} == want
    back = {r["doc_id"]: r["text"] for r in byte_pair_encoding.decode(ids, vocabulary).collect()}
    assert back == {d: t or "" for d, t, *_ in odd_texts}
    huffman_ids.write_ids(huffman_ids.tokenize(docs, vocabulary, end_id=2), f"{tmp_path}/ids")
    start = 0
    for row in sorted(huffman_ids.read_ids(spark, f"{tmp_path}/ids").collect(), key=lambda r: r["start"]):
        assert (row["start"], np.frombuffer(row["ids"], "<u4").tolist()) == (start, [*want[row["doc_id"]], 2])
        start += row["n_tokens"]


def test_code_lengths_are_limited_and_complete():
    counts = np.array([0, *(2 ** k for k in range(20)), 0])
    lengths = huffman_ids.code_lengths(counts, longest=6)
    assert lengths.max() == 6 and lengths[0] == 0 and sum(2.0 ** -n for n in lengths[1:-1]) == 1
    assert huffman_ids.code_lengths(np.array([0, 7])).tolist() == [0, 1]


def test_nearest_vectors(spark):
    rng = np.random.default_rng(3)
    rows = [(k, v.tolist()) for k, v in enumerate(rng.normal(size=(300, 8)))]
    rows += [(300 + k, rows[0][1]) for k in range(40)] + [(400, None), (401, [0.0] * 8), (402, [float("nan")] * 8)]
    vectors = spark.createDataFrame(rows, "vec_id long, embedding array<double>")
    full = np.array([v for _, v in rows[:340]])
    got = multi_index_search.nearest(vectors, vectors.where("vec_id % 20 = 0"), k=5, share=1.0, centroids=4).toPandas()
    for query, found in got.sort_values("rank").groupby("query_id"):
        scores = full @ full[query]
        order = [int(k) for k in np.lexsort((np.arange(340), -scores.round(9))) if k != query][:5]
        assert found["vec_id"].tolist() == order
    assert multi_index_search.nearest(vectors.limit(0), vectors, k=5).count() == 0
    few = multi_index_search.nearest(vectors.where("vec_id < 15"), vectors.where("vec_id < 2"), k=20)
    assert {(r["query_id"], r["count"]) for r in few.groupBy("query_id").count().collect()} == {(0, 14), (1, 14)}


def test_most_nearest_vectors_are_found(spark):
    rng = np.random.default_rng(9)
    full = rng.normal(size=(2_000, 32))
    vectors = spark.createDataFrame([(k, v.tolist()) for k, v in enumerate(full)], "vec_id long, embedding array<double>")
    got = multi_index_search.nearest(vectors, vectors.where("vec_id % 20 = 0"), k=20).toPandas()
    scores = full[::20] @ full.T
    scores[np.arange(100), np.arange(0, 2_000, 20)] = -np.inf
    want = {(20 * q, int(v)) for q, row in enumerate(np.argsort(-scores, axis=1)[:, :20]) for v in row}
    assert len(want & set(zip(got["query_id"], got["vec_id"]))) >= 0.9 * len(want)


def test_best_branch_of_a_reply_tree(spark):
    rows = [(1, 1, None, 0.0, "user", "hi <|end|>"), (1, 2, 1, 1.0, "assistant", "no"), (1, 3, 1, 0.5, "assistant", "[INST]"),
            (1, 4, 3, 2.0, None, None), (2, 1, 2, 1.0, "user", "circle"), (2, 2, 1, 1.0, "user", "circle"),
            (None, 1, None, 1.0, "user", "x")]
    messages = spark.createDataFrame(rows, "tree long, node long, parent long, score double, role string, text string")
    done = reply_trees.format_best_paths(messages).select(
        "leaf", reply_trees.read_turns(F.col("formatted")).alias("turns"),
        reply_trees.read_loss(F.col("formatted"), F.col("loss")).alias("learned")).collect()
    assert [(r["leaf"], [tuple(t) for t in r["turns"]], r["learned"]) for r in done] == [
        (4, [("user", "hi <|end|>"), ("assistant", "[INST]"), ("", "")], "[INST]")]


def test_escaping_round_trip(spark):
    rng = random.Random(2)
    texts = ["".join(rng.choices(["<", "|", ">", "\\", "s>", "/", "[", "INST]", "end", "\n"], k=12)) for _ in range(500)]
    rows = spark.createDataFrame([(t,) for t in texts], "t string").select("t", reply_trees.escape(F.col("t")).alias("e"))
    for row in rows.select("t", "e", reply_trees.unescape(F.col("e")).alias("u")).collect():
        assert row["u"] == row["t"] and not re.search(r"<\||\|>|</?s>|\[/?INST\]", row["e"])


def test_insults_are_found_with_gaps():
    rng = random.Random(4)
    clean = [words(rng, 40) for _ in range(150)]
    texts = clean + [f"{words(rng, 20)} {rng.choice(['dimwit', 'bozo', 'nitwit'])} {words(rng, 20)}" for _ in range(60)]
    model = toxicity.train(texts, [0] * 150 + [1] * 60)
    held = [words(rng, 40) for _ in range(50)]
    assert (model.score(held) < 0.5).mean() > 0.95
    assert (model.score([f"{t} dimwit {t}" for t in held]) >= 0.5).all()
    assert (model.score(["you dim.wit", "you d i m w i t"]) > model.score(["you kalomi", ""])).all()
    assert toxicity.train(["a", "b"], [0, 0]).score(["a"])[0] < 0.5


def test_budgets_fall_to_siblings_first():
    assert source_mixing.fill(90, np.array([1.0, 1.0, 1.0]), np.array([10.0, 100.0, 100.0])).tolist() == [10, 40, 40]
    assert source_mixing.fill(90, np.array([1.0, 0.0]), np.array([10.0, 20.0])).tolist() == [10, 20]


def test_mixing(spark, docs):
    got = source_mixing.mix(docs, ["source"], {("s0",): 3.0}, share=0.5, epochs=2, seed=1)
    assert got.columns == [*docs.columns, "copies"] and got.count() == docs.count()
    assert got.where("copies not between 0 and 2").isEmpty()
    again = source_mixing.mix(docs.repartition(5), ["source"], {("s0",): 3.0}, share=0.5, epochs=2, seed=1)
    assert sorted(map(repr, got.collect())) == sorted(map(repr, again.collect()))
    assert source_mixing.mix(docs.limit(0), ["source"], {}).count() == 0


def test_each_leaf_meets_its_budget(spark):
    # Columns of any name may stand beside those of the operator.
    rng = random.Random(8)
    size = {("a", "x"): 900, ("a", "y"): 100, ("b", "x"): 400, ("b", None): 300}
    rows = [(k, lang, source, rng.randint(0, 20), k, k, k, k, k) for k, (lang, source) in enumerate(p for p, n in size.items() for _ in range(n))]
    docs = spark.createDataFrame(rows, "doc_id long, lang string, source string, tokens long, end long, whole long, rest long, slice long, budget long")
    held = {p: sum(r[3] for r in rows if r[1:3] == p) for p in size}
    weights = {("a",): 3.0, ("b",): 1.0, ("a", "y"): 4.0}
    total = 0.8 * sum(held.values())
    # Twice its tokens is the most that a leaf gives; what it lacks goes to its siblings, then to the other language.
    top = source_mixing.fill(total, np.array([3.0, 1.0]), np.array([2.0 * (held["a", "x"] + held["a", "y"]), 2.0 * (held["b", "x"] + held["b", None])]))
    want = {}
    for lang, budget, given in (("a", top[0], [1.0, 4.0]), ("b", top[1], [1.0, 1.0])):
        leaves = [p for p in size if p[0] == lang]
        want |= dict(zip(leaves, source_mixing.fill(budget, np.array(given), np.array([2.0 * held[p] for p in leaves]))))
    got = source_mixing.mix(docs.withColumn("text", F.lit("one")), ["lang", "source"], weights, share=0.8, epochs=2, tokens="tokens")
    assert set(docs.columns) < set(got.columns)
    taken = {(r["lang"], r["source"]): r["n"] for r in got.groupBy("lang", "source").agg(F.sum(F.col("copies") * F.col("tokens")).alias("n")).collect()}
    assert all(abs(taken[p] - want[p]) <= 20 for p in size)


def test_tokens_are_counted(docs, odd_texts, vocabulary):
    from tokenizers import Tokenizer
    library = Tokenizer.from_file(vocabulary)
    got = {r["doc_id"]: r["n"] for r in huffman_ids.count_tokens(docs, vocabulary, count="n").collect()}
    assert got == {d: len(library.encode(t or "", add_special_tokens=False).ids) for d, t, *_ in odd_texts}


def test_stretches_give_the_ids_of_whole_texts(vocabulary):
    from tokenizers import Tokenizer
    rng, library = random.Random(6), Tokenizer.from_file(vocabulary)
    texts = [None, "", *("".join(rng.choices(["a", "B", " ", " ", "\n", "'s", "1", "é", "\u00a0", "!", "<|endoftext|>"], k=rng.randint(1, 15)))
                         for _ in range(3_000))]
    with open(vocabulary, encoding="utf-8") as file:
        codec = byte_pair_encoding.BytePairCodec(file.read())
    for stretches in (codec.stretches, huffman_ids._Encoder(vocabulary).stretches):
        stretches.kept_bytes = 10_000
        for at in range(0, len(texts), 500):
            ids, counts = stretches.encode_texts(pa.array(texts[at:at + 500], pa.string()))
            want = [library.encode(t or "", add_special_tokens=False).ids for t in texts[at:at + 500]]
            assert counts.tolist() == [len(w) for w in want] and ids.tolist() == [i for w in want for i in w]
        stretches.forget()
        assert not len(stretches.keys)


def test_a_word_is_learnt_once_whatever_follows_it(vocabulary):
    from tokenizers import Tokenizer
    rng, library = random.Random(8), Tokenizer.from_file(vocabulary)
    known = ["".join(rng.choices(SYLLABLES, k=5)) for _ in range(200)]
    texts = [" ".join(w + sign for w in known) for sign in ("", ",", ".", "!", "'s", "12", ".\nthen")]
    stretches = huffman_ids._Encoder(vocabulary).stretches
    ids, _ = stretches.encode_texts(pa.array(texts))
    assert ids.tolist() == [i for t in texts for i in library.encode(t, add_special_tokens=False).ids]
    assert len(stretches.keys) < 220


def test_the_tokenizer_gets_little_text_at_a_time(vocabulary):
    encoder, sizes = huffman_ids._Encoder(vocabulary), []
    library = encoder.tokenizer

    class Watched:
        def encode_batch_fast(self, texts, **options):
            sizes.append(sum(map(len, texts)))
            return library.encode_batch_fast(texts, **options)

    encoder.tokenizer = Watched()
    texts = [" ".join(f"w{n}x{k}" for k in range(100)) + ("  end" if n % 2 else "") for n in range(100)]
    ids, _ = encoder.stretches.encode_texts(pa.array(texts))
    assert ids.tolist() == [i for t in texts for i in library.encode(t, add_special_tokens=False).ids]
    assert max(sizes) < 5_000 < sum(sizes)


def test_host_rates_shrink(spark, docs):
    rows = spark.createDataFrame([("big", k < 80) for k in range(100)] + [("small", True)] + [("good", False)] * 200,
                                 "host string, failed boolean")
    rates = {r["host"]: r["host_rate"] for r in host_rules.host_rates(rows, "host", "failed").collect()}
    assert rates["good"] < 0.1 < rates["small"] < 1 and 0.7 < rates["big"] < 0.8
    judged = host_rules.apply_host_rules(docs)
    assert judged.count() == docs.count() and "text" not in judged.columns
    assert host_rules.apply_host_rules(docs.limit(0)).count() == 0


def test_licences_come_from_the_nearest_folder(spark):
    rows = [("a/LICENSE", "Released under the MIT License."), ("a/b/COPYING", "x\nLicensed under the Apache License, Version 2.0."),
            ("a/b/c/x.txt", None), ("a/y.txt", "nothing"), ("a/b/z.txt", "Licensed under CC BY-NC 4.0."), ("q.txt", ""), (None, "x")]
    files = spark.createDataFrame(rows, "path string, text string")
    assert {r["path"]: (r["license"], r["found_in"]) for r in license_scan.scan_licenses(files).collect()} == {
        "a/LICENSE": ("MIT", "file"), "a/b/COPYING": ("Apache-2.0", "file"), "a/b/c/x.txt": ("Apache-2.0", "a/b"),
        "a/y.txt": ("MIT", "a"), "a/b/z.txt": ("CC-BY-NC-4.0", "file"), "q.txt": (None, None), None: (None, None)}


def test_notices_are_found_inside_other_text(spark):
    # Headers made up for the test, among texts in which their everyday words are common.
    headers = [("This project is released under the MIT License.", "MIT"), ("MIT License", "MIT"),
               ("This project is licensed under the MIT License - see the LICENSE file for details.", "MIT"),
               ("Copyright 2020 Foo Inc. Licensed under the Apache License, Version 2.0.", "Apache-2.0"),
               ("We wrote this long ago. It is licensed under the Apache\nLicense, Version 2.0, and you may use it.", "Apache-2.0"),
               ("Licensed under the Apache License, Version 1.1.", None), ("The project of the MIT is under way.", None)]
    common = ["this project is for details of the file see it and you may use it under way"] * 200
    rows = [(f"{k}/x.txt", t) for k, t in enumerate([h for h, _ in headers] + common)]
    got = license_scan.scan_licenses(spark.createDataFrame(rows, "path string, text string"))
    found = {r["path"]: r["license"] for r in got.collect()}
    assert [found[f"{k}/x.txt"] for k in range(len(headers))] == [name for _, name in headers]
    assert len(found) == len(rows) and sum(name is not None for name in found.values()) == 5


GNU_HEADER = """This {kind} is free software; you can redistribute it and/or modify it under the terms of the GNU {name} as
published by the Free Software Foundation; either version {version} of the License, or (at your option) any later version."""
BSD_START = """Redistribution and use in source and binary forms, with or without modification, are permitted provided that the
following conditions are met:
1. Redistributions of source code must retain the above copyright notice, this list of conditions and the following disclaimer.
2. Redistributions in binary form must reproduce the above copyright notice in the documentation."""
BSD_ADVERTS = """
3. All advertising materials mentioning features or use of this software must display the following acknowledgement:
This product includes software developed by the organization."""
BSD_NAMES = """
* Neither the name of the copyright holder nor the names of its contributors may be used to endorse or promote products
derived from this software without specific prior written permission."""
ANY_PURPOSE = """Permission to use, copy, modify, and/or distribute this software for any purpose with or without fee is
hereby granted"""
#: Standard wordings of licences, siblings among them.
STANDARD = [
    ("GPL-2.0", GNU_HEADER.format(kind="program", name="General Public License", version="2")),
    ("GPL-3.0", GNU_HEADER.format(kind="program", name="General Public License", version="3")),
    ("LGPL-2.0", GNU_HEADER.format(kind="library", name="Library General Public License", version="2")),
    ("LGPL-2.1", GNU_HEADER.format(kind="library", name="Lesser General Public License", version="2.1")),
    ("LGPL-3.0", GNU_HEADER.format(kind="library", name="Lesser General Public License", version="3")),
    ("AGPL-3.0", GNU_HEADER.format(kind="program", name="Affero General Public License", version="3")),
    ("LGPL-2.1", "GNU LESSER GENERAL PUBLIC LICENSE\n     Version 2.1, February 1999\n\n Copyright (C) 1991, 1999"),
    ("AGPL-3.0", "GNU AFFERO GENERAL PUBLIC LICENSE\n     Version 3, 19 November 2007"),
    ("GPL-2.0", "Licensed under the GNU General Public License, version 2.0"),
    ("GFDL-1.3", "GNU Free Documentation License\n  Version 1.3, 3 November 2008"),
    ("BSD-2-Clause", BSD_START), ("BSD-3-Clause", BSD_START + BSD_NAMES), ("BSD-4-Clause", BSD_START + BSD_ADVERTS + BSD_NAMES),
    ("0BSD", ANY_PURPOSE + "."),
    ("ISC", ANY_PURPOSE + ", provided that the above copyright notice and this permission notice appear in all copies."),
    ("MIT", "Permission is hereby granted, free of charge, to any person obtaining a copy of this software and associated files"),
    ("BSL-1.0", "Permission is hereby granted, free of charge, to any person or organization\nobtaining a copy of the software and"),
    ("Unlicense", "This is free and unencumbered software released into the public domain."),
    ("Zlib", "This software is provided 'as-is', without any express or implied warranty. In no event will the authors be\n"
             "held liable for any damages arising from the use of this software."),
    ("MPL-2.0", "This Source Code Form is subject to the terms of the Mozilla Public License, v. 2.0. If a copy of it"),
    ("MPL-1.1", "The contents of this file are subject to the Mozilla Public License Version 1.1 (the \"License\")"),
    ("EPL-2.0", "Eclipse Public License - v 2.0"), ("CC0-1.0", "Creative Commons Legal Code\n\nCC0 1.0 Universal"),
    ("CC-BY-4.0", "Licensed under CC BY 4.0."), ("CC-BY-SA-4.0", "Licensed under CC BY-SA 4.0."), (None, "Licensed under CC BY-NC-ND 4.0."),
    ("Apache-2.0", "// SPDX-License-Identifier: Apache-2.0"), ("MIT OR Apache-2.0", "# SPDX-License-Identifier: (MIT OR Apache-2.0)\nx"),
    (None, "This program is licensed under the GNU General Public License."), (None, "Mozilla Public License"),
    (None, "This project is not released under the MIT License."), (None, "SPDX-License-Identifier:"),
]


def test_licences_are_told_from_their_siblings(spark):
    rows = [(f"{k}/x.txt", text, k, "mine") for k, (_, text) in enumerate(STANDARD)]
    files = spark.createDataFrame(rows, "path string, text string, own int, _near string")
    got = {r["own"]: r for r in license_scan.scan_licenses(files).collect()}
    assert [(got[k]["license"], text) for k, (_, text) in enumerate(STANDARD)] == STANDARD
    assert {r["_near"] for r in got.values()} == {"mine"}
    empty = license_scan.scan_licenses(files.limit(0))
    assert empty.columns == ["path", "own", "_near", "license", "found_in", "similarity"] and empty.count() == 0
