"""Corpus operators on small tables with odd rows, against brute force or exact round trips."""

import hashlib
import os
import zlib
from itertools import combinations

import numpy as np
import pyarrow as pa
import pytest
from pyspark.sql import functions as F
from tokenizers import Tokenizer

from shopscore.llm import (chat_format, decontaminate, exact_topk, licenses, mixing, packed_ids, quality, ring_shards,
                           simhash, text, warc_fixity)

DOCS = "doc_id long, text string, lang string, source string, n_chars long"


@pytest.fixture(scope="module")
def docs(spark):
    """Documents with a hot source, null and empty texts, copies, near copies and one long text."""
    rng = np.random.default_rng(5)
    words = np.array([f"word{i}" for i in range(300)])
    texts = [" ".join(rng.choice(words, rng.integers(5, 120))) for _ in range(60)]
    texts += [texts[0]] * 5 + [texts[1] + " end", None, "", " \n", " ".join(rng.choice(words, 20000))]
    rows = [(i, t, "en", None if i % 9 == 0 else f"s{i % 4 if i % 3 else 0}", None if t is None else len(t))
            for i, t in enumerate(texts)]
    return spark.createDataFrame(rows, DOCS).cache()


def _empty(spark, schema=DOCS):
    return spark.createDataFrame([], schema)


def test_mix_comes_near_its_targets(spark, docs):
    rows = mixing.mix_sources(docs).collect()
    by = {}
    for r in rows:
        assert 0 <= r["taken"] <= 2 * r["size"]
        total = by.setdefault(r["source"], [0, 0, r["target"], r["source_size"]])
        total[0] += r["taken"]
        total[1] += r["size"]
    assert len(rows) == docs.count() and all(abs(t - goal) <= 48 and s == size for t, s, goal, size in by.values())
    assert abs(sum(v[2] for v in by.values()) - 1.5 * sum(v[1] for v in by.values())) < 1e-3
    taken = {r["doc_id"]: r["taken"] for r in rows}
    mixed = mixing.take_mix(docs).groupBy("doc_id").agg(F.sum(mixing.word_count(F.col("text"))).alias("n")).collect()
    assert {r["doc_id"]: r["n"] for r in mixed} == {k: v for k, v in taken.items() if v}
    assert mixing.mix_sources(_empty(spark)).count() == 0


def test_small_sources_meet_their_targets_beside_large_ones(spark):
    rows = spark.range(20040).select(
        F.col("id").alias("doc_id"), F.when(F.col("id") < 40, "small").otherwise("large").alias("source"),
        F.when(F.col("id") < 40, F.repeat(F.lit("word "), F.lit(10))).otherwise("some more words").alias("text"))
    small = mixing.mix_sources(rows, rows_per_shard=40).where("source = 'small'").agg(
        F.sum("taken").alias("taken"), F.max("target").alias("target")).first()
    assert small["target"] == 800 and abs(small["taken"] - small["target"]) <= 48


def test_shards_differ_by_one_row(spark, docs):
    rows = ring_shards.shard_documents(docs, cells=64, virtual_nodes=8).collect()
    slots = {}
    for r in rows:
        slots.setdefault(r["shard"], []).append(r["slot"])
    assert len(slots) == 8 and all(sorted(s) == list(range(len(s))) for s in slots.values())
    assert max(map(len, slots.values())) - min(map(len, slots.values())) <= 1 and len(rows) == docs.count()
    assert ring_shards.shard_documents(_empty(spark), cells=64, virtual_nodes=8).count() == 0


def test_fingerprint_groups_equal_all_pairs(spark):
    rng = np.random.default_rng(2)
    base = rng.integers(-2 ** 63, 2 ** 63 - 1, 40)
    near = [int(b) ^ sum(1 << int(k) for k in rng.choice(63, n, replace=False)) for b in base for n in (1, 4, 5)]
    values = sorted({*map(int, base), *near, 0, 1, -1})
    frame = spark.createDataFrame(list(enumerate(values)), "node long, fingerprint long")
    want = list(range(len(values)))
    for a, b in combinations(range(len(values)), 2):
        if ((values[a] ^ values[b]) & (2 ** 64 - 1)).bit_count() <= 4 and want[a] != want[b]:
            low, high = sorted((want[a], want[b]))
            want = [low if w == high else w for w in want]
    found = simhash.connected_components(simhash.link_fingerprints(frame, 4)).collect()
    got = list(range(len(values)))
    for r in found:
        got[r["node"]] = r["component"]
    assert got == want


def test_one_document_of_each_group_stays(spark, docs):
    kept = {r["doc_id"] for r in simhash.keep_one_per_group(docs).collect()}
    assert kept >= set(range(60)) and not kept & {60, 61, 62, 63, 64, 67, 68} and {66, 69} <= kept
    assert simhash.simhash_groups(_empty(spark)).count() == 0


def test_packed_table_holds_every_document(spark, docs):
    rows = sorted(packed_ids.packed_ids(docs).collect(), key=lambda r: r["doc_id"])
    at = 0
    for r in rows:
        assert r["start"] == at
        at += r["n_tokens"]
    assert [r["doc_id"] for r in rows] == list(range(70)) and rows[66]["n_tokens"] == 1
    assert packed_ids.packed_ids(_empty(spark)).count() == 0


def test_nearest_vectors_equal_all_products(spark):
    rng = np.random.default_rng(3)
    vectors = rng.integers(-2, 3, (90, 4)) / 64
    rows = [(i, v.tolist()) for i, v in enumerate(vectors)] + [(90, None), (91, [float("nan")] * 4), (92, [None] * 4)]
    frame = spark.createDataFrame(rows, "vec_id long, embedding array<float>")
    found = exact_topk.nearest_vectors(frame, F.col("vec_id") % 10 == 0, k=5, query_rows=4, candidate_rows=16)
    units = np.floor(vectors * 64).astype(int)
    want = {(q, rank + 1, i, -s) for q in range(0, 90, 10) for rank, (s, i) in enumerate(
        sorted((-int(units[q] @ units[i]), i) for i in range(90) if i != q)[:5])}
    assert {tuple(r) for r in found.collect()} == want
    assert exact_topk.nearest_vectors(frame.where("vec_id < 0"), F.lit(True)).count() == 0


@pytest.mark.parametrize("candidate_rows", [8, 1000])
def test_repeated_queries_each_have_a_full_list(spark, candidate_rows):
    rows = [(i, [i / 64, 1.0]) for i in range(40)] + [(0, [0.0, 1.0]), (0, [-1.0, 0.0])]
    frame = spark.createDataFrame(rows, "vec_id long, embedding array<float>")
    found = exact_topk.nearest_vectors(frame, F.col("vec_id") == 0, k=5, query_rows=2, candidate_rows=candidate_rows)
    same = [(rank, i, 4096) for rank, i in enumerate(range(1, 6), 1)]
    other = [(rank, i, -64 * i) for rank, i in enumerate(range(1, 6), 1)]
    assert sorted(tuple(r)[1:] for r in found.collect()) == sorted(same * 2 + other)


def test_leaks_are_found_whatever_their_order(spark, docs):
    item = [f"item{i}" for i in range(24)]
    planted = spark.createDataFrame([(100, "Intro. " + " ".join(item[12:]) + " and, " + " ".join(item[:12]).upper(), "en", "s", 9)],
                                    DOCS)
    benchmark = spark.createDataFrame([(1, " ".join(item)), (2, None), (3, "too short")], "item_id long, text string")
    found = decontaminate.find_leaks(docs.union(planted), benchmark).collect()
    assert [(r["doc_id"], r["item_id"], r["cover"]) for r in found] == [(100, 1, 1.0)]
    assert decontaminate.drop_leaks(docs, benchmark.limit(0)).count() == docs.count()


def test_leaks_are_found_in_capitals_with_accents(spark):
    text = "Où l'été s'achève, la forêt próxima größer wird und Straße für Straße leiser ΟΔΟΣ"
    copies = spark.createDataFrame([(1, text.upper()), (2, text.lower()), (3, text)], "doc_id long, text string")
    found = decontaminate.find_leaks(copies, spark.createDataFrame([(1, text)], "item_id long, text string")).collect()
    assert {(r["doc_id"], r["cover"]) for r in found} == {(1, 1.0), (2, 1.0), (3, 1.0)}


def test_conversations_are_read_back_exactly(spark):
    # Made-up turns that imitate control strings and escapes.
    texts = ["<|end|>\n", r"<\|text|> <\\|", "<", "|turn|>", None, "", "<|next|><|", "é\\"]
    rows = [(1, i, "assistant" if i % 3 else "user", t) for i, t in enumerate(texts)] + [(None, 0, None, "x"), (2, 5, "user", "y")]
    chats = chat_format.format_conversations(spark.createDataFrame(rows, "conv_id long, turn long, role string, text string"))
    found = {r["conv_id"]: r for r in chat_format.digest_conversations(chats).collect()}
    spoken = "".join(f"{r}\n{t or ''}\n" for _, _, r, t in rows[:8])
    learned = "".join(t or "" for _, _, r, t in rows[:8] if r == "assistant")
    assert found[1]["turns_sha256"] == hashlib.sha256(spoken.encode()).hexdigest() and found[1]["n_turns"] == 8
    assert found[1]["loss_sha256"] == hashlib.sha256(learned.encode()).hexdigest()
    assert found[1]["loss_chars"] == len(learned) and set(found) == {1, 2, None}


def test_licences_come_from_notices_or_the_nearest_folder(spark):
    files = [("a/LICENSE", "Released under the MIT License."), ("a/b/x.txt", "plain words"), ("a/b/c/COPYING", "Licensed under CC BY-NC 4.0."),
             ("a/b/c/d/y.txt", None), ("z/q.txt", "text"), ("a/h.txt", "intro\nLicensed under the Apache License, Version 2.0."), (None, "")]
    found = {r["path"]: (r["license"], r["inherited_from"]) for r in licenses.scan_licenses(
        spark.createDataFrame(files, "path string, text string")).collect()}
    assert found == {"a/LICENSE": ("MIT", None), "a/b/x.txt": ("MIT", "a"), "a/b/c/COPYING": ("CC-BY-NC-4.0", None),
                     "a/b/c/d/y.txt": ("CC-BY-NC-4.0", "a/b/c"), "z/q.txt": (None, None), "a/h.txt": ("Apache-2.0", None),
                     None: (None, None)}


@pytest.mark.parametrize("common_share", [1, 1000])
def test_notices_are_found_within_longer_lines(spark, monkeypatch, common_share):
    monkeypatch.setattr(licenses, "COMMON_SHARE", common_share)
    # Made-up files around the usual wording of notices.
    files = {
        "apache": 'Licensed under the Apache License, Version 2.0 (the "License"); you may not use this file except in '
                  "compliance with the License. You may obtain a copy of the License at the address below.",
        "mit": "Permission is hereby granted, free of charge, to any person obtaining a copy of this software and "
               "associated documentation files, to deal in the Software without restriction, including the rights to use",
        "short": "Copyright (c) 2020 Ann Example. Released under the MIT License. See the LICENSE file for details.",
        "broken": "# This work is licensed under the GNU\n# General Public License,\n# version 3. Enjoy",
        "swapped": "Released zealously under MIT License",
        "none": "The people released the birds under the bridge, free of charge",
    }
    rows = [*files.items(), *((f"x{i}", f"ordinary words number {i} of the day") for i in range(60))]
    found = licenses.scan_licenses(spark.createDataFrame(rows, "path string, text string")).where("license is not null")
    assert {r["path"]: r["license"] for r in found.collect()} == {
        "apache": "Apache-2.0", "mit": "MIT", "short": "MIT", "broken": "GPL-3.0", "swapped": "MIT"}


def test_reserved_rights_are_a_result_of_their_own(spark):
    # Made-up files.
    files = [("a/LICENSE", "Released under the MIT License."), ("a/own.txt", "Copyright 2020 Ann Example. All rights\n# reserved."),
             ("a/plain.txt", "it is reserved for all"), ("a/NOTICE", "All rights reserved."),
             ("b/both.txt", "All rights reserved. It was later released under an MIT License")]
    found = {r["path"]: (r["license"], r["inherited_from"]) for r in licenses.scan_licenses(
        spark.createDataFrame(files, "path string, text string")).collect()}
    assert found == {"a/LICENSE": ("MIT", None), "a/own.txt": ("All-Rights-Reserved", None), "a/plain.txt": ("MIT", "a"),
                     "a/NOTICE": ("All-Rights-Reserved", None), "b/both.txt": ("MIT", None)}


def test_audit_names_the_damaged_records(spark):
    pages = spark.createDataFrame([(i, f"u{i}", "x" * (i * 7 % 5000)) for i in range(300)] + [(None, None, None)],
                                  "page_id long, url string, html string")
    records = warc_fixity.archive_pages(pages, pages_per_file=100).cache()
    # Deliberately damaged: one record changed, one lost.
    damaged = records.where("coalesce(record_id, -1) <> 250").withColumn("record", F.when(
        F.col("record_id") == 7, F.encode(F.lit("?"), "UTF-8")).otherwise(F.col("record")))
    found = warc_fixity.audit_replicas(records, damaged).collect()
    assert {(r["record_id"], r["damage"]) for r in found} == {(7, "changed"), (250, "missing")}
    # Laid out anew, all later records of the two files have moved.
    moved = warc_fixity.audit_replicas(records, warc_fixity.lay_out(damaged.drop("offset"))).collect()
    assert {(r["record_id"], r["damage"]) for r in moved} == {(7, "changed"), (250, "missing")} and len(moved) == 2
    back = warc_fixity.audit_replicas(warc_fixity.lay_out(damaged.drop("offset")), records).collect()
    assert {(r["record_id"], r["damage"]) for r in back} == {(7, "changed"), (250, "extra")}
    assert warc_fixity.audit_replicas(records, records).count() == 0


def test_quality_scores_every_document(spark, docs):
    labels = docs.where("doc_id < 50").select("doc_id", (F.col("doc_id") % 2).cast("int").alias("quality"))
    rows = quality.score_quality(docs, labels).collect()
    assert len(rows) == 70 and all(0 <= r["score"] <= 1 and r["predicted"] == (r["score"] >= 0.7) for r in rows)
    assert quality.keep_good(docs, labels.limit(0)).count() == 70


def _plain_cover(doc, item, phrase=5, least=0.6):
    """Share of an item's words under greedy tiles, by comparing every place with every other."""
    doc, item = ("".join(c if c.isalnum() else " " for c in t.upper()).split() for t in (doc, item))
    phrase, marked_d, marked_i, covered = min(phrase, len(item)), set(), set(), 0
    while True:
        best = (phrase - 1, 0, 0)
        for j in range(len(item)):
            for i in range(len(doc)):
                n = 0
                while (i + n < len(doc) and j + n < len(item) and doc[i + n] == item[j + n]
                       and i + n not in marked_d and j + n not in marked_i):
                    n += 1
                if n > best[0]:
                    best = (n, i, j)
        n, i, j = best
        if n < phrase or not item:
            return covered / max(1, len(item))
        marked_d |= set(range(i, i + n))
        marked_i |= set(range(j, j + n))
        covered += n


def test_leaks_equal_plain_tiling_with_a_shared_template(spark):
    rng = np.random.default_rng(3)
    words = [f"w{i}" for i in range(60)]
    template = "answer the next question in one short sentence please"
    items = [(i, f"{template} " + " ".join(rng.choice(words, 12))) for i in range(12)]
    items += [(20, "w1 w2 rare"), (21, ""), (22, None), (23, "w7 w8 w9 w10"), (2, items[2][1])]
    docs = [(i, f"{template} " + " ".join(rng.choice(words, 20))) for i in range(6)]
    for i, (_, text) in enumerate(items[:12]):
        own = text.split()
        docs.append((100 + i, "so " + " ".join(own[10:] + ["x"] + own[:10])))
        docs.append((200 + i, " ".join(own[12:]) + " and more"))
    docs += [(300, "w1, w2 (Rare) w7 w8 w9 w10"), (301, None), (302, "")]
    found = decontaminate.find_leaks(spark.createDataFrame(docs, "doc_id long, text string"),
                                     spark.createDataFrame(items, "item_id long, text string")).collect()
    want = {(d, i): c for d, t in docs for i, s in items if (c := _plain_cover(t or "", s or "")) >= 0.6}
    assert {(r["doc_id"], r["item_id"]): r["cover"] for r in found} == pytest.approx(want)
    assert {(300, 20), (300, 23), (100, 0)} <= set(want)


def test_a_shared_template_makes_no_pairs(spark):
    template = "answer the next question in one short sentence please"
    items = spark.range(200).selectExpr("id AS item_id", f"concat('{template} ', array_join(transform(sequence(1, 12), "
                                        "k -> concat('w', id, 'x', k)), ' ')) AS text")
    phrases = decontaminate._item_phrases(items, 5, 0.6)
    assert phrases.where("telling").groupBy("hash").count().where("count > 1").count() == 0


def test_items_without_spaces_are_found(spark):
    # Invented sentences in Chinese letters.
    items = spark.createDataFrame([(1, "\u5927\u5c71\u5ddd\u6c34\u706b\u91d1\u6728\u571f")], "item_id long, text string")
    docs = spark.createDataFrame([(1, "\u5c0f\u5927\u5c71\u5ddd\u6c34\u706b\u91d1\u6728\u571f\u4eba"), (2, "\u5927\u5c71 \u5c0f\u4eba")],
                                 "doc_id long, text string")
    assert [(r["doc_id"], r["cover"]) for r in decontaminate.find_leaks(docs, items).collect()] == [(1, 1.0)]


def test_mixed_corpus_has_the_planned_words(spark):
    rows = [(None if i % 2 else i // 4, " ".join(["word"] * (i % 30)), f"s{i % 3}", "en", "clash") for i in range(400)]
    docs = spark.createDataFrame(rows + rows[:50], "doc_id long, text string, source string, lang string, _id string")
    plan = mixing.mix_sources(docs, rows_per_shard=40).agg(F.sum("taken")).first()[0]
    mixed = mixing.take_mix(docs, rows_per_shard=40)
    assert mixed.columns == docs.columns
    assert mixed.agg(F.sum(mixing.word_count(F.col("text")))).first()[0] == plan


@pytest.mark.parametrize(("notice", "name"), [
    ("This work is licensed under a Creative Commons Attribution-NonCommercial 4.0 International License", "CC-BY-NC-4.0"),
    ("This work is licensed under a Creative Commons Attribution-ShareAlike 4.0 International License", "CC-BY-SA-4.0"),
    ("This work is licensed under a Creative Commons Attribution 4.0 International License", "CC-BY-4.0"),
    ("Licensed under CC BY-ND 4.0", "CC-BY-ND-4.0"), ("Licensed under CC BY-SA 4.0", "CC-BY-SA-4.0"),
    ("Licensed under CC BY-NC-SA 3.0", "CC-BY-NC-SA-3.0"),
    ("This program is free software; you can redistribute it under the terms of the GNU General Public License as "
     "published by the Free Software Foundation; either version 2 of the License, or any later version", "GPL-2.0"),
    ("This library is free software; you can redistribute it under the terms of the GNU Lesser General Public License; "
     "either version 2.1 of the License, or any later version", "LGPL-2.1"),
    ("This program is free software: you can redistribute it under the terms of the GNU Affero General Public License, "
     "version 3", "AGPL-3.0"),
    ("Redistribution and use in source and binary forms, with or without modification, are permitted. 1. Redistributions "
     "of source code must retain the notice. 2. Redistributions in binary form must reproduce it.", "BSD-2-Clause"),
    ("Licensed under the Apache License, Version 1.1", "Apache-1.1"), ("This is not released under the MIT License", None),
])
def test_variants_get_their_own_name(notice, name):
    best, others = licenses.NoticeMatcher({}, 1000, 0.6).closest(notice)
    families = {f["license"] for f in ([best] if best else []) + others}
    assert {licenses.exact_name(f, notice) for f in families} == {name}


def test_small_batches_bound_what_python_receives(spark):
    name = "spark.sql.execution.arrow.maxBytesPerBatch"
    before = spark.conf.get(name)
    texts = spark.range(0, 1000, 1, 1).select(F.repeat(F.lit("x"), 1000).alias("text"))

    def count(batches):
        for batch in batches:
            yield pa.RecordBatch.from_arrays([pa.array([batch.num_rows])], ["n"])

    with text.small_batches(spark, 100_000):
        sizes = [r["n"] for r in texts.mapInArrow(count, "n long").collect()]
    assert sum(sizes) == 1000 and max(sizes) <= 200
    assert spark.conf.get(name) == before


def test_packed_ids_belong_to_their_documents_across_pieces(spark, monkeypatch):
    with open(os.path.join(os.environ["TOKENIZER_DIR"], "word_bpe_49k.json"), encoding="utf-8") as file:
        plain = Tokenizer.from_str(file.read())
    monkeypatch.setattr(packed_ids, "PIECE_BYTES", 200)
    texts = [f"word number {i} " * (i % 9) for i in range(150)]
    docs = spark.createDataFrame(list(enumerate(texts)), "doc_id long, text string").coalesce(1)
    want, start = [], 0
    for i, value in enumerate(texts):
        ids = np.array([*plain.encode(value, add_special_tokens=False).ids, 2], "<u4")
        want.append((i, start, len(ids), zlib.crc32(ids.tobytes())))
        start += len(ids)
    assert sorted(map(tuple, packed_ids.packed_ids(docs).collect())) == want
