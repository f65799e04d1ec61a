"""Operators against brute force on small texts, with null, empty, repeated and odd rows."""

from __future__ import annotations

import base64
import gzip
import os
import random
import re
import textwrap
import zlib
from collections import Counter
from pathlib import Path

import numpy as np
import pytest
import zstandard
from pyspark.sql import functions as F

import corpus_pipeline
from orderlens.llm import (
    language, licenses, mixing, neighbours, outliers, packing, repeats, secrets, simhash, toxicity)
from orderlens.llm.components import connected_components
from orderlens.llm.jobs import tokenizer_file

SCHEMA = "doc_id long, text string, lang string, source string, slot int, length string, word string"


def documents(spark, texts, langs=None, sources=None):
    """Rows with columns whose names the operators use themselves."""
    rows = [(i, t, langs[i] if langs else None, sources[i] if sources else None, 1, "x", None) for i, t in enumerate(texts)]
    return spark.createDataFrame(rows, SCHEMA)


@pytest.fixture(scope="module")
def texts():
    draw = random.Random(5)
    words = ["".join(draw.choices("abcdeé", k=draw.randint(1, 9))) for _ in range(300)]
    prose = lambda n: " ".join(draw.choices(words, k=n))
    passage = prose(80)
    plain = [prose(draw.randint(1, 300)) for _ in range(40)]
    return [None, "", " \n ", "ab", *plain, plain[0], plain[0], f"{prose(30)} {passage} {prose(9)}",
            f"{passage}{prose(50)}\n{passage}", "ab" * 400, "x" * 5000, plain[3][:-4] + "zzzz"]


def test_packing_places_every_token_once(spark, texts):
    from tokenizers import Tokenizer

    packed = packing.pack_documents(documents(spark, texts), tokenizer_file(), 256, with_ids=True)
    rows = sorted(packed.collect(), key=lambda r: (r.doc_id, r.piece))
    tokenizer = Tokenizer.from_file(tokenizer_file())
    for i, text in enumerate(texts):
        own = [r for r in rows if r.doc_id == i]
        ids = np.frombuffer(b"".join(r.ids for r in own), "<u4").tolist()
        assert ids == [*tokenizer.encode(text or "", add_special_tokens=False).ids, 0]
        assert [r.start for r in own] == [256 * k for k in range(len(own))]
        assert all(zlib.crc32(r.ids) == r.ids_crc32 and len(r.ids) == 4 * r.length for r in own)
    places = Counter((r.sequence_id, r.offset + k) for r in rows for k in range(r.length))
    used = Counter(s for s, _ in places)
    assert set(places.values()) == {1} and all((s, k) in places for s, n in used.items() for k in range(n))
    assert max(used.values()) <= 256 and len(used) <= -(-sum(used.values()) // 256) + 1
    whole = packing.sequences(packed).collect()
    assert sum(len(r["ids"]) for r in whole) == 4 * sum(used.values())


def test_new_words_get_the_ids_of_the_tokenizer():
    words = packing.WordIds(Path(tokenizer_file()).read_text())
    draw = random.Random(3)
    # Letters that change length or kind in lower case or NFC, marks, odd spaces and an added token; all made up.
    signs = "abzAZ'sStTlLdDmMrReEvV09 .,-_<|>ßÀÖ×÷øÿŸþÞİıſ\u212aµªº½²\u0338\u0301\u200b\xa0\x85\x1c中’\x7f\t\n\r\x0b\x0c"
    texts = ["".join(draw.choices(signs, k=40)) for _ in range(2000)] + ["x<|endoftext|>y", "<|EndOfText|>", "DON'T 'S it''s"]
    for text in texts:
        assert np.frombuffer(words.of(text), "<u4").tolist() == words.tokenizer.encode(text, add_special_tokens=False).ids
    # Words in Latin letters are put together from units, without the tokenizer's steps for whole texts.
    words.clear()
    expected = words.tokenizer.encode("Größe, naïve-Ångström's 42%", add_special_tokens=False).ids
    words.tokenizer = None
    assert np.frombuffer(words.of("Größe, naïve-Ångström's 42%"), "<u4").tolist() == expected


def test_pieces_carry_compressed_ids_from_one_pass(spark, texts):
    pieces = packing.cut_documents(documents(spark, texts), tokenizer_file(), 256, with_ids=True)
    for r in pieces.collect():
        ids = zstandard.decompress(r.ids)
        assert len(ids) == 4 * r.length and zlib.crc32(ids) == r.ids_crc32


def test_packed_sequences_follow_the_mixture(spark):
    # Source a has short texts and b long ones, so an order by length would part them.
    sources = ["ab"[i % 4 == 0] for i in range(800)]
    table = documents(spark, ["one two " * (40 if s == "b" else 3 + i % 5) for i, s in enumerate(sources)], sources=sources)
    mixed = corpus_pipeline.mixed_by_source(spark, table, "").cache()
    order = [r.source for r in mixed.orderBy("position").collect()]
    packed = packing.pack_documents(mixed.repartition(5, "doc_id"), tokenizer_file(), 256, order="position", together=64)
    rows = packed.orderBy("sequence_id", "offset").collect()
    assert sorted(r.doc_id for r in rows if r.piece == 0) == list(range(800))
    assert {r.sequence_id for r in rows} == set(range(rows[-1].sequence_id + 1))
    places = Counter((r.sequence_id, r.offset + k) for r in rows for k in range(r.length))
    assert set(places.values()) == {1} and max(k for _, k in places) < 256
    found = [sources[r.doc_id] for r in rows if r.piece == 0]
    for n in range(1, 801):
        assert abs(found[:n].count("b") - order[:n].count("b")) <= 32


def test_near_copies_with_null_and_repeated_ids(spark, texts):
    # Ids are null, or shared by documents that differ.
    plain = texts[4:44]
    table = documents(spark, [*plain, *plain]).withColumn("doc_id", F.when(F.col("doc_id") % 40 % 3 > 0, F.col("doc_id") % 7))
    groups = simhash.near_duplicates(documents(spark, plain)).select("component_id").distinct().count()
    kept = corpus_pipeline.without_near_copies(spark, table, "").collect()
    assert len(kept) == len({r.text for r in kept}) == groups and any(r.doc_id is None for r in kept)


def test_a_pair_replaces_the_smallest_piece():
    counts = np.bincount([6, 3, 2, 2], minlength=11)
    assert packing.plan_sequences(counts)[0] == (1, [6, 2, 2])


def test_near_duplicates_match_all_pairs(spark):
    draw = random.Random(2)
    values = [draw.getrandbits(64) for _ in range(150)]
    for v in values[:60]:
        for _ in range(3):
            values.append(v := v ^ sum(1 << b for b in draw.sample(range(64), draw.randint(1, 5))))
    values = sorted(set(values))
    rows = [(v - (v >> 63 << 64), i) for i, v in enumerate(values)]
    nodes = spark.createDataFrame(rows, "fingerprint long, node long")
    found = dict(connected_components(simhash.linked_fingerprints(nodes)).collect())
    root = list(range(len(values)))
    for i, v in enumerate(values):
        for j in range(i):
            if (v ^ values[j]).bit_count() <= 4 and root[i] != root[j]:
                a, b = sorted((root[i], root[j]))
                root = [a if r == b else r for r in root]
    assert [found.get(i, i) for i in range(len(values))] == root


def test_near_duplicate_documents(spark, texts):
    rows = {r.doc_id: r for r in simhash.near_duplicates(documents(spark, texts)).collect()}
    assert len(rows) == len(texts) and {rows[i].fingerprint for i in (0, 1, 2)} == {0}
    assert {rows[i].component_id for i in (0, 1, 2)} == {0} and rows[44].component_id == rows[45].component_id == 4


def test_repeated_passages_match_brute_force(spark, texts):
    data, length = [(t or "").encode() for t in texts], 200
    seen = Counter(d[i : i + length] for d in data for i in range(len(d) - length + 1))
    for r in repeats.drop_repeats(documents(spark, texts), length).collect():
        d = data[r.doc_id]
        gone = {k for i in range(len(d) - length + 1) if seen[d[i : i + length]] > 1 for k in range(i, i + length)}
        assert r.kept == bytes(b for k, b in enumerate(d) if k not in gone)


def test_suffix_order():
    draw = random.Random(1)
    for _ in range(500):
        text = draw.choices(range(draw.choice([1, 2, 4])), k=draw.randint(0, 25))
        assert repeats.suffix_order(text) == sorted(range(len(text)), key=lambda i: text[i:])


def test_secrets_in_plain_and_nested_layers(spark):
    # All credentials here are made up for the test.
    key = "AKIA" + "ABCDEFGH12345678"
    packed = base64.b64encode(gzip.compress(f"note: {key} end".encode())).decode()
    twice = base64.b64encode(b"see " + packed.encode()).decode()
    texts = [None, "", f"é {key}", f"x {packed} y", f"x {twice} y", "password%3Dabcdefgh12", "\\u0070assword=abcdefgh12",
             "password = short", "token: token=abcdefgh", "f" * 31, "0" * 32]
    rows = {r.doc_id: r for r in secrets.find_secrets(documents(spark, texts)).collect()}
    spans = lambda i, column="all": [tuple(s) for s in rows[i][column]]
    assert spans(0) == spans(1) == spans(7) == spans(9) == []
    assert spans(2) == spans(2, "plain") == [("access", 2, 22)] and spans(10) == [("hex", 0, 32)]
    assert spans(3, "plain") == spans(4, "plain") == [] and spans(3) == [("access", 2, 2 + len(packed))]
    (kind, start, end), = spans(4)
    assert kind == "access" and 2 <= start < end <= 2 + len(twice)
    assert spans(5) == [("assign", 0, 21)] and spans(6) == [("assign", 0, 24)]
    cleaned = secrets.redact_secrets(documents(spark, texts)).orderBy("doc_id").collect()
    assert cleaned[0].text is None and cleaned[2].text == "é [secret]" and cleaned[3].text == "x [secret] y"


def test_secrets_in_wrapped_and_embedded_base64():
    # All credentials here are made up for the test.
    draw = random.Random(8)
    note = "".join(draw.choices("abcdefgh \n", k=900)) + " AKIA" + "ABCDEFGH12345678 end"
    for data in (note.encode(), gzip.compress(note.encode())):
        for width in (64, 76):
            lines = "\n".join(textwrap.wrap(base64.b64encode(data).decode(), width))
            for before, after in (("", ""), ("see:\n", "\n\nEnd"), ("-----BEGIN CERTIFICATE-----\n", "\n-----END")):
                (kind, start, end), = secrets.hidden_spans(before + lines + after)
                assert kind == "access" and len(before) <= start < end <= len(before + lines)
        for path in ("/callback/", "/a/call_back/", "x-"):
            text = path + base64.urlsafe_b64encode(data).decode()
            (kind, start, end), = secrets.hidden_spans(text)
            assert kind == "access" and len(path) <= start < end <= len(text)


def test_license_phrases_and_notices(spark):
    texts = [None, "", "Some words. All rights\nreserved! CC-BY 4", "Licensed under the Apache License, Version 2.0.",
             "a general public license general public license", "plain words only"]
    rows = {r.doc_id: r for r in licenses.scan_licenses(documents(spark, texts)).collect()}
    assert [rows[i].n_words for i in range(6)] == [0, 0, 8, 8, 7, 3]
    assert (rows[2].n_base, rows[2].first_word, rows[2].last_word, rows[2].base_labels) == (2, 2, 5, "cc-by,reserved")
    assert (rows[3].n_base, rows[3].first_word, rows[3].labels) == (0, None, "apache")
    assert (rows[4].n_base, rows[4].first_word, rows[4].last_word) == (2, 1, 4)


def test_wrapped_license_notices(spark):
    # Wrapped comments as in source files, behind so many words that notices begin anywhere in a window.
    texts = ["plain words " * k + "\n" + textwrap.fill(notice, 60, initial_indent=" * ", subsequent_indent=" * ")
             for k, (_, notice, _) in enumerate(licenses.NOTICES * 3)]
    rows = {r.doc_id: r for r in licenses.scan_licenses(documents(spark, texts)).collect()}
    for i, (label, _, _) in enumerate(licenses.NOTICES * 3):
        assert label in rows[i].labels.split(",") and rows[i].score == 1


def test_other_licenses_are_not_labelled(spark):
    texts = {"This program is released under the BSD license.": "",
             "Licensed under the GNU General Public License, version 2.0": "gpl",
             "This library is free software; you can redistribute it and/or modify it under the terms of the GNU Lesser "
             "General Public License as published by the Free Software Foundation": "gpl,lgpl",
             "The Apache tribe released a license under the version of 2 or 0 elders": ""}
    rows = {r.doc_id: r for r in licenses.scan_licenses(documents(spark, list(texts))).collect()}
    assert [rows[i].labels for i in range(len(texts))] == list(texts.values())


def test_notices_without_required_words_need_only_the_share(spark):
    texts = ["Permission is hereby granted, free, to any person getting a copy of this software",
             "Use in source and binary forms, with or without modification, are permitted",
             "Permission to use, copy, modify, and/or distribute this software with or without fee is hereby granted"]
    rows = {r.doc_id: r for r in licenses.scan_licenses(documents(spark, texts)).collect()}
    assert [rows[i].labels for i in range(3)] == ["mit", "bsd", "isc"]
    own = (("house", "These recipes may be cooked at home but never sold", ""),)
    found = licenses.scan_licenses(documents(spark, ["these recipes may be cooked at home, never sold", "recipes"]), own)
    assert sorted((r.doc_id, r.labels, r.score) for r in found.collect()) == [(0, "house", 0.9), (1, "", 0.0)]


def test_notices_match_as_when_comparing_every_stretch(spark):
    draw = random.Random(6)
    split = lambda text: re.findall(r"[^\x00-\x2F\x3A-\x60\x7B-\x7F]+", text.lower())
    common = sorted({w for _, notice, _ in licenses.NOTICES for w in split(notice)})
    texts = []
    for k in range(300):
        words = split(licenses.NOTICES[k % len(licenses.NOTICES)][1])
        for _ in range(draw.randint(0, 5)):
            at = draw.randrange(len(words))
            words[at : at + draw.randint(0, 1)] = draw.choices(common, k=draw.randint(0, 1))
        around = lambda: draw.choices(common, k=draw.randint(0, 90))
        texts.append(" ".join(around() + words + around()))
    # Ids may be null or repeated; each row is judged alone.
    table = spark.createDataFrame([(None if i % 3 else 7, t, str(i)) for i, t in enumerate(texts)], "doc_id long, text string, note string")
    expected = []
    for i, text in enumerate(texts):
        words, labels = split(text), {label for phrase, label in licenses.PHRASES if f" {phrase} " in f" {text} "}
        for label, notice, names in licenses.NOTICES:
            whole = split(notice)
            for at in range(len(words)):
                stretch = set(words[at : at + len(whole)])
                if stretch >= set(names.split()) and len(stretch & set(whole)) >= 0.8 * len(set(whole)):
                    labels.add(label)
        expected.append((None if i % 3 else 7, len(words), ",".join(sorted(labels))))
    found = [(r.doc_id, r.n_words, r.labels) for r in licenses.scan_licenses(table).collect()]
    assert sorted(found, key=str) == sorted(expected, key=str) and len({labels for *_, labels in expected}) > 8


def test_text_statistics():
    assert outliers.text_statistics(None) == (0, 0, 0, 0, 0)
    assert outliers.text_statistics("a b c d e f a b c d e\n#é\n#é\n \n ") == (13, 15, 2, 1, 10)


def test_unlike_documents_are_rejected(spark):
    draw = random.Random(4)
    word = lambda: "".join(draw.choices("abcdefgh", k=draw.randint(2, 8)))
    good = [" ".join(word() for _ in range(draw.randint(60, 400))) for _ in range(300)]
    odd = [" ".join(word() + "#$%&|" * 6 for _ in range(200)), None, "few words"]
    rows = {r.doc_id: r for r in outliers.judge_quality(documents(spark, good + odd)).collect()}
    assert all(rows[i].kept for i in range(300)) and not any(rows[i].kept for i in (300, 301, 302))


def test_nearest_vectors_match_brute_force(spark):
    draw = np.random.default_rng(3)
    vectors = draw.normal(size=(900, 8)).astype(np.float32)
    vectors[100:200] = vectors[100]
    odd = [(900, None), (901, [0.0] * 8), (902, [float("nan")] + [1.0] * 7), (903, [None] + [1.0] * 7)]
    table = spark.createDataFrame([(i, v.tolist()) for i, v in enumerate(vectors)] + odd, "vec_id long, embedding array<float>")
    rows = neighbours.nearest(table, F.col("vec_id") % 50 == 0, 20, factor=1.0).orderBy("query_id", "rank").collect()
    exact = vectors.astype(float)
    for q in range(0, 900, 50):
        scores = (exact * exact[q]).sum(1)
        best = sorted((i for i in range(900) if i != q), key=lambda i: (-scores[i], i))[:20]
        assert [r.vec_id for r in rows if r.query_id == q] == best


def test_equal_scores_go_to_smaller_ids(spark):
    # Different vectors with one score: only the first component counts for the query.
    draw = np.random.default_rng(8)
    rows = [(0, [1.0, 0.0, 0.0])] + [(i, [0.1, *draw.normal(size=2).tolist()]) for i in draw.permutation(np.arange(1, 1500)).tolist()]
    odd = [(2000, [9.0]), (2001, [9.0, 9.0])]
    table = spark.createDataFrame(rows + odd, "vec_id long, embedding array<double>")
    found = neighbours.nearest(table, F.col("vec_id") == 0, 20, factor=1.0).orderBy("rank").collect()
    assert [r.vec_id for r in found] == list(range(1, 21)) and {r.score for r in found} == {0.1}
    assert neighbours.nearest(table.limit(0), F.lit(True)).count() == 0


def test_relaxed_search_finds_most(spark):
    draw = np.random.default_rng(9)
    vectors = draw.normal(size=(3000, 16))
    table = spark.createDataFrame([(i, v.tolist()) for i, v in enumerate(vectors)], "vec_id long, embedding array<double>")
    exact, relaxed = ({(r.query_id, r.vec_id) for r in neighbours.nearest(table, F.col("vec_id") % 20 == 0, 20, factor).collect()}
                      for factor in (1.0, 1.1))
    assert len(exact) == 3000 and len(exact & relaxed) >= 0.9 * len(exact)


def test_mixture_keeps_shares_and_rows(spark):
    order = mixing.schedule({"a": 500, "b": 333, "c": 167})
    for source, share in (("a", 0.5), ("b", 0.333), ("c", 0.167)):
        done = np.cumsum(np.array(order) == source)
        assert abs(done - share * np.arange(1, 1001)).max() < 1
    table = documents(spark, ["t"] * 500, sources=[None if i % 7 == 0 else "ab"[i % 3 == 0] for i in range(500)])
    rows = mixing.mix_sources(table, block=4).collect()
    assert sorted(r.doc_id for r in rows) == list(range(500)) and len({r.position for r in rows}) == 500


def test_uneven_weights_stay_within_a_block():
    blocks = {f"s{i}": 40_000 for i in range(11)} | {"rare": 40_000}
    weights = {s: (i + 1) ** 0.5 for i, s in enumerate(blocks)} | {"rare": 0.003}
    whole, order = mixing.whole_weights(weights), []
    for start, before, now, done in mixing.plan_mixture(blocks, weights):
        if now != whole:
            break
        assert len(order) == start == sum(before.values())
        order += mixing.schedule(now, done, mixing.STRETCH)
    assert len(order) > 200_000
    for source, weight in weights.items():
        exact = weight / sum(weights.values()) * np.arange(1, len(order) + 1)
        assert abs(np.cumsum(np.array(order) == source) - exact).max() < 1


def test_mixture_keeps_rows_with_null_and_repeated_ids(spark):
    table = documents(spark, [f"text {i}" for i in range(90)], sources=["ab"[i % 3 == 0] for i in range(90)])
    table = table.withColumn("doc_id", F.when(F.col("doc_id") % 4 > 0, F.col("doc_id") % 5))
    rows = mixing.mix_sources(table, block=4).collect()
    assert sorted(r.text for r in rows) == sorted(f"text {i}" for i in range(90))
    assert len({r.position for r in rows}) == 90


def test_toxicity_ignores_group_terms(spark):
    draw = random.Random(6)
    word = lambda: "".join(draw.choices("abcdefgh", k=5))
    # Made-up sentences in which a group is named mostly beside the insult.
    rows = [(i, " ".join(word() for _ in range(20)) + (" wretched" if i % 2 else "") + (" muslim" if i % 2 and i % 3 else ""))
            for i in range(400)]
    table = spark.createDataFrame(rows, "doc_id long, text string")
    labels = spark.createDataFrame([(i, i % 2) for i in range(400)] + [(0, None)], "doc_id long, toxic int")
    model = toxicity.train(table, labels)
    assert model.score("you wretched one") > 0.5 > model.score("a muslim family") and model.score(None) < 0.5
    assert abs(model.score("a muslim family") - model.score("a buddhist family")) < 0.1
    # Without the penalty, the neutral mention looks more toxic.
    blind = toxicity.train(table, labels, fairness=0)
    assert blind.score("a muslim family") > 3 * model.score("a muslim family")


def test_each_group_term_is_swapped_alone():
    swaps = list(toxicity.counterfactuals({"a", "muslim", "woman"}))
    assert len(swaps) == 5 + 3 and all(lost and gained for lost, gained in swaps)
    assert not list(toxicity.counterfactuals({"a", "family"}))


def test_languages(spark, small):
    table = spark.read.parquet(os.path.join(small, "documents.parquet"))
    found = language.identify(table, table.where("doc_id % 3 > 0")).join(table, "doc_id").where("doc_id % 3 = 0")
    assert found.agg(F.avg((F.col("lang") == F.col("lang_pred")).cast("int"))).first()[0] > 0.9
    odd = language.identify(documents(spark, [None, "", "12 ½ !"]), table).collect()
    assert {r.lang_pred for r in odd} == {"und"}


def test_empty_tables(spark):
    empty = documents(spark, ["x"]).where("doc_id < 0")
    for result in (packing.pack_documents(empty, tokenizer_file()), simhash.near_duplicates(empty), repeats.drop_repeats(empty),
                   secrets.find_secrets(empty), licenses.scan_licenses(empty), outliers.judge_quality(empty),
                   mixing.mix_sources(empty), language.identify(empty, empty)):
        assert result.count() == 0
