"""License notices in text, by phrases and by set similarity with known notices.

A text matches a notice if some stretch of as many words as the notice has
contains a given share of its distinct words. Notices that differ from those of other
licenses by little more than a name must also have that name there. Each text is cut into overlapping windows, whatever its line
ends, so that every such stretch lies whole in one of them, and the windows are
joined with a table of notices. Words are put in one global order, rarest first.
Then a match needs a common word among the first few of both sides (prefix
filter), enough words on both sides (length filter), and enough words left after
that common one (positional filter). Only in pairs that pass are all stretches
compared, so no match is lost. Everything runs as DataFrame functions inside the JVM.
"""

from __future__ import annotations

import math
import re

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from orderlens.llm.corpus import written

#: Phrases that name a license wherever their words stand in a row.
PHRASES = (("cc by", "cc-by"), ("general public license", "gpl"), ("all rights reserved", "reserved"))

#: Opening or characteristic sentences of common license notices. Where other licenses use nearly the same
#: sentence, the third field has the words of the license's name, which no match may lack.
NOTICES = (
    ("apache", "Licensed under the Apache License, Version 2.0", "apache"),
    ("mit", "Released under the MIT License", "mit"),
    ("mit", "Permission is hereby granted, free of charge, to any person obtaining a copy of this software",
     ""),
    ("bsd", "Redistribution and use in source and binary forms, with or without modification, are permitted",
     ""),
    ("gpl", "This program is free software: you can redistribute it and/or modify it under the terms of the GNU "
            "General Public License as published by the Free Software Foundation", "gnu"),
    ("lgpl", "This library is free software; you can redistribute it and/or modify it under the terms of the GNU "
             "Lesser General Public License", "lesser"),
    ("mpl", "This Source Code Form is subject to the terms of the Mozilla Public License, v. 2.0", "mozilla"),
    ("isc", "Permission to use, copy, modify, and/or distribute this software for any purpose with or without fee "
            "is hereby granted", ""),
    ("unlicense", "This is free and unencumbered software released into the public domain", ""),
    ("creative-commons", "This work is licensed under a Creative Commons Attribution 4.0 International License",
     "commons"),
    ("cc0", "To the extent possible under law, the author has waived all copyright and related or neighboring rights",
     ""),
)

#: Everything but words.
NO_WORD = r"[\x00-\x2F\x3A-\x60\x7B-\x7F]+"


def _notice_words(text: str) -> list[str]:
    return re.sub(NO_WORD, " ", text.lower()).split()


def _words_array(words: list[str]) -> Column:
    return F.array(*map(F.lit, words)) if words else F.array().cast("array<string>")


def _least_common(words: list[str], containment: float) -> int:
    """How many of a notice's distinct words a match has."""
    return math.ceil(containment * len(set(words)) - 1e-9)


def _signal_words(notices: tuple[tuple[str, str, str], ...], containment: float) -> list[str]:
    """Words of which every match of any notice has at least one.

    These are a notice's required words or, where it has none, one more of its words than a
    match may lack. The longest are taken, as they are rare in other text.
    """
    found = set()
    for _, text, names in notices:
        words = sorted(set(_notice_words(text)), key=lambda w: (-len(w), w))
        found |= set(names.split() or words[: len(words) - _least_common(words, containment) + 1])
    return sorted(found)


def phrase_places(words: Column, phrases: tuple[tuple[str, str], ...]) -> Column:
    """Indexes of ``words``, an array, at which any of the phrases begins, one per phrase and place."""
    longest = max(len(phrase.split()) for phrase, _ in phrases)
    # Each word beside those that follow it, so that no test looks up words by index.
    rows = F.arrays_zip(*[F.slice(words, k + 1, F.size(words)) for k in range(longest)])

    def places(phrase: str) -> Column:
        parts = phrase.split()

        def place(row: Column, i: Column) -> Column:
            same = row["0"] == parts[0]
            for k, part in enumerate(parts[1:], 1):
                same = same & (row[str(k)] == part)
            return F.when(same, i)
        return F.array_compact(F.transform(rows, place))

    return F.concat(*[places(phrase) for phrase, _ in phrases])


def scan_licenses(documents: DataFrame, notices: tuple[tuple[str, str, str], ...] = NOTICES,
                  phrases: tuple[tuple[str, str], ...] = PHRASES, containment: float = 0.8) -> DataFrame:
    """Licenses that each document's whole text names.

    Columns: doc_id, n_words, n_base (places of phrases), first_word and last_word
    (smallest and largest such place, else null), base_labels (of phrases), labels
    (also of notices), both distinct, sorted and comma-joined, and score: the
    largest share of a matching notice that one stretch contains, 1 where a phrase
    stands, else 0. Null and empty texts have no words. Each row is judged alone,
    also where ids are null or repeated.
    """
    longest = max((len(_notice_words(text)) for _, text, _ in notices), default=1)
    telling = _words_array(_signal_words(notices, containment))

    # Beyond A-Z, lower() only changes letters that no phrase or notice has.
    lower = F.lower(F.coalesce("text", F.lit("")))
    text = documents.select("doc_id", F.trim(F.regexp_replace(lower, NO_WORD, " ")).alias("text"))
    text = text.select("doc_id", F.concat(F.lit(" "), "text", F.lit(" ")).alias("text"), F.split("text", " ").alias("words"))
    # A window has twice the words of the longest notice, and the next one begins at its middle.
    windows = F.filter(
        F.transform(F.sequence(F.lit(1), F.size("words"), F.lit(longest)), lambda at: F.slice("words", at, 2 * longest)),
        lambda window: F.arrays_overlap(window, telling))
    named = [F.contains("text", F.lit(f" {phrase} ")) for phrase, _ in phrases]
    any_named = F.array_contains(F.array(*named), True)
    scanned = text.select(
        F.monotonically_increasing_id().alias("row_key"), "doc_id",
        F.when(F.arrays_overlap("words", telling), windows).alias("windows"),
        F.when(F.col("text") == "  ", 0).otherwise(F.length("text") - F.length(F.replace("text", F.lit(" "))) - 1)
        .cast("long").alias("n_words"),
        F.when(any_named, phrase_places(F.col("words"), phrases)).alias("places"),
        F.array_compact(F.array(*[F.when(here, label) for here, (_, label) in zip(named, phrases)])).alias("base"))
    scanned = written(scanned, "license-windows")

    found = _matching_windows(scanned, notices, containment).groupBy("row_key").agg(
        F.collect_set("label").alias("similar"), F.max("share").alias("share"))
    joined = scanned.drop("windows").join(found, "row_key", "left")
    listed = lambda labels: F.array_join(F.array_sort(F.array_distinct(labels)), ",")
    return joined.select(
        "doc_id", "n_words", F.coalesce(F.size("places"), F.lit(0)).cast("long").alias("n_base"),
        F.array_min("places").cast("long").alias("first_word"), F.array_max("places").cast("long").alias("last_word"),
        listed(F.col("base")).alias("base_labels"),
        listed(F.concat("base", F.coalesce("similar", F.array().cast("array<string>")))).alias("labels"),
        F.when(F.size("base") > 0, 1.0).otherwise(F.coalesce("share", F.lit(0.0))).alias("score"))


def _matching_windows(scanned: DataFrame, notices: tuple[tuple[str, str, str], ...], containment: float) -> DataFrame:
    """row_key, label and share of the notice, for each window with a stretch that matches a notice.

    Only words of notices can match, so the word counts are a table of bounded size.
    """
    vocabulary = sorted({w for _, text, _ in notices for w in _notice_words(text)})
    windows = scanned.select("row_key", F.explode("windows").alias("words"))
    known = windows.select(F.explode(F.array_intersect(_words_array(vocabulary), "words")).alias("word"))
    counts = {r["word"]: r["count"] for r in known.groupBy("word").count().collect()}
    rarest_first = sorted(vocabulary, key=lambda w: (counts.get(w, 0), w))
    order = {w: i for i, w in enumerate(rarest_first)}
    prefixes = []
    for label, text, names in notices:
        words = _notice_words(text)
        ordered = sorted(set(words), key=order.get)
        least = _least_common(words, containment)
        prefixes += [(w, label, ordered, names.split(), len(words), i, least)
                     for i, w in enumerate(ordered[: len(ordered) - least + 1])]
    table = scanned.sparkSession.createDataFrame(
        prefixes, "word string, label string, notice array<string>, names array<string>, stretch int, at int, least int")

    # array_intersect keeps the order of its first argument.
    ordered = windows.select("row_key", "words", F.array_intersect(_words_array(rarest_first), "words").alias("window"))
    begun = ordered.select("row_key", "words", "window", F.posexplode("window").alias("pos", "word"))
    left = F.size("window") - F.col("pos")
    lacks_none = lambda words: F.size(F.array_except("names", words)) == 0
    pairs = begun.join(F.broadcast(table), "word").where(
        (left >= F.col("least")) & (F.size("notice") - F.col("at") >= F.col("least")) & lacks_none(F.col("window"))
        & (F.size(F.array_intersect("window", "notice")) >= F.col("least")))
    # A pair may share several of its first words; one row of it is enough.
    pairs = pairs.where(F.col("word") == F.element_at(F.array_intersect("window", "notice"), 1))

    def common(at: Column) -> Column:
        stretch = F.slice("words", at, F.col("stretch"))
        return F.when(lacks_none(stretch), F.size(F.array_intersect("notice", stretch)))
    most = F.array_max(F.transform(F.sequence(F.lit(1), F.size("words")), common))
    return pairs.select("row_key", "label", "least", most.alias("most"), F.size("notice").alias("size")).where(
        F.col("most") >= F.col("least")).select("row_key", "label", (F.col("most") / F.col("size")).alias("share"))
