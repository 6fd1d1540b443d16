"""License notices in texts: fixed phrases, and notices close to the wording of known ones.

Texts are cut into overlapping blocks of words, and an exact set-similarity
join finds every block that holds most of a template's words. Words are ordered
from the rarest in the corpus to the most common. Two sets that share enough
words also share one among their first few in that order, so only the templates
listed under a block's first words are compared with it; the number of words in
a block, and the places of the shared word, rule out most of the rest.
"""

from __future__ import annotations

import math
import re
import string
from collections.abc import Mapping, Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

# What separates words, once A-Z are lower-cased: every ASCII sign but digits and letters.
SEPARATORS = r"[\x00-\x2F\x3A-\x60\x7B-\x7F]+"

# Phrases that name a license, with its label.
PHRASES = {
    "gnu general public license": "gpl",
    "apache license": "apache",
    "cc by": "cc-by",
    "mit license": "mit",
}

# Notices by which texts are put under a license, with its label.
TEMPLATES = (
    ("gpl", "This program is free software: you can redistribute it and/or modify it under the terms of the GNU "
            "General Public License as published by the Free Software Foundation"),
    ("apache", "you may not use this file except in compliance with the License. You may obtain a copy of the "
               "License at http://www.apache.org/licenses/LICENSE-2.0"),
    ("cc-by", "This work is licensed under a Creative Commons Attribution 4.0 International License"),
    ("mit", "Permission is hereby granted, free of charge, to any person obtaining a copy of this software and "
            "associated documentation files, to deal in the Software without restriction"),
    ("bsd", "Redistribution and use in source and binary forms, with or without modification, are permitted "
            "provided that the following conditions are met"),
    ("isc", "Permission to use, copy, modify, and/or distribute this software for any purpose with or without fee "
            "is hereby granted"),
    ("mpl", "This Source Code Form is subject to the terms of the Mozilla Public License, v. 2.0."),
    ("unlicense", "This is free and unencumbered software released into the public domain."),
)


def words_of(text: str) -> list[str]:
    """The words of a text as the join sees them."""
    lowered = text.translate(str.maketrans(string.ascii_uppercase, string.ascii_lowercase))
    return [word for word in re.split(SEPARATORS, lowered) if word]


def _words(text: str) -> Column:
    lowered = F.translate(F.coalesce(text, F.lit("")), string.ascii_uppercase, string.ascii_lowercase)
    return F.array_remove(F.split(lowered, SEPARATORS), "")


def _listed(values: Sequence[str]) -> Column:
    return F.array(*[F.lit(value) for value in values]).cast("array<string>")


def _phrase_places(words: Column, phrases: Mapping[str, str]) -> Column:
    """Word number and label of every place where a phrase's words stand in a row."""
    split = {phrase: phrase.split() for phrase in phrases}

    def places(phrase: str) -> Column:
        first, *rest = split[phrase]

        def start(word: Column, i: Column) -> Column:
            fits = word == first
            for step, value in enumerate(rest, 1):
                fits = fits & (F.get(words, i + step) == value)
            return F.when(fits, F.struct(i.cast("long").alias("start"), F.lit(phrases[phrase]).alias("label")))

        return F.filter(F.transform(words, start), lambda place: place.isNotNull())

    none = F.array().cast("array<struct<start:bigint,label:string>>")
    found = F.array_sort(F.concat(none, *[places(phrase) for phrase in phrases]))
    return F.when(F.arrays_overlap(words, _listed([w[0] for w in split.values()])), found).otherwise(none)


def _rarest_first(words: DataFrame, vocabulary: list[str]) -> list[str]:
    """The templates' words, those in the fewest texts first; one count per word reaches the driver."""
    known = F.explode(F.array_intersect(_listed(vocabulary), "words")).alias("word")
    counts = {row["word"]: row["count"] for row in words.select(known).groupBy("word").count().collect()}
    return sorted(vocabulary, key=lambda word: (counts.get(word, 0), word))


def find_licenses(docs: DataFrame, phrases: Mapping[str, str] = PHRASES,
                  templates: Sequence[tuple[str, str]] = TEMPLATES, containment: float = 0.8) -> DataFrame:
    """Find the phrases and the notices of every whole text.

    ``docs`` needs ``doc_id`` and ``text``; other columns are ignored. Returns per
    row of it ``doc_id``, ``n_words``, ``phrases`` (``start``, the number of the first
    word from 0, and ``label``) and ``notices``, every block that holds at least the
    share ``containment`` of a template's different words (``start``, ``label`` and
    ``share``). Blocks are twice as long as the longest template and start every half
    block, so a notice is never cut in all of them.

    A null text counts as empty and has no words. Repeated rows get equal
    answers, and an empty table gives no rows.
    """
    wordings = [(label, words_of(text)) for label, text in templates]
    stride = max((len(words) for _, words in wordings), default=1)
    texts = docs.select(F.monotonically_increasing_id().alias("row"), "doc_id", _words("text").alias("words"))
    order = _rarest_first(texts, sorted({word for _, words in wordings for word in words}))
    rank = {word: i for i, word in enumerate(order)}

    index, leading, fewest = [], set(), len(order)
    for label, words in wordings:
        tokens = sorted(set(words), key=rank.__getitem__)
        needed = math.ceil(containment * len(tokens) - 1e-9)
        fewest = min(fewest, needed)
        leading.update(tokens[:len(tokens) - needed + 1])
        index += [F.struct(F.lit(token).alias("first"), F.lit(place).alias("place"), F.lit(needed).alias("needed"),
                           F.lit(label).alias("label"), _listed(tokens).alias("template"))
                  for place, token in enumerate(tokens[:len(tokens) - needed + 1])]
    first_words = docs.sparkSession.range(1).select(F.inline(F.array(*index)))

    def block(at: Column) -> Column:
        held = F.array_intersect(_listed(order), F.slice("words", at + 1, 2 * stride))
        return F.struct(at.cast("long").alias("start"), held.alias("held"))

    n_words = F.size("words")
    blocks = F.when(F.arrays_overlap("words", _listed(sorted(leading))), F.filter(
        F.transform(F.sequence(F.lit(0), n_words - 1, F.lit(stride)), block), lambda b: F.size(b["held"]) >= fewest))
    held = texts.select(
        "row", "doc_id", n_words.cast("long").alias("n_words"),
        _phrase_places(F.col("words"), phrases).alias("phrases"), F.explode_outer(blocks).alias("block"))
    tokens = F.slice("block.held", 1, F.size("block.held") - fewest + 1)
    probes = held.select("*", F.posexplode_outer(tokens).alias("at", "token"))

    size, shared = F.size("block.held"), F.array_intersect("block.held", "template")
    within_reach = (size >= F.col("needed")) & (
        F.least(size - F.col("at"), F.size("template") - F.col("place")) >= F.col("needed"))
    met = probes.join(F.broadcast(first_words), (
        F.col("token") == F.col("first")) & within_reach & (F.get(shared, F.lit(0)) == F.col("token"))
        & (F.size(shared) >= F.col("needed")), "left")
    notice = F.when(F.col("label").isNotNull(), F.struct(
        F.col("block.start").alias("start"), "label", (F.size(shared) / F.size("template")).alias("share")))
    return met.groupBy("row", "doc_id", "n_words", "phrases").agg(
        F.array_sort(F.collect_list(notice)).alias("notices")).drop("row")
