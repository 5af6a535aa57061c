"""License statements in documents, by an exact set-similarity join with templates.

A document's words are cut into overlapping blocks.  A block matches a template when it holds
at least a given share of the template's distinct words.  The words of all templates have one
order, rarest in the corpus first, and three filters leave few pairs to compare:

* prefix: a match shares one of the template's first words, so only those are joined;
* length: a block with too few template words can't match;
* position: the words that follow the first shared one must suffice for the rest.

Words that occur in no template cannot count towards a match, so blocks are reduced to
template words before anything else.  All steps are column expressions and one broadcast join.
"""

from __future__ import annotations

import math
from collections.abc import Sequence
from typing import NamedTuple

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F


class Template(NamedTuple):
    """A statement to look for: its words in a row (``phrase``), or most of them in one block."""

    label: str
    text: str
    phrase: bool = False


PHRASES = [
    Template("gpl", "gnu general public license", phrase=True),
    Template("apache", "apache license", phrase=True),
    Template("cc-by", "cc by", phrase=True),
    Template("mit", "mit license", phrase=True),
]

# Opening sentences of the notices that software and text licenses ask authors to include.
NOTICES = [
    Template("apache", "Licensed under the Apache License, Version 2.0 (the License); you may not use this file"
                       " except in compliance with the License"),
    Template("bsd", "Redistribution and use in source and binary forms, with or without modification, are"
                    " permitted provided that the following conditions are met"),
    Template("creative-commons", "This work is licensed under a Creative Commons Attribution 4.0"
                                 " International License"),
    Template("gpl", "This program is free software: you can redistribute it and/or modify it under the terms"
                    " of the GNU General Public License as published by the Free Software Foundation"),
    Template("isc", "Permission to use, copy, modify, and/or distribute this software for any purpose with or"
                    " without fee is hereby granted"),
    Template("mit", "Permission is hereby granted, free of charge, to any person obtaining a copy of this"
                    " software and associated documentation files, to deal in the Software without restriction"),
    Template("mpl", "This Source Code Form is subject to the terms of the Mozilla Public License, v. 2.0"),
]

_UPPER, _LOWER = "ABCDEFGHIJKLMNOPQRSTUVWXYZ", "abcdefghijklmnopqrstuvwxyz"
_BETWEEN_WORDS = r"[\x00-\x2F\x3A-\x60\x7B-\x7F]+"
FOUND = "array<struct<start: int, words: int, label: string, phrase: boolean, share: double>>"


def license_words(text: Column) -> Column:
    """The words of a text: runs of letters, digits and non-ASCII characters, with A-Z in lower case."""
    lowered = F.translate(F.coalesce(text, F.lit("")), _UPPER, _LOWER)
    return F.array_remove(F.split(lowered, _BETWEEN_WORDS), "")


def _texts(words: Sequence[str]) -> Column:
    return F.array(*map(F.lit, words)).cast("array<string>")


def _split_templates(spark, templates: Sequence[Template]) -> list[list[str]]:
    rows = spark.createDataFrame([(i, t.text) for i, t in enumerate(templates)], "i int, text string")
    return [r.words for r in rows.select("i", license_words(F.col("text")).alias("words")).orderBy("i").collect()]


def find_licenses(docs: DataFrame, templates: Sequence[Template] = (*PHRASES, *NOTICES),
                  least: float = 0.8) -> DataFrame:
    """``doc_id``, ``n_words`` and ``found`` for every row of ``docs`` (``doc_id``, ``text``).

    ``found`` lists the matches by position: the template's ``label``, whether it is a ``phrase``,
    the first word (``start``, from 0), how many ``words`` the place has and the ``share`` of the
    template's distinct words in it.  A phrase is reported wherever its words stand in a row.  Any
    other template is reported for each block with at least ``least`` of its distinct words; blocks
    are twice as long as the longest template and overlap by half, so none is cut in two.

    The corpus is read twice, first to count in how many documents each template word occurs.  Only
    the templates and these counts reach the driver.  A null text is empty and has no match; rows that
    repeat an id, or lack one, each keep their own result; other columns are ignored.  Very long texts
    are read whole.  An empty table gives an empty result.
    """
    if not templates or not 0 < least <= 1:
        raise ValueError("templates must not be empty, and least must lie above 0 and at most at 1")
    spark = docs.sparkSession
    split = _split_templates(spark, templates)
    if not all(split):
        raise ValueError("a template has no words")
    vocabulary = sorted({w for words in split for w in words})
    words = docs.select("doc_id", F.monotonically_increasing_id().alias("row"),
                        license_words(F.col("text")).alias("words"))
    counted = (words.select(F.explode(F.array_intersect(_texts(vocabulary), "words")).alias("word"))
               .groupBy("word").count().collect())
    documents_with = {r.word: r["count"] for r in counted}
    rarest_first = sorted(vocabulary, key=lambda w: (documents_with.get(w, 0), w))

    half = max(map(len, split))
    joined, prefixes, fewest = [], set(), len(vocabulary)
    for template, order in zip(templates, split):
        tokens = [w for w in rarest_first if w in set(order)]
        need = len(tokens) if template.phrase else math.ceil(least * len(tokens) - 1e-9)
        fewest = min(fewest, need)
        for place, token in enumerate(tokens[:len(tokens) - need + 1]):
            prefixes.add(token)
            joined.append((token, place, template.label, template.phrase, order, tokens, need))
    # One row per template and prefix word: the size of this table depends on the templates alone.
    wanted = spark.createDataFrame(joined, "token string, place int, label string, phrase boolean,"
                                           " in_order array<string>, tokens array<string>, need int")

    n_words = F.size("words")
    cut = lambda i: F.struct(i.alias("start"), F.slice("words", i + 1, 2 * half).alias("block"))
    blocks = F.when(F.arrays_overlap("words", _texts(sorted(prefixes))),
                    F.transform(F.sequence(F.lit(0), F.greatest(n_words - 1, F.lit(0)), F.lit(half)), cut))
    held = (words.select("doc_id", "row", n_words.alias("n_words"), F.explode_outer(blocks).alias("at"))
            .select("doc_id", "row", "n_words", "at.*")
            .withColumn("held", F.array_intersect(_texts(rarest_first), "block")))
    firsts = F.filter(F.transform("held", lambda w, i: F.struct(w.alias("token"), i.alias("in_block"))),
                      lambda f: f["token"].isin(*prefixes) & (F.size("held") - f["in_block"] >= fewest))
    pairs = (held.select("*", F.explode_outer(firsts).alias("first"))
             .select("doc_id", "row", "n_words", "start", "block", "held", "first.*")
             .join(F.broadcast(wanted), "token", "left"))
    enough = F.least(F.size("tokens") - F.col("place"), F.size("held") - F.col("in_block")) >= F.col("need")
    shared = F.when(enough, F.array_intersect("tokens", "held"))
    # A pair may share several prefix words; it counts at the first of them.
    similar = (F.size("shared") >= F.col("need")) & (F.get("shared", F.lit(0)) == F.col("token"))

    match = lambda start, size: F.struct(
        start.cast("int").alias("start"), size.cast("int").alias("words"), F.col("label"), F.col("phrase"),
        (F.size("shared") / F.size("tokens")).alias("share"))
    length = F.size("in_order")
    # A phrase belongs to the block in whose first half it starts, so that it counts once.
    starts = F.filter(F.sequence(F.lit(0), F.least(F.lit(half), F.size("block")) - 1),
                      lambda i: F.slice("block", i + 1, length) == F.col("in_order"))
    matches = F.when(similar & F.col("phrase"), F.transform(starts, lambda i: match(F.col("start") + i, length))).when(
        similar, F.array(match(F.col("start"), F.size("block"))))
    return (pairs.withColumn("shared", shared)
            .select("doc_id", "row", "n_words", matches.cast(FOUND).alias("matches"))
            .groupBy("row", "doc_id", "n_words").agg(F.collect_list("matches").alias("matches"))
            .select("doc_id", "n_words", F.array_sort(F.flatten("matches")).alias("found")))
