"""Licence notices in text, by Dice coefficient over word pairs.

A notice may stand anywhere in a text: on a line of its own, inside a longer
one, or wrapped over several.  Texts are normalised to words, and stretches of
them are compared with templates by the pairs of neighbouring words they share.
The best stretch begins and ends with a pair of its template, and one with too
few of them cannot reach the wanted coefficient, so few are ever compared.
"""

from __future__ import annotations

import math
from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from tabulus.functions.columns import ref
from tabulus.llm.expressions import bind

#: SPDX name and wording of common notices; "proprietary" has no SPDX name.
TEMPLATES = [
    ("AGPL-3.0", "This work is licensed under the GNU Affero General Public License, version 3."),
    ("Apache-2.0", "Licensed under the Apache License, Version 2.0."),
    (
        "Apache-2.0",
        "Licensed under the Apache License, Version 2.0 (the License); you may not use this file except in compliance with the License.",
    ),
    (
        "BSD-3-Clause",
        "Redistribution and use in source and binary forms, with or without modification, are permitted provided that the following"
        " conditions are met:",
    ),
    ("CC-BY-4.0", "Licensed under CC BY 4.0."),
    ("CC-BY-4.0", "This work is licensed under a Creative Commons Attribution 4.0 International License."),
    ("CC-BY-NC-4.0", "Licensed under CC BY-NC 4.0."),
    ("CC-BY-SA-4.0", "Licensed under CC BY-SA 4.0."),
    ("GPL-2.0", "This work is licensed under the GNU General Public License, version 2."),
    ("GPL-3.0", "This work is licensed under the GNU General Public License, version 3."),
    ("LGPL-3.0", "This work is licensed under the GNU Lesser General Public License, version 3."),
    ("MIT", "Released under the MIT License."),
    ("MIT", "Licensed under the MIT License."),
    (
        "MIT",
        "Permission is hereby granted, free of charge, to any person obtaining a copy of this software and associated documentation files,"
        " to deal in the Software without restriction.",
    ),
    ("MPL-2.0", "This Source Code Form is subject to the terms of the Mozilla Public License, v. 2.0."),
    ("Unlicense", "This is free and unencumbered software released into the public domain."),
    ("proprietary", "All rights reserved."),
]


NOT_WORD = r"[^\p{L}\p{N}]+"


def split_words(text: Column) -> Column:
    """Words of a text, lower-cased, letters and digits only."""
    return F.split(F.trim(F.regexp_replace(F.lower(text), NOT_WORD, " ")), " ")


def word_pairs(words: Column) -> Column:
    """Hashes of neighbouring words, in order."""
    following = F.slice(words, 2, F.greatest(F.size(words), F.lit(1)))
    pairs = F.zip_with(words, following, lambda a, b: F.when(b.isNotNull(), F.xxhash64(a, b)))
    return F.filter(pairs, lambda p: p.isNotNull())


def template_pairs(spark: SparkSession, templates: Sequence[tuple[str, str]], least: float) -> tuple[Column, list[int]]:
    """Templates as constants, so no row works them out again, and all their pairs.

    Each is a ``struct<license, pairs, fewest, longest>``: a stretch with less
    than ``fewest`` of the pairs, or more than ``longest`` pairs in all, does
    not reach ``least``.
    """
    made = spark.range(1).select(F.array(*[word_pairs(split_words(F.lit(text))) for _, text in templates])).first()[0]
    out = []
    for (name, _), pairs in zip(templates, made):
        own = sorted(set(pairs))
        if own:
            fewest = max(1, math.ceil(least * len(own) / (2 - least) - 1e-9))
            longest = math.floor((2 - least) / least * len(own) + 1e-9) + len(pairs) - len(own)
            parts = {"license": name, "pairs": own, "fewest": fewest, "longest": longest}
            out.append(F.struct(*[F.lit(value).alias(part) for part, value in parts.items()]))
    return F.array(*out), sorted({p for pairs in made for p in pairs})


def stretches(words: Column, spots: Column, template: Column, least: float) -> Column:
    """Best stretch from each pair of a template, if it reaches ``least``.

    ``spots`` are the places and hashes of the text's pairs that any template
    has.  A stretch is a ``struct<dice, shared, license, start, end>`` that
    runs from word ``start`` to before word ``end``.
    """
    fewest, longest = template["fewest"], template["longest"]

    def best_from(own, first):
        start = F.get(own, first)["at"]

        def stretch(last):
            end = F.get(own, last)["at"] + 2
            size = F.size(F.array_distinct(word_pairs(F.slice(words, start + 1, end - start))))
            shared = F.size(F.array_distinct(F.slice(own, first + 1, last - first + 1)["pair"]))
            dice = 2.0 * shared / (size + F.size(template["pairs"]))
            return F.struct(
                dice.alias("dice"), shared.alias("shared"), template["license"].alias("license"), start.alias("start"), end.alias("end")
            )

        lasts = F.sequence(first + fewest - 1, F.least(F.size(own), first + longest) - 1)
        near = F.filter(lasts, lambda last: F.get(own, last)["at"] - start < longest)
        return F.array_max(F.filter(F.transform(near, stretch), lambda s: s["dice"] >= least))

    def from_each(own):
        firsts = F.filter(
            F.transform(own, lambda _, k: k), lambda k: F.get(own, k + fewest - 1)["at"] - F.get(own, k)["at"] < longest
        )
        return F.filter(F.transform(firsts, lambda first: best_from(own, first)), lambda s: s.isNotNull())

    return bind(F.filter(spots, lambda s: F.array_contains(template["pairs"], s["pair"])), from_each)


def without_overlap(found: Column) -> Column:
    """The closest stretches first, each only if it shares no word with a closer one."""

    def add(kept, s):
        taken = F.exists(kept, lambda k: (k["start"] < s["end"]) & (s["start"] < k["end"]))
        return F.when(taken, kept).otherwise(F.concat(kept, F.array(s)))

    return F.aggregate(F.sort_array(found, asc=False), F.filter(found, lambda _: F.lit(False)), add)


def word_lines(text: Column) -> Column:
    """The line of each word, counted from 0."""
    lines = F.split(F.lower(text), "\n", -1)
    return F.flatten(F.transform(lines, lambda line, k: F.array_repeat(k, F.regexp_count(line, F.lit(r"[\p{L}\p{N}]+")))))


def find_licenses(
    df: DataFrame,
    id_col: str = "doc_id",
    text_col: str = "text",
    templates: Sequence[tuple[str, str]] = tuple(TEMPLATES),
    least: float = 0.8,
) -> DataFrame:
    """``(id_col, line, license, dice)`` of each notice, lines counted from 0.

    ``line`` is where the notice begins; a line may hold several.  Where
    templates match the same words the closest counts, then the one that shares
    more pairs, then the later name.  NULL, empty and one-word texts match
    nothing; repeated rows give repeated results.
    """
    known, pairs = template_pairs(df.sparkSession, templates, least)
    text = ref(text_col)

    def notices(words):
        def spot(word, k):
            pair = F.xxhash64(word, F.get(words, k + 1))
            return F.when(pair.isin(pairs), F.struct(k.alias("at"), pair.alias("pair")))

        spots = F.filter(F.transform(words, spot), lambda s: s.isNotNull())
        return bind(spots, lambda spots: without_overlap(F.flatten(F.transform(known, lambda t: stretches(words, spots, t, least)))))

    def placed(found):
        def rows(lines):
            return F.transform(found, lambda s: F.struct(F.get(lines, s["start"]).alias("line"), s["license"].alias("license"), s["dice"].alias("dice")))

        return F.when(F.size(found) > 0, bind(word_lines(text), rows))

    found = bind(bind(split_words(text), notices), placed)
    rows = df.select(ref(id_col).alias(id_col), F.explode(found).alias("found"))
    return rows.select(id_col, "found.line", "found.license", "found.dice")


def document_licenses(spark: SparkSession, source_dir: str) -> DataFrame:
    """Licence notices in every document."""
    return find_licenses(spark.read.parquet(f"{source_dir}/documents.parquet"))
