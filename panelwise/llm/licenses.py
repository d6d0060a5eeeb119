"""Licence notices in texts, by an exact set-similarity join with templates.

Texts are cut into overlapping blocks of words. Template words are ordered by
how many documents hold them, rarest first, so a block can hold enough of a
template only if both have a word among their first ones in that order. Blocks
and templates are joined on such a word, and filters on the size of the block
and on the word's place in both rule out most pairs before the words of a pair
are counted. Short phrases must also stand word by word in the block.
"""

from __future__ import annotations

import re
from collections.abc import Sequence
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from panelwise.session import materialize

#: What separates words, which are of ASCII letters and digits and all signs beyond ASCII.
GAPS = r"\x00-\x2F\x3A-\x40\x5B-\x60\x7B-\x7F"
#: The only sign beyond ASCII whose lower case is an ASCII letter, and one to put in its place.
KELVIN, OTHER = "\u212a", "\u0138"


@dataclass(frozen=True)
class Template:
    """A notice to look for; a phrase counts only where its words stand in a row."""

    label: str
    words: str
    phrase: bool = False


PHRASES = (
    Template("gpl", "gnu general public license", phrase=True),
    Template("apache", "apache license", phrase=True),
    Template("cc-by", "cc by", phrase=True),
    Template("mit", "mit license", phrase=True),
)
#: Standard notices of public licences, in the words that their authors ask to use.
NOTICES = (
    Template("agpl", "gnu affero general public license", phrase=True),
    Template("lgpl", "gnu lesser general public license", phrase=True),
    Template("mpl", "mozilla public license", phrase=True),
    Template("bsd", "bsd license", phrase=True),
    Template("cc-by-nc", "cc by nc", phrase=True),
    Template("cc-by-sa", "cc by sa", phrase=True),
    Template("cc-by-nd", "cc by nd", phrase=True),
    Template("cc-by", "this work is licensed under a creative commons attribution international license"),
    Template("mit", "permission is hereby granted free of charge to any person obtaining a copy of this software and "
                    "associated documentation files to deal in the software without restriction"),
    Template("isc", "permission to use copy modify and or distribute this software for any purpose with or without fee "
                    "is hereby granted provided that the above copyright notice and this permission notice appear in all copies"),
    Template("bsd", "redistribution and use in source and binary forms with or without modification are permitted "
                    "provided that the following conditions are met"),
    Template("apache", "unless required by applicable law or agreed to in writing software distributed under the license "
                       "is distributed on an as is basis without warranties or conditions of any kind"),
    Template("gpl", "this program is free software you can redistribute it and or modify it under the terms of the gnu "
                    "general public license as published by the free software foundation"),
    Template("unlicense", "this is free and unencumbered software released into the public domain"),
)


def find_licenses(docs: DataFrame, templates: Sequence[Template] = PHRASES + NOTICES, percent: int = 80,
                  step: int = 64) -> DataFrame:
    """Every template that a text holds: one row per row of ``docs``.

    Returns ``doc_id``, ``n_words`` and ``found``, an array of ``template``
    (its number), ``label``, ``share`` (of its distinct words that the block
    holds) and ``places`` (words before each of its phrases; empty for a
    notice), one entry per template and block. A block begins at every
    ``step``-th word and is longer than that by the longest template, so each
    notice lies in one whole; it is found where at least ``percent`` of its
    distinct words are. A phrase is found only where its words stand in a row,
    each time once.

    Case is ignored for A-Z only. A null text is empty. Repeated rows each have
    the same result. ``templates`` travel with the plan: some hundreds at most.
    """
    texts = docs.select("doc_id", F.coalesce("text", F.lit("")).alias("text"))
    words = F.array_remove(F.split(F.lower(F.replace("text", F.lit(KELVIN), F.lit(OTHER))), f"[{GAPS}]+"), "")
    digest = F.xxhash64("text")

    order = _rarest_first(texts.select(words.alias("words")), sorted({w for t in templates for w in t.words.split()}))
    rank = {word: k + 1 for k, word in enumerate(order)}
    known = _template_table(texts, templates, percent, rank)
    first_words = sorted({order[r - 1] for t in templates for r in _first_ranks(t, percent, rank)})
    longest = max(len(t.words.split()) for t in templates)

    vocabulary = F.array(*map(F.lit, order))
    starts = F.sequence(F.lit(0), F.floor((F.size("words") - 1) / step).cast("int"))
    # Most texts hold none of the first words, which is seen without cutting them into words.
    blocks = (texts.where(F.col("text").rlike(f"(?i)(?<![^{GAPS}])({'|'.join(map(re.escape, first_words))})(?![^{GAPS}])"))
              .select("doc_id", digest.alias("digest"), words.alias("words")).where(F.size("words") > 0)
              .select("doc_id", "digest", "words", F.explode(starts).alias("block"))
              .select("doc_id", "digest", "block", F.slice("words", F.col("block") * step + 1, step + longest - 1).alias("words"))
              .withColumn("ranks", F.array_sort(F.filter(F.transform(
                  F.array_intersect("words", vocabulary), lambda w: F.array_position(vocabulary, w)), lambda r: r > 0))))
    own_left, block_left = F.col("size") - F.col("template_at"), F.size("ranks") - F.col("block_at")
    shared = F.array_intersect("ranks", "template_ranks")
    pairs = (blocks.where(F.size("ranks") > 0).select("*", F.posexplode("ranks").alias("block_at", "rank"))
             .join(F.broadcast(known), "rank")
             .where(F.size("ranks") >= F.col("least"))
             .where(F.least(own_left, block_left) >= F.col("least"))
             .withColumn("shared", shared)
             # Several first words can match; the pair counts at the first word that both have.
             .where((F.size("shared") >= F.col("least")) & (F.col("shared")[0] == F.col("rank"))))
    n = F.size("template_words")
    in_block = F.expr(f"filter(sequence(0, {step - 1}), p -> slice(words, p + 1, size(template_words)) = template_words)")
    found = (pairs.withColumn("places", F.when(F.col("phrase"), F.transform(in_block, lambda p: (p + F.col("block") * step).cast("long")))
                              .otherwise(F.array().cast("array<long>")))
             .where(~F.col("phrase") | (F.size("places") > 0)).where(n > 0)
             .select("doc_id", "digest", "block", F.struct(
                 "template", "label", (F.size("shared") / F.col("size")).alias("share"), "places").alias("one")))
    by_text = materialize(found.distinct().groupBy("doc_id", "digest").agg(F.sort_array(F.collect_list("one")).alias("found")), "licenses")
    sized = texts.select("doc_id", digest.alias("digest"), F.size(words).cast("long").alias("n_words"))
    by_text = by_text.withColumnsRenamed({"doc_id": "_id", "digest": "_digest"})
    return (sized.join(by_text, F.col("doc_id").eqNullSafe(F.col("_id")) & (F.col("digest") == F.col("_digest")), "left")
            .select("doc_id", "n_words", F.coalesce("found", F.array().cast(by_text.schema["found"].dataType)).alias("found")))


def _rarest_first(texts: DataFrame, vocabulary: list[str]) -> list[str]:
    """The words of the templates by the number of texts that have them."""
    held = texts.select(F.explode(F.array_intersect("words", F.array(*map(F.lit, vocabulary)))).alias("word"))
    counts = dict(held.groupBy("word").count().collect())
    return sorted(vocabulary, key=lambda w: (counts.get(w, 0), w))


def _least(template: Template, percent: int) -> int:
    """How many distinct words of a template a block must have."""
    size = len(set(template.words.split()))
    return size if template.phrase else -(-size * percent // 100)


def _first_ranks(template: Template, percent: int, rank: dict[str, int]) -> list[int]:
    """The rarest words of a template, of which every match has one."""
    ranks = sorted(rank[w] for w in set(template.words.split()))
    return ranks[:len(ranks) - _least(template, percent) + 1]


def _template_table(docs: DataFrame, templates: Sequence[Template], percent: int, rank: dict[str, int]) -> DataFrame:
    """A row per template and first word: its rank and its place among the template's words."""
    def row(k: int, t: Template, at: int, first: int) -> Column:
        words = t.words.split()
        ranks = sorted(rank[w] for w in set(words))
        return F.struct(
            F.lit(first).cast("long").alias("rank"), F.lit(at).alias("template_at"), F.lit(k).alias("template"),
            F.lit(t.label).alias("label"), F.lit(t.phrase).alias("phrase"), F.lit(len(ranks)).alias("size"),
            F.lit(_least(t, percent)).alias("least"), F.array(*map(F.lit, words)).alias("template_words"),
            F.array(*[F.lit(r).cast("long") for r in ranks]).alias("template_ranks"))

    rows = [row(k, t, at, first) for k, t in enumerate(templates) for at, first in enumerate(_first_ranks(t, percent, rank))]
    return docs.sparkSession.range(1).select(F.inline(F.array(*rows)))
