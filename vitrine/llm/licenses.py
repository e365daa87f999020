"""License notices in texts, found by an exact set-similarity join of text blocks with notice templates.

A template is a short notice; its token set is compared with blocks of as many consecutive words.  A block matches when
it holds at least ``threshold`` of the template's tokens, all words that tell the license from its relatives, and none of
those that would make it another one.  Tokens are ordered by how often the corpus uses them, so a matching block must
hold one of a template's few rarest tokens (prefix filter).  Only the surroundings of those words are looked at.  Blocks
with too few known tokens are dropped (length filter), and so are those where the shared token's places in both ordered
token lists leave too few others to share (positional filter), before the overlap is counted.
"""

from __future__ import annotations

import math
from collections.abc import Sequence
from typing import NamedTuple

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from vitrine.llm.common import materialized, read_table

#: After lower-casing A-Z: a run of 0-9, a-z and anything outside ASCII.
WORD = r"[^\x00-\x2F\x3A-\x60\x7B-\x7F]+"
UPPER, LOWER = "ABCDEFGHIJKLMNOPQRSTUVWXYZ", "abcdefghijklmnopqrstuvwxyz"

#: Exact phrases and the label each stands for.
PHRASES = {"under the mit license": "mit", "apache license version 2": "apache-2", "cc by nc": "cc-by-nc"}


class Notice(NamedTuple):
    """A notice in normalised text, its label, words it cannot do without, and words that make it another license's."""

    text: str
    label: str
    needs: str = ""
    without: str = ""


CC_VARIANTS = "nc sa nd noncommercial sharealike noderivatives noderivs"
CREATIVE_COMMONS = "this work is licensed under a creative commons attribution {} 4 0 international license"

#: Notices looked for by token containment.
NOTICES = [
    Notice("released under the mit license", "mit", "mit license"),
    Notice("permission is hereby granted free of charge to any person obtaining a copy of this software", "mit"),
    Notice("licensed under the apache license version 2 0", "apache-2", "apache 2"),
    Notice("licensed under cc by 4 0", "cc-by", "cc by", CC_VARIANTS),
    Notice("licensed under cc by nc 4 0", "cc-by-nc", "cc by nc", "sa nd"),
    Notice("licensed under cc by sa 4 0", "cc-by-sa", "cc by sa", "nc"),
    Notice("licensed under cc by nd 4 0", "cc-by-nd", "cc by nd", "nc"),
    Notice("licensed under cc by nc sa 4 0", "cc-by-nc-sa", "cc by nc sa"),
    Notice("licensed under cc by nc nd 4 0", "cc-by-nc-nd", "cc by nc nd"),
    Notice(CREATIVE_COMMONS.format("").replace("  ", " "), "cc-by", "commons attribution", CC_VARIANTS),
    Notice(CREATIVE_COMMONS.format("noncommercial"), "cc-by-nc", "commons noncommercial", "sharealike noderivatives"),
    Notice(CREATIVE_COMMONS.format("sharealike"), "cc-by-sa", "commons sharealike", "noncommercial"),
    Notice(CREATIVE_COMMONS.format("noderivatives"), "cc-by-nd", "commons noderivatives", "noncommercial"),
    Notice(CREATIVE_COMMONS.format("noncommercial sharealike"), "cc-by-nc-sa", "commons noncommercial sharealike"),
    Notice(CREATIVE_COMMONS.format("noncommercial noderivatives"), "cc-by-nc-nd", "commons noncommercial noderivatives"),
    Notice("this work is licensed under the gnu general public license version 3", "gpl", "gnu general public", "lesser affero"),
    Notice("you can redistribute it and or modify it under the terms of the gnu general public license", "gpl",
           "gnu general public", "lesser affero"),
    Notice("you can redistribute it and or modify it under the terms of the gnu lesser general public license", "lgpl", "gnu lesser"),
    Notice("you can redistribute it and or modify it under the terms of the gnu affero general public license", "agpl", "gnu affero"),
    Notice("redistribution and use in source and binary forms with or without modification are permitted", "bsd",
           "redistribution source binary permitted", "not"),
    Notice("this source code form is subject to the terms of the mozilla public license v 2 0", "mpl-2", "mozilla 2"),
    Notice("all rights reserved", "all-rights-reserved"),
]

#: Long texts are searched in stretches of this many words.
STRETCH = 1000


def words_of(text: Column) -> Column:
    """The words of a text; none for null."""
    return F.regexp_extract_all(F.translate(F.coalesce(text, F.lit("")), UPPER, LOWER), F.lit(f"({WORD})"), F.lit(0))


def _prefix_table(docs: DataFrame, templates: list[tuple[Notice, bool]], threshold: float) -> tuple[list[dict], list[str]]:
    """Each template's prefix tokens, and all tokens from rare to frequent, by their counts over all of ``docs``.

    The result is bounded by the templates' tokens, which are a parameter.
    """
    vocabulary = sorted({w for notice, _ in templates for w in notice.text.split()})
    counts = {r["word"]: r["count"] for r in docs.select(F.explode(words_of(F.col("text"))).alias("word"))
              .where(F.col("word").isin(vocabulary)).groupBy("word").count().collect()}
    order = {w: i for i, w in enumerate(sorted(vocabulary, key=lambda w: (counts.get(w, 0), w)))}
    table = []
    for notice, exact in templates:
        words = notice.text.split()
        tokens = sorted(set(words), key=order.__getitem__)
        # An exact phrase needs all its tokens, so its rarest one is enough to find every place.
        needed = len(tokens) if exact else math.ceil(threshold * len(tokens) - 1e-9)
        for i, token in enumerate(tokens[: len(tokens) - needed + 1]):
            offsets = [k for k, w in enumerate(words) if w == token] if exact else [0]
            table += [{"token": token, "place": i, "label": notice.label, "exact": exact, "words": words, "tokens": tokens,
                       "needs": notice.needs.split(), "without": notice.without.split(), "needed": needed, "offset": k}
                      for k in offsets]
    return table, [w for w, _ in sorted(order.items(), key=lambda x: x[1])]


def most_shared(place: Column, size: Column, other_place: Column, other_size: Column) -> Column:
    """The most tokens two lists in the same order can share if one shared token stands at these places, from 0."""
    return F.least(place, other_place) + F.least(size - place, other_size - other_place)


def license_matches(docs: DataFrame, phrases: dict[str, str] | None = None, notices: Sequence[Notice] | None = None,
                    threshold: float = 0.8) -> tuple[DataFrame, DataFrame]:
    """``(texts, matches)``: every text with its number of words, and every match in it.

    ``texts``: ``row, doc_id, n_words``, one row per row of ``docs``, repeated rows included.  ``matches``: ``row,
    label, exact, start, containment``.  An exact match starts at word ``start``; for the others, ``start`` is the
    rare word around which the block was found.  Null and empty texts have no words and no match.  ``phrases`` maps
    normalised text (lower case, words joined by a space) to a label.
    """
    phrases, notices = PHRASES if phrases is None else phrases, NOTICES if notices is None else notices
    templates = [(Notice(t, v), True) for t, v in phrases.items()] + [(n, False) for n in notices]
    table, ordered = _prefix_table(docs, templates, threshold)
    reach = max([len(t["words"]) for t in table], default=1) - 1
    tokens = sorted({t["token"] for t in table})
    # Stretches overlap by what a template can reach; those without a rare word of their own are left out.
    begin = lambda i: F.greatest(i - reach, F.lit(0))
    own = lambda s: F.slice(s["words"], (s["at"] - s["first"] + 1).cast("int"), STRETCH)
    stretches = F.transform(F.sequence(F.lit(0), F.greatest(F.size("words") - 1, F.lit(0)), F.lit(STRETCH)), lambda i: F.struct(
        i.alias("at"), begin(i).alias("first"), F.slice("words", begin(i) + 1, i - begin(i) + STRETCH + reach).alias("words")))
    found = materialized(
        docs.select("doc_id", words_of(F.col("text")).alias("words"))
        .select(F.monotonically_increasing_id().alias("row"), "doc_id", F.size("words").cast("long").alias("n_words"),
                F.filter(stretches, lambda s: F.arrays_overlap(own(s), F.array(*map(F.lit, tokens)))).alias("stretches")))
    prefixes = F.broadcast(docs.sparkSession.createDataFrame(
        table, "token string, place int, label string, exact boolean, words array<string>, tokens array<string>, "
               "needs array<string>, without array<string>, needed int, offset int"))
    # Around each rare word: up to `reach` words on either side, enough for any template that holds it.
    parts = found.select("row", F.explode("stretches").alias("s")).select("row", "s")
    place = lambda i: F.col("s.at") - F.col("s.first") + i
    spots = (parts.select("row", F.explode(F.filter(F.transform(own(F.col("s")), lambda w, i: F.when(w.isin(tokens), F.struct(
        w.alias("token"), (F.col("s.at") + i).alias("at"), (F.col("s.first") + begin(place(i))).alias("first"),
        F.slice("s.words", begin(place(i)) + 1, 2 * reach + 1).alias("near")))), lambda x: x.isNotNull())).alias("a"))
        .select("row", "a.*"))
    pairs = spots.join(prefixes, "token")
    start = F.col("at") - F.col("offset")
    exact = (pairs.where("exact").where(start >= F.col("first"))
             .where(F.slice("near", (start - F.col("first") + 1).cast("int"), F.size("words")) == F.col("words"))
             .select("row", "label", "exact", start.alias("start"), F.lit(1.0).alias("containment")))
    # Blocks are as long as the template and hold the rare word; each start is one block.
    length, here = F.size("words"), F.col("at") - F.col("first")
    starts = F.sequence(F.greatest(here - length + 1, F.lit(0)), here)
    known = F.array_intersect(F.array(*map(F.lit, ordered)), "block")  # in the common order
    overlap = F.size(F.array_intersect("known", "tokens"))
    near = (pairs.where(~F.col("exact"))
            .where(F.size(F.array_intersect("near", "tokens")) >= F.col("needed"))
            .withColumn("from", F.explode(starts)).withColumn("block", F.slice("near", (F.col("from") + 1).cast("int"), length))
            .withColumn("known", known).where(F.size("known") >= F.col("needed"))
            .where(most_shared(F.col("place"), F.size("tokens"), (F.array_position("known", F.col("token")) - 1).cast("int"),
                               F.size("known")) >= F.col("needed"))
            .withColumn("containment", overlap / F.size("tokens")).where(overlap >= F.col("needed"))
            .where((F.size(F.array_except("needs", "block")) == 0) & ~F.arrays_overlap("without", "block"))
            .select("row", "label", "exact", F.col("at").alias("start"), "containment"))
    return found.select("row", "doc_id", "n_words"), exact.unionByName(near)


def license_labels(spark: SparkSession, data_dir: str) -> DataFrame:
    """License phrases and notices of every document: places of the phrases, labels of both, best containment."""
    texts, matches = license_matches(read_table(spark, data_dir, "documents"))
    joined = lambda c: F.array_join(F.array_sort(F.collect_set(c)), ",")
    phrase = F.when(F.col("exact"), F.col("start"))
    # A row's matches meet in one group of bounded state: counts, extremes and a set of few labels.
    found = matches.groupBy("row").agg(
        F.count(phrase).alias("n_base"), F.min(phrase).cast("long").alias("first_word"),
        F.max(phrase).cast("long").alias("last_word"), joined(F.when(F.col("exact"), F.col("label"))).alias("base_labels"),
        joined("label").alias("labels"), F.max("containment").alias("score"))
    return texts.join(found, "row", "left").select(
        "doc_id", "n_words", F.coalesce("n_base", F.lit(0)).cast("long").alias("n_base"), "first_word", "last_word",
        *(F.coalesce(c, F.lit("")).alias(c) for c in ("base_labels", "labels")),
        F.coalesce("score", F.lit(0.0)).alias("score"))
