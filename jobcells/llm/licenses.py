"""Licence notices in texts, found by an exact set-similarity join with DataFrame functions alone.

A notice matches a text that holds at least ``CONTAINMENT`` of the notice's
distinct words close together, within ``SPREAD`` times its length, wherever
lines break.  A block is a window of words; windows overlap so that every such
stretch lies whole in one.  Words are ordered by how many blocks of the corpus
have them, rarest first.  A block that reaches the
threshold must share a word with the notice's prefix (its rarest words, as
many as may be missing and one more), must have enough words at all, and must
have enough of them left after the place where the first shared word stands.
Only blocks that pass these filters are compared in full, then stretch by
stretch, and none that matches is missed.  The notices are a short fixed list, so their tables are
broadcast.

Odd rows: a null or empty text has no words and no labels.  Repeated rows give
repeated results.  An empty table gives an empty result.
"""

from __future__ import annotations

import math
import re
from functools import reduce

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from jobcells.llm.common import read_documents, staged

CONTAINMENT = 0.9
#: A notice's words may stand this many times its length apart.
SPREAD = 2
UPPER, LOWER = "ABCDEFGHIJKLMNOPQRSTUVWXYZ", "abcdefghijklmnopqrstuvwxyz"
NOT_A_WORD = r"[\x00-\x2F\x3A-\x60\x7B-\x7F]+"
#: Phrases that name a licence wherever their words stand together.
PHRASES = {"mit": "mit license", "apache": "apache license", "gpl": "general public license"}
#: Notices by the label they give.  None holds all words of another, which it would then match too.
NOTICES = [
    ("mit", "Released under the MIT License"),
    ("mit", "Permission is hereby granted, free of charge, to any person obtaining a copy of this software"),
    ("apache", "Licensed under the Apache License, Version 2.0"),
    ("apache", "You may not use this file except in compliance with the License"),
    ("gpl", "This work is licensed under the GNU General Public License, version 3"),
    ("gpl", "This program is free software: you can redistribute it and/or modify it under the terms of the GNU General Public License"),
    ("bsd", "Redistribution and use in source and binary forms, with or without modification, are permitted"),
    ("mpl", "This Source Code Form is subject to the terms of the Mozilla Public License"),
    ("cc-by-sa", "Licensed under CC BY-SA 4.0"),
    ("cc-by-nc", "Licensed under CC BY-NC 4.0"),
    ("cc0", "To the extent possible under law, the author has waived all copyright and related rights"),
]


def words_of(text: Column) -> Column:
    return F.filter(F.split(F.translate(text, UPPER, LOWER), NOT_A_WORD), lambda w: w != "")


def _phrase_starts(words: Column, phrase: str) -> Column:
    parts = phrase.split()
    last = F.size(words) - len(parts)
    here = lambda i: [F.get(words, i + k) == part for k, part in enumerate(parts)]
    starts = F.filter(F.sequence(F.lit(0), last), lambda i: reduce(Column.__and__, here(i)))
    return F.when(last >= 0, starts).otherwise(F.array().cast("array<int>"))


def _notice_words(text: str) -> list[str]:
    return [w for w in re.split(NOT_A_WORD, text.lower()) if w]


def windows(rows: DataFrame, keys: list[str], notices: list[tuple[str, str]]) -> DataFrame:
    """``keys, words`` for every window over ``words``: twice the widest stretch long, one stretch after the other."""
    step = SPREAD * max(len(_notice_words(text)) for _, text in notices)
    starts = F.sequence(F.lit(0), F.greatest(F.ceil(F.size("words") / step) - 2, F.lit(0)).cast("int"))
    # not inner: for an inner explode Spark would also test the array first, splitting the text again for each window
    return rows.select(*keys, F.explode_outer(F.transform(starts, lambda k: F.slice("words", k * step + 1, 2 * step))).alias("words"))


def match_notices(blocks: DataFrame, keys: list[str], notices: list[tuple[str, str]], containment: float = CONTAINMENT) -> DataFrame:
    """``keys, label, containment`` for every block and notice that reach the threshold; ``words`` has the block's words in order."""
    spark = blocks.sparkSession
    sets = [(label, set(words), SPREAD * len(words)) for label, words in ((label, _notice_words(text)) for label, text in notices)]
    vocabulary = sorted(set().union(*(words for _, words, _ in sets)))
    least = min(math.ceil(containment * len(words) - 1e-9) for _, words, _ in sets)
    blocks = blocks.withColumn("known", F.array_intersect("words", F.array(*map(F.lit, vocabulary))))
    held = dict(blocks.select(F.explode_outer("known").alias("w")).groupBy("w").count().collect())  # words of notices only
    order = {w: i for i, w in enumerate(sorted(vocabulary, key=lambda w: (held.get(w, 0), w)))}
    rows = []
    for label, words, stretch in sets:
        ranks = sorted(order[w] for w in words)
        need = math.ceil(containment * len(ranks) - 1e-9)
        rows += [(rank, at, label, ranks, need, sorted(words), stretch) for at, rank in enumerate(ranks[: len(ranks) - need + 1])]
    prefixes = spark.createDataFrame(rows, "rank int, at int, label string, notice array<int>, need int, texts array<string>, stretch int")
    table = F.create_map(*(F.lit(x) for pair in order.items() for x in pair))
    ranked = F.array_sort(F.transform("known", lambda w: F.element_at(table, w)))
    blocks = blocks.where(F.size("known") >= least).select(*keys, "words", ranked.alias("ranks"))
    places = F.transform("ranks", lambda rank, place: F.struct(place.alias("place"), rank.alias("rank")))
    hits = F.filter(places, lambda x: x["rank"].isin(sorted({r[0] for r in rows})))
    shared = blocks.select(*keys, "words", "ranks", F.inline(hits)).join(F.broadcast(prefixes), "rank")
    left = F.least(F.size("notice") - F.col("at"), F.size("ranks") - F.col("place"))
    shared = shared.where((F.size("ranks") >= F.col("need")) & (left >= F.col("need")))
    shared = shared.where(F.size(F.array_intersect("ranks", "notice")) >= F.col("need"))
    starts = F.sequence(F.lit(1), F.greatest(F.size("words") - F.col("stretch") + 1, F.lit(1)))
    close = F.transform(starts, lambda i: F.size(F.array_intersect(F.slice("words", i, F.col("stretch")), "texts")))
    shared = shared.select(*keys, "label", "need", F.size("notice").alias("size"), F.array_max(close).alias("overlap"))
    return shared.where("overlap >= need").select(*keys, "label", (F.col("overlap") / F.col("size")).alias("containment"))


def scan(docs: DataFrame, notices: list[tuple[str, str]] = NOTICES, containment: float = CONTAINMENT) -> DataFrame:
    """Words, phrase places, labels and the best match of every row's text.

    Notices go back to rows by a digest of the text, which no new partitioning of ``docs`` can change.
    """
    text = F.coalesce("text", F.lit(""))
    rows = docs.select("doc_id", F.md5(text).alias("digest"), text.alias("text"))
    blocks = windows(rows.select("digest", words_of(F.col("text")).alias("words")), ["digest"], notices)
    found = staged(match_notices(blocks, ["digest"], notices, containment), "notices")
    found = found.groupBy("digest").agg(F.collect_set("label").alias("matched"), F.max("containment").alias("best"))

    rows = rows.select("doc_id", "digest", words_of(F.col("text")).alias("words"))
    named = F.array_contains("words", "license")
    for label, phrase in PHRASES.items():
        none = F.array().cast("array<int>")
        rows = rows.withColumn(label, F.when(named, _phrase_starts(F.col("words"), phrase)).otherwise(none))
    places = F.concat(*PHRASES)
    labels = F.filter(F.array(*(F.when(F.size(label) > 0, F.lit(label)) for label in PHRASES)), lambda x: x.isNotNull())
    rows = rows.select("doc_id", "digest", F.size("words").cast("long").alias("n_words"), places.alias("places"), labels.alias("labels"))
    every = F.array_union("labels", F.coalesce("matched", F.array().cast("array<string>")))
    score = F.when(F.size("places") > 0, 1.0).otherwise(F.coalesce("best", F.lit(0.0)))
    return rows.join(found, "digest", "left").select(
        "doc_id", "n_words", F.size("places").cast("long").alias("n_base"),
        F.array_min("places").cast("long").alias("first_word"), F.array_max("places").cast("long").alias("last_word"),
        F.array_join(F.sort_array("labels"), ",").alias("base_labels"), F.array_join(F.sort_array(every), ",").alias("labels"), score.alias("score"),
    )


def document_licenses(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Licence labels of every document."""
    return scan(read_documents(spark, tables_dir))
