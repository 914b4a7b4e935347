"""Ranked search against a search that scores every document."""

from __future__ import annotations

import math
import random
import re

from jobcells.llm import ranked_search

TERM = re.compile("[^\x00-\x2f\x3a-\x40\x5b-\x60\x7b-\x7f]+")


def plain_terms(text):
    return [re.sub("[A-Z]", lambda m: m[0].lower(), t) for t in TERM.findall(text or "")]


def plain_search(docs, items):
    held = [(d, w) for d, t in docs if (w := plain_terms(t))]
    count, length = len(held), sum(len(w) for _, w in held)
    found = []
    for item, text in items:
        query = plain_terms(text)
        weight = {t: math.floor(1000 * math.log((2 * count + 2) / (2 * sum(t in w for _, w in held) + 1))) for t in query}
        scored = []
        for doc, words in held:
            norm = 25 + 75 * len(words) * count // length
            score = sum(weight[t] * (10**9 * words.count(t) // (1000 * words.count(t) + 8 * norm)) for t in query)
            if score > 0 and doc is not None:
                scored.append((-score, doc))
        found += [(item, rank, doc, -score) for rank, (score, doc) in enumerate(sorted(scored)[:10], 1)]
    return sorted(found)


def test_equals_a_search_of_every_document(spark, monkeypatch):
    draw = random.Random(8)
    words = [f"{a}{b}" for a in "bcdfghjklm" for b in ("a", "É", "o9", "")]
    text = lambda k: draw.choice(" ,-\n").join(draw.choices(words, weights=range(1, len(words) + 1), k=k))
    docs = [(i, text(draw.randint(1, 60))) for i in range(400)]
    docs += [(1000 + i, docs[7][1]) for i in range(30)] + [(2000, None), (2001, ""), (2002, "-- !"), (None, text(9)), (2003, "Ba " * 20_000)]
    items = [(i, text(draw.randint(1, 12))) for i in range(20)] + [(30, docs[7][1].upper()), (31, None), (32, "unheard"), (33, " ".join(words * 3))]
    frames = spark.createDataFrame(docs, "doc_id long, text string").selectExpr("*", "'x' as terms", "1 as n").repartition(5), spark.createDataFrame(items, "item_id long, text string")
    for terms in (ranked_search.BLOCK_TERMS, 60):
        monkeypatch.setattr(ranked_search, "BLOCK_TERMS", terms)
        found = sorted(tuple(r) for r in ranked_search.search(*frames).collect())
        assert found == plain_search(docs, items)


def test_empty_tables(spark):
    docs, items = spark.createDataFrame([(1, "word")], "doc_id long, text string"), spark.createDataFrame([(1, "word")], "item_id long, text string")
    assert ranked_search.search(docs, items).count() == 1
    assert ranked_search.search(docs.limit(0), items).count() == ranked_search.search(docs, items.limit(0)).count() == 0
