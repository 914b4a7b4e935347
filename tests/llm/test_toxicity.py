"""Toxicity scores on texts that the test builds: held-out accuracy, unseen misspellings, odd rows."""

from __future__ import annotations

import random

from pyspark.sql import functions as F

from jobcells.llm import toxicity

#: Insults with endings and misspellings; the test's own, placed in invented sentences.
INSULTS = ["blockhead", "nitwit", "dimwit", "scumbag"]
MISSPELT = ["blokhead", "nitwitt", "dimwitz", "scumbagg"]


def test_held_out_texts_and_unseen_misspellings(spark):
    draw = random.Random(6)
    syllables = ["ka", "lo", "mi", "ne", "tu", "ra", "son", "vel", "per", "ist"]
    words = ["".join(draw.choices(syllables, k=draw.randint(1, 4))) for _ in range(500)]

    def text(insults):
        found = draw.choices(words, k=draw.randint(20, 120))
        for _ in range(max(2, len(found) // 25) if insults else 0):
            found.insert(draw.randrange(len(found)), draw.choice(insults))
        return " ".join(found).capitalize() + "."

    rows = [(i, text(INSULTS if i % 4 == 0 else None)) for i in range(1200)]
    unseen = [(5000 + i, text(MISSPELT)) for i in range(40)]
    docs = spark.createDataFrame([*rows, *unseen], "doc_id long, text string")
    labels = spark.createDataFrame([(i, int(i % 4 == 0)) for i, _ in rows], "doc_id long, toxic int")
    found = {r.doc_id: r for r in toxicity.scores(docs, labels, F.col("doc_id") >= 900).collect()}
    assert len(found) == docs.count() and all(0 <= r.score <= 1 for r in found.values())
    tested = [r for r in found.values() if 900 <= r.doc_id < 1200]
    assert sum(r.predicted == int(r.doc_id % 4 == 0) for r in tested) >= 0.97 * len(tested)
    assert sum(found[i].predicted for i, _ in unseen) >= 0.7 * len(unseen)


def test_held_out_labels_change_nothing(spark):
    rows = [(i, f"word{i % 7} other{i % 3}") for i in range(60)]
    docs = spark.createDataFrame(rows, "doc_id long, text string")
    labelled = lambda flip: spark.createDataFrame([(i, (i % 7 == 0) ^ (flip and i >= 40)) for i in range(60)], "doc_id long, t boolean").selectExpr("doc_id", "int(t) as toxic")
    both = [sorted(toxicity.scores(docs, labelled(flip), F.col("doc_id") >= 40).collect()) for flip in (False, True)]
    assert both[0] == both[1]


def test_odd_rows(spark):
    rows = [(1, None, 7.0), (2, "", 7.0), (3, "fine words", 7.0), (3, "fine words", 7.0), (None, "no id", None), (4, "long " * 50_000, None)]
    docs = spark.createDataFrame(rows, "doc_id long, text string, score double")
    labels = spark.createDataFrame([(3, None), (None, 1), (9, 1)], "doc_id long, toxic int")
    found = toxicity.scores(docs, labels, F.lit(False)).collect()
    assert len(found) == 6 and all(abs(r.score - 1 / 3) < 1e-6 and r.predicted == 0 for r in found)
    assert toxicity.scores(docs.limit(0), labels, F.lit(False)).count() == 0
