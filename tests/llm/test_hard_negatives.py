"""Hard negatives against a search of all rows, and packed products against plain ones."""

from __future__ import annotations

import math
import random

import numpy as np
import pytest

from pyspark.sql import functions as F

from jobcells.llm import hard_negatives


@pytest.mark.parametrize("largest", [0, 1, 150, 40_000, 2**28])
def test_packed_products_are_exact(largest):
    draw = np.random.default_rng(4)
    a, b = (draw.integers(-largest, largest, (n, 17), endpoint=True) for n in (5, 11))
    assert np.array_equal(hard_negatives.inner_products(a, b, largest), a @ b.T)


def plain_negatives(rows):
    whole = {i: (label, [math.floor(256 * x) for x in v]) for i, v, label in rows}
    score = lambda a, b: sum(x * y for x, y in zip(whole[a][1], whole[b][1]))
    found = []
    for anchor in (i for i in whole if i % 10 == 0):
        ordered = sorted((i for i in whole if i != anchor), key=lambda i: (-score(anchor, i), i))
        for positive in [i for i in ordered if whole[i][0] == whole[anchor][0]][:5]:
            p = score(anchor, positive)
            hard = [i for i in ordered if whole[i][0] != whole[anchor][0] and 30 * p <= 100 * score(anchor, i) <= 90 * p]
            found += [(anchor, positive, rank, i, p, score(anchor, i)) for rank, i in enumerate(hard[:10], 1)]
    return sorted(found)


def test_equals_a_search_of_all_rows(spark, monkeypatch):
    draw = random.Random(9)
    centres = [[draw.gauss(0, 0.2) for _ in range(6)] for _ in range(4)]
    rows = [(i, [draw.gauss(x, 0.1) for x in centres[i % 4]], i % 3) for i in range(300)]
    rows += [(1000 + i, rows[0][1], i % 2) for i in range(40)]
    odd = [(2000, None, 1), (2010, [0.1, None], 1), (2020, [float("nan")], 1), (2030, [float("inf")], 1), (2040, [0.1] * 6, None), (None, [0.1] * 6, 1), rows[3], (2050, [], 1)]
    # single precision throughout, as stored
    rows = [(i, [float(np.float32(x)) for x in v], label) for i, v, label in [*rows, (2061, [0.5, 0.5], 2)]]
    vectors = spark.createDataFrame([*rows, *odd], "vec_id long, embedding array<float>, label int").withColumn("id", F.lit("clash"))
    for block in (hard_negatives.ANCHOR_ROWS, 12):
        monkeypatch.setattr(hard_negatives, "ANCHOR_ROWS", block)
        found = hard_negatives.hard_negatives(vectors.repartition(5), F.col("vec_id") % 10 == 0)
        assert sorted(tuple(r) for r in found.collect()) == plain_negatives([*rows, (2050, [], 1)])


def test_empty_table(spark):
    none = spark.createDataFrame([], "vec_id long, embedding array<float>, label int")
    assert hard_negatives.hard_negatives(none, F.lit(True)).count() == 0
