"""The best rows of many keys at once, found in tasks and merged by Spark."""

from __future__ import annotations

from collections.abc import Hashable

import numpy as np
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F


class BestRows:
    """The first ``most`` rows of each key: highest score first, then smallest id."""

    def __init__(self, most: int):
        self.most = most
        self.kept: dict[Hashable, tuple[np.ndarray, np.ndarray]] = {}

    def least(self, key: Hashable) -> int | None:
        """The score that a further row must reach, once the key has all its rows."""
        scores, _ = self.kept.get(key, ((), ()))
        return scores[-1] if len(scores) == self.most else None

    def add(self, key: Hashable, scores: np.ndarray, ids: np.ndarray) -> None:
        if key in self.kept:
            scores, ids = (np.concatenate(x) for x in zip(self.kept[key], (scores, ids), strict=True))
        if len(scores) > self.most:
            near = scores >= np.partition(scores, -self.most)[-self.most]
            scores, ids = scores[near], ids[near]
        order = np.lexsort((ids, -scores))[: self.most]
        self.kept[key] = scores[order], ids[order]

    def rows(self) -> tuple[list, np.ndarray, np.ndarray]:
        """The key, score and id of every row."""
        keys = [key for key, (scores, _) in self.kept.items() for _ in scores]
        empty = np.empty(0, np.int64)
        scores, ids = (np.concatenate([empty, *x]) for x in zip((empty, empty), *self.kept.values(), strict=True))
        return keys, scores, ids


def ranked(rows: DataFrame, keys: list[str], score: str, order: str, most: int) -> DataFrame:
    """The first ``most`` of ``rows`` for each of ``keys``, with their ``rank`` from 1."""
    place = F.row_number().over(Window.partitionBy(*keys).orderBy(F.desc(score), order))
    return rows.withColumn("rank", place).where(F.col("rank") <= most)
