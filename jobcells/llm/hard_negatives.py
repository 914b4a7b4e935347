"""Hard negatives for contrastive training: rows of another label that score near an anchor's positives.

Components are whole numbers, so inner products are exact.  Biased to be
non-negative, the components of several candidates go side by side into the
fields of one wide integer, wide enough for a whole sum.  One multiplication for
each anchor component then advances all of their sums, and shifts and masks
unpack the scores.  The integers have 53 bits, which doubles hold exactly, so
the products run as matrix products.

Anchors are a stated set of rows.  Blocks of about ``ANCHOR_ROWS`` of them go to
every task, which compares them with its own rows and keeps the best; no pairs
are stored.

Odd rows: rows without an id or label, or with a null, missing or non-finite
component take no part.  Of rows that share an id, the one with the smallest
label (then vector) counts.  Shorter vectors end in zeros.  Scores must fit in 64
bits.  An empty table gives an empty result.
"""

from __future__ import annotations

from collections.abc import Callable, Iterator
from functools import reduce

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from jobcells.llm.best_rows import BestRows, ranked
from jobcells.llm.common import staged

ANCHOR_ROWS = 4096
#: Anchors multiplied at once, which bounds a task's memory.
PIECE = 256
#: Rows in each file of the prepared table, so that many tasks share a small one.
FILE_ROWS = 8192
EXACT_BITS = 53


def inner_products(anchors: np.ndarray, candidates: np.ndarray, largest: int) -> np.ndarray:
    """Exact inner products, anchors down, candidates across; no component exceeds ``largest`` in size."""
    width = (anchors.shape[1] * (2 * largest) ** 2).bit_length()
    fields = EXACT_BITS // max(width, 1)
    if not fields:  # too large to share an integer
        return anchors @ candidates.T
    biased, others = anchors + largest, candidates + largest
    padded = np.zeros((-(-len(others) // fields) * fields, others.shape[1]), dtype=np.int64)
    padded[: len(others)] = others
    packed = reduce(np.bitwise_or, (padded[k::fields] << k * width for k in range(fields)))
    sums = (biased.astype(np.float64) @ packed.T.astype(np.float64)).astype(np.int64)
    scores = np.empty((len(anchors), len(padded)), dtype=np.int64)
    for k in range(fields):
        scores[:, k::fields] = (sums >> k * width) & ((1 << width) - 1)
    bias = largest * (biased.sum(axis=1)[:, None] + others.sum(axis=1)) - anchors.shape[1] * largest**2
    return scores[:, : len(others)] - bias


def _matrix(vectors: pa.Array, size: int) -> np.ndarray:
    """The vectors as rows of ``size`` components."""
    lengths = vectors.value_lengths().to_numpy(zero_copy_only=False)
    rows = np.zeros((len(vectors), size), dtype=np.int64)
    rows[np.arange(size) < lengths[:, None]] = vectors.flatten().to_numpy(zero_copy_only=False)
    return rows


def prepared(vectors: DataFrame, scale: int) -> DataFrame:
    """``vec_id, label, x`` of the rows that take part; ``x`` holds the components times ``scale``, rounded down."""
    finite = F.forall("embedding", lambda c: c.isNotNull() & ~F.isnan(c) & (F.abs(c) < float("inf")))
    rows = vectors.where(F.col("vec_id").isNotNull() & F.col("label").isNotNull() & finite)
    one = rows.groupBy("vec_id").agg(F.min(F.struct("label", "embedding")).alias("row"))
    whole = F.transform("row.embedding", lambda c: F.floor(c.cast("double") * scale))
    return staged(one.select("vec_id", "row.label", whole.alias("x")), "vectors", maxRecordsPerFile=FILE_ROWS)


def hard_negatives(
    vectors: DataFrame, anchors: Column, scale: int = 256, positives: int = 5, negatives: int = 10, low: int = 30, high: int = 90
) -> DataFrame:
    """``anchor_id, positive_id, rank, negative_id, positive_score, negative_score``.

    ``vectors`` has ``vec_id``, ``label`` and ``embedding``; the column ``anchors``
    marks the anchors.  Each anchor's ``positives`` are the other rows of its label
    with the highest scores.  Negatives are rows of other labels whose score lies
    between ``low`` and ``high`` per cent of the positive's, highest first.
    """
    spark, rows = vectors.sparkSession, prepared(vectors, scale)
    size, largest = rows.agg(F.max(F.size("x")), F.max(F.array_max(F.transform("x", F.abs)))).first()
    size, largest = size or 0, largest or 0
    chosen = staged(rows.where(anchors), "anchors")
    blocks = -(-chosen.count() // ANCHOR_ROWS)

    def best(found: pa.Table, most: int, keep: Callable[..., None]) -> DataFrame:
        """The best rows for every anchor in ``found``; ``keep`` adds those of one anchor among a task's rows."""
        ids, labels = (found[c].to_numpy() for c in ("vec_id", "label"))
        shared = spark.sparkContext.broadcast((ids, labels, _matrix(found["x"].combine_chunks(), size)))  # ANCHOR_ROWS, about

        def searched(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
            (ids, labels, own), kept = shared.value, BestRows(most)
            for batch in batches:
                others, kinds = batch["vec_id"].to_numpy(), batch["label"].to_numpy()
                matrix = _matrix(batch["x"], size)
                for start in range(0, len(ids), PIECE):
                    for i, scores in enumerate(inner_products(own[start : start + PIECE], matrix, largest), start):
                        keep(kept, ids[i], labels[i], scores, others, kinds)
            keys, scores, others = kept.rows()
            anchor, positive = np.array(keys, dtype=np.int64).reshape(-1, 2).T
            columns = [pa.array(x) for x in (anchor, positive, others, scores)]
            yield pa.RecordBatch.from_arrays(columns, ["anchor_id", "positive_id", "id", "score"])

        return rows.mapInArrow(searched, "anchor_id long, positive_id long, id long, score long")

    def same_label(kept, anchor, label, scores, others, kinds):
        near = (kinds == label) & (others != anchor)
        kept.add((anchor, anchor), scores[near], others[near])

    parts = []
    for block in range(blocks):
        found = chosen.where(F.pmod(F.xxhash64("vec_id"), F.lit(blocks)) == block).toArrow()
        partners = staged(ranked(best(found, positives, same_label), ["anchor_id"], "score", "id", positives), "positives")
        levels: dict[int, list[tuple[int, int]]] = {}
        for r in partners.collect():  # some rows for each anchor of the block
            levels.setdefault(r["anchor_id"], []).append((r["id"], r["score"]))
        positive_scores = spark.sparkContext.broadcast(levels)

        def other_label(kept, anchor, label, scores, others, kinds, levels=positive_scores):
            differs = kinds != label
            scores, others = scores[differs], others[differs]
            for positive, score in levels.value.get(anchor, ()):
                near = (100 * scores >= low * score) & (100 * scores <= high * score)
                kept.add((anchor, positive), scores[near], others[near])

        hard = ranked(best(found, negatives, other_label), ["anchor_id", "positive_id"], "score", "id", negatives)
        scored = partners.select("anchor_id", F.col("id").alias("positive_id"), F.col("score").alias("positive_score"))
        parts.append(staged(hard.join(scored, ["anchor_id", "positive_id"]), "hard-negatives"))
    if not parts:
        columns = "anchor_id long, positive_id long, rank int, negative_id long, positive_score long, negative_score long"
        return spark.createDataFrame([], columns)
    columns = ["anchor_id", "positive_id", "rank", F.col("id").alias("negative_id"), "positive_score", F.col("score").alias("negative_score")]
    return reduce(DataFrame.union, parts).select(*columns)


def embedding_negatives(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Hard negatives of every hundredth embedding; every seventh counts as the label after its own."""
    vectors = spark.read.parquet(f"{tables_dir}/embeddings.parquet")
    label = F.when(F.col("vec_id") % 7 == 0, (F.col("label") + 1) % 10).otherwise(F.col("label"))
    return hard_negatives(vectors.withColumn("label", label), F.col("vec_id") % 100 == 0)
