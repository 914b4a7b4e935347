"""Packing tokenised documents into training sequences of a fixed length.

Only the lengths of the pieces matter to the packing, and there are at most
``capacity`` of them.  So the packing is worked out on the histogram of
lengths: open sequences that have the same room left stand together as one
group, and a placement puts one piece into each of many sequences at once.
Every piece then finds its place by its rank among the pieces of its length,
which Spark counts without bringing the pieces together.

Longest pieces go first.  Of the sequences with room under every capacity
(tokens, documents, attention cost as the sum of squared lengths) the best fit
is the one with the smallest weighted norm of what stays free, or with the
largest weighted dot product of piece and room.

Odd rows: a null or empty text is one piece that holds the end token alone.
Repeated rows are packed once each.  An empty table gives an empty result.
"""

from __future__ import annotations

import base64
import math
import os
import re
import zlib
from collections.abc import Iterator
from functools import lru_cache

import numpy as np
import pyarrow as pa
from pyspark import TaskContext
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T
from pyspark.sql.window import Window

from jobcells.llm.common import read_documents, staged

CAPACITY = 1024
END_ID = 2
VOCABULARY = "byte_bpe_50k.tiktoken"
#: How the byte-level vocabulary splits text before merging.
SPLIT = r"""'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+|\s+(?!\S)|\s+"""
CACHED_CHUNKS = 300_000


class ByteTokens(dict):
    """Token ids of a text as little-endian 32-bit numbers, from a byte-level vocabulary file.

    A space between two visible characters always starts a new token, so the
    chunks between such spaces are encoded on their own and remembered.
    """

    def __init__(self, path: str):
        import tiktoken

        with open(path, "rb") as lines:
            ranks = {base64.b64decode(piece): int(rank) for piece, rank in map(bytes.split, lines)}
        self._encode = tiktoken.Encoding("pieces", pat_str=SPLIT, mergeable_ranks=ranks, special_tokens={}).encode_ordinary
        self._wide_space = re.compile(r"\s\s|^\s|\s$").search

    def __missing__(self, chunk: str) -> bytes:
        if len(self) >= CACHED_CHUNKS:
            self.clear()
        ids = self[chunk] = self._ids(" " + chunk)
        return ids

    def _ids(self, text: str) -> bytes:
        return np.array(self._encode(text), dtype="<u4").tobytes()

    def encode(self, text: str) -> bytes:
        if self._wide_space(text):
            return self._ids(text)
        first, *rest = text.split(" ")
        return self._ids(first) + b"".join(map(self.__getitem__, rest))


@lru_cache(maxsize=2)
def byte_tokens(vocabulary: str) -> ByteTokens:
    """The vocabulary's encoder; a worker keeps it, with the chunks it knows, for its next tasks."""
    return ByteTokens(vocabulary)


def pieces(docs: DataFrame, vocabulary: str, capacity: int = CAPACITY, end_id: int = END_ID, with_ids: bool = False) -> DataFrame:
    """One row per piece of each document, with its rank among the equally long pieces of its task.

    A document is its token ids and ``end_id``.  Longer ones than ``capacity``
    are cut so that only the first piece may be shorter.
    """
    fields = [docs.schema["doc_id"], *(T.StructField(n, T.LongType()) for n in ("start", "ids_crc32", "block", "rank"))]
    fields += [T.StructField(n, T.IntegerType()) for n in ("piece", "length")]
    schema = T.StructType(fields + [T.StructField("ids", T.ArrayType(T.IntegerType()))] * with_ids)

    def cut(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        tokens, end = byte_tokens(vocabulary), np.array([end_id], dtype="<u4").tobytes()
        block, ranks = TaskContext.get().partitionId(), [0] * (capacity + 1)
        for batch in batches:
            out, ids = [], []
            for row, text in enumerate(batch["text"]):
                data = tokens.encode(text.as_py() or "") + end
                total, start = len(data) // 4, 0
                for piece in range(math.ceil(total / capacity)):
                    length = total % capacity or capacity if not piece else capacity
                    part = data[4 * start : 4 * (start + length)]
                    out.append((row, start, zlib.crc32(part), block, ranks[length], piece, length))
                    ids.append(part)
                    ranks[length] += 1
                    start += length
            found = np.array(out, dtype=np.int64).reshape(-1, 7).T
            arrays = [batch["doc_id"].take(pa.array(found[0])), *(pa.array(x) for x in found[1:5])]
            arrays += [pa.array(x.astype(np.int32)) for x in found[5:]]
            if with_ids:
                ends = pa.array(np.concatenate([[0], found[6].cumsum()]).astype(np.int32))
                arrays.append(pa.ListArray.from_arrays(ends, pa.array(np.frombuffer(b"".join(ids), dtype="<i4"))))
            yield pa.RecordBatch.from_arrays(arrays, schema.names)

    return docs.select("doc_id", "text").mapInArrow(cut, schema)


def best_fit(
    counts: dict[int, int],
    capacity: int = CAPACITY,
    max_documents: int | None = None,
    max_attention: int | None = None,
    weights: tuple[float, float, float] = (1.0, 1e-3, 1e-3),
    rule: str = "norm",
) -> list[tuple[int, int, int, int, int]]:
    """Places for ``counts[length]`` pieces of each length, as runs ``(length, first_rank, n, first_sequence, offset)``.

    The piece of rank ``first_rank + i`` goes to sequence ``first_sequence + i``.
    """
    full = np.array([capacity, max_documents or capacity, max_attention or capacity * capacity], dtype=np.float64)
    scale = np.array(weights) ** 0.5 / full
    room, first, size, opened, runs = np.empty((0, 3)), [], [], 0, []
    for length in sorted(counts, reverse=True):
        need, placed = np.array([length, 1, length * length]), 0
        if (need > full).any():
            raise ValueError(f"a piece of {length} tokens exceeds a capacity of an empty sequence")
        while placed < counts[length]:
            left = counts[length] - placed
            fits = np.flatnonzero((room >= need).all(axis=1))
            if not len(fits):
                many = math.ceil(left / int((full // need).min()))
                room, first, size = np.vstack([room, full]), [*first, opened], [*size, many]
                opened += many
                continue
            if rule == "norm":
                best = fits[np.argmin((((room[fits] - need) * scale) ** 2).sum(axis=1))]
            else:
                best = fits[np.argmax((room[fits] * scale * need * scale).sum(axis=1))]
            n = min(left, size[best])
            runs.append((length, placed, n, first[best], int(capacity - room[best, 0])))
            if n < size[best]:
                room, first, size = np.vstack([room, room[best]]), [*first, first[best] + n], [*size, size[best] - n]
                size[best] = n
            room[best] -= need
            placed += n
    return runs


def pack(docs: DataFrame, vocabulary: str, capacity: int = CAPACITY, end_id: int = END_ID, with_ids: bool = False, **rules) -> DataFrame:
    """Every piece with its ``sequence_id`` and its ``offset`` there; ``with_ids`` adds the token ids.

    ``rules`` are the capacities, weights and rule of :func:`best_fit`.
    """
    spark = docs.sparkSession
    parts = staged(pieces(docs, vocabulary, capacity, end_id, with_ids), "pieces")
    blocks = staged(parts.groupBy("length", "block").agg(F.count("*").alias("n")), "piece-counts")
    before = Window.partitionBy("length").orderBy("block").rowsBetween(Window.unboundedPreceding, -1)
    blocks = blocks.select("length", "block", F.coalesce(F.sum("n").over(before), F.lit(0)).alias("before"))
    totals = parts.groupBy("length").count().collect()  # at most one row for each length up to the capacity
    runs = best_fit({r["length"]: r["count"] for r in totals}, capacity, **rules)
    places = spark.createDataFrame(runs, "length int, first_rank long, n long, first_sequence long, offset long")
    rank = F.col("before") + F.col("rank")
    ranked = parts.join(blocks, ["length", "block"]).withColumn("rank", rank)
    step = F.col("rank") - F.col("first_rank")
    return (
        ranked.join(F.broadcast(places), "length")  # a few runs for each length
        .where((step >= 0) & (step < F.col("n")))
        .select("doc_id", "piece", "start", F.col("length").cast("long").alias("length"), "ids_crc32",
                (F.col("first_sequence") + step).alias("sequence_id"), "offset", *["ids"] * with_ids)
        .withColumn("start", F.col("start").cast("long"))
    )


def vocabulary_path(name: str = VOCABULARY, folder: str | None = None) -> str:
    """The path of a vocabulary file; its folder defaults to the one that ``TOKENIZER_DIR`` names."""
    return os.path.join(folder or os.environ["TOKENIZER_DIR"], name)


def packed_documents(spark: SparkSession, tables_dir: str) -> DataFrame:
    """All documents packed into sequences of 1024 tokens."""
    return pack(read_documents(spark, tables_dir), vocabulary_path())
