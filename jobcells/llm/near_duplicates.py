"""Near duplicates: 64-bit SimHash fingerprints linked at a small Hamming distance.

Sorting the two bits of every 2-bit segment writes the segment's bit count in
unary, so the Manhattan distance of two fingerprints' segment counts is the
number of differing bits of their sorted forms.  That distance never exceeds
the Hamming distance.  The segments are dealt into ``radius + 2`` groups: two
fingerprints within ``radius`` agree in the counts of at least two groups, so
the counts of each pair of groups make the cells of one grid, and linked
fingerprints share a cell of some grid.  Inside a cell pairs are filtered by
the Manhattan distance and then checked exactly.

Odd rows: a null or empty text has no words and the fingerprint zero, linked
like any other.  Rows without a ``doc_id`` get a fingerprint and the component
of their group.  Repeated rows give repeated results.  An empty table gives an
empty result.
"""

from __future__ import annotations

from collections.abc import Iterator
from itertools import accumulate, combinations

import numpy as np
import pyarrow as pa
import xxhash
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from jobcells.llm.common import connected_components, lower_words, read_documents, staged

SHINGLE_WORDS = 3
MAX_BITS = 3
LOW_BITS = 0x5555555555555555
#: Fingerprints compared in one piece; larger cells are cut and every pair of parts is compared.
CELL_ROWS = 2048


def simhash(words: list[bytes], shingle_words: int = SHINGLE_WORDS) -> int:
    """Bit i is set when more than half of the shingles' XXH64 values (seed 42) have it set."""
    if not words:
        return 0
    joined, starts = b" ".join(words), [0, *accumulate(len(w) + 1 for w in words)]
    digest, last = xxhash.xxh64_intdigest, max(1, len(words) - shingle_words + 1)
    ends = starts[min(shingle_words, len(words)) :]
    hashes = np.array([digest(joined[s : e - 1], 42) for s, e in zip(starts[:last], ends, strict=False)], dtype="<u8")
    votes = np.zeros(64, dtype=np.int64)
    for at in range(0, last, 1 << 16):
        octets = hashes[at : at + (1 << 16)].view(np.uint8).reshape(-1, 8)
        votes += np.unpackbits(octets, axis=1, bitorder="little").sum(axis=0, dtype=np.int32)
    return int(np.packbits(2 * votes > last, bitorder="little").view("<u8")[0])


def fingerprints(docs: DataFrame, shingle_words: int = SHINGLE_WORDS) -> DataFrame:
    """``doc_id`` and ``fingerprint`` (its 64 bits as a signed long) of every row."""
    schema = T.StructType([docs.schema["doc_id"], T.StructField("fingerprint", T.LongType())])

    def hashed(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            bits = np.array([simhash(lower_words(x.as_py()), shingle_words) for x in batch["text"]], dtype="<u8")
            yield pa.RecordBatch.from_arrays([batch["doc_id"], pa.array(bits.view("<i8"))], ["doc_id", "fingerprint"])

    return docs.select("doc_id", "text").mapInArrow(hashed, schema)


def _signed(bits: int) -> int:
    return bits - (1 << 64) if bits >> 63 else bits


def _grid_masks(radius: int) -> list[int]:
    groups = radius + 2
    masks = [sum(3 << 2 * s for s in range(32) if s * groups // 32 == g) for g in range(groups)]
    return [_signed(a | b) for a, b in combinations(masks, 2)]


def _sorted_segments(bits):
    """Both bits of each segment in order: its bit count in unary.  Works on columns."""
    high = F.shiftrightunsigned(bits, 1)
    low = F.lit(LOW_BITS)
    return F.shiftleft(bits.bitwiseAND(high).bitwiseAND(low), 1).bitwiseOR(bits.bitwiseOR(high).bitwiseAND(low))


def _cell_links(cells: np.ndarray, bits: np.ndarray, radius: int) -> tuple[np.ndarray, np.ndarray]:
    """Links that join the near fingerprints of each cell; rows are sorted by cell.

    A group that hangs together gets one link for each further member, not one for each pair.
    """
    high, low = bits >> np.uint64(1), np.uint64(LOW_BITS)
    counts = ((bits & high & low) << np.uint64(1)) | ((bits | high) & low)
    root, i, step = np.arange(len(bits)), np.arange(len(bits)), 1
    while True:
        i = i[: np.searchsorted(i, len(bits) - step)]
        i = i[cells[i + step] == cells[i]]
        if not len(i):
            break
        near = i[np.bitwise_count(counts[i] ^ counts[i + step]) <= radius]
        near = near[np.bitwise_count(bits[near] ^ bits[near + step]) <= radius]
        while len(near := near[root[near] != root[near + step]]):
            a, b = root[near], root[near + step]
            np.minimum.at(root, np.maximum(a, b), np.minimum(a, b))
            while not np.array_equal(root, up := root[root]):
                root = up
        step += 1
    member = np.flatnonzero(root != np.arange(len(bits)))
    return bits[member], bits[root[member]]


def near_links(distinct: DataFrame, radius: int = MAX_BITS) -> DataFrame:
    """Links ``(a, b)`` that connect all of the distinct ``fingerprint`` values within ``radius`` bits of each other."""
    counts = _sorted_segments(F.col("fingerprint"))
    grids = [F.xxhash64(F.lit(k), counts.bitwiseAND(F.lit(m))) for k, m in enumerate(_grid_masks(radius))]
    cells = distinct.select("fingerprint", F.explode(F.array(*grids)).alias("cell"))
    large = cells.groupBy("cell").count().where(F.col("count") > CELL_ROWS)
    parts = F.coalesce(F.ceil(F.col("count") / CELL_ROWS), F.lit(1))
    part, other = F.pmod(F.xxhash64("fingerprint"), parts), F.col("other")
    cells = (
        cells.join(large, "cell", "left")
        .select("cell", "fingerprint", part.alias("part"), F.explode(F.sequence(F.lit(0), parts - 1)).alias("other"))
        .select(F.xxhash64("cell", F.least("part", other), F.greatest("part", other)).alias("cell"), "fingerprint")
    )

    def linked(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        cell, bits = np.empty(0, "<i8"), np.empty(0, "<u8")
        for batch in _with_end(batches):
            if batch is not None and not batch.num_rows:
                continue
            if batch is not None:
                cell = np.concatenate([cell, batch["cell"].to_numpy()])
                bits = np.concatenate([bits, batch["fingerprint"].to_numpy().view("<u8")])
            done = len(cell) if batch is None else np.searchsorted(cell, cell[-1])
            a, b = _cell_links(cell[:done], bits[:done], radius)
            yield pa.RecordBatch.from_arrays([pa.array(a.view("<i8")), pa.array(b.view("<i8"))], ["a", "b"])
            cell, bits = cell[done:], bits[done:]

    return cells.repartition("cell").sortWithinPartitions("cell").mapInArrow(linked, "a long, b long")


def _with_end(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch | None]:
    yield from batches
    yield None


def near_duplicates(docs: DataFrame, shingle_words: int = SHINGLE_WORDS, radius: int = MAX_BITS) -> DataFrame:
    """``doc_id``, ``fingerprint`` (16 hexadecimal digits) and ``component_id`` of every row.

    ``component_id`` is the smallest ``doc_id`` that links reach from the row, its own included.
    """
    prints = staged(fingerprints(docs, shingle_words), "fingerprints")
    nodes = staged(prints.groupBy("fingerprint").agg(F.min("doc_id").alias("first_id")), "distinct-fingerprints")
    groups = connected_components(near_links(nodes, radius)).withColumnRenamed("node", "fingerprint")
    nodes = nodes.join(groups, "fingerprint", "left").withColumn("component", F.coalesce("component", "fingerprint"))
    firsts = nodes.groupBy("component").agg(F.min("first_id").alias("component_id"))
    named = nodes.join(firsts, "component").select("fingerprint", "component_id")
    digits = F.lpad(F.lower(F.hex("fingerprint")), 16, "0")
    return prints.join(named, "fingerprint", "left").select("doc_id", digits.alias("fingerprint"), "component_id")


def document_near_duplicates(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The near-duplicate group of every document."""
    return near_duplicates(read_documents(spark, tables_dir))


def keep_one_of_each_group(docs: DataFrame) -> DataFrame:
    """The rows of ``docs`` whose id is the smallest of its near-duplicate group; rows without an id stay."""
    found = near_duplicates(docs)
    kept = found.where(F.col("doc_id") == F.col("component_id")).select("doc_id").distinct()
    dropped = found.select("doc_id").distinct().join(kept, "doc_id", "left_anti")
    return docs.join(dropped, "doc_id", "left_anti").select(docs.columns)
