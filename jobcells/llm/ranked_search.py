"""Ranked lexical search: the best documents for each of many queries, by the words they share.

Spark counts every document's query terms once and stores those counts.  In each
batch of documents a term has a bitmap of the documents that hold it.  For a
query the bitmaps of its terms, read across, give every document a mask of the
terms it matches, and documents with equal masks form a group.  The terms'
largest contributions bound what a mask can score.  Masks are scored in order of
falling bound until the next bound is below the worst result kept, so most
documents are never scored and none of the best is missed.

Queries go to the tasks in blocks of about ``BLOCK_TERMS`` terms.

Odd rows: null texts have no terms, and queries without terms no results.
Documents without an id count in the statistics but are not returned.  Repeated
documents are ranked each.  Equal query rows count once; different texts under
one ``item_id`` make one query.  An empty table gives an empty result.
"""

from __future__ import annotations

import math
from collections import Counter
from collections.abc import Iterator
from functools import reduce

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from jobcells.llm.best_rows import BestRows, ranked
from jobcells.llm.common import ASCII_LOWER, read_documents, staged

BLOCK_TERMS = 200_000
#: Letters, digits and all bytes beyond ASCII make terms, A-Z in lower case; the rest becomes white space.
TERM_BYTES = bytes(ASCII_LOWER[b] if b >= 128 or chr(b).isalnum() else 32 for b in range(256))


def terms(text: str | None) -> list[bytes]:
    return text.encode().translate(TERM_BYTES).split() if text else []


def count_query_terms(items: DataFrame) -> DataFrame:
    """``item_id, term, n``: the terms of every query with their numbers of occurrences."""

    def counted(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for item, text in zip(batch["item_id"], batch["text"], strict=True):
                found = Counter(terms(text.as_py()))
                columns = [pa.array([item.as_py()] * len(found), item.type), pa.array(list(found), pa.binary()), pa.array(list(found.values()), pa.int64())]
                yield pa.RecordBatch.from_arrays(columns, ["item_id", "term", "n"])

    kind = items.schema["item_id"].dataType.simpleString()
    rows = items.select("item_id", "text").distinct().mapInArrow(counted, f"item_id {kind}, term binary, n long")
    return rows.groupBy("item_id", "term").agg(F.sum("n").alias("n"))


class Postings:
    """Which documents of a batch hold which terms, how much each occurrence scores, and the terms' bitmaps."""

    def __init__(self, batch: pa.RecordBatch, documents: int, length: int, size: int):
        self.ids, n = batch["doc_id"].to_numpy(), batch["n"].to_numpy()
        lists = batch["terms"]
        self.ends = np.concatenate([[0], np.cumsum(lists.value_lengths().to_numpy())])
        self.terms, times = lists.flatten().to_numpy(), batch["times"].flatten().to_numpy()
        at = np.repeat(np.arange(len(n)), np.diff(self.ends))
        norm = 25 + 75 * n * documents // length
        self.parts = 1_000_000_000 * times // (1000 * times + 8 * norm[at])
        self.ceilings = np.zeros(size, dtype=np.int64)
        np.maximum.at(self.ceilings, self.terms, self.parts)
        order = np.argsort(self.terms, kind="stable")
        self._documents, self._starts = at[order], np.searchsorted(self.terms[order], np.arange(size + 1))

    def bitmap(self, term: int) -> np.ndarray:
        """One byte for every document, 1 where it holds the term."""
        bits = np.zeros(len(self.ids), dtype=np.uint8)
        bits[self._documents[self._starts[term] : self._starts[term + 1]]] = 1
        return bits

    def scores(self, documents: np.ndarray, weights: np.ndarray) -> np.ndarray:
        """Exact scores of the documents; ``weights`` has a number for every term."""
        counts = self.ends[documents + 1] - self.ends[documents]
        starts = np.cumsum(counts) - counts
        places = np.arange(counts.sum()) + np.repeat(self.ends[documents] - starts, counts)
        return np.add.reduceat(weights[self.terms[places]] * self.parts[places], starts)


def rank_batch(held: Postings, key: int, query: np.ndarray, weights: np.ndarray, best: BestRows) -> None:
    """Add the batch's best documents for one query to ``best``; ``query`` lists its terms, ``weights`` theirs."""
    query = query[held.ceilings[query] > 0]
    if not len(query):
        return
    masks = np.packbits([held.bitmap(term) for term in query], axis=0)  # eight terms in a byte
    width = len(masks)
    masks, group = np.unique(np.ascontiguousarray(masks.T).view(f"S{width}").ravel(), return_inverse=True)
    matched = np.unpackbits(masks.view(np.uint8).reshape(-1, width), axis=1, count=len(query))
    bounds = matched @ (held.ceilings[query] * weights[query])
    falling = np.argsort(-bounds, kind="stable")
    members, ends = np.argsort(group, kind="stable"), np.cumsum(np.bincount(group))
    done, step = 0, 1
    while done < len(falling):
        ahead = falling[done : done + step]
        ahead = ahead[bounds[ahead] >= max(best.least(key) or 0, 1)]
        if not len(ahead):
            return
        documents = np.concatenate([members[ends[m - 1] if m else 0 : ends[m]] for m in ahead])
        scores = held.scores(documents, weights)
        best.add(key, scores[scores > 0], held.ids[documents[scores > 0]])
        done, step = done + step, 2 * step


def count_terms(docs: DataFrame, vocabulary) -> DataFrame:
    """``doc_id, n, terms, times`` of every document with terms: all its terms' number, and those of the vocabulary."""

    def counted(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        places = vocabulary.value
        for batch in batches:
            sizes, found, times = [], [], []
            for text in batch["text"]:
                words = terms(text.as_py())
                counts = Counter(words)
                known = counts.keys() & places.keys()
                sizes.append(len(words))
                found.append([places[w] for w in known])
                times.append([counts[w] for w in known])
            columns = [batch["doc_id"], pa.array(sizes, pa.int64()), pa.array(found, pa.list_(pa.int32())), pa.array(times, pa.list_(pa.int64()))]
            yield pa.RecordBatch.from_arrays(columns, ["doc_id", "n", "terms", "times"])

    return docs.select("doc_id", "text").mapInArrow(counted, "doc_id long, n long, terms array<int>, times array<long>").where("n > 0")


def document_frequencies(held: DataFrame, size: int) -> np.ndarray:
    """The number of documents that hold each of ``size`` terms."""

    def summed(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        seen = np.zeros(size, dtype=np.int64)
        for batch in batches:
            seen += np.bincount(batch["terms"].flatten().to_numpy(), minlength=size)
        yield pa.RecordBatch.from_arrays([pa.array(np.flatnonzero(seen)), pa.array(seen[seen > 0])], ["term", "df"])

    rows = held.select("terms").mapInArrow(summed, "term long, df long").groupBy("term").agg(F.sum("df").alias("df"))
    found, out = rows.toArrow(), np.zeros(size, dtype=np.int64)  # a row for each term of the block
    out[found["term"].to_numpy()] = found["df"].to_numpy()
    return out


def search(docs: DataFrame, items: DataFrame, most: int = 10) -> DataFrame:
    """``item_id, rank, doc_id, score``: the ``most`` best documents for every query of ``items`` (``item_id, text``).

    A term weighs the more the fewer documents hold it.  Further occurrences in a
    document add less and less, and long documents score lower.
    """
    spark = docs.sparkSession
    queries = staged(count_query_terms(items), "query-terms")
    blocks = -(-queries.count() // BLOCK_TERMS)
    parts = []
    for block in range(blocks):
        found = queries.where(F.pmod(F.xxhash64("item_id"), F.lit(blocks)) == block).toArrow().to_pylist()
        names = sorted({r["term"] for r in found})
        places = {term: i for i, term in enumerate(names)}
        held = staged(count_terms(docs, spark.sparkContext.broadcast(places)), "term-counts")
        documents, length = held.agg(F.count("*"), F.sum("n")).first()
        shares = [math.floor(1000 * math.log((2 * documents + 2) / (2 * df + 1))) for df in document_frequencies(held, len(names)).tolist()]
        by_item: dict[object, list[tuple[int, int]]] = {}
        for r in found:
            by_item.setdefault(r["item_id"], []).append((places[r["term"]], r["n"]))
        shared = spark.sparkContext.broadcast((shares, [np.array(x).T for x in by_item.values()]))

        def searched(batches: Iterator[pa.RecordBatch], shared=shared, documents=documents, length=length) -> Iterator[pa.RecordBatch]:
            shares, queries = np.array(shared.value[0], dtype=np.int64), shared.value[1]
            best, weights = BestRows(most), np.zeros(len(shares), dtype=np.int64)
            for batch in batches:
                if not batch.num_rows:
                    continue
                postings = Postings(batch, documents, length, len(shares))
                for key, (query, times) in enumerate(queries):
                    weights[query] = shares[query] * times
                    rank_batch(postings, key, query, weights, best)
                    weights[query] = 0
            yield pa.RecordBatch.from_arrays([pa.array(x) for x in best.rows()], ["item", "score", "doc_id"])

        rows = held.where("doc_id is not null").mapInArrow(searched, "item long, score long, doc_id long")
        ids = spark.createDataFrame(list(enumerate(by_item)), f"item long, item_id {items.schema['item_id'].dataType.simpleString()}")
        parts.append(ranked(rows, ["item"], "score", "doc_id", most).join(F.broadcast(ids), "item"))
    if not parts:
        return spark.createDataFrame([], "item_id long, rank int, doc_id long, score long")
    return reduce(DataFrame.union, parts).select("item_id", "rank", "doc_id", "score")


def benchmark_search(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The ten best documents for every benchmark item."""
    return search(read_documents(spark, tables_dir), spark.read.parquet(f"{tables_dir}/benchmark.parquet"))
