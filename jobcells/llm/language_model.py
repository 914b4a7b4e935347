"""Log-likelihood of whole documents under a gated recurrent language model, beside a unigram baseline.

The commonest words of the training documents are symbols of the network; all
other words share one symbol, and a word's share of it follows its smoothed
count, with one place for words never seen.  So every text has a probability,
and the network's and the baseline's are comparable.

Spark counts all words.  The network starts on a small sample; then every task
trains its own copy on all its documents and the copies are averaged, weighted
by their tokens.  Counts of the commonest ``LISTED_WORDS`` go to every task,
those of rarer words are joined.

Odd rows: a null or empty text is its end token alone.  Rows without an id are
trained on.  Repeated rows count again and give repeated results.  An empty
table gives an empty result.
"""

from __future__ import annotations

from collections import Counter
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from jobcells.llm.common import lower_words, read_documents, staged
from jobcells.llm.gated_network import END, GatedNetwork

SYMBOLS = 1024
REST = 1  # the symbol of all words without one of their own
LISTED_WORDS = 1 << 17
#: Words a task counts before it hands them on.
COUNTED_WORDS = 1_000_000
#: Documents that the network starts on.
FIRST_DOCUMENTS = 2_000


def count_words(docs: DataFrame) -> DataFrame:
    """``word, n`` over all texts, A-Z in lower case."""

    def counted(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        seen: Counter[bytes] = Counter()

        def rows() -> pa.RecordBatch:
            columns = [pa.array(list(seen), pa.binary()).cast(pa.string()), pa.array(list(seen.values()), pa.int64())]
            return pa.RecordBatch.from_arrays(columns, ["word", "n"])

        for batch in batches:
            for text in batch["text"]:
                seen.update(lower_words(text.as_py()))
                if len(seen) >= COUNTED_WORDS:
                    yield rows()
                    seen.clear()
        yield rows()

    return docs.select("text").mapInArrow(counted, "word string, n long").groupBy("word").agg(F.sum("n").alias("n"))


def commonest(counts: DataFrame, most: int) -> list[tuple[bytes, int]]:
    """Up to ``most`` of the words with the largest counts, largest first: all whose count is above some bound."""
    level = F.floor(F.log2("n") * 16)
    levels = sorted(counts.groupBy(level.alias("level")).count().collect(), reverse=True)  # 16 for each doubling
    total, least = 0, None
    for r in levels:
        total += r["count"]
        if total > most:
            break
        least = r["level"]
    rows = counts.where(level >= least).collect() if least is not None else []
    return sorted(((r["word"].encode(), r["n"]) for r in rows), key=lambda x: (-x[1], x[0]))


class Vocabulary:
    """Places of the listed words, their counts, and the symbols of texts."""

    def __init__(self, listed: list[tuple[bytes, int]], ends: int, tokens: int):
        self.places = {w: i for i, (w, _) in enumerate(listed)}
        self.own = min(len(listed), SYMBOLS - 2)
        counts = np.array([n for _, n in listed] + [0], dtype=np.float64)  # the last stands for all others
        self.logs = np.log10(counts + 1)
        self.known = counts > 0
        own = counts[: self.own]
        self.symbol_counts = np.zeros(SYMBOLS)
        self.symbol_counts[:2] = ends, tokens - ends - own.sum()
        self.symbol_counts[2 : 2 + self.own] = own

    def of(self, words: list[bytes]) -> np.ndarray:
        """The place of each word; the last one if it isn't listed."""
        return np.fromiter(map(self.places.get, words, [len(self.places)] * len(words)), dtype=np.int64, count=len(words))

    def symbols(self, places: np.ndarray) -> np.ndarray:
        return np.append(np.where(places < self.own, places + 2, REST), END)


def trained(docs: DataFrame, vocabulary, start: np.ndarray | None) -> np.ndarray:
    """Weights averaged over the tasks that ``docs`` is spread over, each trained from ``start`` on all its documents."""

    def fitted(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        words, tokens = vocabulary.value, 0
        network = GatedNetwork(words.symbol_counts)
        if start is not None:
            network.load(start)
        for batch in batches:
            texts = [words.symbols(words.of(lower_words(x.as_py()))) for x in batch["text"]]
            if texts:
                network.train(symbols := np.concatenate(texts))
                tokens += len(symbols)
        if tokens:
            weights = network.weights().astype(np.float64) * tokens
            columns = [np.arange(len(weights)), weights, np.full(len(weights), tokens)]
            yield pa.RecordBatch.from_arrays([pa.array(x) for x in columns], ["place", "weight", "tokens"])

    rows = docs.select("text").mapInArrow(fitted, "place long, weight double, tokens long")
    mean = rows.groupBy("place").agg((F.sum("weight") / F.sum("tokens")).alias("w")).toPandas()  # one row for each weight
    return mean.sort_values("place")["w"].to_numpy()


def likelihoods(docs: DataFrame, held_out) -> DataFrame:
    """``doc_id, held_out, n_tokens, n_known, train_tokens, base_score, score`` for every row; scores are log10.

    The column ``held_out`` marks the rows that nothing is learnt from.
    """
    spark = docs.sparkSession
    docs = docs.select("doc_id", "text", held_out.alias("held_out"))
    learnt = docs.where("not held_out")
    counts = staged(count_words(learnt), "word-counts")
    distinct, total = counts.agg(F.count("*"), F.coalesce(F.sum("n"), F.lit(0))).first()
    ends = learnt.count()
    distinct, total = distinct + (ends > 0), total + ends
    listed = commonest(counts, LISTED_WORDS)
    words = Vocabulary(listed, ends, total)
    vocabulary = spark.sparkContext.broadcast(words)  # LISTED_WORDS at most
    weights = GatedNetwork(words.symbol_counts).weights()
    if ends:
        first = trained(learnt.limit(FIRST_DOCUMENTS).coalesce(1), vocabulary, None)
        weights = trained(learnt, vocabulary, first)
    model = spark.sparkContext.broadcast(weights)
    in_rest = np.log10(total - ends - words.symbol_counts[2:].sum() + distinct - 1 - words.own + 1 if ends else 1)
    in_all = np.log10(total + distinct + 1)
    end_log = np.log10(ends + 1)

    numbers = ("n_tokens", "n_known", "base_score", "score")
    fields = [docs.schema["doc_id"], docs.schema["held_out"]]
    fields += [T.StructField(n, T.LongType() if n[0] == "n" else T.DoubleType()) for n in numbers]
    fields += [T.StructField("rare", T.ArrayType(T.StringType()))]

    def scored(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        own = vocabulary.value
        network = GatedNetwork(own.symbol_counts).load(model.value)
        for batch in batches:
            if not batch.num_rows:
                continue
            symbols, sums, rare = [], [], []
            for text in batch["text"]:
                found = lower_words(text.as_py())
                places = own.of(found)
                symbols.append(own.symbols(places))
                logs, rest = own.logs[places], places >= own.own
                known = int(own.known[places].sum()) + (ends > 0)
                sums.append((len(places) + 1, known, logs.sum() + end_log - (len(places) + 1) * in_all, logs[rest].sum() - rest.sum() * in_rest))
                rare.append([found[i].decode() for i in np.flatnonzero(places == len(own.places))])
            tokens, known, base, rest = np.array(sums).T
            score = network.score(symbols) / np.log(10) + rest
            columns = [tokens.astype(np.int64), known.astype(np.int64), base, score]
            columns = [batch["doc_id"], batch["held_out"], *map(pa.array, columns), pa.array(rare, pa.list_(pa.string()))]
            yield pa.RecordBatch.from_arrays(columns, [f.name for f in fields])

    scores = docs.mapInArrow(scored, T.StructType(fields)).withColumn("row", F.monotonically_increasing_id())
    scores = staged(scores, "likelihoods")
    lookup = scores.select("row", F.explode("rare").alias("word")).join(counts, "word")
    lookup = lookup.groupBy("row").agg(F.count("*").alias("more"), F.sum(F.log10(F.col("n") + 1)).alias("logs"))
    more, logs = F.coalesce("more", F.lit(0)), F.coalesce("logs", F.lit(0.0))
    return scores.join(lookup, "row", "left").select(
        "doc_id", "held_out", "n_tokens", (F.col("n_known") + more).alias("n_known"), F.lit(total).cast("long").alias("train_tokens"),
        (F.col("base_score") + logs).alias("base_score"), (F.col("score") + logs).alias("score"),
    )


def document_likelihoods(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Scores of all documents; every seventh, by a checksum of its id, is held out."""
    held_out = F.coalesce(F.crc32(F.col("doc_id").cast("string").cast("binary")) % 7 == 2, F.lit(False))
    return likelihoods(read_documents(spark, tables_dir), held_out)
