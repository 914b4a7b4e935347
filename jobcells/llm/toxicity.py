"""Toxicity of whole texts by subword-bag embeddings and a linear softmax.

The classifier is fitted on at most ``MAX_LABELLED`` labelled documents: tasks
turn their texts into n-gram shares, one task trains on those.  The trained
layers fold into one number for each n-gram bucket, so scoring a text takes one
sum over its words and no shuffle.

Odd rows: a null or empty text has the score of the classes' shares alone.  Rows
without an id are scored and count as learnable, though no label names them.
Where labels repeat, the highest counts.  Without labels every text scores 1/3.
Repeated rows give repeated results, an empty table an empty one.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from jobcells.llm import subword_bag
from jobcells.llm.common import lower_words, read_documents

#: Labelled documents that the classifier is fitted on, at most.
MAX_LABELLED = 8_000


def fit(docs: DataFrame, labels: DataFrame, max_labelled: int = MAX_LABELLED) -> tuple[np.ndarray, float]:
    """The classifier of the documents that ``labels`` (``doc_id``, ``toxic``) marks."""
    known = labels.where("doc_id is not null and toxic is not null").groupBy("doc_id").agg(F.max("toxic").alias("toxic"))
    sample = known.orderBy(F.xxhash64("doc_id"), "doc_id").limit(max_labelled)

    def shares(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for text, toxic in zip(batch["text"], batch["toxic"], strict=True):
                used, share = subword_bag.text_features(lower_words(text.as_py()))
                columns = [[used.tobytes()], [share.tobytes()], [int(toxic.as_py() > 0)]]
                yield pa.RecordBatch.from_arrays([pa.array(x) for x in columns], ["used", "shares", "toxic"])

    def fitted(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        texts = [
            (np.frombuffer(used, np.int32), np.frombuffer(share, np.float32), toxic)
            for batch in batches
            for used, share, toxic in zip(*(batch[c].to_pylist() for c in ("used", "shares", "toxic")), strict=True)
        ]
        odds, bias = subword_bag.fit(texts)
        yield pa.RecordBatch.from_arrays([pa.array([odds.tobytes()]), pa.array([bias])], ["odds", "bias"])

    texts = docs.select("doc_id", "text").join(F.broadcast(sample), "doc_id")
    features = texts.select("text", "toxic").mapInArrow(shares, "used binary, shares binary, toxic long")
    # bounded by max_labelled, so one task can hold them
    row = features.repartition(1).mapInArrow(fitted, "odds binary, bias double").first()
    return np.frombuffer(row["odds"], np.float32), row["bias"]


def scores(docs: DataFrame, labels: DataFrame, held_out: Column) -> DataFrame:
    """``doc_id, held_out, score, predicted`` for every row of ``docs``; ``score`` is the probability of label 1.

    No label of a row that the column ``held_out`` marks is learnt from.
    """
    docs = docs.select("doc_id", "text", held_out.alias("held_out"))
    model = docs.sparkSession.sparkContext.broadcast(fit(docs.where("not held_out"), labels))

    def scored(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        odds, bias = model.value
        words = subword_bag.WordOdds(odds)
        for batch in batches:
            logits = np.full(batch.num_rows, bias)
            for i, text in enumerate(batch["text"]):
                if found := lower_words(text.as_py()):
                    words.learn(set(found))
                    logits[i] += sum(map(words.__getitem__, found)) / len(found)
            score = 1 / (1 + np.exp(-np.clip(logits, -500, 500)))
            columns = [batch["doc_id"], batch["held_out"], pa.array(score), pa.array((score >= 0.5).astype(np.int32))]
            yield pa.RecordBatch.from_arrays(columns, ["doc_id", "held_out", "score", "predicted"])

    fields = [docs.schema["doc_id"], docs.schema["held_out"], T.StructField("score", T.DoubleType()), T.StructField("predicted", T.IntegerType())]
    return docs.mapInArrow(scored, T.StructType(fields))


def document_toxicity(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Toxicity of all documents; labels of every fifth, by a checksum of its id, are never learnt from."""
    held_out = F.coalesce(F.crc32(F.col("doc_id").cast("string").cast("binary")) % 5 == 0, F.lit(False))
    return scores(read_documents(spark, tables_dir), spark.read.parquet(f"{tables_dir}/labels.parquet"), held_out)
