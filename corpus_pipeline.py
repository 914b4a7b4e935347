"""From raw documents to packed training sequences.

Each stage takes the session, the documents that the stage before it kept and
the folder of tables, and is written as Parquet before the next one starts.

Odd rows: null and empty texts are one more text, of which one copy stays.  Rows
without an id are judged by their text.  Equal texts leave the one with the
largest id, near duplicates the one with the smallest.  Repeated rows leave one.
An empty table gives no sequences.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from jobcells.llm.common import read_documents, staged
from jobcells.llm.exact_duplicates import keep_one_of_each_text
from jobcells.llm.near_duplicates import keep_one_of_each_group
from jobcells.llm.packing import pack, vocabulary_path
from jobcells.llm.quality import keep_good_documents
from jobcells.llm.secrets import mask_secrets

#: Documents in one training sequence, at most: more would leave each too little context to learn from.
MAX_DOCUMENTS = 32


def good_documents(spark: SparkSession, docs: DataFrame, tables_dir: str) -> DataFrame:
    """Drop documents that read unlike trusted ones of their language."""
    return keep_good_documents(docs, spark.read.parquet(f"{tables_dir}/labels.parquet"))


def distinct_texts(spark: SparkSession, docs: DataFrame, tables_dir: str) -> DataFrame:
    """Of equal texts keep the one with the largest id."""
    return keep_one_of_each_text(docs)


def distinct_documents(spark: SparkSession, docs: DataFrame, tables_dir: str) -> DataFrame:
    """Of each group of near duplicates keep the one with the smallest id."""
    return keep_one_of_each_group(docs)


def without_secrets(spark: SparkSession, docs: DataFrame, tables_dir: str) -> DataFrame:
    """Mask passwords, keys and other secrets in the texts."""
    return mask_secrets(docs)


def packed_sequences(spark: SparkSession, docs: DataFrame, tables_dir: str) -> DataFrame:
    """Pack the documents' tokens into training sequences of a bounded number of documents."""
    return pack(docs, vocabulary_path(), with_ids=True, max_documents=MAX_DOCUMENTS)


STAGES = [
    ("quality", good_documents),
    ("exact duplicates", distinct_texts),
    ("near duplicates", distinct_documents),
    ("secrets", without_secrets),
    ("packing", packed_sequences),
]


def run(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Apply all stages to the documents of ``tables_dir``; return the packed sequences."""
    docs = read_documents(spark, tables_dir)
    for name, stage in STAGES:
        docs = staged(stage(spark, docs, tables_dir), name.replace(" ", "-"))
    return docs
