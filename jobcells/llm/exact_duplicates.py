"""Exact duplicates, kept current by a stream with keyed state on disk.

Every document arrives as its SHA-256 digest, its id and a locator (the file
its row was read from).  A streaming aggregation keeps one entry per digest in
RocksDB: how many rows had it, and the id and locator of the row that stays.
The state has no watermark, so nothing is forgotten, and a stream restarted on
the same folders goes on with files it has not seen.  Digests seen more than
once are then checked on the full bytes of their texts.

Odd rows: a null text counts as empty.  The largest ``doc_id`` of equal texts
stays; rows without an id lose to any id.  Repeated rows count as members.  An
empty table gives an empty result.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from jobcells.llm.common import read_documents, staged
from jobcells.session import new_work_dir

STATE_STORE = {
    "spark.sql.streaming.stateStore.providerClass": "org.apache.spark.sql.execution.streaming.state.RocksDBStateStoreProvider",
    "spark.sql.streaming.stateStore.rocksdb.boundedMemoryUsage": "true",
    "spark.sql.streaming.stateStore.rocksdb.maxMemoryUsageMB": "256",
    "spark.sql.streaming.stateStore.rocksdb.allowFAllocate": "false",  # many small stores need no reserved space
}
#: Tasks over which the byte check spreads the copies of one text.
SALTS = 32


def update_groups(spark: SparkSession, arrivals: str, state: str, groups: str) -> DataFrame:
    """Feed the files of ``arrivals`` not seen before into the state; return every digest's latest entry.

    ``state`` holds the stream's progress and keyed state, ``groups`` the
    entries that each batch changed.  A batch that is repeated after a stop
    overwrites its own folder.
    """
    before = {k: spark.conf.get(k, None) for k in STATE_STORE}
    for k, v in STATE_STORE.items():
        spark.conf.set(k, v)
    try:
        stayer = F.max(F.struct("doc_id", "locator"))
        seen = spark.readStream.schema(spark.read.parquet(arrivals).schema).parquet(arrivals)
        (
            seen.groupBy("digest").agg(F.count("*").alias("group_size"), stayer.alias("stays"))
            .writeStream.outputMode("update")
            .option("checkpointLocation", state)
            .trigger(availableNow=True)
            .foreachBatch(lambda batch, n: batch.write.mode("overwrite").parquet(f"{groups}/batch={n}"))
            .start()
            .awaitTermination()
        )
    finally:
        for k, v in before.items():
            spark.conf.unset(k) if v is None else spark.conf.set(k, v)
    entry = "digest string, group_size long, stays struct<doc_id: {}, locator: string>, batch int"
    kind = spark.read.parquet(arrivals).schema["doc_id"].dataType.simpleString()
    entries = spark.read.schema(entry.format(kind)).parquet(groups)
    latest = entries.groupBy("digest").agg(F.max_by(F.struct("group_size", "stays"), "group_size").alias("g"))
    return latest.select("digest", "g.group_size", F.col("g.stays.doc_id").alias("keep_id"), "g.stays.locator")


def same_bytes(docs: DataFrame, hits: DataFrame) -> DataFrame:
    """``digest`` and ``same``: whether all texts of each digest in ``hits`` are identical."""
    texts = docs.select(F.coalesce("text", F.lit("")).alias("text"), F.xxhash64("doc_id").alias("id"))
    texts = texts.select(F.sha2("text", 256).alias("digest"), F.pmod("id", F.lit(SALTS)).alias("salt"), "text")
    hits = hits.select("digest", F.explode(F.sequence(F.lit(0).cast("long"), F.lit(SALTS - 1).cast("long"))).alias("salt"))
    parts = texts.join(hits, ["digest", "salt"], "left_semi").groupBy("digest", "salt")
    parts = parts.agg(F.min("text").alias("low"), F.max("text").alias("high"))
    return parts.groupBy("digest").agg((F.min("low") == F.max("high")).alias("same"))


def exact_duplicates(docs: DataFrame) -> DataFrame:
    """One row per row of ``docs``: ``doc_id, keep_id, group_size, kept, text_sha256``."""
    spark, folder = docs.sparkSession, new_work_dir(docs.sparkSession, "exact-duplicates")
    digest = F.sha2(F.coalesce("text", F.lit("")), 256)
    docs.select("doc_id", digest.alias("digest"), F.input_file_name().alias("locator")).write.parquet(f"{folder}/arrivals")
    groups = staged(update_groups(spark, f"{folder}/arrivals", f"{folder}/state", f"{folder}/groups"), "text-groups")
    checked = same_bytes(docs, groups.where("group_size > 1"))
    differ = F.raise_error(F.concat(F.lit("different texts share the digest "), "digest"))
    groups = groups.join(checked, "digest", "left").withColumn(
        "group_size", F.when(F.coalesce("same", F.lit(True)), F.col("group_size")).otherwise(differ.cast("long"))
    )
    rows = spark.read.parquet(f"{folder}/arrivals").select("doc_id", "digest")
    kept = F.col("doc_id").eqNullSafe(F.col("keep_id"))
    return rows.join(groups, "digest").select(
        "doc_id", "keep_id", "group_size", kept.alias("kept"), F.col("digest").alias("text_sha256")
    )


def document_exact_duplicates(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The group of equal texts of every document."""
    return exact_duplicates(read_documents(spark, tables_dir))


def keep_one_of_each_text(docs: DataFrame) -> DataFrame:
    """The rows of ``docs`` that stay when equal texts are reduced to the one with the largest id."""
    found = staged(exact_duplicates(docs), "exact-duplicates")
    dropped = found.where(~F.col("kept")).select("doc_id", "text_sha256").distinct()
    digest = F.sha2(F.coalesce("text", F.lit("")), 256)
    on = docs["doc_id"].eqNullSafe(dropped["doc_id"]) & (digest == dropped["text_sha256"])
    rest = docs.join(dropped, on, "left_anti")
    if found.where("kept").groupBy("text_sha256").count().where("count > 1").isEmpty():
        return rest
    once = rest.withColumn("_digest", digest).dropDuplicates(["_digest"])  # the same row came more than once
    return once.select(docs.columns)
