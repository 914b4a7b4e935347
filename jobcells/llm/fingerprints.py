"""SimHash fingerprints of texts with DataFrame functions alone.

The terms are runs of ``SHINGLE_WORDS`` words, so common words weigh little: a
term's weight is how often it occurs.  Every term's 128-bit hash votes on each
bit; a bit is set when more than half of the votes are for it.  The votes for
two bits are summed in the halves of one long, which keeps a document's votes
in 64 sums that Spark combines before it shuffles them.

:func:`within_radius` finds fingerprints at a small Hamming distance.  The 128
bits are cut into ``radius // 2 + 1`` blocks, so two fingerprints that close
differ in at most one bit of some block.  There is one table for each block,
keyed by it; queries look up their blocks as they are and with each single bit
changed, and so find them all.

Odd rows: a null or empty text has no terms and the fingerprint zero.  Rows
without an id come before all others in the order of ids.  Repeated rows give
repeated results.  The next document of a single one is itself.  An empty
table gives an empty result.  Ids are whole numbers.
"""

from __future__ import annotations

from functools import reduce

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.window import Window

from jobcells.llm.common import read_documents, staged

SHINGLE_WORDS = 3
BITS = 128
#: One changed word moves a text of 80 to 200 words by at most so many bits in nine of ten cases, a longer one by fewer.
MAX_BITS = 13
QUERY_EVERY = 100
PAIR = 0x0000000100000001
HALF = 0xFFFFFFFF


def with_next(rows: DataFrame, order: list[str], value: Column, name: str) -> DataFrame:
    """``rows`` with the ``value`` of the next row by ``doc_id``, then ``order``; after the last comes the first.

    Ids are cut into ranges of about as many rows each.  The first rows of each
    range also go to the range before it, so no range waits for another and no
    task sees all rows.
    """
    parts = 2 * int(rows.sparkSession.conf.get("spark.sql.shuffle.partitions"))
    cuts = rows.approxQuantile("doc_id", [i / parts for i in range(1, parts)], 0.1 / parts)
    above = F.filter(F.array(*(F.lit(cut) for cut in sorted(set(cuts)))), lambda cut: cut <= F.col("doc_id"))
    rows = rows.withColumn("_range", F.when(F.col("doc_id").isNull(), -1).otherwise(F.size(above)))
    ranges = rows.groupBy("_range").agg(F.min("doc_id").alias("_first"))
    across = Window.partitionBy(F.lit(0)).orderBy("_range")  # one row for each range
    last = F.last("_range").over(across.rowsBetween(Window.unboundedPreceding, Window.unboundedFollowing))
    ranges = ranges.withColumn("_before", F.coalesce(F.lag("_range").over(across), last))
    own = F.struct(F.col("_range").alias("_to"), F.lit(False).alias("_copy"))
    before = F.struct(F.col("_before").alias("_to"), F.lit(True).alias("_copy"))
    places = F.when(F.col("doc_id").eqNullSafe(F.col("_first")), F.array(own, before)).otherwise(F.array(own))
    # plain columns: what is partitioned by a field of a struct would be shuffled again
    kept = [c for c in rows.columns if c != "_range"]
    rows = rows.join(F.broadcast(ranges), "_range").select(*kept, F.inline(places))
    within = Window.partitionBy("_to").orderBy("_copy", "doc_id", *order)
    rows = rows.withColumn(name, F.lead(value).over(within)).withColumn("_row", F.row_number().over(within))
    return rows.where("not _copy").withColumnRenamed("_to", "_range").drop("_copy")


def votes(rows: DataFrame, keys: list[str], text: str) -> DataFrame:
    """``keys``, which tell the rows apart, and the ``fingerprint`` of ``text`` as a struct of two longs."""
    words = rows.select(*keys, F.filter(F.split(text, r"\s+"), lambda w: w != "").alias("words"))
    starts = F.sequence(F.lit(0), F.greatest(F.size("words") - SHINGLE_WORDS, F.lit(0)))
    runs = F.transform(starts, lambda i: F.xxhash64(*(F.get("words", i + k) for k in range(SHINGLE_WORDS))))
    terms = words.select(*keys, F.explode_outer(F.when(F.size("words") > 0, runs)).alias("low"))
    terms = terms.withColumn("high", F.when(F.col("low").isNotNull(), F.xxhash64("low")))
    parts = [(half, i) for half in ("high", "low") for i in range(32)]
    sums = [F.sum(F.shiftrightunsigned(half, i).bitwiseAND(F.lit(PAIR))).alias(f"{half}{i}") for half, i in parts]
    counted = terms.groupBy(*keys).agg(F.count("low").alias("n"), *sums)

    def bits(half: str) -> Column:
        """Each sum holds the votes for bit i in its lower half and those for bit i + 32 in its upper half."""
        lower = [F.col(f"{half}{i}").bitwiseAND(F.lit(HALF)) for i in range(32)]
        upper = [F.shiftrightunsigned(f"{half}{i}", 32) for i in range(32)]
        on = [F.when(2 * v > F.col("n"), F.shiftleft(F.lit(1).cast("long"), i)).otherwise(F.lit(0).cast("long")) for i, v in enumerate(lower + upper)]
        return reduce(Column.bitwiseOR, on).alias(half)

    return counted.select(*keys, F.struct(bits("high"), bits("low")).alias("fingerprint"))


def distance(a: str, b: str) -> Column:
    """Differing bits of two fingerprints held in the struct columns ``a`` and ``b``."""
    return F.bit_count(F.col(f"{a}.high").bitwiseXOR(F.col(f"{b}.high"))) + F.bit_count(F.col(f"{a}.low").bitwiseXOR(F.col(f"{b}.low")))


def _blocks(radius: int) -> list[tuple[str, int, int]]:
    """Half, first bit and width of each of ``radius // 2 + 1`` blocks."""
    count = radius // 2 + 1
    halves = [("low", -(-count // 2)), ("high", count // 2)] if count > 1 else [("low", 1)]
    return [(half, k * 64 // n, (k + 1) * 64 // n - k * 64 // n) for half, n in halves for k in range(n)]


def within_radius(queries: DataFrame, prints: DataFrame, radius: int = MAX_BITS) -> DataFrame:
    """Pairs ``(query, print)`` of distinct fingerprints at most ``radius`` bits apart.

    Both tables have a struct column ``fingerprint`` (``high``, ``low``).  Each
    query has over a hundred block keys, which the planner does not foresee: it
    would broadcast them all, so the join is told to merge.
    """

    def key(number: int, half: str, start: int, width: int, changed: int | None = None) -> Column:
        """The block's table and bits, one of them changed."""
        bits = F.shiftrightunsigned(f"fingerprint.{half}", start)
        bits = bits if width == 64 else bits.bitwiseAND(F.lit((1 << width) - 1))
        if changed is not None:
            bits = bits.bitwiseXOR(F.shiftleft(F.lit(1).cast("long"), changed))
        return F.xxhash64(F.lit(number), bits)

    places = [(number, *place) for number, place in enumerate(_blocks(radius))]
    keys = [key(*place) for place in places]
    near = keys + [key(*place, changed) for place in places for changed in range(place[-1])]
    one = queries.select("fingerprint").distinct().select(F.col("fingerprint").alias("query"), F.explode(F.array(*near)).alias("block"))
    two = prints.select("fingerprint").distinct().select(F.col("fingerprint").alias("print"), F.explode(F.array(*keys)).alias("block"))
    return one.hint("merge").join(two, "block").where(distance("query", "print") <= radius).select("query", "print").distinct()


def fingerprint_documents(docs: DataFrame) -> DataFrame:
    """Fingerprints of every text, of its edited text, and how alike they and the next document's are.

    The edited text is the text with its last half replaced by as much of the
    start of the next one.  ``n_near`` counts the rows within ``MAX_BITS`` bits
    of every ``QUERY_EVERY``-th id, the row itself included; null elsewhere.
    """
    text = F.coalesce("text", F.lit(""))
    rows = docs.select("doc_id", text.alias("text"), F.xxhash64(text).alias("text_hash"))
    rows = with_next(rows, ["text_hash"], F.col("text"), "next")
    half = F.floor(F.length("text") / 2).cast("int")
    edited = F.concat(F.substring("text", F.lit(1), F.length("text") - half), F.substring("next", F.lit(1), half))
    rows = rows.withColumn("n_chars", F.length("text").cast("long")).withColumn("edited", edited)
    rows = rows.withColumn("edited_sha256", F.sha2("edited", 256))
    keys = ["_range", "_row", "doc_id", "n_chars", "text_hash", "edited_sha256"]
    versions = F.array(F.struct(F.lit(False).alias("changed"), "text"), F.struct(F.lit(True).alias("changed"), F.col("edited").alias("text")))
    rows = rows.select(*keys, F.inline(versions))
    both = votes(rows, [*keys, "changed"], "text").groupBy(*keys).agg(
        F.max(F.when(~F.col("changed"), F.col("fingerprint"))).alias("fingerprint"),
        F.max(F.when(F.col("changed"), F.col("fingerprint"))).alias("edited"),
    )
    both = staged(both.drop("_range", "_row"), "fingerprints")
    queries = both.where(F.col("doc_id") % QUERY_EVERY == 0)
    sizes = both.groupBy("fingerprint").count()
    near = within_radius(queries, both).join(sizes.withColumnRenamed("fingerprint", "print"), "print")
    near = near.groupBy(F.col("query").alias("fingerprint")).agg(F.sum("count").alias("near"))
    both = with_next(both, ["text_hash"], F.col("fingerprint"), "next").drop("_range", "_row")
    alike = lambda other: 1 - distance("fingerprint", other) / F.lit(float(BITS))
    text_of = lambda name: F.lower(F.concat(*(F.lpad(F.hex(f"{name}.{half}"), 16, "0") for half in ("high", "low"))))
    return both.join(near, "fingerprint", "left").select(
        "doc_id", "n_chars", "edited_sha256", text_of("fingerprint").alias("fingerprint"), text_of("edited").alias("edited_fingerprint"),
        alike("edited").alias("near_edited"), alike("next").alias("near_next"),
        F.when(F.col("doc_id") % QUERY_EVERY == 0, F.col("near")).alias("n_near"),
    )


def document_fingerprints(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Fingerprints of all documents and their edited texts."""
    return fingerprint_documents(read_documents(spark, tables_dir))
