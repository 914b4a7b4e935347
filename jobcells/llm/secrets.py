"""Secrets in texts: known patterns, and strings that look drawn at random.

Two character Markov models, one of random strings and one of ordinary
identifiers, are compared by their log-likelihood ratio.  What the patterns find
in the corpus is the labelled sample of random strings.  Ordinary strings have
two samples with equal say: the identifiers, paths and dividers listed in
``ORDINARY``, and the corpus without its long tokens, which may be either.  A
long token is reported when the ratio favours the random model by ``MIN_RATIO``
nats.

Odd rows: a null or empty text has no spans.  Repeated rows give repeated
results.  With no labelled secret at all the random model is uniform.  An
empty table gives an empty result.
"""

from __future__ import annotations

import re
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from jobcells.llm.common import read_documents

#: Known kinds in the order they are listed for equal starts: pattern, its group with a least length, that length.
PATTERNS = {
    "assign": (re.compile(r"""(password|passwd|secret|token|api_?key)["']?\x20*[:=]\x20*["']?([A-Za-z0-9+/_.=-]+)""", re.I | re.A), 2, 6),
    "access": (re.compile(r"AKIA[A-Z0-9]+"), 0, 20),
    "hex": (re.compile(r"[0-9a-f]+"), 0, 24),
}
RANDOM = "random"
CANDIDATE = re.compile(r"[A-Za-z0-9+/_=-]{16,}")
MIN_RATIO = 16.0
#: Pairs that a symbol's overall share weighs as much as.
PRIOR = 20
ALPHABET = b"ABCDEFGHIJKLMNOPQRSTUVWXYZabcdefghijklmnopqrstuvwxyz0123456789+/_=-"
SYMBOLS = len(ALPHABET) + 1  # 0 stands for every other character
CODES = np.zeros(256, dtype=np.int32)
CODES[list(ALPHABET)] = np.arange(1, SYMBOLS)
#: Runs of hexadecimal digits long enough to report; shorter ones, nearly every word, need no look.
LONG_HEX = re.compile(r"[0-9a-f]{24,}")

#: Names as programs, file systems and documents have them, numbers, and lines that divide text: none is a secret.
ORDINARY = """
getUserById setAccountName findAllOrdersByCustomer isValidEmailAddress updateShippingAddress createNewSession
parseJsonResponse toStringWithoutSpaces handleMouseClickEvent onSubmitButtonPressed loadConfigurationFromFile
AbstractConnectionFactory HttpRequestHandler InvalidArgumentException DefaultMessageConverter UserProfileController
XmlDocumentBuilder KeyValueStoreClient BackgroundTaskScheduler ThreadPoolExecutor JavaScriptObjectNotation
max_retry_count default_time_zone is_feature_enabled total_number_of_rows customer_billing_address created_at_timestamp
read_from_standard_input write_to_temporary_file number_of_open_connections last_modified_by_user
MAXIMUM_BUFFER_SIZE DEFAULT_REQUEST_TIMEOUT ENVIRONMENT_VARIABLE_NAME LOG_LEVEL_WARNING APPLICATION_ROOT_DIRECTORY
usr/local/bin/python home/user/documents/projects/report var/log/system/messages etc/network/interfaces/default
src/main/java/com/example/service/impl opt/software/share/licenses tests/unit/resources/expected/output
www/static/images/background docs/getting-started/installation api/v1/customers/orders/items org/example/core/utils
content-security-policy access-control-allow-origin application/x-www-form-urlencoded text/plain-with-line-breaks
state-of-the-art-technology previous-and-next-buttons main-navigation-container end-of-life-announcement
4150937286401957 20240115103000123456 8800123456789012 1700000000000000000 2024-01-15-release-notes chapter-12-section-3 version-2-0-1-beta backup_2023_12_31_final page-1-of-250
-------------------------------- ================================ ________________________________ ++++++++++++++++++++++++++++++++
--------================-------- //////////////////////////////// +--------------+--------------+ -=-=-=-=-=-=-=-=-=-=-=-=-
""".split()

SPANS = T.ArrayType(T.StructType([T.StructField("kind", T.StringType()), T.StructField("start", T.LongType()), T.StructField("end", T.LongType())]))


def known_spans(text: str) -> list[tuple[str, int, int]]:
    """Matches of every known pattern that are long enough, by start, then kind."""
    found = []
    for order, (kind, (pattern, group, least)) in enumerate(PATTERNS.items()):
        for m in (LONG_HEX if kind == "hex" else pattern).finditer(text):
            if m.end(group) - m.start(group) >= least:
                found.append((m.start(), order, kind, m.end()))
    return [(kind, start, end) for start, _, kind, end in sorted(found)]


def _pairs(texts: list[str]) -> np.ndarray:
    """How often each symbol follows each other one in the texts."""
    codes = CODES[np.frombuffer(("\n" + "\n".join(texts) + "\n").encode(), dtype=np.uint8)]
    return np.bincount(codes[:-1] * SYMBOLS + codes[1:], minlength=SYMBOLS * SYMBOLS)


def _rates(pairs: np.ndarray) -> np.ndarray:
    """The probability of each symbol after each other one; rarely seen ones lean on the symbols' overall shares."""
    pairs = pairs.reshape(SYMBOLS, SYMBOLS)
    share = (pairs.sum(axis=0) + 0.5) / (pairs.sum() + 0.5 * SYMBOLS)
    return (pairs + PRIOR * share) / (pairs.sum(axis=1, keepdims=True) + PRIOR)


def train(docs: DataFrame) -> np.ndarray:
    """Log-likelihood ratio of every pair of symbols, random against ordinary, counted over all texts."""

    def counted(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        secret, plain = np.zeros((2, SYMBOLS * SYMBOLS), dtype=np.int64)
        for batch in batches:
            texts = [x for x in batch["text"].to_pylist() if x]
            plain += _pairs([CANDIDATE.sub("\n", text) for text in texts])
            values = []
            for text in texts:
                for kind, start, end in known_spans(text):
                    value = text[start:end]
                    values.append(PATTERNS["assign"][0].match(value)[2] if kind == "assign" else value)
            secret += _pairs(values)
        pairs = np.flatnonzero(secret + plain)
        yield pa.RecordBatch.from_arrays([pa.array(x) for x in (pairs, secret[pairs], plain[pairs])], ["pair", "secret", "plain"])

    rows = docs.select("text").mapInArrow(counted, "pair long, secret long, plain long")
    random, running = np.zeros((2, SYMBOLS * SYMBOLS))
    for r in rows.groupBy("pair").agg(F.sum("secret"), F.sum("plain")).collect():  # one row for each pair of symbols at most
        random[r[0]] += r[1]
        running[r[0]] += r[2]
    # a key may use any characters, also where the labelled ones are mostly hexadecimal
    return np.log((_rates(random) + 1 / SYMBOLS) / 2) - np.log((_rates(running) + _rates(_pairs(ORDINARY))) / 2)


def random_spans(text: str, ratios: np.ndarray, known: list[tuple[str, int, int]], min_ratio: float) -> list[tuple[str, int, int]]:
    """Long tokens outside the known spans that the random model explains better."""
    found = []
    for m in CANDIDATE.finditer(text):
        codes = CODES[np.frombuffer(m[0].encode(), dtype=np.uint8)]
        if ratios[codes[:-1], codes[1:]].sum() >= min_ratio and not any(s < m.end() and m.start() < e for _, s, e in known):
            found.append((RANDOM, *m.span()))
    return found


def all_spans(text: str | None, ratios: np.ndarray, min_ratio: float = MIN_RATIO) -> list[tuple[str, int, int]]:
    if not text:
        return []
    known = known_spans(text)
    return sorted(known + random_spans(text, ratios, known, min_ratio), key=lambda x: x[1])


def find_secrets(docs: DataFrame, min_ratio: float = MIN_RATIO) -> DataFrame:
    """``doc_id`` and ``spans`` (kind, start, end in code points, end exclusive, by start) of every row."""
    ratios = train(docs)

    def found(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            spans = [[dict(zip(("kind", "start", "end"), s, strict=True)) for s in all_spans(x.as_py(), ratios, min_ratio)] for x in batch["text"]]
            kind = pa.list_(pa.struct([("kind", pa.string()), ("start", pa.int64()), ("end", pa.int64())]))
            yield pa.RecordBatch.from_arrays([batch["doc_id"], pa.array(spans, kind)], ["doc_id", "spans"])

    schema = T.StructType([docs.schema["doc_id"], T.StructField("spans", SPANS)])
    return docs.select("doc_id", "text").mapInArrow(found, schema)


def document_secrets(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Secrets of every document: counts by kind, a digest of the known spans, and all spans as text."""
    found = find_secrets(read_documents(spark, tables_dir))

    def listed(spans):
        return F.array_join(F.transform(spans, lambda s: F.concat_ws(":", s["kind"], s["start"], s["end"])), ",")

    def count(kind):
        return F.size(F.filter("spans", lambda s: s["kind"] == kind)).cast("long").alias(f"n_{kind}")

    known = F.filter("spans", lambda s: s["kind"] != RANDOM)
    return found.select("doc_id", *map(count, PATTERNS), F.sha2(listed(known), 256).alias("base_sha256"), listed("spans").alias("spans"))


def mask_secrets(docs: DataFrame, mask: str = "[secret]", min_ratio: float = MIN_RATIO) -> DataFrame:
    """``docs`` with every secret in ``text`` replaced by ``mask``; ``n_chars``, if there, follows the new text."""
    ratios = train(docs)

    def masked(text: str | None) -> str | None:
        out, at = [], 0
        for _, start, end in all_spans(text, ratios, min_ratio):
            if start >= at:
                out += text[at:start], mask
            at = max(at, end)
        return "".join(out) + text[at:] if out else text

    def replaced(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            at = batch.schema.get_field_index("text")
            texts = pa.array([masked(x.as_py()) for x in batch["text"]], batch.schema.field(at).type)
            yield batch.set_column(at, batch.schema.field(at), texts)

    out = docs.mapInArrow(replaced, docs.schema)
    if "n_chars" in docs.columns:
        length = F.when(F.col("n_chars").isNotNull(), F.length("text")).cast(docs.schema["n_chars"].dataType)
        out = out.withColumn("n_chars", length)
    return out
