"""Fingerprints: the search against all pairs, recall of small edits, edited texts against a plain version."""

from __future__ import annotations

import hashlib
import random

from jobcells.llm import fingerprints


def signed(bits):
    return bits - (1 << 64) if bits >> 63 else bits


def test_the_search_finds_every_pair_within_the_radius(spark):
    draw, prints = random.Random(5), [0]
    for _ in range(40):
        start = draw.getrandbits(128)
        prints += [start, *(start ^ sum(1 << b for b in draw.sample(range(128), k)) for k in (1, 3, 9, 13, 14, 20))]
    rows = [((signed(x >> 64), signed(x & (2**64 - 1))),) for x in prints]
    frame = spark.createDataFrame(rows, "fingerprint struct<high: long, low: long>")
    for radius in (0, 3, fingerprints.MAX_BITS):
        found = {tuple(tuple(p) for p in r) for r in fingerprints.within_radius(frame.limit(60), frame, radius).collect()}
        near = {(a[0], b[0]) for a, x in zip(rows[:60], prints) for b, y in zip(rows, prints) if (x ^ y).bit_count() <= radius}
        assert found == near


def test_the_search_never_broadcasts_the_block_keys(spark):
    frame = spark.range(2000).selectExpr("named_struct('high', xxhash64(id), 'low', xxhash64(id, 1)) as fingerprint")
    pairs = fingerprints.within_radius(frame.limit(50), frame)
    assert len(pairs.collect()) == 50
    plan = pairs._jdf.queryExecution().executedPlan().toString()
    assert "SortMergeJoin" in plan and "BroadcastExchange" not in plan


def test_one_changed_word_stays_within_the_radius(spark):
    draw = random.Random(6)
    words = ["".join(draw.choices("abcdefgh", k=draw.randint(2, 7))) for _ in range(900)]
    rows = []
    for i in range(0, 40_000, 100):
        text = draw.choices(words, k=draw.randint(80, 600))
        changed = [*text]
        changed[draw.randrange(len(text))] = "other"
        rows += [(i, " ".join(text)), (i + 1, " ".join(changed))]
    found = fingerprints.fingerprint_documents(spark.createDataFrame(rows, "doc_id long, text string")).where("doc_id % 100 = 0")
    assert found.where("n_near >= 2").count() >= 0.9 * found.count()
    assert found.where("n_near > 2").isEmpty()


def test_edited_texts_take_the_start_of_the_next_document(spark):
    draw = random.Random(7)
    texts = ["".join(draw.choices("ab é🙂\n", k=draw.randint(0, 30))) for _ in range(200)]
    ids = sorted([*draw.sample(range(1000), 198), 10**15, -5])  # two far from all others
    docs = spark.createDataFrame(list(zip(ids, texts, strict=True)), "doc_id long, text string").repartition(7)
    found = {r.doc_id: r for r in fingerprints.fingerprint_documents(docs).collect()}
    for i, (doc, text) in enumerate(zip(ids, texts, strict=True)):
        half = len(text) // 2
        edited = text[: len(text) - half] + texts[(i + 1) % len(texts)][:half]
        assert (found[doc].n_chars, found[doc].edited_sha256) == (len(text), hashlib.sha256(edited.encode()).hexdigest())
