"""Passages repeated across documents, against a plain search over all windows."""

from __future__ import annotations

import hashlib
import random

import pyarrow as pa

from jobcells.llm import repeated_passages
from jobcells.llm.repeated_passages import Block, documents_without_repeats, without_repeats


def texts(seed: int, words: int, documents: int) -> list[str]:
    """Documents over a tiny vocabulary, so that runs and repeats abound at every offset."""
    draw = random.Random(seed)
    vocabulary = [f"w{i}" * (i + 1) for i in range(words)]
    passages = [[draw.choice(vocabulary) for _ in range(30)] for _ in range(3)]
    out = []
    for _ in range(documents):
        filler = [draw.choice(vocabulary + ["x" * 9]) for _ in range(draw.randrange(25))]
        out.append(" ".join(filler + draw.choice(passages)[draw.randrange(12) :] + filler[:3]))
    return out


def expected(rows: list[tuple], window: int) -> list[tuple]:
    first: dict[tuple, int] = {}
    for doc, text in rows:
        own = (text or "").encode().split()
        for i in range(len(own) - window + 1):
            key = tuple(own[i : i + window])
            first[key] = min(first.get(key, doc), doc)
    out = []
    for doc, text in rows:
        own = (text or "").encode().split()
        gone = {i + k for i in range(len(own) - window + 1) if first[tuple(own[i : i + window])] < doc for k in range(window)}
        out.append((doc, len(own), len(gone), b" ".join(w for i, w in enumerate(own) if i not in gone).decode()))
    return sorted(out)


def test_equal_windows_have_equal_anchors():
    for seed in range(40):
        docs = texts(seed, 2 + seed % 4, 12)
        seen = {}
        for part in (docs[:5], docs[5:]):
            block = Block(pa.table({"doc_id": list(range(len(part))), "text": part}), 13, 2)
            words = [w for text in part for w in (*text.split(), None)]
            for place, anchor in zip(block.places, block.anchor, strict=True):
                assert seen.setdefault(tuple(words[place : place + 13]), anchor) == anchor


def test_matches_a_search_over_all_windows(spark, monkeypatch):
    monkeypatch.setattr(repeated_passages, "BLOCK_CHARS", 700)  # many small blocks
    rows = list(enumerate(texts(1, 3, 30) + texts(2, 40, 30) + ["", None, "one two"]))
    rows += [(5, rows[5][1]), (70, rows[5][1])]  # the same row again, and a later copy
    found = without_repeats(spark.createDataFrame(rows, "doc_id long, text string"))
    assert sorted(map(tuple, found.collect())) == expected(rows, 13)


def test_empty_table_and_digest(spark, tmp_path):
    none = spark.createDataFrame([], "doc_id long, text string")
    assert without_repeats(none).count() == 0
    spark.createDataFrame([(1, " a  b\n")], "doc_id long, text string").write.parquet(f"{tmp_path}/documents.parquet")
    row = documents_without_repeats(spark, str(tmp_path)).first()
    assert tuple(row) == (1, 2, 0, hashlib.sha256(b"a b").hexdigest())
