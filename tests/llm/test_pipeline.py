"""The whole pipeline on small tables with odd rows."""

from __future__ import annotations

import random

import corpus_pipeline


def test_stages_keep_clean_documents_and_drop_the_rest(spark, scratch_dir):
    draw = random.Random(1)
    words = "the a of and river stone walks over under green hill small light morning village keeps slowly round".split()
    text = lambda: " ".join(draw.choices(words, k=60)) + "."
    clean = [(i, text(), "en", "s") for i in range(300)]
    junk = [(1000 + i, " ".join(w.upper() + "!!" for w in draw.choices(words, k=60)), "en", "s") for i in range(10)]
    copy = (2000, clean[3][1], "en", "s")
    near = (2001, clean[4][1][:-1] + "!", "en", "s")
    odd = [clean[5], (None, text(), "en", None), (2002, None, None, None), (2003, "", "en", "s"), (2004, clean[6][1] + " password=hunter2hunter2", "en", "s")]  # an invented password
    docs = spark.createDataFrame([*clean, *junk, copy, near, *odd], "doc_id long, text string, lang string, source string")
    docs = docs.selectExpr("*", "length(text) as n_chars")
    docs.write.parquet(f"{scratch_dir}/documents.parquet")
    labels = spark.createDataFrame([(i, 1, 0) for i in range(250)], "doc_id long, quality int, toxic int")
    labels.write.parquet(f"{scratch_dir}/labels.parquet")

    kept = docs
    for name, stage in corpus_pipeline.STAGES[:-1]:
        stage(spark, kept, scratch_dir).write.parquet(f"{scratch_dir}/{name}")
        kept = spark.read.parquet(f"{scratch_dir}/{name}")
        assert sorted(kept.columns) == sorted(docs.columns)
    ids = [r.doc_id for r in kept.collect()]
    assert len(ids) == len(set(ids)) and None in ids
    assert not {r[0] for r in junk} & set(ids)
    assert 2000 in ids and 3 not in ids  # of equal texts the largest id stays
    assert len(set(range(300)) - set(ids)) <= 10
    assert kept.where("text like '%hunter2%'").isEmpty()

    packed = corpus_pipeline.run(spark, scratch_dir)
    assert {r.doc_id for r in packed.select("doc_id").collect()} == set(ids)
    fullest = packed.groupBy("sequence_id").count().agg({"count": "max"}).first()[0]
    assert fullest <= corpus_pipeline.MAX_DOCUMENTS


def test_an_empty_table_gives_no_sequences(spark, scratch_dir):
    spark.createDataFrame([], "doc_id long, text string, lang string, n_chars long").write.parquet(f"{scratch_dir}/documents.parquet")
    spark.createDataFrame([], "doc_id long, quality int").write.parquet(f"{scratch_dir}/labels.parquet")
    assert corpus_pipeline.run(spark, scratch_dir).count() == 0
