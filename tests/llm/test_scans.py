"""Licence and secret scans: plain versions, partitioning, and ordinary names that must stay."""

from __future__ import annotations

import random
import re

from jobcells.llm import licenses, packing, secrets


def test_licence_labels_stay_with_their_rows_when_rows_move(spark):
    notice = "Redistribution and use in source and binary forms, with or without modification, are permitted"
    draw = random.Random(3)
    rows = [(i, " ".join(draw.choices("some plain words of a text".split(), k=40)) + (f" {notice}" if i % 50 == 0 else "")) for i in range(3000)]
    docs = spark.createDataFrame(rows, "doc_id long, text string")
    for moved in (docs, docs.repartition(7), docs.repartition(3, "text")):
        assert sorted(r.doc_id for r in licenses.scan(moved).where("labels = 'bsd'").collect()) == list(range(0, 3000, 50))


def test_licence_phrases_against_a_plain_scan(spark):
    draw = random.Random(4)
    parts = ["MIT", "License", "apache", "general", "public", "license", "x", ",", "\n", "é"]
    docs = [(i, draw.choice((" ", "-")).join(draw.choices(parts, k=draw.randint(0, 40)))) for i in range(300)]
    phrases = {"mit": ["mit", "license"], "apache": ["apache", "license"], "gpl": ["general", "public", "license"]}
    found = {r.doc_id: r for r in licenses.scan(spark.createDataFrame(docs, "doc_id long, text string")).collect()}
    for doc, text in docs:
        words = re.findall("[^\x00-\x2f\x3a-\x60\x7b-\x7f]+", text.lower())
        places = [(i, k) for k, p in phrases.items() for i in range(len(words)) if words[i : i + len(p)] == p]
        r = found[doc]
        assert (r.n_words, r.n_base, r.base_labels) == (len(words), len(places), ",".join(sorted({k for _, k in places})))
        assert (r.first_word, r.last_word) == ((min(places)[0], max(places)[0]) if places else (None, None))


def test_names_paths_and_dividers_are_no_secrets(spark):
    draw = random.Random(5)
    alphabet = "ABCDEFGHIJKLMNOPQRSTUVWXYZabcdefghijklmnopqrstuvwxyz0123456789+/"
    # made up for the test: random strings stand for leaked keys
    keys = ["".join(draw.choices(alphabet, k=32)) for _ in range(60)]
    names = [
        "getUserAccountByIdentifier", "usr/local/share/applications", "org/apache/spark/sql/execution", "customer_invoice_line_items",
        "AbstractAuthenticationProvider", "-" * 28, "=" * 70, "thoroughly-well-documented", "home/someone/pictures/holiday",
    ]
    plain = "the quick river runs under a green hill and over small stones"
    rows = [(i, f"{plain} password={key} {plain}") for i, key in enumerate(keys[:30])]
    rows += [(100 + i, f"{plain} {key} {plain}") for i, key in enumerate(keys[30:])] + [(200 + i, f"{plain} {name} {plain}") for i, name in enumerate(names)]
    found = {r.doc_id: [s.kind for s in r.spans] for r in secrets.find_secrets(spark.createDataFrame(rows, "doc_id long, text string")).collect()}
    assert not any(found[200 + i] for i in range(len(names)))
    assert sum(found[100 + i] == ["random"] for i in range(30)) >= 28


def test_every_packing_capacity_binds():
    def sequences(counts, **rules):
        held = {}
        for length, _, n, first, _ in packing.best_fit(counts, capacity=100, **rules):
            for k in range(first, first + n):
                held.setdefault(k, []).append(length)
        assert sorted(x for h in held.values() for x in h) == sorted(x for x, n in counts.items() for _ in range(n))
        return held.values()

    counts = {50: 7, 30: 9, 10: 23, 3: 40}
    for rule in ("norm", "dot"):
        assert max(map(sum, sequences(counts, rule=rule))) == 100
        assert max(map(len, sequences(counts, rule=rule))) > 4 >= max(map(len, sequences(counts, rule=rule, max_documents=4)))
        cost = lambda held: max(sum(x * x for x in h) for h in held)
        assert cost(sequences(counts, rule=rule)) > 3000 >= cost(sequences(counts, rule=rule, max_attention=3000))
