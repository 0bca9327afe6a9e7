"""Removed bytes equal those found by listing all strings.  All texts are made up for the test."""

import random
from collections import Counter

from labtally.llm import substring_dedup


def brute_force(rows, size=400):
    raw = [(text or "").encode() for _, text in rows]
    seen = Counter(r[i : i + size] for r in raw for i in range(len(r) - size + 1))
    out = []
    for (doc, _), r in zip(rows, raw):
        gone = bytearray(len(r))
        for i in range(len(r) - size + 1):
            if seen[r[i : i + size]] > 1:
                gone[i : i + size] = b"\1" * size
        spans = sum(g and not (i and gone[i - 1]) for i, g in enumerate(gone))
        out.append((str(doc), bytes(b for b, g in zip(r, gone) if not g), len(r), sum(gone), spans))
    return sorted(out)


def corpus(seed):
    rng = random.Random(seed)
    words = ["é", "über", "a", "the", "word", "longer-word", "x,", "42"] + [f"w{k}" for k in range(200)]
    text = lambda n: "".join(rng.choice(words) + rng.choice([" ", " ", "\n", "  "]) for _ in range(n))
    passages = [text(rng.choice([60, 90, 130, 300])) for _ in range(8)] + ["z" * 700, "ab" * 300, "same " * 150]
    rows = []
    for doc in range(40):
        parts = []
        for _ in range(rng.randint(1, 4)):
            passage = rng.choice(passages)
            a = rng.choice([0, 0, rng.randrange(len(passage))])
            parts.append(rng.choice([passage, passage[a:], passage[: a + 380], text(30)]))
            if rng.random() < 0.3:
                parts.append("edited")
        rows.append((doc, "".join(parts)))
    return [*rows, rows[3], (100, None), (101, ""), (None, rows[0][1]), (3, rows[5][1])]


def test_removed_bytes_equal_brute_force(spark):
    for seed in range(3):
        rows = corpus(seed)
        docs = spark.createDataFrame([(*r, 1, "x") for r in rows], "doc_id long, text string, key long, row string")
        got = substring_dedup.drop_repeated_strings(docs).collect()
        assert sorted((str(r.doc_id), bytes(r.kept), r.n_bytes, r.n_removed, r.n_spans) for r in got) == brute_force(rows), seed


def test_empty_table(spark):
    assert substring_dedup.drop_repeated_strings(spark.createDataFrame([], "doc_id long, text string")).count() == 0
