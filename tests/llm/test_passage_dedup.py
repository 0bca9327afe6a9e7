"""Removed passages equal those found by listing all windows.  All texts are made up for the test."""

import random
import re

import numpy as np
from labtally.llm import passage_dedup

WORD = re.compile(r"[^\x20\x09-\x0D]+")


def brute_force(rows, size=50):
    first = {}
    for doc, text in rows:
        words = WORD.findall(text or "")
        for i in range(len(words) - size + 1) if doc is not None else ():
            key = tuple(words[i : i + size])
            first[key] = min(doc, first.get(key, doc))
    out = []
    for doc, text in rows:
        words = WORD.findall(text or "")
        gone = {i + k for i in range(len(words) - size + 1) if doc is not None and first[tuple(words[i : i + size])] < doc for k in range(size)}
        out.append((str(doc), " ".join(w for i, w in enumerate(words) if i not in gone), len(words), len(gone)))
    return sorted(out)


def corpus(seed):
    rng = random.Random(seed)
    vocabulary = [f"w{k}" for k in range(400)]
    passages = [rng.choices(vocabulary[: rng.choice([1, 2, 30, 400])], k=rng.choice([49, 50, 51, 70, 200])) for _ in range(12)]
    rows = []
    for doc in range(60):
        words = []
        for _ in range(rng.randint(1, 5)):
            passage = rng.choice(passages)
            a = rng.choice([0, 0, rng.randrange(len(passage))])
            words += rng.choice([passage, passage[a:], rng.choices(vocabulary, k=30), ["same"] * rng.randint(1, 130)])
            if rng.random() < 0.3:
                words[rng.randrange(len(words))] = "edited"
        rows.append((rng.randrange(1000), rng.choice([" ", "\n", " \t"]).join(words)))
    rows = list({doc: (doc, text) for doc, text in rows}.values())
    return [*rows, rows[3], (5000, None), (5001, ""), (None, rows[0][1]), (5002, rows[5][1]), (5003, rows[5][1])]


def test_removed_words_equal_brute_force(spark):
    for seed in range(4):
        rows = corpus(seed)
        docs = spark.createDataFrame([(*r, 1, "x") for r in rows], "doc_id long, text string, key long, size string")
        got = sorted((str(r.doc_id), r.text, r.n_words, r.n_removed) for r in passage_dedup.drop_repeated_passages(docs).collect())
        assert got == brute_force(rows), seed


def test_windows_go_from_every_place_of_a_stretch(spark):
    rng = random.Random(7)
    other = lambda: [f"o{rng.randrange(10**9)}" for _ in range(60)]
    rows = []
    for doc in range(20):
        passage = [f"p{doc}-{k}" for k in range(100)]
        rows.append((doc, " ".join(passage[:60] + other())))
        rows.append((100 + doc, " ".join(other() + passage + other() + passage + other())))
    got = passage_dedup.drop_repeated_passages(spark.createDataFrame(rows, "doc_id long, text string")).collect()
    assert sorted((str(r.doc_id), r.text, r.n_words, r.n_removed) for r in got) == brute_force(rows)


def test_empty_table(spark):
    assert passage_dedup.drop_repeated_passages(spark.createDataFrame([], "doc_id long, text string")).count() == 0


def test_equal_windows_share_an_anchor():
    rng = np.random.default_rng(5)
    shared = rng.integers(0, 1 << 60, 90).astype(np.uint64)
    texts = [np.concatenate([rng.integers(0, 1 << 60, n).astype(np.uint64), shared, rng.integers(0, 1 << 60, 40).astype(np.uint64)]) for n in (0, 33, 70)]
    keys = []
    for words in texts:
        key, _, first, size, _ = passage_dedup.word_stretches(words, np.array([len(words)]))
        assert size.sum() == len(words) - 49
        keys.append(dict(zip((first[0] + np.arange(size.sum())).tolist(), np.repeat(key, size).tolist())))
    for k in range(41):
        assert keys[0][k] == keys[1][33 + k] == keys[2][70 + k]
