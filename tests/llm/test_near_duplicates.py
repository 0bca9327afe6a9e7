"""Near-duplicate groups equal those of comparing all pairs.  All texts are made up for the test."""

import random
import re

import corpus_pipeline
import numpy as np
from labtally.llm import hashing, near_duplicates

WORD = re.compile(r"[^\x20\x09-\x0D]+")


def shingles(text):
    words = WORD.findall("".join(c.lower() if "A" <= c <= "Z" else c for c in text or ""))
    return {tuple(words[i : i + 5]) for i in range(max(1, len(words) - 4))} if words else set()


def brute_force(rows, percent=85):
    group = {doc: doc for doc, _ in rows if doc is not None}
    sets = [(doc, shingles(text)) for doc, text in rows if doc is not None]
    for i, (a, x) in enumerate(sets):
        for b, y in sets[:i]:
            if x and y and 100 * len(x & y) >= percent * len(x | y) and group[a] != group[b]:
                low, high = sorted((group[a], group[b]))
                group = {d: low if g == high else g for d, g in group.items()}
    return sorted((str(doc), len(shingles(text)), str(group.get(doc))) for doc, text in rows)


def corpus(seed):
    rng = random.Random(seed)
    words = [f"w{k}" for k in range(300)]
    rows, doc = [], 0
    for length in (3, 4, 5, 12, 40, 90, 200, 400):
        base = rng.choices(words, k=length)
        for _ in range(14):  # each copy is an edit of the copy before or of the first text
            text = list(base)
            for _ in range(rng.randint(0, 1 + length // 60)):
                text[rng.randrange(length)] = rng.choice(words)
            if rng.random() < 0.5:
                base = text
            rows.append((rng.randrange(10) * 1000 + doc, " ".join(text) if rng.random() < 0.8 else "\n ".join(text).upper()))
            doc += 1
    return [*rows, rows[0], (99_999, None), (99_998, ""), (99_997, " \n"), (None, rows[1][1]), (99_996, "é É"), (99_995, "É é")]


def test_groups_equal_brute_force(spark):
    for seed in range(3):
        rows = corpus(seed)
        docs = spark.createDataFrame([(*r, 5, "x") for r in rows], "doc_id long, text string, n long, rep string")
        got = near_duplicates.near_duplicates(docs).collect()
        assert sorted((str(r.doc_id), r.n_shingles, str(r.component_id)) for r in got) == brute_force(rows)
        assert all(r.kept == (r.doc_id == r.component_id) for r in got if r.doc_id is not None)


def test_groups_at_another_similarity_equal_brute_force(spark):
    rows = corpus(3)
    assert brute_force(rows, 80) != brute_force(rows)
    docs = spark.createDataFrame(rows, "doc_id long, text string")
    got = near_duplicates.near_duplicates(docs, percent=80).collect()
    assert sorted((str(r.doc_id), r.n_shingles, str(r.component_id)) for r in got) == brute_force(rows, 80)


def test_bands_follow_the_similarity():
    assert [near_duplicates.bands_for(p) for p in (85, 80)] == [20, 29]
    assert near_duplicates.most_bits(85) == 90 < near_duplicates.most_bits(80)


def test_corpus_keeps_one_of_two_texts_that_share_four_fifths(spark):
    words = [f"w{k}" for k in range(204)]
    edited = [f"x{k}" if k in (20, 60, 100, 140) else w for k, w in enumerate(words)]  # 180 of 220 shingles in common
    docs = spark.createDataFrame([(1, " ".join(words)), (2, " ".join(edited)), (3, "something else")], "doc_id long, text string")
    assert sorted(r.doc_id for r in corpus_pipeline.keep_one_of_each_group(spark, docs, "").collect()) == [1, 3]


def test_empty_table(spark):
    docs = spark.createDataFrame([], "doc_id long, text string")
    assert near_duplicates.near_duplicates(docs).count() == 0


def test_long_chain(spark):
    links = spark.createDataFrame([(i, i + 1) for i in range(1, 40)] + [(50, 51)], "a long, b long")
    spark.sparkContext.setCheckpointDir(spark.sparkContext.getCheckpointDir() or near_duplicates.checkpoint_dir(spark))
    assert dict(near_duplicates.groups(links).collect()) == {**{i: 1 for i in range(1, 41)}, 50: 50, 51: 50}


def test_odd_sketch_estimates_similarity():
    words = [f"w{k}" for k in range(4000)]
    texts = [" ".join(words[:1000]), " ".join(words[40:1040]), " ".join(words[2000:3000])]
    odd = near_duplicates.sketches(texts)[4]
    differ = lambda a, b: int(np.bitwise_count(a ^ b).sum())
    assert differ(odd[0], odd[1]) <= near_duplicates.MOST_BITS < differ(odd[0], odd[2])


def test_word_hashes():
    texts = ["a b\tc", None, "", "Über A " + "x" * 5000, "a"]
    hashes, counts = hashing.word_hashes(texts, lower=True)
    assert counts.tolist() == [3, 0, 0, 3, 1]
    assert hashes[0] == hashes[4] == hashes[6] and len(set(hashes.tolist())) == 5
    alone = np.concatenate([hashing.word_hashes([t], lower=True)[0] for t in texts])
    assert np.array_equal(hashes, alone)
