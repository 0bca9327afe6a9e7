"""Collocations against a plain count of every phrase."""

import random
import re
from collections import Counter, defaultdict

from labtally.llm.collocations import collocations, edges


def brute_force(rows, min_count, percent, top):
    counts = defaultdict(Counter)
    for lang, text in rows:
        for piece in re.split(r"[.,;:!?\n\x0b\x0c\r]", re.sub("[A-Z]", lambda m: m[0].lower(), text or "")):
            words = tuple(w for w in re.split(r"[ \t]+", piece) if w)
            for size in range(5):
                for i in range(len(words) - size + 1 if size else len(words)):
                    counts[lang or "und"][words[i : i + size]] += 1
    out = []
    for lang, f in counts.items():
        phrases = {p: a for p, a in f.items() if len(p) > 1 and a >= min_count}
        absorbed = set()
        for longer, c in phrases.items():
            for size in range(2, len(longer)):
                for i in range(len(longer) - size + 1):
                    if 100 * c >= percent * f[longer[i : i + size]]:
                        absorbed.add(longer[i : i + size])
        best = []
        for p, a in phrases.items():
            if p not in absorbed:
                score, _, left, right = min((2_000_000 * a // (f[p[:k]] + f[p[k:]]), k, f[p[:k]], f[p[k:]]) for k in range(1, len(p)))
                best.append((-score, -a, " ".join(p).encode(), left, right))
        for rank, (score, a, p, left, right) in enumerate(sorted(best)[:top], 1):
            out.append((lang, rank, p.decode(), -a, left, right, f[()], -score))
    return sorted(out)


def texts(n, seed):
    """Made-up texts of few words, some of them always together, with odd white space and control characters."""
    rnd = random.Random(seed)
    words = ["The", "the", "a", "ab", "a\x01", "\x00", "b\x00", "é", "ÉA", "-", "new york city", "ice cream", "x-ray unit"]
    for _ in range(n):
        joints = rnd.choices([" ", "  ", "\t", ". ", "\n", ",", "\r\n"], [20, 2, 1, 2, 1, 1, 1], k=rnd.randrange(60))
        yield rnd.choice(["en", "fr", None, "und"]), "".join(rnd.choice(words) + j for j in joints)


def test_equals_plain_counts(spark):
    rows = [*texts(400, 1), ("en", None), ("en", ""), ("de", " \n.,"), *[("en", "one very common passage of words")] * 300]
    docs = spark.createDataFrame([(*r, 7) for r in rows], "lang string, text string, n int").repartition(5)
    for min_count, percent, top in ((3, 80, 2000), (30, 80, 20), (30, 101, 2000)):
        got = sorted(map(tuple, collocations(docs, min_count, percent, top).collect()))
        assert got == brute_force(rows, min_count, percent, top)


def test_no_texts(spark):
    empty = spark.createDataFrame([], "doc_id long, lang string, text string")
    assert collocations(empty).count() == 0
    assert collocations(spark.createDataFrame([("en", None)], "lang string, text string")).count() == 0


def test_edges_of_many_different_words():
    """More words than fit one number for four of them."""
    text = " ".join(f"w{i}" for i in range(70_000)) + " w1 w2 w3 w4"
    phrases, n = edges([text])
    assert len(n) == 70_003 and n.max() == 2 and phrases[n.argmax()].as_py() == b"w1\0w2\0w3\0w4"
    assert phrases.to_pylist() == sorted(phrases.to_pylist())
