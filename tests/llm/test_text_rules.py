"""Quality rules, line model, line dedup and benchmark search against plain Python.

All texts here are made up for the tests.
"""

import re
from collections import defaultdict

import numpy as np
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st
from labtally.llm import benchmark_leaks, line_dedup, line_quality, quality_rules

WORD = re.compile(r"[^\x20\x09-\x0D]+")
LONG = "a line that is long enough to count as one of the shared lines"
TEXTS = [
    None,
    "",
    " \n\t\n",
    "one two three four five six seven eight nine ten " * 3,
    "spam " * 50,
    "| a | b |\n| a | b |\nx\n\nx\n",
    "é🙂 #tag $5 100%\r\nüber space",
    ("the cat sat on the mat and looked at the dog " * 2 + "then it left for good because of the rain\n") * 2,
    f"{LONG}\nother",
]


def repeated_words(words, size=8):
    at = defaultdict(list)
    for i in range(len(words) - size + 1):
        at[tuple(words[i : i + size])].append(i)
    return len({i + k for starts in at.values() if len(starts) > 1 for i in starts for k in range(size)})


def test_rule_counts(spark):
    docs = spark.createDataFrame([(i, t, "x") for i, t in enumerate(TEXTS)], "doc_id long, text string, n_words string")
    for row in quality_rules.score(docs).collect():
        text = row.text or ""
        words, lines = WORD.findall(text), [line for line in text.split("\n") if WORD.search(line)]
        again = repeated_words(words)
        failed = len(words) < 20 or 100 * again > 30 * len(words)
        expected = (len(words), sum(map(len, words)), sum(c in "#*$%&|<>" for c in text), len(lines) - len(set(lines)), again, failed)
        assert (row.n_words, row.word_chars, row.n_symbols, row.n_dup_lines, row.n_repeat_words, row.base_failed) == expected, text
        assert not (row.base_failed and row.kept)


def test_thresholds(spark):
    docs = spark.createDataFrame([(1, "the sun of the day is up and we go to the sea " * 1 + "for a swim in it with you all now")], "doc_id long, text string")
    assert quality_rules.score(docs).first().kept
    assert not quality_rules.score(docs, [quality_rules.Rule("n_words", high=5)]).first().kept


def brute_marginals(model, x):
    """Marginals of one text by listing all label sequences."""
    n, scores, good = len(x), 0.0, np.zeros(len(x))
    for code in range(2**n):
        y = [(code >> k) & 1 for k in range(n)]
        weight = np.exp(sum(x[k] @ model.weights * y[k] for k in range(n)) + sum(model.steps[a, b] for a, b in zip(y, y[1:])))
        scores, good = scores + weight, good + weight * np.array(y)
    return good / scores


def test_marginals_equal_brute_force():
    random = np.random.default_rng(1)
    model = line_quality.LineModel(random.normal(size=line_quality.FEATURES), random.normal(size=(2, 2)))
    x, _, n_lines = line_quality.line_features(["a b\nc", None, "x x x\n\nY! 5\n|", "", "one\ntwo\nthree\nfour\nfive."])
    assert n_lines.tolist() == [2, 1, 4, 1, 5]
    good, _ = model.marginals(x, n_lines)
    ends = np.cumsum(n_lines)
    for a, b in zip([0, *ends[:-1]], ends):
        assert np.allclose(good[a:b], brute_marginals(model, x[a:b]))


def test_features_do_not_depend_on_neighbouring_texts():
    texts = ["  lead", "", "a a\nb", None, "\n", "x " * 500]
    together, _, _ = line_quality.line_features(texts)
    alone = np.concatenate([line_quality.line_features([t])[0] for t in texts])
    assert np.array_equal(together, alone)


def test_fit_and_score(spark):
    rows = [(i, f"This is a calm and plain sentence number {i}.\nIt ends here." if i % 2 else f"BUY!! NOW!! {i}\n$$$ | $$$") for i in range(200)]
    docs = spark.createDataFrame([*rows, (None, None), (7, "")], "doc_id long, text string")
    labels = spark.createDataFrame([(i, i % 2) for i in range(100)] + [(None, 1), (5, None)], "doc_id long, quality int")
    model = line_quality.fit(docs, labels)
    scores = dict(docs.where("doc_id >= 100").select("doc_id", model.score(docs.text)).collect())
    assert all((score >= 0.5) == bool(i % 2) for i, score in scores.items())
    assert docs.select(model.score(docs.text).alias("s")).where("s between 0 and 1").count() == 202
    assert line_quality.fit(docs, labels.limit(0)).scores(["x"]).tolist() == [0.5]


def without_shared_lines(rows, least=5):
    key = lambda line: line.strip(" \t\n\x0b\x0c\r").translate({c: c + 32 for c in range(65, 91)})
    holders = defaultdict(set)
    for doc, text in rows:
        for line in (text or "").split("\n"):
            if doc is not None and len(key(line)) >= 40:
                holders[key(line)].add(doc)
    gone = lambda doc, line: doc is not None and len(holders[key(line)]) >= least and doc != max(holders[key(line)])
    return sorted((str(doc), "\n".join(x for x in (text or "").split("\n") if not gone(doc, x))) for doc, text in rows)


def shared_rows():
    rows = [(i, f"own {i}\n {LONG.upper() if i % 2 else LONG}\t\n{LONG}\nend") for i in range(6)]
    rows += [(i, f"{LONG} again\nshort\nshort") for i in range(10, 14)]
    return [*rows, (13, f"{LONG} again"), (20, None), (21, ""), (None, LONG), (5, LONG), (5, LONG)]


def test_line_dedup(spark):
    docs = spark.createDataFrame([(*r, 1, 2) for r in shared_rows()], "doc_id long, text string, n_lines long, key long")
    cleaned = line_dedup.dedup_lines(docs)
    assert sorted((str(r.doc_id), r.text) for r in cleaned.collect()) == without_shared_lines(shared_rows())
    assert line_dedup.dedup_lines(docs.limit(0)).count() == 0


def test_documents_can_be_removed_again(spark):
    docs = spark.createDataFrame(shared_rows(), "doc_id long, text string")
    held = line_dedup.postings(docs.where("doc_id < 5"))
    grown = line_dedup.add_documents(held, docs.where("doc_id >= 5"))
    frequent = line_dedup.frequent_keys(grown).collect()
    assert [(r.n_documents, r.last_doc) for r in frequent] == [(6, 5)]
    back = line_dedup.remove_documents(grown, docs.where("doc_id >= 4"))
    assert line_dedup.frequent_keys(back).count() == 0
    changes = spark.createDataFrame([(frequent[0].key, True), (77, True)], "key long, added boolean")
    filters = line_dedup.update_filters(None, changes)
    after = line_dedup.update_filters(filters, spark.createDataFrame([(77, False)], "key long, added boolean"))
    keys = spark.createDataFrame([([frequent[0].key, None, 77],), (None,), ([],)], "keys array<long>")
    assert [r.at for r in keys.select(line_dedup.may_be_frequent(filters, keys["keys"]).alias("at")).collect()] == [[0, 2], [], []]
    assert keys.select(line_dedup.may_be_frequent(after, keys["keys"]).alias("at")).first().at == [0]


def test_cuckoo_filter():
    keys = np.random.default_rng(3).integers(-(2**63), 2**63 - 1, 31_000)
    table = line_dedup.CuckooFilter()
    table.insert(keys)
    prints, one, two = line_dedup._places(keys)
    held = lambda: (table.slots[one] == prints[:, None]).any(1) | (table.slots[two] == prints[:, None]).any(1)
    assert held().all() and not table.over_full
    table.delete(keys[:30_000])
    assert held()[30_000:].all() and held()[:30_000].mean() < 0.01
    table.insert(keys)
    assert table.over_full


def distance_within(item, text):
    row = [0] * (len(text) + 1)
    for i, a in enumerate(item, 1):
        before, row = row, [i]
        for j, b in enumerate(text, 1):
            row.append(min(before[j - 1] + (a != b), before[j] + 1, row[-1] + 1))
    return min(row)


@settings(max_examples=200, deadline=None)
@given(st.text("abc ", min_size=1, max_size=80), st.text("abc ", max_size=120))
def test_edit_distance(item, text):
    masks = benchmark_leaks.ItemSearch((item,)).masks[0]
    assert benchmark_leaks.edit_distance_within(item, masks, text) == distance_within(item, text)


@pytest.mark.parametrize("blocks", [1, 3])
def test_leaks(spark, monkeypatch, blocks):
    item = "what is the name of the river that runs through the old town near the castle on the hill"
    edited = item.replace("river", "rivver").replace("castle", "cstle").upper()
    monkeypatch.setattr(benchmark_leaks, "BLOCK_CHARS", 2 * len(item) // blocks + 5)
    docs = spark.createDataFrame([(1, f"so: {item}?"), (2, f"x\n{edited}"), (3, item[:60]), (4, None), (5, ""), (None, item)], "doc_id long, text string")
    items = spark.createDataFrame([("a", item), ("b", item + " "), ("c", None), ("d", " ")], "item_id string, text string")
    got = {r.doc_id: sorted((x.item_id, x.distance) for x in r.leaks) for r in benchmark_leaks.with_leaks(docs, items).collect()}
    assert got == {1: [("a", 0), ("b", 0)], 2: [("a", 2), ("b", 2)], 3: [], 4: [], 5: [], None: [("a", 0), ("b", 0)]}
    assert [r.leaks for r in benchmark_leaks.with_leaks(docs, items.limit(0)).collect()] == [[]] * 6
