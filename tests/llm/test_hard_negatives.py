"""Hard negatives against a plain search over all rows."""

import math
import random

import numpy as np
from pyspark.sql import functions as F

from labtally.llm.hard_negatives import hard_negatives

SCHEMA = "vec_id long, label int, embedding array<float>, score string"


def brute_force(rows, is_anchor, positives, negatives, low, high):
    usable = [
        (i, label, [math.floor(256 * x) for x in v])
        for i, label, v, _ in rows
        if label is not None and v is not None and all(x is not None and math.isfinite(x) for x in v)
    ]
    out = []
    for a, label, v in {r[0]: r for r in usable if is_anchor(r[0])}.values():
        scored = sorted((-sum(x * y for x, y in zip(v, w)), i, other) for i, other, w in usable if i != a)
        for p, positive, _ in [s for s in scored if s[2] == label][:positives]:
            within = [s for s in scored if s[2] != label and low * -p <= 100 * -s[0] <= high * -p][:negatives]
            out += [(a, positive, rank, i, -p, -s) for rank, (s, i, _) in enumerate(within, 1)]
    return sorted(out)


def vectors(n, seed, spread=1.0):
    rnd = random.Random(seed)
    common = [0.5, 0.25, 0.5, 0.0]  # a third of all rows are equal
    for i in range(n):
        yield i, rnd.randrange(3), common if rnd.random() < 0.33 else [rnd.choice([0.25, 0.5, rnd.gauss(0.3, spread)]) for _ in range(4)], "x"


def test_equals_plain_search(spark):
    rows = [
        *((i, label, [float(np.float32(x)) for x in v], s) for i, label, v, s in vectors(700, 1)),  # as a column of floats holds them
        (1000, None, [1.0] * 4, None), (1010, 1, None, None), (1020, 1, [1.0, None, 1.0, 1.0], None),
        (1030, 1, [float("nan")] * 4, None), (1040, 2, [float("inf")] * 4, None), (1050, 2, [], None), (1060, 0, [0.5, 0.5], None), (1070, 2, [-0.5] * 4, None),
    ]
    df = spark.createDataFrame(rows, SCHEMA).repartition(4)
    for at_once in (1000, 20):
        got = hard_negatives(df, F.col("vec_id") % 10 == 0, anchors_at_once=at_once)
        assert sorted(map(tuple, got.collect())) == brute_force(rows, lambda i: i % 10 == 0, 5, 10, 30, 90)
    got = hard_negatives(df, F.col("vec_id") % 50 == 0, positives=2, negatives=300, percent=(0, 100))
    assert sorted(map(tuple, got.collect())) == brute_force(rows, lambda i: i % 50 == 0, 2, 300, 0, 100)


def test_large_components_are_exact(spark):
    rows = [(i, i % 2, [float(2**20 + i), float(2**22), 3.0], None) for i in range(30)]
    got = hard_negatives(spark.createDataFrame(rows, SCHEMA), F.col("vec_id") == 0, percent=(30, 100))
    assert sorted(map(tuple, got.collect())) == brute_force(rows, lambda i: i == 0, 5, 10, 30, 100)


def test_no_rows(spark):
    empty = spark.createDataFrame([], SCHEMA)
    assert hard_negatives(empty, F.col("vec_id") == 0).count() == 0
    assert hard_negatives(spark.createDataFrame([(1, 1, [1.0], None)], SCHEMA), F.col("vec_id") == 0).count() == 0
