"""Hard negatives: rows of another label that score nearly as high as an anchor's own kind.

Scores are exact integer inner products of vectors whose components are rounded
down to 1/256.  An anchor's positives are the best other rows of its label.  For
each of them, the negatives wanted are the best rows of other labels that score
between two percentages of the positive's score.

The windows of an anchor's positives overlap.  Their upper limits split all
scores into disjoint slots instead: a row falls in the slot of the smallest
limit that it does not exceed.  Every task keeps only the best rows of each
slot, which is all that any window can need, and a window's answer is merged from
its own slot and those below it.  So the rows are scored once for all windows.

Anchors are taken in blocks of ``ANCHORS_AT_ONCE``, so what goes through the
driver and to all executors stays bounded.  Each block reads the rows twice.

Rows without an id or a label, and those whose vector is null or holds a null or
a component that is not finite, take no part.  Vectors of different length are
multiplied as far as both go.  Products beyond 64 bits count as the largest or
smallest such number.  Ties go to the smaller id.  An anchor given twice counts
once and is no partner of itself; any other repeated row counts each time.
Without anchors or rows the result is empty.  Other columns are not read.
"""

from __future__ import annotations

from collections.abc import Iterable, Iterator
from dataclasses import dataclass
from functools import reduce
from math import ceil

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from labtally.session import checkpoint_dir

SCALE = 256
ANCHORS_AT_ONCE = 20_000
TILE = 1024  # anchors that a task compares with a batch of rows at once
FOUND = "anchor_id bigint, slot int, score bigint, vec_id bigint"
LOWEST = np.iinfo(np.int64).min


@dataclass
class Vectors:
    """Usable rows of a batch; vectors hold whole numbers and are filled up with zeros."""

    ids: np.ndarray
    labels: np.ndarray
    vectors: np.ndarray

    @classmethod
    def read(cls, rows: pa.RecordBatch | pa.Table) -> Vectors:
        part = rows.filter(pc.and_(pc.and_(pc.is_valid(rows["vec_id"]), pc.is_valid(rows["label"])), pc.is_valid(rows["embedding"])))
        column = part["embedding"]
        sizes = pc.list_value_length(column).to_numpy(zero_copy_only=False).astype(int) if part.num_rows else np.zeros(0, int)
        values = pc.list_flatten(column).to_numpy(zero_copy_only=False).astype(float)
        row = np.repeat(np.arange(len(sizes)), sizes)
        vectors = np.zeros((len(sizes), max(sizes, default=0)))
        vectors[row, np.arange(len(row)) - np.repeat(np.cumsum(sizes) - sizes, sizes)] = np.floor(values * SCALE)
        usable = np.isfinite(vectors).all(1)
        return cls(*(part[c].to_numpy(zero_copy_only=False)[usable].astype(np.int64) for c in ("vec_id", "label")), vectors[usable])

    def part(self, of: slice | np.ndarray) -> Vectors:
        return Vectors(self.ids[of], self.labels[of], self.vectors[of])


def products(a: np.ndarray, b: np.ndarray) -> np.ndarray:
    """Exact inner products of all rows of ``a`` with all of ``b``."""
    width = min(a.shape[1], b.shape[1])
    a, b = a[:, :width], b[:, :width]
    largest = np.abs(b).max(initial=0) * width
    wide = np.abs(a).max(1, initial=0) * largest >= 2.0**53  # sums that doubles can't hold exactly
    out = (np.where(wide[:, None], 0, a) @ (np.zeros_like(b) if wide.all() else b).T).astype(np.int64)
    if wide.any():
        whole = np.frompyfunc(int, 1, 1)
        out[wide] = np.clip(whole(a[wide]) @ whole(b).T, LOWEST, np.iinfo(np.int64).max).astype(np.int64)
    return out


def best_rows(rows: DataFrame, anchors: Vectors, k: int, same_label: bool, limits: np.ndarray, least: np.ndarray) -> DataFrame:
    """The best ``k`` rows of every task for each anchor and slot.

    ``limits`` holds the upper limits of each anchor's slots in descending order,
    ``least`` the smallest score that it can use.
    """
    shared = rows.sparkSession.sparkContext.broadcast((anchors, limits, least))

    def trimmed(pool: np.ndarray) -> np.ndarray:
        """Columns (anchor and slot, score, id), of which the best ``k`` of each first value stay."""
        pool = pool[:, np.lexsort((pool[2], -pool[1], pool[0]))]
        first = np.searchsorted(pool[0], pool[0])
        return pool[:, np.arange(pool.shape[1]) - first < k]

    def search(parts: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        anchors, limits, least = shared.value
        n_slots = limits.shape[1]
        pools = [np.zeros((3, 0), np.int64) for _ in range(0, len(anchors.ids), TILE)]
        worst = np.full((len(anchors.ids), n_slots), LOWEST)  # what a row must reach to count
        for part in parts:
            some = Vectors.read(part)
            for tile, low in enumerate(range(0, len(anchors.ids), TILE)):
                at = slice(low, low + TILE)
                score = products(some.vectors, anchors.vectors[at])
                slot = -np.ones(score.shape, np.int64)
                for limit in limits[at].T:
                    slot += score <= limit
                fits = ((some.labels[:, None] == anchors.labels[at]) == same_label) & (some.ids[:, None] != anchors.ids[at])
                fits &= (slot >= 0) & (score >= least[at]) & (score >= worst[at][np.arange(score.shape[1]), slot])
                row, anchor = np.nonzero(fits)
                group = (low + anchor) * n_slots + slot[row, anchor]
                pools[tile] = pool = trimmed(np.concatenate([pools[tile], [group, score[row, anchor], some.ids[row]]], 1))
                last = np.arange(k - 1, pool.shape[1])
                last = last[pool[0, last] == pool[0, last - k + 1]]
                worst.ravel()[pool[0, last]] = pool[1, last]
        group, score, ids = np.concatenate([np.zeros((3, 0), np.int64), *pools], 1)
        columns = [pa.array(anchors.ids[group // n_slots]), pa.array(group % n_slots, pa.int32()), pa.array(score), pa.array(ids)]
        yield pa.RecordBatch.from_arrays(columns, ["anchor_id", "slot", "score", "vec_id"])

    found = rows.select("vec_id", "label", "embedding").mapInArrow(search, FOUND)
    ranked = F.row_number().over(Window.partitionBy("anchor_id", "slot").orderBy(F.desc("score"), "vec_id"))
    return found.withColumn("place", ranked).where(F.col("place") <= k)


def negatives_of(rows: DataFrame, anchors: Vectors, positives: int, negatives: int, percent: tuple[int, int]) -> DataFrame:
    """Hard negatives of one block of anchors."""
    n = len(anchors.ids)
    anything = np.full(n, LOWEST)
    found = best_rows(rows, anchors, positives, True, np.full((n, 1), np.iinfo(np.int64).max), anything)
    # Nothing lies between two percentages of a negative score.
    wanted = found.where("score >= 0").select("anchor_id", "place", F.col("vec_id").alias("positive_id"), F.col("score").alias("positive_score")).checkpoint()

    order = np.argsort(anchors.ids)
    limits, least = np.full((n, positives), LOWEST), np.full(n, np.iinfo(np.int64).max)
    for r in wanted.collect():
        i = order[np.searchsorted(anchors.ids, r.anchor_id, sorter=order)]
        limits[i, r.place - 1] = r.positive_score * percent[1] // 100
        least[i] = min(least[i], -(-r.positive_score * percent[0] // 100))
    by_slot = best_rows(rows, anchors, negatives, False, limits, least).drop("place")
    within = by_slot.join(wanted, "anchor_id").where(
        (F.col("slot") >= F.col("place") - 1) & F.expr(f"cast(score as decimal(19, 0)) * 100 >= cast(positive_score as decimal(19, 0)) * {int(percent[0])}")
    )
    rank = F.row_number().over(Window.partitionBy("anchor_id", "positive_id", "place").orderBy(F.desc("score"), "vec_id"))
    return within.select(
        "anchor_id", "positive_id", rank.alias("rank"), F.col("vec_id").alias("negative_id"), "positive_score", F.col("score").alias("negative_score")
    ).where(F.col("rank") <= negatives)


def hard_negatives(
    rows: DataFrame, is_anchor: Column, positives: int = 5, negatives: int = 10, percent: tuple[int, int] = (30, 90), anchors_at_once: int = ANCHORS_AT_ONCE
) -> DataFrame:
    """For each anchor and positive, the best ``negatives`` rows within ``percent`` of the positive's score.

    ``rows`` holds ``vec_id``, ``label`` and ``embedding``; ``is_anchor`` tells which of them are anchors.
    """
    checkpoint_dir(rows.sparkSession)
    anchors = rows.where(is_anchor & F.col("label").isNotNull()).select(F.col("vec_id").cast("long"), F.col("label").cast("long"), "embedding")
    blocks = max(1, ceil(anchors.count() / anchors_at_once))
    results = []
    for block in range(blocks):
        own = Vectors.read(anchors.where(F.pmod(F.xxhash64("vec_id"), F.lit(blocks)) == block).toArrow())
        results.append(negatives_of(rows, own.part(np.unique(own.ids, return_index=True)[1]), positives, negatives, percent))
    return reduce(DataFrame.unionByName, results)
