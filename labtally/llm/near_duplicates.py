"""Groups of near-duplicate documents from MinHash bands and odd sketches.

A document is its set of distinct five-word shingles.  Two documents are linked
where their sets overlap by at least a given share of their union, 85 % unless
told otherwise; linked documents and whatever they reach form a group.

1. Every text gets MinHash samples.  Bands of five samples bring similar texts
   into common buckets; there are as many as it takes to miss a link at the
   threshold with a chance of 1 in 100,000.  The samples are also folded into an odd
   sketch: a bitmap that holds the parity of the samples falling on each bit.
2. Texts with equal sets are one class and count once from here on.
3. In each bucket all classes are compared with the first one only.  Most of
   a large bucket is joined by that.
4. Where a bucket still holds several groups, their sets are compared in blocks
   of bounded size, so no pair of different groups stays untested, and no group
   of copies is ever expanded into pairs.

Candidates whose sketches differ in too many bits for any similarity near the
threshold are dropped; all others are confirmed on the full sets.

Texts with fewer than five words are one shingle of all their words.  Texts
without words are linked with nothing.  Rows that share a doc_id are one
document.  Rows without a doc_id are linked with nothing and kept.
"""

from __future__ import annotations

import math

import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.pandas.functions import arrow_udf

from labtally.llm.hashing import batches, mixed, multipliers, window_hashes, word_hashes
from labtally.session import checkpoint_dir

SHINGLE_WORDS = 5
SIMILAR_PERCENT = 85
ROWS = 5
MISSED = 1e-5
SKETCH_WORDS = 8
SKETCH_BITS = 64 * SKETCH_WORDS
BLOCK = 500  # classes of a bucket compared in one task, twice as many at most
COLUMNS = 4096
SKETCH = "struct<n:int,set_a:bigint,set_b:bigint,bands:array<bigint>,odd:array<bigint>>"


def bands_for(percent: int) -> int:
    """Bands that together miss a link at the threshold with a chance of ``MISSED``; 20 at 85 %, 29 at 80 %."""
    return math.ceil(math.log(MISSED) / math.log1p(-((percent / 100) ** ROWS))) if percent < 100 else 1


def most_bits(percent: int) -> int:
    """Bits in which the sketches of two texts at the threshold may differ.

    At 85 %, 15 of 100 samples differ, which flips about 28 bits; 36 samples (six
    standard deviations more) flip 63, and 27 more leave room for chance.
    """
    samples, differ = bands_for(percent) * ROWS, 1 - percent / 100
    most = samples * differ + 6 * math.sqrt(samples * differ * (1 - differ))
    return int(SKETCH_BITS / 2 * (1 - math.exp(-4 * most / SKETCH_BITS))) + 27


MOST_BITS = most_bits(SIMILAR_PERCENT)


def shingle_sets(texts: list[str | None]) -> tuple[np.ndarray, np.ndarray]:
    """Sorted distinct shingle hashes of each text, one after the other, and their numbers."""
    words, n_words = word_hashes(texts, lower=True)
    text_of = np.repeat(np.arange(len(texts)), n_words)
    full = window_hashes(words, SHINGLE_WORDS)
    inner = text_of[: len(full)] == text_of[SHINGLE_WORDS - 1 :][: len(full)]
    sets = np.split(full[inner], np.cumsum(np.maximum(n_words - SHINGLE_WORDS + 1, 0))[:-1])
    first = np.cumsum(n_words) - n_words
    for i in np.flatnonzero((n_words > 0) & (n_words < SHINGLE_WORDS)):
        own = words[first[i] : first[i] + n_words[i]]
        sets[i] = mixed(window_hashes(own, len(own), seed=20 + len(own)))
    sets = [np.unique(s) for s in sets]
    return np.concatenate(sets) if sets else np.zeros(0, np.uint64), np.array([len(s) for s in sets], int)


def sketches(texts: list[str | None], percent: int = SIMILAR_PERCENT) -> list[np.ndarray]:
    """Size, two-part name of the set, band keys and odd sketch of each text."""
    n_bands = bands_for(percent)
    hashes, size = shingle_sets(texts)
    n, some = len(texts), np.flatnonzero(size)
    names, bands, odd = np.zeros((n, 2), np.uint64), np.zeros((n, n_bands), np.uint64), np.zeros((n, SKETCH_WORDS), np.uint64)
    if len(some):
        first = (np.cumsum(size) - size)[some]
        names[some] = np.stack([np.add.reduceat(mixed(hashes * m), first) for m in multipliers(2, 13)], 1)
        samples = np.stack([np.minimum.reduceat(hashes * m, first) for m in multipliers(n_bands * ROWS, 14)], 1)
        salted = mixed(samples ^ multipliers(n_bands * ROWS, 15))
        bands[some] = mixed((salted.reshape(-1, n_bands, ROWS) * multipliers(ROWS, 16)).sum(2, dtype=np.uint64))
        bit = salted % np.uint64(SKETCH_BITS)
        for k in range(n_bands * ROWS):
            odd[some, (bit[:, k] >> np.uint64(6)).astype(int)] ^= np.uint64(1) << (bit[:, k] & np.uint64(63))
    return [size, *names.T, bands, odd]


def _lists(values: np.ndarray) -> pa.Array:
    offsets = np.arange(len(values) + 1, dtype=np.int32) * values.shape[1]
    return pa.ListArray.from_arrays(pa.array(offsets), pa.array(values.reshape(-1).view(np.int64)))


def sketch_column(text: Column, percent: int) -> Column:
    @arrow_udf(SKETCH)
    def sketch(texts: pa.Array) -> pa.Array:
        parts = [sketches(batch, percent) for batch in batches(texts.to_pylist())] or [sketches([], percent)]
        size, a, b, bands, odd = (np.concatenate(x) for x in zip(*parts))
        columns = [pa.array(size, pa.int32()), pa.array(a.view(np.int64)), pa.array(b.view(np.int64)), _lists(bands), _lists(odd)]
        return pa.StructArray.from_arrays(columns, ["n", "set_a", "set_b", "bands", "odd"])

    return sketch(text)


def shingles_column(text: Column) -> Column:
    """The full set of shingle hashes of each text."""

    @arrow_udf("array<bigint>")
    def shingles(texts: pa.Array) -> pa.Array:
        parts = [shingle_sets(batch) for batch in batches(texts.to_pylist())] or [shingle_sets([])]
        hashes, size = (np.concatenate(x) for x in zip(*parts))
        offsets = np.concatenate([[0], np.cumsum(size)]).astype(np.int32)
        return pa.ListArray.from_arrays(pa.array(offsets), pa.array(hashes.view(np.int64)))

    return shingles(text)


def confirmed(pairs: DataFrame, classes: DataFrame, sets: DataFrame, percent: int) -> DataFrame:
    """Those of ``pairs`` (a, b) that are similar enough, first by sketch and then by full sets."""
    odd = classes.select("rep", "odd")
    differing = sum((F.bit_count(F.get("odd_a", F.lit(k)).bitwiseXOR(F.get("odd_b", F.lit(k)))) for k in range(SKETCH_WORDS)), F.lit(0))
    likely = pairs.join(odd.toDF("a", "odd_a"), "a").join(odd.toDF("b", "odd_b"), "b").where(differing <= most_bits(percent)).select("a", "b")
    common = F.size(F.array_intersect("set_a", "set_b"))
    union = F.size("set_a") + F.size("set_b") - common
    both = likely.join(sets.toDF("a", "set_a"), "a").join(sets.toDF("b", "set_b"), "b")
    return both.where(100 * common >= percent * union).select("a", "b")


def links_between_groups(members: DataFrame, sets: DataFrame, percent: int) -> DataFrame:
    """A link (a, b) for every two components of a bucket that have one.

    The members (band, key, rep, component, blocks) of a large bucket are dealt
    into blocks, and every two blocks meet in a task of their own.  Pairs are
    compared there by matrix products and never become rows.
    """
    own = F.pmod(F.xxhash64("rep"), F.col("blocks")).cast("int")
    dealt = members.withColumn("own", own).withColumn("other", F.explode(F.sequence(F.lit(0), F.col("blocks") - 1)))
    dealt = dealt.select("band", "key", F.least("own", "other").alias("i"), F.greatest("own", "other").alias("j"), "rep", "component")

    def linked(block: pd.DataFrame) -> pd.DataFrame:
        sizes = block["shingles"].map(len).to_numpy()
        _, element, count = np.unique(np.concatenate(block["shingles"].to_numpy()), return_inverse=True, return_counts=True)
        column = np.cumsum(count > 1) - 1  # elements of a single set can't be in common
        use = count[element] > 1
        row, column = np.repeat(np.arange(len(block)), sizes)[use], column[element[use]]
        common = np.zeros((len(block), len(block)), np.float32)
        order = np.argsort(column, kind="stable")
        row, column = row[order], column[order]
        for start in range(0, int(column[-1]) + 1 if len(column) else 0, COLUMNS):
            part = slice(*np.searchsorted(column, [start, start + COLUMNS]))
            held = np.zeros((len(block), COLUMNS), np.float32)
            held[row[part], column[part] - start] = 1
            common += held @ held.T
        union = sizes[:, None] + sizes - common
        component = block["component"].to_numpy()
        a, b = np.nonzero((100 * common >= percent * union) & (component[:, None] < component))
        found = pd.DataFrame({"x": component[a], "y": component[b], "a": block["rep"].to_numpy()[a], "b": block["rep"].to_numpy()[b]})
        return found.drop_duplicates(["x", "y"])[["a", "b"]]

    full = dealt.join(sets.toDF("rep", "shingles"), "rep")
    id_type = members.schema["rep"].dataType.simpleString()
    return full.groupBy("band", "key", "i", "j").applyInPandas(linked, f"a {id_type}, b {id_type}").distinct()


def groups(links: DataFrame) -> DataFrame:
    """(rep, component): the smallest node that each node of ``links`` (a, b) reaches.

    Every round takes the smallest group among a node's neighbours and then
    that group's own group, so long chains halve.
    """
    both = links.unionByName(links.select(F.col("b").alias("a"), F.col("a").alias("b"))).distinct().checkpoint()
    found = both.groupBy("a").agg(F.least("a", F.min("b")).alias("component")).withColumnRenamed("a", "rep").checkpoint()
    while True:
        near = both.join(found.toDF("b", "near"), "b").groupBy("a").agg(F.min("near").alias("near"))
        lower = found.join(near, F.col("rep") == F.col("a")).select("rep", F.col("component").alias("before"), F.least("component", "near").alias("next"))
        jump = found.toDF("next", "beyond")
        moved = lower.join(jump, "next").select("rep", "before", F.least("next", "beyond").alias("component")).checkpoint()
        if moved.where("component < before").isEmpty():
            return moved.select("rep", "component")
        found = moved.select("rep", "component")


def near_duplicates(docs: DataFrame, text: str = "text", percent: int = SIMILAR_PERCENT) -> DataFrame:
    """(doc_id, n_shingles, component_id, kept) for every row of ``docs``; ``percent`` is the similarity that links."""
    checkpoint_dir(docs.sparkSession)
    texts = docs.select("doc_id", F.col(f"`{text}`").alias("text"))
    sketched = texts.select("doc_id", sketch_column(F.col("text"), percent).alias("s")).select("doc_id", "s.*").checkpoint()

    usable = sketched.where("n > 0 and doc_id is not null")
    named = usable.groupBy("set_a", "set_b", "n").agg(F.min("doc_id").alias("rep"), F.min_by(F.struct("bands", "odd"), "doc_id").alias("s"))
    classes = named.select("set_a", "set_b", "n", "rep", "s.bands", "s.odd").checkpoint()

    members = classes.select("rep", "n", F.posexplode("bands").alias("band", "key"))
    shared = members.groupBy("band", "key").agg(F.min("rep").alias("first"), F.max("rep").alias("last")).where("first < last")
    members = members.join(shared, ["band", "key"]).select("band", "key", "rep", "n", "first").checkpoint()

    involved = members.select(F.col("rep").alias("doc_id")).distinct()
    sets = texts.join(involved, "doc_id").select("doc_id", shingles_column(F.col("text")).alias("shingles")).checkpoint()

    stars = members.where("first < rep").select(F.col("first").alias("a"), F.col("rep").alias("b")).distinct()
    links = confirmed(stars, classes, sets, percent).checkpoint()

    # What the first class of a bucket did not join still has to meet the others there.
    component = F.coalesce("component", "rep").alias("component")
    others = members.where("first < rep").join(groups(links), "rep", "left").select("band", "key", "rep", component)
    apart = others.groupBy("band", "key").agg(F.min("component").alias("low"), F.max("component").alias("high"), F.count("*").alias("size"))
    apart = apart.where("low < high").select("band", "key", F.ceil(F.col("size") / BLOCK).cast("int").alias("blocks"))
    joined = groups(links.unionByName(links_between_groups(others.join(apart, ["band", "key"]), sets, percent)))

    by_set = classes.join(joined, "rep", "left").select("set_a", "set_b", "n", component)
    # A document whose rows hold different sets links their groups.
    found = usable.select("doc_id", "set_a", "set_b", "n").join(by_set, ["set_a", "set_b", "n"]).select("doc_id", "n", "component")
    alone = sketched.where("n = 0 or doc_id is null").select("doc_id", "n", F.col("doc_id").alias("component"))
    kept = F.coalesce(F.col("doc_id") == F.col("component"), F.lit(True))
    return found.unionByName(alone).select("doc_id", F.col("n").cast("long").alias("n_shingles"), F.col("component").alias("component_id"), kept.alias("kept"))
