"""Removal of long passages that an earlier document already holds.

A passage is a window of 50 words.  Naming every window of a corpus would cost
more than the corpus itself, so texts are first compressed by rules that depend
on nearby words only (recompression): runs of a word get one name, and then, in
each of several rounds, every pair whose left name falls into one half of all
names and whose right name into the other is replaced by a name of its own.
Names are hashes, so all tasks agree on them without exchanging tables.

Every name remembers the words its making depended on.  Wherever two windows
are equal, they hold the same names at the same places, apart from those that
depended on words outside.  The smallest name inside a window is its anchor.
Neighbouring windows with the same anchor, about as far from their start, form a
stretch, and its key is the core that all of them contain.  Windows whose core
stands in no other document can't be repeated and are left alone.  Stretches
equal to one of an earlier document are removed whole; where only the core is
shared, the windows of the stretch are compared one by one; a text shows them
once and loses them at every place of the stretch.  Windows without an anchor are
stretches of their own, so the result is exact.

Words are runs of characters other than ASCII white space.  Null texts have no
words.  Rows with the same doc_id never remove each other's words, and rows
without a doc_id take no part.
"""

from __future__ import annotations

import re
from collections.abc import Callable

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.pandas.functions import arrow_udf

from labtally.llm.hashing import BATCH_CHARACTERS, batches, mixed, multipliers, word_hashes
from labtally.session import checkpoint_dir

WINDOW_WORDS = 50
CELL_WORDS = 25
ROUNDS = 3
WORD = re.compile(r"[^\x20\x09-\x0D]+")
BASE = int(multipliers(1, 31)[0])
STRETCH = "array<struct<key:bigint,stretch:bigint,size:int,first:array<int>>>"
STRETCHES = pa.list_(pa.struct([("key", pa.int64()), ("stretch", pa.int64()), ("size", pa.int32()), ("first", pa.list_(pa.int32()))]))


class Positions:
    """Hashes of any part of a series of numbers, whatever its place."""

    def __init__(self, numbers: np.ndarray):
        powers = np.full(len(numbers) + 1, BASE, np.uint64)
        inverse = np.full(len(numbers) + 1, pow(BASE, -1, 1 << 64), np.uint64)
        powers[0] = inverse[0] = 1
        self.inverse = np.cumprod(inverse, dtype=np.uint64)
        self.sums = np.concatenate([np.zeros(1, np.uint64), np.cumsum(numbers * np.cumprod(powers, dtype=np.uint64)[:-1], dtype=np.uint64)])

    def part(self, start: np.ndarray, end: np.ndarray) -> np.ndarray:
        return mixed((self.sums[end] - self.sums[start]) * self.inverse[start])


def compressed(words: np.ndarray, text_of: np.ndarray, rounds: int = ROUNDS) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Names after all rounds, each with the first and last word it depended on.

    Words beyond the ends of a text count as unknown: names that depend on
    them get a range that no window holds.
    """
    n, beyond = len(words), 1 << 40
    change = np.flatnonzero((words[1:] != words[:-1]) | (text_of[1:] != text_of[:-1])) + 1
    start = np.concatenate([[0], change])
    end = np.concatenate([change, [n]])
    text, size = text_of[start], (end - start).astype(np.uint64)
    name = np.where(size > 1, mixed(words[start] + size * multipliers(1, 32)), words[start])
    first_of_text, last_of_text = np.diff(text, prepend=-1) != 0, np.diff(text, append=-1) != 0
    low, high = np.where(first_of_text, -beyond, start - 1), np.where(last_of_text, beyond, end)
    for salt in multipliers(rounds, 33):
        right = (mixed(name ^ salt) >> np.uint64(63)).astype(bool)
        same = np.concatenate([text[1:] == text[:-1], [False]])  # a next name in the same text
        pair = same & ~right
        pair[:-1] &= right[1:]
        after = np.zeros(len(name), bool)
        after[1:] = pair[:-1]
        next_high = np.where(same, np.append(high[1:], beyond), beyond)
        last_low = np.where(np.concatenate([[False], same[:-1]]), np.append(-beyond, low[:-1]), -beyond)
        joined = mixed(name * multipliers(1, 34) + np.append(name[1:], np.uint64(0)) * multipliers(1, 35))
        name = np.where(pair, joined, name)
        low, high = np.where(right, last_low, low), np.where(right, high, next_high)
        name, low, high, text = name[~after], low[~after], high[~after], text[~after]
    return name, low, high


def owned(name: np.ndarray, low: np.ndarray, high: np.ndarray, window: int) -> tuple[np.ndarray, np.ndarray]:
    """First and last start of the windows in which each name is the first smallest one.

    Pointers to the previous name that is no larger, and to the next smaller one,
    bound them.  Names are random numbers, so few steps find most pointers.
    """
    first, last = high - window + 1, low.copy()
    left = right = np.arange(len(name))
    for step in range(1, len(name)):
        left = left[left >= step]
        left = left[low[left - step] >= first[left]]
        found = name[left - step] <= name[left]
        first[left[found]] = low[left[found] - step] + 1
        left = left[~found]
        right = right[right + step < len(name)]
        right = right[high[right + step] - window < last[right]]
        found = name[right + step] < name[right]
        last[right[found]] = high[right[found] + step] - window
        right = right[~found]
        if not len(left) and not len(right):
            break
    return first, last


def stretches(name: np.ndarray, low: np.ndarray, high: np.ndarray, places: Positions, sizes: np.ndarray, window: int, cell: int) -> tuple[np.ndarray, ...]:
    """Key, hash, first window and number of windows of each stretch, and the text it is in.

    ``low`` and ``high`` are the first and last place that each name depended on,
    and ``sizes`` the lengths of the texts.  A stretch has at most ``cell`` windows.
    """
    ends = np.cumsum(sizes)
    usable = (low >= 0) & (high - low < window)
    name, low, high = name[usable], low[usable], high[usable]
    text = np.searchsorted(ends, low, "right")
    first, last = owned(name, low, high, window)
    first, last = np.maximum(first, (ends - sizes)[text]), np.minimum(last, ends[text] - window)
    some = first <= last
    low, first, last = low[some], first[some], last[some]

    # Windows whose anchor lies about as far from their start have this core in common.
    nearest = (low - last) // cell
    n_cells = (low - first) // cell - nearest + 1
    of = np.repeat(np.arange(len(low)), n_cells)
    away = cell * (nearest[of] + np.arange(len(of)) - np.repeat(np.cumsum(n_cells) - n_cells, n_cells))
    core = low[of] - away
    begin, end = np.maximum(first[of], core - cell + 1), np.minimum(last[of], core) + 1
    key = places.part(core, core - cell + 1 + window)

    change = np.zeros((2, int(ends[-1]) + 1 if len(ends) else 1), np.int8)
    change[0, first] += 1
    change[0, last + 1] -= 1
    long = sizes >= window
    change[1, (ends - sizes)[long]] += 1
    change[1, (ends - window + 1)[long]] -= 1
    held, valid = np.cumsum(change, 1, dtype=np.int8)
    alone = np.flatnonzero(valid > held)
    begin, end = np.concatenate([begin, alone]), np.concatenate([end, alone + 1])
    key = np.concatenate([key, places.part(alone, alone + window)])
    order = np.argsort(begin)
    begin, end, key = begin[order], end[order], key[order]
    whole = mixed(places.part(begin, end + window - 1) + (end - begin).astype(np.uint64))
    text = np.searchsorted(ends, begin, "right")
    return key, whole, begin - (ends - sizes)[text], end - begin, text


def text_stretches(texts: list[str | None]) -> tuple[np.ndarray, ...]:
    return word_stretches(*word_hashes(texts))


def word_stretches(words: np.ndarray, n_words: np.ndarray, window: int = WINDOW_WORDS) -> tuple[np.ndarray, ...]:
    """``stretches`` of texts given as word hashes, by their compressed names."""
    name, low, high = compressed(words, np.repeat(np.arange(len(n_words)), n_words))
    return stretches(name, low, high, Positions(words), n_words, window, CELL_WORDS)


def stretch_column(text: Column, find: Callable[[list[str | None]], tuple[np.ndarray, ...]], batch_characters: int = BATCH_CHARACTERS) -> Column:
    """What ``find`` returns for each text; a stretch that a text holds several times is listed once, with all its places."""

    @arrow_udf(STRETCH)
    def listed(texts: pa.Array) -> pa.Array:
        out = [pa.array([], STRETCHES)]
        for batch in batches(texts.to_pylist(), batch_characters):
            key, whole, first, size, text_of = find(batch)
            order = np.lexsort((first, whole, text_of))
            whole, text_of = whole[order], text_of[order]
            new = np.ones(len(order), bool)
            new[1:] = (whole[1:] != whole[:-1]) | (text_of[1:] != text_of[:-1])
            at = np.flatnonzero(new)
            places = pa.ListArray.from_arrays(pa.array(np.append(at, len(order)), pa.int32()), pa.array(first[order], pa.int32()))
            columns = [pa.array(key[order][at].view(np.int64)), pa.array(whole[at].view(np.int64)), pa.array(size[order][at], pa.int32()), places]
            offsets = np.concatenate([[0], np.cumsum(np.bincount(text_of[at], minlength=len(batch)))])
            out.append(pa.ListArray.from_arrays(pa.array(offsets, pa.int32()), pa.StructArray.from_arrays(columns, ["key", "stretch", "size", "first"])))
        return pa.concat_arrays(out)

    return listed(text)


def window_lists(offsets: list[int], found: np.ndarray) -> pa.Array:
    """Lists of (at, name) from the two columns of ``found``."""
    at, name = (np.ascontiguousarray(c) for c in found.T)
    return pa.ListArray.from_arrays(pa.array(offsets, pa.int32()), pa.StructArray.from_arrays([pa.array(at.astype(np.int32)), pa.array(name)], ["at", "name"]))


def window_column(text: Column, ranges: Column) -> Column:
    """Hash of every window of the stretches in ``ranges`` (first, size), with its place at each place of its stretch."""

    @arrow_udf("array<struct<at:array<int>,name:bigint>>")
    def windows(texts: pa.Array, wanted: pa.Array) -> pa.Array:
        at, n_places, names, offsets = [np.zeros(0, int)], [np.zeros(1, int)], [np.zeros(0, np.int64)], [0]
        for text, parts in zip(texts.to_pylist(), wanted.to_pylist()):
            different = {p["first"][0]: p for p in parts or []}  # equal rows list the same stretches
            if different:
                shown = np.concatenate([first + np.arange(p["size"]) for first, p in different.items()])
                names.append(Positions(word_hashes([text])[0]).part(shown, shown + WINDOW_WORDS).view(np.int64))
                at += [np.add.outer(np.arange(p["size"]), p["first"]).ravel() for p in different.values()]
                n_places += [np.full(p["size"], len(p["first"])) for p in different.values()]
            offsets.append(offsets[-1] + sum(p["size"] for p in different.values()))
        ends = pa.array(np.cumsum(np.concatenate(n_places)), pa.int32())
        places = pa.ListArray.from_arrays(ends, pa.array(np.concatenate(at), pa.int32()))
        return pa.ListArray.from_arrays(pa.array(offsets, pa.int32()), pa.StructArray.from_arrays([places, pa.array(np.concatenate(names))], ["at", "name"]))

    return windows(text, ranges)


def without_column(text: Column, ranges: Column) -> Column:
    """Words outside all removed windows, joined by single spaces, with the counts of all and of removed words."""

    @arrow_udf("struct<kept:string,n_words:bigint,n_removed:bigint>")
    def cut(texts: pa.Array, removed: pa.Array) -> pa.Array:
        kept, n_words, n_removed = [], [], []
        for text, parts in zip(texts.to_pylist(), removed.to_pylist()):
            words = WORD.findall(text or "")
            n_words.append(len(words))
            left, position = [], 0
            for first, size in sorted((first, p["size"]) for p in parts or [] for first in p["first"]):
                left += words[position:first]
                position = max(position, first + size + WINDOW_WORDS - 1)
            left += words[position:]
            n_removed.append(len(words) - len(left))
            kept.append(" ".join(left))
        return pa.StructArray.from_arrays([pa.array(kept, pa.string()), pa.array(n_words, pa.int64()), pa.array(n_removed, pa.int64())], ["kept", "n_words", "n_removed"])

    return cut(text, ranges)


def drop_repeated_passages(docs: DataFrame) -> DataFrame:
    """(doc_id, text, n_words, n_removed) of every row, ``text`` being what is left."""
    checkpoint_dir(docs.sparkSession)
    texts = docs.select("doc_id", "text", F.hash("text").alias("text_id"))
    found = texts.where("doc_id is not null").select("doc_id", "text_id", F.explode(stretch_column(F.col("text"), text_stretches)).alias("s")).select("doc_id", "text_id", "s.*")

    shared = found.groupBy("key").agg(F.min("doc_id").alias("low"), F.max("doc_id").alias("high")).where("low < high").select("key")
    candidates = found.join(shared, "key").checkpoint()
    owners = candidates.groupBy("stretch").agg(F.min("doc_id").alias("owner"), F.min("key").alias("core"))
    kinds = owners.groupBy("core").agg((F.count("*") > 1).alias("mixed"))
    judged = candidates.join(owners.join(kinds, "core").select("stretch", "owner", "mixed").checkpoint(), "stretch")

    # Texts meet both lists below in one plan, so Spark shuffles them once.
    unsure = judged.where("doc_id = owner and mixed").select("doc_id", "text_id", "first", "size")
    part = F.struct("first", "size")
    unsure = unsure.groupBy("doc_id", "text_id").agg(F.collect_list(part).alias("parts"))
    looked_at = texts.join(unsure.hint("shuffle_hash"), ["doc_id", "text_id"], "left")
    windows = looked_at.select("doc_id", "text_id", F.explode(window_column(F.col("text"), F.col("parts"))).alias("w")).select("doc_id", "text_id", "w.*")
    earliest = windows.groupBy("name").agg(F.min("doc_id").alias("owner"), F.max("doc_id").alias("last")).where("owner < last")
    later = F.coalesce(F.col("doc_id") > F.col("owner"), F.lit(False))  # a plain comparison would filter the texts here only
    single = windows.join(earliest, "name").where(later).select("doc_id", "text_id", F.col("at").alias("first"), F.lit(1).alias("size"))

    removed = judged.where("doc_id > owner").select("doc_id", "text_id", "first", "size").unionByName(single)
    removed = removed.groupBy("doc_id", "text_id").agg(F.collect_list(part).alias("parts"))
    joined = texts.join(removed.hint("shuffle_hash"), ["doc_id", "text_id"], "left")
    return joined.select("doc_id", without_column(F.col("text"), F.col("parts")).alias("r")).select("doc_id", F.col("r.kept").alias("text"), "r.n_words", "r.n_removed")
