"""Reversible removal of lines that many documents share.

The exact state is a table of postings: which document holds which line key.
Documents can be added to it and removed from it at any time; a key's
reference count is the number of its documents.  Keys with ``min_documents``
or more are frequent, and their lines go from every document but the one with
the largest id.

Frequent keys also stand in sharded cuckoo filters, which support deletion, so
they follow the table both ways.  Most lines of a corpus are rare: the filters
tell them apart inside the scan, and only lines that may be frequent are
joined with the exact table.  The filters have a fixed size and can always be
broadcast; a shard that is over full lets everything through to the exact join.

A line's key is the line without ASCII white space at both ends and with A-Z
in lower case.  Null and empty texts are one empty line.  Rows that share a
doc_id count as one document, and each keeps or loses its own lines.  Documents
without an id hold no postings and stay as they are.
"""

from __future__ import annotations

from string import ascii_lowercase, ascii_uppercase

import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.pandas.functions import arrow_udf
from pyspark.sql.types import StringType

from labtally.llm.tables import free_names
from labtally.session import checkpoint_dir

MIN_CHARACTERS = 40
MIN_DOCUMENTS = 5
SHARDS = 64
BUCKETS = 1 << 13
SLOTS = 4
MAX_MOVES = 500
FILTER_SCHEMA = "shard int, slots binary, n_keys long, over_full boolean"


def line_keys(lines: Column) -> Column:
    """64-bit keys of an array of lines; null for lines that are too short."""

    def key(line: Column) -> Column:
        plain = F.btrim(line, F.lit(" \t\n\x0b\x0c\r"))
        ascii_only = F.octet_length(plain) == F.char_length(plain)
        small = F.when(ascii_only, F.lower(plain)).otherwise(F.translate(plain, ascii_uppercase, ascii_lowercase))
        return F.when(F.char_length(plain) >= MIN_CHARACTERS, F.xxhash64(small))

    return F.transform(lines, key)


def lines_of(text: Column) -> Column:
    return F.split(F.coalesce(text, F.lit("")), "\n", -1)


# --- exact postings -------------------------------------------------------


def postings(docs: DataFrame) -> DataFrame:
    """(key, doc_id) of every long enough line, once for each document."""
    keys = F.array_distinct(F.filter(line_keys(lines_of(F.col("text"))), lambda k: k.isNotNull()))
    return docs.where(F.col("doc_id").isNotNull()).select("doc_id", F.explode(keys).alias("key"))


def add_documents(held: DataFrame, docs: DataFrame) -> DataFrame:
    """Postings after ``docs`` are added."""
    return held.unionByName(postings(docs))


def remove_documents(held: DataFrame, doc_ids: DataFrame) -> DataFrame:
    """Postings after the documents in ``doc_ids`` (column doc_id) are deleted."""
    return held.join(doc_ids.select("doc_id").distinct(), "doc_id", "left_anti")


def frequent_keys(held: DataFrame, min_documents: int = MIN_DOCUMENTS) -> DataFrame:
    """(key, n_documents, last_doc) of keys that enough documents hold."""
    counts = held.groupBy("key").agg(F.count_distinct("doc_id").alias("n_documents"), F.max("doc_id").alias("last_doc"))
    return counts.where(F.col("n_documents") >= min_documents)


# --- cuckoo filters -------------------------------------------------------


def _places(keys: np.ndarray) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Fingerprint (never 0) and first and second bucket of 64-bit keys."""
    k = keys.astype(np.int64).view(np.uint64)
    print_ = ((k >> np.uint64(40)) & np.uint64(0xFFFF)).astype(np.int64)
    print_[print_ == 0] = 1
    first = ((k >> np.uint64(8)) & np.uint64(BUCKETS - 1)).astype(np.int64)
    return print_, first, first ^ _jump(print_)


def _jump(print_):
    return (print_ * 0x5BD1 + 1) & (BUCKETS - 1)


def _shard(keys: np.ndarray) -> np.ndarray:
    return keys.astype(np.int64) & (SHARDS - 1)


class CuckooFilter:
    """Set of 16-bit fingerprints in buckets of four, with insertion and deletion."""

    def __init__(self, slots: bytes | None = None, n_keys: int = 0, over_full: bool = False):
        table = np.zeros((BUCKETS, SLOTS), np.uint16) if slots is None else np.frombuffer(slots, np.uint16).reshape(BUCKETS, SLOTS).copy()
        self.slots, self.n_keys, self.over_full = table, n_keys, over_full

    def insert(self, keys: np.ndarray) -> None:
        if self.over_full or self.n_keys + len(keys) > 0.95 * BUCKETS * SLOTS:
            self.over_full, self.n_keys = True, self.n_keys + len(keys)
            return
        for print_, one, two in zip(*(a.tolist() for a in _places(keys))):
            self.n_keys += 1
            for at in (one, two):
                free = np.flatnonzero(self.slots[at] == 0)
                if len(free):
                    self.slots[at, free[0]] = print_
                    break
            else:
                at = two
                for move in range(MAX_MOVES):
                    slot = (print_ + move) % SLOTS
                    print_, self.slots[at, slot] = int(self.slots[at, slot]), print_
                    at ^= _jump(print_)
                    free = np.flatnonzero(self.slots[at] == 0)
                    if len(free):
                        self.slots[at, free[0]] = print_
                        break
                else:
                    self.over_full = True

    def delete(self, keys: np.ndarray) -> None:
        """Remove keys that were inserted before.  An over-full filter keeps letting everything through."""
        self.n_keys -= len(keys)
        if self.over_full:
            return
        for print_, one, two in zip(*(a.tolist() for a in _places(keys))):
            for at in (one, two):
                found = np.flatnonzero(self.slots[at] == print_)
                if len(found):
                    self.slots[at, found[0]] = 0
                    break


def update_filters(filters: DataFrame | None, changes: DataFrame) -> DataFrame:
    """Filters after ``changes`` (key, added boolean): keys that became frequent or ceased to be."""
    spark = changes.sparkSession
    held = filters if filters is not None else spark.createDataFrame([], FILTER_SCHEMA)
    shard = F.col("key").bitwiseAND(F.lit(SHARDS - 1).cast("long")).cast("int")

    def apply(old: pd.DataFrame, new: pd.DataFrame) -> pd.DataFrame:
        number = int((old if len(old) else new)["shard"].iloc[0])
        filter_ = CuckooFilter(*old[["slots", "n_keys", "over_full"]].iloc[0]) if len(old) else CuckooFilter()
        keys, added = new["key"].to_numpy(np.int64), new["added"].to_numpy(bool)
        filter_.delete(keys[~added])
        filter_.insert(keys[added])
        return pd.DataFrame({"shard": [number], "slots": [filter_.slots.tobytes()], "n_keys": [filter_.n_keys], "over_full": [filter_.over_full]})

    by_shard = changes.select(shard.alias("shard"), "key", "added").groupBy("shard")
    return held.groupBy("shard").cogroup(by_shard).applyInPandas(apply, FILTER_SCHEMA)


def may_be_frequent(filters: DataFrame, keys: Column) -> Column:
    """Positions of those keys of an array that the filters let through."""
    table = np.zeros((SHARDS, BUCKETS, SLOTS), np.uint16)
    over_full = np.zeros(SHARDS, bool)
    for row in filters.collect():  # at most SHARDS rows of fixed size
        table[row.shard] = np.frombuffer(row.slots, np.uint16).reshape(BUCKETS, SLOTS)
        over_full[row.shard] = row.over_full
    shared = filters.sparkSession.sparkContext.broadcast((table, over_full))

    @arrow_udf("array<int>")
    def probe(lists: pa.Array) -> pa.Array:
        slots, full = shared.value
        ends = lists.offsets.to_numpy()
        values = lists.values[ends[0] : ends[-1]]
        valid = values.is_valid().to_numpy(zero_copy_only=False)
        k = values.fill_null(0).to_numpy()
        shard, (print_, one, two) = _shard(k), _places(k)
        hit = valid & (full[shard] | (slots[shard, one] == print_[:, None]).any(1) | (slots[shard, two] == print_[:, None]).any(1))
        at = np.flatnonzero(hit)
        row = np.searchsorted(ends - ends[0], at, "right") - 1
        offsets = np.searchsorted(at, ends - ends[0]).astype(np.int32)
        return pa.ListArray.from_arrays(pa.array(offsets), pa.array((at - (ends - ends[0])[row]).astype(np.int32)))

    return probe(keys)


# --- removal --------------------------------------------------------------


@arrow_udf(StringType())
def without_lines(texts: pa.Array, dropped: pa.Array) -> pa.Array:
    """Each text without the lines at the given positions."""

    def kept(text: str, positions: list[int]) -> str:
        gone = set(positions)
        return "\n".join(line for i, line in enumerate(text.split("\n")) if i not in gone)

    return pa.array([kept(t or "", d) if d else t or "" for t, d in zip(texts.to_pylist(), dropped.to_pylist())], pa.string())


def drop_frequent_lines(docs: DataFrame, frequent: DataFrame, filters: DataFrame) -> DataFrame:
    """``docs`` with cleaned ``text``, ``n_lines`` (before) and ``n_dropped``."""
    line_doc, line_row, gone = free_names(docs, "line_doc", "line_row", "gone")
    row = F.xxhash64("doc_id", "text")
    keys = docs.select(F.col("doc_id").alias(line_doc), row.alias(line_row), line_keys(lines_of(F.col("text"))).alias("keys")).where(F.col(line_doc).isNotNull())
    probed = keys.withColumn("at", may_be_frequent(filters, F.col("keys"))).where(F.size("at") > 0)
    candidates = probed.select(line_doc, line_row, F.explode(F.transform("at", lambda i: F.struct(i.alias("i"), F.get("keys", i).alias("key")))).alias("c"))
    exact = candidates.select(line_doc, line_row, "c.*").join(frequent.select("key", "last_doc"), "key")
    dropped = exact.where(F.col(line_doc) != F.col("last_doc")).groupBy(line_doc, line_row).agg(F.collect_set("i").alias(gone))
    joined = docs.join(dropped.hint("shuffle_hash"), (row == F.col(line_row)) & (docs["doc_id"] == F.col(line_doc)), "left")
    return joined.withColumns(
        {
            "n_lines": F.size(lines_of(F.col("text"))).cast("long"),
            "n_dropped": F.coalesce(F.size(gone), F.lit(0)).cast("long"),
            "text": without_lines("text", gone),
        }
    ).drop(line_doc, line_row, gone)


def dedup_lines(docs: DataFrame, min_documents: int = MIN_DOCUMENTS) -> DataFrame:
    """Index ``docs`` from nothing and clean them: see ``drop_frequent_lines``."""
    checkpoint_dir(docs.sparkSession)
    frequent = frequent_keys(postings(docs), min_documents).checkpoint()
    filters = update_filters(None, frequent.select("key", F.lit(True).alias("added")))
    return drop_frequent_lines(docs, frequent, filters)
