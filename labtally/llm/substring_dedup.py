"""Removal of every byte that lies in a repeated string of 400 bytes.

Texts are UTF-8 bytes, and a string counts as repeated if it also starts
anywhere else, in the same text or another.  As in ``passage_dedup``, windows
are not named one by one at first: each takes an anchor, the smallest of the
names that some places get from the bytes there, and neighbouring windows with
the same anchor, about as far from their start, form a stretch.  A stretch whose
common core occurs once rules out all its windows; stretches that occur twice are
repeated whole; only where different stretches share a core are their windows
compared one by one.

Null texts are empty.  Rows without a doc_id, and rows that share one, are texts
like any others.
"""

from __future__ import annotations

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.pandas.functions import arrow_udf

from labtally.llm.hashing import mixed, multipliers
from labtally.llm.passage_dedup import Positions, stretch_column, stretches, window_lists
from labtally.llm.tables import written

WINDOW_BYTES = 400
CELL_BYTES = 100
LETTERS = mixed(multipliers(256, 41))
NAME_BYTES = 16
CHOICE = np.uint32(2654435761)  # an odd number near 2^32 over the golden ratio, which spreads the bytes over the high bits
BATCH = 1 << 18


def text_stretches(texts: list[str | None]) -> tuple[np.ndarray, ...]:
    return byte_stretches([(t or "").encode() for t in texts])


def byte_stretches(raw: list[bytes], window: int = WINDOW_BYTES) -> tuple[np.ndarray, ...]:
    """``stretches`` of texts given as bytes; about every 16th place has a name, chosen by the bytes there."""
    data = np.frombuffer(b"".join(raw), np.uint8)
    sizes = np.array([len(r) for r in raw], int)
    places = Positions(LETTERS[data])
    four = np.zeros(max(0, len(data) - NAME_BYTES + 1), np.uint32)
    for k in range(4):
        four += data[k : k + len(four)].astype(np.uint32) << np.uint32(8 * k)
    at = np.flatnonzero((four * CHOICE) >> np.uint32(28) == 0)
    ends = np.cumsum(sizes)
    at = at[at + NAME_BYTES <= ends[np.searchsorted(ends, at, "right")]]
    return stretches(places.part(at, at + NAME_BYTES), at, at + NAME_BYTES - 1, places, sizes, window, CELL_BYTES)


def window_column(text: Column, ranges: Column) -> Column:
    """Place and hash of every window that starts in ``ranges`` (first, size)."""

    @arrow_udf("array<struct<at:int,name:bigint>>")
    def windows(texts: pa.Array, wanted: pa.Array) -> pa.Array:
        found, offsets = [np.zeros((0, 2), np.int64)], [0]
        for text, parts in zip(texts.to_pylist(), wanted.to_pylist()):
            if parts:
                at = np.unique(np.concatenate([np.arange(p["first"], p["first"] + p["size"]) for p in parts]))
                names = Positions(LETTERS[np.frombuffer(text.encode(), np.uint8)]).part(at, at + WINDOW_BYTES)
                found.append(np.stack([at, names.view(np.int64)], 1))
            offsets.append(offsets[-1] + (len(found[-1]) if parts else 0))
        return window_lists(offsets, np.concatenate(found))

    return windows(text, ranges)


def kept_column(text: Column, ranges: Column, single: Column) -> Column:
    """Bytes outside all removed windows, those of ``ranges`` and ``single`` ones, with the counts of all bytes, removed bytes and removed runs."""

    @arrow_udf("struct<kept:binary,n_bytes:bigint,n_removed:bigint,n_spans:bigint>")
    def cut(texts: pa.Array, removed: pa.Array, alone: pa.Array) -> pa.Array:
        rows = []
        for text, parts, places in zip(texts.to_pylist(), removed.to_pylist(), alone.to_pylist()):
            raw = (text or "").encode()
            left, position, spans = [], 0, 0
            windows = [(first, p["size"]) for p in parts or [] for first in p["first"]] + [(first, 1) for first in places or []]
            for first, size in sorted(windows):
                spans += first > position or not spans
                left.append(raw[position:first])
                position = max(position, first + size + WINDOW_BYTES - 1)
            kept = b"".join([*left, raw[position:]])
            rows.append((kept, len(raw), len(raw) - len(kept), spans))
        kept, n_bytes, n_removed, n_spans = zip(*rows) if rows else ([],) * 4
        numbers = [pa.array(x, pa.int64()) for x in (n_bytes, n_removed, n_spans)]
        return pa.StructArray.from_arrays([pa.array(kept, pa.binary()), *numbers], ["kept", "n_bytes", "n_removed", "n_spans"])

    return cut(text, ranges, single)


def drop_repeated_strings(docs: DataFrame) -> DataFrame:
    """(doc_id, kept, n_bytes, n_removed, n_spans) of every row."""
    texts = docs.select("doc_id", "text", F.xxhash64("doc_id", "text").alias("row"))
    found = texts.select("row", F.explode(stretch_column(F.col("text"), text_stretches, BATCH)).alias("s")).select("row", "s.*")

    n_places = F.sum(F.size("first")).alias("n")
    shared = found.groupBy("key").agg(n_places).where("n > 1").select("key")
    candidates = written(found.join(shared, "key"))
    classes = candidates.groupBy("stretch").agg(n_places, F.min("key").alias("core"))
    kinds = classes.groupBy("core").agg((F.count("*") > 1).alias("mixed"))
    judged = candidates.join(written(classes.join(kinds, "core").select("stretch", "n", "mixed")), "stretch")

    # One text of every kind of stretch shows its windows to the other kinds.
    part = F.struct("first", "size")
    shown = judged.where("mixed").groupBy("stretch").agg(F.min(F.struct("row", F.get("first", F.lit(0)).alias("first"), "size")).alias("s")).select("s.*")
    unsure = shown.groupBy("row").agg(F.collect_list(part).alias("parts"))
    looked_at = texts.join(unsure.hint("shuffle_hash"), "row", "left")
    windows = looked_at.select("row", F.explode(window_column(F.col("text"), F.col("parts"))).alias("w")).select("row", "w.*")
    # Rows that are equal in full show the same place twice, which is no repetition.
    place, equal = F.struct("row", "at"), Window.partitionBy("name")
    again = windows.withColumns({"low": F.min(place).over(equal), "high": F.max(place).over(equal)}).where("low < high")
    single = again.select("row", F.lit(None).cast("struct<first:array<int>,size:int>").alias("part"), "at")

    whole = judged.where("n > 1").select("row", part.alias("part"), F.lit(None).cast("int").alias("at"))
    removed = whole.union(single).groupBy("row").agg(F.collect_list("part").alias("parts"), F.collect_list("at").alias("single"))
    joined = texts.join(removed.hint("shuffle_hash"), "row", "left")
    return joined.select("doc_id", kept_column(F.col("text"), F.col("parts"), F.col("single")).alias("r")).select("doc_id", "r.*")
