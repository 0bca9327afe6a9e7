"""Finding benchmark items in documents, small edits included.

An item of n characters counts as leaked where some passage of a document
turns into it with at most ``n * EDIT_SHARE`` edits.  Cut into one piece more
than that budget, at least one piece must stand in the passage unchanged, so an
exact search for all pieces misses nothing.  Around each piece found, Myers'
bit-parallel algorithm computes the smallest edit distance.

Both sides are compared in lower case with white space as single spaces.
Null and empty texts hold nothing; items without text are never found.  Items
with equal texts are all reported, and rows of documents are judged one by one.
"""

from __future__ import annotations

from functools import lru_cache

import ahocorasick
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.pandas.functions import arrow_udf

EDIT_SHARE = 0.06
# Items are searched in blocks of this many characters, so that the search tables stay small.
BLOCK_CHARS = 2_000_000
MATCHES = pa.list_(pa.struct([("item", pa.int32()), ("distance", pa.int32())]))


def plain(text: str) -> str:
    return " ".join(text.lower().split())


def edit_distance_within(item: str, masks: dict[str, int], passage: str) -> int:
    """Smallest edit distance between ``item`` and any part of ``passage``."""
    full = (1 << len(item)) - 1
    last = 1 << (len(item) - 1)
    up, down = full, 0  # bits where the next row of the distance table is one more or one less
    score = best = len(item)
    for c in passage:
        equal = masks.get(c, 0)
        diagonal = equal | down
        level = (((equal & up) + up) ^ up) | equal
        right_up = down | (full & ~(level | up))
        right_down = up & level
        if right_up & last:
            score += 1
        elif right_down & last:
            score -= 1
            best = min(best, score)
        right_up = (right_up << 1) & full
        right_down = (right_down << 1) & full
        up = right_down | (full & ~(diagonal | right_up))
        down = right_up & diagonal
    return best


class ItemSearch:
    """Search tables of a block of items."""

    def __init__(self, items: tuple[str, ...]):
        self.items = items
        self.budgets = [int(len(t) * EDIT_SHARE) for t in items]
        self.masks: list[dict[str, int]] = []
        pieces: dict[str, list[tuple[int, int]]] = {}
        for i, item in enumerate(items):
            masks: dict[str, int] = {}
            for k, c in enumerate(item):
                masks[c] = masks.get(c, 0) | (1 << k)
            self.masks.append(masks)
            n = self.budgets[i] + 1
            cuts = [len(item) * k // n for k in range(n + 1)]
            for a, b in zip(cuts, cuts[1:]):
                pieces.setdefault(item[a:b], []).append((i, a))
        self.pieces = ahocorasick.Automaton()
        for piece, places in pieces.items():
            self.pieces.add_word(piece, (len(piece), places))
        self.pieces.make_automaton()

    def find(self, text: str) -> list[dict[str, int]]:
        """Items that ``text`` holds, with their smallest distance."""
        starts: dict[int, list[int]] = {}
        for end, (length, places) in self.pieces.iter(text):
            for item, offset in places:
                starts.setdefault(item, []).append(end + 1 - length - offset)
        found = []
        for item, at in sorted(starts.items()):
            budget, length = self.budgets[item], len(self.items[item])
            best = length
            at.sort()
            first = last = at[0]
            for start in [*at[1:], None]:
                if start is not None and start - last <= 2 * budget:
                    last = start
                    continue
                passage = text[max(0, first - budget) : last + length + budget]
                best = min(best, edit_distance_within(self.items[item], self.masks[item], passage))
                if best == 0 or start is None:
                    break
                first = last = start
            if best <= budget:
                found.append({"item": item, "distance": best})
        return found


@lru_cache(maxsize=None)
def item_search(items: tuple[str, ...]) -> ItemSearch:
    """The search table of one block; a worker builds each once, however many there are."""
    return ItemSearch(items)


def _search(docs: DataFrame, items: list[str], text: Column) -> Column:
    shared = docs.sparkSession.sparkContext.broadcast(tuple(items))

    @arrow_udf("array<struct<item:int,distance:int>>")
    def search(texts: pa.Array) -> pa.Array:
        table = item_search(shared.value)
        return pa.array([table.find(plain(t.as_py())) if t.is_valid else [] for t in texts], MATCHES)

    return search(text)


def with_leaks(docs: DataFrame, items: DataFrame, text: str = "text", out: str = "leaks") -> DataFrame:
    """``docs`` with an array of (item_id, distance) of the items that each text holds.

    ``items`` has item_id and text; it is the query set and is read in blocks.
    """
    usable = items.select("item_id", "text").where(F.col("text").rlike(r"\S"))
    size = usable.agg(F.sum(F.char_length("text"))).first()[0] or 0
    blocks = 1 + size // BLOCK_CHARS
    id_type = items.schema["item_id"].dataType.simpleString()
    found = F.array().cast(f"array<struct<item_id:{id_type},distance:int>>")
    for block in range(blocks):
        rows = usable.where(F.pmod(F.xxhash64("item_id", "text"), F.lit(blocks)) == block).collect()
        rows = [(r.item_id, plain(r.text)) for r in rows if plain(r.text)]
        if rows:
            ids = F.array(*(F.lit(i).cast(id_type) for i, _ in rows)) if len(rows) < 500 else F.lit([i for i, _ in rows]).cast(f"array<{id_type}>")
            hits = _search(docs, [t for _, t in rows], F.col(f"`{text}`"))
            named = F.transform(hits, lambda h: F.struct(F.get(ids, h["item"]).alias("item_id"), h["distance"].alias("distance")))
            found = F.concat(found, named)
    return docs.withColumn(out, found)
