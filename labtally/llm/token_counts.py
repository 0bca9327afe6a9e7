"""Token counts that follow edits without encoding whole texts again.

Each document keeps a segment tree: its leaves are runs of about 64 pre-tokens
with their length in characters and their number of tokens, and every inner
node holds the sums of what lies below.  An edit is located by descending the
tree; only the leaves that it touches, with one leaf of context before them and
as many after them as it takes for the old pre-token boundaries to hold again,
are encoded anew.

``with_trees`` builds the trees, ``after_edits`` applies edits to texts and
trees.  Edits are (start, end, text) in characters of the old text; they may
come in any order.  Parts that overlap an earlier edit, or lie beyond the end
of the text, are cut off, and edits with a null position are ignored.  Null
texts count as empty and have no tokens.
"""

from __future__ import annotations

import re

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.pandas.functions import arrow_udf

from labtally.llm.bpe import Vocabulary, read_vocabulary, vocabulary
from labtally.llm.tables import free_names
from labtally.llm.hashing import batches

LEAF_PIECES = 64
TREE = pa.struct([("chars", pa.list_(pa.int32())), ("tokens", pa.list_(pa.int32()))])
TREE_SQL = "struct<chars:array<int>,tokens:array<int>>"
SOLID = re.compile(r"\S")


class TokenTree:
    """Sums of characters and tokens over the leaves of one text.

    Node k has the children 2k and 2k + 1; node 1 is the whole text.
    """

    def __init__(self, leaves: list[tuple[int, int]]):
        self.width = 1 << max(0, len(leaves) - 1).bit_length()
        self.n_leaves = len(leaves)
        self.chars, self.tokens = [0] * (2 * self.width), [0] * (2 * self.width)
        for i, (chars, tokens) in enumerate(leaves):
            self.chars[self.width + i], self.tokens[self.width + i] = chars, tokens
        for k in range(self.width - 1, 0, -1):
            self._sum(k)

    @classmethod
    def stored(cls, chars: list[int], tokens: list[int]) -> TokenTree:
        tree = cls.__new__(cls)
        tree.chars, tree.tokens, tree.width = list(chars), list(tokens), len(chars) // 2
        tree.n_leaves = max((i + 1 for i, c in enumerate(chars[tree.width :]) if c), default=0)
        return tree

    def _sum(self, k: int) -> None:
        self.chars[k] = self.chars[2 * k] + self.chars[2 * k + 1]
        self.tokens[k] = self.tokens[2 * k] + self.tokens[2 * k + 1]

    def leaf_at(self, position: int) -> tuple[int, int]:
        """The leaf that holds a character, and where that leaf starts."""
        k = 1
        start = 0
        while k < self.width:
            k *= 2
            if position >= start + self.chars[k] and self.chars[k + 1]:
                start += self.chars[k]
                k += 1
        return k - self.width, start

    def replace(self, first: int, after: int, leaves: list[tuple[int, int]]) -> TokenTree:
        """Put ``leaves`` in place of those from ``first`` up to ``after``; where the number stays, only the sums above change."""
        if len(leaves) != after - first:
            old = list(zip(self.chars[self.width :], self.tokens[self.width :]))[: self.n_leaves]
            return TokenTree(old[:first] + leaves + old[after:])
        touched = set()
        for i, (chars, tokens) in enumerate(leaves, self.width + first):
            self.chars[i], self.tokens[i] = chars, tokens
            touched.add(i // 2)
        while touched and max(touched):
            for k in touched:
                self._sum(k)
            touched = {k // 2 for k in touched if k > 1}
        return self


def leaves_of(table: Vocabulary, lists: list[list[str]]) -> list[list[tuple[int, int]]]:
    """Leaves (characters, tokens) of lists of pre-tokens."""
    out = []
    for pieces, tokens in zip(lists, table.sizes(lists)):
        starts = range(0, len(pieces), LEAF_PIECES)
        out.append([(sum(map(len, pieces[i : i + LEAF_PIECES])), int(tokens[i : i + LEAF_PIECES].sum())) for i in starts])
    return out


def edited(table: Vocabulary, text: str, tree: TokenTree, start: int, end: int, new: str) -> tuple[str, TokenTree, int]:
    """Text and tree after one edit, and the number of characters encoded again."""
    result = text[:start] + new + text[end:]
    if not tree.n_leaves:
        return result, TokenTree(leaves_of(table, [table.split(result)])[0]), len(result)
    reach = max([3, *map(len, table.special)])  # characters after a solid one that decide whether a contraction or an added token is there
    first, begin = tree.leaf_at(min(start, max(0, len(text) - 1)))
    # The boundary before a leaf holds if its own first characters, up to some solid ones, do not change.
    while first and not (begin + reach < start and SOLID.search(text, begin, start - reach)):
        first -= 1
        begin -= tree.chars[tree.width + first]
    last, stop = tree.leaf_at(min(end, max(0, len(text) - 1)))
    stop += tree.chars[tree.width + last]
    shift = len(result) - len(text)
    while True:
        # Pre-tokens depend on what follows them only, so one old boundary met again is enough.
        ahead = stop + sum(tree.chars[tree.width + i] for i in range(last + 1, min(last + 2, tree.n_leaves)))
        pieces = table.split(result[begin : ahead + shift])
        position, keep = begin, 0
        while keep < len(pieces) and position < stop + shift:
            position += len(pieces[keep])
            keep += 1
        if last + 1 >= tree.n_leaves or (position == stop + shift and SOLID.search(result, position, ahead + shift - reach)):
            break
        last, stop = last + 1, ahead
    pieces = pieces if last + 1 >= tree.n_leaves else pieces[:keep]
    return result, tree.replace(first, last + 1, leaves_of(table, [pieces])[0]), sum(map(len, pieces))


def with_trees(docs: DataFrame, vocabulary_path: str, text: str = "text") -> DataFrame:
    """``docs`` with its token trees in a column ``tree``."""
    shared = docs.sparkSession.sparkContext.broadcast(read_vocabulary(vocabulary_path))

    @arrow_udf(TREE_SQL)
    def build(texts: pa.Array) -> pa.Array:
        table, trees = vocabulary(shared.value), []
        for batch in batches(texts.to_pylist(), 1 << 20):
            for leaves in leaves_of(table, [table.split(t or "") for t in batch]):
                tree = TokenTree(leaves)
                trees.append({"chars": tree.chars, "tokens": tree.tokens})
        return pa.array(trees, TREE)

    return docs.withColumn("tree", build(F.col(f"`{text}`")))


def after_edits(docs: DataFrame, vocabulary_path: str, text: str = "text", edits: str = "edits") -> DataFrame:
    """``docs`` with text and ``tree`` after its ``edits`` (array of start, end, text).

    Adds ``n_tokens`` and ``n_encoded``, the characters that were encoded again.
    """
    shared = docs.sparkSession.sparkContext.broadcast(read_vocabulary(vocabulary_path))

    @arrow_udf(f"struct<text:string,tree:{TREE_SQL},n_encoded:bigint>")
    def apply(texts: pa.Array, trees: pa.Array, changes: pa.Array) -> pa.Array:
        table, out = vocabulary(shared.value), []
        for old, stored, parts in zip(texts.to_pylist(), trees.to_pylist(), changes.to_pylist()):
            now, tree, encoded = old or "", TokenTree.stored(stored["chars"], stored["tokens"]), 0
            usable = [p for p in parts or [] if p and p["start"] is not None and p["end"] is not None]
            limit = len(now)
            for p in sorted(usable, key=lambda p: (p["start"], p["end"]), reverse=True):  # from the back, so positions hold
                end = max(0, min(p["end"], limit))
                start = max(0, min(p["start"], end))
                now, tree, n = edited(table, now, tree, start, end, p["text"] or "")
                limit, encoded = start, encoded + n
            out.append({"text": now, "tree": {"chars": tree.chars, "tokens": tree.tokens}, "n_encoded": encoded})
        return pa.array(out, pa.struct([("text", pa.string()), ("tree", TREE), ("n_encoded", pa.int64())]))

    (changed,) = free_names(docs, "changed")
    applied = docs.withColumn(changed, apply(F.col(f"`{text}`"), F.col("tree"), F.col(edits)))
    new = {text: F.col(f"{changed}.text"), "tree": F.col(f"{changed}.tree"), "n_encoded": F.col(f"{changed}.n_encoded")}
    return applied.withColumns(new).withColumn("n_tokens", F.get("tree.tokens", F.lit(1)).cast("long")).drop(changed)
