"""Collocations: phrases whose words belong together, from a weighted de Bruijn graph.

Nodes of the graph are phrases, and an edge joins the two phrases that overlap
in all but its first and last word.  Only the longest edges, of ``longest``
words, are counted in the texts, once for every word that starts one; near the
end of a piece of text the edge is what is left of the piece.  The flow through
a node, which is the count of a shorter phrase, is the sum of the edges that
start with it, and the edges cut off by the end of a piece are the correction
for occurrences that no full edge leaves.

Edges are dealt to tasks by range of (language, phrase), so that the edges of a
node are neighbours and one pass over sorted edges sums every node's flow.  A
phrase that starts a large part of all edges is spread over several ranges; the
partial flows at the ends of a stretch are added up afterwards.

Unary paths are compacted last: a node through which one edge carries nearly
all the flow (``absorbed_percent``) says nothing that the edge does not say, and
is absorbed by it.

Texts are taken in lower case (A-Z only), cut into pieces at ``.,;:!?`` and line
breaks, and pieces into words at spaces and tabs.  Null texts are empty, and a
null language counts as ``und``.  Repeated rows count each time; other columns
are not read.  Without texts there are no phrases.
"""

from __future__ import annotations

from bisect import bisect_left
from collections.abc import Iterable, Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from labtally.llm.hashing import batches
from labtally.session import checkpoint_dir

LONGEST = 4
NO_LANGUAGE = "und"
CHUNK_CHARACTERS = 1 << 21
ROWS_AT_ONCE = 1 << 18
SAMPLED_TEXTS_PER_RANGE = 20
EDGE = "place int, lang string, phrase binary, n bigint"
FLOW = "lang string, phrase string, size int, n bigint"

# Inside the graph, words are joined by NUL, the smallest byte, so that phrases sort word by word.
# A NUL inside a word is written as "A", which lower-cased words do not hold.
JOINT, NUL_IN_WORD = 0, ord("A")
WORD, SPACE, BREAK = 0, 1, 2
KIND = np.zeros(256, np.uint8)
KIND[[9, 32]] = SPACE
KIND[list(b".,;:!?\n\x0b\x0c\r")] = BREAK


def encoded_words(letters: np.ndarray, sizes: np.ndarray) -> pa.DictionaryArray:
    """Words as numbers; ``letters`` holds the words one after the other."""
    offsets = np.concatenate([[0], np.cumsum(sizes)]).astype(np.int64)
    return pa.LargeBinaryArray.from_buffers(pa.large_binary(), len(sizes), [None, pa.py_buffer(offsets), pa.py_buffer(letters)]).dictionary_encode()


def slices(data: np.ndarray, starts: np.ndarray, ends: np.ndarray) -> pa.Array:
    """Parts of ``data`` as a binary array."""
    size = ends - starts
    offsets = np.concatenate([[0], np.cumsum(size)])
    at = np.arange(offsets[-1]) + np.repeat(starts - offsets[:-1], size)
    return pa.Array.from_buffers(pa.binary(), len(size), [None, pa.py_buffer(offsets.astype(np.int32)), pa.py_buffer(data[at])])


def edges(texts: list[str | None], longest: int = LONGEST) -> tuple[pa.Array, np.ndarray]:
    """Distinct edges of some texts in ascending order, and how often each occurs."""
    data = np.frombuffer(b"\n" + b"\n".join((t or "").encode().lower() for t in texts) + b"\n", np.uint8)
    kind = KIND[data]
    border = np.flatnonzero((kind[1:] > 0) != (kind[:-1] > 0)) + 1
    starts, size = border[::2], border[1::2] - border[::2]
    n = len(starts)
    if not n:
        return pa.array([], pa.binary()), np.zeros(0, np.int64)
    letters = data[kind == WORD]
    letters[letters == JOINT] = NUL_IN_WORD
    words = encoded_words(letters, size)
    order = pc.sort_indices(words.dictionary).to_numpy()
    rank = np.empty(len(order), np.int64)
    rank[order] = np.arange(1, len(order) + 1)

    piece = np.cumsum(kind == BREAK)[starts]
    last = np.flatnonzero(np.append(piece[1:] != piece[:-1], True))
    left = np.repeat(last, np.diff(last, prepend=-1)) - np.arange(n) + 1  # words up to the end of the piece
    ranks = np.zeros((longest, n + longest), np.int64)
    ranks[0, :n] = rank[words.indices.to_numpy()]
    for k in range(1, longest):
        ranks[k, :n] = np.where(left > k, ranks[0, k : n + k], 0)
    ranks = ranks[:, :n]
    base = len(rank) + 1
    if base**longest < 1 << 63:
        key = ranks[0].copy()
        for r in ranks[1:]:
            key = key * base + r
        order = np.argsort(key)
        new = np.flatnonzero(np.diff(key[order], prepend=-1))
    else:
        order = np.lexsort(ranks[::-1])
        new = np.flatnonzero(np.append(True, (ranks[:, order[1:]] != ranks[:, order[:-1]]).any(0)))
    first = order[new]

    joined = np.full(len(letters) + n, JOINT, np.uint8)
    joined[np.arange(len(letters)) + np.repeat(np.arange(n), size)] = letters
    end = np.cumsum(size + 1) - 1
    phrases = slices(joined, end[first] - size[first], end[first + np.minimum(left[first], longest) - 1])
    return phrases, np.diff(np.append(new, n))


def edge_rows(docs: DataFrame, borders: list[tuple[str, bytes]], longest: int) -> DataFrame:
    """Edges of every part of the texts with the range that each falls in.  ``borders`` are sorted."""

    def rows(parts: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for part in parts:
            langs = pc.fill_null(part.column("lang"), NO_LANGUAGE)
            for lang in pc.unique(langs).to_pylist():
                texts = part.column("text").filter(pc.equal(langs, lang)).to_pylist()
                for chunk in batches(texts, CHUNK_CHARACTERS):
                    phrases, n = edges(chunk, longest)
                    if not len(n):
                        continue
                    own = [phrase for name, phrase in borders if name == lang]
                    before = sum(name < lang for name, _ in borders)
                    cuts = [bisect_left(range(len(n)), b, key=lambda i: phrases[i].as_py()) for b in own]
                    place = np.repeat(np.arange(before, before + len(own) + 1), np.diff([0, *cuts, len(n)]))
                    yield pa.RecordBatch.from_arrays(
                        [pa.array(place, pa.int32()), pa.repeat(pa.scalar(lang), len(n)), phrases, pa.array(n, pa.int64())],
                        ["place", "lang", "phrase", "n"],
                    )

    return docs.select(F.col("lang").cast("string"), "text").mapInArrow(rows, EDGE)


def range_borders(docs: DataFrame, ranges: int, longest: int) -> list[tuple[str, bytes]]:
    """Phrases that cut the edges into ranges of about equal size, from a sample of texts.

    They decide only which task sums an edge, so the sample has no influence on counts.
    """
    share = SAMPLED_TEXTS_PER_RANGE * ranges / max(1, docs.count())
    sample = docs.sample(share, seed=5) if share < 1 else docs
    few = edge_rows(sample, [], longest).where(F.pmod(F.xxhash64("phrase"), F.lit(64)) == 0)
    found = sorted((r.lang, bytes(r.phrase)) for r in few.select("lang", "phrase").collect())
    return [found[len(found) * k // ranges] for k in range(1, ranges)] if found else []


def flows(lang: pa.Array, phrase: pa.Array, n: np.ndarray, longest: int, min_count: int) -> Iterator[tuple[str, str, int, int]]:
    """Flow through every node of sorted edges.

    Nodes under ``min_count`` are left out, but not the first and last ones of
    each size, as more of their edges may lie before or after these.  The node
    without words has the flow of a whole language.
    """
    offsets = np.frombuffer(phrase.buffers()[1], np.int32)[phrase.offset : phrase.offset + len(phrase) + 1].astype(np.int64)
    data = np.frombuffer(phrase.buffers()[2], np.uint8)[offsets[0] : offsets[-1]]
    offsets -= offsets[0]
    joint = np.flatnonzero(data == JOINT)
    starts, ends = np.sort(np.concatenate([offsets[:-1], joint + 1])), np.sort(np.concatenate([joint, offsets[1:]]))
    words = encoded_words(data[data != JOINT], ends - starts).indices.to_numpy()
    first = np.searchsorted(starts, offsets[:-1])
    row = np.repeat(np.arange(len(n)), np.diff(np.append(first, len(starts))))
    place = np.arange(len(starts)) - first[row]
    code = np.full((longest, len(n)), -1, np.int64)
    code[place, row] = words
    end = np.zeros((longest, len(n)), np.int64)
    end[place, row] = ends
    langs = lang.dictionary_encode()
    new = np.append(True, np.diff(langs.indices.to_numpy()) != 0)
    for size in range(longest + 1):
        if size:
            new = new | np.append(True, code[size - 1, 1:] != code[size - 1, :-1])
        at = np.flatnonzero(new)
        total = np.add.reduceat(n, at)
        keep = total >= min_count if size else np.ones(len(at), bool)
        keep[[0, -1]] = True
        if size:
            keep &= code[size - 1, at] >= 0
        for i, count in zip(at[keep].tolist(), total[keep].tolist(), strict=True):
            text = data[offsets[i] : end[size - 1, i]].tobytes().decode() if size else ""
            yield lang[i].as_py(), text, size, count


def phrase_counts(docs: DataFrame, min_count: int, longest: int = LONGEST) -> DataFrame:
    """Exact counts of all phrases of up to ``longest`` words that occur ``min_count`` times: (lang, phrase, size, n).

    The row of size 0 counts all words of a language.  Words of a phrase are joined by NUL.
    """

    def summed(parts: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        def flush(held: list[pa.RecordBatch]) -> pa.RecordBatch:
            edge = pa.Table.from_batches(held).combine_chunks()
            lang, phrase, n = (edge.column(c).chunk(0) for c in ("lang", "phrase", "n"))
            found = list(zip(*flows(lang, phrase, n.to_numpy(), longest, min_count), strict=True))
            return pa.RecordBatch.from_arrays([pa.array(v, t) for v, t in zip(found, (pa.string(), pa.string(), pa.int32(), pa.int64()), strict=True)], ["lang", "phrase", "size", "n"])

        held, rows = [], 0
        for part in parts:
            if part.num_rows:
                held, rows = [*held, part], rows + part.num_rows
            if rows >= ROWS_AT_ONCE:
                yield flush(held)
                held, rows = [], 0
        if held:
            yield flush(held)

    ranges = int(docs.sparkSession.conf.get("spark.sql.shuffle.partitions"))
    dealt = edge_rows(docs, range_borders(docs, ranges, longest), longest).repartitionById(ranges, F.col("place"))
    partial = dealt.select("lang", "phrase", "n").sortWithinPartitions("lang", "phrase").mapInArrow(summed, FLOW)
    return partial.groupBy("lang", "phrase", "size").agg(F.sum("n").alias("n")).where((F.col("n") >= min_count) | (F.col("size") == 0))


def collocations(docs: DataFrame, min_count: int = 30, absorbed_percent: int = 80, top: int = 2000, longest: int = LONGEST) -> DataFrame:
    """The ``top`` phrases of 2 to ``longest`` words of every language by how firmly they hold together.

    A phrase of count ``a`` is cut where it holds least: after the word where
    ``score`` = floor(2,000,000 a / (l + r)) is smallest, with ``l`` and ``r``
    the counts of both parts.  ``n`` counts all words of the language.  Equal
    scores are ordered by ``a``, then by phrase.
    """
    checkpoint_dir(docs.sparkSession)
    counted = phrase_counts(docs, min_count, longest).checkpoint()
    known = counted.where("size > 0").select("lang", "phrase", "n")

    def words(n: Column) -> Column:
        """The first ``n`` words of a phrase, or the last ones if ``n`` is negative."""
        return F.call_function("substring_index", F.col("phrase"), F.lit("\0"), n)

    phrases = counted.where("size > 1")
    cut = phrases.select("lang", "phrase", "size", F.col("n").alias("a"), F.explode(F.sequence(F.lit(1), F.col("size") - 1)).alias("k"))
    parts = cut.select("lang", "phrase", "a", "k", words(F.col("k")).alias("head"), words(F.col("k") - F.col("size")).alias("tail"))
    heads = known.select("lang", F.col("phrase").alias("head"), F.col("n").alias("l"))
    tails = known.select("lang", F.col("phrase").alias("tail"), F.col("n").alias("r"))
    held = F.expr("cast(a as decimal(19, 0)) * 2000000 div (l + r)").alias("score")
    scored = parts.join(heads, ["lang", "head"]).join(tails, ["lang", "tail"]).select("lang", "phrase", "a", F.struct(held, "k", "l", "r").alias("cut"))
    weakest = scored.groupBy("lang", "phrase", "a").agg(F.min("cut").alias("cut"))

    # A longer phrase that carries the flow of a node has an edge next to the node that carries it, too.
    edge = phrases.where("size > 2").select("lang", "n", F.explode(F.array(words(F.col("size") - 1), words(1 - F.col("size")))).alias("phrase"))
    heaviest = edge.groupBy("lang", "phrase").agg(F.max("n").alias("heaviest"))
    absorbed = F.coalesce(100 * F.col("heaviest") >= absorbed_percent * F.col("a"), F.lit(False))
    left = weakest.join(heaviest, ["lang", "phrase"], "left").where(~absorbed)

    plain = F.replace(F.replace("phrase", F.lit("\0"), F.lit(" ")), F.lit("A"), F.lit("\0"))
    flat = left.select("lang", plain.alias("phrase"), "a", "cut.l", "cut.r", "cut.score")
    best = [F.desc("score"), F.desc("a"), F.asc("phrase")]
    for salt in (F.pmod(F.xxhash64("phrase"), F.lit(64)), F.lit(0)):  # no task ranks a whole language
        flat = flat.withColumn("rank", F.row_number().over(Window.partitionBy("lang", salt).orderBy(*best)).cast("long")).where(F.col("rank") <= top)
    total = counted.where("size = 0").select("lang", F.col("n").alias("n"))
    return flat.join(total, "lang").select("lang", "rank", "phrase", "a", "l", "r", "n", "score")
