"""Byte-level BPE encoding and decoding as streaming transducers.

``encode`` reads each text in slices and emits token ids as soon as no later
input can change them.  How far a later byte can reach back follows from the
merge list alone (``Vocabulary.lookahead``), so even a single run of letters
of any length is merged through a window of fixed size.  ``decode`` turns ids
back into text with an incremental UTF-8 state machine.

Nulls and empty texts encode to an empty list; a null id list decodes to "".
Ids outside the vocabulary are skipped when decoding.
"""

from __future__ import annotations

import codecs
import heapq
import json
import re
from collections.abc import Callable, Iterator
from functools import lru_cache

import numpy as np
import pyarrow as pa
import regex
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.pandas.functions import arrow_udf

# How byte-level vocabularies split text before merging.
PRE_TOKEN = regex.compile(r"'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+|\s+(?!\S)|\s+")
# The same split for text without characters from U+0250 on, which the faster engine can take.
LETTERS, DIGITS, SPACES = r"A-Za-z\xaa\xb5\xba\xc0-\xd6\xd8-\xf6\xf8-\u024f", r"0-9\xb2\xb3\xb9\xbc-\xbe", r"\t-\r \x85\xa0"
LATIN_PRE_TOKEN = re.compile(f"'s|'t|'re|'ve|'m|'ll|'d| ?[{LETTERS}]+| ?[{DIGITS}]+| ?[^{SPACES}{LETTERS}{DIGITS}]+|[{SPACES}]+(?![^{SPACES}])|[{SPACES}]+")
BEYOND_LATIN = re.compile(r"[^\x00-\u024f]")

SLICE_CHARS = 1 << 16
WINDOW_BYTES = 4096
BATCH_CHARS = 1 << 19
CACHED_PIECES = 450_000
LONGEST_CACHED = 48
FEW_PIECES = 64  # up to so many new pre-tokens are merged one by one, which costs less than starting the bulk steps
SHIFT = 20
NO_RANK = 1 << 62


def byte_characters() -> list[str]:
    """The printable character that stands for each byte in a vocabulary file."""
    plain = {*range(33, 127), *range(161, 173), *range(174, 256)}
    spare = iter(range(256, 512))
    return [chr(b) if b in plain else chr(next(spare)) for b in range(256)]


class Vocabulary:
    """Merge tables of a ``tokenizers`` JSON file with a byte-level BPE model."""

    def __init__(self, spec: str):
        spec = json.loads(spec)
        model = spec["model"]
        if model["type"] != "BPE" or spec["normalizer"] or spec["pre_tokenizer"]["type"] != "ByteLevel":
            raise ValueError("only byte-level BPE vocabularies without a normalizer are supported")
        ids, letters = model["vocab"], byte_characters()
        byte_of = {c: b for b, c in enumerate(letters)}
        self.byte_ids = [ids[c] for c in letters]
        self.bytes_of = [b""] * (1 + max([*ids.values(), *(t["id"] for t in spec["added_tokens"])]))
        for token, i in ids.items():
            self.bytes_of[i] = bytes(byte_of[c] for c in token) if all(c in byte_of for c in token) else token.encode()
        self.merges = []
        for pair in model["merges"]:
            left, right = pair if isinstance(pair, list) else pair.split(" ")
            self.merges.append((ids[left], ids[right], ids[left + right]))
        # One integer per pair holds rank and result, so the smallest value is the next merge.
        self.ranked = {(a << SHIFT) | b: (rank << SHIFT) | c for rank, (a, b, c) in enumerate(self.merges)}
        self.special = {t["content"]: t["id"] for t in spec["added_tokens"]}
        for content, i in self.special.items():
            self.bytes_of[i] = content.encode()
        longest_first = sorted(self.special, key=len, reverse=True)
        self.special_pattern = regex.compile("(" + "|".join(map(regex.escape, longest_first)) + ")") if self.special else None
        self.lookahead = self._lookahead()
        # Packed ids of frequent pre-tokens; emptied when full, so its size is bounded.
        self.added = {content: np.int32(i).tobytes() for content, i in self.special.items()}
        self.known: dict[str, bytes] = dict(self.added)
        self.letters = np.frombuffer(b"".join(self.bytes_of), np.uint8)
        self.size_of = np.array([len(b) for b in self.bytes_of], np.int32)
        self.start_of = np.cumsum(self.size_of, dtype=np.int32) - self.size_of
        order = sorted(self.ranked.items())
        self.pair_keys = np.array([k for k, _ in order], np.int64)
        self.pair_ranks = np.array([v >> SHIFT for _, v in order], np.int64)
        self.result_of = np.array([c for _, _, c in self.merges], np.int64)
        self.id_of_byte = np.array(self.byte_ids, np.int64)
        self.byte_pair_ranks = self._ranks(np.repeat(self.id_of_byte, 256), np.tile(self.id_of_byte, 256)).reshape(256, 256)

    def _lookahead(self) -> int:
        """Bytes before the end of the input that later input may still merge differently.

        Appended input moves the first changed boundary left only when a merge
        (x, z) applies in one case and not in the other, and each such step uses
        a later merge than the one before, whose left part begins z.  The
        longest chain of such steps bounds the distance.
        """
        left_part = {c: a for a, _, c in self.merges}
        reach: dict[int, int] = {}
        longest = 0
        for x, z, _ in reversed(self.merges):
            far = len(self.bytes_of[x]) + reach.get(x, 0)
            longest = max(longest, far)
            while z is not None:
                if reach.get(z, 0) < far:
                    reach[z] = far
                z = left_part.get(z)
        return longest

    def merge(self, raw: bytes) -> list[int]:
        """Token ids of one pre-token, through a window if it is long."""
        out: list[int] = []
        start = 0
        while len(raw) - start > self.lookahead + WINDOW_BYTES:
            end = start
            for token in self._merge_window(raw[start : start + self.lookahead + WINDOW_BYTES]):
                after = end + len(self.bytes_of[token])
                if after > start + WINDOW_BYTES:
                    break
                out.append(token)
                end = after
            start = end
        return out + self._merge_window(raw[start:])

    def _merge_window(self, raw: bytes) -> list[int]:
        ids = [self.byte_ids[b] for b in raw]
        if len(ids) > 64:
            return self._merge_heap(ids)
        get = self.ranked.get
        ranks = [get((a << SHIFT) | b, NO_RANK) for a, b in zip(ids, ids[1:])]
        while ranks and (best := min(ranks)) != NO_RANK:
            i = ranks.index(best)
            ids[i : i + 2] = [best & ((1 << SHIFT) - 1)]
            del ranks[i]
            if i:
                ranks[i - 1] = get((ids[i - 1] << SHIFT) | ids[i], NO_RANK)
            if i < len(ranks):
                ranks[i] = get((ids[i] << SHIFT) | ids[i + 1], NO_RANK)
        return ids

    def _merge_heap(self, ids: list[int]) -> list[int]:
        get, n = self.ranked.get, len(ids)
        after, before = [*range(1, n), -1], [*range(-1, n - 1)]
        heap = [(r, i) for i in range(n - 1) if (r := get((ids[i] << SHIFT) | ids[i + 1])) is not None]
        heapq.heapify(heap)
        while heap:
            r, i = heapq.heappop(heap)
            j = after[i]
            if ids[i] < 0 or j < 0 or get((ids[i] << SHIFT) | ids[j]) != r:
                continue
            ids[i], ids[j], after[i] = r & ((1 << SHIFT) - 1), -1, after[j]
            if after[j] >= 0:
                before[after[j]] = i
            for k in (before[i], i):
                if k >= 0 and after[k] >= 0 and (r := get((ids[k] << SHIFT) | ids[after[k]])) is not None:
                    heapq.heappush(heap, (r, k))
        return [i for i in ids if i >= 0]

    def _ranks(self, left: np.ndarray, right: np.ndarray) -> np.ndarray:
        """Merge rank of each pair, or the number of merges where there is none."""
        keys = (left << SHIFT) | right
        at = np.minimum(np.searchsorted(self.pair_keys, keys), len(self.pair_keys) - 1)
        return np.where(self.pair_keys[at] == keys, self.pair_ranks[at], len(self.merges))

    def merge_many(self, pieces: list[str]) -> list[bytes]:
        """Packed ids of many short pre-tokens, each step applying the next merge of every one."""
        raw = [p.encode() for p in pieces]
        data = np.frombuffer(b"".join(raw), np.uint8)
        word = np.repeat(np.arange(len(raw)), [len(r) for r in raw])
        ids, none = self.id_of_byte[data], len(self.merges)
        rank = np.full(len(ids), none)
        rank[:-1] = np.where(word[:-1] == word[1:], self.byte_pair_ranks[data[:-1], data[1:]], none)
        done: list[tuple[np.ndarray, np.ndarray]] = []
        while len(ids):
            first = np.flatnonzero(np.diff(word, prepend=-1))
            best = np.minimum.reduceat(rank * len(ids) + np.arange(len(ids)), first)
            more = best < none * len(ids)
            live = np.repeat(more, np.diff(first, append=len(ids)))
            done.append((word[~live], ids[~live]))
            at = best[more] % len(ids)
            ids[at] = self.result_of[rank[at]]
            live[at + 1] = False
            at = (np.cumsum(live) - 1)[at]
            ids, word, rank = ids[live], word[live], rank[live]
            for i in (at, at[at > 0] - 1):
                j = np.minimum(i + 1, len(ids) - 1)
                rank[i] = np.where((word[i] == word[j]) & (i != j), self._ranks(ids[i], ids[j]), none)
        words, tokens = (np.concatenate(x) for x in zip(*done))
        packed = tokens[np.argsort(words, kind="stable")].astype(np.int32).tobytes()
        ends = 4 * np.cumsum(np.bincount(words, minlength=len(raw)))
        return [packed[a:b] for a, b in zip([0, *ends[:-1].tolist()], ends.tolist())]

    def merge_one(self, piece: str) -> bytes:
        """Packed ids of one pre-token."""
        return np.array(self.merge(piece.encode()), np.int32).tobytes()

    def split(self, text: str) -> list[str]:
        """All pre-tokens of a text, each added token being one of its own."""
        if not self.special_pattern or not self.special_pattern.search(text):
            return split(text)
        parts = enumerate(self.special_pattern.split(text))
        return [piece for k, part in parts for piece in ([part] if k % 2 else split(part))]

    def sizes(self, lists: list[list[str]]) -> list[np.ndarray]:
        """Number of tokens of every pre-token."""
        return self.pack(lists, lambda parts: np.fromiter(map(len, parts), np.int64) // 4)

    def pack(self, lists: list[list[str]], finish: Callable = b"".join) -> list:
        """Ids of lists of pre-tokens as 32-bit integers; new pre-tokens are merged together."""
        used = set().union(*lists)
        new = used.difference(self.known)
        if len(self.known) + len(new) > CACHED_PIECES:
            self.known = dict(self.added)
            new = used.difference(self.known)
        rare = [p for p in new if len(p) > LONGEST_CACHED]
        if short := list(new.difference(rare)):
            self.known.update(zip(short, self.merge_many(short) if len(short) > FEW_PIECES else map(self.merge_one, short)))
        for piece in rare:
            self.known[piece] = self.merge_one(piece)
        packed = [finish(map(self.known.__getitem__, pieces)) for pieces in lists]
        for piece in rare:
            del self.known[piece]
        return packed

    def encode(self, text: str) -> bytes:
        """Packed ids of one text of any length, read slice by slice."""
        parts = self.special_pattern.split(text) if self.special_pattern else [text]
        plain = lambda part: b"".join(self.pack([pieces])[0] for pieces in pre_tokens(part))
        return b"".join(np.int32(self.special[p]).tobytes() if k % 2 else plain(p) for k, p in enumerate(parts))

    def encode_many(self, texts: list[str]) -> list[bytes]:
        """``encode`` of each text, short ones together."""
        out: list[bytes] = []
        waiting: list[list[str]] = []
        chars = 0
        for text in texts:
            alone = len(text) > SLICE_CHARS or (self.special_pattern and self.special_pattern.search(text))
            if alone or chars > BATCH_CHARS:
                out += self.pack(waiting)
                waiting, chars = [], 0
            if alone:
                out.append(self.encode(text))
            else:
                waiting.append(split(text))
                chars += len(text)
        return out + self.pack(waiting)

    def decode(self, ids: np.ndarray) -> str:
        """Text of token ids; bytes that are no UTF-8 become U+FFFD."""
        machine = codecs.getincrementaldecoder("utf-8")("replace")
        if len(ids) and (ids.min() < 0 or ids.max() >= len(self.bytes_of)):
            ids = ids[(ids >= 0) & (ids < len(self.bytes_of))]
        return "".join(machine.decode(self._bytes(ids[k : k + SLICE_CHARS])) for k in range(0, len(ids), SLICE_CHARS)) + machine.decode(b"", True)

    def _bytes(self, ids: np.ndarray) -> bytes:
        size = self.size_of[ids]
        ends = np.cumsum(size, dtype=np.int32)
        return self.letters[np.arange(ends[-1], dtype=np.int32) + np.repeat(self.start_of[ids] - ends + size, size)].tobytes()


def split(text: str) -> list[str]:
    """All pre-tokens of a text."""
    return (PRE_TOKEN if BEYOND_LATIN.search(text) else LATIN_PRE_TOKEN).findall(text)


def pre_tokens(text: str, slice_chars: int = SLICE_CHARS) -> Iterator[list[str]]:
    """Pre-tokens of a text read slice by slice.

    The last pieces of a slice may change with what follows (a longer run, a
    contraction, white space before a word), so they wait for the next slice.
    A slice is at least as long as what waits, so a long run is split few times.
    """
    held, start = "", 0
    while start < len(text):
        end = start + max(slice_chars, len(held))
        found = split(held + text[start:end])
        held, start = "", end
        if start < len(text):
            waiting: list[str] = []
            while found and (len(waiting) < 2 or sum(map(len, waiting)) < 4):
                waiting.append(found.pop())
            held = "".join(reversed(waiting))
        yield found


@lru_cache(maxsize=2)
def vocabulary(spec: str) -> Vocabulary:
    """One set of tables per Python worker and vocabulary."""
    return Vocabulary(spec)


def read_vocabulary(path: str) -> str:
    with open(path, encoding="utf-8") as f:
        return f.read()


def token_ids(spark: SparkSession, text: Column, vocabulary_path: str) -> Column:
    """Column of token ids (array of int) of a text column."""
    shared = spark.sparkContext.broadcast(read_vocabulary(vocabulary_path))

    @arrow_udf("array<int>")
    def encode_texts(texts: pa.Array) -> pa.Array:
        table = vocabulary(shared.value)
        packed = table.encode_many([t or "" for t in texts.to_pylist()])
        offsets = np.concatenate([[0], np.cumsum([len(p) // 4 for p in packed])]).astype(np.int32)
        return pa.ListArray.from_arrays(pa.array(offsets), pa.array(np.frombuffer(b"".join(packed), np.int32)))

    return encode_texts(text)


def decoded_text(spark: SparkSession, ids: Column, vocabulary_path: str) -> Column:
    """Column of the text that token ids stand for."""
    shared = spark.sparkContext.broadcast(read_vocabulary(vocabulary_path))

    @arrow_udf("string")
    def decode_ids(lists: pa.Array) -> pa.Array:
        table = vocabulary(shared.value)
        values = lists.values.fill_null(-1).to_numpy(zero_copy_only=False)
        ends = lists.offsets.to_numpy()
        present = lists.is_valid().to_pylist()
        return pa.array([table.decode(values[a:b]) if ok else "" for a, b, ok in zip(ends, ends[1:], present)], pa.string())

    return decode_ids(ids)


def encode(docs: DataFrame, vocabulary_path: str, text: str = "text", out: str = "token_ids") -> DataFrame:
    """``docs`` with a column of token ids; a column already named so is replaced."""
    return docs.withColumn(out, token_ids(docs.sparkSession, F.col(f"`{text}`"), vocabulary_path))


def decode(encoded: DataFrame, vocabulary_path: str, ids: str = "token_ids", out: str = "decoded") -> DataFrame:
    """``encoded`` with the text its ids stand for."""
    return encoded.withColumn(out, decoded_text(encoded.sparkSession, F.col(f"`{ids}`"), vocabulary_path))
