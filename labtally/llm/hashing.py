"""64-bit hashes of words, computed for whole batches of texts at once.

Words are runs of bytes other than ASCII white space.  Equal words have equal
hashes in every process; two different ones share a hash with a chance of about
2^-57.
"""

from __future__ import annotations

from collections.abc import Iterator
from functools import lru_cache

import numpy as np
from pyspark.sql import SparkSession

BATCH_CHARACTERS = 1 << 19
ROWS_AT_ONCE = 1000
IS_SPACE = np.zeros(256, bool)
IS_SPACE[[9, 10, 11, 12, 13, 32]] = True


def limit_rows_at_once(spark: SparkSession) -> None:
    """Hand Python workers fewer texts at once than Spark's default of 10,000 rows, as texts may be long."""
    spark.conf.set("spark.sql.execution.arrow.maxRecordsPerBatch", ROWS_AT_ONCE)


@lru_cache(maxsize=8)
def multipliers(n: int, seed: int) -> np.ndarray:
    """The first ``n`` odd numbers of a fixed random series."""
    return np.random.Generator(np.random.PCG64(seed)).integers(0, 1 << 64, n, np.uint64, endpoint=False) | np.uint64(1)


def mixed(h: np.ndarray) -> np.ndarray:
    """Spread every bit of 64-bit numbers over all others."""
    h = (h ^ (h >> np.uint64(33))) * np.uint64(0xFF51AFD7ED558CCD)
    h = (h ^ (h >> np.uint64(33))) * np.uint64(0xC4CEB9FE1A85EC53)
    return h ^ (h >> np.uint64(33))


def batches(texts: list[str | None], size: int = BATCH_CHARACTERS) -> Iterator[list[str | None]]:
    """Consecutive texts of about ``size`` characters together."""
    start = chars = 0
    for end, text in enumerate(texts, 1):
        chars += len(text or "")
        if chars >= size or end == len(texts):
            yield texts[start:end]
            start, chars = end, 0


def word_hashes(texts: list[str | None], lower: bool = False) -> tuple[np.ndarray, np.ndarray]:
    """Hashes of all words, and the number of words of each text.  ``lower``: A-Z count as a-z."""
    raw = [(t or "").encode() for t in texts]
    joined = b"\n" + b"\n".join(raw) + b"\n"
    data = np.frombuffer(joined.lower() if lower else joined, np.uint8)
    space = IS_SPACE[data]
    edge = np.flatnonzero(space[1:] != space[:-1]) + 1
    starts, ends = edge[::2], edge[1::2]
    text_ends = np.cumsum([len(r) + 1 for r in raw])
    counts = np.diff(np.searchsorted(starts, text_ends, "right"), prepend=0)
    if not len(starts):
        return np.zeros(0, np.uint64), counts
    letters = data[~space]
    size = ends - starts
    first = np.cumsum(size) - size
    longest = 1 << int(size.max() - 1).bit_length()
    place = np.arange(len(letters)) - np.repeat(first, size)
    products = (letters.astype(np.uint64) + np.uint64(1)) * multipliers(max(longest, 64), 11)[place]
    return mixed(np.add.reduceat(products, first)), counts


def window_hashes(words: np.ndarray, size: int, seed: int = 12) -> np.ndarray:
    """Hash of every run of ``size`` consecutive numbers; one for each start."""
    n = max(0, len(words) - size + 1)
    total = np.zeros(n, np.uint64)
    for k, m in enumerate(multipliers(size, seed)):
        total += words[k : k + n] * m
    return mixed(total)
