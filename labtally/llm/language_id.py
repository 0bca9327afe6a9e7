"""Language identification by sparse multinomial logistic regression on character n-grams.

A text is taken in lower case with every run of ASCII characters other than
letters as one space.  Its features are all n-grams of one to three characters,
hashed into a fixed number of buckets: the share of a bucket among the text's
n-grams, times the bucket's inverse document frequency over all labelled texts.
Weights are learned with follow-the-regularised-leader steps, whose elastic-net
penalty leaves most of them at zero.  A temperature, fitted on texts that the
weights have not seen, turns scores into honest probabilities.

A score is a sum over n-grams, so texts of any length are read in blocks of
bounded memory.  Null texts and texts without any letter get the language
``und`` and probability 0; so does every text if no language was learned.
Training rows without text or language are left out, and repeated rows count
each time.  Documents keep all rows; only the columns named are read.
"""

from __future__ import annotations

from collections.abc import Iterable, Iterator
from dataclasses import dataclass
from math import ceil

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.pandas.functions import arrow_udf

from labtally.llm.hashing import batches, multipliers

SIZES = 3  # n-grams of one, two and three characters
BITS = 16
BUCKETS = 1 << BITS
BLOCK = 1 << 19
UNKNOWN = "und"
MAX_TRAINING_DOCUMENTS = 4000  # for all languages together
MAX_TRAINING_CHARACTERS = 20_000  # longer texts count in the document frequencies only


def plain_codes(texts: list[str | None]) -> tuple[np.ndarray, np.ndarray]:
    """Character codes of all texts one after the other, and the length of each, with a space at both ends."""
    padded = [f" {(t or '').lower()} " for t in texts]
    codes = np.frombuffer("".join(padded).encode("utf-32-le", "surrogatepass"), np.uint32)
    starts = np.cumsum([0, *map(len, padded)])[:-1]
    space = (codes < 97) | ((codes > 122) & (codes < 128))
    keep = ~space
    keep[1:] |= ~space[:-1]
    keep[starts] = True
    return np.where(space, np.uint32(32), codes)[keep], np.add.reduceat(keep, starts, dtype=np.int64)


def ngram_blocks(texts: list[str | None], block: int = BLOCK) -> Iterator[tuple[np.ndarray, np.ndarray, np.ndarray]]:
    """N-gram buckets by size and place, with the texts in a block and where each begins there.

    Places where an n-gram would reach beyond its text have the bucket ``BUCKETS``.
    """
    codes, lengths = plain_codes(texts)
    ends = np.cumsum(lengths)
    factors = multipliers(SIZES, 51)
    for low in range(0, len(codes), block):
        high = min(low + block, len(codes))
        first, last = np.searchsorted(ends, [low, high - 1], "right")
        inside = np.arange(first, last + 1)
        begin = np.maximum(ends[inside] - lengths[inside], low) - low
        left = np.repeat(ends[inside] - low, np.diff(begin, append=high - low)) - np.arange(high - low)
        ahead = np.zeros(high - low + SIZES, np.uint64)
        part = codes[low : high + SIZES]
        ahead[: len(part)] = part
        total = np.zeros(high - low, np.uint64)
        bucket = np.empty((SIZES, high - low), np.int64)
        for k, factor in enumerate(factors):
            total = total + ahead[k : k + high - low] * factor
            bucket[k] = np.where(left > k, total >> np.uint64(64 - BITS), BUCKETS)
        yield bucket, inside, begin


def ngram_counts(texts: list[str | None]) -> np.ndarray:
    """Number of n-grams of each text."""
    _, lengths = plain_codes(texts)
    return sum(np.maximum(lengths - k, 0) for k in range(SIZES))


def document_frequencies(texts: DataFrame) -> tuple[np.ndarray, int]:
    """Number of texts that hold each bucket, and of all texts.  Every task sends one row a bucket at most."""

    def count(parts: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        held, n = np.zeros(BUCKETS + 1, np.int64), 0
        for part in parts:
            for chunk in batches(part.column(0).to_pylist()):
                n += len(chunk)
                seen, current = np.zeros(BUCKETS + 1, bool), -1
                for bucket, inside, begin in ngram_blocks(chunk):
                    for text, a, b in zip(inside, begin, [*begin[1:], bucket.shape[1]], strict=True):
                        if text != current:
                            held += seen
                            seen[:], current = False, text
                        seen[bucket[:, a:b]] = True
                held += seen
        held[BUCKETS] = n
        some = np.flatnonzero(held)
        yield pa.RecordBatch.from_arrays([pa.array(some, pa.int32()), pa.array(held[some], pa.int64())], ["bucket", "n"])

    found = np.zeros(BUCKETS + 1, np.int64)
    for row in texts.select("text").mapInArrow(count, "bucket int, n bigint").groupBy("bucket").agg(F.sum("n").alias("n")).collect():
        found[row.bucket] = row.n
    return found[:BUCKETS], int(found[BUCKETS])


@dataclass
class LanguageModel:
    """Languages, and the weight of every bucket for each; the last row, of no bucket, is zero."""

    languages: list[str]
    weights: np.ndarray
    temperature: float = 1.0

    def scores(self, texts: list[str | None]) -> np.ndarray:
        """Score of each text for each language, before the temperature."""
        sums = np.zeros((len(texts), len(self.languages)))
        for bucket, inside, begin in ngram_blocks(texts, max(1 << 12, BLOCK * 4 // (4 + len(self.languages)))):
            values = self.weights[bucket[0]]
            for row in bucket[1:]:
                values += self.weights[row]
            sums[inside] += np.add.reduceat(values, begin, axis=0, dtype=np.float64)
        return sums / ngram_counts(texts)[:, None]

    def predict(self, text: Column) -> Column:
        """Column of (lang, score) for a text column."""

        @arrow_udf("struct<lang:string,score:double>")
        def predict_texts(texts: pa.Array) -> pa.Array:
            langs, sure = [], []
            for chunk in batches(texts.to_pylist()):
                chance = probabilities(self.scores(chunk), self.temperature) if self.languages else np.zeros((len(chunk), 1))
                for t, best, score in zip(chunk, chance.argmax(1), chance.max(1), strict=True):
                    known = self.languages and next(filter(str.isalpha, t or ""), None)
                    langs.append(self.languages[best] if known else UNKNOWN)
                    sure.append(float(score) if known else 0.0)
            return pa.StructArray.from_arrays([pa.array(langs, pa.string()), pa.array(sure, pa.float64())], ["lang", "score"])

        return predict_texts(text)


def probabilities(scores: np.ndarray, temperature: float = 1.0) -> np.ndarray:
    power = np.exp((scores - scores.max(-1, keepdims=True)) / temperature)
    return power / power.sum(-1, keepdims=True)


def learned_weights(
    texts: list[str], labels: np.ndarray, idf: np.ndarray, n_labels: int, steps: int = 15_000, rate: float = 5.0, l1: float = 0.02, l2: float = 1e-3
) -> np.ndarray:
    """Weights after about ``steps`` follow-the-regularised-leader steps, one text each; every text is taken equally often."""
    pull, squares = np.zeros((BUCKETS, n_labels)), np.zeros((BUCKETS, n_labels))

    def weights(at: np.ndarray | slice) -> np.ndarray:
        z = pull[at]
        return np.where(np.abs(z) > l1, (np.sign(z) * l1 - z) / ((1 + np.sqrt(squares[at])) / rate + l2), 0)

    rows = []
    for text in texts:
        bucket = np.concatenate([b[b < BUCKETS] for b, _, _ in ngram_blocks([text])])
        at, n = np.unique(bucket, return_counts=True)
        rows.append((at, n / len(bucket) * idf[at]))
    order = np.random.Generator(np.random.PCG64(52))
    for _ in range(ceil(steps / max(1, len(rows)))):
        for i in order.permutation(len(rows)):
            at, x = rows[i]
            w = weights(at)
            slope = probabilities(x @ w)
            slope[labels[i]] -= 1
            step = x[:, None] * slope
            grown = squares[at] + step**2
            pull[at] += step - (np.sqrt(grown) - np.sqrt(squares[at])) / rate * w
            squares[at] = grown
    return weights(slice(None)) * idf[:, None]


def fitted_temperature(scores: np.ndarray, labels: np.ndarray) -> float:
    """Temperature under which the labels are likeliest, between 0.01 and 100."""
    if not len(labels):
        return 1.0
    tried = np.logspace(-2, 2, 81)
    loss = [-np.log(np.maximum(probabilities(scores, t)[np.arange(len(labels)), labels], 1e-300)).mean() for t in tried]
    return float(tried[int(np.argmin(loss))])


def fit(docs: DataFrame, max_documents: int = MAX_TRAINING_DOCUMENTS) -> LanguageModel:
    """Learn from ``docs`` (doc_id, text, lang).

    Document frequencies cover all of them; weights and temperature come from about
    ``max_documents`` texts, as many of each language as far as there are.
    """
    known = docs.where(F.col("text").isNotNull() & F.col("lang").isNotNull()).select("doc_id", "text", F.col("lang").cast("string"))
    held, n_texts = document_frequencies(known)
    sizes = {r.lang: r.n for r in known.groupBy("lang").agg(F.count("*").alias("n")).collect()}
    languages = sorted(sizes)
    if not languages:
        return LanguageModel([], np.zeros((BUCKETS + 1, 0), np.float32))
    shares = F.create_map(*(F.lit(v) for lang in languages for v in (lang, max_documents / len(languages) / sizes[lang])))
    drawn = F.pmod(F.xxhash64("doc_id"), F.lit(1 << 20)) < shares[F.col("lang")] * (1 << 20)
    sample = known.where(drawn & (F.char_length("text") <= MAX_TRAINING_CHARACTERS)).limit(2 * max_documents)
    rows = sorted((r.lang, r.text) for r in sample.collect())
    number = {lang: i for i, lang in enumerate(languages)}
    labels = np.array([number[lang] for lang, _ in rows], int)
    texts = [text for _, text in rows]
    checked = np.arange(len(rows)) % 5 == 4  # not learned from, but used to fit the temperature
    idf = np.log((1 + n_texts) / (1 + held)) + 1
    weights = learned_weights([t for t, c in zip(texts, checked, strict=True) if not c], labels[~checked], idf, len(languages))
    model = LanguageModel(languages, np.vstack([weights, np.zeros(len(languages))]).astype(np.float32))
    if checked.any():
        model.temperature = fitted_temperature(model.scores([t for t, c in zip(texts, checked, strict=True) if c]), labels[checked])
    return model
