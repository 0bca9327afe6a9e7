"""Document quality from a linear-chain conditional random field over lines.

Every line is good or bad.  What speaks for either are features of the line
and of its neighbours, and how often good and bad lines follow each other.
Forward-backward marginals give each line's probability of being good; their
mean, weighted by line length, is the document's score from 0 to 1.

Labels exist for whole documents only, so in training each line carries its
document's label.  ``fit`` learns on at most ``max_documents`` labelled
documents of at most ``MAX_TRAINING_LINES`` lines, chosen by a hash of their id;
scoring reads every line of every document.

A null or empty text is one empty line and gets a score like any other.
Without any labelled document every score is 0.5.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass, field

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.pandas.functions import arrow_udf

KEEP_FROM = 0.3  # documents with a lower score are rejected
MAX_TRAINING_DOCUMENTS = 3000
MAX_TRAINING_LINES = 100
BATCH_BYTES = 1 << 19
OWN = 12
SHARED = slice(2, 9)  # the features that neighbouring lines contribute as well
FEATURES = OWN + 2 * (SHARED.stop - SHARED.start + 1)


def _table(characters: bytes) -> np.ndarray:
    out = np.zeros(256, np.int32)
    out[list(characters)] = 1
    return out


SPACE = _table(b" \t\n\x0b\x0c\r")
UPPER = _table(bytes(range(65, 91)))
LETTER = UPPER + _table(bytes(range(97, 123))) + _table(bytes(range(128, 256)))
DIGIT = _table(b"0123456789")
SYMBOL = _table(b"#*$%&<>@^~=_{}[]\\/")
SCALES = np.random.default_rng(7).integers(1, 1 << 40, 64) | 1


def line_features(texts: list[str | None]) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Features of all lines, each line's length in bytes, and the number of lines of each text."""
    raw = [(t or "").encode() for t in texts]
    data = np.frombuffer(b"\n".join(raw) + b"\n", np.uint8)
    ends = np.flatnonzero(data == 10)
    starts = np.concatenate([[0], ends[:-1] + 1])
    n_lines = np.diff(np.searchsorted(ends, np.cumsum([len(r) + 1 for r in raw]) - 1, "right"), prepend=0)
    length = ends - starts

    def per_line(flags: np.ndarray) -> np.ndarray:
        return np.add.reduceat(flags, starts, dtype=np.int64).astype(float)

    space = SPACE[data]
    word_start = np.flatnonzero((space[1:] == 0) & (space[:-1] == 1)) + 1
    if not space[0]:
        word_start = np.concatenate([[0], word_start])
    words, same = np.zeros(len(starts)), np.zeros(len(starts))
    if len(word_start):
        place = np.arange(len(data)) - np.repeat(word_start, np.diff(word_start, append=len(data))) if word_start[0] == 0 else np.arange(len(data))
        if word_start[0]:
            place[word_start[0] :] -= np.repeat(word_start, np.diff(word_start, append=len(data)))
        name = np.add.reduceat(data * (1 - space) * SCALES[place & 63], word_start)
        line = np.searchsorted(ends, word_start)
        words = np.bincount(line, minlength=len(starts)).astype(float)
        repeat = (name[1:] == name[:-1]) & (line[1:] == line[:-1])
        same = np.bincount(line[1:][repeat], minlength=len(starts)).astype(float)

    per_word, per_byte = np.maximum(words, 1), np.maximum(length, 1)
    letters = per_line(LETTER[data])
    last = data[np.maximum(ends - 1, 0)]
    x = np.zeros((len(starts), FEATURES))
    x[:, 0] = 1
    x[:, 1] = np.log1p(length) / 5
    x[:, 2] = np.minimum(per_line(SYMBOL[data]) / per_word, 2)
    x[:, 3] = per_line(UPPER[data]) / np.maximum(letters, 1)
    x[:, 4] = np.minimum(per_line(data == 33) / per_word, 2)
    x[:, 5] = np.minimum(per_line(data == 124) / per_word, 2)
    x[:, 6] = per_line(DIGIT[data]) / per_byte
    x[:, 7] = same / per_word
    x[:, 8] = np.minimum((length - words) / per_word / 10, 3)
    x[:, 9] = np.isin(last, list(b".!?")) & (length > 0)
    x[:, 10] = length == 0
    x[:, 11] = per_line(data >= 128) / per_byte
    wide = SHARED.stop - SHARED.start
    first = np.zeros(len(starts), bool)
    first[np.cumsum(n_lines) - n_lines] = True
    inner = ~first[1:]
    x[1:, OWN : OWN + wide][inner] = x[:-1, SHARED][inner]
    x[1:, OWN + wide][inner] = 1
    x[:-1, OWN + wide + 1 : -1][inner] = x[1:, SHARED][inner]
    x[:-1, -1][inner] = 1
    return x, length, n_lines


@dataclass
class LineModel:
    """Weights of the line features for "good", and of each step bad/good to bad/good."""

    weights: np.ndarray = field(default_factory=lambda: np.zeros(FEATURES))
    steps: np.ndarray = field(default_factory=lambda: np.zeros((2, 2)))

    def marginals(self, x: np.ndarray, n_lines: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """Probability that each line is good, and of each step into every line but the first ones."""
        node = np.exp(np.clip(x @ self.weights, -30, 30))
        node = np.stack([1 / (1 + node), node / (1 + node)], 1)
        step = np.exp(self.steps)
        order = np.argsort(-n_lines, kind="stable")
        start, length = (np.cumsum(n_lines) - n_lines)[order], n_lines[order]
        active = np.searchsorted(-length, -np.arange(length[0] if len(length) else 0), "left")  # texts with more than t lines

        def scaled(a: np.ndarray) -> np.ndarray:
            return a / a.sum(1, keepdims=True)

        before, after = np.empty_like(node), np.ones_like(node)
        for t, n in enumerate(active):
            at = start[:n] + t
            before[at] = scaled(node[at] * (before[at - 1] @ step if t else 1))
        for t in range(len(active) - 1, 0, -1):
            at = start[: active[t]] + t
            after[at - 1] = scaled((node[at] * after[at]) @ step.T)
        good = scaled(before * after)[:, 1]
        inner = np.ones(len(node), bool)
        inner[start] = False
        at = np.flatnonzero(inner)
        pairs = before[at - 1][:, :, None] * step * (node[at] * after[at])[:, None, :]
        return good, pairs / pairs.sum((1, 2), keepdims=True)

    def scores(self, texts: list[str | None]) -> np.ndarray:
        """Length-weighted mean of the line marginals of each text."""
        out: list[np.ndarray] = []
        for batch in batches(texts):
            x, length, n_lines = line_features(batch)
            good, _ = self.marginals(x, n_lines)
            first = np.cumsum(n_lines) - n_lines
            weight = length + 1.0
            out.append(np.add.reduceat(good * weight, first) / np.add.reduceat(weight, first))
        return np.concatenate(out) if out else np.zeros(0)

    def score(self, text: Column) -> Column:
        """Column of scores of a text column."""

        @arrow_udf("double")
        def score_texts(texts: pa.Array) -> pa.Array:
            return pa.array(self.scores(texts.to_pylist()), pa.float64())

        return score_texts(text)


def batches(texts: list[str | None]) -> Iterator[list[str | None]]:
    """Consecutive texts of about ``BATCH_BYTES`` together."""
    start = size = 0
    for end, text in enumerate(texts, 1):
        size += len(text or "")
        if size >= BATCH_BYTES or end == len(texts):
            yield texts[start:end]
            start, size = end, 0


def train(texts: list[str | None], labels: np.ndarray, rounds: int = 300, rate: float = 0.1, penalty: float = 1e-5) -> LineModel:
    """Maximum-likelihood weights by gradient steps with per-weight step sizes (Adam)."""
    model = LineModel()
    if not len(texts):
        return model
    x, _, n_lines = line_features(texts)
    y = np.repeat(labels.astype(float), n_lines)
    share = np.repeat(1 / n_lines / len(texts), n_lines)  # every document counts the same
    inner = np.ones(len(y), bool)
    inner[np.cumsum(n_lines) - n_lines] = False
    seen = np.diag(np.bincount(y[inner].astype(int), share[inner], minlength=2))
    theta, mean, square = np.zeros(FEATURES + 4), np.zeros(FEATURES + 4), np.zeros(FEATURES + 4)
    for k in range(1, rounds + 1):
        good, steps = model.marginals(x, n_lines)
        steps = np.tensordot(share[inner], steps, 1)
        slope = np.concatenate([x.T @ (share * (y - good)), (seen - steps).ravel()]) - penalty * theta
        mean, square = 0.9 * mean + 0.1 * slope, 0.99 * square + 0.01 * slope**2
        theta = theta + rate * (mean / (1 - 0.9**k)) / (np.sqrt(square / (1 - 0.99**k)) + 1e-8)
        model = LineModel(theta[:FEATURES], theta[FEATURES:].reshape(2, 2))
    return model


def fit(docs: DataFrame, labels: DataFrame, label: str = "quality", max_documents: int = MAX_TRAINING_DOCUMENTS) -> LineModel:
    """Learn from the documents that ``labels`` (doc_id, ``label`` 0 or 1) marks."""
    chosen = (
        labels.where(F.col(label).isin(0, 1) & F.col("doc_id").isNotNull())
        .groupBy("doc_id")
        .agg(F.max(label).cast("int").alias("line_label"))
        .orderBy(F.xxhash64("doc_id"), "doc_id")
        .limit(max_documents)
    )
    short = F.char_length("text") - F.char_length(F.translate("text", "\n", "")) < MAX_TRAINING_LINES
    sample = docs.select("doc_id", "text").where(short).join(F.broadcast(chosen), "doc_id").limit(2 * max_documents)
    rows = sorted(sample.select("doc_id", "text", "line_label").collect())
    return train([r.text for r in rows], np.array([r.line_label for r in rows], int))
