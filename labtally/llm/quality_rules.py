"""Rule-based text quality: a threshold table compiled into one Spark projection.

All measures and verdicts are built-in Spark expressions; no user function runs.
Words are runs of characters other than ASCII white space.  A null text counts
as empty.  Ratios with nothing to divide by are 0.  Repeated rows are judged
each on its own, and columns already named like an output are replaced.
"""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from labtally.llm.tables import free_names

SPACE = r"\x20\x09-\x0D"
SPACE_CHARACTERS = " \t\n\x0b\x0c\r"
SYMBOLS = "#*$%&|<>"
WINDOW_WORDS = 8

# Frequent function words as running text writes them, by language.
STOP_WORDS = {
    "en": "the of and to in is that it for was with as on be by this are at or an".split(),
    "de": "der die das und den dem ein eine ist mit von zu im nicht auf für des sich auch es".split(),
    "fr": "le la les de des et un une du que qui dans pour par sur est en au pas il".split(),
    "es": "el la los las de del y que en un una por con para se no su al es lo".split(),
}


@dataclass(frozen=True)
class Rule:
    """A measure (one of ``ratios``) with the range that good text stays in."""

    measure: str
    low: float = float("-inf")
    high: float = float("inf")


THRESHOLDS = [
    Rule("mean_word_chars", 1.5, 14.0),
    Rule("symbols_per_word", high=0.25),
    Rule("stop_word_share", low=0.02),
    Rule("duplicate_line_share", high=0.5),
]


def bound(value: Column, use) -> Column:
    """``use(value)`` with ``value`` computed once, however often ``use`` mentions it."""
    return F.transform(F.array(value), use)[0]


def words(text: Column) -> Column:
    return F.regexp_extract_all(text, F.lit(f"([^{SPACE}]+)"), F.lit(1))


def repeated_words(tokens: Column, size: int = WINDOW_WORDS) -> Column:
    """How many words lie in a window of ``size`` words that the same text holds twice or more."""
    starts = F.when(F.size(tokens) >= size, F.sequence(F.lit(1), F.size(tokens) - (size - 1))).otherwise(F.array().cast("array<int>"))
    hashes = bound(F.transform(tokens, lambda w: F.xxhash64(w)), lambda h: F.transform(starts, lambda i: F.xxhash64(F.slice(h, i, F.lit(size)))))

    def covered(windows: Column) -> Column:
        in_order = F.array_sort(F.transform(windows, lambda h, i: F.struct(h.alias("h"), i.alias("i"))))
        again = bound(in_order, lambda s: F.filter(s, lambda x, k: F.coalesce(F.get(s, k - 1)["h"] == x["h"], F.lit(False)) | F.coalesce(F.get(s, k + 1)["h"] == x["h"], F.lit(False))))
        positions = F.array_sort(F.transform(again, lambda x: x["i"]))
        none = F.struct(F.lit(0).alias("end"), F.lit(0).alias("n"))
        add = lambda a, p: F.struct((p + size).alias("end"), (a["n"] + p + size - F.greatest(a["end"], p)).alias("n"))
        return F.aggregate(positions, none, add, lambda a: a["n"])

    return bound(hashes, lambda w: F.when(F.size(F.array_distinct(w)) == F.size(w), F.lit(0)).otherwise(covered(w)))


def measures(text: Column) -> dict[str, Column]:
    """Counts of one text; ``stats`` packs those that share the list of words."""
    text = F.coalesce(text, F.lit(""))
    stop = F.array(*(F.lit(w) for w in sorted({w for group in STOP_WORDS.values() for w in group})))
    return {
        "word_chars": F.char_length(F.translate(text, SPACE_CHARACTERS, "")).cast("long"),
        "n_symbols": (F.char_length(text) - F.char_length(F.translate(text, SYMBOLS, ""))).cast("long"),
        "lines": bound(
            F.filter(F.split(text, "\n", -1), lambda line: line.rlike(f"[^{SPACE}]")),
            lambda lines: F.struct(F.size(lines).alias("n"), (F.size(lines) - F.size(F.array_distinct(lines))).alias("again")),
        ),
        "stats": bound(
            words(text),
            lambda w: F.struct(
                F.size(w).alias("n"),
                repeated_words(w).alias("again"),
                F.size(F.filter(w, lambda x: F.array_contains(stop, x))).alias("stop"),
            ),
        ),
    }


def ratios() -> dict[str, Column]:
    """What thresholds may refer to, over the columns of ``score``."""
    per = lambda a, b: F.when(F.col(b) > 0, F.col(a) / F.col(b)).otherwise(F.lit(0.0))
    return {
        "n_words": F.col("n_words").cast("double"),
        "mean_word_chars": per("word_chars", "n_words"),
        "symbols_per_word": per("n_symbols", "n_words"),
        "stop_word_share": per("n_stop_words", "n_words"),
        "duplicate_line_share": per("n_dup_lines", "n_lines"),
        "repeated_word_share": per("n_repeat_words", "n_words"),
    }


def compiled(rules: list[Rule]) -> Column:
    """One boolean that holds where every measure lies in its range."""
    value, verdict = ratios(), F.lit(True)
    for rule in rules:
        if rule.low > float("-inf"):
            verdict &= value[rule.measure] >= rule.low
        if rule.high < float("inf"):
            verdict &= value[rule.measure] <= rule.high
    return verdict


def score(docs: DataFrame, rules: list[Rule] | None = None, text: str = "text", min_words: int = 20, max_repeated_percent: int = 30) -> DataFrame:
    """``docs`` with its counts, ``base_failed`` and ``kept``.

    ``base_failed``: fewer than ``min_words`` words, or more than
    ``max_repeated_percent`` of them in repeated windows.  ``kept``: not
    ``base_failed`` and within every threshold.
    """
    lines, stats = free_names(docs, "lines", "stats")
    counted = docs.withColumns({{"lines": lines, "stats": stats}.get(name, name): c for name, c in measures(F.col(f"`{text}`")).items()})
    flat = counted.withColumns(
        {
            "n_words": F.col(f"{stats}.n").cast("long"),
            "n_lines": F.col(f"{lines}.n").cast("long"),
            "n_dup_lines": F.col(f"{lines}.again").cast("long"),
            "n_repeat_words": F.col(f"{stats}.again").cast("long"),
            "n_stop_words": F.col(f"{stats}.stop").cast("long"),
        }
    ).drop(stats, lines)
    failed = (F.col("n_words") < min_words) | (100 * F.col("n_repeat_words") > max_repeated_percent * F.col("n_words"))
    return flat.withColumn("base_failed", failed).withColumn("kept", ~F.col("base_failed") & compiled(THRESHOLDS if rules is None else rules))
