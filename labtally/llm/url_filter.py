"""URL filtering by host rules and a list of unwanted URLs, in Spark functions only.

The listed URLs are packed into a blocked Bloom filter: a table of
``FILTER_BLOCKS`` rows at most, whatever the length of the list, so it can
always be broadcast.  URLs that it lets through are certainly not listed; the
others (hits and a few false positives) go on to an exact join with the list.

Null URLs and those without ``://`` have an empty host and path, fit no rule
and are never listed.  Repeated rows are judged each on its own.
"""

from __future__ import annotations

from dataclasses import dataclass
from string import ascii_lowercase, ascii_uppercase

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from labtally.llm.tables import free_names

# 2^16 blocks of 8 x 64 bits: 4 MB, under 1 % false positives up to 3 million URLs.
FILTER_BLOCKS = 1 << 16
LANES = 8


@dataclass(frozen=True)
class UrlRule:
    """``verdict`` for a host with all its subdomains, where the path starts with ``path``."""

    verdict: str
    host: str
    path: str


def host_of(url: Column) -> Column:
    """Lower-cased text between the first ``://`` and the next ``/``, ``?`` or ``#``."""
    host = F.regexp_extract(F.coalesce(url, F.lit("")), r"(?s)\A.*?://([^/?#]*)", 1)
    return F.translate(host, ascii_uppercase, ascii_lowercase)


def path_of(url: Column) -> Column:
    return F.regexp_extract(F.coalesce(url, F.lit("")), r"(?s)\A.*?://[^/?#]*([^?#]*)", 1)


def canonical_url(host: Column, path: Column) -> Column:
    """Host and path without a leading ``www.`` and without trailing slashes; null without a host."""
    return F.when(host != "", F.concat(F.regexp_replace(host, r"^www\.", ""), F.regexp_replace(path, "/+$", "")))


def fitting_rule(host: Column, path: Column, rules: list[UrlRule]) -> tuple[Column, Column]:
    """Text and verdict of the longest rule that fits (of equal ones a blocking one), else nulls."""
    name = verdict = F.lit(None).cast("string")
    for rule in sorted(rules, key=lambda r: (len(r.host + r.path), r.verdict == "block")):
        fits = ((host == rule.host) | host.endswith("." + rule.host)) & path.startswith(rule.path)
        name = F.when(fits, F.lit(rule.host + rule.path)).otherwise(name)
        verdict = F.when(fits, F.lit(rule.verdict)).otherwise(verdict)
    return name, verdict


def _block(key: Column) -> Column:
    return F.pmod(F.xxhash64(key), F.lit(FILTER_BLOCKS))


def _bits(key: Column) -> list[Column]:
    """One bit for each lane of a block."""
    spread = F.xxhash64(key, F.lit("bits"))
    return [F.call_function("shiftleft", F.lit(1).cast("long"), F.shiftrightunsigned(spread, 6 * k).bitwiseAND(F.lit(63).cast("long")).cast("int")) for k in range(LANES)]


def bloom_blocks(keys: DataFrame) -> DataFrame:
    """The filter of a one-column table: at most ``FILTER_BLOCKS`` rows (block, lane_0, ...)."""
    key = F.col(keys.columns[0])
    return keys.groupBy(_block(key).alias("block")).agg(*(F.bit_or(b).alias(f"lane_{k}") for k, b in enumerate(_bits(key))))


def judge(pages: DataFrame, rules: list[UrlRule], listed: DataFrame, url: str = "url") -> DataFrame:
    """``pages`` with host, path, rule and verdict.

    ``listed`` has one column of canonical URLs to block; nulls and repeats in
    it do not matter.  A fitting rule decides; otherwise listed URLs are
    blocked and all others allowed.
    """
    address = F.col(f"`{url}`")
    parsed = pages.withColumns({"host": host_of(address), "path": path_of(address)})
    name, verdict = fitting_rule(F.col("host"), F.col("path"), rules)
    parsed = parsed.withColumns({"rule": name, "verdict": verdict})

    lanes = [f"lane_{k}" for k in range(LANES)]
    canonical, probe, block, in_list, *own_lanes = free_names(parsed, "canonical_url", "probe_block", "block", "listed_url", *lanes)
    listed = listed.toDF(in_list).where(F.col(in_list).isNotNull()).distinct()
    blocks = bloom_blocks(listed).toDF(block, *own_lanes)
    key = canonical_url(F.col("host"), F.col("path"))
    open_keys = parsed.withColumn(canonical, F.when(F.col("verdict").isNull(), key))
    probed = open_keys.withColumn(probe, _block(F.col(canonical))).join(F.broadcast(blocks), F.col(probe) == F.col(block), "left")
    possible = F.col(canonical).isNotNull() & F.col(block).isNotNull()
    for lane, bit in zip(own_lanes, _bits(F.col(canonical)), strict=True):
        possible &= F.col(lane).bitwiseAND(bit) != 0
    possible = F.coalesce(possible, F.lit(False))
    outputs = [F.col(f"`{c}`") for c in parsed.columns if c != "verdict"]

    hits = probed.where(possible).join(listed, F.col(canonical) == F.col(in_list), "left")
    found = hits.select(*outputs, F.when(F.col(in_list).isNotNull(), "block").otherwise("allow").alias("verdict"))
    clear = probed.where(~possible).select(*outputs, F.coalesce("verdict", F.lit("allow")).alias("verdict"))
    return clear.unionByName(found)
