"""URL rules by host and path, matched through a cascade of Bloom filters instead of a join.

A rule such as ``example.org/es/`` fits a host and its subdomains where the
path starts with the rule's path, so a URL has a few candidate keys: each
suffix of its host with each leading part of its path that is as long as some
rule's. The first filter of the cascade holds the listed rules. The second
holds the keys of the corpus that the first one lets through by mistake, the
third the rules that the second one covers, and so on until a level has
nothing to hold. As the levels are built over every key of the corpus, asking
them in turn gives exact membership for each of these keys.

The first filter is made so selective that few keys of the corpus pass it by
mistake; the others need little more than a bit per key. The whole cascade
therefore grows with the rules, and only by the logarithm of the corpus.
Everything runs as Spark expressions.
"""

from __future__ import annotations

import math
from collections.abc import Sequence
from functools import reduce
from typing import NamedTuple

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from quarry.session import run_folder

MAX_BITS = 1 << 28  # of all levels together: 32 MB, sent to every task
UPPER, LOWER = "ABCDEFGHIJKLMNOPQRSTUVWXYZ", "abcdefghijklmnopqrstuvwxyz"


class Rule(NamedTuple):
    host: str
    path: str
    allow: bool

    @property
    def key(self) -> str:
        return self.host + self.path


class Level(NamedTuple):
    """One Bloom filter: an array of 64-bit words as a constant expression."""

    words: Column
    bits: int
    hashes: int
    salt: int

    def holds(self, key: Column) -> Column:
        places = _places(key, self.bits, self.hashes, self.salt)
        return reduce(lambda a, b: a & b, [F.getbit(F.get(self.words, F.shiftright(p, 6).cast("int")), (p % 64).cast("int")) == 1 for p in places])


def url_host(url: Column | str) -> Column:
    """What stands between the first ``://`` and the next ``/``, ``?`` or ``#``, A-Z lower-cased; else empty."""
    return F.translate(F.coalesce(F.regexp_extract(url, r"(?s)\A.*?://([^/?#]*)", 1), F.lit("")), UPPER, LOWER)


def url_path(url: Column | str) -> Column:
    """What follows the host up to ``?`` or ``#``; else empty."""
    return F.coalesce(F.regexp_extract(url, r"(?s)\A.*?://[^/?#]*([^?#]*)", 1), F.lit(""))


def _places(key: Column, bits: int, hashes: int, salt: int) -> list[Column]:
    one, two = F.pmod(F.xxhash64(key, F.lit(salt)), F.lit(bits)), F.pmod(F.xxhash64(F.lit(salt), key), F.lit(bits))
    return [F.pmod(one + F.lit(i) * two, F.lit(bits)) for i in range(hashes)]


def candidate_keys(host: Column, path: Column, rules: Sequence[Rule]) -> Column:
    """Keys that a rule for this URL could have, longest first (of equal lengths, the longer host first)."""
    lengths = sorted({len(r.path) for r in rules}, reverse=True)
    depth = max(r.host.count(".") for r in rules) + 1
    labels = F.split(host, r"\.")
    keys = [
        F.when((F.size(labels) >= n) & (F.length(path) >= size),
               F.struct((F.length(suffix) + size).alias("length"), F.lit(n).alias("n"), F.concat(suffix, F.substring(path, 1, size)).alias("key")))
        for n in range(depth, 0, -1)
        for suffix in [F.substring_index(host, ".", -n)]
        for size in lengths
    ]
    return F.transform(F.reverse(F.array_sort(F.array_compact(F.array(*keys)))), lambda k: k["key"])


def _level(keys: DataFrame, count: int, rate: float, salt: int) -> Level:
    """A Bloom filter of ``keys`` (column ``key``) that lets through other keys at ``rate``."""
    bits = max(64, math.ceil(count * -math.log(rate) / math.log(2) ** 2 / 64) * 64)
    if bits > MAX_BITS:
        raise ValueError(f"a filter of {bits} bits is too large to send to every task; split the rule list")
    hashes = max(1, round(-math.log2(rate)))
    place = F.explode(F.array(*_places(F.col("key"), bits, hashes, salt))).alias("place")
    words = {
        row.word: row.value
        for row in keys.select(place).groupBy(F.shiftright("place", 6).alias("word"))
        .agg(F.bit_or(F.expr("shiftleft(1L, cast(place % 64 AS int))")).alias("value")).toLocalIterator()
    }
    text = ",".join(str(words.get(i, 0)) for i in range(bits // 64))
    return Level(F.split(F.lit(text), ",").cast("array<bigint>"), bits, hashes, salt)


def build_cascade(spark: SparkSession, listed: Sequence[str], corpus: DataFrame, corpus_size: int) -> list[Level]:
    """Filters that together tell exactly which keys of ``corpus`` (column ``key``) are ``listed``.

    ``corpus_size`` is an upper bound of its distinct keys.
    """
    if not listed:
        return []
    rules = spark.range(1).select(F.explode(F.array(*[F.lit(k) for k in listed])).alias("key"))
    first = _level(rules, len(listed), min(0.5, len(listed) / max(1, corpus_size)), 0)
    at = run_folder(spark, "url_cascade")
    passed = corpus.where(first.holds(F.col("key"))).select("key", F.lit(False).alias("listed"))
    # every key that gets past the first level, once, with the truth about it
    passed.union(rules.select("key", F.lit(True))).groupBy("key").agg(F.max("listed").alias("listed")).write.parquet(at)
    keys, levels = spark.read.parquet(at), [first]
    while True:
        wanted = len(levels) % 2 == 0  # even levels hold listed keys, odd ones the mistakes about them
        rest = keys.where(F.col("listed") == wanted)
        for level in levels[1:]:
            rest = rest.where(level.holds(F.col("key")))
        if not (count := rest.count()):
            return levels
        levels.append(_level(rest, count, 0.5, len(levels)))


def is_listed(key: Column, levels: Sequence[Level]) -> Column:
    """Whether ``key`` is in the list that the cascade was built for: the first level without it decides."""
    answer = F.lit(len(levels) % 2 == 1)
    for i in range(len(levels) - 1, -1, -1):
        answer = F.when(levels[i].holds(key), answer).otherwise(F.lit(i % 2 == 1))
    return answer


def judge_urls(pages: DataFrame, rules: Sequence[Rule], url: str = "url") -> DataFrame:
    """Add ``host``, ``path``, ``rule`` and ``verdict`` to ``pages`` (columns of those names are replaced).

    The longest rule that fits decides between ``allow`` and ``block``. Where
    none does, ``rule`` is null and the page is allowed, as it is not on the
    block list; that holds for null and malformed URLs too. If a key is listed
    both ways, it blocks.
    """
    judged = pages.withColumns({"host": url_host(url), "path": url_path(url)}).drop("rule", "verdict")
    if not rules:
        return judged.withColumns({"rule": F.lit(None).cast("string"), "verdict": F.lit("allow")})
    spark, keys = pages.sparkSession, candidate_keys(F.col("host"), F.col("path"), rules)
    corpus = pages.select(url_host(url).alias("host"), url_path(url).alias("path"))
    most = pages.count() * (max(r.host.count(".") for r in rules) + 1) * len({len(r.path) for r in rules})
    blocked = sorted({r.key for r in rules if not r.allow})
    allowed = sorted({r.key for r in rules if r.allow} - set(blocked))
    block, allow = (build_cascade(spark, k, corpus.select(F.explode(keys).alias("key")), most) for k in (blocked, allowed))
    found = F.get(F.filter(keys, lambda k: is_listed(k, block) | is_listed(k, allow)), 0)
    return (
        judged.withColumn("rule", found)
        .withColumn("verdict", F.when(F.coalesce(is_listed(F.col("rule"), block), F.lit(False)), "block").otherwise("allow"))
    )
