"""Judge web addresses by allow and block rules without joining them to the rule list.

The rule list becomes a cascade of Bloom filters over every key that the corpus can
ask for. Level 1 holds the listed keys; level 2 the corpus keys that level 1 wrongly
accepts; level 3 the listed keys that level 2 wrongly accepts, and so on until no key is
wrong. A key is listed if the first level that rejects it has an even number, so the
answer is exact for the whole corpus. All steps are built-in DataFrame functions.
"""

from __future__ import annotations

from functools import reduce

import numpy as np
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from fleetpulse.llm.storage import read_table, written

#: (host and path, verdict). A rule fits its host, all subdomains, and paths that start with its path.
RULES = (
    ("com/", "allow"),
    ("example.com/en/", "block"),
    ("www.example.com/en/", "allow"),
    ("net/es/", "block"),
    ("net/fr/", "block"),
)
#: Verdict on addresses that no rule fits.
UNLISTED = "allow"
HASHES = 4
#: Filters are sent to every task, so a longer rule list is refused.
MAX_FILTER_BYTES = 64 << 20


def _positions(key: Column, level: int, size: int) -> list[Column]:
    return [F.pmod(F.xxhash64(key, F.lit(level * HASHES + i)), F.lit(size).cast("long")) for i in range(HASHES)]


def _filter(keys: DataFrame, level: int, bits_per_key: int) -> np.ndarray | None:
    """Bits of a Bloom filter over the column key, as 64-bit words; None without keys."""
    n = keys.count()
    if not n:
        return None
    words = -(-n * bits_per_key // 64)
    if words * 8 > MAX_FILTER_BYTES:
        raise ValueError(f"a filter over {n} keys exceeds {MAX_FILTER_BYTES} bytes")
    bits = (keys.select(F.explode(F.array(*_positions(F.col("key"), level, words * 64))).alias("bit"))
            .groupBy(F.expr("bit div 64").alias("word"))
            .agg(F.bit_or(F.expr("shiftleft(1L, CAST(bit % 64 AS INT))")).alias("bits")))
    out = np.zeros(words, np.int64)
    for row in bits.collect():
        out[row.word] = row.bits
    return out


def _passes(key: Column, level: int, bits: np.ndarray) -> Column:
    words = F.lit(bits)
    tests = [F.getbit(F.element_at(words, (F.floor(p / 64) + 1).cast("int")), (p % 64).cast("int")) == 1
             for p in _positions(key, level, len(bits) * 64)]
    return reduce(Column.__and__, tests)


class Cascade:
    """Exact membership of a key list among the keys of a universe; both have a column key."""

    def __init__(self, keys: DataFrame, universe: DataFrame):
        listed = keys.select("key").where("key IS NOT NULL").distinct()
        asked = universe.agg(F.approx_count_distinct("key")).first()[0]
        # As many bits a key as leave about as many wrong corpus keys as there are listed ones.
        bits_per_key = 8 + 2 * max(0, int(asked / max(1, listed.count()))).bit_length()
        self.levels: list[np.ndarray] = []
        inside, outside = listed, None
        while (bits := _filter(inside, len(self.levels), bits_per_key)) is not None:
            level = len(self.levels)
            self.levels.append(bits)
            if outside is None:
                wrong = universe.select("key").where(_passes(F.col("key"), level, bits)).distinct().join(listed, "key", "left_anti")
                outside = written(wrong, "wrong-keys")
            else:
                outside = outside.where(_passes(F.col("key"), level, bits))
            inside, outside = outside, inside

    def holds(self, key: Column) -> Column:
        """Whether a key of the universe is listed."""
        answer = F.lit(len(self.levels) % 2 == 1)
        for level in reversed(range(len(self.levels))):
            answer = F.when(_passes(key, level, self.levels[level]), answer).otherwise(F.lit(level % 2 == 1))
        return F.coalesce(answer, F.lit(False))


def host_and_path(url: Column) -> tuple[Column, Column]:
    """Host (A-Z in lower case) and path of an address; both empty without ://."""
    at = F.instr(url, "://")
    rest = F.when(at > 0, F.substring(url, at + 3, F.length(url))).otherwise("")
    host = F.regexp_extract(rest, "^[^/?#]*", 0)
    letters = "ABCDEFGHIJKLMNOPQRSTUVWXYZ"
    return (F.coalesce(F.translate(host, letters, letters.lower()), F.lit("")),
            F.coalesce(F.regexp_extract(rest, "^[^/?#]*([^?#]*)", 1), F.lit("")))


def judge_urls(pages: DataFrame, rules: DataFrame, unlisted: str = UNLISTED) -> DataFrame:
    """Per page: page_id, host, path, rule (the longest that fits, else null) and verdict.

    ``rules`` has the columns rule (host, slash, start of the path) and verdict (allow or
    block). A null address, or one without ://, has an empty host and path and fits no
    rule. Repeated pages are judged each; an empty table or rule list is allowed. Other
    columns are ignored.
    """
    rules = written(rules.selectExpr("rule AS key", "verdict").where("key IS NOT NULL").distinct(), "url-rules")
    host, path = host_and_path(F.col("url"))
    pages = pages.select("page_id", host.alias("host"), path.alias("path"))
    # Only hosts with as many labels and paths as long as some rule's can equal a rule.
    shapes = rules.select(F.expr("size(split(substring_index(key, '/', 1), '[.]'))").alias("labels"),
                          F.expr("length(key) - length(substring_index(key, '/', 1))").alias("chars")).distinct().collect()
    dots = F.length("host") - F.length(F.replace("host", F.lit("."), F.lit("")))
    keys = F.filter(F.array(*[
        F.when((dots >= s.labels - 1) & (F.length("path") >= s.chars),
               F.concat(F.substring_index("host", ".", -s.labels), F.substring("path", 1, s.chars)))
        for s in sorted(shapes, key=lambda s: (s.labels, s.chars))] or [F.lit(None).cast("string")]), lambda k: k.isNotNull())
    asked = pages.select(F.explode(keys).alias("key"))
    listed = Cascade(rules, asked)
    blocked = Cascade(rules.where("verdict = 'block'"), rules)
    fits = F.filter("asked", lambda k: listed.holds(k))
    longest = F.aggregate(fits, F.lit(None).cast("string"),
                          lambda best, k: F.when(best.isNull() | (F.length(k) >= F.length(best)), k).otherwise(best))
    return (pages.withColumn("asked", keys).select("page_id", "host", "path", longest.alias("rule"))
            .withColumn("verdict", F.when(F.col("rule").isNull(), unlisted)
                        .when(blocked.holds(F.col("rule")), "block").otherwise("allow")))


def page_url_verdicts(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Allow or block every crawled page by its address."""
    return judge_urls(read_table(spark, tables_dir, "pages"), spark.createDataFrame(list(RULES), "rule string, verdict string"))
