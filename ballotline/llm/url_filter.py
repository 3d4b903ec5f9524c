"""Allow and block rules for page addresses, held in Bloom filter cascades.

A rule is a host and the start of a path, written together (`example.net/en/`); it covers
the host's subdomains too.  An address can only match the few keys made of one of its host's
endings and one of its path's starts, in the shapes that rules have.

A cascade stores which keys are listed: its first level holds the listed keys, the second
those other keys of the corpus that the first takes for listed, the third the listed keys
that the second takes for such errors, and so on until no error is left.  Because the levels
are built over every key that the corpus has, the answers for the corpus are exact, and the
pass over the pages tests bits in its own row instead of joining a list.
"""

from __future__ import annotations

from collections.abc import Sequence
from functools import reduce

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from ballotline.llm.units import read_table
from ballotline.session import checkpoint_root

UPPER, LOWER = "ABCDEFGHIJKLMNOPQRSTUVWXYZ", "abcdefghijklmnopqrstuvwxyz"
HASHES = 3
BITS_PER_KEY = 8
MOST_KEYS = 1_000_000  # of a list: its first level then has 8 million bits, 1 MB in every task

# The house rules for crawled pages.
BLOCK = ("net/", "example.com/de/")
ALLOW = ("example.net/en/", "org/fr/")


def host_and_path(url: Column) -> tuple[Column, Column]:
    """The host (A-Z in lower case) and path of an address; both empty without `://`."""
    rest = F.when(F.locate("://", url) > 0, F.substring(url, F.locate("://", url) + 3, F.length(url)))
    host = F.regexp_extract(F.coalesce(rest, F.lit("")), r"^([^/?#]*)", 1)
    path = F.regexp_extract(F.coalesce(rest, F.lit("")), r"^[^/?#]*([^?#]*)", 1)
    return F.translate(host, UPPER, LOWER), path


def bit_places(key: Column, level: int, bits: int) -> list[Column]:
    return [F.pmod(F.xxhash64(key, F.lit(level * HASHES + i)), F.lit(bits)) for i in range(HASHES)]


class Cascade:
    """Exact membership of a list's keys among all keys of a corpus."""

    def __init__(self, keys: DataFrame):
        """`keys` has each key of the corpus once, with `listed`."""
        self.levels: list[tuple[int, list[int]]] = []
        stored, others = keys.where("listed").select("key"), keys.where("not listed").select("key")
        while n := stored.count():
            if n > MOST_KEYS:
                raise ValueError(f"a level of {n} keys is more than a cascade may hold ({MOST_KEYS})")
            level, bits = len(self.levels), max(64, n * BITS_PER_KEY)
            places = stored.select(F.explode(F.array(*bit_places(F.col("key"), level, bits))).alias("place"))
            words = places.groupBy(F.expr("cast(place div 64 as int)").alias("word")).agg(
                F.expr("bit_or(shiftleft(1L, cast(place % 64 as int)))").alias("bits")
            )
            table = [0] * (-(-bits // 64))
            for row in words.collect():  # bounded by MOST_KEYS
                table[row.word] = row.bits
            self.levels.append((bits, table))
            stored, others = others.where(self.passes(F.col("key"), level)), stored

    def passes(self, key: Column, level: int) -> Column:
        bits, table = self.levels[level]
        words = F.lit(table)
        tests = [
            F.get(words, F.floor(p / 64).cast("int")).bitwiseAND(F.call_function("shiftleft", F.lit(1).cast("long"), (p % 64).cast("int"))) != 0
            for p in bit_places(key, level, bits)
        ]
        return reduce(lambda a, b: a & b, tests)

    def contains(self, key: Column) -> Column:
        """Whether a key of the corpus is listed: the first level that stops it decides."""
        answer = F.lit(len(self.levels) % 2 == 1)
        for level in reversed(range(len(self.levels))):
            answer = F.when(self.passes(key, level), answer).otherwise(F.lit(level % 2 == 1))
        return answer


def shapes(rules: Sequence[str]) -> list[tuple[int, int]]:
    """The rules' numbers of host labels and path lengths, longest rules' shapes first."""
    parts = [rule.partition("/") for rule in rules]
    return sorted({(host.count(".") + 1, len(slash + path)) for host, slash, path in parts}, reverse=True)


def judge_pages(pages: DataFrame, block: Sequence[str], allow: Sequence[str], otherwise: str = "allow") -> DataFrame:
    """page_id, host, path, rule, verdict of every page.

    The longest rule that fits decides; an address without one gets `otherwise` and a null
    rule.  A null address, or one without `://`, has an empty host and path.  Repeated rows
    each get their verdict; other columns are ignored.
    """
    host, path = host_and_path(F.col("url"))
    parsed = pages.select("page_id", host.alias("host"), path.alias("path"))
    rules = pages.sparkSession.createDataFrame([(rule, rule in block, rule in allow) for rule in {*block, *allow}], "key string, block boolean, allow boolean")

    keys = []
    for labels, length in shapes([*block, *allow]):
        has_shape = (F.size(F.split("host", r"\.")) >= labels) & (F.length("path") >= length)
        keys.append(F.when(has_shape, F.concat(F.substring_index("host", ".", -labels), F.substring("path", 1, length))))
    universe = parsed.select(F.explode(F.array_compact(F.array(*keys))).alias("key")).distinct()
    checkpoint_root(pages.sparkSession)
    universe = universe.join(rules, "key", "left").na.fill(False, ["block", "allow"]).checkpoint()  # each level reads it again
    found = {verdict: Cascade(universe.select("key", F.col(verdict).alias("listed"))) for verdict in ("block", "allow")}

    with_keys = parsed.withColumn("_keys", F.array_compact(F.array(*keys)))
    matches = F.transform("_keys", lambda key: F.struct(
        F.length(key).alias("size"), key.alias("rule"),
        F.when(found["block"].contains(key), "block").when(found["allow"].contains(key), "allow").alias("verdict"),
    ))
    best = with_keys.withColumn("_best", F.array_max(F.filter(matches, lambda match: match["verdict"].isNotNull())))
    return best.select("page_id", "host", "path", F.col("_best.rule").alias("rule"), F.coalesce("_best.verdict", F.lit(otherwise)).alias("verdict"))


def page_verdicts(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Which crawled pages the house rules allow and block."""
    return judge_pages(read_table(spark, sf_dir, "pages"), BLOCK, ALLOW)
