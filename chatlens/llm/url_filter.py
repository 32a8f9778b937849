"""URL rules decided by a cascade of Bloom filters.

A rule names a host and a path prefix.  Every url has a short list of keys
that a rule fitting it would have: each parent domain with each path prefix.
The filter's first level encodes the listed keys.  The false positives that
the corpus's own keys produce are encoded in a second level, the listed keys
that this one catches in a third, and so on until a level catches nothing
wrong.  Membership is then exact for every key of the corpus, and a url is
judged within its row, without a join.

A list too long for one cascade is split by a hash of its keys.  The pages then
pass the parts' cascades one after another, carrying the best rule so far.
"""

from __future__ import annotations

import math
from functools import reduce

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from chatlens.llm.tables import stored

#: Rules of the standard job: host, path prefix, verdict.
RULES = [("net", "/", "block"), ("example.net", "/en/", "allow"), ("example.com", "/de/", "block"), ("org", "/fr/", "allow")]
#: Each level is sent to every task, so a cascade holds at most this many rules.  A level of as many has some 50 MB at
#: most, where the corpus has a trillion keys for each rule, and usually a few.
CASCADE_RULES = 1 << 21


def host_of(url: Column) -> Column:
    """From after the first ``://`` to the next ``/``, ``?`` or ``#``, with A-Z in lower case; else empty."""
    host = F.regexp_extract(F.coalesce(url, F.lit("")), r"(?s)^.*?://([^/?#]*)", 1)
    return F.translate(host, "ABCDEFGHIJKLMNOPQRSTUVWXYZ", "abcdefghijklmnopqrstuvwxyz")


def path_of(url: Column) -> Column:
    """From the end of the host to the next ``?`` or ``#``; else empty."""
    return F.regexp_extract(F.coalesce(url, F.lit("")), r"(?s)^.*?://[^/?#]*([^?#]*)", 1)


def keys_of(host: Column, path: Column, lengths: list[int]) -> Column:
    """Parent domains times path prefixes of the given lengths, as structs ``size, host_size, key``."""
    labels = F.split(host, r"\.")
    hosts = F.transform(F.sequence(F.lit(1), F.size(labels)), lambda i: F.array_join(F.slice(labels, i, F.size(labels)), "."))
    paths = F.array_distinct(F.transform(F.array(*map(F.lit, lengths)), lambda n: F.substring(path, F.lit(1), n)))
    return F.flatten(F.transform(hosts, lambda h: F.transform(paths, lambda p: F.struct(
        (F.length(h) + F.length(p)).alias("size"), F.length(h).alias("host_size"), F.concat(h, p).alias("key")))))


class Level:
    """One Bloom filter over ``count`` keys, wide enough to let through about ``count`` of ``others`` other keys."""

    def __init__(self, keys: DataFrame, count: int, others: int, number: int):
        self.seeds = [number * 64 + k for k in range(max(1, math.ceil(math.log2(max(2, others / count)))))]
        self.bits = 64 * math.ceil(count * len(self.seeds) / math.log(2) / 64)
        cells = keys.select(F.explode(F.array(*self._cells(F.col("key")))).alias("cell"))
        words = dict(cells.groupBy(F.shiftright("cell", 6)).agg(F.bit_or(F.expr("shiftleft(1L, cast(cell % 64 as int))"))).collect())
        # One text literal instead of a literal per word keeps the plan small; Spark folds it into one array.
        self.words = F.split(F.lit(",".join(str(words.get(i, 0)) for i in range(self.bits // 64))), ",").cast("array<bigint>")

    def _cells(self, key: Column) -> list[Column]:
        return [F.pmod(F.xxhash64(F.lit(seed), key), F.lit(self.bits)) for seed in self.seeds]

    def may_hold(self, key: Column) -> Column:
        return reduce(Column.__and__, [F.getbit(F.get(self.words, F.shiftright(cell, 6).cast("int")), (cell % 64).cast("int")) == 1
                                       for cell in self._cells(key)])


class Cascade:
    """Exact membership in ``listed`` for all keys of ``universe``; both have a column ``key``."""

    def __init__(self, listed: DataFrame, universe: DataFrame):
        inside = stored(listed.select("key").distinct(), "listed_keys")
        others = universe.agg(F.approx_count_distinct("key")).first()[0]
        self.levels: list[Level] = []
        while count := inside.count():
            level = Level(inside, count, others, len(self.levels))
            caught = universe.where(level.may_hold(F.col("key"))).distinct()
            if not self.levels:  # of the corpus's keys, only those that the list lacks are false positives
                caught = caught.join(inside, "key", "left_anti")
            self.levels.append(level)
            # The next level holds what this one lets through wrongly, and must tell it from what this one holds.
            universe, inside, others = inside, stored(caught, "false_positives"), count

    def holds(self, key: Column) -> Column:
        answer = F.lit(False)
        for level in reversed(self.levels):
            answer = level.may_hold(key) & ~answer
        return answer


def judge_urls(pages: DataFrame, rules: DataFrame, cascade_rules: int = CASCADE_RULES) -> DataFrame:
    """Add ``host``, ``path``, ``rule`` and ``verdict`` to rows with a ``url``.

    ``rules`` has ``host``, ``path`` and ``verdict`` (``block`` or ``allow``).
    A rule fits its host and all its subdomains if the url's path starts with
    the rule's; the longest wins, of equally long ones that with the longer
    host, and ``block`` if a rule is listed with both verdicts.  Urls that no
    rule fits are not on the list and are allowed.  A url that is null or has
    no ``://`` has an empty host and path.  Columns of those names in
    ``pages`` are replaced.  Of more than ``cascade_rules`` rules, about as
    many at a time are applied to all pages.
    """
    rules = rules.where("host is not null and path is not null").withColumn("key", F.concat("host", "path"))
    lengths = sorted(r[0] for r in rules.select(F.length("path")).distinct().collect())
    pages = pages.withColumn("host", host_of(F.col("url"))).withColumn("path", path_of(F.col("url")))
    if not lengths:
        return pages.withColumn("rule", F.lit(None).cast("string")).withColumn("verdict", F.lit("allow"))
    keys = keys_of(F.col("host"), F.col("path"), lengths)
    universe = pages.select("host", "path").distinct().select(F.explode(keys).alias("k")).select("k.key")
    parts = math.ceil(rules.count() / cascade_rules)
    if parts > 1:
        rules, universe = stored(rules, "rules"), stored(universe.distinct(), "url_keys")
    rule, verdict = F.col("rule"), F.lit("allow")
    for number in range(parts):
        def here(key: Column, number: int = number) -> Column:
            return F.pmod(F.xxhash64(F.lit("part"), key), F.lit(parts)) == number if parts > 1 else F.lit(True)
        own = rules.where(here(F.col("key")))
        listed = Cascade(own, universe.where(here(F.col("key"))))
        blocked = Cascade(own.where("verdict = 'block'"), own.select("key"))
        longest = F.array_max(F.filter(keys, lambda k: here(k["key"]) & listed.holds(k["key"])))
        pages = pages.withColumn("rule", F.greatest(rule, longest) if number else longest)
        blocks = F.when(blocked.holds(rule["key"]), "block").otherwise("allow")
        pages = pages.withColumn("verdict", F.when(rule.isNotNull() & here(rule["key"]), blocks).otherwise(verdict))
        verdict = F.col("verdict")
        if number < parts - 1:
            pages = stored(pages, "judged")
    return pages.withColumn("rule", rule["key"])


def judge_pages_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Verdicts of the standard rules on every page's url."""
    pages = spark.read.parquet(f"{tables_dir.rstrip('/')}/pages.parquet").select("page_id", "url")
    return judge_urls(pages, spark.createDataFrame(RULES, "host string, path string, verdict string")).drop("url")
