"""Allow or block urls by pattern rules, indexed by their rarest literal word.

A rule is a regular expression together with literal words that every url it
matches holds between separators. Of these, the word that the fewest urls hold
becomes the rule's entry in the index. The words of a url fetch its candidate
rules, and only those run their expressions; of the rules that match, the
longest decides.
"""

from __future__ import annotations

import re
from collections.abc import Sequence
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

UPPER, LOWER = "ABCDEFGHIJKLMNOPQRSTUVWXYZ", "abcdefghijklmnopqrstuvwxyz"
ADDRESS = r"(?s)^.*?://([^/?#]*)([^?#]*)"
SEPARATORS = "[^a-z0-9]+"


@dataclass(frozen=True)
class UrlRule:
    """name is returned where the rule decides, None for a rule that only gives its verdict."""

    pattern: str
    words: tuple[str, ...]
    verdict: str
    name: str | None = None


def site_rule(verdict: str, site: str) -> UrlRule:
    """A rule like example.org/news/ for a host, its subdomains, and paths that begin so."""
    host, slash, path = site.partition("/")
    whole = re.match(r"(.*[^A-Za-z0-9])?", path)[0]  # the last word of the path may go on in a url
    words = re.split(SEPARATORS, f"{host}/{whole}".lower())
    return UrlRule(rf"^(?:[^/]*\.)?\Q{host.lower()}{slash}{path}\E", tuple(w for w in words if w), verdict, site)


def host_word_rule(word: str) -> UrlRule:
    """Blocks hosts that hold a word between dots or hyphens."""
    return UrlRule(rf"^(?:[^/]*[.-])?{word}(?:[.-]|/|$)", (word,), "block")


# Words of host names whose pages are mostly adverts or adult content.
UNWANTED_HOST_WORDS = ("adult", "casino", "escort", "pills", "poker", "porn", "sex", "spam", "viagra", "xxx")


def host_and_path(url: Column | str) -> tuple[Column, Column]:
    """Host (A-Z in lower case) and path of a url; both empty for null or without '://'."""
    part = [F.coalesce(F.regexp_extract(url, ADDRESS, i), F.lit("")) for i in (1, 2)]
    return F.translate(part[0], UPPER, LOWER), part[1]


def literal_rows(spark: SparkSession, rows: Sequence[Sequence], names: Sequence[str]) -> DataFrame:
    """A small table of literals."""
    items = F.array(*[F.struct(*[F.lit(v).alias(n) for v, n in zip(row, names, strict=True)]) for row in rows])
    return spark.range(1).select(F.inline(items))


def holders_of_words(addresses: DataFrame, words: Column, rules: Sequence[UrlRule]) -> dict[str, int]:
    """How many addresses hold each word of the rules."""
    wanted = sorted({word for rule in rules for word in rule.words})
    found = (addresses.select(F.explode(F.array_intersect(words, F.lit(wanted))).alias("word"))
             .groupBy("word").count().collect())  # at most one row for each word of the rules
    return dict.fromkeys(wanted, 0) | {row["word"]: row["count"] for row in found}


def judge_urls(pages: DataFrame, rules: Sequence[UrlRule], url: str = "url", otherwise: str = "allow") -> DataFrame:
    """All columns of pages plus host, path, rule and verdict.

    rule names the deciding rule; verdict is otherwise where no rule matches.
    Null urls and urls without '://' have an empty host and path and match no
    rule of a site. Existing columns of these four names are replaced. Equal
    addresses are judged once.
    """
    if not rules or any(not rule.words for rule in rules):
        raise ValueError("give at least one rule, and at least one literal word for each")
    added = ("host", "path", "rule", "verdict")
    host, path = host_and_path(url)
    # The caller's columns travel in one struct, so no name of theirs meets one of ours.
    judged = pages.select(F.struct(*[F.col(f"`{name}`") for name in pages.columns if name not in added]).alias("row"),
                          host.alias("host"), path.alias("path"))
    addresses = judged.select("host", "path").distinct()
    address = F.concat("host", "path")
    words = F.array_distinct(F.split(F.translate(address, UPPER, LOWER), SEPARATORS))
    held_by = holders_of_words(addresses, words, rules)
    index = literal_rows(
        pages.sparkSession,
        [(min(rule.words, key=lambda w: (held_by[w], w)), rule.pattern, rule.name or "", rule.verdict,
          len(rule.name or "")) for rule in rules],
        ("word", "pattern", "name", "verdict", "length"))
    best = (addresses.select("host", "path", F.explode(words).alias("word")).join(index, "word")
            .filter(F.rlike(address, F.col("pattern")))
            .groupBy("host", "path").agg(F.max(F.struct("length", "name", "verdict")).alias("best")))
    return judged.join(best, ["host", "path"], "left").select(
        "row.*", "host", "path", F.when(F.col("best")["name"] != "", F.col("best")["name"]).alias("rule"),
        F.coalesce(F.col("best")["verdict"], F.lit(otherwise)).alias("verdict"))
