"""Allow and block pages by URL rules, found through each rule's rarest literal token.

A rule is a regular expression over ``host + path`` with the tokens (runs of
ASCII letters and digits) that every URL it fits must contain.  One pass counts
those tokens over all URLs, and each rule is filed under the rarest of its own.
A URL looks up its tokens and runs only the expressions it finds there.  Rules
without a sure token run on every URL.  Everything is a built-in expression in
the scan's stage: no row moves.
"""

from __future__ import annotations

import re
from collections.abc import Sequence
from typing import NamedTuple

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

ALLOW, BLOCK = "allow", "block"
_UPPER = "ABCDEFGHIJKLMNOPQRSTUVWXYZ"
_PARTS = r"(?s)^.*?://([^/?#]*)([^?#]*)"


class UrlRule(NamedTuple):
    """``name`` is reported with the verdict; a rule without one is a general pattern and yields to named rules."""

    verdict: str
    pattern: str
    tokens: tuple[str, ...]
    name: str | None = None


def _quoted(text: str) -> str:
    return re.sub(r"([^A-Za-z0-9/])", r"\\\1", text)


def prefix_rule(verdict: str, host: str, path: str) -> UrlRule:
    """Fits ``host`` and its subdomains where the URL's path starts with ``path``."""
    whole = re.findall("[A-Za-z0-9]+", host) + re.findall(r"(?<![A-Za-z0-9])[A-Za-z0-9]+(?=[^A-Za-z0-9])", path)
    end = _quoted(path) if path else r"(?:/|\z)"
    return UrlRule(verdict, rf"^(?:[^/]*\.)?{_quoted(host)}{end}", tuple(dict.fromkeys(whole)), host + path)


def host_word_rule(verdict: str, word: str) -> UrlRule:
    """Fits every host that has ``word`` between dots or hyphens."""
    return UrlRule(verdict, rf"^(?:[^/]*[.-])?{_quoted(word)}(?:[./-]|\z)", (word,))


def url_parts(url: Column) -> tuple[Column, Column]:
    """Host (ASCII lower case) and path of a URL; both empty for NULL or a text without ``://``."""
    url = F.coalesce(url, F.lit(""))
    host = F.translate(F.regexp_extract(url, _PARTS, 1), _UPPER, _UPPER.lower())
    return host, F.regexp_extract(url, _PARTS, 2)


def _tokens(key: Column) -> Column:
    return F.array_distinct(F.split(key, "[^A-Za-z0-9]+"))


def judge_urls(pages: DataFrame, rules: Sequence[UrlRule], default: str = ALLOW, url: str = "url") -> DataFrame:
    """Add host, path, rule and verdict to every row of ``pages``; columns of those names are replaced.

    The longest fitting named rule decides (of equally long ones, the last by
    name).  Without one, ``rule`` is NULL and a fitting general pattern
    decides, blocking before allowing; without that, ``default``.  Rows keep
    their number, repeated ones too.  An empty table gives an empty result.
    """
    host, path = url_parts(F.col(f"`{url}`"))
    parts = pages.withColumns({"host": host, "path": path})
    key = F.concat("host", "path")
    if not rules:
        return parts.withColumns({"rule": F.lit(None).cast("string"), "verdict": F.lit(default)})
    wanted = sorted({t for r in rules for t in r.tokens})
    counts = {}
    if wanted:
        found = parts.select(F.explode(F.array_intersect(_tokens(key), F.array(*map(F.lit, wanted)))).alias("token"))
        counts = {r["token"]: r["count"] for r in found.groupBy("token").count().collect()}
    filed: dict[str, list[UrlRule]] = {}
    for rule in rules:
        rarest = min(rule.tokens, key=lambda t: (counts.get(t, 0), t), default="")
        filed.setdefault(rarest, []).append(rule)

    def entry(rule: UrlRule) -> Column:
        return F.struct(
            F.lit(rule.name is not None).alias("named"),
            F.lit(len(rule.name or "")).alias("length"),
            F.lit(rule.name).cast("string").alias("name"),
            F.lit(rule.verdict).alias("verdict"),
            F.lit(rule.pattern).alias("pattern"),
        )

    index = F.create_map(*(x for t, rs in filed.items() for x in (F.lit(t), F.array(*map(entry, rs)))))
    looked_up = F.array_intersect(F.array_append(_tokens(key), F.lit("")), F.array(*map(F.lit, filed)))
    candidates = F.flatten(F.transform(looked_up, lambda t: F.element_at(index, t)))
    best = F.array_max(F.filter(candidates, lambda r: F.rlike(key, r["pattern"])))
    return (
        parts.withColumn("_best", best)
        .withColumns({"rule": F.col("_best.name"), "verdict": F.coalesce(F.col("_best.verdict"), F.lit(default))})
        .drop("_best")
    )
