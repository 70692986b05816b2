"""URL filters: pattern rules found through their rarest literal token.

A rule names a host and the beginning of a path. It fits the host, all its subdomains
and every path that begins so; of the rules that fit a URL, the longest decides. Each
rule is indexed under the one of its literal tokens that fewest rules share. A URL's own
tokens fetch the rules filed under them, and only those run their regular expression.

A null URL, or one without ``://``, has an empty host and path, and fits no rule that names a host.
A rule without a host fits all. Repeated pages are judged alike; an empty table gives no rows.
"""

from __future__ import annotations

import re
from collections import Counter

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

ALLOW, BLOCK = "allow", "block"

#: (host, beginning of the path, verdict)
RULES = [
    ("org", "/", ALLOW),
    ("example.org", "/es/", BLOCK),
    ("example.org", "/en/1", BLOCK),
    ("com", "/fr/", ALLOW),
    ("com", "/de/", BLOCK),
]


def host_and_path(url: Column) -> tuple[Column, Column]:
    """Host in ASCII lower case, and path without query and fragment."""
    rest = F.regexp_extract(url, r"(?s)^.*?://(.*)$", 1)
    host = F.translate(F.regexp_extract(rest, r"^[^/?#]*", 0), "ABCDEFGHIJKLMNOPQRSTUVWXYZ", "abcdefghijklmnopqrstuvwxyz")
    path = F.regexp_extract(rest, r"^[^/?#]*([^?#]*)", 1)
    return F.coalesce(host, F.lit("")), F.coalesce(path, F.lit(""))


def literal_tokens(host: str, path: str) -> list[str]:
    """Tokens that every URL fitting the rule has: host labels, and path segments that end within it.

    A rule without any has the empty token, as has every URL.
    """
    found = [f"{label}." for label in host.split(".") if label] + [f"/{s}" for s in path.split("/")[1:-1] if s]
    return found or [""]


def rule_index(rules: list[tuple[str, str, str]]) -> list[tuple[str, str, int, str, str]]:
    """For each rule its rarest token, regular expression, length, text and verdict."""
    shared = Counter(token for host, path, _ in rules for token in {*literal_tokens(host, path)})
    return [
        (
            min(literal_tokens(host, path), key=lambda token: (shared[token], token)),
            rf"^(?s)(?:[^/]*\.)?{re.escape(host)}{re.escape(path)}" if host else rf"^(?s)[^/]*{re.escape(path)}",
            len(host + path),
            host + path,
            verdict,
        )
        for host, path, verdict in rules
    ]


def url_tokens(host: Column, path: Column) -> Column:
    labels = F.transform(F.split(host, r"\."), lambda label: F.concat(label, F.lit(".")))
    segments = F.transform(F.split(path, "/"), lambda segment: F.concat(F.lit("/"), segment))
    return F.array_distinct(F.concat(labels, segments, F.array(F.lit(""))))


def _looked_up(located: DataFrame, index: list[tuple]) -> DataFrame:
    """The longest fitting rule of each row, from a map of the rules that every task has."""
    filed: dict[str, list[tuple]] = {}
    for token, *rule in index:
        filed.setdefault(token, []).append(rule)
    if not filed:
        return located.withColumn("longest", F.lit(None).cast("struct<size: int, rule: string, rule_verdict: string>"))

    def entry(pattern: str, size: int, rule: str, verdict: str) -> Column:
        values = {"pattern": pattern, "size": size, "rule": rule, "rule_verdict": verdict}
        return F.struct(*(F.lit(value).alias(name) for name, value in values.items()))

    by_token = F.create_map(*(c for token, rules in filed.items() for c in (F.lit(token), F.array(*(entry(*r) for r in rules)))))
    fetched = F.flatten(F.filter(F.transform(url_tokens(F.col("host"), F.col("path")), lambda t: by_token[t]), F.isnotnull))
    fitting = F.filter(fetched, lambda r: F.rlike(F.concat("host", "path"), r["pattern"]))
    longest = F.array_max(F.transform(fitting, lambda r: F.struct(r["size"].alias("size"), r["rule"].alias("rule"), r["rule_verdict"].alias("rule_verdict"))))
    return located.withColumn("longest", longest)


def _joined(located: DataFrame, index: list[tuple]) -> DataFrame:
    """The same by a join on the tokens. Each distinct URL is judged once, so none is a hot key there."""
    rules = located.sparkSession.createDataFrame(
        index, "token string, pattern string, size int, rule string, rule_verdict string"
    )
    fitting = (
        located.select("host", "path")
        .distinct()
        .select("host", "path", F.explode(url_tokens(F.col("host"), F.col("path"))).alias("token"))
        .join(rules, "token")
        .where(F.expr("concat(host, path) RLIKE pattern"))
        .groupBy("host", "path")
        .agg(F.max(F.struct("size", "rule", "rule_verdict")).alias("longest"))
    )
    return located.join(fitting, ["host", "path"], "left")


def judge_urls(
    pages: DataFrame, rules: list[tuple[str, str, str]] = RULES, otherwise: str = ALLOW, rules_in_rows: int = 200
) -> DataFrame:
    """``page_id, host, path, rule, verdict`` of every page; ``otherwise`` where no rule fits.

    Up to ``rules_in_rows`` rules are looked up where the pages are; more are joined.
    """
    host, path = host_and_path(F.col("url"))
    located = pages.select("page_id", host.alias("host"), path.alias("path"))
    index = rule_index(rules)
    judged = _looked_up(located, index) if len(rules) <= rules_in_rows else _joined(located, index)
    return judged.select(
        "page_id", "host", "path", "longest.rule", F.coalesce("longest.rule_verdict", F.lit(otherwise)).alias("verdict")
    )
