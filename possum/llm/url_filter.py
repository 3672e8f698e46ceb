"""Allow and block rules for web addresses, also where a page has several.

A rule names a host, which includes its subdomains, and the start of a path; the longest
rule that fits an address decides. Pages that redirect to one another or name one
another as the canonical address are aliases. A block on one of them, crawled or not,
holds for all that no rule names; a page that a rule allows stays allowed.
"""

from __future__ import annotations

from typing import NamedTuple

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from possum.llm.components import components
from possum.llm.tables import written

CANONICAL_TAG = r"""(?i)<link\s[^>]*\brel\s*=\s*["']?canonical\b[^>]*>"""
REFRESH_TAG = r"""(?i)<meta\s[^>]*\bhttp-equiv\s*=\s*["']?refresh\b[^>]*>"""
LINK_TARGET = r"""(?i)\bhref\s*=\s*["']?\s*([^"'\s>]+)"""
REFRESH_TARGET = r"""(?i)\burl\s*=\s*["']?\s*([^"'\s>]+)"""


class Rule(NamedTuple):
    """``address`` is a host and the start of a path, as in ``example.org/news/``."""

    verdict: str
    address: str


def host_and_path(url: Column) -> tuple[Column, Column]:
    """Both are empty for null and for text without ``://``."""
    part = lambda i: F.coalesce(F.regexp_extract(url, r"(?s)^.*?://([^/?#]*)([^?#]*)", i), F.lit(""))
    return F.translate(part(1), "ABCDEFGHIJKLMNOPQRSTUVWXYZ", "abcdefghijklmnopqrstuvwxyz"), part(2)


def ruling(url: Column, rules: list[Rule]) -> tuple[Column, Column]:
    """The address and the verdict of the longest rule that fits ``url``, or nulls."""
    host, path = host_and_path(url)
    address, verdict = F.lit(None).cast("string"), F.lit(None).cast("string")
    for rule in sorted(rules, key=lambda r: len(r.address)):
        name, slash, rest = rule.address.partition("/")
        fits = F.concat(F.lit("."), host).endswith(f".{name}") & path.startswith(slash + rest)
        address = F.when(fits, rule.address).otherwise(address)
        verdict = F.when(fits, rule.verdict).otherwise(verdict)
    return address, verdict


def without_scheme(url: Column) -> Column:
    """``url`` from its host on, as one name for http and https, without a fragment. A home
    page has the path ``/`` also where ``url`` leaves it out."""
    host, _ = host_and_path(url)
    rest = F.regexp_extract(url, r"(?s)^.*?://[^/?#]*([^#]*)", 1)
    return F.when(host != "", F.concat(F.lit("//"), host, F.when(rest.startswith("/"), "").otherwise("/"), rest))


def declared_address(url: Column, html: Column, tag: str, target: str) -> Column:
    """Where the first ``tag`` in ``html`` points, as a full address; null without one."""
    host, path = host_and_path(url)
    link = F.replace(F.regexp_extract(F.regexp_extract(html, tag, 0), target, 1), F.lit("&amp;"), F.lit("&"))
    folder = F.concat(F.regexp_extract(path, r"(?s)^(.*/)?", 0))
    return (
        F.when(link == "", None)
        .when(link.contains("://"), link)
        .when(link.startswith("//"), F.concat(F.lit("http:"), link))
        .when(link.startswith("/"), F.concat(F.lit("http://"), host, link))
        .otherwise(F.concat(F.lit("http://"), host, F.when(folder == "", "/").otherwise(folder), link))
    )


def judge_pages(pages: DataFrame, rules: list[Rule]) -> DataFrame:
    """page_id, host, path, the ``rule`` that fits best (or null), ``verdict`` (allow or block)
    and ``by_alias`` for every row of ``pages`` (page_id, url, html).

    Pages without a rule are allowed unless an alias is blocked. Null urls have no aliases
    and no rule; null html declares nothing."""
    url, html = F.col("url"), F.col("html")
    host, path = host_and_path(url)
    rule, verdict = ruling(url, rules)
    targets = [
        without_scheme(declared_address(url, html, tag, target))
        for tag, target in ((CANONICAL_TAG, LINK_TARGET), (REFRESH_TAG, REFRESH_TARGET))
    ]
    judged = written(pages.select(
        "page_id", host.alias("host"), path.alias("path"), rule.alias("rule"), verdict.alias("ruled"),
        without_scheme(url).alias("node"), F.array(*targets).alias("targets"),
    ), "judged-pages")
    edges = judged.select(F.col("node").alias("a"), F.explode("targets").alias("b")).where("a != b")
    aliases = components(edges)
    _, node_verdict = ruling(F.concat(F.lit("http:"), "node"), rules)
    blocked = aliases.where(node_verdict == "block").select("component").distinct()
    blocked = aliases.join(blocked, "component", "left_semi").select("node", F.lit(True).alias("by_alias"))
    found = judged.join(blocked, "node", "left")
    by_alias = F.col("ruled").isNull() & F.coalesce("by_alias", F.lit(False))
    return found.select(
        "page_id", "host", "path", "rule",
        F.coalesce("ruled", F.when(by_alias, "block").otherwise("allow")).alias("verdict"), by_alias.alias("by_alias"),
    )
