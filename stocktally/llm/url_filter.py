"""URL rules whose decisions follow redirects and canonical links.

Addresses that redirect to each other or name one canonical address are one
page under several names.  Rules decide the addresses they fit; the other
names of a decided page take over its verdict.
"""

from __future__ import annotations

import string
from collections.abc import Sequence
from typing import NamedTuple

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from stocktally.llm.components import connected_components

# Where an HTML page names another address as itself: its canonical link and its immediate redirect.
CANONICAL_LINK = r"""(?is)<link\b(?=[^>]*\brel\s*=\s*["']?canonical\b)[^>]*\bhref\s*=\s*["']?([^"'\s>]+)"""
META_REFRESH = r"""(?is)<meta\b(?=[^>]*\bhttp-equiv\s*=\s*["']?refresh\b)[^>]*\burl\s*=\s*["']?([^"'\s>]+)"""
# What a page's relative addresses start from, if not from its own address.
BASE = r"""(?is)<base\b[^>]*\bhref\s*=\s*["']?([^"'\s>]+)"""


class Rule(NamedTuple):
    """``verdict`` ("allow" or "block") for a host with its subdomains and a path prefix."""

    verdict: str
    host: str
    path: str = "/"


def _lower(text: Column) -> Column:
    return F.translate(text, string.ascii_uppercase, string.ascii_lowercase)


def host_of(url: Column) -> Column:
    """Lower-cased host with any port; empty for null or without ``://``."""
    return _lower(F.coalesce(F.regexp_extract(url, r"(?s)^.*?://([^/?#]*)", 1), F.lit("")))


def path_of(url: Column) -> Column:
    """Path without query and fragment; empty for null or without ``://``."""
    return F.coalesce(F.regexp_extract(url, r"(?s)^.*?://[^/?#]*([^?#]*)", 1), F.lit(""))


def fitting_rule(host: Column, path: Column, rules: Sequence[Rule]) -> Column:
    """The longest fitting rule as a struct ``rule, verdict``; null if none fits."""
    chosen = F.lit(None).cast("struct<rule:string,verdict:string>")
    for rule in sorted(rules, key=lambda r: (len(r.host + r.path), r)):
        fits = (host == rule.host) | host.endswith("." + rule.host)
        named = F.struct(F.lit(rule.host + rule.path).alias("rule"), F.lit(rule.verdict).alias("verdict"))
        chosen = F.when(fits & path.startswith(rule.path), named).otherwise(chosen)
    return chosen


def usual_address(url: Column) -> Column:
    """The address that the usual redirects lead to.

    Sites redirect plain to secure addresses, ``www.`` and ``m.`` hosts to the
    bare host and ``page.html`` or ``page/`` to ``page``; queries and fragments
    only track or scroll.  Null for texts without ``://``.
    """
    host = F.regexp_replace(host_of(url), r"^(?:www|m)\.", "")
    path = F.regexp_replace(path_of(url), r"(?:\.html|/)$", "")
    return F.when(host != "", F.concat(F.lit("https://"), host, path))


def resolved(target: Column, page: Column) -> Column:
    """The full address that ``target`` means on a page; null if it is empty or no web address."""
    root = F.regexp_extract(page, r"^[^/?#]*://[^/?#]*", 0)
    path = F.regexp_extract(target, r"(?s)^[^?#]*", 0)
    folder = F.regexp_extract(path_of(page), r"(?s)^.*/", 0)
    path = F.when(path.startswith("/"), path).otherwise(F.concat(F.when(folder == "", "/").otherwise(folder), path))
    # A last step of one or two dots names a folder.
    steps = F.split(F.regexp_replace(path, r"/\.\.?$", "$0/"), "/")
    walked = F.aggregate(
        steps,
        F.array().cast("array<string>"),
        lambda done, step: F.when(step == "..", F.slice(done, 1, F.greatest(F.size(done) - 1, F.lit(1))))
        .when(step == ".", done)
        .otherwise(F.concat(done, F.array(step))),
    )
    return (
        F.when(target == "", None)
        .when(target.rlike(r"^[A-Za-z][A-Za-z0-9+.-]*:"), F.when(target.contains("://"), target))
        .when(root == "", None)
        .when(target.startswith("//"), F.concat(F.regexp_extract(root, "^[^/]*", 0), target))
        .when(target.startswith("#"), F.concat(F.regexp_extract(page, "(?s)^[^#]*", 0), target))
        .when(target.startswith("?"), F.concat(F.regexp_extract(page, "(?s)^[^?#]*", 0), target))
        .otherwise(F.concat(root, F.array_join(walked, "/"), F.regexp_extract(target, r"(?s)[?#].*$", 0)))
    )


def alias_links(pages: DataFrame) -> DataFrame:
    """``url, target`` links from each page to its usual address and to those its HTML names."""
    named = pages.select(
        "url",
        F.regexp_extract("html", BASE, 1).alias("base"),
        F.array(F.regexp_extract("html", CANONICAL_LINK, 1), F.regexp_extract("html", META_REFRESH, 1)).alias("named"),
    )
    start = F.coalesce(resolved(F.col("base"), F.col("url")), F.col("url"))
    full = named.select("url", start.alias("start"), F.explode("named").alias("target")).where("target != ''").select(
        "url", resolved(F.col("target"), F.col("start")).alias("target")
    )
    usual = pages.select("url", usual_address(F.col("url")).alias("target"))
    links = usual.union(full).union(full.select("url", usual_address(F.col("target"))))
    return links.where("target is not null").distinct()


def judge_urls(
    pages: DataFrame, rules: Sequence[Rule], id_col: str = "page_id", url_col: str = "url",
    html_col: str = "html",
) -> DataFrame:
    """Allow or block every page address.

    Returns one row per input row: the id, ``host``, ``path``, ``rule`` and
    ``verdict``.  A page's own rule decides first.  Without one, the rules that
    fit its aliases decide, where an explicit allow outranks a block; without
    those it is allowed.  Null addresses and texts without ``://`` have an
    empty host and path, no aliases, and are allowed.  Repeated rows are judged
    alike; other columns are ignored.
    """
    pages = pages.select(
        F.col(id_col).alias("id"), F.col(url_col).alias("url"), F.col(html_col).alias("html")
    )
    groups = connected_components(alias_links(pages), "url", "target")
    own = fitting_rule(host_of(F.col("node")), path_of(F.col("node")), rules)
    decided = (
        groups.withColumn("verdict", own["verdict"])
        .where("verdict is not null")
        .groupBy("component")
        .agg(F.min("verdict").alias("alias_verdict"))  # "allow" sorts before "block"
    )
    aliases = groups.join(decided, "component").select(F.col("node").alias("url"), "alias_verdict")
    parts = pages.select(
        "id", "url", host_of(F.col("url")).alias("host"), path_of(F.col("url")).alias("path")
    ).withColumn("own", fitting_rule(F.col("host"), F.col("path"), rules))
    return parts.join(aliases, "url", "left").select(
        F.col("id").alias(id_col),
        "host",
        "path",
        "own.rule",
        F.coalesce("own.verdict", "alias_verdict", F.lit("allow")).alias("verdict"),
    )
