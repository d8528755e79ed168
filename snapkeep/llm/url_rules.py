"""Allow and block pages by URL rules, also under their other addresses.

Pages that redirect to each other, name the same canonical address or differ
only in scheme, fragment, tracking parameters or a closing slash are aliases.
Addresses named in a page's HTML may be relative to its own.
Aliases form connected components; a page that no rule fits takes the decision
of its component, in which an explicit allow outweighs a block.
"""

from __future__ import annotations

import re
from html import unescape
from html.entities import html5
from urllib.parse import urljoin, urlsplit

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from snapkeep.llm.components import connected_components, stored
from snapkeep.tables import read

#: (verdict, host and path prefix)
RULES = [
    ("allow", "org/"),
    ("block", "example.org/es/"),
    ("block", "example.org/en/1"),
    ("allow", "com/fr/"),
    ("block", "com/de/"),
]

_UPPER, _LOWER = "ABCDEFGHIJKLMNOPQRSTUVWXYZ", "abcdefghijklmnopqrstuvwxyz"
_URL = r"^(?s:.*?)://([^/?#]*)([^?#]*)"
_CANONICAL = r"""(?is)<link\b(?=[^>]*\brel\s*=\s*["']?canonical\b)[^>]*\bhref\s*=\s*["']?([^"'\s>]+)"""
_REFRESH = r"""(?is)<meta\b(?=[^>]*\bhttp-equiv\s*=\s*["']?refresh\b)[^>]*\burl\s*=\s*["']?([^"'\s>]+)"""
#: As in any attribute, ``&copy=`` and ``&copy2`` are text, not entities.
_ENTITY = re.compile(r"&(#?\w++(?:;|(?!=)))")


def named_address(page: str | None, target: str | None) -> str | None:
    """The full address that a link's attribute names on a page; None without one."""
    if not target:
        return None
    plain = _ENTITY.sub(lambda m: unescape(m[0]) if m[1][0] == "#" else html5.get(m[1], m[0]), target)
    try:
        full = urljoin(page or "", plain)
        return full if urlsplit(full).scheme else None
    except ValueError:  # no valid address, such as an open bracket in the host
        return None


def host_of(url: Column) -> Column:
    """What stands between ``://`` and the path, with A-Z lower-cased; empty without it."""
    return F.coalesce(F.translate(F.regexp_extract(url, _URL, 1), _UPPER, _LOWER), F.lit(""))


def path_of(url: Column) -> Column:
    """What follows the host, up to a query or fragment; empty without ``://``."""
    return F.coalesce(F.regexp_extract(url, _URL, 2), F.lit(""))


def matching_rule(host: Column, path: Column, rules: list[tuple[str, str]]) -> Column:
    """(rule, verdict) of the longest rule that fits the host or a parent of it, else NULL."""
    out = F.lit(None).cast("struct<rule:string,verdict:string>")
    for verdict, rule in sorted(rules, key=lambda r: len(r[1])):
        domain, _, prefix = rule.partition("/")
        fits = ((host == domain) | host.endswith("." + domain)) & path.startswith("/" + prefix)
        out = F.when(fits, F.struct(F.lit(rule).alias("rule"), F.lit(verdict).alias("verdict"))).otherwise(out)
    return out


def address_key(url: Column) -> Column:
    """The same text for addresses that serve one page; NULL without a host."""
    query = F.regexp_extract(url, r"^[^?#]*\?([^#]*)", 1)
    own = F.filter(F.split(query, "&"), lambda p: ~p.rlike("^(utm_[a-z]+|gclid|fbclid)=") & (p != ""))
    page = F.concat(host_of(url), F.regexp_replace(path_of(url), "/+$", ""))
    return F.when(host_of(url) != "", F.concat(page, F.lit("?"), F.array_join(F.array_sort(own), "&")))


def judge_pages(
    pages: DataFrame, rules: list[tuple[str, str]], page_id: str = "page_id", url: str = "url", html: str = "html"
) -> DataFrame:
    """Per page: host, path, the rule that fits, its component of aliases and the verdict.

    A NULL or relative URL has an empty host and path, no rule and no aliases of its
    own, and is allowed unless its HTML names a blocked address. ``page_id`` must be a
    unique integer; other columns are ignored.
    """
    address = F.col("url")
    full = F.udf(named_address, "string", useArrow=True)
    named = lambda pattern: full("url", F.regexp_extract("html", pattern, 1))
    claims = F.array(address, "canonical", "refresh")
    source = pages.select(F.col(page_id).cast("long").alias("id"), F.col(url).alias("url"), F.col(html).alias("html"))
    source = source.select("id", "url", named(_CANONICAL).alias("canonical"), named(_REFRESH).alias("refresh"))
    known = stored(
        source.select(
            "id",
            host_of(address).alias("host"),
            path_of(address).alias("path"),
            F.array_distinct(F.array_compact(F.transform(claims, address_key))).alias("keys"),
            # Named addresses also carry decisions when no page of the table has them.
            F.transform(F.array_compact(claims), lambda c: matching_rule(host_of(c), path_of(c), rules).verdict).alias("named"),
        ).withColumn("fit", matching_rule(F.col("host"), F.col("path"), rules)),
        "addresses",
    )
    keys = known.select("id", F.explode("keys").alias("key"))
    least = keys.groupBy("key").agg(F.min("id").alias("least"))
    links = keys.join(least, "key").select(F.col("id").alias("a"), F.col("least").alias("b"))
    components = connected_components(links).withColumnsRenamed({"node": "id"})
    placed = known.join(components, "id", "left").withColumn("component", F.coalesce("component", "id"))
    allowed = F.array_contains("named", "allow")
    blocked = F.array_contains("named", "block")
    decided = placed.groupBy("component").agg(
        F.coalesce(F.bool_or(allowed), F.lit(False)).alias("allowed"), F.coalesce(F.bool_or(blocked), F.lit(False)).alias("blocked")
    )
    spread = F.when(F.col("blocked") & ~F.col("allowed"), "block").otherwise("allow")
    return placed.join(decided, "component").select(
        F.col("id").alias(page_id),
        "host",
        "path",
        F.col("fit.rule").alias("rule"),
        F.coalesce("fit.verdict", spread).alias("verdict"),
        "component",
    )


def page_verdicts(spark: SparkSession, folder: str) -> DataFrame:
    """Every page judged by the standing rules."""
    return judge_pages(read(spark, folder, "pages"), RULES)
