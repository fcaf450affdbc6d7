"""URL filters that follow redirects and canonical links.

Rules name a host with its subdomains and a path prefix; the longest rule
that fits a URL decides.  A URL without a rule takes the decision of its
aliases: pages that redirect to each other or name each other as canonical
address form a connected component, and one blocked address blocks the rest,
unless another address of the component is explicitly allowed.
"""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from ..tables import materialize
from .components import connected_components

_UPPER = "ABCDEFGHIJKLMNOPQRSTUVWXYZ"
_QUOTED = r"""["']?\s*([^"'\s>]+)"""
_LINK = r"(?i)<link\b[^>]*\brel\s*=\s*[\"']?canonical\b[^>]*>"
_REFRESH = r"(?i)<meta\b[^>]*\bhttp-equiv\s*=\s*[\"']?refresh\b[^>]*>"


@dataclass(frozen=True)
class Rule:
    """``address`` is a host and a path prefix, such as ``example.org/en/``."""

    address: str
    verdict: str


def _after_scheme(url: Column) -> Column:
    return F.when(url.contains("://"), F.regexp_replace(url, r"(?s)^.*?://", "")).otherwise("")


def url_host(url: Column) -> Column:
    """From the first ``://`` to the next ``/``, ``?`` or ``#``, A-Z in lower case; else empty."""
    return F.translate(F.regexp_extract(_after_scheme(url), r"^[^/?#]*", 0), _UPPER, _UPPER.lower())


def url_path(url: Column) -> Column:
    """What follows the host up to ``?`` or ``#``."""
    return F.regexp_extract(_after_scheme(url), r"^[^/?#]*([^?#]*)", 1)


def fitting_rule(host: Column, path: Column, rules: list[Rule]) -> Column:
    """``(address, verdict)`` of the longest rule that fits, allow before block; else null."""
    found = F.lit(None).cast("struct<address:string,verdict:string>")
    for rule in sorted(rules, key=lambda r: (len(r.address), r.verdict == "allow")):
        domain, slash, prefix = rule.address.partition("/")
        fits = ((host == domain) | host.endswith("." + domain)) & path.startswith(slash + prefix)
        found = F.when(fits, F.struct(F.lit(rule.address).alias("address"), F.lit(rule.verdict).alias("verdict"))).otherwise(found)
    return found


def _without_dots(path: Column) -> Column:
    """A path that starts with ``/``, with its ``.`` and ``..`` steps taken."""
    steps = F.split(path, "/")
    taken = F.aggregate(steps, F.array().cast("array<string>"), lambda done, step: F.when(step == ".", done)
                        .when(step == "..", F.slice(done, 1, F.greatest(F.size(done) - 1, F.lit(1))))
                        .otherwise(F.concat(done, F.array(step))))
    ends_in_dots = F.element_at(steps, -1).isin(".", "..")
    return F.concat(F.array_join(taken, "/"), F.when(ends_in_dots, "/").otherwise(""))


def resolved(url: Column, target: Column) -> Column:
    """The address that ``target`` means on the page ``url``; null for schemes without a host, such as ``mailto:``."""
    site, own_path = F.regexp_extract(url, r"^[^/?#]*://[^/?#]*", 0), url_path(url)
    path, rest = F.regexp_extract(target, r"^[^?#]*", 0), F.regexp_extract(target, r"(?s)^[^?#]*(.*)", 1)
    folder = F.regexp_extract(own_path, r"(?s)^.*/", 0)
    return (F.when(target.rlike(r"^[A-Za-z][A-Za-z0-9+.-]*://"), target)
            .when(target.rlike(r"^[A-Za-z][A-Za-z0-9+.-]*:") | (site == ""), None)
            .when(target.startswith("//"), F.concat(F.regexp_extract(url, r"^[^/?#]*:", 0), target))
            .when(target.startswith("/"), F.concat(site, _without_dots(path), rest))
            .when(target.startswith("#"), F.concat(F.regexp_extract(url, r"^[^#]*", 0), target))
            .when(target.startswith("?"), F.concat(site, own_path, target))
            .otherwise(F.concat(site, _without_dots(F.concat(F.when(folder == "", "/").otherwise(folder), path)), rest)))


def page_links(pages: DataFrame, url_col: str = "url", html_col: str = "html") -> DataFrame:
    """``(url, target)``: where pages redirect to, and the canonical address they name."""
    url, html = pages[url_col], pages[html_col]
    canonical = F.regexp_extract(F.regexp_extract(html, _LINK, 0), r"(?i)\bhref\s*=\s*" + _QUOTED, 1)
    refresh = F.regexp_extract(F.regexp_extract(html, _REFRESH, 0), r"(?i)\burl\s*=\s*" + _QUOTED, 1)
    links = pages.select(url.alias("url"), F.explode(F.array(canonical, refresh)).alias("target")).where(
        "url is not null and target != ''")
    return links.select("url", resolved(F.col("url"), F.col("target")).alias("target")).where("target is not null")


def judge_urls(pages: DataFrame, rules: list[Rule], links: DataFrame, id_col: str = "page_id",
               url_col: str = "url") -> DataFrame:
    """For every page: its id, ``host``, ``path``, ``rule`` and ``verdict``.

    ``links`` are pairs of URLs that lead to the same content; they may name
    URLs that are no pages.  A URL with a rule keeps its verdict.  Otherwise
    an allowed alias allows it, then a blocked alias blocks it, else it is
    allowed.  Null URLs and those without ``://`` have an empty host and path,
    fit no rule and are allowed.  Repeated pages are judged alike, and other
    columns are ignored.
    """
    def judged(frame: DataFrame, url: Column, *keep) -> DataFrame:
        parts = frame.select(*keep, url.alias("url"), F.coalesce(url_host(url), F.lit("")).alias("host"),
                             F.coalesce(url_path(url), F.lit("")).alias("path"))
        return parts.withColumn("fit", fitting_rule(F.col("host"), F.col("path"), rules))

    found = judged(pages, pages[url_col], pages[id_col].alias("id"))
    links = materialize(links)
    if links.isEmpty():
        alias_verdict = F.lit(None).cast("string")
    else:
        members = connected_components(links)
        # "allow" sorts before "block"; minima are combined before the shuffle.
        verdicts = judged(members, F.col("node"), "component").where("fit is not null").groupBy("component").agg(
            F.min("fit.verdict").alias("alias_verdict"))
        aliases = members.join(verdicts, "component").select(F.col("node").alias("url"), "alias_verdict")
        found = found.join(aliases, "url", "left")
        alias_verdict = F.col("alias_verdict")
    return found.select(F.col("id").alias(id_col), "host", "path", F.col("fit.address").alias("rule"),
                        F.coalesce(F.col("fit.verdict"), alias_verdict, F.lit("allow")).alias("verdict"))
