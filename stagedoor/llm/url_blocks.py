"""URL filtering in which aliases share block decisions.

Rules block or allow a host with its subdomains below a path. Addresses that
redirect to each other, or name one another as canonical, are one resource:
connected components over these links carry a block from any address to its
aliases, unless an explicit allow stands against it.
"""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from stagedoor.llm.frames import written
from stagedoor.llm.graph import connected_components

UPPER, LOWER = "ABCDEFGHIJKLMNOPQRSTUVWXYZ", "abcdefghijklmnopqrstuvwxyz"


@dataclass(frozen=True)
class Rule:
    """``verdict`` (``block`` or ``allow``) for ``host`` and its subdomains where the path starts with ``path``."""

    verdict: str
    host: str
    path: str = "/"

    @property
    def name(self) -> str:
        return self.host + self.path


def host_of(url: Column) -> Column:
    """What stands between ``://`` and the path, A to Z lower-cased; empty without ``://``."""
    return F.translate(F.coalesce(F.regexp_extract(url, r"^(?s:.*?)://([^/?#]*)", 1), F.lit("")), UPPER, LOWER)


def path_of(url: Column) -> Column:
    """What stands between the host and ``?`` or ``#``; empty without ``://``."""
    return F.coalesce(F.regexp_extract(url, r"^(?s:.*?)://[^/?#]*([^?#]*)", 1), F.lit(""))


def matching_rule(host: Column, path: Column, rules: list[Rule]) -> Column:
    """Name and verdict of the longest rule that fits; null without one."""
    found = F.lit(None).cast("struct<rule:string,verdict:string>")
    for rule in sorted(rules, key=lambda r: len(r.name)):
        fits = ((host == rule.host) | host.endswith("." + rule.host)) & path.startswith(rule.path)
        found = F.when(fits, F.struct(F.lit(rule.name).alias("rule"), F.lit(rule.verdict).alias("verdict"))).otherwise(found)
    return found


def _without_dots(path: Column) -> Column:
    """The path with its ``.`` and ``..`` segments followed."""
    last = F.regexp_extract(path, r"([^/]*)$", 1)
    closed = F.when(last.isin(".", ".."), F.concat(path, F.lit("/"))).otherwise(path)
    followed = F.aggregate(
        F.slice(F.split(closed, "/"), 2, 1_000_000), F.array().cast("array<string>"),
        lambda done, part: F.when(part == "..", F.slice(done, 1, F.greatest(F.size(done) - 1, F.lit(0))))
        .when(part == ".", done).otherwise(F.concat(done, F.array(part))))
    return F.concat(F.lit("/"), F.array_join(followed, "/"))


def resolved(url: Column, target: Column) -> Column:
    """The address that ``target`` means on the page ``url``."""
    site = F.regexp_extract(url, r"^((?s:.*?)://[^/?#]*)", 1)
    path = path_of(url)
    folder = F.when(path == "", "/").otherwise(F.regexp_extract(path, r"^(.*/)", 1))
    own, rest = F.regexp_extract(target, r"^([^?#]*)", 1), F.regexp_extract(target, r"^[^?#]*(.*)$", 1)
    return (F.when(target.rlike(r"^[A-Za-z][A-Za-z0-9+.-]*:"), target)
            .when(target.startswith("//"), F.concat(F.regexp_extract(url, r"^([^:/]*:)", 1), target))
            .when(own == "", F.concat(site, path, rest))
            .otherwise(F.concat(site, _without_dots(F.when(own.startswith("/"), own).otherwise(F.concat(folder, own))), rest)))


def links_in_html(pages: DataFrame) -> DataFrame:
    """Canonical links and immediate redirects that ``html`` declares, as ``url`` and ``target``."""
    href = r"""(?is)<link\b(?=[^>]*\brel\s*=\s*["']?canonical\b)[^>]*\bhref\s*=\s*["']([^"']+)["']"""
    refresh = r"""(?is)<meta\b(?=[^>]*\bhttp-equiv\s*=\s*["']?refresh\b)[^>]*\burl\s*=\s*([^"'>\s]+)"""
    # Pages without either word, nearly all, are passed over without a search for the tags.
    told = pages.filter(F.lower("html").contains("canonical") | F.lower("html").contains("refresh"))
    targets = F.explode(F.array(F.regexp_extract("html", href, 1), F.regexp_extract("html", refresh, 1)))
    return told.select("url", targets.alias("target")).filter("target != ''").select(
        "url", resolved(F.col("url"), F.col("target")).alias("target")).filter("target LIKE '%://%'")


def secure_forms(pages: DataFrame) -> DataFrame:
    """A link from each plain ``http`` address to the same one under ``https``, as ``url`` and ``target``."""
    plain = pages.filter(F.col("url").rlike("^[Hh][Tt][Tt][Pp]://"))
    return plain.select("url", F.concat(F.lit("https"), F.substring("url", 5, 2_000_000_000)).alias("target"))


def filter_urls(pages: DataFrame, links: DataFrame, rules: list[Rule]) -> DataFrame:
    """Judge every page's ``url``.

    ``pages`` has ``page_id`` and ``url``, ``links`` has ``url`` and ``target``;
    other columns are ignored. Returns ``page_id``, ``host``, ``path``, ``rule``
    and ``verdict``. The longest fitting rule decides. Without one, an address is
    allowed if any alias is explicitly allowed, else blocked if any alias is
    blocked, else allowed. A null or odd address has an empty host and path, no
    rule and no aliases. Links with a null end are left out. Repeated rows are
    judged alike, and an empty table gives no rows.

    ``rules`` become part of the query, which suits lists of up to some thousands.
    """
    url = F.col("url")
    ruled = pages.select("page_id", "url", host_of(url).alias("host"), path_of(url).alias("path")).withColumn(
        "own", matching_rule(F.col("host"), F.col("path"), rules))
    linked = written(links.filter("url != target").select("url", "target").distinct(), "links")
    groups = written(connected_components(
        linked.select(F.xxhash64("url").alias("src"), F.xxhash64("target").alias("dst"))), "aliases")
    # Every linked address has its say, whether or not a page of it was read.
    said = linked.select(F.explode(F.array("url", "target")).alias("url")).select(
        F.xxhash64("url").alias("node"), matching_rule(host_of(url), path_of(url), rules)["verdict"].alias("said"))
    # Written, so that the join reads both sides as they are and a very large component can be split over tasks.
    verdicts = written(said.filter("said IS NOT NULL").distinct().join(groups, "node").groupBy("component")
                       .agg(F.min("said").alias("inherited")), "component-verdicts")
    inherited = written(groups.join(verdicts, "component").select("node", "inherited"), "inherited")
    judged = ruled.withColumn("node", F.xxhash64("url")).join(inherited, "node", "left")
    return judged.select("page_id", "host", "path", F.col("own.rule").alias("rule"),
                         F.coalesce("own.verdict", "inherited", F.lit("allow")).alias("verdict"))
