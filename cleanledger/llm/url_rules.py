"""Block and allow rules for URLs, carried over redirects and canonical links.

A page is judged by the longest rule that fits its URL. A page without a rule
takes the decision of its aliases: all URLs tied together by redirects and
canonical links form a group, in which one allowed URL lets the others through
and otherwise one blocked URL blocks them. Everything is DataFrame functions.
"""

from __future__ import annotations

from collections.abc import Sequence
from typing import NamedTuple

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from cleanledger.operators.components import connected_components

LINK_TAG = r"(?i)<link\b[^>]*\brel\s*=\s*[\"']?canonical\b[^>]*>"
HREF = r"(?i)\bhref\s*=\s*[\"']?([^\"'\s>]+)"
REFRESH = r"(?i)<meta\b[^>]*\bhttp-equiv\s*=\s*[\"']?refresh\b[^>]*\burl\s*=\s*[\"']?([^\"'\s>]+)"
UPPER, LOWER = "ABCDEFGHIJKLMNOPQRSTUVWXYZ", "abcdefghijklmnopqrstuvwxyz"


class Rule(NamedTuple):
    """Fits a host and its subdomains where the path starts with `path`."""

    verdict: str
    host: str
    path: str = "/"

    @property
    def name(self) -> str:
        return self.host + self.path


def host_and_path(url: Column) -> tuple[Column, Column]:
    """Host in lower case and path of a URL; both empty without a scheme."""
    start = F.locate("://", url)
    rest = F.when(start > 0, F.substr(url, start + 3)).otherwise("")
    host = F.translate(F.regexp_extract(rest, r"^[^/?#]*", 0), UPPER, LOWER)
    return host, F.regexp_extract(rest, r"^[^/?#]*([^?#]*)", 1)


def fitting_rule(host: Column, path: Column, rules: Sequence[Rule]) -> Column:
    """Name and verdict of the longest fitting rule, else null. The rules become
    one expression, which suits a policy of up to some hundred rules."""
    found = F.lit(None).cast("struct<name:string,verdict:string>")
    for rule in sorted(rules, key=lambda r: len(r.name)):
        fits = ((host == rule.host) | host.endswith("." + rule.host)) & path.startswith(rule.path)
        found = F.when(fits, F.struct(F.lit(rule.name).alias("name"), F.lit(rule.verdict).alias("verdict"))).otherwise(found)
    return found


def absolute(target: Column, page: Column) -> Column:
    """The URL that a link target means on a page; null if it names no other URL."""
    site = F.regexp_extract(page, r"^[^:/?#]+://[^/?#]*", 0)
    path = F.regexp_extract(page, r"^[^:/?#]+://[^/?#]*([^?#]*)", 1)
    folder = F.when(path == "", "/").otherwise(F.regexp_extract(path, r"^.*/", 0))
    joined = F.when(target.startswith("/"), target).otherwise(F.concat(F.when(target.startswith("?"), path).otherwise(folder), target))
    steps = F.split(F.regexp_replace(F.regexp_extract(joined, r"^[^?#]*", 0), r"/(\.\.?)$", "/$1/"), "/")

    def walk(done: Column, step: Column) -> Column:
        up = F.slice(done, F.lit(1), F.greatest(F.size(done) - 1, F.lit(1)))
        return F.when(step == "..", up).when(step == ".", done).otherwise(F.concat(done, F.array(step)))

    walked = F.array_join(F.aggregate(steps, F.array().cast("array<string>"), walk), "/")
    return (
        F.when(target.rlike(r"^[A-Za-z][A-Za-z0-9+.-]*://"), target)
        .when((target == "") | (site == "") | target.rlike(r"^(#|[A-Za-z][A-Za-z0-9+.-]*:)"), None)
        .when(target.startswith("//"), F.concat(F.regexp_extract(page, r"^[^:/?#]+:", 0), target))
        .otherwise(F.concat(site, walked, F.regexp_extract(joined, r"[?#].*$", 0)))
    )


def page_links(pages: DataFrame, url: str = "url", html: str = "html") -> DataFrame:
    """Edges (a, b) from each page's URL to its canonical link and to the target
    of its refresh tag. Relative targets are resolved against the page's URL."""
    canonical = F.regexp_extract(F.regexp_extract(html, LINK_TAG, 0), HREF, 1)
    targets = F.array(canonical, F.regexp_extract(html, REFRESH, 1))
    links = pages.select(F.col(url).alias("a"), F.explode(targets).alias("target"))
    return links.select("a", absolute(F.col("target"), F.col("a")).alias("b")).dropna()


def judge(pages: DataFrame, links: DataFrame, rules: Sequence[Rule], *, url: str = "url") -> DataFrame:
    """Add `host`, `path`, `rule` and `verdict` (allow or block) to pages.

    `links` holds redirects and canonical links as edges (a, b) between URLs.
    A page with neither a rule nor a decided alias is allowed, as is one whose
    URL is null. Repeated pages are all judged. Columns of these names that the
    pages already have are replaced.
    """
    new = ("host", "path", "rule", "verdict", "alias_verdict")
    kept = [c for c in pages.columns if c.lower() not in new]
    host, path = host_and_path(F.col("node"))
    groups = connected_components(links)
    decided = groups.withColumn("own", fitting_rule(host, path, rules)["verdict"])
    # "allow" sorts before "block", so the smallest verdict gives it precedence.
    verdicts = decided.groupBy("component").agg(F.min("own").alias("alias_verdict")).dropna()
    aliases = groups.join(verdicts, "component").select(F.col("node").alias(url), "alias_verdict")
    host, path = host_and_path(F.coalesce(F.col(url), F.lit("")))
    judged = pages.select(*kept).join(aliases, url, "left").withColumns({"host": host, "path": path})
    own = fitting_rule(F.col("host"), F.col("path"), rules)
    return judged.select(
        *kept, "host", "path", own["name"].alias("rule"),
        F.coalesce(own["verdict"], "alias_verdict", F.lit("allow")).alias("verdict"),
    )
