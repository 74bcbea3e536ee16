"""URL filters that follow redirects and canonical links.

A rule blocks or allows a host with its subdomains under a path. Pages that
redirect to each other, or name each other as their canonical address, are one
page under several addresses. A block of one address therefore holds for its
aliases, unless an alias has a rule of its own: an explicit allow comes first.
Everything here is DataFrame expressions.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from somnus.llm.components import connected_components
from somnus.llm.line_dedup import CAPITALS, SMALL

#: host, path, verdict
Rule = tuple[str, str, str]

_CANONICAL = r"(?is)<link\b(?=[^>]*\brel\s*=\s*[\"']?canonical\b)[^>]*\bhref\s*=\s*[\"']?([^\"'\s>]+)"
_REFRESH = r"(?is)<meta\b(?=[^>]*\bhttp-equiv\s*=\s*[\"']?refresh\b)[^>]*\bcontent\s*=\s*[\"']?[^\"'>]*?\burl\s*=\s*[\"']?([^\"'\s>]+)"


def host_of(url: Column) -> Column:
    """What stands between the first ``://`` and the next ``/``, ``?`` or ``#``, with small ASCII letters; else empty."""
    return F.translate(F.coalesce(F.regexp_extract(url, "^[\\s\\S]*?://([^/?#]*)", 1), F.lit("")), CAPITALS, SMALL)


def path_of(url: Column) -> Column:
    """What follows the host up to ``?`` or ``#``; else empty."""
    return F.coalesce(F.regexp_extract(url, "^[\\s\\S]*?://[^/?#]*([^?#]*)", 1), F.lit(""))


def address(url: Column) -> Column:
    """A URL without its fragment and with a small host: what two links to one page have in common."""
    tail = F.regexp_extract(url, "^[\\s\\S]*?://[^/?#]*([^#]*)", 1)
    return F.when(F.instr(url, "://") > 0, F.concat(F.regexp_extract(url, "^([\\s\\S]*?)://", 1), F.lit("://"), host_of(url), tail))


def _without_dots(path: Column) -> Column:
    """A path from the root with its ``.`` and ``..`` segments resolved."""

    def step(kept: Column, part: Column) -> Column:
        parent = F.slice(kept, F.lit(1), F.greatest(F.size(kept) - 1, F.lit(0)))
        return F.when(part == "..", parent).when(part == ".", kept).otherwise(F.concat(kept, F.array(part)))

    none = F.array().cast("array<string>")
    kept = F.aggregate(F.split(F.substr(path, F.lit(2)), "/"), none, step)
    end = F.when(path.rlike(r"/\.\.?$"), F.array(F.lit(""))).otherwise(none)
    return F.concat(F.lit("/"), F.array_join(F.concat(kept, end), "/"))


def resolved(link: Column, url: Column) -> Column:
    """The URL that ``link`` names on the page at ``url``; null for the page itself and for schemes without a host."""
    scheme, own = F.regexp_extract(url, "^([\\s\\S]*?)://", 1), path_of(url)
    own = F.when(own == "", "/").otherwise(own)
    path = F.regexp_extract(link, "^[^?#]*", 0)
    tail = F.substr(link, F.length(path) + 1)
    folder = F.regexp_extract(own, "^[\\s\\S]*/", 0)
    full = F.when(path == "", own).otherwise(_without_dots(F.when(path.startswith("/"), path).otherwise(F.concat(folder, path))))
    return (
        F.when(link.rlike("^[A-Za-z][A-Za-z0-9+.-]*://"), link)
        .when((link == "") | link.rlike("^(#|[A-Za-z][A-Za-z0-9+.-]*:)"), F.lit(None))
        .when(link.startswith("//"), F.concat(scheme, F.lit(":"), link))
        .otherwise(F.concat(scheme, F.lit("://"), host_of(url), full, tail))
    )


def page_links(pages: DataFrame, url: str = "url", html: str = "html") -> DataFrame:
    """``source`` and ``target`` addresses of the canonical links and refresh redirects in the pages' HTML.

    Relative targets are resolved against the page's URL.
    """
    linked = pages.where(F.col(html).rlike("(?i)canonical|http-equiv")).select(F.col(url).alias("url"), F.explode(F.array(F.regexp_extract(html, _CANONICAL, 1), F.regexp_extract(html, _REFRESH, 1))).alias("to"))
    target = resolved(F.replace("to", F.lit("&amp;"), F.lit("&")), F.col("url"))
    return linked.select(address(F.col("url")).alias("source"), address(target).alias("target")).where("source is not null and target is not null and source != target")


def rule_for(host: Column, path: Column, rules: list[Rule]) -> Column:
    """The longest rule (host and path) that fits, as a struct ``length``, ``allow``, ``rule``; else null. Ties go to allow."""
    fits = [
        F.when(
            F.concat(F.lit("."), host).endswith("." + rule_host) & path.startswith(rule_path),
            F.struct(F.lit(len(rule_host + rule_path)).alias("length"), F.lit(verdict == "allow").alias("allow"), F.lit(rule_host + rule_path).alias("rule")),
        )
        for rule_host, rule_path, verdict in rules
    ]
    return F.array_max(F.array(*fits))


def judge(pages: DataFrame, rules: list[Rule], links: DataFrame | None = None, key: str = "page_id", url: str = "url", job: str = "url-filter") -> DataFrame:
    """``key``, ``host``, ``path``, ``rule`` (the page's own, else null) and ``verdict`` of every page.

    ``rules`` is a short list that becomes part of the expression. ``links``
    (``source``, ``target`` addresses) are redirects and canonical links. An
    address without a rule is blocked if an address that it is connected to
    is blocked by a rule, and allowed otherwise. A null URL, or one without
    ``://``, has an empty host and path and is allowed.
    """
    own = pages.select(key, F.col(url).alias("url"), host_of(F.col(url)).alias("host"), path_of(F.col(url)).alias("path"))
    fit = rule_for(F.col("host"), F.col("path"), rules)
    ruled = own.withColumn("fit", fit).select(key, "host", "path", "fit.rule", "fit.allow", address(F.col("url")).alias("address"))
    if links is not None:
        members = connected_components(links.select("source", "target"), job)
        members = members.union(members.select("component", "component").distinct())
        judged = members.withColumn("fit", rule_for(host_of(F.col("node")), path_of(F.col("node")), rules))
        blocked = judged.where("not fit.allow").select("component").distinct()
        aliases = members.join(blocked, "component", "left_semi").select(F.col("node").alias("address"), F.lit(True).alias("alias_blocked"))
        ruled = ruled.join(aliases, "address", "left")
    else:
        ruled = ruled.withColumn("alias_blocked", F.lit(False))
    blocked = F.coalesce(~F.col("allow"), F.col("alias_blocked"), F.lit(False))
    return ruled.select(key, "host", "path", "rule", F.when(blocked, "block").otherwise("allow").alias("verdict"))
