"""Allowing and blocking urls by rules, also under their other addresses.

A page that redirects, or names another url as its canonical one, is the same
page under two addresses. Urls joined by such links form one group; a block
that a rule gives to one address holds for all of them, except for addresses
that a rule allows explicitly.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from innsight.llm.components import connected_components
from innsight.llm.text import ascii_lower, free_name

ALLOW, BLOCK = "allow", "block"
SALTS = 16
_ADDRESS = r"(?s)^.*?://([^/?#]*)([^?#]*)(\??[^#]*)"


def url_host(url: Column) -> Column:
    """What follows the first ``://``, up to ``/``, ``?`` or ``#``, A-Z lower-cased; empty if there is none."""
    return ascii_lower(F.regexp_extract(F.coalesce(url, F.lit("")), _ADDRESS, 1))


def url_path(url: Column) -> Column:
    """What follows the host, up to ``?`` or ``#``."""
    return F.regexp_extract(F.coalesce(url, F.lit("")), _ADDRESS, 2)


def url_address(url: Column) -> Column:
    """The url without scheme and fragment: what tells pages apart."""
    return F.concat(F.lit("://"), url_host(url), url_path(url),
                    F.regexp_extract(F.coalesce(url, F.lit("")), _ADDRESS, 3))


def page_aliases(pages: DataFrame, url_col: str = "url", html_col: str = "html") -> DataFrame:
    """``(url, alias)`` for each canonical link and each redirect in the pages' html."""
    tags = F.regexp_extract_all(F.col(html_col), F.lit(r"(?i)(<(?:link|meta)\s[^>]*>)"), 1)
    names = F.filter(tags, lambda t: t.rlike(r"(?i)\srel\s*=\s*[\"']?canonical\b|\shttp-equiv\s*=\s*[\"']?refresh\b"))
    found = pages.select(F.col(url_col).alias("url"), F.explode(names).alias("tag")).where(F.col("url").contains("://"))
    target = F.regexp_extract("tag", r"(?i)(?:\shref\s*=\s*[\"']?|;\s*url\s*=\s*[\"']?)([^\"'>\s]+)", 1)
    found = found.withColumn("to", F.replace(target, F.lit("&amp;"), F.lit("&"))).where("to != ''")
    site = F.regexp_extract("url", r"^(.*?://[^/?#]*)", 1)
    folder = F.regexp_extract("url", r"^(.*?://[^/?#]*(?:/[^?#]*/|/)?)", 1)
    return found.select("url", F.when(F.col("to").rlike("^[A-Za-z][A-Za-z0-9+.-]*://"), F.col("to"))
                        .when(F.col("to").startswith("//"), F.concat(F.lit("http:"), "to"))
                        .when(F.col("to").startswith("/"), F.concat(site, "to"))
                        .otherwise(F.concat(F.regexp_replace(folder, "([^/])$", "$1/"), "to")).alias("alias"))


def with_rule(urls: DataFrame, rules: DataFrame, host: str, path: str, into: str) -> DataFrame:
    """``urls`` with ``into``: the longest rule that fits, a struct of ``rule`` and ``verdict``, or null.

    A rule fits its host and all subdomains, if the path starts with the
    rule's. A path is cut to each length that the host's rules have, and what
    is left is looked up, so a host may have any number of rules. Rules for
    whole domains fit a large part of all urls; they are dealt over salts. Of
    equally long rules, the one that allows wins.
    """
    labels = F.split("h", r"\.")
    count = F.size(labels)
    ends = F.transform(F.sequence(F.lit(1), count), lambda k: F.array_join(F.slice(labels, k, count), "."))
    salts = F.explode(F.sequence(F.lit(0), F.lit(SALTS - 1))).alias("salt")
    listed = (rules.groupBy(ascii_lower(F.col("host")).alias("host"), F.col("path").alias("start"))
              .agg(F.bool_or(F.col("verdict") == ALLOW).alias("allows")))
    lengths = listed.groupBy("host").agg(F.collect_set(F.length("start")).alias("lengths"))

    addresses = urls.select(F.col(host).alias("h"), F.col(path).alias("p")).distinct()
    tried = (addresses.select("h", "p", F.pmod(F.hash("p"), F.lit(SALTS)).alias("salt"), F.explode(ends).alias("host"))
             .join(lengths.select("*", salts), ["host", "salt"])
             .select("h", "p", "salt", "host", F.explode("lengths").alias("n")).where(F.length("p") >= F.col("n"))
             .select("h", "p", "salt", "host", F.left("p", F.col("n")).alias("start")))
    rule = F.struct((F.length("host") + F.length("start")).alias("length"), "allows", F.concat("host", "start").alias("rule"))
    own_host, own_path = free_name(urls, "_h"), free_name(urls, "_p")
    best = (tried.join(listed.select("*", salts), ["host", "start", "salt"])
            .groupBy(F.col("h").alias(own_host), F.col("p").alias(own_path)).agg(F.max(rule).alias("best"))
            .select(own_host, own_path, F.struct("best.rule", F.when(F.col("best.allows"), ALLOW).otherwise(BLOCK)
                                                 .alias("verdict")).alias(into)))
    return (urls.join(best, (F.col(host) == F.col(own_host)) & (F.col(path) == F.col(own_path)), "left")
            .drop(own_host, own_path))


def judge_urls(urls: DataFrame, rules: DataFrame, aliases: DataFrame, url_col: str = "url",
               into: str = "judged") -> DataFrame:
    """``urls`` with ``into``: a struct of ``host``, ``path``, ``rule`` and ``verdict``.

    ``rules`` has ``host``, ``path`` and ``verdict`` (allow or block);
    ``aliases`` has pairs ``url``, ``alias``. A url's own rule decides. Without
    one, it is blocked if a rule blocks any of its aliases, and allowed
    otherwise. Null urls and urls without ``://`` have an empty host and path,
    fit no rule and have no aliases. A column named like ``into`` is replaced.
    """
    pairs = aliases.where(F.col("url").contains("://") & F.col("alias").contains("://"))
    groups = connected_components(pairs.select(url_address(F.col("url")).alias("a"),
                                               url_address(F.col("alias")).alias("b")))
    known = groups.withColumns({"host": url_host(F.col("node")), "path": url_path(F.col("node"))})
    known = with_rule(known, rules, "host", "path", "own")
    blocked = known.groupBy("component").agg(F.bool_or(F.col("own.verdict") == BLOCK).alias("blocked")).where("blocked")
    address, host, path, own, listed = (free_name(urls, n) for n in ("_address", "_host", "_path", "_own", "_listed"))
    blocked = known.join(blocked, "component").select(F.col("node").alias(address), "blocked")
    blocked = blocked.withColumnRenamed("blocked", listed)
    rows = urls.withColumns({address: url_address(F.col(url_col)), host: url_host(F.col(url_col)),
                             path: url_path(F.col(url_col))})
    rows = with_rule(rows, rules, host, path, own).join(blocked, address, "left")
    verdict = F.coalesce(F.col(own)["verdict"], F.when(F.col(listed), F.lit(BLOCK)), F.lit(ALLOW))
    return rows.withColumn(into, F.struct(F.col(host).alias("host"), F.col(path).alias("path"),
                                          F.col(own)["rule"].alias("rule"), verdict.alias("verdict"))
                           ).drop(address, host, path, own, listed)
