"""Block and allow lists for urls that also reach a page's other addresses.

A rule is a host and a path start; it fits the host and its subdomains, and the
longest fitting rule wins. Urls that lead to the same page, by canonical link,
by redirect or by spelling, form a component. A url that no rule fits is
blocked when a url of its component is blocked by a rule and none is allowed
by one.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from salesmart.llm.text import LOWER, UPPER
from salesmart.operators.graph import connected_components
from salesmart.session import stored

#: Rules of the registered job: verdict, host, path start.
RULES = [
    ("allow", "com", "/"),
    ("block", "example.com", "/en/"),
    ("allow", "www.example.com", "/en/"),
    ("block", "net", "/es/"),
    ("block", "net", "/fr/"),
]


def _after_scheme(url: Column) -> Column:
    at = F.instr(url, "://")
    return F.when(at > 0, F.substr(url, at + 3)).otherwise("")


def host_of(url: Column) -> Column:
    """What lies between the first ``://`` and the path, query, fragment or end, with A-Z lower-cased."""
    return F.translate(F.regexp_extract(_after_scheme(F.coalesce(url, F.lit(""))), r"(?s)^([^/?#]*)", 1), UPPER, LOWER)


def path_of(url: Column) -> Column:
    """What lies between the host and the query, fragment or end."""
    return F.regexp_extract(_after_scheme(F.coalesce(url, F.lit(""))), r"(?s)^[^/?#]*([^?#]*)", 1)


def match_rules(urls: DataFrame, rules: DataFrame) -> DataFrame:
    """Distinct ``urls`` with ``host, path, rule, rule_verdict``; the last two are null where no rule fits.

    ``rules`` has ``verdict, host, path``. Each url looks up its host and the
    parent domains; a domain's rules are one row, so a url never multiplies.
    Among equally long rules the longer host wins, then allow.
    """
    by_host = stored(rules.groupBy(F.col("host").alias("_domain")).agg(F.collect_set(F.struct(
        (F.length("host") + F.length("path")).alias("size"), F.length("host").alias("host_size"),
        (F.col("verdict") == "allow").alias("allow"), F.concat("host", "path").alias("rule"),
        F.col("path").alias("start"))).alias("rules")), "url_rules")
    labels = F.split("host", r"\.")
    domains = F.transform(F.sequence(F.lit(1), F.size(labels)),
                          lambda i: F.array_join(F.slice(labels, i, F.size(labels)), "."))
    parsed = urls.withColumns({"host": host_of(F.col("url")), "path": path_of(F.col("url"))})
    fitting = F.filter("rules", lambda r: F.startswith(F.col("path"), r["start"]))
    best = (parsed.select("*", F.explode(domains).alias("_domain")).join(by_host, "_domain")
            .groupBy("url").agg(F.max(F.array_max(fitting)).alias("best")))
    return (parsed.join(best.withColumnRenamed("url", "_url"), F.col("url") == F.col("_url"), "left")
            .select(*parsed.columns, F.col("best.rule").alias("rule"),
                    F.when(F.col("best.allow"), "allow").when(~F.col("best.allow"), "block").alias("rule_verdict")))


def plain_address(url: Column) -> Column:
    """One address for spellings that sites serve alike: no scheme, ``www.`` or ``m.``, fragment or page ending.

    Its query stays, as it often names the page. A url within it is written so
    that the address can't be taken for one.
    """
    query = F.regexp_extract(_after_scheme(F.coalesce(url, F.lit(""))), r"(?s)^[^?#]*(\?[^#]*)", 1)
    address = F.concat(F.regexp_replace(host_of(url), r"^(www|m)\.", ""),
                       F.regexp_replace(path_of(url), r"(\.html?|/)$", ""), query)
    return F.replace(address, F.lit("://"), F.lit("%3A//"))


def resolve(base: Column, target: Column) -> Column:
    """``target`` as an absolute url, as a link on the page ``base`` means it; empty if it leads to no other page."""
    site, path = F.regexp_extract(base, r"(?s)^([^:/?#]+://[^/?#]*)", 1), path_of(base)
    folder = F.concat(F.regexp_replace(path, r"/?[^/]*$", ""), F.lit("/"))
    whole = (F.when((target == "") | target.startswith("#"), "")
             .when(target.rlike(r"^[A-Za-z][A-Za-z0-9+.-]*:"), F.when(target.contains("://"), target).otherwise(""))
             .when(target.startswith("//"), F.concat(F.substring_index(site, "//", 1), target))
             .when(target.startswith("/"), F.concat(site, target))
             .when(target.startswith("?"), F.concat(site, path, target))
             .otherwise(F.concat(site, folder, target)))
    part = lambda k: F.regexp_extract(whole, r"(?s)^([^:/?#]+://[^/?#]*)([^?#]*)(.*)$", k)
    steps = F.split(F.regexp_replace(part(2), r"/(\.\.?)$", "/$1/"), "/")
    walked = F.aggregate(steps, F.array().cast("array<string>"), lambda done, x: F.when(x == ".", done).when(
        x == "..", F.slice(done, 1, F.greatest(F.size(done) - 1, F.lit(1)))).otherwise(F.concat(done, F.array(x))))
    return F.when(part(2).contains("/."), F.concat(part(1), F.array_join(walked, "/"), part(3))).otherwise(whole)


def page_links(pages: DataFrame) -> DataFrame:
    """``src, dst``: edges from each url to its canonical link and its refresh target, and from all these to their plain addresses.

    Relative targets are resolved against the page's url.
    Plain addresses have no scheme and so never equal a url.
    """
    url, html = F.col("url"), F.coalesce("html", F.lit(""))
    tag = F.regexp_extract(html, r"""(?i)(<link\b[^>]*\brel=["']?canonical\b[^>]*>)""", 1)
    refresh = F.regexp_extract(html, r"""(?i)<meta\b[^>]*\bhttp-equiv=["']?refresh\b[^>]*\burl=([^"'\s>]+)""", 1)
    canonical = F.regexp_extract(tag, r"""(?i)\bhref=["']?([^"'\s>]+)""", 1)
    named = stored(pages.filter(host_of(url) != "").select("url", F.explode(F.array(canonical, refresh)).alias("target"))
                   .filter("target <> ''"), "named_targets")
    targets = stored(named.select(url.alias("src"), resolve(url, F.col("target")).alias("dst")), "link_targets").filter(
        host_of(F.col("dst")) != "")
    plain = lambda c: F.struct(F.col(c).alias("src"), plain_address(F.col(c)).alias("dst"))
    return (pages.filter(host_of(url) != "").select(plain("url").alias("edge"))
            .unionByName(targets.select(F.explode(F.array(F.struct("src", "dst"), plain("dst"))).alias("edge")))
            .select("edge.*"))


def judge_urls(urls: DataFrame, links: DataFrame, rules: DataFrame) -> DataFrame:
    """``url, host, path, rule, verdict`` of every distinct url, nulls left out.

    ``links`` (``src, dst``) says which urls lead to the same page. A rule
    that fits a url decides it; else the rules that fit its aliases do, also
    aliases that only ``links`` names.
    """
    ends = links.select(F.explode(F.array("src", "dst")).alias("url"), F.lit(False).alias("asked"))
    every = (urls.select("url", F.lit(True).alias("asked")).unionByName(ends.filter(F.col("url").contains("://")))
             .dropna().groupBy("url").agg(F.max("asked").alias("asked")))
    judged = stored(match_rules(every, rules), "url_verdicts")
    component = stored(connected_components(links.distinct()), "url_components").select(
        F.col("node").alias("_node"), "component")
    placed = stored(judged.join(component, F.col("url") == F.col("_node"), "left").drop("_node"), "urls_by_component")
    blocked = (placed.filter(F.col("component").isNotNull() & F.col("rule").isNotNull())
               .groupBy(F.col("component").alias("_component"))
               .agg(F.bool_and(F.col("rule_verdict") == "block").alias("blocked")).filter("blocked"))
    return (placed.filter("asked").join(stored(blocked, "blocked_components"), F.col("component") == F.col("_component"), "left")
            .select("url", "host", "path", "rule", F.coalesce(
                "rule_verdict", F.when(F.col("blocked"), "block").otherwise("allow")).alias("verdict")))


def judge_urls_job(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Host, path, rule and verdict of every page; a null url is allowed, with empty host and path."""
    pages = spark.read.parquet(f"{sf_dir}/pages.parquet")
    judged = judge_urls(pages, page_links(pages), spark.createDataFrame(RULES, "verdict string, host string, path string"))
    judged = stored(judged, "judged_urls").withColumnRenamed("url", "_url")
    return pages.select("page_id", "url").join(judged, F.col("url") == F.col("_url"), "left").select(
        "page_id", F.coalesce("host", F.lit("")).alias("host"), F.coalesce("path", F.lit("")).alias("path"),
        "rule", F.coalesce("verdict", F.lit("allow")).alias("verdict"))
