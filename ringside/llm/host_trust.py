"""Verdicts on page urls: hand-written rules first, then trust and distrust along links between hosts.

A rule names a host and the start of a path (``example.com/de/``) and holds for
the host and its subdomains. Hosts that a rule blocks whole are seeds of
distrust, hosts that are only allowed are seeds of trust. Trust follows links
forward as a personalised PageRank; distrust goes back along them, so a host
takes over the distrust of those it links to. A page without a rule gets its
host's verdict.

A null url, or one without ``://``, has an empty host and path and is allowed.
Of the pages only ``page_id``, ``url`` and ``html`` are read; repeated rows are
judged each.
"""

from __future__ import annotations

from functools import reduce

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

DAMPING = 0.85
TOLERANCE = 1e-3  # propagation ends once no host receives more than this in a step; a seed starts with 1
DISTRUST = 0.4  # a host is blocked from this distrust on, if it exceeds its trust
SALTS = 32  # parts into which the pages of one host are dealt
LINK = r"""(?i)<a\s[^<>]*?\bhref\s*=\s*["']?\s*(?:[a-z][a-z0-9+.-]*:)?//([^/?#"'<>\s]+)"""


def url_host(url: Column) -> Column:
    """Host of a url with A-Z lower-cased: between the first ``://`` and the next ``/``, ``?`` or ``#``."""
    return _lower(F.coalesce(F.regexp_extract(url, r"(?s)^.*?://([^/?#]*)", 1), F.lit("")))


def url_path(url: Column) -> Column:
    """Path of a url, without query and fragment."""
    return F.coalesce(F.regexp_extract(url, r"(?s)^.*?://[^/?#]*([^?#]*)", 1), F.lit(""))


def _lower(text: Column) -> Column:
    return F.translate(text, "ABCDEFGHIJKLMNOPQRSTUVWXYZ", "abcdefghijklmnopqrstuvwxyz")


def _fits(host: Column, rule: str) -> Column:
    name = rule.partition("/")[0]
    return (host == name) | host.endswith(f".{name}")


def url_rule(host: Column, path: Column, rules: dict[str, str]) -> Column:
    """The longest of ``rules`` (host and path -> verdict) that fits a url, else null."""
    fitting = [F.when(_fits(host, rule) & path.startswith("/" + rule.partition("/")[2]), F.lit(rule))
               for rule in sorted(rules, key=lambda rule: (-len(rule), rule))]
    return F.coalesce(*fitting, F.lit(None).cast("string"))


def host_links(pages: DataFrame) -> DataFrame:
    """Links between different hosts: source, target and the share of the source's linking pages (0 to 1)."""
    found = pages.select(url_host(F.col("url")).alias("source"), F.explode(F.array_distinct(F.transform(
        F.regexp_extract_all("html", F.lit(LINK), F.lit(1)), _lower))).alias("target"))
    links = found.where("source != '' and source != target").groupBy("source", "target").agg(F.count("*").alias("n"))
    return links.join(links.groupBy("source").agg(F.sum("n").alias("all")), "source").select(
        "source", "target", (F.col("n") / F.col("all")).alias("share"))


def propagate(links: DataFrame, seeds: DataFrame) -> DataFrame:
    """Trust and distrust of every host that any reaches.

    ``seeds`` has host, trust and distrust. What a host receives in one step it
    passes on, damped, in the next; the result is the sum of all steps.
    """
    both = links.select(F.explode(F.array(
        F.struct(F.lit("trust").alias("kind"), F.col("source").alias("giver"), F.col("target").alias("taker"), "share"),
        F.struct(F.lit("distrust").alias("kind"), F.col("target").alias("giver"), F.col("source").alias("taker"),
                 "share"))).alias("e")).select("e.*").checkpoint()
    step = seeds.select(F.col("host").alias("giver"), F.expr("stack(2, 'trust', trust, 'distrust', distrust)")
                        .alias("kind", "amount")).where("amount > 0").checkpoint()
    steps = [step]
    while (step.agg(F.max("amount")).first()[0] or 0) > TOLERANCE:
        step = both.join(step, ["kind", "giver"]).groupBy("kind", F.col("taker").alias("giver")).agg(
            (F.sum(F.col("share") * F.col("amount")) * DAMPING).alias("amount")).select(
                "giver", "kind", "amount").checkpoint()
        steps.append(step)
    total = [F.coalesce(F.sum(F.when(F.col("kind") == kind, F.col("amount"))), F.lit(0.0)).alias(kind)
             for kind in ("trust", "distrust")]
    return reduce(DataFrame.union, steps).groupBy(F.col("giver").alias("host")).agg(*total)


def host_scores(pages: DataFrame, rules: dict[str, str]) -> DataFrame:
    """Trust and distrust of hosts, from the hosts that ``rules`` block or allow and the links in ``pages``."""
    links = host_links(pages).checkpoint()
    hosts = pages.select(url_host(F.col("url")).alias("host")).union(links.select("source")).union(
        links.select("target")).distinct()
    host = F.col("host")
    of = {verdict: [_fits(host, rule) for rule in rules if rules[rule] == verdict] for verdict in ("allow", "block")}
    whole = F.coalesce(*[F.when(url_rule(host, F.lit("/"), rules) == rule, F.lit(verdict))
                         for rule, verdict in rules.items()], F.lit("none"))
    fits = {verdict: reduce(Column.__or__, found, F.lit(False)) for verdict, found in of.items()}
    return propagate(links, hosts.select(
        host, (fits["allow"] & ~fits["block"]).cast("double").alias("trust"),
        (whole == "block").cast("double").alias("distrust")))


def judge_urls(pages: DataFrame, rules: dict[str, str]) -> DataFrame:
    """One row per page: page_id, host, path, the rule that fits its url (else null) and the verdict."""
    blocked = host_scores(pages, rules).where((F.col("distrust") >= DISTRUST) & (F.col("distrust") > F.col("trust")))
    # One host may hold a large part of all pages, so its pages meet its verdict in many tasks.
    blocked = blocked.select("host", F.explode(F.sequence(F.lit(0), F.lit(SALTS - 1))).alias("salt"),
                             F.lit("block").alias("by_links"))
    urls = pages.select("page_id", url_host(F.col("url")).alias("host"), url_path(F.col("url")).alias("path"),
                        F.pmod(F.xxhash64("page_id", "url"), F.lit(SALTS)).cast("int").alias("salt"))
    rule = url_rule(F.col("host"), F.col("path"), rules)
    by_rule = F.coalesce(*[F.when(F.col("rule") == r, F.lit(verdict)) for r, verdict in rules.items()],
                         F.lit(None).cast("string"))
    return urls.withColumn("rule", rule).join(blocked, ["host", "salt"], "left").select(
        "page_id", "host", "path", "rule", F.coalesce(by_rule, "by_links", F.lit("allow")).alias("verdict"))
