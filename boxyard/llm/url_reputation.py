"""Filter URLs by rules and, where none fits, by the reputation of their host.

A host's reputation is its share of good pages, shrunk towards that of its registered domain, which is shrunk
towards that of its suffix, and that towards the share of all pages.  Each level is beta-binomial: the parent's
estimate is the mean of the prior, and how far children stray from it (estimated by moments) sets the prior's
weight.  A host is blocked only if even the upper bound of its share of good pages is too low, so hosts with
few labels get the benefit of the doubt.  Everything is built from DataFrame expressions.
"""

from __future__ import annotations

import string

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from boxyard.llm.texts import read

# (verdict, host, path)
RULES = (("block", "net", "/"), ("allow", "example.net", "/en/"), ("block", "example.com", "/de/"), ("allow", "org", "/fr/"))
# Suffixes of several labels under which anyone can register a domain; every other suffix is the last label.
SUFFIXES = ("ac.uk", "co.uk", "gov.uk", "ltd.uk", "me.uk", "net.uk", "org.uk", "plc.uk", "com.au", "edu.au", "net.au", "org.au",
            "co.nz", "net.nz", "org.nz", "co.za", "org.za", "co.jp", "ac.jp", "ne.jp", "or.jp", "co.kr", "or.kr", "co.in", "net.in",
            "org.in", "com.br", "net.br", "org.br", "com.ar", "com.mx", "com.co", "com.cn", "net.cn", "org.cn", "com.hk", "com.tw",
            "com.sg", "com.my", "co.id", "co.th", "com.tr", "com.ua", "com.pl", "co.il", "org.il")
LEAST_GOOD = 0.5
DEVIATIONS = 1.645


def host_of(url: Column) -> Column:
    host = F.regexp_extract(url, r"(?s)^.*?://([^/?#]*)", 1)
    return F.coalesce(F.translate(host, string.ascii_uppercase, string.ascii_lowercase), F.lit(""))


def path_of(url: Column) -> Column:
    return F.coalesce(F.regexp_extract(url, r"(?s)^.*?://[^/?#]*([^?#]*)", 1), F.lit(""))


def with_rule(pages: DataFrame, rules=RULES) -> DataFrame:
    """Adds ``rule`` and ``ruling`` of the longest rule that fits ``host`` and ``path``, null where none does."""
    fitting = None
    for verdict, host, path in sorted(rules, key=lambda r: (-len(r[1] + r[2]), r)):
        fits = ((F.col("host") == host) | F.col("host").endswith("." + host)) & F.col("path").startswith(path)
        value = F.struct(F.lit(host + path).alias("rule"), F.lit(verdict).alias("ruling"))
        fitting = F.when(fits, value) if fitting is None else fitting.when(fits, value)
    found = F.lit(None).cast("struct<rule string, ruling string>") if fitting is None else fitting
    return pages.withColumn("found", found).select(*pages.columns, "found.rule", "found.ruling")


def _shrunk(level: DataFrame, parents: DataFrame | None, key: str, parent: str | None, overall: float) -> DataFrame:
    """Adds the posterior ``a`` and ``b`` of each group's share of good pages, and its mean ``share``."""
    level = level.withColumn("prior", F.lit(overall)) if parents is None else level.join(
        parents.select(parent, F.col("share").alias("prior")), parent)
    level = level.withColumn("prior", F.least(F.greatest("prior", F.lit(1e-3)), F.lit(1 - 1e-3)))
    spread = level.agg(F.sum(F.col("n") * F.pow(F.col("good") / F.col("n") - F.col("prior"), 2) / (F.col("prior") * (1 - F.col("prior")))
                             ).alias("seen"), F.count("*").alias("groups"), F.sum(F.col("n") - 1).alias("more")).first()
    # The correlation of outcomes within a group; without repeated outcomes nothing is known of it.
    tie = min(max((spread.seen - spread.groups) / spread.more, 1e-3), 0.5) if spread.more else 0.1
    weight = 1 / tie - 1
    level = level.withColumn("a", F.col("good") + weight * F.col("prior")).withColumn(
        "b", F.col("n") - F.col("good") + weight * (1 - F.col("prior")))
    return level.withColumn("share", F.col("a") / (F.col("a") + F.col("b")))


def with_domain(hosts: DataFrame, suffixes=SUFFIXES) -> DataFrame:
    """Adds the ``suffix`` of each ``host`` and its registered ``domain``, which has one label more."""
    labels = F.lit(1)
    for n in sorted({s.count(".") + 1 for s in suffixes}):
        known = [s for s in suffixes if s.count(".") + 1 == n]
        labels = F.when(F.substring_index("host", ".", -n).isin(known), n).otherwise(labels)
    return (hosts.withColumn("labels", labels).withColumn("domain", F.expr("substring_index(host, '.', -labels - 1)"))
            .withColumn("suffix", F.expr("substring_index(host, '.', -labels)")).drop("labels"))


def host_reputation(outcomes: DataFrame, suffixes=SUFFIXES) -> DataFrame:
    """``(host, n, good, share, low, high)`` from ``outcomes(host, good)``, one row for each labelled page.

    ``low`` and ``high`` bound the share of good pages at 95 per cent each.  Null outcomes are left out.
    ``suffixes`` lists those of several labels.
    """
    hosts = outcomes.where("good is not null").groupBy("host").agg(F.count("*").alias("n"), F.sum("good").alias("good"))
    hosts = with_domain(hosts, suffixes)
    counts = [F.sum("n").alias("n"), F.sum("good").alias("good")]
    total = hosts.agg(*counts).first()
    overall = (total.good + 1) / (total.n + 2) if total.n else 0.5
    suffixes = _shrunk(hosts.groupBy("suffix").agg(*counts), None, "suffix", None, overall)
    domains = _shrunk(hosts.groupBy("domain", "suffix").agg(*counts), suffixes, "domain", "suffix", overall)
    hosts = _shrunk(hosts, domains, "host", "domain", overall)
    error = DEVIATIONS * F.sqrt(F.col("share") * (1 - F.col("share")) / (F.col("a") + F.col("b") + 1))
    return hosts.select("host", "n", "good", "share", (F.col("share") - error).alias("low"), (F.col("share") + error).alias("high"))


def judge_urls(pages: DataFrame, outcomes: DataFrame, rules=RULES, least_good: float = LEAST_GOOD,
               suffixes=SUFFIXES) -> DataFrame:
    """``(page_id, host, path, rule, verdict)`` for every row of ``pages(page_id, url)``.

    ``outcomes(page_id, good)`` labels some pages with 1 or 0.  The longest fitting rule decides; else the host's
    reputation does.  A null URL, or one without ``://``, has an empty host and path; such pages have no owner in
    common, so they neither form a reputation nor are judged by one.  Without outcomes no host is blocked.
    """
    judged = with_rule(pages.select("page_id", host_of(F.col("url")).alias("host"), path_of(F.col("url")).alias("path")), rules)
    labelled = judged.where("host != ''").select("page_id", "host").join(outcomes.select("page_id", "good"), "page_id").select("host", "good")
    bad = host_reputation(labelled, suffixes).where(F.col("high") < least_good).select("host", F.lit("block").alias("reputation"))
    return judged.join(bad, "host", "left").select(
        "page_id", "host", "path", "rule", F.coalesce("ruling", "reputation", F.lit("allow")).alias("verdict"))


def judged_pages(spark: SparkSession, folder: str) -> DataFrame:
    """Judge every page; a page's outcome is the quality label of the document with its id."""
    labels = read(spark, folder, "labels").select(F.col("doc_id").alias("page_id"), F.col("quality").alias("good"))
    return judge_urls(read(spark, folder, "pages"), labels)
