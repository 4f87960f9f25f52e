"""URL filtering by rules and by the reputation of hosts.

A host with few labelled pages says little by itself. Its share of good pages
is therefore shrunk towards that of its registered domain, the domain's towards
its suffix and the suffix's towards all pages, each by a beta-binomial prior
whose weight is estimated from the data. A host is blocked when even the upper
bound of its posterior is below the share asked for.
"""

from __future__ import annotations

from functools import reduce

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from clickwindows.llm.tables import read

#: Rules as (host and path, verdict): a rule holds for the host and its
#: subdomains where the path starts with the rule's path; the longest one wins.
RULES = (("net/", "block"), ("example.net/en/", "allow"), ("example.com/de/", "block"), ("org/fr/", "allow"))
#: Suffixes of two labels under which names are registered.
LONG_SUFFIXES = ("co.uk", "org.uk", "ac.uk", "com.au", "co.jp", "co.nz", "com.br", "co.in", "co.za", "com.cn")
UPPER = "ABCDEFGHIJKLMNOPQRSTUVWXYZ"
LEVELS = ("host", "domain", "suffix")


def url_host(url: str = "url") -> Column:
    """What stands after the first `://` up to `/`, `?`, `#` or the end, A-Z in lower case."""
    host = F.regexp_extract(F.coalesce(url, F.lit("")), r"(?s)^.*?://([^/?#]*)", 1)
    return F.translate(host, UPPER, UPPER.lower())


def url_path(url: str = "url") -> Column:
    """What stands after the host up to `?`, `#` or the end."""
    return F.regexp_extract(F.coalesce(url, F.lit("")), r"(?s)^.*?://[^/?#]*([^?#]*)", 1)


def longest_rule(rules: tuple[tuple[str, str], ...], host: str = "host", path: str = "path") -> tuple[Column, Column]:
    """The rule that decides a URL and its verdict; both null where none fits. For up to some hundred rules."""
    which, verdict = F.lit(None).cast("string"), F.lit(None).cast("string")
    for rule, says in sorted(rules, key=lambda r: len(r[0])):
        name, slash, rest = rule.partition("/")
        fits = ((F.col(host) == name) | F.col(host).endswith(f".{name}")) & F.col(path).startswith(slash + rest)
        which, verdict = F.when(fits, rule).otherwise(which), F.when(fits, says).otherwise(verdict)
    return which, verdict


def _with_levels(df: DataFrame) -> DataFrame:
    """Adds the registered domain and the suffix of each host."""
    last = lambda n: F.substring_index("host", ".", -n)
    long = reduce(lambda a, b: a | b, (last(2) == s for s in LONG_SUFFIXES))
    return df.withColumns({"domain": F.when(long, last(3)).otherwise(last(2)), "suffix": F.when(long, last(2)).otherwise(last(1))})


def _weight(groups: DataFrame) -> float:
    """How many pages the prior of a level is worth, by the method of moments.

    `groups` has n labelled pages, k good ones and the prior mean m of each group.
    """
    s = groups.where("n > 0").agg(
        F.sum((F.col("k") - F.col("n") * F.col("m")) ** 2 / F.col("n")).alias("seen"),
        F.sum(F.col("m") * (1 - F.col("m"))).alias("chance"),
        F.sum((F.col("n") - 1) * F.col("m") * (1 - F.col("m"))).alias("room"),
    ).first()
    if not s.room or s.room <= 0:
        return 100.0
    alike = ((s.seen or 0.0) - s.chance) / s.room  # correlation of pages within a group
    return min(1000.0, max(2.0, 1 / alike - 1)) if alike > 0 else 1000.0


def reputations(outcomes: DataFrame) -> DataFrame:
    """Posterior of the share of good pages for every host.

    `outcomes` has host and good (1, 0, or null where a page is not labelled);
    hosts without labels get what is known of their domain. Returns host,
    n labelled pages, k good ones, share, and the upper bound of the share
    (two standard deviations).
    """
    hosts = _with_levels(
        outcomes.groupBy("host").agg(F.count("good").alias("n"), F.coalesce(F.sum("good"), F.lit(0)).alias("k"))
    )
    total = hosts.agg(F.sum("n").alias("n"), F.sum("k").alias("k")).first()
    prior: DataFrame | None = None
    known = F.lit(((total.k or 0) + 1) / ((total.n or 0) + 2))
    for level in reversed(LEVELS):
        above = LEVELS[LEVELS.index(level) + 1 :][:1]
        groups = hosts.groupBy(level, *(c for c in above)).agg(F.sum("n").alias("n"), F.sum("k").alias("k"))
        groups = groups.withColumn("m", known) if prior is None else groups.join(prior, above[0])
        weight = _weight(groups)
        a, b = F.col("k") + F.col("m") * weight, F.col("n") - F.col("k") + (1 - F.col("m")) * weight
        groups = groups.withColumns({"a": a, "b": b}).withColumn("share", F.col("a") / (F.col("a") + F.col("b")))
        prior = groups.select(level, F.col("share").alias("m"))
    spread = F.sqrt(F.col("share") * (1 - F.col("share")) / (F.col("a") + F.col("b") + 1))
    return groups.select("host", "n", "k", "share", F.least(F.lit(1.0), F.col("share") + 2 * spread).alias("upper"))


def judge(
    pages: DataFrame, outcomes: DataFrame, rules: tuple[tuple[str, str], ...] = RULES, least_share: float = 0.5
) -> DataFrame:
    """Allows or blocks every page by its longest rule, else by its host's reputation.

    `pages` has page_id and url, `outcomes` page_id and good (1 or 0). A null
    url or one without `://` has an empty host and path. One row per page:
    page_id, host, path, rule, verdict, share, upper.
    """
    rows = pages.select("page_id", "url").select("page_id", url_host().alias("host"), url_path().alias("path"))
    good = outcomes.where("good is not null").groupBy("page_id").agg(F.min("good").alias("good"))
    hosts = reputations(rows.select("page_id", "host").join(good, "page_id", "left"))
    rule, says = longest_rule(rules)
    by_method = F.when(F.col("upper") < least_share, "block").otherwise("allow")
    return rows.join(hosts.select("host", "share", "upper"), "host", "left").select(
        "page_id", "host", "path", rule.alias("rule"), F.coalesce(says, by_method).alias("verdict"), "share", "upper"
    )


def url_verdicts(spark: SparkSession, folder: str) -> DataFrame:
    """Judges every page's URL. A page is labelled by the quality of the document that has its id."""
    labels = read(spark, folder, "labels").select(F.col("doc_id").alias("page_id"), F.col("quality").alias("good"))
    return judge(read(spark, folder, "pages"), labels)
