"""URL filtering: fixed rules, and host reputation shrunk through beta-binomial priors.

Reputation counts labelled page outcomes (bad or not) per host. A host with few pages says little, so its rate
is drawn towards its registered domain's, that towards its public suffix's, and that towards the overall rate.
How strongly is estimated from the data: the more alike the hosts of a domain are, the stronger the prior. A
host is blocked when even the lower bound of its posterior bad rate is too high.

Defined cases: a null url, or one without ``://``, has an empty host and path; pages without an outcome are
judged but not counted; an empty table gives an empty result.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from cohortlens.sources import store

UPPER, LOWER = "ABCDEFGHIJKLMNOPQRSTUVWXYZ", "abcdefghijklmnopqrstuvwxyz"

# Second-level labels that belong to the public suffix when a two-letter country code follows.
SUFFIX_LABELS = ("ac", "co", "com", "edu", "gov", "net", "or", "org")

RULES = (
    ("net/", "block"),
    ("example.net/en/", "allow"),
    ("example.com/de/", "block"),
    ("org/fr/", "allow"),
)


ADDED = ("host", "path", "rule", "verdict", "pages", "bad_rate", "bad_rate_low")


def host_and_path(url: Column) -> tuple[Column, Column]:
    """Host (ASCII lower case) and path of a url; both empty where there is no ``://``."""
    host = F.translate(F.regexp_extract(url, r"^(?s).*?://([^/?#]*)", 1), UPPER, LOWER)
    path = F.regexp_extract(url, r"^(?s).*?://[^/?#]*([^?#]*)", 1)
    return F.coalesce(host, F.lit("")), F.coalesce(path, F.lit(""))


def matching_rule(host: Column, path: Column, rules=RULES) -> Column:
    """The longest rule that fits, as struct(rule, verdict), or null.

    A rule ``host/path`` fits its host and all subdomains where the url's path starts with the rule's.
    """
    chosen = F.lit(None)
    for rule, verdict in sorted(rules, key=lambda r: (len(r[0]), r[0])):
        name, slash, start = rule.partition("/")
        fits = ((host == name) | host.endswith("." + name)) & path.startswith(slash + start)
        chosen = F.when(fits, F.struct(F.lit(rule).alias("rule"), F.lit(verdict).alias("verdict"))).otherwise(chosen)
    return chosen


def domain_and_suffix(host: Column) -> tuple[Column, Column]:
    """Registered domain and public suffix of a host, e.g. ``a.b.co.uk`` gives ``b.co.uk`` and ``co.uk``."""
    second = "|".join(SUFFIX_LABELS)
    suffix = F.regexp_extract(host, rf"(?:^|\.)((?:(?:{second})\.[a-z][a-z]|[^.]+)\.?)$", 1)
    domain = F.regexp_extract(host, rf"([^.]+\.(?:(?:{second})\.[a-z][a-z]|[^.]+)\.?)$", 1)
    return F.when(domain == "", host).otherwise(domain), suffix


def _strength(groups: DataFrame, n: str, bad: str, prior: str) -> float:
    """How many pages the prior counts for, by the method of moments.

    For a beta-binomial the squared deviations from the prior exceed the binomial's by a factor 1 + (n-1)*rho,
    and the prior's weight is 1/rho - 1.
    """
    variance = F.col(prior) * (1 - F.col(prior))
    row = groups.agg(
        F.sum((F.col(bad) - F.col(n) * F.col(prior)) ** 2 / variance).alias("spread"), F.sum(n).alias("pages"),
        F.sum(F.col(n) * (F.col(n) - 1.0)).alias("pairs"),
    ).first()
    if not row["pairs"]:
        return 1.0
    rho = min(max((row["spread"] - row["pages"]) / row["pairs"], 1e-4), 0.5)
    return 1 / rho - 1


def host_reputation(outcomes: DataFrame, z: float = 2.0) -> DataFrame:
    """Posterior bad rate per host from (host, bad): (host, pages, bad_rate, bad_rate_low).

    ``bad_rate_low`` lies ``z`` posterior standard deviations below the mean.
    """
    domain, suffix = domain_and_suffix(F.col("host"))
    hosts = store(
        outcomes.groupBy("host").agg(F.count("bad").alias("pages"), F.count_if(F.col("bad")).alias("bad"))
        .withColumn("domain", domain).withColumn("suffix", suffix), "host-outcomes")
    whole = hosts.agg(F.sum("pages").alias("n"), F.sum("bad").alias("bad")).first()
    overall = ((whole["bad"] or 0) + 0.5) / ((whole["n"] or 0) + 1.0)
    prior = F.lit(overall)
    level = hosts.withColumn("prior", prior)
    for key in ("suffix", "domain"):
        groups = level.groupBy(key).agg(F.sum("pages").alias("n"), F.sum("bad").alias("x"), F.first("prior").alias("p"))
        weight = _strength(groups, "n", "x", "p")
        shrunk = groups.select(F.col(key).alias("__key"), ((F.col("x") + weight * F.col("p")) / (F.col("n") + weight)).alias("__p"))
        level = level.join(shrunk, F.col(key) == F.col("__key")).withColumn("prior", F.col("__p")).drop("__key", "__p")
    weight = _strength(level, "pages", "bad", "prior")
    rate = (F.col("bad") + weight * F.col("prior")) / (F.col("pages") + weight)
    deviation = F.sqrt(F.col("bad_rate") * (1 - F.col("bad_rate")) / (F.col("pages") + weight + 1))
    return level.withColumn("bad_rate", rate).select(
        "host", "pages", "bad_rate", F.greatest(F.lit(0.0), F.col("bad_rate") - z * deviation).alias("bad_rate_low"))


def judge_urls(pages: DataFrame, url: str, bad: str, rules=RULES, most_bad: float = 0.5) -> DataFrame:
    """Add host, path, rule, verdict and the host's rates to every page, in place of columns of these names.

    ``bad`` is a boolean outcome column (null: unlabelled). A fitting rule decides; otherwise a host is blocked
    when the lower bound of its bad rate exceeds ``most_bad``.
    """
    host, path = host_and_path(F.col("__url"))
    split = pages.select(F.col(url).alias("__url"), F.col(bad).alias("__bad"), *[c for c in pages.columns if c not in ADDED])
    split = split.withColumn("host", host).withColumn("path", path)
    reputation = host_reputation(split.select("host", F.col("__bad").alias("bad")))
    judged = split.join(reputation.withColumnRenamed("host", "__host"), F.col("host") == F.col("__host"), "left")
    own = F.when(F.col("bad_rate_low") > most_bad, "block").otherwise("allow")
    return (judged.withColumn("__rule", matching_rule(F.col("host"), F.col("path"), rules))
            .withColumn("rule", F.col("__rule.rule")).withColumn("verdict", F.coalesce("__rule.verdict", own))
            .drop("__rule", "__host", "__url", "__bad"))


def page_is_junk(html: Column, most_marks: int = 5) -> Column:
    """Outcome of a page from its own markup: runs of the same symbol strewn through the text. Null html: null."""
    return F.regexp_count(html, F.lit(r"([#*$%|~])\1\1|&amp;&amp;&amp;")) > most_marks
