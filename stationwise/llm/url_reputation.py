"""URL filter: explicit rules first, then the host's reputation.

Labelled page outcomes (good or bad) are summed per host and shrunk towards the
registered domain, the domain towards its suffix and the suffix towards all pages, each by
a beta-binomial prior whose strength is estimated from the data.  A page is blocked when
even the optimistic end of its host's posterior stays below ``least_good``.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from stationwise.llm.shared import join_hot, stored

RULES = (("allow", "org/"), ("block", "example.org/es/"), ("block", "example.org/en/1"),
         ("allow", "com/fr/"), ("block", "com/de/"))
# Public suffixes of two labels that registrations hang below.
TWO_LABEL_SUFFIXES = ("co.uk", "org.uk", "ac.uk", "com.au", "co.jp", "com.br")
_URL = r"(?s)^.*?://([^/?#]*)([^?#]*)"
_CAPITALS, _SMALL = "ABCDEFGHIJKLMNOPQRSTUVWXYZ", "abcdefghijklmnopqrstuvwxyz"


def host_of(url: Column) -> Column:
    """Host in lower case; empty for null or without ``://``."""
    return F.translate(F.coalesce(F.regexp_extract(url, _URL, 1), F.lit("")),
                       _CAPITALS, _SMALL)


def path_of(url: Column) -> Column:
    """Path without query and fragment; empty for null or without ``://``."""
    return F.coalesce(F.regexp_extract(url, _URL, 2), F.lit(""))


def matching_rule(host: Column, path: Column, rules) -> tuple[Column, Column]:
    """The longest rule that fits, and its verdict; null where none does.

    A rule is written host/path; it fits the host and its subdomains where the page's path
    starts with the rule's.
    """
    text, verdict = F.lit(None).cast("string"), F.lit(None).cast("string")
    for word, rule in sorted(rules, key=lambda r: len(r[1])):  # the longest is asked first
        name, _, rest = rule.partition("/")
        fits = ((host == name) | host.endswith("." + name)) & path.startswith("/" + rest)
        text = F.when(fits, rule).otherwise(text)
        verdict = F.when(fits, word).otherwise(verdict)
    return text, verdict


def _shrink(level: DataFrame, parent: Column) -> DataFrame:
    """Add the posterior mean and strength of each group, given its parent's mean.

    The prior's strength comes from the groups' spread around their parents (method of
    moments).  Only that one number passes through the driver.
    """
    level = level.withColumn("_parent", parent)
    noise = F.col("_parent") * (1 - F.col("_parent"))
    spread = level.agg(
        F.sum(F.when(F.col("n") > 0, (F.col("good") / F.col("n") - F.col("_parent")) ** 2
                     * F.col("n"))).alias("seen"),
        F.sum(F.when(F.col("n") > 0, noise)).alias("chance"),
        F.sum(F.when(F.col("n") > 0, noise * (F.col("n") - 1))).alias("more")).first()
    alike = 0.5
    if spread.more:
        alike = min(max((spread.seen - spread.chance) / spread.more, 0.001), 0.9)
    strength = 1 / alike - 1
    return (level.withColumn("mean", (F.col("good") + strength * F.col("_parent"))
                             / (F.col("n") + strength))
            .withColumn("strength", F.col("n") + strength).drop("_parent"))


def host_reputation(outcomes: DataFrame, hosts: DataFrame) -> DataFrame:
    """Posterior share of good pages per host.

    ``outcomes`` has host and good (boolean; null counts as unlabelled), ``hosts`` the hosts
    wanted.  Returns host, mean and strength (the beta distribution's a + b).
    """
    counted = outcomes.where("good is not null").select(
        "host", F.col("good").cast("double").alias("good"), F.lit(1.0).alias("n"))
    wanted = hosts.select("host", F.lit(0.0).alias("good"), F.lit(0.0).alias("n"))
    sums = [F.sum("good").alias("good"), F.sum("n").alias("n")]
    suffix_labels = F.when(F.substring_index("host", ".", -2).isin(*TWO_LABEL_SUFFIXES),
                           2).otherwise(1)
    by_host = (stored(counted.union(wanted).groupBy("host").agg(*sums))
               .withColumn("_labels", F.split("host", r"\."))
               .withColumn("suffix", F.array_join(F.slice(
                   "_labels", F.greatest(F.size("_labels") - suffix_labels, F.lit(0)) + 1,
                   2), "."))
               .withColumn("domain", F.array_join(F.slice(
                   "_labels", F.greatest(F.size("_labels") - suffix_labels - 1, F.lit(0)) + 1,
                   3), ".")).drop("_labels"))
    by_domain = by_host.groupBy("domain", "suffix").agg(*sums)
    by_suffix = by_domain.groupBy("suffix").agg(*sums)
    total = by_suffix.agg(*sums).first()
    everywhere = ((total.good or 0.0) + 1) / ((total.n or 0.0) + 2)
    suffixes = _shrink(by_suffix, F.lit(everywhere)).select("suffix", F.col("mean").alias("up"))
    domains = _shrink(by_domain.join(suffixes, "suffix"), F.col("up")).select(
        "domain", F.col("mean").alias("up"))
    return _shrink(by_host.join(domains, "domain"), F.col("up")).select(
        "host", "mean", "strength")


def judge_urls(pages: DataFrame, rules=RULES, outcomes: DataFrame | None = None,
               least_good: float = 0.5, bound: float = 1.64) -> DataFrame:
    """Verdict for every page by its url.

    ``outcomes`` (url, good) are labelled pages; without them, the pages that a rule decides
    are the labels.  Returns the page's columns page_id and url's host and path, the rule
    that fits (or null), the host's ``good_share``, and ``allow`` or ``block``.  Null urls and
    urls without ``://`` have an empty host, judged like any other.  Repeated rows stay; no
    rows give no rows.  Further columns of ``pages`` are not read.
    """
    def split(table: DataFrame, *kept: str) -> DataFrame:
        return table.select(*kept, host_of(F.col("url")).alias("host"),
                            path_of(F.col("url")).alias("path"))

    rule, verdict = matching_rule(F.col("host"), F.col("path"), rules)
    judged = split(pages, "page_id").select("*", rule.alias("rule"), verdict.alias("by_rule"))
    labelled = (judged.select("host", (F.col("by_rule") == "allow").alias("good"))
                if outcomes is None else split(outcomes, "good"))
    known = host_reputation(labelled, judged.select("host"))
    deviation = F.sqrt(F.col("mean") * (1 - F.col("mean")) / (F.col("strength") + 1))
    by_host = F.when(F.col("mean") + bound * deviation < least_good, "block").otherwise("allow")
    return join_hot(judged, known, "host", "page_id").select(
        "page_id", "host", "path", "rule", F.coalesce("by_rule", by_host).alias("verdict"),
        F.col("mean").alias("good_share"))


def page_verdicts(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Allow or block every page of ``pages``."""
    return judge_urls(spark.read.parquet(f"{tables_dir}/pages.parquet"))
