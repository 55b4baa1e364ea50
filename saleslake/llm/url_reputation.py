"""URL filtering by rules and by empirical-Bayes host reputation.

Explicit rules come first. Every other page is judged by its host: the labelled
outcomes of a host's pages are few, so its rate of bad pages is shrunk towards
that of its registered domain, the domain's towards its suffix, and the
suffix's towards all pages. Each level is a beta-binomial model whose strength
is estimated from how much the rates on that level truly differ. Most hosts have
no labelled pages; they are expected to be like the nearest level that has some.
A host is blocked if even the lower posterior bound of its rate is too high, so
that little evidence never blocks.

Only built-in functions run. Outcomes are counted per host before any join, and
the judged pages join one row per host.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from saleslake.plans.tables import load

RULES = (
    ("allow", "com/"),
    ("block", "example.com/en/"),
    ("allow", "www.example.com/en/"),
    ("block", "net/es/"),
    ("block", "net/fr/"),
)
UPPER, LOWER = "ABCDEFGHIJKLMNOPQRSTUVWXYZ", "abcdefghijklmnopqrstuvwxyz"
# Public suffixes of two labels, such as co.uk, under which anyone can register a domain.
TWO_LABEL_SUFFIX = r"^(ac|co|com|edu|gov|ne|net|or|org)\.[a-z]{2}$"


def _after_scheme(url: Column) -> Column:
    at = F.instr(url, "://")
    return F.when(at > 0, F.substring(url, at + 3, F.length(url))).otherwise(F.lit(""))


def host_and_path(url: Column) -> tuple[Column, Column]:
    """Host (A-Z lower-cased) and path of a url; both empty if it is null or has no ``://``."""
    rest = F.coalesce(_after_scheme(url), F.lit(""))
    host = F.regexp_extract(rest, r"^[^/?#]*", 0)
    return F.translate(host, UPPER, LOWER), F.regexp_extract(rest, r"^[^/?#]*([^?#]*)", 1)


def matching_rule(host: Column, path: Column, rules: Sequence[tuple[str, str]]) -> tuple[Column, Column]:
    """(rule, verdict) of the longest rule that fits; null if none does.

    A rule ``host/path`` fits its host and all subdomains, for paths that
    start with the rule's.
    """
    rule = verdict = None
    for action, text in sorted(rules, key=lambda r: (len(r[1]), r[1])):
        rule_host, slash, rule_path = text.partition("/")
        fits = ((host == rule_host) | host.endswith("." + rule_host)) & path.startswith(slash + rule_path)
        rule = F.when(fits, F.lit(text)).otherwise(F.lit(None) if rule is None else rule)
        verdict = F.when(fits, F.lit(action)).otherwise(F.lit(None) if verdict is None else verdict)
    return (F.lit(None).cast("string"),) * 2 if rule is None else (rule.cast("string"), verdict.cast("string"))


def _domain_and_suffix(host: Column) -> tuple[Column, Column]:
    """Registered domain and public suffix, without user and port; an IPv4 address is its own domain and suffix."""
    name = F.regexp_replace(host, r"^.*@|\.?(:\d*)?$", "")
    labels = F.split(name, r"\.")
    last = lambda n: F.array_join(F.slice(labels, F.greatest(F.size(labels) - n + 1, F.lit(1)), n), ".")
    address, two = name.rlike(r"^\d+(\.\d+){3}$"), last(2).rlike(TWO_LABEL_SUFFIX)
    return F.when(address, name).when(two, last(3)).otherwise(last(2)), F.when(address, name).when(two, last(2)).otherwise(last(1))


def _strength(groups: DataFrame, parent: str | None = None) -> float:
    """How many pages a prior counts for: few if the rates k / n of groups with one parent truly differ, many if not."""
    n, k, rate = F.col("n"), F.col("k"), F.col("k") / F.col("n")
    families = groups.groupBy(*[parent] if parent else []).agg(
        F.count(F.lit(1)).alias("g"),
        F.sum("n").alias("n"),
        F.sum("k").alias("k"),
        F.sum(n.cast("double") * n).alias("nn"),
        F.sum(k * rate).alias("kk"),
        F.sum(k * (1 - rate)).alias("within"),
    )
    sums = families.agg(
        F.sum(F.col("g") - 1).alias("between_df"),
        F.sum(n - F.col("g")).alias("within_df"),
        F.sum(F.col("kk") - k * rate).alias("between"),
        F.sum("within").alias("within"),
        F.sum(n - F.col("nn") / n).alias("size"),
    ).first()
    if not sums.between_df or not sums.within_df:
        return 10.0
    between, within, size = sums.between / sums.between_df, sums.within / sums.within_df, sums.size / sums.between_df
    shared = (between - within) / (between + (size - 1) * within) if between > within else 0.0
    return min(1000.0, max(2.0, 1 / shared - 1)) if shared > 0.001 else 1000.0


def _levels(outcomes: DataFrame) -> tuple[DataFrame, DataFrame, DataFrame]:
    """Outcomes summed by host, by registered domain and by suffix."""
    domain, suffix = _domain_and_suffix(F.col("host"))
    sums = [F.sum("n").alias("n"), F.sum("k").alias("k")]
    hosts = outcomes.groupBy("host").agg(*sums).withColumns({"domain": domain, "suffix": suffix})
    domains = hosts.groupBy("suffix", "domain").agg(*sums)
    return hosts, domains, domains.groupBy("suffix").agg(*sums)


def host_reputation(outcomes: DataFrame, deviations: float = 2.0) -> DataFrame:
    """Rate of bad pages of each host and its lower posterior bound.

    ``outcomes`` has columns host, n (labelled pages) and k (bad ones); hosts
    may repeat. A host whose n is 0 gets the rate of its registered domain, or
    else of its suffix or of all pages, and a bound that also allows for how
    uncertain that rate is. Returns host, bad_rate and least_bad_rate, which
    lies ``deviations`` posterior standard deviations lower; both are null if
    no page at all is labelled.
    """
    hosts, domains, suffixes = _levels(outcomes)
    known_hosts, known_domains, known_suffixes = _levels(outcomes.where("n > 0"))
    overall = known_suffixes.agg(F.sum("n").alias("n"), F.sum("k").alias("k")).first()
    if not overall.n:
        unknown = F.lit(None).cast("double")
        return hosts.select("host", unknown.alias("bad_rate"), unknown.alias("least_bad_rate"))

    def rated(groups: DataFrame, level: str, prior: Column, prior_variance: Column, strength: float) -> DataFrame:
        rate = (F.col("k") + strength * prior) / (F.col("n") + strength)
        inherited = F.when(F.col("n") == 0, prior_variance).otherwise(0.0)
        own = F.col(f"{level}_rate") * (1 - F.col(f"{level}_rate")) / (F.col("n") + strength + 1)
        return groups.withColumn(f"{level}_rate", rate).withColumn(f"{level}_variance", own + inherited)

    top = rated(suffixes, "suffix", F.lit(overall.k / overall.n), F.lit(0.0), _strength(known_suffixes)).drop("n", "k")
    middle = rated(domains.join(top, "suffix"), "domain", F.col("suffix_rate"), F.col("suffix_variance"), _strength(known_domains, "suffix")).drop("n", "k")
    found = rated(hosts.join(middle, ["domain", "suffix"]), "host", F.col("domain_rate"), F.col("domain_variance"), _strength(known_hosts, "domain"))
    least = F.greatest(F.lit(0.0), F.col("host_rate") - deviations * F.sqrt("host_variance"))
    return found.select("host", F.col("host_rate").alias("bad_rate"), least.alias("least_bad_rate"))


def judge(pages: DataFrame, outcomes: DataFrame, rules: Sequence[tuple[str, str]] = RULES, most_bad: float = 0.5) -> DataFrame:
    """Allows or blocks every row of ``pages`` (columns page_id and url; others are ignored).

    ``outcomes`` has columns url and bad (0 or 1; null is ignored), one row per
    labelled page. The longest fitting rule decides; without one, a page is
    blocked if the lower bound of its host's rate of bad pages exceeds
    ``most_bad``. Hosts without labelled pages are judged by their registered
    domain, their suffix or all pages, whichever is the nearest with labelled
    ones. Urls that are null or have no ``://`` are allowed then.

    Returns page_id, host, path, rule, verdict, bad_rate and least_bad_rate.
    """
    host, path = host_and_path(F.col("url"))
    counts = outcomes.where("bad is not null").groupBy(host.alias("host")).agg(F.count(F.lit(1)).alias("n"), F.sum("bad").alias("k"))
    asked = pages.select(host.alias("host"), F.lit(0).cast("long").alias("n"), F.lit(0).cast("long").alias("k")).where("host != ''").distinct()
    rated = host_reputation(counts.unionByName(asked))
    rule, verdict = matching_rule(F.col("host"), F.col("path"), rules)
    judged = pages.select("page_id", host.alias("host"), path.alias("path")).join(rated, "host", "left")
    own = F.when(F.col("least_bad_rate") > most_bad, "block").otherwise("allow")
    return judged.select("page_id", "host", "path", rule.alias("rule"), F.coalesce(verdict, own).alias("verdict"), "bad_rate", "least_bad_rate")


def labelled_outcomes(pages: DataFrame, labels: DataFrame) -> DataFrame:
    """(url, bad) of pages whose document is labelled; bad if it is toxic or of low quality.

    The number in a page's path is the doc_id of the document it shows. A
    document labelled more than once is bad if any label says so.
    """
    number = F.regexp_extract(host_and_path(F.col("url"))[1], r"/(\d{1,18})(?:\D|$)", 1)
    shown = pages.select("url", F.when(number != "", number).cast("long").alias("doc_id"))
    bad = F.max(F.when((F.col("toxic") == 1) | (F.col("quality") == 0), 1).otherwise(0))
    return shown.join(labels.groupBy("doc_id").agg(bad.alias("bad")), "doc_id").select("url", "bad")


def page_verdicts(spark: SparkSession, root: str) -> DataFrame:
    """Judges the urls of all pages."""
    pages = load(spark, root, "pages")
    return judge(pages, labelled_outcomes(pages, load(spark, root, "labels")))
