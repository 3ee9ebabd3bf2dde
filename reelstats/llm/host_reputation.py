"""Judge urls by rules and by what is known about their hosts.

Labelled pages say how often a host's pages are good. Most hosts have few labels, so
their rate is pulled towards that of the registered domain, which is pulled towards
that of the suffix, and that towards the rate of all pages. Each step is the mean of a
beta-binomial model. Its strength, the number of labels that the wider level counts
for, comes from how much the rates differ between the groups. A host is blocked if
even the upper bound of its rate is low.
"""

from __future__ import annotations

import string
from collections.abc import Mapping

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from reelstats.functions.joins import broadcast_if_small
from reelstats.functions.workspace import stored

# Labels under which countries register domains, as in "co.uk", "or.jp" and "gob.mx".
_SHARED_LABELS = (
    "ac", "co", "com", "edu", "go", "gob", "gouv", "gov", "ltd", "mil", "ne", "net", "nom", "or", "org", "plc", "sch",
)


def url_host(url: Column) -> Column:
    """What follows the first ``://`` up to ``/``, ``?``, ``#`` or the end, with A-Z in lower case."""
    host = F.regexp_extract(url, r"(?s)^.*?://([^/?#]*)", 1)
    return F.coalesce(F.translate(host, string.ascii_uppercase, string.ascii_lowercase), F.lit(""))


def url_path(url: Column) -> Column:
    """What follows the host up to ``?``, ``#`` or the end."""
    return F.coalesce(F.regexp_extract(url, r"(?s)^.*?://[^/?#]*([^?#]*)", 1), F.lit(""))


def _levels(host: Column) -> dict[str, Column]:
    """A host's suffix and registered domain, without its port; an address in numbers is both by itself."""
    name = F.regexp_replace(host, ":[0-9]*$", "")
    labels = F.when(name.rlike(r"^([0-9.]+|\[.*\])$"), F.array(name)).otherwise(F.split(name, r"\."))
    country = (F.length(F.element_at(labels, -1)) == 2) & F.try_element_at(labels, F.lit(-2)).isin(*_SHARED_LABELS)
    size = F.when(country, 2).otherwise(1)
    return {
        "suffix": F.array_join(F.slice(labels, -F.least(size, F.size(labels)), size), "."),
        "domain": F.array_join(F.slice(labels, -F.least(size + 1, F.size(labels)), size + 1), "."),
    }


def _shrunk(groups: DataFrame, key: str, prior: str) -> DataFrame:
    """Add the strength of the prior between ``groups`` as ``strength``, by the method of moments."""
    rate = F.col("good") / F.col("n")
    spread = groups.agg(
        F.sum("n").alias("n"),
        F.count(F.lit(1)).alias("groups"),
        F.sum(F.col("n") * (rate - F.col(prior)) ** 2).alias("between"),
        F.sum(F.col(prior) * (1 - F.col(prior))).alias("chance"),
        F.sum(F.col("n") * F.col(prior) * (1 - F.col(prior))).alias("variance"),
    ).first()
    # Beyond what chance alone gives, the rates differ by variance / (strength + 1).
    excess = (spread["between"] or 0) - (spread["chance"] or 0)
    most = 1000.0
    strength = most if excess <= 0 else min(most, max(1.0, (spread["variance"] or 0) / excess - 1))
    mean = (F.col("good") + strength * F.col(prior)) / (F.col("n") + strength)
    return groups.withColumn(f"{key}_rate", mean).withColumn("strength", F.lit(strength))


def host_rates(outcomes: DataFrame, bound_deviations: float = 1.64) -> tuple[DataFrame, DataFrame, DataFrame, float]:
    """Upper bounds of the share of good pages: by host, by registered domain, by suffix, and for the rest.

    Each is for hosts that the ones before don't cover. A domain's bound is that of a host
    in it without labels.

    ``outcomes`` has the columns ``host`` and ``good`` (0 or 1), one row a labelled page.
    """
    hosts = outcomes.groupBy("host").agg(F.count(F.lit(1)).alias("n"), F.sum("good").alias("good"))
    # One row a host; everything after this works on them alone.
    hosts = stored(hosts.withColumns(_levels(F.col("host"))), "host-outcomes")
    total = hosts.agg(F.sum("n").alias("n"), F.sum("good").alias("good")).first()
    overall = (total["good"] or 0) / total["n"] if total["n"] else 0.5
    sums = [F.sum("n").alias("n"), F.sum("good").alias("good")]
    suffixes = _shrunk(hosts.groupBy("suffix").agg(*sums).withColumn("all_rate", F.lit(overall)), "suffix", "all_rate")
    domains = hosts.groupBy("suffix", "domain").agg(*sums).join(suffixes.select("suffix", "suffix_rate"), "suffix")
    domains = _shrunk(domains, "domain", "suffix_rate").select("domain", "domain_rate")
    rated = _shrunk(hosts.join(domains, "domain"), "host", "domain_rate")

    def bound(rate: Column, weight: Column) -> Column:
        return rate + bound_deviations * F.sqrt(rate * (1 - rate) / (weight + 1))

    unlabelled = bound(F.col("domain_rate"), F.col("strength"))
    return (
        rated.select("host", bound(F.col("host_rate"), F.col("n") + F.col("strength")).alias("host_bound")),
        rated.select("domain", unlabelled.alias("domain_bound")).distinct(),
        suffixes.select("suffix", bound(F.col("suffix_rate"), F.col("strength")).alias("suffix_bound")),
        overall,
    )


def judge_urls(
    pages: DataFrame,
    outcomes: DataFrame,
    rules: Mapping[str, str],
    id_col: str = "page_id",
    url_col: str = "url",
    min_good: float = 0.5,
) -> DataFrame:
    """One row a page: its id, ``host``, ``path``, the ``rule`` that decided, and ``verdict``.

    ``rules`` maps a host and path, like ``example.org/en/``, to ``allow`` or ``block``.
    A rule holds for its host and all subdomains if the url's path starts with its
    path; the longest one decides. Without one, a page is blocked if the upper bound of
    its host's share of good pages is below ``min_good``. Hosts without labelled pages
    are judged by their registered domain, those of unknown domains by their suffix, and
    unknown suffixes are allowed unless most labelled pages are bad.

    A null url, or one without ``://``, has an empty host and path.
    """
    source = pages.select(
        F.col(id_col), url_host(F.col(url_col)).alias("host"), url_path(F.col(url_col)).alias("path")
    )
    rule = F.lit(None).cast("string")
    for text in sorted(rules, key=len):
        host, slash, rest = text.partition("/")
        fits = (F.col("host") == host) | F.col("host").endswith(f".{host}")
        rule = F.when(fits & F.col("path").startswith(slash + rest), text).otherwise(rule)
    decided = F.lit(None).cast("string")
    for text, verdict in rules.items():
        decided = F.when(F.col("rule") == text, verdict).otherwise(decided)
    hosts, domains, suffixes, overall = host_rates(outcomes)
    bound = F.coalesce("host_bound", "domain_bound", "suffix_bound", F.lit(overall))
    return (
        source.withColumn("rule", rule)
        .withColumns(_levels(F.col("host")))
        .join(broadcast_if_small(hosts), "host", "left")
        .join(broadcast_if_small(domains), "domain", "left")
        .join(broadcast_if_small(suffixes), "suffix", "left")
        .select(
            id_col, "host", "path", "rule",
            F.coalesce(decided, F.when(bound < min_good, "block").otherwise("allow")).alias("verdict"),
        )
    )
