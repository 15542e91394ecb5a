"""URL filter by host reputation, with explicit rules on top.

Labelled pages give each host a number of good and bad outcomes. Few outcomes say little,
so rates are shrunk by beta-binomial priors that are themselves estimated from the data:
a suffix towards all pages, a registered domain towards its suffix, a host towards its
domain. A host is blocked when even the lower bound of its posterior rate of bad pages is
high. Only DataFrame expressions are used.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from recordkit.llm.storage import stored

LEVELS = ["suffix", "domain", "host"]
#: Suffixes of two labels under which domains are registered.
TWO_LABEL_SUFFIXES = ["ac.uk", "co.jp", "co.kr", "co.nz", "co.uk", "com.au", "com.br", "com.cn", "gov.uk", "org.uk"]


def host_of(url: str) -> Column:
    """From after the first ``://`` up to ``/``, ``?``, ``#`` or the end, A-Z lower-cased;
    empty for NULL and without ``://``."""
    found = F.regexp_extract(F.col(url), r"(?s)^.*?://([^/?#]*)", 1)
    return F.coalesce(F.translate(found, "ABCDEFGHIJKLMNOPQRSTUVWXYZ", "abcdefghijklmnopqrstuvwxyz"), F.lit(""))


def path_of(url: str) -> Column:
    """What follows the host up to ``?``, ``#`` or the end; empty where the host is."""
    return F.coalesce(F.regexp_extract(F.col(url), r"(?s)^.*?://[^/?#]*([^?#]*)", 1), F.lit(""))


def with_site_levels(hosts: DataFrame) -> DataFrame:
    """Add ``suffix`` and registered ``domain`` of column ``host``."""
    two = F.substring_index("host", ".", -2)
    long = two.isin(TWO_LABEL_SUFFIXES)
    return hosts.withColumn("suffix", F.when(long, two).otherwise(F.substring_index("host", ".", -1))).withColumn(
        "domain", F.when(long, F.substring_index("host", ".", -3)).otherwise(two))


def reputations(outcomes: DataFrame, z: float = 1.64) -> DataFrame:
    """[suffix, domain, host, n, bad, rate, bound] from [host, bad] with ``bad`` 0 or 1.

    ``rate`` is the posterior mean of a host's rate of bad pages and ``bound`` its lower
    bound, ``z`` standard deviations below.
    """
    counted = stored(with_site_levels(outcomes.where(F.col("bad").isNotNull())).groupBy(*LEVELS).agg(
        F.count(F.lit(1)).alias("n"), F.sum("bad").alias("bad")), "host_outcomes")
    total = counted.agg(F.sum("n").alias("n"), F.sum("bad").alias("bad")).first()
    overall = (total["bad"] + 0.5) / (total["n"] + 1.0) if total["n"] else 0.0
    result = counted.withColumn("prior", F.lit(overall))
    for depth, level in enumerate(LEVELS):
        path = LEVELS[: depth + 1]
        nodes = result.groupBy(*path).agg(F.sum("n").alias("n"), F.sum("bad").alias("bad"), F.first("prior").alias("prior"))
        # Moments: spread of the children's rates beyond what chance alone would cause.
        chance = F.col("prior") * (1 - F.col("prior"))
        excess = nodes.agg(
            F.sum(F.pow(F.col("bad") - F.col("n") * F.col("prior"), 2) - F.col("n") * chance).alias("over"),
            F.sum(F.col("n") * (F.col("n") - 1) * chance).alias("scale")).first()
        over, scale = excess["over"] or 0.0, excess["scale"] or 0.0
        likeness = min(max(over / scale, 0.001), 0.9) if scale else 0.5
        strength = 1 / likeness - 1
        a = F.col("bad") + strength * F.col("prior")
        b = F.col("n") - F.col("bad") + strength * (1 - F.col("prior"))
        nodes = nodes.select(*path, (a / (a + b)).alias("rate"),
                             F.sqrt(a * b / (F.pow(a + b, 2) * (a + b + 1))).alias("deviation"))
        result = result.drop("rate", "deviation").join(nodes, path).withColumn("prior", F.col("rate"))
    return result.select(*LEVELS, "n", "bad", "rate", F.greatest(F.lit(0.0), F.col("rate") - z * F.col("deviation")).alias("bound"))


def _fits(rule: str) -> Column:
    """Whether a rule such as ``example.com/en/`` fits columns ``host`` and ``path``."""
    host, _, path = rule.partition("/")
    return ((F.col("host") == host) | F.col("host").endswith("." + host)) & F.col("path").startswith("/" + path)


def judge_urls(pages: DataFrame, outcomes: DataFrame, id_col: str, url_col: str, rules: dict[str, str],
               max_bad: float = 0.5) -> DataFrame:
    """[id_col, host, path, rule, verdict, bad_rate, bad_bound] for every row of ``pages``.

    ``rules`` maps ``host/path`` prefixes to ``allow`` or ``block``; a rule fits its host
    and all subdomains where the path starts with the rule's, and the longest that fits
    decides. Elsewhere a host is blocked when the lower bound of its bad rate is above
    ``max_bad``. ``outcomes`` holds [host, bad] for labelled pages; a host without any is
    allowed. URLs that are NULL or hold no ``://`` have an empty host and path and are
    judged as the host ''. Rows are judged one by one, so repeated or NULL ids are
    returned as they come. Other columns are not read.
    """
    located = pages.select(F.col(id_col), host_of(url_col).alias("host"), path_of(url_col).alias("path"))
    chosen = F.lit(None).cast("string")
    for rule in sorted(rules, key=len):
        chosen = F.when(_fits(rule), F.lit(rule)).otherwise(chosen)
    decided = F.lit(None).cast("string")
    for rule, verdict in rules.items():
        decided = F.when(F.col("rule") == rule, F.lit(verdict)).otherwise(decided)
    known = stored(reputations(outcomes).select("host", F.col("rate").alias("bad_rate"), F.col("bound").alias("bad_bound")),
                   "host_reputation")
    own = F.when(F.coalesce(F.col("bad_bound"), F.lit(0.0)) > max_bad, "block").otherwise("allow")
    return located.withColumn("rule", chosen).join(known, "host", "left").select(
        id_col, "host", "path", "rule", F.coalesce(decided, own).alias("verdict"), "bad_rate", "bad_bound")
