"""URL filtering by rules and by the reputation of hosts.

Rules decide where they fit. Elsewhere a host is judged by how its pages turned
out. Most hosts have few pages, so a host's rate of bad pages is shrunk towards
that of its registered domain, the domain's towards its suffix's, and the
suffix's towards the overall rate. How strongly is read from the data: the more
the rates of one level differ beyond chance, the less they are shrunk. A host
is blocked only if even the lower bound of its rate is several times the overall
rate, so a large host that is a little worse than most stays.
"""

from __future__ import annotations

from collections.abc import Sequence
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from rivulet.session import checkpoint_root

# Suffixes of two labels under which domains are registered.
LONG_SUFFIXES = ("co.uk", "org.uk", "ac.uk", "com.au", "co.nz", "co.jp", "com.br", "com.cn", "co.in", "co.za")
MAX_BAD = 0.5  # rate of bad pages above which a host is blocked even where most pages are bad
WORSE = 2.0  # times the overall rate of bad pages, above which a host is blocked
DEVIATIONS = 2.0  # standard deviations between the estimated rate and its lower bound
# What a reader does not see: scripts, styles, comments, tags and character references.
UNSEEN = r"(?is)<(script|style)\b.*?</\1\s*>|<!--.*?-->|<[^>]*>|&#?\w+;"
MARKS = "#*$%|!"
MAX_MARKS = 0.02  # share of these marks in the visible text of a page that turned out well


@dataclass(frozen=True)
class Rule:
    """``verdict`` for a host, its subdomains, and the paths that start with ``path``."""

    verdict: str
    host: str
    path: str = "/"

    @property
    def name(self) -> str:
        return self.host + self.path

    def fits(self, host: Column, path: Column) -> Column:
        return ((host == self.host) | host.endswith("." + self.host)) & path.startswith(self.path)


RULES = (
    Rule("allow", "com"), Rule("block", "example.com", "/en/"), Rule("allow", "www.example.com", "/en/"),
    Rule("block", "net", "/es/"), Rule("block", "net", "/fr/"),
)


def host_and_path(url: Column) -> tuple[Column, Column]:
    """Host with A-Z in lower case, and path; both empty for null and for text without ``://``."""
    rest = F.when(F.contains(url, F.lit("://")), F.regexp_replace(url, r"(?s)^.*?://", ""))
    host = F.translate(F.regexp_extract(rest, r"^[^/?#]*", 0), "ABCDEFGHIJKLMNOPQRSTUVWXYZ", "abcdefghijklmnopqrstuvwxyz")
    return F.coalesce(host, F.lit("")), F.coalesce(F.regexp_extract(rest, r"^[^/?#]*([^?#]*)", 1), F.lit(""))


def longest_rule(rules: Sequence[Rule], host: Column, path: Column) -> Column:
    """The longest rule that fits, as a struct of ``rule`` and ``verdict``; null if none does.

    Meant for a list that a person maintains: it becomes one expression.
    """
    ordered = sorted(rules, key=lambda r: -len(r.name))
    return F.coalesce(*(F.when(r.fits(host, path), F.struct(F.lit(r.name).alias("rule"), F.lit(r.verdict).alias("verdict")))
                        for r in ordered), F.lit(None).cast("struct<rule:string,verdict:string>"))


def reputation(outcomes: DataFrame, long_suffixes: Sequence[str] = LONG_SUFFIXES) -> DataFrame:
    """Estimated rate of bad pages of each host, and its lower bound.

    ``outcomes`` has ``host`` and ``bad`` (1 or 0; null: not known). Domains are
    registered under the last label of a host, or under the last two if these
    are among ``long_suffixes``. Returns
    ``host``, ``pages``, ``rate``, ``least_rate`` and the ``overall`` rate.
    """
    checkpoint_root(outcomes.sparkSession)
    labels = F.split("host", r"\.")
    long = F.concat_ws(".", F.slice(labels, -2, 2)).isin(*long_suffixes) & (F.size(labels) > 1)
    last = lambda n: F.concat_ws(".", F.when(F.size(labels) > n, F.slice(labels, -n, n)).otherwise(labels))
    hosts = (outcomes.where(F.col("bad").isNotNull()).groupBy("host")
             .agg(F.count("*").alias("pages"), F.sum(F.col("bad").cast("long")).alias("bad"))
             .withColumn("suffix", F.when(long, last(2)).otherwise(last(1)))
             .withColumn("domain", F.when(long, last(3)).otherwise(last(2))).checkpoint())
    all_pages, all_bad = hosts.agg(F.coalesce(F.sum("pages"), F.lit(0)), F.coalesce(F.sum("bad"), F.lit(0))).first()
    sums = (F.sum("pages").alias("pages"), F.sum("bad").alias("bad"))
    domains = hosts.groupBy("suffix", "domain").agg(*sums)
    suffixes = domains.groupBy("suffix").agg(*sums)
    # Half a page each way keeps the overall rate off 0 and 1.
    overall = F.lit((all_bad + 0.5) / (all_pages + 1))
    suffixes = _shrink(suffixes.withColumn("prior", overall))
    domains = _shrink(domains.join(suffixes.select("suffix", F.col("rate").alias("prior")), "suffix"))
    hosts = _shrink(hosts.join(domains.select("suffix", "domain", F.col("rate").alias("prior")), ["suffix", "domain"]))
    return hosts.select("host", "pages", "rate", "least_rate", overall.alias("overall"))


def _shrink(groups: DataFrame) -> DataFrame:
    """Posterior ``rate`` and ``least_rate`` of groups with ``pages``, ``bad`` and the mean ``prior`` of their rates.

    Rates of groups are taken to follow a beta distribution around ``prior``.
    The variance of beta-binomial counts gives ``likeness``, the correlation of
    two pages of a group, and so the number of pages that the prior is worth
    (one at least, so that a single page never decides).
    """
    prior, pages = F.col("prior"), F.col("pages")
    excess = pages * (F.col("bad") / pages - prior) ** 2 / (prior * (1 - prior)) - 1
    beyond, spare = groups.agg(F.sum(excess), F.sum(pages - 1)).first()
    likeness = min(max((beyond or 0) / spare, 0.001), 0.5) if spare else 0.1
    worth = 1 / likeness - 1
    rate = (F.col("bad") + worth * prior) / (pages + worth)
    return groups.withColumn("rate", rate).withColumn(
        "least_rate", F.greatest(F.lit(0.0), rate - DEVIATIONS * F.sqrt(rate * (1 - rate) / (pages + worth + 1))))


def judge(pages: DataFrame, outcomes: DataFrame, rules: Sequence[Rule] = RULES, worse: float = WORSE, max_bad: float = MAX_BAD,
          long_suffixes: Sequence[str] = LONG_SUFFIXES) -> DataFrame:
    """``page_id``, ``host``, ``path``, ``rule`` and ``verdict`` (allow or block) of every page.

    A host is blocked if the lower bound of its rate is above ``worse`` times the
    overall rate, or above ``max_bad`` where that is less. Hosts without outcomes are allowed unless a rule says otherwise. An empty
    host is a host like any other.
    """
    host, path = host_and_path(F.col("url"))
    parted = pages.select("page_id", host.alias("host"), path.alias("path"))
    ruled = parted.withColumn("by", longest_rule(rules, F.col("host"), F.col("path")))
    blocked = (reputation(outcomes, long_suffixes).where(F.col("least_rate") > F.least(worse * F.col("overall"), F.lit(max_bad)))
               .select("host", F.lit("block").alias("repute")))
    return ruled.join(blocked, "host", "left").select(
        "page_id", "host", "path", "by.rule", F.coalesce("by.verdict", "repute", F.lit("allow")).alias("verdict"))


def judge_pages(spark: SparkSession, data_dir: str) -> DataFrame:
    """Judge all pages; a page turned out badly if the text that readers see is littered with marks."""
    pages = spark.read.parquet(f"{data_dir}/pages.parquet").select("page_id", "url", "html")
    seen = pages.select(host_and_path(F.col("url"))[0].alias("host"), F.regexp_replace("html", UNSEEN, " ").alias("text"))
    marks = F.length("text") - F.length(F.translate("text", MARKS, ""))
    outcomes = seen.select("host", (marks > MAX_MARKS * F.length("text")).cast("int").alias("bad"))
    return judge(pages, outcomes)
