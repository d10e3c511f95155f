"""URL filter: listed rules first, then the reputation of the host.

Rules allow or block a host with all its subdomains, below a path. Pages that no rule fits are
judged by how the judged pages of their host turned out. A host with few of them says little by
itself, so its share of blocked pages is shrunk towards that of its registered domain, which is
shrunk towards that of its suffix, and that towards all pages: at every level the parent's estimate
is the mean of a beta prior whose strength is fitted to how much the children differ. A page is
blocked if even the lower posterior bound of its host's share is above ``MAX_BLOCKED``.
"""

from __future__ import annotations

from dataclasses import dataclass
from string import ascii_lowercase, ascii_uppercase

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from rivergrid.llm.staging import staged


@dataclass(frozen=True)
class Rule:
    verdict: str
    target: str  # host, then a path from its first slash

    @property
    def host(self) -> str:
        return self.target.partition("/")[0]

    @property
    def path(self) -> str:
        return "/" + self.target.partition("/")[2]


RULES = (
    Rule("allow", "org/"),
    Rule("block", "example.org/es/"),
    Rule("block", "example.org/en/1"),
    Rule("allow", "com/fr/"),
    Rule("block", "com/de/"),
)
#: Suffixes of two labels below which domains are registered; all others have one label.
LONG_SUFFIXES = ("co.uk", "org.uk", "ac.uk", "com.au", "co.jp", "co.nz", "com.br", "co.in", "co.za")

MAX_BLOCKED = 0.5
#: Standard deviations between the posterior mean and its lower bound (about 95 % one-sided).
BOUND = 1.645
#: Range of a prior's strength, in pages.
STRENGTH = (1.0, 1000.0)


def host_and_path(url: Column) -> tuple[Column, Column]:
    """Host (A-Z in lower case) and path of a url; both empty if it is null or has no ``://``."""
    at = F.coalesce(F.instr(url, "://"), F.lit(0))
    rest = F.when(at > 0, F.substr(url, at + 3)).otherwise("")
    host = F.regexp_extract(rest, r"^([^/?#]*)", 1)
    path = F.regexp_extract(rest, r"^[^/?#]*([^?#]*)", 1)
    return F.translate(host, ascii_uppercase, ascii_lowercase), path


def _rule_for(host: Column, path: Column, rules: tuple[Rule, ...]) -> Column:
    """The longest fitting rule as a struct (rule, verdict), or null."""
    found = F.lit(None).cast("struct<rule:string,verdict:string>")
    for r in sorted(rules, key=lambda r: len(r.target)):
        fits = ((host == r.host) | host.endswith("." + r.host)) & path.startswith(r.path)
        found = F.when(fits, F.struct(F.lit(r.target).alias("rule"), F.lit(r.verdict).alias("verdict"))).otherwise(found)
    return found


def _domain(host: Column) -> tuple[Column, Column]:
    """Registered domain and suffix of a host; a host of one label is both."""
    name = F.regexp_replace(host, r"^.*@|:\d*$", "")
    long = F.substring_index(name, ".", -2).isin(*LONG_SUFFIXES)
    return (F.when(long, F.substring_index(name, ".", -3)).otherwise(F.substring_index(name, ".", -2)),
            F.when(long, F.substring_index(name, ".", -2)).otherwise(F.substring_index(name, ".", -1)))


def _shrunk(children: DataFrame, parents: DataFrame, key: str, parent: str | None) -> DataFrame:
    """``children`` (n judged pages, k of them blocked) with posterior a and b.

    The strength of the priors is fitted by moments over all children of the level: the less their
    shares differ beyond chance, the stronger the parent's share counts.
    """
    p = parents.select(*([F.col(parent).alias("up")] if parent else []), (F.col("a") / (F.col("a") + F.col("b"))).alias("m"))
    df = children.join(p, F.col(parent) == F.col("up") if parent else F.lit(True), "left").drop("up")
    n, m = F.col("n"), F.col("m")
    chance = m * (1 - m)
    fit = df.where("n > 0").agg(
        F.sum(n * chance).alias("within"), F.sum(n * n * chance).alias("between"),
        F.sum((F.col("k") - n * m) ** 2).alias("seen"))
    # Var(k) = n m (1-m) (1 + (n-1) r) with r = 1 / (strength + 1)
    r = F.try_divide(F.col("seen") - F.col("within"), F.col("between") - F.col("within"))
    strength = F.least(F.greatest(F.try_divide(F.lit(1.0), F.greatest(r, F.lit(1e-9))) - 1, F.lit(STRENGTH[0])), F.lit(STRENGTH[1]))
    fit = fit.select(F.coalesce(strength, F.lit(STRENGTH[0])).alias("s"))
    return df.join(fit, F.lit(True)).withColumns({"a": F.col("s") * m + F.col("k"), "b": F.col("s") * (1 - m) + n - F.col("k")}).drop("s", "m")


def host_reputation(outcomes: DataFrame) -> DataFrame:
    """One row per host with ``reputation``: mean share of blocked pages and its lower bound.

    ``outcomes`` has one row per page: host and blocked (true or false; null if nobody judged it).
    Pages are counted per host before anything else, so a host with most of them is one row.
    """
    domain, suffix = _domain(F.col("host"))
    counts = (F.count("blocked").alias("n"), F.count(F.when(F.col("blocked"), 1)).alias("k"))
    hosts = staged(outcomes.groupBy("host").agg(*counts).withColumns({"domain": domain, "suffix": suffix}), "host-outcomes")
    sums = (F.sum("n").alias("n"), F.sum("k").alias("k"))
    every = hosts.agg(*sums).select((F.coalesce("k", F.lit(0)) + 1.0).alias("a"),
                                    (F.coalesce(F.col("n") - F.col("k"), F.lit(0)) + 1.0).alias("b"))
    suffixes = _shrunk(hosts.groupBy("suffix").agg(*sums), every, "suffix", None)
    domains = _shrunk(hosts.groupBy("domain", "suffix").agg(*sums), suffixes, "domain", "suffix")
    judged = _shrunk(hosts, domains.drop("suffix"), "host", "domain")
    a, b = F.col("a"), F.col("b")
    mean = a / (a + b)
    low = F.greatest(mean - BOUND * F.sqrt(mean * (1 - mean) / (a + b + 1)), F.lit(0.0))
    return judged.select("host", F.struct(mean.alias("blocked_share"), low.alias("lower_bound")).alias("reputation"))


def judge_urls(pages: DataFrame, rules: tuple[Rule, ...] = RULES) -> DataFrame:
    """``pages`` with host, path, rule, verdict (allow or block), blocked_share and lower_bound.

    The pages that rules judge are the outcomes from which hosts get their reputation. Every row is
    judged by itself, repeated ones too; a null url has an empty host and path. Columns that have one
    of the new names are replaced.
    """
    host, path = host_and_path(F.col("url"))
    rest = [c for c in pages.columns if c not in ("host", "path", "rule", "verdict", "blocked_share", "lower_bound")]
    df = pages.select(F.struct(*rest).alias("page"), host.alias("host"), path.alias("path"))
    df = df.withColumn("u_rule", _rule_for(F.col("host"), F.col("path"), rules))
    verdict = F.col("u_rule.verdict")
    known = staged(host_reputation(df.select("host", (verdict == "block").alias("blocked"))), "host-reputation")
    df = df.join(known.select(F.col("host").alias("u_host"), "reputation"), F.col("host") == F.col("u_host"), "left")
    own = F.when(F.col("reputation.lower_bound") > MAX_BLOCKED, "block").otherwise("allow")
    return df.select("page.*", "host", "path", "u_rule.rule", F.coalesce(verdict, own).alias("verdict"), "reputation.*")
