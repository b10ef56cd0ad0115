"""URL filtering by rules, and by the link graph where no rule fits.

A rule names a host, with all its subdomains, and the beginning of a path; the
longest fitting rule decides.  Rules also seed the link graph: trust starts at
hosts with allowed pages and follows their links, distrust starts at hosts with
blocked pages and goes back to the hosts that link there (personalised PageRank
along and against the edges).  A host with more distrust than trust is blocked.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from sluice.llm.tables import stored
from sluice.llm.words import ascii_lower
from sluice.tables import read_table

ALLOW, BLOCK = "allow", "block"
RULES = (("com/", ALLOW), ("example.com/en/", BLOCK), ("www.example.com/en/", ALLOW), ("net/es/", BLOCK), ("net/fr/", BLOCK))
#: Share of a score that follows the links; the rest returns to the seeds.
FOLLOWED = 0.85
TOLERANCE, MOST_ROUNDS = 1e-4, 60
#: Distrust a host may have for each unit of trust.
MOST_DISTRUST = 1.0
URL = r"(?s)^.*?://([^/?#]*)([^?#]*)"
LINK = r"""(?i)href\s*=\s*["']?(?:https?:)?//([^/?#"'\s>]+)"""


def host_of(url: Column) -> Column:
    return ascii_lower(F.coalesce(F.regexp_extract(url, URL, 1), F.lit("")))


def path_of(url: Column) -> Column:
    return F.coalesce(F.regexp_extract(url, URL, 2), F.lit(""))


def fitting_rule(host: Column, path: Column, rules: tuple[tuple[str, str], ...]) -> tuple[Column, Column]:
    """The longest rule that fits a page, and its verdict; null without one."""
    rule = verdict = F.lit(None).cast("string")
    for name, decision in sorted(rules, key=lambda r: len(r[0])):
        domain, _, start = name.partition("/")
        fits = ((host == domain) | host.endswith("." + domain)) & path.startswith("/" + start)
        rule, verdict = F.when(fits, name).otherwise(rule), F.when(fits, decision).otherwise(verdict)
    return rule, verdict


def host_scores(pages: DataFrame, links: DataFrame) -> DataFrame:
    """Trust and distrust of hosts, each adding up to one.

    ``pages`` has ``host`` and ``verdict`` (null without a rule), ``links`` has ``a``, ``b`` and ``n`` links.
    """
    kind = F.when(F.col("verdict") == ALLOW, "trust").otherwise("distrust")
    seeds = pages.where("verdict is not null").groupBy("host", kind.alias("kind")).agg(F.count("*").alias("seed"))
    totals = seeds.groupBy("kind").agg(F.sum("seed").alias("total"))
    seeds = stored(seeds.join(totals, "kind").select("host", "kind", (F.col("seed") / F.col("total")).alias("seed")), "seeds")
    ways = links.select(F.col("a").alias("host"), F.col("b").alias("to"), F.lit("trust").alias("kind"), "n").unionByName(
        links.select(F.col("b").alias("host"), F.col("a").alias("to"), F.lit("distrust").alias("kind"), "n"))
    leaving = ways.groupBy("host", "kind").agg(F.sum("n").alias("all"))
    ways = stored(ways.join(leaving, ["host", "kind"]).select("host", "kind", "to", (F.col("n") / F.col("all")).alias("share")), "ways")
    restart = seeds.select("host", "kind", (F.col("seed") * (1 - FOLLOWED)).alias("score"))
    scores, change = restart, 0.0 if ways.isEmpty() else 1.0
    for _ in range(MOST_ROUNDS):
        if change < TOLERANCE:
            break
        passed = scores.join(ways, ["host", "kind"]).select(F.col("to").alias("host"), "kind", F.col("score") * F.col("share") * FOLLOWED)
        new = stored(restart.union(passed).groupBy("host", "kind").agg(F.sum("score").alias("score")), "scores")
        change = (new.withColumn("d", F.col("score")).drop("score").unionByName(scores.select("host", "kind", (-F.col("score")).alias("d")))
                  .groupBy("host", "kind").agg(F.sum("d").alias("d")).agg(F.sum(F.abs("d"))).first()[0] or 0.0)
        scores = new
    # what hosts without links would return to the seeds only scales the scores
    totals = scores.groupBy("kind").agg(F.sum("score").alias("total"))
    part = lambda k: F.coalesce(F.sum(F.when(F.col("kind") == k, F.col("score") / F.col("total"))), F.lit(0.0)).alias(k)
    return scores.join(totals, "kind").groupBy("host").agg(part("trust"), part("distrust"))


def judge_urls(pages: DataFrame, rules: tuple[tuple[str, str], ...] = RULES) -> DataFrame:
    """Allow or block each page (``page_id``, ``url``, ``html``).

    Returns ``page_id``, ``host``, ``path``, the ``rule`` that fits or null,
    ``verdict`` and the host's ``trust`` and ``distrust``.  A null url, or one
    without ``://``, has an empty host and path.  Null html has no links.  A
    host that neither trust nor distrust reaches is allowed.
    """
    host, path = host_of(F.col("url")), path_of(F.col("url"))
    placed = pages.select("page_id", host.alias("host"), path.alias("path"))
    rule, verdict = fitting_rule(F.col("host"), F.col("path"), rules)
    ruled = placed.withColumns({"rule": rule, "verdict": verdict})
    links = (pages.select(host.alias("a"), F.explode(F.regexp_extract_all("html", F.lit(LINK), F.lit(1))).alias("b"))
             .withColumn("b", ascii_lower(F.col("b"))).where("a != b and a != ''").groupBy("a", "b").agg(F.count("*").alias("n")))
    known = ruled.join(host_scores(ruled, links), "host", "left").fillna(0.0, ["trust", "distrust"])
    by_graph = F.when(F.col("distrust") > F.col("trust") * MOST_DISTRUST, BLOCK).otherwise(ALLOW)
    return known.select("page_id", "host", "path", "rule", F.coalesce("verdict", by_graph).alias("verdict"), "trust", "distrust")


def page_verdicts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Allow or block every crawled page."""
    return judge_urls(read_table(spark, data_dir, "pages"))
