"""URL filter: path rules first, propagated host trust for what no rule covers.

Hosts form a graph: pages link to other hosts, and a host belongs to its
parent domain.  Trust starts at hosts with allowed pages and follows the links
(personalised PageRank); distrust starts at hosts with blocked pages and runs
against them, since linking to a bad host speaks against the linker.  A host
whose distrust outweighs its trust has its uncovered pages blocked.
"""

from __future__ import annotations

from typing import NamedTuple

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from tidings.llm.common import saved
from tidings.sources.tables import read_table


class Rule(NamedTuple):
    host: str
    path: str
    verdict: str


RULES = (
    Rule("org", "/", "allow"),
    Rule("example.org", "/es/", "block"),
    Rule("example.org", "/en/1", "block"),
    Rule("com", "/fr/", "allow"),
    Rule("com", "/de/", "block"),
)

ADDRESS = r"(?s)^.*?://([^/?#]*)([^?#]*)"
#: Host of every absolute or scheme-less link target.
LINKED_HOST = r"""(?i)href\s*=\s*["']?(?:[a-z][a-z0-9+.-]*:)?//([^/?#"'\s>]+)"""


def host_name(host: Column) -> Column:
    return F.translate(host, "ABCDEFGHIJKLMNOPQRSTUVWXYZ", "abcdefghijklmnopqrstuvwxyz")


def with_address(pages: DataFrame) -> DataFrame:
    """``page_id``, ``host`` and ``path``; both empty where the url has no ``://``."""
    url = F.coalesce("url", F.lit(""))
    return pages.select("page_id", host_name(F.regexp_extract(url, ADDRESS, 1)).alias("host"),
                        F.regexp_extract(url, ADDRESS, 2).alias("path"))


def matching_rule(rules: tuple[Rule, ...]) -> Column:
    """The longest rule that fits ``host`` and ``path``, as a struct; null if none fits.

    The rules become one expression, so this suits a curated list.
    """
    found = F.lit(None).cast("struct<rule:string,verdict:string>")
    for rule in sorted(rules, key=lambda r: (len(r.host + r.path), r)):
        fits = (((F.col("host") == rule.host) | F.col("host").endswith("." + rule.host))
                & F.col("path").startswith(rule.path))
        found = F.when(fits, F.struct(F.lit(rule.host + rule.path).alias("rule"),
                                      F.lit(rule.verdict).alias("verdict"))).otherwise(found)
    return found


def host_links(pages: DataFrame) -> DataFrame:
    """Distinct edges between hosts: hyperlinks, and both ways between a host and its parent domain."""
    source = host_name(F.regexp_extract(F.coalesce("url", F.lit("")), ADDRESS, 1))
    targets = F.array_distinct(F.regexp_extract_all(F.coalesce("html", F.lit("")), F.lit(LINKED_HOST), F.lit(1)))
    links = pages.select(source.alias("src"), F.explode(targets).alias("dst")).select("src", host_name(F.col("dst")).alias("dst"))
    parent = F.regexp_extract("src", r"^[^.]+\.([^.]+\..+)$", 1)
    family = (pages.select(source.alias("src")).distinct().withColumn("dst", parent).where("dst <> ''"))
    return (links.unionByName(family).unionByName(family.select(F.col("dst").alias("src"), F.col("src").alias("dst")))
            .where("src <> '' and dst <> '' and src <> dst").distinct())


def propagate(edges: DataFrame, seeds: DataFrame, rounds: int = 10, damping: float = 0.85) -> DataFrame:
    """Personalised PageRank of trust and, on reversed edges, of distrust.

    ``seeds`` holds ``kind`` (trust or distrust), ``host`` and ``mass``; each
    kind's masses add up to one.  Both kinds run in the same joins.
    """
    both = edges.select(F.lit("trust").alias("kind"), "src", "dst").unionByName(
        edges.select(F.lit("distrust").alias("kind"), F.col("dst").alias("src"), F.col("src").alias("dst")))
    degree = both.groupBy("kind", "src").agg(F.count("*").alias("degree"))
    steps = saved(both.join(degree, ["kind", "src"]), "host-edges")
    start = seeds.select("kind", "host", (F.col("mass") * (1 - damping)).alias("score"))
    scores = seeds.select("kind", "host", F.col("mass").alias("score"))
    for _ in range(rounds):
        moved = (steps.join(scores.withColumnRenamed("host", "src"), ["kind", "src"])
                 .select("kind", F.col("dst").alias("host"), (damping * F.col("score") / F.col("degree")).alias("score")))
        scores = saved(start.unionByName(moved).groupBy("kind", "host").agg(F.sum("score").alias("score")),
                       "host-scores")
    return scores


def judge_pages(pages: DataFrame, rules: tuple[Rule, ...] = RULES, tolerance: float = 1.0) -> DataFrame:
    """``page_id``, ``host``, ``path``, ``rule`` and ``verdict`` of every page.

    Pages that no rule fits follow their host: it is blocked when its distrust
    exceeds ``tolerance`` times its trust; a host without evidence is allowed,
    and so is a null or malformed url.  Repeated rows are judged alike; other
    columns than ``page_id``, ``url`` and ``html`` are not read.
    """
    judged = saved(with_address(pages).withColumn("found", matching_rule(rules))
                   .select("page_id", "host", "path", "found.rule", F.col("found.verdict").alias("ruled")), "judged-pages")
    seeds = (judged.where("ruled is not null")
             .groupBy(F.when(F.col("ruled") == "allow", "trust").otherwise("distrust").alias("kind"), "host")
             .agg(F.count("*").cast("double").alias("mass")))
    totals = seeds.groupBy("kind").agg(F.sum("mass").alias("total"))
    seeds = saved(seeds.join(F.broadcast(totals), "kind").select("kind", "host", (F.col("mass") / F.col("total")).alias("mass")), "host-seeds")
    of_kind = lambda kind: F.coalesce(F.sum(F.when(F.col("kind") == kind, F.col("score"))), F.lit(0.0))
    hosts = (propagate(saved(host_links(pages), "host-links"), seeds).groupBy(F.col("host").alias("h"))
             .agg(of_kind("trust").alias("trust"), of_kind("distrust").alias("distrust")))
    method = F.when(F.col("distrust") > tolerance * F.col("trust"), "block").otherwise("allow")
    return (judged.join(hosts, F.col("host") == F.col("h"), "left")
            .select("page_id", "host", "path", "rule", F.coalesce("ruled", method).alias("verdict"), "trust", "distrust"))


def page_verdicts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Verdict on every landed page under the built-in rules."""
    return judge_pages(read_table(spark, data_dir, "pages"))
