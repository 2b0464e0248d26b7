"""URL filtering by host and path rules.

A rule names a host, with all its subdomains, and the start of a path. Every URL is expanded into
the expressions that could be a rule's: each suffix of its host in labels, with each start of its
path as long as some rule's. A join on a short hash prefix finds the few rules in question and the
full digest confirms them; of the rules that fit, the longest decides.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from tripmarts.llm.strata import without
from tripmarts.sources.tables import read_table

RULES = (("allow", "org", "/"), ("block", "example.org", "/es/"), ("block", "example.org", "/en/1"),
         ("allow", "com", "/fr/"), ("block", "com", "/de/"))
"""Verdict, host and start of the path."""

PREFIX = 8
"""Hexadecimal digits of a digest that are joined on."""

BROADCAST_RULES = 200_000
"""Most rules that are sent to every task; longer lists are joined by a shuffle."""


def url_host(url: Column) -> Column:
    """From the first :// up to a slash, question mark, hash or the end; A-Z in lower case."""
    host = F.regexp_extract(url, r"(?s)^.*?://([^/?#]*)", 1)
    return F.coalesce(F.translate(host, "ABCDEFGHIJKLMNOPQRSTUVWXYZ", "abcdefghijklmnopqrstuvwxyz"), F.lit(""))


def url_path(url: Column) -> Column:
    return F.coalesce(F.regexp_extract(url, r"(?s)^.*?://[^/?#]*([^?#]*)", 1), F.lit(""))


def _suffixes(host: Column) -> Column:
    labels = F.split(host, r"\.")
    return F.transform(F.sequence(F.lit(1), F.size(labels)),
                       lambda i: F.array_join(F.slice(labels, i, F.size(labels)), "."))


def judged(pages: DataFrame, rules: DataFrame, default: str = "allow") -> DataFrame:
    """Adds host, path, rule (host and path of the deciding rule, or NULL) and verdict to every page.

    `rules` has verdict, host and path. The rule with the longest host decides, then the longest
    path; a blocking rule wins over an allowing one for the same expression. `default` holds for
    pages without a rule, those without a URL among them. Input columns with the names of the
    results are replaced; all rows stay.
    """
    rules = (rules.where("host is not null and path is not null")
             .select(F.lower("verdict").alias("verdict"), F.lower("host").alias("rule_host"), F.col("path").alias("rule_path"))
             .groupBy("rule_host", "rule_path").agg(F.max("verdict").alias("verdict"))
             .withColumn("digest", F.sha2(F.concat("rule_host", "rule_path"), 256))
             .withColumn("prefix", F.substring("digest", 1, PREFIX)))
    shape = rules.agg(F.count("*").alias("n"), F.collect_set(F.length("rule_path")).alias("lengths")).first()
    lengths = F.array(*[F.lit(n) for n in sorted(shape["lengths"])]).cast("array<int>")
    kept = without(pages, ("host", "path", "rule", "verdict"))
    pages = pages.select(F.struct("*").alias("_row"), url_host(F.col("url")).alias("host"), url_path(F.col("url")).alias("path"))
    # Many pages share an address; each is judged once.
    starts = F.filter(lengths, lambda n: n <= F.length("path"))
    expressions = (pages.select("host", "path").distinct()
                   .withColumn("rule_host", F.explode(_suffixes(F.col("host"))))
                   .withColumn("start", F.explode(starts))
                   .withColumn("candidate", F.sha2(F.concat("rule_host", F.expr("left(path, start)")), 256))
                   .select("host", "path", "candidate", F.substring("candidate", 1, PREFIX).alias("prefix")))
    side = F.broadcast(rules) if shape["n"] <= BROADCAST_RULES else rules
    rank = F.struct(F.length("rule_host").alias("a"), F.length("rule_path").alias("b"),
                    F.concat("rule_host", "rule_path").alias("rule"), F.col("verdict").alias("verdict"))
    decided = (expressions.join(side, "prefix").where(F.col("candidate") == F.col("digest"))
               .groupBy("host", "path").agg(F.max(rank).alias("best")))
    return pages.join(decided, ["host", "path"], "left").select(
        *[F.col("_row")[c].alias(c) for c in kept], "host", "path", F.col("best.rule").alias("rule"), F.coalesce("best.verdict", F.lit(default)).alias("verdict"))


def page_verdicts(spark: SparkSession, source_dir: str) -> DataFrame:
    """Host, path, deciding rule and verdict of every page, under RULES."""
    rules = spark.createDataFrame(list(RULES), "verdict string, host string, path string")
    pages = read_table(spark, source_dir, "pages").select("page_id", "url")
    return judged(pages, rules).select("page_id", "host", "path", "rule", "verdict")
