"""Allow and block URLs by host and path rules.

A rule ``host + path`` fits its host and all subdomains where the URL's path
starts with the rule's; the longest rule wins.  URLs and rules get canonical
keys, the host's labels in reverse order and then the path, so that a rule
covers one interval of keys.  Rules and URLs are sorted together and swept:
a rule is pushed where its interval opens and popped where it closes, and a
URL takes the rule on top of the stack.  The stack is kept by depth: what is
on top is the last rule opened at the present depth.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from spanscore.llm.common import table

UPPER, LOWER = "ABCDEFGHIJKLMNOPQRSTUVWXYZ", "abcdefghijklmnopqrstuvwxyz"
RULE_SCHEMA = "host string, path string, verdict string"
#: The rules of the page job: (host, path, verdict).
PAGE_RULES = (("org", "/", "allow"), ("example.org", "/es/", "block"), ("example.org", "/en/1", "block"),
              ("com", "/fr/", "allow"), ("com", "/de/", "block"))


def host_of(url: Column) -> Column:
    """What follows the first ``://``, up to ``/``, ``?`` or ``#``; A-Z lower-cased."""
    return F.translate(F.coalesce(F.regexp_extract(url, r"(?s)^.*?://([^/?#]*)", 1), F.lit("")), UPPER, LOWER)


def path_of(url: Column) -> Column:
    """What follows the host, up to ``?`` or ``#``."""
    return F.coalesce(F.regexp_extract(url, r"(?s)^.*?://[^/?#]*([^?#]*)", 1), F.lit(""))


def domains(host: Column, most_labels: int) -> Column:
    """A host and the domains above it, each with its labels reversed, up to ``most_labels`` labels."""
    labels = F.reverse(F.split(host, r"\.", -1))
    return F.transform(F.sequence(F.lit(1), F.least(F.size(labels), F.lit(most_labels))),
                       lambda n: F.array_join(F.slice(labels, F.lit(1), n), "."))


def sweep_events(urls: DataFrame, rules: DataFrame) -> DataFrame:
    """URLs and the edges of the rules' intervals, dealt to tasks by ``domain`` and ``piece``."""
    labels = F.split(F.translate("host", UPPER, LOWER), r"\.", -1)
    rules = (rules.filter("host <> '' and path is not null and verdict is not null")
             .select(F.array_join(F.reverse(labels), ".").alias("domain"), F.size(labels).alias("labels"), F.col("path").alias("prefix"),
                     F.concat(F.translate("host", UPPER, LOWER), "path").alias("rule"), "verdict")
             .groupBy("domain", "labels", "prefix", "rule").agg(F.max("verdict").alias("verdict")))
    most_labels = rules.agg(F.max("labels")).first()[0] or 1
    keyed = (urls.select("host", "path", F.explode(domains(F.col("host"), most_labels)).alias("domain"))
             .join(rules.select("domain").distinct(), "domain", "left_semi"))
    # A domain with a large share of all URLs is swept in several pieces, each with all of its rules.
    counts = keyed.groupBy("domain").count()
    pieces = int(urls.sparkSession.conf.get("spark.sql.shuffle.partitions"))
    counts = counts.select("domain", F.ceil(2 * pieces * F.col("count") / counts.agg(F.sum("count")).scalar()).cast("int").alias("pieces"))
    piece = F.pmod(F.xxhash64("host", "path"), F.col("pieces")).cast("int")
    path = F.encode("path", "UTF-8")
    url_rows = keyed.join(counts, "domain").select(
        "domain", piece.alias("piece"), path.alias("key"), F.lit(1).alias("event"), F.lit(0).alias("step"),
        F.struct("host", "path").alias("url"), F.lit(None).cast("struct<rule:string,verdict:string>").alias("opened"))
    prefix = F.encode("prefix", "UTF-8")
    # No UTF-8 text has the byte 0xFF, so the closing key follows every path with the prefix.
    edges = F.array(F.struct(prefix.alias("key"), F.lit(0).alias("event"), F.lit(1).alias("step")),
                    F.struct(F.concat(prefix, F.unhex(F.lit("FF"))).alias("key"), F.lit(2).alias("event"), F.lit(-1).alias("step")))
    rule_rows = (rules.join(counts, "domain").withColumn("piece", F.explode(F.sequence(F.lit(0), F.col("pieces") - 1)))
                 .select("*", F.explode(edges).alias("edge"))
                 .select("domain", "piece", "edge.*", F.lit(None).cast("struct<host:string,path:string>").alias("url"),
                         F.when(F.col("edge.step") == 1, F.struct("rule", "verdict")).alias("opened")))
    # Dealt anew: both inputs stand by domain alone, which would keep all pieces of one domain in one task.
    return url_rows.unionByName(rule_rows).repartition("domain", "piece")


def matched_rules(urls: DataFrame, rules: DataFrame) -> DataFrame:
    """The winning ``rule`` and ``verdict`` of each distinct ``(host, path)`` that has one."""
    sweep = Window.partitionBy("domain", "piece").orderBy("key", "event").rowsBetween(Window.unboundedPreceding, Window.currentRow)
    level = Window.partitionBy("domain", "piece", "depth").orderBy("key", "event").rowsBetween(Window.unboundedPreceding, Window.currentRow)
    return (sweep_events(urls, rules).withColumn("depth", F.sum("step").over(sweep))
            .withColumn("top", F.last("opened", ignorenulls=True).over(level))
            .filter("event = 1 and depth > 0")
            .groupBy("url").agg(F.max(F.struct(F.length("top.rule").alias("length"), F.length("domain").alias("host_length"), "top")).alias("best"))
            .select("url.*", "best.top.*"))


def judge_urls(pages: DataFrame, rules: DataFrame, url_col: str = "url", default: str = "allow") -> DataFrame:
    """``pages`` with ``host``, ``path``, ``rule`` and ``verdict``.

    ``rules`` has ``host``, ``path`` and ``verdict``; rows without one of them
    are ignored, and of two equal rules the blocking one counts.  Of two rules
    of one length, the one with the longer host wins.  A URL that no rule fits
    has no rule and the verdict ``default``; so has a NULL URL or one without
    ``://``, whose host and path are empty.  Every row of ``pages`` returns
    once; existing columns of these names are replaced.
    """
    judged = pages.withColumns({"host": host_of(F.col(url_col)), "path": path_of(F.col(url_col))}).drop("rule", "verdict")
    found = matched_rules(judged.select("host", "path").filter("host <> ''").distinct(), rules)
    return (judged.join(found, ["host", "path"], "left").withColumn("verdict", F.coalesce("verdict", F.lit(default)))
            .select(*judged.columns, "rule", "verdict"))


def page_verdicts(spark: SparkSession, folder: str) -> DataFrame:
    """Judge the URL of every page by the page rules."""
    rules = spark.createDataFrame(PAGE_RULES, RULE_SCHEMA)
    return judge_urls(table(spark, folder, "pages").select("page_id", "url"), rules).select(
        "page_id", "host", "path", "rule", "verdict")
