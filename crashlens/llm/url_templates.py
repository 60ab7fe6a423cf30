"""URL filter: explicit rules first, then a tree of path templates per host.

A rule names a host and the start of a path; it fits that host and its
subdomains, and the longest fitting rule decides. What the rules decide also
serves as labels for the URLs that no rule fits:

1. Paths are followed segment by segment from their host. A segment that only
   one or two different URLs at its place share, such as an article number,
   becomes the wildcard ``*``; the others keep their name, however many there
   are. This gives each host a tree of templates.
2. Branches of one parent whose share of blocked URLs does not differ from the
   parent's by more than chance are merged with each other.
3. A template is rejected when its smoothed share of blocked URLs is high.
   Without labels that share is one half, so unknown templates are allowed.
   Labels count only where rules decide most of a template's URLs: a few
   blocked ones say little about the many that no rule fits.

Everything is counted per key with DataFrame functions, so a host with a third
of all URLs is counted in every task first.

Defined results: a NULL URL or one without ``://`` has an empty host and path
and is allowed; a URL without a path has the template of its host's root; a
repeated row is judged again; an empty table gives an empty result.
"""

from __future__ import annotations

from string import ascii_lowercase, ascii_uppercase

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from crashlens.llm.shared import stored, table

LEVELS_AT_ONCE = 4  # of the tree; then the templates so far are written
LEAST_URLS = 3  # different URLs that a segment needs to keep its name
SIMILAR_Z = 1.96  # standard errors within which branches count as similar
REJECT_PURITY = 0.9

PUBLIC_RULES = [("com/", "allow"), ("example.com/en/", "block"), ("www.example.com/en/", "allow"),
                ("net/es/", "block"), ("net/fr/", "block")]


def url_host(url: Column) -> Column:
    host = F.regexp_extract(url, "(?s)^.*?://([^/?#]*)", 1)
    return F.coalesce(F.translate(host, ascii_uppercase, ascii_lowercase), F.lit(""))


def url_path(url: Column) -> Column:
    return F.coalesce(F.regexp_extract(url, "(?s)^.*?://[^/?#]*([^?#]*)", 1), F.lit(""))


def longest_rule(rules: list[tuple[str, str]]) -> Column:
    """The longest rule that fits the columns host and path: ``length``, ``rule`` and ``verdict``; NULL if none does."""
    known = F.array(*(F.struct(F.lit(len(rule)).alias("length"), F.lit(rule).alias("rule"), F.lit(verdict).alias("verdict"))
                      for rule, verdict in rules))

    def fits(r: Column) -> Column:
        host = F.substring_index(r["rule"], "/", 1)
        path = F.substr(r["rule"], F.length(host) + 1)
        own = F.col("host")
        return ((own == host) | F.endswith(own, F.concat(F.lit("."), host))) & F.startswith(F.col("path"), path)

    return F.array_max(F.filter(known, fits))


def tree_depth(paths: DataFrame) -> int:
    """The deepest segment that ``LEAST_URLS`` URLs of one host reach; below it none can keep its name."""
    sizes = paths.groupBy("host", F.size("segments").alias("depth")).agg(F.sum("urls").alias("urls"))
    reached = F.sum("urls").over(Window.partitionBy("host").orderBy(F.desc("depth")))
    return sizes.withColumn("reached", reached).where(F.col("reached") >= LEAST_URLS).agg(F.max("depth")).first()[0] or 0


def path_templates(paths: DataFrame) -> DataFrame:
    """``paths`` (host, path, urls, ...) with ``parent`` and ``template``, the path with wildcards."""
    segments = F.filter(F.split("path", "/"), lambda s: s != "")
    found = stored(paths.withColumn("segments", segments).withColumn("parent", F.lit("")).withColumn("template", F.lit("/")), "url_paths")
    depth = tree_depth(found)
    for level in range(depth):
        found = found.withColumn("segment", F.get("segments", F.lit(level)))
        named = found.where("segment IS NOT NULL").groupBy("host", "template", "segment").agg(F.sum("urls").alias("own"))
        named = named.where(F.col("own") >= LEAST_URLS).select("host", "template", "segment", F.col("segment").alias("name"))
        name = F.when(F.col("segment").isNotNull(), F.concat("template", F.coalesce("name", F.lit("*")), F.lit("/")))
        found = (found.join(named, ["host", "template", "segment"], "left")
                 .withColumn("parent", F.when(name.isNull(), F.col("parent")).otherwise(F.col("template")))
                 .withColumn("template", F.coalesce(name, "template")).drop("name", "segment"))
        if (level + 1) % LEVELS_AT_ONCE == 0:
            found = stored(found, "url_levels")
    deeper = F.size("segments") > depth
    return (found.withColumn("parent", F.when(deeper, F.col("template")).otherwise(F.col("parent")))
            .withColumn("template", F.when(deeper, F.concat("template", F.lit("**"))).otherwise(F.col("template"))).drop("segments"))


def template_purity(paths: DataFrame) -> DataFrame:
    """Smoothed share of blocked URLs per host and template, similar branches of a parent taken together.

    ``paths`` has host, parent, template and the counts ``urls``, ``blocked`` and ``labelled``.
    """
    sums = [F.sum("blocked").alias("blocked"), F.sum("labelled").alias("labelled")]
    mostly_labelled = F.sum("labelled") * 2 > F.sum("urls")
    branches = paths.groupBy("host", "parent", "template").agg(
        *(F.when(mostly_labelled, F.sum(c)).otherwise(0).alias(c) for c in ("blocked", "labelled")))
    parents = branches.groupBy("host", "parent").agg(F.try_divide(F.sum("blocked"), F.sum("labelled")).alias("share"))
    error = F.sqrt(F.try_divide(F.col("share") * (1 - F.col("share")), F.col("labelled")))
    similar = F.abs(F.try_divide("blocked", "labelled") - F.col("share")) <= SIMILAR_Z * error  # NULL without labels
    merged = branches.join(parents, ["host", "parent"]).withColumn(
        "branch", F.when(similar, F.lit("")).otherwise(F.col("template"))).drop("share")
    pooled = merged.groupBy("host", "parent", "branch").agg(*sums)
    purity = (F.col("blocked") + 1) / (F.col("labelled") + 2)
    return (merged.drop("blocked", "labelled").join(pooled, ["host", "parent", "branch"])
            .select("host", "parent", "template", purity.alias("purity")))


def judge_urls(pages: DataFrame, rules: list[tuple[str, str]], id_col: str = "page_id", url_col: str = "url") -> DataFrame:
    """One row per page: id, ``host``, ``path``, ``rule``, ``verdict``, ``template`` and the template's ``purity``."""
    urls = (pages.select(F.col(id_col).alias("id"), url_host(F.col(url_col)).alias("host"), url_path(F.col(url_col)).alias("path"),
                         F.xxhash64(url_col).alias("url")).withColumn("found", longest_rule(rules)))
    different = urls.select("host", "path", "url", (F.col("found.verdict") == "block").alias("blocked"),
                            F.col("found").isNotNull().alias("labelled")).distinct()
    paths = different.groupBy("host", "path").agg(F.count(F.lit(1)).alias("urls"), F.count_if("blocked").alias("blocked"),
                                                  F.count_if("labelled").alias("labelled"))
    paths = stored(path_templates(paths), "url_templates")
    judged = paths.join(template_purity(paths), ["host", "parent", "template"]).select("host", "path", "template", "purity")
    method = F.when(F.col("purity") >= REJECT_PURITY, F.lit("block")).otherwise(F.lit("allow"))
    return (urls.join(judged, ["host", "path"])
            .select(F.col("id").alias(id_col), "host", "path", F.col("found.rule").alias("rule"),
                    F.coalesce("found.verdict", method).alias("verdict"), "template", "purity"))


def run_url_filter(spark: SparkSession, folder: str) -> DataFrame:
    """Every page's URL judged by the public rules and, where none fits, by its path template."""
    return judge_urls(table(spark, folder, "pages"), PUBLIC_RULES)
