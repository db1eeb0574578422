"""URL verdicts from host rules and from a tree of path templates per host.

Explicit rules come first. For all other URLs, each host's paths form a tree: segments that
hold numbers are wildcards at once, and level by level a segment with very many rare values
becomes one, while sibling branches whose URLs were judged alike merge. A template is
rejected if its labelled URLs are mostly bad, with the share smoothed towards even odds, so
a few labels never condemn a template and one without labels is allowed. Everything is
DataFrame expressions over counts per host and path.
"""

from __future__ import annotations

import functools
from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tessera.operators.ordering import checkpointed

UPPER, LOWER = "ABCDEFGHIJKLMNOPQRSTUVWXYZ", "abcdefghijklmnopqrstuvwxyz"
MANY_VALUES = 20         # a segment with more values than this ...
RARE_ROWS = 5            # ... and fewer rows than this for each is a wildcard
LIKENESS = 0.2           # width of the bands of judged shares (as angles) within which siblings merge
EVEN_LABELS = 4          # labels of even odds added to every template
REJECT_FROM = 0.8


def host_of(url: Column) -> Column:
    """What follows the first ``://`` up to ``/``, ``?``, ``#`` or the end, A-Z lower-cased."""
    return F.translate(F.regexp_extract(_rest(url), r"^[^/?#]*", 0), UPPER, LOWER)


def path_of(url: Column) -> Column:
    """What follows the host up to ``?``, ``#`` or the end."""
    return F.regexp_extract(_rest(url), r"^[^/?#]*([^?#]*)", 1)


def _rest(url: Column) -> Column:
    at = F.instr(url, "://")
    return F.when(at > 0, F.substring(url, at + 3, F.length(url))).otherwise("")


def matching_rule(rules: Sequence[tuple[str, str]], host: Column, path: Column) -> tuple[Column, Column]:
    """(rule, its verdict) of the longest rule that fits, or nulls. Rules are few."""
    rule = verdict = F.lit(None).cast("string")
    for what, text in sorted(rules, key=lambda r: len(r[1])):
        name, slash, start = text.partition("/")
        fits = ((host == name) | F.endswith(host, F.lit("." + name))) & F.startswith(path, F.lit(slash + start))
        rule, verdict = F.when(fits, text).otherwise(rule), F.when(fits, what).otherwise(verdict)
    return rule, verdict


def _templates(paths: DataFrame) -> DataFrame:
    """``paths`` (host, path, n, bad, good) with the ``template`` of each path.

    Every pass settles one more segment, down to the deepest. A path that is alone below its
    template has nothing to be merged with and is settled at once, so only branching levels
    cost a pass.
    """
    keys, segments = ["host", "template"], F.split("path", "/")
    tree = checkpointed(paths.withColumns({"template": F.lit(""), "left": F.slice(segments, 2, F.size(segments))}))
    settled = []
    while True:
        settled.append(tree.where("size(left) = 0"))
        tree = tree.where("size(left) > 0").withColumn("segment", F.get("left", F.lit(0)))
        if tree.isEmpty():
            return functools.reduce(DataFrame.union, settled)
        branches = tree.groupBy(*keys, "segment").agg(
            F.count(F.lit(1)).alias("paths"), *[F.sum(c).alias(c) for c in ("n", "bad", "good")])
        for c in ("bad", "good"):
            share = F.asin(F.sqrt((F.col(c) + 0.5) / (F.col("n") + 1)))
            branches = branches.withColumn(c, F.floor(share / LIKENESS))
        branches = checkpointed(branches)
        parents = branches.groupBy(*keys).agg(F.count(F.lit(1)).alias("values"), F.sum("n").alias("rows"))
        merged = branches.groupBy(*keys, "bad", "good").agg(F.min("segment").alias("name"), F.sum("paths").alias("together"))
        wild = (F.col("values") > MANY_VALUES) & (F.col("rows") < RARE_ROWS * F.col("values"))
        named = (branches.join(parents, keys).join(merged, [*keys, "bad", "good"])
                 .select(*keys, "segment", F.when(wild, "*").otherwise(F.col("name")).alias("name"), (~wild & (F.col("together") == 1)).alias("alone")))
        rest = F.slice("left", 2, F.size("left"))
        tree = checkpointed(tree.join(named, [*keys, "segment"]).select(
            *paths.columns, F.concat_ws("/", "template", "name", F.when(F.col("alone"), rest)).alias("template"),
            F.when(~F.col("alone"), rest).otherwise(F.array().cast("array<string>")).alias("left")))


def judge_urls(pages: DataFrame, rules: Sequence[tuple[str, str]], labels: DataFrame | None = None) -> DataFrame:
    """(page_id, host, path, rule, verdict) for every row of ``pages`` (page_id, url).

    ``rules`` are pairs such as ``("block", "example.com/ads/")``: a rule fits its host and
    all subdomains where the path starts with the rule's, and the longest wins. Templates
    learn from ``labels`` (page_id, bad: 0 or 1) and from the verdicts of the rules. A URL
    that is null or has no ``://`` has an empty host and path. Repeated rows are judged
    alike; other columns are ignored.
    """
    split = pages.select("page_id", host_of(F.col("url")).alias("host"), path_of(F.col("url")).alias("path"))
    split = split.withColumns({"host": F.coalesce("host", F.lit("")), "path": F.coalesce("path", F.lit(""))})
    rule, ruled = matching_rule(rules, F.col("host"), F.col("path"))
    judged = split.withColumns({"rule": rule, "ruled": ruled, "shape": F.regexp_replace("path", r"/[^/]*[0-9][^/]*", "/*")})
    known = judged.withColumn("label", F.when(F.col("ruled") == "block", 1).when(F.col("ruled") == "allow", 0))
    if labels is not None:
        given = labels.where("page_id is not null").groupBy("page_id").agg(F.max("bad").alias("given"))
        known = known.join(given, "page_id", "left").withColumn("label", F.coalesce("label", "given"))
    paths = known.groupBy("host", F.col("shape").alias("path")).agg(
        F.count(F.lit(1)).alias("n"), F.count_if(F.col("label") == 1).alias("bad"), F.count_if(F.col("label") == 0).alias("good"))
    tree = checkpointed(_templates(paths).select("host", "path", "template", "bad", "good"))
    bad, good = F.sum("bad"), F.sum("good")
    rejected = tree.groupBy("host", "template").agg(
        ((bad + EVEN_LABELS / 2) / (bad + good + EVEN_LABELS)).alias("purity")).where(F.col("purity") >= REJECT_FROM)
    shapes = tree.join(rejected, ["host", "template"], "left_semi").select("host", F.col("path").alias("shape"), F.lit("block").alias("learnt"))
    return judged.join(shapes, ["host", "shape"], "left").select(
        "page_id", "host", "path", "rule", F.coalesce("ruled", "learnt", F.lit("allow")).alias("verdict"))
