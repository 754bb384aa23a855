"""Judging web addresses by rules and, where none fits, by templates of their paths.

The paths of a host form a tree. A segment that few addresses share is a variable
part and becomes a wildcard; the branches left are templates such as ``/en/*``. Rules
and given examples label some addresses, and a template is blocked when almost all of
its labelled addresses are. The fewer of its addresses have labels, the more labels that
takes. A section that a rule covers stays apart from those beside it, so a rule for
``/es/`` says nothing of ``/de/``. Branches whose blocked shares don't differ more than
chance from those beside them are judged together.
"""

from __future__ import annotations

from functools import reduce

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from staffwise.llm.storage import Workspace

#: Host and path start that a rule covers, with its verdict.
RULES = [
    ("com", "/", "allow"),
    ("example.com", "/en/", "block"),
    ("www.example.com", "/en/", "allow"),
    ("net", "/es/", "block"),
    ("net", "/fr/", "block"),
]

#: A segment stays as it is from this share of its branch's addresses on, and this many.
LEAST_SHARE, LEAST_COUNT = 0.02, 5
#: A template's blocked share is taken with so many more labels, half of them blocked, and with so many times
#: more as its share of addresses without labels grows to 1; it must reach this purity.
SMOOTHING, FOR_UNLABELLED, LEAST_PURITY = 4.0, 4.0, 0.8
#: Standard errors within which two branches count as alike.
ALIKE = 2.0


def host_and_path(url: Column) -> tuple[Column, Column]:
    """Host (A-Z lower-cased) and path of an address; both empty without ``://``."""
    parts = r"(?s)^.*?://([^/?#]*)([^?#]*)"
    capitals = "ABCDEFGHIJKLMNOPQRSTUVWXYZ"
    url = F.coalesce(url, F.lit(""))
    return F.translate(F.regexp_extract(url, parts, 1), capitals, capitals.lower()), F.regexp_extract(url, parts, 2)


def matching_rule(host: Column, path: Column, rules: list) -> Column:
    """The longest rule that fits, as a struct of rule and verdict; else null."""
    choice = F.lit(None).cast("struct<rule:string,verdict:string>")
    for domain, start, verdict in sorted(rules, key=lambda rule: len(rule[0] + rule[1])):
        fits = ((host == domain) | host.endswith("." + domain)) & path.startswith(start)
        choice = F.when(fits, F.struct(F.lit(domain + start).alias("rule"), F.lit(verdict).alias("verdict"))).otherwise(choice)
    return choice


def path_templates(paths: DataFrame) -> DataFrame:
    """The template of each distinct ``host`` and ``path``: variable segments become ``*``, level by level.

    ``paths`` has host, path and the counts n, ruled (covered by a rule), labelled and blocked. A
    section, which has paths below it, stays as it is if rules cover it and not others beside it.
    On a branch with too few addresses for a further segment in common, one wildcard stands for the
    whole rest. Each level is written, as the next one reads it twice; paths that have ended leave the tree.
    """
    space = Workspace(paths.sparkSession, "url-templates")
    tree = paths.withColumns({"segments": F.split("path", "/"), "template": F.lit("")})
    branch = ["host", "template"]
    ended, level = [], 0
    while True:
        level += 1
        tree = tree.withColumn("segment", F.get("segments", F.lit(level)))
        sections = tree.filter("segment is not null").groupBy(*branch, "segment").agg(
            F.sum("n").alias("own"), F.sum("ruled").alias("ruled"), F.max(F.size("segments") > level + 1).alias("section"))
        whole = sections.groupBy(*branch).agg(F.sum("own").alias("whole"), F.sum("ruled").alias("whole_ruled"))
        alone = (F.col("whole") < LEAST_COUNT) & F.col("whole_ruled").isin(F.lit(0), F.col("whole"))
        common = (F.col("own") >= LEAST_COUNT) & (F.col("own") >= LEAST_SHARE * F.col("whole"))
        apart = F.col("section") & (F.col("ruled") > 0) & (F.col("whole_ruled") < F.col("whole"))
        # All other segments are variable parts of a branch that goes on.
        named = sections.join(whole, branch).withColumn("alone", alone).filter(F.col("alone") | common | apart).select(*branch, "segment", "alone")
        step = F.when(F.col("segment").isNull(), "").when(~F.col("alone"), F.concat(F.lit("/"), "segment")).otherwise("/*")
        more = (F.size("segments") > level + 1) & ~F.coalesce("alone", F.lit(False))
        tree = space.keep(tree.join(named, [*branch, "segment"], "left").withColumns(
            {"template": F.concat("template", step), "more": more}).drop("segment", "alone"), "level")
        ended.append(tree.filter("not more").drop("segments", "more"))
        tree = tree.filter("more").drop("more")
        if tree.isEmpty():
            return reduce(DataFrame.unionByName, ended)


def template_verdicts(tree: DataFrame) -> DataFrame:
    """Per host and template: smoothed share of its labelled addresses that are blocked, and the verdict."""
    counts = tree.groupBy("host", "template").agg(*[F.sum(name).alias(name) for name in ("n", "labelled", "blocked")])
    branch = F.regexp_replace("template", "/[^/]*$", "")
    beside = counts.groupBy("host", branch.alias("branch")).agg(*[F.sum(name).alias(f"all_{name}") for name in ("n", "labelled", "blocked")])
    own, around = F.try_divide("blocked", "labelled"), F.try_divide("all_blocked", "all_labelled")
    # Without labels of its own a branch is like no other.
    alike = F.abs(own - around) <= ALIKE * F.sqrt(around * (1 - around) / F.col("labelled"))
    merged = counts.withColumn("branch", branch).join(beside, ["host", "branch"])
    labelled, blocked = (F.when(alike, F.col(f"all_{name}")).otherwise(F.col(name)) for name in ("labelled", "blocked"))
    smoothing = SMOOTHING * (1 + FOR_UNLABELLED * (1 - F.col("labelled") / F.col("n")))
    return merged.withColumn("purity", (blocked + smoothing / 2) / (labelled + smoothing)).select(
        "host", "template", "purity", F.when(F.col("purity") >= LEAST_PURITY, "block").otherwise("allow").alias("template_verdict"))


def judge_urls(pages: DataFrame, rules: list | None = None, examples: DataFrame | None = None) -> DataFrame:
    """Allow or block each address of ``pages`` (page_id, url).

    ``examples`` may hold further addresses (url) whose verdict, allow or block, is known.
    Returns page_id, host, path, rule (host and path start of the longest rule that fits, else
    null), verdict, and the template that decides where no rule fits. A null address, or one
    without ``://``, has an empty host and path and is allowed, as is every address whose
    template has no labels. Each row is judged, repeated or not; an empty table gives no rows.
    """
    rules = RULES if rules is None else rules

    def parsed(rows: DataFrame) -> DataFrame:
        host, path = host_and_path(F.col("url"))
        return rows.withColumns({"host": host, "path": path}).withColumn("match", matching_rule(F.col("host"), F.col("path"), rules)).drop("url")

    judged = parsed(pages.select("page_id", "url"))
    known = judged.select("host", "path", "match", F.lit(None).cast("string").alias("known"))
    if examples is not None:
        known = known.unionAll(parsed(examples.select("url", F.col("verdict").alias("known"))).select("host", "path", "match", "known").filter("host <> ''"))
    label = F.coalesce("match.verdict", "known")
    paths = known.groupBy("host", "path").agg(
        F.count("*").alias("n"), F.count("match").alias("ruled"), F.count(label).alias("labelled"), F.count_if(label == "block").alias("blocked"))
    tree = path_templates(paths)
    decided = tree.select("host", "path", "template").join(template_verdicts(tree), ["host", "template"])
    return judged.join(decided, ["host", "path"]).select(
        "page_id", "host", "path", F.col("match.rule").alias("rule"),
        F.coalesce("match.verdict", "template_verdict").alias("verdict"), "template")
