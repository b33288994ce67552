"""Allow or block pages by their urls.

Listed rules decide where one fits.  For all other urls the rules' verdicts
are generalised: each host's paths form a tree of templates in which variable
segments are wildcards, branches with similar verdicts are merged, and a url is
blocked by the smoothed share of blocked pages among the labelled ones of its
template.
"""

from __future__ import annotations

import string
from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

VARIABLE_SHARE = 0.5  # a path position is variable if over this share of its segments differ
VARIABLE_PAGES = 10  # ... on a host with at least this many pages
SMOOTHING = 4.0  # pages that a parent branch's share counts for in a child's
SIMILAR = 1.0  # standard errors within which branches are merged
SHARE_STEPS = 64  # branches of one parent are compared in this many steps of their share
BLOCK_SHARE = 0.5

Rule = tuple[str, str, str]  # host, path, verdict


def _part(url: Column, group: int) -> Column:
    return F.coalesce(F.regexp_extract(url, r"(?s)^.*?://([^/?#]*)([^?#]*)", group), F.lit(""))


def split_url(url: Column) -> tuple[Column, Column]:
    """Host in lower case, and path; both empty without ``://`` or for NULL."""
    return F.translate(_part(url, 1), string.ascii_uppercase, string.ascii_lowercase), _part(url, 2)


def fitting_rule(host: Column, path: Column, rules: Sequence[Rule]) -> Column:
    """The longest rule whose host is this host or a parent domain and whose
    path begins this path, as a struct (rule, verdict); NULL if none fits."""
    longest_first = sorted(rules, key=lambda r: -len(r[0] + r[1]))
    return F.coalesce(
        *[
            F.when(
                ((host == h) | host.endswith(f".{h}")) & path.startswith(p),
                F.struct(F.lit(h + p).alias("rule"), F.lit(v).alias("verdict")),
            )
            for h, p, v in longest_first
        ],
        F.lit(None),
    )


def _branches(host: Column, template: Column) -> Column:
    """A key for the host and for each further segment of the template."""
    keys = F.aggregate(
        template, F.array(F.xxhash64(host)), lambda keys, part: F.concat(keys, F.array(F.xxhash64(F.element_at(keys, -1), part)))
    )
    return F.array_distinct(keys)


def _merge_similar(nodes: DataFrame) -> DataFrame:
    """Nodes with the counts of all similar branches of their parent.

    Branches whose shares of blocked pages fall into the same step are merged,
    then neighbouring steps that do not differ significantly.  A parent has few
    steps, however many branches it has.
    """
    nodes = nodes.withColumn("step", F.expr(f"blocked * {SHARE_STEPS} div judged"))
    steps = nodes.groupBy("parent", "step").agg(F.sum("judged").alias("judged"), F.sum("blocked").alias("blocked"))
    by_share = Window.partitionBy("parent").orderBy("step")
    judged, blocked = F.lag("judged").over(by_share), F.lag("blocked").over(by_share)
    pooled = (F.col("blocked") + blocked) / (F.col("judged") + judged)
    error = F.sqrt(pooled * (1 - pooled) * (1 / F.col("judged") + 1 / judged))
    differs = F.col("blocked") / F.col("judged") - blocked / judged > SIMILAR * error
    similar = Window.partitionBy("parent", "kind")
    merged = (
        steps.withColumn("differs", F.coalesce(differs.cast("int"), F.lit(0)))
        .withColumn("kind", F.sum("differs").over(by_share))
        .select("parent", "step", F.sum("judged").over(similar).alias("judged"), F.sum("blocked").over(similar).alias("blocked"))
    )
    return nodes.select("branch", "parent", "step").join(merged, ["parent", "step"]).select("branch", "judged", "blocked")


def judge_urls(pages: DataFrame, rules: Sequence[Rule]) -> DataFrame:
    """A verdict for every page.

    Where no rule fits, ``block`` if the page's template has pages that a rule
    fits and a smoothed share of blocked ones of at least one half; a template
    without such pages is allowed.  The share starts from that of all pages with
    a rule; along the branch each template, merged with similar ones of the same
    parent, either keeps its parent's share, if they do not differ significantly,
    or corrects it by its own pages.  NULL urls have an empty host and path and are judged alike; an
    empty table gives no rows.  Columns: page_id, host, path, rule, verdict.
    """
    host, path = split_url(F.col("url").cast("string"))
    urls = pages.select("page_id", "url").select("page_id", host.alias("host"), path.alias("path"))
    urls = urls.withColumn("fit", fitting_rule(F.col("host"), F.col("path"), rules)).withColumn(
        "segments", F.transform(F.filter(F.split("path", "/"), lambda s: s != ""), lambda s: F.when(s.rlike("[0-9]"), "*").otherwise(s))
    )
    counted = urls.groupBy("host", "segments").agg(
        F.count("*").alias("pages"), F.count("fit").alias("judged"), F.count_if(F.col("fit.verdict") == "block").alias("blocked")
    )

    spread = (
        counted.select("host", "pages", F.posexplode("segments").alias("depth", "segment"))
        .groupBy("host", "depth", "segment").agg(F.sum("pages").alias("pages"))
        .groupBy("host", "depth").agg(F.count("*").alias("different"), F.sum("pages").alias("pages"))
        .filter((F.col("pages") >= VARIABLE_PAGES) & (F.col("different") > VARIABLE_SHARE * F.col("pages")))
        .groupBy("host").agg(F.collect_set("depth").alias("variable"))
    )
    wildcard = lambda segment, depth: F.when(F.array_contains("variable", depth), "*").otherwise(segment)
    templates = counted.join(spread, "host", "left").withColumn(
        "branches", _branches(F.col("host"), F.when(F.col("variable").isNull(), F.col("segments")).otherwise(F.transform("segments", wildcard)))
    )
    # A host's own branch has no parent; its key's complement keeps it apart from other branches.
    parent = lambda b, i: F.coalesce(F.get("branches", i - 1), F.bitwise_not(b))
    parents = F.transform("branches", lambda b, i: F.struct(b.alias("branch"), parent(b, i).alias("parent")))
    nodes = _merge_similar(
        templates.filter("judged > 0").select(F.inline(parents), "judged", "blocked")
        .groupBy("branch", "parent").agg(F.sum("judged").alias("judged"), F.sum("blocked").alias("blocked"))
    )
    overall = counted.agg(F.sum("blocked") / F.greatest(F.sum("judged"), F.lit(1))).first()[0] or 0.0

    def correct(share: Column, node: Column) -> Column:
        own = node["blocked"] / node["judged"]
        error = F.sqrt(F.greatest(share * (1 - share), F.lit(1e-6)) / node["judged"])
        return F.when(F.abs(own - share) <= SIMILAR * error, share).otherwise(
            (node["blocked"] + SMOOTHING * share) / (node["judged"] + SMOOTHING)
        )

    shares = (
        templates.select("host", "segments", F.size("branches").alias("depths"), F.posexplode("branches").alias("depth", "branch"))
        .join(nodes, "branch")
        .groupBy("host", "segments", "depths")
        .agg(F.array_sort(F.collect_list(F.struct("depth", "judged", "blocked"))).alias("nodes"))
        .select(
            "host", "segments", F.aggregate("nodes", F.lit(float(overall)), correct).alias("share"),
            (F.size("nodes") == F.col("depths")).alias("labelled"),
        )
    )
    method = F.when(F.col("labelled") & (F.col("share") >= BLOCK_SHARE), "block").otherwise("allow")
    # Hosts without a page that a rule fits have only the share of all pages.
    judged = urls.join(shares, ["host", "segments"], "left").withColumn("share", F.coalesce("share", F.lit(float(overall))))
    return judged.select(
        "page_id", "host", "path", F.col("fit.rule").alias("rule"), F.coalesce("fit.verdict", method).alias("verdict"), "share"
    )
