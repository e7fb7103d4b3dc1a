"""URL filters from hand-written rules and a tree of path templates.

Rules decide the urls they fit, the longest one first. What they say also
labels the urls of each site, and a tree of templates carries that over to
urls that no rule fits:

1. Digits in a path become one sign. A segment stays as it is if a good part
   of the site's urls have it at that depth; all others become ``*``.
2. Each template is a leaf in the tree of its site. A branch whose share of
   rejected urls doesn't differ from that of the branch above by more than
   chance is merged with it.
3. The purity of a template is the share of rejected urls in its merged
   branch, smoothed by a few made-up urls that are mostly good. A branch
   without labelled urls is judged by its sibling branches, each of which
   counts like one url. Templates of high purity are rejected.

Sites are hosts without user names, ports and final dots, and segments are
compared in lower case, so that a url that slips past a rule this way meets
the rule's template again.

All of it is built-in column functions. Results for odd rows: a null url, or
one without ``://``, has an empty host and path and is allowed unless that
site's urls are rejected; equal urls get equal verdicts, each in its row;
paths are read whole. Columns named like a new one are replaced, all others
pass through. An empty table gives an empty result.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from ..session import materialize
from ..sources.tables import read_table
from .common import free_name, join_small, with_fields

#: Verdict, host and start of the path of each rule.
RULES = (
    ("allow", "com", "/"),
    ("block", "example.com", "/en/"),
    ("allow", "www.example.com", "/en/"),
    ("block", "net", "/es/"),
    ("block", "net", "/fr/"),
)
JUDGED = ["host", "path", "rule", "template", "purity", "verdict"]


def host_and_path(url: Column) -> tuple[Column, Column]:
    """What follows the first ``://``: the host in lower case (A-Z only), and the path up to ``?`` or ``#``."""
    part = lambda k: F.coalesce(F.regexp_extract(url, "://([^/?#]*)([^?#]*)", k), F.lit(""))
    return F.translate(part(1), "ABCDEFGHIJKLMNOPQRSTUVWXYZ", "abcdefghijklmnopqrstuvwxyz"), part(2)


def matching_rule(host: Column, path: Column, rules: tuple[tuple[str, str, str], ...]) -> tuple[Column, Column]:
    """Name and verdict of the longest rule that fits, or nulls."""
    name, verdict = F.lit(None).cast("string"), F.lit(None).cast("string")
    for says, domain, start in sorted(rules, key=lambda r: len(r[1] + r[2])):
        fits = ((host == domain) | host.endswith(f".{domain}")) & path.startswith(start)
        name, verdict = F.when(fits, domain + start).otherwise(name), F.when(fits, says).otherwise(verdict)
    return name, verdict


def site_of(host: Column) -> Column:
    return F.regexp_replace(host, r"^.*@|:[0-9]*$|\.+(?=(:[0-9]*)?$)", "")


def segments(path: Column) -> Column:
    return F.transform(F.filter(F.split(path, "/"), lambda s: s != ""), lambda s: F.regexp_replace(F.lower(s), "[0-9]+", "0"))


def template(steps: Column, usual: Column) -> Column:
    """``steps`` with ``*`` for those that are not among the ``usual`` ones of their depth."""
    return F.transform(steps, lambda s, i: F.when(
        F.coalesce(F.array_contains(usual, F.struct(i.alias("depth"), s.alias("step"))), F.lit(False)), s).otherwise("*"))


def usual_segments(paths: DataFrame, share: float, least: int) -> DataFrame:
    """For each ``site`` the segments, with their depth, that at least ``share`` of its urls have."""
    sizes = paths.groupBy("site").agg(F.sum("n").alias("urls"))
    steps = paths.select("site", "n", F.posexplode("steps").alias("depth", "step")).groupBy("site", "depth", "step").agg(F.sum("n").alias("n"))
    frequent = steps.join(sizes, "site").where(F.col("n") >= F.greatest(F.lit(least), F.col("urls") * share))
    return frequent.groupBy("site").agg(F.collect_set(F.struct("depth", "step")).alias("usual"))


def branch_purity(leaves: DataFrame, prior: float, strength: float, z: float) -> DataFrame:
    """``purity`` of every ``site`` and ``template`` from the counts ``judged`` and ``rejected`` in its tree.

    A path that ends at an inner node has a branch of its own there, named by
    an empty segment.
    """
    above = leaves.select("*", F.explode(F.transform(
        F.sequence(F.lit(0), F.size("template") + 1), lambda depth: F.slice(F.array_append("template", F.lit("")), 1, depth))).alias("node"))
    nodes = above.groupBy("site", "node").agg(F.sum("judged").alias("judged"), F.sum("rejected").alias("rejected"))
    parents = nodes.where("judged > 0 and size(node) > 0").groupBy("site", F.slice("node", 1, F.size("node") - 1).alias("node")).agg(
        F.count(F.lit(1)).alias("branches"), F.sum(F.col("rejected") / F.col("judged")).alias("rejected_branches"))
    node = F.struct(F.size("node").alias("depth"), "judged", "rejected", F.coalesce("branches", F.lit(0)).alias("branches"),
                    F.coalesce("rejected_branches", F.lit(0.0)).alias("rejected_branches"))
    chains = above.select("site", "template", "node").join(nodes.join(parents, ["site", "node"], "left"), ["site", "node"]).groupBy(
        "site", "template").agg(F.sort_array(F.collect_list(node)).alias("chain"))
    smoothed = lambda rejected, judged: (rejected + strength * prior) / (judged + strength)

    def step(state: Column, at: Column) -> Column:
        rate = state["rejected"] / state["judged"]
        chance = z * F.sqrt(at["judged"] * rate * (1 - rate)) + 0.5
        own = F.abs(at["rejected"] - at["judged"] * rate) > chance
        purity = (F.when(state["judged"] == 0, state["purity"])
                  .when(at["judged"] == 0, smoothed(state["rejected_branches"], state["branches"]))
                  .when(own, smoothed(at["rejected"], at["judged"])).otherwise(state["purity"]))
        return F.struct(purity.alias("purity"), *[at[c].alias(c) for c in ("judged", "rejected", "branches", "rejected_branches")])

    root = F.col("chain")[0]
    start = F.struct(smoothed(root["rejected"], root["judged"]).alias("purity"),
                     *[root[c].alias(c) for c in ("judged", "rejected", "branches", "rejected_branches")])
    purity = F.aggregate(F.slice("chain", 2, F.size("chain")), start, step, lambda s: s["purity"])
    return chains.select("site", "template", purity.alias("purity"))


def fit_templates(urls: DataFrame, share: float = 0.01, least: int = 3, prior: float = 0.1, strength: float = 5.0,
                  z: float = 2.0) -> tuple[DataFrame, DataFrame]:
    """The usual segments of each site, and the purity of each template.

    ``urls`` has ``site``, ``steps`` and ``rejected``, which is null where
    nothing is known. It is summed up by distinct path before anything else.
    """
    paths = materialize(urls.groupBy("site", "steps").agg(
        F.count(F.lit(1)).alias("n"), F.count("rejected").alias("judged"), F.count_if("rejected").alias("rejected")), "url-paths")
    usual = materialize(usual_segments(paths, share, least), "url-segments")
    leaves = join_small(paths, usual, ["site"]).groupBy("site", template(F.col("steps"), F.col("usual")).alias("template")).agg(
        F.sum("judged").alias("judged"), F.sum("rejected").alias("rejected"))
    return usual, materialize(branch_purity(materialize(leaves, "url-templates"), prior, strength, z), "url-purity")


def judge_urls(pages: DataFrame, url: str = "url", rules: tuple[tuple[str, str, str], ...] = RULES, most: float = 0.5) -> DataFrame:
    """``pages`` with ``JUDGED``: the rule that fits each url, its template, and the verdict of either."""
    host, path = host_and_path(F.col(url))
    rule, says = matching_rule(host, path, rules)
    parts = F.struct(host.alias("host"), path.alias("path"), rule.alias("rule"), says.alias("says"), site_of(host).alias("site"),
                     segments(path).alias("steps"))
    known = pages.select(parts.alias("of")).select("of.site", "of.steps", (F.col("of.says") == "block").alias("rejected"))
    usual, purity = fit_templates(known)
    of, site, made, found, leaf = (free_name(pages, name) for name in ("of", "site", "usual", "purity", "template"))
    rows = pages.withColumn(of, parts).withColumn(site, F.col(of)["site"])
    rows = join_small(rows, usual.select(F.col("site").alias(site), F.col("usual").alias(made)), [site])
    rows = rows.withColumn(leaf, template(F.col(of)["steps"], F.col(made)))
    rows = join_small(rows, purity.select(F.col("site").alias(site), F.col("template").alias(leaf), F.col("purity").alias(found)), [site, leaf])
    verdict = F.coalesce(F.col(of)["says"], F.when(F.col(found) >= most, "block").otherwise("allow"))
    judged = F.struct(*[F.col(of)[c].alias(c) for c in ("host", "path", "rule")], F.concat(F.lit("/"), F.array_join(leaf, "/")).alias("template"),
                      F.col(found).alias("purity"), verdict.alias("verdict"))
    done = free_name(rows, "judged")
    return with_fields(rows.select(*[F.col(f"`{c}`") for c in pages.columns], judged.alias(done)), F.col(done), JUDGED).drop(done)


def page_urls(spark: SparkSession, data_dir: str) -> DataFrame:
    """Host, path, rule and verdict of every page's url."""
    return judge_urls(read_table(spark, data_dir, "pages").select("page_id", "url")).select("page_id", *JUDGED)
