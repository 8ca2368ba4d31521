"""Block or allow page addresses by rules and, where no rule fits, by path templates.

Each host gets a tree of path templates: a segment that recurs at its depth stays as it
is, one that varies becomes ``*``. Addresses that a rule decides are the labelled ones. The
segments that the rule names stay as they are, so its labels don't speak for others. A
template is rejected when the smoothed share of blocked addresses among its labelled ones
is high; templates of equal shape whose shares don't differ significantly pool their
labels. A template without labelled addresses takes its evidence from the rules on paths that
look alike on its host: several must agree to reject it, and without any it is allowed.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from changerisk.sources.tables import read_table

# Host and path start of each rule, with its verdict. A rule holds for subdomains too.
RULES = (
    ("net/", "block"),
    ("example.net/en/", "allow"),
    ("example.com/de/", "block"),
    ("org/fr/", "allow"),
)
SALTS = 32
_UPPER, _LOWER = "ABCDEFGHIJKLMNOPQRSTUVWXYZ", "abcdefghijklmnopqrstuvwxyz"


def url_parts(url: Column) -> tuple[Column, Column]:
    """Host (A-Z in lower case) and path; both empty for null or without ``://``."""
    pattern = r"://([^/?#]*)([^?#]*)"
    host = F.translate(F.regexp_extract(url, pattern, 1), _UPPER, _LOWER)
    return F.coalesce(host, F.lit("")), F.coalesce(F.regexp_extract(url, pattern, 2), F.lit(""))


def rule_for(host: Column, path: Column, rules=RULES) -> Column:
    """The longest fitting rule as a struct of ``rule`` and ``verdict``, or null."""
    fits = []
    for rule, verdict in sorted(rules, key=lambda r: -len(r[0])):
        domain, slash, start = rule.partition("/")
        same_site = (host == domain) | host.endswith("." + domain)
        found = F.struct(F.lit(rule).alias("rule"), F.lit(verdict).alias("verdict"))
        fits.append(F.when(same_site & path.startswith(slash + start), found))
    return F.coalesce(*fits)


def path_templates(urls: DataFrame, support: int = 5, share: float = 0.05) -> DataFrame:
    """Add ``template`` to rows with ``host`` and ``path``.

    A segment stays literal if at least ``support`` addresses and a share of ``share`` of
    the host's addresses have it at that depth. So a host keeps at most ``1 / share``
    literals per depth, whatever its size. So do the segments that a row's rule names, at
    any count, if there is a column ``rule``.
    """
    segments = urls.select("host", F.posexplode(F.split("path", "/")).alias("depth", "segment"))
    counts = segments.groupBy("host", "depth", "segment").agg(F.count(F.lit(1)).alias("n"))
    depths = counts.groupBy("host", "depth").agg(F.sum("n").alias("at_depth"))
    kept = counts.join(depths, ["host", "depth"]).where(
        (F.col("n") >= support) & (F.col("n") >= share * F.col("at_depth"))
    )
    literals = kept.groupBy("host").agg(
        F.collect_set(F.concat_ws("/", "depth", "segment")).alias("_literals")
    )
    # one host may have most addresses: its few literals are copied to several join keys
    copies = literals.withColumn("_salt", F.explode(F.sequence(F.lit(0), F.lit(SALTS - 1))))
    salted = urls.withColumn("_salt", F.pmod(F.hash("path"), F.lit(SALTS)))
    joined = salted.join(copies, ["host", "_salt"], "left").drop("_salt")

    # a rule's path starts at the root, and its last segment may be the start of one
    parts = F.filter(F.split(F.regexp_extract("rule", "/.*", 0), "/"), lambda part: part != "")
    named = F.coalesce(F.size(parts), F.lit(0)) if "rule" in urls.columns else F.lit(0)

    def generalise(segment, depth):
        name = F.concat_ws("/", depth, segment)
        literal = (segment == "") | (depth <= named) | F.coalesce(F.array_contains("_literals", name), F.lit(False))
        return F.when(literal, segment).otherwise("*")

    template = F.array_join(F.transform(F.split("path", "/"), generalise), "/")
    return joined.withColumn("template", template).drop("_literals")


def path_form(path: Column) -> Column:
    """A path's depth and kinds of segments: letters as ``a``, digits as ``9``, mixed ones as ``w``."""
    kinds = F.regexp_replace(F.regexp_replace(path, r"\p{L}+", "a"), r"[0-9]+", "9")
    return F.regexp_replace(kinds, "(?:a9|9a)[a9]*", "w")


def template_purity(
    templated: DataFrame, prior: float = 0.2, weight: float = 2.0, z: float = 1.96
) -> DataFrame:
    """Per host and template, the smoothed share of blocked among labelled addresses.

    ``blocked`` is 1, 0 or null (not labelled). Templates of one host and shape (equal but
    for their literals) are compared with the others of that shape by a test of two
    proportions, and pool their labels when it finds no difference.

    A template without labels is judged by the labelled paths of its most frequent form. All
    labels of one rule count as one there (of one template, if there is no column ``rule``),
    so that a single rule doesn't decide what it doesn't name.
    """
    shape = F.regexp_replace("template", "[^/]+", "*")
    origin = F.col("rule" if "rule" in templated.columns else "template")
    forms = templated.groupBy("host", "template", path_form(F.col("path")).alias("form"), origin.alias("origin")).agg(
        F.count(F.lit(1)).alias("n"), F.count("blocked").alias("m"), F.coalesce(F.sum("blocked"), F.lit(0)).alias("b"))
    votes = forms.where("m > 0").groupBy("host", "form", "origin").agg((F.sum("b") / F.sum("m")).alias("vote"))
    votes = votes.groupBy("host", "form").agg(F.count("vote").alias("votes"), F.sum("vote").alias("against"))
    nodes = forms.groupBy("host", "template").agg(
        F.sum("m").alias("m"), F.sum("b").alias("b"), F.max_by("form", F.struct("n", "form")).alias("form")
    ).withColumn("shape", shape)
    shapes = nodes.groupBy("host", "shape").agg(F.sum("m").alias("all_m"), F.sum("b").alias("all_b"))
    t = nodes.join(shapes, ["host", "shape"]).join(votes, ["host", "form"], "left")
    rest_m, rest_b = F.col("all_m") - F.col("m"), F.col("all_b") - F.col("b")
    pooled = F.try_divide("all_b", "all_m")
    gap = F.abs(F.try_divide("b", "m") - F.try_divide(rest_b, rest_m))
    spread = F.sqrt(pooled * (1 - pooled) * (F.try_divide(F.lit(1), "m") + F.try_divide(F.lit(1), rest_m)))
    alike = F.coalesce(gap <= z * spread, F.lit(False))
    m, b = F.when(alike, F.col("all_m")).otherwise(F.col("m")), F.when(alike, F.col("all_b")).otherwise(F.col("b"))
    unlabelled = F.col("m") == 0
    m = F.when(unlabelled, F.coalesce("votes", F.lit(0))).otherwise(m)
    b = F.when(unlabelled, F.coalesce("against", F.lit(0.0))).otherwise(b)
    return t.select("host", "template", ((b + weight * prior) / (m + weight)).alias("purity"))


def judge_urls(pages: DataFrame, url: str = "url", rules=RULES, reject_at: float = 0.5) -> DataFrame:
    """Add ``host``, ``path``, ``rule``, ``template``, ``purity`` and ``verdict``.

    Existing columns of these names are replaced. A null address, or one without ``://``,
    has an empty host and path and is judged like any other.
    """
    made = ["host", "path", "rule", "template", "purity", "verdict"]
    keep = [F.col(c) for c in pages.columns if c not in made]
    host, path = url_parts(F.col(url))
    urls = pages.select(*keep, host.alias("host"), path.alias("path"))
    urls = urls.withColumn("_rule", rule_for(F.col("host"), F.col("path"), rules))
    urls = urls.withColumn("rule", F.col("_rule.rule"))
    urls = urls.withColumn("blocked", (F.col("_rule.verdict") == "block").cast("int"))
    templated = path_templates(urls)
    judged = templated.join(template_purity(templated), ["host", "template"])
    by_template = F.when(F.col("purity") >= reject_at, "block").otherwise("allow")
    return judged.select(
        *keep, "host", "path", "rule", "template", "purity",
        F.coalesce("_rule.verdict", by_template).alias("verdict"),
    )


def page_verdicts(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Host, path, fitting rule and verdict of every page."""
    pages = read_table(spark, tables_dir, "pages").select("page_id", "url")
    return judge_urls(pages).select(
        "page_id", "host", "path", "rule", "verdict", "template", "purity"
    )
