"""Allow or block URLs by rules and, where none fits, by learned path templates.

The paths of each host form a tree of segments.  Segments that vary become
wildcards, which turns paths into templates; branches of a host whose share of
blocked URLs does not differ beyond chance are merged.  A template is rejected
when the smoothed share of blocked URLs among its labelled ones, those that a
rule decides, is above a half.
"""

from __future__ import annotations

from typing import NamedTuple

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from scanvox.sinks.workspace import Workspace
from scanvox.sources.tables import read_table

ALLOW, BLOCK = "allow", "block"

#: A segment stays as it is when this share of the URLs at its place in the tree has it.
LEAST_SHARE, LEAST_URLS = 0.05, 3
#: Branches within so many standard errors of their siblings' mean are merged.
SAME_WITHIN = 2.0
#: Labelled URLs that a prior counts as.
PRIOR_URLS = 5.0


class Rule(NamedTuple):
    """Decides URLs of a host and its subdomains whose path starts with the pattern's."""

    pattern: str
    verdict: str

    def fits(self, host: Column, path: Column) -> Column:
        name, slash, rest = self.pattern.partition("/")
        return ((host == name) | host.endswith("." + name)) & path.startswith(slash + rest)


RULES = (Rule("org/", ALLOW), Rule("example.org/es/", BLOCK), Rule("example.org/en/1", BLOCK),
         Rule("com/fr/", ALLOW), Rule("com/de/", BLOCK))


def host_and_path(url: Column) -> tuple[Column, Column]:
    """Host with A-Z in lower case, and path without query and fragment; empty without ``://``."""
    rest = F.when(F.locate("://", url) > 0, F.substring(url, F.locate("://", url) + 3, F.length(url)))
    host = F.regexp_extract(rest, r"^[^/?#]*", 0)
    lower = F.translate(host, "ABCDEFGHIJKLMNOPQRSTUVWXYZ", "abcdefghijklmnopqrstuvwxyz")
    return F.coalesce(lower, F.lit("")), F.coalesce(F.regexp_extract(rest, r"^[^/?#]*([^?#]*)", 1), F.lit(""))


def path_templates(paths: DataFrame) -> DataFrame:
    """Add ``template`` to distinct ``(host, path)`` rows with their number of URLs ``n``."""
    # The place of a segment in the tree: its host and the kinds of segments above it.
    kind = lambda s: F.when(s.rlike("^[0-9]+$"), "0").when(s.rlike("^[^0-9]*$"), "a").otherwise("x")
    parts = (paths.withColumn("parts", F.split("path", "/"))
             .withColumn("kinds", F.array_join(F.transform("parts", kind), ""))
             .select("host", "path", "n", "kinds", F.posexplode("parts").alias("depth", "segment"))
             .withColumn("above", F.substring("kinds", F.lit(1), F.col("depth"))).drop("kinds"))
    place = ["host", "above"]
    branches = parts.groupBy(*place, "segment").agg(F.sum("n").alias("branch"))
    fixed = (branches.join(branches.groupBy(*place).agg(F.sum("branch").alias("all")), place)
             .where((F.col("branch") >= LEAST_URLS) & (F.col("branch") >= LEAST_SHARE * F.col("all")))
             .select(*place, "segment", F.col("segment").alias("name")))
    name = F.when(F.col("segment") == "", "").otherwise(F.coalesce("name", F.lit("*"))).alias("name")
    named = parts.join(fixed, [*place, "segment"], "left").groupBy("host", "path").agg(
        F.sort_array(F.collect_list(F.struct("depth", name))).alias("names"))
    return named.select("host", "path", F.array_join("names.name", "/").alias("template"))


def smoothed(blocked: Column, labelled: Column, prior: Column) -> Column:
    return (blocked + PRIOR_URLS * prior) / (labelled + PRIOR_URLS)


def blocked_shares(space: Workspace, templates: DataFrame) -> DataFrame:
    """``(host, template, share)``: smoothed share of blocked URLs of each host's templates.

    ``templates`` has ``blocked`` and ``labelled`` counts per host and
    template.  The prior of a template is its share on all hosts, whose own
    prior is the share of all labelled URLs.
    """
    sums = [F.sum("blocked").alias("all_blocked"), F.sum("labelled").alias("all_labelled")]
    overall = F.coalesce(F.sum("blocked") / F.nullif(F.sum("labelled"), F.lit(0)), F.lit(0.0))
    everywhere = float(templates.agg(overall).first()[0])
    prior = templates.groupBy("template").agg(*sums).select(
        "template", smoothed(F.col("all_blocked"), F.col("all_labelled"), F.lit(everywhere)).alias("prior"))
    # Siblings are the branches of a host with the same number of segments.
    depth = F.size(F.split("template", "/"))
    siblings = templates.groupBy("host", depth.alias("depth")).agg(*sums)
    mean = F.col("all_blocked") / F.greatest("all_labelled", F.lit(1))
    error = F.sqrt(mean * (1 - mean) / F.greatest("labelled", F.lit(1)))
    alike = (F.col("labelled") > 0) & (F.abs(F.col("blocked") / F.greatest("labelled", F.lit(1)) - mean) <= SAME_WITHIN * error)
    return (templates.withColumn("depth", depth).join(siblings, ["host", "depth"]).join(prior, "template")
            .select("host", "template", smoothed(F.when(alike, F.col("all_blocked")).otherwise(F.col("blocked")),
                                                 F.when(alike, F.col("all_labelled")).otherwise(F.col("labelled")),
                                                 F.col("prior")).alias("share")))


def judge_urls(df: DataFrame, id_column: str = "page_id", url: str = "url", rules: tuple[Rule, ...] = RULES) -> DataFrame:
    """``(id, host, path, rule, verdict, template, blocked_share)`` for every row.

    The longest rule that fits decides.  Without one the template's share of
    blocked URLs does; ``rule`` is then null.  A null URL or one without
    ``://`` has an empty host and path, which no rule fits.  Repeated rows
    count as often as they occur.
    """
    space = Workspace(df, "urls")
    host, path = host_and_path(F.col("url"))
    fitting = [(r, r.fits(F.col("host"), F.col("path"))) for r in sorted(rules, key=lambda r: -len(r.pattern))]
    none = F.lit(None).cast("string")
    rows = (df.select(F.col(id_column).alias("id"), F.col(url).cast("string").alias("url"))
            .select("id", host.alias("host"), path.alias("path"))
            .withColumn("rule", F.coalesce(*[F.when(fit, r.pattern) for r, fit in fitting], none))
            .withColumn("ruled", F.coalesce(*[F.when(F.col("rule") == r.pattern, r.verdict) for r in rules], none)))
    paths = space.keep(rows.groupBy("host", "path").agg(
        F.count("*").alias("n"), F.count("ruled").alias("labelled"), F.count_if(F.col("ruled") == BLOCK).alias("blocked")))
    named = space.keep(path_templates(paths))
    counts = paths.join(named, ["host", "path"]).groupBy("host", "template").agg(
        F.sum("labelled").alias("labelled"), F.sum("blocked").alias("blocked"))
    judged = named.join(blocked_shares(space, space.keep(counts)), ["host", "template"])
    learned = F.when(F.col("share") > 0.5, BLOCK).otherwise(ALLOW)
    return rows.join(judged, ["host", "path"], "left").select(
        F.col("id").alias(id_column), "host", "path", "rule", F.coalesce("ruled", learned).alias("verdict"), "template",
        F.col("share").alias("blocked_share"))


def page_verdicts(spark: SparkSession, folder: str) -> DataFrame:
    """Verdict on the URL of every page of the ``pages`` table."""
    return judge_urls(read_table(spark, folder, "pages"))
