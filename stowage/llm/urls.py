"""Filtering URLs: by hand-written rules, and where none fits by a learned tree of path templates.

Each host has a tree whose levels are the segments of its paths. It is grown from the root, and at
each level branches become one wildcard where they only vary or where their labels don't tell them
apart. Subtrees of merged branches are pooled, so their children are judged together. A leaf is a
template such as `/*/item/{n}`, and it is rejected if its labelled URLs are purely enough bad.

All of it is built-in functions. URLs are counted per host and path before any join or window, and
no window spans a host, so one host may hold most of a crawl.
"""

from __future__ import annotations

from collections.abc import Sequence
from dataclasses import dataclass
from string import ascii_lowercase, ascii_uppercase
from typing import NamedTuple

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_append,
    array_join,
    array_remove,
    coalesce,
    col,
    collect_set,
    concat,
    concat_ws,
    count,
    count_if,
    explode,
    expr,
    get,
    left,
    length,
    lit,
    max_by,
    regexp_extract,
    regexp_replace,
    sequence,
    size,
    split,
    sqrt,
    struct,
    transform,
    translate,
    try_divide,
    when,
    zeroifnull,
)

from stowage.llm.documents import null_to_empty
from stowage.operators.joins import null_safe_join, lookup_join
from stowage.sources.scratch import materialize

ALLOW, BLOCK = "allow", "block"

# Segments that are variable by their form alone, and what stands for them. An extension is kept.
_PLACEHOLDER_PATTERNS = {
    r"^[0-9]+(?=\.[A-Za-z]+$|$)": "{n}",
    r"^[0-9]{4}-[0-9]{2}(-[0-9]{2})?(?=\.[A-Za-z]+$|$)": "{date}",
    r"^[0-9A-Fa-f-]{16,}(?=\.[A-Za-z]+$|$)": "{id}",
}
_HOST_AND_PATH = r"://([^/?#]*)([^?#]*)"
_MATCHED_RULE_TYPE = "STRUCT<rule STRING, verdict STRING>"
_COUNT_COLUMNS = ("urls", "labelled", "bad")


class UrlRule(NamedTuple):
    """A verdict for the paths that start with `path`, on `host` and all its subdomains."""

    verdict: str
    host: str
    path: str


@dataclass(frozen=True)
class TemplateTree:
    """How the tree is grown and judged.

    A branch is alike if the share of bad labels in it is within `max_z` standard errors of that in
    its siblings. Alike branches merge if two or more of them have labels. Alike branches of at most
    `max_rare_urls` URLs merge, with labels or without, if there are `min_variants` such rare ones.
    All segments beyond `max_depth` together are one last level, whose branches merge like others.
    So whole paths are judged, and one endless path doesn't add a pass for each of its segments.

    A template's purity is its share of bad labels after adding `prior_weight` imagined ones, of
    which `prior` are bad. It is rejected from `min_purity` on, so one without labels is allowed.
    """

    max_depth: int = 8
    max_z: float = 2.0
    max_rare_urls: int = 2
    min_variants: int = 8
    prior: float = 0.5
    prior_weight: float = 4.0
    min_purity: float = 0.8

    def grow(self, urls: DataFrame) -> DataFrame:
        """The `template` and `purity` of each `host` and `shape` of rows labelled by `is_bad`."""
        paths = materialize(
            urls.groupBy("host", "shape")
            .agg(
                count("*").alias("urls"),
                count("is_bad").alias("labelled"),
                count_if("is_bad").alias("bad"),
            )
            .withColumn("template", lit(""))
        )
        (depth,) = paths.agg(zeroifnull(F.max(size("shape")))).first()
        for level in range(depth):
            paths = materialize(
                self._descend(paths.withColumn("segment", get("shape", level)))
            )

        purity = (F.sum("bad") + self.prior * self.prior_weight) / (
            F.sum("labelled") + self.prior_weight
        )
        leaves = paths.groupBy("host", "template").agg(purity.alias("purity"))
        judged = null_safe_join(paths, leaves, ["host", "template"])
        return materialize(judged.select("host", "shape", "template", "purity"))

    def shape(self, path: str) -> Column:
        """A path's segments, with those that are variable by their form generalized."""

        def generalized(segment: Column) -> Column:
            for form, wildcard in _PLACEHOLDER_PATTERNS.items():
                segment = regexp_replace(segment, form, wildcard)
            return segment

        segments = array_remove(split(path, "/"), "")
        top = transform(F.slice(segments, 1, self.max_depth), generalized)
        rest = transform(
            F.slice(segments, self.max_depth + 1, size(segments)), generalized
        )
        whole = array_append(top, array_join(rest, "/"))
        return when(size(segments) > self.max_depth, whole).otherwise(top)

    def _descend(self, paths: DataFrame) -> DataFrame:
        """Extend each path's template by its next `segment`, or by a wildcard if that is merged."""
        parent = ["host", "template"]
        branch = ["host", "template", "segment"]
        branches = (
            paths.filter("segment IS NOT NULL")
            .groupBy(*branch)
            .agg(*(F.sum(tally).alias(tally) for tally in _COUNT_COLUMNS))
        )
        totals = branches.groupBy(*parent).agg(
            F.sum("labelled").alias("all_labelled"), F.sum("bad").alias("all_bad")
        )
        is_alike = coalesce(_sibling_z_score() <= self.max_z, lit(True))
        branches = materialize(
            null_safe_join(branches, totals, parent).select(
                *branch,
                (is_alike & (col("labelled") > 0)).alias("is_similar"),
                (is_alike & (col("urls") <= self.max_rare_urls)).alias("is_variant"),
            )
        )
        siblings = branches.groupBy(*parent).agg(
            (count_if("is_similar") >= 2).alias("has_similar"),
            (count_if("is_variant") >= self.min_variants).alias("has_variants"),
        )
        merged = (
            lookup_join(branches, siblings, parent)
            .filter("is_similar AND has_similar OR is_variant AND has_variants")
            .select(*branch, lit("*").alias("wildcard"))
        )
        template = concat_ws("/", "template", coalesce("wildcard", "segment"))
        extended = lookup_join(paths, merged, branch, "left")
        return extended.select(
            "host", "shape", *_COUNT_COLUMNS, template.alias("template")
        )


def classify_urls(
    pages: DataFrame,
    rules: Sequence[UrlRule] | DataFrame,
    is_bad: Column | None = None,
    tree: TemplateTree = TemplateTree(),
) -> DataFrame:
    """Per row of `pages`: `page_id`, `host`, `path`, `rule`, `verdict`, `template` and `purity`.

    The longest rule that fits a `url` decides it, and of equally long ones the first. All other
    URLs are decided by the tree. It learns from the rules' verdicts and, where no rule fits, from
    `is_bad`, a condition on the pages that is null where there is no label.

    A block list of any size can be given as a table with the fields of `Rule`. There a block wins
    over an equally long allowance, and a row with a null is no rule.

    A URL that is null or has no '://' has an empty host and path. Repeated rows are counted again.
    """
    url = null_to_empty("url")
    parsed = pages.select(
        "page_id",
        translate(
            regexp_extract(url, _HOST_AND_PATH, 1), ascii_uppercase, ascii_lowercase
        ),
        regexp_extract(url, _HOST_AND_PATH, 2),
        lit(is_bad).cast("boolean"),
    ).toDF("page_id", "host", "path", "is_bad")
    if isinstance(rules, DataFrame):
        fitted = _join_longest_rule(materialize(parsed), rules)
    else:
        fitted = parsed.withColumn("fitting", _match_longest_rule(rules))
    ruled = fitted.select(
        *parsed.columns, "fitting.*", tree.shape("path").alias("shape")
    )
    ruled = materialize(
        ruled.withColumn("is_bad", coalesce(col("verdict") == BLOCK, "is_bad"))
    )
    learned = when(col("purity") >= tree.min_purity, BLOCK).otherwise(ALLOW)
    return lookup_join(ruled, tree.grow(ruled), ["host", "shape"]).select(
        *("page_id", "host", "path", "rule"),
        coalesce("verdict", learned).alias("verdict"),
        *("template", "purity"),
    )


def _match_longest_rule(rules: Sequence[UrlRule]) -> Column:
    """A struct of the `rule` that decides `host` and `path`, and its `verdict`; else null."""
    dotted_host = concat(lit("."), "host")
    fitting = [
        when(
            dotted_host.endswith(f".{rule.host}") & col("path").startswith(rule.path),
            struct(lit(rule.host + rule.path), lit(rule.verdict)).cast(
                _MATCHED_RULE_TYPE
            ),
        )
        for rule in sorted(rules, key=lambda rule: -len(rule.host + rule.path))
    ]
    return coalesce(*fitting, lit(None).cast(_MATCHED_RULE_TYPE))


def _join_longest_rule(urls: DataFrame, rules: DataFrame) -> DataFrame:
    """The URLs with the struct of `_longest_rule`, as `fitting`, from a table of rules.

    A URL looks up its host and each domain above it, and there the beginnings of its path that are
    as long as some rule's. So it never meets all the rules of a host.
    """
    rules = rules.select(*UrlRule._fields).toDF("verdict", "domain", "prefix").dropna()
    rules = materialize(
        rules.groupBy("domain", "prefix").agg(F.max("verdict").alias("verdict"))
    )
    lengths = rules.groupBy("domain").agg(
        collect_set(length("prefix")).alias("lengths")
    )
    domains = (
        urls.select("host", "path")
        .distinct()
        .withColumn("labels", explode(sequence(lit(1), size(split("host", r"\.")))))
        .withColumn("domain", expr("substring_index(host, '.', -labels)"))
    )
    prefixes = (
        lookup_join(domains, lengths, ["domain"])
        .select("host", "path", "domain", explode("lengths").alias("length"))
        .withColumn("prefix", left("path", "length"))
    )
    rule = concat("domain", "prefix").alias("rule")
    longest = max_by(struct(rule, "verdict"), struct(length(rule), "verdict", rule))
    fitting = lookup_join(prefixes, rules, ["domain", "prefix"]).groupBy("host", "path")
    return null_safe_join(
        urls, fitting.agg(longest.alias("fitting")), ["host", "path"], "left"
    )


def _sibling_z_score() -> Column:
    """The two-proportion test of a branch's bad share; null if it or its siblings can't differ."""
    others = col("all_labelled") - col("labelled")
    difference = try_divide("bad", "labelled") - try_divide(
        expr("all_bad - bad"), others
    )
    pooled = try_divide("all_bad", "all_labelled")
    inverse_sizes = try_divide(try_divide("all_labelled", "labelled"), others)
    variance = pooled * (1 - pooled) * inverse_sizes
    return try_divide(F.abs(difference), sqrt(variance))
