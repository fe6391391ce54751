"""Cluster run errors by root cause, using only their error text.

One cause produces many messages that differ in a host, table or user name. Messages are bucketed
with MinHash LSH, and each is linked to those of its buckets' representatives with which it has a
Jaccard similarity of at least 0.5 (by default). Each connected component is a cause, so neither
the number of causes nor any pattern has to be known in advance. Two similar messages stay in
separate clusters if no path through representatives connects them.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_join,
    coalesce,
    count,
    explode,
    expr,
    lower,
    regexp_replace,
    trim,
)

from stowage.functions import text
from stowage.operators.components import connected_components
from stowage.operators.joins import lookup_join
from stowage.plans.monitoring.logs import IS_ERROR
from stowage.sources.scratch import materialize

# With two MinHashes per band, messages with Jaccard similarity 0.5 share a bucket 99.9% of the time.
_LSH_BANDS = 24


def wording(detail: Column | str) -> Column:
    """Extract the error message from a stack trace, masking numbers and normalizing whitespace.

    Indented lines are stack frames and lines ending in a colon are headers. They show where a
    failure surfaced, which varies little between causes, so they are used only as a fallback.
    """
    message_lines = F.filter(
        text.non_blank_lines(detail), lambda line: ~line.rlike(r"(?U)\A\s|:\s*+\z")
    )
    message = coalesce(
        text.empty_to_null(array_join(message_lines, " ")), text.null_to_empty(detail)
    )
    return trim(regexp_replace(text.mask_digits(message), r"(?U)\s+", " "))


def cluster_error_causes(events: DataFrame, min_similarity: float = 0.5) -> DataFrame:
    """Return each error with its `cause_id`, its `cause` pattern and the totals for that cause.

    `cause_id` is the ID of the cause's first error. The pattern is the cause's most frequent
    message, with '*' replacing each word that doesn't appear in all of its messages.
    """
    errors = materialize(
        events.filter(IS_ERROR).select(
            "id",
            "config_id",
            "created_at",
            "is_acknowledged",
            wording("detail").alias("wording"),
        )
    )
    messages = materialize(
        errors.groupBy("wording")
        .agg(
            F.min("id").alias("node"),
            count("*").alias("errors"),
            expr("count_if(is_acknowledged = 0) AS pending"),
        )
        .withColumn("words", expr("array_distinct(split(lower(wording), ' '))"))
    )
    components = connected_components(_find_similar_pairs(messages, min_similarity))
    component_id = coalesce("component", "node")
    members = materialize(
        messages.join(components, "node", "left").withColumn("component", component_id)
    )
    causes = lookup_join(
        members.select("wording", "component"),
        _summarize_components(members),
        ["component"],
    )
    return lookup_join(errors, causes, ["wording"]).drop(
        "wording", "component", "is_acknowledged"
    )


def _find_similar_pairs(messages: DataFrame, min_similarity: float) -> DataFrame:
    """Return edges between similar messages, comparing only against each bucket's most frequent."""
    band_key = (
        "xxhash64(band, array_min(transform(words, word -> xxhash64(word, band, 0))),"
        " array_min(transform(words, word -> xxhash64(word, band, 1))))"
    )
    bucket_expr = (
        f"explode(transform(sequence(1, {_LSH_BANDS}), band -> {band_key})) AS bucket"
    )
    bucketed = materialize(messages.selectExpr("node", "errors", bucket_expr))
    representatives = bucketed.groupBy("bucket").agg(
        expr("max_by(node, struct(errors, node)) AS b")
    )
    pairs = (
        lookup_join(bucketed, representatives, ["bucket"])
        .selectExpr("node AS a", "b")
        .filter("a != b")
    )
    # Join the word arrays last to avoid shuffling a long message once per band.
    candidates = pairs.distinct()
    for side in ("a", "b"):
        words = messages.selectExpr(f"node AS {side}", f"words AS {side}_words")
        candidates = lookup_join(candidates, words, [side])
    jaccard = (
        "size(array_intersect(a_words, b_words)) / size(array_union(a_words, b_words))"
    )
    return candidates.filter(expr(jaccard) >= min_similarity).select("a", "b")


def _summarize_components(members: DataFrame) -> DataFrame:
    """Return `cause_id`, `cause`, `cause_errors` and `cause_pending` for each component."""
    causes = members.groupBy("component").agg(
        F.min("node").alias("cause_id"),
        F.sum("errors").alias("cause_errors"),
        F.sum("pending").alias("cause_pending"),
        count("*").alias("wordings"),
        expr("max_by(wording, struct(errors, node)) AS commonest"),
    )
    word_counts = (
        members.select("component", explode("words").alias("word"))
        .groupBy("component", "word")
        .agg(count("*").alias("used_by"))
    )
    words = causes.selectExpr(
        "component",
        "wordings",
        "posexplode(split(commonest, ' ')) AS (place, spelling)",
    ).withColumn("word", lower("spelling"))
    patterns = (
        lookup_join(words, word_counts, ["component", "word"], "left")
        .withColumn("shown", expr("if(used_by = wordings, spelling, '*')"))
        .groupBy("component")
        .agg(expr("sort_array(collect_list(struct(place, shown))) AS one_wording"))
        .selectExpr("component", "array_join(one_wording.shown, ' ') AS cause")
    )
    return causes.join(patterns, "component").select(
        "component", "cause_id", "cause", "cause_errors", "cause_pending"
    )
