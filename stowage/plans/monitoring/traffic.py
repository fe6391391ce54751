"""Configuration service traffic: loader outages, auth failures, heavy callers and latency."""

from __future__ import annotations

from datetime import datetime, timedelta

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    coalesce,
    col,
    count,
    lead,
    lit,
    lower,
    percentile_approx,
    when,
)

from stowage.functions import text
from stowage.functions.times import (
    HOUR,
    SECOND,
    timestamp_literal,
    interval,
    period_index,
    interval_to_units,
)
from stowage.operators.joins import lookup_join
from stowage.plans.catalog.model import Catalog
from stowage.plans.monitoring.logs import IS_AUTH_FAILURE


def detect_loader_outages(
    catalog: Catalog,
    requests: DataFrame,
    events: DataFrame,
    as_of: datetime,
    gap_threshold: timedelta = 6 * HOUR,
) -> DataFrame:
    """Find gaps longer than `gap_threshold` in which a known loader appears in neither log.

    `silent_until` is null for an ongoing outage.

    An outage cannot fit inside a time bucket the size of the threshold, so the logs are first
    aggregated to each token's first and last timestamp per bucket. That leaves a few rows per
    token per day, regardless of traffic volume.
    """
    now = timestamp_literal(as_of)
    created_at = col("created_at")
    activity_buckets = (
        requests.select("token", created_at)
        .union(events.select("token", created_at))
        .filter((created_at <= now) & (col("token") != ""))
        .groupBy("token", period_index(created_at, gap_threshold))
        .agg(
            F.min(created_at).alias("first_sign"),
            F.max(created_at).alias("silent_from"),
        )
        .join(catalog.tokens, "token", "left_semi")
    )
    next_activity_at = lead("first_sign").over(
        Window.partitionBy("token").orderBy("first_sign")
    )
    gap = coalesce("silent_until", now) - col("silent_from")
    return (
        activity_buckets.select(
            "token", "silent_from", next_activity_at.alias("silent_until")
        )
        .filter(gap > interval(gap_threshold))
        .withColumn("silent_seconds", interval_to_units(gap, SECOND))
    )


def diagnose_auth_failures(catalog: Catalog, requests: DataFrame) -> DataFrame:
    """Aggregate authentication failures by client IP, status code and token `diagnosis`.

    The diagnosis is 'no_token', 'known_token' (implying a disabled tenant or the wrong header),
    'mistyped' (matches a known token after trimming and lowercasing) or 'unknown_token'.
    """
    normalized_token = lower(text.strip("token")).alias("loosely")
    failed_attempts = (
        requests.filter(IS_AUTH_FAILURE)
        .fillna("", ["client_ip", "token"])
        .groupBy("client_ip", "status_code", "token")
        .agg(
            count("*").alias("requests"),
            F.min("created_at").alias("first_seen"),
            F.max("created_at").alias("last_seen"),
        )
        .select("*", normalized_token)
    )
    known_tokens = catalog.tokens.filter("token != ''")
    exact_lookup = known_tokens.select("token", lit(True).alias("is_known")).distinct()
    normalized_lookup = known_tokens.select(
        normalized_token, lit(True).alias("is_near")
    ).distinct()
    diagnosis = (
        when(col("token") == "", "no_token")
        .when(col("is_known"), "known_token")
        .when(col("is_near"), "mistyped")
        .otherwise("unknown_token")
    )
    return (
        lookup_join(
            lookup_join(failed_attempts, exact_lookup, ["token"], "left"),
            normalized_lookup,
            ["loosely"],
            "left",
        )
        .groupBy("client_ip", "status_code", diagnosis.alias("diagnosis"))
        .agg(
            F.sum("requests").alias("requests"),
            count("*").alias("tokens"),
            F.min("first_seen").alias("first_seen"),
            F.max("last_seen").alias("last_seen"),
        )
    )


def find_heavy_callers(requests: DataFrame, min_percent: float = 1) -> DataFrame:
    """Find the tokens and IP addresses that sent at least `min_percent` of all requests.

    Map-side partial aggregation keeps the shuffle small enough for `estimated_requests` to be an
    exact count.
    """
    return (
        requests.unpivot([], ["token", "client_ip"], "caller_kind", "caller")
        .filter("caller != ''")
        .groupBy("caller_kind", "caller")
        .agg(count("*").alias("estimated_requests"))
        .withColumn("total_requests", requests.agg(count("*")).scalar())
        .filter(col("estimated_requests") * 100 >= col("total_requests") * min_percent)
    )


def compute_latency_percentiles(
    requests: DataFrame, rank_error: float = 0.0005
) -> DataFrame:
    """Compute daily median and tail latency per method and `route` (the path with IDs masked).

    Percentiles are approximated with mergeable, bounded-size sketches. Each is an observed value
    whose rank is off by at most `rank_error` times the route's request count.
    """
    percentiles = percentile_approx(
        "response_ms", [0.5, 0.95, 0.99], round(1 / rank_error)
    )
    return requests.groupBy(
        col("created_at").cast("date").alias("log_day"),
        "method",
        text.mask_digits("endpoint").alias("route"),
    ).agg(
        count("*").alias("requests"),
        F.max("response_ms").alias("max_ms"),
        percentiles[0].alias("p50_ms"),
        percentiles[1].alias("p95_ms"),
        percentiles[2].alias("p99_ms"),
    )
