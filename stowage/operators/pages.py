"""Fetch the most recent page of rows from a log table."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, desc

DEFAULT_PAGE_SIZE = 200
MAX_PAGE_SIZE = 2000


def get_latest_page(log_df: DataFrame, limit: int = DEFAULT_PAGE_SIZE) -> DataFrame:
    """Return the latest `limit` rows by `created_at` and `id`, with `list_position` and `page_total`.

    Each partition keeps only its top rows, which avoids a global sort. A first pass over those two
    columns finds the page's minimum id. Ids increase in arrival order, so the second pass, which
    reads full rows including large text columns, can skip nearly all files.
    """
    if not 1 <= limit <= MAX_PAGE_SIZE:
        raise ValueError(f"A page holds 1 to {MAX_PAGE_SIZE} rows, not {limit}.")

    def take_latest(df: DataFrame) -> DataFrame:
        return df.orderBy(desc("created_at"), desc("id")).limit(limit)

    min_id = take_latest(log_df.select("created_at", "id")).agg(F.min("id")).scalar()
    return (
        take_latest(log_df.filter(col("id") >= min_id))
        .selectExpr("struct(created_at, id, struct(*) AS row) AS entry")
        .selectExpr("sort_array(collect_list(entry), false) AS page")
        .selectExpr("size(page) AS page_total", "posexplode(page.row) AS (place, row)")
        .selectExpr("place + 1 AS list_position", "page_total", "row.*")
    )
