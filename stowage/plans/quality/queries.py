"""Predefined cleaning and data quality jobs over a dataset directory."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from stowage.operators import columns, diff, schema
from stowage.operators.cleaning import NUL_ONLY, CleaningRules, clean_cells
from stowage.operators.constraints import find_violations
from stowage.operators.joins import union_with_label
from stowage.operators.merge import last_per_key
from stowage.plans.catalog.model import Catalog
from stowage.plans.dealership import (
    BATCH_COL,
    BUSINESS_KEYS,
    CURSOR_COL,
    CUSTOMER_KEY,
    INVOICE_KEY,
    ORDER_KEY,
    COLUMN_ALIASES,
    VEHICLE_LINK_KEY,
    read_extract,
    read_extracts,
)
from stowage.plans.quality import extracts, identities, loads

INVOICE_CHECKS = {
    "invoice_no_length": "length(invoice_no) <= 40",
    "amount_not_negative": "amount >= 0",
    "due_after_issue": "due_date >= date(issued_at)",
}
CUSTOMER_TEXT_LIMITS = {"name": 30, "notes": 200}
CANDIDATE_KEYS = {
    "customers": [["ndclientdms"], CUSTOMER_KEY],
    "services": [["order_no"], ["vin"], ORDER_KEY],
    "invoices": [INVOICE_KEY],
}


def canonicalize_columns(spark: SparkSession, data_dir: str) -> DataFrame:
    """Coalesce aliased service order columns into their canonical warehouse columns."""
    orders = read_extract(spark, data_dir, "services")
    return columns.canonicalize_columns(orders, "services", COLUMN_ALIASES).select(
        CURSOR_COL, *ORDER_KEY, "vin", "service_to_perform", "kms"
    )


def null_invalid_dates(spark: SparkSession, data_dir: str) -> DataFrame:
    """Replace blank, zero and invalid customer dates with null."""
    customers = read_extract(spark, data_dir, "customers").select(
        CURSOR_COL, "birth_date", "updated_by", "email", "timestamp_hex", "modified_at"
    )
    return clean_cells(customers, CleaningRules(null_invalid_dates=True))


def clean_text_cells(spark: SparkSession, data_dir: str) -> DataFrame:
    """Decode binary customer columns, truncate text to warehouse limits and strip NULs."""
    customers = read_extract(spark, data_dir, "customers")
    rules = CleaningRules(
        decode_binary=True, max_lengths=CUSTOMER_TEXT_LIMITS, strip_nul=True
    )
    return clean_cells(
        customers.select(CURSOR_COL, "ndclientdms", "name", "email", "notes"), rules
    )


def conform_types(
    spark: SparkSession, data_dir: str, profile: str = "postgresql"
) -> DataFrame:
    """Cast service order columns to the types of the given warehouse profile."""
    orders = read_extract(spark, data_dir, "services").select(
        CURSOR_COL,
        *ORDER_KEY,
        "vin",
        "kms",
        "km",
        "order_date",
        "labor_hours",
        "total",
        "modified_at",
    )
    return schema.conform_types(orders, profile, keep=[CURSOR_COL])


def dedupe_last_wins(spark: SparkSession, data_dir: str) -> DataFrame:
    """Deduplicate invoices within each batch, keeping the last row per key."""
    invoices = read_extract(spark, data_dir, "invoices").select(
        BATCH_COL,
        *INVOICE_KEY,
        CURSOR_COL,
        "order_no",
        "seller",
        "amount",
        "paid",
        "modified_at",
    )
    cleaned = clean_cells(invoices, NUL_ONLY, INVOICE_KEY)
    return last_per_key(cleaned, [*INVOICE_KEY, BATCH_COL], [CURSOR_COL])


def check_constraints(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report the invoice rows that would violate the table's key or check constraints."""
    invoices = read_extract(spark, data_dir, "invoices")
    violations = find_violations(
        invoices, INVOICE_KEY, INVOICE_CHECKS, unique_within=[BATCH_COL]
    )
    return violations.select(CURSOR_COL, "constraint_name", BATCH_COL, *INVOICE_KEY)


def load_stats(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count the rows extracted, dropped as duplicates and loaded per table, batch and agency."""
    return union_with_label(
        "load_table",
        {
            table: extracts.compute_load_stats(extract, BUSINESS_KEYS[table][-1])
            for table, extract in read_extracts(spark, data_dir).items()
        },
    )


def approx_key_profile(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate the cardinality of each candidate upsert key, per batch and cumulatively."""
    return union_with_label(
        "load_table",
        {
            table: extracts.profile_candidate_keys(extract, CANDIDATE_KEYS[table])
            for table, extract in read_extracts(spark, data_dir).items()
        },
    )


def cleaning_impact(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count the customer values that cleaning would change, per agency."""
    return extracts.measure_cleaning_impact(read_extract(spark, data_dir, "customers"))


def column_alias_drift(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report which service order column aliases each agency uses, and in which batches."""
    orders = read_extract(spark, data_dir, "services")
    return extracts.detect_column_alias_drift(orders, "services", COLUMN_ALIASES)


def upsert_effects(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count the service orders that each batch inserts, updates or reverts to an older version."""
    compare_columns = ["ndclientdms", "vin", "order_date", "order_status", "total"]
    return loads.count_upsert_effects(
        read_extract(spark, data_dir, "services"), ORDER_KEY, compare_columns
    )


def watermark_missed_rows(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find service order rows skipped by watermark extraction, and the effect on the warehouse."""
    return loads.find_watermark_missed_rows(
        read_extract(spark, data_dir, "services"), ORDER_KEY
    )


def diff_keys(spark: SparkSession, data_dir: str, since_batch: int = 1) -> DataFrame:
    """List the customer-vehicle links in service orders added or removed after `since_batch`."""
    orders = read_extract(spark, data_dir, "services")
    old_state, new_state = (
        loads.compute_table_state(extract, ORDER_KEY, ["ndclientdms", "vin"])
        for extract in (orders.filter(orders[BATCH_COL] <= since_batch), orders)
    )
    return diff.diff_keys(old_state, new_state, VEHICLE_LINK_KEY)


def diff_fields(spark: SparkSession, data_dir: str, since_batch: int = 1) -> DataFrame:
    """List the customer fields that changed after `since_batch`, with old and new values."""
    customers = read_extract(spark, data_dir, "customers")
    fields = ["name", "email", "phone", "birth_date", "updated_by", "timestamp_hex"]
    is_later_batch = customers[BATCH_COL] > since_batch
    old_state = loads.compute_table_state(
        customers.filter(~is_later_batch), CUSTOMER_KEY, fields
    )
    # Only customers present in a later batch can differ, so the full new state isn't needed.
    updates = loads.compute_table_state(
        customers.filter(is_later_batch), CUSTOMER_KEY, fields
    )
    return diff.diff_fields(old_state, updates, CUSTOMER_KEY, fields)


def source_key_clashes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find order numbers shared by multiple agencies in a group."""
    orders = read_extract(spark, data_dir, "services")
    return loads.find_source_key_collisions(
        orders, Catalog.read(spark, data_dir), "order_no"
    )


def orphan_references(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find orders and invoices whose customer or order is missing or arrives in a later batch."""
    tables = read_extracts(spark, data_dir)
    foreign_keys = {
        "service_customer": ("services", "customers"),
        "invoice_customer": ("invoices", "customers"),
        "invoice_order": ("invoices", "services"),
    }
    return union_with_label(
        "reference_name",
        {
            name: loads.find_orphan_references(
                tables[child], tables[parent], BUSINESS_KEYS[parent]
            )
            for name, (child, parent) in foreign_keys.items()
        },
    )


def link_customer_identities(spark: SparkSession, data_dir: str) -> DataFrame:
    """Link each group's customer records that share an email or phone, directly or transitively."""
    customers = read_extract(spark, data_dir, "customers")
    return identities.link_customer_identities(customers, Catalog.read(spark, data_dir))
