"""Keys, constraints, column aliases and readers for the car dealership tables."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from stowage.sources.dataset import read_table

AGENCY_COL = "idagency"
CHANGE_TIME_COL = "modified_at"
BATCH_COL = "batch_no"
CURSOR_COL = "seq"
LOAD_ORDER = (BATCH_COL, CURSOR_COL)

# Business keys are only unique within an agency, so each includes the agency column.
CUSTOMER_KEY = (AGENCY_COL, "ndclientdms")
ORDER_KEY = (AGENCY_COL, "order_no")
INVOICE_KEY = (AGENCY_COL, "invoice_no")
VEHICLE_LINK_KEY = (*CUSTOMER_KEY, "vin")
BUSINESS_KEYS = {
    "customers": CUSTOMER_KEY,
    "services": ORDER_KEY,
    "invoices": INVOICE_KEY,
}

# Fallback keys for tables with no upsert key in the catalog.
NATURAL_KEYS = {"customers": CUSTOMER_KEY}

# Check constraints that the warehouse enforces on each table.
CONSTRAINTS = {"services": {"odometer_not_negative": "kms >= 0"}}

# Maps misspelled source column names to their warehouse names. `client_bussines_name` is itself
# misspelled in the warehouse, so the correct spelling is also an alias.
COLUMN_ALIASES = {
    "services": {
        "servicer_to_performe": "service_to_perform",
        "servicer_to_performm": "service_to_perform",
        "servicer_to_perform": "service_to_perform",
        "service_to_performe": "service_to_perform",
        "km": "kms",
    },
    "invoices": {
        "client_busines_name": "client_bussines_name",
        "client_business_name": "client_bussines_name",
        "client_businness_name": "client_bussines_name",
    },
}


def read_extract(spark: SparkSession, data_dir: str, table: str) -> DataFrame:
    """Read all extracted rows for the warehouse table 'customers', 'services' or 'invoices'."""
    return read_table(spark, data_dir, f"dms_{table}")


def read_extracts(spark: SparkSession, data_dir: str) -> dict[str, DataFrame]:
    """Read all three extracts, keyed by warehouse table name."""
    return {table: read_extract(spark, data_dir, table) for table in BUSINESS_KEYS}


def read_sources(spark: SparkSession, data_dir: str) -> dict[str, DataFrame]:
    """Read the three extracts and the workshop visits, keyed by warehouse table name."""
    visits = read_table(spark, data_dir, "vw_taller")
    return read_extracts(spark, data_dir) | {"workshop_visits": visits}
