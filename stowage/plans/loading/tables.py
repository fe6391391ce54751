"""Load specs for the dealership tables."""

from dataclasses import replace
from functools import partial

from stowage.operators.cleaning import NO_CLEANING, NUL_ONLY
from stowage.plans.dealership import (
    BATCH_COL,
    CURSOR_COL,
    CUSTOMER_KEY,
    INVOICE_KEY,
    LOAD_ORDER,
    ORDER_KEY,
    COLUMN_ALIASES,
    VEHICLE_LINK_KEY,
)
from stowage.plans.loading.spec import LoadSpec

_CONTACT_COLUMNS = ("name", "email", "phone", "birth_date")
_SERVICE_COLUMNS = ("vin", "service_to_perform", "kms", "order_date", "order_status")
_BILLING_COLUMNS = ("client_bussines_name", "amount", "paid", "issued_at")

# The cursor position is unique within an extract, so the ordering has no ties.
_cursor_ordered_spec = partial(LoadSpec, order_by=(CURSOR_COL,), order_is_unique=True)

CUSTOMERS = _cursor_ordered_spec(
    "customers",
    columns=(
        "id",
        *CUSTOMER_KEY,
        *_CONTACT_COLUMNS,
        "notes",
        "credit_limit",
        "updated_by",
        "timestamp_hex",
        "modified_at",
    ),
    natural_key=CUSTOMER_KEY,
    generate_id=True,
)

CUSTOMERS_BY_MYSQL_RULES = _cursor_ordered_spec(
    "customers",
    columns=(
        *CUSTOMER_KEY,
        "id",
        *_CONTACT_COLUMNS,
        "credit_limit",
        "updated_by",
        "modified_at",
    ),
    cleaning=NUL_ONLY,
    keys=CUSTOMER_KEY,
    primary_key=True,
    fold_keys=True,
)

SERVICES = _cursor_ordered_spec(
    "services",
    synonyms=COLUMN_ALIASES,
    columns=(
        *ORDER_KEY,
        "ndclientdms",
        *_SERVICE_COLUMNS,
        "labor_hours",
        "total",
        "modified_at",
    ),
    keys=ORDER_KEY,
    types="money",
)

INVOICES = _cursor_ordered_spec(
    "invoices",
    synonyms=COLUMN_ALIASES,
    columns=(
        *INVOICE_KEY,
        "order_no",
        "ndclientdms",
        "seller",
        *_BILLING_COLUMNS,
        "due_date",
        "modified_at",
    ),
    keys=INVOICE_KEY,
    types="money",
)

KEYLESS_INVOICES = replace(
    INVOICES,
    columns=(CURSOR_COL, BATCH_COL, *INVOICE_KEY, *_BILLING_COLUMNS),
    keys=(),
    generate_id=True,
)

DECLARED_INVOICES = _cursor_ordered_spec(
    "invoices",
    columns=(*INVOICE_KEY, "amount", "paid", "seller"),
    cleaning=NO_CLEANING,
    keys=INVOICE_KEY,
    definition="""
        CREATE TABLE IF NOT EXISTS invoices (
            idagency BIGINT, invoice_no VARCHAR(40), amount DECIMAL(18,2), paid BOOLEAN,
            currency VARCHAR(3))""",
)

CUSTOMER_VEHICLE = _cursor_ordered_spec(
    "customer_vehicle",
    columns=(*VEHICLE_LINK_KEY, "first_batch"),
    keys=VEHICLE_LINK_KEY,
    fixed=("first_batch",),
)

LAST_CUSTOMER_SELLER = _cursor_ordered_spec(
    "last_customer_seller",
    order_by=("issued_at", CURSOR_COL),
    columns=(*CUSTOMER_KEY, "seller", "invoice_no", "issued_at"),
    keys=CUSTOMER_KEY,
)

ORDER_IDS = _cursor_ordered_spec(
    "order_ids",
    columns=(*ORDER_KEY, BATCH_COL, "first_batch"),
    keys=ORDER_KEY,
    fixed=("first_batch",),
    generate_id=True,
)

GROUP_VEHICLES = _cursor_ordered_spec(
    "customer_vehicle",
    order_by=LOAD_ORDER,
    synonyms={"customer_vehicle": COLUMN_ALIASES["services"]},
    columns=("vin", *CUSTOMER_KEY, "kms", "modified_at"),
    keys=("vin",),
)

STREAMED_SERVICES = replace(
    SERVICES,
    order_by=LOAD_ORDER,
    columns=(*ORDER_KEY, *_SERVICE_COLUMNS, "modified_at"),
)
