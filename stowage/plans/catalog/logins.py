"""Attach each tenant's database login to its rows.

Credentials are decrypted after any repartitioning, so shuffle data never contains them in plaintext.
"""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import col, lit, struct

from stowage.operators.encryption import SecretKey, decrypt_columns
from stowage.operators.joins import lookup_join
from stowage.plans.catalog.model import (
    SOURCE_CREDENTIALS,
    WAREHOUSE_CREDENTIALS,
    Catalog,
)

DataFrameTransform = Callable[[DataFrame], DataFrame]


def with_source_login(
    df: DataFrame, catalog: Catalog, key: SecretKey, partition_fn: DataFrameTransform
) -> DataFrame:
    """Add a `login` struct for the source database of each row's `company_id`."""
    encrypted_df = partition_fn(lookup_join(df, catalog.companies, ["company_id"]))
    login = _build_login_struct(
        "source", "company_id", col("source_type"), col("source_dsn")
    )
    return decrypt_columns(encrypted_df, SOURCE_CREDENTIALS, key).select(
        *df.columns, login
    )


def with_warehouse_login(
    df: DataFrame,
    catalog: Catalog,
    key: SecretKey,
    db_type: str,
    partition_fn: DataFrameTransform,
) -> DataFrame:
    """Add a `login` struct for the warehouse of each row's `group_id`, a `db_type` database."""
    encrypted_df = partition_fn(lookup_join(df, catalog.groups, ["group_id"]))
    login = _build_login_struct("warehouse", "group_id", lit(db_type), lit(""))
    return decrypt_columns(encrypted_df, WAREHOUSE_CREDENTIALS, key).select(
        *df.columns, login
    )


def _build_login_struct(
    prefix: str, tenant_column: str, db_type: Column, dsn: Column
) -> Column:
    connection_fields = ("host", "port", "database", "username", "password")
    return struct(
        db_type.alias("kind"),
        dsn.alias("dsn"),
        *(col(f"{prefix}_{name}").alias(name) for name in connection_fields),
        col(tenant_column).alias("tenant_id"),
    ).alias("login")
