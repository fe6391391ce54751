"""Decrypt, rotate and audit the connection credentials stored in the catalog."""

from __future__ import annotations

from dataclasses import replace

from pyspark.sql import DataFrame
from pyspark.sql.functions import col, count, expr, isnull, when

from stowage.functions.text import is_non_empty
from stowage.operators.encryption import (
    SecretKey,
    decrypt_columns,
    is_encrypted,
    reencrypt_columns,
)
from stowage.operators.joins import lookup_join
from stowage.plans.catalog.model import (
    SOURCE_CREDENTIALS,
    WAREHOUSE_CREDENTIALS,
    Catalog,
)
from stowage.sources.stored_table import StoredTable

MIN_TOKEN_LENGTH = 32
_CREDENTIAL_KEY_COLUMNS = ["scope", "tenant_id", "field_name"]


def unpivot_credentials(catalog: Catalog) -> DataFrame:
    """Return one row per `scope`, `tenant_id` and `field_name`, with the `stored` credential."""

    def unpivot_table(
        scope: str, table: DataFrame, fields: tuple[str, ...]
    ) -> DataFrame:
        tenants = table.selectExpr(f"'{scope}' AS scope", "id AS tenant_id", *fields)
        return tenants.unpivot(
            ["scope", "tenant_id"], list(fields), "field_name", "stored"
        )

    return unpivot_table("group", catalog.client_group, WAREHOUSE_CREDENTIALS).union(
        unpivot_table("company", catalog.company, SOURCE_CREDENTIALS)
    )


def decrypt_credentials(catalog: Catalog, key: SecretKey) -> DataFrame:
    """Return each credential's `plaintext` and `state`.

    The state is 'empty', 'plain', 'decrypted' or 'invalid'.
    """
    stored = col("stored")
    credentials = unpivot_credentials(catalog).withColumn("plaintext", stored)
    state = (
        when(~is_non_empty(stored), "empty")
        .when(~is_encrypted(stored), "plain")
        .when(isnull("plaintext"), "invalid")
        .otherwise("decrypted")
    )
    decrypted = decrypt_columns(credentials, ["plaintext"], key)
    return decrypted.select(*_CREDENTIAL_KEY_COLUMNS, state.alias("state"), "plaintext")


def rotate_credentials(
    catalog: Catalog, old_key: SecretKey, new_key: bytes | str, output_dir: str
) -> Catalog:
    """Write the group and company tables with their credentials re-encrypted under `new_key`.

    Returns a catalog backed by those tables. Each value is decrypted and re-encrypted within one
    projection, so no plaintext reaches a shuffle file or the output.
    """

    def rotate_table(name: str, table: DataFrame, fields: tuple[str, ...]) -> DataFrame:
        target = StoredTable(table.sparkSession, f"{output_dir}/{name}")
        target.replace(reencrypt_columns(table, fields, "id", old_key, new_key))
        return target.read()

    return replace(
        catalog,
        client_group=rotate_table(
            "client_group", catalog.client_group, WAREHOUSE_CREDENTIALS
        ),
        company=rotate_table("company", catalog.company, SOURCE_CREDENTIALS),
    )


def build_rotation_report(
    before: Catalog, after: Catalog, old_key: SecretKey
) -> DataFrame:
    """Report the rotation `action` for each credential.

    The action is 'encrypted', 'rotated', 'failed' or 'empty' (nothing to rotate).
    """
    actions = decrypt_credentials(before, old_key).selectExpr(
        *_CREDENTIAL_KEY_COLUMNS,
        "decode(state, 'plain', 'encrypted', 'decrypted', 'rotated', 'invalid', 'failed', 'empty')"
        " AS action",
        "if(state = 'empty', NULL, length(plaintext)) AS plaintext_length",
    )
    return actions.join(unpivot_credentials(after), _CREDENTIAL_KEY_COLUMNS).selectExpr(
        *_CREDENTIAL_KEY_COLUMNS, "action", "stored AS new_value", "plaintext_length"
    )


def audit_credentials(catalog: Catalog, events: DataFrame) -> DataFrame:
    """Count each tenant's unencrypted credentials and flag short, shared or leaked tokens."""
    stored = col("stored")
    plaintext_counts = (
        unpivot_credentials(catalog)
        .filter((stored != "") & ~is_encrypted(stored))
        .groupBy("scope", "tenant_id")
        .agg(count("*").alias("plain_credentials"))
    )
    tenant_counts = (
        catalog.tokens.filter("token != ''")
        .groupBy("token")
        .agg(expr("count(*) holders"))
    )
    leak_counts = (
        events.filter("contains(detail, token)")
        .groupBy("token")
        .agg(count("*").alias("leaks"))
    )
    return (
        lookup_join(
            catalog.tokens,
            tenant_counts.join(leak_counts, "token", "left"),
            ["token"],
            "left",
        )
        .join(plaintext_counts, ["scope", "tenant_id"], "left")
        .selectExpr(
            "scope",
            "tenant_id",
            "int(nvl(plain_credentials, 0)) AS plain_credentials",
            f"holders IS NOT NULL AND length(token) < {MIN_TOKEN_LENGTH} AS weak_token",
            "nvl(holders, 0) > 1 AS shared_token",
            "nvl(leaks, 0) AS leaking_events",
        )
    )
