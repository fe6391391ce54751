"""Resolve tokens to tenants and build tenant profiles."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql.functions import expr, when

from stowage.operators.encryption import SecretKey
from stowage.operators.joins import lookup_join, union_all
from stowage.plans.catalog.model import (
    SCOPES,
    Catalog,
    access_state,
    tenant_identity_exprs,
)


def resolve_identity(df: DataFrame, catalog: Catalog) -> DataFrame:
    """Enrich each record with the tenant that matches its `scope` and `token`.

    Adds `tenant_id`, `group_id`, `group_name`, `company_name` ('' for a group) and `state`, all
    null if the token is unknown in that scope.
    """
    return lookup_join(df, catalog.token_owners, ["scope", "token"], "left")


def build_tenant_profiles(catalog: Catalog, key: SecretKey) -> DataFrame:
    """Return every group, company and agency with its inherited settings and token `state`.

    The state is 'unknown' if the token or an ancestor is missing. Usernames and passwords are
    omitted; hosts and database names are decrypted before the joins, once per owning tenant.
    """
    catalog = catalog.decrypted(
        key, only=["warehouse_host", "warehouse_database", "source_host"]
    )
    companies = lookup_join(catalog.companies, catalog.groups, ["group_id"], "left")
    agencies = lookup_join(catalog.agencies, companies, ["company_id"], "left")
    is_known = expr("token != '' AND group_enabled IS NOT NULL")
    profile_dfs = (
        df.selectExpr("*", *tenant_identity_exprs(scope)).withColumn(
            "state", when(is_known, access_state(scope)).otherwise("unknown")
        )
        for scope, df in zip(SCOPES, (catalog.groups, companies, agencies))
    )
    return union_all(profile_dfs).select(
        "scope",
        "tenant_id",
        "state",
        "group_name",
        "warehouse_host",
        "warehouse_port",
        "warehouse_database",
        "company_name",
        "source_type",
        "source_host",
        "source_port",
        "refresh_seconds",
        "agency_name",
    )
