"""The five catalog tables and the joins between them.

A group owns a warehouse and has companies. A company owns a source database and has agencies.
A task loads one object (a warehouse table definition) for one agency. A tenant at any of the three
levels may have a token, which a loader uses to run the tasks under that tenant.

The catalog grows with the business, so joins use `lookup_join`, which checks its size first.
"""

from __future__ import annotations

import hashlib
from collections.abc import Collection, Sequence
from dataclasses import dataclass, replace
from functools import cached_property

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import concat_ws, expr, lit, lower, sha2, struct

from stowage.functions.text import strip
from stowage.operators.encryption import SecretKey, decrypt_columns
from stowage.operators.joins import lookup_join, union_all
from stowage.sources.dataset import read_table

CATALOG_TABLES = ("client_group", "company", "agency", "object_catalog", "agency_task")
SCOPES = ("group", "company", "agency")
SOURCE_TYPES = ("sqlserver", "mysql", "postgresql")

# Defaults for settings that are missing from the catalog.
DEFAULT_SOURCE_TYPE = "sqlserver"
DEFAULT_SCHEDULE_SECONDS = 3600
DEFAULT_REFRESH_SECONDS = 60

# Run progress columns of a stored task table: the watermark, last batch and last attempt.
PROGRESS_COLUMNS = {
    "last_run_at": "TIMESTAMP_NTZ",
    "loaded_through": "INT",
    "attempted_at": "TIMESTAMP_NTZ",
}

# Credential columns, which may be encrypted.
WAREHOUSE_CREDENTIALS = (
    "warehouse_host",
    "warehouse_database",
    "warehouse_username",
    "warehouse_password",
)
SOURCE_CREDENTIALS = (
    "source_dsn",
    "source_host",
    "source_database",
    "source_username",
    "source_password",
)


class UnknownTokenError(LookupError):
    """The token does not match any tenant. Not retryable."""


class TenantDisabledError(PermissionError):
    """The token's tenant or one of its ancestors is disabled. It may be re-enabled later."""


@dataclass(frozen=True)
class Catalog:
    """The raw catalog tables, plus views with unambiguous column names and non-null flags."""

    client_group: DataFrame
    company: DataFrame
    agency: DataFrame
    object_catalog: DataFrame
    agency_task: DataFrame

    @classmethod
    def read(cls, spark: SparkSession, data_dir: str) -> Catalog:
        """Read the catalog from a dataset directory."""
        return cls(*(read_table(spark, data_dir, name) for name in CATALOG_TABLES))

    @cached_property
    def groups(self) -> DataFrame:
        """All groups."""
        return _tenant_view(self.client_group, "group")

    @cached_property
    def companies(self) -> DataFrame:
        """All companies, with `source_type` lower-cased and defaulted."""
        source_type = expr(
            f"nvl(nullif(lower(source_type), ''), '{DEFAULT_SOURCE_TYPE}')"
        )
        return _tenant_view(self.company, "company").withColumn(
            "source_type", source_type
        )

    @cached_property
    def agencies(self) -> DataFrame:
        """All agencies."""
        return _tenant_view(self.agency, "agency")

    @cached_property
    def objects(self) -> DataFrame:
        """All objects. `destination` is the trimmed, lower-cased destination table name."""
        return self.object_catalog.selectExpr(
            "id AS object_id",
            "is_enabled IS TRUE AS object_enabled",
            "* EXCEPT (id, is_enabled)",
        ).withColumn("destination", lower(strip("destination_table")))

    @cached_property
    def tasks(self) -> DataFrame:
        """All tasks, with the schedule defaulted. `config_id` is the string id used by loaders."""
        return self.agency_task.selectExpr(
            "id AS task_id",
            "string(id) AS config_id",
            "agency_id",
            "object_catalog_id AS object_id",
            "extract_sql",
            f"nvl(schedule_seconds, {DEFAULT_SCHEDULE_SECONDS}) AS schedule_seconds",
            "is_active IS TRUE AS is_active",
            "run_on_company_token IS TRUE AS run_on_company_token",
            "updated_at",
            *(name for name in PROGRESS_COLUMNS if name in self.agency_task.columns),
        )

    @cached_property
    def company_lineage(self) -> DataFrame:
        """Companies inner-joined to their group."""
        return lookup_join(self.companies, self.groups, ["group_id"])

    @cached_property
    def agency_lineage(self) -> DataFrame:
        """Agencies inner-joined to their company and group."""
        return lookup_join(self.agencies, self.company_lineage, ["company_id"])

    @cached_property
    def task_lineage(self) -> DataFrame:
        """Tasks inner-joined to their agency, company and group."""
        return lookup_join(self.tasks, self.agency_lineage, ["agency_id"])

    @cached_property
    def runnable_tasks(self) -> DataFrame:
        """Active tasks whose object, agency, company and group all exist and are enabled."""
        agencies = self.agency_lineage.filter(
            "agency_enabled AND company_enabled AND group_enabled"
        )
        tasks = lookup_join(self.tasks.filter("is_active"), agencies, ["agency_id"])
        return lookup_join(
            tasks, self.objects.filter("object_enabled"), ["object_id"]
        ).withColumn(
            "task_name", concat_ws(" | ", *(f"{scope}_name" for scope in SCOPES))
        )

    @cached_property
    def tokens(self) -> DataFrame:
        """Every tenant's `scope`, `tenant_id` and `token`, even if it has no token or parent."""
        levels = zip(SCOPES, (self.groups, self.companies, self.agencies))
        return union_all(
            df.selectExpr(*tenant_identity_exprs(scope)) for scope, df in levels
        )

    @cached_property
    def token_owners(self) -> DataFrame:
        """The tenant that owns each (`scope`, `token`), with its names and `state`.

        Tenants with a missing ancestor are excluded. If several share a token, the lowest id wins.
        """
        groups = self.groups.withColumn("company_name", lit(""))
        owner_dfs = (
            df.selectExpr("*", *tenant_identity_exprs(scope)).select(
                "scope",
                "token",
                struct(
                    "tenant_id",
                    "group_id",
                    "group_name",
                    "company_name",
                    access_state(scope),
                ).alias("owner"),
            )
            for scope, df in zip(
                SCOPES, (groups, self.company_lineage, self.agency_lineage)
            )
        )
        return (
            union_all(owner_dfs)
            .filter("token != ''")
            .groupBy("scope", "token")
            .agg(F.min("owner").alias("owner"))
            .select("scope", "token", "owner.*")
        )

    def decrypted(self, key: SecretKey, only: Collection[str] | None = None) -> Catalog:
        """Return the catalog with all credentials decrypted, or just the columns in `only`.

        Values that can't be decrypted become null.
        """

        def decrypt_credentials(
            df: DataFrame, credential_cols: Sequence[str]
        ) -> DataFrame:
            selected_cols = [
                name for name in credential_cols if only is None or name in only
            ]
            return decrypt_columns(df, selected_cols, key) if selected_cols else df

        return replace(
            self,
            client_group=decrypt_credentials(self.client_group, WAREHOUSE_CREDENTIALS),
            company=decrypt_credentials(self.company, SOURCE_CREDENTIALS),
        )

    def tasks_served_to(self, scope: str | None, token: str | None = None) -> DataFrame:
        """Return the runnable tasks served to a scope's loaders, optionally filtered by token.

        A company loader only gets tasks flagged `run_on_company_token`, so it can run alongside its
        agencies' loaders. With no scope or token, return the runnable tasks of all tenants.

        Raises:
            UnknownTokenError: the token does not match any tenant in the scope.
            TenantDisabledError: the token's tenant or one of its ancestors is disabled.
        """
        if scope is None and token is None:
            return self.runnable_tasks
        if scope not in SCOPES:
            raise ValueError(f"Unknown scope {scope!r}; use one of {SCOPES}.")
        tasks = self.runnable_tasks.filter(f"{scope}_token != ''")
        if scope == "company":
            tasks = tasks.filter("run_on_company_token")
        if token is None:
            return tasks
        owner = (
            self.token_owners.filter(f"scope = '{scope}'")
            .filter(_matches_token("token", token))
            .first()
        )
        if owner is None:
            raise UnknownTokenError(f"No {scope} has this token.")
        if owner.state != "ok":
            raise TenantDisabledError(
                f"The {scope} {owner.tenant_id} may not load: {owner.state}."
            )
        return tasks.filter(_matches_token(f"{scope}_token", token))


def tenant_identity_exprs(scope: str) -> tuple[str, str, str]:
    """Return SQL expressions for the `scope`, `tenant_id` and `token` of a tenant level."""
    return f"'{scope}' AS scope", f"{scope}_id AS tenant_id", f"{scope}_token AS token"


def access_state(scope: str) -> Column:
    """Build the `state` column: the highest disabled level from group to `scope`, or 'ok'."""
    levels = SCOPES[: SCOPES.index(scope) + 1]
    cases = " ".join(
        f"WHEN NOT {level}_enabled THEN '{level}_disabled'" for level in levels
    )
    return expr(f"CASE {cases} ELSE 'ok' END").alias("state")


def digest(text: str) -> str:
    """Hash a string, such as a token, with SHA-256 so it is safe in query plans and labels."""
    return hashlib.sha256(text.encode()).hexdigest()


def _matches_token(column: str, token: str) -> Column:
    return sha2(column, 256) == digest(token)


def _tenant_view(df: DataFrame, scope: str) -> DataFrame:
    return df.selectExpr(
        f"id AS {scope}_id",
        f"name AS {scope}_name",
        f"is_enabled IS TRUE AS {scope}_enabled",
        "* EXCEPT (id, name, is_enabled)",
    )
