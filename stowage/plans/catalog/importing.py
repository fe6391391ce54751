"""Read the catalog from the SQL database where it is maintained."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import lit
from pyspark.sql.types import StructType

from stowage.operators.columns import canonicalize_columns
from stowage.operators.schema import align_to_schema, find_missing_columns
from stowage.plans.catalog.model import Catalog
from stowage.sources.dataset import SCHEMAS
from stowage.sources.jdbc import Database, read_relation

# Name mappings for legacy Spanish catalogs: English to Spanish for tables, the reverse for columns.
SPANISH_TABLES = {
    "client_group": "grupo",
    "company": "razon_social",
    "agency": "agencia",
    "object_catalog": "catalogo_objeto",
    "agency_task": "agencia_objeto",
}
SPANISH_COLUMNS = {
    "nombre": "name",
    "enabled": "is_enabled",
    "dwh_host": "warehouse_host",
    "dwh_port": "warehouse_port",
    "dwh_db": "warehouse_database",
    "dwh_user": "warehouse_username",
    "dwh_pass": "warehouse_password",
    "id_grupo": "group_id",
    "token": "company_token",
    "log_verbose": "verbose_logging",
    "dsn_odbc": "source_dsn",
    "origen_ip": "source_host",
    "origen_port": "source_port",
    "origen_db": "source_database",
    "usuario_sql": "source_username",
    "pass_sql": "source_password",
    "id_razon_social": "company_id",
    "tabla_destino": "destination_table",
    "query_tabla_destino": "create_table_sql",
    "constraint_nombre": "constraint_name",
    "query_constraint": "create_constraint_sql",
    "id_agencia": "agency_id",
    "id_objeto": "object_catalog_id",
    "active": "is_active",
}
# A catalog without this column predates other loaders, so its companies run all their tasks.
_MISSING_COLUMN_DEFAULTS = {"run_on_company_token": True}


def read_catalog(
    spark: SparkSession, database: Database, spanish: bool = False
) -> Catalog:
    """Read the catalog from a database. Missing columns with no default, such as some tokens, are null."""

    def read_table(name: str) -> DataFrame:
        df = read_relation(spark, database, SPANISH_TABLES[name] if spanish else name)
        df = canonicalize_columns(df, name, {name: SPANISH_COLUMNS} if spanish else {})
        schema = StructType.fromDDL(SCHEMAS[name])
        missing = [field.name for field in find_missing_columns(df.schema, schema)]
        filled_df = df.withColumns(
            {column: lit(_MISSING_COLUMN_DEFAULTS.get(column)) for column in missing}
        )
        return align_to_schema(filled_df, schema).select(*schema.names)

    return Catalog(**{name: read_table(name) for name in SPANISH_TABLES})
