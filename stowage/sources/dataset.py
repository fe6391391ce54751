"""Schemas and readers for the tables in a dataset directory.

Explicit schemas avoid a schema inference job and are required for streaming reads.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

SCHEMAS = {
    # Catalog tables. A group owns a warehouse, a company a source database, and an agency tasks.
    "client_group": """
        id BIGINT, name STRING, is_enabled BOOLEAN, group_token STRING, warehouse_host STRING,
        warehouse_port INT, warehouse_database STRING, warehouse_username STRING,
        warehouse_password STRING""",
    "company": """
        id BIGINT, group_id BIGINT, name STRING, is_enabled BOOLEAN, company_token STRING,
        verbose_logging BOOLEAN, refresh_seconds INT, source_type STRING, source_dsn STRING,
        source_host STRING, source_port INT, source_database STRING, source_username STRING,
        source_password STRING""",
    "agency": "id BIGINT, company_id BIGINT, name STRING, is_enabled BOOLEAN, agency_token STRING",
    "object_catalog": """
        id BIGINT, destination_table STRING, upsert_keys STRING, create_table_sql STRING,
        constraint_name STRING, create_constraint_sql STRING, is_enabled BOOLEAN""",
    "agency_task": """
        id BIGINT, agency_id BIGINT, object_catalog_id BIGINT, extract_sql STRING,
        schedule_seconds INT, is_active BOOLEAN, run_on_company_token BOOLEAN,
        last_run_at TIMESTAMP_NTZ, updated_at TIMESTAMP_NTZ""",
    # Snapshots of the task lists and connection settings cached by loaders.
    "config_snapshots": """
        snapshot_id BIGINT, fetched_at TIMESTAMP_NTZ, token STRING, settings STRING,
        configs ARRAY<STRUCT<
            id STRING, name STRING, schedule_seconds INT, extract_sql STRING, load_table STRING,
            upsert_keys ARRAY<STRING>, query_tabla_destino STRING, constraint_nombre STRING,
            query_constraint STRING, active BOOLEAN, last_run_at STRING>>""",
    # The run log, the request log, and raw requests that have not been logged yet.
    "client_events": """
        id BIGINT, created_at TIMESTAMP_NTZ, token STRING, group_name STRING, company_name STRING,
        config_id STRING, task_name STRING, event_type STRING, detail STRING, rows_loaded BIGINT,
        is_acknowledged INT""",
    "activity_log": """
        id BIGINT, created_at TIMESTAMP_NTZ, token STRING, company_name STRING, group_name STRING,
        method STRING, endpoint STRING, status_code INT, response_ms INT, error_detail STRING,
        client_ip STRING""",
    "api_requests": """
        request_id BIGINT, started_at TIMESTAMP_NTZ, finished_at TIMESTAMP_NTZ, x_token STRING,
        x_group_token STRING, x_agency_token STRING, method STRING, endpoint STRING,
        request_body STRING, status_code INT, response_body BINARY, client_ip STRING""",
    # Batched extracts from dealer management systems (DMS), in cursor order.
    "dms_customers": """
        seq BIGINT, batch_no INT, id BIGINT, idagency BIGINT, ndclientdms STRING, name STRING,
        email STRING, phone STRING, birth_date STRING, notes BINARY, credit_limit DOUBLE,
        updated_by STRING, timestamp_hex STRING, modified_at TIMESTAMP_NTZ""",
    "dms_services": """
        seq BIGINT, batch_no INT, idagency BIGINT, order_no BIGINT, ndclientdms STRING, vin STRING,
        service_to_perform STRING, servicer_to_performe STRING, servicer_to_performm STRING,
        servicer_to_perform STRING, service_to_performe STRING, kms INT, km INT, order_date STRING,
        order_status STRING, labor_hours DOUBLE, total DECIMAL(20,6), modified_at TIMESTAMP_NTZ""",
    "dms_invoices": """
        seq BIGINT, batch_no INT, idagency BIGINT, invoice_no STRING, order_no BIGINT,
        ndclientdms STRING, seller STRING, client_bussines_name STRING, client_busines_name STRING,
        client_business_name STRING, client_businness_name STRING, amount DECIMAL(20,6),
        paid BOOLEAN, issued_at TIMESTAMP_NTZ, due_date DATE, modified_at TIMESTAMP_NTZ""",
    # Workshop job card line items. `task_id` and `group_id` are dealer IDs, not catalog IDs.
    "vw_taller": """
        seq BIGINT, batch_no INT, idagency BIGINT, order_no BIGINT, task_id BIGINT, group_id BIGINT,
        sku STRING, quantity DECIMAL(20,6), visit_date STRING, remarks BINARY,
        modified_at TIMESTAMP_NTZ""",
}


def read_table(spark: SparkSession, data_dir: str, table_name: str) -> DataFrame:
    """Read `<data_dir>/<table_name>.parquet`, which can be a file or a directory."""
    return spark.read.schema(SCHEMAS[table_name]).parquet(
        f"{data_dir}/{table_name}.parquet"
    )


def read_table_stream(
    spark: SparkSession, input_dir: str, table_name: str, max_files: int | None = None
) -> DataFrame:
    """Stream a table from the Parquet files that arrive in `input_dir` or its subdirectories.

    `max_files` limits the files per micro-batch, so that a backlog is processed incrementally.
    """
    reader = spark.readStream.schema(SCHEMAS[table_name]).option(
        "recursiveFileLookup", True
    )
    if max_files is not None:
        reader = reader.option("maxFilesPerTrigger", max_files)
    return reader.parquet(input_dir)
