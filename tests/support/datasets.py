"""Test helpers to write datasets, read them with Python or DuckDB, and generate edge-case data.

All tokens, passwords, names and malformed strings in this module are synthetic test data.
"""

from __future__ import annotations

import json
import random
from collections.abc import Callable, Mapping, Sequence
from datetime import date, datetime, timedelta
from decimal import Decimal
from functools import cache
from pathlib import Path
from types import SimpleNamespace
from typing import Any

import duckdb
import pyarrow as pa
import pyarrow.parquet as pq
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType

from stowage.sample import AS_OF
from stowage.sources.dataset import SCHEMAS
from tests.support.fernet import encrypt

Rows = list[dict[str, Any]]

# Maps each connection setting's JSON field aliases, in precedence order, to its default value.
# Deliberately duplicated from the library so that a mistake in its mapping fails a test.
CONNECTION_SETTINGS = {
    "origen_tipo source_type": "sqlserver",
    "origen_ip source_host": "",
    "origen_port source_port": 1433,
    "origen_db source_db source_database": "",
    "origen_user source_user source_username": "",
    "origen_pass source_pass source_password": "",
    "dsn_odbc source_dsn": "",
    "dwh_host warehouse_host": "",
    "dwh_port warehouse_port": 5432,
    "dwh_db warehouse_db warehouse_database": "",
    "dwh_user warehouse_user warehouse_username": "",
    "dwh_pass warehouse_pass warehouse_password": "",
}


@cache
def load(folder: str) -> SimpleNamespace:
    """Load every table in a dataset folder as a list of rows with attribute access to columns."""
    tables = {
        name: pq.read_table(f"{folder}/{name}.parquet").to_pylist() for name in SCHEMAS
    }
    return SimpleNamespace(
        **{
            name: [SimpleNamespace(**row) for row in rows]
            for name, rows in tables.items()
        }
    )


def run_sql(folder: str, sql: str) -> list[tuple]:
    """Run a DuckDB query against the tables in a dataset folder and return its rows."""
    with duckdb.connect() as connection:
        for name in SCHEMAS:
            connection.execute(f"CREATE VIEW {name} AS FROM '{folder}/{name}.parquet'")
        return connection.execute(sql).fetchall()


def create_df(spark: SparkSession, schema_ddl: str, rows: Sequence[tuple]) -> DataFrame:
    """Create a DataFrame from a DDL schema string and row tuples."""
    schema = StructType.fromDDL(schema_ddl)
    records = [dict(zip(schema.names, row, strict=True)) for row in rows]
    return spark.createDataFrame(
        pa.Table.from_pylist(records, to_arrow_schema(schema)), schema
    )


def write_rows(path: Path, table_name: str, rows: Rows) -> None:
    """Write rows to a Parquet file using the named table's schema. Missing columns are null."""
    path.parent.mkdir(parents=True, exist_ok=True)
    schema = to_arrow_schema(StructType.fromDDL(SCHEMAS[table_name]))
    pq.write_table(pa.Table.from_pylist(rows, schema), path)


def write(folder: Path, **tables: Rows) -> str:
    """Write a dataset folder and return its path. Omitted tables are written empty."""
    for name in SCHEMAS:
        write_rows(folder / f"{name}.parquet", name, tables.get(name, []))
    return str(folder)


_TOKENS = [
    f"{word}-token-0123456789-0123456789-01234" for word in ("ant", "bee", "cat", "dog")
]
_TOKENS += ["short", "ñ\U0001f699abcdefgh", "AB12"]
_REQUEST_TOKENS = [_TOKENS[0]] * 6 + _TOKENS + ["", "stranger", " SHORT\xa0", " "]
_CONFIG_IDS = ["1"] * 10 + [*map(str, range(2, 14)), "", "01", " 2", "x", "9" * 25]
_CODES = ["C1"] * 8 + [f"C{number}" for number in range(2, 14)]
_CODES += [
    None,
    "",
    "c1",
    "C1 ",
    "C1\0",
    "NÚM",
    "num",
    "NU\u0301M",
    "한",
    "\u1112\u1161\u11ab",
]
_LONG_CODES = ["\U0001f699" * 40, "x" * 41, "\U0001f699" * 255, "y" * 256]
_TEXT_VALUES = [None, None, "", " ", "oil", "Oil", "o\0il", "frenos \U0001f699" * 5]
_DATES = [
    None,
    "",
    " \u2003",
    "2024-02-29",
    " 2024-02-29\xa0",
    "2023-02-29",
    "0000-00-00 00:00:00",
]
_DATES += [
    "0000-01-01",
    "aaaa-mm-dd",
    "31/02/2024",
    "2024-01-01 99:99",
    "\0",
    "2024-1 -01",
    "n/a",
]
_AMOUNTS = [
    None,
    *map(Decimal, ["0", "1.00005", "-1.00005", "2.345", "99999999999999.99995"]),
]
_ERROR_DETAILS = [
    None,
    "",
    " \n\xa0",
    "one",
    "one\n",
    "\n\nLinkDown: try 12 of 13\r\n \n",
]
_ERROR_DETAILS += [
    " a\r\n\r\n  b\x0bc\x1cd\u2028 e 7 \n\n",
    "a\x1c",
    "x\ry\x85z",
    "p$w(1 user p$w(12",
]
_ERROR_DETAILS += [f"Refused: header {_TOKENS[0]}{_TOKENS[0]} and short, señal"]
_WATERMARKS = [
    None,
    "",
    " \t",
    "2025",
    "d'ayer",
    "2025-03-02",
    "20250302",
    "20250302T10:15",
]
_WATERMARKS += [
    "2025-02-30T01:10:21",
    "2025-03-02T24:00:00",
    "2025-03-02T10:15:60",
    "2025-0302",
]
_WATERMARKS += [" 2025-03-02T23:59:59.9999999-06:00\xa0", "2025-03-09 02:30:00.2+05:30"]
_WATERMARKS += ["0000-01-01", "2025-03-09T02:30Z", "2025-03-02Z"]
_WATERMARKS += ["2025-03-02T10:15:07.1234567891234", "0987-01-01"]
_MALFORMED_JSON_SUFFIXES = [
    ', {"_is_end": true}] junk',
    ', {"_end": ""}] junk',
    "] junk",
    ", {}",
]


def awkward(seed: int = 0) -> dict[str, Rows]:
    """Generate small tables of edge-case values, with nulls, ties, duplicates and skewed keys."""
    rng = random.Random(seed)

    def generate_value(pool: Sequence | Callable[[int], Any], row: int) -> Any:
        return pool(row) if callable(pool) else rng.choice(pool)

    def generate_rows(num_rows: int, **pools: Sequence | Callable[[int], Any]) -> Rows:
        row_numbers = range(1, num_rows + 1)
        return [
            {name: generate_value(pool, row) for name, pool in pools.items()}
            for row in row_numbers
        ]

    return (
        _generate_catalog_tables(generate_rows)
        | _generate_snapshot_tables(generate_rows)
        | _generate_log_tables(generate_rows, rng)
        | _generate_extract_tables(generate_rows, rng)
    )


def _timestamps_before(*seconds_before: float) -> list[datetime]:
    return [AS_OF - timedelta(seconds=seconds) for seconds in seconds_before]


def _same_pool_for_columns(column_names: str, pool: Sequence) -> Mapping[str, Sequence]:
    return dict.fromkeys(column_names.split(), pool)


def _generate_catalog_tables(generate_rows: Callable[..., Rows]) -> dict[str, Rows]:
    encrypted = encrypt("señal".encode())
    credentials = [
        None,
        "",
        "user",
        "p$w(1",
        "p$w(12",
        "enc:x",
        encrypted,
        f"ENC: {encrypted[4:]}\r\n",
    ] * 2
    credentials += [
        encrypted[:-1],
        encrypted[:40],
        "ENC:",
        "ENC:¿?",
        encrypt(b"lost", bytes(32)),
    ]
    credentials += [
        encrypt(b"\xff"),
        encrypt(b"x", padded=False),
        encrypt(b""),
        encrypt(b"long" * 40),
    ]
    tenant_pools = {
        "id": int,
        "name": ["Norte", "Sur | Este", ""],
        "is_enabled": lambda row: {4: False, 5: None}.get(row, True),
    }
    tokens = [*_TOKENS, None, ""]
    object_specs = [
        ("customers", "idAgency, ndClientDMS"),
        (" Customers\xa0", None),
        ("customers", "id, IDAGENCY,\tndClientDMS, idagency"),
        ("customers", "id, birth_date"),
        ("Services", " order_no,,"),
        ("services", "idAgency, nope, km, nope"),
        ("invoices", ""),
        ("invoices", "idAgency, invoice_no, Client_Bussines_Name"),
        ("customer_vehicle", "VIN,idAgency,ndClientDMS"),
        ("customer_vehicle ", "vin"),
        ("stock", " , "),
        ("services", "vin"),
        ("invoices", "seller"),
        ("workshop_visits", " , "),
        ("workshop_visits", "group_id, task_id"),
    ]
    return {
        "client_group": generate_rows(
            6,
            **tenant_pools,
            group_token=tokens,
            warehouse_port=[None, 0, 5432],
            **_same_pool_for_columns("warehouse_host warehouse_database", credentials),
            **_same_pool_for_columns(
                "warehouse_username warehouse_password", credentials
            ),
        ),
        "company": generate_rows(
            10,
            **tenant_pools,
            group_id=lambda row: [1, 1, 2, 1, 2, 3, 4, 5, 99, 1][row - 1],
            company_token=tokens,
            verbose_logging=[True, False, None],
            refresh_seconds=[None, 0, 30, 90, -5],
            source_type=[None, "", "MySQL", "sqlserver", "postgresql"] * 2
            + [" mysql", "flat"],
            source_port=[None, 1433],
            source_dsn=[None, "", " ", "dsn"],
            **_same_pool_for_columns(
                "source_host source_database source_username source_password",
                credentials,
            ),
        ),
        "agency": generate_rows(
            14,
            **tenant_pools,
            company_id=lambda row: [2, 1, 3, 1, 1, 6, 10, 1, 4, 5, 7, 8, 9, 99][
                row - 1
            ],
            agency_token=tokens,
        ),
        "object_catalog": generate_rows(
            len(object_specs),
            id=int,
            destination_table=lambda row: object_specs[row - 1][0],
            upsert_keys=lambda row: object_specs[row - 1][1],
            is_enabled=lambda row: {12: False, 13: None}.get(row, True),
            **_same_pool_for_columns(
                "create_table_sql constraint_name create_constraint_sql",
                [None, "", " "],
            ),
        ),
        "agency_task": generate_rows(
            160,
            id=int,
            agency_id=[1, 1, 1, 2, 3, *range(1, 16)],
            object_catalog_id=range(1, len(object_specs) + 2),
            extract_sql=[
                "SELECT 1",
                "-- {last_run}\n'{last_run}'",
                "'{last_run}'",
                "{LAST_RUN}",
            ],
            schedule_seconds=[None, 0, 1, 61, 3600, 3600, 7200, 2**31 - 1],
            **_same_pool_for_columns(
                "is_active run_on_company_token", [True] * 6 + [False, None]
            ),
            **_same_pool_for_columns(
                "last_run_at updated_at",
                [None, *_timestamps_before(0, 77400, 86399.9996, 0.5)],
            ),
        ),
    }


def _generate_snapshot_tables(generate_rows: Callable[..., Rows]) -> dict[str, Rows]:
    setting_pools = {
        alias: (
            [None, "", 0, 6543]
            if isinstance(default, int)
            else [None, "", 0, "0", " MySQL"]
        )
        for aliases, default in CONNECTION_SETTINGS.items()
        for alias in aliases.split()
    }
    valid_json = [json.dumps(record) for record in generate_rows(12, **setting_pools)]
    config_lists = [
        generate_rows(
            size,
            id=[None, "1", "1", "2", "3", "4", "03"],
            schedule_seconds=[None, 3600, 61],
            extract_sql=[None, "x > '{last_run}' OR y > '{last_run}'", "{LAST_RUN}"],
            load_table=["services", "Services", None],
            upsert_keys=[None, [], ["a", "b"], ["b", "a"], ["a", None, "b"]],
            active=[True, False, None],
            last_run_at=_WATERMARKS,
            **_same_pool_for_columns(
                "name query_tabla_destino constraint_nombre query_constraint",
                [None, None, ""],
            ),
        )
        for size in list(range(9)) * 4
    ]
    invalid_json = [
        None,
        "",
        "null",
        "{}",
        f"[{valid_json[0]}]",
        valid_json[1][:-9],
        valid_json[2] + " x",
    ]
    invalid_json += [valid_json[3] + suffix for suffix in _MALFORMED_JSON_SUFFIXES]
    return {
        "config_snapshots": generate_rows(
            70,
            snapshot_id=int,
            fetched_at=_timestamps_before(-5, 0, 0, 10, 500, 86400),
            token=_REQUEST_TOKENS,
            settings=[
                *valid_json,
                *invalid_json,
                '{"Source_Host": "x", "dwh_db": "a", "dwh_db": "b"}',
            ],
            configs=[
                None,
                [None],
                *config_lists,
                *([None, *entries] for entries in config_lists[:5]),
            ],
        )
    }


def _generate_log_tables(
    generate_rows: Callable[..., Rows], rng: random.Random
) -> dict[str, Rows]:
    base_offsets = (0, 3600, 21600, 43200, 77400, 172800, 259200, 400000)
    deltas = (-0.5, 0, 1e-6, 60, 120.25, 1800)
    timestamps = _timestamps_before(
        *(offset + delta for offset in base_offsets for delta in deltas)
    )
    name_pools = _same_pool_for_columns("group_name company_name", [None, "", "Norte"])
    ip_addresses = [None, "", "10.0.0.1", "10.0.0.1", "::1"]
    event_payloads = generate_rows(
        40,
        config_id=[*_CONFIG_IDS, 1, 7, -1, "007", None],
        event_type=["ok"] * 5 + ["error", "OK", None, 3],
        task_name=["a | b", None, 5],
        detail=_ERROR_DETAILS,
        rows_loaded=[
            None,
            0,
            12,
            12,
            12,
            "12",
            "-3",
            2**63 - 1,
            2**63,
            1.5,
            "many",
            "",
            True,
        ],
        extra=[{"config_id": "2"}],
    )
    request_bodies = [
        json.dumps(
            {name: value for name, value in payload.items() if rng.random() < 0.9}
        )
        for payload in event_payloads
    ]
    request_bodies += [
        None,
        "",
        "{}",
        "null",
        "7",
        "{'detail': 'x'}",
        '[{"detail": "x"}]',
        "{} {}",
        '{"a',
    ]
    request_bodies += [
        '{"event_type": "ok", "config_id": 1}' + suffix
        for suffix in _MALFORMED_JSON_SUFFIXES
    ]
    path_ids = ["1"] * 6 + [
        "2",
        "3",
        "5",
        "007",
        "55",
        "400",
        "9999",
        "9" * 19,
        "x",
        "1\n",
        "٣",
    ]
    api_calls = [("POST", "/client-event")] * 40
    api_calls += [("GET", "/client-event"), ("GET", "/configs/1/last_run")]
    api_calls += [("PUT", f"/configs/{path_id}/last_run") for path_id in path_ids] * 2
    api_calls += [
        ("PUT", f"/monitor/events/{path_id}/ack")
        for path_id in [*path_ids, *range(10, 40)]
    ]
    api_calls += [("PUT", "/configs/1/last_run\n"), ("PUT", "/monitor/events/4/ack/")]
    requests = generate_rows(
        500,
        request_id=int,
        call=api_calls,
        request_body=request_bodies,
        status_code=[None, 200, 202, 399, 400, 503],
        response_body=[None, b"", b"denied", b"a\xffb\xe2\x82\xed\xa0\x80"],
        client_ip=ip_addresses,
        **_same_pool_for_columns(
            "started_at finished_at",
            _timestamps_before(0, 0.0019, 30, 60, 60.000001, 119, 240, 77400),
        ),
        **_same_pool_for_columns(
            "x_token x_group_token x_agency_token", _REQUEST_TOKENS + [None] * 20
        ),
    )
    for request in requests:
        request["method"], request["endpoint"] = request.pop("call")
    return {
        "client_events": generate_rows(
            700,
            id=int,
            created_at=timestamps,
            token=_REQUEST_TOKENS,
            config_id=_CONFIG_IDS,
            task_name=["", "a | b |\tc ", "plain", "a|"],
            event_type=["ok"] * 6 + ["error"] * 5 + ["warn", "ERROR", "error ", ""],
            detail=_ERROR_DETAILS,
            rows_loaded=[0, 100, 100, 101, 102, 104, 106, 111, -7, 10**12],
            is_acknowledged=[0, 0, 1],
            **name_pools,
        ),
        "activity_log": generate_rows(
            400,
            id=int,
            created_at=timestamps,
            token=[*_REQUEST_TOKENS, None],
            method=["GET", "PUT"],
            endpoint=[
                "/configs",
                "/Configs/",
                "/configs/12/last_run",
                "/configs/7/last_run",
                "/٣",
            ],
            status_code=[200, 200, 399, 400, 401, 403, 500],
            response_ms=range(-2, 900),
            error_detail=_ERROR_DETAILS,
            client_ip=ip_addresses,
            **name_pools,
        ),
        "api_requests": requests + rng.choices(requests, k=80),
    }


def _generate_extract_tables(
    generate_rows: Callable[..., Rows], rng: random.Random
) -> dict[str, Rows]:
    seq_values = rng.sample(range(-50, 5000), 500)
    timestamps = [
        None,
        datetime(1899, 5, 1),
        datetime(1900, 1, 1),
        *_timestamps_before(0, 0, 0.5, 77400, 86400),
    ]
    common_pools = {
        "seq": lambda row: seq_values[row - 1],
        "batch_no": [0, 1, 1, 3, 10],
        "idagency": [1] * 6 + [*range(2, 9), 99, None],
        "modified_at": [*timestamps, *_timestamps_before(*range(1000, 300000, 20000))],
    }
    service_aliases = (
        "service_to_perform servicer_to_performe servicer_to_performm servicer_to_perform "
        "service_to_performe"
    )
    business_name_aliases = "client_bussines_name client_busines_name client_business_name client_businness_name"
    order_numbers = [1] * 8 + [*range(2, 20), -4, None]
    return {
        "dms_customers": generate_rows(
            500,
            **common_pools,
            id=[None, *range(9)],
            ndclientdms=[*_CODES, *_LONG_CODES],
            name=[*_TEXT_VALUES, "\0" * 28 + "abcd"],
            email=[
                None,
                " ",
                *["desk@a.example"] * 40,
                *(f" P{n}@a.example" for n in range(60)),
            ],
            phone=[None, "n/a", *(f"({n}) 55-{n}" for n in range(90))],
            notes=[
                None,
                b"",
                b"a\0b",
                b"a\xffb\xf0\x9f\x9a",
                "ñ".encode() * 300,
                b"0000-00-00",
            ],
            credit_limit=[None, 0.0, 1.5],
            **_same_pool_for_columns("birth_date updated_by timestamp_hex", _DATES),
        ),
        "dms_services": generate_rows(
            400,
            **common_pools,
            order_no=order_numbers,
            order_date=_DATES,
            labor_hours=[None, 0.1, 2.0],
            total=_AMOUNTS,
            **_same_pool_for_columns("ndclientdms vin", _CODES),
            **_same_pool_for_columns("kms km", [None, 0, -1, 120]),
            **_same_pool_for_columns(f"{service_aliases} order_status", _TEXT_VALUES),
        ),
        "dms_invoices": generate_rows(
            300,
            **common_pools,
            invoice_no=[*_CODES, *_LONG_CODES],
            order_no=order_numbers,
            ndclientdms=_CODES,
            amount=_AMOUNTS,
            paid=[None, True, False],
            issued_at=timestamps,
            due_date=[None, date(2025, 3, 9), date(2025, 3, 10)],
            **_same_pool_for_columns(f"{business_name_aliases} seller", _TEXT_VALUES),
        ),
        "vw_taller": generate_rows(
            200,
            **common_pools
            | {
                "modified_at": [
                    None,
                    *_timestamps_before(86400.0015, 40000.0005, 0.0005, -1),
                ]
            },
            **_same_pool_for_columns("order_no task_id group_id", [None, 1, 2]),
            sku=_CODES,
            quantity=_AMOUNTS,
            visit_date=_DATES,
            remarks=[None, b"a\0\xff"],
        ),
    }
