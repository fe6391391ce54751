"""Row-by-row Python reference implementations for jobs that can't be expressed in plain SQL.

Each job's reference function takes a loaded dataset and returns that job's expected rows.
"""

from __future__ import annotations

import calendar
import json
import re
from collections import Counter, defaultdict
from collections.abc import Callable, Iterable, Iterator
from contextlib import suppress
from datetime import datetime, timedelta
from decimal import ROUND_HALF_UP, Decimal
from itertools import pairwise
from types import SimpleNamespace
from typing import Any

from stowage.plans.catalog.model import SOURCE_CREDENTIALS, WAREHOUSE_CREDENTIALS
from stowage.plans.catalog.snapshots import TRACKED_TASK_FIELDS
from tests.support.datasets import CONNECTION_SETTINGS
from tests.support.fernet import decrypt

Data = Row = SimpleNamespace
Result = Iterator[tuple]

_EXTRACT_TABLES = ("customers", "services", "invoices")
_COLUMN_ALIASES = {
    "service": "service_to_perform",
    "km": "kms",
    "client_bus": "client_bussines_name",
}


def get_fields(row: Row, names: str) -> tuple:
    return tuple(getattr(row, name) for name in names.split())


def group_by(rows: Iterable, key: Callable[[Any], Any]) -> dict[Any, list]:
    groups = defaultdict(list)
    for row in rows:
        groups[key(row)].append(row)
    return groups


def _strip_nul(value: Any) -> Any:
    return value.replace("\0", "") if isinstance(value, str) else value


def _decoded(data: bytes | None) -> str | None:
    return None if data is None else data.decode(errors="replace")


def _is_invalid_date(text: str) -> bool:
    if not re.match(r"(?s)....-..-..", text):
        return False
    parts = re.match(r"([0-9]{4})-(0[1-9]|1[0-2])-([0-9]{2})", text)
    year, month, day = map(int, parts.groups()) if parts else (0, 0, 0)
    return not (year and 1 <= day <= calendar.monthrange(year, month)[1])


def _valid_date_or_none(text: str | None) -> str | None:
    return (
        text if text and text.strip() and not _is_invalid_date(text.strip()) else None
    )


def _latest_by_key(rows: Iterable[Row], key: Callable[[Row], Any]) -> dict[Any, Row]:
    return {
        key(row): row for row in sorted(rows, key=lambda row: (row.batch_no, row.seq))
    }


def _most_recent_rows(rows: Iterable[Row], limit: int) -> list[Row]:
    return sorted(rows, key=lambda row: (row.created_at, row.id), reverse=True)[:limit]


def _mask_token(token: str | None) -> str:
    return f"{(token or '')[:8]}..."


def _split_names(names_csv: str | None) -> list[str]:
    return list(filter(None, map(str.strip, (names_csv or "").split(","))))


def _parse_json_object(text: str | None) -> dict | None:
    try:
        value = json.loads(text or "")
    except ValueError:
        return None
    return value if isinstance(value, dict) else None


def _iter_tenant_hierarchies(data: Data) -> Iterator[tuple[str, list[Row | None]]]:
    """Yield each tenant's scope and hierarchy, group first, with None for missing ancestors."""
    groups = {group.id: group for group in data.client_group}
    companies = {
        company.id: [groups.get(company.group_id), company] for company in data.company
    }
    yield from (("group", [group]) for group in data.client_group)
    yield from (("company", hierarchy) for hierarchy in companies.values())
    for agency in data.agency:
        yield "agency", [*companies.get(agency.company_id, [None, None]), agency]


def _iter_tasks_with_tenants(data: Data) -> Iterator[tuple[Row, Row, Row, Row]]:
    hierarchies = {
        h[-1].id: h for scope, h in _iter_tenant_hierarchies(data) if scope == "agency"
    }
    for task in data.agency_task:
        if all(hierarchy := hierarchies.get(task.agency_id, [None])):
            yield *hierarchy, task


def runnable_tasks(data: Data) -> Iterator[tuple[Row, Row, Row, Row, Row]]:
    enabled_objects = {
        catalog_obj.id: catalog_obj
        for catalog_obj in data.object_catalog
        if catalog_obj.is_enabled
    }
    for *tenants, task in _iter_tasks_with_tenants(data):
        if task.is_active and task.object_catalog_id in enabled_objects:
            if all(tenant.is_enabled for tenant in tenants):
                yield *tenants, task, enabled_objects[task.object_catalog_id]


def _resolve_upsert_key(
    data: Data, kind: Row
) -> tuple[str, list[str], list[str], bool] | None:
    table = kind.destination_table.strip().lower()
    if table == "customer_vehicle":
        columns = ["idagency", "ndclientdms", "vin"]
    elif hasattr(data, f"dms_{table}"):
        columns = list(vars(getattr(data, f"dms_{table}")[0]))
    else:
        return None
    key = [
        name
        for name in Counter(map(str.lower, _split_names(kind.upsert_keys)))
        if name in columns
    ]
    if table == "customers" and (not key or {"idagency", "ndclientdms"} <= set(key)):
        return (
            table,
            columns,
            [n for n in key if n != "id"] or ["idagency", "ndclientdms"],
            True,
        )
    return table, columns, key, False


def null_invalid_dates(data: Data) -> Result:
    for row in data.dms_customers:
        dates = map(_valid_date_or_none, (row.birth_date, row.updated_by))
        yield row.seq, *dates, row.email, row.timestamp_hex, row.modified_at


def clean_text_cells(data: Data) -> Result:
    for row in data.dms_customers:
        notes = _decoded(row.notes)
        cells = (
            row.ndclientdms,
            row.name and row.name[:30],
            row.email,
            notes and notes[:200],
        )
        yield row.seq, *map(_strip_nul, cells)


def cleaning_impact(data: Data) -> Result:
    for agency_id, rows in group_by(
        data.dms_customers, lambda row: row.idagency
    ).items():
        dates = [row.birth_date.strip() for row in rows if row.birth_date is not None]
        keys = {row.ndclientdms for row in rows}
        cells = [[*vars(row).values(), _decoded(row.notes)] for row in rows]
        yield (
            agency_id,
            len(rows),
            dates.count(""),
            sum(map(_is_invalid_date, dates)),
            sum(
                bool(row.notes) and _decoded(row.notes).encode() != row.notes
                for row in rows
            ),
            sum(
                any(isinstance(cell, str) and "\0" in cell for cell in row)
                for row in cells
            ),
            len(keys) - len(set(map(_strip_nul, keys))),
        )


def sync_customers(data: Data) -> Result:
    """Yield the latest cleaned record for each customer, excluding the generated id."""
    for row in _latest_by_key(
        data.dms_customers, lambda r: (r.idagency, _strip_nul(r.ndclientdms))
    ).values():
        cells = (
            *get_fields(row, "idagency ndclientdms name email phone"),
            *(
                _valid_date_or_none(row.birth_date),
                _decoded(row.notes),
                row.credit_limit,
            ),
            *(_valid_date_or_none(row.updated_by), row.timestamp_hex, row.modified_at),
        )
        yield tuple(map(_strip_nul, cells))


def append_keyless_invoices(data: Data) -> Result:
    """Yield every cleaned invoice row, excluding the generated id."""
    for row in data.dms_invoices:
        names = [
            cell
            for name, cell in vars(row).items()
            if "_name" in name and cell is not None
        ]
        amount = row.amount and row.amount.quantize(Decimal("0.0001"), ROUND_HALF_UP)
        yield (
            *get_fields(row, "seq batch_no idagency"),
            *map(_strip_nul, (row.invoice_no, names[-1] if names else None)),
            *(None if abs(amount or 0) >= 10**14 else amount, row.paid, row.issued_at),
        )


def _to_warehouse_row(row: Row) -> dict:
    """Coalesce an extracted row's aliased columns and clean its text values."""
    merged = {}
    for name, value in vars(row).items():
        for prefix, canonical_name in _COLUMN_ALIASES.items():
            name = canonical_name if name.startswith(prefix) else name
        merged[name] = merged.get(name) if value is None else value
    for name, value in merged.items():
        if isinstance(value, bytes):
            value = _decoded(value)
        elif isinstance(value, str) and "date" in name:
            value = _valid_date_or_none(value)
        merged[name] = _strip_nul(value)
    return merged


def _iter_runnable_tasks(
    data: Data, *destinations: str
) -> Iterator[tuple[tuple, list[str], list[dict]]]:
    """Yield each runnable task's context, upsert key and sorted agency rows, in load order."""
    tables = {
        name: getattr(data, f"dms_{name}", data.vw_taller) for name in destinations
    }
    rows = {
        name: group_by(
            map(_to_warehouse_row, _latest_by_key(table, id).values()),
            lambda row: row["idagency"],
        )
        for name, table in tables.items()
    }
    for context in sorted(
        runnable_tasks(data), key=lambda context: (context[1].id, context[3].id)
    ):
        _, _, agency, _, catalog_obj = context
        if (name := catalog_obj.destination_table.strip().lower()) in tables:
            configured_keys = dict.fromkeys(
                map(str.lower, _split_names(catalog_obj.upsert_keys))
            )
            key = [
                column
                for column in configured_keys
                if column in _to_warehouse_row(tables[name][0])
            ]
            if name == "customers" and (
                not key or {"idagency", "ndclientdms"} <= set(key)
            ):
                key = [column for column in key if column != "id"] or [
                    "idagency",
                    "ndclientdms",
                ]
            yield context, key, rows[name][agency.id]


def _run_task(
    task: Row, key: list[str], rows: list[dict], watermark: datetime | None
) -> tuple:
    """Simulate a task run and return the extracted count, loaded count and next watermark."""
    if "{last_run}" in task.extract_sql:
        since = watermark or datetime(1900, 1, 1)
        since += timedelta(microseconds=-(since.microsecond % 1000) if key else 1)
        rows = [
            row for row in rows if row["modified_at"] and row["modified_at"] >= since
        ]
    loaded_keys = {tuple(row[name] for name in key or ["seq"]) for row in rows}
    timestamps = filter(None, (row["modified_at"] for row in rows))
    return len(rows), len(loaded_keys), max(timestamps, default=watermark)


def run_load_cycle(data: Data) -> Result:
    for (group, company, _, task, _), key, rows in _iter_runnable_tasks(
        data, *_EXTRACT_TABLES
    ):
        source_type = (company.source_type or "sqlserver").lower()
        has_dsn = source_type == "sqlserver" and (company.source_dsn or "").strip()
        can_connect = group.warehouse_host and (company.source_host or has_dsn)
        can_connect = can_connect and source_type in (
            "sqlserver",
            "mysql",
            "postgresql",
        )
        run_result = _run_task(task, key, rows if can_connect else [], task.last_run_at)
        yield task.id, "ok" if can_connect else "error", *run_result


def run_due_cycles(data: Data) -> Result:
    for (*_, task, _), key, rows in _iter_runnable_tasks(
        data, *_EXTRACT_TABLES, "workshop_visits"
    ):
        seconds = task.schedule_seconds
        interval = timedelta(seconds=3600 if seconds is None else seconds)
        last_run = watermark = None
        for now in (
            datetime(2025, 3, 9) + timedelta(hours=hours) for hours in (0, 8, 16, 24)
        ):
            if last_run is None or now - last_run >= interval:
                available_rows = [
                    row for row in rows if (row["modified_at"] or now) <= now
                ]
                *counts, watermark = _run_task(task, key, available_rows, watermark)
                last_run = now
                yield now, task.id, *counts, watermark


def isolate_failed_loads(data: Data) -> Result:
    tasks = list(_iter_runnable_tasks(data, "services"))
    tables = defaultdict(set)
    checkpoints = {}
    for batch in sorted({row.batch_no for row in data.dms_services}):
        for (_, _, agency, task, catalog_obj), _, rows in tasks:
            pending_rows = (
                row
                for row in rows
                if checkpoints.get(task.id, -1) < row["batch_no"] <= batch
            )
            deduplicated, table = {
                row["order_no"]: row for row in pending_rows
            }, tables[agency.id, catalog_obj.id]
            if any((row["kms"] or 0) < 0 for row in deduplicated.values()):
                yield batch, task.id, "error", 0, checkpoints.get(task.id), len(table)
            else:
                checkpoints[task.id] = batch
                table.update(deduplicated)
                yield batch, task.id, "ok", len(deduplicated), batch, len(table)


def load_group_warehouses(data: Data) -> Result:
    warehouse_rows = {}
    for (group, _, _, task, catalog_obj), key, rows in _iter_runnable_tasks(
        data, *_EXTRACT_TABLES
    ):
        ddl = catalog_obj.create_table_sql or ""
        max_lengths = re.findall(r"(\w+) VARCHAR\((\d+)\)", ddl)
        scales = {"amount": 4, "total": 4} | dict(
            re.findall(r"(\w+) DECIMAL\(18,(\d)", ddl)
        )
        for row in map(dict, rows):
            fits_schema = all(
                len(row.get(name) or "") <= int(length) for name, length in max_lengths
            )
            for name in (name for name in scales if row.get(name) is not None):
                row[name] = row[name].quantize(
                    Decimal(f"1e-{scales[name]}"), ROUND_HALF_UP
                )
                fits_schema &= len(row[name].as_tuple().digits) <= 18
            row_key = tuple(map(row.get, key)) or (task.id, row["seq"])
            if fits_schema and None not in row_key:
                warehouse_rows[group.id, catalog_obj.id, row_key] = row
    output_columns = (
        "seq idagency ndclientdms order_no invoice_no amount total modified_at".split()
    )
    return (
        (*warehouse_key[:2], *map(row.get, output_columns))
        for warehouse_key, row in warehouse_rows.items()
    )


def link_customer_identities(data: Data) -> Result:
    group_ids = {
        h[2].id: h[1].group_id
        for scope, h in _iter_tenant_hierarchies(data)
        if scope == "agency" and h[1]
    }
    valid_rows = (
        r
        for r in data.dms_customers
        if r.idagency in group_ids and r.ndclientdms is not None
    )
    customers = _latest_by_key(
        valid_rows, lambda row: (row.idagency, _strip_nul(row.ndclientdms))
    )
    seqs_by_contact = defaultdict(list)
    for row in customers.values():
        group_id = group_ids[row.idagency]
        seqs_by_contact[group_id, "email", (row.email or "").strip().lower()].append(
            row.seq
        )
        seqs_by_contact[
            group_id, "phone", re.sub("[^0-9]", "", row.phone or "")
        ].append(row.seq)
    components = {row.seq: {row.seq} for row in customers.values()}
    for (_, _, contact), members in seqs_by_contact.items():
        if contact and len(members) <= 20:
            merged = set().union(*(components[member] for member in members))
            components |= dict.fromkeys(merged, merged)
    for key, row in customers.items():
        yield *key, group_ids[row.idagency], min(components[row.seq]), len(
            components[row.seq]
        )


def resolve_upsert_keys(data: Data) -> Result:
    for catalog_obj in data.object_catalog:
        if resolved := _resolve_upsert_key(data, catalog_obj):
            table, columns, key, drops_id = resolved
            unmatched = [
                name
                for name in _split_names(catalog_obj.upsert_keys)
                if name.lower() not in columns
            ]
            mode = {0: "append", len(columns): "insert_missing"}.get(len(key), "upsert")
            tasks = (
                task
                for task in data.agency_task
                if task.object_catalog_id == catalog_obj.id
            )
            yield from (
                (task.id, table, key, unmatched, drops_id, mode) for task in tasks
            )


def group_tasks(data: Data) -> Result:
    eligible_tasks = (
        context for context in runnable_tasks(data) if context[0].group_token
    )
    for contexts in group_by(eligible_tasks, lambda context: context[0].id).values():
        contexts.sort(key=lambda context: (context[1].id, context[3].id))
        for position, (group, company, agency, task, catalog_obj) in enumerate(
            contexts, 1
        ):
            yield (
                *(task.id, group.id, company.id, position),
                " | ".join(tenant.name for tenant in (group, company, agency)),
                *(
                    catalog_obj.destination_table,
                    _split_names(catalog_obj.upsert_keys),
                    task.extract_sql,
                ),
                3600 if task.schedule_seconds is None else task.schedule_seconds,
                *((company.source_type or "sqlserver").lower(), company.source_port),
                *(decrypt(getattr(company, name)) for name in SOURCE_CREDENTIALS),
            )


def tenant_profiles(data: Data) -> Result:
    for scope, hierarchy in _iter_tenant_hierarchies(data):
        group, company, agency = [*hierarchy, None, None][:3]
        state = "unknown"
        warehouse = [None] * 4
        source = [None] * 5
        if all(hierarchy) and getattr(hierarchy[-1], f"{scope}_token"):
            levels = zip(("group", "company", "agency"), hierarchy)
            state = next(
                (f"{name}_disabled" for name, row in levels if not row.is_enabled), "ok"
            )
        if group:
            host = decrypt(group.warehouse_host)
            database = decrypt(group.warehouse_database)
            warehouse = group.name, host, group.warehouse_port, database
        if company:
            source_type = (company.source_type or "sqlserver").lower()
            host = decrypt(company.source_host)
            source = (
                company.name,
                source_type,
                host,
                company.source_port,
                company.refresh_seconds,
            )
        yield scope, hierarchy[
            -1
        ].id, state, *warehouse, *source, agency and agency.name


def loader_settings(data: Data) -> Result:
    active_companies = group_by(
        (context[1] for context in runnable_tasks(data)), lambda row: row.group_id
    )
    for scope, hierarchy in _iter_tenant_hierarchies(data):
        if all(row and row.is_enabled for row in hierarchy) and getattr(
            hierarchy[-1], f"{scope}_token"
        ):
            group, companies, source = (
                hierarchy[0],
                hierarchy[1:2] or active_companies[hierarchy[0].id],
                [None] * 7,
            )
            refresh_seconds = min(
                filter(None, (row.refresh_seconds for row in companies)), default=60
            )
            for company in hierarchy[1:2]:
                refresh_seconds = 0 if company.refresh_seconds == 0 else refresh_seconds
                source = [
                    (company.source_type or "sqlserver").lower(),
                    company.source_port,
                ]
                source += [
                    decrypt(getattr(company, name)) for name in SOURCE_CREDENTIALS
                ]
            warehouse = (
                decrypt(getattr(group, name)) for name in WAREHOUSE_CREDENTIALS
            )
            is_verbose = any(row.verbose_logging for row in companies)
            base_fields = (
                scope,
                hierarchy[-1].id,
                is_verbose,
                refresh_seconds,
                group.warehouse_port,
            )
            yield *base_fields, *warehouse, *source


def normalize_connections(data: Data) -> Result:
    for snapshot in data.config_snapshots:
        settings = _parse_json_object(snapshot.settings) or {}
        source_type, *other_settings = (
            next(filter(None, map(settings.get, aliases.split())), default)
            for aliases, default in CONNECTION_SETTINGS.items()
        )
        yield snapshot.snapshot_id, source_type.lower(), *other_settings


def _watermark_or_default(text: str) -> str:
    time_pattern = r"([01]\d|2[0-3]):\d\d(:\d\d(\.\d+)?)?(Z|[+-]\d\d:\d\d)?"
    if re.fullmatch(rf"(\d{{4}}-\d\d-\d\d|\d{{8}})([T ]{time_pattern})?", text):
        with suppress(ValueError):
            timestamp = datetime.fromisoformat(text)
            utc = timestamp.replace(tzinfo=None) - (
                timestamp.utcoffset() or timedelta()
            )
            return utc.isoformat(" ", "milliseconds")
    return text or "1900-01-01 00:00:00"


def bind_extract_sql(data: Data) -> Result:
    for snapshot in data.config_snapshots:
        for position, entry in enumerate(snapshot.configs or [], 1):
            if entry:
                watermark = _watermark_or_default((entry["last_run_at"] or "").strip())
                sql = entry["extract_sql"]
                bound_sql = sql and watermark.replace("'", "''").join(
                    sql.split("{last_run}")
                )
                yield snapshot.snapshot_id, position, entry["id"], watermark, bound_sql


def _iter_snapshot_histories(data: Data) -> Iterator[list[Row]]:
    sorted_snapshots = sorted(
        data.config_snapshots, key=lambda row: (row.fetched_at, row.snapshot_id)
    )
    yield from group_by(sorted_snapshots, lambda row: row.token).values()


def _task_entries_by_id(snapshot: Row) -> dict[str, dict]:
    return {entry["id"]: dict(entry) for entry in snapshot.configs or [] if entry}


def _diff_task_entries(
    snapshot_id: int, before: dict, after: dict, fields: Iterable[str]
) -> Result:
    def format_value(value: Any) -> str | None:
        if isinstance(value, list):
            return ",".join(item for item in value if item is not None)
        return json.dumps(value) if isinstance(value, int) else value

    for task_id in {*before, *after} - {None}:
        if task_id not in before or task_id not in after:
            yield snapshot_id, task_id, "", (
                "added" if task_id in after else "removed"
            ), None, None
            continue
        for name in fields:
            values = before[task_id][name], after[task_id][name]
            if values[0] != values[1]:
                yield snapshot_id, task_id, name, "changed", *map(format_value, values)


def detect_task_changes(data: Data) -> Result:
    for history in _iter_snapshot_histories(data):
        for pair in pairwise(history):
            yield from _diff_task_entries(
                pair[1].snapshot_id,
                *map(_task_entries_by_id, pair),
                TRACKED_TASK_FIELDS,
            )


def task_list_drift(data: Data) -> Result:
    fields = ("schedule_seconds", "extract_sql", "load_table", "upsert_keys")
    tasks_by_token = defaultdict(dict)
    for group, company, agency, task, catalog_obj in runnable_tasks(data):
        keys = _split_names(catalog_obj.upsert_keys)
        entry = (
            task.schedule_seconds,
            task.extract_sql,
            catalog_obj.destination_table,
            keys,
        )
        company_token = task.run_on_company_token and company.company_token
        for token in filter(
            None, (group.group_token, company_token, agency.agency_token)
        ):
            tasks_by_token[token][str(task.id)] = dict(zip(fields, entry))
    for *_, latest in _iter_snapshot_histories(data):
        task_lists = _task_entries_by_id(latest), tasks_by_token[latest.token]
        for entry in (entry for entries in task_lists for entry in entries.values()):
            if entry["schedule_seconds"] is None:
                entry["schedule_seconds"] = 3600
        yield from _diff_task_entries(latest.snapshot_id, *task_lists, fields)


def iter_credential_cells(
    data: Data,
) -> Iterator[tuple[tuple[str, int, str], str | None]]:
    for scope, rows, fields in (
        ("group", data.client_group, WAREHOUSE_CREDENTIALS),
        ("company", data.company, SOURCE_CREDENTIALS),
    ):
        yield from (
            ((scope, row.id, name), getattr(row, name))
            for row in rows
            for name in fields
        )


def decrypt_credentials(data: Data) -> Result:
    for credential_key, cell in iter_credential_cells(data):
        plaintext = decrypt(cell)
        state = (
            {None: "invalid", cell: "plain"}.get(plaintext, "decrypted")
            if cell
            else "empty"
        )
        yield *credential_key, state, plaintext


def redact_secrets(data: Data) -> Result:
    secrets = {
        str(task.id): [
            *(company.company_token, group.group_token, agency.agency_token),
            decrypt(group.warehouse_password),
            *map(decrypt, (company.source_password, company.source_username)),
        ]
        for group, company, agency, task in _iter_tasks_with_tenants(data)
    }
    for event in data.client_events:
        text = event.detail or ""
        for secret in filter(None, [event.token, *secrets.get(event.config_id, [])]):
            text = "***REDACTED***".join(text.split(secret))
        yield event.id, text, text != (event.detail or "")


def _iter_requests_with_tenants(
    data: Data,
) -> Iterator[tuple[Row, str, list[Row] | None]]:
    """Yield each deduplicated request with its token and the token owner's tenant hierarchy."""
    hierarchies_by_token = {
        (scope, getattr(hierarchy[-1], f"{scope}_token")): hierarchy
        for scope, hierarchy in sorted(
            _iter_tenant_hierarchies(data), key=lambda item: -item[1][-1].id
        )
        if all(hierarchy)
    }
    for request in {
        request.request_id: request for request in data.api_requests
    }.values():
        headers = get_fields(request, "x_group_token x_agency_token x_token")
        scoped_tokens = zip(("group", "agency", "company"), headers)
        scoped_token = next(
            (header for header in scoped_tokens if header[1]), (None, "")
        )
        yield request, scoped_token[1], hierarchies_by_token.get(scoped_token)


def ingest_activity(data: Data) -> Result:
    for request, token, hierarchy in _iter_requests_with_tenants(data):
        status = 500 if request.status_code is None else request.status_code
        yield (
            *(request.request_id, request.finished_at, token),
            *[*(tenant.name for tenant in hierarchy or []), "", ""][:2],
            *(request.method, request.endpoint, status),
            int((request.finished_at - request.started_at) / timedelta(milliseconds=1)),
            _decoded(request.response_body or b"") if status >= 400 else None,
            request.client_ip or "",
        )


def _iter_run_reports(
    data: Data,
) -> Iterator[tuple[Row, str, list[Row] | None, dict, str | None]]:
    for request, token, hierarchy in _iter_requests_with_tenants(data):
        if (request.method, request.endpoint) == ("POST", "/client-event"):
            parsed = _parse_json_object(request.request_body)
            body = {
                name: str(value)
                for name, value in (parsed or {}).items()
                if value is not None
            }
            rows_loaded = body.setdefault("rows_loaded", "0")
            check_passed = {
                "bad_body": parsed is not None,
                "no_token": token,
                "bad_rows": re.fullmatch("-?[0-9]+", rows_loaded)
                and -(2**63) <= int(rows_loaded) < 2**63,
                "unknown_token": hierarchy,
            }
            yield request, token, hierarchy, body, next(
                (k for k in check_passed if not check_passed[k]), None
            )


def _parse_task_id(text: str) -> int | None:
    return int(text) if re.fullmatch("[0-9]+", text) and int(text) < 2**63 else None


def ingest_run_events(data: Data) -> Result:
    company_names = {
        (group.id, task.id): company.name
        for group, company, _, task in _iter_tasks_with_tenants(data)
    }
    for request, token, hierarchy, body, rejection_reason in _iter_run_reports(data):
        if rejection_reason is None:
            report = {
                "config_id": "",
                "task_name": "",
                "event_type": "error",
                "detail": "",
            }
            report = {name: body.get(name, default) for name, default in report.items()}
            task_key = hierarchy[0].id, _parse_task_id(report["config_id"])
            yield (
                *(request.request_id, request.started_at, token, hierarchy[0].name),
                hierarchy[1].name if hierarchy[1:] else company_names.get(task_key, ""),
                *(
                    *report.values(),
                    int(body["rows_loaded"]),
                    int(report["event_type"] == "ok"),
                ),
            )


def apply_queued_requests(data: Data) -> Result:
    tenants_by_task = {
        task.id: tenants for *tenants, task in _iter_tasks_with_tenants(data)
    }
    acknowledged_ids = set()
    last_run_updates = defaultdict(list)
    for request in (
        request for request in data.api_requests if request.method == "PUT"
    ):
        if match := re.fullmatch("/monitor/events/([0-9]+)/ack", request.endpoint):
            acknowledged_ids.add(int(match[1]))
        if match := re.fullmatch("/configs/([0-9]+)/last_run", request.endpoint):
            if tenants := tenants_by_task.get(int(match[1])):
                tenant_tokens = (
                    tenants[2].agency_token,
                    tenants[1].company_token,
                    tenants[0].group_token,
                )
                header_tokens = get_fields(
                    request, "x_agency_token x_token x_group_token"
                )
                if next(
                    (
                        token == expected
                        for token, expected in zip(header_tokens, tenant_tokens)
                        if token
                    ),
                    False,
                ):
                    last_run_updates[int(match[1])].append(request.started_at)

    requests = [
        get_fields(row, "token created_at status_code") for row in data.activity_log
    ]
    requests += [(row[2], row[1], row[7]) for row in ingest_activity(data)]
    runs = [
        (
            *get_fields(row, "token created_at event_type"),
            row.is_acknowledged or row.id in acknowledged_ids,
        )
        for row in data.client_events
    ]
    runs += [(row[2], row[1], row[7], row[10]) for row in ingest_run_events(data)]
    requests, runs = (
        group_by(log, lambda row: row[0] or 0) for log in (requests, runs)
    )
    tasks_by_company = group_by(
        _iter_tasks_with_tenants(data), lambda context: context[1].id
    )
    for scope, hierarchy in _iter_tenant_hierarchies(data):
        if scope == "company" and all(hierarchy):
            company_requests, company_runs = (
                requests[hierarchy[1].company_token],
                runs[hierarchy[1].company_token],
            )
            company_tasks = (task for *_, task in tasks_by_company[hierarchy[1].id])
            last_run_times = [
                max(last_run_updates[task.id], default=task.last_run_at)
                for task in company_tasks
            ]
            yield (
                *(
                    hierarchy[1].id,
                    len(company_requests),
                    sum(row[2] >= 400 for row in company_requests),
                ),
                max((row[1] for row in company_requests), default=None),
                *(
                    len(company_runs),
                    sum(row[2] == "error" and not row[3] for row in company_runs),
                ),
                max((row[1] for row in company_runs), default=None),
                last_run_times.count(None),
                *(
                    agg_func(filter(None, last_run_times), default=None)
                    for agg_func in (min, max)
                ),
            )


def rejected_run_reports(data: Data) -> Result:
    for request, token, _, _, rejection_reason in _iter_run_reports(data):
        if rejection_reason:
            yield request.request_id, rejection_reason, _mask_token(
                token
            ), request.started_at, request.client_ip


def unmarked_successes(data: Data) -> Result:
    last_run_updates = defaultdict(list)
    for request, token, _ in _iter_requests_with_tenants(data):
        match = re.fullmatch("/configs/(.*)/last_run", request.endpoint)
        if match and request.method == "PUT":
            last_run_updates[_parse_task_id(match[1]), token].append(request.started_at)
    for request, token, _, body, _ in _iter_run_reports(data):
        task_id = _parse_task_id(body.get("config_id", ""))
        delays = (
            (request.started_at - updated_at).total_seconds()
            for updated_at in last_run_updates[task_id, token]
        )
        if task_id is not None and body.get("event_type") == "ok":
            if not any(0 <= delay <= 60 for delay in delays):
                yield request.request_id, task_id, request.started_at


def _summarize_run_error(detail: str | None) -> tuple[int, str]:
    lines = list(filter(str.strip, (detail or "").strip().splitlines()))
    return len(lines), "\n".join(lines[-4:])


def _summarize_request_error(detail: str | None) -> tuple[int, str]:
    lines = (detail or "").strip().splitlines()
    return len(lines), "\n".join(lines[:3])


def error_digest(data: Data) -> Result:
    errors = (event for event in data.client_events if event.event_type == "error")
    yield from (
        ("run", event.id, *_summarize_run_error(event.detail)) for event in errors
    )
    failed = (request for request in data.activity_log if request.status_code >= 400)
    yield from (
        ("request", request.id, *_summarize_request_error(request.error_detail))
        for request in failed
    )


def event_detail(data: Data) -> Result:
    for event in _most_recent_rows(
        (row for row in data.client_events if row.event_type == "error"), 500
    ):
        for line_number, line in enumerate((event.detail or "").splitlines(), 1):
            yield event.id, line_number, event.created_at, event.config_id, line


def recent_activity(data: Data) -> Result:
    failed = [request for request in data.activity_log if request.status_code >= 400]
    for page, requests in (
        ("errors", _most_recent_rows(failed, 40)),
        ("all", _most_recent_rows(data.activity_log, 200)),
    ):
        for position, request in enumerate(requests, 1):
            yield (
                *(page, position, request.id, request.created_at, request.group_name),
                *(
                    request.company_name or _mask_token(request.token),
                    _mask_token(request.token),
                ),
                *(
                    request.method,
                    request.endpoint,
                    request.status_code,
                    request.status_code >= 500,
                ),
                *(
                    request.response_ms,
                    request.client_ip,
                    _summarize_request_error(request.error_detail)[1],
                ),
            )


def monitor_dashboard(data: Data) -> Result:
    def get_base_fields(event: Row) -> tuple:
        return *get_fields(
            event, "id group_name company_name"
        ), event.created_at.replace(microsecond=0)

    pending = [
        e
        for e in data.client_events
        if (e.event_type, e.is_acknowledged) == ("error", 0)
    ]
    for event in _most_recent_rows(pending, 50):
        yield "pending", *get_base_fields(event), *reversed(
            _summarize_run_error(event.detail)
        )
    for event in _most_recent_rows(
        (row for row in data.client_events if row.event_type == "ok"), 10
    ):
        yield "success", *get_base_fields(event), event.task_name.rpartition("|")[
            2
        ].strip(), event.rows_loaded
    runs, requests, open_errors = (
        group_by((row for row in log if row.token is not None), lambda row: row.token)
        for log in (data.client_events, data.activity_log, pending)
    )
    for group, company in (
        h
        for scope, h in _iter_tenant_hierarchies(data)
        if scope == "company" and all(h)
    ):
        token = company.company_token
        timestamps = [
            row.created_at.replace(microsecond=0)
            for row in runs[token] or requests[token]
        ]
        label = (
            ("activo" if company.is_enabled else "rs-off")
            if group.is_enabled
            else "grupo-off"
        )
        status_fields = max(timestamps, default=None), label, len(open_errors[token])
        yield "client", company.id, group.name, company.name, *status_fields
