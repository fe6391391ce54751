"""The command line: `python -m stowage COMMAND`, or this file given to `spark-submit`.

Secrets come from the environment, never from arguments, which other users of a machine can see:

    STOWAGE_SECRET_KEY       the key of the catalog's encrypted credentials (URL-safe base64)
    STOWAGE_NEW_SECRET_KEY   the key to rotate them to
    STOWAGE_TOKEN            a loader's token, to limit a job to what that loader is served
    STOWAGE_DATABASE_URL     the JDBC URL of a SQL warehouse or catalog, with
    STOWAGE_DATABASE_USER and STOWAGE_DATABASE_PASSWORD
"""

from __future__ import annotations

import argparse
import inspect
import json
import logging
import os
from collections.abc import Callable, Sequence
from datetime import UTC, datetime
from functools import partial
from importlib import import_module
from pathlib import Path
from typing import Any

from pyspark.sql import DataFrame

from stowage.operators.pages import DEFAULT_PAGE_SIZE
from stowage.plans.catalog.importing import read_catalog
from stowage.plans.catalog.model import SCOPES, Catalog
from stowage.plans.catalog.tasks import agency_tasks, company_tasks, group_tasks
from stowage.plans.ingest.acknowledgements import (
    acknowledge_all_errors,
    acknowledge_events,
)
from stowage.plans.ledger import Ledger
from stowage.plans.loading.catalog_sql import CatalogSqlRun, DatabaseSource
from stowage.plans.loading.cycle import LoadCycle
from stowage.plans.loading.cycle_parts import Changes
from stowage.plans.loading.parquet_warehouse import ParquetWarehouse
from stowage.plans.loading.spec import LoadSpec
from stowage.plans.loading.sql_warehouse import SqlWarehouse
from stowage.plans.loading.sync import TableSync
from stowage.plans.monitoring.pages import get_recent_activity, recent_events
from stowage.plans.monitoring.status import client_status
from stowage.session import build_session
from stowage.sources import dbapi
from stowage.sources.dataset import read_table_stream, read_table
from stowage.sources.jdbc import Database
from stowage.sources.jdbc_table import JdbcTable
from stowage.sources.stored_table import StoredTable
from stowage.streaming import loading, monitoring, tasks

_QUERY_PACKAGES = (
    "loading",
    "catalog",
    "ingest",
    "monitoring",
    "quality",
    "security",
    "learning",
)

STREAMS = {
    "sync": loading.StreamSync,
    "ingest_activity": loading.StreamActivity,
    "ingest_run_events": loading.StreamRunEvents,
    "requests": loading.StreamRequests,
    "client_status": monitoring.StreamClientStatus,
    "error_windows": monitoring.StreamErrorWindows,
    "load_cycles": monitoring.StreamLoadCycles,
    "pending_alerts": monitoring.StreamPendingAlerts,
    "task_state": tasks.StreamTaskState,
    "task_catalog": tasks.StreamTaskCatalog,
}


def discover_jobs() -> dict[str, Callable[..., DataFrame]]:
    """Every function of `(spark, data_dir)` in the `queries` modules, by name."""
    modules = [
        import_module(f"stowage.plans.{subject}.queries") for subject in _QUERY_PACKAGES
    ]
    return {
        name: job
        for module in modules
        for name, job in inspect.getmembers(module, inspect.isfunction)
        if job.__module__ == module.__name__
        and not name.startswith("_")
        and "data_dir" in inspect.signature(job).parameters
    }


def main(argv: Sequence[str] | None = None) -> None:
    """Run one command."""
    arguments = _build_parser().parse_args(argv)
    logging.basicConfig(format="%(asctime)s %(levelname)s %(name)s: %(message)s")
    logging.getLogger("stowage").setLevel(logging.INFO)
    arguments.command(arguments)


def _list(arguments: argparse.Namespace) -> None:
    """List the ready-made jobs and the streams."""
    for command, jobs in (("run", discover_jobs()), ("stream", STREAMS)):
        for name, job in jobs.items():
            print(f"{command:7}{name:28}{inspect.getdoc(job).splitlines()[0]}")


def _run(arguments: argparse.Namespace) -> None:
    """Run a ready-made job over a dataset folder."""
    job = discover_jobs()[arguments.job]
    settings = vars(arguments) | {
        "key": os.environ.get("STOWAGE_SECRET_KEY"),
        "new_key": os.environ.get("STOWAGE_NEW_SECRET_KEY"),
        "token": os.environ.get("STOWAGE_TOKEN"),
        "database": _get_database(),
    }
    _write_or_show(
        job(build_session(arguments.job), **_filter_job_kwargs(job, settings)),
        arguments,
    )


def _load(arguments: argparse.Namespace) -> None:
    """Load one batch of any table, by the settings in a JSON file."""
    spark = build_session("load")
    spec = LoadSpec.from_mapping(
        json.loads(Path(arguments.spec).read_text(encoding="utf-8"))
    )
    database = _get_database()
    table = database and JdbcTable(spark, database, spec.table)
    extract = spark.read.load(arguments.source, arguments.format, header=True)
    TableSync(spark, arguments.output_dir, spec, table).load(extract, arguments.label)


def _publish(arguments: argparse.Namespace) -> None:
    """Store the catalog of a dataset folder, or else of STOWAGE_DATABASE_URL, in a ledger."""
    ledger = _open_ledger(arguments)
    database = _get_database()
    if arguments.data_dir:
        ledger.publish(Catalog.read(ledger.spark, arguments.data_dir))
    elif database:
        ledger.publish(read_catalog(ledger.spark, database, arguments.spanish))
    else:
        raise SystemExit("Give --data-dir or set STOWAGE_DATABASE_URL.")


def _cycle(arguments: argparse.Namespace) -> None:
    """Run one load cycle by a ledger's catalog, with the tasks' SQL on the tenants' databases."""
    key = os.environ.get("STOWAGE_SECRET_KEY")
    kind = arguments.warehouse
    ledger = _open_ledger(arguments)
    spark, path = ledger.spark, ledger.path
    if kind == "parquet":
        warehouse = ParquetWarehouse(spark, f"{path}/objects", declared_types=True)
        run_ddl = None
    else:
        warehouse = SqlWarehouse(key, kind, connector=dbapi.connect)
        run_ddl = dbapi.connect
    extraction = CatalogSqlRun(
        spark, f"{path}/extraction", key, dbapi.connect, run_ddl, kind
    )
    source = DatabaseSource(
        extraction, Changes(arguments.change_column, arguments.source_zone)
    )
    outcomes = LoadCycle(spark, path, source, warehouse).run(
        ledger.catalog(),
        arguments.scope,
        os.environ.get("STOWAGE_TOKEN"),
        arguments.at,
        arguments.due_only,
    )
    outcomes.groupBy("event_type").count().show()


def _apply(arguments: argparse.Namespace) -> None:
    """Apply a dataset folder's queued requests to a ledger."""
    ledger = _open_ledger(arguments)
    ledger.apply(read_table(ledger.spark, arguments.data_dir, "api_requests"))


def _tasks(arguments: argparse.Namespace) -> None:
    """Serve a ledger's task lists: those of all loaders of a scope, or that of STOWAGE_TOKEN."""
    serve = {
        "group": partial(group_tasks, key=os.environ.get("STOWAGE_SECRET_KEY")),
        "company": company_tasks,
        "agency": agency_tasks,
    }[arguments.scope]
    _write_or_show(
        serve(_open_ledger(arguments).catalog(), token=os.environ.get("STOWAGE_TOKEN")),
        arguments,
    )


def _status(arguments: argparse.Namespace) -> None:
    """Show each company's status from a ledger's logs."""
    ledger = _open_ledger(arguments)
    logs = ledger.activity_log.read(), ledger.client_events.read()
    _write_or_show(client_status(ledger.catalog(), *logs, arguments.as_of), arguments)


def _events(arguments: argparse.Namespace) -> None:
    """Show a page of a ledger's newest run events."""
    events = _open_ledger(arguments).client_events.read()
    options = arguments.event_type, arguments.only_unacknowledged, arguments.limit
    _write_or_show(recent_events(events, *options), arguments, arguments.limit)


def _activity(arguments: argparse.Namespace) -> None:
    """Show a page of a ledger's newest requests."""
    requests = _open_ledger(arguments).activity_log.read()
    page = get_recent_activity(requests, arguments.only_errors, arguments.limit)
    _write_or_show(page, arguments, arguments.limit)


def _acknowledge(arguments: argparse.Namespace) -> None:
    """Acknowledge a ledger's events by id, or all its pending errors."""
    log = _open_ledger(arguments).client_events
    if arguments.all_errors:
        changed = acknowledge_all_errors(log)
    else:
        ids = log.spark.createDataFrame(zip(arguments.ids), "id BIGINT")
        changed = acknowledge_events(log, ids)
    print(f"{changed} events acknowledged")


def _stream(arguments: argparse.Namespace) -> None:
    """Run a stream over the files that land in LANDING/<table>."""
    spark = build_session(arguments.job)
    kind = STREAMS[arguments.job]
    settings = {}
    if "catalog" in inspect.signature(kind).parameters:
        if not arguments.data_dir:
            raise SystemExit(
                f"The stream {arguments.job} needs the catalog: give --data-dir."
            )
        settings["catalog"] = partial(Catalog.read, spark, arguments.data_dir)
    streams = [
        read_table_stream(
            spark, f"{arguments.landing}/{table}", table, arguments.max_files
        )
        for table in kind.inputs
    ]
    job = kind(spark, arguments.output_dir, **settings)
    job.start(*streams, every=arguments.every).awaitTermination()


def _compact(arguments: argparse.Namespace) -> None:
    """Write a stored table out whole, and print the plain Parquet folder that now holds it."""
    table = StoredTable(build_session("compact"), arguments.table)
    table.compact()
    print(*table.live_folders())


def _open_ledger(arguments: argparse.Namespace) -> Ledger:
    return Ledger(build_session(), arguments.ledger)


def _write_or_show(
    result: DataFrame, arguments: argparse.Namespace, shown: int = 20
) -> None:
    if arguments.result:
        result.write.parquet(arguments.result)
    else:
        result.show(shown, truncate=40)


def _get_database() -> Database | None:
    url, user, password = (
        os.environ.get(f"STOWAGE_DATABASE_{part}", "")
        for part in ("URL", "USER", "PASSWORD")
    )
    return Database(url, user, password) if url else None


def _filter_job_kwargs(
    job: Callable[..., Any], settings: dict[str, Any]
) -> dict[str, Any]:
    return {
        name: settings[name]
        for name in inspect.signature(job).parameters
        if name in settings
    }


def _build_parser() -> argparse.ArgumentParser:
    parser = argparse.ArgumentParser(
        "stowage",
        description=__doc__,
        formatter_class=argparse.RawDescriptionHelpFormatter,
    )
    commands = parser.add_subparsers(required=True, metavar="COMMAND")

    def command(
        action: Callable[[argparse.Namespace], None],
    ) -> argparse.ArgumentParser:
        added = commands.add_parser(action.__name__.lstrip("_"), help=action.__doc__)
        added.set_defaults(command=action)
        return added

    command(_list)

    run = command(_run)
    run.add_argument("job", choices=discover_jobs(), metavar="JOB")
    run.add_argument("--data-dir", required=True, help="the dataset folder")
    run.add_argument(
        "--output-dir", help="where the job keeps its tables (default: scratch)"
    )
    run.add_argument("--scope", choices=SCOPES, help="the kind of STOWAGE_TOKEN")
    run.add_argument("--ids", type=int, nargs="+", help="the events to open")

    load = command(_load)
    load.add_argument("--source", required=True, help="the batch's file or folder")
    load.add_argument("--format", default="parquet", help="any format that Spark reads")
    load.add_argument(
        "--spec", required=True, help="a JSON file with the fields of LoadSpec"
    )
    load.add_argument(
        "--label", required=True, help="the batch's name; a name is loaded once"
    )
    load.add_argument("--output-dir", required=True)

    on_ledger = (
        _publish,
        _cycle,
        _apply,
        _tasks,
        _status,
        _events,
        _activity,
        _acknowledge,
    )
    parsers = list(map(command, on_ledger))
    publish, cycle, apply, tasks, status, events, activity, acknowledge = parsers
    for each in parsers:
        each.add_argument("ledger", help="the folder of the stored catalog and logs")

    publish.add_argument("--data-dir", help="the folder of the catalog")
    publish.add_argument(
        "--spanish", action="store_true", help="the database has the older names"
    )
    apply.add_argument("--data-dir", required=True, help="the folder of the requests")
    tasks.add_argument("--scope", choices=SCOPES, required=True)
    chosen = acknowledge.add_mutually_exclusive_group(required=True)
    chosen.add_argument("--ids", type=int, nargs="+")
    chosen.add_argument("--all-errors", action="store_true")

    cycle.add_argument(
        "--warehouse", choices=("parquet", "postgresql", "mysql"), default="parquet"
    )
    cycle.add_argument("--scope", choices=SCOPES, help="the kind of STOWAGE_TOKEN")
    cycle.add_argument(
        "--at", type=datetime.fromisoformat, help="its time (default: now, UTC)"
    )
    cycle.add_argument(
        "--due-only", action="store_true", help="skip tasks that are not due"
    )
    cycle.add_argument(
        "--change-column", default=Changes.column, help="how sources stamp changes"
    )
    cycle.add_argument(
        "--source-zone", default=Changes.zone, help="the time zone of those stamps"
    )

    now = datetime.now(UTC).replace(tzinfo=None)
    for each in (run, tasks, status, events, activity):
        each.add_argument(
            "--result", help="a new folder for the result (default: print its head)"
        )
    for each in (run, status):
        each.add_argument(
            "--as-of", type=datetime.fromisoformat, default=now, help="default: now"
        )
    for each in (run, events):
        each.add_argument("--event-type", help="'ok' or 'error' (default: all)")
        each.add_argument("--only-unacknowledged", action="store_true")
    for each in (run, activity):
        each.add_argument("--only-errors", action="store_true")
    for each, limit in (
        (run, None),
        (events, DEFAULT_PAGE_SIZE),
        (activity, DEFAULT_PAGE_SIZE),
    ):
        each.add_argument("--limit", type=int, default=limit, help="the rows of a page")

    stream = command(_stream)
    stream.add_argument("job", choices=STREAMS)
    stream.add_argument("--landing", required=True)
    stream.add_argument("--output-dir", required=True)
    stream.add_argument("--data-dir", help="the folder of the catalog")
    stream.add_argument(
        "--every", help="such as '30 seconds' (default: drain what is there, stop)"
    )
    stream.add_argument(
        "--max-files", type=int, help="the most files to take in one increment"
    )

    command(_compact).add_argument("table", help="the folder of a stored table")
    return parser


if __name__ == "__main__":
    main()
