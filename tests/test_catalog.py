"""Tests for task lookup by loader token and jobs that write tables. All tokens are synthetic."""

from pathlib import Path

import pytest

from stowage import sample
from stowage.plans.catalog import tasks
from stowage.plans.catalog.model import Catalog, TenantDisabledError, UnknownTokenError
from stowage.plans.security import queries as security
from stowage.sources.stored_table import StoredTable
from tests.support import datasets, fernet
from tests.support.compare import assert_rows_equal, get_executed_plan


@pytest.fixture(scope="module")
def folder(spark, tmp_path_factory):
    """Write a dataset of three groups, each with one company and one agency.

    Company 2 is disabled, and company 3's password is encrypted with an unknown key.
    """
    tenant_ids = (1, 2, 3)
    defaults = {"name": "n", "is_enabled": True}
    undecryptable = fernet.encrypt(b"x", bytes(32))
    passwords = {1: "in-the-clear", 2: fernet.encrypt(b"sealed"), 3: undecryptable}
    return datasets.write(
        tmp_path_factory.mktemp("catalog"),
        client_group=[
            {"id": n, "group_token": f"group-{n}", **defaults} for n in tenant_ids
        ],
        company=[
            {"id": n, "group_id": n, "name": "n", "is_enabled": n != 2}
            | {"company_token": f"company-{n}", "source_password": passwords[n]}
            for n in tenant_ids
        ],
        agency=[
            {"id": n, "company_id": n, "agency_token": f"agency-{n}", **defaults}
            for n in tenant_ids
        ],
        object_catalog=[{"id": 1, "destination_table": "services", **defaults}],
        agency_task=[
            {
                "id": 10 * n + flag,
                "agency_id": n,
                "object_catalog_id": 1,
                "is_active": True,
            }
            | {"run_on_company_token": bool(flag)}
            for n in tenant_ids
            for flag in (0, 1)
        ],
    )


@pytest.fixture(scope="module")
def catalog(spark, folder):
    return Catalog.read(spark, folder)


@pytest.mark.parametrize(
    "scope, ids", [("group", [10, 11]), ("company", [11]), ("agency", [10, 11])]
)
def test_filters_tasks_by_token_without_leaking_it_in_query_plan(catalog, scope, ids):
    tasks_df = catalog.tasks_served_to(scope, f"{scope}-1").select("task_id")
    assert_rows_equal(tasks_df, zip(ids))
    assert f"{scope}-1" not in get_executed_plan(tasks_df)


def test_unknown_token_and_disabled_tenant_raise_distinct_errors(catalog):
    for token in ("agency-1", "Company-1", ""):
        with pytest.raises(UnknownTokenError):
            tasks.company_tasks(catalog, token)
    with pytest.raises(TenantDisabledError, match="company_disabled"):
        tasks.agency_tasks(catalog, "agency-2")


def test_reports_groups_with_undecryptable_credentials(catalog):
    assert_rows_equal(
        tasks.find_groups_with_undecryptable_credentials(catalog, sample.SECRET_KEY),
        [(3, 1)],
    )


def test_rotation_writes_no_plaintext_and_preserves_other_columns(
    spark, folder, catalog, tmp_path
):
    security.rotate_credentials(spark, folder, output_dir=str(tmp_path))
    company_df = StoredTable(spark, str(tmp_path / "company")).read()
    assert_rows_equal(
        company_df.drop("source_password"), catalog.company.drop("source_password")
    )
    assert_rows_equal(
        StoredTable(spark, str(tmp_path / "client_group")).read(), catalog.client_group
    )
    output_bytes = b"".join(
        file.read_bytes() for file in Path(tmp_path).rglob("*") if file.is_file()
    )
    assert b"in-the-clear" not in output_bytes and b"sealed" not in output_bytes
