"""Helpers for comparing results as multisets of rows and locating a job's reference SQL."""

from __future__ import annotations

import inspect
import tomllib
from collections import Counter
from collections.abc import Callable, Iterable, Iterator
from contextlib import contextmanager
from pathlib import Path
from typing import Any

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.types import StructType


def to_multiset(rows: DataFrame | Iterable[tuple]) -> Counter:
    """Count the occurrences of each row, converting lists to tuples so rows are hashable."""
    return Counter(
        map(_frozen, rows.collect() if isinstance(rows, DataFrame) else rows)
    )


def assert_rows_equal(
    actual: DataFrame | Iterable[tuple], expected: DataFrame | Iterable[tuple]
) -> None:
    """Assert that both inputs contain the same rows, including duplicates, in any order."""
    actual_rows = to_multiset(actual)
    expected_rows = to_multiset(expected)
    assert (
        actual_rows == expected_rows
    ), f"missing: {list(expected_rows - actual_rows)[:3]}\nunexpected: {list(actual_rows - expected_rows)[:3]}"


def assert_schema_matches(df: DataFrame, job_name: str, schemas_path: Path) -> None:
    """Assert that column names, types and order match the job's schema in a TOML file."""
    expected = StructType.fromDDL(
        tomllib.loads(schemas_path.read_text(encoding="utf-8"))[job_name]
    )
    assert df.dtypes == [
        (column.name, column.dataType.simpleString()) for column in expected
    ]


def get_sql_path(job: Callable[..., DataFrame]) -> Path:
    """Return the path to a job's reference SQL file, which may not exist."""
    return Path(inspect.getfile(job)).parent / "sql" / f"{job.__name__}.sql"


def get_executed_plan(df: DataFrame) -> str:
    """Execute the query and return its final physical plan, including runtime optimizations."""
    df.collect()
    return df._jdf.queryExecution().executedPlan().toString()


@contextmanager
def settings(spark: SparkSession, values: dict[str, str]) -> Iterator[None]:
    """Temporarily override Spark session config, restoring the previous values on exit."""
    previous_values = {name: spark.conf.get(name, None) for name in values}
    for name, value in values.items():
        spark.conf.set(name, value)
    try:
        yield
    finally:
        for name, value in previous_values.items():
            spark.conf.unset(name) if value is None else spark.conf.set(name, value)


def _frozen(value: Any) -> Any:
    return tuple(map(_frozen, value)) if isinstance(value, (list, tuple)) else value
