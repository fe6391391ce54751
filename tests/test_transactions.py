"""Tests for batching multiple jobs on one database into a single commit."""

from stowage.sources import dbapi
from stowage.sources.embedded import EmbeddedDatabases
from tests.support.compare import assert_rows_equal


def test_failed_job_rolls_back_without_affecting_others_in_same_commit(spark, tmp_path):
    def insert_rows(cursor, job):
        cursor.executemany("INSERT INTO numbers VALUES (?)", job["rows"])

    databases = EmbeddedDatabases.at(str(tmp_path))
    connection = databases.connect({"tenant_id": 1})
    connection.execute("CREATE TABLE numbers (n INT CHECK (n != -2))")
    jobs_df = spark.range(1, 7, numPartitions=1).selectExpr(
        "id",
        "struct(1 AS tenant_id) AS login",
        "array(struct(id AS n), struct(-id AS n)) AS rows",
    )
    results = dbapi.run_transactions(
        jobs_df, insert_rows, databases.connect, per_commit=3
    ).collect()
    assert [(row.id, bool(row.error)) for row in results] == [
        (n, n == 2) for n in range(1, 7)
    ]
    committed_rows = connection.execute("SELECT n FROM numbers").fetchall()
    assert_rows_equal(
        committed_rows, [(sign * n,) for n in (1, 3, 4, 5, 6) for sign in (1, -1)]
    )
