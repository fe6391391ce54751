"""Connect to SQL databases and extract data from them over JDBC.

The JDBC driver JAR must be on Spark's classpath, for example via `--packages`.
"""

from __future__ import annotations

import uuid
from collections.abc import Iterator
from contextlib import contextmanager
from dataclasses import dataclass, field
from typing import Any
from urllib.parse import quote as url_quote

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import lit

from stowage.functions.masking import format_redacted_error
from stowage.functions.watermarks import bind_watermark, normalize_watermark

# JDBC URL template and default port for each supported database type.
_URL_TEMPLATES = {
    "sqlserver": ("jdbc:sqlserver://{host}:{port};databaseName={{{braced}}}", 1433),
    "mysql": (
        "jdbc:mysql://{host}:{port}/{escaped}?rewriteBatchedStatements=true",
        3306,
    ),
    "postgresql": (
        "jdbc:postgresql://{host}:{port}/{escaped}?reWriteBatchedInserts=true",
        5432,
    ),
}
ROWS_PER_ROUND_TRIP = 5000


class DatabaseError(RuntimeError):
    """Raised when a database operation fails. Credentials are redacted from the message."""


@dataclass(frozen=True)
class Database:
    """The JDBC URL and credentials for a database."""

    url: str = field(repr=False)
    username: str = field(default="", repr=False)
    password: str = field(default="", repr=False)

    @classmethod
    def from_settings(
        cls,
        db_type: str | None,
        host: str | None,
        port: int | None = None,
        database: str = "",
        username: str = "",
        password: str = "",
    ) -> Database:
        """Create a `Database` from catalog settings. An empty `db_type` defaults to SQL Server."""
        db_type = (db_type or "sqlserver").lower()
        if db_type not in _URL_TEMPLATES:
            raise ValueError(
                f"Unsupported database type {db_type!r}; use one of {list(_URL_TEMPLATES)}."
            )
        if not host:
            raise ValueError(f"No host is set for the {db_type} database.")
        template, default_port = _URL_TEMPLATES[db_type]
        url = template.format(
            host=host,
            port=port or default_port,
            braced=database.replace("}", "}}"),
            escaped=url_quote(database, safe=""),
        )
        return cls(url, username, password)

    @classmethod
    def embedded(cls, spark: SparkSession) -> Database:
        """Create an in-memory Derby database for testing loads.

        It opens no port and is visible only to this process, so it works only in local mode.
        """
        # Prevent Derby from creating a log file in the working directory.
        spark._jvm.System.setProperty(
            "derby.stream.error.method", "java.io.OutputStream.nullOutputStream"
        )
        return cls(f"jdbc:derby:memory:stowage{uuid.uuid4().hex};create=true")

    @property
    def kind(self) -> str:
        """The database type, parsed from the JDBC URL."""
        return self.url.split(":")[1]

    @property
    def options(self) -> dict[str, str]:
        """Options for Spark's JDBC reader and writer. Spark keeps them out of query plans."""
        credentials = (
            {"user": self.username, "password": self.password} if self.username else {}
        )
        return credentials | {
            "url": self.url,
            "preferTimestampNTZ": "true",
            "fetchsize": str(ROWS_PER_ROUND_TRIP),
            "batchsize": str(ROWS_PER_ROUND_TRIP),
        }

    @contextmanager
    def redacting_errors(self) -> Iterator[None]:
        """Re-raise errors as `DatabaseError`, redacting credentials and suppressing the cause."""
        try:
            yield
        except Exception as error:
            secrets = [self.url, self.password, self.username]
            raise DatabaseError(format_redacted_error(error, secrets)) from None

    @contextmanager
    def transaction(self, spark: SparkSession) -> Iterator[Transaction]:
        """Open a transaction that commits on success and rolls back on failure."""
        with self.redacting_errors():
            connection = _connect(spark, self.options)
            try:
                connection.setAutoCommit(False)
                yield Transaction(connection)
                connection.commit()
            except BaseException:
                connection.rollback()
                raise
            finally:
                connection.close()

    def read(
        self,
        spark: SparkSession,
        relation: str,
        split_by: str | None = None,
        connections: int = 8,
    ) -> DataFrame:
        """Read a relation, range-partitioned on `split_by` if given."""
        options = self.options | {"dbtable": relation}
        if split_by is not None:
            quoted_column = f"`{split_by}`" if self.kind == "mysql" else f'"{split_by}"'
            with self.transaction(spark) as transaction:
                lower_bound = transaction.scalar(
                    f"SELECT MIN({quoted_column}) FROM {relation}"
                )
                upper_bound = transaction.scalar(
                    f"SELECT MAX({quoted_column}) FROM {relation}"
                )
            if lower_bound is not None:
                options |= {
                    "partitionColumn": split_by,
                    "numPartitions": str(connections),
                }
                options |= {"lowerBound": lower_bound, "upperBound": upper_bound}
        with self.redacting_errors():
            return spark.read.load(format="jdbc", **options)

    def write(
        self, rows: DataFrame, table: str, connections: int | None = None
    ) -> None:
        """Append rows to a table from the executors, using at most `connections` connections.

        `table` is used verbatim in SQL and is created if it does not exist. Each partition is
        written in its own transaction.
        """
        partition_options = {"numPartitions": str(connections)} if connections else {}
        writer = rows.write.options(**self.options, **partition_options)
        with self.redacting_errors():
            writer.save(format="jdbc", mode="append", dbtable=table)


class Transaction:
    """Runs control statements on an open JDBC connection. Bulk data goes through Spark instead."""

    def __init__(self, connection: Any):
        self._connection = connection

    def execute(self, sql: str, *parameters: str) -> int:
        """Execute a statement and return the number of affected rows."""
        return self._prepare(sql, parameters).executeUpdate()

    def scalar(self, sql: str, *parameters: str) -> str | None:
        """Return the first value of a query's result as a string, or None if there are no rows."""
        result_set = self._prepare(sql, parameters).executeQuery()
        value = result_set.getString(1) if result_set.next() else None
        result_set.close()
        return value

    def has_table(self, name: str) -> bool:
        """Return whether the current schema has a table with exactly this name."""
        connection = self._connection
        tables = connection.getMetaData().getTables(
            connection.getCatalog(), connection.getSchema(), name, None
        )
        found = False
        while tables.next():
            found |= tables.getString("TABLE_NAME") == name
        return found

    def _prepare(self, sql: str, parameters: tuple[str, ...]) -> Any:
        statement = self._connection.prepareStatement(sql)
        for index, value in enumerate(parameters, start=1):
            statement.setString(index, value)
        return statement


def bound_sql(spark: SparkSession, extract_sql: str, watermark: str | None) -> str:
    """Return `extract_sql` with the ISO 8601 `watermark` bound into it."""
    watermark_col = normalize_watermark(lit(watermark).cast("string"))
    return (
        spark.sql("VALUES (1)")
        .select(bind_watermark(lit(extract_sql), watermark_col))
        .first()[0]
    )


def extract_query(
    spark: SparkSession,
    source: Database,
    extract_sql: str,
    watermark: str | None = None,
    split_by: str | None = None,
    connections: int = 8,
) -> DataFrame:
    """Bind `watermark` into a query, push it down to the source database and return the result.

    If `split_by` names a numeric, date or timestamp column of the result, the read is split into
    `connections` range partitions. Otherwise, a single connection reads all rows.
    """
    # The newline prevents a trailing SQL comment from commenting out the closing parenthesis.
    subquery = (
        f"({bound_sql(spark, extract_sql, watermark).rstrip().rstrip(';')}\n) extracted"
    )
    return read_relation(spark, source, subquery, split_by, connections)


def read_relation(
    spark: SparkSession,
    database: Database,
    relation: str,
    split_by: str | None = None,
    connections: int = 8,
) -> DataFrame:
    """Read a table or aliased subquery, range-partitioned on `split_by` if given."""
    return database.read(spark, relation, split_by, connections)


def _connect(spark: SparkSession, options: dict[str, str]) -> Any:
    """Connect through Spark's JDBC connection factory so that the session's JARs are found."""
    jvm, url = spark._jvm, options["url"]
    jdbc_options = getattr(
        jvm, "org.apache.spark.sql.execution.datasources.jdbc.JDBCOptions"
    )(url, "none", jvm.PythonUtils.toScalaMap(options))
    dialect = getattr(jvm, "org.apache.spark.sql.jdbc.JdbcDialects").get(url)
    return dialect.createConnectionFactory(jdbc_options).apply(-1)
