"""Publish the warehouse tables to a relational database over JDBC."""

import uuid
from collections.abc import Iterator, Mapping
from contextlib import contextmanager
from dataclasses import dataclass, field
from functools import partial
from urllib.parse import urlparse

from pyspark.sql import DataFrame, SparkSession

from macropanel.panel import ANALYSIS_YEARS, YearWindow
from macropanel.storage.scratch import is_single_process, allocate_scratch_folder
from macropanel.storage.store import run_in_parallel

URL_SETTING = "spark.macropanel.jdbcUrl"

_WRITE_ATTEMPTS = 3
# Rename syntax for databases that don't support ALTER TABLE ... RENAME TO, keyed by JDBC subprotocol.
_RENAME_STATEMENTS = {
    "derby": "RENAME TABLE {} TO {}",
    "db2": "RENAME TABLE {} TO {}",
    "sqlserver": "sp_rename {}, {}",
}


@dataclass(frozen=True)
class Database:
    """JDBC connection settings. ``options`` are Spark's JDBC options, such as ``user`` and ``password``."""

    url: str
    options: Mapping[str, str] = field(default_factory=dict, repr=False)
    connections_per_table: int = 8
    text_type: str = "VARCHAR(1000)"

    @classmethod
    def of_session(cls, spark: SparkSession) -> "Database":
        """Return the database set in ``spark.macropanel.jdbcUrl``, or a new single-process embedded Derby database."""
        if url := spark.conf.get(URL_SETTING, None):
            return cls(url)
        folder_uri = urlparse(allocate_scratch_folder(spark, "database"), "file")
        if not is_single_process(spark) or folder_uri.scheme != "file":
            raise RuntimeError(
                f"set {URL_SETTING} to a database that all executors can reach"
            )
        # More writers would only contend for the embedded database's page locks.
        return cls(f"jdbc:derby:{folder_uri.path};create=true", connections_per_table=2)

    def publish(self, tables: Mapping[str, DataFrame]) -> None:
        """Overwrite the schema and data of the given tables, such as those from ``Warehouse.tables``.

        Data is written to staging tables, which are then swapped in for the live tables in one transaction, so a failed
        export leaves the old tables intact. On databases that auto-commit DDL, this holds only until the swap begins.
        """
        spark = next(iter(tables.values())).sparkSession
        run_id = uuid.uuid4().hex[:8]
        staging_names = {name: f"{name}_{run_id}" for name in tables}
        try:
            run_in_parallel(
                spark,
                *[
                    partial(self._fill, staging_names[name], df)
                    for name, df in tables.items()
                ],
            )
            existing_tables = [name for name in tables if self._holds(spark, name)]
            rename_statements = [
                self._rename_statement(staging_names[name], name) for name in tables
            ]
            self._execute(
                spark,
                [
                    *(f"DROP TABLE {name}" for name in existing_tables),
                    *rename_statements,
                ],
            )
        except Exception:
            self._execute(
                spark,
                [
                    f"DROP TABLE {name}"
                    for name in staging_names.values()
                    if self._holds(spark, name)
                ],
            )
            raise

    def read(
        self, spark: SparkSession, name: str, years: YearWindow = ANALYSIS_YEARS
    ) -> DataFrame:
        """Read the whole table over parallel JDBC connections, partitioned by year range."""
        return spark.read.jdbc(
            self.url,
            name,
            column="year",
            lowerBound=years.first,
            upperBound=years.last + 1,
            numPartitions=self.connections_per_table,
            properties=dict(self.options),
        )

    def _fill(self, name: str, df: DataFrame) -> None:
        """Write the table and verify its row count, retrying on a mismatch.

        A task whose executor is lost just after committing is rerun and writes duplicate rows.
        """
        expected = df.count()
        for _ in range(_WRITE_ATTEMPTS):
            self._write(name, df)
            count_query = f"(SELECT count(*) AS row_count FROM {name}) counted"
            if (
                df.sparkSession.read.jdbc(
                    self.url, count_query, properties=dict(self.options)
                ).first()[0]
                == expected
            ):
                return
        raise RuntimeError(
            f"{name} doesn't hold the {expected} rows that were written to it"
        )

    def _rename_statement(self, old_name: str, new_name: str) -> str:
        subprotocol = self.url.split(":")[1]
        return _RENAME_STATEMENTS.get(
            subprotocol, "ALTER TABLE {} RENAME TO {}"
        ).format(old_name, new_name)

    def _holds(self, spark: SparkSession, name: str) -> bool:
        with self._connection(spark, name) as (connection, jdbc_options):
            return _jdbc(spark).JdbcUtils.tableExists(connection, jdbc_options)

    def _execute(self, spark: SparkSession, statements: list[str]) -> None:
        """Run the statements in a single transaction."""
        with self._connection(spark) as (connection, _):
            connection.setAutoCommit(False)
            try:
                for statement in statements:
                    connection.createStatement().executeUpdate(statement)
                connection.commit()
            finally:
                connection.rollback()

    @contextmanager
    def _connection(self, spark: SparkSession, table: str = "none") -> Iterator[tuple]:
        """Open a connection through Spark's JDBC connection factory and yield it with its JDBC options."""
        scala_options = spark._jvm.PythonUtils.toScalaMap(dict(self.options))
        jdbc_options = _jdbc(spark).JdbcOptionsInWrite(self.url, table, scala_options)
        dialect = spark._jvm.org.apache.spark.sql.jdbc.JdbcDialects.get(self.url)
        connection = dialect.createConnectionFactory(jdbc_options).apply(-1)
        try:
            yield connection, jdbc_options
        finally:
            connection.close()

    def _write(self, name: str, df: DataFrame) -> None:
        column_types = ", ".join(
            f"{column} {self.text_type}"
            for column, dtype in df.dtypes
            if dtype == "string"
        )
        writer = df.write.options(
            numPartitions=self.connections_per_table, batchsize=10_000
        )
        writer.option("createTableColumnTypes", column_types).jdbc(
            self.url, name, "overwrite", dict(self.options)
        )


def _jdbc(spark: SparkSession):
    return spark._jvm.org.apache.spark.sql.execution.datasources.jdbc
