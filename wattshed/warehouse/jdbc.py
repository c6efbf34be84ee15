"""JDBC warehouse backend for PostgreSQL 15 or later and Apache Derby.

Executors write each batch to a staging table in parallel. The database then merges it in a single
transaction and generates ids for new rows, so no data passes through the driver.

Tables are read through Spark's JDBC catalog, which pushes filters, aggregates and ``DISTINCT`` down to the database.
"""

from __future__ import annotations

import threading
import uuid
from collections.abc import Iterable, Iterator, Mapping, Sequence
from contextlib import ExitStack, contextmanager
from functools import cached_property

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import IntegralType, StringType, StructField, StructType

from wattshed.functions.values import prevent_pushdown, quoted
from wattshed.operators.columns import columns_of_type, conform_schema
from wattshed.operators.incremental import build_id_range_filter
from wattshed.operators.merge import MergeRule, check_batch
from wattshed.operators.selection import Conditions, max_value
from wattshed.session import cached
from wattshed.warehouse.base import TableSpec

_SQL_TYPES = {
    "bigint": "BIGINT",
    "int": "INTEGER",
    "double": "DOUBLE PRECISION",
    "boolean": "BOOLEAN",
    "date": "DATE",
    "timestamp_ntz": "TIMESTAMP",
}
# The longest text type that each database can compare and index.
_TEXT_TYPES = {"postgresql": "TEXT", "derby": "VARCHAR(32672)"}
# Dialects that ignore trailing spaces when comparing strings.
_SPACE_PADDING_DIALECTS = {"derby"}
_ROWS_PER_CONNECTION = 50_000
_CATALOG_CLASS = "org.apache.spark.sql.execution.datasources.v2.jdbc.JDBCTableCatalog"


def embedded_url() -> str:
    """Return the URL of a new in-memory Derby database in the driver JVM. Separate executors cannot access it."""
    return f"jdbc:derby:memory:{uuid.uuid4().hex};create=true"


def _quote_identifier(name: str) -> str:
    return '"' + name.replace('"', '""') + '"'


def _format_column_list(names: Iterable[str]) -> str:
    return ", ".join(map(_quote_identifier, names))


class JdbcWarehouse:
    """A warehouse identified by a JDBC `url` and connection `properties`, such as user and password.

    Each read or write opens at most `connections` connections. Missing tables are created.
    """

    def __init__(
        self,
        spark: SparkSession,
        url: str,
        properties: Mapping[str, str] | None = None,
        connections: int = 8,
    ):
        dialect = url.removeprefix("jdbc:").partition(":")[0]
        if dialect not in _TEXT_TYPES:
            raise ValueError(
                f"unsupported database {dialect!r}; supported are {sorted(_TEXT_TYPES)}"
            )
        self.spark = spark
        self.connections = connections
        self.text_type = _TEXT_TYPES[dialect]
        default_options = {
            "preferTimestampNTZ": "true",
            "batchsize": "10000",
            "fetchsize": "10000",
        }
        self.options = {**default_options, **(properties or {}), "url": url}
        self._pads_texts = dialect in _SPACE_PADDING_DIALECTS
        self._creating = threading.Lock()

    def table(self, spec: TableSpec) -> JdbcTable:
        table = JdbcTable(self, spec)
        with self._creating:
            table.create_if_missing()
        return table

    def read(self, name: str, **options: object) -> DataFrame:
        """Read any table in the database, passing `options` to Spark's JDBC source."""
        df = self.spark.read.options(**options).table(f"{self._catalog}.{quoted(name)}")
        string_columns = columns_of_type(df, StringType) if self._pads_texts else []
        return df.withColumns(
            {column: prevent_pushdown(quoted(column)) for column in string_columns}
        )

    @cached_property
    def _catalog(self) -> str:
        """The Spark catalog name for this database. Credentials are removed from the session config once it loads."""
        name = f"database_{uuid.uuid4().hex}"
        prefix = f"spark.sql.catalog.{name}"
        settings = {
            prefix: _CATALOG_CLASS,
            **{f"{prefix}.{key}": value for key, value in self.options.items()},
        }
        with ExitStack() as cleanup:
            for key, value in settings.items():
                self.spark.conf.set(key, value)
                cleanup.callback(self.spark.conf.unset, key)
            self.spark.sql(f"SHOW NAMESPACES IN {name}")
        return name

    @contextmanager
    def connection(self) -> Iterator[object]:
        """Yield a JDBC connection from Spark's connection factory. Commit on success and roll back on error."""
        jvm = self.spark._jvm
        settings = jvm.PythonUtils.toScalaMap({**self.options, "dbtable": "unused"})
        options = jvm.org.apache.spark.sql.execution.datasources.jdbc.JDBCOptions(
            settings
        )
        dialect = jvm.org.apache.spark.sql.jdbc.JdbcDialects.get(self.options["url"])
        connection = dialect.createConnectionFactory(options).apply(-1)
        try:
            connection.setAutoCommit(False)
            yield connection
            connection.commit()
        except BaseException:
            connection.rollback()
            raise
        finally:
            connection.close()

    def execute(self, *statements: str) -> None:
        """Run the statements in one transaction."""
        with self.connection() as connection:
            for statement in statements:
                connection.createStatement().executeUpdate(statement)


class JdbcTable:
    """A database table. Its stored schema takes precedence over the spec and may have more or fewer columns."""

    def __init__(self, database: JdbcWarehouse, spec: TableSpec):
        self.database = database
        self.spec = spec
        self._name = _quote_identifier(spec.name)

    def create_if_missing(self) -> None:
        """Create the table if it is missing, with an index for cutoff lookups if it is loaded incrementally."""
        with self.database.connection() as connection:
            if (
                connection.getMetaData()
                .getTables(None, connection.getSchema(), self.spec.name, None)
                .next()
            ):
                return
        column_defs = ", ".join(
            f"{_quote_identifier(field.name)} {self._column_type(field)}"
            for field in self.spec.schema
        )
        statements = [
            f"CREATE TABLE {self._name} ({column_defs}, UNIQUE ({_format_column_list(self.spec.keys)}))"
        ]
        if self.spec.cutoff_column:
            index_columns = _format_column_list(
                ["source_system_id", self.spec.cutoff_column]
            )
            statements.append(
                f"CREATE INDEX {_quote_identifier(f'{self.spec.name}_cutoff')} ON {self._name} ({index_columns})"
            )
        self.database.execute(*statements)

    def columns(self) -> StructType:
        return self.database.read(self.spec.name).schema

    def add_columns(self, columns: StructType) -> None:
        existing = self.columns().names
        column_defs = (
            f"{_quote_identifier(field.name)} {self._column_type(field)}"
            for field in columns
            if field.name not in existing
        )
        self.database.execute(
            *(
                f"ALTER TABLE {self._name} ADD COLUMN {column_def}"
                for column_def in column_defs
            )
        )

    def read(self) -> DataFrame:
        """Read the table in parallel, partitioned by ``id`` or, failing that, another integer column.

        Aggregates are pushed down per partition, and Spark combines the partial results.
        """
        df = self.database.read(self.spec.name)
        int_columns = columns_of_type(df, IntegralType)
        partition_column = next(
            (
                name
                for name in ("id", *self.spec.keys, *int_columns)
                if name in int_columns
            ),
            None,
        )
        if partition_column is None:
            return df
        with self.database.connection() as connection:
            query = f"SELECT MIN({_quote_identifier(partition_column)}), MAX({_quote_identifier(partition_column)}) FROM {self._name}"
            bounds = connection.createStatement().executeQuery(query)
            bounds.next()
            lower = bounds.getLong(1)
            upper = bounds.getLong(2)
        num_partitions = min(
            self.database.connections, 1 + (upper - lower) // _ROWS_PER_CONNECTION
        )
        return self.database.read(
            self.spec.name,
            partitionColumn=partition_column,
            lowerBound=lower,
            upperBound=upper,
            numPartitions=num_partitions,
        )

    def read_near(self, keys_df: DataFrame) -> DataFrame:
        return self.read().where(build_id_range_filter(keys_df, self.spec.bucket_by))

    def read_from(self, column: str, lower_bound: int) -> DataFrame:
        return self.read().where(F.col(column) >= lower_bound)

    def greatest(self, column: str, where: Conditions | None = None) -> object:
        """Return the maximum of `column` with one single-row query that can use an index on the column."""
        return max_value(self.database.read(self.spec.name), column, where)

    def upsert(self, batch: DataFrame, rule: MergeRule = MergeRule()) -> None:
        schema = self.columns()
        with cached(
            conform_schema(batch.drop("id"), schema)
        ) as source_df, ExitStack() as cleanup:
            check_batch(source_df, self.spec.keys, rule)
            staging_table = self._stage(source_df, cleanup)
            self.database.execute(
                *self._merge_statements(
                    staging_table, schema.names, source_df.columns, rule
                )
            )

    def _column_type(self, field: StructField) -> str:
        if field.name == "id":
            return "BIGINT GENERATED BY DEFAULT AS IDENTITY PRIMARY KEY"
        dtype = field.dataType.simpleString()
        return (
            self.database.text_type
            if dtype == "string"
            else _SQL_TYPES.get(dtype, dtype.upper())
        )

    def _stage(self, df: DataFrame, cleanup: ExitStack) -> str:
        """Write `df` to a new staging table with the target's column types and return the table name.

        A task retried after its commit writes its rows twice, so they are deduplicated into a second table.
        """
        raw_table, staging_table = (
            _quote_identifier(f"staging_{uuid.uuid4().hex}") for _ in range(2)
        )
        options = {
            **self.database.options,
            "dbtable": raw_table,
            "numPartitions": self.database.connections,
        }
        df.limit(0).write.format("jdbc").options(**options).save()
        cleanup.callback(self.database.execute, f"DROP TABLE {raw_table}")
        df.write.format("jdbc").options(**options).mode("append").save()

        select_list = ", ".join(
            (
                f"CAST({_quote_identifier(name)} AS {self.database.text_type})"
                if dtype == "string"
                else _quote_identifier(name)
            )
            for name, dtype in df.dtypes
        )
        self.database.execute(
            f"CREATE TABLE {staging_table} AS SELECT {_format_column_list(df.columns)} FROM {self._name} WITH NO DATA",
            f"INSERT INTO {staging_table} SELECT DISTINCT {select_list} FROM {raw_table}",
        )
        cleanup.callback(self.database.execute, f"DROP TABLE {staging_table}")
        return staging_table

    def _merge_statements(
        self,
        staging_table: str,
        table: Sequence[str],
        batch: Sequence[str],
        rule: MergeRule,
    ) -> list[str]:
        """Build the upsert statements. The INSERT is separate because MERGE cannot order the generated ids."""
        join_condition = " AND ".join(
            f"t.{key} = s.{key}" for key in map(_quote_identifier, self.spec.keys)
        )
        assignments = ", ".join(
            f"{_quote_identifier(name)} = {f's.{_quote_identifier(name)}' if name in batch else 'DEFAULT'}"
            for name in rule.overwritten(table, batch, self.spec.keys)
        )
        is_newer = "1 = 0" if rule.newest_by else "1 = 1"
        for name in map(_quote_identifier, reversed(rule.newest_by)):
            is_greater = (
                f"s.{name} > t.{name} OR (s.{name} IS NOT NULL AND t.{name} IS NULL)"
            )
            is_equal = f"s.{name} = t.{name} OR (s.{name} IS NULL AND t.{name} IS NULL)"
            is_newer = f"{is_greater} OR (({is_equal}) AND ({is_newer}))"
        update_sql = (
            f"MERGE INTO {self._name} t USING {staging_table} s ON {join_condition} "
            f"WHEN MATCHED AND ({is_newer}) THEN UPDATE SET {assignments}"
        )
        order_by = [
            name for name in self.spec.id_order if name in batch
        ] or self.spec.keys
        insert_sql = (
            f"INSERT INTO {self._name} ({_format_column_list(batch)}) SELECT {_format_column_list(batch)} FROM {staging_table} s "
            f"WHERE NOT EXISTS (SELECT 1 FROM {self._name} t WHERE {join_condition}) ORDER BY {_format_column_list(order_by)}"
        )
        return [update_sql, insert_sql] if assignments else [insert_sql]
