"""Sinks for result tables: a folder of Parquet tables or a JDBC database.

Tables are replaced atomically as a group. All are written to staging first and then published in a single journalled
swap; see :mod:`kithgraph.sources.swaps`. If a job fails or is killed at any point, a sink reads either all the old
tables or all the new ones. A committed publication can be rolled back.
"""

from abc import ABC, abstractmethod
from collections.abc import Callable, Mapping
from dataclasses import dataclass, field
from functools import cache, partial
from os import PathLike

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.types import IntegralType, StringType, StructType

from kithgraph.runtime import files
from kithgraph.runtime.threads import run_concurrently
from kithgraph.sources.database import Database, DatabaseSwapper
from kithgraph.sources.folder_swaps import FolderSwapper
from kithgraph.sources.swaps import Swap, Swapper, generate_token, extract_token

_DEFAULT_CONNECTIONS = 10

# A DataFrame, or a callable that computes one while the other tables are being written.
Table = DataFrame | Callable[[], DataFrame]


class Sink(ABC):
    """A destination that stores named tables."""

    @abstractmethod
    def replace(self, tables: Mapping[str, Table]) -> None:
        """Fully overwrite all the given tables, or raise and leave them all unchanged."""

    @abstractmethod
    def read(
        self, spark: SparkSession, name: str, schema: StructType | None = None
    ) -> DataFrame:
        """Read the last committed version of a table. Passing ``schema`` may avoid schema inference."""

    def roll_back(self, spark: SparkSession, name: str | None = None) -> Swap:
        """Roll back all tables of the latest publication, or of the latest one that includes the table ``name``."""
        return self._swapper(spark).roll_back(name)

    def recover(self, spark: SparkSession) -> list[Swap]:
        """Restore the old tables after interrupted swaps, for clients that read the tables directly.

        Call this only while no job is publishing to this sink. The next publication of the same tables runs recovery
        automatically.
        """
        return self._swapper(spark).recover()

    def history(self, spark: SparkSession) -> list[Swap]:
        """List all publications and rollbacks, including failed ones, oldest first."""
        return self._swapper(spark).history()

    @abstractmethod
    def _swapper(self, spark: SparkSession) -> Swapper:
        """Return the swapper that manages this sink's tables and journal."""


@dataclass(frozen=True)
class FolderSink(Sink):
    """Stores each table as Parquet in ``<folder>/<name>``.

    Replaced tables are never deleted automatically. They stay in ``<folder>/_previous`` until removed manually.
    """

    folder: str

    def __post_init__(self) -> None:
        if not self.folder:
            raise ValueError("the destination folder must be named")

    def __str__(self) -> str:
        return self.folder

    def replace(self, tables: Mapping[str, Table]) -> None:
        spark = _get_session(tables)
        token = generate_token()
        with files.staging_folder(spark, self.folder, token) as staging_path:
            _write_concurrently(
                tables, lambda df, name: df.write.parquet(f"{staging_path}/{name}")
            )
            self._swapper(spark).publish(token, list(tables))

    def read(
        self, spark: SparkSession, name: str, schema: StructType | None = None
    ) -> DataFrame:
        return spark.read.load(
            self._swapper(spark).paths_to_read(name), format="parquet", schema=schema
        )

    def _swapper(self, spark: SparkSession) -> FolderSwapper:
        return FolderSwapper(spark, self.folder)


@dataclass(frozen=True)
class JdbcSink(Sink):
    """Stores tables in the database at ``url``.

    ``properties`` are Spark's JDBC options, such as ``user``, ``password``, ``batchsize`` and ``numPartitions``. Both
    fields can contain credentials, so they are excluded from the repr. Replaced tables are dropped once the swap
    commits, unless ``keep_previous`` is set to retain them for rollback.
    """

    url: str = field(repr=False)
    properties: Mapping[str, str] = field(default_factory=dict, repr=False)
    keep_previous: bool = False

    def replace(self, tables: Mapping[str, Table]) -> None:
        spark = _get_session(tables)
        token = generate_token()
        database = self._database(spark)
        swapper = self._swapper(spark)
        staged_tables = {
            swapper.staged(token, name): table for name, table in tables.items()
        }
        try:
            _write_concurrently(staged_tables, database.write)
            swap = swapper.publish(token, list(tables))
        except Exception:
            # Keep the staged tables while the swap is open: recovery uses them to detect which renames were applied.
            if all(
                extract_token(open_swap.id) != token
                for open_swap in swapper.open_swaps()
            ):
                swapper.drop(staged_tables)
            raise
        if not self.keep_previous:
            swapper.drop(backup_table for _, backup_table in swapper.moves_out(swap))

    def read(
        self, spark: SparkSession, name: str, schema: StructType | None = None
    ) -> DataFrame:
        """Read a table over parallel connections, using the schema reported by the database.

        The read is partitioned by the first integer column or, if there is none, by the last digit of the first string
        column, which in a link table ends with a vertex id.
        """
        table = self._swapper(spark).table_to_read(name)
        read_jdbc = partial(
            spark.read.jdbc, self.url, table, properties=dict(self.properties)
        )
        table_schema = read_jdbc().schema
        quote = self._database(spark).quoted
        integer_columns = [
            quote(column.name)
            for column in table_schema
            if isinstance(column.dataType, IntegralType)
        ]
        string_columns = [
            quote(column.name)
            for column in table_schema
            if isinstance(column.dataType, StringType)
        ]
        if integer_columns:
            num_partitions = int(
                self.properties.get("numPartitions", _DEFAULT_CONNECTIONS)
            )
            return read_jdbc(
                predicates=[
                    f"COALESCE(ABS(MOD({integer_columns[0]}, {num_partitions})), 0) = {i}"
                    for i in range(num_partitions)
                ]
            )
        if string_columns:
            digit_predicates = [
                f"{string_columns[0]} LIKE '%{digit}'" for digit in range(1, 10)
            ]
            return read_jdbc(
                predicates=[
                    *digit_predicates,
                    f"{string_columns[0]} IS NULL OR NOT ({' OR '.join(digit_predicates)})",
                ]
            )
        return read_jdbc()

    def _swapper(self, spark: SparkSession) -> DatabaseSwapper:
        return DatabaseSwapper(self._database(spark))

    def _database(self, spark: SparkSession) -> Database:
        return Database(spark, self.url, self.properties)


def resolve_sink(
    destination: Sink | str | PathLike,
    properties: Mapping[str, str] | None = None,
    keep_previous: bool = False,
) -> Sink:
    """Return a JdbcSink for a ``jdbc:`` URL, a FolderSink for any other string or path, or a given sink unchanged."""
    if not isinstance(destination, (str, PathLike)):
        return destination
    if str(destination).startswith("jdbc:"):
        return JdbcSink(str(destination), properties or {}, keep_previous)
    return FolderSink(str(destination))


def write_tables(sink: Sink, tables: Mapping[str, Table]) -> dict[str, DataFrame]:
    """Atomically replace ``tables`` and return them as read back from the sink."""
    tables = {
        name: cache(table) if callable(table) else table
        for name, table in tables.items()
    }
    sink.replace(tables)
    return {
        name: sink.read(_get_session(tables), name, _resolve_table(table).schema)
        for name, table in tables.items()
    }


def _write_concurrently(
    tables: Mapping[str, Table], write: Callable[[DataFrame, str], None]
) -> None:
    def resolve_and_write(name: str) -> None:
        write(_resolve_table(tables[name]), name)

    run_concurrently(
        _get_session(tables), *(partial(resolve_and_write, name) for name in tables)
    )


def _resolve_table(table: Table) -> DataFrame:
    return table() if callable(table) else table


def _get_session(tables: Mapping[str, Table]) -> SparkSession:
    return (
        next(
            (table.sparkSession for table in tables.values() if not callable(table)),
            None,
        )
        or SparkSession.active()
    )
