"""JDBC database access and table swaps.

New tables are staged as ``<name>_new_<token>``, replaced tables are backed up as ``<name>_old_<token>``, and the
journal is stored in the ``kithgraph_swaps`` table.
"""

import logging
import re
from collections import defaultdict
from collections.abc import Iterable, Iterator, Mapping, Sequence
from contextlib import contextmanager

from pyspark.sql import DataFrame, SparkSession

from kithgraph.sources.swaps import PLANNED, Swap, Swapper

logger = logging.getLogger(__name__)

JOURNAL_TABLE = "kithgraph_swaps"

# Default rename statement, with overrides keyed by the dialect name in the JDBC URL.
_DEFAULT_RENAME_SQL = "ALTER TABLE {} RENAME TO {}"
_RENAME_SQL_BY_DIALECT = {
    "db2": "RENAME TABLE {} TO {}",
    "derby": "RENAME TABLE {} TO {}",
    "sqlserver": "EXEC sp_rename '{}', '{}'",
}
# These dialects cannot rename inside a transaction, but can rename several tables atomically in one statement.
_MULTI_RENAME_DIALECTS = ("mariadb", "mysql")


class Database:
    """JDBC client for ``url``. Each call opens its own connection, so a broken one does not affect later calls."""

    def __init__(self, spark: SparkSession, url: str, properties: Mapping[str, str]):
        self._spark = spark
        self._url = url
        self._properties = dict(properties)
        self.kind = re.split("[:/]", url)[1]

    def write(self, rows: DataFrame, table: str) -> None:
        """Write ``rows`` to a new table, using one connection per partition."""
        rows.write.jdbc(self._url, table, properties=self._properties)

    def has_table(self, table: str) -> bool:
        """Return whether a table exists."""
        with self._connection() as connection:
            return self._jdbc("JdbcUtils").tableExists(connection, self._options(table))

    def execute(self, statements: Sequence[str]) -> None:
        """Execute the statements, in a single transaction if the database supports it."""
        with self._connection() as connection:
            connection.setAutoCommit(False)
            try:
                for sql in statements:
                    connection.createStatement().executeUpdate(sql)
                connection.commit()
            except BaseException:
                connection.rollback()
                raise

    def texts(self, query: str) -> list[tuple[str, ...]]:
        """Run a query and return its rows as tuples of strings. Intended for small result sets."""
        with self._connection() as connection:
            result_set = connection.createStatement().executeQuery(query)
            rows = []
            column_indexes = range(1, result_set.getMetaData().getColumnCount() + 1)
            while result_set.next():
                rows.append(tuple(map(result_set.getString, column_indexes)))
            return rows

    def quoted(self, column: str) -> str:
        """Quote a column name for the database's SQL dialect."""
        return self._dialect().quoteIdentifier(column)

    @contextmanager
    def _connection(self) -> Iterator:
        connection = (
            self._dialect()
            .createConnectionFactory(self._options(JOURNAL_TABLE))
            .apply(-1)
        )
        try:
            yield connection
        finally:
            connection.close()

    def _dialect(self):
        return getattr(self._spark._jvm, "org.apache.spark.sql.jdbc.JdbcDialects").get(
            self._url
        )

    def _options(self, table: str):
        properties = self._spark._jvm.PythonUtils.toScalaMap(self._properties)
        return self._jdbc("JdbcOptionsInWrite")(self._url, table, properties)

    def _jdbc(self, class_name: str):
        return getattr(
            self._spark._jvm,
            f"org.apache.spark.sql.execution.datasources.jdbc.{class_name}",
        )


class DatabaseSwapper(Swapper):
    """Swaps tables by renaming them. If renames are atomic, clients never see a mix of old and new tables."""

    def __init__(self, database: Database):
        self._database = database

    def table_to_read(self, name: str) -> str:
        """Return the name of the table holding the last committed version, even while a swap is in progress."""
        for swap in self.open_swaps([name]):
            backup_table = dict(self.moves_out(swap)).get(name)
            if backup_table is None:
                raise LookupError(
                    f"the table {name} belongs to the unfinished swap {swap.id}"
                )
            return backup_table if self.exists(backup_table) else name
        return name

    def drop(self, tables: Iterable[str]) -> None:
        """Drop tables that no swap needs any more. Failures are only logged, as a leftover table just wastes space."""
        for table in tables:
            try:
                if self.exists(table):
                    self._database.execute([f"DROP TABLE {table}"])
            except Exception:
                logger.exception("could not drop the spare table %s", table)

    def live(self, name: str) -> str:
        return name

    def staged(self, token: str, name: str) -> str:
        return f"{name}_new_{token}"

    def aside(self, token: str, name: str) -> str:
        return f"{name}_old_{token}"

    def exists(self, location: str) -> bool:
        return self._database.has_table(location)

    def apply(self, swap: Swap) -> None:
        self._rename(self.moves_out(swap) + self.moves_in(swap))

    def revert(self, swap: Swap) -> None:
        """Undo renames in reverse order. A rename was applied if and only if its target exists and its source does not."""
        moves = self.moves_out(swap) + self.moves_in(swap)
        undo_moves = []
        existing_tables = set(
            filter(self.exists, {table for move in moves for table in move})
        )
        for source, target in reversed(moves):
            if target in existing_tables and source not in existing_tables:
                undo_moves.append((target, source))
                existing_tables ^= {source, target}
        self._rename(undo_moves)

    def note(self, swap_id: str, marker: str, payload: str = "") -> None:
        if marker == PLANNED:
            self._create_journal()
        values = ", ".join(
            "'{}'".format(value.replace("'", "''"))
            for value in (swap_id, marker, payload)
        )
        self._database.execute([f"INSERT INTO {JOURNAL_TABLE} VALUES ({values})"])

    def marks(self) -> dict[str, set[str]]:
        markers_by_swap = defaultdict(set)
        if self.exists(JOURNAL_TABLE):
            for swap_id, marker in self._database.texts(
                f"SELECT swap_id, swap_mark FROM {JOURNAL_TABLE}"
            ):
                markers_by_swap[swap_id].add(marker)
        return markers_by_swap

    def plan(self, swap_id: str) -> str:
        query = f"SELECT swap_text FROM {JOURNAL_TABLE} WHERE swap_id = '{swap_id}' AND swap_mark = '{PLANNED}'"
        return self._database.texts(query)[0][0]

    def _create_journal(self) -> None:
        """Create the journal table if it is missing, tolerating concurrent creation by another writer."""
        if not self.exists(JOURNAL_TABLE):
            columns = (
                "swap_id VARCHAR(32), swap_mark VARCHAR(16), swap_text VARCHAR(4000)"
            )
            try:
                self._database.execute([f"CREATE TABLE {JOURNAL_TABLE} ({columns})"])
            except Exception:
                if not self.exists(JOURNAL_TABLE):
                    raise

    def _rename(self, moves: Sequence[tuple[str, str]]) -> None:
        dialect = self._database.kind
        if moves and dialect in _MULTI_RENAME_DIALECTS:
            self._database.execute(
                ["RENAME TABLE " + ", ".join(f"{old} TO {new}" for old, new in moves)]
            )
        elif moves:
            self._database.execute(
                [
                    _RENAME_SQL_BY_DIALECT.get(dialect, _DEFAULT_RENAME_SQL).format(
                        *move
                    )
                    for move in moves
                ]
            )
