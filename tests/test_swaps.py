"""Tests that table swaps are atomic under a failure or crash at any step, and that publications can be rolled back."""

import re
import shutil
from contextlib import suppress
from dataclasses import dataclass, field
from itertools import count
from pathlib import Path
from types import SimpleNamespace

import pyarrow as pa
import pyarrow.parquet as pq
import pytest

from kithgraph.cli import main
from kithgraph.plans.publishing import roll_back_result_tables
from kithgraph.runtime import files
from kithgraph.sources.database import JOURNAL_TABLE, DatabaseSwapper
from kithgraph.sources.folder_swaps import FolderSwapper
from kithgraph.sources.sinks import FolderSink, JdbcSink
from kithgraph.sources.swaps import RollbackError

OLD_VERSIONS = {"nodes": 1, "links": 1}
NEW_VERSIONS = {"nodes": 2, "links": 2, "added": 2}


@dataclass
class FaultInjector:
    """Fails the step at index ``at``. With ``fatal``, all later steps fail too, simulating a process crash."""

    at: int = -1
    fatal: bool = False
    steps: int = 0

    def blows(self) -> bool:
        self.steps += 1
        return self.steps - 1 == self.at or (self.fatal and self.blown)

    @property
    def blown(self) -> bool:
        return 0 <= self.at < self.steps


def make_fake_tables(spark, versions):
    """Build fake DataFrames that write two files each, so that hundreds of swaps can run without a Spark job."""

    def make_fake_df(version):
        def write_parquet(path):
            Path(path).mkdir()
            for part in range(2):
                pq.write_table(
                    pa.table({"version": [version]}),
                    f"{path}/part-{part}-{version}.parquet",
                )

        return SimpleNamespace(
            sparkSession=spark,
            version=version,
            write=SimpleNamespace(parquet=write_parquet),
        )

    return {name: make_fake_df(version) for name, version in versions.items()}


def read_version(paths):
    versions = [
        version
        for path in paths
        if Path(path).exists()
        for version in pq.read_table(path)["version"].to_pylist()
    ]
    assert versions == versions[:1] * 2, "a table is mixed or incomplete"
    return versions[0] if versions else None


def read_versions_on_disk(folder):
    return {
        name: version
        for name in NEW_VERSIONS
        if (version := read_version([folder / name]))
    }


def through_journal(spark, folder):
    swapper = FolderSwapper(spark, str(folder))
    return {
        name: version
        for name in NEW_VERSIONS
        if (version := read_version(swapper.paths_to_read(name)))
    }


def inject_file_faults(monkeypatch, injector, halfway=False):
    """Inject faults into moves and journal writes. ``halfway`` leaves a folder partly moved, as on an object store."""

    def with_faults(original):
        def wrapper(spark, path, target_or_text):
            if not injector.blows():
                return original(spark, path, target_or_text)
            if halfway and injector.steps - 1 == injector.at and Path(path).is_dir():
                Path(target_or_text).mkdir(parents=True)
                for transfer, file in zip(
                    (shutil.move, shutil.copy), sorted(Path(path).glob("part-*"))
                ):
                    transfer(file, target_or_text)
            raise OSError("made-up failure")

        return wrapper

    for name in ("move", "write_text"):
        monkeypatch.setattr(files, name, with_faults(getattr(files, name)))


def run_with_faults(injector, action, halfway=False):
    with pytest.MonkeyPatch.context() as monkeypatch, suppress(OSError):
        inject_file_faults(monkeypatch, injector, halfway)
        action()
        assert not injector.blown, "a failure was swallowed"


@pytest.mark.parametrize("halfway", [False, True])
@pytest.mark.parametrize("fatal", [False, True])
@pytest.mark.parametrize("rolling_back", [False, True])
def test_folder_swap_is_atomic_when_any_step_fails(
    spark, tmp_path, rolling_back, fatal, halfway
):
    before, after = (
        (NEW_VERSIONS, OLD_VERSIONS) if rolling_back else (OLD_VERSIONS, NEW_VERSIONS)
    )
    for fail_at in count():
        folder = tmp_path / str(fail_at)
        injector = FaultInjector(fail_at, fatal)
        sink = FolderSink(str(folder))
        for versions in [OLD_VERSIONS, NEW_VERSIONS][: 1 + rolling_back]:
            sink.replace(make_fake_tables(spark, versions))

        def run_swap():
            return (
                sink.roll_back(spark)
                if rolling_back
                else sink.replace(make_fake_tables(spark, NEW_VERSIONS))
            )

        run_with_faults(injector, run_swap, halfway)
        if not injector.blown:
            break
        assert through_journal(spark, folder) == before
        assert len(sink.recover(spark)) == int(fatal and fail_at > 0)
        assert read_versions_on_disk(folder) == before
        run_swap()
        assert read_versions_on_disk(folder) == after
    assert (
        fail_at == 8
        and read_versions_on_disk(folder) == through_journal(spark, folder) == after
    )
    assert not list(folder.glob("_staging*"))


def test_next_publication_completes_interrupted_recovery(spark, tmp_path):
    for fail_at in count():
        folder = tmp_path / str(fail_at)
        injector = FaultInjector(fail_at, fatal=True)
        sink = FolderSink(str(folder))
        sink.replace(make_fake_tables(spark, OLD_VERSIONS))
        run_with_faults(
            FaultInjector(7, fatal=True),
            lambda: sink.replace(make_fake_tables(spark, NEW_VERSIONS)),
        )
        assert read_versions_on_disk(folder) == NEW_VERSIONS
        run_with_faults(injector, lambda: sink.recover(spark), halfway=True)
        assert through_journal(spark, folder) == OLD_VERSIONS
        sink.replace(make_fake_tables(spark, {"nodes": 3}))
        assert read_versions_on_disk(folder) == OLD_VERSIONS | {"nodes": 3}
        if not injector.blown:
            break
    assert fail_at == 7


def test_reads_old_table_from_source_and_destination_of_partial_move(spark, tmp_path):
    sink = FolderSink(str(tmp_path))
    sink.replace({"nodes": spark.range(6, numPartitions=3)})
    run_with_faults(
        FaultInjector(1, fatal=True),
        lambda: sink.replace({"nodes": spark.range(1)}),
        halfway=True,
    )
    assert sorted(row.id for row in sink.read(spark, "nodes").collect()) == list(
        range(6)
    )


def test_replace_ignores_truncated_plan_and_open_swap_of_other_tables(spark, tmp_path):
    sink = FolderSink(str(tmp_path))
    run_with_faults(
        FaultInjector(2, fatal=True),
        lambda: sink.replace(make_fake_tables(spark, {"added": 1})),
    )
    (tmp_path / "_swaps" / "00000002-0123456789.planned").write_text('{"out": ["nod')
    sink.replace(make_fake_tables(spark, OLD_VERSIONS))
    assert [(swap.id[:8], swap.state) for swap in sink.history(spark)] == [
        ("00000001", "open"),
        ("00000003", "done"),
    ]


def test_rollback_reverts_one_publication_at_a_time_without_mixing_versions(
    spark, tmp_path
):
    sink = FolderSink(str(tmp_path))
    for versions in (OLD_VERSIONS, NEW_VERSIONS, {"nodes": 3}, {"unrelated": 4}):
        sink.replace(make_fake_tables(spark, versions))
    with pytest.raises(RollbackError, match="roll that back first"):
        sink.roll_back(spark, "links")
    for expected in (NEW_VERSIONS, OLD_VERSIONS, {}):
        sink.roll_back(spark, "nodes")
        assert read_versions_on_disk(tmp_path) == expected
    assert read_version([tmp_path / "unrelated"]) == 4
    assert roll_back_result_tables(spark, sink).isEmpty()
    with pytest.raises(RollbackError, match="no publication"):
        sink.roll_back(spark)
    assert len(list(tmp_path.glob("_previous/*/*"))) == 7


def test_cli_recovers_rolls_back_and_lists_history(spark, tmp_path, capsys):
    sink = FolderSink(str(tmp_path))
    destination_args = ["--destination", str(tmp_path)]
    for versions in (OLD_VERSIONS, NEW_VERSIONS):
        sink.replace(make_fake_tables(spark, versions))
    run_with_faults(
        FaultInjector(2, fatal=True),
        lambda: sink.replace(make_fake_tables(spark, OLD_VERSIONS)),
    )
    main(["recover", *destination_args])
    assert read_versions_on_disk(tmp_path) == NEW_VERSIONS
    main(["roll-back", "--table", "links", *destination_args])
    assert read_versions_on_disk(tmp_path) == OLD_VERSIONS
    capsys.readouterr()
    main(["history", *destination_args])
    history = [line.split()[1:3] for line in capsys.readouterr().out.splitlines()]
    assert history == [["done", "publication:"]] * 2 + [
        ["undone", "publication:"],
        ["done", "rollback"],
    ]


@dataclass
class FakeDatabase:
    """In-memory fake of a non-transactional database: every statement takes effect immediately.

    With ``late``, the failing statement is applied before the error is raised, simulating a lost response.
    """

    kind: str
    fuse: FaultInjector = field(default_factory=FaultInjector)
    late: bool = False
    tables: dict = field(default_factory=dict)
    statements: list = field(default_factory=list)

    def write(self, rows, table):
        self.tables[table] = rows.version

    def has_table(self, table):
        return table in self.tables

    def execute(self, statements):
        for sql in statements:
            should_fail = self.fuse.blows()
            if not should_fail or (self.late and self.fuse.steps - 1 == self.fuse.at):
                self._obey(sql)
            if should_fail:
                raise OSError("made-up failure")

    def texts(self, query):
        filter_values = re.findall(r"'(.*?)'", query)
        rows = self.tables[JOURNAL_TABLE]
        return (
            [row[2:] for row in rows if row[:2] == filter_values]
            if filter_values
            else [row[:2] for row in rows]
        )

    def _obey(self, sql):
        self.statements.append(sql)
        command, _, table = sql.split()[:3]
        if command == "CREATE":
            self.tables[table] = []
        elif command == "INSERT":
            self.tables[table].append(re.findall(r"'(.*?)'", sql))
        elif command == "DROP":
            del self.tables[table]
        else:
            for old_name, new_name in re.findall(
                r"(\w+)(?: RENAME TO | TO |', ')(\w+)", sql
            ):
                assert new_name not in self.tables
                self.tables[new_name] = self.tables.pop(old_name)

    def live(self):
        return {name: self.tables[name] for name in NEW_VERSIONS if name in self.tables}

    def through_journal(self):
        versions = {}
        for name in NEW_VERSIONS:
            with suppress(LookupError):
                versions[name] = self.tables[DatabaseSwapper(self).table_to_read(name)]
        return versions


def make_fake_jdbc_sink(monkeypatch, kind, **sink_options):
    database = FakeDatabase(kind, tables=dict(OLD_VERSIONS))
    monkeypatch.setattr(JdbcSink, "_database", lambda *_: database)
    return JdbcSink(f"jdbc:{kind}://example", **sink_options), database


@pytest.mark.parametrize("late", [False, True])
@pytest.mark.parametrize("fatal", [False, True])
@pytest.mark.parametrize(
    ("kind", "steps"), [("mysql", 6), ("oracle", 10), ("sqlserver", 10)]
)
def test_database_swap_is_atomic_when_any_statement_fails(
    spark, monkeypatch, kind, steps, fatal, late
):
    for fail_at in count():
        sink, database = make_fake_jdbc_sink(monkeypatch, kind)
        injector = FaultInjector(fail_at, fatal)
        expected = OLD_VERSIONS
        database.fuse, database.late = injector, late
        with suppress(OSError):
            sink.replace(make_fake_tables(spark, NEW_VERSIONS))
            expected = NEW_VERSIONS
        assert database.through_journal() == expected
        if not fatal and expected == OLD_VERSIONS:
            assert database.tables.keys() - {JOURNAL_TABLE} == OLD_VERSIONS.keys()
        database.fuse = FaultInjector()
        sink.recover(spark)
        assert database.live() == expected
        if not injector.blown:
            break
    assert fail_at == steps and database.tables.keys() == {*NEW_VERSIONS, JOURNAL_TABLE}


def test_mysql_renames_all_tables_in_one_statement_and_drops_old_tables_last(
    spark, monkeypatch
):
    sink, database = make_fake_jdbc_sink(monkeypatch, "mysql")
    sink.replace(make_fake_tables(spark, {"nodes": 2, "links": 2}))
    assert [
        re.sub(r"_[0-9a-f]{10}\b| \(.*", "", sql) for sql in database.statements
    ] == [
        f"CREATE TABLE {JOURNAL_TABLE}",
        f"INSERT INTO {JOURNAL_TABLE} VALUES",
        "RENAME TABLE nodes TO nodes_old, links TO links_old, nodes_new TO nodes, links_new TO links",
        f"INSERT INTO {JOURNAL_TABLE} VALUES",
        "DROP TABLE nodes_old",
        "DROP TABLE links_old",
    ]


def test_database_rollback_requires_keep_previous(spark, monkeypatch):
    sink, database = make_fake_jdbc_sink(monkeypatch, "postgresql", keep_previous=True)
    sink.replace(make_fake_tables(spark, NEW_VERSIONS))
    sink.roll_back(spark)
    assert database.live() == OLD_VERSIONS

    sink, database = make_fake_jdbc_sink(monkeypatch, "postgresql")
    sink.replace(make_fake_tables(spark, NEW_VERSIONS))
    with pytest.raises(RollbackError, match="were not kept: nodes, links"):
        sink.roll_back(spark)
    assert database.live() == NEW_VERSIONS
