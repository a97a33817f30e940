"""Intermediate tables in the shared folder named by ``spark.checkpoint.dir``.

Loops and reused results cut their lineage by writing Parquet and reading it back. Such a table survives the loss of
any executor, and its true size is known to the optimizer, so Spark broadcasts it only if it really is small.
"""

import re
import tempfile
import uuid
from collections.abc import Iterator, Mapping, Sequence
from contextlib import contextmanager
from contextvars import ContextVar
from dataclasses import dataclass, field
from functools import lru_cache
from typing import Any

from pyspark.sql import DataFrame, DataFrameWriter, Observation, SparkSession
from pyspark.sql.functions import expr, lit

from kithgraph.runtime import files
from kithgraph.runtime.frames import with_columns_no_pushdown

CHECKPOINT_SETTING = "spark.checkpoint.dir"

_SHUFFLE_CLEANUP_SETTING = "spark.sql.classic.shuffleDependency.fileCleanup.enabled"
_PROCESS_FOLDER = f"kithgraph-scratch-{uuid.uuid4().hex}"
_TRACKERS: ContextVar[tuple["ScratchTables", ...]] = ContextVar("trackers", default=())


def get_shared_folder(spark: SparkSession) -> str:
    """Return the checkpoint folder shared by all executors. It may be left unset only in local mode."""
    spark_context = spark.sparkContext
    folder = (
        spark.conf.get(CHECKPOINT_SETTING, None) or spark_context.getCheckpointDir()
    )
    if folder:
        return folder.rstrip("/")
    if not _is_local_master(spark):
        raise RuntimeError(
            f"set {CHECKPOINT_SETTING} to a folder that every executor can read and write"
        )
    spark_context.setCheckpointDir(tempfile.mkdtemp(prefix="kithgraph-"))
    return spark_context.getCheckpointDir()


def new_workspace(spark: SparkSession, name: str) -> str:
    """Return a unique shared folder path for a job's outputs and state. The folder outlives the session."""
    return f"{get_shared_folder(spark)}/kithgraph-{name}-{uuid.uuid4().hex}"


@lru_cache(maxsize=8)
def _get_scratch_folder(spark: SparkSession) -> str:
    """Return this process's folder for intermediate tables, which is deleted when the process exits."""
    folder = f"{get_shared_folder(spark)}/{_PROCESS_FOLDER}"
    file_system, path = files.resolve_path(spark, folder)
    file_system.mkdirs(path)
    file_system.deleteOnExit(path)
    if file_system.getUri().getScheme() == "file" and not _is_local_master(spark):
        _require_shared_storage(spark, f"{folder}/{uuid.uuid4().hex}")
    return folder


def _is_local_master(spark: SparkSession) -> bool:
    return bool(re.fullmatch(r"local(\[.*\])?", spark.sparkContext.master))


def _require_shared_storage(spark: SparkSession, path: str) -> None:
    """Verify with a write/read round trip that a local path is a shared mount rather than a per-node disk."""
    num_tasks = spark.sparkContext.defaultParallelism
    spark.range(num_tasks, numPartitions=num_tasks).write.parquet(path)
    if (
        spark.read.schema("id bigint")
        .option("ignoreMissingFiles", "true")
        .parquet(path)
        .count()
        != num_tasks
    ):
        raise RuntimeError(
            f"{CHECKPOINT_SETTING} names a folder that the executors do not share"
        )


@dataclass(frozen=True)
class StoredTable:
    """A materialized intermediate table and the metrics observed while writing it."""

    frame: DataFrame
    rows: int
    totals: Mapping[str, Any]
    name: str

    @property
    def path(self) -> str:
        """The table's storage path."""
        return f"{_get_scratch_folder(self.frame.sparkSession)}/{self.name}"

    def release(self) -> None:
        """Delete the table's files. Call this only when nothing will read the table again."""
        _delete_table(self.frame.sparkSession, self.name)


def store(frame: DataFrame, **totals: str) -> StoredTable:
    """Write ``frame`` as an intermediate table, computing the SQL aggregates in ``totals`` in the same pass."""
    observation = Observation()
    aggregates = [
        expr(f"{sql} AS {name}")
        for name, sql in {"_rows": "count(1)", **totals}.items()
    ]
    name = _new_table_name()
    stored_df = _write_and_read(frame.observe(observation, *aggregates), name)
    metrics = observation.get
    return StoredTable(stored_df, metrics["_rows"], metrics, name)


def materialize(frame: DataFrame) -> DataFrame:
    """Compute ``frame`` once and return it with its lineage truncated."""
    return _write_and_read(frame, _new_table_name())


def store_bucketed(
    frame: DataFrame,
    keys: Sequence[str],
    buckets: int,
    order_by: str = "",
    added: Sequence[str] = (),
    **options: str,
) -> DataFrame:
    """Write ``frame`` bucketed by ``keys``, one file per bucket, and return a bucketed scan of it.

    Spark keeps bucketing metadata only for catalog tables. The catalog entry is needed only until the scan is planned.
    Files are sorted by ``order_by`` (default: the last key) solely to improve compression and lookup locality.
    The SQL expressions in ``added`` are evaluated after the shuffle, and ``options`` are passed to the Parquet writer.
    """
    spark = frame.sparkSession
    table_name = f"kithgraph_scratch_{uuid.uuid4().hex}"
    # A single-column sort uses radix sort, whereas ``sortBy`` rehashes the keys for every comparison. The generator
    # prevents Spark from replacing this sort with the writer's own.
    sorted_df = frame.repartition(buckets, *keys).sortWithinPartitions(
        order_by or keys[-1]
    )
    output_df = (
        with_columns_no_pushdown(sorted_df, _ordered=lit(True))
        .drop("_ordered")
        .selectExpr("*", *added)
    )
    writer = _create_writer(output_df).options(**options).bucketBy(buckets, *keys)
    writer.saveAsTable(table_name, format="parquet", path=new_scratch_path(spark))
    try:
        return spark.table(table_name).select("*")
    finally:
        spark.sql(f"DROP TABLE {table_name}")


def new_scratch_path(spark: SparkSession) -> str:
    """Return a unique folder path for intermediate files of any format. It is tracked and released like a table."""
    return f"{_get_scratch_folder(spark)}/{_new_table_name()}"


def read_in_single_scan(tables: list[StoredTable]) -> DataFrame:
    """Read any number of tables with the same schema, such as per-iteration outputs, in a single scan."""
    first_df = tables[0].frame
    return first_df.sparkSession.read.schema(first_df.schema).parquet(
        *(table.path for table in tables)
    )


@dataclass(frozen=True)
class ScratchTables:
    """The intermediate tables created by one part of a job."""

    spark: SparkSession
    names: list[str] = field(default_factory=list)

    def release(self) -> None:
        """Delete all tracked tables. Call this only when nothing will read them again."""
        for name in self.names:
            _delete_table(self.spark, name)


@contextmanager
def tracked_tables(spark: SparkSession) -> Iterator[ScratchTables]:
    """Track the intermediate tables created inside the block, so that they can be released together later."""
    tables = ScratchTables(spark)
    token = _TRACKERS.set((*_TRACKERS.get(), tables))
    try:
        yield tables
    finally:
        _TRACKERS.reset(token)


@contextmanager
def scratch_scope(spark: SparkSession) -> Iterator[None]:
    """Release the intermediate tables created inside the block on exit. Results must be written out before then."""
    with tracked_tables(spark) as tables:
        try:
            yield
        finally:
            tables.release()


@contextmanager
def shuffles_released(spark: SparkSession) -> Iterator[None]:
    """Make Spark delete each write's shuffle files as soon as it finishes, instead of at a later garbage collection."""
    previous_value = spark.conf.get(_SHUFFLE_CLEANUP_SETTING, "false")
    spark.conf.set(_SHUFFLE_CLEANUP_SETTING, "true")
    try:
        yield
    finally:
        spark.conf.set(_SHUFFLE_CLEANUP_SETTING, previous_value)


def _delete_table(spark: SparkSession, name: str) -> None:
    """Delete a table, identified by its generated name, from this process's scratch folder."""
    file_system, path = files.resolve_path(
        spark, f"{_get_scratch_folder(spark)}/{name}"
    )
    file_system.delete(path, True)


def _new_table_name() -> str:
    name = uuid.uuid4().hex
    for tracker in _TRACKERS.get():
        tracker.names.append(name)
    return name


def _create_writer(frame: DataFrame) -> DataFrameWriter:
    """Create a writer without ``_SUCCESS`` markers or Parquet size statistics, which intermediate tables never use."""
    disabled_options = (
        "mapreduce.fileoutputcommitter.marksuccessfuljobs",
        "parquet.size.statistics.enabled",
    )
    return frame.write.options(**dict.fromkeys(disabled_options, "false"))


def _write_and_read(frame: DataFrame, name: str) -> DataFrame:
    spark = frame.sparkSession
    path = f"{_get_scratch_folder(spark)}/{name}"
    _create_writer(frame).parquet(path)
    return spark.read.schema(frame.schema).parquet(path)
