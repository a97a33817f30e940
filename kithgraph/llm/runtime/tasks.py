"""Helpers for running Python functions in Spark tasks on size-bounded Arrow batches."""

import io
import os
import zipfile
from collections.abc import Callable, Iterable, Iterator
from dataclasses import dataclass
from functools import cached_property, lru_cache
from importlib import resources
from pathlib import Path
from typing import Any

import pyarrow as pa
from pyspark import SparkContext
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.functions import arrow_udf
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType

from kithgraph.runtime import files
from kithgraph.runtime.scratch import new_workspace

SLICE_BYTES = 1 << 20
BATCH_BYTES = 4 << 20
# For functions that benefit from large slices. Fits a whole batch, which can slightly exceed BATCH_BYTES.
MAX_UNSPLIT_BATCH_BYTES = 5 << 20

_BATCH_BYTES_CONFIG_KEY = "spark.sql.execution.arrow.maxBytesPerBatch"
_PACKAGE = __name__.partition(".")[0]


def map_slices(
    df: DataFrame,
    func: Callable[[pa.RecordBatch], Iterable],
    schema: str | StructType,
    max_bytes: int = SLICE_BYTES,
) -> DataFrame:
    """Apply ``func`` to slices of at most ``max_bytes``, or of one row. It must return the columns of ``schema``."""
    build_batch = make_batch_builder(df.sparkSession, schema)

    def process_partition(
        batches: Iterator[pa.RecordBatch],
    ) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for batch_slice in split_batch(batch, max_bytes):
                yield build_batch(func(batch_slice))
        pa.default_memory_pool().release_unused()

    return df.mapInArrow(process_partition, schema)


def map_stream(
    df: DataFrame,
    func: Callable[[Iterator[pa.RecordBatch]], Iterable[tuple]],
    schema: str | StructType,
) -> DataFrame:
    """Apply ``func`` to each partition's batches, in order, and emit its ``schema`` rows in size-bounded batches."""
    build_batch = make_batch_builder(df.sparkSession, schema)

    def process_partition(
        batches: Iterator[pa.RecordBatch],
    ) -> Iterator[pa.RecordBatch]:
        rows, buffered_bytes = [], 0
        for row in func(batches):
            rows.append(row)
            buffered_bytes += sum(
                len(value) if isinstance(value, (bytes, str)) else 8 for value in row
            )
            if buffered_bytes >= SLICE_BYTES:
                yield build_batch(zip(*rows))
                rows, buffered_bytes = [], 0
        if rows:
            yield build_batch(zip(*rows))

    return df.mapInArrow(process_partition, schema)


def make_deduplicated_udf(
    spark: SparkSession, func: Callable, return_type: str
) -> Callable[..., Column]:
    """Create an Arrow UDF that calls ``func`` once per distinct combination of arguments in a batch.

    Only the argument columns are sent to Python, so this suits small values in rows that also contain large ones.
    """
    build_batch = make_batch_builder(spark, f"result {return_type}")

    def evaluate_batch(*columns: pa.Array) -> pa.Array:
        rows = list(zip(*(column.to_pylist() for column in columns)))
        keys = list(map(repr, rows))
        results = {key: func(*row) for key, row in dict(zip(keys, rows)).items()}
        return build_batch([[results[key] for key in keys]])[0]

    return arrow_udf(evaluate_batch, return_type)


def split_batch(batch: pa.RecordBatch, max_bytes: int) -> Iterator[pa.RecordBatch]:
    """Recursively halve a batch until each slice fits in ``max_bytes`` or has a single row, to bound memory usage."""
    if batch.num_rows > 1 and batch.nbytes > max_bytes:
        yield from split_batch(batch.slice(0, batch.num_rows // 2), max_bytes)
        yield from split_batch(batch.slice(batch.num_rows // 2), max_bytes)
    elif batch.num_rows:
        yield batch


def make_batch_builder(
    spark: SparkSession, schema: str | StructType
) -> Callable[[Iterable], pa.RecordBatch]:
    """Configure the session for this package's tasks and return a function that casts columns to a ``schema`` batch.

    Several off-heap copies of each batch are held while it is transferred to Python, so a small batch size is set
    unless the session already configures one.
    """
    _ship_package(spark.sparkContext)
    if spark.conf.get(_BATCH_BYTES_CONFIG_KEY, None) is None:
        spark.conf.set(_BATCH_BYTES_CONFIG_KEY, BATCH_BYTES)
    use_large_types = (
        spark.conf.get("spark.sql.execution.arrow.useLargeVarTypes") == "true"
    )
    spark_schema = StructType.fromDDL(schema) if isinstance(schema, str) else schema
    arrow_schema = to_arrow_schema(spark_schema, prefers_large_types=use_large_types)

    def build_batch(columns: Iterable) -> pa.RecordBatch:
        arrays = [
            (
                column.cast(field.type)
                if isinstance(column, pa.Array)
                else pa.array(column, field.type)
            )
            for column, field in zip(columns, arrow_schema, strict=True)
        ]
        return pa.RecordBatch.from_arrays(arrays, schema=arrow_schema)

    return build_batch


def make_table_builder(
    spark: SparkSession, schema: str
) -> Callable[[Iterable], pa.Table]:
    """Like :func:`make_batch_builder`, but for grouped map functions, which return Arrow tables."""
    build_batch = make_batch_builder(spark, schema)
    return lambda columns: pa.Table.from_batches([build_batch(columns)])


def broadcast_lazy(
    spark: SparkSession, factory: Callable, *args: Any
) -> Callable[[], Any]:
    """Broadcast ``args``, which must be bounded in size, and return a getter caching ``factory(*args)`` per worker."""
    broadcast_var = spark.sparkContext.broadcast(_LazyValue(factory, args))
    return lambda: broadcast_var.value.built


@dataclass
class _LazyValue:
    build: Callable
    arguments: tuple

    @cached_property
    def built(self) -> Any:
        return self.build(*self.arguments)


def read_tokenizer(name: str, folder: str | None = None) -> bytes:
    """Read a tokenizer file. Relative names are resolved against ``folder``, which defaults to ``$TOKENIZER_DIR``."""
    return Path(folder or os.environ.get("TOKENIZER_DIR", ""), name).read_bytes()


@lru_cache(maxsize=1)
def _ship_package(context: SparkContext) -> None:
    """Distribute the package source to executors through shared storage, so they do not need it installed."""
    zip_buffer = io.BytesIO()
    with zipfile.ZipFile(zip_buffer, "w") as zip_file:
        pending = [(_PACKAGE, resources.files(_PACKAGE))]
        while pending:
            name, entry = pending.pop()
            if entry.is_dir():
                pending += [
                    (f"{name}/{child.name}", child) for child in entry.iterdir()
                ]
            elif name.endswith(".py"):
                zip_file.writestr(name, entry.read_bytes())
    spark = SparkSession.active()
    zip_location = f"{new_workspace(spark, 'code')}.zip"
    file_system, path = files.resolve_path(spark, zip_location)
    stream = file_system.create(path, False)
    stream.write(zip_buffer.getvalue())
    stream.close()
    file_system.deleteOnExit(path)
    context.addPyFile(file_system.makeQualified(path).toString())
