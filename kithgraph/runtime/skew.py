"""Skew-resistant joins and row expansions for data in which one key holds a large share of the rows.

Adaptive query execution (AQE) splits a skewed join only if both sides come directly from a shuffle and nothing
downstream reuses the partitioning. Graph plans often violate this, but vertex degrees are known, so high-degree
vertices are salted explicitly.
"""

import math
from collections.abc import Sequence
from dataclasses import dataclass

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import broadcast

from kithgraph.runtime.frames import aggregate, prefix_columns, union_by_name
from kithgraph.runtime.scratch import StoredTable, store

ROWS_PER_TASK_SETTING = "spark.kithgraph.rowsPerTask"
DEFAULT_ROWS_PER_TASK = 1_000_000
MAX_PARTITIONS = 200_000

# Keys with fewer rows than this are not worth salting, however small the table.
_MIN_HOT_KEY_ROWS = 10_000
# Row limit for broadcasting a narrow table (keys and a few numeric columns), which amounts to a few megabytes.
_MAX_BROADCAST_KEYS = 200_000
_MAX_BROADCAST_BYTES = 16 << 20
# AQE coalesces roughly this many narrow rows into a single file.
_MAX_SINGLE_PARTITION_ROWS = 50_000


def get_rows_per_task(spark: SparkSession) -> int:
    """Return the maximum number of rows of a single key that one task may process."""
    return int(spark.conf.get(ROWS_PER_TASK_SETTING, str(DEFAULT_ROWS_PER_TASK)))


def max_rows_per_key(spark: SparkSession, num_rows: int) -> int:
    """Return a table's hot-key threshold: half an average partition, with a floor, capped at the per-task limit."""
    half_partition_rows = num_rows // (
        2 * int(spark.conf.get("spark.sql.shuffle.partitions"))
    )
    return min(get_rows_per_task(spark), max(_MIN_HOT_KEY_ROWS, half_partition_rows))


def tile_side(spark: SparkSession) -> int:
    """Return the largest group size whose self-join fits in one task."""
    return math.isqrt(get_rows_per_task(spark))


def estimate_partitions(spark: SparkSession, output_rows: float) -> int:
    """Estimate a stage's partition count from its output rows, since AQE only considers input size."""
    num_partitions = math.ceil(
        output_rows / max(get_rows_per_task(spark), DEFAULT_ROWS_PER_TASK)
    )
    return min(
        max(num_partitions, spark.sparkContext.defaultParallelism), MAX_PARTITIONS
    )


def is_small(table: StoredTable) -> bool:
    """Return whether a table is small enough that a single task would read it anyway."""
    return table.rows <= min(
        _MAX_SINGLE_PARTITION_ROWS, get_rows_per_task(table.frame.sparkSession)
    )


def coalesce_if_small(table: StoredTable) -> DataFrame:
    """Coalesce a table to one partition if a single task would read it anyway, so that grouping needs no shuffle."""
    return table.frame.coalesce(1) if is_small(table) else table.frame


def fits_broadcast(spark: SparkSession, num_rows: int) -> bool:
    """Return whether a narrow table (keys and a few numeric columns) with ``num_rows`` rows can be broadcast."""
    return num_rows <= min(_MAX_BROADCAST_KEYS, get_rows_per_task(spark))


@dataclass(frozen=True)
class HotKeys:
    """The IDs that have too many rows for one task, each with the number of shards it is salted into.

    ``shards`` has the columns ``(*by, id, _shards)``, or is None if there are no hot IDs and joins need no salting.
    It is broadcast if its row count allows; otherwise it is shuffle-joined and relies on AQE skew handling.
    In the methods, ``on`` lists the join keys, the last of which is the ID column.
    """

    shards: DataFrame | None = None
    by: tuple[str, ...] = ()

    @classmethod
    def from_sizes(
        cls,
        sizes_df: DataFrame,
        size_expr: str,
        capacity: int,
        largest: int | None,
        by: Sequence[str] = (),
    ) -> "HotKeys":
        """Find the IDs whose ``size_expr`` exceeds ``capacity``. Skips the scan if ``largest`` is within capacity."""
        if largest is not None and largest <= capacity:
            return cls()
        shard_count_expr = (
            f"int(least(ceil({size_expr} / {capacity}), {MAX_PARTITIONS})) AS _shards"
        )
        hot_ids = store(
            sizes_df.filter(f"{size_expr} > {capacity}").selectExpr(
                *by, "id", shard_count_expr
            )
        )
        if not hot_ids.rows:
            return cls()
        return cls(
            (
                broadcast(hot_ids.frame)
                if hot_ids.rows <= _MAX_BROADCAST_KEYS
                else hot_ids.frame
            ),
            tuple(by),
        )

    @classmethod
    def counted(
        cls,
        df: DataFrame,
        on: Sequence[str],
        max_rows: int | None = None,
        capacity: int | None = None,
    ) -> "HotKeys":
        """Find hot IDs by counting rows per key. Skips the scan if ``max_rows`` shows that ``df`` fits in one task."""
        sizes_df = aggregate(df, on, size="count(1)").withColumnRenamed(on[-1], "id")
        return cls.from_sizes(
            sizes_df,
            "size",
            capacity or get_rows_per_task(df.sparkSession),
            max_rows,
            on[:-1],
        )

    def union(self, other: "HotKeys") -> "HotKeys":
        """Merge with the hot IDs of ``other``. If only one side has a ``by`` column, all of its values are salted."""
        if self.shards is None or other.shards is None:
            return other if self.shards is None else self
        common_by = [name for name in self.by if name in other.by]
        max_shards_df = aggregate(
            union_by_name(self.shards, other.shards),
            [*common_by, "id"],
            size="max(_shards)",
        )
        return HotKeys.from_sizes(max_shards_df, "size", 1, None, common_by)

    def join(
        self,
        df: DataFrame,
        lookup_df: DataFrame,
        on: Sequence[str],
        salt_by: str,
        how: str = "inner",
    ) -> DataFrame:
        """Join ``df`` to ``lookup_df``, salting the hot IDs of ``df``. ``how`` must be inner or a left join type."""
        if self.shards is None:
            return df.join(lookup_df, list(on), how)
        salted_df = self.scatter(df, on, salt_by, "_shard")
        return salted_df.join(
            self.replicate(lookup_df, on, "_shard"), [*on, "_shard"], how
        ).drop("_shard")

    def join_ends(
        self,
        edges_df: DataFrame,
        vertices_df: DataFrame,
        by: Sequence[str] = (),
        how: str = "inner",
    ) -> DataFrame:
        """Join each column ``x`` of ``vertices_df`` onto ``edges_df`` as ``src_x`` and ``dst_x``."""
        for endpoint, other_endpoint in (("src", "dst"), ("dst", "src")):
            edges_df = self.join(
                edges_df,
                prefix_columns(vertices_df, endpoint, by),
                [*by, endpoint],
                other_endpoint,
                how,
            )
        return edges_df

    def gather(
        self, df: DataFrame, on: Sequence[str], salt_by: str, num_partitions: int
    ) -> DataFrame:
        """Repartition by ID, salting hot IDs across multiple partitions, and drop the ``salt_by`` column."""
        if self.shards is None:
            return df.drop(salt_by).repartition(num_partitions, *on)
        salted_df = self.scatter(df, on, salt_by, "_shard").drop(salt_by)
        return salted_df.repartition(num_partitions, *on, "_shard").drop("_shard")

    def scatter(
        self, df: DataFrame, on: Sequence[str], salt_by: str, salt_col: str
    ) -> DataFrame:
        """Assign each row to one shard of its ID. The salt is a hash of ``salt_by``, so retries are deterministic."""
        salt_expr = (
            f"pmod(hash({salt_by}, '{salt_col}'), coalesce(_shards, 1)) AS {salt_col}"
        )
        return self._with_shard_count(df, on).selectExpr(*df.columns, salt_expr)

    def replicate(self, df: DataFrame, on: Sequence[str], salt_col: str) -> DataFrame:
        """Replicate each row to every shard of its ID."""
        salt_expr = f"explode(sequence(0, coalesce(_shards, 1) - 1)) AS {salt_col}"
        return self._with_shard_count(df, on).selectExpr(*df.columns, salt_expr)

    def _with_shard_count(self, df: DataFrame, on: Sequence[str]) -> DataFrame:
        return df.join(
            self.shards.withColumnRenamed("id", on[-1]), [*self.by, on[-1]], "left"
        )


def look_up(
    df: DataFrame,
    table: StoredTable,
    on: Sequence[str],
    salt_by: str,
    how: str = "inner",
) -> DataFrame:
    """Join ``df``, whose keys may be skewed, to a stored lookup table.

    The table is broadcast if its row count and, for variable-width columns, its ``bytes`` total are within the limits.
    Otherwise, hot keys are found by counting and salted with a hash of the SQL expression ``salt_by``.
    """
    if (
        fits_broadcast(df.sparkSession, table.rows)
        and (table.totals.get("bytes") or 0) <= _MAX_BROADCAST_BYTES
    ):
        return df.join(broadcast(table.frame), list(on), how)
    return HotKeys.counted(df, on).join(df, table.frame, on, salt_by, how)


def salted_join_across_runs(
    df: DataFrame, lookup_df: DataFrame, on: Sequence[str], run_cols: Sequence[str]
) -> DataFrame:
    """Join ``df``, with one row per key and ``run_cols`` value, to ``lookup_df``, salting keys found in many runs."""
    if not run_cols:
        return df.join(lookup_df, list(on))
    stored = store(df)
    return HotKeys.counted(stored.frame, on, stored.rows).join(
        stored.frame, lookup_df, on, ", ".join(run_cols)
    )


def tiled_join(
    left: DataFrame,
    right: DataFrame,
    on: Sequence[str],
    left_hot: HotKeys,
    right_hot: HotKeys,
    output_rows: float,
) -> DataFrame:
    """Run a many-to-many join, salting both sides. ``left`` must have a ``src`` column and ``right`` a ``dst`` column.

    The cross product of a hot key is split into tiles, one per pair of shards, and each tile has its own join key.
    ``output_rows`` is the expected number of output rows and determines the partition count.
    """
    join_keys = list(on)
    if left_hot.shards is not None:
        left = left_hot.scatter(left, on, "src", "_row")
        right = left_hot.replicate(right, on, "_row")
        join_keys.append("_row")
    if right_hot.shards is not None:
        left = right_hot.replicate(left, on, "_column")
        right = right_hot.scatter(right, on, "dst", "_column")
        join_keys.append("_column")
    num_partitions = estimate_partitions(left.sparkSession, output_rows)
    left = left.repartition(num_partitions, *join_keys)
    right = right.repartition(num_partitions, *join_keys)
    return left.join(right.hint("merge"), join_keys).drop("_row", "_column")


def repeat_rows(
    df: DataFrame, count_expr: str, max_copies: int | None = None, number: str = "copy"
) -> DataFrame:
    """Repeat each row ``count_expr`` times, with a 1-based copy index in the column named by ``number``.

    Unless ``max_copies`` fits in one task, the copies are split into chunks and repartitioned before being exploded.
    """
    chunk_size = get_rows_per_task(df.sparkSession)
    filtered_df = df.filter(f"{count_expr} > 0")
    if max_copies is not None and max_copies <= chunk_size:
        return filtered_df.selectExpr(
            "*", f"explode(sequence(1L, {count_expr})) AS {number}"
        )
    chunks_df = filtered_df.selectExpr(
        "*", f"explode(sequence(1L, {count_expr}, {chunk_size}L)) AS _first"
    )
    repartitioned_df = chunks_df.repartition(
        estimate_partitions(df.sparkSession, max_copies or 0)
    )
    return repartitioned_df.selectExpr(
        *df.columns,
        f"explode(sequence(_first, least(_first + {chunk_size - 1}, {count_expr}))) AS {number}",
    )
