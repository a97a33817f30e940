"""Global prefix sums, computed from local sums within range partitions plus a per-partition offset."""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import coalesce, lit

from kithgraph.runtime.frames import aggregate
from kithgraph.runtime.scratch import materialize


def with_prefix_sums(
    rows: DataFrame, order_by: Sequence[str | Column], **sum_cols: str
) -> DataFrame:
    """Add an exclusive prefix sum, ordered by ``order_by``, for each ``output_name=input_column`` keyword argument.

    Input columns must be bigint or double with no nulls. A window computes the local sums within each range partition.
    These are materialized because range boundaries are sampled and must not change between computing the partition
    offsets and applying them.
    """
    partitioned_df = rows.repartitionByRange(*order_by).selectExpr(
        "*", "spark_partition_id() AS _part"
    )
    window = (
        Window.partitionBy("_part")
        .orderBy(*order_by)
        .rowsBetween(Window.unboundedPreceding, -1)
    )
    local_sums = {
        name: coalesce(F.sum(column).over(window), lit(0))
        for name, column in sum_cols.items()
    }
    local_sums_df = materialize(partitioned_df.withColumns(local_sums))
    offsets_df = compute_partition_offsets(
        local_sums_df,
        "_part",
        **{f"_{name}": column for name, column in sum_cols.items()},
    )
    global_sum_exprs = (f"_{name} + {name} AS {name}" for name in sum_cols)
    return local_sums_df.join(offsets_df.hint("broadcast"), "_part").selectExpr(
        *rows.columns, *global_sum_exprs
    )


def compute_partition_offsets(
    rows: DataFrame, partition_col: str, **sum_cols: str
) -> DataFrame:
    """Return one row per ``partition_col`` value, with each column's total over all preceding partitions."""
    totals_df = aggregate(
        rows,
        [partition_col],
        **{name: f"sum({column})" for name, column in sum_cols.items()},
    )
    window = f"OVER (ORDER BY {partition_col} ROWS BETWEEN UNBOUNDED PRECEDING AND 1 PRECEDING)"
    return totals_df.selectExpr(
        partition_col,
        *(f"coalesce(sum({name}) {window}, 0) AS {name}" for name in sum_cols),
    )
