"""Ranks and running totals over groups that are too large to sort in one task."""

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql.functions import expr

from kithgraph.runtime.frames import aggregate
from kithgraph.runtime.scratch import store


def top_n_per_group(
    frame: DataFrame, by: Sequence[str], order_by: Sequence[str], limit: int
) -> DataFrame:
    """Return the first ``limit`` rows of each group in ascending ``order_by`` order, with a 1-based ``rank`` column.

    For a small limit, Spark's window group limit optimization truncates each group map-side, so a huge group is cut
    down before the shuffle. Above the threshold for that optimization, groups are ranked by range partition instead.
    """
    if limit <= int(
        frame.sparkSession.conf.get("spark.sql.optimizer.windowGroupLimitThreshold")
    ):
        rank_expr = f"row_number() OVER (PARTITION BY {', '.join(by) or 'true'} ORDER BY {', '.join(order_by)}) AS rank"
        return frame.selectExpr("*", rank_expr).filter(f"rank <= {limit}")
    top_df = SortedRows(frame, by, order_by).with_totals_before(
        while_true=f"_ahead < {limit}", _ahead="1"
    )
    return top_df.selectExpr(*frame.columns, "int(_ahead + 1) AS rank")


class SortedRows:
    """A table range-partitioned by the SQL expressions ``(*by, *order_by)``, all ascending.

    The partitions are materialized because their boundaries come from sampling and must stay the same across reads.
    ``totals`` are SQL aggregates over the whole table, computed during the write and exposed as ``self.totals``.
    """

    def __init__(
        self,
        frame: DataFrame,
        by: Sequence[str],
        order_by: Sequence[str],
        **totals: str,
    ):
        self._by = [*by, "_table"]
        self._order = order_by
        self._columns = frame.columns
        partitioned_df = frame.repartitionByRange(
            *(expr(sql) for sql in (*by, *order_by))
        )
        stored = store(
            partitioned_df.selectExpr(
                "*", "0 AS _table", "spark_partition_id() AS _slice"
            ),
            **totals,
        )
        self._sliced = stored.frame
        self.totals = stored.totals

    @property
    def rows(self) -> DataFrame:
        """The materialized rows, for callers that also need ordinary aggregates over them."""
        return self._sliced.select(*self._columns)

    def with_totals_before(
        self, while_true: str = "true", **sum_exprs: str
    ) -> DataFrame:
        """Add a running total of each named expression over the preceding rows of the group.

        One window runs within each range partition and another over the subtotals, one row per partition.
        ``while_true`` is a predicate on the running totals that must hold for a prefix of each group; partitions
        beyond that prefix are never sorted.
        """
        keys = [*self._by, "_slice"]
        preceding_rows = "ROWS BETWEEN UNBOUNDED PRECEDING AND 1 PRECEDING"
        offset_window = f"OVER (PARTITION BY {', '.join(self._by)} ORDER BY _slice {preceding_rows})"
        local_window = f"OVER (PARTITION BY {', '.join(keys)} ORDER BY {', '.join(self._order)} {preceding_rows})"
        subtotals_df = aggregate(
            self._sliced,
            keys,
            **{name: f"sum({sql})" for name, sql in sum_exprs.items()},
        )
        offsets_df = subtotals_df.selectExpr(
            *keys,
            *(
                f"coalesce(sum({name}) {offset_window}, 0) AS {name}"
                for name in sum_exprs
            ),
        )
        totals = (
            f"{name} + coalesce(sum({sql}) {local_window}, 0) AS {name}"
            for name, sql in sum_exprs.items()
        )
        return (
            self._sliced.join(offsets_df.filter(while_true), keys)
            .selectExpr(*self._columns, *totals)
            .filter(while_true)
        )
