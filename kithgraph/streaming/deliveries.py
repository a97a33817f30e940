"""Split a stored table into batches for a backfill. Each row appears, unchanged, in exactly one batch."""

from pyspark.sql import DataFrame

from kithgraph.settings import require_count


def split_by_arrival_order(
    df: DataFrame, order_expr: str, count: int
) -> list[DataFrame]:
    """Split into up to ``count`` equal-width ranges of ``order_expr``, a non-null integer SQL expression."""
    require_count("count", count)
    min_value, max_value = df.selectExpr(
        f"coalesce(min({order_expr}), 0)", f"coalesce(max({order_expr}), 0)"
    ).first()
    bounds = [
        min_value + (max_value - min_value + 1) * i // count for i in range(count + 1)
    ]
    return [
        df.filter(f"{order_expr} BETWEEN {low} AND {high - 1}")
        for low, high in zip(bounds, bounds[1:])
        if low < high
    ]


def split_by_hash(df: DataFrame, count: int) -> list[DataFrame]:
    """Hash-partition rows with no arrival order into ``count`` batches of roughly equal size."""
    require_count("count", count)
    return [
        df.filter(f"pmod(xxhash64({', '.join(df.columns)}), {count}) = {bucket}")
        for bucket in range(count)
    ]
