"""Helpers for composing DataFrames."""

from collections.abc import Iterable, Mapping, Sequence
from functools import reduce

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import array, expr, inline

from kithgraph.functions.literals import literal


def aggregate(frame: DataFrame, keys: Sequence[str], /, **agg_exprs: str) -> DataFrame:
    """Group by ``keys`` and compute each named SQL aggregate."""
    return frame.groupBy(*keys).agg(
        *(expr(f"{sql} AS {name}") for name, sql in agg_exprs.items())
    )


def digest(frame: DataFrame) -> str:
    """Build a SQL checksum that sums row hashes. It is order-independent, sensitive to duplicates and additive."""
    hash_inputs = ", ".join(f"`{name}`, `{name}` IS NULL" for name in frame.columns)
    return f"coalesce(sum(CAST(xxhash64({hash_inputs}) AS decimal(28, 0))), 0)"


def union_by_name(*dfs: DataFrame) -> DataFrame:
    """Union DataFrames by column name, filling missing columns with nulls.

    Unioning tables that share a key and aggregating once replaces several outer joins with a single shuffle.
    """
    return reduce(lambda acc, df: acc.unionByName(df, allowMissingColumns=True), dfs)


def struct_array_sql(structs: Iterable[Mapping[str, str]]) -> str:
    """Build the SQL for an array of structs, each given as a ``{column: SQL}`` mapping."""
    field_lists = (
        ", ".join(f"{sql} AS {name}" for name, sql in struct.items())
        for struct in structs
    )
    return f"array({', '.join(f'struct({fields})' for fields in field_lists)})"


def explode_structs_sql(structs: Iterable[Mapping[str, str]]) -> str:
    """Build a SQL generator that explodes each row into one row per ``{column: SQL}`` mapping."""
    return f"inline({struct_array_sql(structs)})"


def with_columns_no_pushdown(frame: DataFrame, **columns: Column) -> DataFrame:
    """Add expensive columns through a single-row generator to block predicate pushdown.

    Spark pushes a filter below a plain projection by inlining the projected expressions, which would parse or match
    every row twice. It does not push a filter below a generator whose output the filter references.
    """
    return frame.select(
        "*",
        inline(
            array(F.struct(*(value.alias(name) for name, value in columns.items())))
        ),
    )


def create_literal_df(
    spark: SparkSession, rows: Iterable[Mapping[str, object]]
) -> DataFrame:
    """Create a DataFrame from a few rows of settings or fitted values without starting Python workers."""
    return spark.sql(
        "SELECT "
        + explode_structs_sql(
            {name: literal(value) for name, value in row.items()} for row in rows
        )
    )


def prefix_columns(frame: DataFrame, prefix: str, by: Sequence[str] = ()) -> DataFrame:
    """Rename vertex columns to join on an edge endpoint: ``id`` to ``prefix``, ``x`` to ``prefix_x``, except ``by``."""
    return frame.toDF(
        *(
            name if name in by else prefix if name == "id" else f"{prefix}_{name}"
            for name in frame.columns
        )
    )
