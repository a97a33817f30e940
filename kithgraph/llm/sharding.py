"""Split a corpus into contiguous shards of roughly equal byte size using global prefix sums.

Documents have the columns ``doc_id`` and ``text``. They are sorted by text fingerprint and then by ID, which gives a
pseudorandom order with identical texts adjacent. Prefix sums give each row a byte offset, shard boundaries are placed
at equal intervals, and each row is assigned to the shard that contains its midpoint.

A boundary that would split a group of identical texts moves to the nearer end of the group, unless that would skew the
shards: a group is still split if it exceeds both the largest row and ``tolerance`` times the target shard size. No
shard therefore deviates from the target size by more than the larger of those two limits.
"""

from collections.abc import Mapping

from pyspark.sql import DataFrame

from kithgraph.llm.runtime.keys import TEXT_FINGERPRINT
from kithgraph.llm.runtime.prefix_sums import with_prefix_sums
from kithgraph.runtime.frames import aggregate
from kithgraph.runtime.scratch import materialize, store

ROW_OVERHEAD_BYTES = 8
MAX_SHARDS = 1_000_000


def assign_shards(
    documents: DataFrame,
    shards: int,
    extra_cols: Mapping[str, str] | None = None,
    tolerance: float = 0.01,
) -> DataFrame:
    """Return ``(doc_id, size, shard, slot)`` for each row, plus ``extra_cols`` (output name to SQL expression).

    ``size`` is the UTF-8 byte length of the text (0 for null) plus 8. ``slot`` is the row's 0-based index in its shard,
    and duplicate rows each get their own. Some shards are empty if there are fewer rows than shards, or if a very long
    text spans several, since texts are never split. Other columns are dropped unless selected by ``extra_cols``, and
    empty input produces empty output. The text itself is not shuffled unless it is returned.
    """
    if not 0 < shards <= MAX_SHARDS:
        raise ValueError(f"shards must be from 1 to {MAX_SHARDS}")
    extra_cols_by_alias = {
        f"_carried_{i}": item for i, item in enumerate((extra_cols or {}).items())
    }
    sizes_df = documents.selectExpr(
        "doc_id",
        TEXT_FINGERPRINT,
        f"coalesce(bigint(octet_length(text)), 0) + {ROW_OVERHEAD_BYTES} AS size",
        "1L AS one",
        *(f"{sql} AS {alias}" for alias, (_, sql) in extra_cols_by_alias.items()),
    )
    sizes_table = store(
        sizes_df, total="coalesce(sum(size), 1)", largest="coalesce(max(size), 0)"
    )
    offsets_df = with_prefix_sums(
        sizes_table.frame, ["node", "doc_id"], bytes_before="size", rows_before="one"
    )
    sizes_table.release()
    total_bytes = sizes_table.totals["total"]

    def build_shard_expr(start: str, size: str) -> str:
        return f"int(CAST(2 * {start} + {size} AS decimal(20, 0)) * {shards} div {2 * total_bytes})"

    initial_shards_df = offsets_df.selectExpr(
        "*", f"{build_shard_expr('bytes_before', 'size')} AS own_shard"
    )
    groups_df = aggregate(
        initial_shards_df,
        ["node"],
        parted="min(own_shard) < max(own_shard)",
        movable=f"sum(size) <= {max(sizes_table.totals['largest'], int(tolerance * total_bytes / shards))}",
        group_shard=build_shard_expr("min(bytes_before)", "sum(size)"),
    )
    # Both broadcast tables have at most one row per shard.
    overrides_df = materialize(
        groups_df.filter("parted AND movable").select("node", "group_shard")
    )
    sharded_df = initial_shards_df.join(overrides_df.hint("broadcast"), "node", "left")
    sharded_df = sharded_df.selectExpr("*", "coalesce(group_shard, own_shard) AS shard")
    shard_starts_df = aggregate(sharded_df, ["shard"], first_row="min(rows_before)")
    extra_exprs = (
        f"{alias} AS `{name}`" for alias, (name, _) in extra_cols_by_alias.items()
    )
    joined_df = sharded_df.join(shard_starts_df.hint("broadcast"), "shard")
    return joined_df.selectExpr(
        "doc_id", "size", "shard", "rows_before - first_row AS slot", *extra_exprs
    )


def write_shards(documents: DataFrame, shards: int, path: str) -> None:
    """Write ``(slot, document)`` Parquet files to ``path/shard=N``, each sorted by slot. ``path`` must not exist."""
    assigned_df = assign_shards(documents, shards, {"document": "struct(*)"}).select(
        "shard", "slot", "document"
    )
    assigned_df.sortWithinPartitions("shard", "slot").write.partitionBy(
        "shard"
    ).parquet(path)
