"""Bucketed intermediate tables for iterative jobs that repeatedly look up a few keys in a large table."""

import math
from collections.abc import Sequence
from dataclasses import dataclass, replace

from pyspark.sql import DataFrame
from pyspark.sql.functions import col

from kithgraph.functions.literals import literal
from kithgraph.runtime.scratch import store, store_bucketed
from kithgraph.runtime.skew import HotKeys, get_rows_per_task
from kithgraph.runtime.tuning import MAX_IN_LIST_SIZE, skip_bucket_sort

# A small table gets extra buckets for parallelism only if each bucket still has at least this many rows.
_MIN_BUCKET_ROWS = 125_000
# Maximum number of IN lists that a pushed-down key filter is split into, each covering its own buckets.
_MAX_KEY_LISTS = 8


@dataclass(frozen=True)
class Bucketed:
    """A table bucketed by ``keys``, so that a join on those keys shuffles only the other side.

    Rows with a ``hot`` key are salted across multiple buckets.
    """

    table: DataFrame
    keys: tuple[str, ...]
    buckets: int
    hot: HotKeys

    @classmethod
    def of(
        cls,
        df: DataFrame,
        keys: Sequence[str],
        estimated_rows: int,
        hot_keys: HotKeys = HotKeys(),
        salt_by: str = "",
    ) -> "Bucketed":
        """Write ``df`` as a bucketed table sized for ``estimated_rows``, salting as in :meth:`HotKeys.join`."""
        spark, bucket_cols = df.sparkSession, list(keys)
        if hot_keys.shards is not None:
            df = hot_keys.scatter(df, keys, salt_by, "_shard")
            bucket_cols = [*keys, "_shard"]
        parallelism = min(
            spark.sparkContext.defaultParallelism, estimated_rows // _MIN_BUCKET_ROWS
        )
        max_buckets = int(spark.conf.get("spark.sql.sources.bucketing.maxBuckets"))
        num_buckets = min(
            max(math.ceil(estimated_rows / get_rows_per_task(spark)), parallelism, 2),
            max_buckets,
        )
        bucket_expr = f"{_bucket(bucket_cols, num_buckets)} AS _bucket"
        # Disable dictionary encoding for the key, or Parquet would decode the dictionary again for every key looked up.
        write_options = {f"parquet.enable.dictionary#{keys[-1]}": "false"}
        with skip_bucket_sort(spark):
            table = store_bucketed(
                df, bucket_cols, num_buckets, keys[-1], [bucket_expr], **write_options
            )
        return cls(table, tuple(keys), num_buckets, hot_keys)

    @property
    def rows(self) -> DataFrame:
        """All rows, without the internal salt and bucket columns."""
        return self.table.drop("_shard", "_bucket")

    def touched_by(self, condition: str) -> str:
        """Build a SQL aggregate that collects the bucket IDs of rows matching ``condition``. Assumes no hot keys."""
        return f"collect_set(if({condition}, {self._ordinary_bucket}, NULL))"

    def narrowed_to(self, keys_df: DataFrame, max_keys: int) -> "Bucketed":
        """Filter the scan to the Parquet pages needed for ``keys_df``, which has up to ``max_keys`` keys, none hot.

        Even a few keys can hit every bucket, but only a small part of each, because the files are sorted. The keys are
        collected to the driver and pushed down to the scan. The table is returned unchanged if there are too many
        keys, or if the bucket count does not exceed the default parallelism.
        """
        if max_keys > _MAX_KEY_LISTS * MAX_IN_LIST_SIZE or not self._worth_skipping:
            return self
        key = self.keys[-1]
        bucket_keys_df = keys_df.filter(f"{key} IS NOT NULL").selectExpr(
            self._ordinary_bucket, key
        )
        bucket_keys = sorted(set(bucket_keys_df.collect()))
        return (
            replace(
                self, table=self.table.filter(_bucket_key_filter_sql(key, bucket_keys))
            )
            if bucket_keys
            else self
        )

    @property
    def _ordinary_bucket(self) -> str:
        """SQL expression for the bucket ID of a key that is not hot."""
        return _bucket(
            self.keys if self.hot.shards is None else (*self.keys, "0"), self.buckets
        )

    @property
    def _worth_skipping(self) -> bool:
        return self.buckets > self.table.sparkSession.sparkContext.defaultParallelism

    def at(
        self,
        keys_df: DataFrame,
        few: bool = True,
        touched: Sequence[int] | None = None,
        hashed: bool = False,
    ) -> DataFrame:
        """Join the table with ``keys_df`` on the bucket keys.

        Set ``few`` if ``keys_df`` may be small: buckets that none of its keys hash to are then pruned, provided the
        bucket count exceeds the default parallelism. Finding those buckets requires materializing ``keys_df``, unless
        the caller passes the bucket IDs to read in ``touched``. Set ``hashed`` to use a shuffle hash join, which avoids
        sorting the table and is suitable when ``keys_df`` has not many more rows than the table has keys.
        """
        table, join_keys = self.table, list(self.keys)
        if self.hot.shards is not None:
            keys_df = self.hot.replicate(keys_df, self.keys, "_shard")
            join_keys = [*join_keys, "_shard"]
        if touched == [] or (few and self._worth_skipping):
            if touched is None:
                stored_keys = store(
                    keys_df, buckets=f"collect_set({_bucket(join_keys, self.buckets)})"
                )
                touched = stored_keys.totals["buckets"]
                keys_df = stored_keys.frame
            if len(touched) < self.buckets:
                table = table.filter(col("_bucket").isin(touched))
        if hashed:
            # If keys_df had more partitions on the same keys, Spark would shuffle the bucketed table to match it.
            keys_df = keys_df.repartition(self.buckets, *join_keys).hint("shuffle_hash")
        return table.join(keys_df, join_keys).drop("_shard", "_bucket")


def _bucket(columns: Sequence[str], num_buckets: int) -> str:
    """Build the SQL for a row's Spark bucket ID. Stored as a column, it lets scans skip files by footer statistics."""
    return f"pmod(hash({', '.join(columns)}), {num_buckets})"


def _bucket_key_filter_sql(key: str, bucket_keys: Sequence[tuple[int, object]]) -> str:
    """Build a SQL predicate for sorted ``(bucket, key)`` pairs, checking each bucket against a subset of the keys."""

    def build_in_predicate(pairs: Sequence[tuple[int, object]]) -> str:
        buckets, values = (", ".join(map(literal, column)) for column in zip(*pairs))
        # The sentinel -1 matches no bucket. It keeps a single ID an IN list, so later lookups reuse the generated code.
        return f"{key} IN ({values}) AND _bucket IN (-1, {buckets})"

    num_keys = len(bucket_keys)
    num_chunks = min(math.ceil(num_keys / 2), _MAX_KEY_LISTS)
    chunks = (
        bucket_keys[i * num_keys // num_chunks : (i + 1) * num_keys // num_chunks]
        for i in range(num_chunks)
    )
    # Check the full list first, so that a single test rejects nearly every row.
    return f"{build_in_predicate(bucket_keys)} AND ({' OR '.join(map(build_in_predicate, chunks))})"
