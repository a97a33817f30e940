"""Spark configuration overrides scoped to one part of a job. They affect performance only, never results."""

from collections import Counter
from collections.abc import Iterator, Mapping
from contextlib import AbstractContextManager, contextmanager
from threading import Lock

from pyspark.sql import SparkSession

# Maximum shuffle partition size for the build side of a hash join, since the hash table cannot spill.
_HASH_JOIN_PARTITION_SIZE = "8m"
# An ``IN`` list is pushed down to Parquet as nested ORs, and a longer list would skip few pages anyway.
MAX_IN_LIST_SIZE = 25

_LOCK = Lock()
_OVERRIDE_REF_COUNTS: Counter[tuple[SparkSession, str]] = Counter()
_ORIGINAL_VALUES: dict[tuple[SparkSession, str], str | None] = {}


@contextmanager
def session_settings(
    spark: SparkSession, settings: Mapping[str, str]
) -> Iterator[None]:
    """Apply ``settings`` inside the block. If blocks overlap, the last one to exit restores the original values."""
    with _LOCK:
        for key, value in settings.items():
            _ORIGINAL_VALUES.setdefault((spark, key), spark.conf.get(key, None))
            _OVERRIDE_REF_COUNTS[spark, key] += 1
            spark.conf.set(key, value)
    try:
        yield
    finally:
        with _LOCK:
            for key in settings:
                _OVERRIDE_REF_COUNTS[spark, key] -= 1
                if not _OVERRIDE_REF_COUNTS[spark, key]:
                    del _OVERRIDE_REF_COUNTS[spark, key]
                    _restore_conf(spark, key, _ORIGINAL_VALUES.pop((spark, key)))


def prefer_hash_joins(spark: SparkSession) -> AbstractContextManager[None]:
    """Let AQE use a shuffled hash join instead of a sort-merge join when all partitions of one side are small."""
    keys = "advisoryPartitionSizeInBytes", "maxShuffledHashJoinLocalMapThreshold"
    return session_settings(
        spark, {f"spark.sql.adaptive.{key}": _HASH_JOIN_PARTITION_SIZE for key in keys}
    )


def prefer_sort_aggregation(spark: SparkSession) -> AbstractContextManager[None]:
    """Collect lists with sort aggregation, for nearly sorted input. Hash aggregation keeps every list on the heap."""
    return session_settings(
        spark, {"spark.sql.execution.useObjectHashAggregateExec": "false"}
    )


def skip_bucket_sort(spark: SparkSession) -> AbstractContextManager[None]:
    """Skip the writer's sort by bucket, which is redundant when each task holds a single bucket."""
    return session_settings(spark, {"spark.sql.maxConcurrentOutputFileWriters": "2"})


def push_down_in_filters(spark: SparkSession) -> AbstractContextManager[None]:
    """Push each ``IN`` list value down to Parquet for page skipping, and keep the values out of generated code."""
    settings = {
        "spark.sql.parquet.pushdown.inFilterThreshold": str(MAX_IN_LIST_SIZE),
        "spark.sql.optimizer.inSetConversionThreshold": "1",
        "spark.sql.optimizer.inSetSwitchThreshold": "0",
    }
    return session_settings(spark, settings)


def reduce_planning_overhead(spark: SparkSession) -> AbstractContextManager[None]:
    """Disable constraint propagation and verbose plan descriptions to speed up loops of short queries."""
    settings = {
        "spark.sql.constraintPropagation.enabled": "false",
        "spark.sql.ui.explainMode": "simple",
    }
    return session_settings(spark, settings)


def _restore_conf(spark: SparkSession, key: str, value: str | None) -> None:
    if value is None:
        spark.conf.unset(key)
    else:
        spark.conf.set(key, value)
