"""Test helpers for inspecting a job's intermediate writes and their physical plans."""

import re
import uuid
from collections.abc import Callable, Iterator
from contextlib import contextmanager

import pytest
from pyspark.sql import DataFrame, DataFrameWriter, SparkSession


def get_executed_plan(df: DataFrame) -> str:
    return df._jdf.queryExecution().executedPlan().toString()


@contextmanager
def before_every_write(look: Callable[[DataFrame], object]) -> Iterator[None]:
    """Call ``look`` with each DataFrame just before it is written as Parquet, from any thread."""

    def with_callback(write_method):
        def wrapper(writer, *args, **kwargs):
            look(writer._df)
            return write_method(writer, *args, **kwargs)

        return wrapper

    with pytest.MonkeyPatch.context() as monkeypatch:
        for method_name in ("parquet", "saveAsTable"):
            monkeypatch.setattr(
                DataFrameWriter,
                method_name,
                with_callback(getattr(DataFrameWriter, method_name)),
            )
        yield


@contextmanager
def spark_jobs(spark: SparkSession) -> Iterator[list[int]]:
    """Yield a list that is populated on exit with the IDs of the Spark jobs run inside the block."""
    sc = spark.sparkContext
    group_id = uuid.uuid4().hex
    job_ids = []
    sc.setLocalProperty("spark.jobGroup.id", group_id)
    try:
        yield job_ids
    finally:
        sc.setLocalProperty("spark.jobGroup.id", None)
        sc._jsc.sc().listenerBus().waitUntilEmpty()
        job_ids += sc.statusTracker().getJobIdsForGroup(group_id)


def count_scanned_rows(df: DataFrame) -> int:
    """Execute ``df`` and count the rows output by its file scans. Adaptive query execution must be disabled."""
    df.collect()
    leaves = df._jdf.queryExecution().executedPlan().collectLeaves()
    scans = (leaves.apply(index) for index in range(leaves.size()))
    return sum(
        scan.metrics().apply("numOutputRows").value()
        for scan in scans
        if "Scan" in scan.nodeName()
    )


def get_shuffle_row_counts(df: DataFrame) -> list[int]:
    """Execute ``df`` and return the row count written by each shuffle. Adaptive query execution must be disabled."""
    df.collect()
    nodes = [df._jdf.queryExecution().executedPlan()]
    row_counts = []
    while nodes:
        node = nodes.pop()
        children = node.children()
        nodes += [children.apply(index) for index in range(children.size())]
        if node.nodeName() == "Exchange":
            row_counts.append(node.metrics().apply("shuffleRecordsWritten").value())
    return row_counts


def get_bucketed_join_types(plans: list[str]) -> set[str]:
    """Return the types of the join operators directly above bucketed table scans in ``plans``."""
    segments_before_scans = (
        segment for plan in plans for segment in plan.split("Bucketed: true")[:-1]
    )
    return {re.findall(r"\w+Join\b", segment)[-1] for segment in segments_before_scans}
