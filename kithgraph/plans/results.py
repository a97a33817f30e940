"""Result type of the file-to-table jobs."""

from collections.abc import Mapping
from dataclasses import dataclass

from pyspark.sql import DataFrame

from kithgraph.sources.sinks import Sink


@dataclass(frozen=True)
class JobResult:
    """The outcome of a job.

    Attributes:
        tables: The written tables by name, as read back from the destination.
        rejected: The number of rejected lines by feed.
        quarantine: The sink that holds the rejected lines, in the tables ``rejected_<feed>``.
        trace: For a community search, its size and fitness at every step.
    """

    tables: Mapping[str, DataFrame]
    rejected: Mapping[str, int]
    quarantine: Sink
    trace: DataFrame | None = None
