"""Registry of all queries by name, with their reference SQL where available."""

import inspect
from collections.abc import Callable
from typing import NamedTuple

from pyspark.sql import DataFrame, SparkSession

from kithgraph.queries import (
    community,
    community_sql,
    feeds,
    feeds_sql,
    graph,
    graph_sql,
    jobs,
    jobs_sql,
    learning,
    links,
    links_sql,
    streams,
    streams_sql,
    temporal,
    temporal_sql,
)

_MODULES = (
    (jobs, jobs_sql),
    (feeds, feeds_sql),
    (graph, graph_sql),
    (community, community_sql),
    (temporal, temporal_sql),
    (links, links_sql),
    (streams, streams_sql),
    (learning, None),
)


class Query(NamedTuple):
    """A query function, its one-line summary, and its reference DuckDB SQL if an exact equivalent exists."""

    run: Callable[[SparkSession, str], DataFrame]
    summary: str
    sql: str | None


def catalog() -> dict[str, Query]:
    """Collect the public functions of the query modules. A query's SQL is the constant with its name in uppercase."""
    return {
        name: Query(
            function,
            inspect.getdoc(function).splitlines()[0],
            getattr(sql_module, name.upper(), None),
        )
        for module, sql_module in _MODULES
        for name, function in vars(module).items()
        if inspect.isfunction(function)
        and function.__module__ == module.__name__
        and not name.startswith("_")
    }
