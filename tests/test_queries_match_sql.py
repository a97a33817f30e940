"""Run every query on sample data, on skewed and dirty data, and on empty tables.

Results must match the query's SQL and its plain Python reference implementation, where those exist. Neither the final
plan nor any intermediate plan may contain a forbidden operator.
"""

from collections import defaultdict
from concurrent.futures import ThreadPoolExecutor
from functools import cache
from threading import Lock

import pytest

from kithgraph.queries import community, inputs, jobs, learning, links
from kithgraph.queries.catalog import catalog
from kithgraph.runtime.scratch import new_workspace
from kithgraph.sources.sinks import FolderSink
from tests.comparing import assert_matches_sql, assert_rows
from tests.plain_rules import ReferenceQueries
from tests.watching import before_every_write

QUERIES = catalog()
SETUPS = {
    "sample": ("spark", "sample_folder"),
    "skewed": ("cramped", "skewed_folder"),
    "empty": ("spark", "empty_folder"),
}
FORBIDDEN_OPERATORS = ("CartesianProduct", "BroadcastNestedLoopJoin", "EvalPython")
SIDE_TABLES = {
    "community_overview_links": ["overview_node"],
    "contact_backbone": ["backbone_link", "backbone_node"],
    "track_communities": ["tracked_members", "community_descent"],
}

get_reference_queries = cache(ReferenceQueries)


def assert_allowed(frame):
    plan = frame._jdf.queryExecution().sparkPlan().toString()
    assert not [operator for operator in FORBIDDEN_OPERATORS if operator in plan]


def check(name, session, folder):
    query = QUERIES[name]
    reference = get_reference_queries(folder)
    sink = FolderSink(new_workspace(session, name))
    result_df = (
        query.run(session, folder, sink)
        if name in SIDE_TABLES
        else query.run(session, folder)
    )
    assert_allowed(result_df)
    rows = (
        assert_matches_sql(result_df, query.sql, folder)
        if query.sql
        else result_df.collect()
    )
    if hasattr(reference, name):
        assert_rows(rows, getattr(reference, name)())
    for table in SIDE_TABLES.get(name, ()):
        assert_rows(sink.read(session, table), getattr(reference, table)())


@pytest.fixture(scope="module")
def one_search_per_setup():
    """Cache the community search per setup, since about a dozen queries start with the same search."""
    cached_search = cache(inputs.run_search)
    locks = defaultdict(Lock)

    def run_shared_search(session, folder):
        with locks[folder]:
            return cached_search(session, folder)

    with pytest.MonkeyPatch.context() as patch:
        for module in (community, jobs, learning, links):
            patch.setattr(module, "run_search", run_shared_search)
        yield


@pytest.fixture(scope="module")
def checks(request, one_search_per_setup):
    """Run all selected checks concurrently; on data this small a single query leaves most cores idle."""
    pool = ThreadPoolExecutor(max_workers=6)
    futures = {}
    with before_every_write(assert_allowed):
        for item in request.session.items:
            if item.module is request.module:
                name, setup = (
                    item.callspec.params["name"],
                    item.callspec.params["setup"],
                )
                futures[name, setup] = pool.submit(
                    check, name, *map(request.getfixturevalue, SETUPS[setup])
                )
        yield futures
        pool.shutdown(cancel_futures=True)


@pytest.mark.parametrize("name", QUERIES)
@pytest.mark.parametrize("setup", SETUPS)
def test_query(checks, name, setup):
    checks[name, setup].result()
