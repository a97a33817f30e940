"""Check that estimates stay within their stated error bounds of exact DuckDB results."""

import math
from bisect import bisect_left, bisect_right
from itertools import combinations

import pytest

from kithgraph.operators.graph.estimates import approx_triangle_total
from kithgraph.queries import graph, links, temporal
from kithgraph.queries.graph_sql import GRAPH_TABLES
from kithgraph.queries.inputs import load_graph
from kithgraph.queries.links_sql import LINK_SCORES
from kithgraph.queries.temporal_sql import CONTACT_TABLES
from tests.building import make_graph
from tests.comparing import assert_rows, connect


def fraction_within_tolerance(estimates, exact_values, rel_tol, abs_tol):
    assert estimates.keys() == exact_values.keys()
    return sum(
        abs(estimates[key] - exact) <= max(rel_tol * exact, abs_tol)
        for key, exact in exact_values.items()
    ) / len(exact_values)


def test_sampled_triangle_total_is_deterministic_and_within_tolerance(spark, data_root):
    largest_folder = str(data_root / "sf0.1")
    exact_sql = f"""WITH {GRAPH_TABLES}
        SELECT sum(k * (k - 1) // 2), (SELECT sum(triangles) // 3 FROM triangles) FROM degrees"""
    [(wedges, triangles)] = connect(largest_folder).sql(exact_sql).fetchall()
    input_graph = load_graph(spark, largest_folder)
    estimate, rerun_estimate = (
        approx_triangle_total(input_graph).first() for _ in range(2)
    )
    assert estimate == rerun_estimate and estimate.wedges == wedges
    assert estimate.triangles != triangles and estimate.triangles == pytest.approx(
        triangles, rel=0.05
    )
    assert estimate.transitivity == pytest.approx(3 * estimate.triangles / wedges)


@pytest.mark.parametrize(("chords", "triangles"), [([], 0.0), ([(0, 2)], 1.0)])
def test_rare_triangles_are_counted_exactly(spark, chords, triangles):
    chain = make_graph(spark, [*((v, v + 1) for v in range(300)), *chords])
    assert (
        approx_triangle_total(chain, standard_error=0.2).first().triangles == triangles
    )


def test_triangle_estimate_covers_small_clique_in_sparse_graph(spark):
    clique = list(combinations(range(-100, 0), 2))
    estimate = approx_triangle_total(
        make_graph(spark, clique + [(v, v + 1) for v in range(200_000)])
    ).first()
    assert estimate.triangles == pytest.approx(math.comb(100, 3), rel=0.05)


def test_two_hop_reach_is_within_tolerance(spark, larger_folder):
    exact_rows = (
        connect(larger_folder)
        .sql(
            f"""WITH {GRAPH_TABLES}, near AS (FROM neighbors UNION SELECT id, id FROM degrees)
        SELECT a.id, count(DISTINCT a.nbr) - 1, count(DISTINCT b.nbr)
        FROM near a JOIN near b ON b.id = a.nbr GROUP BY a.id"""
        )
        .fetchall()
    )
    approx_rows = graph.approx_two_hop_reach(spark, larger_folder).collect()
    assert_rows([row[:2] for row in approx_rows], [row[:2] for row in exact_rows])
    estimates, exact_values = (
        {row[0]: row[2] for row in rows} for rows in (approx_rows, exact_rows)
    )
    assert (
        fraction_within_tolerance(estimates, exact_values, 0.1, 1) >= 0.95
        and fraction_within_tolerance(estimates, exact_values, 0.3, 3) == 1
    )


def test_rolling_activity_is_within_tolerance(spark, larger_folder):
    exact_rows = (
        connect(larger_folder)
        .sql(f"""WITH {CONTACT_TABLES}, days AS (SELECT DISTINCT day AS last FROM valid)
        SELECT last, count(*) // 2, count(DISTINCT id), count(DISTINCT (src, dst))
        FROM days JOIN (SELECT *, unnest([src, dst]) AS id FROM valid) ON day BETWEEN last - 29 AND last
        GROUP BY last""")
        .fetchall()
    )
    approx_rows = temporal.approx_active_vertices(spark, larger_folder).collect()
    assert_rows([row[:2] for row in approx_rows], [row[:2] for row in exact_rows])
    for column in (2, 3):
        estimates, exact_values = (
            {row[0]: row[column] for row in rows} for rows in (approx_rows, exact_rows)
        )
        assert fraction_within_tolerance(estimates, exact_values, 0.05, 2) == 1


@pytest.mark.parametrize(
    ("session", "folder"), [("spark", "larger_folder"), ("cramped", "skewed_folder")]
)
def test_score_quantiles_are_within_tolerance(request, session, folder):
    session, folder = request.getfixturevalue(session), request.getfixturevalue(folder)
    scores = sorted(score for *_, score in connect(folder).sql(LINK_SCORES).fetchall())
    quantiles = sorted(links.approx_score_quantiles(session, folder).collect())
    assert [row[:2] for row in quantiles] == [
        (p, len(scores)) for p in (100, 250, 500, 750, 900, 990, 999)
    ]
    for permille, pair_count, score in quantiles:
        assert (
            bisect_left(scores, score * (1 - 1e-6))
            <= pair_count * permille / 1000
            <= bisect_right(scores, score * (1 + 1e-6))
        )
