"""Temporal reachability: the accounts that seeds can reach via time-ordered contacts, and the earliest arrival times."""

from pyspark.sql import DataFrame

from kithgraph.operators.community.ascent import follow_to_roots
from kithgraph.operators.graph.adjacency import Adjacency
from kithgraph.operators.graph.edges import BOTH_DIRECTIONS
from kithgraph.operators.temporal.snapshots import StoredLog
from kithgraph.runtime.buckets import Bucketed
from kithgraph.runtime.frames import aggregate
from kithgraph.runtime.scratch import materialize, read_in_single_scan, store

_MIN_TIMESTAMP = f"{-(2**63) + 1}L"
_IS_EARLIER_ARRIVAL = "previous_ts IS NULL OR reached_ts < previous_ts"


def trace_contact_chains(contacts: DataFrame, seeds: DataFrame) -> DataFrame:
    """Return ``(id, reached_ts, reached_from, seed_id, hops)`` for every account reachable from ``seeds``.

    Seeds that have a contact count as reached from the start, with null time and source. Any other account is reached
    at its earliest contact ``(src, dst, ts)`` with an account reached strictly earlier. Ties go to the smallest id.

    The contacts are bucketed by account once. Each iteration expands only the accounts whose arrival time just
    improved, follows only the contacts that became usable as a result, and writes only the changed rows. The number
    of iterations is roughly the hop count of the longest chain.
    """
    adjacency = Adjacency.from_arcs(
        StoredLog.of(contacts).contacts.selectExpr(BOTH_DIRECTIONS, "ts")
    )
    contacts_by_account = Bucketed.of(
        adjacency.arcs,
        ["id"],
        adjacency.sizes.totals["arcs"],
        adjacency.hubs,
        "nbr, ts",
    )
    active_seeds = (
        seeds.select("id").distinct().join(adjacency.sizes.frame, "id", "left_semi")
    )
    initial_exprs = (
        f"{_MIN_TIMESTAMP} AS reached_ts",
        "bigint(NULL) AS reached_from",
        "bigint(NULL) AS previous_ts",
    )
    updates = [
        store(active_seeds.selectExpr("id", *initial_exprs), improved="count(1)")
    ]
    while updates[-1].totals["improved"]:
        frontier_contacts = contacts_by_account.at(
            updates[-1].frame.filter(_IS_EARLIER_ARRIVAL)
        )
        usable_contacts = frontier_contacts.filter(
            "ts > reached_ts AND (previous_ts IS NULL OR ts <= previous_ts)"
        )
        candidates = store(
            _get_earliest_arrivals(
                usable_contacts.selectExpr(
                    "nbr AS id", "ts AS reached_ts", "id AS reached_from"
                )
            )
        )
        updates.append(
            store(
                _filter_earlier_arrivals(
                    candidates.frame, read_in_single_scan(updates)
                ),
                improved=f"count_if({_IS_EARLIER_ARRIVAL})",
            )
        )
        candidates.release()
    arrivals = materialize(_get_earliest_arrivals(read_in_single_scan(updates)))
    roots = follow_to_roots(arrivals.selectExpr("id", "reached_from AS next_id"))
    return arrivals.join(roots, "id").selectExpr(
        "id",
        f"nullif(reached_ts, {_MIN_TIMESTAMP}) AS reached_ts",
        "reached_from",
        "root_id AS seed_id",
        "moves AS hops",
    )


def _get_earliest_arrivals(arrivals: DataFrame) -> DataFrame:
    """Return the earliest ``(reached_ts, reached_from)`` for each account."""
    return aggregate(
        arrivals, ["id"], best="min(struct(reached_ts, reached_from))"
    ).select("id", "best.*")


def _filter_earlier_arrivals(
    candidates: DataFrame, known_arrivals: DataFrame
) -> DataFrame:
    """Keep the candidates that improve on their account's best known arrival, adding its time as ``previous_ts``."""
    previous_best = _get_earliest_arrivals(
        known_arrivals.join(candidates, "id", "left_semi")
    ).toDF("id", "previous_ts", "previous_from")
    is_improvement = f"{_IS_EARLIER_ARRIVAL} OR (reached_ts = previous_ts AND reached_from < previous_from)"
    return (
        candidates.join(previous_best, "id", "left")
        .filter(is_improvement)
        .drop("previous_from")
    )
