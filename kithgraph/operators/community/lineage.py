"""Assign stable identities to communities across consecutive snapshots. A larger snapshot number is older."""

from typing import NamedTuple

from pyspark.sql import DataFrame

from kithgraph.operators.community.ascent import follow_to_roots
from kithgraph.runtime.frames import aggregate, union_by_name
from kithgraph.runtime.scratch import materialize, store
from kithgraph.runtime.skew import look_up

_COMMUNITY_KEYS = ("snapshot", "community_id")


class Lineage(NamedTuple):
    """Parent-child relationships between communities across snapshots.

    Attributes:
        communities: ``(snapshot, community_id, size, parents, children, origin_snapshot, origin_id)``.
        descent: ``(snapshot, community_id, parent_id, shared)``; the parent belongs to the next older snapshot.
        members: ``(snapshot, community_id, id, origin_snapshot, origin_id)``.
    """

    communities: DataFrame
    descent: DataFrame
    members: DataFrame


def build_community_lineage(assignments: DataFrame) -> Lineage:
    """Build the lineage of the communities in the stored table ``(snapshot, id, community_id)``.

    A community is a parent of one in the next newer snapshot if they share at least half of the smaller one's vertices.
    The best parent or child is the one with the largest overlap, with ties broken by smallest id. A child inherits its
    parent's origin if they are each other's best match. Any other community is its own origin.
    """
    sizes = store(aggregate(assignments, _COMMUNITY_KEYS, size="count(1)"))
    previous_assignments = assignments.selectExpr(
        "snapshot - 1 AS snapshot", "id", "community_id AS parent_id"
    )
    overlaps = aggregate(
        assignments.join(previous_assignments, ["snapshot", "id"]),
        [*_COMMUNITY_KEYS, "parent_id"],
        shared="count(1)",
    )
    parent_overlaps = look_up(overlaps, sizes, _COMMUNITY_KEYS, "parent_id").selectExpr(
        "snapshot + 1 AS snapshot",
        "parent_id AS community_id",
        "community_id AS child",
        "size AS child_size",
        "shared",
    )
    matches = look_up(parent_overlaps, sizes, _COMMUNITY_KEYS, "child").filter(
        "2 * shared >= least(size, child_size)"
    )
    child_links = materialize(matches.select(*_COMMUNITY_KEYS, "child", "shared"))
    parent_links = child_links.selectExpr(
        "snapshot - 1 AS snapshot",
        "child AS community_id",
        "community_id AS parent_id",
        "shared",
    )

    best_match_sql = "min(struct(-shared, {0})) FILTER (WHERE {0} IS NOT NULL).{0}"
    count_exprs = {
        "size": "max(size)",
        "parents": "count(parent_id)",
        "children": "count(child)",
    }
    match_exprs = {
        "best_parent": best_match_sql.format("parent_id"),
        "best_child": best_match_sql.format("child"),
    }
    community_stats = materialize(
        aggregate(
            union_by_name(sizes.frame, parent_links, child_links),
            _COMMUNITY_KEYS,
            **count_exprs,
            **match_exprs
        )
    )
    best_children = community_stats.filter("children > 0").selectExpr(
        "snapshot - 1 AS snapshot",
        "best_child AS community_id",
        "community_id AS best_parent",
        "struct(snapshot, community_id) AS next_id",
    )
    with_predecessor = community_stats.join(
        best_children, [*_COMMUNITY_KEYS, "best_parent"], "left"
    )
    roots = follow_to_roots(
        materialize(
            with_predecessor.selectExpr(
                "struct(snapshot, community_id) AS id", "next_id"
            )
        )
    )
    origins = store(
        roots.select("id.*", "root_id.*").toDF(
            *_COMMUNITY_KEYS, "origin_snapshot", "origin_id"
        )
    )
    communities = community_stats.drop(*match_exprs).join(
        origins.frame, list(_COMMUNITY_KEYS)
    )
    return Lineage(
        communities, parent_links, look_up(assignments, origins, _COMMUNITY_KEYS, "id")
    )
