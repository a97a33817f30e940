"""Brute-force, pure-Python reference implementations of the library's algorithms for graphs of a few dozen vertices."""

import math
from collections import Counter, defaultdict
from itertools import combinations
from typing import NamedTuple


class GrowthResult(NamedTuple):
    trace: list[tuple]
    members: set[int]
    assignments: dict[int, int]


def neighbor_sets(edges) -> dict[int, set[int]]:
    """Return each vertex's set of neighbors. A self-loop makes a vertex its own neighbor."""
    neighbors = defaultdict(set)
    for a, b in edges:
        neighbors[a].add(b)
        neighbors[b].add(a)
    return dict(neighbors)


def scores(edges) -> dict[int, float]:
    neighbors = neighbor_sets(edges)
    adjacency = {
        v: [b for a, b in edges if a == v] + [a for a, b in edges if b == v]
        for v in neighbors
    }
    triangles = {
        v: sum(y in neighbors[x] for x, y in combinations(neighbors[v] - {v}, 2))
        for v in neighbors
    }
    centrality = {
        v: triangles[v] / len(adjacency[v]) * math.log(len(adjacency[v]))
        for v in neighbors
    }
    return {
        v: 0.6826 * centrality[v]
        + 0.3174 * sum(centrality[u] for u in adjacency[v]) / len(adjacency[v])
        for v in neighbors
    }


def compute_pointers(edges) -> dict[int, int]:
    rounded_scores = {v: round(score, 9) for v, score in scores(edges).items()}
    candidates = [
        (a, b) if rounded_scores[b] > rounded_scores[a] else (b, a) for a, b in edges
    ]
    return {
        v: min(
            (u for src, u in candidates if src == v),
            key=lambda u: (-rounded_scores[u], u),
            default=v,
        )
        for v in rounded_scores
    }


def grow(edges, centers, threshold) -> GrowthResult:
    neighbors = neighbor_sets(edges)
    candidates = {
        v: [
            min(c, v) if v in centers else c
            for c in neighbors[v]
            if c in centers and neighbors[c] & neighbors[v]
        ]
        for v in neighbors
    }
    merge_targets = {v: min(ids) for v, ids in candidates.items() if ids}
    weighted_edges, internal_weights, assignments = (
        [(a, b, 1) for a, b in edges],
        dict.fromkeys(neighbors, 0),
        {v: v for v in neighbors},
    )
    trace, previous = [], (len(neighbors), 0.0)
    while True:
        weighted_edges, internal_weights = _contract_edges(
            weighted_edges, internal_weights, merge_targets
        )
        assignments = {
            v: merge_targets.get(community, community)
            for v, community in assignments.items()
        }
        internal = sum(internal_weights.values())
        boundary = sum(
            w
            for a, b, w in weighted_edges
            if bool(internal_weights[a]) != bool(internal_weights[b])
        )
        fitness = internal / (internal + boundary) if internal + boundary else None
        trace.append((len(trace), len(internal_weights), internal, boundary, fitness))
        if (
            fitness is None
            or len(internal_weights) >= previous[0]
            or fitness <= previous[1]
        ):
            members = {
                v for v in neighbors if v in centers or internal_weights.get(v) != 0
            }
            return GrowthResult(
                trace,
                members,
                {
                    v: community
                    for v, community in assignments.items()
                    if internal_weights[community]
                },
            )
        previous, merge_targets = (len(internal_weights), fitness), _choose(
            weighted_edges, internal_weights, threshold
        )


def _contract_edges(weighted_edges, internal_weights, merge_targets):
    unmerged_edges = []
    merged_weights = Counter()
    new_internal_weights = Counter()
    for v, weight in internal_weights.items():
        new_internal_weights[merge_targets.get(v, v)] += weight
    for a, b, weight in weighted_edges:
        low, high = sorted((merge_targets.get(a, a), merge_targets.get(b, b)))
        if a not in merge_targets and b not in merge_targets:
            unmerged_edges.append((a, b, 1))
        elif low != high:
            merged_weights[low, high] += weight
        elif a in merge_targets and b in merge_targets:
            new_internal_weights[low] += weight
    return unmerged_edges + [
        (*pair, weight) for pair, weight in merged_weights.items()
    ], dict(new_internal_weights)


def _choose(weighted_edges, internal_weights, threshold):
    degree = {
        v: sum(w * ((a == v) + (b == v)) for a, b, w in weighted_edges)
        for v in internal_weights
    }
    candidates = defaultdict(list)
    for a, b, w in weighted_edges:
        for v, neighbor in ((a, b), (b, a)):
            if (
                internal_weights[neighbor]
                and internal_weights[v]
                and w / (degree[a] + degree[b] - w) > 0.5
            ):
                candidates[v].append((-0.5, min(a, b)))
            if (
                internal_weights[neighbor]
                and not internal_weights[v]
                and w / degree[v] > threshold
            ):
                candidates[v].append((-w / degree[a], neighbor))
    return {v: v for v in internal_weights if internal_weights[v]} | {
        v: min(scored_targets)[1] for v, scored_targets in candidates.items()
    }


def link_scores(links) -> dict[tuple[int, int], float]:
    """Compute two-hop link prediction scores. ``links`` maps ``(src, dst)``, with ``src <= dst``, to a weight."""
    weights = links | {(b, a): w for (a, b), w in links.items()}
    neighbors = {v: adjacent - {v} for v, adjacent in neighbor_sets(links).items()}
    result = {}
    for v, u in combinations(sorted(neighbors), 2):
        terms = [weights[v, z] * weights[z, u] for z in neighbors[v] & neighbors[u]]
        if u in neighbors[v] and (v, v) in weights:
            terms.append(2 * weights[v, v] * weights[v, u])
        elif u in neighbors[v] and all(neighbors[z] == {v} for z in neighbors[v]):
            terms.append(weights[v, u])
        if terms:
            result[v, u] = sum(terms)
    return result


def aggregate_scores_by_community(pair_scores, assignments) -> list[tuple]:
    """Return the count, sum and max of ``pair_scores``, grouped by the communities of each pair's endpoints."""
    groups = defaultdict(list)
    for (a, b), score in pair_scores.items():
        if a in assignments and b in assignments:
            groups[tuple(sorted((assignments[a], assignments[b])))].append(score)
    return [
        (*community_pair, len(values), sum(values), max(values))
        for community_pair, values in groups.items()
    ]


def area_under_roc(outcomes) -> float:
    """Compute ROC AUC from ``(score, is_positive)`` pairs."""
    positives = Counter(score for score, is_positive in outcomes if is_positive)
    negatives = Counter(score for score, is_positive in outcomes if not is_positive)
    u_statistic = negatives_below = 0
    for score in sorted(positives | negatives):
        u_statistic += positives[score] * (negatives_below + negatives[score] / 2)
        negatives_below += negatives[score]
    return u_statistic / (positives.total() * negatives.total())


def modularity(edges, assignments) -> float:
    volumes = Counter(assignments[v] for edge in edges for v in edge)
    internal_edges = sum(assignments[a] == assignments[b] for a, b in edges)
    return internal_edges / len(edges) - sum(
        (volume / (2 * len(edges))) ** 2 for volume in volumes.values()
    )


def maximum_spanning_forest(links) -> list[tuple]:
    """Compute the maximum spanning forest with Kruskal's algorithm."""
    components, forest_edges = {v: {v} for pair in links for v in pair}, []
    for a, b in sorted(links, key=lambda pair: (-round(links[pair], 6), pair)):
        if components[a] is not components[b]:
            forest_edges.append((a, b))
            smaller, larger = sorted((components[a], components[b]), key=len)
            larger |= smaller
            components |= dict.fromkeys(smaller, larger)
    return [
        (a, b, float(links[a, b]), min(components[a]), len(components[a]))
        for a, b in forest_edges
    ]


def strongly_connected_components(arcs) -> list[tuple]:
    """Find strongly connected components by computing each vertex's reachable set with BFS."""
    successors = {v: set() for arc in arcs for v in arc}
    reachable = {}
    for a, b in arcs:
        successors[a].add(b)
    for v in successors:
        reachable[v], frontier = {v}, {v}
        while frontier := {b for a in frontier for b in successors[a]} - reachable[v]:
            reachable[v] |= frontier
    components = {v: [u for u in reachable[v] if v in reachable[u]] for v in reachable}
    core = min(components, key=lambda v: (-len(components[v]), v), default=None)
    roles = {
        (True, True): "core",
        (True, False): "upstream",
        (False, True): "downstream",
        (False, False): "other",
    }
    return [
        (
            v,
            min(component),
            len(component),
            roles[core in reachable[v], v in reachable[core]],
        )
        for v, component in components.items()
    ]
