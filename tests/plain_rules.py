"""Pure-Python reference implementations of the queries, independent of both the library and its SQL."""

import math
import re
from collections import Counter, defaultdict
from datetime import date, datetime, timezone
from functools import cached_property
from itertools import combinations, product
from statistics import fmean

import pyarrow.parquet as pq

from tests import brute_force

EPOCH = date(1970, 1, 1)


def canonical_pair(a, b):
    return min(a, b), max(a, b)


def safe_divide(numerator, denominator):
    return numerator / denominator if denominator else None


def parse_epoch_seconds(text):
    if not re.fullmatch(r"\d{4}-\d\d-\d\d \d\d:\d\d:\d\d", text or "", re.ASCII):
        return None
    try:
        return int(
            datetime(
                *map(int, re.findall(r"\d+", text)), tzinfo=timezone.utc
            ).timestamp()
        )
    except ValueError:
        return None


def neighbors_excluding_self(edges):
    return {
        v: neighbors - {v} for v, neighbors in brute_force.neighbor_sets(edges).items()
    }


def count_by_snapshot(contacts, windows=5):
    """Count each pair's contacts per snapshot."""
    counts = defaultdict(Counter)
    timestamps = [ts for *_, ts in contacts]
    latest = max(timestamps, default=0)
    span = max(timestamps, default=0) - min(timestamps, default=0)
    for a, b, ts in contacts:
        counts[(latest - ts) // (span // windows)][canonical_pair(a, b)] += 1
    return dict(counts)


def compute_pair_weights(contacts, decay=0.8, windows=5):
    counts = count_by_snapshot(contacts, windows)
    terms_by_pair = defaultdict(list)
    for snapshot, pair_counts in counts.items():
        for pair, count in pair_counts.items():
            terms_by_pair[pair].append(
                (count - counts.get(snapshot + 1, Counter())[pair]) * decay**snapshot
            )
    return {
        pair: sum(terms) if abs(sum(terms)) > 1e-12 * sum(map(abs, terms)) else 0.0
        for pair, terms in terms_by_pair.items()
    }


def compute_positive_links(contacts, decay=0.8, windows=5):
    return {
        pair: weight
        for pair, weight in compute_pair_weights(contacts, decay, windows).items()
        if weight > 0
    }


def sort_by_score(scores):
    return sorted(scores, key=lambda key: (-round(scores[key], 6), key))


class ReferenceQueries:
    """Each public method returns the expected rows for the query or output table of the same name."""

    def __init__(self, folder):
        self._folder = folder
        self._edges = [row for row in self._table("graph_edges") if None not in row]
        self._near = neighbors_excluding_self(self._edges)
        self._degree = Counter(v for edge in self._edges for v in edge)
        self._starts = {v for _, v in self._table("start_vertices")}
        self._seeds = self._starts & self._near.keys()
        self._labels = {
            row
            for row in self._table("vertex_labels")
            if row[0] in self._near and row[1] is not None
        }
        self._label = dict(sorted(self._labels, reverse=True))
        self._log = [
            row
            for a, b, text, _ in self._table("contacts")
            if None not in (row := (a, b, parse_epoch_seconds(text)))
        ]
        self._links, self._met = compute_positive_links(self._log), {
            canonical_pair(a, b) for a, b, _ in self._log
        }
        self._held = {
            canonical_pair(*row)
            for row in self._table("heldout_links")
            if None not in row and row[0] != row[1]
        }

    def _table(self, name):
        return [
            tuple(row.values())
            for row in pq.read_table(f"{self._folder}/{name}.parquet").to_pylist()
        ]

    def _search(self, edges, threshold=0.8, steps=1):
        pointers = brute_force.compute_pointers(edges)
        centers = self._starts & pointers.keys()
        for _ in range(steps):
            centers = {pointers[v] for v in centers}
        return centers, brute_force.grow(edges, centers, threshold)

    def _groups(self, edges):
        communities = defaultdict(set)
        for v, community in self._search(edges)[1].assignments.items():
            communities[community].add(v)
        return dict(communities)

    @cached_property
    def _communities(self):
        return self._groups(self._edges)

    @cached_property
    def _home(self):
        return {
            v: community
            for community, members in self._communities.items()
            for v in members
        }

    @cached_property
    def _new_scores(self):
        return {
            pair: score
            for pair, score in brute_force.link_scores(self._links).items()
            if pair not in self._met
        }

    def _accuracy(self, members):
        seed_labels = {self._label[v] for v in self._seeds & self._label.keys()}
        confusion_matrix = Counter(
            (v in members, label in seed_labels) for v, label in self._label.items()
        )
        tp, fp, fn, tn = (
            confusion_matrix[cell] for cell in product((True, False), repeat=2)
        )
        metrics = (
            safe_divide(tp, tp + fp),
            safe_divide(tp, tp + fn),
            safe_divide(2 * tp, 2 * tp + fp + fn),
        )
        return tp, fp, fn, tn, *metrics

    def quarantine_bad_lines(self):
        def is_integer(field, bits=64):
            return re.fullmatch(r"[+-]?[0-9]+", field) and -(2 ** (bits - 1)) <= int(
                field
            ) < 2 ** (bits - 1)

        def get_rejection_reason(feed, line):
            min_fields = {
                "edges": 2,
                "contacts": 3,
                "labels": 2,
                "heldout": 2,
                "starts": 0,
            }.get(feed)
            trimmed_line = line.rstrip(",") if feed == "starts" else line
            fields = [
                field.removeprefix('"').removesuffix('"')
                for field in trimmed_line.split(",")
            ]
            if min_fields is None or len(fields) < min_fields:
                return "unknown_feed" if min_fields is None else "too_few_fields"
            ids = {"labels": fields[:1], "starts": fields}.get(feed, fields[:2])
            if not all(ids if feed == "heldout" else map(is_integer, ids)):
                return "bad_id"
            if feed == "labels" and not is_integer(fields[1], 32):
                return "bad_label"
            return (
                "bad_time"
                if feed == "contacts" and parse_epoch_seconds(fields[2]) is None
                else None
            )

        return [
            (*row, reason)
            for row in self._table("csv_lines")
            if row[3] and (reason := get_rejection_reason(row[1], row[3]))
        ]

    def edge_list_profile(self):
        row_count = len(self._table("graph_edges"))
        non_loop_edges = [(a, b) for a, b in self._edges if a != b]
        distinct_edges = set(non_loop_edges)
        reciprocal_count = sum(
            a < b and (b, a) in distinct_edges for a, b in distinct_edges
        )
        issue_counts = (
            row_count - len(self._edges),
            len(self._edges) - len(non_loop_edges),
            len(non_loop_edges) - len(distinct_edges),
        )
        vertex_stats = len(self._near), max(self._degree.values(), default=0)
        return [
            (
                row_count,
                *issue_counts,
                len({canonical_pair(*edge) for edge in non_loop_edges}),
                reciprocal_count,
                *vertex_stats,
            )
        ]

    def degree_profile(self):
        buckets = defaultdict(list)
        for v, neighbors in self._near.items():
            buckets[len(neighbors).bit_length()].append(
                (len(neighbors), self._degree[v], math.comb(len(neighbors), 2))
            )
        columns = (list(zip(*bucket)) for bucket in buckets.values())
        return [
            (min(sizes), max(sizes), len(sizes), sum(degrees), sum(wedges))
            for sizes, degrees, wedges in columns
        ]

    def canonical_edges(self):
        return [
            (*pair, count)
            for pair, count in Counter(
                canonical_pair(*edge) for edge in self._edges
            ).items()
        ]

    def neighbor_lists(self):
        arcs = self._edges + [edge[::-1] for edge in self._edges]
        return [(v, sorted(b for a, b in arcs if a == v)) for v in self._near]

    def edge_common_neighbors(self):
        adjacency = brute_force.neighbor_sets(self._edges)
        return [
            (a, b, len(adjacency[a] & adjacency[b]), bool(adjacency[a] & adjacency[b]))
            for a, b, _ in self.canonical_edges()
        ]

    def neighbor_circles(self):
        for v, neighbors in self._near.items():
            for u in neighbors:
                circle = {u}
                while (
                    frontier := {
                        w for member in circle for w in self._near[member] & neighbors
                    }
                    - circle
                ):
                    circle |= frontier
                yield v, u, min(circle), len(circle)

    def _waves(self, initial_values, choose):
        visited, depth = {v: (value, 0) for v, value in initial_values.items()}, 0
        while depth := depth + 1:
            messages = {
                v: [visited[u][0] for u in neighbors if u in visited]
                for v, neighbors in self._near.items()
            }
            if not (
                frontier := {
                    v: (choose(values), depth)
                    for v, values in messages.items()
                    if values and v not in visited
                }
            ):
                return {v: visited.get(v, (None, None)) for v in self._near}
            visited |= frontier

    def seed_distances(self):
        return [
            (v, hops, seed)
            for v, (seed, hops) in self._waves({v: v for v in self._seeds}, min).items()
        ]

    def spread_labels(self):
        propagated = self._waves(
            self._label,
            lambda votes: min(votes, key=lambda label: (-votes.count(label), label)),
        )
        return [(v, *result) for v, result in propagated.items()]

    def seeded_pagerank(self):
        scores = restart = {
            v: 1 / len(self._seeds) if v in self._seeds else 0.0 for v in self._near
        }
        adjacency = self.neighbor_lists()
        for _ in range(20):
            scores = {
                v: 0.15 * restart[v]
                + 0.85 * sum(scores[u] / self._degree[u] for u in neighbors)
                for v, neighbors in adjacency
            }
        return scores.items()

    def community_quality(self):
        scores = brute_force.scores(self._edges)
        for community, members in self._communities.items():
            edge_counts = Counter(
                (a in members) + (b in members) for a, b in self._edges
            )
            volume = 2 * edge_counts[2] + edge_counts[1]
            conductance = safe_divide(
                edge_counts[1], min(volume, 2 * len(self._edges) - volume)
            )
            leader = min(members, key=lambda v: (-round(scores[v], 9), v))
            yield community, len(members), edge_counts[2], edge_counts[
                1
            ], conductance, leader

    def community_overview_links(self):
        edge_counts = Counter(
            canonical_pair(self._home[a], self._home[b])
            for a, b in self._edges
            if {a, b} <= self._home.keys()
        )
        return [
            (f"node{a}", f"node{b}", float(count))
            for (a, b), count in edge_counts.items()
            if a != b
        ]

    def overview_node(self):
        max_size = max(map(len, self._communities.values()), default=0)
        return [
            (c, f"node{c}", c, 1, 30 * len(members) / max_size, 1)
            for c, members in self._communities.items()
        ]

    def community_fringe(self):
        unassigned = [
            (v, neighbors)
            for v, neighbors in self.neighbor_lists()
            if v not in self._home
        ]
        for community, members in self._communities.items():
            candidates = [
                (v, ties, ties / len(neighbors))
                for v, neighbors in unassigned
                if (ties := sum(u in members for u in neighbors))
            ]
            top_candidates = sorted(
                candidates, key=lambda row: (-row[2], -row[1], row[0])
            )[:5]
            yield from (
                (community, rank, *row) for rank, row in enumerate(top_candidates, 1)
            )

    def community_accuracy(self):
        return [self._accuracy(self._search(self._edges)[1].members)]

    def community_label_match(self):
        sizes = Counter(label for _, label in self._labels)
        for community, members in self._communities.items():
            overlaps = Counter(label for v, label in self._labels if v in members)
            matches = [
                (label, sizes[label], n, 2 * n / (len(members) + sizes[label]))
                for label, n in overlaps.items()
            ]
            yield community, len(members), *min(
                matches, key=lambda m: (-m[3], m[0]), default=(None, 0, 0, 0.0)
            )

    def community_parameter_sweep(self):
        for percent, steps in product((40, 60, 80), (1, 3)):
            centers, (trace, members, _) = self._search(
                self._edges, percent / 100, steps
            )
            yield percent, steps, len(centers), trace[-1][0], trace[-1][-1], len(
                members
            ), self._accuracy(members)[-1]

    def contact_graph_communities(self):
        (centers, result), scores = self._search(list(self._links)), brute_force.scores(
            list(self._links)
        )
        return [(v, v in centers, scores[v]) for v in result.members]

    def membership_by_snapshot(self):
        members = {
            s: self._search(list(pairs))[1].members
            for s, pairs in count_by_snapshot(self._log).items()
        }
        for snapshot in range(max(members, default=-1) + 1):
            current = members.get(snapshot, set())
            previous = members.get(snapshot + 1, set())
            for status, vertices in (
                ("joined", current - previous),
                ("left", previous - current),
                ("stayed", current & previous),
            ):
                yield from ((snapshot, v, status) for v in vertices)

    @cached_property
    def _tracked(self):
        by_snapshot = {
            snapshot: self._groups(list(pairs))
            for snapshot, pairs in count_by_snapshot(self._log).items()
        }
        return {
            (snapshot, community): members
            for snapshot, communities in by_snapshot.items()
            for community, members in communities.items()
        }

    def community_descent(self):
        return [
            (snapshot, child, parent, len(child_members & parent_members))
            for ((snapshot, child), child_members), (
                (parent_snapshot, parent),
                parent_members,
            ) in product(self._tracked.items(), repeat=2)
            if parent_snapshot == snapshot + 1
            and 2 * len(child_members & parent_members)
            >= min(len(child_members), len(parent_members))
        ]

    def track_communities(self):
        parents = defaultdict(list)
        children = defaultdict(list)
        origin = {}
        for snapshot, child, parent, overlap in self.community_descent():
            parents[snapshot, child].append((-overlap, (snapshot + 1, parent)))
            children[snapshot + 1, parent].append((-overlap, (snapshot, child)))
        for key in sorted(self._tracked, reverse=True):
            _, best_parent = min(parents[key], default=(0, None))
            origin[key] = (
                origin[best_parent]
                if best_parent and min(children[best_parent])[1] == key
                else key
            )
            yield *key, len(self._tracked[key]), len(parents[key]), len(
                children[key]
            ), *origin[key]

    def tracked_members(self):
        return [
            (*row[:2], v, *row[-2:])
            for row in self.track_communities()
            for v in self._tracked[row[:2]]
        ]

    def trace_contact_chains(self):
        arcs = sorted(
            (ts, *pair) for a, b, ts in self._log for pair in ((a, b), (b, a))
        )
        reached = {a: (None, None, a, 0) for _, a, _ in arcs if a in self._starts}
        for ts, a, b in arcs:
            if (
                a in reached
                and b not in reached
                and (reached[a][0] is None or reached[a][0] < ts)
            ):
                reached[b] = ts, a, reached[a][2], reached[a][3] + 1
        return [(v, *row) for v, row in reached.items()]

    def contact_backbone(self):
        return brute_force.maximum_spanning_forest(self._links)

    def backbone_link(self):
        return [
            (f"node{a}", f"node{b}", weight)
            for a, b, weight, *_ in self.contact_backbone()
        ]

    def backbone_node(self):
        return [
            (v, f"node{v}", v, 0, 10.0, 0)
            for v in {v for row in self.contact_backbone() for v in row[:2]}
        ]

    def contact_flow_groups(self):
        return brute_force.strongly_connected_components(
            {(a, b) for a, b, _ in self._log}
        )

    def contact_delivery_report(self):
        rows, seen = self._table("contacts"), set()
        for day in sorted({row[3] for row in rows}):
            delivered = [
                (a, b, parse_epoch_seconds(text))
                for a, b, text, arrival in rows
                if arrival == day
            ]
            valid = [row for row in delivered if None not in row]
            delays = [(day - EPOCH).days - ts // 86_400 for *_, ts in valid]
            issue_counts = (
                len(delivered) - len(valid),
                len(valid) - len(set(valid) - seen),
                sum(d > 0 for d in delays),
            )
            yield day, len(delivered), *issue_counts, max(delays, default=None)
            seen.update(valid)

    def snapshot_calendar(self):
        timestamps = [ts for *_, ts in self._log]
        for snapshot, counts in count_by_snapshot(self._log).items():
            width = (max(timestamps) - min(timestamps)) // 5
            end_ts = max(timestamps) - snapshot * width
            yield snapshot, width, end_ts - width + 1, end_ts, counts.total(), len(
                counts
            ), len(neighbors_excluding_self(counts))

    def weighted_degrees(self):
        endpoints = [(v, weight) for link, weight in self._links.items() for v in link]
        return [
            (v, len(weights := [w for u, w in endpoints if u == v]), sum(weights))
            for v in neighbors_excluding_self(self._links)
        ]

    def link_turnover(self):
        active = {
            snapshot: set(counts)
            for snapshot, counts in count_by_snapshot(self._log).items()
        }
        for snapshot in range(max(active, default=-1) + 1):
            current = active.get(snapshot, set())
            previous = active.get(snapshot + 1, set())
            seen = set().union(
                *(
                    pairs
                    for other_snapshot, pairs in active.items()
                    if other_snapshot > snapshot
                )
            )
            yield snapshot, *map(
                len,
                (
                    current,
                    current & previous,
                    current - seen,
                    current & seen - previous,
                    previous - current,
                ),
            )

    def decayed_weights(self):
        return [
            (*pair, weight, weight > 0)
            for pair, weight in compute_pair_weights(self._log).items()
        ]

    def two_hop_paths(self):
        weights = self._links
        adjacency = neighbors_excluding_self(self._links)
        for via, neighbors in adjacency.items():
            for a, b in combinations(sorted(neighbors), 2):
                yield a, b, via, "path", weights[canonical_pair(a, via)] * weights[
                    canonical_pair(via, b)
                ]
        for a, b in weights:
            if a != b and (a, a) in weights:
                yield a, b, a, "loop", 2 * weights[a, a] * weights[a, b]
            elif a != b and all(adjacency[v] == {a} for v in adjacency[a]):
                yield a, b, b, "direct", weights[a, b]

    def link_baseline_scores(self):
        adjacency = neighbors_excluding_self(self._links)
        for a, b in combinations(sorted(adjacency), 2):
            if degrees := [len(adjacency[z]) for z in adjacency[a] & adjacency[b]]:
                weighted_scores = sum(1 / math.log(degree) for degree in degrees), sum(
                    1 / degree for degree in degrees
                )
                jaccard = len(degrees) / len(adjacency[a] | adjacency[b])
                yield a, b, b in adjacency[a], len(
                    degrees
                ), jaccard, *weighted_scores, len(adjacency[a]) * len(adjacency[b])

    def three_hop_scores(self):
        def path_weight(path):
            return math.prod(
                self._links[canonical_pair(*edge)] for edge in zip(path, path[1:])
            )

        adjacency = defaultdict(set, neighbors_excluding_self(self._links))
        for a, b in self._held:
            two_hop = [(a, x, b) for x in adjacency[a] & adjacency[b]]
            three_hop = [
                (a, x, y, b)
                for x in adjacency[a] - {b}
                for y in adjacency[x] & adjacency[b] - {a}
            ]
            yield a, b, len(two_hop), math.fsum(map(path_weight, two_hop)), len(
                three_hop
            ), math.fsum(map(path_weight, three_hop))

    def closure_rates(self):
        counts = count_by_snapshot(self._log)
        outcomes = defaultdict(list)
        adjacency = neighbors_excluding_self(
            pair for snapshot, pairs in counts.items() if snapshot for pair in pairs
        )
        for a, b in combinations(sorted(adjacency), 2):
            if b not in adjacency[a] and adjacency[a] & adjacency[b]:
                outcomes[len(adjacency[a] & adjacency[b])].append((a, b) in counts[0])
        return [
            (common_count, len(closed), sum(closed), fmean(closed))
            for common_count, closed in outcomes.items()
        ]

    def link_ranking_quality(self):
        relevant = neighbors_excluding_self(self._held - self._met)
        candidates = defaultdict(dict)
        for (a, b), score in self._new_scores.items():
            candidates[a][b] = candidates[b][a] = score
        for k in (1, 3, 10):
            hits = {
                v: [
                    rank
                    for rank, u in enumerate(sort_by_score(candidates[v])[:k], 1)
                    if u in relevant[v]
                ]
                for v in relevant
            }
            metrics = [
                (
                    bool(ranks),
                    len(ranks) / len(relevant[v]),
                    1 / min(ranks, default=math.inf),
                )
                for v, ranks in hits.items()
            ]
            yield k, len(relevant), *(
                map(fmean, zip(*metrics)) if metrics else [None] * 3
            )

    def link_parameter_sweep(self):
        relevant = self._held - self._met
        for percent, windows in product((40, 60, 80), (3, 5, 10)):
            links = compute_positive_links(self._log, percent / 100, windows)
            scores = brute_force.link_scores(links)
            predicted = [
                pair for pair in sort_by_score(scores) if pair not in self._met
            ][: len(relevant)]
            hits = len(relevant.intersection(predicted))
            yield percent, windows, len(links), len(scores), hits, safe_divide(
                hits, len(predicted)
            )

    def link_backtest(self):
        counts = count_by_snapshot(self._log)
        end_ts = {row[0]: row[3] for row in self.snapshot_calendar()}
        for cutoff in (1, 2, 3):
            history = [row for row in self._log if row[2] <= end_ts[cutoff]]
            known_pairs = {canonical_pair(a, b) for a, b, _ in history}
            relevant = {
                (a, b) for a, b in counts.get(cutoff - 1, ()) if a != b
            } - known_pairs
            candidates = [
                pair
                for pair in sort_by_score(
                    brute_force.link_scores(compute_positive_links(history))
                )
                if pair not in known_pairs
            ]
            hits = len(relevant.intersection(candidates[: len(relevant)]))
            yield cutoff, len(history), len(relevant), len(
                candidates
            ), hits, safe_divide(hits, len(relevant))

    def community_link_forecast(self):
        return brute_force.aggregate_scores_by_community(self._new_scores, self._home)
