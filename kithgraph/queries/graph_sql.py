"""DuckDB SQL equivalents of the queries in :mod:`kithgraph.queries.graph`."""

GRAPH_TABLES = """
edges AS (SELECT src, dst FROM graph_edges WHERE src IS NOT NULL AND dst IS NOT NULL),
ends AS (SELECT src AS id, dst AS nbr FROM edges UNION ALL SELECT dst, src FROM edges),
degrees AS (SELECT id, count(*) AS degree, count(DISTINCT nbr) FILTER (nbr <> id) AS k FROM ends GROUP BY id),
neighbors AS (SELECT DISTINCT id, nbr FROM ends WHERE id <> nbr),
seeds AS (SELECT id FROM degrees WHERE id IN (SELECT id FROM start_vertices)),
known_labels AS (
    SELECT id, min(label) AS label FROM vertex_labels JOIN degrees USING (id) WHERE label IS NOT NULL GROUP BY id
),
triangles AS (
    SELECT a.id, count(*) AS triangles
    FROM neighbors a
    JOIN neighbors b ON b.id = a.nbr AND a.nbr < b.nbr
    JOIN neighbors c ON c.id = a.id AND c.nbr = b.nbr
    GROUP BY a.id
)"""

EDGE_LIST_PROFILE = f"""
WITH {GRAPH_TABLES}, directed AS (SELECT DISTINCT src, dst FROM edges WHERE src <> dst)
SELECT (SELECT count(*) FROM graph_edges) AS total_rows,
       (SELECT count(*) FROM graph_edges WHERE src IS NULL OR dst IS NULL) AS null_rows,
       (SELECT count(*) FROM edges WHERE src = dst) AS self_loops,
       (SELECT count(*) FROM edges WHERE src <> dst) - (SELECT count(*) FROM directed) AS repeated_rows,
       (SELECT count(*) FROM neighbors WHERE id < nbr) AS simple_edges,
       (SELECT count(*) FROM directed a JOIN directed b ON a.src = b.dst AND a.dst = b.src AND a.src < a.dst)
           AS two_way_pairs,
       (SELECT count(*) FROM degrees) AS vertices,
       (SELECT coalesce(max(degree), 0) FROM degrees) AS max_degree"""

DEGREE_PROFILE = f"""
WITH {GRAPH_TABLES}
SELECT min(k) AS min_neighbors, max(k) AS max_neighbors, count(*) AS vertices, sum(degree)::BIGINT AS edge_ends,
       sum(k * (k - 1) // 2)::BIGINT AS wedges
FROM degrees GROUP BY floor(log2(k + 0.5))"""

VERTICES = f"WITH {GRAPH_TABLES} SELECT id FROM degrees"

CANONICAL_EDGES = f"""
WITH {GRAPH_TABLES}
SELECT least(src, dst) AS src, greatest(src, dst) AS dst, count(*) AS weight FROM edges GROUP BY 1, 2"""

VERTEX_DEGREES = f"WITH {GRAPH_TABLES} SELECT id, degree FROM degrees"

NEIGHBOR_LISTS = f"WITH {GRAPH_TABLES} SELECT id, list(nbr ORDER BY nbr) AS neighbors FROM ends GROUP BY id"

NEIGHBOR_PAGES = f"""
WITH {GRAPH_TABLES},
paged AS (SELECT *, (row_number() OVER (PARTITION BY id ORDER BY nbr) - 1) // 1000 AS page FROM neighbors)
SELECT id, page, list(nbr ORDER BY nbr) AS neighbors FROM paged GROUP BY id, page"""

LINK_TABLE = f"""
WITH {GRAPH_TABLES} SELECT 'node' || src AS source, 'node' || dst AS target, 1::DOUBLE AS weight FROM edges"""

SEED_VERTICES = f"WITH {GRAPH_TABLES} SELECT id FROM seeds"

TRIANGLE_COUNTS = f"""
WITH {GRAPH_TABLES}
SELECT id, coalesce(t.triangles, 0) AS triangles,
       CASE WHEN k < 2 THEN 0 ELSE 2 * coalesce(t.triangles, 0) / (k * (k - 1)) END AS clustering
FROM degrees LEFT JOIN triangles t USING (id)"""

EDGE_COMMON_NEIGHBORS = f"""
WITH {GRAPH_TABLES},
near AS (SELECT DISTINCT id, nbr FROM ends)
SELECT p.id AS src, p.nbr AS dst, count(b.id) AS common, count(b.id) > 0 AS shares_neighbor
FROM near p JOIN near a ON a.id = p.id LEFT JOIN near b ON b.id = p.nbr AND b.nbr = a.nbr
WHERE p.id <= p.nbr GROUP BY 1, 2"""

LABEL_SUBGRAPH = f"""
WITH {GRAPH_TABLES}
SELECT src, dst, a.label FROM edges JOIN known_labels a ON a.id = src JOIN known_labels b ON b.id = dst
WHERE a.label = b.label"""

_SMALLEST_REACHABLE = """
smallest(id, root) USING KEY (id) AS (
    SELECT DISTINCT id, id FROM {arcs}
    UNION ALL
    SELECT a.nbr, min(s.root)
    FROM smallest s JOIN {arcs} a USING (id) JOIN recurring.smallest held ON held.id = a.nbr
    WHERE s.root < held.root GROUP BY a.nbr
)"""

CONNECTED_COMPONENTS = f"""
WITH RECURSIVE {GRAPH_TABLES}, {_SMALLEST_REACHABLE.format(arcs="ends")}
SELECT id, root AS component_id, count(*) OVER (PARTITION BY root) AS component_size FROM smallest"""

SEED_DISTANCES = f"""
WITH RECURSIVE {GRAPH_TABLES},
reached(id, hops, nearest_seed) USING KEY (id) AS (
    SELECT id, 0, id FROM seeds
    UNION ALL
    SELECT nbr, min(hops) + 1, min(nearest_seed) FROM reached JOIN neighbors USING (id)
    WHERE nbr NOT IN (SELECT id FROM recurring.reached) GROUP BY nbr
)
SELECT id, hops, nearest_seed FROM degrees LEFT JOIN reached USING (id)"""

SPREAD_LABELS = f"""
WITH RECURSIVE {GRAPH_TABLES},
reached(id, label, labelled_in) USING KEY (id) AS (
    SELECT id, label, 0 FROM known_labels
    UNION ALL
    SELECT nbr, label, min(labelled_in) + 1 FROM reached JOIN neighbors USING (id)
    WHERE nbr NOT IN (SELECT id FROM recurring.reached) GROUP BY nbr, label
    QUALIFY row_number() OVER (PARTITION BY nbr ORDER BY count(*) DESC, label) = 1
)
SELECT id, label, labelled_in FROM degrees LEFT JOIN reached USING (id)"""

SEEDED_PAGERANK = f"""
WITH RECURSIVE {GRAPH_TABLES},
restart AS (
    SELECT id, degree, CASE WHEN id IN (FROM seeds) THEN 1 / (SELECT count(*) FROM seeds) ELSE 0 END AS r FROM degrees
),
ranks(iteration, id, score) AS (
    SELECT 0, id, r FROM restart
    UNION ALL
    SELECT iteration + 1, e.id, 0.15 * own.r + 0.85 * sum(score / other.degree)
    FROM ranks JOIN ends e ON e.nbr = ranks.id JOIN restart other ON other.id = e.nbr JOIN restart own ON own.id = e.id
    WHERE iteration < 20 GROUP BY iteration, e.id, own.r
)
SELECT id, score FROM ranks WHERE iteration = 20"""

CORE_NUMBERS = f"""
WITH RECURSIVE {GRAPH_TABLES},
peeling(id, level, remaining) AS (
    SELECT id, min(k) OVER (), k FROM degrees
    UNION ALL (
        WITH staying AS (SELECT * FROM peeling WHERE remaining > level)
        SELECT a.id, greatest(a.level, min(count(b.id)) OVER ()), count(b.id)
        FROM staying a JOIN neighbors n USING (id) LEFT JOIN staying b ON b.id = n.nbr GROUP BY a.id, a.level
    )
)
SELECT id, level::INTEGER AS core FROM peeling WHERE remaining <= level"""

TRIANGLE_TRUSS = f"""
WITH RECURSIVE {GRAPH_TABLES},
peeling(id, nbr, support, stable) AS (
    SELECT id, nbr, 2::BIGINT, false FROM neighbors
    UNION ALL (
        WITH staying AS (SELECT id, nbr FROM peeling WHERE support >= 2 AND NOT stable)
        SELECT p.id, p.nbr, count(*), min(count(*)) OVER () >= 2
        FROM staying p JOIN staying a ON a.id = p.id JOIN staying b ON b.id = p.nbr AND b.nbr = a.nbr GROUP BY 1, 2
    )
),
truss AS (SELECT id, nbr, support FROM peeling WHERE stable), {_SMALLEST_REACHABLE.format(arcs="truss")}
SELECT id AS src, nbr AS dst, support, root AS group_id FROM truss JOIN smallest USING (id) WHERE id < nbr"""

APPROX_SIMILAR_NEIGHBORHOODS = f"""
WITH {GRAPH_TABLES},
shared AS (
    SELECT a.id AS src, b.id AS dst, count(*) AS common
    FROM neighbors a JOIN neighbors b ON a.nbr = b.nbr AND a.id < b.id GROUP BY 1, 2
)
SELECT src, dst, common, common / (a.k + b.k - common) AS jaccard, n.id IS NOT NULL AS linked
FROM shared JOIN degrees a ON a.id = src JOIN degrees b ON b.id = dst
LEFT JOIN neighbors n ON n.id = src AND n.nbr = dst
WHERE common >= 3 AND jaccard >= 0.5"""
