"""Reference implementations of :mod:`kithgraph.queries.community` in DuckDB SQL.

``SEARCH_TABLES`` defines the search CTEs for any number of runs. It requires ``graph(g, src, dst)``, the run
parameters ``runs(run, g, threshold, max_steps)`` and their seeds ``asked(run, id)``.
"""

from kithgraph.queries.graph_sql import GRAPH_TABLES
from kithgraph.queries.temporal_sql import CONTACT_TABLES

# Builds the rows ``(run, kind, a, b, w)`` of the next contracted graph from ``state(run, id, label, joined, inside)``,
# ``edge(run, src, dst, weight)`` and ``place(run, id, vertex)``.
_CONTRACTION = """
labelled AS (
    SELECT e.*, s.label AS a, d.label AS b, s.joined::INT + d.joined::INT AS joined
    FROM edge e LEFT JOIN state s ON s.run = e.run AND s.id = src LEFT JOIN state d ON d.run = e.run AND d.id = dst
),
contracted(run, kind, a, b, w) AS (
    SELECT run, 'vertex', label, sum(parts)::BIGINT, sum(inside)::BIGINT
    FROM (SELECT run, label, 1 AS parts, inside FROM state
          UNION ALL SELECT run, a, 0, weight FROM labelled WHERE a = b AND joined = 2) GROUP BY run, label
    UNION ALL SELECT run, 'edge', src, dst, 1 FROM labelled WHERE joined = 0
    UNION ALL SELECT run, 'edge', least(a, b), greatest(a, b), sum(weight)::BIGINT FROM labelled
              WHERE joined > 0 AND a <> b GROUP BY ALL
    UNION ALL SELECT p.run, 'place', p.id, label, 0 FROM place p JOIN state s ON s.run = p.run AND s.id = vertex
)"""

# Scores the edges of the contracted graph ``current(run, kind, a, b, w)`` and selects each vertex's next community.
_EXPANSION = """
vertex AS (SELECT run, a AS id, w AS inside FROM current WHERE kind = 'vertex'),
edge AS (SELECT run, a AS src, b AS dst, w AS weight FROM current WHERE kind = 'edge'),
sized AS (
    SELECT run, id, inside > 0 AS grown, sum(weight) AS degree
    FROM (SELECT run, unnest([src, dst]) AS id, weight FROM edge) JOIN vertex USING (run, id) GROUP BY ALL
),
rated AS (
    SELECT e.*, s.grown::INT + d.grown::INT AS grown_ends, weight / s.degree AS offer_rank,
           if(s.grown, dst, src) AS free_end, if(s.grown, src, dst) AS grown_end,
           weight / if(s.grown, d.degree, s.degree) AS share, weight / (s.degree + d.degree - weight) AS ratio
    FROM edge e LEFT JOIN sized s ON s.run = e.run AND s.id = src LEFT JOIN sized d ON d.run = e.run AND d.id = dst
),
offer(run, id, label, offer_rank) AS (
    SELECT run, free_end, grown_end, offer_rank
    FROM rated JOIN runs USING (run) WHERE grown_ends = 1 AND share > threshold
    UNION ALL SELECT run, unnest([src, dst]), least(src, dst), 0.5 FROM rated WHERE grown_ends = 2 AND ratio > 0.5
),
taken AS (SELECT run, id, first(label ORDER BY offer_rank DESC, label) AS best FROM offer GROUP BY ALL),
state AS (
    SELECT run, id, coalesce(best, id) AS label, best IS NOT NULL OR inside > 0 AS joined, inside
    FROM vertex LEFT JOIN taken USING (run, id)
)"""

_FIGURES = """
SELECT *, inside_weight / nullif(inside_weight + boundary_weight, 0) AS fitness
FROM (
    SELECT r.run, r.step, count(*) FILTER (r.kind = 'vertex') AS vertices,
           sum(if(r.kind = 'vertex', r.w, 0))::BIGINT AS inside_weight,
           sum(if(r.kind = 'edge' AND (s.w > 0) <> (d.w > 0), r.w, 0))::BIGINT AS boundary_weight,
           any_value(r.vertices_before) AS vertices_before, any_value(r.fitness_before) AS fitness_before
    FROM growth r
    LEFT JOIN (FROM growth WHERE kind = 'vertex') s ON s.run = r.run AND s.step = r.step AND s.a = r.a
    LEFT JOIN (FROM growth WHERE kind = 'vertex') d ON d.run = r.run AND d.step = r.step AND d.a = r.b
    GROUP BY r.run, r.step
)"""

SEARCH_TABLES = f"""
arcs AS (SELECT g, src AS id, dst AS nbr FROM graph UNION ALL SELECT g, dst, src FROM graph),
near AS (SELECT DISTINCT * FROM arcs),
shared AS (
    SELECT p.g, p.id, p.nbr, a.nbr AS third
    FROM near p JOIN near a ON a.g = p.g AND a.id = p.id JOIN near b ON b.g = p.g AND b.id = p.nbr AND b.nbr = a.nbr
),
centralities AS (
    SELECT g, id, degree, coalesce(t, 0) AS triangles, coalesce(t, 0) / degree * ln(degree) AS centrality
    FROM (SELECT g, id, count(*) AS degree FROM arcs GROUP BY ALL)
    LEFT JOIN (SELECT g, id, count(*) AS t FROM shared WHERE nbr < third AND id NOT IN (nbr, third) GROUP BY ALL)
    USING (g, id)
),
vertex_scores AS (
    SELECT a.g, a.id, 0.6826 * own.centrality + 0.3174 * avg(other.centrality) AS score
    FROM arcs a JOIN centralities own USING (g, id) JOIN centralities other ON other.g = a.g AND other.id = a.nbr
    GROUP BY a.g, a.id, own.centrality
),
uphill AS (
    SELECT e.g, round(d.score, 9) > round(s.score, 9) AS rises, if(rises, src, dst) AS id,
           if(rises, dst, src) AS offered,
           round(greatest(s.score, d.score), 9) AS height
    FROM graph e JOIN vertex_scores s ON s.g = e.g AND s.id = src JOIN vertex_scores d ON d.g = e.g AND d.id = dst
),
pointers AS (
    SELECT g, id, coalesce(first(offered ORDER BY height DESC, offered), id) AS next_id
    FROM vertex_scores LEFT JOIN uphill USING (g, id) GROUP BY g, id
),
walks(run, g, step, steps_left, id) AS (
    SELECT DISTINCT run, g, 0, max_steps, id FROM asked JOIN runs USING (run) JOIN pointers USING (g, id)
    UNION ALL SELECT run, g, step + 1, steps_left - 1, next_id
    FROM walks JOIN pointers USING (g, id) WHERE steps_left > 0
),
centers AS (SELECT run, g, id, count(*) AS walkers FROM walks WHERE steps_left = 0 GROUP BY ALL),
first_offers AS (
    SELECT c.run, q.nbr AS id, min(least(c.id, other.id)) AS best
    FROM centers c JOIN (SELECT DISTINCT g, id, nbr FROM shared) q USING (g, id)
    LEFT JOIN centers other ON other.run = c.run AND other.id = q.nbr GROUP BY ALL
),
initial AS (
    SELECT run, id, coalesce(best, id) AS label, best IS NOT NULL AS joined, 0::BIGINT AS inside
    FROM runs JOIN pointers USING (g) LEFT JOIN first_offers USING (run, id)
),
first_graph AS (
    WITH state AS (FROM initial),
    edge AS (SELECT run, src, dst, 1::BIGINT AS weight FROM graph JOIN runs USING (g)),
    place AS (SELECT run, id, id AS vertex FROM initial), {_CONTRACTION}
    FROM contracted
),
growth(run, kind, a, b, w, step, vertices_before, fitness_before) AS (
    SELECT first_graph.*, 0, n, 0::DOUBLE
    FROM first_graph JOIN (SELECT run, count(*) AS n FROM initial GROUP BY run) USING (run)
    UNION ALL (
        WITH going AS (FROM ({_FIGURES}) WHERE vertices < vertices_before AND fitness > fitness_before),
        current AS (FROM growth SEMI JOIN going USING (run)), {_EXPANSION},
        place AS (SELECT run, a AS id, b AS vertex FROM current WHERE kind = 'place'), {_CONTRACTION}
        SELECT contracted.*, step + 1, vertices, fitness FROM contracted JOIN going USING (run)
    )
),
trace AS ({_FIGURES}),
last_graph AS (FROM growth QUALIFY step = max(step) OVER (PARTITION BY run)),
members AS (
    SELECT i.run, i.id, c.id IS NOT NULL AS is_center
    FROM initial i LEFT JOIN centers c ON c.run = i.run AND c.id = i.id
    LEFT JOIN (FROM last_graph WHERE kind = 'vertex' AND w = 0) f ON f.run = i.run AND f.a = i.id
    WHERE c.id IS NOT NULL OR f.a IS NULL
),
assignments AS (
    SELECT p.a AS id, p.b AS community_id FROM last_graph p JOIN last_graph v ON v.run = p.run AND v.a = p.b
    WHERE p.kind = 'place' AND v.kind = 'vertex' AND v.w > 0
)"""

_STATIC_GRAPH = f"{GRAPH_TABLES}, graph AS (SELECT 0 AS g, src, dst FROM edges)"
_ALL_SEEDS = "asked AS (SELECT run, id FROM runs, start_vertices)"
_ONE_RUN = (
    "runs AS (SELECT 0 AS run, 0 AS g, 0.8::DOUBLE AS threshold, {steps} AS max_steps)"
)
_TARGETS = """
targets AS (SELECT id, label IN (SELECT label FROM known_labels JOIN seeds USING (id)) AS target FROM known_labels)"""

ONE_SEARCH_TABLES = (
    f"{_STATIC_GRAPH}, {_ONE_RUN.format(steps=1)}, {_ALL_SEEDS}, {SEARCH_TABLES}"
)

_SEARCH = f"WITH RECURSIVE {ONE_SEARCH_TABLES}"
_FIRST_EXPANSION = f"{_SEARCH}, current AS (FROM first_graph), {_EXPANSION}"
_SYMBOL_SIZE = 'coalesce(30 * score / nullif(max(score) OVER (), 0), 0) AS "symbolSize"'

TRIANGLE_CENTRALITY = (
    f"{_SEARCH} SELECT id, degree, triangles, centrality FROM centralities"
)

SMOOTH_SCORES = f"{_SEARCH} SELECT id, score FROM vertex_scores"

SCALE_SCORES = f"{_SEARCH} SELECT id, score, {_SYMBOL_SIZE} FROM vertex_scores"

ASCENT_POINTERS = f"{_SEARCH} SELECT id, next_id FROM pointers"

ASCENT_BASINS = f"""{_SEARCH},
trails(id, seen, head) AS (
    SELECT id, [id], next_id FROM pointers
    UNION ALL
    SELECT t.id, list_append(seen, head), next_id FROM trails t JOIN pointers p ON p.id = head
    WHERE NOT list_contains(seen, head)
),
closed AS (SELECT id, seen, list_position(seen, head) AS entry FROM trails WHERE list_contains(seen, head))
SELECT id, list_min(seen[entry:]) AS peak_id, (entry - 1)::INTEGER AS moves, len(seen[entry:])::INTEGER AS cycle_length
FROM closed"""

WALK_SEEDS = f"""
WITH RECURSIVE {_STATIC_GRAPH}, {_ONE_RUN.format(steps=5)}, {_ALL_SEEDS}, {SEARCH_TABLES}
SELECT step, id, count(*) AS walkers FROM walks GROUP BY ALL"""

FIND_CENTERS = f"{_SEARCH} SELECT id, walkers, next_id = id AS is_peak FROM centers JOIN pointers USING (id)"

INITIAL_COMMUNITIES = (
    f"{_SEARCH} SELECT id, joined AS in_community, label AS community_id FROM initial"
)

CONTRACT_VERTICES = f"""{_SEARCH}
SELECT a AS id, b AS collapsed, w AS inside_edges, w > 0 AS in_community FROM first_graph WHERE kind = 'vertex'"""

CONTRACT_EDGES = f"{_SEARCH} SELECT a AS src, b AS dst, w AS weight FROM first_graph WHERE kind = 'edge'"

COMMUNITY_FITNESS = f"""{_SEARCH}
SELECT coalesce(max(inside_weight), 0) AS inside_weight, coalesce(max(boundary_weight), 0) AS boundary_weight,
       max(fitness) AS fitness
FROM trace WHERE step = 0"""

ATTRACTION_OFFERS = f"""{_FIRST_EXPANSION}
SELECT free_end AS id, grown_end AS community_id, share, offer_rank FROM rated WHERE grown_ends = 1 AND share > 0.8"""

MERGE_OFFERS = f"""{_FIRST_EXPANSION}
SELECT src, dst, weight, ratio, ratio > 0.5 AS merges, if(ratio > 0.5, least(src, dst), NULL) AS offered_id
FROM rated WHERE grown_ends = 2"""

EXPAND_ONCE = f"""{_FIRST_EXPANSION}
SELECT id, label AS community_id, joined AS in_community, inside AS inside_edges FROM state"""

GROW_COMMUNITIES = f"{_SEARCH} SELECT step, vertices, inside_weight, boundary_weight, fitness FROM trace"

COMMUNITY_MEMBERS = f"{_SEARCH} SELECT id, is_center FROM members"

COMMUNITY_NODE_TABLE = f"""{_SEARCH}
SELECT id, 'node' || id AS name, id AS value, (is_center IS NOT NULL)::INTEGER AS category, {_SYMBOL_SIZE},
       category AS type
FROM vertex_scores LEFT JOIN members USING (id)"""

COMMUNITY_ASSIGNMENTS = f"{_SEARCH} SELECT id, community_id FROM assignments"

COMMUNITY_QUALITY = f"""{_SEARCH},
touching AS (
    SELECT a.community_id, count(*) AS volume, count(*) FILTER (b.community_id = a.community_id) // 2 AS inside_edges
    FROM ends JOIN assignments a USING (id) LEFT JOIN assignments b ON b.id = nbr GROUP BY ALL
),
led AS (
    SELECT community_id, count(*) AS size, first(id ORDER BY round(score, 9) DESC, id) AS leader_id
    FROM assignments JOIN vertex_scores USING (id) GROUP BY ALL
)
SELECT community_id, size, inside_edges, volume - 2 * inside_edges AS cut_edges,
       cut_edges / nullif(least(volume, (SELECT count(*) FROM ends) - volume), 0) AS conductance, leader_id
FROM led JOIN touching USING (community_id)"""

COMMUNITY_OVERVIEW_LINKS = f"""{_SEARCH}
SELECT 'node' || a.community_id AS source, 'node' || b.community_id AS target, count(*)::DOUBLE AS weight
FROM ends JOIN assignments a USING (id) JOIN assignments b ON b.id = nbr
WHERE a.community_id < b.community_id GROUP BY ALL"""

COMMUNITY_FRINGE = f"""{_SEARCH},
outsiders AS (
    SELECT community_id, e.id, count(*) AS ties, count(*) / any_value(degree) AS share
    FROM ends e JOIN degrees USING (id) JOIN assignments a ON a.id = nbr
    WHERE e.id NOT IN (SELECT id FROM assignments) GROUP BY ALL
)
SELECT community_id, row_number() OVER (PARTITION BY community_id ORDER BY share DESC, ties DESC, id)::INTEGER AS rank,
       id, ties, share
FROM outsiders QUALIFY rank <= 5"""

COMMUNITY_ACCURACY = f"""{_SEARCH}, {_TARGETS},
judged AS (SELECT target, id IN (SELECT id FROM members) AS member FROM targets)
SELECT count(*) FILTER (member AND target) AS true_pos, count(*) FILTER (member AND NOT target) AS false_pos,
       count(*) FILTER (NOT member AND target) AS false_neg, count(*) FILTER (NOT member AND NOT target) AS true_neg,
       true_pos / nullif(true_pos + false_pos, 0) AS "precision", true_pos / nullif(true_pos + false_neg, 0) AS recall,
       2 * true_pos / nullif(2 * true_pos + false_pos + false_neg, 0) AS f1
FROM judged"""

COMMUNITY_LABEL_MATCH = f"""{_SEARCH},
carried AS (
    SELECT *, count(*) OVER (PARTITION BY label) AS group_size
    FROM (SELECT DISTINCT id, label FROM vertex_labels JOIN degrees USING (id) WHERE label IS NOT NULL)
),
sizes AS (SELECT community_id, count(*) AS size FROM assignments GROUP BY ALL),
shares AS (
    SELECT community_id, label, group_size, count(*) AS overlap FROM assignments JOIN carried USING (id) GROUP BY ALL
)
SELECT community_id, size, label, coalesce(s.group_size, 0) AS group_size, coalesce(s.overlap, 0) AS overlap,
       coalesce(2 * s.overlap / (size + s.group_size), 0) AS f1
FROM sizes LEFT JOIN shares s USING (community_id)
QUALIFY row_number() OVER (PARTITION BY community_id ORDER BY f1 DESC, label) = 1"""

COMMUNITY_PARAMETER_SWEEP = f"""
WITH RECURSIVE {_STATIC_GRAPH},
runs AS (
    SELECT pct + max_steps AS run, 0 AS g, pct, pct / 100 AS threshold, max_steps
    FROM (VALUES (40), (60), (80)) t(pct), (VALUES (1), (3)) s(max_steps)
), {_ALL_SEEDS}, {SEARCH_TABLES}, {_TARGETS},
found AS (
    SELECT run, count(*) FILTER (is_center) AS centers, count(m.id) AS members,
           2 * count(*) FILTER (target) / nullif(count(target) + (SELECT count(*) FROM targets WHERE target), 0) AS f1
    FROM runs LEFT JOIN members m USING (run) LEFT JOIN targets USING (id) GROUP BY run
),
ended AS (FROM trace QUALIFY step = max(step) OVER (PARTITION BY run))
SELECT pct AS threshold_pct, max_steps, centers, coalesce(step, 0) AS rounds, fitness, members, f1
FROM runs JOIN found USING (run) LEFT JOIN ended USING (run)"""

COMMUNITIES_PER_REQUEST = f"""
WITH RECURSIVE {_STATIC_GRAPH},
runs AS (SELECT DISTINCT request_id AS run, 0 AS g, 0.8::DOUBLE AS threshold, 1 AS max_steps FROM start_vertices),
asked AS (SELECT request_id AS run, id FROM start_vertices), {SEARCH_TABLES}
SELECT run AS request_id, id, is_center FROM members"""

CONTACT_GRAPH_COMMUNITIES = f"""
WITH RECURSIVE {CONTACT_TABLES},
graph AS (SELECT 0 AS g, src, dst FROM links), {_ONE_RUN.format(steps=1)}, {_ALL_SEEDS}, {SEARCH_TABLES}
SELECT id, is_center, score FROM members JOIN vertex_scores USING (id)"""

MEMBERSHIP_BY_SNAPSHOT = f"""
WITH RECURSIVE {CONTACT_TABLES},
graph AS (SELECT snapshot AS g, src, dst FROM counts),
runs AS (SELECT DISTINCT g AS run, g, 0.8::DOUBLE AS threshold, 1 AS max_steps FROM graph),
{_ALL_SEEDS}, {SEARCH_TABLES}
SELECT coalesce(now.run, older.run - 1) AS snapshot, coalesce(now.id, older.id) AS id,
       CASE WHEN older.id IS NULL THEN 'joined' WHEN now.id IS NULL THEN 'left' ELSE 'stayed' END AS status
FROM members now FULL JOIN members older ON older.run = now.run + 1 AND older.id = now.id
WHERE snapshot >= 0"""
