"""DuckDB SQL equivalents of the queries in :mod:`kithgraph.queries.jobs`."""

from kithgraph.queries.community_sql import COMMUNITY_MEMBERS, COMMUNITY_NODE_TABLE
from kithgraph.queries.graph_sql import LINK_TABLE
from kithgraph.queries.links_sql import LINK_NODE_TABLE, SCORE_TABLES, SCORING_TABLES
from kithgraph.queries.temporal_sql import CONTACT_TABLES

CHANGE_TABLES = """
old_pairs AS (
    SELECT DISTINCT least(src, dst) AS src, greatest(src, dst) AS dst FROM graph_edges
    WHERE src IS NOT NULL AND dst IS NOT NULL
),
winners AS (
    FROM (SELECT least(src, dst) AS src, greatest(src, dst) AS dst, change_id, change_kind, changed_at FROM edge_changes
          WHERE src IS NOT NULL AND dst IS NOT NULL AND changed_at IS NOT NULL AND change_kind IN ('add', 'remove'))
    QUALIFY row_number() OVER (PARTITION BY src, dst ORDER BY changed_at DESC, change_id DESC) = 1
),
outcomes AS (
    SELECT src, dst, change_id, change_kind IS DISTINCT FROM 'remove' AS present
    FROM old_pairs FULL JOIN winners USING (src, dst)
),
new_pairs AS (SELECT src, dst, change_id FROM outcomes WHERE present)"""

_TRIANGLES_BY_VERTEX = """
SELECT id, count(*) AS n
FROM (SELECT unnest([a.src, a.dst, b.dst]) AS id
      FROM {pairs} a JOIN {pairs} b ON b.src = a.dst JOIN {pairs} c ON c.src = a.src AND c.dst = b.dst
      WHERE a.src < a.dst AND b.src < b.dst)
GROUP BY id"""

_NODE_FIGURES = 'count(*), count(DISTINCT name), coalesce(sum("symbolSize"), 0)'
_LINK_FIGURES = "count(*), coalesce(list_unique(list(source) || list(target)), 0)::BIGINT, coalesce(sum(weight), 0)"

DETECT_LOCAL_COMMUNITIES = COMMUNITY_NODE_TABLE

RESUME_COMMUNITY_DETECTION = COMMUNITY_MEMBERS

PREDICT_LINKS = f"""
WITH {SCORE_TABLES} SELECT 'node' || src AS source, 'node' || dst AS target, score AS weight FROM scores"""

PUBLISH_RESULT_TABLES = f"""
WITH figures(names, row_count, vertex_count, total) AS (
    SELECT ['lcd_node'], {_NODE_FIGURES} FROM ({COMMUNITY_NODE_TABLE})
    UNION ALL SELECT ['lcd_link', 'lcd_link_test'], {_LINK_FIGURES} FROM ({LINK_TABLE})
    UNION ALL SELECT ['lcd_node_test'], {_NODE_FIGURES}
              FROM (SELECT id AS name, 10 AS "symbolSize" FROM vertex_labels WHERE id IS NOT NULL AND label IS NOT NULL)
    UNION ALL SELECT ['tlp_link'], {_LINK_FIGURES} FROM ({PREDICT_LINKS})
    UNION ALL SELECT ['tlp_node', 'tlp_node_test'], {_NODE_FIGURES} FROM ({LINK_NODE_TABLE})
    UNION ALL SELECT ['tlp_link_test'], {_LINK_FIGURES}
              FROM (SELECT src AS source, dst AS target, 1 AS weight FROM heldout_links
                    WHERE src IS NOT NULL AND dst IS NOT NULL)
)
SELECT unnest(names) AS table_name, row_count, vertex_count, total FROM figures"""

ROLL_BACK_RESULT_TABLES = f"""
WITH {CONTACT_TABLES},
runs(run, decay) AS (VALUES ('trial', 0.5::DOUBLE), ('restored', 0.8::DOUBLE)),
logs AS (SELECT run, decay, 5 AS windows, src, dst, ts FROM valid, runs), {SCORING_TABLES},
drawn AS (
    SELECT run, 'tlp_link' AS table_name, src AS source, dst AS target, score AS weight FROM scores
    UNION ALL SELECT run, 'tlp_link_test', src, dst, 1 FROM heldout_links, runs
              WHERE src IS NOT NULL AND dst IS NOT NULL
),
link_figures(run, table_name, n, ends, total) AS (SELECT run, table_name, {_LINK_FIGURES} FROM drawn GROUP BY 1, 2),
figures AS (
    FROM link_figures
    UNION ALL SELECT run, unnest(['tlp_node', 'tlp_node_test']), ends, ends, 10 * ends FROM link_figures
              WHERE table_name = 'tlp_link'
)
SELECT run AS version, table_name, coalesce(n, 0) AS row_count, coalesce(ends, 0) AS vertex_count,
       coalesce(total, 0) AS total
FROM (SELECT run, unnest(['tlp_link', 'tlp_link_test', 'tlp_node', 'tlp_node_test']) AS table_name FROM runs)
LEFT JOIN figures USING (run, table_name)"""

REFRESH_LINK_PREDICTIONS = f"""
WITH {CONTACT_TABLES},
logs AS (
    SELECT run, 0.8::DOUBLE AS decay, 5 AS windows, least(src, dst) AS src, greatest(src, dst) AS dst, ts
    FROM checked, (VALUES ('old'), ('new')) runs(run)
    WHERE ts IS NOT NULL AND (run = 'new' OR delivered_on < (SELECT max(delivered_on) FROM contacts))
), {SCORING_TABLES}
SELECT src, dst, max(score) FILTER (run = 'old') AS old_score, max(score) FILTER (run = 'new') AS new_score,
       CASE WHEN old_score IS NULL THEN 'insert' WHEN new_score IS NULL THEN 'delete' ELSE 'update' END AS change
FROM scores GROUP BY src, dst"""

MERGE_EDGE_CHANGES = f"WITH {CHANGE_TABLES} SELECT src, dst, change_id FROM new_pairs"

REFRESH_TRIANGLE_COUNTS = f"""
WITH {CHANGE_TABLES}
SELECT id, coalesce(old.n, 0) AS old_triangles, coalesce(new.n, 0) AS new_triangles
FROM ({_TRIANGLES_BY_VERTEX.format(pairs="old_pairs")}) old
FULL JOIN ({_TRIANGLES_BY_VERTEX.format(pairs="new_pairs")}) new USING (id)
WHERE old_triangles <> new_triangles"""
