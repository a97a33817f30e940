"""DuckDB SQL equivalents of the queries in :mod:`kithgraph.queries.links`.

``SCORING_TABLES`` scores one contact log per ``run``. It requires a ``logs(run, decay, windows, src, dst, ts)`` CTE.
"""

from kithgraph.queries.community_sql import COMMUNITY_ASSIGNMENTS
from kithgraph.queries.temporal_sql import CONTACT_TABLES

SCORING_TABLES = """
run_spans AS (SELECT run, max(ts) AS latest, (max(ts) - min(ts)) // windows AS width FROM logs GROUP BY run, windows),
run_counts AS (
    SELECT run, decay, src, dst, (latest - ts) // width AS s, count(*) AS n
    FROM logs JOIN run_spans USING (run) WHERE width > 0 GROUP BY ALL
),
run_links AS (
    SELECT run, src, dst, sum(term) AS weight
    FROM (SELECT a.*, (a.n - coalesce(b.n, 0)) * pow(a.decay, a.s) AS term
          FROM run_counts a
          LEFT JOIN run_counts b ON b.run = a.run AND b.src = a.src AND b.dst = a.dst AND b.s = a.s + 1)
    GROUP BY ALL HAVING sum(term) > 1e-12 * sum(abs(term))
),
legs AS (
    SELECT run, src AS id, dst AS nbr, weight FROM run_links WHERE src <> dst
    UNION ALL SELECT run, dst, src, weight FROM run_links WHERE src <> dst
),
paths AS (
    SELECT a.run, a.id AS src, b.nbr AS dst, a.nbr AS via, a.weight * b.weight AS weight
    FROM legs a JOIN legs b ON b.run = a.run AND b.id = a.nbr AND b.nbr <> a.id
),
loops AS (SELECT run, src, weight AS loop FROM run_links WHERE src = dst),
terms AS (
    SELECT run, src, dst, via, 'path' AS kind, weight FROM paths WHERE src < dst
    UNION ALL SELECT run, src, dst, src, 'loop', 2 * loop * weight
              FROM run_links JOIN loops USING (run, src) WHERE src < dst
    UNION ALL SELECT run, src, dst, dst, 'direct', weight
              FROM run_links ANTI JOIN loops USING (run, src) ANTI JOIN paths USING (run, src)
),
scores AS (SELECT run, src, dst, sum(weight) AS score, round(score, 6) AS level FROM terms GROUP BY run, src, dst)"""

_PAIR_SETS = """
met AS (SELECT DISTINCT src, dst FROM valid WHERE src <> dst),
held AS (SELECT DISTINCT least(src, dst) AS src, greatest(src, dst) AS dst FROM heldout_links WHERE src <> dst),
new_held AS (FROM held ANTI JOIN met USING (src, dst))"""

SCORE_TABLES = f"""{CONTACT_TABLES},
logs AS (SELECT 0 AS run, 0.8::DOUBLE AS decay, 5 AS windows, src, dst, ts FROM valid), {SCORING_TABLES}, {_PAIR_SETS},
new_scores AS (FROM scores ANTI JOIN met USING (src, dst)),
recommended AS (
    SELECT id, row_number() OVER (PARTITION BY id ORDER BY level DESC, other_id)::INTEGER AS rank, other_id, score
    FROM (SELECT unnest([src, dst]) AS id, unnest([dst, src]) AS other_id, score, level FROM new_scores)
    QUALIFY rank <= 10
)"""

LINK_SCORES = f"WITH {SCORE_TABLES} SELECT src, dst, score FROM scores"

TWO_HOP_PATHS = f"WITH {SCORE_TABLES} SELECT src, dst, via, kind, weight FROM terms"

LINK_NODE_TABLE = f"""
WITH {SCORE_TABLES}
SELECT DISTINCT id, 'node' || id AS name, id AS value, 0 AS category, 10::DOUBLE AS "symbolSize", 0 AS type
FROM (SELECT unnest([src, dst]) AS id FROM scores)"""

LINK_BASELINE_SCORES = f"""
WITH {SCORE_TABLES},
sizes AS (SELECT id, count(*) AS d FROM legs GROUP BY id),
shared AS (
    SELECT src, dst, count(*) AS common, sum(1 / ln(d)) AS adamic_adar, sum(1 / d) AS resource_allocation
    FROM paths JOIN sizes ON id = via WHERE src < dst GROUP BY ALL
)
SELECT src, dst, weight IS NOT NULL AS linked, common, common / (a.d + b.d - common) AS jaccard, adamic_adar,
       resource_allocation, a.d * b.d AS degree_product
FROM shared LEFT JOIN links USING (src, dst) JOIN sizes a ON a.id = src JOIN sizes b ON b.id = dst"""

THREE_HOP_SCORES = f"""
WITH {SCORE_TABLES},
two AS (SELECT src, dst, count(*) AS n, sum(weight) AS total FROM paths GROUP BY ALL),
three AS (
    SELECT h.src, h.dst, count(*) AS n, sum(a.weight * p.weight) AS total
    FROM held h JOIN legs a ON a.id = h.src JOIN paths p ON p.src = a.nbr AND p.dst = h.dst AND p.via <> h.src
    GROUP BY ALL
)
SELECT src, dst, coalesce(two.n, 0) AS two_hop_count, coalesce(two.total, 0) AS two_hop_score,
       coalesce(three.n, 0) AS three_hop_count, coalesce(three.total, 0) AS three_hop_score
FROM held LEFT JOIN two USING (src, dst) LEFT JOIN three USING (src, dst)"""

TOP_NEW_LINKS = f"WITH {SCORE_TABLES} SELECT id, rank, other_id, score FROM recommended"

CLOSURE_RATES = f"""
WITH {CONTACT_TABLES},
old AS (
    SELECT DISTINCT unnest([src, dst]) AS id, unnest([dst, src]) AS nbr FROM counts WHERE snapshot >= 1 AND src <> dst
),
open AS (
    SELECT a.id AS src, b.id AS dst, count(*) AS common
    FROM old a JOIN old b ON a.nbr = b.nbr AND a.id < b.id GROUP BY ALL
)
SELECT common, count(*) AS open_pairs, count(snapshot) AS closed_pairs, closed_pairs / open_pairs AS rate
FROM open ANTI JOIN old ON id = src AND nbr = dst LEFT JOIN (FROM counts WHERE snapshot = 0) USING (src, dst)
GROUP BY common"""

LINK_PRECISION_RECALL = f"""
WITH {SCORE_TABLES},
scopes(scope, wanted) AS (SELECT 'all', count(*) FROM held UNION ALL SELECT 'new', count(*) FROM new_held),
ranked AS (
    SELECT scope, row_number() OVER (PARTITION BY scope ORDER BY level DESC, src, dst) AS place,
           h.src IS NOT NULL AS hit
    FROM (SELECT 'all' AS scope, * FROM scores UNION ALL SELECT 'new', * FROM new_scores)
    LEFT JOIN held h USING (src, dst)
)
SELECT scope, k, count(*) FILTER (place <= k) AS predicted, count(*) FILTER (place <= k AND hit) AS hits,
       hits / nullif(predicted, 0) AS "precision", hits / nullif(wanted, 0) AS recall
FROM scopes LEFT JOIN ranked USING (scope), (VALUES (100), (1000), (10000), (100000)) cutoffs(k)
GROUP BY scope, k, wanted"""

LINK_AUC = f"""
WITH {SCORE_TABLES},
ids AS (SELECT DISTINCT unnest([src, dst]) AS id FROM links),
notable AS (
    SELECT coalesce(level, 0) AS level, h.src IS NOT NULL AS positive, m.src IS NOT NULL AS known
    FROM scores FULL JOIN held h USING (src, dst) FULL JOIN met m USING (src, dst)
    WHERE src IN (FROM ids) AND dst IN (FROM ids)
),
counted AS (
    SELECT *, 1 AS n FROM notable
    UNION ALL SELECT 0, false, false, count(*) * (count(*) - 1) // 2 - (SELECT count(*) FROM notable) FROM ids
),
levels AS (
    SELECT scope, sum(if(positive, n, 0)) AS pos, sum(if(positive, 0, n)) AS neg,
           sum(neg) OVER (PARTITION BY scope ORDER BY level) - neg / 2 AS beaten
    FROM counted, (VALUES ('all'), ('new')) scopes(scope) WHERE scope = 'all' OR NOT known GROUP BY scope, level
)
SELECT scope, sum(pos)::BIGINT AS positives, sum(neg)::BIGINT AS negatives,
       sum(pos * beaten) / nullif(sum(pos) * sum(neg), 0) AS auc
FROM levels GROUP BY scope"""

LINK_RANKING_QUALITY = f"""
WITH {SCORE_TABLES},
cutoffs(k) AS (VALUES (1), (3), (10)),
wanted AS (SELECT unnest([src, dst]) AS id, unnest([dst, src]) AS other_id FROM new_held),
judged AS (
    SELECT k, id, count(*) FILTER (rank <= k) / count(*) AS recall,
           coalesce(1 / min(rank) FILTER (rank <= k), 0) AS reciprocal
    FROM wanted LEFT JOIN recommended USING (id, other_id), cutoffs GROUP BY k, id
)
SELECT k, count(id) AS vertices, avg((recall > 0)::INT) AS hit_rate, avg(recall) AS mean_recall, avg(reciprocal) AS mrr
FROM cutoffs LEFT JOIN judged USING (k) GROUP BY k"""

LINK_PARAMETER_SWEEP = f"""
WITH {CONTACT_TABLES}, {_PAIR_SETS},
grid AS (
    SELECT decay_pct + windows AS run, * FROM (VALUES (40), (60), (80)) d(decay_pct), (VALUES (3), (5), (10)) w(windows)
),
logs AS (SELECT run, decay_pct / 100 AS decay, windows, src, dst, ts FROM valid, grid), {SCORING_TABLES},
taken AS (
    FROM scores ANTI JOIN met USING (src, dst)
    QUALIFY row_number() OVER (PARTITION BY run ORDER BY level DESC, src, dst) <= (SELECT count(*) FROM new_held)
),
figures AS (
    SELECT *, (SELECT count(*) FROM run_links WHERE run = grid.run) AS links,
           (SELECT count(*) FROM scores WHERE run = grid.run) AS scored_pairs,
           (SELECT count(*) FROM taken JOIN held USING (src, dst) WHERE run = grid.run) AS hits,
           (SELECT count(*) FROM taken WHERE run = grid.run) AS tried
    FROM grid
)
SELECT decay_pct, windows, links, scored_pairs, hits, hits / nullif(tried, 0) AS "precision" FROM figures"""

LINK_BACKTEST = f"""
WITH {CONTACT_TABLES},
cutoffs(cutoff) AS (VALUES (1), (2), (3)),
logs AS (
    SELECT cutoff AS run, 0.8::DOUBLE AS decay, 5 AS windows, src, dst, ts
    FROM assigned JOIN cutoffs ON snapshot >= cutoff
), {SCORING_TABLES},
formed AS (
    FROM (SELECT snapshot + 1 AS run, src, dst FROM counts WHERE src <> dst) ANTI JOIN logs USING (run, src, dst)
),
ranked AS (
    SELECT *, row_number() OVER (PARTITION BY run ORDER BY level DESC, src, dst) AS place
    FROM scores ANTI JOIN logs USING (run, src, dst)
),
sizes AS (
    SELECT cutoff, (SELECT count(*) FROM logs WHERE run = cutoff) AS history_contacts,
           (SELECT count(*) FROM formed WHERE run = cutoff) AS new_links,
           (SELECT count(*) FROM ranked WHERE run = cutoff) AS candidates
    FROM cutoffs
),
figures AS (
    SELECT *, (SELECT count(*) FROM ranked JOIN formed USING (run, src, dst)
               WHERE run = cutoff AND place <= new_links) AS hits
    FROM sizes
)
SELECT *, hits / nullif(new_links, 0) AS recall FROM figures"""

COMMUNITY_LINK_FORECAST = f"""
WITH placed AS ({COMMUNITY_ASSIGNMENTS}), {SCORE_TABLES}
SELECT least(a.community_id, b.community_id) AS community_a, greatest(a.community_id, b.community_id) AS community_b,
       count(*) AS pairs, sum(score) AS total_score, max(score) AS best_score
FROM new_scores JOIN placed a ON a.id = src JOIN placed b ON b.id = dst GROUP BY ALL"""
