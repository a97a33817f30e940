"""DuckDB SQL equivalents of the final results of the queries in :mod:`kithgraph.queries.streams`."""

from kithgraph.queries.jobs_sql import CHANGE_TABLES
from kithgraph.queries.links_sql import SCORE_TABLES
from kithgraph.queries.temporal_sql import CONTACT_TABLES

STREAM_CONTACT_INGEST = f"WITH {CONTACT_TABLES} SELECT DISTINCT src, dst, ts, day FROM checked WHERE ts IS NOT NULL"

STREAM_DAILY_PAIR_COUNTS = f"WITH {CONTACT_TABLES} SELECT day, src, dst, count(*) AS contacts FROM valid GROUP BY ALL"

STREAM_TEMPORAL_GRAPH = f"""
WITH {CONTACT_TABLES},
weekly AS (
    SELECT src, dst, date_trunc('week', day)::DATE AS monday, count(*) AS n FROM valid GROUP BY ALL
),
terms AS (
    SELECT a.src, a.dst, (a.n - coalesce(b.n, 0)) * pow(0.8, (max(a.monday) OVER () - a.monday) // 7) AS term
    FROM weekly a LEFT JOIN weekly b ON b.src = a.src AND b.dst = a.dst AND b.monday = a.monday - 7
)
SELECT src, dst, sum(term) AS weight FROM terms GROUP BY ALL HAVING sum(term) > 1e-12 * sum(abs(term))"""

STREAM_NEW_LINKS = f"""
WITH {CONTACT_TABLES}
SELECT src, dst, min(ts) AS first_ts, max(ts) AS last_ts, first(sender ORDER BY ts, sender) AS opened_by
FROM valid WHERE src <> dst GROUP BY ALL"""

STREAM_CONTACT_BURSTS = f"""
WITH {CONTACT_TABLES},
gaps AS (SELECT *, ts - lag(ts) OVER (PARTITION BY src, dst ORDER BY ts) AS gap FROM valid),
numbered AS (SELECT *, count(*) FILTER (gap > 1800) OVER (PARTITION BY src, dst ORDER BY ts) AS burst FROM gaps)
SELECT src, dst, min(ts) AS first_ts, max(ts) AS last_ts, count(*) AS contacts FROM numbered GROUP BY src, dst, burst"""

STREAM_TRIANGLE_CLOSURES = f"""
WITH {CONTACT_TABLES},
joined AS (SELECT src, dst, min(ts) AS ts FROM valid WHERE src <> dst GROUP BY ALL),
closed AS (
    SELECT a.src AS id_a, a.dst AS id_b, b.dst AS id_c, list_sort([a.ts, b.ts, c.ts]) AS times
    FROM joined a JOIN joined b ON b.src = a.dst JOIN joined c ON c.src = a.src AND c.dst = b.dst
)
SELECT id_a, id_b, id_c, times[3] AS closed_ts, times[3] - times[2] AS open_seconds FROM closed"""

STREAM_DEGREES = f"""
WITH {CHANGE_TABLES}
SELECT id, count(*) FILTER (present) AS degree
FROM (SELECT unnest([src, dst]) AS id, present FROM outcomes) GROUP BY id"""

STREAM_PREDICTION_HITS = f"""
WITH {SCORE_TABLES},
seen AS (SELECT unnest([src, dst]) AS id, unnest([dst, src]) AS other_id FROM heldout_links)
SELECT id, other_id, rank, count(*) AS sightings FROM recommended JOIN seen USING (id, other_id) GROUP BY ALL"""
