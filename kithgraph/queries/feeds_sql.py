"""Reference implementations of :mod:`kithgraph.queries.feeds` in DuckDB SQL."""

from kithgraph.queries.graph_sql import VERTICES
from kithgraph.queries.temporal_sql import EPOCH_SECONDS

_FIELDS = """[regexp_replace(regexp_replace(f, '^"', ''), '"$', '') FOR f IN string_split({line}, ',')]"""
_IDS = "[CASE WHEN regexp_full_match(x, '[+-]?[0-9]+') THEN try_cast(x AS BIGINT) END FOR x IN {fields}]"

LINE_TABLES = f"""
split AS (
    SELECT *, {_FIELDS.format(line="if(feed = 'starts', rtrim(line, ','), line)")} AS fields
    FROM csv_lines WHERE line <> ''
),
typed AS (SELECT *, {_IDS.format(fields="fields")} AS ids, {EPOCH_SECONDS.format(text="fields[3]")} AS ts FROM split),
judged AS (
    SELECT *, CASE
        WHEN feed NOT IN ('edges', 'contacts', 'labels', 'heldout', 'starts') THEN 'unknown_feed'
        WHEN len(fields) < CASE feed WHEN 'contacts' THEN 3 WHEN 'starts' THEN 1 ELSE 2 END THEN 'too_few_fields'
        WHEN feed = 'heldout' THEN if(fields[1] = '' OR fields[2] = '', 'bad_id', NULL)
        WHEN feed = 'starts' THEN if(list_count(ids) < len(ids), 'bad_id', NULL)
        WHEN ids[1] IS NULL OR (feed <> 'labels' AND ids[2] IS NULL) THEN 'bad_id'
        WHEN feed = 'labels' AND try_cast(ids[2] AS INTEGER) IS NULL THEN 'bad_label'
        WHEN feed = 'contacts' AND ts IS NULL THEN 'bad_time'
    END AS reason
    FROM typed
),
good AS (FROM judged WHERE reason IS NULL)"""

READ_EDGES = f"""
WITH {LINE_TABLES}
SELECT line_id, ids[1] AS src, ids[2] AS dst, 1::BIGINT AS weight FROM good WHERE feed = 'edges'"""

READ_TEMPORAL_EDGES = f"""
WITH {LINE_TABLES}
SELECT line_id, least(ids[1], ids[2]) AS src, greatest(ids[1], ids[2]) AS dst, ts FROM good WHERE feed = 'contacts'"""

READ_NODE_LABELS = f"""
WITH {LINE_TABLES}
SELECT line_id, ids[1] AS id, 'node' || fields[1] AS name, ids[1] AS value, ids[2]::INTEGER AS category,
       10::DOUBLE AS "symbolSize", ids[2]::INTEGER AS type
FROM good WHERE feed = 'labels'"""

READ_TEST_LINKS = f"""
WITH {LINE_TABLES}
SELECT line_id, 'node' || fields[1] AS source, 'node' || fields[2] AS target, 1::DOUBLE AS weight
FROM good WHERE feed = 'heldout'"""

READ_SEED_LISTS = f"""
WITH {LINE_TABLES}
SELECT DISTINCT line_id, id, id IN ({VERTICES}) AS known
FROM (SELECT line_id, unnest(ids) AS id FROM good WHERE feed = 'starts')"""

QUARANTINE_BAD_LINES = f"""
WITH {LINE_TABLES}
SELECT line_id, feed, file_name, line, reason FROM judged WHERE reason IS NOT NULL"""
