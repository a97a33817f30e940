"""DuckDB SQL equivalents of the queries in :mod:`kithgraph.queries.temporal`."""

EPOCH_SECONDS = """
CASE WHEN strftime(try_strptime({text}, '%Y-%m-%d %H:%M:%S'), '%Y-%m-%d %H:%M:%S') = {text}
     THEN epoch(try_strptime({text}, '%Y-%m-%d %H:%M:%S'))::BIGINT END"""

CONTACT_TABLES = f"""
checked AS (
    SELECT *, CASE WHEN src IS NOT NULL AND dst IS NOT NULL THEN {EPOCH_SECONDS.format(text="contact_time")} END AS ts,
           make_timestamp(ts * 1000000)::DATE AS day
    FROM contacts
),
valid AS (
    SELECT least(src, dst) AS src, greatest(src, dst) AS dst, src AS sender, ts, day FROM checked WHERE ts IS NOT NULL
),
span AS (
    SELECT min(ts) AS earliest, max(ts) AS latest, (latest - earliest) // 5 AS width FROM valid HAVING count(*) > 0
),
assigned AS (SELECT src, dst, ts, (latest - ts) // width AS snapshot FROM valid, span),
counts AS (SELECT src, dst, snapshot, count(*) AS contacts FROM assigned GROUP BY ALL),
deltas AS (
    SELECT a.*, a.contacts - coalesce(b.contacts, 0) AS diff
    FROM counts a LEFT JOIN counts b ON b.src = a.src AND b.dst = a.dst AND b.snapshot = a.snapshot + 1
),
weights AS (
    SELECT src, dst, sum(diff * pow(0.8, snapshot)) AS weight,
           1e-12 * sum(abs(diff) * pow(0.8, snapshot)) AS noise, weight > noise AS is_link
    FROM deltas GROUP BY src, dst
),
links AS (SELECT src, dst, weight FROM weights WHERE is_link)"""

CONTACT_DELIVERY_REPORT = f"""
WITH {CONTACT_TABLES},
numbered AS (
    SELECT *, row_number() OVER (PARTITION BY src, dst, contact_time ORDER BY delivered_on) AS arrival FROM checked
)
SELECT delivered_on, count(*) AS total_rows, count(*) - count(ts) AS invalid_rows,
       count(ts) FILTER (arrival > 1) AS repeated_rows, count(*) FILTER (delivered_on > day) AS late_rows,
       max(delivered_on - day)::INTEGER AS max_delay_days
FROM numbered GROUP BY delivered_on"""

TIME_SPAN = f"WITH {CONTACT_TABLES} SELECT earliest, latest, width FROM span"

ASSIGN_SNAPSHOTS = f"WITH {CONTACT_TABLES} SELECT src, dst, ts, snapshot FROM assigned"

SNAPSHOT_COUNTS = (
    f"WITH {CONTACT_TABLES} SELECT src, dst, snapshot, contacts FROM counts"
)

SNAPSHOT_CALENDAR = f"""
WITH {CONTACT_TABLES},
active AS (
    SELECT snapshot, count(DISTINCT id) AS vertices
    FROM (SELECT snapshot, unnest([src, dst]) AS id FROM counts) GROUP BY ALL
),
volume AS (SELECT snapshot, sum(contacts)::BIGINT AS contacts, count(*) AS pairs FROM counts GROUP BY ALL)
SELECT snapshot, width, latest - (snapshot + 1) * width + 1 AS from_ts, latest - snapshot * width AS until_ts,
       contacts, pairs, vertices
FROM volume JOIN active USING (snapshot), span"""

SNAPSHOT_DELTAS = (
    f"WITH {CONTACT_TABLES} SELECT src, dst, snapshot, contacts, diff FROM deltas"
)

DECAYED_WEIGHTS = f"""
WITH {CONTACT_TABLES} SELECT src, dst, if(abs(weight) > noise, weight, 0) AS weight, is_link FROM weights"""

TEMPORAL_GRAPH = f"WITH {CONTACT_TABLES} SELECT src, dst, weight FROM links"

WEIGHTED_DEGREES = f"""
WITH {CONTACT_TABLES}
SELECT id, count(*) AS degree, sum(weight) AS weighted_degree
FROM (SELECT unnest([src, dst]) AS id, weight FROM links) GROUP BY id"""

LINK_TURNOVER = f"""
WITH {CONTACT_TABLES},
calendar AS (SELECT unnest(range(0, max(snapshot) + 1)) AS s FROM counts),
lives AS (SELECT list(snapshot) AS seen FROM counts GROUP BY src, dst),
standing AS (SELECT s, s IN seen AS now, s + 1 IN seen AS just_before, list_max(seen) > s AS ever FROM calendar, lives)
SELECT s AS snapshot, count(*) FILTER (now) AS active, count(*) FILTER (now AND just_before) AS kept,
       count(*) FILTER (now AND NOT ever) AS first_seen, count(*) FILTER (now AND ever AND NOT just_before) AS returned,
       count(*) FILTER (just_before AND NOT now) AS lapsed
FROM standing GROUP BY s"""
