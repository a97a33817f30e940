"""Activity metrics for a contact log over time."""

from pyspark.sql import DataFrame

from kithgraph.functions.pairs import PAIR_COLUMNS
from kithgraph.functions.times import utc_date_sql
from kithgraph.operators.temporal.snapshots import Timeline
from kithgraph.runtime.frames import aggregate, explode_structs_sql, union_by_name
from kithgraph.settings import require_count


def snapshot_calendar(counts: DataFrame, timeline: Timeline) -> DataFrame:
    """Return ``(snapshot, width, from_ts, until_ts, contacts, pairs, vertices)`` for each snapshot with contacts."""
    endpoints_expr = explode_structs_sql(
        [
            {"id": "src", "contacts": "contacts"},
            {"id": "dst", "contacts": "bigint(NULL)"},
        ]
    )
    active_vertices = aggregate(
        counts.selectExpr("snapshot", endpoints_expr),
        ["snapshot", "id"],
        contacts="sum(contacts)",
        pairs="count(contacts)",
    )
    totals = aggregate(
        active_vertices,
        ["snapshot"],
        contacts="sum(contacts)",
        pairs="sum(pairs)",
        vertices="count(1)",
    )
    until_expr = timeline.last_second("snapshot")
    bound_exprs = (
        f"{timeline.width}L AS width",
        f"{until_expr} - {timeline.width - 1} AS from_ts",
        f"{until_expr} AS until_ts",
    )
    return totals.selectExpr("snapshot", *bound_exprs, "contacts", "pairs", "vertices")


def compute_link_turnover(counts: DataFrame, timeline: Timeline) -> DataFrame:
    """Return ``(snapshot, active, kept, first_seen, returned, lapsed)`` for every snapshot, including empty ones.

    An active pair counts as ``kept`` if it was active in the preceding snapshot, ``first_seen`` if it was never active
    before, and ``returned`` otherwise. ``lapsed`` counts pairs active in the preceding snapshot but not in this one.
    """
    last_active_expr = (
        "lead(snapshot) OVER (PARTITION BY src, dst ORDER BY snapshot) AS last_active"
    )
    pair_counts = aggregate(
        counts.selectExpr("snapshot", last_active_expr),
        ["snapshot"],
        active="count(1)",
        kept="count_if(last_active = snapshot + 1)",
        first_seen="count_if(last_active IS NULL)",
    )
    current_row = {
        "snapshot": "snapshot",
        "active": "active",
        "kept": "kept",
        "first_seen": "first_seen",
        "before": "0L",
    }
    carryover_row = {
        "snapshot": "snapshot - 1",
        "active": "0L",
        "kept": "0L",
        "first_seen": "0L",
        "before": "active",
    }
    all_snapshots = counts.sparkSession.range(
        0, timeline.oldest_snapshot + 1, 1, 1
    ).toDF("snapshot")
    combined_df = union_by_name(
        pair_counts.selectExpr(
            explode_structs_sql([current_row, carryover_row])
        ).filter("snapshot >= 0"),
        all_snapshots,
    ).fillna(0)
    return aggregate(
        combined_df,
        ["snapshot"],
        active="sum(active)",
        kept="sum(kept)",
        first_seen="sum(first_seen)",
        returned="sum(active - kept - first_seen)",
        lapsed="sum(before - kept)",
    )


def approx_active_vertices(
    contacts: DataFrame, days: int = 30, precision: int = 14
) -> DataFrame:
    """Return ``(day, contacts, vertices, pairs)`` over a rolling window of ``days`` for each UTC date with a contact.

    ``contacts`` is exact. The distinct counts come from daily HyperLogLog sketches, merged into each trailing window
    that contains the day, so the log is scanned once. The default precision has a relative standard error of 0.8%.
    """
    require_count("days", days)
    daily_sketches = aggregate(
        contacts.selectExpr(f"{utc_date_sql('ts')} AS day", *PAIR_COLUMNS),
        ["day"],
        contacts="count(1)",
        vertices=f"hll_union(hll_sketch_agg(src, {precision}), hll_sketch_agg(dst, {precision}))",
        pairs=f"hll_sketch_agg(xxhash64(least(src, dst), greatest(src, dst)), {precision})",
    )
    exploded_df = daily_sketches.selectExpr(
        "*", f"explode(sequence(0, {days - 1})) AS age"
    )
    rolling_counts = aggregate(
        exploded_df.selectExpr("date_add(day, age) AS day", "* EXCEPT (day)"),
        ["day"],
        contacts="sum(contacts)",
        vertices="hll_sketch_estimate(hll_union_agg(vertices))",
        pairs="hll_sketch_estimate(hll_union_agg(pairs))",
        newest="min(age)",
    )
    return rolling_counts.filter("newest = 0").drop("newest")
