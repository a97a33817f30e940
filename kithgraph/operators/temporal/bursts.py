"""Sessionize each pair's contacts into bursts, in which no gap exceeds a given number of seconds."""

from pyspark.sql import DataFrame

from kithgraph.functions.pairs import ORDERED_PAIR, PAIR_COLUMNS
from kithgraph.runtime.frames import aggregate
from kithgraph.settings import require_count

DEFAULT_GAP_SECONDS = 1800


def aggregate_burst_fragments(
    contacts: DataFrame, gap_seconds: int = DEFAULT_GAP_SECONDS
) -> DataFrame:
    """Aggregate contacts to ``(src, dst, first_ts, last_ts, contacts)`` per pair and time bucket of ``gap_seconds``.

    A pair's contacts in one bucket always belong to the same burst. Pre-aggregating bounds the number of rows per
    pair and day, regardless of contact volume.
    """
    require_count("gap", gap_seconds)
    bucketed_df = contacts.selectExpr(
        *ORDERED_PAIR, "ts", f"floor(ts / {gap_seconds}) AS slot"
    )
    return aggregate(
        bucketed_df,
        [*PAIR_COLUMNS, "slot"],
        first_ts="min(ts)",
        last_ts="max(ts)",
        contacts="count(1)",
    ).drop("slot")


def with_burst_end(
    fragments: DataFrame, gap_seconds: int = DEFAULT_GAP_SECONDS
) -> DataFrame:
    """Add ``burst_end``, the last timestamp of the burst that each fragment belongs to. Fragments may overlap."""
    window_spec = "PARTITION BY src, dst ORDER BY last_ts DESC"
    next_start_expr = f"min(first_ts) OVER ({window_spec} ROWS BETWEEN UNBOUNDED PRECEDING AND 1 PRECEDING)"
    boundaries_df = fragments.selectExpr(
        "*",
        f"if({next_start_expr} - last_ts <= {gap_seconds}, NULL, last_ts) AS closes",
    )
    return boundaries_df.selectExpr(
        *fragments.columns, f"min(closes) OVER ({window_spec}) AS burst_end"
    )
