"""Validation of raw contacts ``(src, dst, contact_time, delivered_on)``.

A contact is valid if both ids are non-null and its time is a valid timestamp that exactly matches the expected format.
"""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import expr, when

from kithgraph.functions.pairs import ENDPOINTS_NOT_NULL, PAIR_COLUMNS
from kithgraph.functions.times import (
    DEFAULT_TIME_FORMAT,
    parse_epoch_seconds,
    utc_date_sql,
)
from kithgraph.runtime.frames import aggregate, with_columns_no_pushdown


def validate_contacts(
    raw_df: DataFrame, time_format: str = DEFAULT_TIME_FORMAT
) -> DataFrame:
    """Add the parsed timestamp ``ts``, which is null if and only if the row is invalid."""
    return with_columns_no_pushdown(
        raw_df,
        ts=when(
            expr(ENDPOINTS_NOT_NULL),
            parse_epoch_seconds(F.col("contact_time"), time_format),
        ),
    )


def valid_contacts(
    raw_df: DataFrame, time_format: str = DEFAULT_TIME_FORMAT
) -> DataFrame:
    """Return ``(src, dst, ts)`` for the valid rows, preserving direction and duplicates."""
    return (
        validate_contacts(raw_df.filter(ENDPOINTS_NOT_NULL), time_format)
        .filter("ts IS NOT NULL")
        .select(*PAIR_COLUMNS, "ts")
    )


def build_delivery_report(raw_df: DataFrame) -> DataFrame:
    """Return ``(delivered_on, total_rows, invalid_rows, repeated_rows, late_rows, max_delay_days)``.

    Among valid rows with the same sender, receiver and timestamp, one row from the earliest delivery is the original
    and the rest are duplicates. A row is late if it was delivered after the UTC date of its timestamp.
    """
    dedup_keys = [*PAIR_COLUMNS, "ts"]
    validated_df = validate_contacts(raw_df).selectExpr(
        "delivered_on",
        "ts",
        *(f"if(ts IS NULL, NULL, {col}) AS {col}" for col in PAIR_COLUMNS),
    )
    delivery_counts = aggregate(
        validated_df, [*dedup_keys, "delivered_on"], copies="count(1)"
    ).selectExpr(
        "*",
        f"int(delivered_on = min(delivered_on) OVER (PARTITION BY {', '.join(dedup_keys)})) AS originals",
        f"datediff(delivered_on, {utc_date_sql('ts')}) AS delay",
    )
    return aggregate(
        delivery_counts,
        ["delivered_on"],
        total_rows="sum(copies)",
        invalid_rows="sum(if(ts IS NULL, copies, 0))",
        repeated_rows="sum(if(ts IS NULL, 0, copies - originals))",
        late_rows="sum(if(delay > 0, copies, 0))",
        max_delay_days="max(delay)",
    )
