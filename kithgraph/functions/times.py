"""Contact timestamp helpers. All times are in UTC, regardless of the session or system time zone."""

import re

from pyspark.sql import Column
from pyspark.sql.functions import (
    concat,
    expr,
    lit,
    try_to_timestamp,
    unix_seconds,
    when,
)

DEFAULT_TIME_FORMAT = "yyyy-MM-dd HH:mm:ss"
SECONDS_PER_DAY = 86_400

_DEFAULT_TIME_REGEX = r"\A[0-9]{4}-[0-9]{2}-[0-9]{2} [0-9]{2}:[0-9]{2}:[0-9]{2}\z"


def parse_epoch_seconds(text: Column, time_format: str = DEFAULT_TIME_FORMAT) -> Column:
    """Parse a timestamp string to epoch seconds, or null if it is invalid or does not match ``time_format`` exactly.

    ``time_format`` is a Spark datetime pattern. Timestamps are interpreted as UTC unless it includes a time zone.
    """
    if time_format == DEFAULT_TIME_FORMAT:
        since_epoch = text.try_cast("timestamp_ntz") - expr(
            "TIMESTAMP_NTZ '1970-01-01 00:00:00'"
        )
        return when(text.rlike(_DEFAULT_TIME_REGEX), since_epoch.cast("bigint"))
    pattern_letters = re.sub(r"'[^']*'", "", time_format)
    if not re.search("[VzOXxZ]", pattern_letters):
        text = concat(text, lit(" +0000"))
        time_format = f"{time_format} Z"
    return unix_seconds(try_to_timestamp(text, lit(time_format)))


def utc_date_sql(epoch_seconds: str) -> str:
    """Return SQL for the UTC date of an epoch timestamp."""
    return f"date_from_unix_date(int(floor({epoch_seconds} / {SECONDS_PER_DAY})))"


def week_index_sql(epoch_seconds: str) -> str:
    """Return SQL for the Monday-based week index of an epoch timestamp, offset because the epoch was a Thursday."""
    return f"floor(({epoch_seconds} + {3 * SECONDS_PER_DAY}) / {7 * SECONDS_PER_DAY})"
