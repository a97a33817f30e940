"""Read and write text files as DataFrames of ``(line_id, feed, file_name, line)``."""

from pyspark.sql import DataFrame, SparkSession

from kithgraph.functions.literals import literal

# Line and field delimiters are percent-encoded. The percent sign must be escaped first.
_LINE_ESCAPES = {"%": "%25", "\n": "%0A", "\r": "%0D", "\t": "%09"}
_FIELD_ESCAPES = {"%": "%25", "\n": "%0A", "\r": "%0D", ",": "%2C"}


def read_lines(spark: SparkSession, path: str, feed: str) -> DataFrame:
    """Read the plain text files of one feed. ``line_id`` is unique within this read, but not consecutive."""
    return spark.read.text(path).selectExpr(
        "monotonically_increasing_id() AS line_id",
        f"{literal(feed)} AS feed",
        "_metadata.file_name AS file_name",
        "value AS line",
    )


def write_numbered_lines(lines: DataFrame, path: str) -> None:
    """Write lines as tab-separated text, each prefixed with its id, feed and file name.

    This format lets lines be corrected in an editor and reloaded with their original ids.
    """
    escaped_fields = ", ".join(
        _escape_sql(name, _LINE_ESCAPES) for name in ("feed", "file_name", "line")
    )
    lines.selectExpr(
        f"concat_ws('\\t', string(line_id), {escaped_fields}) AS value"
    ).write.text(path)


def read_numbered_lines(spark: SparkSession, path: str) -> DataFrame:
    """Read text files written by :func:`write_numbered_lines`."""
    unescape_map = {
        code: character for character, code in reversed(_LINE_ESCAPES.items())
    }
    field_exprs = (
        f"{_escape_sql(f'parts[{i}]', unescape_map)} AS {name}"
        for i, name in enumerate(("feed", "file_name", "line"), 1)
    )
    split_df = spark.read.text(path).selectExpr("split(value, '\\t', 4) AS parts")
    return split_df.selectExpr("bigint(parts[0]) AS line_id", *field_exprs)


def write_feed(rows: DataFrame, path: str) -> None:
    """Write a DataFrame in the headerless, comma-separated feed format that the jobs read.

    Nulls become empty fields. Strings are quoted and their delimiters escaped, so a malformed value stays in one
    field and is rejected as a whole on read.
    """
    field_exprs = (
        (
            f"""concat('"', {_escape_sql(name, _FIELD_ESCAPES)}, '"')"""
            if data_type == "string"
            else f"string({name})"
        )
        for name, data_type in rows.dtypes
    )
    concat_args = ", ".join(f"coalesce({expr}, '')" for expr in field_exprs)
    rows.selectExpr(f"concat_ws(',', {concat_args}) AS value").write.text(path)


def _escape_sql(sql: str, replacements: dict[str, str]) -> str:
    for old, new in replacements.items():
        sql = f"replace({sql}, {literal(old)}, {literal(new)})"
    return sql
