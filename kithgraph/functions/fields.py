"""Column expressions for parsing CSV fields."""

from pyspark.sql import Column
from pyspark.sql.functions import length, when


def strip_quotes(field: Column) -> Column:
    """Strip one leading and one trailing double quote, each only if present."""
    leading_quote = field.startswith('"').cast("int")
    trailing_quote = field.endswith('"').cast("int")
    return when(leading_quote + trailing_quote == 0, field).otherwise(
        field.substr(leading_quote + 1, length(field) - leading_quote - trailing_quote)
    )


def parse_integer(field: Column, data_type: str = "bigint") -> Column:
    """Parse an optional sign followed by ASCII digits. Return null for malformed or out-of-range values."""
    return when(field.rlike(r"\A[+-]?[0-9]+\z"), field.try_cast(data_type))
