"""Format Python values as Spark SQL literals."""

from numbers import Integral


def double_literal(value: float) -> str:
    """Format a number as a double literal; Spark would parse a bare ``0.8`` as a decimal."""
    return f"({float(value)!r}D)"


def literal(value: object) -> str:
    """Format a string, boolean, number or None as a SQL literal."""
    if value is None:
        return "NULL"
    if isinstance(value, str):
        return "'" + value.replace("\\", "\\\\").replace("'", "\\'") + "'"
    return str(value) if isinstance(value, Integral) else double_literal(value)
