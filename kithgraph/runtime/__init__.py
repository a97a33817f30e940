"""Shared runtime utilities: intermediate tables, hot-key salting, distributed ranking and concurrent actions."""
