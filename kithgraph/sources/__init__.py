"""Storage I/O: input tables, text feeds, result sinks and incremental job state."""
