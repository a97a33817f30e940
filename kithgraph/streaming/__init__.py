"""Structured Streaming jobs that incrementally maintain stored tables.

No job uses a watermark, because late data must never be dropped. The final tables are independent of row order,
micro-batch size and restarts.
"""
