"""Operators on a contact log ``(src, dst, ts)``, with ``ts`` in UTC epoch seconds."""
