"""Fixed-size join keys for document texts and other strings."""


def fingerprint(string_expr: str) -> str:
    """Build a SQL expression for a string's 128-bit digest. Null gets a distinct digest, so joins are null-safe."""
    return f"coalesce(substring(unhex(sha1({string_expr})), 1, 16), X'')"


# Identical texts map to a single node, keyed by their fingerprint.
TEXT_FINGERPRINT = f"{fingerprint('text')} AS node"
