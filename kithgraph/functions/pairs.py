"""SQL helpers for vertex pairs, vertex names and fixed-precision score comparison."""

PAIR_COLUMNS = ("src", "dst")
ENDPOINTS_NOT_NULL = "src IS NOT NULL AND dst IS NOT NULL"
ORDERED_PAIR = ("least(src, dst) AS src", "greatest(src, dst) AS dst")

# Vertex names in result tables are this prefix followed by the vertex id.
NODE_PREFIX = "node"

# Floating-point sums depend on summation order, so scores are compared at a fixed number of decimal places.
VERTEX_SCORE_DECIMALS = 9
LINK_SCORE_DECIMALS = 6


def node_name_sql(vertex: str) -> str:
    """Return SQL for a vertex's name in the result tables."""
    return f"concat('{NODE_PREFIX}', string({vertex}))"


def vertex_score_key_sql(score: str = "score") -> str:
    """Return SQL for the comparison key of a vertex score: the rounded score.

    ``round`` uses decimal arithmetic, so it is only a fallback for the few values where floating-point rounding could
    give a different result.
    """
    scale = f"1e{VERTEX_SCORE_DECIMALS}"
    scaled = f"({score}) * {scale}"
    can_use_rint = (
        f"{scaled} >= 0 AND {scaled} < 1e13 AND abs({scaled} - rint({scaled})) < 0.49"
    )
    return f"if({can_use_rint}, rint({scaled}) / {scale}, round({score}, {VERTEX_SCORE_DECIMALS}))"


def link_score_key_sql(score: str = "score") -> str:
    """Return SQL for the comparison key of a link score: the score scaled and rounded to a whole number.

    The key sorts like the rounded score, but avoids the per-row decimal arithmetic of ``round``.
    """
    return f"rint(({score}) * 1e{LINK_SCORE_DECIMALS})"
