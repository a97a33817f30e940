"""Find rows with duplicate 64-bit keys in a single shuffle, for data in which almost all keys are unique.

Counting the keys and joining the counts back would shuffle every row twice. This module shuffles by key only once and
salts hot keys first. Rows whose key repeats within their own batch are already known to be duplicates, so they are
shuffled under a batch-specific salted key, and only one representative is also sent under the unsalted key. An unsalted
key therefore receives at most one row per batch, however skewed the data is.
"""

import re

import numpy as np
from pyspark.sql import DataFrame

from kithgraph.llm.kernels import ragged
from kithgraph.runtime.scratch import materialize


def ensure_deterministic_batches(df: DataFrame) -> DataFrame:
    """Ensure that a retried task sees the same batches, and therefore assigns the same salted keys.

    Scans are already deterministic. Row order after a shuffle can differ between attempts, so a DataFrame whose plan
    contains an exchange is materialized first.
    """
    plan = df._jdf.queryExecution().executedPlan().toString()
    return materialize(df) if re.search(r"\bExchange\b", plan) else df


def assign_salted_keys(keys: np.ndarray) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Return the indices of a batch's rows to emit, with the salted key (``place``) and ``salt`` of each."""
    order = np.argsort(keys)
    is_first = ragged.mark_run_starts(keys[order])
    is_duplicate = ~(is_first & np.roll(is_first, -1))
    salts = np.zeros(len(keys), np.int64)
    salts[order[is_duplicate]] = keys.sum() | 1
    representatives = order[is_first & is_duplicate]
    indices = np.concatenate([np.arange(len(keys)), representatives])
    salts = np.concatenate([salts, np.zeros_like(representatives)])
    return indices, keys[indices] ^ salts, salts


def filter_shared_keys(salted_df: DataFrame, owner_expr: str) -> DataFrame:
    """Return the distinct rows whose key occurs with more than one value of the SQL expression ``owner_expr``.

    ``salted_df`` must have the ``place`` and ``salt`` columns from :func:`assign_salted_keys`; the result replaces them
    with ``key``. Within a batch, rows with the same key must have different ``owner_expr`` values.
    """
    other_cols = [name for name in salted_df.columns if name not in ("place", "salt")]
    is_shared_expr = f"min({owner_expr}) OVER (PARTITION BY place) != max({owner_expr}) OVER (PARTITION BY place) AS _shared"
    return (
        salted_df.selectExpr("*", is_shared_expr)
        .filter("_shared")
        .selectExpr("place ^ salt AS key", *other_cols)
        .distinct()
    )
