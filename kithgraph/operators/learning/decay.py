"""Estimate how well each older snapshot predicts the latest one, to validate the manually configured decay."""

from itertools import combinations_with_replacement

import numpy as np
from pyspark.sql import DataFrame

from kithgraph.functions.pairs import PAIR_COLUMNS
from kithgraph.runtime.frames import aggregate, create_literal_df
from kithgraph.settings import require_count


def fit_snapshot_weights(counts: DataFrame, lags: int = 4) -> DataFrame:
    """Regress snapshot 0 on snapshots 1 to ``lags`` by least squares and return ``(term, coefficient, examples)``.

    Values are ``ln(1 + contacts)``, term 0 is the intercept, and every pair with a contact in the older snapshots
    is a training example. The Gram matrix is computed in one pass, and only that small system is solved on the driver.
    """
    require_count("lags", lags)
    lag_exprs = {
        f"x{s}": f"ln(1 + sum(if(snapshot = {s}, contacts, 0)))"
        for s in range(lags + 1)
    }
    examples = aggregate(
        counts.filter(f"snapshot <= {lags}"),
        PAIR_COLUMNS,
        **lag_exprs,
        oldest="max(snapshot)",
    ).filter("oldest > 0")

    columns = ["1D", *list(lag_exprs)[1:], "x0"]
    indices = list(combinations_with_replacement(range(len(columns)), 2))
    sums = examples.selectExpr(
        *(f"coalesce(sum({columns[i]} * {columns[j]}), 0)" for i, j in indices)
    ).first()
    gram_matrix = np.zeros((len(columns), len(columns)))
    for (i, j), total in zip(indices, sums):
        gram_matrix[i, j] = gram_matrix[j, i] = total

    coefficients = np.linalg.lstsq(
        gram_matrix[:-1, :-1], gram_matrix[:-1, -1], rcond=1e-13
    )[0]
    num_examples = int(gram_matrix[0, 0])
    terms = create_literal_df(
        counts.sparkSession,
        ({"term": t, "coefficient": c} for t, c in enumerate(coefficients)),
    )
    return terms.selectExpr("*", f"{num_examples}L AS examples").filter("examples > 0")
