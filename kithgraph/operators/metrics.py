"""Exact ROC AUC computation, shared by link scores and trained models."""

from collections.abc import Mapping, Sequence

from pyspark.sql import DataFrame

from kithgraph.functions.literals import literal
from kithgraph.runtime.frames import aggregate, explode_structs_sql
from kithgraph.runtime.ranking import SortedRows


def compute_roc_auc(
    label_counts: DataFrame, group_cols: Sequence[str], also_beaten: str = "0"
) -> DataFrame:
    """Return ``(*group_cols, positives, negatives, auc)`` from rows ``(*group_cols, level, positives, negatives)``.

    ``auc`` is the fraction of positive-negative pairs in which the positive has the higher ``level``, with ties
    counting as half. It is null if there are no such pairs. Negatives known only as counts below each positive's
    level are recorded at level infinity, and the SQL expression ``also_beaten`` supplies those counts.
    """
    agg_exprs = {
        "positives": "sum(positives)",
        "negatives": "sum(negatives)",
        "more": f"coalesce(sum({also_beaten}), 0)",
    }
    level_counts = aggregate(label_counts, [*group_cols, "level"], **agg_exprs)
    return aggregate(
        SortedRows(level_counts, group_cols, ["level"]).with_totals_before(
            beaten="negatives"
        ),
        group_cols,
        positives="sum(positives)",
        negatives="sum(negatives)",
        auc="try_divide(sum(positives * (beaten + more + negatives / 2)), double(sum(positives)) * sum(negatives))",
    )


def compare_predictors(
    df: DataFrame, label_col: str, predictors: Mapping[str, str]
) -> DataFrame:
    """Return ``(predictor, positives, negatives, auc)`` for each named SQL expression against a boolean ``label_col``."""
    levels_expr = explode_structs_sql(
        {"predictor": literal(name), "level": f"double({sql})"}
        for name, sql in predictors.items()
    )
    labeled_df = df.filter(f"{label_col} IS NOT NULL")
    label_counts = labeled_df.selectExpr(
        levels_expr,
        f"int({label_col}) AS positives",
        f"int(NOT {label_col}) AS negatives",
    )
    return compute_roc_auc(label_counts, ["predictor"])
