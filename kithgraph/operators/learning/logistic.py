"""Logistic regression that is evaluated as a SQL expression and persisted as a small table."""

import logging
import math
from collections.abc import Mapping, Sequence
from dataclasses import dataclass

from pyspark.ml.functions import array_to_vector
from pyspark.ml.regression import GeneralizedLinearRegression
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import expr

from kithgraph.functions.literals import double_literal
from kithgraph.runtime.frames import create_literal_df

logger = logging.getLogger(__name__)

_INTERCEPT = "(intercept)"
_PRIOR_PRECISION = 1.0
_SIGNIFICANT_DIGITS = 7
_DECIMALS = 9


@dataclass(frozen=True)
class LogisticModel:
    """A model whose log-odds are ``intercept`` plus a weighted sum of feature columns."""

    intercept: float
    weights: Mapping[str, float]

    @classmethod
    def fit(
        cls, examples: DataFrame, feature_cols: Sequence[str], label_col: str
    ) -> "LogisticModel":
        """Fit to materialized ``examples`` with a boolean label, using distributed Newton steps and a weak L2 penalty.

        Newton's method converges to the unique optimum regardless of partitioning, and the coefficients are rounded,
        so the fit is deterministic. The penalty keeps the coefficients finite even for a very small class. If a class
        is missing or all features are constant, log a warning and return an intercept-only model of the base rate.
        """
        stat_exprs = (
            f"struct(avg({name}), stddev_pop({name}))" for name in feature_cols
        )
        num_rows, positives, *stats = examples.selectExpr(
            "count(1)", f"count_if({label_col})", *stat_exprs
        ).first()
        varying_stats = {
            name: (mean, std)
            for name, (mean, std) in zip(feature_cols, stats)
            if (std or 0) > 1e-9
        }
        if positives in (0, num_rows) or not varying_stats:
            message = "only the base rate is learned: %d of %d examples are positive, and %d features vary"
            logger.warning(message, positives, num_rows, len(varying_stats))
            return cls(math.log((positives + 0.5) / (num_rows - positives + 0.5)), {})

        standardized = ", ".join(
            f"({name} - {double_literal(mean)}) / {double_literal(std)}"
            for name, (mean, std) in varying_stats.items()
        )
        train_df = examples.select(
            array_to_vector(expr(f"array({standardized})")).alias("features"),
            expr(f"double({label_col}) AS label"),
        )
        fisher_info = positives * (num_rows - positives) / num_rows
        fitted = GeneralizedLinearRegression(
            family="binomial", regParam=_PRIOR_PRECISION / fisher_info
        ).fit(train_df)
        weights = {
            name: coef / std
            for (name, (_, std)), coef in zip(
                varying_stats.items(), fitted.coefficients
            )
        }
        intercept = fitted.intercept - sum(
            weights[name] * mean for name, (mean, _) in varying_stats.items()
        )
        return cls(
            _round_significant(intercept),
            {name: _round_significant(weight) for name, weight in weights.items()},
        )

    @classmethod
    def from_table(cls, table: DataFrame) -> "LogisticModel":
        """Load a model from the output of :meth:`to_table`."""
        weights = dict(table.select("feature", "weight").collect())
        return cls(weights.pop(_INTERCEPT), weights)

    def with_odds_times(self, factor: float) -> "LogisticModel":
        """Return a copy of the model with its predicted odds multiplied by ``factor``."""
        return LogisticModel(
            _round_significant(self.intercept + math.log(factor)), self.weights
        )

    def to_table(self, spark: SparkSession) -> DataFrame:
        """Return the model as rows ``(feature, weight)``."""
        terms = {_INTERCEPT: self.intercept, **self.weights}
        return create_literal_df(
            spark,
            ({"feature": term, "weight": weight} for term, weight in terms.items()),
        )

    @property
    def probability(self) -> str:
        """SQL expression for the predicted probability, rounded to suppress floating-point noise in the features."""
        terms = (
            f"{double_literal(weight)} * {name}"
            for name, weight in sorted(self.weights.items())
        )
        log_odds = " + ".join([double_literal(self.intercept), *terms])
        return f"rint(1e{_DECIMALS} / (1 + exp(-({log_odds})))) / 1e{_DECIMALS}"


def _round_significant(value: float) -> float:
    return float(f"{value:.{_SIGNIFICANT_DIGITS}g}")
