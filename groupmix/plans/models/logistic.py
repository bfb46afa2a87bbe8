"""Logistic regression, fitted by MLlib and applied as a plain column expression."""

from collections.abc import Sequence
from dataclasses import dataclass

from pyspark.ml.classification import LogisticRegression
from pyspark.ml.functions import array_to_vector
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

# Enough to keep the weights finite when a feature perfectly separates the classes.
_REGULARIZATION = 1e-3

# Further digits are nondeterministic, as they depend on the summation order across tasks.
_DECIMALS = 8


@dataclass(frozen=True)
class LogisticModel:
    intercept: float
    weights: tuple[float, ...]

    def probability(self, features: Sequence[str]) -> str:
        """Return SQL for the positive-class probability, given a SQL expression per feature."""
        terms = (
            f"{weight!r}D * ({feature})"
            for weight, feature in zip(self.weights, features)
        )
        return f"round(1 / (1 + exp(-({self.intercept!r}D + {' + '.join(terms)}))), {_DECIMALS})"


def fit_logistic(
    df: DataFrame, label: str, features: Sequence[str]
) -> LogisticModel | None:
    """Fit on rows with a non-null boolean ``label``. Return None unless both classes are present."""
    feature_vector = array_to_vector(
        F.array(*[F.expr(f"double({feature})") for feature in features])
    )
    labelled_df = df.filter(f"({label}) IS NOT NULL")
    train_df = labelled_df.select(
        F.expr(f"double({label}) AS label"), feature_vector.alias("features")
    )
    if not train_df.selectExpr("min(label) < max(label)").first()[0]:
        return None
    model = LogisticRegression(regParam=_REGULARIZATION, maxIter=30, tol=1e-4).fit(
        train_df
    )
    return LogisticModel(model.intercept, tuple(model.coefficients.toArray().tolist()))
