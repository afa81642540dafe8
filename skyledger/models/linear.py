"""Linear models: fitted by MLlib, stored as a table of weights, and scored as a plain column expression."""

import math
from collections.abc import Sequence

from pyspark.ml.feature import VectorAssembler
from pyspark.ml.regression import GeneralizedLinearRegression
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from skyledger.functions.clock import local_now, timestamp_literal
from skyledger.sources.table import TableSpec
from skyledger.sources.warehouse import Warehouse

# A small ridge penalty keeps the fit well defined when features are constant or collinear.
_RIDGE = 1e-4
_INTERCEPT = "intercept"

MODEL_WEIGHTS = TableSpec(
    "model_weights",
    "model string NOT NULL, weights map<string,double> NOT NULL",
    key=("model",),
)
MODEL_SCORES = TableSpec(
    "model_scores",
    """model string NOT NULL, scored_at timestamp_ntz NOT NULL, metric string NOT NULL, cases bigint NOT NULL,
    model_error double, baseline_error double""",
    key=("model", "scored_at"),
    dated_by="scored_at",
)
_LOSSES = {
    "mean_absolute_error": "abs({} - {})",
    "mean_squared_error": "pow({} - {}, 2)",
}


def fit_weights(
    examples: DataFrame, feature_cols: Sequence[str], label: str, logistic: bool = False
) -> dict[str, float]:
    """Fit linear or logistic regression weights for the SQL expression ``label``.

    Returns only an intercept if the input is empty or the label is constant.
    """
    labelled = examples.selectExpr(*feature_cols, f"CAST({label} AS DOUBLE) AS label")
    training = VectorAssembler(
        inputCols=list(feature_cols), outputCol="features"
    ).transform(labelled)
    training = training.select("features", "label").persist()
    try:
        count, min_label, max_label = training.selectExpr(
            "count(*)", "min(label)", "max(label)"
        ).first()
        if min_label == max_label:
            constant = min_label or 0.0
            return {
                _INTERCEPT: (
                    math.log((constant * count + 1) / ((1 - constant) * count + 1))
                    if logistic
                    else constant
                )
            }
        family = "binomial" if logistic else "gaussian"
        model = GeneralizedLinearRegression(family=family, regParam=_RIDGE).fit(
            training
        )
        return {
            _INTERCEPT: model.intercept,
            **dict(zip(feature_cols, model.coefficients.toArray().tolist())),
        }
    finally:
        training.unpersist()


def store_weights(
    warehouse: Warehouse, model_name: str, weights: dict[str, float]
) -> None:
    entries = ", ".join(f"'{name}', {weight!r}D" for name, weight in weights.items())
    warehouse[MODEL_WEIGHTS].upsert(
        warehouse.spark.sql(
            f"SELECT '{model_name}' AS model, map({entries}) AS weights"
        )
    )


def build_score_column(warehouse: Warehouse, model_name: str) -> Column:
    """Build a stored model's linear predictor: its intercept plus the weighted sum of its feature columns."""
    model_row = (
        warehouse[MODEL_WEIGHTS].read().filter(F.col("model") == model_name).first()
    )
    if model_row is None:
        raise LookupError(
            f"The model {model_name} has not been trained in this warehouse."
        )
    terms = (
        f"{weight!r}D * {1 if name == _INTERCEPT else name}"
        for name, weight in sorted(model_row.weights.items())
    )
    return F.expr(" + ".join(terms))


def record_score(
    warehouse: Warehouse,
    model_name: str,
    predictions: DataFrame,
    metric: str,
    label: str,
    estimate: str,
    baseline: str,
) -> None:
    """Append the model and baseline errors to the scores table, computed over rows with a non-null label."""
    errors = predictions.selectExpr(
        f"'{model_name}' AS model",
        f"'{metric}' AS metric",
        f"count({label}) AS cases",
        f"avg({_LOSSES[metric].format(estimate, label)}) AS model_error",
        f"avg({_LOSSES[metric].format(baseline, label)}) AS baseline_error",
    )
    warehouse[MODEL_SCORES].append(
        errors.withColumn("scored_at", timestamp_literal(local_now()))
    )
