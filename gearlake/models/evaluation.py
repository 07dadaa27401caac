"""Shared model utilities: the holdout split, linear scoring and metrics reporting."""

import logging
from collections.abc import Sequence

from pyspark.ml.classification import LogisticRegressionModel
from pyspark.ml.regression import LinearRegressionModel
from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import col, lit

from gearlake.sources.lake import Lake

log = logging.getLogger(__name__)

HOLD_OUT_EVERY = 5


def held_out() -> Column:
    """Flag holdout products, which are excluded from training but still scored for evaluation."""
    return col("first_row") % HOLD_OUT_EVERY == 0


def linear_score(
    model: LinearRegressionModel | LogisticRegressionModel, features: Sequence[Column]
) -> Column:
    """Convert a fitted linear model to a column expression, so scoring compiles with the query."""
    terms = [
        feature * float(weight) for feature, weight in zip(features, model.coefficients)
    ]
    return sum(terms, lit(model.intercept))


def report(lake: Lake, model_name: str, metrics: DataFrame) -> None:
    """Write a model's single row of metrics to ``reports/<model_name>`` and log it."""
    table = lake.table(f"reports/{model_name}")
    version = table.write(metrics, lambda df: df.first().asDict())
    log.info("%s: %s", table.sql_name, version.note)
