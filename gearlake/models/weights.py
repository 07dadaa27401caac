"""Predict a product's gross weight from its category and its three dimensions.

Weight is roughly density times volume, so the model is linear in log space: the log ratio of weight
to its category median is regressed on the log ratios of the dimensions to their medians.
"""

import math

from pyspark.ml.functions import array_to_vector
from pyspark.ml.regression import LinearRegression
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    coalesce,
    col,
    count,
    exp,
    greatest,
    grouping_id,
    isnotnull,
    least,
    lit,
    log,
    percentile_approx,
    when,
    zeroifnull,
)

from gearlake.columns import DIMENSIONS, GROSS_WEIGHT, PRODUCT_KEY
from gearlake.models.evaluation import held_out, linear_score, report
from gearlake.operators.joins import broadcast_if_small, null_safe_join
from gearlake.plans.products import product_measures
from gearlake.session import materialize
from gearlake.sources.lake import Lake
from gearlake.sources.tables import read_table

# A dimension 5x off its category median, or a weight 50x off, is assumed to be in the wrong unit.
WRONG_SIZE = math.log(5)
WRONG_WEIGHT = math.log(50)

# Log-space residual above which rows are down-weighted, and the number of reweighting iterations.
HUBER_WIDTH, REWEIGHTINGS = 0.3, 3

_MEDIAN_COLUMNS = {name: f"usual_{name}" for name in (*DIMENSIONS, GROSS_WEIGHT)}


def _is_training() -> Column:
    return ~col("held_out") & (col(GROSS_WEIGHT) > 0)


def _median(values: Column) -> Column:
    """Approximate the median as the mean of the two middle values of a bounded-size sketch."""
    middle_values = percentile_approx(values.cast("double"), [0.5, 0.5 + 1e-9])
    return (middle_values[0] + middle_values[1]) / 2


def _log_ratio(measure: str) -> Column:
    """Return the log ratio of a measure to its median, or null unless both are positive."""
    return log(measure) - log(_MEDIAN_COLUMNS[measure])


def _with_category_medians(products: DataFrame) -> DataFrame | None:
    """Add ``usual_<measure>``: the category's training median, falling back to the global one.

    Returns None if there are no training products.
    """
    median_exprs = [
        _median(when(col(name) > 0, col(name))).alias(_MEDIAN_COLUMNS[name])
        for name in _MEDIAN_COLUMNS
    ]
    category_rollup = products.filter(_is_training()).rollup("categoria")
    medians = broadcast_if_small(
        category_rollup.agg((grouping_id() == 1).alias("overall"), *median_exprs)
    )
    global_medians = medians.filter("overall").first()
    if global_medians is None:
        return None
    with_medians = null_safe_join(
        products, medians.filter("NOT overall"), ["categoria"], "left"
    )
    return with_medians.fillna(
        {
            name: global_medians[name]
            for name in _MEDIAN_COLUMNS.values()
            if global_medians[name]
        }
    )


def _with_features(products: DataFrame) -> DataFrame:
    """Convert dimensions to log ratios, imputing nulls and outliers with the mean of the others."""
    ratios = {name: _log_ratio(name) for name in DIMENSIONS}
    valid_ratios = {
        name: when(F.abs(ratio) < WRONG_SIZE, ratio) for name, ratio in ratios.items()
    }
    valid_count = sum(isnotnull(name).cast("int") for name in DIMENSIONS)
    mean = sum(map(zeroifnull, DIMENSIONS)) / greatest(valid_count, lit(1))
    imputed = {name: coalesce(name, mean) for name in DIMENSIONS}
    return products.withColumns(valid_ratios).withColumns(imputed)


def _fit_huber_regression(
    training: DataFrame, features: list[Column], label: Column
) -> Column:
    """Fit a linear score with Huber loss, to limit the influence of weights in the wrong unit."""
    score = lit(0.0)
    vector = array_to_vector(array(*features))
    for _ in range(REWEIGHTINGS):
        sample_weight = HUBER_WIDTH / greatest(F.abs(label - score), lit(HUBER_WIDTH))
        examples = training.select(label, vector, sample_weight).toDF(
            "label", "features", "weight"
        )
        model = LinearRegression(
            solver="normal", regParam=1e-3, weightCol="weight"
        ).fit(examples)
        score = linear_score(model, features)
    return score


def predict_weights(attributes: DataFrame) -> DataFrame:
    """Return every product with ``predicted_kg`` and its category median as ``baseline_kg``."""
    products = materialize(
        product_measures(attributes).withColumn("held_out", held_out())
    )
    columns = [*PRODUCT_KEY, "held_out", GROSS_WEIGHT]
    with_medians = _with_category_medians(products)
    if with_medians is None:
        null_weight = lit(None).cast("double")
        return products.select(
            *columns,
            null_weight.alias("predicted_kg"),
            null_weight.alias("baseline_kg"),
        )

    features_df = materialize(_with_features(with_medians))
    features = [col(name) for name in DIMENSIONS]
    score = _fit_huber_regression(
        features_df.filter(_is_training()), features, _log_ratio(GROSS_WEIGHT)
    )
    clipped_score = greatest(least(score, lit(WRONG_WEIGHT)), lit(-WRONG_WEIGHT))
    baseline = col(_MEDIAN_COLUMNS[GROSS_WEIGHT])
    predicted = baseline * exp(clipped_score)
    return features_df.select(
        *columns, predicted.alias("predicted_kg"), baseline.alias("baseline_kg")
    )


def compute_weight_errors(predictions: DataFrame) -> DataFrame:
    """Compute model and baseline median relative errors on held-out products with a weight."""
    weight = col(GROSS_WEIGHT)
    return predictions.filter(col("held_out") & (weight > 0)).select(
        count("*").alias("products"),
        _median(F.abs(col("predicted_kg") / weight - 1)).alias("model_error"),
        _median(F.abs(col("baseline_kg") / weight - 1)).alias("baseline_error"),
    )


def gross_weight_prediction(
    spark: SparkSession, data_dir: str, lake: Lake | None = None
) -> DataFrame:
    """Estimate every product's gross weight, to impute missing or unparseable values."""
    predictions = predict_weights(read_table(spark, data_dir, "product_attributes"))
    report(
        lake or Lake.scratch(spark),
        "gross_weight_prediction",
        compute_weight_errors(predictions),
    )
    return predictions.drop("baseline_kg")
