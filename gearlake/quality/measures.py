"""Parsing, outlier detection, imputation and category statistics for sizes and weights."""

from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_compact,
    avg,
    coalesce,
    col,
    count,
    isnotnull,
    isnull,
    when,
)

from gearlake.columns import COILS, GROSS_WEIGHT, MEASURES, NET_WEIGHT, PRODUCT_KEY
from gearlake.functions.numbers import decimal_comma, grouped_decimal
from gearlake.functions.text import is_blank
from gearlake.operators.joins import broadcast_if_small, null_safe_join
from gearlake.operators.labels import TopLabels
from gearlake.operators.ranking import compute_median_bounds
from gearlake.plans.products import measure_values, product_measures
from gearlake.session import materialize
from gearlake.sources.lake import Lake
from gearlake.sources.layers import store
from gearlake.sources.tables import read_table

REJECTED_MEASURES_TABLE = "quarantine/measure_values"
OUTLIER_FACTOR = 8

# Most parts have no coils, so a null coil count is not treated as missing data.
SIZES_AND_WEIGHTS = [name for name in MEASURES if name != COILS]


def parse_measures(lake: Lake, attributes: DataFrame) -> DataFrame:
    """Parse each measure into a value and status; quarantine rejected rows with their raw text."""
    raw_col = "valor_atributo"
    status = (
        when(is_blank(raw_col), "missing")
        .when(isnotnull("plain"), "ok")
        .when(isnotnull("grouped"), "recovered")
        .otherwise("rejected")
    )
    parsed = (
        attributes.withColumn(
            "measure", TopLabels(attributes, "nome_atributo").slug("_")
        )
        .filter(col("measure").isin(MEASURES))
        .withColumns(
            {"plain": decimal_comma(raw_col), "grouped": grouped_decimal(raw_col)}
        )
        .withColumn("status", status)
    )
    rejected = parsed.filter("status = 'rejected'").select(
        "row_id", "codigo", "measure", raw_col
    )
    store(lake.table(REJECTED_MEASURES_TABLE), rejected)
    return parsed.selectExpr(
        "row_id", "measure", "status", "coalesce(plain, grouped) AS value"
    )


def compute_positive_medians(products: DataFrame, measures: Sequence[str]) -> DataFrame:
    """Compute the lower median of positive values for each category and measure."""
    values = measure_values(products.select("categoria", *measures), measures).filter(
        "value > 0"
    )
    median_bounds = compute_median_bounds(values, ["categoria", "measure"], "value")
    return median_bounds.selectExpr("categoria", "measure", "lower AS median")


def find_outliers(products: DataFrame, factor: float = OUTLIER_FACTOR) -> DataFrame:
    """Find outlier measures and label each with a ``reason``.

    A value is an outlier if it is not positive, is more than ``factor`` times above or below its
    category median, or is a net weight that exceeds the gross weight.
    """
    values = measure_values(products.withColumn("gross", col(GROSS_WEIGHT)))
    medians = broadcast_if_small(compute_positive_medians(products, MEASURES))
    value = col("value")
    gross = col("gross")
    median = col("median").cast("double")
    reason = (
        when(value <= 0, "not_positive")
        .when(value > median * factor, "too_high")
        .when(value < median / factor, "too_low")
        .when(
            (col("measure") == NET_WEIGHT) & (gross > 0) & (value > gross),
            "above_gross",
        )
    )
    return (
        null_safe_join(values, medians, ["categoria", "measure"], "left")
        .select(*PRODUCT_KEY, "measure", "value", "median", reason.alias("reason"))
        .dropna(subset=["reason"])
    )


def impute_measures(products: DataFrame) -> DataFrame:
    """Impute missing measures with the category median; ``filled`` lists the imputed columns."""
    median_cols = {name: f"usual_{name}" for name in sorted(SIZES_AND_WEIGHTS)}
    medians = (
        compute_positive_medians(products, SIZES_AND_WEIGHTS)
        .groupBy("categoria")
        .pivot("measure", SIZES_AND_WEIGHTS)
        .max("median")
        .withColumnsRenamed(median_cols)
    )
    imputed_names = [
        when(isnull(c) & isnotnull(median_cols[c]), c) for c in median_cols
    ]
    return null_safe_join(
        products, broadcast_if_small(medians), ["categoria"], "left"
    ).select(
        *PRODUCT_KEY,
        *[coalesce(name, median_cols[name]).alias(name) for name in SIZES_AND_WEIGHTS],
        array_compact(array(*imputed_names)).alias("filled"),
    )


def compute_measure_statistics(products: DataFrame) -> DataFrame:
    """Compute the count, min, max, mean and exact median for each category and measure."""
    keys = ["categoria", "measure"]
    values = measure_values(products)
    summary = values.groupBy(*keys).agg(
        count("*").alias("products"),
        F.min("value").cast("double").alias("minimum"),
        F.max("value").cast("double").alias("maximum"),
        avg("value").alias("mean"),
    )
    return null_safe_join(
        summary, compute_median_bounds(values, keys, "value"), keys
    ).selectExpr(*summary.columns, "(double(lower) + upper) / 2 AS median")


def _load_product_measures(
    spark: SparkSession, data_dir: str, keys: Sequence[str] = PRODUCT_KEY
) -> DataFrame:
    products = product_measures(read_table(spark, data_dir, "product_attributes"))
    return materialize(products.select(*keys, *MEASURES))


def measure_values_parse(
    spark: SparkSession, data_dir: str, lake: Lake | None = None
) -> DataFrame:
    """Parse measures, including those with thousands separators, and quarantine invalid values."""
    attributes = read_table(spark, data_dir, "product_attributes")
    return parse_measures(lake or Lake.scratch(spark), attributes)


def measure_outliers(spark: SparkSession, data_dir: str) -> DataFrame:
    """Flag implausible sizes and weights, such as grams entered as kilograms."""
    return find_outliers(_load_product_measures(spark, data_dir))


def measure_null_fill(spark: SparkSession, data_dir: str) -> DataFrame:
    """Fill missing sizes and weights with the category median and flag the imputed values."""
    return impute_measures(_load_product_measures(spark, data_dir))


def category_measure_stats(spark: SparkSession, data_dir: str) -> DataFrame:
    """Summarize sizes and weights per category, counting each product once."""
    return compute_measure_statistics(
        _load_product_measures(spark, data_dir, ["categoria"])
    )
