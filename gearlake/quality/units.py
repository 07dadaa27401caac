"""Corrections for measures entered with a unit suffix or in a different unit from their label."""

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.functions import (
    coalesce,
    col,
    isnotnull,
    lit,
    lower,
    nullif,
    regexp_extract,
    regexp_replace,
    when,
)

from gearlake.functions.numbers import decimal_comma
from gearlake.operators.joins import broadcast_if_small, null_safe_join
from gearlake.operators.labels import TopLabels
from gearlake.plans.products import product_measures
from gearlake.quality.measures import (
    OUTLIER_FACTOR,
    SIZES_AND_WEIGHTS,
    compute_positive_medians,
)
from gearlake.sources.tables import read_table

# Conversion factors as {target unit: {source unit: source units per target unit}}.
UNIT_FACTORS = {
    "cm": {"mm": 10.0, "cm": 1.0, "m": 0.01},
    "kg": {"g": 1000.0, "kg": 1.0},
}

_VALUE_WITH_UNIT_PATTERN = r"\A *([0-9]+(?:[.,][0-9]+)?) *([A-Za-z]+) *\z"


def _unit_conversion_factor(source_unit: Column) -> Column:
    """Return the divisor from ``source_unit`` to the unit of ``measure``; null if incompatible."""
    factors = [
        when(col("measure").endswith(target_unit) & (source_unit == unit), factor)
        for target_unit, conversions in UNIT_FACTORS.items()
        for unit, factor in conversions.items()
    ]
    return coalesce(*factors)


def suggest_unit_repairs(
    attributes: DataFrame, factor: float = OUTLIER_FACTOR
) -> DataFrame:
    """Return repairable measures with their converted ``value``, source ``unit`` and ``evidence``.

    Evidence is ``written`` if the text includes a unit, as in "350 g", which silver parses as null.
    It is ``implied`` if the number exceeds ``factor`` times the category median but is not an
    outlier when interpreted as millimeters or grams.
    """
    medians = broadcast_if_small(
        compute_positive_medians(product_measures(attributes), SIZES_AND_WEIGHTS)
    )
    measure = col("measure")
    text = col("valor_atributo")
    measures = attributes.withColumn(
        "measure", TopLabels(attributes, "nome_atributo").slug("_")
    )
    measures = measures.filter(measure.isin(SIZES_AND_WEIGHTS)).withColumns(
        {
            "number": decimal_comma(
                regexp_replace(text, _VALUE_WITH_UNIT_PATTERN, "$1")
            ),
            "written": nullif(
                lower(regexp_extract(text, _VALUE_WITH_UNIT_PATTERN, 2)), lit("")
            ),
        }
    )
    number = col("number")
    value = col("value")
    median = col("median").cast("double")
    has_implied_unit = (number > median * factor) & value.between(
        median / factor, median * factor
    )
    evidence = when(isnotnull("written"), "written").when(has_implied_unit, "implied")
    fallback_unit = when(measure.endswith("cm"), "mm").otherwise("g")
    return (
        null_safe_join(measures, medians, ["categoria", "measure"], "left")
        .withColumn("unit", coalesce("written", fallback_unit))
        .withColumn(
            "value", (number / _unit_conversion_factor(col("unit"))).cast("float")
        )
        .select(
            "row_id", "codigo", measure, text, "unit", evidence.alias("evidence"), value
        )
        .dropna(subset=["evidence", "value"])
    )


def measure_unit_repairs(spark: SparkSession, data_dir: str) -> DataFrame:
    """Suggest corrections for measures entered with a unit suffix, or in millimeters or grams."""
    return suggest_unit_repairs(read_table(spark, data_dir, "product_attributes"))
