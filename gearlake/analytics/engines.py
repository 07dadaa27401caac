"""Engines, read from trims such as ``1.6 16V Flex Serra``.

Buyers know their engine better than their trim's name, and many trims share one engine.
"""

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.functions import lit, lower, nullif, regexp_extract, translate

from gearlake.columns import CODE, VEHICLE
from gearlake.operators.joins import lookup_join
from gearlake.plans.links import get_distinct_listings, get_sold_codes
from gearlake.plans.questions import count_codes_per_group
from gearlake.sources.tables import read_catalog

ENGINE_FIELDS = ["displacement_cc", "valves", "fuel"]

# Fuel types that appear in trim names, lowercased and without accents.
FUELS = ["alcool", "diesel", "eletrico", "etanol", "flex", "gasolina", "gnv", "hibrido"]


def _extract_first_match(text: Column, pattern: str) -> Column:
    """Extract the capture group from the first whole-word match of ``pattern``, or null if none."""
    return nullif(regexp_extract(text, rf"(?<![^ ]){pattern}(?![^ ])", 1), lit(""))


def with_engine_columns(trims: DataFrame) -> DataFrame:
    """Add the ``ENGINE_FIELDS`` columns parsed from ``complemento``; each is null if not found."""
    text = translate(lower("complemento"), "áéí,", "aei.")
    litres = _extract_first_match(text, r"([0-9]\.[0-9])").cast("decimal(2, 1)")
    return trims.withColumns(
        {
            "displacement_cc": (litres * 1000).cast("int"),
            "valves": _extract_first_match(text, "([0-9]{1,2})v").cast("int"),
            "fuel": _extract_first_match(text, f"({'|'.join(FUELS)})"),
        }
    )


def count_codes_per_engine(
    attributes: DataFrame, aliases: DataFrame, vehicles: DataFrame
) -> DataFrame:
    """Count sold codes per make, model and engine."""
    group_cols = [*VEHICLE, *ENGINE_FIELDS]
    listings = get_distinct_listings(with_engine_columns(vehicles), *group_cols)
    return count_codes_per_group(
        lookup_join(listings, get_sold_codes(attributes, aliases), [CODE]), group_cols
    )


def engine_coverage(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count available parts per vehicle and engine: displacement, valves and fuel."""
    return count_codes_per_engine(*read_catalog(spark, data_dir))
