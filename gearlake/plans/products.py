"""Bronze to silver for products: pivot attribute rows into one typed row per product.

An attribute is named by the slug of its label, so spelling variants share a column. If a product
has several values for an attribute, the first non-null one by ``row_id`` is used, even if it cannot
be parsed as a number.
"""

from collections.abc import Sequence
from datetime import datetime

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_compact,
    col,
    concat,
    isnotnull,
    lit,
    min_by,
    replace,
    sort_array,
    translate,
    when,
)

from gearlake.columns import ATTRIBUTE_FIELDS, LOAD_TIME, MEASURES, PRODUCT_KEY
from gearlake.functions.keys import hash_key
from gearlake.functions.numbers import decimal_comma
from gearlake.operators.headers import convert_columns, with_load_time
from gearlake.operators.labels import TopLabels, column_names
from gearlake.operators.reshape import pivot_first
from gearlake.sources.lake import Lake, Table
from gearlake.sources.layers import SILVER_PRODUCTS, load, store
from gearlake.sources.tables import read_table

# Column names already used in silver or gold. An attribute that collides with one gets the suffix,
# whose double underscore cannot occur in a slug.
RESERVED_COLUMNS = [
    *PRODUCT_KEY,
    LOAD_TIME,
    "codigo_alias",
    "codigo_original_fabricante",
]
RESERVED_SUFFIX = "__atributo"


def pivot_products(attributes: DataFrame) -> DataFrame:
    """Pivot attributes to one row per product, always including the six measures as floats."""
    labels = TopLabels(attributes, "nome_atributo")
    slug = col("slug")
    suffixed = concat(slug, lit(RESERVED_SUFFIX))
    long_df = (
        attributes.withColumn("slug", labels.slug("_"))
        .withColumn(
            "name", when(slug.isin(RESERVED_COLUMNS), suffixed).when(slug != "", slug)
        )
        .withColumnsRenamed({"valor_atributo": "value", "row_id": "place"})
    )
    discovered_slugs = (
        labels.slugs("_").values()
        if labels.complete
        else column_names(long_df.select("slug"))
    )
    slugs = {*MEASURES, *discovered_slugs} - {""}
    pivot_columns = sorted(
        name + RESERVED_SUFFIX if name in RESERVED_COLUMNS else name for name in slugs
    )
    return convert_columns(
        pivot_first(long_df, PRODUCT_KEY, pivot_columns), MEASURES, decimal_comma
    )


def extract_measure_readings(attributes: DataFrame) -> DataFrame:
    """Project each attribute row into the wide schema expected by :func:`first_readings`.

    ``<measure>_row`` is the ``row_id`` if the row has a value for that measure, otherwise null.
    """
    measure = col("measure")
    has_value = isnotnull("valor_atributo")
    return (
        attributes.withColumn(
            "measure", TopLabels(attributes, "nome_atributo").slug("_")
        )
        .withColumn(
            "number", when(measure.isin(MEASURES), decimal_comma("valor_atributo"))
        )
        .select(
            *PRODUCT_KEY,
            col("row_id").alias("first_row"),
            *[col("number").alias(name) for name in MEASURES],
            *[
                when((measure == name) & has_value, col("row_id")).alias(f"{name}_row")
                for name in MEASURES
            ],
        )
    )


def first_readings(readings: DataFrame) -> DataFrame:
    """Aggregate to one row per product, keeping the first value of each measure.

    The schema is preserved, so results can be re-aggregated.
    """
    return readings.groupBy(*PRODUCT_KEY).agg(
        F.min("first_row").alias("first_row"),
        *[min_by(name, f"{name}_row").alias(name) for name in MEASURES],
        *[F.min(f"{name}_row").alias(f"{name}_row") for name in MEASURES],
    )


def product_measures(attributes: DataFrame) -> DataFrame:
    """Compute each product's six measures and ``first_row`` in a single hash aggregate."""
    return first_readings(extract_measure_readings(attributes)).select(
        *PRODUCT_KEY, *MEASURES, "first_row"
    )


def measure_values(
    products: DataFrame, measures: Sequence[str] = MEASURES
) -> DataFrame:
    """Unpivot to one row per product and non-null measure, as ``measure`` and ``value``."""
    id_columns = [name for name in products.columns if name not in measures]
    return products.unpivot(id_columns, list(measures), "measure", "value").dropna(
        subset=["value"]
    )


def build_products(
    lake: Lake, attributes: DataFrame, loaded_at: datetime | None = None
) -> Table:
    """Overwrite the silver product table, deriving its schema from the attributes present."""
    return store(
        lake.table(SILVER_PRODUCTS),
        with_load_time(pivot_products(attributes), loaded_at),
    )


def other_attributes(products: DataFrame) -> Column:
    """Return a pivoted product's text attributes as a sorted array of ``slug=value`` strings."""

    def format_entry(name: Column, value: Column) -> Column:
        slug = translate(replace(name, lit(RESERVED_SUFFIX)), "_", "-")
        return concat(slug, lit("="), value)

    text_columns = products.drop(*PRODUCT_KEY, *MEASURES, LOAD_TIME).columns
    entries = array(
        *[format_entry(lit(name), col(name)) for name in text_columns]
    ).cast("array<string>")
    return sort_array(array_compact(entries))


def silver_products_build(
    spark: SparkSession, data_dir: str, lake: Lake | None = None
) -> DataFrame:
    """Build the wide silver product table; return it with its text attributes in one array."""
    attributes = read_table(spark, data_dir, "product_attributes")
    products = load(build_products(lake or Lake.scratch(spark), attributes))
    text_attributes = other_attributes(products).alias("other_attributes")
    return products.select(*PRODUCT_KEY, *MEASURES, text_attributes, LOAD_TIME)


def product_row_fingerprint(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute a content hash for each bronze product row to identify duplicates on reload."""
    attributes = read_table(spark, data_dir, "product_attributes")
    return attributes.select("row_id", hash_key(ATTRIBUTE_FIELDS).alias("id"))
