"""Product attribute checks: label collisions, conflicting values, completeness and duplicates."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    concat,
    count,
    count_if,
    expr,
    lit,
    max_by,
    min_by,
    translate,
    when,
)

from gearlake.columns import LOAD_TIME, PRODUCT_KEY
from gearlake.functions.nulls import not_null
from gearlake.functions.text import is_blank, slug, slug_name
from gearlake.operators.joins import lookup_join, null_safe_join
from gearlake.operators.labels import TopLabels
from gearlake.sources.tables import read_table

_DESCRIPTION_COLUMNS = [name for name in PRODUCT_KEY if name != "codigo"]


def map_labels_to_columns(attributes: DataFrame) -> DataFrame:
    """Map each label to its silver, gold and warehouse column names, with a validation status."""
    labels = (
        attributes.filter(not_null("nome_atributo"))
        .groupBy("nome_atributo")
        .agg(count("*").alias("row_count"))
        .withColumn("slug", slug("nome_atributo"))
    )
    slug_col = col("slug")
    gold_name = when(slug_col != "", concat(lit("produto-"), slug_col))
    status = (
        when(slug_col == "", "empty")
        .when(
            slug_col.isin([slug_name(key) for key in (*PRODUCT_KEY, LOAD_TIME)]),
            "reserved",
        )
        .when(col("count") > 1, "collision")
        .otherwise("ok")
    )
    return lookup_join(labels, labels.groupBy("slug").count(), ["slug"]).select(
        "nome_atributo",
        "slug",
        gold_name.alias("gold_name"),
        translate(gold_name, "-", "_").alias("warehouse_name"),
        status.alias("status"),
        "row_count",
    )


def find_attribute_conflicts(attributes: DataFrame) -> DataFrame:
    """Find product attributes with conflicting values, reporting the first (kept) and latest."""
    return (
        attributes.filter(not_null("nome_atributo", "valor_atributo"))
        .withColumn("slug", TopLabels(attributes, "nome_atributo").slug())
        .groupBy(*PRODUCT_KEY, "slug", "valor_atributo")
        .agg(F.min("row_id").alias("first_row"), F.max("row_id").alias("last_row"))
        .groupBy(*PRODUCT_KEY, "slug")
        .agg(
            count_if(col("slug") != "").alias("distinct_values"),
            min_by("valor_atributo", "first_row").alias("kept_value"),
            max_by("valor_atributo", "last_row").alias("latest_value"),
        )
        .filter("distinct_values > 1")
    )


def compute_completeness(attributes: DataFrame) -> DataFrame:
    """Compute the fraction of products with a non-blank value, per category and attribute."""
    category_totals = (
        attributes.select(*PRODUCT_KEY).distinct().groupBy("categoria").count()
    )
    populated_counts = (
        attributes.filter(~is_blank("valor_atributo"))
        .select(
            *PRODUCT_KEY, TopLabels(attributes, "nome_atributo").slug().alias("slug")
        )
        .distinct()
        .groupBy("categoria", "slug")
        .agg(count_if(col("slug") != "").alias("products_with"))
        .filter("products_with > 0")
    )
    return null_safe_join(populated_counts, category_totals, ["categoria"]).selectExpr(
        *populated_counts.columns,
        "count AS products_total",
        "products_with / count AS share",
    )


def merge_product_variants(attributes: DataFrame) -> DataFrame:
    """Deduplicate products by seller code, taking the first non-null value of each field."""
    variants = (
        attributes.filter(not_null("codigo"))
        .groupBy(*PRODUCT_KEY)
        .agg(F.min("row_id").alias("first_row"), count("*").alias("rows"))
    )
    return variants.groupBy("codigo").agg(
        *[
            expr(f"min_by({c}, nvl2({c}, first_row, NULL)) AS {c}")
            for c in _DESCRIPTION_COLUMNS
        ],
        count("*").alias("variants"),
        F.sum("rows").alias("source_rows"),
    )


def attribute_label_slugs(spark: SparkSession, data_dir: str) -> DataFrame:
    """Map every attribute label to its column names and flag name collisions."""
    return map_labels_to_columns(read_table(spark, data_dir, "product_attributes"))


def attribute_cell_conflicts(spark: SparkSession, data_dir: str) -> DataFrame:
    """List attributes with conflicting source values; silver keeps the first value."""
    return find_attribute_conflicts(read_table(spark, data_dir, "product_attributes"))


def attribute_completeness(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report attribute completeness for each product category."""
    return compute_completeness(read_table(spark, data_dir, "product_attributes"))


def product_deduplicate(spark: SparkSession, data_dir: str) -> DataFrame:
    """Merge duplicate products caused by inconsistent names or missing fields."""
    return merge_product_variants(read_table(spark, data_dir, "product_attributes"))
