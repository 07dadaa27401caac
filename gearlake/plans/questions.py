"""The five business questions. A "product" here is an original manufacturer code.

Each query is implemented once, over deduplicated projections. The report derives those from the
warehouse table; the standalone queries derive them from the input tables without building gold.
"""

from collections.abc import Sequence
from functools import reduce

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import asc_nulls_last, count, count_distinct, desc

from gearlake.columns import CODE, VEHICLE, VEHICLE_YEAR
from gearlake.operators.joins import lookup_join
from gearlake.plans.gold import ORIGINAL_CODE_COLUMN
from gearlake.plans.links import (
    get_distinct_fitments,
    get_distinct_listings,
    get_sold_codes,
)
from gearlake.plans.warehouse import get_or_publish_catalog
from gearlake.session import materialize
from gearlake.sources.lake import Lake
from gearlake.sources.tables import read_catalog, read_products


def count_distinct_codes(codes: DataFrame) -> DataFrame:
    """Count the distinct codes."""
    return codes.agg(count_distinct(CODE).alias("qtd_produtos"))


def count_codes_per_category(codes: DataFrame) -> DataFrame:
    """Count distinct codes per category. A category with only null codes gets a count of 0."""
    return codes.groupBy("categoria").agg(count_distinct(CODE).alias("qtd_produto"))


def count_vehicles_per_code(codes: DataFrame, vehicles: DataFrame) -> DataFrame:
    """Count the make and model combinations that each code fits. ``codes`` must be distinct."""
    counts = (
        get_distinct_fitments(vehicles, *VEHICLE)
        .groupBy(CODE)
        .agg(count("*").alias("qtd_veiculos"))
    )
    return codes.join(counts, CODE, "left").fillna({"qtd_veiculos": 0})


def count_codes_per_group(
    listings: DataFrame, group_columns: Sequence[str]
) -> DataFrame:
    """Count codes per group. The input must be deduplicated by code and group."""
    return listings.groupBy(*group_columns).agg(count("*").alias("qtd_produtos"))


def get_top_group(counts: DataFrame) -> DataFrame:
    """Return the top :func:`count_codes_per_group` row; ties go to the lowest group, nulls last."""
    tiebreakers = [asc_nulls_last(name) for name in counts.columns[:-1]]
    return counts.orderBy(desc("qtd_produtos"), *tiebreakers).limit(1)


def column_maxima(counts: DataFrame) -> DataFrame:
    """Compute the maximum of each column independently, matching legacy reports.

    The values may come from different rows; use :func:`get_top_group` to find the top group.
    """
    return counts.select(*[F.max(name).alias(name) for name in counts.columns])


def build_questions_report(warehouse: DataFrame) -> DataFrame:
    """Return all five answers as ``(question, subject, detail, amount)``, using one table scan."""
    required_columns = [
        "produto_categoria",
        ORIGINAL_CODE_COLUMN,
        "veiculo_marca",
        "veiculo_modelo",
        "veiculo_ano",
    ]
    facts = materialize(
        warehouse.select(*required_columns)
        .toDF("categoria", CODE, *VEHICLE_YEAR)
        .distinct()
    )
    top_vehicle = get_top_group(
        count_codes_per_group(get_distinct_listings(facts, *VEHICLE), VEHICLE)
    )
    top_year = get_top_group(
        count_codes_per_group(get_distinct_listings(facts, "ano"), ["ano"])
    )
    answers = [
        count_distinct_codes(facts).selectExpr(
            "1", "string(NULL)", "string(NULL)", "qtd_produtos"
        ),
        count_codes_per_category(facts).selectExpr(
            "2", "categoria", "NULL", "qtd_produto"
        ),
        count_vehicles_per_code(get_distinct_fitments(facts), facts).selectExpr(
            "3", CODE, "NULL", "qtd_veiculos"
        ),
        top_vehicle.selectExpr("4", "marca", "modelo", "qtd_produtos"),
        top_year.selectExpr("5", "string(ano)", "NULL", "qtd_produtos"),
    ]
    return reduce(DataFrame.union, answers).toDF(
        "question", "subject", "detail", "amount"
    )


def _count_sold_codes_per_group(
    spark: SparkSession, data_dir: str, group_columns: Sequence[str]
) -> DataFrame:
    attributes, aliases, vehicles = read_catalog(spark, data_dir)
    sold_listings = lookup_join(
        get_distinct_listings(vehicles, *group_columns),
        get_sold_codes(attributes, aliases),
        [CODE],
    )
    return count_codes_per_group(sold_listings, group_columns).withColumnRenamed(
        "ano", "veiculo_ano"
    )


def warehouse_questions_report(
    spark: SparkSession, data_dir: str, lake: Lake | None = None
) -> DataFrame:
    """Answer all five questions from the warehouse table, publishing it first if it is missing."""
    return build_questions_report(get_or_publish_catalog(spark, data_dir, lake))


def unique_products(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count the distinct products in the catalogue."""
    return count_distinct_codes(get_sold_codes(*read_products(spark, data_dir)))


def unique_products_by_category(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count the distinct products in each category."""
    attributes, aliases = read_products(spark, data_dir)
    codes = get_sold_codes(attributes, aliases, "categoria").unionByName(
        attributes.select("categoria"), allowMissingColumns=True
    )
    return count_codes_per_category(codes).withColumnRenamed(
        "categoria", "produto_categoria"
    )


def unique_vehicles_by_product(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count the make and model combinations that each product fits, highest count first."""
    attributes, aliases, vehicles = read_catalog(spark, data_dir)
    counts = count_vehicles_per_code(get_sold_codes(attributes, aliases), vehicles)
    return counts.orderBy(desc("qtd_veiculos"), CODE).withColumnRenamed(
        CODE, ORIGINAL_CODE_COLUMN
    )


def best_covered_vehicle(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the vehicle with the most parts available."""
    return get_top_group(_count_sold_codes_per_group(spark, data_dir, VEHICLE))


def best_covered_year(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the model year with the most parts available."""
    return get_top_group(_count_sold_codes_per_group(spark, data_dir, ["ano"]))


def vehicle_maxima_as_written(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return independent maxima of make, model and part count, to reconcile legacy reports."""
    return column_maxima(_count_sold_codes_per_group(spark, data_dir, VEHICLE))


def year_maxima_as_written(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return independent maxima of model year and part count, to reconcile legacy reports."""
    return column_maxima(_count_sold_codes_per_group(spark, data_dir, ["ano"]))
