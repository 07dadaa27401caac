"""Serving datasets for shops and print catalogues: year ranges, a lookup table, JSON documents."""

from datetime import UTC, datetime

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_distinct,
    col,
    collect_list,
    collect_set,
    expr,
    flatten,
    length,
    lit,
    lower,
    regexp_replace,
    row_number,
    sort_array,
    struct,
    when,
)

from gearlake.columns import CODE, VEHICLE, VEHICLE_YEAR
from gearlake.functions.nulls import not_null
from gearlake.operators.salting import fanout_join
from gearlake.plans.links import product_links, seller_codes
from gearlake.session import materialize_all
from gearlake.sources.lake import Lake, Table
from gearlake.sources.landing import read_json_lines
from gearlake.sources.tables import read_catalog, read_table

LOOKUP_TABLE = "serving/vehicle_parts"
EXPORT_PATH = "exports/product_fitments"
MAX_FOLDER_NAME_LENGTH = 100
DOCUMENT_SCHEMA = (
    "codigo string, codes array<string>,"
    " vehicles array<struct<marca: string, modelo: string, anos: array<int>>>"
)


def build_year_ranges(vehicles: DataFrame) -> DataFrame:
    """Collapse consecutive years into ranges for each code, vehicle and trim."""
    fitment_cols = [CODE, *VEHICLE, "complemento"]
    # Gaps and islands: distinct years keep windows small and year - rank constant within a range.
    rank = row_number().over(Window.partitionBy(*fitment_cols).orderBy("ano"))
    return (
        vehicles.filter(not_null(CODE, *VEHICLE_YEAR))
        .select(*fitment_cols, "ano")
        .distinct()
        .withColumn("run", col("ano").cast("bigint") - rank)
        .groupBy(*fitment_cols, "run")
        .agg(F.min("ano").alias("ano_from"), F.max("ano").alias("ano_to"))
        .drop("run")
    )


def _sorted_union(array_col: str) -> Column:
    return sort_array(array_distinct(flatten(collect_set(array_col)))).alias(array_col)


def build_parts_lookup(
    attributes: DataFrame, aliases: DataFrame, vehicles: DataFrame
) -> DataFrame:
    """Build one row per make, model, year, category and seller code, listing compatible trims."""
    links, trims = materialize_all(
        product_links(attributes, aliases, "categoria"),
        vehicles.filter(not_null(CODE, *VEHICLE_YEAR))
        .groupBy(CODE, *VEHICLE_YEAR)
        .agg(expr("collect_set(nullif(trim(complemento), ''))").alias("trims")),
    )
    joined = fanout_join(links, trims, [CODE])
    return joined.groupBy(*VEHICLE_YEAR, "categoria", "codigo").agg(
        _sorted_union("trims")
    )


def _make_partition_value(make: Column | str) -> Column:
    """Return a path-safe partition value; raw makes may be empty, long or differ only in case."""
    normalized = lower(regexp_replace(make, "[^A-Za-z0-9]", ""))
    return when(
        length(normalized).between(1, MAX_FOLDER_NAME_LENGTH), normalized
    ).otherwise("-")


def write_lookup(lake: Lake, parts: DataFrame) -> Table:
    """Write :func:`build_parts_lookup` rows partitioned by make; split large makes across tasks."""
    table = lake.table(LOOKUP_TABLE)
    rebalanced = parts.withColumn("make_folder", _make_partition_value("marca")).hint(
        "rebalance", "make_folder"
    )
    ordered = rebalanced.sortWithinPartitions("make_folder", *VEHICLE_YEAR)
    table.write(ordered, partition_by=["make_folder"])
    return table


def read_lookup_by_make(lookup: Table, make: str) -> DataFrame:
    """Read the lookup rows for one make, using partition pruning."""
    predicate = (col("make_folder") == _make_partition_value(lit(make))) & (
        col("marca") == make
    )
    return lookup.read().filter(predicate).drop("make_folder")


def build_product_documents(
    attributes: DataFrame, aliases: DataFrame, vehicles: DataFrame
) -> DataFrame:
    """Build one nested row per seller code with its manufacturer codes, vehicles and model years."""
    links, years = materialize_all(
        product_links(attributes, aliases),
        vehicles.filter(not_null(CODE, *VEHICLE))
        .groupBy(CODE, *VEHICLE)
        .agg(collect_set("ano").alias("anos")),
    )
    codes = links.groupBy("codigo").agg(collect_list(CODE).alias("codes"))
    fitments = (
        fanout_join(links, years, [CODE])
        .groupBy("codigo", *VEHICLE)
        .agg(_sorted_union("anos"))
        .groupBy("codigo")
        .agg(collect_list(struct(*VEHICLE, "anos")).alias("vehicles"))
    )
    sellers = seller_codes(attributes)
    array_exprs = [
        f"sort_array(nvl({name}, array())) AS {name}" for name in ("codes", "vehicles")
    ]
    documents = sellers.join(codes, "codigo", "left").join(fitments, "codigo", "left")
    return documents.selectExpr("codigo", *array_exprs)


def export_documents(documents: DataFrame, output_dir: str) -> DataFrame:
    """Write :func:`build_product_documents` rows to a new JSON Lines directory and read them back."""
    documents.write.json(output_dir)
    return read_json_lines(documents.sparkSession, output_dir, DOCUMENT_SCHEMA)


def fitment_year_ranges(spark: SparkSession, data_dir: str) -> DataFrame:
    """Collapse per-year fitments into the year ranges used in printed parts catalogues."""
    return build_year_ranges(read_table(spark, data_dir, "vehicle_store"))


def vehicle_parts_lookup(
    spark: SparkSession, data_dir: str, lake: Lake | None = None
) -> DataFrame:
    """Build the lookup table of compatible products and trims by make, model and year."""
    parts = build_parts_lookup(*read_catalog(spark, data_dir))
    return (
        write_lookup(lake or Lake.scratch(spark), parts).read().select(*parts.columns)
    )


def product_fitment_export(
    spark: SparkSession, data_dir: str, lake: Lake | None = None
) -> DataFrame:
    """Export one JSON document per seller code, with its codes and compatible vehicles."""
    lake = lake or Lake.scratch(spark)
    output_dir = f"{lake.root}/{EXPORT_PATH}/{datetime.now(UTC):%Y%m%dT%H%M%S%f}"
    return export_documents(
        build_product_documents(*read_catalog(spark, data_dir)), output_dir
    )
