"""Data quality checks for the vehicle fitments advertised in the catalog."""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import col, greatest, isnotnull, lead, regexp_extract

from gearlake.columns import CODE, LOAD_TIME, PLAUSIBLE_YEARS, VEHICLE, VEHICLE_YEAR
from gearlake.functions.nulls import not_null
from gearlake.functions.times import timestamp_literal, get_latest_load_time
from gearlake.operators.joins import lookup_join
from gearlake.operators.salting import fanout_join
from gearlake.plans.links import get_alias_pairs, get_distinct_fitments, product_links
from gearlake.session import materialize_all
from gearlake.sources.tables import read_catalog, read_table

# Match a year range in a product name: "2008-2013", "2008/2013" or "2008 a 2013".
_YEAR_PATTERN = "((?:19|20)[0-9]{2})"
_YEAR_RANGE_PATTERN = (
    f"(?<![0-9]){_YEAR_PATTERN}(?: *[-/] *| +[aA] +){_YEAR_PATTERN}(?![0-9])"
)


def find_withdrawn_fitments(
    attributes: DataFrame, aliases: DataFrame, vehicles: DataFrame, feed: DataFrame
) -> DataFrame:
    """Find each seller code's stored fitments that are missing from the latest feed batch.

    Upserts never delete rows, so these stale fitments remain in gold.
    """
    key_columns = [CODE, *VEHICLE_YEAR]
    stored = vehicles.select(*key_columns, col(LOAD_TIME).alias("stored_at"))
    incoming = feed.select(*key_columns, col(LOAD_TIME).alias("pulled_at"))
    latest_load_time = timestamp_literal(get_latest_load_time(feed))
    withdrawn = (
        stored.unionByName(incoming, allowMissingColumns=True)
        .filter(not_null(*key_columns))
        .groupBy(*key_columns)
        .agg(
            F.max("stored_at").alias("stored_at"), F.max("pulled_at").alias("pulled_at")
        )
        .filter(isnotnull("stored_at") & ~col("pulled_at").eqNullSafe(latest_load_time))
        .select(*key_columns, greatest("stored_at", "pulled_at").alias("last_listed"))
    )
    links, withdrawn = materialize_all(product_links(attributes, aliases), withdrawn)
    return fanout_join(links, withdrawn, [CODE]).select("codigo", *withdrawn.columns)


def find_year_gaps(
    vehicles: DataFrame, years: Sequence[int] = PLAUSIBLE_YEARS
) -> DataFrame:
    """Find ranges of missing model years between the listed years of each code and vehicle."""
    # Years are deduplicated and range-filtered first, so window partitions stay within ~200 rows.
    next_year = lead("ano").over(Window.partitionBy(CODE, *VEHICLE).orderBy("ano"))
    return (
        get_distinct_fitments(
            vehicles.filter(col("ano").between(*years)), *VEHICLE_YEAR
        )
        .withColumns({"ano_from": col("ano") + 1, "ano_to": next_year - 1})
        .filter("ano_from <= ano_to")
        .drop("ano")
    )


def _extract_year_from_name(group_index: int) -> Column:
    return regexp_extract("nome_sku", _YEAR_RANGE_PATTERN, group_index).try_cast("int")


def find_overstated_years(
    attributes: DataFrame,
    aliases: DataFrame,
    vehicles: DataFrame,
    years: Sequence[int] = PLAUSIBLE_YEARS,
) -> DataFrame:
    """Find product names whose year range extends beyond that of their listed fitments."""
    years_by_code = (
        vehicles.filter(col("ano").between(*years))
        .groupBy(CODE)
        .agg(F.min("ano").alias("listed_from"), F.max("ano").alias("listed_to"))
    )
    years_by_seller_code = (
        lookup_join(get_alias_pairs(aliases), years_by_code, [CODE])
        .groupBy("codigo")
        .agg(
            F.min("listed_from").alias("listed_from"),
            F.max("listed_to").alias("listed_to"),
        )
    )
    name_ranges = (
        attributes.select("codigo", "nome_sku")
        .distinct()
        .withColumns(
            {
                "named_from": _extract_year_from_name(1),
                "named_to": _extract_year_from_name(2),
            }
        )
    )
    joined = lookup_join(name_ranges, years_by_seller_code, ["codigo"])
    return joined.filter("named_from < listed_from OR named_to > listed_to")


def withdrawn_fitments(spark: SparkSession, data_dir: str) -> DataFrame:
    """List fitments still in the catalog that the compatibility API no longer returns."""
    return find_withdrawn_fitments(
        *read_catalog(spark, data_dir), read_table(spark, data_dir, "vehicle_feed")
    )


def fitment_year_gaps(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find gaps in model year coverage, which are usually omissions that cost sales."""
    return find_year_gaps(read_table(spark, data_dir, "vehicle_store"))


def name_year_mismatches(spark: SparkSession, data_dir: str) -> DataFrame:
    """Flag products whose name includes model years outside the listed fitment range."""
    return find_overstated_years(*read_catalog(spark, data_dir))
