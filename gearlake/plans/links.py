"""Small, deduplicated mappings between seller codes, manufacturer codes and vehicles.

Gold repeats a product for every trim and year. Distinct counts give the same results on these
mappings, where even a generic code has only one row per vehicle.
"""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count, struct, zeroifnull

from gearlake.columns import CODE
from gearlake.functions.keys import set_hash
from gearlake.functions.nulls import not_null
from gearlake.operators.joins import lookup_join, null_safe_join
from gearlake.operators.salting import fanout_join
from gearlake.session import materialize


def _non_null_aliases(aliases: DataFrame) -> DataFrame:
    return aliases.filter(not_null("alias", CODE)).selectExpr("alias AS codigo", CODE)


def get_alias_pairs(aliases: DataFrame) -> DataFrame:
    """Return the distinct ``(codigo, codigo_fabricante)`` alias pairs where neither is null."""
    return _non_null_aliases(aliases).distinct()


def seller_codes(attributes: DataFrame, *columns: str) -> DataFrame:
    """Return the distinct combinations of non-null seller code and product ``columns``."""
    return attributes.filter(not_null("codigo")).select("codigo", *columns).distinct()


def product_links(
    attributes: DataFrame, aliases: DataFrame, *columns: str
) -> DataFrame:
    """Join :func:`seller_codes` to their distinct manufacturer codes."""
    return lookup_join(
        get_alias_pairs(aliases), seller_codes(attributes, *columns), ["codigo"]
    )


def get_sold_codes(
    attributes: DataFrame, aliases: DataFrame, *columns: str
) -> DataFrame:
    """Return the distinct manufacturer codes linked to a product, per value of its ``columns``."""
    links = lookup_join(
        _non_null_aliases(aliases), seller_codes(attributes, *columns), ["codigo"]
    )
    return links.select(CODE, *columns).distinct()


def get_distinct_fitments(vehicles: DataFrame, *columns: str) -> DataFrame:
    """Return the distinct combinations of code and ``columns``, excluding any with nulls."""
    return vehicles.filter(not_null(CODE, *columns)).select(CODE, *columns).distinct()


def get_distinct_listings(vehicles: DataFrame, *columns: str) -> DataFrame:
    """Like :func:`get_distinct_fitments`, but only the code and make must be non-null."""
    return vehicles.filter(not_null(CODE, "marca")).select(CODE, *columns).distinct()


def build_seller_mappings(
    links: DataFrame, code_items: DataFrame
) -> tuple[DataFrame, DataFrame]:
    """Map seller codes to the items their manufacturer codes cover, without per-seller fan-out.

    ``links`` is unique by seller code and code, and ``code_items`` by code and its other columns.
    The first result has one row per seller code: its ``code_set``, its number of ``codes``, its
    code with the most items and that code's item count (``width``). The second lists each code
    set's items not covered by that code, with the set's number of ``sellers``. This avoids
    repeating a generic code's items for each of its many sellers.
    """
    item_counts = code_items.groupBy(CODE).count()
    top_code = F.max(struct(zeroifnull("count").alias("width"), CODE))
    seller_summary = materialize(
        lookup_join(links, item_counts, [CODE], "left")
        .groupBy("codigo")
        .agg(
            set_hash(CODE).alias("code_set"),
            count("*").alias("codes"),
            top_code.alias("widest"),
        )
        .select("codigo", "code_set", "codes", "widest.*")
    )
    multi_code_sets = (
        seller_summary.filter("codes > 1")
        .groupBy("code_set", col(CODE).alias("widest"))
        .agg(F.min("codigo").alias("codigo"), count("*").alias("sellers"))
    )
    secondary_codes = materialize(
        links.join(multi_code_sets, "codigo").filter(f"{CODE} <> widest")
    )
    item_columns = code_items.drop(CODE).columns
    additional_items = null_safe_join(
        fanout_join(secondary_codes, code_items, [CODE]),
        code_items.withColumnRenamed(CODE, "widest"),
        ["widest", *item_columns],
        "left_anti",
    )
    return (
        seller_summary,
        additional_items.select("code_set", "sellers", *item_columns).distinct(),
    )
