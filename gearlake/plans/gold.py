"""Silver to gold: join every product to its manufacturer codes and compatible vehicles.

Both joins are left joins, and duplicate alias or vehicle rows fan out the product rows.
"""

import math
from datetime import datetime

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, lit
from pyspark.sql.types import StructType

from gearlake.columns import (
    CODE,
    FITMENT_KEY,
    LOAD_TIME,
    MEASURES,
    PRODUCT_KEY,
    VEHICLE_FIELDS,
)
from gearlake.functions.keys import hash_key_sql, decompress_key, compress_key
from gearlake.operators.headers import (
    hyphenate_column_names,
    prefix_headers,
    underscore_column_names,
    with_load_time,
)
from gearlake.operators.salting import CELL_ROWS, MAX_SPLIT_KEYS, fanout_join
from gearlake.plans.aliases import refresh_aliases
from gearlake.plans.products import build_products
from gearlake.plans.vehicles import bootstrap_vehicles, with_id
from gearlake.session import materialize, get_shuffle_partitions, run_concurrently
from gearlake.sources.lake import Lake, Table
from gearlake.sources.layers import (
    GOLD,
    SILVER_ALIAS,
    SILVER_PRODUCTS,
    SILVER_VEHICLES,
    load,
)
from gearlake.sources.tables import read_catalog, read_products

SELLER_CODE_COLUMN = "produto_codigo_alias"
ORIGINAL_CODE_COLUMN = "produto_codigo_original_fabricante"
AUTHOR = "candidate_name"
DEFAULT_AUTHOR = "catalog_team"

PRODUCT_COLUMNS = [
    SELLER_CODE_COLUMN if name == "codigo" else f"produto_{name}"
    for name in PRODUCT_KEY
]
FITMENT_COLUMNS = [
    "veiculo_marca",
    "veiculo_modelo",
    "veiculo_ano",
    "veiculo_complemento",
]

# The vehicle ID column, its compressed form, and the columns hashed to derive it.
_ID, _SHORT_ID = "veiculo_id", "_short_id"
_ID_FIELDS = [
    ORIGINAL_CODE_COLUMN if name == CODE else f"veiculo_{name}" for name in FITMENT_KEY
]

# Codes with a large alias-by-vehicle fan-out are salted into a grid of cells. Each row gets one
# salt for its own side and is replicated for every salt of the other. A salted code always has
# vehicles, so unmatched replicas are dropped instead of null-padded.
CATALOG_SQL = """
WITH sizes AS (
    SELECT code, double(count_if(is_link)) AS links, double(count_if(NOT is_link)) AS fits
    FROM (SELECT `codigo-fabricante` AS code, true AS is_link FROM {aliases}
          UNION ALL SELECT `codigo-fabricante`, false FROM {vehicles})
    WHERE code IS NOT NULL GROUP BY code
), heavy AS (
    SELECT code, int(least(ceil(links / {cell_side}), {tasks})) AS link_parts,
           int(least(ceil(fits / {cell_side}), {tasks})) AS fit_parts
    FROM sizes WHERE links * fits > {cell_side} * {cell_side}
    ORDER BY links * fits DESC, code LIMIT {max_heavy}
), linked AS (
    SELECT /*+ BROADCAST(h), REPARTITION({tasks}, `codigo-produto`, link_part, fit_part) */
           p.*, a.`codigo-fabricante` AS `codigo-produto`, h.code IS NOT NULL AS is_heavy,
           pmod(hash(p.*), nvl(link_parts, 1)) AS link_part,
           explode(sequence(0, nvl(fit_parts, 1) - 1)) AS fit_part
    FROM {products} p
    LEFT JOIN {aliases} a ON a.alias = p.codigo
    LEFT JOIN heavy h ON h.code = a.`codigo-fabricante`
), fitted AS (
    SELECT /*+ BROADCAST(h) */ v.*,
           pmod(hash(v.*, spark_partition_id()), nvl(fit_parts, 1)) AS fit_part,
           explode(sequence(0, nvl(link_parts, 1) - 1)) AS link_part
    FROM {vehicles} v LEFT JOIN heavy h ON h.code = v.`codigo-fabricante`
)
SELECT l.* EXCEPT (is_heavy, link_part, fit_part), v.ano, v.complemento, v.`codigo-fabricante`,
       v.fabricante AS `veiculo-fabricante`, v.marca, v.modelo
FROM linked l LEFT JOIN fitted v ON v.`codigo-fabricante` = l.`codigo-produto`
    AND v.link_part = l.link_part AND v.fit_part = l.fit_part
WHERE v.`codigo-fabricante` IS NOT NULL OR NOT l.is_heavy
"""


def _prepare_products(products: DataFrame) -> DataFrame:
    return prefix_headers(products, "produto_").withColumnRenamed(
        "produto_codigo", SELLER_CODE_COLUMN
    )


def _prepare_aliases(aliases: DataFrame) -> DataFrame:
    return aliases.select(
        col("alias").alias(SELLER_CODE_COLUMN), col(CODE).alias(ORIGINAL_CODE_COLUMN)
    )


def _prepare_vehicles(vehicles: DataFrame) -> DataFrame:
    return prefix_headers(vehicles, "veiculo_").withColumnRenamed(
        f"veiculo_{CODE}", ORIGINAL_CODE_COLUMN
    )


def strip_derivable_ids(df: DataFrame) -> DataFrame:
    """Strip vehicle IDs that can be recomputed from other gold columns, to reduce shuffle size."""
    if (_ID, "string") not in df.dtypes or not set(_ID_FIELDS) <= set(df.columns):
        return df
    return df.withColumn(_ID, compress_key(_ID, _ID_FIELDS)).withColumnRenamed(
        _ID, _SHORT_ID
    )


def restore_ids(df: DataFrame) -> DataFrame:
    """Undo :func:`strip_derivable_ids`."""
    if _SHORT_ID not in df.columns:
        return df
    return df.withColumnRenamed(_SHORT_ID, _ID).withColumn(
        _ID, decompress_key(_ID, _ID_FIELDS)
    )


def with_original_codes(products: DataFrame, aliases: DataFrame) -> DataFrame:
    """Prefix product columns with ``produto_`` and left join each alias row's manufacturer code."""
    prefixed = _prepare_products(products)
    joined = fanout_join(
        prefixed, _prepare_aliases(aliases), [SELLER_CODE_COLUMN], "left"
    )
    return joined.select(*prefixed.columns, ORIGINAL_CODE_COLUMN)


def join_catalog(
    products: DataFrame, aliases: DataFrame, vehicles: DataFrame
) -> DataFrame:
    """Left join products to aliases and vehicles, returning one row per combination."""
    products_with_codes = materialize(with_original_codes(products, aliases))
    fitments = _prepare_vehicles(vehicles)
    joined = restore_ids(
        fanout_join(
            products_with_codes,
            strip_derivable_ids(fitments),
            [ORIGINAL_CODE_COLUMN],
            "left",
        )
    )
    return joined.select(
        *products_with_codes.columns, *fitments.drop(ORIGINAL_CODE_COLUMN).columns
    )


def catalog_schema(
    products: DataFrame, aliases: DataFrame, vehicles: DataFrame
) -> StructType:
    """Return the output schema of :func:`join_catalog` without triggering a Spark job."""
    code_field = _prepare_aliases(aliases).schema[ORIGINAL_CODE_COLUMN]
    fitment_schema = _prepare_vehicles(vehicles).drop(ORIGINAL_CODE_COLUMN).schema
    return StructType(
        [*_prepare_products(products).schema, code_field, *fitment_schema]
    ).toNullable()


def with_audit_columns(
    catalog: DataFrame,
    candidate_name: str = DEFAULT_AUTHOR,
    loaded_at: datetime | None = None,
) -> DataFrame:
    """Add audit columns to the :func:`join_catalog` output and apply gold's column naming.

    ``candidate_name`` identifies who built the table.
    """
    df = with_load_time(catalog.withColumn(AUTHOR, lit(candidate_name)), loaded_at)
    return hyphenate_column_names(df).withColumnRenamed("candidate-name", AUTHOR)


def build_gold(
    lake: Lake, candidate_name: str = DEFAULT_AUTHOR, loaded_at: datetime | None = None
) -> Table:
    """Overwrite the gold table with the join of the three silver tables.

    The schema is the same whether or not the vehicle table was migrated to the safe key. The
    vehicle ID is a computed column because storing it would dominate the file size.
    """
    table_names = SILVER_PRODUCTS, SILVER_ALIAS, SILVER_VEHICLES
    products, aliases, vehicles = (load(lake.table(name)) for name in table_names)
    vehicles = vehicles if "id" in vehicles.columns else with_id(vehicles)
    table = lake.table(GOLD)
    gold_df = with_audit_columns(
        join_catalog(products, aliases, vehicles), candidate_name, loaded_at
    )
    id_column, *id_fields = (name.replace("_", "-") for name in (_ID, *_ID_FIELDS))
    table.write(gold_df, computed={id_column: hash_key_sql(id_fields)})
    return table


def query_catalog(lake: Lake, cell_rows: int = CELL_ROWS) -> DataFrame:
    """Run the gold join in SQL on the registered silver tables, without persisting the result."""

    def build_subquery(table_name: str, columns: list[str]) -> str:
        quoted = ", ".join(f"`{name.replace('_', '-')}`" for name in columns)
        return f"(SELECT {quoted} FROM {lake.table(table_name).sql_name})"

    statement = CATALOG_SQL.format(
        products=build_subquery(SILVER_PRODUCTS, [*PRODUCT_KEY, *MEASURES]),
        aliases=lake.table(SILVER_ALIAS).sql_name,
        vehicles=build_subquery(SILVER_VEHICLES, VEHICLE_FIELDS),
        cell_side=math.isqrt(cell_rows),
        tasks=get_shuffle_partitions(lake.spark),
        max_heavy=MAX_SPLIT_KEYS,
    )
    return underscore_column_names(lake.spark.sql(statement))


def prepare_silver_lake(spark: SparkSession, data_dir: str, lake: Lake | None) -> Lake:
    """Build the silver tables from ``data_dir`` in ``lake`` or a scratch lake; return that lake."""
    lake = lake or Lake.scratch(spark)
    attributes, aliases, vehicles = read_catalog(spark, data_dir)
    run_concurrently(
        spark,
        lambda: build_products(lake, attributes),
        lambda: refresh_aliases(lake, aliases),
        lambda: bootstrap_vehicles(lake, vehicles),
    )
    return lake


def product_original_codes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return products with their original manufacturer codes, before gold's vehicle join."""
    attributes, aliases = read_products(spark, data_dir)
    return with_original_codes(attributes.select(*PRODUCT_KEY).distinct(), aliases)


def gold_catalog_build(
    spark: SparkSession,
    data_dir: str,
    lake: Lake | None = None,
    candidate_name: str = DEFAULT_AUTHOR,
) -> DataFrame:
    """Build the gold table and return its fixed columns, omitting dynamic attribute columns."""
    gold_df = load(
        build_gold(prepare_silver_lake(spark, data_dir, lake), candidate_name)
    )
    measure_columns = [f"produto_{name}" for name in MEASURES]
    vehicle_columns = [name for name in gold_df.columns if name.startswith("veiculo_")]
    audit_columns = ["candidate_name", LOAD_TIME]
    return gold_df.select(
        *PRODUCT_COLUMNS,
        *measure_columns,
        ORIGINAL_CODE_COLUMN,
        *vehicle_columns,
        *audit_columns,
    )


def gold_catalog_sql(
    spark: SparkSession, data_dir: str, lake: Lake | None = None
) -> DataFrame:
    """Build the silver tables and query them in SQL for products, codes and vehicles."""
    return query_catalog(prepare_silver_lake(spark, data_dir, lake))
