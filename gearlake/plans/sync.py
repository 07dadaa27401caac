"""Incremental sync of the warehouse table with gold, without recomputing the full gold join.

Load times are unreliable for change detection, since rows can arrive late, be updated in place or
be deleted. Instead, each seller code has a digest: the sum, over its pairings, of the product, code
and vehicle hashes multiplied together. This can be computed from the inputs without building the
pairings. Only seller codes whose digest differs from the warehouse's are joined again.
"""

from collections.abc import Sequence
from datetime import UTC, datetime

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import coalesce, col, isnull, lit, pmod, xxhash64

from gearlake.columns import CODE, FITMENT_KEY, LOAD_TIME, PRODUCT_KEY, VEHICLE_YEAR
from gearlake.functions.keys import decompress_key, compress_key
from gearlake.operators.differences import apply_diff, checksum, diff_rows
from gearlake.operators.headers import load_time, underscore_column_names
from gearlake.operators.joins import (
    MAX_BROADCAST_BYTES,
    broadcast_cached,
    lookup_join,
    null_safe_join,
    row_bytes,
)
from gearlake.plans import gold
from gearlake.plans.gold import (
    AUTHOR,
    ORIGINAL_CODE_COLUMN,
    SELLER_CODE_COLUMN,
    join_catalog,
    with_audit_columns,
)
from gearlake.plans.links import get_distinct_fitments
from gearlake.plans.warehouse import publish, to_silver_frames
from gearlake.session import materialize, materialize_all, materialize_summing
from gearlake.sources.lake import Lake
from gearlake.sources.layers import WAREHOUSE
from gearlake.sources.tables import read_catalog

LAST_PUBLISHED = datetime(2024, 6, 1, tzinfo=UTC)

# Build time of the silver products. Excluded from change detection, like gold's audit columns.
_BUILT_AT = f"produto_{LOAD_TIME}"

# Rows that share this key repeat the same product column values.
_LINK_KEY = [SELLER_CODE_COLUMN, ORIGINAL_CODE_COLUMN]

# A digest has two independent parts, each modulo a prime whose square fits in a long.
_PARTS = ["_digest_a", "_digest_b"]
_PRIME = 2**31 - 1


def _hash(part: str, columns: Sequence[str | Column]) -> Column:
    return pmod(xxhash64(lit(part), *columns, *map(isnull, columns)), lit(_PRIME))


def _compute_digests(
    rows: DataFrame, key: str, *column_groups: Sequence[str]
) -> DataFrame:
    """Multiply each row's column group hashes and any existing digest, then sum per key."""

    def sum_hashes(part: str) -> Column:
        term = col(part) if part in rows.columns else lit(1)
        for columns in column_groups:
            term = term * _hash(part, columns) % _PRIME
        return (F.sum(term.cast("decimal(10, 0)")) % _PRIME).cast("long").alias(part)

    return rows.groupBy(key).agg(*map(sum_hashes, _PARTS))


def compute_seller_digests(
    products: DataFrame, aliases: DataFrame, vehicles: DataFrame
) -> DataFrame:
    """Compute the digest of each seller code's pairings from the silver rows."""
    fitment_columns = vehicles.drop(CODE).columns

    def fill_missing_digests(rows: DataFrame, *column_counts: int) -> DataFrame:
        """Give each unmatched row the digest of one pairing whose missing join sides are null."""
        for part in _PARTS:
            term = lit(1)
            for column_count in column_counts:
                term = term * _hash(part, [lit(None)] * column_count) % _PRIME
            rows = rows.withColumn(part, coalesce(part, term))
        return rows

    joined_aliases = lookup_join(
        aliases, _compute_digests(vehicles, CODE, fitment_columns), [CODE], "left"
    )
    alias_digests = _compute_digests(
        fill_missing_digests(joined_aliases, len(fitment_columns)), "alias", [CODE]
    ).toDF("codigo", *_PARTS)
    joined_products = fill_missing_digests(
        lookup_join(products, alias_digests, ["codigo"], "left"),
        1,
        len(fitment_columns),
    )
    return _compute_digests(joined_products, "codigo", products.drop(LOAD_TIME).columns)


def touched_sellers(published: DataFrame, expected_digests: DataFrame) -> DataFrame:
    """Return seller codes whose ``published`` digest differs from :func:`compute_seller_digests`."""
    columns = published.columns
    code_index = published.columns.index(ORIGINAL_CODE_COLUMN)
    actual_digests = _compute_digests(
        published,
        SELLER_CODE_COLUMN,
        columns[:code_index],
        [ORIGINAL_CODE_COLUMN],
        columns[code_index + 1 :],
    )
    return (
        diff_rows(actual_digests.toDF(*expected_digests.columns), expected_digests)
        .select("codigo")
        .distinct()
    )


def _materialize_vehicles(vehicles: DataFrame) -> DataFrame:
    """Materialize vehicle rows without storing ids that can be derived from the key columns."""
    if ("id", "string") not in vehicles.dtypes or not set(FITMENT_KEY) <= set(
        vehicles.columns
    ):
        return materialize(vehicles)
    compressed = materialize(vehicles.withColumn("id", compress_key("id", FITMENT_KEY)))
    return compressed.withColumn("id", decompress_key("id", FITMENT_KEY))


def _recompute_pairings(
    published: DataFrame,
    inputs: Sequence[DataFrame],
    seller_codes: DataFrame,
    few: bool,
) -> tuple[DataFrame, DataFrame]:
    """Recompute pairings for ``seller_codes``; return the diff and the updated ``published`` rows.

    The joins and the diff count their input before they run, so each table is first filtered to
    these codes in one scan. If the codes are ``few`` enough to broadcast, all other rows pass
    through without being hashed, compared or shuffled.
    """
    products, aliases, vehicles = inputs
    seller_codes, compressed = seller_codes.hint(
        "broadcast" if few else "merge"
    ), gold.strip_derivable_ids(published)

    def filter_by_seller(
        rows: DataFrame, join_key: str, how: str = "left_semi"
    ) -> DataFrame:
        return null_safe_join(rows, seller_codes.toDF(join_key), [join_key], how)

    products, links, actual = materialize_all(
        filter_by_seller(products, "codigo"),
        filter_by_seller(aliases, "alias"),
        filter_by_seller(compressed, SELLER_CODE_COLUMN),
    )
    matched_vehicles = _materialize_vehicles(
        vehicles.join(broadcast_cached(get_distinct_fitments(links)), CODE, "left_semi")
    )
    expected = gold.strip_derivable_ids(join_catalog(products, links, matched_vehicles))
    differences = materialize(diff_rows(actual, expected, _LINK_KEY))
    updated = gold.restore_ids(
        apply_diff(actual if few else compressed, differences, _LINK_KEY)
    )
    if few:
        updated = filter_by_seller(published, SELLER_CODE_COLUMN, "left_anti").union(
            updated
        )
    return gold.restore_ids(differences), updated


def sync_warehouse(
    lake: Lake,
    products: DataFrame,
    aliases: DataFrame,
    vehicles: DataFrame,
    verify: bool = False,
    digests: DataFrame | None = None,
) -> DataFrame:
    """Sync the warehouse table with the silver inputs; return the changed rows with a ``delta``.

    The schema evolves with the product attributes, the author is preserved, and nothing is written
    if nothing has changed. With ``verify``, the result is compared with a full rebuild before it
    is committed. Syncs of the same silver rows can reuse the output of
    :func:`compute_seller_digests` by passing it as ``digests``.
    """
    table = lake.table(WAREHOUSE)
    inputs = (products.drop(LOAD_TIME), aliases, vehicles)
    existing = table.read()
    published = existing.to(gold.catalog_schema(*inputs))

    def validate_sync(synced: DataFrame) -> dict:
        if not verify:
            return {"rows": synced.count()}
        row_count, content_hash = checksum(synced.to(published.schema))
        if (row_count, content_hash) != checksum(join_catalog(*inputs)):
            raise RuntimeError("the synced warehouse table would differ from gold")
        return {"rows": row_count}

    expected_digests = compute_seller_digests(*inputs) if digests is None else digests
    changed_codes, size_bytes = materialize_summing(
        touched_sellers(published, expected_digests), row_bytes()
    )
    columns = gold.catalog_schema(products, aliases, vehicles).names
    if not size_bytes and existing.drop(AUTHOR, LOAD_TIME).columns == columns:
        if verify:
            validate_sync(existing)
        return published.limit(0).selectExpr("*", "0L AS delta")

    differences, updated = _recompute_pairings(
        published, inputs, changed_codes, few=size_bytes <= MAX_BROADCAST_BYTES
    )
    synced = updated.withColumn(_BUILT_AT, load_time())
    (author,) = existing.select(AUTHOR).first() or [gold.DEFAULT_AUTHOR]
    table.write(
        underscore_column_names(with_audit_columns(synced.select(*columns), author)),
        validate_sync,
    )
    return differences.drop("copies")


def warehouse_incremental_sync(
    spark: SparkSession,
    data_dir: str,
    lake: Lake | None = None,
    cutoff: datetime = LAST_PUBLISHED,
) -> DataFrame:
    """Sync and verify the warehouse table, and return the pairings that were added or removed.

    If the table does not exist, it is first initialized with the rows loaded before ``cutoff``.
    """
    lake = lake or Lake.scratch(spark)
    tables = read_catalog(spark, data_dir)
    if not lake.table(WAREHOUSE).exists():
        initial_silver = to_silver_frames(
            *[rows.filter(col(LOAD_TIME) < lit(cutoff)) for rows in tables]
        )
        publish(lake, with_audit_columns(join_catalog(*initial_silver)))
    silver = to_silver_frames(*tables)
    digests = materialize(compute_seller_digests(*silver))
    changes = sync_warehouse(lake, *silver, verify=True, digests=digests)
    if not sync_warehouse(lake, *silver, digests=digests).isEmpty():
        raise RuntimeError("a second sync still found differences")
    return (
        changes.groupBy(
            *gold.PRODUCT_COLUMNS, ORIGINAL_CODE_COLUMN, *gold.FITMENT_COLUMNS
        )
        .sum("delta")
        .toDF(*PRODUCT_KEY, CODE, *VEHICLE_YEAR, "complemento", "delta")
        .filter("delta <> 0")
    )
