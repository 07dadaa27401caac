"""Bronze to silver for vehicles: one row per trim, keyed by hash and merged into the table."""

from collections import Counter
from collections.abc import Sequence
from dataclasses import dataclass, replace

from pyspark.sql import Column, DataFrame, Observation, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    col,
    concat,
    count,
    count_if,
    explode,
    greatest,
    isnotnull,
    lit,
    octet_length,
    split,
    struct,
    substr,
    substring,
    when,
)

from gearlake.columns import CODE, FITMENT_KEY, LOAD_TIME, VEHICLE, VEHICLE_FIELDS
from gearlake.functions.keys import (
    hash_key,
    hash_key_sql,
    concat_key_fields,
    null_safe_key,
)
from gearlake.functions.nulls import any_null
from gearlake.functions.times import timestamp_literal
from gearlake.operators.headers import hyphenate_column_names
from gearlake.operators.merge import (
    INCOMING,
    deduplicate_by_key,
    merge_changes,
    merge_sorted,
    require_unique,
    apply_changes,
)
from gearlake.operators.partitioning import (
    CLUSTER_COLUMN,
    ShuffleStats,
    Transform,
    hash_bucket,
    transform_clustered,
    find_skewed_buckets,
)
from gearlake.operators.reshape import explode_delimited
from gearlake.session import run_concurrently
from gearlake.sources.lake import Lake, CommitMetadata, Table
from gearlake.sources.layers import SILVER_VEHICLES, load, store
from gearlake.sources.tables import read_records, read_table

VALUE_COLUMNS = ["ano", "complemento", CODE, "fabricante", "marca", "modelo", LOAD_TIME]
SAFE_ID = "safe_id"
_DEDUP_ORDER = [LOAD_TIME, "fabricante"]

KEYLESS_TABLE = "quarantine/keyless_vehicles"
CHANGES_TABLE = "silver/vehicle_changes"

# Rows are clustered by this many trailing bytes of the concatenated key. Equal ids share the suffix
# regardless of field boundaries, as do most years and trims of the same code and vehicle.
KEY_SUFFIX_LENGTH = 24

# Skewed clusters are split by the key without this many leading characters, usually the year.
KEY_PREFIX_LENGTH = 4


@dataclass(frozen=True)
class Crowding:
    """Merge skew: key suffix buckets to split (``common``) and post-split stats (``census``)."""

    common: list[int]
    census: ShuffleStats

    def at_most(self, max_rows: float) -> "Crowding":
        """Return a copy with the estimated row count capped at ``max_rows``."""
        return replace(
            self, census=replace(self.census, size=min(max_rows, self.census.size))
        )


def is_keyless() -> Column:
    """Return a predicate for rows that have no id because a key column is null."""
    return any_null(FITMENT_KEY)


def split_trims(records: DataFrame) -> DataFrame:
    """Explode ``complemento`` into one row per trim, dropping records where it is null."""
    return explode_delimited(records, "complemento", "|")


def with_id(trims: DataFrame, *extra_columns: str) -> DataFrame:
    """Add the hash id to single-trim rows and project them to the silver schema."""
    return trims.select(
        hash_key(FITMENT_KEY).alias("id"), *VALUE_COLUMNS, *extra_columns
    )


def latest_per_id(rows: DataFrame) -> DataFrame:
    """Keep the latest silver row per id, breaking ties by manufacturer, then the other columns."""
    return deduplicate_by_key(rows, ["id"], _DEDUP_ORDER)


def get_latest_keyed_rows(records: DataFrame) -> DataFrame:
    """Return the latest silver row for each id in the bronze records.

    Most records repeat in every pull, so they are deduplicated before being exploded and hashed.
    """
    grouped = records.filter(~is_keyless()).groupBy(*VEHICLE_FIELDS)
    return latest_per_id(
        with_id(split_trims(grouped.agg(F.max(LOAD_TIME).alias(LOAD_TIME))))
    )


def get_keyless_records(records: DataFrame) -> DataFrame:
    """Return the bronze records that produce rows in :func:`get_keyless_rows`."""
    return records.filter(is_keyless() & isnotnull("complemento")).select(
        *VALUE_COLUMNS
    )


def get_keyless_rows(records: DataFrame) -> DataFrame:
    """Return the silver rows with a null id, including duplicates."""
    return with_id(split_trims(records.filter(is_keyless())))


def bootstrap_vehicles(lake: Lake, trims: DataFrame) -> Table:
    """Create the silver table, if it is missing, from a copy with one trim per row but no ids."""
    table = lake.table(SILVER_VEHICLES)
    if table.exists():
        table.register()
        return table
    return store(table, with_id(trims))


def _load_if_exists(table: Table) -> DataFrame | None:
    return load(table) if table.exists() else None


def store_vehicles(table: Table, rows: DataFrame, note: CommitMetadata = None) -> Table:
    """Overwrite a table with silver rows. Ids are computed, as they would dominate storage."""
    key_columns = [name.replace("_", "-") for name in FITMENT_KEY]
    computed_columns = (
        {"id": hash_key_sql(key_columns)} if "id" in rows.columns else None
    )
    table.write(hyphenate_column_names(rows), note, computed=computed_columns)
    return table


def _key_suffix() -> Column:
    return substring(
        concat_key_fields(FITMENT_KEY).cast("binary"),
        -KEY_SUFFIX_LENGTH,
        KEY_SUFFIX_LENGTH,
    )


def _key_without_prefix() -> Column:
    return substr(concat_key_fields(FITMENT_KEY), lit(KEY_PREFIX_LENGTH + 1)).cast(
        "binary"
    )


def _explode_matching_trims(rows: DataFrame, condition: Column) -> DataFrame:
    trim_array = when(condition, split("complemento", r"\|")).otherwise(
        array("complemento")
    )
    return rows.withColumn("complemento", explode(trim_array))


def _prepare_merge_side(rows: DataFrame, incoming: bool) -> DataFrame:
    return rows.filter(~is_keyless()).select(
        *VALUE_COLUMNS, lit(incoming).alias(INCOMING)
    )


def _assign_buckets(trims: DataFrame) -> DataFrame:
    """Emit a count of 1 per trim for its key suffix (``ending``) bucket and its ``key`` bucket."""
    key_exprs = {"ending": _key_suffix(), "key": _key_without_prefix()}
    buckets = {
        kind: when(~is_keyless(), hash_bucket(expr)) for kind, expr in key_exprs.items()
    }
    return (
        trims.withColumns(buckets | {"one": isnotnull("complemento").cast("long")})
        .unpivot([LOAD_TIME, "one"], list(key_exprs), "kind", "bucket")
        .withColumns(
            {kind: F.expr(f"if(kind = '{kind}', one, 0)") for kind in key_exprs}
        )
        .select(LOAD_TIME, "bucket", *key_exprs)
    )


def count_trims_per_bucket(records: DataFrame) -> DataFrame:
    """Count trims per pull and ``bucket``, both by key suffix (``ending``) and by ``key``.

    Trims without an id are counted in a null bucket. A pull with no trims still gets a row.
    """
    rows = _assign_buckets(
        explode_delimited(records, "complemento", "|", position="position")
    )
    return rows.groupBy(LOAD_TIME, "bucket").sum("ending", "key").toDF(*rows.columns)


def estimate_merge_skew(
    existing: DataFrame | None,
    records: DataFrame,
    pulls: Sequence[int],
    bucket_counts: DataFrame | None = None,
) -> Crowding:
    """Estimate skew once for merging the ``pulls`` in ``records`` sequentially into ``existing``.

    Each pull may add new keys with the same suffix, so suffix counts are summed over all pulls.
    Duplicates of a key collapse to one table row, so hot key detection uses the per-pull maximum.

    Pass :func:`count_trims_per_bucket` output as ``bucket_counts`` to avoid scanning ``records``.
    """

    def count_keys_where(condition: Column) -> Column:
        return F.sum(when(condition, col("key")).otherwise(0))

    rows = (
        count_trims_per_bucket(records) if bucket_counts is None else bucket_counts
    ).withColumn(INCOMING, lit(True))
    if existing is not None:
        rows = rows.union(_assign_buckets(existing).withColumn(INCOMING, lit(False)))
    is_incoming = col(INCOMING)
    pull_counts = [
        count_keys_where(is_incoming & (col(LOAD_TIME) == timestamp_literal(pull)))
        for pull in pulls
    ]
    peak_count = count_keys_where(~is_incoming) + greatest(lit(0), *pull_counts)
    counts = (
        rows.dropna(subset=["bucket"])
        .groupBy("bucket")
        .agg(F.sum("ending").alias("overall"), peak_count.alias("at_once"))
        .collect()
    )
    suffix_counts = Counter({row.bucket: row.overall for row in counts})
    key_counts = Counter({row.bucket: row.at_once for row in counts})
    shuffle_input = _prepare_merge_side(records, incoming=True)
    skewed_buckets = find_skewed_buckets(
        shuffle_input, key_counts.total(), suffix_counts
    )
    hot_key_buckets = (
        find_skewed_buckets(shuffle_input, key_counts.total(), key_counts)
        if skewed_buckets
        else []
    )
    return Crowding(
        skewed_buckets, ShuffleStats(suffix_counts.total(), hot_key_buckets)
    )


def transform_clustered_trims(
    existing: DataFrame,
    records: DataFrame,
    transform: Transform,
    skew_transform: Transform | None = None,
    crowding: Crowding | None = None,
) -> DataFrame:
    """Run :func:`transform_clustered` on the keyed trims in ``existing`` and bronze ``records``.

    ``transform`` receives rows with the concatenated key in ``text``, and those from ``records``
    are flagged ``INCOMING``. Trim lists are exploded after the shuffle unless the key suffix
    overlaps them.

    A long vehicle name fills the key suffix, so its cluster grows with the number of codes.
    Skewed clusters are therefore split again, leaving only hot keys for ``skew_transform``. If
    skew statistics are passed as ``crowding``, counting is skipped and a single shuffle suffices.
    """

    def with_exploded_trims(func: Transform) -> Transform:
        key_text = concat_key_fields(FITMENT_KEY)
        return lambda rows: func(
            _explode_matching_trims(rows, col(INCOMING)).withColumn("text", key_text)
        )

    def split_skewed_clusters(rows: DataFrame) -> DataFrame:
        return transform_clustered(
            rows, [_key_without_prefix()], transform, skew_transform
        )

    target = _prepare_merge_side(existing, incoming=False)
    source = _prepare_merge_side(records, incoming=True)
    suffix_overlaps_trim = octet_length(concat(CODE, *VEHICLE)) < KEY_SUFFIX_LENGTH
    if crowding is not None:
        is_skewed = hash_bucket(_key_suffix()).isin(crowding.common)
        return transform_clustered(
            target.union(
                _explode_matching_trims(source, suffix_overlaps_trim | is_skewed)
            ),
            [when(is_skewed, _key_without_prefix()).otherwise(_key_suffix())],
            with_exploded_trims(transform),
            with_exploded_trims(skew_transform or transform),
            census=crowding.census,
        )
    separator_count = F.expr(
        "octet_length(complemento) - octet_length(replace(complemento, '|'))"
    )
    return transform_clustered(
        target.union(_explode_matching_trims(source, suffix_overlaps_trim)),
        [_key_suffix()],
        with_exploded_trims(transform),
        with_exploded_trims(split_skewed_clusters),
        weight=separator_count + 1,
    )


def _compute_keyed_changes(
    target: DataFrame, records: DataFrame, mirror: bool, crowding: Crowding | None
) -> DataFrame:
    def merge_by_sort(rows: DataFrame) -> DataFrame:
        changes = merge_sorted(rows, [CLUSTER_COLUMN, "text"], _DEDUP_ORDER, mirror)
        return with_id(changes, "action")

    def merge_by_join(rows: DataFrame) -> DataFrame:
        existing = with_id(rows.filter(~col(INCOMING)))
        incoming = get_latest_keyed_rows(rows.filter(INCOMING))
        return merge_changes(existing, incoming, "id", mirror)

    changes = transform_clustered_trims(
        target, records, merge_by_sort, merge_by_join, crowding
    )
    return changes.select("action", *target.columns)


def vehicle_changes(
    existing: DataFrame | None,
    records: DataFrame,
    insert_keyless: bool = True,
    mirror: bool = False,
    keyless: DataFrame | None = None,
    crowding: Crowding | None = None,
) -> DataFrame:
    """Compute the change set for merging bronze records into the ``existing`` silver rows, if any.

    Rows without an id never match, so they bypass the join and are reinserted on every merge. A
    table rekeyed by :func:`deduplicate_by_safe_id` is joined on its safe id, which is never null.

    Passing :func:`get_keyless_records` output as ``keyless`` saves a scan of ``records``. Passing
    ``crowding`` from :func:`estimate_merge_skew` saves at least one scan of both sides.
    """
    target = with_id(records.limit(0)) if existing is None else existing
    if SAFE_ID in target.columns:
        source = records if insert_keyless else records.filter(~is_keyless())
        return merge_changes(
            target, deduplicate_by_safe_id(split_trims(source)), SAFE_ID, mirror
        )
    unmatched = target.filter(is_keyless()).select(
        lit("deleted" if mirror else "kept"), "*"
    )
    changes = _compute_keyed_changes(target, records, mirror, crowding).union(unmatched)
    if not insert_keyless:
        return changes
    inserted = get_keyless_rows(records if keyless is None else keyless)
    return changes.unionByName(inserted.withColumn("action", lit("inserted")))


def merge_vehicles(
    lake: Lake,
    records: DataFrame,
    quarantine_keyless: bool = False,
    strict: bool = False,
) -> Table:
    """Upsert bronze records into the silver table, creating it if it is missing.

    ``quarantine_keyless`` writes rows without an id to the quarantine table instead. With
    ``strict``, a duplicate id fails the merge; otherwise the latest row is kept.
    """
    table = lake.table(SILVER_VEHICLES)
    if strict:
        require_unique(with_id(split_trims(records)), "id")
    changes = vehicle_changes(
        _load_if_exists(table), records, insert_keyless=not quarantine_keyless
    )
    writes = [lambda: store_vehicles(table, apply_changes(changes))]
    if quarantine_keyless:
        writes.append(
            lambda: store(lake.table(KEYLESS_TABLE), get_keyless_rows(records))
        )
    run_concurrently(lake.spark, *writes)
    return table


def mirror_vehicles(
    lake: Lake, listing: DataFrame, max_deleted_share: float = 1.0
) -> Table:
    """Mirror the full snapshot ``listing`` into the silver table and return the changes table.

    A truncated snapshot could empty the table, so a ValueError is raised if more than
    ``max_deleted_share`` of the existing rows would be deleted.
    """
    table = lake.table(SILVER_VEHICLES)
    observation = Observation()
    metrics = [
        count_if(col("action") == action).alias(action)
        for action in ("updated", "deleted")
    ]

    def check_delete_threshold(_: DataFrame) -> dict:
        deleted_count = observation.get["deleted"]
        existing_count = sum(observation.get.values())
        if deleted_count > max_deleted_share * existing_count:
            raise ValueError(
                f"the listing would delete {deleted_count} of {existing_count} rows"
            )
        return observation.get

    changes = vehicle_changes(_load_if_exists(table), listing, mirror=True).observe(
        observation, *metrics
    )
    changes_table = store_vehicles(
        lake.table(CHANGES_TABLE), changes, check_delete_threshold
    )
    store_vehicles(table, apply_changes(load(changes_table)))
    return changes_table


def deduplicate_by_safe_id(trims: DataFrame) -> DataFrame:
    """Deduplicate fitments, adding an unambiguous null-safe key and a row count in ``copies``."""
    aggregated = trims.groupBy(*FITMENT_KEY).agg(
        F.max(struct(LOAD_TIME, "fabricante")).alias("latest"),
        count("*").alias("copies"),
    )
    flattened = aggregated.select("*", "latest.*")
    return flattened.select(
        null_safe_key(FITMENT_KEY).alias(SAFE_ID), *VALUE_COLUMNS, "copies"
    )


def rekey_vehicles(table: Table) -> Table:
    """Rewrite the silver table with :func:`deduplicate_by_safe_id` unless already migrated."""
    rows = load(table)
    return (
        table if SAFE_ID in rows.columns else store(table, deduplicate_by_safe_id(rows))
    )


def get_or_create_vehicle_table(
    spark: SparkSession, data_dir: str, lake: Lake | None
) -> Table:
    """Get the silver table of ``lake`` or a scratch lake; create it from ``data_dir`` if needed."""
    return bootstrap_vehicles(
        lake or Lake.scratch(spark), read_table(spark, data_dir, "vehicle_store")
    )


def silver_vehicles_upsert(
    spark: SparkSession, data_dir: str, lake: Lake | None = None
) -> DataFrame:
    """Upsert the whole feed into the existing silver vehicle table and return the table."""
    table = get_or_create_vehicle_table(spark, data_dir, lake)
    return load(merge_vehicles(table.lake, read_records(spark, data_dir)))


def silver_vehicles_first_load(
    spark: SparkSession, data_dir: str, lake: Lake | None = None
) -> DataFrame:
    """Create the silver vehicle table from the feed, quarantining rows that have no id."""
    feed = read_records(spark, data_dir)
    return load(
        merge_vehicles(lake or Lake.scratch(spark), feed, quarantine_keyless=True)
    )


def vehicle_store_rekey(
    spark: SparkSession, data_dir: str, lake: Lake | None = None
) -> DataFrame:
    """Migrate the silver vehicle table to the null-safe key, removing accumulated duplicates."""
    return load(rekey_vehicles(get_or_create_vehicle_table(spark, data_dir, lake)))


def vehicle_trims_split(spark: SparkSession, data_dir: str) -> DataFrame:
    """Explode the feed's trim lists into rows with an id and position, retaining null lists."""
    feed = read_records(spark, data_dir)
    return with_id(
        explode_delimited(feed, "complemento", "|", position="position"), "position"
    )
