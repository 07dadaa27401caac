"""Incremental loads of the silver vehicle table: backfill, mirroring and time travel.

A *pull* is one full snapshot of the compatibility service: the records that share a load time.
Pull timestamps are handled in Python as epoch microseconds to avoid time zone conversion.
"""

import math
from contextlib import closing, nullcontext
from datetime import UTC, datetime, timedelta

from pyspark.sql import Column, DataFrame, Observation, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    count,
    count_if,
    lit,
    regexp_count,
    timestamp_micros,
    unix_micros,
    zeroifnull,
)

from gearlake.columns import LOAD_TIME
from gearlake.functions.times import EPOCH, timestamp_literal, get_latest_load_time
from gearlake.operators.merge import apply_changes
from gearlake.plans.vehicles import (
    SAFE_ID,
    Crowding,
    estimate_merge_skew,
    is_keyless,
    get_keyless_records,
    mirror_vehicles,
    store_vehicles,
    get_or_create_vehicle_table,
    count_trims_per_bucket,
    vehicle_changes,
    with_id,
)
from gearlake.session import materialize, release
from gearlake.sources.lake import Lake, Table, TableVersion
from gearlake.sources.layers import SILVER_VEHICLES, load
from gearlake.sources.tables import read_table

AS_OF = datetime(2024, 6, 18, tzinfo=UTC)

MERGE_METRICS = [
    "source_rows",
    "updated_rows",
    "inserted_keys",
    "inserted_null_keys",
    "table_rows",
]

# Maximum number of pulls that share the scans preparing their merges. The limit keeps the input
# of each merge from growing with the backlog.
BATCH_PULLS = 8


def get_latest_pull(feed: DataFrame) -> DataFrame:
    """Return the latest pull's records. Its timestamp is fetched first to allow data skipping."""
    return feed.filter(col(LOAD_TIME) == timestamp_literal(get_latest_load_time(feed)))


def count_trims_per_pull(
    feed: DataFrame, bucket_counts: DataFrame | None = None
) -> dict[int, int]:
    """Count trims per pull in ``feed`` and in optional :func:`count_trims_per_bucket` output."""
    rows = feed.select(
        LOAD_TIME, (regexp_count("complemento", lit("[|]")) + 1).alias("trims")
    )
    if bucket_counts is not None:
        rows = rows.union(bucket_counts.select(LOAD_TIME, "key"))
    trim_count = zeroifnull(F.sum("trims"))
    return dict(rows.groupBy(unix_micros(LOAD_TIME)).agg(trim_count).dropna().collect())


class PullBacklog:
    """The ``sizes`` of a feed's pulls, and intermediate results shared by their merges.

    Pulls newer than the table's latest are always merged, so one scan computes both their sizes
    and their skew statistics. Older pulls need only their sizes, unless rows have arrived late.

    The ``keyless`` records and skew statistics (``crowding``) cover the last prepared ``batch``.
    """

    def __init__(self, table: Table, feed: DataFrame):
        merged_pulls = [
            version.note["pull"]
            for version in _get_lineage(table)
            if "pull" in version.note
        ]
        self._feed = feed
        self._last = max(merged_pulls, default=-math.inf)
        is_new = (
            col(LOAD_TIME) > timestamp_literal(self._last)
            if merged_pulls
            else lit(True)
        )
        self._counted = materialize(count_trims_per_bucket(feed.filter(is_new)))
        # Each pull has only one row per bucket regardless of size, so coalesce to avoid a shuffle.
        self.sizes = count_trims_per_pull(
            feed.filter(~is_new), self._counted.coalesce(1)
        )
        self.batch: list[int] = []
        self.keyless = get_keyless_records(feed)
        self.crowding: Crowding | None = None

    def prepare(
        self, batch: list[int], existing: DataFrame | None, insert_keyless: bool
    ) -> None:
        """Run the shared scans for merging a ``batch`` of consecutive pulls into ``existing``."""
        release(self.keyless)
        in_batch = col(LOAD_TIME).between(
            timestamp_literal(batch[0]), timestamp_literal(batch[-1])
        )
        records = self._feed.filter(in_batch)
        self.batch, self.keyless, self.crowding = (
            batch,
            get_keyless_records(records),
            None,
        )
        # A rekeyed table needs only a join, and a single pull has no keyless scan to share.
        if existing is not None and SAFE_ID in existing.columns:
            return
        if insert_keyless and len(batch) > 1:
            self.keyless = materialize(self.keyless)
        bucket_counts = (
            self._counted.filter(in_batch).coalesce(1)
            if batch[0] > self._last
            else None
        )
        self.crowding = estimate_merge_skew(existing, records, batch, bucket_counts)

    def close(self) -> None:
        """Release the materialized intermediate results."""
        release(self._counted, self.keyless)


def merge_pending_pulls(
    table: Table,
    feed: DataFrame,
    max_pulls: int | None = None,
    insert_keyless: bool = True,
    backlog: PullBacklog | None = None,
) -> int:
    """Merge pending pulls into the table, oldest first, and return the number merged.

    Each pull becomes one table version, with its timestamp and metrics committed alongside its
    rows. A run can therefore stop at any point, or after ``max_pulls``, and the next one resumes.
    If a merged pull has late-arriving rows, it and all later pulls are replayed on top of the
    preceding version.

    Calls on the same table and feed can share scans through a ``backlog``, whose batches then
    extend past ``max_pulls``. Pending pulls are always determined from the table's history.
    """
    with (
        nullcontext(backlog) if backlog else closing(PullBacklog(table, feed))
    ) as active_backlog:
        base_version, pending = _plan_resume(_get_lineage(table), active_backlog.sizes)
        pulls_to_merge = pending[:max_pulls]
        pulls_to_prepare = pending if backlog else pulls_to_merge
        for index, pull in enumerate(pulls_to_merge):
            existing = load(table, base_version) if base_version else None
            if pull not in active_backlog.batch:
                active_backlog.prepare(
                    pulls_to_prepare[index : index + BATCH_PULLS],
                    existing,
                    insert_keyless,
                )
            source_count, in_pull = active_backlog.sizes[pull], col(
                LOAD_TIME
            ) == timestamp_literal(pull)
            existing_count = (
                base_version.note.get("table_rows", math.inf) if base_version else 0
            )
            changes = vehicle_changes(
                existing,
                feed.filter(in_pull),
                insert_keyless,
                keyless=active_backlog.keyless.filter(in_pull),
                crowding=(
                    active_backlog.crowding.at_most(existing_count + source_count)
                    if active_backlog.crowding
                    else None
                ),
            )
            note = {
                "pull": pull,
                "source_rows": source_count,
                "base": base_version.number if base_version else 0,
            }
            _commit_pull(table, changes, note)
            base_version = table.latest()
    return len(pulls_to_merge)


def _get_lineage(table: Table) -> list[TableVersion]:
    """Return the latest table version and its ancestors, newest first."""
    lineage, parent_number = [], None
    for version in table.history():
        if parent_number in (None, version.number):
            lineage.append(version)
            parent_number = version.note.get("base", version.number - 1)
    return lineage


def _plan_resume(
    lineage: list[TableVersion], feed_counts: dict[int, int]
) -> tuple[TableVersion | None, list[int]]:
    """Return the base version and the pulls to merge, given the feed's row count per pull."""
    merged_counts = {
        v.note["pull"]: v.note["source_rows"] for v in lineage if "pull" in v.note
    }
    first_pending = min(
        (
            pull
            for pull in feed_counts
            if feed_counts[pull] > merged_counts.get(pull, -1)
        ),
        default=None,
    )
    if first_pending is None:
        return None, []
    pulls_to_replay = [pull for pull in merged_counts if pull >= first_pending]
    superseded = lineage[: len(pulls_to_replay)]
    retained = lineage[len(pulls_to_replay) :]
    if any("pull" not in version.note for version in superseded):
        raise ValueError(
            "rows have arrived late, but another job has changed the table since"
        )
    if any(feed_counts.get(pull, -1) < merged_counts[pull] for pull in pulls_to_replay):
        raise ValueError(
            "rows have arrived late, but the feed lacks rows of a later pull"
        )
    return retained[0] if retained else None, sorted(
        pull for pull in feed_counts if pull >= first_pending
    )


def _commit_pull(table: Table, changes: DataFrame, note: dict) -> None:
    observation = Observation()
    is_inserted = col("action") == "inserted"
    observed_changes = changes.observe(
        observation,
        count_if(col("action") == "updated").alias("updated_rows"),
        count_if(is_inserted & ~is_keyless()).alias("inserted_keys"),
        count_if(is_inserted & is_keyless()).alias("inserted_null_keys"),
        count("*").alias("table_rows"),
    )
    store_vehicles(
        table, apply_changes(observed_changes), lambda _: note | observation.get
    )


def read_merge_log(table: Table) -> DataFrame:
    """Return one row per merged pull, with the merge metrics from its commit metadata."""
    notes = [version.note for version in _get_lineage(table) if "pull" in version.note]
    schema = ", ".join(f"{name} bigint" for name in ["pull", *MERGE_METRICS])
    log = table.spark.createDataFrame(notes, schema)
    return log.select(timestamp_micros("pull").alias(LOAD_TIME), *MERGE_METRICS)


def read_vehicles_as_of(table: Table, moment: datetime) -> DataFrame | None:
    """Read the table as of the last pull at or before ``moment``; return None if there is none."""
    for version in _get_lineage(table):
        pull = version.note.get("pull")
        if pull is not None and EPOCH + timedelta(microseconds=pull) <= moment:
            return load(table, version)
    return None


def silver_vehicles_mirror(
    spark: SparkSession,
    data_dir: str,
    lake: Lake | None = None,
    max_deleted_share: float = 1.0,
) -> DataFrame:
    """Mirror the latest pull into the silver vehicle table and return the change set."""
    snapshot = get_latest_pull(read_table(spark, data_dir, "vehicle_feed"))
    table = get_or_create_vehicle_table(spark, data_dir, lake)
    return load(mirror_vehicles(table.lake, snapshot, max_deleted_share))


def silver_vehicles_backfill(
    spark: SparkSession, data_dir: str, lake: Lake | None = None, stop_after: int = 2
) -> DataFrame:
    """Backfill all pulls in order, stopping and resuming once, and return per-pull metrics."""
    table = get_or_create_vehicle_table(spark, data_dir, lake)
    feed = read_table(spark, data_dir, "vehicle_feed")
    with closing(PullBacklog(table, feed)) as backlog:
        merge_pending_pulls(table, feed, max_pulls=stop_after, backlog=backlog)
        merge_pending_pulls(table, feed, backlog=backlog)
    return read_merge_log(table)


def silver_vehicles_as_of(
    spark: SparkSession,
    data_dir: str,
    lake: Lake | None = None,
    moment: datetime = AS_OF,
) -> DataFrame:
    """Write one silver vehicle table version per pull and return the table as of ``moment``."""
    table = (lake or Lake.scratch(spark)).table(SILVER_VEHICLES)
    feed = read_table(spark, data_dir, "vehicle_feed")
    merge_pending_pulls(table, feed, insert_keyless=False)
    rows = read_vehicles_as_of(table, moment)
    return with_id(feed.limit(0)) if rows is None else rows
