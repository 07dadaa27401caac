"""Test how many table scans jobs perform, and that scan optimizations preserve their results.

All test data is synthetic.
"""

import random
from contextlib import closing

import pytest

from gearlake.operators import differences, partitioning
from gearlake.plans import pulls, sync
from gearlake.plans.gold import SELLER_CODE_COLUMN, join_catalog, with_audit_columns
from gearlake.plans.vehicles import (
    estimate_merge_skew,
    rekey_vehicles,
    get_or_create_vehicle_table,
    vehicle_changes,
)
from gearlake.plans.warehouse import publish, to_silver_frames
from gearlake.sources.lake import Table
from gearlake.sources.layers import SILVER_VEHICLES, WAREHOUSE
from gearlake.sources.tables import SCHEMAS, read_catalog, read_table
from gearlake.specs import get_spec_sql
from tests.awkward import at, write_tables
from tests.support import (
    assert_matches_sql,
    assert_rows_equal,
    create_df,
    get_max_partition_fraction,
    get_physical_plan,
    collect_rows,
)


class ScanCounter:
    """Wrap a DataFrame as ``rows`` and count how many full scans Spark performs on it."""

    def __init__(self, rows):
        rows_read = self._seen = rows.sparkSession.sparkContext.accumulator(0)

        def count_rows(batches):
            for batch in batches:
                rows_read.add(batch.num_rows)
                yield batch

        self._size = rows.count()
        self.rows = rows.mapInArrow(count_rows, rows.schema)

    @property
    def passes(self):
        return self._seen.value // self._size


@pytest.fixture
def versions(monkeypatch):
    """Provide a scan counter for each lake table version a test reads, keyed by version number."""
    counters, original_read = {}, Table.read

    def read_with_counter(table, version=None):
        version = version or table.latest()
        if version.number not in counters:
            counters[version.number] = ScanCounter(original_read(table, version))
        return counters[version.number].rows

    monkeypatch.setattr(Table, "read", read_with_counter)
    return counters


def test_sync_and_rerun_share_scans(spark, lake, awkward_dir, versions, monkeypatch):
    attributes, aliases, vehicles = read_catalog(spark, awkward_dir)
    store_counter = ScanCounter(vehicles)
    monkeypatch.setattr(
        sync, "read_catalog", lambda *_: (attributes, aliases, store_counter.rows)
    )
    job = sync.warehouse_incremental_sync
    assert_matches_sql(job(spark, awkward_dir, lake), get_spec_sql(job), awkward_dir)
    # Two scans each for the old and new gold data, one for digests and one for affected codes.
    assert store_counter.passes <= 6
    # Validation against gold and the second sync each scan the committed version.
    assert versions[2].passes == 2
    table = lake.table(WAREHOUSE)
    assert table.latest().note == {"rows": table.read().count()}


@pytest.mark.parametrize("without", [[], ["id"]])
def test_sync_preserves_null_codes_duplicate_rows_and_nonstandard_ids(
    spark, lake, awkward_dir, without
):
    products, _, base_vehicles = to_silver_frames(*read_catalog(spark, awkward_dir))
    products = products.select("nome_sku", "codigo", "dt_insert")
    (seller,) = products.select("codigo").dropna().first()
    links = [("K1", seller), ("K1", seller), (None, seller), ("K1", None)]
    aliases = create_df(spark, links, "codigo_fabricante string, alias string")
    keys = [("by hand", "K1"), ("by hand", "K1"), (None, "K1"), (None, None)]
    edge_case_rows = [
        (key, 2000, "", code, None, "A", "B", at(6, 3)) for key, code in keys
    ]
    vehicles = base_vehicles.union(
        create_df(spark, edge_case_rows, base_vehicles.schema.toNullable().toDDL())
    ).drop(*without)
    table = publish(
        lake, with_audit_columns(join_catalog(products.limit(0), aliases, vehicles))
    )
    sync.sync_warehouse(lake, products, aliases, vehicles)
    expected_df = join_catalog(products, aliases, vehicles).drop("produto_dt_insert")
    assert_rows_equal(
        table.read().select(*expected_df.columns), collect_rows(expected_df)
    )
    assert table.latest().note == {"rows": expected_df.count()}


def create_small_silver_tables(spark, links):
    """Create silver DataFrames with null seller codes, a duplicate product and a duplicate vehicle."""
    products = [
        ("a", "s1"),
        ("a", "s1"),
        ("b", "s2"),
        ("c", "s3"),
        ("d", None),
        (None, None),
    ]
    vehicles = [
        ("K1", "A", None),
        ("K1", "A", None),
        ("K2", None, "B"),
        (None, "A", "B"),
    ]
    return (
        create_df(spark, products, "nome_sku string, codigo string"),
        create_df(spark, links, "codigo_fabricante string, alias string"),
        create_df(
            spark, vehicles, "codigo_fabricante string, marca string, modelo string"
        ),
    )


@pytest.mark.parametrize(("limit", "passes"), [(2**20, 3), (0, 4)])
def test_sync_with_many_deletes_copies_only_rows_of_unaffected_sellers(
    spark, lake, versions, monkeypatch, limit, passes
):
    monkeypatch.setattr(differences, "MAX_BROADCAST_BYTES", 0)
    monkeypatch.setattr(sync, "MAX_BROADCAST_BYTES", limit, raising=False)
    old_tables = create_small_silver_tables(
        spark, [("K1", "s1"), ("K1", "s2"), ("K1", "s2")]
    )
    new_tables = create_small_silver_tables(
        spark, [("K1", "s1"), ("K1", "s2"), ("K2", "s3")]
    )
    table = publish(lake, with_audit_columns(join_catalog(*old_tables)), files=1)
    scans_before = versions[1].passes
    changes = sync.sync_warehouse(lake, *new_tables, verify=True)
    # One scan each for digests, affected rows and the copy, plus a count if the codes
    # exceed the broadcast limit.
    assert versions[1].passes - scans_before == passes
    assert_rows_equal(
        changes.select(SELLER_CODE_COLUMN, "delta"), [("s2", -2), ("s3", -1), ("s3", 1)]
    )
    expected_df = join_catalog(*new_tables)
    assert_rows_equal(
        table.read().select(*expected_df.columns), collect_rows(expected_df)
    )


@pytest.fixture
def pulls_dir(tmp_path):
    """Write a vehicle store and five feed pulls with duplicates, null keys, and empty and null trims."""
    feed = []
    for day in (3, 10, 17, 24, 30):
        records = [
            ("K1", f"GL|T{day}|"),
            ("K1", None),
            (None, "GL|GL"),
            (None, ""),
            (None, None),
        ]
        pulled_at = at(6, day)
        feed += [
            (code, "Alfa", "A", "B", 2000, trims, pulled_at, pulled_at)
            for code, trims in records
        ] * 2
    store = [
        (code, None, "A", "B", 2000, "GL", at(5, 1))
        for code in ("K1", "K1", "K2", None)
    ]
    return write_tables(tmp_path, {"vehicle_feed": feed, "vehicle_store": store})


def verify_and_count_feed_scans(job, lake, data_dir, monkeypatch):
    """Assert that a feed job matches its SQL spec and return its number of feed scans."""
    feed_counter = ScanCounter(read_table(lake.spark, data_dir, "vehicle_feed"))
    monkeypatch.setattr(pulls, "read_table", lambda *_: feed_counter.rows)
    assert_matches_sql(job(lake.spark, data_dir, lake), get_spec_sql(job), data_dir)
    return feed_counter.passes


def test_backfill_does_not_rescan_feed_for_null_keys_per_pull(
    lake, pulls_dir, monkeypatch
):
    # One scan to count rows, one to find null keys, and one per merged pull.
    assert (
        verify_and_count_feed_scans(
            pulls.silver_vehicles_backfill, lake, pulls_dir, monkeypatch
        )
        <= 1 + 1 + 5
    )


def test_backfill_does_not_recount_table_on_resume(spark, lake, pulls_dir, versions):
    pulls.silver_vehicles_backfill(spark, pulls_dir, lake)
    # A merge scans a version twice, for non-null and null keys. Only version 1 is also counted.
    assert [versions[number].passes for number in range(1, 6)] == [3, 2, 2, 2, 2]


@pytest.mark.parametrize("restarted", [False, True])
def test_backfill_can_stop_mid_batch(spark, lake, pulls_dir, monkeypatch, restarted):
    monkeypatch.setattr(pulls, "BATCH_PULLS", 3)
    if restarted:
        feed = read_table(spark, pulls_dir, "vehicle_feed")
        pulls.merge_pending_pulls(
            get_or_create_vehicle_table(spark, pulls_dir, lake), feed, max_pulls=1
        )
    job = pulls.silver_vehicles_backfill
    assert_matches_sql(job(spark, pulls_dir, lake), get_spec_sql(job), pulls_dir)
    assert lake.table(SILVER_VEHICLES).latest().number == 1 + 5


def test_multi_batch_backlog_is_fully_merged(spark, lake, pulls_dir, monkeypatch):
    monkeypatch.setattr(pulls, "BATCH_PULLS", 2)
    job = pulls.silver_vehicles_backfill
    assert_matches_sql(
        job(spark, pulls_dir, lake, stop_after=0), get_spec_sql(job), pulls_dir
    )


def test_rekeyed_table_deduplicates_null_code_rows_across_pulls(spark, lake, pulls_dir):
    table = rekey_vehicles(get_or_create_vehicle_table(spark, pulls_dir, lake))
    assert (
        pulls.merge_pending_pulls(
            table, read_table(spark, pulls_dir, "vehicle_feed"), 2
        )
        == 2
    )
    null_code_df = table.read().filter("`codigo-fabricante` IS NULL")
    assert_rows_equal(null_code_df.select("complemento"), [("GL",), ("",)])


def test_per_pull_versioning_counts_clusters_once(
    lake, pulls_dir, versions, monkeypatch
):
    # One scan to count both pull sizes and clusters, and one per merged pull.
    assert (
        verify_and_count_feed_scans(
            pulls.silver_vehicles_as_of, lake, pulls_dir, monkeypatch
        )
        <= 1 + 5
    )
    # A merge scans a version twice, for non-null and null keys. Version 3 is also returned.
    assert [versions[number].passes for number in range(1, 6)] == [2, 2, 3, 2, 0]


@pytest.mark.parametrize("merged", [0, 1])
def test_pull_sizes_handle_null_keys_and_duplicate_empty_and_null_trims(
    spark, lake, merged
):
    trim_lists = [
        ("K1", "GL||", 3),
        (None, "GL|GL", 3),
        ("K1", None, 10),
        (None, "", 17),
    ]
    rows = [
        (code, None, "A", "B", 2000, trims, at(6, day))
        for code, trims, day in trim_lists
    ] * 2
    feed = create_df(
        spark,
        [*rows, ("K1", None, "A", "B", 2000, "GL", None)],
        SCHEMAS["vehicle_store"],
    )
    table = lake.table(SILVER_VEHICLES)
    pulls.merge_pending_pulls(table, feed, merged)
    with closing(pulls.PullBacklog(table, feed)) as backlog:
        assert backlog.sizes == pulls.count_trims_per_pull(feed)
        assert [size for _, size in sorted(backlog.sizes.items())] == [10, 0, 2]


LONG_NAME = "Grand New Sport Wagon Turbo"


def test_vehicle_skew_accumulated_across_pulls_is_rebalanced_in_one_shuffle(
    spark, monkeypatch
):
    monkeypatch.setattr(partitioning, "CELL_ROWS", 30)
    rows = [
        (f"K{n}", "Alfa", "A", LONG_NAME, 2000, "GL", at(6, 1 + n % 8))
        for n in range(200)
    ]
    records = create_df(spark, rows, SCHEMAS["vehicle_store"])
    skew = estimate_merge_skew(None, records, list(pulls.count_trims_per_pull(records)))
    changes = vehicle_changes(None, records, crowding=skew)
    assert get_physical_plan(changes).count("Exchange") == 1
    assert get_max_partition_fraction(changes) < 0.5


@pytest.mark.parametrize(("stored", "hot"), [(0, 0), (20, 1)])
def test_hot_keys_are_detected_by_row_count_per_merge(spark, monkeypatch, stored, hot):
    monkeypatch.setattr(partitioning, "CELL_ROWS", 30)
    rows = [("K1", "Alfa", "A", "B", 2000, "GL", at(6, 1 + n % 5)) for n in range(100)]
    trims, records = (
        create_df(spark, r, SCHEMAS["vehicle_store"]) for r in (rows[:stored], rows)
    )
    skew = estimate_merge_skew(
        trims, records, list(pulls.count_trims_per_pull(records))
    )
    assert len(skew.census.crowded) == hot


@pytest.mark.parametrize(
    "job", [pulls.silver_vehicles_as_of, pulls.silver_vehicles_backfill]
)
def test_pulls_with_skewed_vehicles_hot_keys_and_nulls_are_fully_merged(
    spark, lake, tmp_path, monkeypatch, job
):
    monkeypatch.setattr(partitioning, "CELL_ROWS", 30)
    choice = random.Random(5).choice
    year_trims = [
        (2012, "GL"),
        (20, "12GL"),
        (2, "012GL|GT"),
        (2012, "1.6|"),
        (0, ""),
        (None, "GL"),
    ]

    def make_rows(*timestamps):
        codes = ["1", "2", "3", None]
        models = ["B", LONG_NAME, LONG_NAME]
        fitments = [
            (choice(codes), choice(models), choice(year_trims)) for _ in range(60)
        ]
        fitments += [
            ("ANY", LONG_NAME, (2012, "GL|LX")),
            ("ANY", "B", year_trims[0]),
        ] * 40
        return [
            (c, choice(["Alfa", "Beta", None]), "A", m, *year_trim, *timestamps)
            for c, m, year_trim in fitments
        ]

    feed = [row for day in (3, 10) for row in make_rows(at(6, day), at(6, day))]
    data_dir = write_tables(
        tmp_path, {"vehicle_feed": feed, "vehicle_store": make_rows(at(5, 1))}
    )
    assert_matches_sql(job(spark, data_dir, lake), get_spec_sql(job), data_dir)
