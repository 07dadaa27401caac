"""Tests for silver job outputs, failure recovery and idempotency."""

import random
from dataclasses import replace
from datetime import timedelta

import pytest

from gearlake.columns import MEASURES
from gearlake.plans import history, pulls, vehicles
from gearlake.plans.aliases import silver_alias_refresh
from gearlake.plans.catalog import RunInterrupted, interrupt_before_commit
from gearlake.plans.products import build_products
from gearlake.sources.layers import SILVER_ALIAS, SILVER_VEHICLES, load
from gearlake.sources.tables import SCHEMAS, read_table
from gearlake.specs import get_spec_sql
from tests.awkward import at, write_tables
from tests.support import assert_matches_sql, assert_rows_equal, create_df, collect_rows


def create_feed_df(spark, *records):
    """Create a bronze feed for one code and vehicle from ``(maker, trims, day in June)`` tuples."""
    rows = [
        ("K1", maker, "A", "B", 2000, trims, at(6, day), at(6, day))
        for maker, trims, day in records
    ]
    return create_df(spark, rows, SCHEMAS["vehicle_feed"])


def makers(table):
    return load(table).select("complemento", "fabricante")


def test_alias_refresh_overwrites_silver_table(spark, lake, awkward_dir):
    table = lake.table(SILVER_ALIAS)
    table.write(spark.range(1000))
    silver_alias_refresh(spark, awkward_dir, lake)
    registered_df = spark.table(table.sql_name)
    assert registered_df.columns == ["codigo-fabricante", "alias", "dt-insert"]
    assert_rows_equal(
        registered_df, collect_rows(read_table(spark, awkward_dir, "code_aliases"))
    )


def test_products_include_all_measures_and_avoid_key_column_collisions(spark, lake):
    attributes = [
        ("Fabricante", "Próprio"),
        ("COR", "Preto"),
        ("Cor", "Azul"),
        ("%", "5"),
    ]
    product = "Mola", "Alfa", "7", None, "Molas"
    rows = [
        (i, *product, *attribute, at(6, 1)) for i, attribute in enumerate(attributes)
    ]
    table = build_products(lake, create_df(spark, rows, SCHEMAS["product_attributes"]))
    products_df = spark.table(table.sql_name)
    measure_columns = [name for name, dtype in products_df.dtypes if dtype == "float"]
    assert measure_columns == [name.replace("_", "-") for name in MEASURES]
    text_df = products_df.select("fabricante", "fabricante--atributo", "cor")
    assert_rows_equal(text_df, [("Alfa", "Próprio", "Preto")])


def test_upsert_is_idempotent_for_non_null_ids(spark, lake, awkward_dir):
    first_df = vehicles.silver_vehicles_upsert(spark, awkward_dir, lake)
    second_df = vehicles.silver_vehicles_upsert(spark, awkward_dir, lake)
    assert_rows_equal(
        second_df.filter("id IS NOT NULL"),
        collect_rows(first_df.filter("id IS NOT NULL")),
    )


def test_first_load_quarantines_null_keys_and_is_idempotent(spark, lake, awkward_dir):
    first_df = vehicles.silver_vehicles_first_load(spark, awkward_dir, lake)
    assert_rows_equal(
        vehicles.silver_vehicles_first_load(spark, awkward_dir, lake),
        collect_rows(first_df),
    )
    trims_df = vehicles.vehicle_trims_split(spark, awkward_dir)
    null_key_df = trims_df.filter("id IS NULL AND position IS NOT NULL").drop(
        "position"
    )
    assert_rows_equal(
        lake.table(vehicles.KEYLESS_TABLE).read(), collect_rows(null_key_df)
    )


@pytest.mark.parametrize("merge", [vehicles.merge_vehicles, vehicles.mirror_vehicles])
def test_failed_merge_leaves_table_unchanged(spark, lake, merge):
    table = vehicles.merge_vehicles(lake, create_feed_df(spark, ("Alfa", "GL|GT", 3)))
    failing_lake = replace(lake, before_commit=interrupt_before_commit(SILVER_VEHICLES))
    with pytest.raises(RunInterrupted):
        merge(failing_lake, create_feed_df(spark, ("Beta", "GL", 10)))
    assert_rows_equal(makers(table), [("GL", "Alfa"), ("GT", "Alfa")])
    assert_rows_equal(spark.table(table.sql_name), collect_rows(table.read()))


def test_strict_merge_rejects_duplicate_ids(spark, lake):
    duplicates_df = create_feed_df(spark, ("Alfa", "GL|GT", 3), ("Beta", "GT", 3))
    with pytest.raises(ValueError, match="occurs 2 times"):
        vehicles.merge_vehicles(lake, duplicates_df, strict=True)
    table = vehicles.merge_vehicles(lake, duplicates_df)
    assert_rows_equal(makers(table), [("GL", "Alfa"), ("GT", "Beta")])


def test_mirror_matches_snapshot_unless_delete_threshold_is_exceeded(spark, lake):
    table = vehicles.merge_vehicles(lake, create_feed_df(spark, ("Alfa", "GL|GT", 3)))
    snapshot_df = create_feed_df(spark, ("Beta", "GL|LX", 10))
    with pytest.raises(ValueError, match="would delete 1 of 2 rows"):
        vehicles.mirror_vehicles(lake, snapshot_df, max_deleted_share=0.4)
    assert_rows_equal(makers(table), [("GL", "Alfa"), ("GT", "Alfa")])
    vehicles.mirror_vehicles(lake, snapshot_df, max_deleted_share=0.5)
    assert_rows_equal(makers(table), [("GL", "Beta"), ("LX", "Beta")])


def test_backfill_resumes_from_failed_pull(spark, lake):
    feed_df = create_feed_df(
        spark, ("Alfa", "GL|GL", 3), ("Beta", "GL|GT", 10), ("Gama", None, 17)
    )
    table = lake.table(SILVER_VEHICLES)
    assert pulls.merge_pending_pulls(table, feed_df, max_pulls=1) == 1
    failing_lake = replace(lake, before_commit=interrupt_before_commit(SILVER_VEHICLES))
    with pytest.raises(RunInterrupted):
        pulls.merge_pending_pulls(failing_lake.table(SILVER_VEHICLES), feed_df)
    assert pulls.merge_pending_pulls(table, feed_df) == 2
    assert pulls.merge_pending_pulls(table, feed_df) == 0
    counts = [
        (at(6, 3), 2, 0, 1, 0, 1),
        (at(6, 10), 2, 1, 1, 0, 2),
        (at(6, 17), 0, 0, 0, 0, 2),
    ]
    assert_rows_equal(pulls.read_merge_log(table), counts)

    before_second_pull = at(6, 10) - timedelta(microseconds=1)
    assert_rows_equal(
        pulls.read_vehicles_as_of(table, before_second_pull).select("fabricante"),
        [("Alfa",)],
    )
    assert_rows_equal(
        pulls.read_vehicles_as_of(table, at(6, 10)).select("fabricante"),
        [("Beta",)] * 2,
    )
    assert pulls.read_vehicles_as_of(table, at(6, 2)) is None


def test_merging_late_arriving_rows_matches_single_run(spark, lake):
    on_time_records = [("Alfa", "GL", 3), ("Beta", "GL", 10), ("Gama", "GL|LX", 24)]
    full_feed_df = create_feed_df(
        spark, *on_time_records, ("Beta", "GT|LX", 10), ("Delta", "GT", 17)
    )
    table = lake.table(SILVER_VEHICLES)
    pulls.merge_pending_pulls(table, create_feed_df(spark, *on_time_records))
    with pytest.raises(ValueError, match="lacks rows of a later pull"):
        pulls.merge_pending_pulls(table, full_feed_df.filter("fabricante <> 'Gama'"))
    assert [
        pulls.merge_pending_pulls(table, full_feed_df, limit) for limit in (1, 9, 9)
    ] == [1, 2, 0]
    counts = {
        3: (1, 0, 1, 0, 1),
        10: (3, 1, 2, 0, 3),
        17: (1, 1, 0, 0, 3),
        24: (2, 2, 0, 0, 3),
    }
    assert_rows_equal(
        pulls.read_merge_log(table), [(at(6, day), *row) for day, row in counts.items()]
    )
    assert_rows_equal(makers(table), [("GL", "Gama"), ("GT", "Delta"), ("LX", "Gama")])
    assert_rows_equal(
        pulls.read_vehicles_as_of(table, at(6, 11)).select("fabricante"),
        [("Beta",)] * 3,
    )


def test_merges_after_rekeying_do_not_reintroduce_duplicates(spark, lake):
    null_key_df = create_feed_df(spark, ("Alfa", "GL", 3)).replace("B", None)
    for _ in range(2):
        table = vehicles.merge_vehicles(lake, null_key_df)
    previous_version = table.latest()
    vehicles.rekey_vehicles(vehicles.rekey_vehicles(table))
    assert table.read(previous_version).count() == 2
    for _ in range(2):
        vehicles.merge_vehicles(
            lake, create_feed_df(spark, ("Beta", "GL|GT", 10)).replace("B", None)
        )
    assert_rows_equal(makers(table), [("GL", "Beta"), ("GT", "Beta")])


@pytest.mark.parametrize("job", [history.vehicle_pull_changes, history.fitment_history])
def test_history_handles_pulls_spanning_multiple_bitmasks(spark, tmp_path, job):
    rng = random.Random(8)
    pull_times = [
        at(1, 1) + timedelta(days=day) for day in range(3 * history.PULLS_PER_MASK + 1)
    ]
    probabilities = {
        ("Alfa", "GL|GT"): 0.9,
        ("Alfa", "GL"): 0.5,
        ("Beta", "GT|LX"): 0.1,
        (None, "LX|"): 1,
    }
    feed_rows = [
        (code, maker, "A", None, 2000, trims, pull_time, pull_time)
        for pull_time in pull_times
        for code in ("K1", "K2", "K3", None)
        for (maker, trims), probability in probabilities.items()
        if rng.random() < probability
    ]
    data_dir = write_tables(tmp_path, {"vehicle_feed": feed_rows})
    assert_matches_sql(job(spark, data_dir), get_spec_sql(job), data_dir)
