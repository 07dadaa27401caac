"""Test shuffle and storage sizes, and that the optimizations reducing them preserve results."""

import random
from contextlib import suppress
from pathlib import Path

import pytest
from pyspark.sql.functions import lit

from gearlake.models import alias_matches, fitments
from gearlake.operators import differences, matching, partitioning
from gearlake.operators.merge import merge_changes
from gearlake.plans import catalog, gold, pulls, vehicles
from gearlake.quality.vehicles import find_source_conflicts
from gearlake.sources.layers import GOLD, SILVER_VEHICLES, load
from gearlake.sources.tables import SCHEMAS
from tests.awkward import at
from tests.support import assert_rows_equal, create_df, get_physical_plan, collect_rows
from tests.test_models import brute_force_top_k, collect_proposals, collect_suggestions

NUM_TRIMS = 20_000


def measure_shuffle_bytes(spark, job):
    """Run ``job`` and return the total size in bytes of the new shuffle files left on disk."""
    block_manager = (
        spark._jvm.org.apache.spark.SparkEnv.get().blockManager().diskBlockManager()
    )

    def get_shuffle_file_sizes():
        sizes = {}
        for local_dir in block_manager.localDirsString():
            for path in Path(local_dir).glob("*/shuffle_*.data"):
                with suppress(FileNotFoundError):
                    sizes[path] = path.stat().st_size
        return sizes

    sizes_before = get_shuffle_file_sizes()
    job()
    return sum(
        size
        for path, size in get_shuffle_file_sizes().items()
        if path not in sizes_before
    )


def test_generic_code_is_not_expanded_per_seller_code(spark, no_broadcast):
    products = [(f"s{n}", f"Mola m{n}x", "Alfa") for n in range(1000)]
    fitment_rows = [("ANY", "Alfa", f"m{n}x", 2000) for n in range(1000)]
    proposals = []
    size = measure_shuffle_bytes(
        spark,
        lambda: proposals.extend(
            collect_proposals(spark, products, [], fitment_rows, 3)
        ),
    )
    assert_rows_equal(
        [row[:3] for row in proposals],
        [(seller_code, 1, "ANY") for seller_code, *_ in products],
    )
    assert size < 3_000_000


def test_code_exceeding_per_code_feature_limit_is_still_proposed(spark, monkeypatch):
    monkeypatch.setattr(alias_matches, "CARRIED_BY_CODE", 4)
    year_ranges = [(f"A{n}", "Gol", 1990) for n in range(5)] + [
        (f"B{n}", "Uno", 2000) for n in range(5)
    ]
    year_ranges += [
        ("Y9", "Gol", 1990),
        ("Y9", "Ka", 1995),
        ("Z9", "Gol", 1990),
        ("Z9", "Uno", 2000),
    ]
    fitment_rows = [
        (code, "Alfa", model, year)
        for code, model, start in year_ranges
        for year in (start, 2005)
    ]
    proposals = collect_proposals(
        spark, [("s1", "Mola Gol 2000 2005", "Alfa")], [], fitment_rows, 3
    )
    assert [row[2] for row in proposals] == ["Z9", "B0", "B1"]


def create_listing_df(spark, day):
    """Create a pull of ``NUM_TRIMS`` trims, where each code fits one model in five years and four trims."""
    return spark.range(NUM_TRIMS // 4).selectExpr(
        "concat('CODE-', 1000000 + id DIV 5) AS codigo_fabricante",
        "'Alfa' AS fabricante",
        "'Montadora' AS marca",
        "concat('Modelo ', id DIV 50) AS modelo",
        "int(2000 + id % 5) AS ano",
        "'1.0 GL|1.6 GL|1.6 GT|2.0 LX' AS complemento",
        f"TIMESTAMP '{at(6, day).isoformat()}' AS dt_insert",
    )


def get_table_size_bytes(table):
    return sum(
        file.stat().st_size
        for file in Path(table.lake.root, table.name).rglob("*.parquet")
    )


def test_pull_merge_shuffle_per_row_is_below_id_size(spark, lake):
    table = lake.table(SILVER_VEHICLES)
    feed_df = create_listing_df(spark, 3).union(create_listing_df(spark, 10))
    assert (
        measure_shuffle_bytes(spark, lambda: pulls.merge_pending_pulls(table, feed_df))
        < 3 * NUM_TRIMS * 20
    )
    assert_rows_equal(
        load(table), collect_rows(vehicles.get_latest_keyed_rows(feed_df))
    )


def test_frequent_vehicle_with_long_name_merges_without_shuffling_ids(spark, lake):
    table, feed_df = lake.table(SILVER_VEHICLES), create_listing_df(spark, 3).union(
        create_listing_df(spark, 10)
    )
    feed_df = feed_df.withColumn("modelo", lit("Grand New Sport Wagon Turbo"))
    assert (
        measure_shuffle_bytes(spark, lambda: pulls.merge_pending_pulls(table, feed_df))
        < 3 * NUM_TRIMS * 20
    )
    assert_rows_equal(
        load(table), collect_rows(vehicles.get_latest_keyed_rows(feed_df))
    )


@pytest.mark.parametrize("mirror", [False, True])
def test_vehicle_changes_match_join_based_merge_on_skewed_data(
    spark, monkeypatch, mirror
):
    monkeypatch.setattr(partitioning, "CELL_ROWS", 30)
    choice = random.Random(3).choice
    frequent_model = "Grand New Sport Wagon Turbo"
    year_trims = [
        (2012, "GL"),
        (20, "12GL"),
        (2, "012GL|GT"),
        (20121, ".6"),
        (2012, "1.6|"),
        (0, ""),
    ]

    def create_vehicles_df(timestamp):
        fitment_rows = [
            (choice("123"), choice(["B", *[frequent_model] * 5]), choice(year_trims))
            for _ in range(60)
        ]
        fitment_rows += [("ANY", frequent_model, year_trims[0])] * 50 + [
            (f"K{timestamp.month}", frequent_model, year_trims[0])
        ]
        rows = [
            (c, choice(["Alfa", "Beta", None]), "A", m, *year_trim, timestamp)
            for c, m, year_trim in fitment_rows
        ]
        return create_df(spark, rows, SCHEMAS["vehicle_store"])

    target_df = vehicles.with_id(create_vehicles_df(at(5, 1)))
    source_df = create_vehicles_df(at(6, 3))
    expected_df = merge_changes(
        target_df, vehicles.get_latest_keyed_rows(source_df), "id", mirror
    )
    assert_rows_equal(
        vehicles.vehicle_changes(target_df, source_df, mirror=mirror),
        collect_rows(expected_df),
    )


@pytest.mark.parametrize("copies", [2, 2 * partitioning.CELL_ROWS])
def test_concatenated_keys_match_regardless_of_field_boundaries_and_duplicates(
    spark, copies
):
    model = "Grand New Sport Wagon Turbo"
    unmatched_row = ("K1", "Alfa", "A", model, 2000, "GL|GT", at(5, 1))
    target_rows = [
        unmatched_row,
        *[("1", "Alfa", "AGrand", model[5:], 2000, "GLK", at(7, 1))] * copies,
    ]
    source_rows = [
        ("K1", manufacturer, "A", model, 2000, "GL|GT", at(6, 3))
        for manufacturer in ("Beta", None)
    ]
    target_df, source_df = (
        create_df(spark, rows, SCHEMAS["vehicle_store"])
        for rows in (target_rows, source_rows)
    )
    changes_df = vehicles.vehicle_changes(vehicles.with_id(target_df), source_df)
    other_changes = [("inserted", "GT", "Beta"), ("kept", "GL|GT", "Alfa")]
    expected = [("updated", "GL", "Beta")] * copies + other_changes
    assert_rows_equal(
        changes_df.select("action", "complemento", "fabricante"), expected
    )


def test_computed_column_can_be_toggled_but_does_not_replace_unrelated_view(
    spark, lake
):
    table = lake.table("silver/things")
    df = spark.range(2).selectExpr("id + 1 AS `a-b`", "id")
    for computed in (None, {"a-b": "id + 1"}, {"a-b": "1 + id"}, None):
        table.write(df, computed=computed)
        assert_rows_equal(
            spark.table(table.sql_name).union(table.read()), [(1, 0), (2, 1)] * 2
        )
    other_table = lake.table("silver/others")
    spark.sql(f"CREATE VIEW {other_table.sql_name} AS SELECT 7 AS id")
    with pytest.raises(ValueError, match="not an external table"):
        other_table.write(df, computed={"a-b": "id + 1"})


def test_join_catalog_preserves_all_ids_without_shuffling_derivable_ids(
    spark, no_broadcast
):
    derivable_df = vehicles.with_id(vehicles.split_trims(create_listing_df(spark, 3)))
    custom_id_rows = [
        (key, 2000, "GL", "K1", "Alfa", "A", "B", at(6, 3)) for key in ("by hand", None)
    ]
    vehicles_df = derivable_df.union(
        create_df(spark, custom_id_rows, derivable_df.schema.toNullable().toDDL())
    )
    alias_rows = [(f"CODE-{1000000 + n}", "s1") for n in range(NUM_TRIMS // 20)] + [
        ("K1", "s1")
    ]
    aliases_df = create_df(spark, alias_rows, "codigo_fabricante string, alias string")
    pairings_df = gold.join_catalog(
        create_df(spark, [("s1",)], "codigo string"), aliases_df, vehicles_df
    )
    assert measure_shuffle_bytes(spark, pairings_df.toArrow) < NUM_TRIMS * 40
    assert_rows_equal(
        pairings_df.select("veiculo_id"), collect_rows(vehicles_df.select("id"))
    )


def test_diff_too_large_to_broadcast_reconstructs_new_table(spark, monkeypatch):
    monkeypatch.setattr(differences, "MAX_BROADCAST_BYTES", 0)
    monkeypatch.setattr(partitioning, "CELL_ROWS", 30)
    choice = random.Random(1).choice
    keys = [None, "", "a", *["hot"] * 9]
    old_rows, new_rows = (
        [(choice(keys), choice([None, 0, 1, 2])) for _ in range(90)] for _ in range(2)
    )
    old_df, new_df = (
        create_df(spark, rows, "key string, value int") for rows in (old_rows, new_rows)
    )
    diff_df = differences.diff_rows(old_df, new_df, ["key"])
    assert_rows_equal(differences.apply_diff(old_df, diff_df, ["key"]), new_rows)


def test_table_versions_return_ids_with_storage_below_id_size(spark, lake):
    table = lake.table(SILVER_VEHICLES)
    first_pull_df = create_listing_df(spark, 3)
    pulls.merge_pending_pulls(
        table, first_pull_df.union(create_listing_df(spark, 10)), insert_keyless=False
    )
    assert get_table_size_bytes(table) < 2 * NUM_TRIMS * 10
    assert_rows_equal(
        pulls.read_vehicles_as_of(table, at(6, 9)),
        collect_rows(vehicles.get_latest_keyed_rows(first_pull_df)),
    )


def test_gold_computes_ids_on_read_and_export_materializes_them(spark, lake):
    product = 1, "Mola", "Alfa", "s1", None, "Molas", "Cor", "Azul", at(6, 1)
    attributes_df = create_df(spark, [product], SCHEMAS["product_attributes"])
    feed_df = create_listing_df(spark, 3)
    aliases_df = feed_df.selectExpr(
        "codigo_fabricante", "'s1' AS alias", "dt_insert"
    ).distinct()
    warehouse = catalog.run_from_bronze(lake, attributes_df, aliases_df, feed_df)
    assert get_table_size_bytes(lake.table(GOLD)) < NUM_TRIMS * 10
    expected_ids = collect_rows(vehicles.get_latest_keyed_rows(feed_df).select("id"))
    assert_rows_equal(
        spark.table(lake.table(GOLD).sql_name).select("veiculo-id"), expected_ids
    )
    assert_rows_equal(
        spark.read.parquet(*warehouse.locations()).select("veiculo_id"), expected_ids
    )


def test_part_with_many_weak_rules_does_not_score_every_vehicle(spark, monkeypatch):
    rng = random.Random(2)
    models = [f"m{n:03}" for n in range(400)]
    models_by_code = {f"c{n}": set(rng.sample(models, 30)) for n in range(60)}
    candidate_counts = []
    with_evidence = fitments._with_evidence

    def with_evidence_spy(candidates_df, *args):
        candidate_counts.append(candidates_df.count())
        return with_evidence(candidates_df, *args)

    monkeypatch.setattr(fitments, "_with_evidence", with_evidence_spy)
    assert_rows_equal(
        collect_suggestions(spark, models_by_code, 5),
        brute_force_top_k(models_by_code, 5),
    )
    assert sum(candidate_counts) < len(models_by_code) * len(models) / 2


def test_conflict_detection_uses_single_shuffle(spark):
    listing_df = create_listing_df(spark, 3)
    feed_df = listing_df.union(listing_df.filter("ano = 2000").replace("Alfa", "Beta"))
    conflicts_df = find_source_conflicts(
        feed_df, vehicles.split_trims(listing_df).filter("complemento = '1.6 GT'")
    )
    assert get_physical_plan(conflicts_df).count("Exchange") == 1
    expected_per_code = [
        (2, 2, 1, "ambiguous_update"),
        *[(2, 2, 0, "duplicate_insert")] * 3,
    ]
    assert_rows_equal(
        conflicts_df.drop("dt_insert", "id"), expected_per_code * (NUM_TRIMS // 20)
    )


def test_conflict_too_large_for_one_task_is_fully_counted(spark):
    row = ("K1", "Alfa", "A", "B", 2000, "GL", at(6, 3))
    copies = 2 * partitioning.CELL_ROWS
    feed_df, target_df = (
        create_df(spark, [row] * n, SCHEMAS["vehicle_store"]) for n in (copies, 2)
    )
    conflicts_df = find_source_conflicts(feed_df, target_df).drop("id")
    assert_rows_equal(conflicts_df, [(at(6, 3), copies, 1, 2, "ambiguous_update")])


def test_upsert_storage_per_row_is_below_id_size(spark, lake):
    table = vehicles.merge_vehicles(lake, create_listing_df(spark, 3))
    assert get_table_size_bytes(table) < NUM_TRIMS * 10
    assert_rows_equal(
        spark.table(table.sql_name),
        collect_rows(vehicles.get_latest_keyed_rows(create_listing_df(spark, 3))),
    )


def test_set_spanning_partitions_is_not_sketched_per_partition(spark):
    members_df = spark.range(8000, numPartitions=8).selectExpr(
        "id % 1000 AS id", "id AS token"
    )
    sketches_df = matching._build_sketches(members_df, bands=17)
    assert measure_shuffle_bytes(spark, sketches_df.toArrow) < 8000 * 100
    assert_rows_equal(sketches_df.select("id", "size"), [(n, 8) for n in range(1000)])


def test_mirror_and_change_log_storage_per_row_is_below_id_size(spark, lake):
    changes_table = vehicles.mirror_vehicles(lake, create_listing_df(spark, 3))
    table = lake.table(SILVER_VEHICLES)
    assert (
        get_table_size_bytes(changes_table) + get_table_size_bytes(table)
        < 2 * NUM_TRIMS * 10
    )
    expected = collect_rows(vehicles.get_latest_keyed_rows(create_listing_df(spark, 3)))
    assert_rows_equal(load(table), expected)
    assert_rows_equal(load(changes_table), [("inserted", *row) for row in expected])
