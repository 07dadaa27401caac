"""Integration tests for jobs that run in sequence on the same persistent lake."""

import pytest

from gearlake.plans import bronze, gold, pulls, vehicles, warehouse
from gearlake.plans.questions import warehouse_questions_report
from gearlake.sources import layers
from gearlake.sources.tables import SCHEMAS
from gearlake.streaming.landing import stream_api_to_bronze
from gearlake.streaming.vehicles import stream_vehicles_upsert
from tests.awkward import at, write_tables
from tests.support import (
    assert_rows_equal,
    create_df,
    get_max_partition_fraction,
    collect_rows,
)

LOADED_AT = at(5, 20)


def test_wide_schema_has_one_column_per_attribute(spark, lake, tmp_path):
    attribute_names = [f"campo {number}" for number in range(1100)]
    rows = [
        (n, "Mola", None, "7", None, None, name, "x", LOADED_AT)
        for n, name in enumerate(attribute_names)
    ]
    data_dir = write_tables(tmp_path, {"product_attributes": rows})
    gold.gold_catalog_build(spark, data_dir, lake)
    warehouse.warehouse_publish(spark, data_dir, lake)
    file_row = 1, "wide.csv", LOADED_AT, "\n".join([",".join(attribute_names)] * 2)
    files_df = create_df(spark, [file_row], SCHEMAS["alias_files"])
    bronze.ingest_all_columns(lake, bronze.ALIAS_FILES, files_df)
    for name in (
        layers.BRONZE_ALIAS,
        layers.SILVER_PRODUCTS,
        layers.GOLD,
        layers.WAREHOUSE,
    ):
        stored_row = lake.table(name).read().first().asDict()
        assert (
            sum(
                "campo" in column and bool(value)
                for column, value in stored_row.items()
            )
            == 1100
        )


def test_streamed_pages_are_not_treated_as_full_snapshots(spark, lake, awkward_dir):
    table = vehicles.get_or_create_vehicle_table(spark, awkward_dir, lake)
    stream_api_to_bronze(spark, awkward_dir, lake)
    with pytest.raises(ValueError, match="does not tell pulls apart"):
        pulls.silver_vehicles_mirror(spark, lake.root, lake)
    assert table.latest().number == 1
    initial_count = table.read().count()
    assert (
        vehicles.silver_vehicles_upsert(spark, lake.root, lake).count() > initial_count
    )


def test_streaming_upsert_resumes_from_batch_merge(spark, lake, awkward_dir):
    batch_df = vehicles.silver_vehicles_upsert(spark, awkward_dir, lake)
    streamed_df = stream_vehicles_upsert(spark, awkward_dir, lake)
    null_key_rows = collect_rows(batch_df.filter("id IS NULL"))
    assert null_key_rows
    assert_rows_equal(streamed_df.filter("id IS NULL"), null_key_rows)
    assert_rows_equal(streamed_df.distinct(), collect_rows(batch_df.distinct()))


def test_stored_gold_is_published_once_after_rekey_and_reused(spark, lake, awkward_dir):
    vehicles.vehicle_store_rekey(spark, awkward_dir, lake)
    gold_df = gold.gold_catalog_build(
        spark, awkward_dir, lake, candidate_name="night shift"
    )
    assert "veiculo_id" in gold_df.columns and "veiculo_safe_id" not in gold_df.columns
    warehouse.warehouse_publish(spark, "not read", lake)
    assert (
        warehouse.warehouse_measures_rounded(spark, "not read", lake).count()
        == gold_df.count()
    )
    assert not warehouse_questions_report(spark, "not read", lake).isEmpty()
    warehouse_table = lake.table(layers.WAREHOUSE)
    assert warehouse_table.latest().number == 1
    assert_rows_equal(
        warehouse_table.read(), collect_rows(lake.table(layers.GOLD).read())
    )


def test_silver_sql_query_distributes_hot_code_across_partitions(
    spark, lake, tmp_path, settings
):
    settings({"spark.sql.shuffle.partitions": "16"})
    seller_codes = [str(number) for number in range(60)]
    tables = {
        "product_attributes": [
            (int(code), "Mola", None, code, *[None] * 4, LOADED_AT)
            for code in seller_codes
        ],
        "code_aliases": [("HOT", code, LOADED_AT) for code in seller_codes[1:]],
        "vehicle_store": [
            ("HOT", None, "M", "O", year, "", LOADED_AT) for year in range(90)
        ],
    }
    gold.prepare_silver_lake(spark, write_tables(tmp_path, tables), lake)
    pairings_df = gold.query_catalog(lake, cell_rows=16)
    expected = [
        ("0", None),
        *[(code, year) for code in seller_codes[1:] for year in range(90)],
    ]
    assert_rows_equal(pairings_df.select("codigo", "ano"), expected)
    assert get_max_partition_fraction(pairings_df) < 0.15
