"""Tests for the gold layer, the warehouse table and resuming interrupted pipeline runs."""

from dataclasses import replace
from pathlib import Path
from urllib.parse import urlparse

import pytest
from pyspark import TaskContext
from pyspark.sql.functions import col, concat, lit

from gearlake.operators.salting import fanout_join
from gearlake.plans import catalog, sync
from gearlake.plans.gold import join_catalog, with_audit_columns
from gearlake.plans.vehicles import bootstrap_vehicles
from gearlake.plans.warehouse import publish, round_measures, to_silver_frames
from gearlake.sources import layers
from gearlake.sources.tables import read_catalog, read_table
from tests.awkward import at
from tests.support import assert_rows_equal, collect_rows


def uri_to_path(uri):
    return Path(urlparse(uri).path)


def filter_loaded_before(tables, cutoff):
    return [df.filter(col("dt_insert") < lit(cutoff)) for df in tables]


def test_resumed_run_writes_only_uncommitted_tables(spark, lake, awkward_dir):
    attributes, aliases, vehicles = read_catalog(spark, awkward_dir)
    inputs = attributes, aliases, read_table(spark, awkward_dir, "vehicle_feed")
    bootstrap_vehicles(lake, vehicles)
    run_lake = replace(lake, run_id="monday")
    written_tables = []
    with pytest.raises(catalog.RunInterrupted):
        catalog.run_from_bronze(
            replace(
                run_lake, before_commit=catalog.interrupt_before_commit(layers.GOLD)
            ),
            *inputs,
        )
    gold_table = lake.table(layers.GOLD)
    assert not gold_table.exists() and not spark.catalog.tableExists(
        gold_table.sql_name
    )

    recording_lake = replace(
        run_lake, before_commit=lambda table: written_tables.append(table.name)
    )
    for _ in range(2):
        warehouse = catalog.run_from_bronze(
            recording_lake, *inputs, candidate_name="night shift"
        )
    assert written_tables == [layers.GOLD, layers.WAREHOUSE]

    gold_df = spark.table(gold_table.sql_name)
    expected = {
        *[
            f"produto-{name}"
            for name in lake.table(layers.SILVER_PRODUCTS).read().columns
        ],
        *[
            f"veiculo-{name}"
            for name in lake.table(layers.SILVER_VEHICLES).read().columns
        ],
        *["produto-codigo-alias", "produto-codigo-original-fabricante"],
        *["candidate_name", "dt-insert"],
    }
    assert set(gold_df.columns) == expected - {
        "produto-codigo",
        "veiculo-codigo-fabricante",
    }
    assert_rows_equal(gold_df.select("candidate_name").distinct(), [("night shift",)])
    assert warehouse.read().columns == [
        name.replace("-", "_") for name in gold_df.columns
    ]
    assert_rows_equal(warehouse.read(), collect_rows(gold_df))


def test_export_file_count_does_not_affect_rows(spark, lake):
    gold_df = spark.range(100, numPartitions=4).selectExpr("id % 7 AS `produto-codigo`")
    for num_files, expected in ((None, 4), (1, 1), (3, 3)):
        table = publish(lake, gold_df, num_files)
        (export_uri,) = table.locations()
        assert len(list(uri_to_path(export_uri).glob("*.parquet"))) == expected
        assert_rows_equal(
            spark.sql(f"SELECT produto_codigo FROM {table.sql_name}"),
            collect_rows(gold_df),
        )


def test_task_retries_do_not_drop_or_duplicate_rows(spark, lake):
    def fail_first_attempt(batches):
        yield from batches
        if TaskContext.get().attemptNumber() == 0:
            raise RuntimeError("lost task")

    vehicles = spark.range(600, numPartitions=3).selectExpr(
        "id % 2 AS code", "id AS vehicle"
    )
    products = spark.range(6).selectExpr("id % 3 AS code", "id AS product")
    flaky_df = vehicles.mapInArrow(fail_first_attempt, vehicles.schema)
    gold_df = fanout_join(products, flaky_df, ["code"], "left", cell_rows=50)
    table = publish(lake, gold_df.mapInArrow(fail_first_attempt, gold_df.schema))
    assert_rows_equal(
        table.read(), collect_rows(products.join(vehicles, "code", "left"))
    )


def test_publish_rejects_column_name_collisions(spark, lake):
    with pytest.raises(ValueError, match="clash"):
        publish(lake, spark.sql("SELECT 1 AS `a-b`, 2 AS a_b"))


def test_publish_aborts_on_row_count_mismatch(spark, lake, monkeypatch):
    table = publish(lake, spark.range(3))
    with monkeypatch.context() as patch:
        patch.setattr(type(table), "read", lambda *_: spark.range(9))
        with pytest.raises(RuntimeError, match="9 rows, but gold has 10"):
            publish(lake, spark.range(10))
    assert table.read().count() == 3


def test_round_measures_reports_missing_column(spark):
    df = spark.sql("SELECT 1F AS produto_peso_bruto_kg, 1F AS produto_peso_liquido_kg")
    with pytest.raises(ValueError, match="produto_numero_de_espirais"):
        round_measures(df)


def test_sync_matches_full_rebuild_regardless_of_load_times(spark, lake, awkward_dir):
    attributes, aliases, vehicles = tables = read_catalog(spark, awkward_dir)
    initial_df = join_catalog(
        *to_silver_frames(*filter_loaded_before(tables, at(5, 21)))
    )
    table = publish(lake, with_audit_columns(initial_df, "night shift"))
    late_df = vehicles.withColumns({"ano": lit(1999), "dt_insert": lit(at(1, 1))})
    relabelled_df = attributes.withColumn(
        "nome_atributo", concat(lit("novo "), "nome_atributo")
    )
    steps = [
        tables,
        (
            attributes,
            aliases.filter("hash(alias) > 0"),
            vehicles.replace("GL", "X").union(late_df),
        ),
        (relabelled_df, aliases, vehicles),
    ]
    for inputs in steps:
        silver_dfs = to_silver_frames(*inputs)
        assert not sync.sync_warehouse(lake, *silver_dfs).isEmpty()
        rebuilt_df = join_catalog(*silver_dfs).drop("produto_dt_insert")
        assert_rows_equal(
            spark.table(table.sql_name).select(*rebuilt_df.columns),
            collect_rows(rebuilt_df),
        )
    assert sync.sync_warehouse(lake, *silver_dfs, verify=True).isEmpty()
    assert table.latest().number == 1 + len(steps)
    assert_rows_equal(
        table.read().select("candidate_name").distinct(), [("night shift",)]
    )


def test_sync_is_verified_even_when_no_changes_are_detected(
    spark, lake, awkward_dir, monkeypatch
):
    products, aliases, vehicles = to_silver_frames(*read_catalog(spark, awkward_dir))
    table = publish(
        lake, with_audit_columns(join_catalog(products, aliases, vehicles.limit(1)))
    )
    monkeypatch.setattr(
        sync, "touched_sellers", lambda *_: products.select("codigo").limit(0)
    )
    with pytest.raises(RuntimeError, match="differ from gold"):
        sync.sync_warehouse(lake, products, aliases, vehicles, verify=True)
    assert table.latest().number == 1
