"""Tests for versioned lake tables and the shared folder for intermediate results."""

from dataclasses import replace
from types import SimpleNamespace

import pytest
from pyspark.sql.functions import assert_true, col

from gearlake.session import (
    materialize,
    materialize_summing,
    release,
    get_shared_folder,
    run_concurrently,
)
from gearlake.sources.filesystem import Location
from gearlake.sources.tables import read_table, watch_table
from tests.support import assert_rows_equal


def test_write_overwrites_rows_and_schema_and_retains_history(spark, lake):
    table = lake.table("silver/things")
    first_version = table.write(spark.range(2), {"reason": "start"})
    table.write(table.read().selectExpr("string(id + 5) AS `new-name`"))
    assert_rows_equal(
        spark.sql(f"SELECT `new-name` FROM {table.sql_name}"), [("5",), ("6",)]
    )
    assert_rows_equal(table.read(first_version), [(0,), (1,)])
    assert [version.note for version in table.history()] == [{}, {"reason": "start"}]


def test_sql_name_resolves_to_latest_version(spark, lake):
    table = lake.table("silver/things")
    for row_count in (3, 0, 2):
        table.write(spark.range(row_count))
        assert spark.table(table.sql_name).count() == row_count


def test_reading_missing_table_raises_file_not_found(lake):
    table = lake.table("silver/nothing")
    assert not table.exists()
    with pytest.raises(FileNotFoundError, match="silver/nothing"):
        table.read()


def test_task_failure_leaves_table_unchanged(spark, lake):
    table = lake.table("silver/things")
    table.write(spark.range(3))
    failing_df = spark.range(100).filter(
        assert_true(col("id") < 99, "lost task").isNull()
    )
    with pytest.raises(Exception, match="lost task"):
        table.write(failing_df)
    assert table.read().count() == spark.table(table.sql_name).count() == 3
    assert table.write(spark.range(1)).number == 2


def test_second_concurrent_commit_fails(spark, lake):
    conflicting_lake = replace(
        lake, before_commit=lambda _: lake.table("silver/things").write(spark.range(1))
    )
    with pytest.raises(RuntimeError, match="another job"):
        conflicting_lake.table("silver/things").write(spark.range(5))
    assert lake.table("silver/things").read().count() == 1


def test_append_adds_rows_without_rewriting_existing_data(spark, lake):
    table = lake.table("bronze/things")
    first_version = table.write(spark.range(2))
    for expected_count in (3, 4):
        assert table.append(spark.range(1)).folders[0] == first_version.folders[0]
        assert (
            table.read().count()
            == spark.table(table.sql_name).count()
            == expected_count
        )
    with pytest.raises(ValueError, match="do not fit"):
        table.append(spark.range(1).toDF("other"))
    table.write(spark.range(1))
    assert_rows_equal(spark.table(table.sql_name), [(0,)])


def test_partitioned_write_registers_partitions(spark, lake):
    table = lake.table("serving/things")
    table.write(
        spark.range(4).selectExpr("id", "string(id % 2) AS part"), partition_by=["part"]
    )
    assert_rows_equal(
        spark.table(table.sql_name).filter("part = '1'"), [(1, "1"), (3, "1")]
    )


def test_lake_root_supports_special_characters(spark, lake):
    table = replace(lake, root=f"{lake.root}/d'água 1").table("silver/things")
    table.write(spark.range(2))
    assert table.read().count() == spark.table(table.sql_name).count() == 2


def test_write_does_not_overwrite_managed_table_with_same_name(spark, lake):
    table = lake.table("silver/things")
    spark.sql(f"CREATE DATABASE {lake.database}")
    spark.range(7).write.saveAsTable(table.sql_name)
    with pytest.raises(ValueError, match="not an external table"):
        table.write(spark.range(1))
    assert spark.table(table.sql_name).count() == 7


def test_intermediate_results_are_materialized_in_shared_folder(spark):
    materialized_df, total = materialize_summing(spark.range(5), col("id") > 2)
    assert (materialized_df.count(), total) == (5, 2)
    assert all(
        get_shared_folder(spark) in path
        for path in materialize(materialized_df).inputFiles()
    )


def test_only_intermediate_results_can_be_released(spark, lake):
    table = lake.table("silver/things")
    table.write(spark.range(5))
    materialized_df = materialize(spark.range(5))
    table_df = table.read()
    files = [Location(spark, df.inputFiles()[0]) for df in (materialized_df, table_df)]
    release(materialized_df, table_df, materialized_df)
    Location(spark, table.path).remove_temporary_folder()
    assert [file.exists() for file in files] == [False, True]


def test_readers_do_not_modify_session_config(spark, awkward_dir):
    session = spark.newSession()
    session.conf.unset("spark.sql.parquet.outputTimestampType")
    original_conf = session.conf.getAll
    for reader in (read_table, watch_table):
        reader(session, awkward_dir, "code_aliases")
    assert session.conf.getAll == original_conf


def test_shared_folder_requires_checkpoint_dir_on_cluster():
    context = SimpleNamespace(master="yarn", getCheckpointDir=lambda: None)
    configured_session = SimpleNamespace(
        conf={"spark.checkpoint.dir": "hdfs:///work/"}, sparkContext=context
    )
    assert get_shared_folder(configured_session) == "hdfs:///work"
    with pytest.raises(ValueError, match="spark.checkpoint.dir"):
        get_shared_folder(SimpleNamespace(conf={}, sparkContext=context))


def test_run_concurrently_preserves_result_order_and_propagates_errors(spark):
    assert run_concurrently(spark, spark.range(3).count, spark.range(1).count) == [3, 1]
    with pytest.raises(ZeroDivisionError):
        run_concurrently(spark, spark.range(3).count, lambda: 1 / 0)
