"""Test that streams match batch results regardless of batching, row order or interruptions."""

import random
from collections import defaultdict
from dataclasses import replace

import pytest

from gearlake.jobs import discover_jobs
from gearlake.plans.bronze import ALIAS_FILES, bronze_products_ingest
from gearlake.plans.catalog import RunInterrupted, interrupt_before_commit
from gearlake.plans.vehicles import KEYLESS_TABLE
from gearlake.sources import landing
from gearlake.sources.layers import load
from gearlake.sources.tables import SCHEMAS, read_table
from gearlake.streaming.landing import collect_alias_links
from gearlake.streaming.sinks import AppendSink, MergeSink, make_reducer
from tests import awkward
from tests.support import assert_rows_equal, create_df

STREAMED_TABLES = {
    "stream_api_to_bronze": ["api_responses"],
    "stream_workbooks_to_bronze": ["product_workbooks"],
    "stream_alias_files": ["alias_files"],
    "stream_products_wide": ["product_attributes"],
    "stream_product_alias_links": ["product_attributes", "code_aliases"],
    "stream_vehicles_upsert": ["vehicle_feed"],
    "stream_gold_enrich": ["vehicle_feed"],
    "stream_new_fitments": ["vehicle_feed"],
    "stream_vehicle_coverage": ["vehicle_feed"],
    "stream_feed_hourly": ["vehicle_feed"],
}


def split_into_batches(streamed_tables):
    """Split the edge-case tables into three batches.

    Streamed tables are spread randomly across batches; static tables go entirely in the first.
    """
    batches = [defaultdict(list) for _ in range(3)]
    for name, rows in awkward.tables().items():
        for i, row in enumerate(random.Random(name).sample(rows, len(rows))):
            batches[i % 3 if name in streamed_tables else 0][name].append(row)
    return batches


def write_batch(data_dir, batch_id, batch):
    for name in SCHEMAS:
        (data_dir / f"{name}.parquet").mkdir(exist_ok=True)
        awkward.write_table(
            data_dir / f"{name}.parquet" / f"{batch_id}.parquet", name, batch[name]
        )


def test_streamed_tables_covers_all_streaming_jobs():
    assert set(STREAMED_TABLES) == {
        name for name in discover_jobs() if name.startswith("stream_")
    }


def test_running_stream_ingests_new_files(spark, lake, tmp_path):
    landing_dir = tmp_path / "landing"
    landing_dir.mkdir()
    job = collect_alias_links(
        lake, landing.alias_files(spark, str(landing_dir), watch=True)
    )
    files = {
        "a.csv": "alias,codigo_fabricante\n7,K1",
        "b.csv": "x;y",
        "c.txt": "not a delivery",
    }
    files["d.csv"] = "alias,codigo_fabricante\n7,K1\n8,K2"
    query = job.writer().start()
    try:
        for name, content in files.items():
            (tmp_path / name).write_text(content)
            (tmp_path / name).rename(landing_dir / name)
            query.processAllAvailable()
            assert spark.table(job.result.table.sql_name).count() == 1 + (
                name == "d.csv"
            )
    finally:
        query.stop()
    assert_rows_equal(
        job.result.read().drop("first_landed_at"), [("K1", "7"), ("K2", "8")]
    )
    assert_rows_equal(
        load(ALIAS_FILES.quarantine(lake)).select("status"), [("missing_columns",)]
    )


def test_append_sink_skips_replayed_batch(spark, lake):
    sink = AppendSink(lake.table("bronze/things"))
    for batch_id in ("0", "1", "1"):
        sink.take(spark.range(1), batch_id)
    assert sink.read().count() == 2


def test_merged_batch_is_immediately_visible_and_preserves_other_keys(spark, lake):
    def create_sink(target_lake):
        return MergeSink(
            target_lake.table("serving/totals"), make_reducer(["id"], total="sum")
        )

    sink = create_sink(lake)
    schema = "id long, total long"
    unaffected_rows = [(7, 1), (7, 1)]
    sink.table.write(create_df(spark, [(None, 1), *unaffected_rows], schema))
    batch_df = create_df(spark, [(None, 1)], schema)
    for batch_id, total in (("1", 2), ("2", 3), ("2", 3)):
        sink.take(batch_df, batch_id)
        assert_rows_equal(
            spark.table(sink.table.sql_name), [(None, total), *unaffected_rows]
        )

    with pytest.raises(RunInterrupted):
        create_sink(
            replace(lake, before_commit=interrupt_before_commit("serving/totals"))
        ).take(batch_df, "3")
    sink.take(batch_df, "3")
    assert_rows_equal(sink.read(), [(None, 4), *unaffected_rows])
