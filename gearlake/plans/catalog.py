"""End-to-end pipeline runs, from the landing zone or bronze to the warehouse.

Each table version records the run that wrote it. Restarting an interrupted run with the same
``Lake.run_id`` therefore skips the tables already committed, and never merges vehicles twice.
"""

from collections.abc import Callable
from contextlib import suppress
from dataclasses import replace
from datetime import UTC, datetime
from functools import partial, reduce

from pyspark.sql import DataFrame, SparkSession

from gearlake.plans import bronze
from gearlake.plans.aliases import refresh_aliases
from gearlake.plans.gold import (
    DEFAULT_AUTHOR,
    FITMENT_COLUMNS,
    ORIGINAL_CODE_COLUMN,
    PRODUCT_COLUMNS,
    build_gold,
)
from gearlake.plans.products import build_products
from gearlake.plans.vehicles import bootstrap_vehicles, merge_vehicles
from gearlake.plans.warehouse import publish
from gearlake.session import run_concurrently
from gearlake.sources import layers
from gearlake.sources.lake import Lake, Table
from gearlake.sources.tables import read_catalog, read_table

COUNTED_TABLES = {
    "silver_alias": layers.SILVER_ALIAS,
    "silver_products": layers.SILVER_PRODUCTS,
    "silver_vehicles": layers.SILVER_VEHICLES,
    "gold": layers.GOLD,
    "warehouse": layers.WAREHOUSE,
}


class RunInterrupted(Exception):
    """Raised when a run is deliberately interrupted. Earlier commits are preserved."""


def interrupt_before_commit(table_name: str) -> Callable[[Table], None]:
    """Return a ``Lake.before_commit`` hook that interrupts one table's write, to test recovery."""

    def interrupt(table: Table) -> None:
        if table.name == table_name:
            raise RunInterrupted(f"stopped while writing {table_name}")

    return interrupt


def _run_pending_jobs(lake: Lake, jobs: dict[str, Callable[[], object]]) -> None:
    """Concurrently run the jobs whose target table this run has not yet committed."""
    pending = []
    for name, job in jobs.items():
        table = lake.table(name)
        if lake.run_id and any(
            version.run_id == lake.run_id for version in table.history()
        ):
            # The run may have been interrupted between commit and registration.
            table.register()
        else:
            pending.append(job)
    run_concurrently(lake.spark, *pending)


def run_from_bronze(
    lake: Lake,
    attributes: DataFrame,
    aliases: DataFrame,
    vehicle_records: DataFrame,
    candidate_name: str = DEFAULT_AUTHOR,
    export_files: int | None = None,
) -> Table:
    """Build silver, gold and the warehouse table from bronze rows; return the warehouse table."""
    silver_jobs = {
        layers.SILVER_PRODUCTS: lambda: build_products(lake, attributes),
        layers.SILVER_ALIAS: lambda: refresh_aliases(lake, aliases),
        layers.SILVER_VEHICLES: lambda: merge_vehicles(lake, vehicle_records),
    }
    gold = lake.table(layers.GOLD)
    _run_pending_jobs(lake, silver_jobs)
    _run_pending_jobs(lake, {layers.GOLD: lambda: build_gold(lake, candidate_name)})
    _run_pending_jobs(
        lake, {layers.WAREHOUSE: lambda: publish(lake, gold.read(), export_files)}
    )
    return lake.table(layers.WAREHOUSE)


def run_from_landing(
    lake: Lake,
    alias_files: DataFrame,
    workbooks: DataFrame,
    responses: DataFrame,
    candidate_name: str = DEFAULT_AUTHOR,
    export_files: int | None = None,
) -> Table:
    """Process the three landing sources through every layer; return the warehouse table."""
    ingest = partial(bronze.ingest, lake, loaded_at=datetime.now(UTC))
    inputs = zip(bronze.LANDING_SOURCES, (alias_files, workbooks, responses))
    _run_pending_jobs(
        lake, {source.table: partial(ingest, source, files) for source, files in inputs}
    )
    aliases, sheet_rows, vehicle_records = (
        layers.load(lake.table(source.table)) for source in bronze.LANDING_SOURCES
    )
    attributes = sheet_rows.selectExpr("*", "struct(workbook_id, sheet_row) AS row_id")
    return run_from_bronze(
        lake, attributes, aliases, vehicle_records, candidate_name, export_files
    )


def row_counts(lake: Lake) -> DataFrame:
    """Return the row counts of the silver, gold and warehouse tables."""
    counts = [
        lake.table(name)
        .read()
        .selectExpr(f"'{label}' AS table_name", "count(*) AS row_count")
        for label, name in COUNTED_TABLES.items()
    ]
    return reduce(DataFrame.union, counts)


def catalog_end_to_end(
    spark: SparkSession, data_dir: str, lake: Lake | None = None
) -> DataFrame:
    """Run the full pipeline on the landed files; return the warehouse's product-vehicle rows."""
    inputs = [
        read_table(spark, data_dir, source.source) for source in bronze.LANDING_SOURCES
    ]
    warehouse = run_from_landing(lake or Lake.scratch(spark), *inputs).read()
    return warehouse.select(
        *PRODUCT_COLUMNS, ORIGINAL_CODE_COLUMN, "veiculo_id", *FITMENT_COLUMNS
    )


def catalog_resume_after_stop(spark: SparkSession, data_dir: str) -> DataFrame:
    """Test recovery: interrupt a run during the gold write, resume it and return row counts."""
    lake = Lake.scratch(spark)
    attributes, aliases, vehicles = read_catalog(spark, data_dir)
    inputs = attributes, aliases, read_table(spark, data_dir, "vehicle_feed")
    bootstrap_vehicles(lake, vehicles)
    run_lake = replace(lake, run_id="restart-drill")
    with suppress(RunInterrupted):
        run_from_bronze(
            replace(run_lake, before_commit=interrupt_before_commit(layers.GOLD)),
            *inputs,
        )
    run_from_bronze(run_lake, *inputs)
    return row_counts(lake)
