"""Landing zone to bronze: store raw records with normalised column names and a load time."""

import logging
from collections.abc import Callable
from dataclasses import dataclass
from datetime import datetime
from functools import partial, reduce

from pyspark.sql import Column, DataFrame, Observation, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    coalesce,
    col,
    explode,
    isnull,
    lit,
    map_from_arrays,
    map_keys,
    when,
)

from gearlake.columns import ALIAS_FIELDS, ATTRIBUTE_FIELDS, LOAD_TIME, VEHICLE_FIELDS
from gearlake.operators.headers import load_time, slug_headers, with_load_time
from gearlake.operators.labels import column_names
from gearlake.operators.partitioning import rebalance_scan
from gearlake.operators.reshape import map_to_columns
from gearlake.session import cached, run_concurrently
from gearlake.sources.csv_files import csv_records
from gearlake.sources.lake import Lake, Table
from gearlake.sources.layers import (
    BRONZE_ALIAS,
    BRONZE_PRODUCTS,
    BRONZE_VEHICLES,
    load,
    store,
)
from gearlake.sources.records import record_to_map, extract_fields
from gearlake.sources.responses import json_records
from gearlake.sources.tables import read_table
from gearlake.sources.workbooks import workbook_records

log = logging.getLogger(__name__)


def parse_alias_files(files: DataFrame) -> DataFrame:
    """Parse the code and alias from each data row of the CSV files that have both columns."""
    return extract_fields(csv_records(files), ALIAS_FIELDS, required=True)


def parse_workbooks(workbooks: DataFrame) -> DataFrame:
    """Parse the seven attribute fields from each sheet row, skipping rows where all are null."""
    parsed = extract_fields(
        workbook_records(workbooks), ATTRIBUTE_FIELDS, required=True
    )
    return parsed.filter(isnull("position") | coalesce(*ATTRIBUTE_FIELDS).isNotNull())


def parse_responses(responses: DataFrame) -> DataFrame:
    """Parse each object's vehicle fields. Missing keys and years such as "todos" become null."""
    parsed = extract_fields(json_records(responses), VEHICLE_FIELDS, required=False)
    year = col("ano")
    return parsed.withColumn(
        "ano", when(year.rlike(r"\A[0-9]{1,9}\z"), year.try_cast("int"))
    )


@dataclass(frozen=True)
class LandingSource:
    """Configuration for ingesting one type of landed file into bronze.

    ``file_id``, ``arrival`` and ``content`` name columns of the input table ``source``. ``parse``
    extracts the declared fields and each file's status; ``read_all`` reads every field present.
    ``position`` is the optional bronze column for a record's position in its file.
    """

    source: str
    file_id: str
    arrival: str
    content: str
    table: str
    position: str | None
    fields: list[str]
    parse: Callable[[DataFrame], DataFrame]
    read_all: Callable[[DataFrame], DataFrame]

    def quarantine(self, lake: Lake) -> Table:
        """Return the quarantine table that lists this source's rejected files."""
        return lake.table(f"quarantine/{self.source}")

    def accepted(self, parsed: DataFrame, loaded_at: Column) -> DataFrame:
        """Select the records of valid files from the ``parse`` output, in the bronze schema."""
        position = [col("position").alias(self.position)] if self.position else []
        records = parsed.filter("position IS NOT NULL AND status = 'ok'")
        return records.select(
            self.file_id, *position, *self.fields, loaded_at.alias(LOAD_TIME)
        )

    def rejected(self, parsed: DataFrame) -> DataFrame:
        """Return one row per rejected file in the ``parse`` output, with its status."""
        return parsed.filter("position IS NULL AND status <> 'ok'").drop(
            "position", *self.fields
        )


ALIAS_FILES = LandingSource(
    source="alias_files",
    file_id="file_id",
    arrival="landed_at",
    content="content",
    table=BRONZE_ALIAS,
    position=None,
    fields=ALIAS_FIELDS,
    parse=parse_alias_files,
    read_all=csv_records,
)
WORKBOOKS = LandingSource(
    source="product_workbooks",
    file_id="workbook_id",
    arrival="landed_at",
    content="content",
    table=BRONZE_PRODUCTS,
    position="sheet_row",
    fields=ATTRIBUTE_FIELDS,
    parse=parse_workbooks,
    read_all=workbook_records,
)
RESPONSES = LandingSource(
    source="api_responses",
    file_id="response_id",
    arrival="fetched_at",
    content="body",
    table=BRONZE_VEHICLES,
    position="position",
    fields=VEHICLE_FIELDS,
    parse=parse_responses,
    read_all=partial(json_records, any_value=True),
)
LANDING_SOURCES = [ALIAS_FILES, WORKBOOKS, RESPONSES]


def ingest(
    lake: Lake,
    delivery: LandingSource,
    files: DataFrame,
    loaded_at: datetime | None = None,
) -> Table:
    """Overwrite a bronze table with the declared fields of ``files``; quarantine invalid files."""
    table = lake.table(delivery.table)
    with cached(delivery.parse(rebalance_scan(files))) as parsed:
        _quarantine_rejected_files(lake, delivery, delivery.rejected(parsed))
        table.write(slug_headers(delivery.accepted(parsed, load_time(loaded_at))))
    return table


def ingest_all_columns(
    lake: Lake,
    delivery: LandingSource,
    files: DataFrame,
    loaded_at: datetime | None = None,
) -> Table:
    """Overwrite a bronze table with the union of all columns in ``files``, as strings.

    Headers with the same slug share a column. No column is required, so only unreadable files
    are quarantined.
    """
    lineage_columns = [delivery.file_id, "position"]
    with cached(delivery.read_all(rebalance_scan(files))) as records:
        _quarantine_rejected_files(
            lake,
            delivery,
            delivery.rejected(extract_fields(records, [], required=False)),
        )
        record_maps = records.dropna(subset=["position"]).select(
            *lineage_columns,
            record_to_map([*lineage_columns, LOAD_TIME]).alias("named"),
        )
        columns = column_names(record_maps.select(explode(map_keys("named"))))
        wide_df = map_to_columns(record_maps, "named", columns)
        return store(lake.table(delivery.table), with_load_time(wide_df, loaded_at))


def ingest_export(
    table: Table, df: DataFrame, loaded_at: datetime | None = None
) -> Table:
    """Overwrite a bronze table with an export loaded by a built-in Spark reader."""
    table.write(slug_headers(with_load_time(df, loaded_at)))
    return table


def _quarantine_rejected_files(
    lake: Lake, delivery: LandingSource, rejected: DataFrame
) -> None:
    observation = Observation()
    table = store(
        delivery.quarantine(lake),
        rejected.observe(observation, F.count("*").alias("files")),
    )
    if count := observation.get["files"]:
        log.warning(
            "%d of the %s cannot be used; see %s",
            count,
            delivery.source,
            table.sql_name,
        )


def column_fill(table: Table) -> DataFrame:
    """Return each column's non-null ``value_count`` along with the table's ``row_count``."""
    df = table.read()
    counts = map_from_arrays(lit(df.columns), array(*map(F.count, df.columns)))
    return df.select(counts.alias("counts"), F.count("*").alias("row_count")).select(
        lit(table.name).alias("table_name"),
        explode("counts").alias("column_name", "value_count"),
        "row_count",
    )


def bronze_alias_ingest(
    spark: SparkSession, data_dir: str, lake: Lake | None = None
) -> DataFrame:
    """Load the landed alias CSV files into bronze and return the stored rows."""
    files = read_table(spark, data_dir, "alias_files")
    return load(ingest(lake or Lake.scratch(spark), ALIAS_FILES, files))


def bronze_products_ingest(
    spark: SparkSession, data_dir: str, lake: Lake | None = None
) -> DataFrame:
    """Load the landed product workbooks into bronze and return the stored attribute rows."""
    workbooks = read_table(spark, data_dir, "product_workbooks")
    return load(ingest(lake or Lake.scratch(spark), WORKBOOKS, workbooks))


def bronze_vehicles_ingest(
    spark: SparkSession, data_dir: str, lake: Lake | None = None
) -> DataFrame:
    """Load the compatibility service's responses into bronze and return the stored records."""
    responses = read_table(spark, data_dir, "api_responses")
    return load(ingest(lake or Lake.scratch(spark), RESPONSES, responses))


def bronze_ingest_any_schema(
    spark: SparkSession, data_dir: str, lake: Lake | None = None
) -> DataFrame:
    """Load all landing sources without a fixed schema and report column completeness."""
    lake = lake or Lake.scratch(spark)
    jobs = [
        partial(
            ingest_all_columns,
            lake,
            delivery,
            read_table(spark, data_dir, delivery.source),
        )
        for delivery in LANDING_SOURCES
    ]
    return reduce(DataFrame.union, map(column_fill, run_concurrently(spark, *jobs)))
