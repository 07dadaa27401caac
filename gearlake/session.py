"""Spark session setup and helpers for materializing intermediate results to shared storage."""

import tempfile
import uuid
from collections.abc import Callable, Iterator
from concurrent.futures import ThreadPoolExecutor
from contextlib import contextmanager
from functools import partial
from weakref import WeakKeyDictionary

from pyspark import inheritable_thread_target
from pyspark.sql import Column, DataFrame, Observation, SparkSession
from pyspark.sql import functions as F

from gearlake.sources.filesystem import Location

# Settings the query plans are tuned for. They do not affect results, and jobs never set them.
TUNING_CONFIG = {
    # Optimize skewed joins even if that introduces an extra shuffle.
    "spark.sql.adaptive.forceOptimizeSkewedJoin": "true",
    # Unlike Spark's default, this type has statistics, so load time filters can skip row groups.
    "spark.sql.parquet.outputTimestampType": "TIMESTAMP_MICROS",
    # Catalog rows compress to a few bytes, so even small files benefit from multiple tasks.
    "spark.sql.files.openCostInBytes": "256k",
    # Keep per-vehicle or per-category sketches in memory to avoid sort-based aggregation.
    "spark.sql.objectHashAggregate.sortBased.fallbackThreshold": "4096",
}

SESSION_CONFIG = TUNING_CONFIG | {
    "spark.sql.session.timeZone": "UTC",
    "spark.python.sql.dataFrameDebugging.enabled": "false",
    "spark.ui.enabled": "false",
    "spark.ui.showConsoleProgress": "false",
}

# Folders created by ``materialize`` in this run; ``release`` may delete only these.
_MATERIALIZED_FOLDERS: WeakKeyDictionary[DataFrame, Location] = WeakKeyDictionary()


def build_session(settings: dict[str, str] | None = None) -> SparkSession:
    """Start a session with the library's defaults; master and sizing are left to the caller."""
    builder = SparkSession.builder.appName("gearlake")
    return builder.config(map=SESSION_CONFIG | (settings or {})).getOrCreate()


def get_shuffle_partitions(spark: SparkSession) -> int:
    """Return the configured number of shuffle partitions."""
    return int(spark.conf.get("spark.sql.shuffle.partitions"))


def get_shared_folder(spark: SparkSession) -> str:
    """The folder that all executors can reach, as named by ``spark.checkpoint.dir``.

    Only a single-machine session may leave it unset; that one gets a temporary folder.
    """
    context = spark.sparkContext
    folder = spark.conf.get("spark.checkpoint.dir", None) or context.getCheckpointDir()
    if folder is None:
        if not context.master.startswith("local"):
            raise ValueError(
                "set spark.checkpoint.dir to a folder that all executors share"
            )
        context.setCheckpointDir(tempfile.mkdtemp(prefix="gearlake-"))
        folder = context.getCheckpointDir()
    return folder.rstrip("/")


def new_scratch_path(spark: SparkSession) -> str:
    """Return a unique scratch path under the shared folder."""
    return f"{get_shared_folder(spark)}/gearlake/{uuid.uuid4().hex}"


def create_temp_folder(spark: SparkSession) -> Location:
    """Create a temporary folder in shared storage that is deleted on application exit."""
    folder = Location(spark, new_scratch_path(spark))
    folder.make_temporary_folder()
    return folder


def materialize(rows: DataFrame) -> DataFrame:
    """Write ``rows`` to Parquet in shared storage and return a DataFrame that reads them back.

    The result survives executor loss. Unlike a checkpoint, it is columnar and has accurate size
    statistics for join planning. Each call creates a new folder, which is deleted by
    :func:`release` or on application exit.
    """
    spark = rows.sparkSession
    folder = create_temp_folder(spark)
    rows.write.parquet(f"{folder.uri}/rows")
    materialized = spark.read.schema(rows.schema).parquet(f"{folder.uri}/rows")
    _MATERIALIZED_FOLDERS[materialized] = folder
    return materialized


def release(*tables: DataFrame) -> None:
    """Delete materialized results that are no longer needed; other DataFrames are ignored."""
    for df in tables:
        if folder := _MATERIALIZED_FOLDERS.pop(df, None):
            folder.remove_temporary_folder()


def materialize_summing(rows: DataFrame, amount: Column) -> tuple[DataFrame, int]:
    """Materialize ``rows`` and sum the integer or boolean column ``amount`` in the same pass."""
    observation = Observation()
    df = materialize(
        rows.observe(observation, F.sum(amount.cast("bigint")).alias("total"))
    )
    return df, observation.get["total"] or 0


def materialize_all(*tables: DataFrame) -> list[DataFrame]:
    """Materialize independent DataFrames concurrently."""
    return run_concurrently(
        tables[0].sparkSession, *[partial(materialize, df) for df in tables]
    )


@contextmanager
def cached(rows: DataFrame) -> Iterator[DataFrame]:
    """Persist ``rows`` for reuse within the context; lost cache blocks are recomputed."""
    try:
        yield rows.persist()
    finally:
        rows.unpersist()


def run_concurrently(spark: SparkSession, *jobs: Callable[[], object]) -> list:
    """Run independent jobs concurrently so that straggler tasks do not leave cores idle."""
    with ThreadPoolExecutor(max(len(jobs), 1)) as pool:
        futures = [pool.submit(inheritable_thread_target(spark)(job)) for job in jobs]
    return [future.result() for future in futures]
