"""Versioned Parquet tables with atomic commits.

Overwriting Parquet in place loses data if the job fails or reads the table it is writing. Instead,
each write goes to a new directory under ``<table>/data`` and becomes visible only when a manifest
referencing it is committed under ``<table>/versions``. Files are never deleted, so concurrent
readers are unaffected and earlier versions stay readable. A table supports one writer at a time.
"""

import json
import uuid
from collections.abc import Callable, Iterator, Mapping, Sequence
from dataclasses import asdict, dataclass, field, replace

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import expr
from pyspark.sql.types import StructType

from gearlake.session import new_scratch_path
from gearlake.sources.filesystem import Location
from gearlake.sources.sql_tables import (
    ensure_database,
    register_batches,
    register_folder,
    register_view,
)

DEFAULT_DATABASE = "catalog"

# Metadata stored with a commit: a dict, or a function that computes one from the written rows.
CommitMetadata = dict | Callable[[DataFrame], dict] | None


@dataclass(frozen=True)
class TableVersion:
    """A committed table snapshot: one directory, or one per batch if ``in_batches`` is set.

    ``note`` holds writer-supplied metadata, committed atomically with the data. ``computed`` maps
    column names to SQL expressions over the other columns; these columns are not stored on disk.
    """

    number: int
    folders: list[str]
    schema: dict
    run_id: str | None
    partition_by: list[str] = field(default_factory=list)
    in_batches: bool = False
    note: dict = field(default_factory=dict)
    computed: dict[str, str] = field(default_factory=dict)

    @property
    def columns(self) -> StructType:
        """The schema with every column nullable, as it is when read back from Parquet."""
        return StructType.fromJson(self.schema).toNullable()


@dataclass(frozen=True)
class Lake:
    """Tables under ``root``, registered in the Spark catalog as ``<database>.<layer>_<name>``.

    Every new version is tagged with ``run_id``. The ``before_commit`` hook receives the table after
    its files are staged but before they become visible, and can raise to abort the commit.
    """

    spark: SparkSession
    root: str
    database: str = DEFAULT_DATABASE
    run_id: str | None = None
    before_commit: Callable[["Table"], None] | None = None

    @classmethod
    def scratch(cls, spark: SparkSession) -> "Lake":
        """Create an empty lake with its own database in the shared scratch directory."""
        root = new_scratch_path(spark)
        return cls(spark, root, f"gearlake_{root[-12:]}")

    def table(self, name: str) -> "Table":
        """Return the table at ``<root>/<name>``, for a name such as ``silver/vehicles``."""
        return Table(self, name)


class Table:
    """A versioned table in a :class:`Lake`, created by its first commit."""

    def __init__(self, lake: Lake, name: str):
        self.lake = lake
        self.spark = lake.spark
        self.name = name
        self.sql_name = f"`{lake.database}`.`{name.replace('/', '_')}`"
        self._home = Location(lake.spark, f"{lake.root}/{name}")
        self._versions = self._home / "versions"
        self.path = self._home.uri

    def exists(self) -> bool:
        """Return whether any version has been committed."""
        return self._versions.entry_count() > 0

    def history(self) -> Iterator[TableVersion]:
        """Yield committed versions, newest first. Versions are numbered consecutively from 1."""
        for number in range(self._versions.entry_count(), 0, -1):
            yield TableVersion(**json.loads(self._record(number).read_text()))

    def latest(self) -> TableVersion:
        """Return the latest committed version."""
        version = next(self.history(), None)
        if version is None:
            raise FileNotFoundError(f"no table has been written at {self.path}")
        return version

    def accumulated(self) -> TableVersion:
        """Return a version spanning all commits with the latest schema and computed columns."""
        latest = self.latest()
        definition = latest.columns, latest.computed
        compatible = [
            v for v in self.history() if (v.columns, v.computed) == definition
        ]
        return replace(
            latest, folders=sorted({name for v in compatible for name in v.folders})
        )

    def locations(self, version: TableVersion | None = None) -> list[str]:
        """Return the Parquet directories of a version, defaulting to the latest."""
        return [
            f"{self.path}/data/{folder}"
            for folder in (version or self.latest()).folders
        ]

    def read(self, version: TableVersion | None = None) -> DataFrame:
        """Read a version of the table, defaulting to the latest."""
        version = version or self.latest()
        df = self.spark.read.schema(version.columns).parquet(*self.locations(version))
        computed = {name: expr(sql) for name, sql in version.computed.items()}
        return df.withColumns(computed) if computed else df

    def write(
        self,
        df: DataFrame,
        metadata: CommitMetadata = None,
        partition_by: Sequence[str] = (),
        computed: Mapping[str, str] | None = None,
    ) -> TableVersion:
        """Atomically overwrite the table's data and schema.

        If ``metadata`` is callable, it can also raise to reject the written rows. ``computed`` maps
        derived columns to SQL expressions that are evaluated on read instead of being stored.
        """
        return self._commit(self._draft(df, partition_by, computed), metadata)

    def append(self, df: DataFrame, metadata: CommitMetadata = None) -> TableVersion:
        """Atomically append ``df`` as a new directory. Its schema must match the table's."""
        existing = self.latest().folders if self.exists() else []
        if existing:
            self._require_fit(df)
        staged = self._draft(df)
        return self._commit(
            replace(staged, folders=existing + staged.folders, in_batches=True),
            metadata,
        )

    def register(self) -> None:
        """Register the latest version in the Spark catalog. Called after every commit."""
        version = self.latest()
        schema = version.columns
        locations = self.locations(version)
        database_location = Location(self.spark, f"{self.lake.root}/_sql").uri
        ensure_database(self.spark, f"`{self.lake.database}`", database_location)
        if version.in_batches:
            batches = dict(zip(version.folders, locations))
            register_batches(
                self.spark, self.sql_name, schema, f"{self.path}/data", batches
            )
        elif version.computed:
            register_view(
                self.spark, self.sql_name, schema, locations[0], version.computed
            )
        else:
            register_folder(
                self.spark, self.sql_name, schema, locations[0], version.partition_by
            )

    def _require_fit(self, df: DataFrame) -> None:
        current = self.latest()
        schema_matches = current.columns.simpleString() == df.schema.simpleString()
        if current.partition_by or current.computed or not schema_matches:
            raise ValueError(
                f"the rows do not fit the columns or the layout of {self.path}"
            )

    def _record(self, number: int) -> Location:
        return self._versions / f"{number:06d}.json"

    def _draft(
        self,
        df: DataFrame,
        partition_by: Sequence[str] = (),
        computed: Mapping[str, str] | None = None,
    ) -> TableVersion:
        """Stage ``df`` in a new directory and return an uncommitted version with only that data."""
        number = self._versions.entry_count() + 1
        folder = f"{number:06d}-{uuid.uuid4().hex[:12]}"
        partition_cols = list(partition_by)
        staged = TableVersion(
            number, [folder], df.schema.jsonValue(), self.lake.run_id, partition_cols
        )
        staged = replace(staged, computed=dict(computed or {}))
        writer = df.drop(*staged.computed).write.partitionBy(partition_cols)
        writer.parquet(*self.locations(staged), compression="zstd")
        return staged

    def _commit(self, staged: TableVersion, metadata: CommitMetadata) -> TableVersion:
        version = replace(
            staged,
            note=metadata(self.read(staged)) if callable(metadata) else metadata or {},
        )
        if self.lake.before_commit:
            self.lake.before_commit(self)
        manifest = self._home / f"drafts/{uuid.uuid4().hex}.json"
        manifest.write_text(json.dumps(asdict(version)))
        if not manifest.rename(self._record(version.number)):
            raise RuntimeError(
                f"another job wrote version {version.number} of {self.path} first"
            )
        self.register()
        return version
