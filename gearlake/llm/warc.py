"""Write web pages to ``.warc.gz`` archives, and read archives of any size in parallel.

Tasks access files through PyArrow file systems: a shared mount, HDFS, S3, GCS or Azure.
"""

import uuid
from collections.abc import Iterable, Iterator
from datetime import UTC, datetime
from itertools import chain
from urllib.parse import quote

import pyarrow as pa
from pyarrow import fs
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    concat,
    count,
    expr,
    isnull,
    length,
    lit,
    make_valid_utf8,
    regexp_replace,
    sha2,
    struct,
    to_json,
    when,
    zeroifnull,
)
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType

from gearlake.llm.arrays import split_batches
from gearlake.llm.rows import text_or_empty
from gearlake.llm.warc_members import ArchiveReader, CorruptArchiveError, encode_member
from gearlake.operators.joins import broadcast_if_small, lookup_join
from gearlake.operators.partitioning import rebalance_scan
from gearlake.session import materialize
from gearlake.sources.filesystem import Location

RECORD_SCHEMA = (
    "path string, offset long, length long, record_type string, record_id string, url string,"
    " headers map<string,string>, payload binary"
)
SPLIT_BYTES = 32 * 2**20

_MANIFEST = "manifest.parquet"
_REVISIT_PROFILE = "http://netpreserve.org/warc/1.1/revisit/identical-payload-digest"
_BATCH_BYTES = 2**23


def write_archives(
    pages: DataFrame,
    output_dir: str,
    min_revisit_bytes: int = 100,
    file_bytes: int = 2**30,
    captured_at: datetime | None = None,
) -> DataFrame:
    """Write a record for each page ``(page_id, url, html)``, and return the files ``(path, size)``.

    Payloads of at least ``min_revisit_bytes`` are deduplicated: the page with the smallest id is a
    ``response`` and the others are ``revisit`` records that refer to it. Smaller payloads are
    always responses. A task rolls over to a new file once it has written ``file_bytes``.

    Each task attempt writes its own files. They become visible only when listed in the manifest,
    which Spark commits, so an executor failure cannot lose or duplicate records. Fails if
    ``output_dir`` already has a manifest.

    Null html becomes an empty payload and a null url becomes ``about:invalid``. Invalid URL
    characters are percent-encoded. Null ids sort last, and pages tied for the smallest id are all
    responses. Duplicate rows produce duplicate records. Other columns are ignored.
    """
    spark = pages.sparkSession
    output_uri = Location(spark, output_dir).uri
    warc_date = (
        (captured_at or datetime.now(UTC))
        .astimezone(UTC)
        .strftime("%Y-%m-%dT%H:%M:%SZ")
    )

    def write_partition(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        file_system, directory = _resolve_file_system(output_uri)
        chunks = split_batches(batches, "payload", _BATCH_BYTES)
        rows = (row for chunk in chunks for row in chunk.to_pylist())
        for first_row in rows:
            name, size = f"{uuid.uuid4().hex}.warc.gz", 0
            file_system.create_dir(directory)
            with file_system.open_output_stream(
                f"{directory}/{name}", compression=None
            ) as stream:
                for row in chain([first_row], rows):
                    size += stream.write(_encode_record(row, warc_date))
                    if size >= file_bytes:
                        break
            yield pa.record_batch({"name": [name], "size": [size]})

    manifest = _build_records(pages, min_revisit_bytes).mapInArrow(
        write_partition, "name string, size long"
    )
    manifest.write.parquet(f"{output_uri}/{_MANIFEST}")
    return list_archive_files(spark, output_dir)


def list_archive_files(spark: SparkSession, directory: str) -> DataFrame:
    """Return ``(path, size)`` for the files in the manifest, falling back to all ``*.warc.gz``."""
    root = Location(spark, directory)
    if (root / _MANIFEST).exists():
        manifest = spark.read.schema("name string, size long").parquet(
            (root / _MANIFEST).uri
        )
        return manifest.select(
            concat(lit(f"{root.uri}/"), "name").alias("path"), "size"
        )
    reader = spark.read.options(pathGlobFilter="*.warc.gz", recursiveFileLookup=True)
    return (
        reader.format("binaryFile").load(directory).selectExpr("path", "length AS size")
    )


def read_archives(
    files: DataFrame, split_bytes: int = SPLIT_BYTES, skip_damage: bool = False
) -> DataFrame:
    """Read the files ``(path, size)`` as ``RECORD_SCHEMA`` rows, in splits of ``split_bytes``.

    A task scans its split for the gzip magic bytes, accepts a candidate only if it decodes as a
    record, and emits the records that start in the split. No index is needed, and the result is
    independent of ``split_bytes``, even if a payload is itself an archive.

    Corrupt data fails the job, or is skipped with ``skip_damage``. Empty files yield no records,
    and a file listed twice is read once. Each record must fit in a single row.
    """
    schema = to_arrow_schema(StructType.fromDDL(RECORD_SCHEMA))

    def read_splits(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        rows, buffered_bytes = [], 0
        for split in (split for batch in batches for split in batch.to_pylist()):
            for row in _read_range(**split, skip_damage=skip_damage):
                rows.append(row)
                buffered_bytes += row["length"] + len(row["payload"])
                if buffered_bytes >= _BATCH_BYTES:
                    yield pa.RecordBatch.from_pylist(rows, schema)
                    rows, buffered_bytes = [], 0
        yield pa.RecordBatch.from_pylist(rows, schema)

    files = files.select("path", "size").dropna().where("size > 0").distinct()
    total_bytes = files.agg(zeroifnull(F.sum("size"))).first()[0]
    parallelism = files.sparkSession.sparkContext.defaultParallelism
    num_tasks = max(total_bytes // max(split_bytes, SPLIT_BYTES), parallelism)
    return (
        files.selectExpr(
            "*", f"explode(sequence(0L, size - 1, {split_bytes}L)) AS start"
        )
        .selectExpr("path", "start", f"least(start + {split_bytes}L, size) AS end")
        .repartitionByRange(num_tasks, "path", "start")
        .mapInArrow(read_splits, RECORD_SCHEMA)
    )


def build_page_index(records: DataFrame) -> DataFrame:
    """Build an index of the pages in ``records``, resolving each revisit to its response.

    Returns ``(page_id, payload_bytes, payload_digest, record_type, refers_to, url)``. Size and
    SHA-256 are computed from the response's stored payload, and are null if it is missing.
    """
    index = materialize(
        records.where("record_type IN ('response', 'revisit')").selectExpr(
            "try_cast(headers['warc-page-id'] AS long) AS page_id",
            "bigint(length(payload)) AS payload_bytes",
            "sha2(payload, 256) AS payload_digest",
            "record_type",
            "bigint(NULL) AS refers_to",
            "url",
            "if(record_type = 'response', record_id, headers['warc-refers-to']) AS response_id",
        )
    )
    responses = index.where("record_type = 'response'")
    originals = responses.dropDuplicates(["response_id"]).selectExpr(
        "response_id", "payload_bytes", "payload_digest", "page_id AS refers_to"
    )
    revisits = index.where("record_type = 'revisit'").drop(*originals.columns[1:])
    resolved = lookup_join(revisits, originals, ["response_id"], "left")
    return responses.unionByName(resolved).drop("response_id")


def _resolve_file_system(uri: str) -> tuple[fs.FileSystem, str]:
    """Return the file system and path. Hadoop URIs are raw, but PyArrow expects percent-encoding."""
    return fs.FileSystem.from_uri(quote(uri, safe="/:@") if ":" in uri else uri)


def _record_id() -> Column:
    """Derive a deterministic UUIDv8 from the page, so that every task computes the same id."""
    digest = sha2(to_json(struct("page_id", "url", "digest")), 256)
    uuid_pattern = "^(.{8})(.{4})(.{3})(.{3})(.{12}).*"
    return regexp_replace(digest, uuid_pattern, "<urn:uuid:$1-$2-8$3-8$4-$5>")


def _build_records(pages: DataFrame, min_revisit_bytes: int) -> DataFrame:
    """Build each record's fields. Only digests are grouped, and only duplicates are joined back."""
    payload = text_or_empty("html").cast("binary")

    def select_record_fields(df: DataFrame) -> DataFrame:
        return df.select(
            "page_id",
            make_valid_utf8("url").alias("url"),
            payload.alias("payload"),
            length(payload).alias("size"),
            sha2(payload, 256).alias("digest"),
        ).withColumn("record_id", _record_id())

    first_page = F.min(struct(isnull("page_id"), "page_id", "record_id"))
    originals = (
        select_record_fields(pages)
        .where(col("size") >= min_revisit_bytes)
        .groupBy("digest")
        .agg(first_page.alias("first"), count("*").alias("copies"))
        .where("copies > 1")
        .selectExpr(
            "digest", "first.page_id AS first_id", "first.record_id AS first_record"
        )
    )
    return (
        select_record_fields(rebalance_scan(pages.select("page_id", "url", "html")))
        .join(broadcast_if_small(originals), "digest", "left")
        .withColumn("refers_to", expr("if(page_id <=> first_id, NULL, first_record)"))
        .withColumn("payload", when(isnull("refers_to"), col("payload")))
        .drop("first_id", "first_record")
    )


def _encode_record(row: dict, warc_date: str) -> bytes:
    is_revisit = row["refers_to"] is not None
    headers = {
        "WARC-Type": "revisit" if is_revisit else "response",
        "WARC-Record-ID": row["record_id"],
        "WARC-Date": warc_date,
        "WARC-Target-URI": quote(
            row["url"] or "about:invalid", safe="%:/?#[]@!$&'()*+,;="
        ),
        "WARC-Page-ID": row["page_id"],
        "WARC-Payload-Digest": f"sha256:{row['digest']}",
        "WARC-Profile": _REVISIT_PROFILE if is_revisit else None,
        "WARC-Refers-To": row["refers_to"],
        "Content-Type": "application/http;msgtype=response",
    }
    http_headers = (
        "HTTP/1.1 200 OK\r\nContent-Type: text/html; charset=utf-8\r\n"
        f"Content-Length: {row['size']}\r\n\r\n"
    )
    return encode_member(headers, http_headers.encode() + (row["payload"] or b""))


def _read_range(path: str, start: int, end: int, skip_damage: bool) -> Iterator[dict]:
    file_system, file_path = _resolve_file_system(path)
    with file_system.open_input_file(file_path) as file:
        try:
            for member in ArchiveReader(file).members(start, end, skip_damage):
                yield {
                    "path": path,
                    "offset": member.offset,
                    "length": member.end - member.offset,
                    "record_type": member.headers["warc-type"],
                    "record_id": member.headers["warc-record-id"],
                    "url": member.headers.get("warc-target-uri"),
                    "headers": member.headers,
                    "payload": member.payload,
                }
        except CorruptArchiveError as error:
            raise CorruptArchiveError(f"{path}: {error}") from None
