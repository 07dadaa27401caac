"""XLSX reader. Spark cannot read ZIP archives, so each task parses its workbooks in Python."""

import io
import posixpath
import struct
import sys
import zipfile
import zlib
from collections.abc import Iterator
from xml.etree import ElementTree

import pyarrow as pa
from pyspark import cloudpickle
from pyspark.sql import DataFrame
from pyspark.sql.types import ArrayType, IntegerType, StringType, StructType

from gearlake.functions.text import slug_name

# Pickle these modules by value so executors do not need the package installed.
cloudpickle.register_pickle_by_value(sys.modules[__name__])
cloudpickle.register_pickle_by_value(sys.modules[slug_name.__module__])

_CORRUPT_FILE_ERRORS = (
    zipfile.BadZipFile,
    zlib.error,
    struct.error,
    ElementTree.ParseError,
    EOFError,
    LookupError,
    OSError,
    RuntimeError,
    ValueError,
)
_BATCH_ROWS = 10_000

# Maximum worksheet dimensions in the XLSX format.
LAST_ROW, LAST_COLUMN = 1_048_576, 16_384


def _iter_elements(
    archive: zipfile.ZipFile, part: str, tag: str
) -> Iterator[ElementTree.Element]:
    """Yield the ``tag`` elements of an XML part, clearing each after use to free memory."""
    with archive.open(part) as stream:
        for _, element in ElementTree.iterparse(stream):
            element.tag = element.tag.rpartition("}")[2]
            if element.tag == tag:
                yield element
                element.clear()


def _read_relationships(archive: zipfile.ZipFile, part: str) -> dict[str, str]:
    """Return the relationship targets of ``part``, keyed by both relationship ID and type."""
    folder, name = posixpath.split(part)
    targets = {}
    for rel in _iter_elements(
        archive, posixpath.join(folder, "_rels", f"{name}.rels"), "Relationship"
    ):
        target = posixpath.normpath(
            posixpath.join(folder, rel.attrib["Target"])
        ).lstrip("/")
        targets[rel.attrib["Id"]] = targets[posixpath.basename(rel.get("Type", ""))] = (
            target
        )
    return targets


def _extract_text(item: ElementTree.Element) -> str:
    """Extract the plain or rich text of a string item, skipping phonetic hints."""
    runs = [run for child in item if child.tag != "rPh" for run in child.iter("t")]
    return "".join(run.text or "" for run in runs)


def _column_index(address: str) -> int:
    number = 0
    for letter in address.rstrip("0123456789"):
        number = number * 26 + int(letter, 36) - 9
    if not 0 < number <= LAST_COLUMN:
        raise ValueError(f"no such cell: {address}")
    return number - 1


def _cells(row: ElementTree.Element, shared_strings: list[str]) -> list[str | None]:
    cells, column = {}, -1
    for cell in row.iter("c"):
        column = _column_index(cell.attrib["r"]) if "r" in cell.attrib else column + 1
        inline_string = cell.find("is")
        value = (
            cell.findtext("v")
            if inline_string is None
            else _extract_text(inline_string)
        )
        if value and cell.get("t") == "s":
            value = shared_strings[int(value)]
        if value:
            cells[column] = value
    return [cells.get(column) for column in range(max(cells, default=-1) + 1)]


def _read_first_sheet(content: bytes) -> dict[int, list[str | None]]:
    """Return the first sheet's non-blank rows as raw cell text, keyed by row number."""
    with zipfile.ZipFile(io.BytesIO(content)) as archive:
        package_rels = (
            _read_relationships(archive, "")
            if "_rels/.rels" in archive.namelist()
            else {}
        )
        workbook_part = package_rels.get("officeDocument", "xl/workbook.xml")
        workbook_rels = _read_relationships(archive, workbook_part)
        sheets = [
            dict(sheet.attrib)
            for sheet in _iter_elements(archive, workbook_part, "sheet")
        ]
        sheet = workbook_rels[
            [value for key, value in sheets[0].items() if key.endswith("}id")][0]
        ]
        strings_part = workbook_rels.get("sharedStrings", "xl/sharedStrings.xml")
        items = (
            _iter_elements(archive, strings_part, "si")
            if strings_part in archive.namelist()
            else ()
        )
        shared_strings = [_extract_text(item) for item in items]
        rows, row_number = {}, 0
        for row in _iter_elements(archive, sheet, "row"):
            row_number = int(row.get("r", row_number + 1))
            if not 0 < row_number <= LAST_ROW:
                raise ValueError(f"no such row: {row_number}")
            if cells := _cells(row, shared_strings):
                rows[row_number] = cells
        return rows


def _read_batches(
    batches: Iterator[pa.RecordBatch], content: str
) -> Iterator[pa.RecordBatch]:
    list_type = pa.list_(pa.string())
    for batch in batches:
        passthrough = batch.drop_columns(content)
        for index, workbook in enumerate(batch[content]):
            try:
                rows = _read_first_sheet(workbook.as_py())
                header = [slug_name(name or "") for name in rows.pop(1, [])]
            except _CORRUPT_FILE_ERRORS:
                rows, header = {}, None
            records = [(None, None), *rows.items()]
            for start in range(0, len(records), _BATCH_ROWS):
                row_numbers, cells = zip(*records[start : start + _BATCH_ROWS])
                yield (
                    passthrough.take([index] * len(row_numbers))
                    .append_column(
                        "header",
                        pa.repeat(pa.scalar(header, list_type), len(row_numbers)),
                    )
                    .append_column("position", pa.array(row_numbers, pa.int32()))
                    .append_column("cells", pa.array(cells, list_type))
                )


def workbook_records(files: DataFrame, content: str = "content") -> DataFrame:
    """Parse the first sheet of each workbook into the :mod:`gearlake.sources.records` format.

    Row 1 is the header and ``position`` is the row number. If any part that is read is corrupt,
    the workbook yields no records.
    """
    schema = (
        StructType(list(files.drop(content).schema))
        .add("header", ArrayType(StringType()))
        .add("position", IntegerType())
        .add("cells", ArrayType(StringType()))
    )
    return files.mapInArrow(lambda batches: _read_batches(batches, content), schema)
