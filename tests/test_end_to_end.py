"""End-to-end pipeline tests against an independent, minimal XLSX reader and reference SQL."""

import io
import re
import zipfile
from xml.dom import minidom

import pyarrow as pa
import pytest

from gearlake.columns import ATTRIBUTE_FIELDS
from gearlake.functions.text import slug_name
from gearlake.plans.catalog import catalog_end_to_end
from gearlake.sources.layers import BRONZE_PRODUCTS
from gearlake.specs import expand_fragments
from tests.support import (
    assert_rows_equal,
    database,
    collect_rows,
    get_sample_dir,
    run_duckdb_query,
)

PAIRINGS_SQL = """
WITH trims AS (
    SELECT *, sha256(ano || complemento || codigo_fabricante || marca || modelo) AS id FROM (
        SELECT * REPLACE (unnest(string_split(complemento, '|')) AS complemento)
        FROM $response_records)
), vehicles AS (
    FROM trims QUALIFY id IS NULL OR 1 = row_number() OVER (PARTITION BY id ORDER BY
        fabricante DESC NULLS LAST, ano DESC, complemento DESC, codigo_fabricante DESC, marca DESC)
)
SELECT p.*, a.codigo_fabricante, id, marca, modelo, ano, complemento
FROM (SELECT DISTINCT nome_sku, fabricante, codigo, composicao, categoria FROM sheets) p
LEFT JOIN $alias_lines a ON a.alias = p.codigo
LEFT JOIN vehicles v ON v.codigo_fabricante = a.codigo_fabricante
"""


def get_element_text(element, tag):
    nodes = element.getElementsByTagName(tag)
    return "".join(text.data for node in nodes for text in node.childNodes)


def read_first_sheet(content):
    """Return the first sheet as ``{row number: {column letters: text}}``, or ``{}`` if it cannot be opened."""

    def read_elements(part, tag):
        name = part[1:] if part.startswith("/") else f"xl/{part}"
        return minidom.parseString(workbook.read(name)).getElementsByTagName(tag)

    def get_cell_value(cell):
        raw_value = get_element_text(cell, "v") or get_element_text(cell, "t")
        return (
            shared_strings[int(raw_value)]
            if cell.getAttribute("t") == "s"
            else raw_value
        )

    try:
        workbook = zipfile.ZipFile(io.BytesIO(content))
        relationships = read_elements("_rels/workbook.xml.rels", "Relationship")
    except (zipfile.BadZipFile, KeyError):
        return {}
    targets = {
        rel.getAttribute("Id"): rel.getAttribute("Target") for rel in relationships
    }
    string_tables = [part for part in targets.values() if "strings" in part.lower()]
    shared_strings = [
        get_element_text(item, "t")
        for part in string_tables
        for item in read_elements(part, "si")
    ]
    sheet = targets[read_elements("workbook.xml", "sheet")[0].getAttribute("r:id")]
    return {
        int(row.getAttribute("r")): {
            re.sub("[0-9]", "", cell.getAttribute("r")): get_cell_value(cell)
            for cell in row.getElementsByTagName("c")
        }
        for row in read_elements(sheet, "row")
    }


def read_attribute_rows(data_dir):
    for workbook_id, content in run_duckdb_query(
        data_dir, "SELECT workbook_id, content FROM product_workbooks"
    ):
        rows = read_first_sheet(content)
        header = reversed(rows.pop(1, {}).items())
        column_letters = {
            slug_name(name).replace("-", "_"): letter for letter, name in header
        }
        if column_letters.keys() >= set(ATTRIBUTE_FIELDS):
            for row_number, cells in rows.items():
                values = [
                    cells.get(column_letters[field]) or None
                    for field in ATTRIBUTE_FIELDS
                ]
                if any(values):
                    yield workbook_id, row_number, *values


@pytest.mark.parametrize("data", ["sample", "awkward"])
def test_pipeline_produces_all_pairings_from_landing_files(
    spark, lake, awkward_dir, data
):
    data_dir = get_sample_dir("sf0.01") if data == "sample" else awkward_dir
    attributes = list(read_attribute_rows(data_dir))
    result_df = catalog_end_to_end(spark, data_dir, lake)
    assert_rows_equal(lake.table(BRONZE_PRODUCTS).read().drop("dt-insert"), attributes)

    connection = database(data_dir)
    connection.register(
        "sheets", pa.table(list(zip(*attributes))[2:], ATTRIBUTE_FIELDS)
    )
    assert_rows_equal(
        result_df,
        collect_rows(connection.sql(expand_fragments(PAIRINGS_SQL)).to_arrow_table()),
    )
