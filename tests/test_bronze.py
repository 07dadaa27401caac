"""Tests for bronze ingestion. All input files, including the corrupt ones, are synthetic."""

import pytest

from gearlake.plans import bronze
from gearlake.quality.landing import UNUSABLE_FILES, landing_file_audit
from gearlake.sources import landing
from gearlake.sources.layers import load
from gearlake.sources.tables import SCHEMAS
from tests import awkward
from tests.awkward import SHEET_HEADER, at, workbook
from tests.support import assert_rows_equal, create_df, collect_rows


def create_landing_df(spark, delivery, contents):
    """Create the landing DataFrame for a delivery, with IDs starting at 0."""
    if delivery is bronze.RESPONSES:
        rows = [
            (response_id, at(7, 8), 200, body)
            for response_id, body in enumerate(contents)
        ]
    else:
        rows = [
            (file_id, "name", at(7, 8), content)
            for file_id, content in enumerate(contents)
        ]
    return create_df(spark, rows, SCHEMAS[delivery.source])


def test_attribute_rows_round_trip_through_workbooks(spark, lake):
    rows = [row[1:8] for row in awkward.tables()["product_attributes"]]
    sheets = [rows[:400], rows[400:], rows[400:]]
    files_df = create_landing_df(
        spark, bronze.WORKBOOKS, [workbook([SHEET_HEADER, *sheet]) for sheet in sheets]
    )
    expected = [
        (workbook_id, row_number, *[value or None for value in row], at(7, 9))
        for workbook_id, sheet in enumerate(sheets)
        for row_number, row in enumerate(sheet, 2)
        if any(row)
    ]
    assert_rows_equal(
        bronze.ingest(lake, bronze.WORKBOOKS, files_df, at(7, 9)).read(), expected
    )


def test_rerun_overwrites_bronze_and_quarantine_tables(spark, lake, caplog):
    valid_csv = "Alias,Código Fabricante\n007,K1"
    bronze.ingest(
        lake,
        bronze.ALIAS_FILES,
        create_landing_df(spark, bronze.ALIAS_FILES, [valid_csv, "a;b", ""]),
    )
    quarantine_table = bronze.ALIAS_FILES.quarantine(lake)
    statuses_df = load(quarantine_table).select("file_id", "status")
    assert_rows_equal(statuses_df, [(1, "missing_columns"), (2, "unreadable")])
    assert "2 of the alias_files cannot be used" in caplog.text

    table = bronze.ingest(
        lake,
        bronze.ALIAS_FILES,
        create_landing_df(spark, bronze.ALIAS_FILES, [valid_csv]),
    )
    bronze_df = spark.table(table.sql_name)
    assert bronze_df.columns == ["file-id", "codigo-fabricante", "alias", "dt-insert"]
    assert_rows_equal(bronze_df.drop("dt-insert"), [(0, "K1", "007")])
    assert quarantine_table.read().isEmpty()


def test_ingest_all_columns_preserves_all_values_across_schemas(spark, lake):
    csv_contents = ["Cor,COR,%,dt_insert\na,b,c,d,e", "Preço,cor\n1,f\n2", ""]
    delivery = bronze.ALIAS_FILES
    bronze_df = load(
        bronze.ingest_all_columns(
            lake, delivery, create_landing_df(spark, delivery, csv_contents)
        )
    )
    actual = [
        {name: value for name, value in row.asDict().items() if value is not None}
        for row in bronze_df.orderBy("file_id", "position")
        .drop("position", "dt_insert")
        .collect()
    ]
    assert actual == [
        dict(
            file_id=0,
            cor="a",
            cor__2="b",
            coluna__3="c",
            dt_insert__4="d",
            coluna__5="e",
        ),
        dict(file_id=1, preco="1", cor="f"),
        dict(file_id=1, preco="2"),
    ]


@pytest.mark.parametrize(
    ("delivery", "before", "after"),
    [
        (
            bronze.WORKBOOKS,
            workbook([["Velha"], ["x"]]),
            workbook([["Preço (R$)"], [1.5]]),
        ),
        (bronze.RESPONSES, '[{"Velha": "x"}]', '[{"Preço (R$)": 1.5}]'),
    ],
    ids=["workbook", "response"],
)
def test_ingest_all_columns_overwrites_table_schema(
    spark, lake, delivery, before, after
):
    for content in (before, after):
        table = bronze.ingest_all_columns(
            lake, delivery, create_landing_df(spark, delivery, [content])
        )
    bronze_df = spark.table(table.sql_name)
    assert bronze_df.columns[2:] == ["preco-r", "dt-insert"]
    assert_rows_equal(bronze_df.select("preco-r"), [("1.5",)])


def test_audit_detects_unusable_and_duplicate_files(spark, lake, awkward_dir):
    outcomes_by_source = {
        "alias_files": [54, 3, "unreadable", "unreadable", 0, "missing_columns"],
        "product_workbooks": [61, "missing_columns", "unreadable", "unreadable"],
        "api_responses": [120, 3, "unreadable", "unreadable", 0, *["unreadable"] * 4],
    }
    null_bodies = [("api_responses", 2), ("api_responses", 3)]
    expected = []
    for source, outcomes in outcomes_by_source.items():
        for file_id, outcome in enumerate(outcomes):
            summary = (outcome, 0) if isinstance(outcome, str) else ("ok", outcome)
            original_id = None if (source, file_id) in null_bodies else file_id
            expected.append((source, file_id, *summary, None))
            expected.append((source, file_id + len(outcomes), *summary, original_id))
    assert_rows_equal(landing_file_audit(spark, awkward_dir, lake), expected)
    assert_rows_equal(
        lake.table(UNUSABLE_FILES).read(),
        [row[:3] for row in expected if row[2] != "ok"],
    )


def test_csv_ingestion_preserves_text_and_rejects_mismatched_header(
    spark, lake, tmp_path
):
    export_dir = tmp_path / "export"
    table = lake.table("bronze/alias")
    export_dir.mkdir()
    (export_dir / "a.csv").write_text(
        'Código Fabricante,Alias\n007,"3/4"", x"\n K1 ,\n', "utf-8"
    )
    bronze.ingest_export(table, landing.read_csv(spark, str(export_dir)), at(7, 9))
    expected = [("007", '3/4", x', at(7, 9)), (" K1 ", None, at(7, 9))]
    assert_rows_equal(table.read(), expected)

    (export_dir / "b.csv").write_text("Alias,Código Fabricante\nS1,K2\n", "utf-8")
    with pytest.raises(Exception, match="FAILED_READ_FILE"):
        bronze.ingest_export(table, landing.read_csv(spark, str(export_dir)))
    assert_rows_equal(table.read(), expected)


def test_read_json_lines_fails_on_malformed_line(spark, tmp_path):
    (tmp_path / "a.json").write_text('{"Ano": 1}\n{}\n')
    assert collect_rows(landing.read_json_lines(spark, str(tmp_path), "Ano int")) == [
        (1,),
        (None,),
    ]
    (tmp_path / "b.json").write_text('{"Ano": ')
    with pytest.raises(Exception, match="FAILED_READ_FILE"):
        landing.read_json_lines(spark, str(tmp_path), "Ano int").collect()


def test_quoted_newline_requires_multi_line_option(spark, tmp_path):
    (tmp_path / "whole.csv").write_text('code,alias\n5" tube,"a ""b"", c"\n')
    rows = [('5" tube', 'a "b", c')]
    assert_rows_equal(landing.read_csv(spark, str(tmp_path)), rows)
    (tmp_path / "broken.csv").write_text('code,alias\n"A\nB",x\n')
    with pytest.raises(ValueError, match="quoted field goes on"):
        landing.read_csv(spark, str(tmp_path))
    assert_rows_equal(
        landing.read_csv(spark, str(tmp_path), multi_line=True), [*rows, ("A\nB", "x")]
    )
