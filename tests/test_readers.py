"""Test the CSV, workbook and JSON parsers. All malformed input is synthetic."""

import csv
import io
import json
import random

import pytest

from gearlake.plans.bronze import parse_alias_files, parse_responses, parse_workbooks
from gearlake.sources.csv_files import csv_records
from gearlake.sources.responses import extract_json_fields, json_records
from gearlake.sources.workbooks import workbook_records
from tests.awkward import SHEET_HEADER, workbook, workbook_from_xml
from tests.support import assert_rows_equal, create_df, collect_rows

INVALID_BODIES = [
    None,
    "",
    "null",
    "<html>",
    '{"ano": 1}',
    '[{"ano": 1}',
    '[{"ano": 1}] x',
    '[{"ano": 1}],[{"end":null}]]',
    '[{"ano": 1},]',
    '[{"ano": 1}, null]',
    '[{"ano": 1}, ""]',
    '[[{"ano": 1}]]',
    "[{'ano': 1}]",
    '[{"ano": NaN}]',
]


def files(spark, contents, column_ddl="content string"):
    return create_df(spark, enumerate(contents), f"id int, {column_ddl}")


def collect_statuses(parsed):
    file_rows = parsed.filter("position IS NULL").select("id", "status")
    return [status for _, status in sorted(collect_rows(file_rows))]


def records(parsed, *columns):
    return parsed.filter("position IS NOT NULL").select(*columns)


def make_random_texts(alphabet, count):
    rng = random.Random(alphabet)
    return ["".join(rng.choices(alphabet, k=rng.randrange(6))) for _ in range(count)]


@pytest.mark.parametrize("quoting", [csv.QUOTE_MINIMAL, csv.QUOTE_ALL])
def test_csv_round_trip(spark, quoting):
    texts = make_random_texts('a0é ,;"\\', 600)
    lines = [texts[start : start + 3] for start in range(0, len(texts), 3)]
    content = io.StringIO()
    csv.writer(content, quoting=quoting).writerows([["a", "b", "c"], *lines])
    result_df = records(
        csv_records(files(spark, [content.getvalue()])), "position", "cells"
    )
    assert_rows_equal(
        result_df,
        [(n, [text or None for text in line]) for n, line in enumerate(lines, 1)],
    )


def test_long_csv_field_is_not_truncated(spark):
    text = 'a",' * 100_000
    content = 'name\n"' + text.replace('"', '""') + '"'
    assert_rows_equal(
        records(csv_records(files(spark, [content])), "cells"), [([text],)]
    )


def test_alias_columns_resolve_to_first_matching_slug(spark):
    valid_csv = "﻿\r\nALIAS,x,Código Fabricante,alias\r\n007,, K1 ,no\r\n\r\nshort\n"
    parsed = parse_alias_files(
        files(spark, [valid_csv, "alias;codigo_fabricante\na;b", "﻿\n"])
    )
    assert collect_statuses(parsed) == ["ok", "missing_columns", "unreadable"]
    result_df = records(parsed.filter("status = 'ok'"), "alias", "codigo_fabricante")
    assert_rows_equal(result_df, [("007", " K1 "), ("short", None)])


def test_all_workbook_cell_types_are_read_as_strings(spark):
    shared_strings = "<si><t>Cor</t></si><si><r><t>ri</t></r><r><t>co </t></r><rPh><t>no</t></rPh></si>"
    sheet = (
        '<row r="1"><c r="B1" t="s"><v>0</v></c></row>'
        '<row r="3"><c r="A3" t="s"><v>1</v></c><c r="C3"><v>12.5</v></c><c r="D3"/></row>'
        '<row><c t="inlineStr"><is><t> a&amp;b\n</t></is></c><c><f>1+1</f><v>2</v></c></row>'
        '<row r="5"><c r="A5" t="inlineStr"><is><t/></is></c></row>'
        '<row r="9"><c r="AB9"><v>0</v></c></row>'
    )
    parsed = workbook_records(
        files(spark, [workbook_from_xml(sheet, shared_strings)], "content binary")
    )
    assert_rows_equal(parsed.select("header").distinct(), [(["", "cor"],)])
    expected = [
        (3, ["rico ", None, "12.5"]),
        (4, [" a&b\n", "2"]),
        (9, [*[None] * 27, "0"]),
    ]
    assert_rows_equal(records(parsed, "position", "cells"), expected)


def test_long_sheet_is_not_truncated(spark):
    content = workbook([["n"], *[[number] for number in range(2, 25_002)]])
    parsed = workbook_records(files(spark, [content], "content binary"))
    result_df = records(parsed, "position", "cells")
    assert_rows_equal(
        result_df, [(number, [str(number)]) for number in range(2, 25_002)]
    )


def test_corrupt_and_wrong_schema_workbooks_return_status_and_no_rows(spark):
    valid_workbook = workbook(
        [["Extra", *SHEET_HEADER[::-1]], ["only extra"], [None, "1,5"]]
    )
    partially_corrupt = workbook_from_xml(
        '<row r="2"><c><v>1</v></c></row><row><c t="s"><v>9</v></c></row>'
    )
    contents = [
        valid_workbook,
        workbook([SHEET_HEADER[1:], ["x"]]),
        valid_workbook[:-30],
        b"",
        partially_corrupt,
    ]
    parsed = parse_workbooks(files(spark, contents, "content binary"))
    assert collect_statuses(parsed) == ["ok", "missing_columns", *["unreadable"] * 3]
    assert_rows_equal(
        records(parsed.filter("status = 'ok'"), "position", "valor_atributo"),
        [(3, "1,5")],
    )


@pytest.mark.parametrize("ensure_ascii", [True, False])
def test_json_strings_round_trip(spark, ensure_ascii):
    texts = make_random_texts('s1é"\\\n:,{[\U0001f697', 300)
    body = json.dumps(
        [{"Marca": text} for text in texts], ensure_ascii=ensure_ascii, indent=1
    )
    parsed = parse_responses(files(spark, [body], "body string"))
    assert_rows_equal(records(parsed, "position", "marca"), enumerate(texts, 1))


def test_only_well_formed_json_arrays_of_objects_are_accepted(spark):
    parsed = parse_responses(files(spark, [" []\n", *INVALID_BODIES], "body string"))
    assert collect_statuses(parsed) == ["ok", *["unreadable"] * len(INVALID_BODIES)]
    assert records(parsed, "id").isEmpty()


def test_json_fields_use_first_matching_key_and_accept_only_strings_or_integers(spark):
    body = """[
        {"Código Fabricante": 7, "ANO": "2012", "ano": 1999, "marca": "true"},
        {"codigo_fabricante": 1.0, "ano": "todos", "marca": true},
        {"codigo-fabricante": ["x"], "ano": 1234567890, "marca": null, "marca": "second"},
        {"outer": {"marca": "nested"}, "ano": -5}
    ]"""
    parsed = parse_responses(files(spark, [body], "body string"))
    result_df = records(parsed, "codigo_fabricante", "ano", "marca")
    assert_rows_equal(result_df, [("7", 2012, "true"), *[(None, None, None)] * 3])


def test_json_field_is_found_after_many_unrelated_keys(spark):
    body = json.dumps(
        [*[{f"extra {number}": 1} for number in range(500)], {"MARCA": "Gol"}]
    )
    parsed = parse_responses(files(spark, [body], "body string"))
    assert_rows_equal(records(parsed, "position", "marca").dropna(), [(501, "Gol")])


def test_any_value_option_preserves_all_json_types_as_text(spark):
    body = '[{"a": "s", "b": 1.5, "c": true, "d": null, "e": {"size": ["s", 1]}}]'
    parsed = json_records(files(spark, [body], "body string"), any_value=True)
    *scalars, nested = records(parsed, "cells").first().cells
    assert (scalars, json.loads(nested)) == (
        ["s", "1.5", "true", None],
        {"size": ["s", 1]},
    )


def test_json_field_types_are_detected(spark):
    body = r'[{"é": "1", "n": -1e3, "t": false, "z": null, "z": 1, "l": [], "": {}}]'
    result_df = extract_json_fields(files(spark, [body], "body string")).select(
        "field", "json_type"
    )
    expected_types = ["string", "number", "boolean", "null", "array", "object"]
    assert_rows_equal(result_df, zip(["é", "n", "t", "z", "l", ""], expected_types))
