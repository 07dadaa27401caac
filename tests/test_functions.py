"""Test column expressions against plain Python reference results."""

import hashlib
import unicodedata

import numpy as np
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st

from gearlake.functions.keys import hash_key, null_safe_key
from gearlake.functions.numbers import decimal_comma, grouped_decimal, round_float
from gearlake.functions.text import fold, is_blank, normal_code, slug, slug_name, words
from tests.support import create_df, collect_rows

SLUGS = {
    "Peso Líquido (Kg)": "peso-liquido-kg",
    "Número de Espirais": "numero-de-espirais",
    "dt_insert": "dt-insert",
    "Rosca M12x1,5, fina": "rosca-m12x15-fina",
    "Nº ½ ﬁo": "no-12-fio",
    "ＡＢ\xa0c": "ab-c",
    "%": "",
}


def evaluate_expression(spark, expression, values, data_type="string"):
    df = create_df(
        spark, [(value,) for value in values], f"value {data_type}"
    ).repartition(4)
    return dict(collect_rows(df.select("value", expression("value").alias("result"))))


def round_to_float32(numbers):
    return {
        key: None if n is None else float(np.float32(n)) for key, n in numbers.items()
    }


def sha256(text):
    return hashlib.sha256(text.encode()).hexdigest()


@pytest.mark.parametrize(("name", "expected"), SLUGS.items())
def test_slug_name_returns_expected_slug(name, expected):
    assert slug_name(name) == expected


@settings(database=None)
@given(st.text())
def test_slug_name_is_idempotent(name):
    assert slug_name(slug_name(name)) == slug_name(name)


def test_slug_expression_matches_slug_name(spark):
    assert evaluate_expression(spark, slug, [*SLUGS, None]) == SLUGS | {None: None}


def test_fold_matches_nfkd_ascii_folding_for_all_characters(spark):
    characters = [
        chr(code_point)
        for code_point in range(0x110000)
        if not 0xD800 <= code_point < 0xE000
    ]
    texts = [
        "".join(characters[start : start + 512])
        for start in range(0, len(characters), 512)
    ]
    texts += [f"A{character}" for character in characters[:0x250]]
    expected = {
        text: unicodedata.normalize("NFKD", text)
        .encode("ascii", "ignore")
        .decode()
        .lower()
        for text in texts
    }
    assert evaluate_expression(spark, fold, texts) == expected


def test_words_extracts_alphanumeric_tokens(spark):
    expected = {"Môla  1,5-GOL": ("mola", "1", "5", "gol"), "%": (), None: None}
    assert evaluate_expression(spark, words, expected) == expected


def test_is_blank_matches_only_null_empty_or_spaces(spark):
    expected = {
        None: True,
        "": True,
        "  ": True,
        "\t": False,
        "\xa0": False,
        " a": False,
    }
    assert evaluate_expression(spark, is_blank, expected) == expected


def test_normal_code(spark):
    expected = {
        "00ab-1.0": "AB10",
        "0-07": "7",
        "ß1": "1",
        "000": None,
        "-": None,
        None: None,
    }
    assert evaluate_expression(spark, normal_code, expected) == expected


def test_decimal_comma_parses_only_finite_decimal_numbers(spark):
    valid = {
        "1,5": 1.5,
        " 2,0 ": 2,
        "2,00E+01": 20,
        "-,1": -0.1,
        "+3.": 3,
        "1.250": 1.25,
    }
    invalid = [
        "1.234,56",
        "3 kg",
        "",
        "NaN",
        "Infinity",
        "1f",
        "0x1p3",
        "1e99",
        "7\n",
        "٣",
        None,
    ]
    expected = round_to_float32(valid | dict.fromkeys(invalid))
    assert evaluate_expression(spark, decimal_comma, expected) == expected


def test_grouped_decimal_requires_three_digit_groups_and_decimal_comma(spark):
    valid = {"1.234,56": 1234.56, " -12.345.678,9": -12345678.9}
    expected = round_to_float32(
        valid | dict.fromkeys(["1.234", "1.23,4", "1234.567,8", "1,5", None])
    )
    assert evaluate_expression(spark, grouped_decimal, expected) == expected


def test_round_float_uses_exact_binary_value(spark):
    expected = round_to_float32(
        {0.25: 0.3, -0.25: -0.3, 0.35: 0.3, 1.15: 1.1, 3e38: 3e38, None: None}
    )
    assert evaluate_expression(spark, round_float, expected, "double") == expected


def test_only_null_safe_key_encodes_field_boundaries_and_nulls(spark):
    df = create_df(
        spark, [(1, "23"), (12, "3"), (None, "é"), (1, "")], "a int, b string"
    )
    assert collect_rows(df.select(hash_key(["a", "b"]), null_safe_key(["a", "b"]))) == [
        (sha256("123"), sha256("1:12:23")),
        (sha256("123"), sha256("2:121:3")),
        (None, sha256("-1:é")),
        (sha256("1"), sha256("1:10:")),
    ]
