"""Tests for license detection. The copyright holders and altered licenses are fictional."""

import textwrap

import pytest

from gearlake.llm.license_texts import CUE_WORDS, TEMPLATES, LicenseTemplate
from gearlake.llm.licenses import LicenseScanner, scan_licenses
from tests.llm.corpus import documents, generate_text, records

SCANNER = LicenseScanner(TEMPLATES, CUE_WORDS, min_similarity=0.85, shortlist=6)
ENGLISH_TEXT = "The rest of this page is about the terms under which the work of the authors was made."


@pytest.mark.parametrize("number", range(len(TEMPLATES)))
def test_distinguishes_each_template_from_similar_ones(number):
    template = TEMPLATES[number]
    license_text = template.text.replace(" * ", " Example Widgets Ltd ")
    comment = textwrap.indent(textwrap.fill(license_text, 50), "    // ")
    for seed, variant in enumerate([license_text, license_text.upper(), comment] * 5):
        padding = ENGLISH_TEXT if seed < 3 else generate_text(seed, 300)
        [notice] = SCANNER.scan(f"{padding}\n{variant}\n{padding}")
        assert (notice.license, notice.missing, notice.added) == (
            template.license,
            [],
            [],
        )
        assert notice.saved_bytes > 0


def test_template_compresses_best_with_its_own_dictionary():
    words = "under the mit license".split()
    assert TEMPLATES[SCANNER.ranking(words)[0][0]] == LicenseTemplate(
        "MIT", "under the MIT License"
    )


def test_altered_license_reports_missing_and_added_words():
    altered_text = (
        TEMPLATES[0]
        .text.replace("hereby granted", "not granted")
        .replace("sublicense,", "")
    )
    [notice] = SCANNER.scan(altered_text)
    assert (notice.missing, notice.added) == (["hereby", "sublicense"], ["not"])


def test_detects_each_notice_once_in_long_cluster_of_cue_words():
    notices = SCANNER.scan(
        f"Released under the MIT License. {generate_text(0, 11)} " * 300
    )
    assert [notice.license for notice in notices] == ["MIT"] * 300


def test_scans_regular_and_edge_case_documents(spark):
    cases = {
        "😀 Released under the MIT Licence.": (["MIT"], False),
        "Licensed under CC BY-NC 4.0, or under the MIT License.": (
            ["CC-BY-NC-4.0", "MIT"],
            False,
        ),
        "This is not released under the MIT License.": ([], True),
        "Released under the Acme License. My driving licence has all its rights.": (
            [],
            False,
        ),
        f"{generate_text(0, 60_000)} Licensed under the Apache License, Version 2": (
            ["Apache-2.0"],
            False,
        ),
        "": ([], False),
        None: ([], False),
    }
    actual = records(
        scan_licenses(documents(spark, [(None, text) for text in [*cases, *cases]]))
    )
    assert len(actual) == 2 * len(cases)
    assert all(
        (row["licenses"], row["altered"]) == cases[row["text"]] for row in actual
    )
    [notice] = actual[0]["notices"]
    assert actual[0]["text"][notice["start"] : notice["end"]] == "under the MIT Licence"


def test_handles_empty_input_and_rejects_template_without_cue_word(spark):
    assert records(scan_licenses(documents(spark, []))) == []
    with pytest.raises(ValueError, match="no cue"):
        scan_licenses(
            documents(spark, []), [LicenseTemplate("Own", "do as you please")]
        )
