"""Tests for the built-in queries against the sample tables."""

import zlib
from collections import Counter
from hashlib import sha256

import duckdb
import numpy as np
import pyarrow.parquet as pq
import pytest

from gearlake.llm import queries
from gearlake.specs import get_spec_sql
from tests.llm import test_packing, test_quality, test_suffixes
from tests.llm.corpus import records
from tests.support import assert_rows_equal, collect_rows, get_sample_dir


@pytest.fixture(scope="module")
def data_dir():
    return get_sample_dir("sf0.01")


@pytest.fixture(scope="module")
def texts(data_dir):
    return dict(
        collect_rows(
            pq.read_table(f"{data_dir}/documents.parquet", columns=["doc_id", "text"])
        )
    )


@pytest.mark.parametrize(
    "query",
    [
        queries.repeated_passages,
        queries.near_duplicate_groups,
        queries.page_archive_index,
    ],
)
def test_query_matches_sql_spec(spark, data_dir, query):
    connection = duckdb.connect(config={"temp_directory": ""})
    for name in ("documents", "pages"):
        connection.register(name, pq.read_table(f"{data_dir}/{name}.parquet"))
    expected = connection.sql(get_spec_sql(query)).to_arrow_table()
    result_df = query(spark, data_dir)
    assert result_df.columns == expected.column_names
    assert_rows_equal(result_df, collect_rows(expected))


def test_repeated_bytes_matches_brute_force(spark, data_dir, texts):
    expected = []
    for doc_id, (spans, kept_bytes) in test_suffixes.brute_force(
        texts.items(), 100
    ).items():
        num_bytes = len(texts[doc_id].encode())
        expected.append(
            (
                doc_id,
                num_bytes,
                num_bytes - len(kept_bytes),
                len(spans),
                sha256(kept_bytes).hexdigest(),
            )
        )
    assert_rows_equal(queries.repeated_bytes(spark, data_dir), expected)


def test_calibrated_rules_reject_low_quality_and_keep_good_documents(
    spark, data_dir, texts
):
    labels = pq.read_table(f"{data_dir}/labels.parquet", columns=["doc_id", "quality"])
    quality_by_doc = dict(collect_rows(labels))
    rejection_counts = Counter()
    for row in records(queries.quality_verdicts(spark, data_dir)):
        signals = [row[name] for name in test_quality.BASE_SIGNALS]
        assert signals == test_quality.compute_base_signals(texts[row["doc_id"]])
        rejection_counts[quality_by_doc.get(row["doc_id"])] += not (
            row["kept"] or row["base_failed"]
        )
    assert rejection_counts[0] >= 10 and rejection_counts[1] <= 2


def test_packed_pieces_match_reference_token_ids(spark, data_dir, texts):
    tokenizer = test_packing.tools()[1]
    token_ids = {
        doc_id: [*tokenizer.encode(text, add_special_tokens=False).ids, 0]
        for doc_id, text in texts.items()
    }
    pieces = records(queries.packed_pieces(spark, data_dir))
    total_tokens = sum(map(len, token_ids.values()))
    for piece in pieces:
        expected_ids = token_ids[piece["doc_id"]][piece["start"] :][: piece["length"]]
        assert piece["ids_crc32"] == zlib.crc32(np.array(expected_ids, "<u4").tobytes())
    assert sum(piece["length"] for piece in pieces) == total_tokens
    assert (
        test_packing.assert_contiguous_packing(pieces, 2048)
        <= 1.01 * total_tokens / 2048
    )


def test_detects_all_license_notices_without_false_positives(spark, data_dir, texts):
    license_notices = {
        "Apache-2.0": "Licensed under the Apache License, Version 2.0.",
        "CC-BY-NC-4.0": "Licensed under CC BY-NC 4.0.",
        "GPL-3.0": "licensed under the GNU General Public License, version 3.",
        "LicenseRef-All-Rights-Reserved": "All rights reserved.",
        "MIT": "Released under the MIT License.",
    }
    for row in records(queries.document_licenses(spark, data_dir)):
        text = " ".join(texts[row["doc_id"]].lower().split())
        assert row["licenses"] == [
            name for name, notice in license_notices.items() if notice.lower() in text
        ]
