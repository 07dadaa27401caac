import random

import numpy as np
import pytest
from pyspark.sql.functions import expr

from gearlake.llm.fingerprints import BucketConfig, Fingerprints, find_duplicate_ranges
from gearlake.llm.rows import build_keyed_corpus
from gearlake.llm.substrings import remove_repeated_passages
from gearlake.llm.words import HASH_BASES, rabin_karp
from tests.llm.corpus import (
    documents,
    generate_text,
    records,
    find_consecutive_spans,
    split_words,
)
from tests.support import assert_rows_equal


def brute_force(rows, window):
    def get_ngrams(text):
        words = split_words(text)
        return [tuple(words[i : i + window]) for i in range(len(words) - window + 1)]

    first_doc_ids, expected = {}, {}
    for doc_id, text in sorted(rows, key=lambda row: row[0]):
        duplicate_starts = [
            i
            for i, ngram in enumerate(get_ngrams(text))
            if first_doc_ids.setdefault(ngram, doc_id) < doc_id
        ]
        removed_positions = {
            i + offset for i in duplicate_starts for offset in range(window)
        }
        kept_words = [
            word
            for i, word in enumerate(split_words(text))
            if i not in removed_positions
        ]
        expected[doc_id, text] = (
            len(split_words(text)),
            find_consecutive_spans(removed_positions),
            " ".join(kept_words),
        )
    return expected


def assert_matches_brute_force(spark, rows, window, **options):
    actual = records(
        remove_repeated_passages(documents(spark, rows), window, **options)
    )
    expected = brute_force(rows, window)
    assert len(actual) == len(rows)
    for row in actual:
        result = row["n_words"], row["removed"], row["kept_text"]
        assert result == expected[row["doc_id"], row["text"]]


def test_rabin_karp_matches_polynomial_hash():
    values = [5, 2**63 + 11, 0, 7, 2**64 - 1]
    starts = np.arange(3)
    hashes = rabin_karp(np.array(values, np.uint64), starts, starts + 3, HASH_BASES[0])
    triples = zip(values, values[1:], values[2:])
    assert hashes.tolist() == [
        ((a * HASH_BASES[0] + b) * HASH_BASES[0] + c) % 2**64 for a, b, c in triples
    ]


def test_repeated_passages_and_edge_cases_match_brute_force(spark):
    passage = generate_text(0, 60)
    rows = [
        (-3, f"{generate_text(1, 20)} {passage}"),
        (2, "\t\n".join(passage.split()) + " tail"),
        (3, " ".join(passage.split()[:49])),
        (4, " ".join(passage.split()[:50])),
        (5, f"{passage} between {passage}"),
        (6, passage.upper()),
        (7, passage.replace(" ", " ")),
        (8, f"{generate_text(2, 70)} {generate_text(2, 70)}"),
        (9, "same " * 300),
        (10, "same " * 80 + "other " + "same " * 49),
        (2**40, f"{generate_text(3, 60_000)} {passage} {generate_text(4, 9)}"),
        *[(11, generate_text(5, 55))] * 2,
        (11, f"again {generate_text(5, 55)} {passage}"),
        *[(12, None), (13, ""), (14, " \x0b\x0c\r ")],
    ]
    assert_matches_brute_force(spark, rows, 50)


@pytest.mark.parametrize(
    "buckets",
    [
        BucketConfig(),
        BucketConfig(entries=40, fan_out=3),
        BucketConfig(entries=40, per_task=3),
    ],
)
def test_random_texts_match_brute_force_across_bucket_configs(spark, buckets):
    rng = random.Random(1)
    rows = [(n, " ".join(rng.choices("abc", k=rng.randrange(60)))) for n in range(120)]
    assert_matches_brute_force(spark, rows, 7, buckets=buckets)


def test_duplicate_rows_are_hashed_once_per_task(spark, settings):
    settings({"spark.sql.execution.arrow.maxRecordsPerBatch": "100"})
    hashed_row_count = spark.sparkContext.accumulator(0)

    def make_constant_fingerprints(texts):
        hashed_row_count.add(len(texts))
        row_indices = np.arange(len(texts))
        hashes = np.full(len(texts), 7, np.uint64)
        return Fingerprints(row_indices, np.zeros_like(row_indices), 1, hashes, hashes)

    texts_df = build_keyed_corpus(
        documents(spark, [*[(2, "a")] * 1000, (1, "a")])
    ).texts.coalesce(1)
    ranges_df = find_duplicate_ranges(
        texts_df, make_constant_fingerprints, 1001, later_only=True
    )
    assert_rows_equal(ranges_df.select("doc", "edges"), [(2, [0, 1])])
    assert hashed_row_count.value == 2


def test_null_doc_ids_sort_last(spark):
    rows = [(None, "a b c"), (9, "a b c"), (None, "x y z")]
    actual = records(remove_repeated_passages(documents(spark, rows), 3))
    kept_texts = {(row["doc_id"], row["kept_text"]) for row in actual}
    assert kept_texts == {(None, ""), (9, "a b c"), (None, "x y z")}


@pytest.mark.parametrize("rows", [[], [(1, None)]])
def test_handles_empty_table_and_null_text(spark, rows):
    assert_matches_brute_force(spark, rows, 50)


def test_distinguishes_many_texts_with_same_doc_id(spark):
    same_id_df = spark.range(300_000).selectExpr(
        "7L AS doc_id",
        "concat(md5(string(id)), if(id % 2 = 0, ' a b', ' c d')) AS text",
    )
    deduplicated_df = remove_repeated_passages(
        same_id_df.union(spark.sql("SELECT 1L, 'a b'")), 2
    )
    expected_expr = "if(doc_id = 7, replace(text, ' a b', ''), text)"
    assert_rows_equal(
        deduplicated_df.groupBy(expr(f"kept_text = {expected_expr}")).count(),
        [(True, 300_001)],
    )
