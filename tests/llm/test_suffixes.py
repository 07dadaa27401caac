import random
from os.path import commonprefix

import numpy as np
import pyarrow as pa
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st

from gearlake.llm import bwt
from gearlake.llm.arrays import flatten_bytes
from gearlake.llm.suffixes import remove_repeated_bytes, without_repeated_bytes
from tests.llm.corpus import documents, generate_text, records, find_consecutive_spans

BYTE_STRINGS = st.lists(st.sampled_from([0, 97, 255]), max_size=40).map(bytes)
SHARDS = st.lists(
    st.lists(BYTE_STRINGS, min_size=1, max_size=4), min_size=1, max_size=5
)


@settings(deadline=None)
@given(SHARDS, st.integers(1, 45))
def test_shard_merge_matches_global_suffix_sort(shards, depth):
    strings = [string for shard in shards for string in shard]
    data, offsets = flatten_bytes(pa.array(strings))
    shard_ids = np.repeat(np.arange(len(shards)), list(map(len, shards)))
    last_column, start_rows = bwt.transform(data, offsets, shard_ids)
    shard_sizes = np.array([sum(map(len, shard)) + len(shard) for shard in shards])
    sharded_bwt = bwt.ShardedBWT(last_column, shard_sizes, start_rows)
    interleave, lcp = sharded_bwt.merge(depth)

    suffixes = [
        string[i:][:depth] for string in strings for i in range(len(string) + 1)
    ]
    suffix_by_row = dict(
        zip(sharded_bwt.rows_from(start_rows, np.diff(offsets) + 1), suffixes)
    )
    sorted_suffixes = sorted(suffixes)
    assert [suffix_by_row[row] for row in interleave] == sorted_suffixes
    assert lcp.tolist() == [
        0,
        *(
            len(commonprefix(pair))
            for pair in zip(sorted_suffixes, sorted_suffixes[1:])
        ),
    ]
    unsharded_bwt, _ = bwt.transform(data, offsets, np.zeros_like(shard_ids))
    assert np.array_equal(last_column[sharded_bwt.merge(42)[0]], unsharded_bwt)


def brute_force(rows, length):
    seen, expected = set(), {}
    for doc_id, text in sorted(set(rows), key=lambda row: row[0]):
        data, removed_positions = (text or "").encode(), set()
        for i in range(len(data) - length + 1):
            if data[i : i + length] in seen:
                removed_positions.update(range(i, i + length))
            seen.add(data[i : i + length])
        kept_bytes = bytes(
            byte for i, byte in enumerate(data) if i not in removed_positions
        )
        expected[doc_id] = find_consecutive_spans(removed_positions), kept_bytes
    return expected


def assert_matches_brute_force(spark, rows, length, **options):
    actual = records(remove_repeated_bytes(documents(spark, rows), length, **options))
    expected = brute_force(rows, length)
    assert len(actual) == len(rows)
    for row in actual:
        assert (row["removed"], row["kept_bytes"]) == expected[row["doc_id"]]


def test_repeated_bytes_and_edge_cases_match_brute_force(spark):
    passage = generate_text(0, 60)
    digits = str(7**200)
    rows = [
        (-1, f"{passage}|{digits}"),
        (2, f"x{digits[:99]}x"),
        (3, f"y{digits[:100]}y"),
        *[(4, digits[:60]), (5, digits[60:120])],
        (6, f"{generate_text(1, 40)} and {generate_text(1, 40)}"),
        *[(7, "a" * 5000), (8, "ab\0" * 400), (9, "a" * 100), (13, "periodic " * 13)],
        (2**40, f"{generate_text(2, 30_000)}{passage}{generate_text(3, 9)}"),
        *[(10, generate_text(4, 50) + passage)] * 2,
        *[(11, None), (12, "")],
        *[(100 + n, passage) for n in range(30)],
    ]
    assert_matches_brute_force(spark, rows, 100)


@pytest.mark.parametrize("length, index_bytes", [(12, 2**19), (9, 30), (1, 2**19)])
def test_random_texts_match_brute_force_even_with_skewed_anchors(
    spark, length, index_bytes
):
    rng = random.Random(length)
    rows = [(n, "".join(rng.choices("abé", k=rng.randrange(90)))) for n in range(100)]
    assert_matches_brute_force(spark, rows, length, index_bytes=index_bytes)


def test_deduplicated_text_is_valid_utf8_and_null_ids_sort_last(spark):
    rows = [
        (1, "ã0123456789é"),
        (2, "<£0123456789è>"),
        (None, "0123456789"),
        (4, None),
        (5, ""),
    ]
    rows += [(6, "tied abcdefghij"), (6, "abcdefghij tied")]
    deduplicated_df = without_repeated_bytes(
        documents(spark, rows), 10, drop_emptied=True
    )
    actual = [(row["doc_id"], row["text"]) for row in records(deduplicated_df)]
    assert {row for row in actual if row[0] != 6} == {
        rows[0],
        (2, "<>"),
        (4, None),
        (5, ""),
    }
    assert sorted(len(text) for doc_id, text in actual if doc_id == 6) == [5, 15]


@pytest.mark.parametrize("rows", [[], [(1, None), (2, "short")]])
def test_handles_empty_table_and_texts_shorter_than_window(spark, rows):
    assert_matches_brute_force(spark, rows, 100)
