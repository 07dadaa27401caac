"""Tests for upserts and for diffs between tables without a primary key."""

import random

import pytest

from gearlake.operators.differences import apply_diff, checksum, diff_rows
from gearlake.operators.merge import (
    deduplicate_by_key,
    merge_changes,
    require_unique,
    apply_changes,
)
from tests.support import assert_rows_equal, create_df, get_physical_plan

SCHEMA = "id string, value int"
TARGET_ROWS = [("a", 1), ("a", 2), ("b", 3), (None, 4)]
SOURCE_ROWS = [("a", None), ("c", 5), (None, 6)]


@pytest.mark.parametrize(("mirror", "unmatched"), [(False, "kept"), (True, "deleted")])
def test_merge_assigns_action_to_every_row(spark, mirror, unmatched):
    target_df = create_df(spark, TARGET_ROWS, SCHEMA)
    source_df = create_df(spark, SOURCE_ROWS, SCHEMA)
    changes_df = merge_changes(target_df, source_df, "id", mirror)
    upserted_rows = [
        *[("updated", "a", None)] * 2,
        ("inserted", "c", 5),
        ("inserted", None, 6),
    ]
    assert_rows_equal(
        changes_df, [*upserted_rows, (unmatched, "b", 3), (unmatched, None, 4)]
    )
    assert apply_changes(changes_df).count() == (4 if mirror else 6)


def test_merge_shuffles_each_side_once(spark):
    source_df = deduplicate_by_key(
        create_df(spark, SOURCE_ROWS, SCHEMA), ["id"], ["value"]
    )
    plan = get_physical_plan(
        merge_changes(create_df(spark, TARGET_ROWS, SCHEMA), source_df, "id")
    )
    assert plan.count("Exchange") == 2


def test_deduplicate_by_key_ranks_nulls_lowest_and_breaks_ties(spark):
    rows = [("a", "z", None), ("a", "b", 1), ("a", "c", 1), ("b", None, None)]
    deduplicated_df = deduplicate_by_key(
        create_df(spark, rows, "id string, text string, time int"), ["id"], ["time"]
    )
    assert_rows_equal(deduplicated_df, [("a", "c", 1), ("b", None, None)])


def test_require_unique_rejects_only_duplicate_non_null_keys(spark):
    require_unique(create_df(spark, [*SOURCE_ROWS, (None, 7)], SCHEMA), "id")
    with pytest.raises(ValueError, match="id a occurs 2 times"):
        require_unique(create_df(spark, TARGET_ROWS, SCHEMA), "id")


def test_apply_diff_reconstructs_new_table(spark):
    choice = random.Random(1).choice
    old_rows, new_rows = (
        [(choice([None, "", "a", "b"]), choice([None, 0, 1, 2, 3])) for _ in range(40)]
        for _ in range(2)
    )
    old_df = create_df(spark, old_rows, SCHEMA)
    assert_rows_equal(
        apply_diff(old_df, diff_rows(old_df, create_df(spark, new_rows, SCHEMA))),
        new_rows,
    )
    assert diff_rows(old_df, old_df).isEmpty()


def test_checksum_ignores_row_order_but_not_duplicates_or_null_positions(spark):
    def compute_checksum(*rows):
        return checksum(create_df(spark, rows, "a string, b string"))

    assert compute_checksum(("x", None), ("y", "z")) == compute_checksum(
        ("y", "z"), ("x", None)
    )
    assert compute_checksum(("x", None)) != compute_checksum((None, "x"))
    assert compute_checksum(("x", "y"), ("x", "y")) != compute_checksum(
        ("u", "v"), ("u", "v")
    )
