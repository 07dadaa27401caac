"""Tests for chat formatting. All chat turns are synthetic."""

import random
from statistics import mean

import pytest
from pyspark.sql.functions import col

from gearlake.llm.chat import format_reply_trees, thread_by_turn
from gearlake.llm.chat_template import ChatTemplate
from tests.llm.corpus import records, with_conflicting_columns
from tests.support import assert_rows_equal, create_df, get_physical_plan

MESSAGE_SCHEMA = "conv_id long, message_id long, parent_id long, role string, text string, score double"
TURN_SCHEMA = "conv_id long, turn long, role string, text string"


def collect_decoded_chats(chats_df, template=ChatTemplate()):
    loss_text = template.under_mask(col("formatted"), col("loss_spans"))
    turns = template.parse(col("formatted"))
    return records(chats_df.withColumns({"turns": turns, "trained": loss_text}))


def test_branch_ranking_matches_brute_force(spark, no_broadcast):
    rng, rows, expected = random.Random(0), [], []
    for conv_id, lookback in enumerate([1, 2, 5, 70]):
        parents = {
            n: rng.randrange(max(n - lookback, 0), n) if n else None for n in range(70)
        }
        scores = {n: rng.choice([0.0, 1.0, 4.0]) for n in parents}
        rows += [(conv_id, n, parents[n], "user", str(n), scores[n]) for n in parents]
        paths = [[leaf] for leaf in set(parents) - set(parents.values())]
        for path in paths:
            while path[0]:
                path.insert(0, parents[path[0]])
        paths.sort(
            key=lambda path: (-mean(scores[n] for n in path), -len(path), path[-1])
        )
        expected += [(conv_id, rank, path) for rank, path in enumerate(paths[:3], 1)]
    chats_df = format_reply_trees(
        with_conflicting_columns(create_df(spark, rows, MESSAGE_SCHEMA)), branches=3
    )
    actual = [
        (row["conv_id"], row["rank"], tuple(int(turn["text"]) for turn in row["turns"]))
        for row in collect_decoded_chats(chats_df)
    ]
    assert_rows_equal(actual, expected)
    assert "Python" not in get_physical_plan(chats_df)


def test_handles_deep_tree_with_rejected_reply_at_every_turn(spark):
    """The paths total fifty million steps, so only the best path should be materialized."""
    depth = 10_000
    rows = [
        (1, n, n - 2 - n % 2, "assistant", f"{n}😀", 1.0 - n % 2)
        for n in range(2 * depth)
    ]
    [chat] = collect_decoded_chats(
        format_reply_trees(create_df(spark, rows, MESSAGE_SCHEMA))
    )
    assert (chat["leaf_id"], chat["score"]) == (2 * depth - 2, 1.0)
    assert chat["trained"] == "".join(f"{2 * turn}😀" for turn in range(depth))


def test_extracts_spans_at_boundary_offsets(spark):
    text = "".join(random.Random(2).choices("a\né😀\u2028", k=1024))
    offsets = [0, 1, 255, 256, 257, 511, 512, 1023, 1024]
    spans = [
        {"start": start, "end": end}
        for start in offsets
        for end in offsets
        if start <= end
    ]
    df = create_df(
        spark, [(text, spans)], "text string, spans array<struct<start:long,end:long>>"
    )
    masked_df = df.select(ChatTemplate().under_mask(col("text"), col("spans")))
    assert_rows_equal(
        masked_df, [("".join(text[span["start"] : span["end"]] for span in spans),)]
    )


def test_handles_malformed_trees(spark):
    rows = [
        *[(None, 1, 99, "user", "orphan", float("nan"))] * 2,
        (None, 2, 1, "assistant", "worse", 1.0),
        (None, 2, 1, "assistant", "better", 2.0),
        (None, 3, 1, None, None, None),
        (None, None, 1, "user", "no id", 9.0),
        *[
            (5, n, parent, "user", "cycle", 9.0)
            for n, parent in [(1, 2), (2, 1), (3, 2), (4, 4)]
        ],
        (5, 6, None, "user", "alone", None),
    ]
    chats_df = format_reply_trees(create_df(spark, rows, MESSAGE_SCHEMA), branches=None)
    orphan_prefix = "<s>[INST]user[/INST]orphan</s>"
    assert_rows_equal(
        chats_df,
        [
            (
                None,
                1,
                2,
                2.0,
                f"{orphan_prefix}[INST]assistant[/INST]better</s>",
                [(52, 58)],
            ),
            (None, 2, 3, None, f"{orphan_prefix}[INST][/INST]</s>", []),
            (5, 1, 6, None, "<s>[INST]user[/INST]alone</s>", []),
        ],
    )


@pytest.mark.parametrize(
    "template",
    [ChatTemplate(), ChatTemplate("<|begin|>", "<|role|>", "<|text|>", "$end\n")],
)
def test_arbitrary_text_round_trips(spark, template):
    rng = random.Random(1)
    partial_markers = [
        part for marker in template.markers for part in (marker[:2], marker[2:])
    ]
    fragments = [
        *template.markers,
        *partial_markers,
        "\\",
        "\\\\",
        "\n",
        "$1",
        "😀",
        "a",
    ]

    def sample_text():
        return "".join(rng.choices(fragments, k=rng.randrange(7)))

    chats = [
        [(rng.choice(["assistant", sample_text()]), sample_text()) for _ in range(3)]
        for _ in range(200)
    ]
    chats.append([("assistant", "</s>é" * 50_000)])
    rows = [
        (n, turn, *message)
        for n, chat in enumerate(chats)
        for turn, message in enumerate(chat)
    ]
    messages_df = thread_by_turn(
        with_conflicting_columns(create_df(spark, rows[::-1], TURN_SCHEMA))
    )
    actual = collect_decoded_chats(
        format_reply_trees(messages_df, template=template), template
    )
    assert len(actual) == len(chats)
    for row in actual:
        chat = chats[row["conv_id"]]
        assert [tuple(turn.values()) for turn in row["turns"]] == chat
        assert row["trained"] == "".join(
            text for role, text in chat if role == "assistant"
        )
        assert [row["formatted"].count(m) for m in template.markers] == [
            1,
            *[len(chat)] * 3,
        ]


def test_null_tied_and_duplicate_turns_are_threaded_deterministically(spark):
    turns = [
        (0, None, "a"),
        (4, "user", "b"),
        (4, "user", "c"),
        (4, "user", "c"),
        (None, "a", "d"),
    ]
    messages_df = thread_by_turn(
        create_df(spark, [(1, *turn) for turn in reversed(turns)], TURN_SCHEMA)
    )
    expected = [(n, n - 1 or None, text) for n, text in enumerate("abccd", 1)]
    assert_rows_equal(messages_df.select("message_id", "parent_id", "text"), expected)


def test_empty_input_returns_no_rows(spark):
    assert records(format_reply_trees(create_df(spark, [], MESSAGE_SCHEMA))) == []


@pytest.mark.parametrize("turn_end", ["<s>", "\n", "a\\b", "##", "]x"])
def test_rejects_markers_that_allow_injection(turn_end):
    with pytest.raises(ValueError):
        ChatTemplate(turn_end=turn_end)
