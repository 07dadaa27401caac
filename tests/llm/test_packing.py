import math
import os
import random
from collections import Counter, defaultdict
from functools import cache
from itertools import combinations_with_replacement

import numpy as np
import pyarrow as pa
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st
from tokenizers import Tokenizer

from gearlake.llm.packing import pack_pieces, build_sequences
from gearlake.llm.patterns import (
    best_fit_decreasing,
    fit_repeat_counts,
    enumerate_full_patterns,
    plan_patterns,
)
from gearlake.llm.tokens import Encoder, read_tokenizer, tokenize_into_pieces
from tests.llm.corpus import documents, generate_text, records, with_conflicting_columns
from tests.support import create_df

FRAGMENTS = [*"  \n\t\r\x1c\x85  　aé1.<字😀", "'s", " the", "<|endoftext|>", "«"]
TEXTS = st.lists(
    st.lists(st.sampled_from(FRAGMENTS), max_size=14).map("".join), min_size=1
)
LENGTH_HISTOGRAMS = st.lists(st.integers(0, 25), min_size=1, max_size=24).map(
    lambda counts: [0, *counts]
)


@cache
def tools(name="byte_bpe_50k.json"):
    tokenizer_json = read_tokenizer(os.path.join(os.environ["TOKENIZER_DIR"], name))
    return Encoder(tokenizer_json), Tokenizer.from_str(tokenizer_json)


def assert_contiguous_packing(rows, capacity):
    sequence_lengths = defaultdict(int)
    for row in sorted(rows, key=lambda row: row["offset"]):
        assert row["offset"] == sequence_lengths[row["sequence_id"]]
        sequence_lengths[row["sequence_id"]] += row["length"]
    assert max(sequence_lengths.values()) <= capacity
    return len(sequence_lengths)


@pytest.mark.parametrize("name", ["byte_bpe_50k.json", "word_bpe_49k.json"])
@settings(deadline=None, max_examples=400)
@given(TEXTS)
def test_per_word_encoding_matches_reference_tokenizer(name, texts):
    encoder, tokenizer = tools(name)
    ids, offsets = encoder.encode(pa.array(texts))
    expected = [tokenizer.encode(text, add_special_tokens=False).ids for text in texts]
    assert [part.tolist() for part in np.split(ids, offsets[1:-1])] == expected


@settings(deadline=None)
@given(LENGTH_HISTOGRAMS)
def test_plan_assigns_each_piece_exactly_once(histogram):
    capacity = len(histogram) - 1
    plan = plan_patterns(np.array(histogram))
    length_counts = Counter(length for pattern in plan.elements() for length in pattern)
    assert length_counts == Counter(dict(enumerate(histogram)))
    assert all(0 < sum(pattern) <= capacity for pattern in plan)

    usable_lengths = [
        length for length in range(capacity, -1, -1) if histogram[length] or not length
    ]
    full_patterns = {
        triple
        for triple in combinations_with_replacement(usable_lengths, 3)
        if sum(triple) == capacity
    }
    assert (
        set(map(tuple, enumerate_full_patterns(np.array(histogram)).T)) == full_patterns
    )


@given(LENGTH_HISTOGRAMS)
def test_histogram_best_fit_matches_per_piece_best_fit(histogram):
    free_space = []
    for length in sorted(Counter(dict(enumerate(histogram))).elements(), reverse=True):
        if not any(space >= length for space in free_space):
            free_space.append(len(histogram) - 1)
        free_space[
            free_space.index(min(space for space in free_space if space >= length))
        ] -= length
    planned_free_space = [
        len(histogram) - 1 - sum(pattern)
        for pattern in best_fit_decreasing(histogram).elements()
    ]
    assert sorted(planned_free_space) == sorted(free_space)


def test_least_squares_finds_perfect_packing_missed_by_best_fit():
    histogram = np.zeros(101, np.int64)
    histogram[[51, 26, 23, 44, 28]] = np.array([12, 12, 12, 12, 24]) * 10**9
    assert (fit_repeat_counts(enumerate_full_patterns(histogram), histogram) >= 0).all()
    assert best_fit_decreasing(histogram.tolist()).total() == 27 * 10**9
    assert plan_patterns(histogram).total() == 24 * 10**9


def test_documents_can_be_reconstructed_from_sequences(spark):
    texts = [generate_text(n, 3 * n) for n in range(40)] + [
        None,
        "",
        generate_text(0, 9000),
        " a" * 63,
        " a" * 64,
    ]
    rows = [*enumerate(texts), (3, texts[3]), (None, "no id")]
    packed_df = pack_pieces(
        with_conflicting_columns(tokenize_into_pieces(documents(spark, rows), 64)), 64
    )
    pieces = records(packed_df)
    num_sequences = assert_contiguous_packing(pieces, 64)
    assert num_sequences <= math.ceil(sum(piece["length"] for piece in pieces) / 64) + 3

    tokens_by_sequence = {
        row["sequence_id"]: row["ids"] for row in records(build_sequences(packed_df))
    }
    actual, expected = Counter(), Counter()
    for piece in pieces:
        ids = np.frombuffer(tokens_by_sequence[piece["sequence_id"]], "<u4")[
            piece["offset"] :
        ]
        actual[
            piece["doc_id"], piece["piece"], piece["start"], *ids[: piece["length"]]
        ] += 1
    for doc_id, text in rows:
        ids = [*tools()[1].encode(text or "", add_special_tokens=False).ids, 0]
        for piece_index, end in enumerate(
            range((len(ids) - 1) % 64 + 1, len(ids) + 1, 64)
        ):
            expected[
                doc_id, piece_index, max(end - 64, 0), *ids[max(end - 64, 0) : end]
            ] += 1
    assert actual == expected


@pytest.mark.parametrize("capacity", [512, 5000])
def test_packing_is_efficient_with_skewed_lengths(spark, capacity):
    rng = random.Random(0)
    lengths = [
        min(math.ceil(rng.expovariate(3) * capacity), capacity) for _ in range(20_000)
    ]
    lengths += [capacity // 2] * 10_000
    rows = records(
        pack_pieces(create_df(spark, [(n,) for n in lengths], "length long"), capacity)
    )
    assert sorted(row["length"] for row in rows) == sorted(lengths)
    assert assert_contiguous_packing(rows, capacity) <= 1.005 * sum(lengths) / capacity


def test_accepts_empty_input_and_rejects_invalid_lengths(spark):
    assert records(pack_pieces(tokenize_into_pieces(documents(spark, [])))) == []
    with pytest.raises(ValueError, match="3 pieces"):
        pack_pieces(create_df(spark, [(0,), (9,), (None,), (8,)], "length long"), 8)
