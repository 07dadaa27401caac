import math
import random
from itertools import combinations

import numpy as np
import pyarrow as pa
import pytest

from gearlake.llm import minhash
from gearlake.llm.minhash import drop_near_duplicates, find_near_duplicates
from gearlake.llm.signatures import MinHash
from tests.llm.corpus import (
    reference_components,
    documents,
    generate_text,
    records,
    split_words,
)


def shingles(text):
    words = [word.encode().lower() for word in split_words(text)]
    return {tuple(words[i : i + 5]) for i in range(max(len(words) - 4, 1))} - {()}


def apply_edits(text, seed, num_edits):
    rng, words = random.Random(seed), text.split()
    for i in rng.sample(range(len(words)), num_edits):
        words[i] = f"edit{seed}"
    return " ".join(words)


def corpus():
    """Build a near-duplicate chain, a cluster spanning the similarity threshold, and edge cases."""
    texts = [generate_text(0, 100)]
    for seed in range(25):
        texts.append(apply_edits(texts[-1], seed, 1))
    texts += [
        apply_edits(generate_text(1, 200), seed, 1 + seed % 3) for seed in range(90)
    ]
    at_threshold, below_threshold = (
        " ".join(generate_text(2, 104).split()[part]) for part in np.s_[:89, 16:]
    )
    texts += [
        generate_text(2, 104),
        at_threshold,
        below_threshold,
        generate_text(3, 20_000),
        apply_edits(generate_text(3, 20_000), 0, 40),
    ]
    texts += [
        "One two",
        "ONE\ttwo ",
        "one two three",
        "É",
        "é",
        "a " * 9,
        "a " * 5,
        "a " * 4,
    ]
    texts += [None, None, "", "", " \n"]
    random.Random(0).shuffle(texts)
    return list(enumerate(texts, -5))


def test_components_match_brute_force(spark, no_broadcast):
    rows = corpus()
    shingle_sets = {doc_id: shingles(text) for doc_id, text in rows}
    edges = [
        (a, b)
        for a, b in combinations(shingle_sets, 2)
        if shingle_sets[a]
        and 100 * len(shingle_sets[a] & shingle_sets[b])
        >= 85 * len(shingle_sets[a] | shingle_sets[b])
    ]
    component_ids = reference_components(shingle_sets, edges)
    docs_df = documents(spark, rows + rows[:3])
    actual = records(find_near_duplicates(docs_df, MinHash(percent=85), block_rows=8))
    assert len(actual) == len(rows) + 3
    for row in actual:
        row_id = row["doc_id"]
        expected = (
            len(shingle_sets[row_id]),
            component_ids[row_id],
            component_ids[row_id] == row_id,
        )
        assert (row["n_shingles"], row["component_id"], row["kept"]) == expected


def test_near_duplicate_cluster_avoids_all_pairs_verification(spark, monkeypatch):
    pair_counts = []
    original_confirmed = minhash._confirmed

    def count_and_confirm(pairs_df, *args):
        pair_counts.append(pairs_df.count())
        return original_confirmed(pairs_df, *args)

    monkeypatch.setattr(minhash, "_confirmed", count_and_confirm)
    rows = [(n, apply_edits(generate_text(0, 300), n, 1)) for n in range(600)]
    assert {
        row["component_id"]
        for row in records(find_near_duplicates(documents(spark, rows)))
    } == {0}
    assert sum(pair_counts) < 3 * len(rows)


def test_deduplication_keeps_one_row_per_component(spark):
    text_a, text_b, text_c = (generate_text(seed, 200) for seed in range(3))
    rows = [
        (4, text_a),
        (4, text_a),
        (4, f"{text_a} more"),
        (9, text_a),
        (None, text_a),
    ]
    rows += [(4, text_b), (None, text_c), (None, text_c), (5, None), (5, None), (6, "")]
    docs_df = documents(spark, rows)
    deduped_df = drop_near_duplicates(docs_df)
    actual = [
        (row["doc_id"], row["text"] and row["text"][:50]) for row in records(deduped_df)
    ]
    expected = [
        (4, text_a[:50]),
        (4, text_b[:50]),
        (None, text_c[:50]),
        (5, None),
        (6, ""),
    ]
    assert deduped_df.columns == docs_df.columns
    assert sorted(actual, key=repr) == sorted(expected, key=repr)


def test_empty_input_returns_no_rows(spark):
    assert records(find_near_duplicates(documents(spark, []))) == []


@pytest.mark.parametrize("percent, miss", [(80, 1e-6), (85, 1e-6), (50, 0.05)])
def test_false_negative_rate_at_threshold_is_within_configured_bound(percent, miss):
    hasher = MinHash(percent, miss_probability=miss)
    similarity = percent / 100
    num_bands, rows_per_band = hasher.banding()
    match_prob = similarity + (1 - similarity) / 256
    batch_pmf = [
        math.comb(32, m) * match_prob**m * (1 - match_prob) ** (32 - m)
        for m in range(33)
    ]
    survival_probs = np.ones(1)
    for min_matches in hasher.least_matches():
        survival_probs = np.convolve(survival_probs, batch_pmf)
        survival_probs[:min_matches] = 0
    assert (
        1 - similarity**rows_per_band
    ) ** num_bands + 1 - survival_probs.sum() <= miss


def test_signature_agreement_is_binomial_and_dissimilar_pairs_are_pruned():
    hasher, left_idx = MinHash(), np.arange(0, 600, 2)
    texts = [
        f"{generate_text(n // 2, 104)} {generate_text(1000 + n, 50)}"
        for n in range(600)
    ]
    _, signatures, _ = hasher.sign(pa.array(texts))
    agreement = (signatures[left_idx] == signatures[left_idx + 1]).mean(axis=1)
    assert agreement.mean() == pytest.approx(0.502, abs=0.006)
    assert agreement.std() == pytest.approx(0.5 / math.sqrt(hasher.hashes), rel=0.15)
    assert not len(
        hasher.survivors(signatures, left_idx, left_idx + 1, hasher.least_matches())
    )


def test_rejects_too_few_hashes_for_threshold():
    with pytest.raises(ValueError, match="too few"):
        MinHash(percent=5, hashes=32)
