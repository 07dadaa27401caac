import numpy as np
import pytest

from gearlake.llm.codes import Rotation, Tables, estimate_cosines, compute_error_margins
from gearlake.llm.embeddings import find_near_duplicate_vectors
from tests.llm.corpus import reference_components, records, with_conflicting_columns
from tests.support import assert_rows_equal, create_df


def make_vectors_at_cosine(vectors, cosines, rng):
    """Return a random unit vector with the given cosine similarity to each input vector."""
    unit_vectors = vectors / np.linalg.norm(vectors, axis=1, keepdims=True)
    noise = rng.normal(size=unit_vectors.shape)
    noise -= (noise * unit_vectors).sum(axis=1, keepdims=True) * unit_vectors
    noise /= np.linalg.norm(noise, axis=1, keepdims=True)
    return cosines * unit_vectors + np.sqrt(1 - cosines**2) * noise


def grouped(spark, rows, **options):
    vectors_df = with_conflicting_columns(
        create_df(spark, rows, "vec_id long, embedding array<double>")
    )
    results = records(find_near_duplicate_vectors(vectors_df, **options))
    return [
        (row["vec_id"], row["n_links"], row["component_id"], row["kept"])
        for row in results
    ]


def exact_adjacency_matrix(vectors):
    unit_vectors = vectors / np.linalg.norm(vectors, axis=1, keepdims=True)
    return (unit_vectors @ unit_vectors.T >= 0.9) & ~np.eye(
        len(unit_vectors), dtype=bool
    )


def test_cosine_estimates_are_unbiased_and_within_error_margins():
    rng = np.random.default_rng(0)
    base_vector = rng.normal(size=(1, 48))
    pair = base_vector, 3 * make_vectors_at_cosine(base_vector, np.array(0.9), rng)
    estimates, false_negatives = [], 0
    for seed in range(1500):
        codes = [Rotation(48, Tables(1, 0), seed).encode(vector) for vector in pair]
        estimates.append(estimate_cosines(*codes).item())
        false_negatives += (
            estimates[-1] + compute_error_margins(*codes, 0.9, miss=0.05).item() < 0.9
        )
    assert np.mean(estimates) == pytest.approx(0.9, abs=0.004)
    assert false_negatives <= 0.05 * len(estimates)


def test_codes_prune_nearly_all_unrelated_pairs():
    vectors = np.random.default_rng(1).normal(size=(2, 300, 64))
    codes = [Rotation(64, Tables(1, 0), 0).encode(side) for side in vectors]
    assert (
        estimate_cosines(*codes) + compute_error_margins(*codes, 0.9, miss=1e-5) >= 0.9
    ).mean() < 1e-3


def test_link_counts_and_components_match_brute_force(spark, no_broadcast):
    rng = np.random.default_rng(2)
    originals = rng.normal(size=(80, 64))
    chain = [rng.normal(size=(1, 64))]
    for _ in range(12):
        chain.append(make_vectors_at_cosine(chain[-1], np.array(0.93), rng))
    neighbors = 5 * make_vectors_at_cosine(
        originals, rng.uniform(0.88, 0.93, (80, 1)), rng
    )
    cluster = make_vectors_at_cosine(
        np.repeat(originals[:1], 120, axis=0), rng.uniform(0.9, 1, (120, 1)), rng
    )
    vectors = rng.permutation(
        np.vstack([originals, neighbors, cluster, cluster[:9], *chain])
    )
    adjacency = exact_adjacency_matrix(vectors)
    component_ids = reference_components(
        range(len(vectors)), np.argwhere(adjacency).tolist()
    )
    actual = grouped(
        spark, list(enumerate(vectors.tolist())), miss_probability=1e-7, block_rows=48
    )
    assert_rows_equal(
        actual,
        [
            (n, adjacency[n].sum(), component_ids[n], component_ids[n] == n)
            for n in component_ids
        ],
    )


def test_recall_at_threshold_with_default_settings(spark):
    rng = np.random.default_rng(3)
    originals = rng.normal(size=(1000, 64))
    vectors = np.vstack(
        [originals, make_vectors_at_cosine(originals, np.array(0.9001), rng)]
    )
    num_links = sum(row[1] for row in grouped(spark, list(enumerate(vectors.tolist()))))
    assert 0.99 <= num_links / exact_adjacency_matrix(vectors).sum() <= 1


def test_handles_edge_case_vectors_and_ids(spark):
    invalid_vectors = [
        None,
        [],
        [0.0, -0.0],
        [1.0, None],
        [1.0, float("nan")],
        [1.0, float("-inf")],
    ] * 2
    rows = [(20, [1.0, 2.0])] * 2 + [(21, [1e200, 2e200]), (None, [1e-200, 2e-200])]
    rows += [
        (22, [1.0, 2.0, 0.0]),
        (23, [-1.0, -2.0]),
        (None, [5.0]),
        *enumerate(invalid_vectors),
    ]
    expected = [(20, 3, 20, True)] * 2 + [(21, 3, 20, False), (None, 3, 20, False)]
    expected += [(n, 0, n, True) for n in (22, 23, None, *range(len(invalid_vectors)))]
    assert_rows_equal(grouped(spark, rows), expected)


def test_empty_input_returns_no_rows(spark):
    assert grouped(spark, []) == []
