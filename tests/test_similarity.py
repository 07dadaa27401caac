"""Test set similarity searches against brute-force pairwise comparison in Python."""

import random
from collections import defaultdict
from itertools import combinations, permutations

import pytest

from gearlake.analytics.related_parts import substitute_codes
from gearlake.functions.keys import set_hash
from gearlake.operators import matching, overlap
from gearlake.operators.similarity import generate_candidate_pairs, find_similar_sets
from tests import awkward
from tests.support import (
    assert_rows_equal,
    create_df,
    collect_rows,
    get_sample_dir,
    run_duckdb_query,
)


def jaccard(left, right):
    return len(set(left) & set(right)) / len(set(left) | set(right))


def make_similar_sets(rng, sizes, vocab_size):
    """Generate variants of a random set of each size by dropping and adding a few tokens."""
    sets = set()
    for size in sizes:
        base = rng.sample(range(vocab_size), size)
        for _ in range(6):
            subset = base[rng.randint(0, size // 5) :]
            sets.add(
                tuple(
                    sorted({*subset, *rng.sample(range(vocab_size), rng.randrange(3))})
                )
            )
    return sorted(sets)


def create_set_members_df(spark, sets, schema="id int, token int"):
    return create_df(
        spark,
        [(key, token) for key, tokens in sets.items() for token in tokens],
        schema,
    )


def find_connected_components(nodes, edges):
    components = {node: frozenset([node]) for node in nodes}
    for src, dst in edges:
        merged = components[src] | components[dst]
        components |= dict.fromkeys(merged, merged)
    return set(components.values())


@pytest.fixture(scope="module")
def holdings():
    """Map each owner to a subset of five frequent items plus a few rare ones.

    Every third item has a counterpart with an identical set of owners.
    """
    rng = random.Random(2)
    owner_items = {
        owner: {item for item in range(5) if rng.random() < 0.9 - item / 7}
        | set(rng.sample(range(5, 60), rng.choice([0, 0, 1, 3, 8])))
        for owner in range(70)
    }
    cooccurring_items = {
        owner: {100 + item for item in owner_items[owner] if item % 3 == 1}
        for owner in owner_items
    }
    return {
        owner: items | cooccurring_items[owner]
        for owner, items in owner_items.items()
        if items
    }


@pytest.mark.parametrize("threshold", [0.5, 0.8])
def test_finds_all_similar_pairs(spark, threshold):
    sets = make_similar_sets(random.Random(1), [*range(1, 28), 40, 90], 120)
    result_df = find_similar_sets(
        create_df(spark, zip(sets), "tokens array<int>"), threshold
    )
    pairs = [(*pair, jaccard(*pair)) for pair in combinations(sets, 2)]
    assert_rows_equal(result_df, [pair for pair in pairs if pair[2] >= threshold])


def test_candidate_pairs_exclude_sets_sharing_only_template_tokens(spark):
    sets = [(1, 2, 3, 4, 5, 10 + n) for n in range(1000)] + [
        (10 + n,) for n in range(1000)
    ]
    assert generate_candidate_pairs(
        create_df(spark, zip(sets), "tokens array<int>"), 0.8
    ).isEmpty()


def test_set_hashes_match_only_for_equal_sets(spark):
    sets = {1: [1, 2, 3], 2: [3, 2, 1], 3: [1, 2], 4: [1, 2, 4]}
    hashes = dict(
        collect_rows(
            create_set_members_df(spark, sets).groupBy("id").agg(set_hash("token"))
        )
    )
    assert hashes[1] == hashes[2]
    assert len(set(hashes.values())) == 3


@pytest.mark.parametrize("crowded_from", [2, matching.CROWD])
def test_approximate_matches_have_high_recall_and_no_false_positives(
    spark, monkeypatch, crowded_from
):
    monkeypatch.setattr(matching, "CROWD", crowded_from)
    dense_cluster = [(*range(500, 520), 600 + n) for n in range(150)]
    sets = dict(
        enumerate(
            make_similar_sets(random.Random(4), range(1, 60), 400) + dense_cluster
        )
    )
    query_rows = [(key % 2, key, True) for key in sets]
    blocks_df = create_df(spark, query_rows, "block int, id int, seeking boolean")
    matches = collect_rows(
        matching.find_approximate_matches(
            blocks_df, create_set_members_df(spark, sets), 0.75
        )
    )
    ground_truth = {
        (left % 2, left, right, similarity)
        for left, right in permutations(sets, 2)
        if left % 2 == right % 2
        and (similarity := jaccard(sets[left], sets[right])) >= 0.75
    }
    assert set(matches) <= ground_truth
    assert (
        len(matches)
        == len({row[1] for row in matches})
        >= 0.99 * len({row[1] for row in ground_truth})
    )


def test_approximate_matching_avoids_all_pairs_on_moderately_similar_sets(
    spark, monkeypatch
):
    sets = {n: (*range(8), 100 + n, 10_000 + n) for n in range(2000)}
    sets[-1] = (*sets[7], 99)
    candidate_counts = []
    best_match = matching._best_match

    def best_match_spy(candidates_df, *args):
        candidate_counts.append(candidates_df.count())
        return best_match(candidates_df, *args)

    monkeypatch.setattr(matching, "_best_match", best_match_spy)
    blocks_df = create_df(
        spark, [(0, key, True) for key in sets], "block int, id int, seeking boolean"
    )
    matches_df = matching.find_approximate_matches(
        blocks_df, create_set_members_df(spark, sets), 0.75
    )
    assert_rows_equal(matches_df, [(0, 7, -1, 10 / 11), (0, -1, 7, 10 / 11)])
    assert sum(candidate_counts) < 100 * len(sets)


def test_substitutes_on_sample_data_have_high_recall_and_no_false_positives(spark):
    sql = """WITH fitted AS (
                 SELECT *, count(*) OVER (PARTITION BY categoria, code) AS size FROM (
                     SELECT DISTINCT categoria, codigo_fabricante AS code, marca, modelo, ano
                     FROM $links JOIN vehicle_store USING (codigo_fabricante)
                 ) WHERE COLUMNS(*) IS NOT NULL
             )
             SELECT categoria, a.code, b.code, count(*) / (a.size + b.size - count(*)) AS similarity
             FROM fitted a JOIN fitted b USING (categoria, marca, modelo, ano)
             WHERE a.code <> b.code GROUP BY 1, 2, 3, a.size, b.size HAVING similarity >= 0.75"""
    ground_truth = set(run_duckdb_query(get_sample_dir("sf0.01"), sql))
    matches = collect_rows(substitute_codes(spark, get_sample_dir("sf0.01")))
    assert ground_truth and set(matches) <= ground_truth
    assert (
        len(matches)
        == len({row[:2] for row in matches})
        >= 0.99 * len({row[:2] for row in ground_truth})
    )


def test_substitutes_stay_within_their_category(spark, tmp_path):
    loaded_at = awkward.at(5, 20)
    years = {
        "A": range(8),
        "B": range(8),
        "C": range(7),
        "D": range(3),
        "E": range(8),
        "F": [None],
    }
    code_categories = [
        *[(code, "Molas") for code in "AABCDF"],
        ("E", "Filtros"),
        ("A", None),
        ("B", None),
    ]
    tables = defaultdict(list)
    for i, (code, category) in enumerate(code_categories):
        product = "Mola", None, f"s{code}", None, category
        tables["product_attributes"].append((i, *product, None, None, loaded_at))
        tables["code_aliases"].append((code, f"s{code}", loaded_at))
        tables["vehicle_store"] += [
            (code, None, "M", "O", y, "", loaded_at) for y in years[code]
        ]
    matches = sorted(
        collect_rows(substitute_codes(spark, awkward.write_tables(tmp_path, tables)))
    )
    assert matches[:2] == [("Molas", "A", "B", 1.0), ("Molas", "B", "A", 1.0)]
    assert matches[2:] in ([("Molas", "C", "A", 7 / 8)], [("Molas", "C", "B", 7 / 8)])


@pytest.mark.parametrize(
    ("wide_owners", "mask_bits"), [(1000, 62), (10, 62), (2, 62), (10, 2)]
)
def test_top_k_neighbours_match_brute_force(
    spark, monkeypatch, holdings, wide_owners, mask_bits
):
    monkeypatch.setattr(overlap, "MASK_BITS", mask_bits)
    expected = []
    for owner, items in holdings.items():
        neighbours = [
            other for other in holdings if other != owner and items & holdings[other]
        ]
        top_k = sorted(
            neighbours, key=lambda other: (-jaccard(items, holdings[other]), other)
        )[:3]
        expected += [
            (
                owner,
                other,
                len(items & holdings[other]),
                jaccard(items, holdings[other]),
                rank,
            )
            for rank, other in enumerate(top_k, 1)
        ]
    df = create_set_members_df(spark, holdings, "owner int, item int")
    assert_rows_equal(overlap.find_top_k_neighbours(df, 3, wide_owners), expected)


@pytest.mark.parametrize("similarity", [0.25, 0.7])
def test_similarity_edges_preserve_connected_components(spark, holdings, similarity):
    brute_force_edges = [
        (src, dst)
        for src, dst in combinations(holdings, 2)
        if len(holdings[src] & holdings[dst]) >= 2
        and jaccard(holdings[src], holdings[dst]) >= similarity
    ]
    df = create_set_members_df(spark, holdings, "owner int, item int")
    edges = collect_rows(
        overlap.build_similarity_edges(df, 2, similarity, wide_owners=10)
    )
    assert find_connected_components(holdings, edges) == find_connected_components(
        holdings, brute_force_edges
    )


@pytest.mark.parametrize("items", [2, overlap.MASK_BITS + 8])
def test_edge_count_stays_linear_for_owners_of_frequent_items(spark, items):
    df = create_set_members_df(
        spark, dict.fromkeys(range(2000), range(items)), "owner int, item int"
    )
    assert overlap.build_similarity_edges(df, 2, 0.25).count() < 2 * 2000


def test_edges_are_unique_and_meet_threshold_with_many_frequent_items(spark):
    rng = random.Random(3)
    owner_items = {owner: set(rng.sample(range(40), 20)) for owner in range(200)}
    similar_pairs = [
        pair
        for pair in permutations(owner_items, 2)
        if jaccard(*map(owner_items.get, pair)) >= 0.6
    ]
    df = create_set_members_df(spark, owner_items, "owner int, item int")
    edges = collect_rows(overlap.build_similarity_edges(df, 2, 0.6))
    assert len(edges) == len(set(edges)) <= len(similar_pairs) < len(
        owner_items
    ) and set(edges) <= set(similar_pairs)
    assert find_connected_components(owner_items, edges) == find_connected_components(
        owner_items, similar_pairs
    )


def test_dense_cluster_with_many_frequent_items_is_connected_without_all_pairs_join(
    spark, monkeypatch
):
    rng = random.Random(4)
    owner_items = {owner: set(rng.sample(range(40), 20)) for owner in range(1500)}
    pair_counts, fanout_join = [], overlap.fanout_join

    def fanout_join_spy(*args):
        pairs_df = fanout_join(*args)
        pair_counts.append(pairs_df.count())
        return pairs_df

    monkeypatch.setattr(overlap, "fanout_join", fanout_join_spy)
    df = create_set_members_df(spark, owner_items, "owner int, item int")
    edges = collect_rows(overlap.build_similarity_edges(df, 2, 0.25))
    assert all(
        jaccard(owner_items[src], owner_items[dst]) >= 0.25 for src, dst in edges
    )
    assert find_connected_components(owner_items, edges) == find_connected_components(
        owner_items, [(0, owner) for owner in owner_items]
    )
    assert sum(pair_counts) < 200 * len(owner_items) and len(edges) < 40 * len(
        owner_items
    )
