import math
from collections import Counter

import numpy as np
import pytest
from pyspark.sql.functions import length

from gearlake.llm.mixing import MixConfig, mix_sources
from gearlake.llm.tokens import token_count
from tests.llm.corpus import generate_text, records, with_conflicting_columns
from tests.support import create_df

DOCUMENT_SCHEMA = "doc_id long, text string, source string"
SIZES = np.array([1e3, 1e5, 1e7])
SOURCES = np.array([5.0, 2.0, 1.0])


def compute_mix_weights(config):
    exponent = config.exponent(SIZES, SOURCES, SOURCES @ SIZES)
    weights = np.repeat(SIZES, SOURCES.astype(int)) ** exponent
    return exponent, weights / weights.sum()


def test_exponent_achieves_target_entropy():
    _, weights = compute_mix_weights(MixConfig(entropy=0.7, max_epochs=math.inf))
    assert -weights @ np.log(weights) == pytest.approx(0.7 * math.log(8))


def test_max_epochs_takes_precedence_over_target_entropy():
    _, weights = compute_mix_weights(MixConfig(entropy=1, max_epochs=3))
    assert weights[0] * (SOURCES @ SIZES) / SIZES[0] == pytest.approx(3)


def test_corpus_meeting_target_entropy_is_not_reweighted():
    assert compute_mix_weights(MixConfig(entropy=0.01))[0] == 1
    assert MixConfig().exponent(np.array([5.0]), np.array([1.0]), 5) == 1


def test_rejects_budget_exceeding_max_epochs():
    with pytest.raises(ValueError, match="epochs"):
        MixConfig(max_epochs=2).exponent(SIZES, SOURCES, 3 * SOURCES @ SIZES)


def test_each_source_meets_its_budget_regardless_of_partitioning(spark, no_broadcast):
    source_names = ["hot"] * 1500 + ["warm"] * 300 + [None] * 100 + ["rare"] * 60
    rows = [(n, "x" * (10 + n % 21), name) for n, name in enumerate(source_names)]
    docs_df = with_conflicting_columns(create_df(spark, rows, DOCUMENT_SCHEMA))
    config = MixConfig(0.9, budget=30_000)

    def collect_mix(df, config):
        actual = records(mix_sources(df, length("text"), config))
        return sorted(actual, key=lambda row: (row["position"], row["doc_id"]))

    actual = collect_mix(docs_df, config)
    assert actual == collect_mix(docs_df.repartition(7), config)
    assert actual != collect_mix(docs_df, MixConfig(0.9, budget=30_000, seed=1))
    weights = np.array(list({row["source"]: row["weight"] for row in actual}.values()))
    assert weights.sum() == pytest.approx(1)
    assert -weights @ np.log(weights) == pytest.approx(0.9 * math.log(4))

    for name in set(source_names):
        source_rows, tokens_used = [row for row in actual if row["source"] == name], 0
        budget = round(source_rows[0]["weight"] * 30_000)
        for row in source_rows:
            assert row["position"] == pytest.approx(tokens_used / budget)
            tokens_used += len(row["text"])
        assert abs(tokens_used - budget) <= 15
        counts_by_doc = Counter(row["doc_id"] for row in source_rows)
        counts = [counts_by_doc[doc_id] for doc_id, _, source in rows if source == name]
        assert (
            max(counts) - min(counts) <= 1
            and max(counts) == source_rows[-1]["epoch"] + 1 <= 4
        )


def test_proportional_mix_samples_each_edge_case_row_once(spark):
    rows = [(1, "a b", "s")] * 2 + [(1, "c", "s"), (None, None, None), (2, "", "t")]
    rows += [(3, generate_text(0, 20_000), "t")]
    actual = records(
        mix_sources(
            create_df(spark, rows, DOCUMENT_SCHEMA), token_count(), MixConfig(entropy=0)
        )
    )
    assert Counter(
        (row["doc_id"], row["text"], row["source"]) for row in actual
    ) == Counter(rows)
    assert sorted(row["n_tokens"] for row in actual)[:5] == [1, 1, 2, 3, 3]


def test_empty_input_returns_no_rows(spark):
    assert (
        records(mix_sources(create_df(spark, [], DOCUMENT_SCHEMA), token_count())) == []
    )
