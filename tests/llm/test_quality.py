import math
import random
from collections import Counter

import pytest

from gearlake.llm.quality import (
    BASE_SIGNALS,
    apply_quality_rules,
    calibrate_cutoffs,
    with_tolerated_errors,
)
from tests.llm.corpus import (
    generate_text,
    records,
    with_conflicting_columns,
    split_words,
)
from tests.support import assert_rows_equal, create_df, get_physical_plan

DOCUMENTS_SCHEMA = "doc_id long, text string, lang string"
LABELS_SCHEMA = "doc_id long, quality int"
CUTOFFS_SCHEMA = "stratum string, rule string, cutoff double"


def compute_base_signals(text):
    words = split_words(text)
    ngrams = [tuple(words[i : i + 5]) for i in range(len(words) - 4)]
    counts = Counter(ngrams)
    repeated_positions = {
        i + offset
        for i, ngram in enumerate(ngrams)
        if counts[ngram] > 1
        for offset in range(5)
    }
    lines = [line for line in (text or "").split("\n") if split_words(line)]
    num_symbols = sum(character in "#*$%&|<>" for character in text or "")
    return [
        len(words),
        len("".join(words)),
        num_symbols,
        len(lines) - len(set(lines)),
        len(repeated_positions),
    ]


def make_text_with_symbols(seed, symbol_ratio):
    """Generate text in which symbols make up about ``symbol_ratio`` of the non-space characters."""
    text = generate_text(seed, 30)
    return text + "#" * round(
        len(text.replace(" ", "")) * symbol_ratio / (1 - symbol_ratio)
    )


def test_signals_match_brute_force_without_python_udfs(spark):
    rng = random.Random(0)
    texts = [
        "".join(rng.choices("aab  \n\r#😀", k=rng.randrange(200))) for _ in range(100)
    ]
    texts += [" ".join(rng.choices("abc", k=count)) for count in range(60)]
    texts += [
        None,
        "",
        " \n \n",
        "a b\x0bc\x1cd",
        "x\nx\nx \n\nx",
        "same " * 5,
        "same " * 6,
    ]
    texts += [
        f"{generate_text(0, 5)} {generate_text(1, gap)} {generate_text(0, 5)}"
        for gap in (39, 40, 50_000)
    ]
    docs_df = with_conflicting_columns(
        create_df(spark, [(None, text, None) for text in texts], DOCUMENTS_SCHEMA)
    )
    result_df = apply_quality_rules(docs_df, create_df(spark, [], CUTOFFS_SCHEMA))
    actual = records(result_df)
    assert len(actual) == len(texts) and "Python" not in get_physical_plan(result_df)
    for row in actual:
        num_words, *_, num_repeated = expected = compute_base_signals(row["text"])
        should_fail = num_words < 10 or 100 * num_repeated > 20 * num_words
        assert [row[name] for name in BASE_SIGNALS] == expected
        assert (row["base_failed"], row["kept"]) == (should_fail, not should_fail)


def test_filtering_on_kept_computes_signals_once(spark):
    docs_df = create_df(spark, [(1, "a", "en")], DOCUMENTS_SCHEMA)
    filtered_df = (
        apply_quality_rules(docs_df, create_df(spark, [], CUTOFFS_SCHEMA))
        .filter("kept")
        .select("doc_id")
    )
    assert get_physical_plan(filtered_df).count("regexp_extract_all") == 1


def test_tolerated_errors_match_exact_binomial_test(spark):
    def compute_tolerated_errors(n, risk):
        cdf, errors = 0, -1
        while cdf <= 0.001:
            errors += 1
            cdf += math.comb(n, errors) * risk**errors * (1 - risk) ** (n - errors)
        return errors - 1

    cases = [(n, risk) for n in (0, 1, 134, 135, 400, 1000) for risk in (0.01, 0.05)]
    expected = [
        (*case, compute_tolerated_errors(*case))
        for case in cases
        if compute_tolerated_errors(*case) >= 0
    ]
    assert (135, 0.05, 0) in expected
    assert_rows_equal(
        with_tolerated_errors(
            create_df(spark, cases, "n_good long, risk double"), 0.001
        ),
        expected,
    )


def test_cutoffs_bound_false_rejection_rate_per_stratum(spark):
    # Per stratum: number of good documents, then symbol ratio ranges for good and bad documents.
    strata = {
        "apart": (400, (0, 0.05), (0.25, 0.5)),
        None: (400, (0.2, 0.3), (0.5, 0.6)),
        "overlapping": (1500, (0, 0.4), (0.2, 0.6)),
        "few": (20, (0, 0.05), (0.25, 0.5)),
    }
    rng, rows, labels = random.Random(0), [], []
    for stratum, (count, good_range, bad_range) in strata.items():
        for quality, ratio_range in [(1, good_range), (0, bad_range)] * count:
            labels.append((len(rows), quality))
            rows.append(
                (
                    len(rows),
                    make_text_with_symbols(len(rows), rng.uniform(*ratio_range)),
                    stratum,
                )
            )
    docs_df = with_conflicting_columns(
        create_df(spark, rows + rows[:50], DOCUMENTS_SCHEMA)
    )
    labels_df = create_df(
        spark, [*labels, *labels[:9], (0, 0), (1, None), (None, 1)], LABELS_SCHEMA
    )
    cutoffs_df = calibrate_cutoffs(docs_df, labels_df, rejection_cost=0.1)
    cutoffs_by_stratum = {row["stratum"]: row for row in records(cutoffs_df)}

    assert set(cutoffs_by_stratum) == {"apart", None, "overlapping"}
    assert {row["rule"] for row in cutoffs_by_stratum.values()} == {"symbols"}
    assert cutoffs_by_stratum["apart"]["n_good"] == 400
    assert cutoffs_by_stratum["apart"]["cutoff"] == pytest.approx(0.15, abs=0.01)
    assert cutoffs_by_stratum[None]["cutoff"] == pytest.approx(0.4, abs=0.01)
    # Symbol ratios of good documents are uniform up to 0.4, so a 0.38 cutoff would reject 5%.
    assert 0.38 <= cutoffs_by_stratum["overlapping"]["cutoff"] < 0.4

    quality = dict(labels)
    for row in records(apply_quality_rules(docs_df, cutoffs_df)):
        if row["lang"] != "overlapping":
            assert row["kept"] == (row["lang"] == "few" or quality[row["doc_id"]] == 1)
            assert row["failed_rules"] == ([] if row["kept"] else ["symbols"])


def test_empty_tables(spark):
    docs_df = create_df(spark, [], DOCUMENTS_SCHEMA)
    cutoffs_df = calibrate_cutoffs(docs_df, create_df(spark, [], LABELS_SCHEMA))
    assert records(apply_quality_rules(docs_df, cutoffs_df)) == []
