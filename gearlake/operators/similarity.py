"""All-pairs Jaccard similarity join for large collections of small sets, using prefix filtering.

With tokens sorted by ascending frequency, a set that must share all but ``d`` of its tokens shares
``w`` of its first ``d + w`` (Wang, Li and Feng, "Can we beat the prefix filtering?", 2012). Joining
on such combinations keeps candidate groups small even when every individual token is common.

The smaller set of a pair allows fewer unmatched tokens than the larger, so its prefix is shorter
(Xiao et al., "Efficient similarity joins for near duplicate detection", 2008). As a result, sets
derived from one template only become candidate pairs if they are actually similar.
"""

import math

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_intersect,
    ceil,
    col,
    collect_list,
    count_if,
    explode,
    expr,
    greatest,
    least,
    md5,
    sort_array,
    struct,
    to_json,
)

from gearlake.operators.joins import lookup_join
from gearlake.operators.salting import fanout_join
from gearlake.session import materialize

# Sets of up to SHORT_SET_LIMIT tokens use combinations of SIGNATURE_TOKENS tokens as signatures.
SIGNATURE_TOKENS = 4
SHORT_SET_LIMIT = 20

# Prevents floating-point error from rounding a product such as 0.8 * 15 up past its true value.
EPSILON = 1e-9


def min_required_overlap(size: Column, threshold: float, as_smaller: bool) -> Column:
    """Return the token overlap needed to reach ``threshold`` as a pair's smaller or larger set."""
    overlap_ratio = 2 * threshold / (1 + threshold) if as_smaller else threshold
    return ceil(size * overlap_ratio - EPSILON).cast("int")


def find_similar_sets(sets: DataFrame, threshold: float) -> DataFrame:
    """Return all pairs of distinct sets with similarity >= ``threshold``, with no false negatives.

    ``sets`` has one row per distinct, sorted array ``tokens``. The result has ``tokens``,
    ``other`` (the greater array) and ``similarity``.
    """
    overlap = F.size(array_intersect("smaller", "larger"))
    return (
        generate_candidate_pairs(sets, threshold)
        .select(
            least("smaller", "larger").alias("tokens"),
            greatest("smaller", "larger").alias("other"),
            (overlap / (F.size("smaller") + F.size("larger") - overlap)).alias(
                "similarity"
            ),
        )
        .filter(col("similarity") >= threshold)
        .distinct()
    )


def generate_candidate_pairs(sets: DataFrame, threshold: float) -> DataFrame:
    """Return the ``(smaller, larger)`` pairs that share a signature, possibly with duplicates."""
    if not 0 < threshold < 1:
        raise ValueError("the threshold must lie strictly between 0 and 1")
    sorted_sets = materialize(_sort_tokens_by_frequency(sets))
    smaller = _build_signatures(sorted_sets, threshold, as_smaller=True).toDF(
        "smaller", "signature"
    )
    larger = _build_signatures(sorted_sets, threshold, as_smaller=False).toDF(
        "larger", "signature"
    )
    pairs = fanout_join(smaller, larger, ["signature"]).drop("signature")
    return pairs.filter("size(smaller) <= size(larger) AND smaller <> larger")


def _sort_tokens_by_frequency(sets: DataFrame) -> DataFrame:
    """Add ``rarest`` (tokens by ascending frequency) and ``lone`` (number unique to the set)."""
    sets_with_id = sets.select(md5(to_json("tokens")).alias("id"), "tokens")
    tokens = sets_with_id.select("id", explode("tokens").alias("token"))
    return (
        lookup_join(tokens, tokens.groupBy("token").count(), ["token"])
        .groupBy("id")
        .agg(
            sort_array(collect_list(struct("count", "token")))["token"].alias("rarest"),
            count_if(col("count") == 1).cast("int").alias("lone"),
        )
        .select(sort_array("rarest").alias("tokens"), "rarest", "lone")
    )


def _build_signatures(
    sorted_sets: DataFrame, threshold: float, as_smaller: bool
) -> DataFrame:
    """Return ``(tokens, signature)`` rows.

    Sets near ``SHORT_SET_LIMIT`` get both token-combination and single-token signatures.
    """
    sets = sorted_sets.withColumn(
        "needed", min_required_overlap(F.size("tokens"), threshold, as_smaller)
    )
    # Two sets that are similar but not equal share at least this many tokens.
    min_overlap = math.ceil(threshold / (1 - threshold) - EPSILON)
    short_signatures = _hash_token_combinations(
        sets.filter(f"needed <= {SHORT_SET_LIMIT}"), min(SIGNATURE_TOKENS, min_overlap)
    )
    return short_signatures.union(
        _hash_token_combinations(sets.filter(f"size(tokens) > {SHORT_SET_LIMIT}"), 1)
    )


def _hash_token_combinations(sets: DataFrame, num_tokens: int) -> DataFrame:
    """Hash each combination of ``num_tokens`` prefix tokens, skipping tokens unique to the set."""
    max_unmatched = f"size(tokens) - greatest(needed, {num_tokens})"
    signatures = sets.filter(f"lone <= {max_unmatched}").selectExpr(
        "*", "lone - 1 AS at", "0L AS signature"
    )
    for step in range(num_tokens):
        signatures = signatures.withColumn(
            "at", expr(f"explode(sequence(at + 1, {max_unmatched} + {step}))")
        )
        signatures = signatures.withColumn(
            "signature", expr("xxhash64(signature, rarest[at])")
        )
    return signatures.select("tokens", "signature")
