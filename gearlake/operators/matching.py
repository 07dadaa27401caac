"""Find one near-duplicate for each set in a large collection, by Jaccard similarity.

Sets are bucketed by MinHash LSH bands. Only one match is needed, so each set is first compared with
two representatives of each of its buckets, which resolves large groups of similar sets in linear
time. Sets that remain unmatched are compared with all other members of their small buckets and, in
oversized buckets, only with those that pass an exact prefix filter.

``members`` holds the sets as distinct ``(id, token)`` rows and is read several times.
"""

import math

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    col,
    count,
    explode,
    expr,
    lit,
    max_by,
    min_by,
    row_number,
    struct,
    xxhash64,
)

from gearlake.operators.joins import lookup_join
from gearlake.operators.partitioning import CLUSTER_COLUMN, transform_clustered
from gearlake.operators.salting import fanout_join
from gearlake.operators.similarity import EPSILON, min_required_overlap
from gearlake.session import materialize, materialize_summing

# MinHash values per band, and the accepted false negative rate for a pair right at the threshold.
BAND_ROWS = 4
MISS_PROBABILITY = 0.002

# Buckets with more sets than this are treated as oversized.
CROWD = 100

_BUCKET_KEY = ["block", "band"]


def find_approximate_matches(
    blocks: DataFrame, members: DataFrame, threshold: float
) -> DataFrame:
    """Match each ``(block, id)`` flagged ``seeking`` to one other similar set in the same block.

    Returns ``block``, ``id``, ``other`` and the exact ``similarity``, which is at least
    ``threshold``. A set that has a match is missed with probability at most ``MISS_PROBABILITY``.
    """
    bands = math.ceil(
        math.log(MISS_PROBABILITY)
        / math.log(max(1 - threshold**BAND_ROWS, MISS_PROBABILITY))
    )
    buckets = materialize(
        blocks.join(_build_sketches(members, bands), "id")
    ).selectExpr(
        "block",
        "id",
        "struct(size, id, parity) AS own",
        "explode(bands) AS band",
        "seeking",
        "true AS offered",
    )
    is_oversized = col("sets") > CROWD
    bucket_stats, num_oversized = materialize_summing(
        _find_candidate_buckets(buckets), is_oversized
    )
    representatives = bucket_stats.selectExpr(
        *_BUCKET_KEY, "explode(delegates) AS mate"
    )
    initial_candidates = lookup_join(
        buckets.filter("seeking"), representatives, _BUCKET_KEY
    )
    matched = materialize(_best_match(initial_candidates, members, threshold))

    # Buckets of two sets were already fully compared through their representatives.
    remaining = lookup_join(
        buckets, bucket_stats.filter("sets > 2").drop("delegates"), _BUCKET_KEY
    )
    if num_oversized:
        sub_buckets = _split_by_rare_tokens(
            remaining.filter(is_oversized), members, threshold
        )
        remaining = remaining.filter(~is_oversized).union(
            sub_buckets.select(*remaining.columns)
        )
    remaining = materialize(remaining)
    unmatched = remaining.filter("seeking").join(matched, ["block", "id"], "left_anti")
    targets = remaining.filter("offered").selectExpr(*_BUCKET_KEY, "own AS mate")
    return matched.union(
        _best_match(fanout_join(unmatched, targets, _BUCKET_KEY), members, threshold)
    )


def _build_sketches(members: DataFrame, bands: int) -> DataFrame:
    """Compute each set's size, band hashes and ``parity``, a bitmap with one bit XORed per token.

    A sketch is far larger than a token, so tokens are shuffled before aggregation unless their set
    is very large.
    """
    min_hashes = [f"min(xxhash64({seed}, hashed))" for seed in range(bands * BAND_ROWS)]
    band_hashes = [
        f"xxhash64({', '.join(min_hashes[band::bands])})" for band in range(bands)
    ]

    def aggregate_sketches(tokens: DataFrame) -> DataFrame:
        return tokens.groupBy(CLUSTER_COLUMN, "id").agg(
            count("*").alias("size"),
            expr("bit_xor(shiftleft(1L, int(hashed & 63)))").alias("parity"),
            expr(f"array({', '.join(band_hashes)})").alias("bands"),
        )

    tokens = members.selectExpr("id", "xxhash64(token) AS hashed")
    return transform_clustered(tokens, ["id"], aggregate_sketches).drop(CLUSTER_COLUMN)


def _find_candidate_buckets(buckets: DataFrame) -> DataFrame:
    """Return the buckets with multiple ``sets``, each with two representatives (``delegates``)."""
    sort_key = xxhash64("id", "band")
    sample = array(min_by("own", sort_key), max_by("own", sort_key)).alias("delegates")
    return (
        buckets.groupBy(*_BUCKET_KEY)
        .agg(count("*").alias("sets"), sample)
        .filter("sets > 1")
    )


def _split_by_rare_tokens(
    oversized: DataFrame, members: DataFrame, threshold: float
) -> DataFrame:
    """Split buckets by prefix filtering so that every similar pair still shares a sub-bucket.

    Similar sets share a token from the short prefix of the smaller set and the long prefix of the
    larger. Each rare token therefore gets two sub-buckets: one where the query set is the smaller
    of the pair, and one where it is the larger.
    """
    tokens = oversized.select("block", "id", "own.size").distinct().join(members, "id")
    rarest_first = Window.partitionBy("block", "id").orderBy("count", "token")
    size = col("size")
    remaining = col("remaining")
    prefix_tokens = (
        lookup_join(
            tokens, tokens.groupBy("block", "token").count(), ["block", "token"]
        )
        .withColumn("remaining", size + 1 - row_number().over(rarest_first))
        .filter(remaining >= min_required_overlap(size, threshold, as_smaller=False))
        .withColumn(
            "in_short",
            remaining >= min_required_overlap(size, threshold, as_smaller=True),
        )
    )
    return (
        oversized.join(prefix_tokens, ["block", "id"])
        .withColumn("seeker_is_smaller", explode(lit([True, False])))
        .withColumns(
            {
                "band": xxhash64("band", "token", "seeker_is_smaller"),
                "seeking": expr("seeking AND (in_short OR NOT seeker_is_smaller)"),
                "offered": expr("in_short OR seeker_is_smaller"),
            }
        )
    )


def _best_match(
    candidates: DataFrame, members: DataFrame, threshold: float
) -> DataFrame:
    """Score candidate pairs and keep each set's best match at or above the threshold.

    The size difference and the Hamming distance between parity bitmaps are both lower bounds on the
    number of differing tokens, which prunes most pairs before the join to their tokens.
    """
    total_size = col("own.size") + col("mate.size")
    min_diff = expr(
        "greatest(abs(own.size - mate.size), bit_count(own.parity ^ mate.parity))"
    )
    allowed_diff = total_size * ((1 - threshold) / (1 + threshold) + EPSILON)
    pairs = materialize(
        candidates.filter(
            (col("own.id") != col("mate.id")) & (min_diff <= allowed_diff)
        )
        .select(
            "block", "own.id", col("mate.id").alias("other"), total_size.alias("sizes")
        )
        .distinct()
    )
    return (
        pairs.join(members, "id")
        .join(
            members.selectExpr("id AS other", "token"), ["other", "token"], "left_semi"
        )
        .groupBy(*pairs.columns)
        .agg(expr("count(*) / (sizes - count(*))").alias("similarity"))
        .filter(col("similarity") >= threshold)
        .groupBy("block", "id")
        .agg(F.max(struct("similarity", "other")).alias("best"))
        .select("block", "id", "best.other", "best.similarity")
    )
