"""Recommend additional vehicles that a part is likely to fit.

The model is a set of association rules, "a part that fits this vehicle also fits that one", each
with a confidence. A candidate's score is the summed confidence of the rules from the part's known
vehicles, plus its share of all known pairs, so that popular vehicles fill any remaining slots.

Every code contributes to the scores, but wide (high-fanout) codes are excluded from the vehicle
self-join. A wide code contributes equally to all its vehicles, so it is aggregated once per part.

The result is identical to scoring every vehicle for every part. The most likely candidates are
scored first, and a part's ``k``-th best score becomes its threshold (``bar``). Then every vehicle
that could reach the threshold is scored.

A pair consists of a code (``item``) and a vehicle ID (``owner``), which is its popularity rank.
"""

from functools import reduce

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    bool_or,
    col,
    collect_list,
    count,
    desc,
    explode,
    expr,
    lit,
    log2,
    row_number,
    sort_array,
    when,
    zeroifnull,
)

from gearlake.columns import CODE, VEHICLE
from gearlake.models.evaluation import report
from gearlake.operators.joins import broadcast_if_small, lookup_join
from gearlake.operators.ranking import global_rank, top_k
from gearlake.operators.reshape import repeat_rows
from gearlake.operators.salting import fanout_join
from gearlake.plans.links import get_distinct_fitments
from gearlake.session import materialize, materialize_all, materialize_summing
from gearlake.sources.lake import Lake
from gearlake.sources.tables import read_table

# Rules with at least this confidence seed the initial candidates. This affects only performance.
MIN_CONFIDENCE = 0.02

# A code with more vehicles may be treated as wide. This changes the aggregation, not its result.
WIDE_VEHICLES = 50

# Tolerance for comparing a bound with the threshold, since evidence is rounded to nine decimals.
_TOLERANCE = 1e-8

# Maximum fraction of a candidate's gap to the threshold that skipped rules may account for.
_UNSEEN = 0.75

_PAIR_KEY = ["item", "owner"]


def _compute_popularity(fitments: DataFrame, pair_count: int) -> DataFrame:
    """Return each vehicle with its ID, its ``count`` of codes and its ``share`` of all pairs."""
    ranked = global_rank(fitments.groupBy(*VEHICLE).count(), [desc("count"), *VEHICLE])
    shares = ranked.withColumn("share", col("count") / max(pair_count, 1))
    return broadcast_if_small(shares.withColumnRenamed("rank", "owner"))


def _build_pairs(fitments: DataFrame, vehicles: DataFrame) -> DataFrame:
    """Map fitments to ``(item, owner)`` pairs, dropping unknown vehicles."""
    return fitments.join(vehicles, VEHICLE).selectExpr(f"{CODE} AS item", "owner")


def _popular_candidates(known: DataFrame, k: int) -> DataFrame:
    """Return enough of the most popular vehicles per code to include ``k`` new ones."""
    candidate_counts = known.groupBy("item").agg((count("*") + k).alias("owner"))
    return repeat_rows(candidate_counts, "owner").withColumn("evidence", lit(0.0))


def _with_evidence_weights(known: DataFrame, vehicles: DataFrame) -> DataFrame:
    """Add the ``evidence`` weight that each pair contributes to every other vehicle of its code.

    The weight is the random-walk probability of moving from the pair's vehicle to this code, and
    then to one of the code's other vehicles. A rule's confidence is the sum over all codes.

    A code is ``wide`` only if self-joining its vehicles produces more rows than joining them to all
    their codes.
    """
    with_counts = known.join(vehicles.select("owner", "count"), "owner")
    sizes = with_counts.groupBy("item").agg(
        count("*").alias("size"), F.sum("count").alias("met")
    )
    return lookup_join(with_counts, sizes.filter("size > 1"), ["item"]).selectExpr(
        "item AS code",
        "owner",
        f"size > {WIDE_VEHICLES} AND size * size > met AS wide",
        "1 / (size - 1) / (count + 1) AS evidence",
    )


def _train(known: DataFrame, vehicles: DataFrame, k: int) -> list[DataFrame]:
    """Build the model's ``rules``, ``members`` and ``leanings`` tables.

    These hold the association rules from narrow codes, the vehicles of each wide code, and each
    part's affinity to wide codes. An affinity's ``place`` is the number of members to read to be
    sure of including ``k`` vehicles that are new to the part.
    """
    total_evidence = F.sum("evidence").alias("evidence")
    weighted_pairs = materialize(_with_evidence_weights(known, vehicles))
    narrow = weighted_pairs.filter("NOT wide")
    wide = weighted_pairs.filter("wide")
    member_rank = (
        row_number().over(Window.partitionBy("code").orderBy("owner")).alias("place")
    )
    return materialize_all(
        narrow.join(narrow.selectExpr("code", "owner AS other"), "code")
        .filter("owner <> other")
        .groupBy("owner", "other")
        .agg(total_evidence),
        wide.select("code", col("owner").alias("other"), member_rank),
        known.join(wide, "owner")
        .filter("item <> code")
        .groupBy("item", "code")
        .agg(total_evidence, (count("*") + k).alias("place")),
    )


def _initial_candidates(
    popular: DataFrame,
    known: DataFrame,
    rules: DataFrame,
    members: DataFrame,
    leanings: DataFrame,
) -> DataFrame:
    """Generate candidates from popularity, strong rules and the highest-affinity wide code."""
    strong_rules = broadcast_if_small(rules.filter(_is_strong_rule()))
    top_affinities = top_k(
        leanings, ["item"], [F.round("evidence", 12).desc(), "code"], 1
    )
    wide_candidates = repeat_rows(top_affinities, "place").join(
        members, ["code", "place"]
    )
    return (
        popular.selectExpr("item", "owner AS other")
        .union(known.join(strong_rules, "owner").select("item", "other"))
        .union(wide_candidates.select("item", "other"))
    )


def _is_strong_rule() -> Column:
    return F.round("evidence", 9) >= MIN_CONFIDENCE


def _rank_equivalent_members(members: DataFrame) -> DataFrame:
    """Rank each member, as ``place``, among the vehicles with the same set of wide codes."""
    member_rank = row_number().over(Window.partitionBy("codes").orderBy("other"))
    return (
        members.groupBy("other")
        .agg(sort_array(collect_list("code")).alias("codes"))
        .withColumn("place", member_rank)
        .select(explode("codes").alias("code"), "other", "place")
    )


def _candidates_from_rules(
    thresholds: DataFrame, known: DataFrame, shares: DataFrame, rules: DataFrame, k: int
) -> DataFrame:
    """Find vehicles beyond the popular ones whose share and weak rules could reach the threshold.

    The gap to the threshold is split across the part's vehicles and ``floor`` is set below that
    amount, so at least one of a candidate's rules must reach the floor. Only those rules are read;
    any other is assumed to equal the floor. A vehicle's confidences sum to less than 1, so it has
    at most ``1 / floor`` such rules.
    """
    sizes = known.groupBy("item").agg(count("*").alias("size"))
    gap_per_vehicle = _UNSEEN * (col("bar") - col("share")) / col("size")
    # Round down to a power of two so that many parts share the same rule lookup for a vehicle.
    floor = when(
        gap_per_vehicle > 0, F.pow(2.0, F.floor(log2(gap_per_vehicle)))
    ).otherwise(0.0)
    sources = materialize(
        thresholds.join(sizes, "item")
        .join(shares, col("other") == col("size") + k + 1)
        .withColumn("floor", floor)
        .join(known, "item")
        .selectExpr(*_PAIR_KEY, "floor", "bar - size * floor AS needed")
    )
    lookup_keys = sources.select("owner", "floor").distinct()
    eligible_rules = materialize(
        rules.filter(~_is_strong_rule())
        .join(lookup_keys, "owner")
        .filter("evidence >= floor")
    )
    return (
        fanout_join(sources, eligible_rules, ["owner", "floor"])
        .groupBy("item", "other", "needed")
        .agg(expr("sum(evidence - floor) AS excess"))
        .join(shares, "other")
        .filter("excess + share >= needed")
        .select("item", "other")
    )


def _candidates_from_wide_codes(
    thresholds: DataFrame, shares: DataFrame, members: DataFrame, leanings: DataFrame
) -> DataFrame:
    """Find vehicles that could reach a part's threshold through wide codes, without any rule.

    A part's wide codes are sorted by evidence. A candidate's score is bounded by its share plus the
    cumulative evidence up to its last wide code. It also ranks below every more popular vehicle
    with the same wide codes, so only the top vehicles in each such group need to be considered.
    """
    ranked_members = materialize(
        _rank_equivalent_members(members).join(shares, "other")
    )
    max_shares = ranked_members.groupBy("code").agg(F.max("share").alias("share"))
    evidence_window = Window.partitionBy("item").orderBy("evidence", "code")
    preceding_evidence = F.sum("evidence").over(
        evidence_window.rowsBetween(Window.unboundedPreceding, -1)
    )
    meets_threshold = expr("evidence + share >= needed")
    sources = materialize(
        lookup_join(leanings, max_shares, ["code"])
        .join(thresholds, "item")
        .withColumn("needed", col("bar") - zeroifnull(preceding_evidence))
        .filter(meets_threshold)
        .select(*leanings.columns, "needed")
    )
    candidates = fanout_join(
        repeat_rows(sources, "place"), ranked_members, ["code", "place"]
    )
    return candidates.filter(meets_threshold).select("item", "other")


def _find_remaining_candidates(
    thresholds: DataFrame,
    known: DataFrame,
    vehicles: DataFrame,
    rules: DataFrame,
    members: DataFrame,
    leanings: DataFrame,
    k: int,
) -> DataFrame:
    """Find all vehicles that could reach a part's threshold through weak rules and wide codes."""
    shares = vehicles.selectExpr("owner AS other", "share")
    thresholds = thresholds.withColumn("bar", col("bar") - _TOLERANCE)
    max_wide_evidence = leanings.groupBy("item").agg(F.sum("evidence").alias("most"))
    rule_thresholds = thresholds.join(max_wide_evidence, "item", "left").selectExpr(
        "item", "bar - nvl(most, 0) AS bar"
    )
    rule_candidates = _candidates_from_rules(rule_thresholds, known, shares, rules, k)
    return rule_candidates.union(
        _candidates_from_wide_codes(thresholds, shares, members, leanings)
    )


def _exclude_pairs(proposed: DataFrame, excluded: DataFrame) -> DataFrame:
    """Deduplicate the ``proposed`` pairs and drop those in ``excluded``."""
    columns = proposed.columns
    return materialize(
        proposed.distinct().join(excluded.toDF(*columns), columns, "left_anti")
    )


def _with_evidence(
    proposed: DataFrame,
    known: DataFrame,
    rules: DataFrame,
    members: DataFrame,
    leanings: DataFrame,
) -> DataFrame:
    """Return each candidate's unaggregated ``evidence`` rows from all rules and wide codes."""
    rule_evidence = fanout_join(proposed, known, ["item"]).join(
        rules, ["owner", "other"]
    )
    wide_evidence = proposed.join(members, "other").join(leanings, ["item", "code"])
    contributions = (
        proposed.withColumn("evidence", lit(0.0)),
        rule_evidence,
        wide_evidence,
    )
    return reduce(
        DataFrame.union,
        [df.selectExpr("item", "other owner", "evidence") for df in contributions],
    )


def _best(scored: DataFrame, k: int) -> DataFrame:
    return top_k(
        scored.select(*_PAIR_KEY, *VEHICLE, "score"),
        ["item"],
        [desc("score"), "owner"],
        k,
    )


def _select_top_candidates(
    candidates: DataFrame, vehicles: DataFrame, k: int
) -> DataFrame:
    """Return each code's top ``k`` candidates by total ``evidence`` plus popularity."""
    scored = (
        candidates.groupBy(*_PAIR_KEY)
        .agg(F.sum("evidence").alias("evidence"))
        .join(vehicles, "owner")
        .withColumn("score", F.round("evidence", 9) + col("share"))
    )
    return _best(scored, k)


def _recommend_top_k(
    popular: DataFrame, known: DataFrame, vehicles: DataFrame, k: int
) -> DataFrame:
    """Return each code's top ``k`` new vehicles. Codes with fewer than ``k`` need no threshold."""
    model = _train(known, vehicles, k)

    def score_and_rank(proposed: DataFrame) -> DataFrame:
        return _select_top_candidates(
            _with_evidence(proposed, known, *model), vehicles, k
        )

    initial_pairs = _exclude_pairs(_initial_candidates(popular, known, *model), known)
    initial_top_k = materialize(score_and_rank(initial_pairs))
    thresholds = initial_top_k.filter(col("rank") == k).selectExpr(
        "item", "score AS bar"
    )
    remaining_pairs = _exclude_pairs(
        _find_remaining_candidates(thresholds, known, vehicles, *model, k),
        known.union(initial_pairs),
    )
    return _best(initial_top_k.union(score_and_rank(remaining_pairs)), k)


def compute_hit_rates(
    known: DataFrame, later: DataFrame, suggested: DataFrame, popular: DataFrame
) -> DataFrame:
    """Compute hit rates over the ``known`` codes that gain a new vehicle in ``later``.

    ``hit_rate`` is the fraction of those codes with such a vehicle in ``suggested``, and
    ``baseline_hit_rate`` is the fraction with one in ``popular``.
    """
    sources = {
        "known": known,
        "later": later,
        "suggested": suggested,
        "popular": popular,
    }
    tagged = [
        df.select(*_PAIR_KEY, lit(name).alias("source")) for name, df in sources.items()
    ]
    return (
        reduce(DataFrame.union, tagged)
        .groupBy(*_PAIR_KEY)
        .agg(*[bool_or(col("source") == name).alias(name) for name in sources])
        .groupBy("item")
        .agg(
            expr("bool_or(known) AND bool_or(later AND NOT known)").alias("judged"),
            expr("int(bool_or(later AND suggested))").alias("hit"),
            expr("int(bool_or(later AND popular))").alias("baseline_hit"),
        )
        .filter("judged")
        .selectExpr(
            "count(*) codes", "avg(hit) hit_rate", "avg(baseline_hit) baseline_hit_rate"
        )
    )


def suggest_fitments(
    training: DataFrame, later: DataFrame, k: int
) -> tuple[DataFrame, DataFrame]:
    """Return each code's ``k`` most probable new vehicles, along with their hit rates.

    The model is fit on ``training`` only, and evaluated on ``later`` by :func:`compute_hit_rates`.
    """
    fitments, pair_count = materialize_summing(
        get_distinct_fitments(training, *VEHICLE), lit(1)
    )
    vehicles = _compute_popularity(fitments, pair_count)
    # Co-locate each code's pairs so that its candidates are mostly aggregated before the shuffle.
    known = materialize(_build_pairs(fitments, vehicles).repartitionByRange(*_PAIR_KEY))
    popular = _popular_candidates(known, k)
    suggested = materialize(_recommend_top_k(popular, known, vehicles, k))
    baseline = _select_top_candidates(
        popular.join(known, _PAIR_KEY, "left_anti"), vehicles, k
    )
    hit_rates = compute_hit_rates(
        known,
        _build_pairs(get_distinct_fitments(later, *VEHICLE), vehicles),
        suggested,
        baseline,
    )
    return suggested.selectExpr(f"item AS {CODE}", "rank", *VEHICLE, "score"), hit_rates


def fitment_suggestions(
    spark: SparkSession, data_dir: str, lake: Lake | None = None, k: int = 5
) -> DataFrame:
    """Suggest additional vehicles for each code and evaluate them against later feed data."""
    training = read_table(spark, data_dir, "vehicle_store")
    suggested, hit_rates = suggest_fitments(
        training, read_table(spark, data_dir, "vehicle_feed"), k
    )
    report(lake or Lake.scratch(spark), "fitment_suggestions", hit_rates)
    return suggested
