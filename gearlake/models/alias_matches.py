"""Record linkage to manufacturer codes for products that the alias table does not link.

Blocking keys, such as manufacturer, model and year range, are extracted from both products and
codes. A code that shares a key with a product is a candidate for it. A logistic regression, trained
on the linked products, estimates a match probability from the key type and the block size (the
number of codes with that key). A pair's shared keys are combined with a noisy-OR.

The result is identical to scoring every candidate. The lowest codes in each block are scored first,
and a seller code's ``k``-th best probability becomes its threshold. Then every code that could beat
the threshold by combining several keys is scored. The other candidates are pruned inside a join, so
they are neither shuffled nor stored.

Columns: ``clue`` is the blocking key, ``evidence`` its type, ``rivals`` the block size and ``bar``
the top-k threshold.
"""

from pyspark.ml.classification import LogisticRegression
from pyspark.ml.functions import array_to_vector
from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_join,
    array_union,
    coalesce,
    col,
    collect_list,
    concat,
    count,
    desc,
    exp,
    explode,
    expm1,
    expr,
    greatest,
    isnotnull,
    length,
    lit,
    log,
    log1p,
    monotonically_increasing_id,
    row_number,
    size,
    sort_array,
    split,
    struct,
    substring,
    when,
)

from gearlake.columns import CODE, PLAUSIBLE_YEARS
from gearlake.functions.nulls import not_null
from gearlake.functions.text import normal_code, words
from gearlake.models.evaluation import held_out, linear_score, report
from gearlake.operators.joins import broadcast_if_small, lookup_join
from gearlake.operators.partitioning import rebalance_scan
from gearlake.operators.ranking import top_k
from gearlake.operators.salting import fanout_join
from gearlake.plans.links import get_alias_pairs
from gearlake.session import materialize, materialize_all
from gearlake.sources.lake import Lake
from gearlake.sources.tables import read_catalog

# For each blocking key type, the fields that must match between product and code.
BLOCKING_FIELDS = {
    "quoted_code": ["code_text"],
    "short_code": ["short_text"],
    "maker_model_years": ["fabricante", "model", "years"],
    "model_years": ["model", "years"],
    "maker_model": ["fabricante", "model"],
    "maker_years": ["fabricante", "years"],
}

# A shorter code, or one that does not end in a digit, may match a year, a size or a word by chance.
# Such matches get their own key type, so their weight is learned separately.
MIN_DISTINCTIVE_LENGTH = 5

# Size limits for the key arrays on the code and seller sides of the pruning join. Omitted keys are
# assumed to be shared, so these limits affect performance but not the result.
CARRIED_BY_CODE, CARRIED_BY_SELLER = 256, 16

# Number of candidate pairs compared per cell of the pruning join.
COMPARISONS = 1_000_000

_BLOCKING_KEY = ["evidence", "clue"]
_LINK_KEY = ["codigo", CODE]


def _extract_blocking_keys(features: DataFrame, id_col: str) -> DataFrame:
    """Return ``(id_col, evidence, clue)`` for each row and key type whose fields are non-null."""
    separator = ", '|', "
    key_exprs = [
        f"'{key_type}', concat({separator.join(fields)})"
        for key_type, fields in BLOCKING_FIELDS.items()
    ]
    stack_expr = f"stack({len(key_exprs)}, {', '.join(key_exprs)}) AS (evidence, clue)"
    return features.selectExpr(id_col, stack_expr).dropna()


def _index_blocking_keys(
    seller_keys: DataFrame, code_keys: DataFrame
) -> list[DataFrame]:
    """Build deduplicated seller and code indexes, dropping keys that no manufacturer code has.

    ``clue`` becomes a numeric ID. ``said`` and ``held`` are the key counts per seller code and per
    manufacturer code, respectively.
    """
    code_keys = materialize(code_keys.distinct())
    block_sizes = code_keys.groupBy(*_BLOCKING_KEY).agg(count("*").alias("rivals"))
    blocks = materialize(
        block_sizes.withColumn("number", monotonically_increasing_id())
    )
    # Most phrases match no code on prefix and length, so they can be filtered without a shuffle.
    fingerprint = F.hash("evidence", substring("clue", 1, 3), length("clue"))
    fingerprints = broadcast_if_small(
        blocks.select(fingerprint.alias("outline")).distinct()
    )
    seller_keys = seller_keys.join(
        fingerprints, fingerprint == col("outline"), "left_semi"
    ).distinct()
    seller_index = lookup_join(seller_keys, blocks, _BLOCKING_KEY).selectExpr(
        "codigo",
        "number AS clue",
        "evidence",
        "rivals",
        "count(*) OVER (PARTITION BY codigo) said",
    )
    with_counts = lookup_join(
        code_keys, code_keys.groupBy(CODE).agg(count("*").alias("held")), [CODE]
    )
    code_index = lookup_join(with_counts, blocks, _BLOCKING_KEY).selectExpr(
        CODE, "number AS clue", "evidence", "rivals", "held"
    )
    return materialize_all(seller_index, code_index)


def _code_text_columns(text: Column) -> dict[str, Column]:
    is_distinctive = text.rlike("[0-9]$") & (length(text) >= MIN_DISTINCTIVE_LENGTH)
    return {
        "code_text": when(is_distinctive, text),
        "short_text": when(~is_distinctive, text),
    }


def _build_code_features(aliases: DataFrame, vehicles: DataFrame) -> DataFrame:
    """Return each code's normalized text and its year range per manufacturer and model."""
    year = when(col("ano").between(*PLAUSIBLE_YEARS), col("ano"))
    year_ranges = vehicles.groupBy(CODE, "fabricante", "modelo").agg(
        concat(F.min(year), lit("-"), F.max(year)).alias("years")
    )
    return year_ranges.unionByName(
        aliases.select(CODE).distinct(), allowMissingColumns=True
    ).withColumns(
        {"model": array_join(words("modelo"), " ")}
        | _code_text_columns(normal_code(CODE))
    )


def _build_product_features(names: DataFrame, code_features: DataFrame) -> DataFrame:
    """Parse each product name into years and n-grams that match a model or could be a code."""
    models = broadcast_if_small(code_features.select("model").distinct())
    token_count = greatest(size(split("model", " ")), size(words(CODE)))
    (max_tokens,) = code_features.select(greatest(F.max(token_count), lit(1))).first()
    parsed_names = names.withColumn("words", words("nome_sku")).selectExpr(
        "codigo",
        "fabricante",
        "nullif(array_join(filter(words, w -> w RLIKE '^(19|20)[0-9]{2}$'), '-'), '') AS years",
        f"""flatten(transform(sequence(1, {max_tokens}), n ->
                transform(words, (w, i) -> array_join(slice(words, i + 1, n), ' ')))) AS phrases""",
    )
    # A seller code may itself be a manufacturer code, so it counts as a phrase.
    phrases = array_union(coalesce("phrases", array()), array("codigo"))
    phrase = col("phrase")
    return (
        parsed_names.withColumn("phrase", explode(phrases))
        .join(models, phrase == col("model"), "left")
        .withColumns(_code_text_columns(normal_code(phrase)))
    )


def _fit_match_probability(pair_counts: DataFrame) -> Column:
    """Fit a match probability to counts of matching (``right``) and other (``wrong``) pairs."""
    features = [
        *[(col("evidence") == key_type).cast("double") for key_type in BLOCKING_FIELDS],
        log("rivals"),
    ]
    positives, negatives = pair_counts.selectExpr(
        "nvl(sum(right), 0)", "nvl(sum(wrong), 0)"
    ).first()
    if not (positives and negatives):
        return (positives + 1) / (positives + negatives + 2) / col("rivals")
    examples = pair_counts.select(
        expr("stack(2, 1D, right, 0D, wrong) AS (label, weight)"),
        array_to_vector(array(*features)).alias("features"),
    )
    model = LogisticRegression(regParam=1e-4, tol=1e-4, weightCol="weight").fit(
        examples
    )
    return 1 / (1 + exp(-linear_score(model, features)))


def _count_pair_outcomes(
    seller_index: DataFrame, code_index: DataFrame, links: DataFrame
) -> DataFrame:
    """Count matches and non-matches per key type and block size without enumerating all pairs.

    Any pair that is not in ``links`` counts as a non-match.
    """
    group_cols = ["evidence", "rivals"]
    linked = seller_index.join(links, "codigo").join(
        code_index, [CODE, "clue"], "left_semi"
    )
    match_counts = linked.groupBy(*group_cols).count()
    return (
        seller_index.groupBy(*group_cols)
        .agg(F.sum("rivals").alias("pairs"))
        .join(match_counts, group_cols, "left")
        .selectExpr(
            *group_cols, "nvl(count, 0) AS right", "pairs - nvl(count, 0) AS wrong"
        )
    )


def _with_match_weights(keys: DataFrame, probability: Column) -> DataFrame:
    """Add each key's match probability ``p`` as ``chance``, and ``log(1 - p)`` as ``doubt``.

    Decimal sums are order-independent, so bounds and probabilities compare reliably even in a tie.
    """
    log_nonmatch = log1p(-probability).cast("decimal(28, 20)")
    return keys.withColumns({"chance": probability, "doubt": log_nonmatch})


def _combined_probability(doubt: Column) -> Column:
    return F.round(-expm1(doubt), 12)


def _score_links(shared_keys: DataFrame) -> DataFrame:
    """Return each candidate pair's combined probability and its strongest shared key."""
    strongest = F.max(struct("chance", "evidence", "rivals"))
    return (
        shared_keys.groupBy(*_LINK_KEY)
        .agg(
            _combined_probability(F.sum("doubt")).alias("probability"),
            strongest.alias("strongest"),
        )
        .select(*_LINK_KEY, "probability", "strongest.evidence", "strongest.rivals")
    )


def _distinct_pairs(candidates: DataFrame) -> DataFrame:
    return candidates.selectExpr(*_LINK_KEY, "said <= held AS by_seller").distinct()


def _find_shared_keys(
    pairs: DataFrame, seller_index: DataFrame, code_index: DataFrame
) -> DataFrame:
    """Find the blocking keys that each pair shares, joining from the side with fewer keys.

    This avoids expanding all of a generic code's keys for every seller code that it may match.
    """
    seller_keys = pairs.filter("by_seller").join(
        seller_index.select("codigo", "clue"), "codigo"
    )
    code_keys = pairs.filter("NOT by_seller").join(
        code_index.select(CODE, "clue"), CODE
    )
    columns = [*_LINK_KEY, "evidence", "rivals"]
    by_seller = seller_keys.join(code_index, [CODE, "clue"]).select(*columns)
    return by_seller.union(
        code_keys.join(seller_index, ["codigo", "clue"]).select(*columns)
    )


def _can_enter_top_k(doubt: Column, code_col: str) -> Column:
    upper_bound = _combined_probability(doubt)
    threshold = col("bar")
    return (upper_bound > threshold) | (upper_bound == threshold) & (
        col(code_col) < col("bar_code")
    )


def _prune_common_keys(
    common_keys: DataFrame, lowest_codes: DataFrame, initial_top_k: DataFrame, k: int
) -> DataFrame:
    """Keep the common keys whose codes outside ``lowest_codes`` could still enter the top ``k``.

    Such a code needs several shared keys. ``bound`` is the lower bound on its log non-match
    probability: the sum over its rarest shared key and all of the seller code's more common keys.
    ``others`` lists those of the more common keys that are closest in block size.
    """
    is_kth = col("rank") == k
    thresholds = initial_top_k.filter(is_kth).selectExpr(
        "codigo", "probability AS bar", f"{CODE} AS bar_code"
    )
    last_scored = lowest_codes.filter(is_kth).selectExpr(
        "clue", f"{CODE} AS last_scored"
    )
    frequency_window = Window.partitionBy("codigo").orderBy(desc("rivals"), "clue")
    preceding_window = frequency_window.rowsBetween(-CARRIED_BY_SELLER, -1)
    columns = {
        "commoner": row_number().over(frequency_window) - 1,
        "bound": F.sum("doubt").over(frequency_window),
        "others": collect_list("clue").over(preceding_window),
        "doubts": collect_list("doubt").over(preceding_window),
    }
    return (
        lookup_join(common_keys, last_scored, ["clue"])
        .join(thresholds, "codigo")
        .withColumns(columns)
        .filter((col("commoner") > 0) & _can_enter_top_k(col("bound"), "last_scored"))
        .select("codigo", "clue", "said", "bar", "bar_code", *columns)
    )


def _limit_tied_codes(
    code_index: DataFrame, common_keys: DataFrame, k: int
) -> DataFrame:
    """Filter the code index to common keys, keeping only ``k`` codes per key set since they tie.

    Each row lists the code's key set as ``clues``, unless its key count exceeds ``CARRIED_BY_CODE``.
    """
    matched_keys = lookup_join(
        code_index, common_keys.select("clue").distinct(), ["clue"], "left_semi"
    )
    within_limit = col("held") <= CARRIED_BY_CODE
    key_sets = (
        matched_keys.filter(within_limit)
        .groupBy(CODE, "held")
        .agg(sort_array(collect_list("clue")).alias("clues"))
        .filter("size(clues) > 1")
    )
    return (
        top_k(key_sets, ["clues"], [CODE], k)
        .select(CODE, "held", explode("clues").alias("clue"), "clues")
        .union(
            matched_keys.filter(~within_limit).select(CODE, "held", "clue", lit(None))
        )
    )


def _find_remaining_candidates(
    seller_keys: DataFrame, code_keys: DataFrame
) -> DataFrame:
    """Find pairs that could still enter the top ``k`` after discounting keys they do not share."""
    may_share_multiple = expr(
        "clues IS NULL OR commoner > size(others) OR arrays_overlap(others, clues)"
    )
    unshared_weights = (
        "filter(doubts, (doubt, i) -> NOT array_contains(clues, others[i]))"
    )
    log_nonmatch = expr(
        f"aggregate({unshared_weights}, CAST(bound AS decimal(36, 20)),"
        " (total, doubt) -> CAST(total - doubt AS decimal(36, 20)))"
    )
    candidates = fanout_join(seller_keys, code_keys, ["clue"], cell_rows=COMPARISONS)
    return _distinct_pairs(
        candidates.filter(
            when(may_share_multiple, _can_enter_top_k(log_nonmatch, CODE))
        )
    )


def _select_top_links(
    seller_index: DataFrame, code_index: DataFrame, probability: Column, k: int
) -> DataFrame:
    """Return the top ``k`` candidates per seller code, breaking ties by the lowest code."""

    def score_pairs(pairs: DataFrame) -> DataFrame:
        return _score_links(
            _with_match_weights(
                _find_shared_keys(pairs, seller_index, code_index), probability
            )
        )

    def select_top_k(links: DataFrame) -> DataFrame:
        return top_k(links, ["codigo"], [desc("probability"), CODE], k)

    lowest_codes = materialize(
        top_k(code_index.select(CODE, "held", "clue"), ["clue"], [CODE], k)
    )
    initial_pairs = materialize(
        _distinct_pairs(seller_index.join(lowest_codes, "clue"))
    )
    initial_top_k = materialize(select_top_k(score_pairs(initial_pairs)))
    is_common = col("rivals") > k
    common_keys = _with_match_weights(seller_index.filter(is_common), probability)
    seller_keys, code_keys = materialize_all(
        _prune_common_keys(common_keys, lowest_codes, initial_top_k, k),
        _limit_tied_codes(code_index.filter(is_common), common_keys, k),
    )
    remaining_pairs = materialize(
        _find_remaining_candidates(seller_keys, code_keys).join(
            initial_pairs, _LINK_KEY, "left_anti"
        )
    )
    return select_top_k(initial_top_k.drop("rank").union(score_pairs(remaining_pairs)))


def rank_codes(
    attributes: DataFrame, aliases: DataFrame, vehicles: DataFrame, k: int
) -> DataFrame:
    """Return each seller code's ``k`` most probable codes, or one row of nulls if it has none.

    ``linked`` indicates whether it already has links, ``held_out`` whether they were excluded from
    training, and ``label`` whether the candidate is one of them.
    """
    names, links, code_features = materialize_all(
        attributes.filter(not_null("codigo"))
        .groupBy("codigo", "nome_sku", "fabricante")
        .agg(F.min("row_id").alias("first_row")),
        get_alias_pairs(aliases),
        _build_code_features(aliases, vehicles),
    )
    sellers = (
        names.groupBy("codigo")
        .agg(F.min("first_row").alias("first_row"))
        .join(links.groupBy("codigo").count(), "codigo", "left")
        .select(
            "codigo", isnotnull("count").alias("linked"), held_out().alias("held_out")
        )
    )
    seller_keys = _extract_blocking_keys(
        _build_product_features(rebalance_scan(names), code_features), "codigo"
    )
    seller_index, code_index = _index_blocking_keys(
        seller_keys, _extract_blocking_keys(code_features, CODE)
    )
    training = seller_index.join(
        sellers.filter("linked AND NOT held_out"), "codigo", "left_semi"
    )
    probability = _fit_match_probability(
        materialize(_count_pair_outcomes(training, code_index, links))
    )
    top_links = _select_top_links(seller_index, code_index, probability, k)
    labelled = top_links.join(
        links.withColumn("label", lit(1.0)), _LINK_KEY, "left"
    ).fillna({"label": 0})
    return sellers.join(labelled, "codigo", "left")


def compute_match_rates(ranked: DataFrame) -> DataFrame:
    """Compute top-1 and top-k accuracy on held-out seller codes that have known links."""
    by_seller = ranked.filter("linked AND held_out").groupBy("codigo")
    return by_seller.agg(
        expr("min(rank) FILTER (WHERE label = 1) AS found")
    ).selectExpr(
        "count(*) AS seller_codes",
        "avg(int(found <=> 1)) AS first_right",
        "avg(int(found IS NOT NULL)) AS any_right",
    )


def alias_match_model(
    spark: SparkSession, data_dir: str, lake: Lake | None = None, k: int = 3
) -> DataFrame:
    """Propose manufacturer codes for unlinked seller codes, with the supporting evidence."""
    ranked = materialize(rank_codes(*read_catalog(spark, data_dir), k))
    report(
        lake or Lake.scratch(spark), "alias_match_model", compute_match_rates(ranked)
    )
    proposals = ranked.filter(f"NOT linked AND {CODE} IS NOT NULL")
    return proposals.select("codigo", "rank", CODE, "probability", "evidence", "rivals")
