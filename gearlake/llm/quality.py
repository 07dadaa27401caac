"""Quality rules with cutoffs calibrated to bound the false rejection rate.

Follows Angelopoulos et al., "Learn then Test" (2021): a cutoff is used only if an exact binomial
test on a labelled holdout set certifies it. Everything runs as Spark expressions.
"""

from collections.abc import Callable, Mapping

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_compact,
    ceil,
    col,
    collect_list,
    count_if,
    desc,
    exp,
    explode,
    expr,
    floor,
    lead,
    least,
    lit,
    log,
    log1p,
    map_from_arrays,
    map_from_entries,
    row_number,
    sequence,
    size,
    struct,
    try_divide,
    when,
    zeroifnull,
)

from gearlake.llm.rows import annotate, text_or_empty, unused_column_prefix
from gearlake.llm.signals import compute_text_signals
from gearlake.operators.joins import broadcast_if_small
from gearlake.session import materialize

Rules = Mapping[str, Callable[[Column], Column]]

# Each rule maps a text's signals to a ratio between 0 and 1, where higher is worse.
RULES: Rules = {
    "symbols": lambda signals: try_divide(signals.n_symbols, signals.word_chars),
    "capitals": lambda signals: try_divide(signals.n_capitals, signals.word_chars),
    "marks": lambda signals: try_divide(signals.n_marks, signals.word_chars),
    "duplicate_lines": lambda signals: try_divide(signals.n_dup_lines, signals.n_lines),
    "repeated_words": lambda signals: try_divide(
        signals.n_repeat_words, signals.n_words
    ),
}

BASE_SIGNALS = ["n_words", "word_chars", "n_symbols", "n_dup_lines", "n_repeat_words"]
MIN_WORDS, MAX_REPEAT_PERCENT = 10, 20

# Ratios are quantized to this many steps, which bounds the size of each stratum's histogram.
_CUTOFF_STEPS = 500


def apply_quality_rules(
    docs: DataFrame, cutoffs: DataFrame, stratum: str = "lang", rules: Rules = RULES
) -> DataFrame:
    """Evaluate every document in one pass, using ``cutoffs`` from :func:`calibrate_cutoffs`.

    Adds or replaces the ``BASE_SIGNALS`` columns and the following:

    * ``base_failed``: fewer than ten words, or more than 20% of the words in repeated windows.
    * ``failed_rules``: the rules whose ratio is at or above the cutoff for the document's stratum.
    * ``kept``: the document passes both the base rules and the calibrated rules.

    Null text is treated as empty and therefore fails. Texts are never truncated. Null is treated as
    its own stratum, and only the base rules apply to a stratum without cutoffs. Returns one output
    row per input row.
    """
    cutoff_map = map_from_entries(collect_list(struct("rule", "cutoff")))
    per_stratum = broadcast_if_small(
        cutoffs.groupBy("stratum").agg(cutoff_map.alias("cutoffs"))
    )
    signals_col = unused_column_prefix(docs)
    signals = col(signals_col)

    def build_columns(match: Column) -> dict[str, Column]:
        checks = [
            when(
                _quantize_ratio(rule(signals)) / _CUTOFF_STEPS >= match.cutoffs[name],
                name,
            )
            for name, rule in rules.items()
        ]
        failed_rules = array_compact(array(*checks))
        return {signal: signals[signal] for signal in BASE_SIGNALS} | {
            "base_failed": _fails_base_rules(signals),
            "kept": ~_fails_base_rules(signals) & (size(failed_rules) == 0),
            "failed_rules": failed_rules,
        }

    docs_with_signals = docs.withColumn(signals_col, _signals_generator())
    join_keys = {"stratum": col(stratum).cast("string")}
    return annotate(docs_with_signals, join_keys, per_stratum, build_columns).drop(
        signals_col
    )


def calibrate_cutoffs(
    docs: DataFrame,
    labels: DataFrame,
    stratum: str = "lang",
    max_false_rejection: float = 0.05,
    failure_probability: float = 0.05,
    rejection_cost: float = 10.0,
    rules: Rules = RULES,
) -> DataFrame:
    """Calibrate cutoffs using all ``labels`` (``doc_id``, ``quality``: 1 good, 0 bad).

    If the labelled documents are a random sample, then with probability at least
    ``1 - failure_probability`` the cutoffs reject at most ``max_false_rejection`` of the good
    documents that pass the base rules, in all strata simultaneously.

    This risk budget is divided into as many levels as there are rules. A cutoff's ``risk`` is the
    lowest level that an exact binomial test certifies for it. The tests are Bonferroni-corrected
    across strata, rules and levels; a rule's nested cutoffs form a fixed sequence and need no
    correction. For each rule, the certified cutoff with the highest gain is selected, where gain is
    the number of bad documents rejected minus ``rejection_cost`` per good document rejected. These
    cutoffs are accepted in descending order of gain while their cumulative risk fits the budget. A
    stratum with too few labels gets no cutoff.

    Returns ``(stratum, rule, cutoff, risk, n_good, good_rejected, bad_rejected)``. Labels with a
    null are ignored, a document with conflicting labels counts as good, and duplicate rows count
    once.
    """
    if not (0 < max_false_rejection < 1 and 0 < failure_probability < 0.5):
        raise ValueError(
            "the rejection rate must lie in (0, 1), the probability in (0, 0.5)"
        )
    candidates = materialize(
        _candidate_cutoffs(_build_holdout(docs, labels, stratum, rules))
    )
    n_levels = len(rules)
    n_tests = (
        max(candidates.select("stratum").distinct().count(), 1) * len(rules) * n_levels
    )
    risk = col("level") * max_false_rejection / n_levels
    trials = candidates.select("n_good").distinct()
    trials = trials.withColumn("level", explode(sequence(lit(1), lit(n_levels))))
    limits = with_tolerated_errors(
        trials.withColumn("risk", risk), failure_probability / n_tests
    )

    by_gain = [desc("gain"), "level", desc("cutoff"), "rule"]
    rule_window = Window.partitionBy("stratum", "rule").orderBy(*by_gain)
    return (
        candidates.withColumn(
            "gain", expr(f"bad_rejected - {rejection_cost} * good_rejected")
        )
        .join(limits, "n_good")
        .filter("gain > 0 AND good_rejected <= tolerated")
        .withColumn("choice", row_number().over(rule_window))
        .filter("choice = 1")
        .withColumn(
            "spent",
            F.sum("level").over(Window.partitionBy("stratum").orderBy(*by_gain)),
        )
        .filter(col("spent") <= n_levels)
        .select(
            "stratum",
            "rule",
            "cutoff",
            "risk",
            "n_good",
            "good_rejected",
            "bad_rejected",
        )
    )


def with_tolerated_errors(trials: DataFrame, significance: float) -> DataFrame:
    """Add ``tolerated``, the largest ``k`` with ``P(Binomial(n_good, risk) <= k) <= significance``.

    Rows where even zero errors would not be significant are dropped. The tail is summed term by
    term, with binomial coefficients computed in log space.
    """
    n = col("n_good")
    risk = col("risk")
    errors = col("errors")
    cumulative_window = Window.partitionBy(*trials.columns).orderBy("errors")
    log_comb = F.sum(zeroifnull(log(try_divide(n - errors + 1, errors)))).over(
        cumulative_window
    )
    return (
        trials.withColumn("errors", explode(sequence(lit(0), floor(n * risk))))
        .withColumn(
            "term", exp(log_comb + errors * log(risk) + (n - errors) * log1p(-risk))
        )
        .withColumn("tail", F.sum("term").over(cumulative_window))
        .filter(col("tail") <= significance)
        .groupBy(*trials.columns)
        .agg(F.max("errors").alias("tolerated"))
    )


def _signals_generator() -> Column:
    """Return the text signals as a generator expression.

    This stops Spark from pushing a later filter below it, which would compute the signals twice.
    """
    return explode(array(compute_text_signals(text_or_empty())))


def _fails_base_rules(signals: Column) -> Column:
    is_repetitive = 100 * signals.n_repeat_words > MAX_REPEAT_PERCENT * signals.n_words
    return (signals.n_words < MIN_WORDS) | is_repetitive


def _quantize_ratio(ratio: Column) -> Column:
    return floor(least(zeroifnull(ratio), lit(1.0)) * _CUTOFF_STEPS)


def _build_holdout(
    docs: DataFrame, labels: DataFrame, stratum: str, rules: Rules
) -> DataFrame:
    """Return ``(stratum, good, rule, step)`` for labelled documents that pass the base rules."""
    doc_labels = labels.select(
        "doc_id", (col("quality").cast("int") > 0).alias("good")
    ).dropna()
    doc_labels = broadcast_if_small(
        doc_labels.groupBy("doc_id").agg(F.max("good").alias("good"))
    )
    signals = col("signals")
    steps = array(*[_quantize_ratio(rule(signals)) for rule in rules.values()])
    by_rule = explode(map_from_arrays(lit(list(rules)), "steps")).alias("rule", "step")
    return (
        docs.select("doc_id", col(stratum).cast("string").alias("stratum"), "text")
        .join(doc_labels, "doc_id")
        .withColumn("signals", _signals_generator())
        .filter(~_fails_base_rules(signals))
        .select("doc_id", "stratum", "good", steps.alias("steps"))
        .distinct()
        .select("stratum", "good", by_rule)
    )


def _candidate_cutoffs(holdout: DataFrame) -> DataFrame:
    """Return the cutoffs midway between consecutive observed steps, with rejection counts."""
    rule_window = Window.partitionBy("stratum", "rule")
    descending_window = rule_window.orderBy(desc("step"))
    midpoint = ceil((col("step") + lead("step", 1, -1).over(descending_window) + 1) / 2)
    return (
        holdout.groupBy("stratum", "rule", "step")
        .agg(count_if("good").alias("good"), count_if(~col("good")).alias("bad"))
        .select(
            "stratum",
            "rule",
            (midpoint / _CUTOFF_STEPS).alias("cutoff"),
            F.sum("good").over(rule_window).alias("n_good"),
            F.sum("good").over(descending_window).alias("good_rejected"),
            F.sum("bad").over(descending_window).alias("bad_rejected"),
        )
    )
