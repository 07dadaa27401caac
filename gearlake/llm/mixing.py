"""Mix sources by temperature sampling: each is weighted by its token share raised to an exponent.

An exponent of 1 preserves the corpus proportions, and 0 weights all sources equally.
"""

import math
from collections.abc import Callable
from dataclasses import dataclass

import numpy as np
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    ceil,
    col,
    count,
    greatest,
    lit,
    pmod,
    sqrt,
    struct,
    try_divide,
    xxhash64,
)

from gearlake.llm.rows import annotate
from gearlake.operators.joins import broadcast_if_small
from gearlake.operators.partitioning import rebalance_scan
from gearlake.session import materialize

_BISECTION_STEPS = 60


@dataclass(frozen=True)
class MixConfig:
    """Targets and limits for a source mix.

    The exponent is lowered from 1 until the entropy of the weights reaches ``entropy``, given as a
    fraction of the maximum, or until a source would be repeated more than ``max_epochs`` times.
    ``budget`` is the size of the mix in tokens and defaults to the corpus size.
    """

    entropy: float = 0.98
    max_epochs: float = 4.0
    budget: int | None = None
    seed: int = 0

    def __post_init__(self) -> None:
        if not 0 <= self.entropy <= 1 or self.max_epochs <= 0 or (self.budget or 0) < 0:
            raise ValueError(
                "entropy must lie in [0, 1], and epochs and budget be positive"
            )

    def exponent(
        self, sizes: np.ndarray, source_counts: np.ndarray, budget: float
    ) -> float:
        """Solve for the exponent, given ``source_counts[i]`` sources of ``sizes[i]`` tokens each."""

        def compute_weights(exponent: float) -> np.ndarray:
            return sizes**exponent / (source_counts @ sizes**exponent)

        def is_below_target_entropy(exponent: float) -> bool:
            entropy = -source_counts @ (
                compute_weights(exponent) * np.log(compute_weights(exponent))
            )
            return entropy < self.entropy * math.log(source_counts.sum()) - 1e-12

        def is_within_max_epochs(exponent: float) -> bool:
            return (
                compute_weights(exponent) * budget / sizes
            ).max() <= self.max_epochs * (1 + 1e-12)

        if not is_within_max_epochs(1.0):
            raise ValueError(
                f"the budget takes more than {self.max_epochs} epochs of the corpus"
            )
        return _bisect_first_true(
            lambda exponent: is_below_target_entropy(exponent)
            and is_within_max_epochs(exponent)
        )


def _bisect_first_true(predicate: Callable[[float], bool]) -> float:
    """Return the smallest value in [0, 1] where a monotonic predicate is true, or 1 if none."""
    low, high = 0.0, 1.0
    for _ in range(_BISECTION_STEPS):
        middle = (low + high) / 2
        low, high = (low, middle) if predicate(middle) else (middle, high)
    return high


def compute_source_budgets(
    source_totals: DataFrame, config: MixConfig = MixConfig()
) -> DataFrame:
    """Add ``exponent``, ``weight`` and ``budget``, given one row per source with ``tokens`` > 0.

    The bisection only needs a histogram of source sizes. The number of distinct sizes is less than
    the square root of twice the corpus token count, regardless of the number of sources.
    """
    histogram = source_totals.groupBy("tokens").count().toArrow().sort_by("tokens")
    sizes, source_counts = (
        column.to_numpy().astype(float) for column in histogram.columns
    )
    budget = float(source_counts @ sizes if config.budget is None else config.budget)
    exponent = config.exponent(sizes, source_counts, budget) if len(sizes) else 1.0
    weight = try_divide(
        F.pow("tokens", exponent), lit(float(source_counts @ sizes**exponent))
    )
    source_budget = F.round(weight * budget).cast("long")
    return source_totals.withColumns(
        {"exponent": lit(exponent), "weight": weight, "budget": source_budget}
    )


def mix_sources(
    docs: DataFrame,
    token_count: Column,
    config: MixConfig = MixConfig(),
    source_col: str = "source",
) -> DataFrame:
    """Upsample or downsample documents so that each source meets its token budget.

    Each source's documents are hashed into blocks. Every epoch reshuffles the blocks and the
    documents within them, then samples until the budget is exhausted; the last document is included
    if at least half of it fits. There are about as many blocks as documents per block, so each sort
    covers only about the square root of a source's document count. Adds or replaces these columns:

    * ``epoch``: the zero-based repetition index of the document.
    * ``position``: the fraction of its source's budget used before it. Sorting by this column
      interleaves the sources proportionally.
    * ``n_tokens`` and ``weight``: the document's token count and its source's weight.

    The result depends on the seed but not on partitioning. Null is treated as its own source. A
    null or zero token count is treated as one token. Rows with the same id, text and source all
    count toward the budget, and are sampled or dropped together.
    """
    source_key = struct(col(source_col).cast("string").alias("name"))
    join_keys = {"source": source_key, "key": xxhash64("doc_id", "text")}
    size = greatest(token_count.cast("long"), lit(1)).alias("size")
    doc_sizes = rebalance_scan(docs).select(
        *[key.alias(name) for name, key in join_keys.items()], size
    )
    distinct_docs = materialize(
        doc_sizes.groupBy(*join_keys).agg(
            F.sum("size").alias("size"), count("*").alias("rows")
        )
    )
    source_totals = distinct_docs.groupBy("source").agg(
        F.sum("size").alias("tokens"), ceil(sqrt(count("*"))).alias("blocks")
    )
    budgets = broadcast_if_small(
        compute_source_budgets(source_totals, config).filter("budget > 0")
    )

    def hash_with_seed(*cols: str) -> Column:
        return xxhash64(lit(config.seed), *cols)

    def sum_preceding_tokens(item_col: str, partition_cols: list[str]) -> Column:
        window = Window.partitionBy(*partition_cols).orderBy(
            hash_with_seed(*partition_cols, item_col), item_col
        )
        return F.sum("size").over(window) - col("size")

    docs_with_blocks = distinct_docs.join(budgets, "source").withColumn(
        "block", pmod(hash_with_seed("key"), "blocks")
    )
    offset_in_epoch = sum_preceding_tokens("block", ["source", "epoch"])
    schedule = (
        docs_with_blocks.groupBy("source", "block", "tokens", "budget")
        .agg(F.sum("size").alias("size"))
        .selectExpr("*", "explode(sequence(0, int((budget - 1) DIV tokens))) AS epoch")
        .withColumn("start", col("epoch") * col("tokens") + offset_in_epoch)
        .filter("start < budget")
        .select("source", "block", "epoch", "start")
    )
    samples = (
        docs_with_blocks.join(schedule, ["source", "block"])
        .withColumn(
            "start",
            col("start") + sum_preceding_tokens("key", ["source", "block", "epoch"]),
        )
        .filter("2 * start + size <= 2 * budget")
        .selectExpr(
            *join_keys,
            "epoch",
            "start / budget position",
            "size DIV rows n_tokens",
            "weight",
        )
    )
    output_cols = samples.drop(*join_keys).columns
    return annotate(
        docs,
        join_keys,
        samples,
        lambda sample: {name: sample[name] for name in output_cols},
        "inner",
    )
