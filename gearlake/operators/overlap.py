"""Exact Jaccard neighbour search over owners' item sets, where some items are in almost every set.

Items with identical owners are first merged into one weighted item. Counting shared items with a
self-join would still generate every pair of owners of a *frequent* item. Instead, the most frequent
items are encoded in a bitmask per owner, and their overlap is computed from the masks. In method
and column names, ``wide`` refers to frequent items and ``narrow`` to infrequent ones.

An owner may share only frequent items with its nearest neighbour. Consider the least frequent of
those. Among that item's owners, those whose masks agree on all more frequent items overlap at least
as much with the first owner, so those with the smallest sets (the *leaders*) are at least as
similar. Comparing owners only with leaders is therefore exact, and the most frequent item needs
just one set of leaders.

Each owner also has a similarity cutoff (``bar``): either the threshold, or its k-th best similarity
among owners that share an infrequent item with it. It is compared with an item's leaders only if
that item and the more frequent ones have enough weight to reach the cutoff. Each pair is scored
from the masks within the join, kept only for its least frequent shared item, and shuffled only if
it reaches the cutoff.

``holdings`` contains distinct ``(owner, item)`` rows and is read several times.
"""

from collections import Counter
from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Row
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_position,
    bit_count,
    broadcast,
    col,
    desc,
    explode,
    expr,
    lit,
    nullifzero,
    sequence,
    struct,
    xxhash64,
)

from gearlake.functions.keys import set_hash
from gearlake.operators.graph import with_component_roots
from gearlake.operators.ranking import weighted_mode, top_k
from gearlake.operators.salting import fanout_join
from gearlake.session import materialize

# An item is frequent if it has more owners than this and is in the top MASK_BITS by owner count.
FREQUENT_ITEM_THRESHOLD = 50
MASK_BITS = 62

# Number of leaders per frequent item to probe first. The rest are compared only if needed.
_NUM_PROBES = 8

_PAIR_COLUMNS = ["owner", "other", "shared", "similarity"]


def find_top_k_neighbours(
    holdings: DataFrame, k: int, wide_owners: int = FREQUENT_ITEM_THRESHOLD
) -> DataFrame:
    """Return each owner's ``k`` most similar neighbours, breaking ties by lowest ID.

    The columns are ``owner``, ``other``, ``shared``, ``similarity`` and ``rank``.
    """

    def keep_top_k(pairs: DataFrame) -> DataFrame:
        return top_k(pairs, ["owner"], [desc("similarity"), "other"], k)

    search = _OverlapSearch(holdings, wide_owners)
    exact_pairs = materialize(search.narrow_pairs())
    cutoffs = (
        keep_top_k(exact_pairs)
        .filter(col("rank") == k)
        .selectExpr("owner", "similarity AS bar")
    )
    queries = search.seekers(
        search.profiles.join(cutoffs, "owner", "left").fillna({"bar": 0.0})
    )
    # Similarity is underestimated if a leader also shares an infrequent item; exact_pairs has those.
    leader_pairs = keep_top_k(
        search.wide_pairs(queries, search.leaders(k + 1)).select(*_PAIR_COLUMNS)
    ).drop("rank")
    return keep_top_k(
        exact_pairs.unionByName(
            leader_pairs.join(exact_pairs, ["owner", "other"], "left_anti")
        )
    )


def build_similarity_edges(
    holdings: DataFrame,
    min_shared: int,
    min_similarity: float,
    wide_owners: int = FREQUENT_ITEM_THRESHOLD,
) -> DataFrame:
    """Build ``(node, other)`` edges with the same components as all pairs meeting both thresholds.

    If two owners are linked through frequent items alone, each is linked to the other's leader and
    the leaders to each other, so one leader is enough.

    Owners are first compared with a sample of each item's leaders, which connects large groups of
    similar owners in linear time. A second pass scores the pairs that could still merge components.
    """
    is_edge = (col("shared") >= min_shared) & (col("similarity") >= min_similarity)
    search = _OverlapSearch(holdings, wide_owners)
    queries = search.seekers(search.profiles.withColumn("bar", lit(min_similarity)))
    leaders = materialize(search.leaders(1))
    probes = top_k(
        leaders, ["bit"], [xxhash64("bit", "other"), "other"], _NUM_PROBES
    ).drop("rank")
    initial_pairs = search.narrow_pairs().union(
        search.wide_pairs(queries, probes).select(*_PAIR_COLUMNS)
    )
    edges = materialize(
        initial_pairs.filter(is_edge).selectExpr("owner AS node", "other")
    )

    roots = with_component_roots(search.profiles.selectExpr("owner AS node"), edges)
    cross_component_edges = (
        search.wide_pairs(
            *_prune_connected_candidates(queries, leaders, roots), on=["bit", "settled"]
        )
        .filter(is_edge & (col("root") != col("other_root")))
        .groupBy("root", "other_root")
        .agg(F.min(struct("owner", "other")).alias("edge"))
    )
    return edges.union(cross_component_edges.select("edge.*"))


def _prune_connected_candidates(
    queries: DataFrame, leaders: DataFrame, roots: DataFrame
) -> tuple[DataFrame, DataFrame]:
    """Add roots to both sides, plus a join key that skips pairs within a bit's largest component.

    Queries in that component are flagged ``settled`` and join only to leaders outside it.
    """
    leaders = leaders.join(roots.toDF("other", "other_root"), "other")
    largest = weighted_mode(
        leaders.withColumn("one", lit(1)), ["bit"], "other_root", "one"
    )
    # Safe to broadcast: one row per bit, so at most MASK_BITS rows.
    largest = broadcast(largest.toDF("bit", "largest"))
    join_flags = expr(
        "explode(if(other_root = largest, array(false), array(false, true)))"
    )
    queries = queries.join(roots.toDF("owner", "root"), "owner").join(largest, "bit")
    return (
        queries.withColumn("settled", expr("root = largest")).drop("largest"),
        leaders.join(largest, "bit").withColumn("settled", join_flags).drop("largest"),
    )


class _OverlapSearch:
    """Search index over holdings, with frequent items encoded as bitmasks.

    Pairs have the columns ``owner``, ``other``, ``shared`` and ``similarity``.
    """

    def __init__(self, holdings: DataFrame, wide_owners: int):
        items = materialize(_merge_equivalent_items(holdings))
        by_frequency = items.filter(col("owners") > wide_owners).orderBy(
            desc("owners"), "item"
        )
        self._wide = by_frequency.take(MASK_BITS)
        weighted = materialize(holdings.join(items.drop("owners"), "item"))
        self._holdings = _with_bit_positions(weighted, self._wide)
        self.profiles = materialize(_build_owner_profiles(self._holdings))

    def narrow_pairs(self) -> DataFrame:
        """Return the ordered pairs that share an infrequent item, with their exact similarity."""
        infrequent = self._holdings.filter("bit IS NULL").drop("bit")
        pairs = (
            fanout_join(
                infrequent, infrequent.selectExpr("item", "owner AS other"), ["item"]
            )
            .filter("owner <> other")
            .groupBy("owner", "other")
            .agg(F.sum("weight").alias("narrow"))
            .join(self.profiles.toDF("other", "other_size", "other_mask"), "other")
            .join(self.profiles, "owner")
        )
        return self._measured(pairs, col("narrow")).select(*_PAIR_COLUMNS)

    def leaders(self, count: int) -> DataFrame:
        """Return the ``count`` owners with the fewest items per ``bit`` and mask prefix.

        The prefix covers all items more frequent than the one at ``bit``.
        """
        mask_prefix = expr("mask & (shiftleft(1L, bit) - 1)")
        exploded = _explode_mask_bits(self.profiles).withColumn("wider", mask_prefix)
        return top_k(exploded, ["bit", "wider"], ["size", "owner"], count).selectExpr(
            "bit", "owner AS other", "size AS other_size", "mask AS other_mask"
        )

    def seekers(self, profiles: DataFrame) -> DataFrame:
        """Return a query row per profile and ``bit`` whose similarity upper bound reaches ``bar``.

        The bound counts the item at ``bit`` and the owner's more frequent items.
        """
        upper_bound = _weighted_bit_count(
            expr("mask & (shiftleft(2L, bit) - 1)"), self._wide
        ) / col("size")
        return _explode_mask_bits(profiles).filter(upper_bound >= col("bar"))

    def wide_pairs(
        self, queries: DataFrame, leaders: DataFrame, on: Sequence[str] = ("bit",)
    ) -> DataFrame:
        """Return the query-leader pairs that reach the query's ``bar`` on frequent items alone."""
        pairs = fanout_join(queries, leaders, on)
        unique_pairs = pairs.filter(
            "owner <> other AND shiftright(mask & other_mask, bit) = 1"
        )
        return self._measured(unique_pairs, lit(0)).filter("similarity >= bar")

    def _measured(self, pairs: DataFrame, infrequent_overlap: Column) -> DataFrame:
        shared = (
            infrequent_overlap
            + _weighted_bit_count(expr("mask & other_mask"), self._wide)
        ).cast("long")
        similarity = expr("shared / (size + other_size - shared)")
        return pairs.withColumn("shared", shared).withColumn("similarity", similarity)


def _merge_equivalent_items(holdings: DataFrame) -> DataFrame:
    """Deduplicate items by owner set, recording the number of merged items as ``weight``."""
    return (
        holdings.groupBy("item")
        .agg(set_hash("owner").alias("owner_set"), F.count("*").alias("owners"))
        .groupBy("owner_set", "owners")
        .agg(F.min("item").alias("item"), F.count("*").alias("weight"))
        .drop("owner_set")
    )


def _with_bit_positions(holdings: DataFrame, frequent_items: list[Row]) -> DataFrame:
    """Add each item's ``bit`` position: 0 for the most frequent, null for infrequent items."""
    position = (
        array_position(lit([row.item for row in frequent_items]), col("item"))
        if frequent_items
        else lit(0)
    )
    return holdings.withColumn("bit", (nullifzero(position) - 1).cast("int"))


def _build_owner_profiles(holdings: DataFrame) -> DataFrame:
    mask = expr("nvl(bit_or(shiftleft(1L, bit)), 0)")
    return holdings.groupBy("owner").agg(
        F.sum("weight").alias("size"), mask.alias("mask")
    )


def _weighted_bit_count(mask: Column, frequent_items: list[Row]) -> Column:
    """Sum the item weights of the bits set in ``mask``, using one bit count per distinct weight."""
    masks_by_weight = Counter()
    for bit, row in enumerate(frequent_items):
        masks_by_weight[row.weight] |= 1 << bit
    counts = (
        bit_count(mask.bitwiseAND(bits)).cast("long") * w
        for w, bits in masks_by_weight.items()
    )
    return sum(counts, lit(0))


def _explode_mask_bits(profiles: DataFrame) -> DataFrame:
    """Explode each profile into one row per ``bit`` set in its mask."""
    bits = explode(sequence(lit(0), lit(MASK_BITS - 1)))
    return (
        profiles.filter("mask <> 0")
        .withColumn("bit", bits)
        .filter("getbit(mask, bit) = 1")
    )
