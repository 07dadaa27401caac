"""Group near-duplicate texts using MinHash LSH, sequential pruning and exact verification.

Identical texts share one *node*. A group needs only enough edges to stay connected, so the members
of each LSH bucket are compared in two steps:

1. A bucket's *pivot* is its most representative member, and each node is compared with its top few
   pivots. This connects a large cluster of near-duplicates with work linear in its size.
2. Members that are still in different groups are compared in tiles, which emit only cross-group
   edges. No edge that could change a group is lost, and bucket sizes are not capped.
"""

from collections.abc import Iterable, Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    any_value,
    coalesce,
    col,
    desc,
    explode,
    isnull,
    lit,
    struct,
    zeroifnull,
)

from gearlake.llm import arrays
from gearlake.llm.arrays import to_byte_matrix, to_numpy
from gearlake.llm.rows import WORD_PATTERN, annotate, text_digest, unused_column_prefix
from gearlake.llm.signatures import MinHash
from gearlake.llm.tiles import (
    BLOCK_ROWS,
    candidate_pair_mask,
    prefilter_tiles,
    build_tiles,
)
from gearlake.operators.graph import with_component_roots
from gearlake.operators.joins import broadcast_if_small, lookup_join
from gearlake.operators.partitioning import rebalance_scan
from gearlake.operators.ranking import top_k
from gearlake.session import materialize, materialize_all, materialize_summing, release

# Bytes of text per signature batch, sized so that its shingle hashes fit in the CPU cache.
_SIGNATURE_BATCH_BYTES = 2**19

# Pivots compared with each node in the first step. The second step covers the rest if needed.
_PIVOTS = 2


def find_near_duplicates(
    docs: DataFrame, method: MinHash = MinHash(), block_rows: int = BLOCK_ROWS
) -> DataFrame:
    """Group documents into connected components by the similarity of their shingle sets.

    Text is split on ASCII whitespace, and A to Z are lowercased. A text shorter than one shingle
    becomes a single shingle of all its words. Every edge is verified on the full shingle sets.
    Adds or replaces these columns:

    * ``n_shingles``: the size of the document's shingle set.
    * ``component_id``: the smallest ``doc_id`` in its group.
    * ``kept``: whether ``component_id`` equals the document's own ``doc_id``.

    Null texts and texts without words never match, and long texts are never truncated. A group has
    a null id only if all its ids are null. Returns one output row per input row.
    """

    def build_output_columns(group: Column) -> dict[str, Column]:
        component_id = coalesce(group.component_id, "doc_id")
        return {
            "n_shingles": zeroifnull(group.n_shingles),
            "component_id": component_id,
            "kept": component_id.eqNullSafe(col("doc_id")),
        }

    return annotate(
        docs,
        {"node": text_digest()},
        _build_duplicate_groups(docs, method, block_rows),
        build_output_columns,
    )


def drop_near_duplicates(docs: DataFrame, method: MinHash = MinHash()) -> DataFrame:
    """Keep one row per :func:`find_near_duplicates` group, even with duplicate rows or ids."""
    key_col = unused_column_prefix(docs)
    dedup_key = struct(col("doc_id").alias("id"), text_digest().alias("node"))
    blank_docs = docs.filter(~coalesce(col("text").rlike(WORD_PATTERN), lit(False)))
    retained_keys = (
        _build_duplicate_groups(docs, method, BLOCK_ROWS)
        .filter("node = keeper")
        .select(struct(col("component_id").alias("id"), "node").alias(key_col))
        .union(blank_docs.select(dedup_key).distinct())
    )
    distinct_docs = docs.withColumn(key_col, dedup_key).dropDuplicates([key_col])
    return distinct_docs.join(retained_keys, key_col, "left_semi").drop(key_col)


def _build_duplicate_groups(
    docs: DataFrame, method: MinHash, block_rows: int
) -> DataFrame:
    """Return ``(node, n_shingles, component_id, keeper)``; ``keeper`` is the node with that id."""
    nonblank_docs = docs.select("doc_id", "text").filter(
        col("text").rlike(WORD_PATTERN)
    )
    nodes = materialize(
        _compute_signatures(
            rebalance_scan(nonblank_docs).withColumn("node", text_digest()), method
        )
    )
    members = materialize(_find_shared_buckets(nodes))
    candidate_nodes = broadcast_if_small(
        members.groupBy("node").agg(F.sum("count").alias("reach"))
    )
    signatures, texts, members_with_pivots = materialize_all(
        nodes.select("node", "signature").join(candidate_nodes, "node", "left_semi"),
        nonblank_docs.select(text_digest().alias("node"), "text")
        .join(candidate_nodes, "node", "left_semi")
        .dropDuplicates(["node"]),
        _with_pivots(members, candidate_nodes),
    )

    pivots = (
        members_with_pivots.filter("node <> other")
        .select("node", "other", "reach")
        .distinct()
    )
    top_pivots = top_k(pivots, ["node"], [desc("reach"), desc("other")], _PIVOTS)
    pivot_pairs = _filter_candidate_pairs(
        top_pivots.select("node", "other"), signatures, method
    )
    initial_roots = roots = with_component_roots(
        signatures.select("node"), _confirmed(pivot_pairs, texts, method)
    )
    members_with_roots = _join_both_sides(
        members_with_pivots, roots, "root"
    ).selectExpr("bucket", "node", "root", "root = other_root AS settled")
    tiles = build_tiles(members_with_roots, ["bucket"], block_rows, signatures)
    cross_group_edges = _find_cross_group_edges(
        tiles, texts.join(roots, "node"), method
    )
    cross_group_edges, num_edges = materialize_summing(cross_group_edges, lit(1))
    if num_edges:
        roots = _merged(roots, cross_group_edges)

    nodes_with_roots = nodes.select("node", "n_shingles", "first_id").join(
        roots, "node", "left"
    )
    representative = F.min(struct(isnull("first_id"), "first_id", "node")).alias(
        "keeper"
    )
    representatives = (
        nodes_with_roots.dropna(subset=["root"]).groupBy("root").agg(representative)
    )
    nodes_with_roots = nodes_with_roots.withColumn("root", coalesce("root", "node"))
    groups = materialize(
        lookup_join(nodes_with_roots, representatives, ["root"], "left")
        .withColumn("component_id", coalesce("keeper.first_id", "first_id"))
        .selectExpr(
            "node",
            "n_shingles",
            "component_id",
            "coalesce(keeper.node, node) AS keeper",
        )
    )
    release(
        nodes,
        members,
        signatures,
        texts,
        members_with_pivots,
        initial_roots,
        cross_group_edges,
    )
    return groups


def _compute_signatures(texts: DataFrame, method: MinHash) -> DataFrame:
    """Return ``(node, first_id, n_shingles, signature, bands)`` for each distinct text."""

    def compute_batch_signatures(
        batches: Iterable[pa.RecordBatch],
    ) -> Iterator[pa.RecordBatch]:
        for batch in arrays.split_batches(batches, "text", _SIGNATURE_BATCH_BYTES):
            shingle_counts, signatures, bands = method.sign(batch["text"])
            row_offsets = np.arange(len(shingle_counts) + 1)
            yield pa.record_batch(
                {
                    "doc_id": batch["doc_id"],
                    "node": batch["node"],
                    "n_shingles": shingle_counts,
                    "signature": arrays.matrix_to_binary_array(signatures),
                    "bands": arrays.to_list_array(
                        bands.ravel(), row_offsets * bands.shape[1]
                    ),
                }
            )

    doc_signatures = texts.withColumn("doc_id", col("doc_id").cast("long")).mapInArrow(
        compute_batch_signatures,
        "doc_id long, node binary, n_shingles long, signature binary, bands array<long>",
    )
    signature_aggs = [
        any_value(name).alias(name) for name in ("n_shingles", "signature", "bands")
    ]
    return doc_signatures.groupBy("node").agg(
        F.min("doc_id").alias("first_id"), *signature_aggs
    )


def _find_shared_buckets(nodes: DataFrame) -> DataFrame:
    """Return ``(node, bucket, count)`` for buckets with more than one member."""
    members = nodes.select("node", explode("bands").alias("bucket"))
    return lookup_join(
        members, members.groupBy("bucket").count().filter("count > 1"), ["bucket"]
    )


def _with_pivots(members: DataFrame, candidate_nodes: DataFrame) -> DataFrame:
    """Add the pivot as ``other``: the member with the largest sum of bucket sizes (``reach``)."""
    pivot = F.max(struct("reach", col("node").alias("other"))).alias("pivot")
    pivots = members.join(candidate_nodes, "node").groupBy("bucket").agg(pivot)
    return lookup_join(
        members.drop("count"), pivots.select("bucket", "pivot.*"), ["bucket"]
    )


def _join_both_sides(pairs: DataFrame, node_attrs: DataFrame, name: str) -> DataFrame:
    """Join an attribute of ``node`` as ``name``, and of ``other`` as ``other_<name>``."""
    other_attrs = node_attrs.select(
        col("node").alias("other"), col(name).alias(f"other_{name}")
    )
    return pairs.join(node_attrs, "node").join(other_attrs, "other")


def _filter_candidate_pairs(
    pairs: DataFrame, signatures: DataFrame, method: MinHash
) -> DataFrame:
    """Return the pairs whose signatures pass the sequential test."""
    min_matches = method.least_matches()

    def prune_pairs(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            signature_matrix = np.vstack(
                [
                    to_byte_matrix(batch[f"{prefix}signature"])
                    for prefix in ("", "other_")
                ]
            )
            left_idx = np.arange(len(batch))
            passing_idx = method.survivors(
                signature_matrix, left_idx, left_idx + len(batch), min_matches
            )
            yield batch.select(["node", "other"]).take(passing_idx)

    return _join_both_sides(pairs, signatures, "signature").mapInArrow(
        prune_pairs, "node binary, other binary"
    )


def _confirmed(pairs: DataFrame, texts: DataFrame, method: MinHash) -> DataFrame:
    """Return the pairs whose full shingle sets meet the similarity threshold."""

    def verify_pairs(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            text_columns = (
                batch[name].cast(pa.large_binary()) for name in ("text", "other_text")
            )
            is_similar = [
                method.texts_similar(left.as_py(), right.as_py())
                for left, right in zip(*text_columns)
            ]
            yield batch.select(["node", "other"]).filter(
                pa.array(is_similar, pa.bool_())
            )

    return _join_both_sides(pairs, texts, "text").mapInArrow(
        verify_pairs, "node binary, other binary"
    )


def _find_cross_group_edges(
    tiles: DataFrame, texts: DataFrame, method: MinHash
) -> DataFrame:
    """Return edges between the roots of groups that share a verified pair in any tile."""
    min_matches = method.least_matches()

    def run_sequential_test(left: pa.StructArray, right: pa.StructArray) -> np.ndarray:
        members = pa.concat_arrays([left, right])
        group_ids = to_numpy(members.field("root").dictionary_encode().indices)
        rows, columns = np.nonzero(
            group_ids[: len(left), None] != group_ids[len(left) :]
        )
        signature_matrix = to_byte_matrix(members.field("signature"))
        passing_idx = method.survivors(
            signature_matrix, rows, columns + len(left), min_matches
        )
        pair_mask = np.zeros((len(left), len(right)), bool)
        pair_mask[rows[passing_idx], columns[passing_idx]] = True
        return pair_mask

    def emit_root_edges(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for members in (tile.values for batch in batches for tile in batch["members"]):
            if edges := list(_find_spanning_edges(members, method)):
                endpoints = [
                    members.field("root").take(list(side)) for side in zip(*edges)
                ]
                yield pa.record_batch(endpoints, ["node", "other"])

    candidate_tiles = prefilter_tiles(tiles, run_sequential_test, texts)
    return candidate_tiles.mapInArrow(emit_root_edges, "node binary, other binary")


def _find_spanning_edges(
    members: pa.StructArray, method: MinHash
) -> Iterator[tuple[int, int]]:
    """Yield a tile's verified candidate pairs, skipping those that are already connected."""
    group_ids = to_numpy(members.field("root").dictionary_encode().indices).copy()
    texts = members.field("text")
    chunks = (
        texts[chunk_slice]
        for chunk_slice in arrays.iter_chunk_slices(texts, _SIGNATURE_BATCH_BYTES)
    )
    shingle_sets = [hashes for chunk in chunks for hashes in method.hashed_sets(chunk)]
    for left, right in np.argwhere(candidate_pair_mask(members)).tolist():
        if (
            group_ids[left] != group_ids[right]
            and method.hashes_similar(shingle_sets[left], shingle_sets[right])
            and method.texts_similar(
                *(texts[idx].as_buffer().to_pybytes() for idx in (left, right))
            )
        ):
            group_ids[group_ids == group_ids[right]] = group_ids[left]
            yield left, right


def _merged(roots: DataFrame, edges: DataFrame) -> DataFrame:
    """Return ``roots`` after merging the groups connected by ``edges``."""
    root_mapping = with_component_roots(
        roots.filter("node = root").select("node"), edges
    ).toDF("root", "merged")
    return roots.join(root_mapping, "root").selectExpr("node", "merged AS root")
