"""Group near-duplicate embeddings, using binary codes to prefilter exact cosine comparisons.

Identical vectors are deduplicated into one *node*. Random-hyperplane LSH assigns nodes to buckets,
and only their codes are shuffled there. A pair stays a candidate if the upper confidence bound of
its estimate reaches the threshold. Full vectors are fetched only for nodes in a candidate pair.
Candidates are stored as bit masks and each tile emits link counts and a spanning forest, so a large
cluster of near-duplicates is never expanded into one row per pair.
"""

from collections.abc import Callable, Iterable, Iterator
from functools import cache, partial

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    any_value,
    coalesce,
    col,
    concat,
    count,
    exists,
    forall,
    lit,
    lpad,
    unhex,
    when,
    xxhash64,
    zeroifnull,
)

from gearlake.llm import arrays
from gearlake.llm.arrays import (
    to_byte_matrix,
    matrix_to_binary_array,
    list_sizes,
    to_numpy,
)
from gearlake.llm.codes import (
    Codes,
    Rotation,
    Tables,
    estimate_cosines,
    compute_error_margins,
    rescale_vectors,
)
from gearlake.llm.rows import annotate
from gearlake.llm.tiles import (
    BLOCK_ROWS,
    candidate_pair_mask,
    prefilter_tiles,
    build_tiles,
)
from gearlake.operators.graph import with_component_roots
from gearlake.operators.joins import lookup_join
from gearlake.session import materialize, release

RotationFactory = Callable[[int], Rotation]


def find_near_duplicate_vectors(
    vectors_df: DataFrame,
    threshold: float = 0.9,
    miss_probability: float = 1e-3,
    block_rows: int = BLOCK_ROWS,
    seed: int = 0,
) -> DataFrame:
    """Link and group rows whose ``embedding`` cosine similarity is at least ``threshold``.

    Every link is verified in double precision. A pair exactly at the threshold is missed with
    probability at most ``miss_probability``, and more similar pairs far less often. Adds or
    replaces these columns:

    * ``n_links``: the number of other rows linked directly, including exact duplicates.
    * ``component_id``: the smallest ``vec_id`` in the row's connected component.
    * ``kept``: whether the row's ``vec_id`` equals its ``component_id``.

    A vector that is null, empty or zero, or has a null or non-finite element, is never linked.
    Vectors of different lengths are not compared. A component has a null id only if all its
    ids are null. Every input row produces one output row.
    """
    if not (0 < threshold < 1 and 0 < miss_probability < 1):
        raise ValueError("the threshold and the probability must lie between 0 and 1")
    # LSH tables are costly and a wider margin is cheap, so the tables get most of the error budget.
    tables = Tables.sized(
        vectors_df.count(), block_rows // 2, threshold, 0.99 * miss_probability
    )
    rotations = partial(Rotation, tables=tables, seed=seed)

    nodes_df = materialize(_encode_vectors(vectors_df, rotations))
    members_df = nodes_df.selectExpr(
        "node",
        "size(embedding) AS length",
        "posexplode(keys) AS (table, key)",
        "false AS settled",
    )
    codes_df = nodes_df.select("node", *Codes._fields)
    candidates_df = prefilter_tiles(
        build_tiles(members_df, ["length", "table", "key"], block_rows, codes_df),
        partial(
            _may_reach_threshold, threshold=threshold, miss=0.01 * miss_probability
        ),
        nodes_df.select("node", "copies", "embedding"),
    )
    verify = partial(_verify_tiles, threshold=threshold, rotations=rotations)
    edges_df = materialize(
        candidates_df.mapInArrow(verify, "node binary, other binary, links long")
    )

    roots_df = with_component_roots(
        nodes_df.select("node", "first_id", "copies"), edges_df.select("node", "other")
    )
    components_df = roots_df.groupBy("root").agg(
        F.min("first_id").alias("component_id")
    )
    groups_df = materialize(
        lookup_join(roots_df, components_df, ["root"])
        .join(
            edges_df.groupBy("node").agg(F.sum("links").alias("links")), "node", "left"
        )
        .selectExpr(
            "node", "component_id", "copies - 1 + coalesce(links, 0) AS n_links"
        )
    )
    release(nodes_df, edges_df, roots_df)

    def build_output_columns(group: Column) -> dict[str, Column]:
        component_id = coalesce(group.component_id, col("vec_id").cast("long"))
        return {
            "n_links": zeroifnull(group.n_links),
            "component_id": component_id,
            "kept": component_id.eqNullSafe(col("vec_id")),
        }

    return annotate(
        vectors_df, {"node": _vector_digest()}, groups_df, build_output_columns
    )


def _vector_digest() -> Column:
    """Return a 16-byte hash of the embedding if it is finite and non-zero, otherwise null."""
    is_finite = forall("embedding", lambda value: F.abs(value) < float("inf"))
    hashes = [lpad(F.hex(xxhash64(lit(salt), "embedding")), 16, "0") for salt in (0, 1)]
    is_valid = is_finite & exists("embedding", lambda value: value != 0)
    return when(is_valid, unhex(concat(*hashes)))


def _to_matrix(embeddings: pa.Array) -> np.ndarray:
    return to_numpy(embeddings.flatten()).reshape(len(embeddings), -1)


def _encode_vectors(vectors_df: DataFrame, rotations: RotationFactory) -> DataFrame:
    """Deduplicate valid vectors and add each one's minimum id, row count, codes and bucket keys."""
    distinct_df = (
        vectors_df.select(
            _vector_digest().alias("node"), col("vec_id").cast("long"), "embedding"
        )
        .dropna(subset=["node"])
        .groupBy("node")
        .agg(
            F.min("vec_id").alias("first_id"),
            count("*").alias("copies"),
            any_value("embedding").alias("embedding"),
        )
    )

    def encode_batches(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        get_rotation = cache(rotations)
        for batch in batches:
            lengths = list_sizes(batch["embedding"])
            for length in np.unique(lengths).tolist():
                sub_batch = batch.filter(lengths == length)
                rotation = get_rotation(length)
                matrix = _to_matrix(sub_batch["embedding"])
                codes = rotation.encode(matrix)
                keys = rotation.keys(matrix)
                yield pa.record_batch(
                    dict(zip(sub_batch.column_names, sub_batch.columns))
                    | codes._asdict()
                    | {
                        "signs": matrix_to_binary_array(codes.signs),
                        "levels": matrix_to_binary_array(codes.levels),
                    }
                    | {
                        "keys": arrays.to_list_array(
                            keys.ravel(), np.arange(len(keys) + 1) * keys.shape[1]
                        )
                    }
                )

    codes_schema = (
        "signs binary, factor double, levels binary, step double, keys array<long>"
    )
    return distinct_df.mapInArrow(
        encode_batches, f"{distinct_df.schema.toDDL()}, {codes_schema}"
    )


def _extract_codes(members: pa.StructArray) -> Codes:
    return Codes(
        to_byte_matrix(members.field("signs")),
        to_numpy(members.field("factor")),
        to_byte_matrix(members.field("levels")).view(np.int8),
        to_numpy(members.field("step")),
    )


def _may_reach_threshold(
    left: pa.StructArray, right: pa.StructArray, threshold: float, miss: float
) -> np.ndarray:
    codes = _extract_codes(left), _extract_codes(right)
    return (
        estimate_cosines(*codes) + compute_error_margins(*codes, threshold, miss)
        >= threshold
    )


def _verify_tiles(
    batches: Iterable[pa.RecordBatch], threshold: float, rotations: RotationFactory
) -> Iterator[pa.RecordBatch]:
    """Yield each tile's linked nodes with their link counts and a component representative."""
    get_rotation = cache(rotations)
    for tile in (tile for batch in batches for tile in batch.to_struct_array()):
        members = tile["members"].values
        vectors = rescale_vectors(_to_matrix(members.field("embedding")))
        candidate_mask = candidate_pair_mask(members)
        # Count each pair only in the first LSH table in which it shares a bucket.
        for keys in (
            get_rotation(vectors.shape[1]).keys(vectors).T[: tile["table"].as_py()]
        ):
            candidate_mask &= keys[:, None] != keys
        adjacency = _verify_pairs(vectors, candidate_mask, threshold)
        if len(linked_indices := np.flatnonzero(adjacency.any(axis=1))):
            yield pa.record_batch(
                {
                    "node": members.field("node").take(linked_indices),
                    "other": members.field("node").take(
                        _label_components(adjacency)[linked_indices]
                    ),
                    "links": adjacency[linked_indices]
                    @ to_numpy(members.field("copies")),
                }
            )


def _verify_pairs(
    vectors: np.ndarray, candidate_mask: np.ndarray, threshold: float
) -> np.ndarray:
    """Return a symmetric adjacency matrix of the candidate pairs that reach the threshold."""
    norms = np.linalg.norm(vectors, axis=1)
    adjacency = np.zeros_like(candidate_mask)
    for row in np.flatnonzero(candidate_mask.any(axis=1)):
        candidates = np.flatnonzero(candidate_mask[row])
        cosines = vectors[candidates] @ vectors[row] / (norms[candidates] * norms[row])
        adjacency[row, candidates] = cosines >= threshold
    return adjacency | adjacency.T


def _label_components(adjacency: np.ndarray) -> np.ndarray:
    labels = np.arange(len(adjacency))
    while True:
        min_labels = np.where(adjacency, labels, labels[:, None]).min(axis=1)
        if np.array_equal(min_labels, labels):
            return labels
        labels = min_labels[min_labels]
