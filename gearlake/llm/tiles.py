"""Split buckets of any size into tiles for in-memory pairwise comparison.

Each pair of bucket members is assigned to exactly one tile. Tiles are first prefiltered on small
sketches, and large detail columns are joined only for members that remain in a candidate pair.
Candidate pairs are stored as bitmasks, so they are never materialized as rows.
"""

from collections.abc import Callable, Iterable, Iterator, Sequence

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import (
    ceil,
    collect_list,
    count_if,
    expr,
    greatest,
    least,
    sort_array,
    struct,
)

from gearlake.llm.arrays import to_byte_matrix, matrix_to_binary_array, to_numpy
from gearlake.operators.joins import lookup_join
from gearlake.session import get_shuffle_partitions

BLOCK_ROWS = 256

# Takes the members of two blocks and returns a boolean matrix of candidate pairs.
PairFilter = Callable[[pa.StructArray, pa.StructArray], np.ndarray]


def build_tiles(
    members: DataFrame,
    bucket_cols: Sequence[str],
    block_rows: int,
    node_attrs: DataFrame,
) -> DataFrame:
    """Return one row per tile: the bucket, its blocks ``low <= high``, and their ``members``.

    Members are hashed by their unique ``node`` into blocks of about ``block_rows``. ``settled``
    members need no comparison with each other, so they get separate blocks that are never paired
    together. Each member includes its own columns and those in ``node_attrs`` for its node.
    """

    def count_blocks(condition: str) -> Column:
        return ceil(count_if(expr(condition)) / block_rows).cast("int")

    block_counts = members.groupBy(*bucket_cols).agg(
        count_blocks("NOT settled").alias("open"),
        count_blocks("settled").alias("closed"),
    )
    block_expr = "if(settled, open + pmod(hash(node), closed), pmod(hash(node), open))"
    partner_expr = "explode(sequence(0, if(settled, open, open + closed) - 1))"
    fields = [
        *node_attrs.columns,
        *members.drop(*bucket_cols, "node", "settled").columns,
    ]
    assignments = (
        lookup_join(members, block_counts.filter("open > 0"), bucket_cols)
        .join(node_attrs, "node")
        .selectExpr("*", f"{block_expr} AS block", f"{partner_expr} AS partner")
        .withColumns(
            {"low": least("block", "partner"), "high": greatest("block", "partner")}
        )
    )
    return _group_by_tile(
        assignments, [*bucket_cols, "low", "high"], ["block", *fields]
    ).filter("size(members) > 1")


def prefilter_tiles(
    tiles: DataFrame, pair_filter: PairFilter, details: DataFrame
) -> DataFrame:
    """Keep only tile members in a candidate pair, replacing their columns with ``details``."""
    tile_keys = tiles.drop("members")
    tile_cols = tile_keys.columns

    def find_candidates(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for row in (row for batch in batches for row in batch.to_struct_array()):
            members = row["members"].values
            blocks = to_numpy(members.field("block"))
            left, right = (
                np.flatnonzero(blocks == row[side].as_py()) for side in ("low", "high")
            )
            pair_mask = np.zeros((len(members), len(members)), bool)
            if len(left) and len(right):
                passed = pair_filter(members.take(left), members.take(right))
                pair_mask[np.ix_(left, right)] = passed & (left[:, None] < right)
            if len(
                paired := np.flatnonzero(pair_mask.any(axis=0) | pair_mask.any(axis=1))
            ):
                yield pa.record_batch(
                    {name: pa.repeat(row[name], len(paired)) for name in tile_cols}
                    | {
                        "place": np.arange(len(paired)),
                        "node": members.field("node").take(paired),
                        "partners": matrix_to_binary_array(
                            np.packbits(pair_mask[np.ix_(paired, paired)], 1)
                        ),
                    }
                )

    schema = f"{tile_keys.schema.toDDL()}, place long, node binary, partners binary"
    candidates = tiles.mapInArrow(find_candidates, schema).join(details, "node")
    return _group_by_tile(
        candidates, tile_cols, ["place", "partners", *details.columns]
    )


def candidate_pair_mask(members: pa.StructArray) -> np.ndarray:
    """Return the strictly upper-triangular pair mask for a tile from :func:`prefilter_tiles`."""
    return np.unpackbits(
        to_byte_matrix(members.field("partners")), 1, len(members)
    ).view(bool)


def _group_by_tile(df: DataFrame, tile_cols: list[str], fields: list[str]) -> DataFrame:
    """Collect members by tile. The partition count is fixed, as tiles are costly for their size."""
    grouped = df.repartition(
        get_shuffle_partitions(df.sparkSession), *tile_cols
    ).groupBy(*tile_cols)
    return grouped.agg(sort_array(collect_list(struct(*fields))).alias("members"))
