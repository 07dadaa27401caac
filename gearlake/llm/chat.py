"""Convert reply trees to formatted conversations with loss masks, using native Spark functions.

A *message* has ``conv_id``, ``message_id``, ``parent_id``, ``role``, ``text`` and ``score``.
"""

from functools import partial, reduce

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_compact,
    asc_nulls_last,
    col,
    collect_list,
    concat,
    concat_ws,
    desc,
    isnotnull,
    length,
    lit,
    nanvl,
    sort_array,
    struct,
    when,
)

from gearlake.llm.chat_template import ChatTemplate
from gearlake.llm.rows import text_or_empty
from gearlake.operators.ranking import top_k
from gearlake.session import materialize, materialize_summing, run_concurrently

_NODE_KEY = ["tree", "node"]


def thread_by_turn(turns_df: DataFrame) -> DataFrame:
    """Convert ``(conv_id, turn, role, text)`` rows to messages, each a reply to the previous one.

    Null turns sort last, and ties are broken by role and text. Duplicate rows are separate turns.
    """
    sort_keys = asc_nulls_last("turn"), text_or_empty("role"), text_or_empty()
    row_number = F.row_number().over(Window.partitionBy("conv_id").orderBy(*sort_keys))
    numbered_df = turns_df.select(
        "conv_id", row_number.alias("message_id"), "role", "text"
    )
    return numbered_df.selectExpr(
        "*", "nullif(message_id - 1, 0) parent_id", "double(NULL) score"
    )


def format_reply_trees(
    messages_df: DataFrame,
    branches: int | None = 1,
    template: ChatTemplate = ChatTemplate(),
) -> DataFrame:
    """Format each conversation's top root-to-leaf paths, or all of them if ``branches`` is None.

    Paths are ranked by mean message score, ignoring null and NaN scores. A path with no scores
    ranks last. Ties go to the longer path, then to the smaller leaf id.

    Returns ``(conv_id, rank, leaf_id, score, formatted, loss_spans)``. The spans are ``[start,
    end)`` in code points, and cover the message text of the template's trained roles.

    A null role or text is treated as empty, and a null ``conv_id`` is a valid id. A message whose
    parent is missing is a root. Messages without an id, or descending from a cycle, are dropped.
    Messages are deduplicated by id, keeping the highest score. Other columns are ignored. Trees
    can have any size and depth, since only the selected paths are exploded into messages, but
    each formatted path must fit in a single row.
    """
    content = struct(
        nanvl(col("score").cast("double"), lit(None)).alias("score"),
        col("parent_id").alias("parent"),
        text_or_empty("role").alias("role"),
        text_or_empty().alias("text"),
    )
    nodes_df = materialize(
        messages_df.filter(isnotnull("message_id"))
        .groupBy(struct("conv_id").alias("tree"), col("message_id").alias("node"))
        .agg(F.max(content).alias("content"))
        .select("tree", "node", "content.*")
    )
    levels = _build_ancestor_levels(nodes_df)
    paths_df = (
        _union_complete_paths(levels)
        .join(
            nodes_df.selectExpr("tree", "parent AS node").distinct(),
            _NODE_KEY,
            "left_anti",
        )
        .selectExpr(
            "tree", "node AS leaf", "try_divide(total, scored) AS score", "turns"
        )
    )
    # Round scores so that floating-point summation order cannot decide a tie.
    sort_keys = [F.round("score", 9).desc_nulls_last(), desc("turns"), "leaf"]
    top_paths_df = top_k(
        paths_df, ["tree"], sort_keys, 2**31 - 1 if branches is None else branches
    )
    return _format_turns(
        _explode_paths(top_paths_df, levels).join(nodes_df.drop("score"), _NODE_KEY),
        template,
    )


def _build_ancestor_levels(nodes_df: DataFrame) -> list[DataFrame]:
    """Build ancestor tables by pointer jumping.

    Level ``n`` holds the upward path segment of up to ``2**n`` messages from each unresolved node.
    Each segment is a single row with its length (``turns``), score count (``scored``), score sum
    (``total``) and next ancestor (``above``), which is null once the segment reaches a root. Each
    pass self-joins the segments, so the number of passes is logarithmic in the maximum depth.
    """
    parents_df = nodes_df.selectExpr("tree", "node AS parent", "node AS above")
    segments_df = nodes_df.join(parents_df, ["tree", "parent"], "left").selectExpr(
        *_NODE_KEY,
        "above",
        "1L AS turns",
        "nvl2(score, 1L, 0L) AS scored",
        "nvl(score, 0D) AS total",
    )
    (base_level_df, unresolved_count), (max_tree_size,) = run_concurrently(
        nodes_df.sparkSession,
        partial(materialize_summing, segments_df, isnotnull("above")),
        nodes_df.groupBy("tree").count().agg(F.max("count")).first,
    )
    sum_exprs = [
        f"{name} + upper.{name} AS {name}" for name in ("turns", "scored", "total")
    ]
    levels = [base_level_df]
    # Stop at the size of the largest tree: any path still unresolved by then contains a cycle.
    while unresolved_count and 2 ** (len(levels) - 1) < max_tree_size:
        lower_df = levels[-1].filter("above IS NOT NULL")
        upper_df = (
            _union_complete_paths(levels)
            .union(lower_df)
            .selectExpr("tree", "node above", "struct(*) upper")
        )
        doubled_df = lower_df.join(upper_df, ["tree", "above"]).selectExpr(
            *_NODE_KEY, "upper.above", *sum_exprs
        )
        level_df, unresolved_count = materialize_summing(doubled_df, isnotnull("above"))
        levels.append(level_df)
    return levels


def _union_complete_paths(levels: list[DataFrame]) -> DataFrame:
    return reduce(DataFrame.union, levels).filter("above IS NULL")


def _explode_paths(paths_df: DataFrame, levels: list[DataFrame]) -> DataFrame:
    """Explode each path into one row per ``node``, with its ``height`` above the leaf.

    The longest jumps are applied first, so a path stays one row until its length exceeds the jump.
    """
    path_cols = ["tree", "leaf", "rank", "score"]
    exploded_df = paths_df.selectExpr(*path_cols, "leaf AS node", "0L AS height")
    for level in reversed(range(len(levels) - 1)):
        exploded_df = (
            exploded_df.join(
                levels[level].select(*_NODE_KEY, "above").dropna(subset="above"),
                _NODE_KEY,
                "left",
            )
            .selectExpr(
                *path_cols, "height", "posexplode(array(node, above)) AS (jumped, node)"
            )
            .filter("node IS NOT NULL")
            .selectExpr(*path_cols, "node", f"height + jumped * {2**level}L AS height")
        )
    return exploded_df


def _format_turns(turns_df: DataFrame, template: ChatTemplate) -> DataFrame:
    header = template.head(col("role"))
    body = template.escape(col("text"))
    root_to_leaf_window = Window.partitionBy("tree", "leaf").orderBy(desc("height"))
    turn_end_offset = len(template.begin) + F.sum(length("turn")).over(
        root_to_leaf_window
    )
    span_end = (turn_end_offset - len(template.turn_end)).alias("end")
    loss_span = when(
        col("role").isin(*template.trained_roles),
        struct((span_end - length("body")).alias("start"), span_end),
    )
    return (
        turns_df.withColumn("body", body)
        .withColumn("turn", concat(header, "body", lit(template.turn_end)))
        .withColumn("span", loss_span)
        .groupBy("tree", "leaf", "rank", "score")
        .agg(
            sort_array(collect_list(struct("height", "turn", "span")), False).alias(
                "path"
            )
        )
        .select(
            "tree.conv_id",
            "rank",
            col("leaf").alias("leaf_id"),
            "score",
            concat_ws("", lit(template.begin), "path.turn").alias("formatted"),
            array_compact("path.span").alias("loss_spans"),
        )
    )
