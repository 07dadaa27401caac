"""Predict a product's category from its name tokens and attribute names.

Each feature (the ``clue`` column) votes for the categories it occurs with in training, and votes
are combined as independent evidence (a noisy-OR). The model is a table of counts, so it stays
distributed at any vocabulary size and supports leave-one-out prediction for training products.
A prediction that disagrees with the assigned category is therefore worth reviewing.
"""

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_distinct,
    array_min,
    avg,
    coalesce,
    col,
    collect_set,
    concat,
    concat_ws,
    count,
    exp,
    explode,
    isnotnull,
    lit,
    log1p,
    lower,
    struct,
    when,
    zeroifnull,
)

from gearlake.columns import PRODUCT_KEY
from gearlake.functions.nulls import not_null
from gearlake.functions.text import words
from gearlake.models.evaluation import held_out, report
from gearlake.operators.joins import broadcast_if_small, lookup_join
from gearlake.operators.partitioning import rebalance_scan
from gearlake.session import materialize
from gearlake.sources.lake import Lake
from gearlake.sources.tables import read_table

# A feature votes for a category only if at least this share of its products is in that category.
MIN_SHARE = 0.2

# Names start with the part type, so prefixes of these word counts are used as extra features.
PREFIX_WORD_COUNTS = (1, 2, 3)


def _build_product_features(attributes: DataFrame) -> DataFrame:
    prefixes = [
        concat_ws(" ", lit("opens:"), F.slice("words", 1, n))
        for n in PREFIX_WORD_COUNTS
    ]
    features = array_distinct(concat(array(*prefixes), "words", "labels"))
    return (
        attributes.groupBy(*PRODUCT_KEY)
        .agg(
            F.min("row_id").alias("first_row"),
            collect_set(concat(lit("has: "), lower("nome_atributo"))).alias("labels"),
        )
        .withColumn("words", coalesce(words("nome_sku"), array()))
        .select(
            *PRODUCT_KEY,
            "first_row",
            held_out().alias("held_out"),
            features.alias("clues")
        )
    )


def _train(features: DataFrame, min_share: float) -> DataFrame:
    """Count each feature's training products overall (``total``) and per category (``count``)."""
    counts = features.filter(not_null("label")).groupBy("clue", "label").count()
    totals = counts.groupBy("clue").agg(F.sum("count").alias("total"))
    votes = lookup_join(counts, totals, ["clue"]).withColumnRenamed(
        "label", "predicted"
    )
    return votes.filter(col("count") / col("total") >= min_share)


def _most_common_category(products: DataFrame) -> Column:
    """Return the most frequent training category, excluding the product's own label."""
    category_counts = (
        products.filter(not_null("label"))
        .groupBy("label")
        .agg((-count("*")).alias("rarity"))
    )
    top_categories = category_counts.orderBy("rarity", "label").take(2)
    if not top_categories:
        return lit(None).cast("string")
    leave_one_out = [
        struct(
            (col("label").eqNullSafe(label).cast("int") + negated_count).alias(
                "rarity"
            ),
            lit(label).alias("label"),
        )
        for label, negated_count in top_categories
    ]
    return array_min(array(*leave_one_out))["label"]


def predict_categories(
    attributes: DataFrame, min_share: float = MIN_SHARE
) -> DataFrame:
    """Return every product with its ``predicted`` category and ``confidence``.

    A product with no votes falls back to the most common category, with a confidence of 0.
    """
    label = when(~col("held_out"), col("categoria"))
    products = materialize(
        _build_product_features(attributes).withColumn("label", label)
    )
    features = rebalance_scan(products).select(
        "first_row", "label", explode("clues").alias("clue")
    )

    own_vote = col("predicted").eqNullSafe(col("label")).cast("int")
    other_count = col("total") - isnotnull("label").cast("int")
    share = (col("count") - own_vote) / (other_count + 1)
    top_predictions = (
        features.join(broadcast_if_small(_train(features, min_share)), "clue")
        .filter(share >= min_share)
        .groupBy("first_row", "predicted")
        .agg(F.round(F.sum(-log1p(-share)), 9).alias("votes"))
        .groupBy("first_row")
        .agg(
            F.max(struct("votes", "predicted")).alias("best"),
            F.sum("votes").alias("all_votes"),
        )
    )
    # Confidence is the top category's vote share times its noisy-OR probability.
    votes = col("best.votes")
    confidence = zeroifnull(votes / col("all_votes") * (1 - exp(-votes)))
    return (
        products.join(top_predictions, "first_row", "left")
        .withColumn(
            "predicted", coalesce("best.predicted", _most_common_category(products))
        )
        .withColumn("confidence", when(isnotnull("predicted"), confidence))
        .select(*PRODUCT_KEY, "held_out", "predicted", "confidence")
    )


def compute_category_accuracy(predictions: DataFrame) -> DataFrame:
    """Compute accuracy on the held-out products that have a category."""
    is_correct = col("predicted").eqNullSafe(col("categoria")).cast("int")
    holdout = predictions.filter("held_out AND categoria IS NOT NULL")
    return holdout.select(
        count("*").alias("products"), avg(is_correct).alias("accuracy")
    )


def category_prediction(
    spark: SparkSession, data_dir: str, lake: Lake | None = None
) -> DataFrame:
    """Predict every product's category, to impute missing values and detect likely mislabels."""
    predictions = materialize(
        predict_categories(read_table(spark, data_dir, "product_attributes"))
    )
    report(
        lake or Lake.scratch(spark),
        "category_prediction",
        compute_category_accuracy(predictions),
    )
    return predictions
