"""Product category prediction from descriptions, brands and prices.

The model is a naive Bayes classifier. Feature counts stay in a DataFrame, so neither the vocabulary nor
the set of categories has to fit on one machine.
"""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tillhouse.functions.defaults import UNKNOWN
from tillhouse.functions.hashing import stable_hash
from tillhouse.functions.text import folded
from tillhouse.operators.lookup import lookup
from tillhouse.session import map_concurrently
from tillhouse.sources.raw import RawLayer
from tillhouse.sources.scratch import materialize

PRODUCT, CATEGORY = "i_item_id", "known_category"

# Hold out one in this many labelled products as a test set for measuring accuracy.
TEST_ONE_IN = 5

SMOOTHING = 0.5


def _labelled_products(items: DataFrame) -> DataFrame:
    is_test = stable_hash(PRODUCT) % TEST_ONE_IN == 0
    split = (
        F.when(F.isnull(CATEGORY), "unlabelled")
        .when(is_test, "test")
        .otherwise("train")
    )
    category = F.nullif(folded("i_category"), F.lit(UNKNOWN.lower()))
    return (
        items.groupBy(PRODUCT)
        .agg(F.min(category).alias(CATEGORY))
        .withColumn("split", split)
    )


def _extract_features(items: DataFrame) -> DataFrame:
    """Return the distinct description tokens, brands and price bands across each product's versions."""
    tokens = F.regexp_extract_all(
        F.lower(F.coalesce("i_item_desc", F.lit(""))), F.lit(r"[\p{L}\p{N}]+"), 0
    )
    brand = F.concat(F.lit("brand:"), folded("i_brand"))
    price_band = F.concat(
        F.lit("price:"), F.floor(F.log2("i_current_price")).cast("string")
    )
    feature = F.explode(F.concat(tokens, F.array(brand, price_band))).alias("clue")
    return items.select(PRODUCT, feature).dropna().distinct()


def predict_categories(items: DataFrame) -> DataFrame:
    """Return each product's normalized `known_category`, its `split` and its `predicted_category`.

    Products with no features seen in training fall back to the most common category.
    """
    products, features = map_concurrently(
        items.sparkSession,
        materialize,
        [_labelled_products(items), _extract_features(items)],
    )
    train = products.filter(F.col("split") == "train").select(PRODUCT, CATEGORY)
    feature_counts = materialize(
        lookup(features, train, PRODUCT, "inner").groupBy("clue", CATEGORY).count()
    )
    category_counts = train.groupBy(CATEGORY).agg(F.count("*").alias("products"))

    # Score every feature as unseen in the category, then add a log-likelihood correction for those that
    # were seen. This keeps the counts sparse: only observed (feature, category) pairs need a row.
    vocabulary_size = feature_counts.agg(F.count_distinct("clue")).scalar()
    unseen_penalty = F.log(F.col("clues") / SMOOTHING + vocabulary_size)
    category_params = (
        feature_counts.groupBy(CATEGORY)
        .agg(F.sum("count").alias("clues"))
        .join(category_counts, CATEGORY)
        .select(
            CATEGORY, F.log("products").alias("prior"), unseen_penalty.alias("cost")
        )
    )
    in_vocabulary_counts = (
        lookup(features, feature_counts.select("clue").distinct(), "clue", "left_semi")
        .groupBy(PRODUCT)
        .count()
    )
    evidence = (
        lookup(features, feature_counts, "clue", "inner")
        .groupBy(PRODUCT, CATEGORY)
        .agg(F.sum(F.log1p(F.col("count") / SMOOTHING)).alias("evidence"))
    )
    score = F.round(
        F.col("prior") + F.col("evidence") - F.col("count") * F.col("cost"), 9
    )
    predictions = (
        lookup(evidence, category_params, CATEGORY)
        .join(in_vocabulary_counts, PRODUCT)
        .groupBy(PRODUCT)
        .agg(F.max_by(CATEGORY, F.struct(score, CATEGORY)).alias("best"))
    )
    most_common_category = category_counts.agg(
        F.max_by(CATEGORY, F.struct("products", CATEGORY))
    ).scalar()
    return products.join(predictions, PRODUCT, "left").select(
        *products.columns,
        F.coalesce("best", most_common_category).alias("predicted_category")
    )


def item_category_imputation(spark: SparkSession, location: str) -> DataFrame:
    """Predict a category for every product, as a suggested value where the warehouse would show UNKNOWN."""
    return predict_categories(RawLayer(spark, location).items)
