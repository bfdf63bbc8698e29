"""Recommend items that a customer has not purchased yet.

An item's score for a customer is its support (share of all baskets), boosted by association rules from
the customer's purchases and weighted by the recency of its demand. Only the rules personalize scores,
so candidates can be limited to the consequents of a customer's matching rules and the most popular
items they have not purchased. No other item needs to be scored.
"""

from collections.abc import Iterable
from dataclasses import dataclass
from functools import partial

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tillhouse.operators.baskets import (
    basket_count,
    materialize_basket_items,
    frequent_pairs,
)
from tillhouse.operators.frames import explode_range
from tillhouse.operators.lookup import lookup
from tillhouse.operators.ranking import running_totals, top_k_per_group
from tillhouse.operators.scoring import recommend_top_items
from tillhouse.operators.series import DAY
from tillhouse.plans.models.holdout import cutoff_day, with_age
from tillhouse.plans.star import read_dated_lines
from tillhouse.session import run_actions_concurrently
from tillhouse.sources.raw import RawLayer
from tillhouse.sources.scratch import materialize

CUSTOMER, ITEM = "ss_customer_sk", "ss_item_sk"


@dataclass(frozen=True)
class RecommenderSettings:
    """Hyperparameters for recommendation scoring.

    A sale's recency weight halves every `half_life` days, so scores of discontinued items decay. A rule requires
    two items to co-occur in at least `min_baskets` baskets. Its confidence is smoothed by adding `damping_baskets`
    to the antecedent's basket count. The defaults were tuned with `backtest_settings`, which excludes the holdout.
    """

    half_life: int = 90
    min_baskets: int = 2
    damping_baskets: int = 10


def backtest_settings(
    lines: DataFrame,
    candidates: Iterable[RecommenderSettings],
    held_back_days: int = 90,
) -> dict[RecommenderSettings, int]:
    """Count recommendation hits for each candidate, validating on the last days of the training history."""
    history = materialize(lines.filter(F.col(DAY) <= cutoff_day(lines, held_back_days)))
    recommend = partial(recommend_items, history, held_back_days=held_back_days)
    return {
        settings: recommend(settings=settings).filter("bought_later").count()
        for settings in candidates
    }


def recommend_items(
    lines: DataFrame,
    count: int = 10,
    held_back_days: int = 90,
    settings: RecommenderSettings = RecommenderSettings(),
) -> DataFrame:
    """Return each customer's top `count` unpurchased items, flagging those purchased in the holdout period."""
    lines = with_age(lines, cutoff_day(lines, held_back_days))
    history = lines.filter(F.col("age") >= 0)
    purchases, basket_items = run_actions_concurrently(
        lines.sparkSession,
        lambda: materialize(
            history.groupBy(CUSTOMER, ITEM).agg(F.min("age").alias("age"))
        ),
        lambda: materialize_basket_items(history, "ss_ticket_number", ITEM),
    )
    total_baskets = basket_count(basket_items)
    customers, items, rules = run_actions_concurrently(
        lines.sparkSession,
        lambda: materialize(
            purchases.groupBy(CUSTOMER).agg(F.count("*").alias("items_bought"))
        ),
        lambda: _items_by_popularity(
            purchases, basket_items, total_baskets, settings.half_life
        ),
        lambda: _mine_association_rules(basket_items, total_baskets, settings),
    )
    base_score = F.col("share") * F.col("freshness")
    order = [F.desc("score"), ITEM]
    weighted_rules = lookup(rules, items, ITEM, "inner").select(
        "owned", ITEM, F.col("gain") * F.col("freshness"), base_score
    )

    # The top `items_bought + count` ranks always include a customer's `count` most popular unpurchased items.
    ranked = lookup(
        explode_range(customers, F.col("items_bought") + count, "rank"),
        items,
        "rank",
        "inner",
    )
    unpurchased = ranked.select(CUSTOMER, ITEM, base_score.alias("score")).join(
        purchases, [CUSTOMER, ITEM], "left_anti"
    )
    rules, popular_candidates = run_actions_concurrently(
        lines.sparkSession,
        lambda: materialize(weighted_rules.toDF("owned", "item", "weight", "base")),
        lambda: materialize(
            top_k_per_group(unpurchased, [CUSTOMER], order, count).drop("place")
        ),
    )

    # Rules only increase scores, so the lowest popular candidate's score is a lower bound for the top `count`.
    customer_items = purchases.groupBy(CUSTOMER).agg(F.sort_array(F.collect_list(ITEM)))
    buyers = customer_items.join(
        popular_candidates.groupBy(CUSTOMER).agg(F.min("score")), CUSTOMER
    ).toDF("buyer", "items", "floor")
    rule_candidates = recommend_top_items(buyers, rules, count)
    scored = (
        popular_candidates.union(rule_candidates)
        .groupBy(CUSTOMER, ITEM)
        .agg(F.max("score").alias("score"))
    )

    holdout_purchases = (
        lines.filter(F.col("age") < 0)
        .select(CUSTOMER, ITEM, F.lit(True).alias("bought_later"))
        .distinct()
    )
    return (
        top_k_per_group(scored, [CUSTOMER], order, count)
        .join(holdout_purchases, [CUSTOMER, ITEM], "left")
        .select(
            CUSTOMER,
            "place",
            ITEM,
            "score",
            F.col("bought_later").isNotNull().alias("bought_later"),
        )
    )


def _items_by_popularity(
    purchases: DataFrame, basket_items: DataFrame, total_baskets: int, half_life: int
) -> DataFrame:
    """Rank items by support (`share`) multiplied by mean recency weight (`freshness`)."""
    support = basket_items.groupBy(F.col("item").alias(ITEM)).agg(
        (F.count("*") / total_baskets).alias("share")
    )
    recency_weights = purchases.groupBy(ITEM).agg(
        F.avg(F.pow(0.5, F.col("age") / half_life)).alias("freshness")
    )
    order = [(F.col("share") * F.col("freshness")).desc(), ITEM]
    # Materialize before ranking, since a floating-point mean can differ in its last digit when a task is retried.
    return running_totals(
        materialize(support.join(recency_weights, ITEM)), order, {"rank": F.lit(1)}
    )[0]


def _mine_association_rules(
    basket_items: DataFrame, total_baskets: int, settings: RecommenderSettings
) -> DataFrame:
    """Return pairwise association rules whose smoothed confidence exceeds the consequent's support.

    `owned` is the antecedent, and `gain` is confidence minus support.
    """
    directed_pairs = F.expr(
        "stack(2, item_a, a_baskets, item_b, b_baskets, item_b, b_baskets, item_a, a_baskets)"
    )
    confidence = F.col("pair_baskets") / (
        F.col("owned_baskets") + settings.damping_baskets
    )
    support = F.col("item_baskets") / total_baskets
    return (
        frequent_pairs(basket_items, settings.min_baskets)
        .select(
            "pair_baskets",
            directed_pairs.alias("owned", "owned_baskets", ITEM, "item_baskets"),
        )
        .filter(confidence > support)
        .select("owned", ITEM, (confidence - support).alias("gain"))
    )


def item_recommendations(spark: SparkSession, location: str) -> DataFrame:
    """Recommend ten new items per customer, holding out the last 90 days for evaluation."""
    return recommend_items(read_dated_lines(RawLayer(spark, location), CUSTOMER, ITEM))
