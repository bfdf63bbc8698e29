"""Predict which customers will make a repeat purchase."""

from pyspark.ml.classification import LogisticRegression
from pyspark.ml.functions import array_to_vector, vector_to_array
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tillhouse.operators.series import DAY
from tillhouse.plans.models.holdout import cutoff_day, with_age
from tillhouse.plans.star import read_dated_lines
from tillhouse.sources.raw import RawLayer
from tillhouse.sources.scratch import materialize

HORIZON_DAYS = 90

# Number of earlier horizons used for training; together they cover a year of seasonality.
TRAINING_HORIZONS = 4


def predict_repeat_purchases(
    lines: DataFrame, held_back_days: int = HORIZON_DAYS
) -> DataFrame:
    """Return each customer's `probability` of purchasing within 90 days of a cutoff, and the outcome (`came_back`).

    The cutoff is `held_back_days` before the end of the dated sales lines. A logistic regression is trained on
    historical customer snapshots, with both features and labels limited to data up to the cutoff.
    """
    visits = materialize(
        lines.select("ss_customer_sk", DAY, "ss_ticket_number").distinct()
    )
    visits = with_age(visits, cutoff_day(visits, held_back_days))
    is_history = F.col("age") >= 0
    outcomes = visits.groupBy("ss_customer_sk").agg(
        F.count_distinct(F.when(is_history, F.col("ss_ticket_number"))).alias(
            "ticket_count"
        ),
        F.min(F.when(is_history, F.col("age"))).alias("recency_days"),
        F.max(F.col("age").between(-HORIZON_DAYS, -1)).alias("came_back"),
    )

    snapshots = materialize(
        _build_feature_snapshots(visits.filter(is_history))
    ).withColumn("features", array_to_vector("features"))
    training_data = snapshots.filter(F.col("days_ago") > 0)
    scoring_data = snapshots.filter(F.col("days_ago") == 0)
    if training_data.isEmpty():
        scored = scoring_data.withColumn("probability", F.lit(0.5))
    else:
        model = LogisticRegression(family="binomial", regParam=1e-3, tol=1e-4).fit(
            training_data
        )
        scored = model.transform(scoring_data).withColumn(
            "probability", vector_to_array("probability")[1]
        )
    return outcomes.join(
        scored.select("ss_customer_sk", "probability"), "ss_customer_sk"
    )


def _build_feature_snapshots(history: DataFrame) -> DataFrame:
    """Build point-in-time `features` per customer and `days_ago`, with a `label` for a purchase in the next horizon."""
    days_ago = F.explode(
        F.lit([HORIZON_DAYS * step for step in range(TRAINING_HORIZONS + 1)])
    )
    age = F.col("age") - F.col("days_ago")
    visit_stats = (
        history.select("ss_customer_sk", "age")
        .distinct()
        .withColumn("days_ago", days_ago)
        .groupBy("ss_customer_sk", "days_ago")
        .agg(
            F.count_if(age >= 0).alias("visits"),
            F.count_if(age.between(0, 89)).alias("quarter_visits"),
            F.count_if(age.between(0, 364)).alias("year_visits"),
            F.min(F.when(age >= 0, age)).alias("recency"),
            # Pad tenure by a month to avoid overestimating the visit frequency of new customers.
            (F.max(age) + 30).alias("tenure"),
            F.max(age.between(-HORIZON_DAYS, -1)).cast("double").alias("label"),
        )
        .filter(F.col("visits") > 0)
    )
    missed_visits = F.col("recency") * F.col("visits") / F.col("tenure")
    features = F.array(
        *map(
            F.log1p,
            [
                "visits",
                "quarter_visits",
                "year_visits",
                "recency",
                "tenure",
                missed_visits,
            ],
        )
    )
    return visit_stats.select(
        "ss_customer_sk", "days_ago", features.alias("features"), "label"
    )


def customer_return_prediction(spark: SparkSession, location: str) -> DataFrame:
    """Predict repeat purchases in the last 90 days using a model trained on earlier data."""
    return predict_repeat_purchases(
        read_dated_lines(RawLayer(spark, location), "ss_customer_sk")
    )
