"""Estimates of total sales, extrapolated from the ticket sample."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tillhouse.functions.defaults import key_or_unknown
from tillhouse.functions.measures import MONEY_TOTAL, sum_money, sum_or_zero
from tillhouse.plans.sampling.extract import SAMPLERS, TICKETS_PER_SAMPLED_TICKET
from tillhouse.sources.raw import RawLayer


def estimated_store_totals(sampled_lines: DataFrame, sampling_weight: int) -> DataFrame:
    """Compute Horvitz-Thompson estimates per store from a sample of one in `sampling_weight` tickets.

    Whole tickets are sampled, so the standard error is computed from ticket totals rather than lines.
    """
    tickets = sampled_lines.groupBy(
        key_or_unknown("ss_store_sk").alias("ss_store_sk"), "ss_ticket_number"
    ).agg(
        sum_or_zero("ss_quantity").alias("quantity"),
        sum_money("ss_net_paid").alias("net_paid"),
    )
    return tickets.groupBy("ss_store_sk").agg(
        F.count("*").alias("sampled_tickets"),
        (F.sum("quantity") * sampling_weight).alias("est_quantity"),
        (F.sum("net_paid") * sampling_weight).cast(MONEY_TOTAL).alias("est_net_paid"),
        F.sqrt(
            sampling_weight * (sampling_weight - 1) * F.sum(F.pow("net_paid", 2))
        ).alias("net_paid_stderr"),
    )


def sample_estimated_totals(spark: SparkSession, location: str) -> DataFrame:
    """Estimate each store's quantity and net paid from the ticket sample, with a standard error for net paid."""
    lines = SAMPLERS["store_sales"](RawLayer(spark, location).sales)
    return estimated_store_totals(lines, TICKETS_PER_SAMPLED_TICKET)
