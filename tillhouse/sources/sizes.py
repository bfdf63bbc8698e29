"""Estimate DataFrame sizes from query plan statistics without executing the query."""

from pyspark.sql import DataFrame


def estimate_size_in_bytes(df: DataFrame) -> int:
    """Return the optimizer's size estimate for the DataFrame."""
    return int(str(df._jdf.queryExecution().optimizedPlan().stats().sizeInBytes()))


def fits_broadcast_threshold(df: DataFrame) -> bool:
    """Whether the table's estimated size is within `spark.sql.autoBroadcastJoinThreshold`."""
    return (
        estimate_size_in_bytes(df)
        <= df.sparkSession._jconf.autoBroadcastJoinThreshold()
    )


def is_plain_scan(df: DataFrame) -> bool:
    """Return whether the plan is a file scan with only projections, so its size estimate is reliable."""
    plan = df._jdf.queryExecution().optimizedPlan()
    while plan.nodeName() == "Project":
        plan = plan.child()
    return plan.nodeName() == "LogicalRelation"
