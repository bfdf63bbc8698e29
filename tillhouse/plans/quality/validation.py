"""Validation rules for raw sale lines, with a quarantine for lines that fail."""

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from tillhouse.functions.measures import MONEY
from tillhouse.session import map_concurrently
from tillhouse.sources import files
from tillhouse.sources.parquet import read_table, write_table
from tillhouse.sources.raw import RawLayer
from tillhouse.sources.raw_schemas import STORE_SALES
from tillhouse.sources.scratch import create_scratch_folder

REQUIRED_KEYS = ("ss_sold_date_sk", "ss_item_sk", "ss_store_sk")
REQUIRED_AMOUNTS = (
    "ss_quantity",
    *(name for name, data_type in STORE_SALES.items() if data_type == MONEY),
)

# Failure condition for each rule. A comparison with null evaluates to null, so it doesn't fail the rule.
RULES = {
    "missing_key": " OR ".join(f"{name} IS NULL" for name in REQUIRED_KEYS),
    "missing_amount": " OR ".join(f"{name} IS NULL" for name in REQUIRED_AMOUNTS),
    "bad_extension": "ss_ext_sales_price <> ss_quantity * ss_sales_price",
    "bad_net_paid": "ss_net_paid <> ss_ext_sales_price - ss_coupon_amt",
    "bad_tax": "ss_net_paid_inc_tax <> ss_net_paid + ss_ext_tax",
    "bad_profit": "ss_net_profit <> ss_net_paid - ss_ext_wholesale_cost",
}

QUARANTINE_SCHEMA = {**STORE_SALES, "reasons": "string"}


def failed_rules_expr() -> Column:
    """Return a column of comma-separated failed rule names, or an empty string for a valid line."""
    return F.concat_ws(
        ",", *(F.when(F.expr(condition), name) for name, condition in RULES.items())
    )


def validate_lines(lines: DataFrame, output_path: str) -> DataFrame:
    """Write valid lines unchanged to `accepted` and invalid lines, with `reasons`, to `quarantine`.

    Both tables are written under `output_path`. Returns the stored quarantine table.
    """
    validated = lines.withColumn("reasons", failed_rules_expr())
    outputs = {
        "accepted": validated.filter(F.col("reasons") == "").drop("reasons"),
        "quarantine": validated.filter(F.col("reasons") != ""),
    }
    map_concurrently(
        lines.sparkSession,
        lambda name: write_table(outputs[name], files.join(output_path, name)),
        outputs,
    )
    return read_table(
        lines.sparkSession, files.join(output_path, "quarantine"), QUARANTINE_SCHEMA
    )


def sale_line_validation(spark: SparkSession, location: str) -> DataFrame:
    """Validate the raw sale lines, write the results to a scratch folder and return the quarantined lines."""
    return validate_lines(
        RawLayer(spark, location).sales, create_scratch_folder(spark, "validation")
    )
