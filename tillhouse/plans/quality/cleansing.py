"""Cleanse the raw extract for a build: deduplicate rows, enforce unique keys, and repair and validate sales lines."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tillhouse.functions.measures import sum_or_zero
from tillhouse.functions.text import quoted
from tillhouse.operators.frames import union_all
from tillhouse.operators.lookup import lookup
from tillhouse.plans.quality.repair import repair_lines
from tillhouse.plans.quality.validation import failed_rules_expr
from tillhouse.plans.star import DIMENSIONS
from tillhouse.session import map_concurrently
from tillhouse.sources import files
from tillhouse.sources.parquet import write_table
from tillhouse.sources.raw import RawLayer
from tillhouse.sources.raw_schemas import EXTRACT_SCHEMAS
from tillhouse.sources.scratch import materialize, create_scratch_folder

KEYS = {dimension.table: dimension.key for dimension in DIMENSIONS}
METRIC_COLUMNS = (
    "rows_in",
    "copies_dropped",
    "rows_repaired",
    "rows_quarantined",
    "rows_out",
    "null_values",
)


def cleanse(raw: RawLayer, output_path: str) -> DataFrame:
    """Write the five cleansed tables to `output_path`, and rejected rows with `reasons` to its `quarantine` folder.

    Returns one row of cleansing metrics per table.
    """
    raw.require_elsewhere(output_path)
    return union_all(
        map_concurrently(
            raw.spark,
            lambda table: _cleanse_table(raw, table, output_path),
            EXTRACT_SCHEMAS,
        )
    )


def _null_count_sql(columns: list[str]) -> str:
    return " + ".join(f"int({quoted(name)} IS NULL)" for name in columns)


def _flag_invalid_members(
    members: DataFrame, key: str, columns: list[str]
) -> DataFrame:
    """Flag distinct dimension rows with null or duplicate keys in `reasons`.

    For each key, the row with the fewest nulls stays valid. Ties are broken by ascending values, nulls last.
    """
    tiebreak_sql = ", ".join(
        f"{quoted(name)} IS NULL, {quoted(name)}" for name in columns
    )
    sort_key = F.expr(f"struct({_null_count_sql(columns)}, {tiebreak_sql})")
    duplicate_keys = members.groupBy(key).count().filter(F.col("count") > 1)
    best_per_key = (
        lookup(members, duplicate_keys, key, "left_semi")
        .groupBy(key)
        .agg(F.min(sort_key).alias("_best"))
    )
    reasons = (
        F.when(F.isnull(key), "missing_key")
        .when(sort_key != F.col("_best"), "repeated_key")
        .otherwise("")
    )
    return lookup(members, best_per_key, key).withColumns(
        {"reasons": reasons, "repaired_count": F.lit(0)}
    )


def _cleanse_table(raw: RawLayer, table: str, output_path: str) -> DataFrame:
    raw.require_columns(table)
    source_df = raw.read_as_stored(table)
    columns = list(map(quoted, source_df.columns))
    deduplicated = materialize(
        source_df.groupBy(*columns).agg(F.count("*").alias("_copies"))
    )
    if table in KEYS:
        validated = _flag_invalid_members(deduplicated, KEYS[table], source_df.columns)
    else:
        validated = materialize(
            repair_lines(deduplicated).withColumn("reasons", failed_rules_expr())
        )

    clean_path = files.join(output_path, table)
    quarantine_path = files.join(output_path, "quarantine", table)
    write_table(validated.filter("reasons = ''").select(*columns), clean_path)
    write_table(
        validated.filter("reasons <> ''").select(*columns, "reasons"), quarantine_path
    )

    read_parquet = raw.spark.read.parquet
    metric_dfs = (
        validated.selectExpr(
            "_copies", "_copies - 1", "int(repaired_count > 0)", "0", "0", "0"
        ),
        read_parquet(quarantine_path).selectExpr("0", "0", "0", "1", "0", "0"),
        read_parquet(clean_path).selectExpr(
            "0", "0", "0", "0", "1", _null_count_sql(source_df.columns)
        ),
    )
    totals = [sum_or_zero(name).alias(name) for name in METRIC_COLUMNS]
    return union_all(df.toDF(*METRIC_COLUMNS) for df in metric_dfs).agg(
        F.lit(table).alias("table_name"), *totals
    )


def raw_cleanse(spark: SparkSession, location: str) -> DataFrame:
    """Cleanse the five raw tables into a scratch folder, and count the dropped, repaired and quarantined rows."""
    return cleanse(RawLayer(spark, location), create_scratch_folder(spark, "cleansed"))
