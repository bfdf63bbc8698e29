"""Persist intermediate results to shared storage so that they survive executor loss."""

import tempfile

from pyspark.sql import DataFrame, SparkSession

from tillhouse.sources import files


def _get_checkpoint_dir(spark: SparkSession) -> str:
    sc = spark.sparkContext
    checkpoint_dir = (
        spark.conf.get("spark.checkpoint.dir", None) or sc.getCheckpointDir()
    )
    if checkpoint_dir:
        return checkpoint_dir
    if not sc.master.startswith("local"):
        raise RuntimeError(
            "Set spark.checkpoint.dir to a folder that all executors can reach"
        )
    sc.setCheckpointDir(
        files.create_temporary_folder(spark, tempfile.gettempdir(), "tillhouse")
    )
    return sc.getCheckpointDir()


def create_scratch_folder(spark: SparkSession, purpose: str) -> str:
    """A new, empty folder below `spark.checkpoint.dir` that lasts as long as the application."""
    return files.create_temporary_folder(
        spark, _get_checkpoint_dir(spark), f"tillhouse-{purpose}"
    )


def materialize(table: DataFrame) -> DataFrame:
    """Write a DataFrame to a scratch folder and read it back, so it is computed only once.

    This truncates the lineage and gives downstream joins accurate size statistics.
    """
    spark = table.sparkSession
    folder = create_scratch_folder(spark, "step")
    table.write.mode("append").parquet(folder)
    return spark.read.schema(table.schema).parquet(folder)
