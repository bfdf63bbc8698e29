"""Merge-on-read tables for updates that span the key space and can't be limited to a few partitions.

A table consists of a base and an append-only log of changed rows in the `patches` subfolder. Reads
resolve each key from its latest patch, falling back to the base. `compact` merges the patches into
the base.
"""

from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tillhouse.operators.lookup import lookup, materialize_for_size_estimate
from tillhouse.sources import files
from tillhouse.sources.parquet import Schema
from tillhouse.sources.versioned import (
    PATCHES,
    DEFAULT_PARTITION,
    VersionedTable,
    read_latest_commit,
)

PATCH_KEYS_PROPERTY = "patched_by"


class PatchedTable:
    """A merge-on-read table at `location`, updated by its non-null `keys`. A key may have multiple rows."""

    def __init__(
        self, spark: SparkSession, location: str, schema: Schema, keys: Sequence[str]
    ):
        self.spark = spark
        self.location = location
        self.schema = dict(schema)
        self.keys = list(keys)
        self._base = VersionedTable(spark, location, schema)
        patch_schema = {**schema, "_patch": "int", "_is_row": "boolean"}
        self._patches = VersionedTable(
            spark, files.join(location, PATCHES), patch_schema
        )

    @property
    def exists(self) -> bool:
        """Whether the base table has been loaded."""
        return self._base.exists

    @property
    def progress(self) -> int | None:
        """The last applied delivery number or batch ID."""
        return self._patches.progress

    def reflects(self, progress: int) -> bool:
        """Return whether the given delivery or batch has already been applied."""
        return self._patches.reflects(progress)

    def load(self, df: DataFrame) -> None:
        """Overwrite the base table with `df`."""
        self._base.commit(
            df,
            [DEFAULT_PARTITION],
            self._patches.version,
            {PATCH_KEYS_PROPERTY: ",".join(self.keys)},
        )

    def replace(
        self, df: DataFrame, progress: int, stale: DataFrame | None = None
    ) -> None:
        """Upsert `df`, replacing all rows with matching keys, and delete keys that appear only in `stale`."""
        patch_df = df.withColumn("_is_row", F.lit(True))
        if stale is not None:
            patch_df = patch_df.unionByName(
                stale.select(*self.keys), allowMissingColumns=True
            )
        self._patches.commit(
            patch_df.withColumn("_patch", F.lit(self._patches.version + 1)),
            progress=progress,
        )

    def read(self, matching: DataFrame | None = None) -> DataFrame:
        """Read a snapshot, optionally filtered to the keys in `matching`. Later writes don't affect it."""
        base_df, patches_df = self._base.read(), self._patches.read()
        if matching is not None:
            keys_df = materialize_for_size_estimate(
                matching.select(*self.keys).distinct()
            )
            base_df, patches_df = (
                lookup(df, keys_df, self.keys, "left_semi")
                for df in (base_df, patches_df)
            )
        if not self._patches.partitions:
            return base_df.select(*self.schema)
        latest_df = materialize_for_size_estimate(
            patches_df.groupBy(*self.keys).agg(F.max("_patch").alias("_patch"))
        )
        upserts_df = lookup(
            patches_df.filter("_is_row"), latest_df, [*self.keys, "_patch"], "left_semi"
        )
        return (
            lookup(base_df, latest_df, self.keys, "left_anti")
            .select(*self.schema)
            .union(upserts_df.select(*self.schema))
        )

    def compact(self) -> None:
        """Merge the patches into the base. Safe to interrupt, since reads reapply any uncleared patches."""
        if self._patches.partitions:
            if not self._base.reflects(self._patches.version):
                self.load(self.read().hint("rebalance"))
            self._patches.clear()

    def superseded_folders(self) -> list[str]:
        """List the folders that the table no longer references."""
        return self._base.superseded_folders() + self._patches.superseded_folders()


StoredTable = VersionedTable | PatchedTable


def open_table(spark: SparkSession, location: str) -> StoredTable | None:
    """Open the versioned or patched table at `location`, or return None if there isn't one."""
    commit = read_latest_commit(spark, location)
    if commit and PATCH_KEYS_PROPERTY in commit.notes:
        return PatchedTable(
            spark, location, commit.schema, commit.notes[PATCH_KEYS_PROPERTY].split(",")
        )
    return commit and VersionedTable(spark, location, commit.schema)


def open_tables(spark: SparkSession, folder: str) -> dict[str, StoredTable]:
    """Open the versioned and patched tables directly under `folder`, keyed by name."""
    tables = {
        name: open_table(spark, files.join(folder, name))
        for name in files.list_names(spark, folder)
    }
    return {name: table for name, table in tables.items() if table}
