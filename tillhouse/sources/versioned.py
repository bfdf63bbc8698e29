"""Versioned Parquet tables with atomic, partition-level updates.

Overwriting a partition with rows computed from that same partition loses data if the job fails
mid-write. Instead, Spark writes changed partitions to a new folder, and a small commit file then
lists the folders that make up the table:

    data/<version>-<token>/part=<partition>/*.parquet
    commits/<version>.json

A write becomes visible only once its commit file exists, and files are never deleted. Concurrent
writers are not supported.

To avoid rewriting many partitions for a few rows, an update can write tombstones for the old keys and
append the new rows. Reads filter out tombstoned rows, and `compact` rewrites the table without them.
"""

import json
import logging
import uuid
from collections.abc import Collection, Mapping, Sequence
from dataclasses import asdict, dataclass, field, replace

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from tillhouse.functions.text import quoted
from tillhouse.operators.lookup import split_by_bloom_filter
from tillhouse.sources import files
from tillhouse.sources.parquet import (
    Schema,
    schema_to_ddl,
    create_empty_dataframe,
    write_table,
)
from tillhouse.sources.sizes import fits_broadcast_threshold

logger = logging.getLogger(__name__)

PARTITION = "part"
DEFAULT_PARTITION = "all"

# Commit version of a row or tombstone. Omitted from rows written while the table had no tombstones.
VERSION = "_version"

# Allowed subfolders of a table: its data and commits, a streaming checkpoint and a patched table's patches.
PATCHES = "patches"
RESERVED_FOLDERS = frozenset({"data", "commits", "checkpoint", PATCHES})


@dataclass(frozen=True)
class Commit:
    """Snapshot metadata: a table's schema, partitioning, folders by partition and writer-defined properties.

    `hidden` maps each comma-separated list of key columns to its tombstone folder.
    """

    schema: dict[str, str]
    partitioning: str | None
    version: int = -1
    folders: dict[str, list[str]] = field(default_factory=dict)
    latest_folders: list[str] = field(default_factory=list)
    progress: int | None = None
    notes: dict[str, str] = field(default_factory=dict)
    hidden: dict[str, str] = field(default_factory=dict)


def read_latest_commit(spark: SparkSession, location: str) -> Commit | None:
    """Read the latest commit of the table at `location`, or return None if there isn't one."""
    commits_path = files.join(location, "commits")
    names = [
        name for name in files.list_names(spark, commits_path) if name.endswith(".json")
    ]
    return (
        Commit(
            **json.loads(files.read_text(spark, files.join(commits_path, names[-1])))
        )
        if names
        else None
    )


def _apply_tombstones(df: DataFrame, tombstones_df: DataFrame) -> DataFrame:
    """Filter out rows whose key has a tombstone from a later commit."""
    keys = tombstones_df.columns[:-1]
    prefixed_df = tombstones_df.toDF(
        *(f"_hidden_{name}" for name in tombstones_df.columns)
    )
    join_conditions = [F.col(key) == F.col(f"_hidden_{key}") for key in keys]
    join_conditions.append(F.coalesce(VERSION, F.lit(-1)) < F.col(f"_hidden_{VERSION}"))
    if fits_broadcast_threshold(tombstones_df):
        return df.join(F.broadcast(prefixed_df), join_conditions, "left_anti")
    candidates_df, unmatched_df = split_by_bloom_filter(df, tombstones_df, keys)
    return unmatched_df.union(
        candidates_df.join(prefixed_df, join_conditions, "left_anti")
    )


class VersionedTable:
    """A versioned table at `location`, opened at its latest commit.

    `partitioning` is a SQL expression for a row's partition value: a non-null date, number or simple word.
    It is fixed at table creation and ignored afterwards. A location containing unrelated files is rejected.
    """

    def __init__(
        self,
        spark: SparkSession,
        location: str,
        schema: Schema,
        partitioning: str | None = None,
    ):
        if not RESERVED_FOLDERS.issuperset(files.list_names(spark, location)):
            raise FileExistsError(
                f"{location} holds other files, such as a built table; use another location"
            )
        self.spark = spark
        self.location = location
        self.schema = dict(schema)
        self._head = read_latest_commit(spark, location) or Commit(
            self.schema, partitioning
        )
        if self._head.schema != self.schema:
            raise ValueError(
                f"{location} holds a table with other columns: {schema_to_ddl(self._head.schema)}"
            )

    @property
    def version(self) -> int:
        """The zero-based version of the latest commit, or -1 if there are no commits."""
        return self._head.version

    @property
    def exists(self) -> bool:
        """Whether the table has at least one commit."""
        return self.version >= 0

    @property
    def partitioning(self) -> str | None:
        """The partition expression that the table was created with."""
        return self._head.partitioning

    @property
    def partitions(self) -> list[str]:
        """The names of the partitions that have files."""
        return sorted(self._head.folders)

    @property
    def progress(self) -> int | None:
        """The last applied delivery number or batch ID."""
        return self._head.progress

    @property
    def notes(self) -> Mapping[str, str]:
        """The writer-defined properties of the latest commit."""
        return self._head.notes

    def reflects(self, progress: int) -> bool:
        """Return whether the given delivery or batch has already been applied."""
        return self.progress is not None and self.progress >= progress

    def read(self, partitions: Collection[str] | None = None) -> DataFrame:
        """Read a snapshot of the given partitions (all by default). Later commits don't affect it."""
        folders_by_partition = self._head.folders
        partition_names = folders_by_partition if partitions is None else partitions
        folders = [
            folder
            for name in partition_names
            for folder in folders_by_partition.get(name, [])
        ]
        if not self._head.hidden:
            return self._read_folders(folders, self.schema)
        df = self._read_folders(folders, {**self.schema, VERSION: "int"})
        for key_columns in self._head.hidden:
            df = _apply_tombstones(df, self._hidden_keys(key_columns.split(",")))
        return df.drop(VERSION)

    def last_written(self) -> DataFrame:
        """Read the rows written by the latest call to `commit`."""
        return self._read_folders(self._head.latest_folders, self.schema)

    def partitions_of(self, df: DataFrame) -> list[str]:
        """Return the sorted names of the partitions that the rows of `df` belong to."""
        return sorted(row[0] for row in df.select(self._partition).distinct().collect())

    def partitions_by(self, df: DataFrame, column: str) -> dict[int, list[str]]:
        """Map each value of a low-cardinality column, in ascending order, to the partitions of its rows."""
        return dict(
            sorted(df.groupBy(column).agg(F.collect_set(self._partition)).collect())
        )

    def commit(
        self,
        df: DataFrame,
        replacing: Collection[str] = (),
        progress: int | None = None,
        notes: Mapping[str, str] | None = None,
        hiding: Sequence[DataFrame] = (),
    ) -> None:
        """Atomically truncate the partitions in `replacing`, append `df` and record `progress` and `notes`.

        Each DataFrame in `hiding` has its own key columns and tombstones existing rows matching its non-null keys.
        """
        tombstones = self._head.hidden | {
            ",".join(keys_df.columns): self._write_hidden(keys_df) for keys_df in hiding
        }
        new_folders = self._write(df, with_version=bool(tombstones))
        progress = self.progress if progress is None else progress
        notes = dict(notes or self.notes)
        self._publish(
            new_folders,
            replacing,
            latest_folders=new_folders,
            progress=progress,
            notes=notes,
            hidden=tombstones,
        )

    def upsert(
        self,
        df: DataFrame,
        keys: Sequence[str],
        progress: int | None = None,
        stale: DataFrame | None = None,
    ) -> None:
        """Delete existing rows that match `stale` (default: `df`) on `keys`, and insert `df`.

        `keys` must determine the partition, and `stale` must include every key in `df`. Only
        partitions containing stale keys are rewritten.
        """
        stale = df if stale is None else stale
        partitions = self.partitions_of(stale)
        unchanged_df = self.read(partitions).join(
            stale.select(*keys), list(keys), "left_anti"
        )
        self.commit(unchanged_df.unionByName(df), partitions, progress)

    def clear(self) -> None:
        """Truncate the table."""
        self._publish([], self.partitions, latest_folders=[])

    def compact(self) -> None:
        """Rewrite partitions fragmented by appends, or all if there are tombstones. Query results are unchanged."""
        partitions = [
            name
            for name, folders in self._head.folders.items()
            if len(folders) > 1 or self._head.hidden
        ]
        if partitions:
            self._publish(self._write(self.read(partitions)), partitions, hidden={})

    def superseded_folders(self) -> list[str]:
        """List unreferenced folders left by earlier commits and aborted writes.

        They are safe to delete once all queries reading earlier versions have finished.
        """
        referenced = set(self._head.latest_folders).union(
            self._head.hidden.values(), *self._head.folders.values()
        )
        return [
            self._path(folder)
            for write_id in files.list_names(self.spark, self._path())
            if int(write_id.partition("-")[0]) <= self.version
            for folder in self._folders_of(write_id)
            if folder not in referenced
        ]

    @property
    def _partition(self) -> Column:
        return (
            F.expr(self.partitioning).cast("string")
            if self.partitioning
            else F.lit(DEFAULT_PARTITION)
        )

    def _path(self, *names: str) -> str:
        return files.join(self.location, "data", *names)

    def _folders_of(self, write_id: str) -> list[str]:
        names = files.list_names(self.spark, self._path(write_id))
        return [
            files.join(write_id, name)
            for name in names
            if name.startswith(f"{PARTITION}=")
        ]

    def _read_folders(self, folders: Sequence[str], schema: Schema) -> DataFrame:
        if not folders:
            return create_empty_dataframe(self.spark, schema)
        return self.spark.read.schema(schema_to_ddl(schema)).parquet(
            *map(self._path, folders)
        )

    def _hidden_keys(self, key_columns: Sequence[str]) -> DataFrame:
        folder = self._head.hidden.get(",".join(key_columns))
        schema = {**{name: self.schema[name] for name in key_columns}, VERSION: "int"}
        return self._read_folders([folder] if folder else [], schema)

    def _new_write(self) -> str:
        return f"{self.version + 1:010d}-{uuid.uuid4().hex}"

    def _write_hidden(self, keys_df: DataFrame) -> str:
        folder = files.join(self._new_write(), f"{PARTITION}=hidden")
        tombstones_df = self._hidden_keys(keys_df.columns).union(
            keys_df.withColumn(VERSION, F.lit(self.version + 1))
        )
        write_table(
            tombstones_df.groupBy(*keys_df.columns).agg(F.max(VERSION).alias(VERSION)),
            self._path(folder),
        )
        return folder

    def _write(self, df: DataFrame, with_version: bool = False) -> list[str]:
        write_id = self._new_write()
        df = df.selectExpr(*map(quoted, self.schema))
        if with_version:
            df = df.withColumn(VERSION, F.lit(self.version + 1))
        if self.partitioning:
            write_table(
                df.withColumn(PARTITION, self._partition),
                self._path(write_id),
                PARTITION,
            )
        else:
            write_table(df, self._path(write_id, f"{PARTITION}={DEFAULT_PARTITION}"))
        return self._folders_of(write_id)

    def _publish(
        self, new_folders: Sequence[str], replacing: Collection[str], **changes
    ) -> None:
        folders = {
            name: list(paths)
            for name, paths in self._head.folders.items()
            if name not in replacing
        }
        for folder in new_folders:
            folders.setdefault(folder.rpartition("=")[2], []).append(folder)
        new_commit = replace(
            self._head, version=self.version + 1, folders=folders, **changes
        )
        commit_file = files.join(
            self.location, "commits", f"{new_commit.version:010d}.json"
        )
        files.publish_text(self.spark, commit_file, json.dumps(asdict(new_commit)))
        self._head = new_commit
        logger.info(
            "Wrote %d partitions of %s; its progress is %s",
            len(new_folders),
            self.location,
            self.progress,
        )
