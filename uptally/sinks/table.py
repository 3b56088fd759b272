"""A Parquet table with atomic loads.

Plain ``append`` and ``overwrite`` writes leave partial output when a job fails, and cannot
replace files that the same job is reading. Here every load is an ordinary Parquet write into a
new folder, followed by one small commit file that lists the active folders::

    downloads/
        _load=000000001-5f0c.../package=alpha/part-....parquet
        _load=000000002-b71e.../package=alpha/part-....parquet
        _commits/000000002.json

The commit also stores the job's state, so data and state are updated atomically. If a load
supersedes only some files in a folder, the commit lists the remaining files instead of the folder.
Files are never deleted. Concurrent writers are not supported.
"""

import json
import uuid
from collections import Counter, defaultdict
from collections.abc import Collection, Mapping, Sequence
from dataclasses import asdict, dataclass, field
from typing import Any
from urllib.parse import unquote

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.functions import substring_index
from pyspark.sql.types import StructType

from uptally.folders import Folder, escape_glob
from uptally.functions.names import quoted_name
from uptally.operators.joins import null_safe_join, exclude_existing_keys
from uptally.operators.schemas import widen
from uptally.session import configure, create_empty_df

PartitionFilter = Mapping[str, Collection]
State = Mapping[str, Any]

COMMITS_DIR = "_commits"
LOADS_PER_COMPACTION = 30
_NULL_PARTITION = "__HIVE_DEFAULT_PARTITION__"


@dataclass(frozen=True)
class Commit:
    """A snapshot of the table's metadata after a load. Folders are listed oldest first."""

    version: int = 0
    schema: dict | None = None
    partition_by: Sequence[str] = ()
    folders: Sequence[str] = ()
    state: State = field(default_factory=dict)


class Table:
    """A versioned Parquet table. An existing table keeps the partitioning it was created with.

    The ``only`` argument is a partition filter that maps partition columns to the values to select.
    The ``state`` argument holds JSON values that are merged into :attr:`state` in the same commit.
    """

    def __init__(
        self,
        spark: SparkSession,
        path: str,
        partition_by: Sequence[str] = (),
        **write_options: str,
    ):
        self.spark = configure(spark)
        self._folder = Folder(spark, path)
        self.path = self._folder.path
        self._write_options = write_options
        latest_commit_path = self._folder.last_matching(f"{COMMITS_DIR}/*.json")
        self._known = (
            self._read_commit(latest_commit_path) if latest_commit_path else Commit()
        )
        self._new_partitioning = list(partition_by)

    @property
    def version(self) -> int:
        """The number of commits so far."""
        return self._head().version

    @property
    def next_run(self) -> int:
        """The 1-based number of the next load, excluding compactions."""
        return self.version - self.state.get("compactions", 0) + 1

    @property
    def exists(self) -> bool:
        return self.version > 0

    @property
    def state(self) -> State:
        return self._head().state

    @property
    def partition_by(self) -> list[str]:
        return (
            list(self._known.partition_by)
            if self._known.version
            else self._new_partitioning
        )

    def read(self, only: PartitionFilter | None = None) -> DataFrame:
        return self._scan(self._select(self._head().folders, only))

    def read_newest(self, only: PartitionFilter | None = None) -> DataFrame:
        """Read each partition's latest non-empty load, which holds a cursor's high-water mark."""
        folders = self._select(self._head().folders, only)
        latest_versions = {
            _get_partition_path(name): _parse_version(name) for name in folders
        }
        return self._scan(
            [
                name
                for name in folders
                if _parse_version(name) == latest_versions[_get_partition_path(name)]
            ]
        )

    def read_version(self, version: int) -> DataFrame:
        """Read the table as of ``version``."""
        return self._scan(self._read_commit(_get_commit_path(version)).folders)

    def read_since(self, version: int) -> DataFrame:
        """Read the current rows that were written after ``version``."""
        return self._scan(
            [name for name in self._head().folders if _parse_version(name) > version]
        )

    def has_grown_since(self, version: int) -> bool:
        return any(_parse_version(name) > version for name in self._head().folders)

    def partitions_of(self, df: DataFrame) -> PartitionFilter | None:
        """Return the partitions to rewrite when merging ``df``, or None for the initial load."""
        if not self.exists:
            return None
        partitions = df.select(self.partition_by).distinct().collect()
        return {
            column: {row[column] for row in partitions} for column in self.partition_by
        }

    def append(self, df: DataFrame, state: State | None = None) -> None:
        """Append rows. New columns are added to the schema and are null for existing rows."""
        self._load(df, self._head().folders, None, state)

    def append_new(
        self, df: DataFrame, key_columns: Sequence[str], state: State | None = None
    ) -> None:
        """Append the rows whose key is not already in the table."""
        self.append(
            exclude_existing_keys(df, self.read(), key_columns) if self.exists else df,
            state,
        )

    def replace(
        self,
        df: DataFrame,
        only: PartitionFilter | None = None,
        state: State | None = None,
    ) -> None:
        """Overwrite the table or the selected partitions, emptying those with no rows in ``df``."""
        active_entries = self._head().folders
        replaced_entries = set(self._select(active_entries, only))
        self._load(
            df,
            [name for name in active_entries if name not in replaced_entries],
            only,
            state,
        )

    def replace_keys(
        self,
        keys: DataFrame,
        df: DataFrame,
        state: State | None = None,
        **derived_columns: Column,
    ) -> None:
        """Delete the stored rows that match ``keys`` (null-safe) and insert ``df``.

        Only files that contain a match are rewritten. ``derived_columns`` computes key columns that
        the table does not store. ``keys`` is evaluated twice.
        """
        matched_files = self._files_holding(keys, derived_columns)
        # If all key columns are partition columns, the matched files have no rows to retain.
        if matched_files and not set(keys.columns) <= set(self.partition_by):
            retained_df = null_safe_join(
                self._scan(matched_files).withColumns(derived_columns),
                keys,
                keys.columns,
                "left_anti",
            )
            df = retained_df.drop(*derived_columns).unionByName(
                df, allowMissingColumns=True
            )
        self._load(df, self._without(matched_files), None, state)

    def compact(self, min_loads: int | None = None) -> None:
        """Merge the loads since the last compaction into one, once a partition has ``min_loads``."""
        compacted_version = self.state.get("compacted_through", 0)
        compacted_entries = [
            name
            for name in self._known.folders
            if _parse_version(name) <= compacted_version
        ]
        uncompacted_folders = {
            _get_entry_dir(name)
            for name in self._known.folders
            if _parse_version(name) > compacted_version
        }
        if max(
            Counter(map(_get_partition_path, uncompacted_folders)).values(), default=0
        ) >= (min_loads or LOADS_PER_COMPACTION):
            state = {
                "compacted_through": self.version + 1,
                "compactions": self.state.get("compactions", 0) + 1,
            }
            self._load(
                self.read_since(compacted_version), compacted_entries, None, state
            )

    def folders(self) -> list[str]:
        """List the active folders and individual files, for tools that read Parquet directly."""
        return [f"{self.path}/{name}" for name in self._head().folders]

    def unused_folders(self) -> list[str]:
        """List superseded and orphaned folders and files, which a retention job may delete between loads."""
        active_entries = set(self._head().folders)
        partially_active_folders = {
            _get_entry_dir(name) for name in active_entries
        } - active_entries
        candidates = {
            *self._leaves("_load=*"),
            *(
                file
                for name in partially_active_folders
                for file in self._files_in(name)
            ),
        }
        return [
            f"{self.path}/{name}"
            for name in sorted(candidates - active_entries - partially_active_folders)
        ]

    def _files_holding(
        self, keys: DataFrame, derived_columns: Mapping[str, Column]
    ) -> list[str]:
        """Find the files that contain ``keys``. Only key columns are scanned, and Spark broadcasts small key sets."""
        if not self._head().folders:
            return []
        path = substring_index(
            "_metadata.file_path", "/", -2 - len(self.partition_by)
        ).alias("_file")
        existing_df = self._scan(self._known.folders, path).withColumns(derived_columns)
        matched_files_df = (
            null_safe_join(existing_df, keys, keys.columns, "left_semi")
            .select("_file")
            .distinct()
        )
        return [unquote(file) for (file,) in matched_files_df.collect()]

    def _without(self, files: Collection[str]) -> list[str]:
        """List the active entries without ``files``, expanding each affected folder into its remaining files."""
        removed_by_folder = defaultdict(set)
        for file in files:
            removed_by_folder[_get_entry_dir(file)].add(file)
        entries = (
            entry
            for name in self._known.folders
            for entry in (self._files_in(name) if name in removed_by_folder else [name])
        )
        return [
            name
            for name in entries
            if name not in removed_by_folder.get(_get_entry_dir(name), ())
        ]

    def _files_in(self, folder: str) -> list[str]:
        return self._folder.matching(f"{escape_glob(folder)}/part-*.parquet")

    def _arrange(self, df: DataFrame) -> DataFrame:
        """Rebalance by the partition columns; a skewed partition is split across several tasks."""
        return df.hint("rebalance", *self.partition_by) if self.partition_by else df

    def _load(
        self,
        df: DataFrame,
        retained_entries: Sequence[str],
        only: PartitionFilter | None,
        state: State | None,
    ) -> None:
        base_commit = self._known
        version = base_commit.version + 1
        df = self._arrange(df)
        schema = (
            widen(StructType.fromJson(base_commit.schema), df.schema)
            if retained_entries
            else df.schema
        )
        load_dir = f"_load={version:09d}-{uuid.uuid4().hex}"
        writer = df.write.options(**self._write_options).partitionBy(self.partition_by)
        writer.parquet(f"{self.path}/{load_dir}")

        written_folders = self._leaves(load_dir)
        # An empty write creates no partition folders, but an unpartitioned one still creates its load folder.
        if (
            retained_entries
            and not self.partition_by
            and not self._scan(written_folders).select().take(1)
        ):
            written_folders = []
        if unexpected_folders := set(written_folders) - set(
            self._select(written_folders, only)
        ):
            raise ValueError(
                f"rows lie outside the partitions to replace: {min(unexpected_folders)}"
            )
        commit = Commit(
            version=version,
            schema=schema.jsonValue(),
            partition_by=self.partition_by,
            folders=[*retained_entries, *written_folders],
            state={**base_commit.state, **(state or {})},
        )
        self._folder.write_text(f"{COMMITS_DIR}/{load_dir}", json.dumps(asdict(commit)))
        self._folder.rename(f"{COMMITS_DIR}/{load_dir}", _get_commit_path(version))
        self._known = commit

    def _head(self) -> Commit:
        while self._folder.has(
            next_commit_path := _get_commit_path(self._known.version + 1)
        ):
            self._known = self._read_commit(next_commit_path)
        return self._known

    def _read_commit(self, commit_path: str) -> Commit:
        return Commit(**json.loads(self._folder.read_text(commit_path)))

    def _leaves(self, load_pattern: str) -> list[str]:
        partition_patterns = [f"{column}=*" for column in self.partition_by]
        return self._folder.matching("/".join([load_pattern, *partition_patterns]))

    def _select(
        self, folders: Sequence[str], only: PartitionFilter | None
    ) -> list[str]:
        selected = list(folders)
        for column, values in (only or {}).items():
            if column not in self.partition_by:
                raise ValueError(f"{self.path} is not partitioned by {column}")
            level = self.partition_by.index(column) + 1
            partition_dirs = {
                f"{column}={_NULL_PARTITION if v is None else v}" for v in values
            }
            selected = [
                name
                for name in selected
                if unquote(name.split("/")[level]) in partition_dirs
            ]
        return selected

    def _scan(self, folders: Sequence[str], *extra_columns: Column) -> DataFrame:
        if self._known.schema is None:
            raise FileNotFoundError(f"nothing has been loaded into {self.path}")
        schema = StructType.fromJson(self._known.schema)
        if not folders:
            return create_empty_df(self.spark, schema)
        reader = self.spark.read.schema(schema).option("basePath", self.path)
        paths = [escape_glob(f"{self.path}/{name}") for name in folders]
        return reader.parquet(*paths).select(
            *map(quoted_name, schema.names), *extra_columns
        )


def _get_commit_path(version: int) -> str:
    return f"{COMMITS_DIR}/{version:09d}.json"


def _get_entry_dir(entry: str) -> str:
    folder, _, name = entry.rpartition("/")
    return entry if "=" in name else folder


def _get_partition_path(entry: str) -> str:
    return _get_entry_dir(entry).partition("/")[2]


def _parse_version(folder: str) -> int:
    return int(folder.removeprefix("_load=").partition("-")[0])
