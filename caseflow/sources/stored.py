"""Parquet tables with atomic commits.

Spark writes each change to a new directory under ``<path>/data``. A small commit file under
``<path>/commits`` then lists the directories that make up the table. A job that fails before creating
that file leaves the table unchanged, and a job can safely read the table it is overwriting.
"""

from __future__ import annotations

import json
import uuid
from collections.abc import Callable, Collection, Iterable, Mapping
from typing import NamedTuple
from urllib.parse import unquote

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from caseflow.functions.text import quoted
from caseflow.sources.files import StorageDirectory


class _Commit(NamedTuple):
    """A commit log entry: the ``write`` directory and the ``folders`` that are active after the commit.

    If ``appends`` is true, the previous commit's active folders also remain active.
    """

    write: str
    folders: list[str]
    appends: bool
    schema: dict
    label: str | None
    notes: dict[str, str]


class StoredTable:
    """A table that supports atomic overwrites, partition overwrites and appends.

    A write can carry a label that identifies it, such as a micro-batch ID. The cost of a write
    does not depend on the number of earlier commits.
    """

    def __init__(
        self,
        spark: SparkSession,
        path: str,
        *,
        partition_by: str | None = None,
        options: Mapping[str, str] | None = None,
    ) -> None:
        self.spark = spark
        self.path = path.rstrip("/")
        self.partition_by = partition_by
        self._options = dict(options or {})
        self._files = StorageDirectory(spark, path)
        self._known_commits = 0
        self._written_here: set[str] = set()

    def exists(self) -> bool:
        """Return whether the table has at least one commit, even an empty one."""
        return self._count() > 0

    def last_label(self) -> str | None:
        """Return the label of the latest commit, if any."""
        return self._latest().label if self.exists() else None

    def notes(self) -> dict[str, str]:
        """Return the custom metadata stored with the latest commit."""
        return self._latest().notes if self.exists() else {}

    def last_written(self) -> str:
        """Return the directory of the latest write. After :meth:`replace`, it contains the entire table."""
        return f"{self.path}/{self._latest().write}"

    def folders(self) -> list[str]:
        """Return the active data directories, one per partition, for external readers."""
        return [f"{self.path}/{folder}" for folder in self._in_use()]

    def read(self, partitions: Collection[str] | None = None) -> DataFrame:
        """Read a snapshot of the table or of the given partitions. Later writes do not affect the result."""
        return self._load(
            folder
            for folder in self._in_use()
            if partitions is None or _parse_partition_value(folder) in partitions
        )

    def read_last_appended(self) -> DataFrame:
        """Read only the rows added by the latest :meth:`append`."""
        return self._load(self._latest().folders)

    def replace(
        self,
        df: DataFrame,
        label: str | None = None,
        notes: Mapping[str, str] | None = None,
    ) -> None:
        """Overwrite the entire table with ``df``."""
        self._commit(df, label, notes)

    def replace_partitions(
        self, df: DataFrame, partitions: Collection[str], label: str | None = None
    ) -> None:
        """Atomically overwrite ``partitions`` with ``df``, even if it is empty. Other partitions are unchanged."""
        kept = (
            [
                folder
                for folder in self._in_use()
                if _parse_partition_value(folder) not in partitions
            ]
            if self.exists()
            else []
        )
        self._commit(df, label, self.notes(), kept=kept)

    def append(self, df: DataFrame, label: str | None = None) -> None:
        """Append ``df``, skipping the write if the latest commit already has this label."""
        if label is None or label != self.last_label():
            self._commit(df, label, self.notes(), appends=self.exists())

    def superseded(self) -> list[str]:
        """List directories of overwritten or aborted writes. A retention job may delete them once readers finish."""
        if not self.exists():
            return []
        active_folders = set(self._in_use())
        partially_active = {folder.rpartition("/")[0] for folder in active_folders} | {
            self._latest().write
        }
        write_dirs = (
            f"data/{name}"
            for name in self._files.list("data")
            if name < self._next_write()
        )
        candidates = (
            (
                self._partitions(write_dir)
                if write_dir in partially_active
                else [write_dir]
            )
            for write_dir in write_dirs
            if write_dir not in active_folders
        )
        return [
            f"{self.path}/{folder}"
            for folders in candidates
            for folder in folders
            if folder not in active_folders
        ]

    def discard_own_superseded(self) -> None:
        """Delete only the superseded directories that this instance wrote."""
        active_folders = self._in_use()
        retained_folders = {
            *active_folders,
            *(folder.rpartition("/")[0] for folder in active_folders),
            self._latest().write,
        }
        for folder in self._written_here - retained_folders:
            self._files.remove(folder)
        self._written_here &= retained_folders

    def _load(self, folders: Iterable[str]) -> DataFrame:
        schema = StructType.fromJson(self._latest().schema)
        paths = [f"{self.path}/{folder}" for folder in folders]
        if not paths:
            return self.spark.createDataFrame([], schema).limit(0)
        reader = self.spark.read.schema(schema).option("basePath", f"{self.path}/data")
        return reader.parquet(*paths).selectExpr(*map(quoted, schema.names))

    def _commit(
        self,
        df: DataFrame,
        label: str | None,
        notes: Mapping[str, str] | None,
        *,
        kept: Iterable[str] = (),
        appends: bool = False,
    ) -> None:
        version = self._count() + 1
        write_dir = f"data/{self._next_write()}-{uuid.uuid4().hex[:12]}"
        df.write.options(**self._options).parquet(
            f"{self.path}/{write_dir}", partitionBy=self.partition_by
        )
        new_folders = self._partitions(write_dir) if self.partition_by else [write_dir]
        schema = df.drop(KeyedTable.PART).schema.jsonValue()
        commit = _Commit(
            write_dir, [*kept, *new_folders], appends, schema, label, dict(notes or {})
        )
        self._files.create(f"{write_dir}/_commit.json", json.dumps(commit._asdict()))
        self._files.rename(f"{write_dir}/_commit.json", _commit_path(version))
        self._written_here |= {write_dir, *new_folders}

    def _partitions(self, write_dir: str) -> list[str]:
        return [
            f"{write_dir}/{name}" for name in self._files.list(write_dir) if "=" in name
        ]

    def _next_write(self) -> str:
        """Return the name prefix of the next write directory, zero-padded so directories sort chronologically."""
        return f"write_id={self._count() + 1:010d}"

    def _count(self) -> int:
        """Return the commit count. Versions are contiguous, so an exponential search avoids a directory listing."""
        step = 1
        while step:
            found = self._files.exists(_commit_path(self._known_commits + step))
            self._known_commits += step * found
            step = step * 2 if found else step // 2
        return self._known_commits

    def _latest(self) -> _Commit:
        if not self.exists():
            raise FileNotFoundError(f"no table has been committed at {self.path}")
        return self._numbered(self._known_commits)

    def _numbered(self, version: int) -> _Commit:
        return _Commit(**json.loads(self._files.read(_commit_path(version))))

    def _in_use(self) -> list[str]:
        commits = [self._latest()]
        while commits[-1].appends:
            commits.append(self._numbered(self._known_commits - len(commits)))
        return sorted(folder for commit in commits for folder in commit.folders)


def _commit_path(version: int) -> str:
    return f"commits/{version:010d}.json"


def _parse_partition_value(folder: str) -> str:
    return unquote(folder.rpartition("=")[2])


class KeyedTable(StoredTable):
    """A stored table with one row per key, where an upsert rewrites only the affected partitions.

    ``combine`` must reduce any mix of existing and new rows to one row per key, regardless of row order.
    ``part_by`` is either the name of a key column to hash into buckets, or an expression over the key,
    such as a date, that gives the partition value. The bucket count is fixed at the
    ``spark.sql.shuffle.partitions`` setting of the session that creates the table.
    """

    PART = "table_part"

    def __init__(
        self,
        spark: SparkSession,
        path: str,
        combine: Callable[[DataFrame], DataFrame],
        part_by: Column | str,
    ) -> None:
        super().__init__(spark, path, partition_by=self.PART)
        self._combine = combine
        self._buckets = self.notes().get("buckets") or spark.conf.get(
            "spark.sql.shuffle.partitions"
        )
        partition_expr = (
            F.pmod(F.xxhash64(part_by), F.lit(int(self._buckets)))
            if isinstance(part_by, str)
            else part_by
        )
        self._part = F.coalesce(partition_expr.cast("string"), F.lit("none"))

    def read_near(self, df: DataFrame) -> DataFrame:
        """Read the partitions that ``df`` maps to, which include every stored row with a matching key."""
        return self.read(self._parts_of(df))

    def upsert(self, df: DataFrame, label: str | None = None) -> None:
        """Merge ``df`` into the table, skipping the write if the latest commit already has this label."""
        if not self.exists():
            self.replace(self._in_parts(df), label, {"buckets": self._buckets})
        elif label is None or label != self.last_label():
            self.discard_own_superseded()
            affected_partitions = self._parts_of(df)
            self.replace_partitions(
                self._in_parts(self.read(affected_partitions).unionByName(df)),
                affected_partitions,
                label,
            )

    def _parts_of(self, df: DataFrame) -> set[str]:
        return {
            partition for (partition,) in df.select(self._part).distinct().collect()
        }

    def _in_parts(self, df: DataFrame) -> DataFrame:
        return (
            self._combine(df)
            .withColumn(self.PART, self._part)
            .hint("rebalance", self.PART)
        )
