"""A versioned Parquet table with atomic upserts."""

import json
import time
import uuid
from collections.abc import Callable, Iterable, Mapping, Sequence
from dataclasses import asdict, dataclass, field

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from isotherm.operators.joins import split_by_bloom_filter
from isotherm.sources.files import FileSystem
from isotherm.sources.parts import empty_dataframe

# Spark's placeholder for a null partition value in directory names.
_NULL_PARTITION = "__HIVE_DEFAULT_PARTITION__"


@dataclass(frozen=True)
class Version:
    """A manifest mapping partitions to write directories, plus job counters committed with it."""

    number: int = 0
    writes: dict[str, str] = field(default_factory=dict)
    notes: dict[str, int] = field(default_factory=dict)

    @property
    def file_name(self) -> str:
        return f"{self.number:010d}.json"

    def only(self, partitions: set[str]) -> "Version":
        """Return a copy of this version restricted to the given partitions."""
        writes = {
            name: write_dir
            for name, write_dir in self.writes.items()
            if name in partitions
        }
        return Version(self.number, writes, self.notes)


class VersionedTable:
    """A copy-on-write table that commits changed partitions atomically from a new directory.

    Overwriting in place would lose a partition if the job failed between Spark's delete and
    rename. Instead, the previous version stays readable until the new manifest is written.
    Concurrent writers are not supported.
    """

    def __init__(
        self,
        spark: SparkSession,
        path: str,
        schema: str,
        partition_by: str | None = None,
        sort_by: tuple[str, ...] = (),
    ):
        self.spark = spark
        self.path = path
        self.schema = schema
        self.partition_by = partition_by
        self.sort_by = sort_by
        self._files = FileSystem(spark, path)
        self._empty = empty_dataframe(spark, schema)
        self._written: set[str] = set()
        self._unused_since: dict[str, float] = {}

    def current(self) -> Version:
        """Return the latest version, or version 0 if nothing has been committed."""
        names = self._files.names(f"{self.path}/versions")
        if not names:
            return Version()
        return Version(
            **json.loads(self._files.read_text(f"{self.path}/versions/{names[-1]}"))
        )

    def read(self, version: Version | None = None) -> DataFrame:
        """Read a version (the latest by default), with support for partition pruning."""
        paths = sorted(self._folders(version or self.current()))
        if not paths:
            return self._empty
        reader = self.spark.read.schema(f"{self.schema}, write STRING")
        df = reader.option("basePath", f"{self.path}/data").parquet(*paths)
        return df.select(self._empty.columns)

    def read_partitions(self, values: Iterable[object]) -> DataFrame:
        """Read the current rows for the given partition values without listing other partitions."""
        return self.read(
            self.current().only({f"{self.partition_by}={value}" for value in values})
        )

    def replace(self, df: DataFrame) -> None:
        """Overwrite the entire table with `df`."""
        base = self.current()
        self._commit(base, self._arranged(df), set(base.writes))

    def upsert(
        self,
        changes: DataFrame,
        merge_fn: Callable[[DataFrame, DataFrame], DataFrame],
        key: str | None = None,
    ) -> None:
        """Rewrite the partitions affected by `changes` as `merge_fn(existing rows, changes)`.

        Pass `key` if `merge_fn` only modifies rows whose key appears in `changes`. Other rows are
        then copied without a shuffle. `changes` is evaluated several times, so materialize it
        first if it is expensive to compute.
        """
        base = self.current()
        partitions = self._partitions_of(changes)
        if not partitions:
            return
        target_df = self.read(base.only(partitions))
        mixed = len(partitions) > 1
        if key:
            candidates, unmatched = split_by_bloom_filter(target_df, changes, [key])
            merged = self._arranged(merge_fn(candidates, changes), mixed)
            self._commit(
                base,
                self._arranged(unmatched.unionByName(merged), mixed=False),
                partitions,
            )
        else:
            self._commit(
                base, self._arranged(merge_fn(target_df, changes), mixed), partitions
            )

    def delete(
        self, condition: Column, metadata: Mapping[str, int] | None = None
    ) -> None:
        """Delete rows where `condition` is true and record `metadata` in the same commit."""
        base = self.current()
        partitions = self._partitions_of(self.read(base).filter(condition))
        if partitions:
            # Rows are read partition by partition, so no shuffle is needed.
            retained_df = self.read(base.only(partitions)).filter(
                ~condition.eqNullSafe(True)
            )
            self._commit(
                base, self._arranged(retained_df, mixed=False), partitions, metadata
            )

    def prune(self, grace_seconds: float = 0) -> None:
        """Delete superseded files written by this instance. Files from previous runs are retained.

        Readers of an older version get `grace_seconds` to finish; a later call then deletes it.
        """
        now = time.monotonic()
        for path in self._written - self._paths(self.current()):
            if now - self._unused_since.setdefault(path, now) >= grace_seconds:
                self._files.remove(path)
                self._written.remove(path)
                del self._unused_since[path]

    def superseded(self) -> list[str]:
        """List directories unreferenced by the latest version, for storage lifecycle cleanup."""
        roots = (
            f"{self.path}/data/{name}"
            for name in self._files.names(f"{self.path}/data")
        )
        stored_paths = {
            f"{root}/{name}" for root in roots for name in self._partitions_in(root)
        }
        return sorted(stored_paths - self._folders(self.current()))

    def _arranged(self, df: DataFrame, mixed: bool = True) -> DataFrame:
        """Sort rows for writing. Set `mixed` to rebalance if a task may hold many partitions."""
        df = df.select(self._empty.columns)
        if not self.partition_by:
            return df
        if mixed:
            # Rebalancing yields few files per partition but still splits skewed ones across tasks.
            df = df.hint("rebalance", self.partition_by)
        return df.sortWithinPartitions(self.partition_by, *self.sort_by)

    def _commit(
        self,
        base: Version,
        df: DataFrame,
        replaced_partitions: set[str],
        metadata: Mapping[str, int] | None = None,
    ) -> None:
        write_dir = f"write={base.number + 1}-{uuid.uuid4().hex}"
        write_path = f"{self.path}/data/{write_dir}"
        df.write.parquet(write_path, partitionBy=self.partition_by)
        added = dict.fromkeys(self._partitions_in(write_path), write_dir)
        unchanged = base.only(set(base.writes) - replaced_partitions).writes
        version = Version(
            base.number + 1, unchanged | added, {**base.notes, **(metadata or {})}
        )
        self._files.create_text(
            f"{self.path}/versions", version.file_name, json.dumps(asdict(version))
        )
        self._written |= self._paths(Version(version.number, added))

    def _partitions_of(self, df: DataFrame) -> set[str]:
        """Collect partition directory names. Assumes low cardinality, roughly one per day."""
        if not self.partition_by:
            return {""}
        values = df.select(F.col(self.partition_by).cast("string")).distinct().collect()
        return {
            f"{self.partition_by}={value or _NULL_PARTITION}" for (value,) in values
        }

    def _partitions_in(self, write_path: str) -> list[str]:
        return self._files.names(write_path) if self.partition_by else [""]

    def _folders(self, version: Version) -> set[str]:
        return {
            f"{self.path}/data/{subdir}/{name}"
            for name, subdir in version.writes.items()
        }

    def _paths(self, version: Version) -> set[str]:
        """Return the paths of a version's partitions, their parent directories and its manifest."""
        parents = {f"{self.path}/data/{subdir}" for subdir in version.writes.values()}
        return (
            self._folders(version)
            | parents
            | {f"{self.path}/versions/{version.file_name}"}
        )


def replace_by_key(*key: str) -> Callable[[DataFrame, DataFrame], DataFrame]:
    """Return an `upsert` merge function that replaces rows matching on `key` and inserts others."""
    return lambda df, changes: df.join(changes, list(key), "left_anti").unionByName(
        changes
    )


def updating(
    key: str, columns: Sequence[str]
) -> Callable[[DataFrame, DataFrame], DataFrame]:
    """Return an `upsert` merge function that updates `columns` in matched rows, even to null."""

    def merge(df: DataFrame, changes: DataFrame) -> DataFrame:
        changes = changes.select(key, F.struct(*columns).alias("change"))
        values = F.coalesce("change", F.struct(*columns))
        return df.join(changes, key, "left").withColumns(
            {name: values[name] for name in columns}
        )

    return merge
