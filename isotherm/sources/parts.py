"""An append-only Parquet directory with atomic, idempotent appends."""

import json
import uuid
from collections.abc import Mapping, Sequence

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.types import StructType

from isotherm.sources.files import FileSystem

# Maximum compressed input size per micro-batch, so that a backlog is processed incrementally.
DEFAULT_BATCH_BYTES = 64 * 2**30

_METADATA_FILE = "_note.json"


class PartFolder:
    """A directory of named parts, each written to a staging path and committed by renaming.

    Each name can be committed only once, so naming a part after its micro-batch or date makes
    replays idempotent. Like Spark checkpoints, this requires a file system with atomic renames.
    """

    def __init__(self, spark: SparkSession, path: str, schema: str):
        self.spark = spark
        self.path = path
        self.schema = schema
        self._files = FileSystem(spark, path)
        self._written: set[str] = set()

    @property
    def columns(self) -> list[str]:
        return StructType.fromDDL(self.schema).fieldNames()

    def names(self) -> list[str]:
        return self._files.names(self.path)

    def append(
        self, df: DataFrame, name: str | None = None, metadata: Mapping | None = None
    ) -> bool:
        """Append the rows as a single part. Return False if the part already exists."""
        return self.commit(self.stage(df), name or uuid.uuid4().hex, metadata)

    def append_by(
        self,
        df: DataFrame,
        partition_col: Column,
        name: str,
        metadata: Mapping | None = None,
    ) -> bool:
        """Like `append`, but partition the part by `partition_col`. See `pieces`."""
        staging_path = self._new_draft()
        df.withColumn("label", partition_col).write.partitionBy("label").parquet(
            staging_path
        )
        self._written.add(staging_path)
        return self.commit(staging_path, name, metadata)

    def pieces(self, name: str) -> dict[str, str]:
        """Map a part's partition values, sorted lexicographically, to names accepted by `read`."""
        subdirs = self._files.names(f"{self.path}/{name}")
        return {subdir.removeprefix("label="): f"{name}/{subdir}" for subdir in subdirs}

    def note(self, name: str) -> dict:
        """Return the metadata committed with a part."""
        return json.loads(self._files.read_text(f"{self.path}/{name}/{_METADATA_FILE}"))

    def stage(self, df: DataFrame) -> str:
        """Stage the rows and return the staging path, which readers ignore until commit."""
        staging_path = self._new_draft()
        df.write.parquet(staging_path)
        self._written.add(staging_path)
        return staging_path

    def stage_by(self, df: DataFrame, partition_col: Column) -> dict[str, str]:
        """Stage one part per value of `partition_col` (a number or a date) in a single pass."""
        staging_root = self._new_draft()
        df.withColumn("label", partition_col).write.partitionBy("label").parquet(
            staging_root
        )
        subdirs = self._files.names(staging_root)
        staging_paths = {
            name.removeprefix("label="): f"{staging_root}/{name}" for name in subdirs
        }
        self._written.update(staging_paths.values())
        return staging_paths

    def commit(
        self, staging_path: str, name: str, metadata: Mapping | None = None
    ) -> bool:
        """Commit staged data as `name`, or discard it and return False if that part exists."""
        target_path = f"{self.path}/{name}"
        if self._files.exists(target_path):
            self._remove_own(staging_path)
            return False
        if metadata is not None:
            self._files.create_text(staging_path, _METADATA_FILE, json.dumps(metadata))
        self._files.rename(staging_path, target_path)
        self._written.discard(staging_path)
        self._written.add(target_path)
        return True

    def wrote(self, name: str) -> bool:
        """Return whether the part was written by this instance rather than a previous run."""
        return f"{self.path}/{name}" in self._written

    def retire(self, name: str) -> None:
        """Delete a part if this instance wrote it. Parts from previous runs are retained."""
        self._remove_own(f"{self.path}/{name}")

    def read(self, names: Sequence[str] | None = None) -> DataFrame:
        """Read the named parts, or all currently committed parts by default."""
        paths = (
            [self.path] if names is None else [f"{self.path}/{name}" for name in names]
        )
        if not paths or not self._files.exists(self.path):
            return empty_dataframe(self.spark, self.schema)
        return self.spark.read.schema(self.schema).parquet(
            *paths, recursiveFileLookup=True
        )

    def stream(
        self, batch_bytes: int | None = DEFAULT_BATCH_BYTES, retiring: bool = False
    ) -> DataFrame:
        """Read the parts as a stream, starting with the existing ones.

        Set `retiring` to tolerate processed parts being deleted while the stream lists new files.
        """
        self._files.make_folder(self.path)
        options = {"ignoreMissingFiles": "true"} if retiring else {}
        return stream_files(self.spark, self.path, self.schema, batch_bytes, **options)

    def _new_draft(self) -> str:
        return f"{self.path}/_drafts/{uuid.uuid4().hex}"

    def _remove_own(self, folder: str) -> None:
        if folder in self._written:
            self._written.remove(folder)
            self._files.remove(folder)


def stream_files(
    spark: SparkSession,
    path: str,
    schema: str,
    batch_bytes: int | None = DEFAULT_BATCH_BYTES,
    file_format: str = "parquet",
    **options: str,
) -> DataFrame:
    """Stream existing and new files under `path` recursively, oldest first."""
    reader = spark.readStream.schema(schema).format(file_format).options(**options)
    if batch_bytes:
        reader = reader.option("maxBytesPerTrigger", batch_bytes)
    return reader.option("recursiveFileLookup", True).load(path)


def empty_dataframe(spark: SparkSession, schema: str) -> DataFrame:
    """Return a DataFrame that the optimizer recognizes as an empty relation."""
    return (
        spark.sql(f"SELECT CAST(NULL AS STRUCT<{schema}>) AS row")
        .select("row.*")
        .limit(0)
    )
