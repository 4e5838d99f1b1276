"""Temporary storage that is shared by all executors and survives executor loss."""

import os
import tempfile
import uuid
from weakref import WeakKeyDictionary

import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from isotherm.session import is_local
from isotherm.sources.files import FileSystem

_RUN_ID = uuid.uuid4().hex
_VERIFIED_SHARED_FOLDERS: set[str] = set()
_MATERIALIZED_FOLDERS: WeakKeyDictionary[DataFrame, str] = WeakKeyDictionary()


def get_shared_root(spark: SparkSession) -> str:
    """The folder named by `spark.checkpoint.dir`.

    Only a single-process session may do without the setting; it gets a temporary folder.
    """
    sc = spark.sparkContext
    root = spark.conf.get("spark.checkpoint.dir", None) or sc.getCheckpointDir()
    if root:
        return root.rstrip("/")
    if not is_local(spark):
        raise RuntimeError(
            "set spark.checkpoint.dir to a folder that all executors share"
        )
    sc.setCheckpointDir(tempfile.mkdtemp(prefix="isotherm-"))
    return sc.getCheckpointDir()


def new_temp_folder(spark: SparkSession, prefix: str) -> str:
    """Return a unique directory path under the shared root, deleted when the application exits."""
    run_dir = f"{get_shared_root(spark)}/isotherm-{_RUN_ID}"
    fs = FileSystem(spark, run_dir)
    if not fs.exists(run_dir):
        fs.make_folder(run_dir)
        fs.remove_at_exit(run_dir)
    if run_dir not in _VERIFIED_SHARED_FOLDERS and not is_local(spark):
        require_shared_storage(spark, run_dir)
        _VERIFIED_SHARED_FOLDERS.add(run_dir)
    return f"{run_dir}/{prefix}-{uuid.uuid4().hex}"


def require_shared_storage(spark: SparkSession, folder: str) -> None:
    """Probe a `file:` path with one task per core and raise if any task cannot see it."""
    path = FileSystem(spark, folder).qualified(folder)
    if not path.startswith("file:"):
        return
    mount_path = path.removeprefix("file:")
    num_cores = spark.sparkContext.defaultParallelism
    is_visible = F.arrow_udf(
        lambda ids: pa.repeat(os.path.isdir(mount_path), len(ids)), "BOOLEAN"
    )
    if (
        spark.range(num_cores, numPartitions=num_cores)
        .filter(~is_visible("id"))
        .count()
    ):
        raise RuntimeError(f"{folder} is not on a mount that all executors share")


def materialize(df: DataFrame) -> DataFrame:
    """Write `df` as Parquet to a `new_temp_folder` and read it back.

    This truncates lineage in a way that survives executor loss, and lets the planner choose
    downstream join strategies from the actual data size instead of an estimate.
    """
    path = new_temp_folder(df.sparkSession, "step")
    df.write.parquet(path)
    materialized_df = df.sparkSession.read.schema(df.schema).parquet(path)
    _MATERIALIZED_FOLDERS[materialized_df] = path
    return materialized_df


def release(*dfs: DataFrame) -> None:
    """Delete the files backing DataFrames from `materialize`. They must not be read afterwards."""
    for df in dfs:
        path = _MATERIALIZED_FOLDERS.pop(df)
        FileSystem(df.sparkSession, path).remove(path)
