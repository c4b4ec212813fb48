"""Scratch storage for intermediate results that must survive executor loss.

Data is stored under the shared folder set by ``spark.checkpoint.dir``. Each application creates
its own subfolder, and only that subfolder is removed when the application exits.
"""

import tempfile
import threading
from uuid import uuid4
from weakref import WeakKeyDictionary

from pyspark.sql import DataFrame, SparkSession

from wardhouse.files import Folder

SHARED_FOLDER_SETTING = "spark.checkpoint.dir"

_scratch_folders: dict[tuple[str, str], str] = {}
_scratch_folders_lock = threading.Lock()
_materialized_paths: WeakKeyDictionary[DataFrame, str] = WeakKeyDictionary()


def get_shared_folder(spark: SparkSession) -> str:
    """Return the folder shared by all executors. It must be configured except in local mode."""
    sc = spark.sparkContext
    configured_path = (
        spark.conf.get(SHARED_FOLDER_SETTING, None) or sc.getCheckpointDir()
    )
    if configured_path:
        return configured_path
    if not sc.master.startswith("local"):
        raise RuntimeError(
            f"set {SHARED_FOLDER_SETTING} to a folder that all executors share"
        )
    return f"file:{tempfile.gettempdir()}"


def new_scratch_path(spark: SparkSession, prefix: str) -> str:
    """Return a new, unique path in scratch storage."""
    shared_folder = get_shared_folder(spark)
    cache_key = (spark.sparkContext.applicationId, shared_folder)
    with _scratch_folders_lock:
        if cache_key not in _scratch_folders:
            _scratch_folders[cache_key] = Folder(spark, shared_folder).create_temporary(
                "wardhouse"
            )
    return f"{_scratch_folders[cache_key]}/{prefix}-{uuid4().hex[:12]}"


def materialize(df: DataFrame, prefix: str) -> DataFrame:
    """Write `df` to Parquet in scratch storage and return a DataFrame that reads it back.

    This truncates the lineage and gives downstream steps column pruning and accurate size
    statistics for join planning.
    """
    spark = df.sparkSession
    path = new_scratch_path(spark, prefix)
    df.write.parquet(path)
    materialized_df = spark.read.schema(df.schema).parquet(path)
    _materialized_paths[materialized_df] = path
    return materialized_df


def release(*dfs: DataFrame) -> None:
    """Delete the scratch files of `materialize` results that will not be read again.

    Other DataFrames are ignored, including those derived from a materialized result.
    """
    for df in dfs:
        if path := _materialized_paths.pop(df, None):
            Folder(df.sparkSession, path).remove()


def checkpoint(df: DataFrame) -> DataFrame:
    """Checkpoint `df`. Use instead of `materialize` to preserve partitioning and ordering."""
    spark = df.sparkSession
    if spark.sparkContext.getCheckpointDir() is None:
        spark.sparkContext.setCheckpointDir(new_scratch_path(spark, "checkpoints"))
    return df.checkpoint()
