"""Spark session configuration and shared storage for intermediate results."""

import atexit
import shutil
import tempfile
import threading
import uuid
from collections.abc import Iterator, Mapping
from contextlib import contextmanager
from contextvars import ContextVar
from dataclasses import dataclass

from pyspark.sql import DataFrame, SparkSession

SETTINGS = {
    "spark.ui.enabled": "false",
    "spark.ui.showConsoleProgress": "false",
    "spark.sql.ui.explainMode": "simple",
    "spark.sql.session.timeZone": "UTC",
    # Split skewed join partitions even if that introduces an extra shuffle.
    "spark.sql.adaptive.forceOptimizeSkewedJoin": "true",
    "spark.sql.execution.arrow.pyspark.enabled": "true",
    # Recording the Python call site of every column costs more than building the column.
    "spark.python.sql.dataFrameDebugging.enabled": "false",
}

# Configs that individual steps need but Spark only exposes per session; see ``switched_on``.
REPEATED_JSON_KEYS = "spark.sql.variant.allowDuplicateKeys"
RELEASE_SHUFFLES = "spark.sql.classic.shuffleDependency.fileCleanup.enabled"
OPEN_FILES_PER_TASK = "spark.sql.maxConcurrentOutputFileWriters"


@dataclass
class _ConfigOverride:
    """The original value and reference count of an overridden config."""

    before: str | None
    users: int = 0


_lock = threading.Lock()
_config_overrides: dict[tuple[str, str], _ConfigOverride] = {}
_intermediates: list[str] = []
_intermediate_trackers: ContextVar[tuple[list[str], ...]] = ContextVar(
    "noting", default=()
)


def get_session(
    master: str | None = None, settings: Mapping[str, str] | None = None
) -> SparkSession:
    """Get or create a session with the recommended settings, which do not affect results."""
    builder = SparkSession.builder.appName("wearline").config(
        map={**SETTINGS, **(settings or {})}
    )
    return (builder.master(master) if master else builder).getOrCreate()


@contextmanager
def switched_on(spark: SparkSession, name: str, value: str = "true") -> Iterator[None]:
    """Temporarily override a session config. Actions that need it must run inside the block.

    This is the only place where the library changes a caller's config. Blocks may be nested or
    overlap across threads: the last one to exit restores the original value.
    """
    key = spark._jsparkSession.sessionUUID(), name
    with _lock:
        if key not in _config_overrides:
            original_value = spark.conf.get(name, None)
            spark.conf.set(name, value)
            _config_overrides[key] = _ConfigOverride(original_value)
        override = _config_overrides[key]
        override.users += 1
    try:
        yield
    finally:
        with _lock:
            override.users -= 1
            if not override.users:
                del _config_overrides[key]
                if override.before is None:
                    spark.conf.unset(name)
                else:
                    spark.conf.set(name, override.before)


def get_shared_folder(spark: SparkSession) -> str:
    """The folder that every executor can reach: the one named by ``spark.checkpoint.dir``.

    Only a local session may go without the setting; it gets a temporary folder of its own.
    """
    context = spark.sparkContext
    folder = spark.conf.get("spark.checkpoint.dir", None) or context.getCheckpointDir()
    if folder is None:
        if not context.master.startswith("local"):
            raise RuntimeError(
                "Set spark.checkpoint.dir to a folder that all executors share"
            )
        folder = tempfile.mkdtemp(prefix="wearline-")
        atexit.register(shutil.rmtree, folder, ignore_errors=True)
        context.setCheckpointDir(folder)
    return folder


def new_work_path(spark: SparkSession, purpose: str) -> str:
    """Return a unique path under this application's subdirectory of the shared directory."""
    app_dir = f"wearline-{spark.sparkContext.applicationId}"
    return f"{get_shared_folder(spark)}/{app_dir}/{purpose}-{uuid.uuid4().hex}"


def new_intermediate_path(spark: SparkSession) -> str:
    """Return a unique intermediate path, registered for cleanup by ``remove_intermediates``."""
    path = new_work_path(spark, "step")
    for tracked_paths in (_intermediates, *_intermediate_trackers.get()):
        tracked_paths.append(path)
    return path


def remove_intermediates(spark: SparkSession) -> None:
    """Delete only the intermediate results written by this process.

    Call this after the job's output is saved, as existing DataFrames may still read these paths.
    """
    _delete_folders(spark, _intermediates)


class IntermediateScope:
    """Tracks the intermediate results of part of a job so they can be deleted before it ends."""

    def __init__(self, spark: SparkSession) -> None:
        self._spark = spark
        self._folders: list[str] = []

    @contextmanager
    def noting(self) -> Iterator[None]:
        """Track the intermediate results that the current thread writes inside the block."""
        token = _intermediate_trackers.set(
            (*_intermediate_trackers.get(), self._folders)
        )
        try:
            yield
        finally:
            _intermediate_trackers.reset(token)

    def remove(self) -> None:
        """Delete only the tracked results, invalidating any DataFrame that reads them."""
        _delete_folders(self._spark, self._folders)


def _delete_folders(spark: SparkSession, own_folders: list[str]) -> None:
    while own_folders:
        path = spark._jvm.org.apache.hadoop.fs.Path(own_folders.pop())
        path.getFileSystem(spark._jsc.hadoopConfiguration()).delete(path, True)


def materialize(df: DataFrame) -> DataFrame:
    """Write ``df`` to the shared directory and read it back, so it survives executor loss.

    Unlike a checkpoint, Parquet supports row counts from file footers and column pruning.
    """
    path = new_intermediate_path(df.sparkSession)
    df.write.parquet(path)
    return df.sparkSession.read.schema(df.schema).parquet(path)
