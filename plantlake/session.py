"""Session settings, shared scratch space and concurrent Spark actions."""

import sys
import tempfile
from collections.abc import Callable, Iterable, Iterator
from concurrent.futures import ThreadPoolExecutor
from contextlib import contextmanager
from threading import Lock
from typing import TypeVar

from pyspark import cloudpickle, inheritable_thread_target
from pyspark.sql import DataFrame, SparkSession

from plantlake.sources.folders import Folder, Workspace

T = TypeVar("T")

SETTINGS = {
    "spark.ui.enabled": "false",
    "spark.sql.session.timeZone": "UTC",
    "spark.sql.adaptive.enabled": "true",
    "spark.sql.adaptive.skewJoin.enabled": "true",
    "spark.sql.parquet.outputTimestampType": "TIMESTAMP_MICROS",
    # A daily run generates several hundred classes, and streams reuse them in every micro-batch.
    "spark.sql.codegen.cache.maxEntries": "2000",
    # Recording the Python call site of every column expression dominates the time to build a plan.
    "spark.python.sql.dataFrameDebugging.enabled": "false",
}

_scratch_workspaces: dict[str, Workspace] = {}
_scratch_lock = Lock()
_settings_lock = Lock()


def build_session(settings: dict[str, str] | None = None) -> SparkSession:
    """Start a session with the recommended settings. Results do not depend on any of them."""
    builder = SparkSession.builder.appName("plantlake")
    return builder.config(map=SETTINGS | (settings or {})).getOrCreate()


@contextmanager
def default_settings(spark: SparkSession, settings: dict[str, str]) -> Iterator[None]:
    """Temporarily apply SQL settings not already set. Holds a lock, so keep the block short."""
    with _settings_lock:
        unset_keys = [key for key in settings if spark.conf.get(key, None) is None]
        for key in unset_keys:
            spark.conf.set(key, settings[key])
        try:
            yield
        finally:
            for key in unset_keys:
                spark.conf.unset(key)


def session_with_defaults(
    spark: SparkSession, settings: dict[str, str]
) -> SparkSession:
    """Create a session with the configuration of ``spark``, using ``settings`` as defaults."""
    with _settings_lock:
        merged_settings = settings | spark.conf.getAll
    session = spark.newSession()
    for key, value in merged_settings.items() - session.conf.getAll.items():
        session.conf.set(key, value)
    return session


def is_local(spark: SparkSession) -> bool:
    """Return whether Spark runs in local mode, with all tasks in the driver JVM."""
    return spark.sparkContext.master.partition("[")[0] == "local"


def register_pickle_by_value(module_name: str) -> None:
    """Serialize a module's code with the tasks that use it, so executors need not install it."""
    cloudpickle.register_pickle_by_value(sys.modules[module_name])


def new_scratch_folder(spark: SparkSession, prefix: str) -> Folder:
    """Name a new folder under ``spark.checkpoint.dir``, which every executor can reach."""
    sc = spark.sparkContext
    with _scratch_lock:
        base_dir = spark.conf.get("spark.checkpoint.dir", None) or sc.getCheckpointDir()
        if base_dir is None:
            if not is_local(spark):
                raise RuntimeError(
                    "set spark.checkpoint.dir to a folder that all executors share"
                )
            sc.setCheckpointDir(tempfile.mkdtemp(prefix="plantlake-"))
            base_dir = sc.getCheckpointDir()
        if base_dir not in _scratch_workspaces:
            _scratch_workspaces[base_dir] = Workspace(
                Folder(spark, base_dir), "plantlake"
            )
        return Folder(spark, _scratch_workspaces[base_dir].path).unique(prefix)


def release_scratch() -> None:
    """Delete this process's scratch space. DataFrames backed by it become unreadable."""
    with _scratch_lock:
        while _scratch_workspaces:
            _scratch_workspaces.popitem()[1].remove_if_own()


def materialize(rows: DataFrame, *partition_by: str) -> DataFrame:
    """Write ``rows`` to shared scratch space and read them back, so they are computed only once.

    Unlike caching, this truncates the lineage, survives executor loss, supports column pruning on
    disk and gives the optimizer accurate size statistics.
    """
    return new_scratch_folder(rows.sparkSession, "step").store(rows, *partition_by)


def run_concurrently(
    spark: SparkSession, actions: Iterable[Callable[[], T]]
) -> list[T]:
    """Run independent Spark actions concurrently, so that small ones do not leave cores idle."""
    actions = [inheritable_thread_target(spark)(action) for action in actions]
    with ThreadPoolExecutor(max_workers=max(len(actions), 1)) as pool:
        futures = [pool.submit(action) for action in actions]
        return [future.result() for future in futures]
