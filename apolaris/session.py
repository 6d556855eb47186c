"""Spark session setup, shared scratch space and concurrent job execution."""

from __future__ import annotations

import tempfile
from collections.abc import Callable, Iterator, Mapping
from concurrent.futures import ThreadPoolExecutor
from contextlib import ExitStack, contextmanager
from contextvars import ContextVar, copy_context
from typing import Any

from pyspark import inheritable_thread_target
from pyspark.sql import SparkSession

from apolaris.sources.filesystem import TemporaryFolder

CHECKPOINT_SETTING = "spark.checkpoint.dir"

# None of these settings affect results, so the library also works with an externally created session.
RECOMMENDED_SETTINGS = {
    "spark.ui.enabled": "false",
    "spark.sql.session.timeZone": "UTC",
    "spark.sql.adaptive.enabled": "true",
    "spark.sql.adaptive.forceOptimizeSkewedJoin": "true",
    "spark.cleaner.referenceTracking.cleanCheckpoints": "true",
    "spark.python.sql.dataFrameDebugging.enabled": "false",
}

_SCRATCH_SCOPE: ContextVar[ExitStack | None] = ContextVar("scratch_scope", default=None)


def build_session(
    master: str | None = None, settings: Mapping[str, str] | None = None
) -> SparkSession:
    """Get or create a session with the recommended settings, overridden by ``settings``."""
    builder = SparkSession.builder.appName("apolaris").config(
        map={**RECOMMENDED_SETTINGS, **(settings or {})}
    )
    return (builder.master(master) if master else builder).getOrCreate()


def is_local_mode(spark: SparkSession) -> bool:
    """Return whether the session runs in local mode rather than on a cluster."""
    return spark.sparkContext.master.partition("[")[0] == "local"


def get_shared_folder(spark: SparkSession) -> str:
    """This application's folder under ``spark.checkpoint.dir``, which outlives any executor.

    Only a single-machine session may fall back on a temporary folder, which goes when the application ends.
    """
    sc = spark.sparkContext
    if sc.getCheckpointDir() is None:
        configured_dir = spark.conf.get(CHECKPOINT_SETTING, None)
        if not configured_dir and not is_local_mode(spark):
            raise RuntimeError(
                f"set {CHECKPOINT_SETTING} to a folder that every executor can reach"
            )
        sc.setCheckpointDir(
            configured_dir
            or TemporaryFolder(spark, tempfile.gettempdir(), "apolaris").location
        )
    return sc.getCheckpointDir()


def create_scratch_space(spark: SparkSession, label: str) -> TemporaryFolder:
    """Create an empty folder in shared storage. It is deleted when the application or the ``scratch_scope`` ends."""
    folder = TemporaryFolder(spark, get_shared_folder(spark), label)
    if scope := _SCRATCH_SCOPE.get():
        scope.callback(folder.remove)
    return folder


def create_scratch_folder(spark: SparkSession, label: str) -> str:
    """Create a folder with ``create_scratch_space`` and return its location."""
    return create_scratch_space(spark, label).location


@contextmanager
def scratch_scope() -> Iterator[None]:
    """On exit, delete the scratch folders created in the block, so they do not accumulate in a long-running job."""
    with ExitStack() as scope:
        scope.callback(_SCRATCH_SCOPE.reset, _SCRATCH_SCOPE.set(scope))
        yield


def run_concurrently(spark: SparkSession, *jobs: Callable[[], Any]) -> list[Any]:
    """Run independent Spark jobs concurrently, so that one job's straggler tasks do not leave the cluster idle.

    Returns results in submission order. If any jobs fail, all are awaited and the first error in that order is raised.
    """
    if len(jobs) < 2:
        return [job() for job in jobs]
    with ThreadPoolExecutor(len(jobs)) as pool:
        futures = [
            pool.submit(copy_context().run, inheritable_thread_target(spark)(job))
            for job in jobs
        ]
    return [future.result() for future in futures]
