"""Spark session setup, scoped configuration and the cluster's shared scratch directory."""

from __future__ import annotations

import tempfile
import uuid
from collections.abc import Iterator, Mapping
from contextlib import contextmanager

from pyspark.sql import DataFrame, SparkSession

CHECKPOINT_DIR = "spark.checkpoint.dir"
_SHUFFLE_CLEANUP_KEY = "spark.sql.classic.shuffleDependency.fileCleanup.enabled"

# Recommended settings for running the jobs. None of them affect results.
SESSION_DEFAULTS = {
    "spark.ui.enabled": "false",
    "spark.sql.session.timeZone": "UTC",
    "spark.sql.adaptive.enabled": "true",
    "spark.sql.adaptive.forceOptimizeSkewedJoin": "true",
    "spark.cleaner.referenceTracking.cleanCheckpoints": "true",
    "spark.python.sql.dataFrameDebugging.enabled": "false",
    # Every refresh and micro-batch reruns the same plans, so keep their generated code cached.
    "spark.sql.codegen.cache.maxEntries": "2000",
    "spark.sql.artifact.isolation.enabled": "false",
}


def get_session(
    app_name: str = "tickloom", conf: Mapping[str, str] | None = None
) -> SparkSession:
    """Get or create a session with the recommended settings, overridden by ``conf``."""
    settings = {**SESSION_DEFAULTS, **(conf or {})}
    return SparkSession.builder.appName(app_name).config(map=settings).getOrCreate()


@contextmanager
def session_settings(
    spark: SparkSession, settings: Mapping[str, str]
) -> Iterator[None]:
    """Temporarily apply SQL settings, restoring the previous values on exit."""
    previous = {name: spark.conf.get(name, None) for name in settings}
    changed = [name for name in settings if previous[name] != settings[name]]
    try:
        for name in changed:
            spark.conf.set(name, settings[name])
        yield
    finally:
        for name in changed:
            if previous[name] is None:
                spark.conf.unset(name)
            else:
                spark.conf.set(name, previous[name])


def get_shared_scratch_dir(spark: SparkSession) -> str:
    """Return the scratch directory shared by all executors, set by ``spark.checkpoint.dir``.

    The setting is optional only in local mode, which falls back to a temporary directory.
    """
    context = spark.sparkContext
    scratch_dir = spark.conf.get(CHECKPOINT_DIR, None) or context.getCheckpointDir()
    if not scratch_dir:
        if context.master.partition("[")[0] != "local":
            raise RuntimeError(
                f"set {CHECKPOINT_DIR} to a folder that all executors share"
            )
        scratch_dir = tempfile.mkdtemp(prefix="tickloom-")
    if not context.getCheckpointDir():
        context.setCheckpointDir(scratch_dir)
    return scratch_dir.rstrip("/")


def new_workspace(spark: SparkSession) -> str:
    """Return a unique path under the shared scratch directory."""
    return f"{get_shared_scratch_dir(spark)}/tickloom-{uuid.uuid4().hex}"


def checkpoint(df: DataFrame, release_shuffles: bool = False) -> DataFrame:
    """Eagerly checkpoint ``df`` to the shared directory so that it survives executor loss.

    With ``release_shuffles``, Spark deletes upstream shuffle files immediately rather than at the
    next garbage collection, so they don't accumulate on executor disks during a long job.
    """
    get_shared_scratch_dir(df.sparkSession)
    if not release_shuffles:
        return df.checkpoint()
    with session_settings(df.sparkSession, {_SHUFFLE_CLEANUP_KEY: "true"}):
        # Spark reads this setting when a DataFrame is created, so create a new one.
        return df.select("*").checkpoint()
