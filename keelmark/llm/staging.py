"""Staging tables for the intermediate results of long-running jobs."""

from __future__ import annotations

from pyspark.sql import DataFrame

from keelmark.sources.scratch import materialize

_SHUFFLE_CLEANUP_CONF = "spark.sql.classic.shuffleDependency.fileCleanup.enabled"


def stage(frame: DataFrame) -> DataFrame:
    """Materialize ``frame`` to shared storage, enabling shuffle file cleanup unless it is already configured.

    The shuffle files are never read again, and keeping them would require disk space for all steps at once.
    """
    conf = frame.sparkSession.conf
    if conf.get(_SHUFFLE_CLEANUP_CONF, None) is not None:
        return materialize(frame)
    conf.set(_SHUFFLE_CLEANUP_CONF, "true")
    try:
        return materialize(frame)
    finally:
        conf.unset(_SHUFFLE_CLEANUP_CONF)
