"""Disk space of operations that work in several steps."""

from __future__ import annotations

from collections.abc import Iterator
from contextlib import contextmanager

from pyspark.sql import SparkSession

_CLEANUP = "spark.sql.classic.shuffleDependency.fileCleanup.enabled"


@contextmanager
def shuffles_freed(spark: SparkSession) -> Iterator[None]:
    """Delete each job's shuffle files as soon as it ends, rather than when the driver next collects garbage.

    For steps that end in a checkpoint, after which nothing reads these files again.  Other jobs of the session
    that run meanwhile stay correct: should they need such a file later, Spark computes it again.
    """
    before = spark.conf.get(_CLEANUP, None)
    spark.conf.set(_CLEANUP, "true")
    try:
        yield
    finally:
        if before is None:
            spark.conf.unset(_CLEANUP)
        else:
            spark.conf.set(_CLEANUP, before)
