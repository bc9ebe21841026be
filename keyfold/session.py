"""Session helpers: where jobs keep checkpoints and intermediate tables.

Jobs that must cut lineage or keep streaming state use the shared folder that
the cluster names in ``spark.checkpoint.dir``.  The library never invents a
machine-local temporary folder; without the setting, jobs fail on a cluster,
and in local mode use a folder inside the session's warehouse.
"""

from __future__ import annotations

import functools
import uuid
from collections.abc import Callable

from pyspark.sql import SparkSession


def checkpoint_root(spark: SparkSession) -> str:
    """The shared checkpoint folder of the session.

    ``spark.checkpoint.dir`` when set (or the context's checkpoint folder);
    otherwise, in local mode only, a folder inside the session's warehouse.
    """
    root = spark.conf.get("spark.checkpoint.dir", None)
    if not root:
        jdir = spark.sparkContext._jsc.sc().getCheckpointDir()
        root = jdir.get() if jdir.isDefined() else None
    if not root:
        if not spark.sparkContext.master.startswith("local"):
            raise ValueError("set spark.checkpoint.dir to a folder that the driver and all executors share")
        root = spark.conf.get("spark.sql.warehouse.dir").rstrip("/") + "/_keyfold_checkpoints"
    return root.rstrip("/")


def ensure_checkpoint_dir(spark: SparkSession) -> str:
    """Make ``Dataset.checkpoint()`` write into the session's shared folder."""
    root = checkpoint_root(spark)
    jdir = spark.sparkContext._jsc.sc().getCheckpointDir()
    if not jdir.isDefined():
        spark.sparkContext.setCheckpointDir(root + "/rdd")
    return root


def scratch_dir(spark: SparkSession, name: str) -> str:
    """A fresh folder under the checkpoint root for one run of one job."""
    return f"{checkpoint_root(spark)}/{name}-{uuid.uuid4().hex[:12]}"


def ship_with_tasks(module) -> None:
    """Send a module's functions to Python workers by value.

    Functions that run inside tasks (Arrow batch steps, stateful stream
    functions) then need no installed copy of this package on the workers.
    """
    from pyspark import cloudpickle

    cloudpickle.register_pickle_by_value(module)


#: Makes Spark delete a query's shuffle files as soon as the query is done.
SHUFFLE_CLEANUP = "spark.sql.classic.shuffleDependency.fileCleanup.enabled"


def frees_shuffle_files(job: Callable) -> Callable:
    """Decorator for jobs of many steps, with the session as first argument: each step's shuffle files go when it is done.

    Such jobs store what later steps need, so the files would only fill the
    executors' disks until the driver collects its garbage.  A result that is
    computed twice is computed in full both times.
    """
    @functools.wraps(job)
    def run(spark: SparkSession, *args, **kwargs):
        before = spark.conf.get(SHUFFLE_CLEANUP, "false")
        spark.conf.set(SHUFFLE_CLEANUP, "true")
        try:
            return job(spark, *args, **kwargs)
        finally:
            spark.conf.set(SHUFFLE_CLEANUP, before)
    return run
