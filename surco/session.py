"""Session settings every job relies on and the shared work folder.

Jobs use UTC for all calendar arithmetic (hours, days) and write their outputs
under the cluster's shared checkpoint folder (``spark.checkpoint.dir``), never
in a machine-local temporary folder.
"""

from __future__ import annotations

import uuid

from pyspark.sql import SparkSession


# Adaptive execution: re-plan joins from runtime sizes, split skewed shuffle
# partitions (a hot device) and coalesce small ones.
ADAPTIVE = {
    "spark.sql.adaptive.enabled": "true",
    "spark.sql.adaptive.skewJoin.enabled": "true",
    "spark.sql.adaptive.coalescePartitions.enabled": "true",
}


# Tables with a folder per hour have many folders; each listing task takes several.
LISTING = {"spark.sql.sources.parallelPartitionDiscovery.parallelism": "64"}


def prepare_session(spark: SparkSession) -> SparkSession:
    """Apply the settings the jobs depend on to an existing session."""
    spark.conf.set("spark.sql.session.timeZone", "UTC")
    for k, v in (ADAPTIVE | LISTING).items():
        spark.conf.set(k, v)
    return spark


def shared_folder(spark: SparkSession) -> str:
    """The shared folder the cluster names in ``spark.checkpoint.dir``.

    ``SparkContext.getCheckpointDir`` reflects the setting once the context has
    applied it; the configuration value is read as well so a folder configured
    at start-up is found either way.
    """
    sc = spark.sparkContext
    folder = sc.getConf().get("spark.checkpoint.dir", None)
    if not folder:
        current = sc.getCheckpointDir()
        if current:
            folder = current.rsplit("/", 1)[0]
    if not folder:
        raise RuntimeError(
            "spark.checkpoint.dir is not set; jobs write their tables and "
            "checkpoints under that shared folder"
        )
    return folder.rstrip("/")


def new_workspace(spark: SparkSession, name: str) -> str:
    """A fresh folder under the shared folder for one run of one job."""
    return f"{shared_folder(spark)}/surco/{name}/{uuid.uuid4().hex}"
