"""Session-level helpers: where jobs write, and how lineage is cut."""

from __future__ import annotations

import uuid

from pyspark import StorageLevel
from pyspark.sql import DataFrame, SparkSession

OUTPUT_DIR_KEY = "featurewright.output.dir"


def _join(base: str, *parts: str) -> str:
    return "/".join([base.rstrip("/"), *[p.strip("/") for p in parts]])


def shared_dir(spark: SparkSession) -> str | None:
    """The folder for intermediate data that driver and executors share, if one is set."""
    return spark.conf.get("spark.checkpoint.dir", None) or spark.sparkContext.getCheckpointDir()


def output_root(spark: SparkSession) -> str:
    """Shared folder for job outputs.

    Taken from ``featurewright.output.dir`` when set, else a subfolder of the cluster's
    checkpoint folder. Only a local session, whose tasks share the driver's disk, may do
    without either; it writes to its SQL warehouse folder.
    """
    explicit = spark.conf.get(OUTPUT_DIR_KEY, None)
    if explicit:
        return explicit
    shared = shared_dir(spark)
    if not shared:
        master = spark.sparkContext.master
        if not master.startswith("local") or master.startswith("local-cluster"):
            raise ValueError(f"set {OUTPUT_DIR_KEY} or spark.checkpoint.dir to a folder that all machines share")
        shared = spark.conf.get("spark.sql.warehouse.dir")
    return _join(shared, "featurewright-output")


def new_run_dir(spark: SparkSession, job: str) -> str:
    """A fresh, never-before-used folder for one run of ``job``.

    Every run writes into its own folder, so a rerun replaces what readers see
    without appending to or deleting an earlier run's files.
    """
    return _join(output_root(spark), job, uuid.uuid4().hex)


def materialize(df: DataFrame) -> DataFrame:
    """Cut lineage before a frame is reused many times (k-fold fits, searches).

    Uses a reliable checkpoint in ``spark.checkpoint.dir`` when the cluster
    names one, so a lost executor does not force recomputing the whole plan;
    otherwise falls back to a memory-and-disk persist.
    """
    spark = df.sparkSession
    shared = shared_dir(spark)
    if shared:
        if spark.sparkContext.getCheckpointDir() is None:
            spark.sparkContext.setCheckpointDir(shared)
        return df.checkpoint(eager=True)
    out = df.persist(StorageLevel.MEMORY_AND_DISK)
    out.count()
    return out
