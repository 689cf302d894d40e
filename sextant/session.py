"""Session settings and the shared work folder used by iterative and writing jobs."""

from __future__ import annotations

import uuid

from pyspark.sql import SparkSession

# Settings a cluster session should carry for these jobs. Adaptive execution
# re-plans joins from runtime sizes and splits skewed shuffle partitions, which
# the graph and automaton jobs rely on for hub vertices and sink states.
RECOMMENDED_CONF = {
    "spark.sql.adaptive.enabled": "true",
    "spark.sql.adaptive.coalescePartitions.enabled": "true",
    "spark.sql.adaptive.skewJoin.enabled": "true",
    "spark.sql.session.timeZone": "UTC",
    "spark.sql.execution.arrow.pyspark.enabled": "true",
    # Streaming state (one row per distinct word or signature) lives on disk
    # in RocksDB rather than in executor memory, so it can outgrow the heap.
    "spark.sql.streaming.stateStore.providerClass":
        "org.apache.spark.sql.execution.streaming.state.RocksDBStateStoreProvider",
}


def build_session(master: str | None = None, app_name: str = "sextant",
                  extra: dict | None = None) -> SparkSession:
    """Create (or reuse) a session with ``RECOMMENDED_CONF`` applied."""
    builder = SparkSession.builder.appName(app_name)
    if master:
        builder = builder.master(master)
    for key, value in {**RECOMMENDED_CONF, **(extra or {})}.items():
        builder = builder.config(key, value)
    return builder.getOrCreate()


def shared_root(spark: SparkSession) -> str:
    """The shared folder that iterative and publishing jobs write below.

    ``spark.checkpoint.dir`` is read first; a directory set through
    ``SparkContext.setCheckpointDir`` comes next (its parent, since Spark
    appends a per-application subfolder). A local session with neither uses
    ``<spark.sql.warehouse.dir>/_sextant``; on a cluster that may be a disk of one
    machine, so a missing setting is an error there. Iterative jobs keep their completed rounds here
    so that a rerun resumes instead of starting over, and publishing jobs write
    below it unless given an explicit folder.
    """
    root = spark.conf.get("spark.checkpoint.dir", None)
    if not root:
        current = spark.sparkContext.getCheckpointDir()
        if current:
            root = current.rstrip("/").rsplit("/", 1)[0]
    if not root:
        master = spark.sparkContext.master
        if not (master == "local" or master.startswith("local[")):
            raise ValueError("set spark.checkpoint.dir to a folder that the driver and all executors share")
        root = spark.conf.get("spark.sql.warehouse.dir").rstrip("/") + "/_sextant"
    return root.rstrip("/")


def job_folder(spark: SparkSession, job: str, output_dir: str | None = None) -> str:
    """A new, unique folder for one run of ``job``.

    Each run writes below its own folder, so nothing that already exists is
    ever replaced or removed.
    """
    base = (output_dir or f"{shared_root(spark)}/sextant-output").rstrip("/")
    return f"{base}/{job}/run-{uuid.uuid4().hex[:12]}"
