"""Session settings and the shared folder jobs write to."""

from __future__ import annotations

import tempfile
import uuid
from collections.abc import Iterator
from contextlib import contextmanager

from pyspark.sql import SparkSession

# For folders of many small files: Spark lists them by up to 10,000 tasks, each of which takes longer
# to start than to list some thousand files, and a stream archives what it has read in one thread.
MANY_FILES_CONF = {
    "spark.sql.sources.parallelPartitionDiscovery.parallelism": "200",
    "spark.sql.streaming.fileSource.cleaner.numThreads": "8",
}
# Settings the jobs are planned for. Adaptive execution re-plans joins and
# partition counts from measured sizes and splits skewed shuffle partitions.
RECOMMENDED_CONF = MANY_FILES_CONF | {
    "spark.sql.session.timeZone": "UTC",
    "spark.sql.adaptive.enabled": "true",
    "spark.sql.adaptive.coalescePartitions.enabled": "true",
    "spark.sql.adaptive.skewJoin.enabled": "true",
    "spark.sql.sources.partitionOverwriteMode": "dynamic",
    "spark.ui.enabled": "false",
}


def build_session(master: str | None = None, app_name: str = "tickstar",
                  conf: dict[str, str] | None = None) -> SparkSession:
    """A session with the recommended settings, plus ``conf`` on top."""
    builder = SparkSession.builder.appName(app_name)
    if master:
        builder = builder.master(master)
    for k, v in {**RECOMMENDED_CONF, **(conf or {})}.items():
        builder = builder.config(k, v)
    return builder.getOrCreate()


@contextmanager
def settings(spark: SparkSession, conf: dict[str, str]) -> Iterator[None]:
    """Session settings that hold for a ``with`` block."""
    before = {key: spark.conf.get(key, None) for key in conf}
    try:
        for key, value in conf.items():
            spark.conf.set(key, value)
        yield
    finally:
        for key, value in before.items():
            spark.conf.unset(key) if value is None else spark.conf.set(key, value)


def shared_dir(spark: SparkSession) -> str:
    """The cluster's shared folder for checkpoints and job tables.

    Read from ``spark.checkpoint.dir`` (or the context's checkpoint folder).
    Only a local-mode session without one gets a fresh local folder, which
    also becomes its checkpoint folder; a cluster session without one is an
    error, since executors cannot share a machine-local folder.
    """
    sc = spark.sparkContext
    configured = sc.getConf().get("spark.checkpoint.dir", None) or sc.getCheckpointDir()
    if configured:
        return configured.rstrip("/")
    if not sc.master.startswith("local"):
        raise RuntimeError("set spark.checkpoint.dir to a folder every executor can reach")
    local = tempfile.mkdtemp(prefix="tickstar-")
    sc.setCheckpointDir(local)
    return local


def run_dir(spark: SparkSession, label: str) -> str:
    """A new folder for one run of a job, under the shared folder."""
    return f"{shared_dir(spark)}/tickstar-runs/{label}-{uuid.uuid4().hex[:12]}"
