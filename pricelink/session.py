"""Spark session settings and the shared work folder.

Jobs that write intermediate state (streaming checkpoints, archives, page
stores) put it under the folder the cluster names in ``spark.checkpoint.dir``.
Only a local session without that setting gets a private scratch folder.
"""

from __future__ import annotations

import os
import tempfile
import uuid

from pyspark.sql import DataFrame, SparkSession

DEFAULT_CONF = {
    "spark.sql.adaptive.enabled": "true",
    "spark.sql.adaptive.coalescePartitions.enabled": "true",
    "spark.sql.adaptive.skewJoin.enabled": "true",
    "spark.sql.session.timeZone": "UTC",
    "spark.ui.enabled": "false",
    "spark.sql.execution.arrow.pyspark.enabled": "true",
}


def build_session(master: str = "local[*]", shuffle_partitions: int = 8,
                  app_name: str = "pricelink", extra: dict | None = None) -> SparkSession:
    """Create (or get) a session with the settings the jobs are tuned for."""
    builder = SparkSession.builder.master(master).appName(app_name)
    conf = dict(DEFAULT_CONF)
    conf["spark.sql.shuffle.partitions"] = str(shuffle_partitions)
    conf.update(extra or {})
    for key, value in conf.items():
        builder = builder.config(key, value)
    spark = builder.getOrCreate()
    spark.sparkContext.setLogLevel("ERROR")
    return spark


def _is_local(spark: SparkSession) -> bool:
    return spark.sparkContext.master.startswith("local")


def shared_work_dir(spark: SparkSession) -> str:
    """The cluster-wide folder for checkpoints and written intermediate tables.

    Read from ``spark.checkpoint.dir``. A local session without the setting
    gets a fresh scratch folder, which is then recorded as the session's
    checkpoint folder; a cluster session without it is an error, since a
    machine-local folder is not visible to every executor.
    """
    sc = spark.sparkContext
    configured = sc.getConf().get("spark.checkpoint.dir", None) or sc.getCheckpointDir()
    if configured:
        return configured.rstrip("/")
    if not _is_local(spark):
        raise RuntimeError("set spark.checkpoint.dir to a folder shared by the cluster")
    scratch = tempfile.mkdtemp(prefix="pricelink-")
    sc.setCheckpointDir(scratch)
    return sc.getCheckpointDir().rstrip("/")


def run_folder(spark: SparkSession, job: str) -> str:
    """A new, unique folder under the shared work folder for one run of a job."""
    return os.path.join(shared_work_dir(spark), job, uuid.uuid4().hex)


def checkpointed(rows: DataFrame) -> DataFrame:
    """``rows``, computed once and stored in the shared work folder.

    Later steps read them from there, also after an executor is lost, and their
    plans begin here instead of repeating every step before.
    """
    context = rows.sparkSession.sparkContext
    folder = shared_work_dir(rows.sparkSession)
    if not context.getCheckpointDir():
        context.setCheckpointDir(folder)
    return rows.checkpoint()
