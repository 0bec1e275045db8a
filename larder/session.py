"""Session construction and the shared working folder.

Jobs that write intermediate tables or streaming checkpoints put them under
the folder the cluster names in ``spark.checkpoint.dir``. Only a local
session without that setting gets a private temporary folder.
"""

from __future__ import annotations

import os
import tempfile
import uuid

from pyspark.sql import SparkSession

CHECKPOINT_CONF = "spark.checkpoint.dir"


def build_session(app: str = "larder", master: str | None = None,
                  shuffle_partitions: int | None = None,
                  extra: dict[str, str] | None = None) -> SparkSession:
    """A session with adaptive execution on and the web UI off."""
    builder = SparkSession.builder.appName(app)
    if master:
        builder = builder.master(master)
    conf = {
        "spark.ui.enabled": "false",
        "spark.ui.showConsoleProgress": "false",
        "spark.sql.adaptive.enabled": "true",
        "spark.sql.adaptive.coalescePartitions.enabled": "true",
        "spark.sql.adaptive.skewJoin.enabled": "true",
        "spark.sql.session.timeZone": "UTC",
    }
    if shuffle_partitions:
        conf["spark.sql.shuffle.partitions"] = str(shuffle_partitions)
    conf.update(extra or {})
    for key, value in conf.items():
        builder = builder.config(key, value)
    return builder.getOrCreate()


def _is_local(spark: SparkSession) -> bool:
    return spark.sparkContext.master.startswith("local")


def _on_one_machine(path: str) -> bool:
    """Whether a path lies in this machine's folder for temporary files."""
    local = path.removeprefix("file:")
    return "://" not in path.removeprefix("file://") and \
        os.path.abspath(local).startswith(os.path.abspath(tempfile.gettempdir()) + os.sep)


def checkpoint_root(spark: SparkSession) -> str:
    """The shared folder for checkpoints and written intermediate tables.

    Read from ``spark.checkpoint.dir``. A local session without it gets a
    fresh temporary folder; a cluster session without it is an error, since
    a machine-local folder would not survive the loss of an executor.
    """
    root = spark.conf.get(CHECKPOINT_CONF, None) or spark.sparkContext.getCheckpointDir()
    if not root:
        if not _is_local(spark):
            raise RuntimeError(f"set {CHECKPOINT_CONF} to a shared folder for this job")
        root = tempfile.mkdtemp(prefix="larder-")
    elif not _is_local(spark) and _on_one_machine(root):
        raise RuntimeError(f"{CHECKPOINT_CONF} names a temporary folder of one machine: {root}")
    if spark.sparkContext.getCheckpointDir() is None:
        spark.sparkContext.setCheckpointDir(root)
    return root.rstrip("/")


def new_work_dir(spark: SparkSession, purpose: str) -> str:
    """A fresh, unique path under the checkpoint root, for Spark to create on writing."""
    root = checkpoint_root(spark)
    return f"{root}/{purpose}-{uuid.uuid4().hex[:12]}"


def materialize(df, purpose: str):
    """Write ``df`` as Parquet under the checkpoint root and read it back.

    Cuts the lineage like ``checkpoint()`` but computes the plan once; the
    table lives in the shared folder, so it survives the loss of executors.
    """
    path = new_work_dir(df.sparkSession, purpose)
    df.write.mode("overwrite").parquet(path)
    return df.sparkSession.read.parquet(path)


def report_dir(spark: SparkSession) -> str:
    """Where jobs write their tables unless they are told another folder."""
    return f"{checkpoint_root(spark)}/reports"
