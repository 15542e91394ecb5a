"""Session helpers: where jobs write intermediate and output folders.

Jobs write their outputs, rejects and streaming checkpoints under the shared folder that
the cluster names in ``spark.checkpoint.dir``, so every executor can reach them and they
survive the loss of any one machine. Only a local-mode session without that setting
(tests, a laptop) gets a fresh temporary folder of its own.
"""

from __future__ import annotations

import tempfile
import uuid

from pyspark.sql import SparkSession


def scratch_root(spark: SparkSession) -> str:
    """The shared folder for job outputs: ``spark.checkpoint.dir`` of the session."""
    sc = spark.sparkContext
    configured = sc.getConf().get("spark.checkpoint.dir")
    if configured:
        return configured.rstrip("/")
    current = sc.getCheckpointDir()
    if current:
        return current.rstrip("/")
    if not sc.master.startswith("local"):
        raise RuntimeError(
            "spark.checkpoint.dir is not set; jobs need a folder shared by all executors"
        )
    local = tempfile.mkdtemp(prefix="recordkit-")
    sc.setCheckpointDir(local)
    return sc.getCheckpointDir().rstrip("/")


def new_output_dir(spark: SparkSession, job: str) -> str:
    """A folder path that does not exist yet, for one run of ``job``."""
    return f"{scratch_root(spark)}/{job}/{uuid.uuid4().hex}"


def local_session(cores: int = 8, shuffle_partitions: int = 8) -> SparkSession:
    """A local session with the settings the jobs are tuned for (tests, command line)."""
    return (
        SparkSession.builder.master(f"local[{cores}]")
        .appName("recordkit")
        .config("spark.sql.shuffle.partitions", str(shuffle_partitions))
        .config("spark.sql.adaptive.enabled", "true")
        .config("spark.sql.adaptive.skewJoin.enabled", "true")
        .config("spark.sql.session.timeZone", "UTC")
        .config("spark.ui.enabled", "false")
        .config("spark.driver.memory", "8g")
        .getOrCreate()
    )
