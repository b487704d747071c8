"""Session helpers: building a session and finding the shared work folder.

Jobs that must cut lineage, keep streaming state or write sink output use the
folder the cluster names in ``spark.checkpoint.dir``. It is read from the
session; only a local-mode session without one gets a fresh temporary folder.
"""

from __future__ import annotations

import re
import tempfile
import uuid

from pyspark.sql import SparkSession

_DEFAULTS = {
    "spark.ui.enabled": "false",
    "spark.sql.session.timeZone": "UTC",
    "spark.sql.adaptive.enabled": "true",
    "spark.sql.adaptive.coalescePartitions.enabled": "true",
    "spark.sql.adaptive.skewJoin.enabled": "true",
    "spark.sql.execution.arrow.pyspark.enabled": "true",
}


def build_session(master: str = "local[*]", shuffle_partitions: int = 8, **conf: str) -> SparkSession:
    """A session with UTC time, adaptive execution and the UI off."""
    builder = SparkSession.builder.master(master).appName("eventide")
    settings = dict(_DEFAULTS)
    settings["spark.sql.shuffle.partitions"] = str(shuffle_partitions)
    settings.update(conf)
    for key, value in settings.items():
        builder = builder.config(key, value)
    return builder.getOrCreate()


def shared_root(spark: SparkSession) -> str:
    """The cluster-wide folder for checkpoints and job output.

    Taken from ``spark.checkpoint.dir`` (or a directory already set with
    ``setCheckpointDir``). A local-mode session with neither gets a new
    temporary folder; a cluster session with neither is an error, since a
    machine-local folder is not visible to executors.
    """
    sc = spark.sparkContext
    root = sc.getConf().get("spark.checkpoint.dir", None)
    if not root:
        current = sc.getCheckpointDir()
        if current:
            return current.rstrip("/")
    if not root:
        if not sc.master.startswith("local"):
            raise RuntimeError("set spark.checkpoint.dir to a folder shared by the cluster")
        root = tempfile.mkdtemp(prefix="eventide-")
    if not sc.getCheckpointDir():
        sc.setCheckpointDir(root)
    return root.rstrip("/")


def new_work_dir(spark: SparkSession, job: str) -> str:
    """A fresh, unique folder under the shared root for one run of ``job``."""
    return f"{shared_root(spark)}/eventide/{job}/{uuid.uuid4().hex}"


def plain_path(folder: str) -> str:
    """``folder`` without a ``file:`` scheme, for libraries that open paths themselves."""
    return re.sub(r"^file:(//)?(?=/)", "", folder)
