"""Session construction and the shared work folder.

Jobs that must survive the loss of executors cut lineage into the shared folder
the cluster names in ``spark.checkpoint.dir``. The library reads that setting;
on a cluster it never invents a machine-local folder.
"""

from __future__ import annotations

import tempfile
import uuid

from pyspark.sql import SparkSession

DEFAULT_CONF = {
    "spark.sql.session.timeZone": "UTC",
    "spark.sql.adaptive.enabled": "true",
    "spark.sql.adaptive.coalescePartitions.enabled": "true",
    "spark.sql.adaptive.skewJoin.enabled": "true",
    "spark.sql.execution.arrow.pyspark.enabled": "true",
    "spark.ui.enabled": "false",
}


def build_session(app_name: str = "reelrank", master: str | None = None, **conf: str) -> SparkSession:
    """Return a session with the settings the operators assume (UTC, AQE on)."""
    builder = SparkSession.builder.appName(app_name)
    if master:
        builder = builder.master(master)
    for key, value in {**DEFAULT_CONF, **conf}.items():
        builder = builder.config(key, value)
    return builder.getOrCreate()


_LOCAL_ROOTS: dict[str, str] = {}


def checkpoint_root(spark: SparkSession) -> str:
    """The shared folder named by ``spark.checkpoint.dir``.

    On a cluster the setting must name a folder every executor can reach; the
    library never invents one there and raises instead. A local-mode session
    (one machine, e.g. a test) without the setting gets a fresh folder of its
    own for the life of the application.
    """
    root = spark.conf.get("spark.checkpoint.dir", None)
    if not root:
        sc = spark.sparkContext
        if not sc.master.startswith("local"):
            raise RuntimeError("spark.checkpoint.dir is not set; name a shared folder for job outputs")
        root = _LOCAL_ROOTS.get(sc.applicationId)
        if root is None:
            root = tempfile.mkdtemp(prefix="reelrank-work-")
            _LOCAL_ROOTS[sc.applicationId] = root
    if not spark.sparkContext.getCheckpointDir():
        spark.sparkContext.setCheckpointDir(f"{root.rstrip('/')}/rdd")
    return root.rstrip("/")


def run_folder(spark: SparkSession, job: str) -> str:
    """A new folder under the shared root for one run of ``job``; nothing in it exists yet."""
    return f"{checkpoint_root(spark)}/reelrank/{job}-{uuid.uuid4().hex[:12]}"
