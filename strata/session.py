"""Session helpers: a local session for tests and small runs, and the shared working folder.

Jobs that cut lineage or write intermediate tables use the folder named by the session's
checkpoint directory, which a cluster points at shared storage. Only when none is configured
(local runs and tests) do the helpers pick a local folder themselves.
"""

from __future__ import annotations

import re
import tempfile
import uuid

from pyspark.sql import SparkSession

LOCAL_CONF = {
    "spark.sql.shuffle.partitions": "8",
    "spark.sql.adaptive.enabled": "true",
    "spark.sql.adaptive.coalescePartitions.enabled": "true",
    "spark.sql.adaptive.skewJoin.enabled": "true",
    "spark.sql.session.timeZone": "UTC",
    "spark.ui.enabled": "false",
    "spark.ui.showConsoleProgress": "false",
    "spark.sql.execution.arrow.pyspark.enabled": "true",
}


def local_session(app: str = "strata", cores: str = "*", **conf: str) -> SparkSession:
    """A local session with small shuffle sizes, UTC time, no web UI, and its catalog's
    database folders in a temporary folder rather than the working directory."""
    builder = SparkSession.builder.master(f"local[{cores}]").appName(app)
    settings = {**LOCAL_CONF, **conf}
    settings.setdefault("spark.sql.warehouse.dir", tempfile.mkdtemp(prefix="strata-warehouse-"))
    for key, value in settings.items():
        builder = builder.config(key, value)
    spark = builder.getOrCreate()
    spark.sparkContext.setLogLevel("ERROR")
    return spark


def shared_dir(spark: SparkSession) -> str:
    """The session's checkpoint directory; sets a local one only when none is configured and
    the session is a local one. On a cluster a machine-local folder would lose data, so it is an error.

    Sessions without a reachable SparkContext (Spark Connect) must name it in
    `spark.checkpoint.dir`."""
    try:
        sc = spark.sparkContext
    except Exception:
        sc = None
    if sc is None:
        configured = spark.conf.get("spark.checkpoint.dir", None)
        if not configured:
            raise RuntimeError("spark.checkpoint.dir must name a shared folder for this session")
        return configured.rstrip("/")
    current = sc.getCheckpointDir()
    if current:
        return current.rstrip("/")
    if not re.match(r"local(\[|$)", sc.master):
        raise RuntimeError("spark.checkpoint.dir must name a folder that all executors share")
    sc.setCheckpointDir(tempfile.mkdtemp(prefix="strata-shared-"))
    return sc.getCheckpointDir().rstrip("/")


def fresh_path(spark: SparkSession, name: str) -> str:
    """A new, unused folder path under the shared directory."""
    return f"{shared_dir(spark)}/{name}-{uuid.uuid4().hex[:12]}"
