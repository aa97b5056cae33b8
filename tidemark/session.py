"""Session settings and shared storage locations.

Jobs that write datasets put them under the shared folder that the cluster
names in ``spark.checkpoint.dir``; the library reads that setting and never
invents a machine-local location of its own.
"""

from __future__ import annotations

import datetime as dt
import uuid

from pyspark.sql import SparkSession

# Settings the library relies on: UTC session time, AQE for runtime
# re-planning of joins and skewed partitions.
RECOMMENDED_CONF = {
    "spark.sql.session.timeZone": "UTC",
    "spark.sql.adaptive.enabled": "true",
    "spark.sql.adaptive.coalescePartitions.enabled": "true",
    "spark.sql.adaptive.skewJoin.enabled": "true",
}


def configure(spark: SparkSession) -> SparkSession:
    """Apply the settings the library's semantics depend on (UTC times)."""
    for k, v in RECOMMENDED_CONF.items():
        spark.conf.set(k, v)
    return spark


def checkpoint_root(spark: SparkSession) -> str:
    """The cluster's shared checkpoint folder, from ``spark.checkpoint.dir``."""
    root = spark.conf.get("spark.checkpoint.dir", None)
    if not root:
        root = spark.sparkContext.getCheckpointDir()
    if not root:
        raise RuntimeError(
            "spark.checkpoint.dir is not set; point it at shared storage so that "
            "written datasets and streaming progress survive executor loss"
        )
    return root.rstrip("/")


def fresh_root(spark: SparkSession, label: str) -> str:
    """A new, unique folder under the shared checkpoint root for one run."""
    stamp = dt.datetime.now(dt.timezone.utc).strftime("%Y%m%dT%H%M%S")
    return f"{checkpoint_root(spark)}/tidemark/{label}-{stamp}-{uuid.uuid4().hex[:8]}"


def run_clock() -> dt.datetime:
    """The processing clock of one run: one instant shared by all its rows."""
    return dt.datetime.now(dt.timezone.utc)


def path_exists(spark: SparkSession, path: str) -> bool:
    """Whether a file or folder exists, in any store that Spark reads."""
    target = spark._jvm.org.apache.hadoop.fs.Path(path)
    return target.getFileSystem(spark._jsc.hadoopConfiguration()).exists(target)


def finished(spark: SparkSession, path: str) -> list[int]:
    """Numbers n of the completely written datasets ``<path>/<name>=<n>``, ascending."""
    if not path_exists(spark, path):
        return []
    folder = spark._jvm.org.apache.hadoop.fs.Path(path)
    names = [f.getPath().getName() for f in folder.getFileSystem(spark._jsc.hadoopConfiguration()).listStatus(folder)]
    return sorted(int(n.split("=")[1]) for n in names if "=" in n and path_exists(spark, f"{path}/{n}/_SUCCESS"))
