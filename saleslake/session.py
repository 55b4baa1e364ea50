"""Session settings and the shared work folder.

Jobs that write (raw datasets, catalog databases, stream checkpoints, JSON
exports) put their files under the folder the cluster names in
``spark.checkpoint.dir``, which must be visible to every executor (HDFS, S3,
a shared mount). It is read from the session; only a ``local`` master
without the setting gets a fresh folder of its own.
"""

from __future__ import annotations

import hashlib
import tempfile

from pyspark.sql import SparkSession

# Settings a cluster session should carry for these jobs; all are runtime SQL settings.
RECOMMENDED_SQL_CONF = {
    "spark.sql.adaptive.enabled": "true",
    "spark.sql.adaptive.coalescePartitions.enabled": "true",
    "spark.sql.adaptive.skewJoin.enabled": "true",
    "spark.sql.session.timeZone": "UTC",
}


def build_session(master: str | None = None, app_name: str = "saleslake", shuffle_partitions: int | None = None, **conf: str) -> SparkSession:
    """A session with adaptive execution, UTC time zone and no web UI."""
    builder = SparkSession.builder.appName(app_name).config("spark.ui.enabled", "false")
    if master:
        builder = builder.master(master)
    for k, v in RECOMMENDED_SQL_CONF.items():
        builder = builder.config(k, v)
    if shuffle_partitions:
        builder = builder.config("spark.sql.shuffle.partitions", str(shuffle_partitions))
    for k, v in conf.items():
        builder = builder.config(k.replace("_", "."), v)
    return builder.getOrCreate()


def checkpoint_root(spark: SparkSession) -> str:
    """The shared checkpoint folder of the session.

    Uses the folder set on the SparkContext, else ``spark.checkpoint.dir``.
    A local master without either gets a new temporary folder; a cluster
    without one is an error, since a machine-local folder is not shared.
    """
    sc = spark.sparkContext
    current = sc.getCheckpointDir()
    if current:
        return current.rstrip("/")
    configured = sc.getConf().get("spark.checkpoint.dir", None) or spark.conf.get("spark.checkpoint.dir", None)
    if not configured:
        if not sc.master.startswith("local"):
            raise RuntimeError("set spark.checkpoint.dir to a folder shared by all executors")
        configured = tempfile.mkdtemp(prefix="saleslake-checkpoints-")
    sc.setCheckpointDir(configured)
    return (sc.getCheckpointDir() or configured).rstrip("/")


def work_dir(spark: SparkSession, *parts: str) -> str:
    """A stable folder under the shared checkpoint folder for a job's files."""
    return "/".join([checkpoint_root(spark), "saleslake", *[p.strip("/") for p in parts if p]])


def source_tag(path: str) -> str:
    """A short stable tag for an input folder, so jobs on different inputs do not collide."""
    return hashlib.sha1(path.rstrip("/").encode()).hexdigest()[:12]


def ship_package(spark: SparkSession) -> None:
    """Makes this package importable in executor Python workers (once per SparkContext).

    Jobs that run Python on executors (Arrow-batched pandas functions,
    stateful stream functions) refer to functions of this package by name;
    the package is zipped and added with ``addPyFile``, which distributes it
    to every executor.
    """
    import os
    import zipfile

    sc = spark.sparkContext
    if getattr(sc, "_saleslake_shipped", False):
        return
    package_dir = os.path.dirname(os.path.abspath(__file__))
    archive = os.path.join(tempfile.mkdtemp(prefix="saleslake-pyfiles-"), "saleslake.zip")
    with zipfile.ZipFile(archive, "w", zipfile.ZIP_DEFLATED) as zf:
        for folder, _dirs, files in os.walk(package_dir):
            for name in files:
                if name.endswith(".py"):
                    full = os.path.join(folder, name)
                    zf.write(full, os.path.relpath(full, os.path.dirname(package_dir)))
    sc.addPyFile(archive)
    sc._saleslake_shipped = True
