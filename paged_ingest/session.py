"""Session settings and shared-storage locations used by the jobs."""

from __future__ import annotations

import os
import uuid
import warnings
import zipfile

from pyspark.sql import SparkSession

# Settings every job relies on: UTC wall clock for yyyyMMdd and minute buckets,
# adaptive execution for skew and partition coalescing.
RECOMMENDED_CONF = {
    "spark.sql.session.timeZone": "UTC",
    "spark.sql.adaptive.enabled": "true",
    "spark.sql.adaptive.coalescePartitions.enabled": "true",
    "spark.sql.adaptive.skewJoin.enabled": "true",
    "spark.sql.execution.arrow.pyspark.enabled": "true",
    "spark.sql.sources.partitionOverwriteMode": "dynamic",
    "spark.speculation": "false",
    # Stream state (the audit's de-duplication keys) lives on local disk, not
    # on the executor heap.
    "spark.sql.streaming.stateStore.providerClass":
        "org.apache.spark.sql.execution.streaming.state.RocksDBStateStoreProvider",
}


def build_session(master: str | None = None, app_name: str = "paged_ingest",
                  conf: dict | None = None) -> SparkSession:
    """Create (or reuse) a session with the settings the jobs expect."""
    builder = SparkSession.builder.appName(app_name)
    if master:
        builder = builder.master(master)
    for key, value in {**RECOMMENDED_CONF, **(conf or {})}.items():
        builder = builder.config(key, value)
    spark = builder.getOrCreate()
    apply_job_conf(spark)
    return spark


def apply_job_conf(spark: SparkSession) -> None:
    """Pin the session settings that change results (time zone) on an existing session."""
    spark.conf.set("spark.sql.session.timeZone", "UTC")
    spark.conf.set("spark.sql.sources.partitionOverwriteMode", "dynamic")


def shared_root(spark: SparkSession) -> str:
    """The cluster-shared folder named by ``spark.checkpoint.dir``.

    Jobs that land intermediate results (fetched responses, manifests) write
    below it so that any executor can read them back after a failure.
    """
    root = spark.conf.get("spark.checkpoint.dir", None)
    if not root:
        root = spark.sparkContext.getCheckpointDir()
    if not root:
        raise RuntimeError(
            "spark.checkpoint.dir is not set; point it at a folder every executor can reach")
    return root.rstrip("/")


def scratch_path(spark: SparkSession, name: str) -> str:
    """A fresh folder below the shared root for one run of one job."""
    return f"{shared_root(spark)}/paged_ingest/{name}/{uuid.uuid4().hex}"


def _local_dir(path: str) -> str:
    return path[len("file:"):] if path.startswith("file:") else path


_SHIPPED: set[tuple[int, str]] = set()


def ship_package(spark: SparkSession, package_dir: str | None = None) -> None:
    """Make a package importable by Python workers (as ``--py-files`` would).

    Executors run the paging client and the Arrow functions; they import this
    package by name. The package is zipped once per session into the shared
    root and added with ``addPyFile``. That needs a shared root the driver can
    write as a file system path (local or mounted); with a remote root, install
    the package on the executors or pass it with ``--py-files`` instead.
    """
    package_dir = package_dir or os.path.dirname(os.path.abspath(__file__))
    key = (id(spark.sparkContext), package_dir)
    if key in _SHIPPED:
        return
    root = shared_root(spark)
    if "://" in root and not root.startswith("file:"):
        warnings.warn(f"not shipping {package_dir}: {root} is not a file system path; the "
                      "executors must have the package installed (or get it with --py-files)")
        return
    parent = os.path.dirname(package_dir)
    name = os.path.basename(package_dir)
    target_dir = _local_dir(scratch_path(spark, "pyfiles"))
    os.makedirs(target_dir, exist_ok=True)
    target = os.path.join(target_dir, f"{name}.zip")
    with zipfile.ZipFile(target, "w", zipfile.ZIP_DEFLATED) as zf:
        for folder, dirs, files in os.walk(package_dir):
            dirs[:] = [d for d in dirs if d != "__pycache__"]
            for f in files:
                if f.endswith(".py") or f.endswith(".sql"):
                    full = os.path.join(folder, f)
                    zf.write(full, os.path.relpath(full, parent))
    spark.sparkContext.addPyFile(target)
    _SHIPPED.add(key)
