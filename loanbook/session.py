"""Spark session settings and the shared folders jobs write to."""

from __future__ import annotations

import os
import tempfile
import uuid
from datetime import datetime, timezone

from pyspark.sql import SparkSession

OUTPUT_DIR_CONF = "loanbook.output.dir"


def build_session(master: str | None = None, shuffle_partitions: int | None = None,
                  app_name: str = "loanbook", extra: dict | None = None) -> SparkSession:
    """Create (or reuse) a session with the settings the jobs are tuned for.

    Adaptive execution re-plans joins and coalesces shuffle partitions at run
    time, skew-join splitting guards against a hot loan id, and the session
    time zone is pinned to UTC because every timestamp in the inputs is UTC.
    """
    builder = SparkSession.builder.appName(app_name)
    if master:
        builder = builder.master(master)
    settings = {
        "spark.sql.adaptive.enabled": "true",
        "spark.sql.adaptive.coalescePartitions.enabled": "true",
        "spark.sql.adaptive.skewJoin.enabled": "true",
        "spark.sql.session.timeZone": "UTC",
        "spark.ui.enabled": "false",
        "spark.ui.showConsoleProgress": "false",
        "spark.sql.execution.arrow.pyspark.enabled": "true",
        # Generated methods above 8000 bytes are never JIT-compiled by the
        # JVM; such stages run faster on Spark's per-operator code paths.
        "spark.sql.codegen.hugeMethodLimit": "8000",
    }
    if shuffle_partitions:
        settings["spark.sql.shuffle.partitions"] = str(shuffle_partitions)
    settings.update(extra or {})
    for key, value in settings.items():
        builder = builder.config(key, value)
    spark = builder.getOrCreate()
    spark.sparkContext.setLogLevel("ERROR")
    return spark


def _is_local(spark: SparkSession) -> bool:
    return spark.sparkContext.master.startswith("local")


def checkpoint_dir(spark: SparkSession) -> str:
    """The shared folder for lineage cuts and intermediate tables.

    It is read from the session (``spark.checkpoint.dir``). Only a local
    session without one gets a fresh private folder; a cluster session must
    name a shared folder, since a machine-local path is not visible to
    executors on other hosts.
    """
    sc = spark.sparkContext
    current = sc.getCheckpointDir() or spark.conf.get("spark.checkpoint.dir", None)
    if current:
        if not sc.getCheckpointDir():
            sc.setCheckpointDir(current)
        return current
    if not _is_local(spark):
        raise RuntimeError(
            "spark.checkpoint.dir is not set; point it at a folder every executor can reach")
    folder = tempfile.mkdtemp(prefix="loanbook-ckpt-")
    sc.setCheckpointDir(folder)
    return sc.getCheckpointDir() or folder


def output_root(spark: SparkSession) -> str:
    """The folder of all job outputs: ``loanbook.output.dir``, or a
    ``loanbook-output`` folder beside the checkpoints."""
    root = spark.conf.get(OUTPUT_DIR_CONF, None)
    if not root:
        root = checkpoint_dir(spark).rstrip("/") + "/loanbook-output"
        spark.conf.set(OUTPUT_DIR_CONF, root)
    return root.rstrip("/")


def version_name() -> str:
    """A new name for a version folder; later ones sort behind earlier ones."""
    stamp = datetime.now(timezone.utc).strftime("%Y%m%dT%H%M%S%f")
    return f"v={stamp}-{uuid.uuid4().hex[:8]}"


def output_dir(spark: SparkSession, name: str) -> str:
    """A new folder for one write of a job's output, ``<root>/<name>/v=<UTC
    time>-<id>`` (see :func:`output_root`).

    Every run writes a new version next to the earlier ones, so a rerun
    supersedes a previous output without deleting anything;
    :func:`latest_output` finds the newest version. Outputs that readers use
    while they are replaced are kept by :mod:`loanbook.sources.stored`."""
    return f"{output_root(spark)}/{name}/{version_name()}"


def latest_output(spark: SparkSession, name: str) -> str | None:
    """The newest version folder written for ``name``, or None."""
    root = spark.conf.get(OUTPUT_DIR_CONF, None)
    if not root:
        return None
    jvm = spark.sparkContext._jvm
    path = jvm.org.apache.hadoop.fs.Path(root.rstrip("/") + "/" + name)
    fs = path.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration())
    if not fs.exists(path):
        return None
    versions = sorted(st.getPath().toString() for st in fs.listStatus(path)
                      if st.isDirectory() and st.getPath().getName().startswith("v="))
    return versions[-1] if versions else None


def scratch_dir(spark: SparkSession, name: str) -> str:
    """A new, unique folder name under the checkpoint folder for one run."""
    return checkpoint_dir(spark).rstrip("/") + f"/loanbook-scratch/{name}-{uuid.uuid4().hex[:12]}"


def materialize(df, name: str, path: str | None = None):
    """Write ``df`` as a Parquet table in a new folder under the shared
    checkpoint folder (or at ``path``) and return the table read back.

    This cuts the lineage like ``DataFrame.checkpoint`` but keeps the data
    columnar, so later jobs read only the columns they use and push their
    filters into the scan."""
    spark = df.sparkSession
    path = path or scratch_dir(spark, name)
    df.write.parquet(path)
    return spark.read.parquet(path)


def input_state(spark: SparkSession, path: str) -> tuple:
    """What identifies the present contents of a file or folder: the names,
    sizes and times of its files. Results kept for a session name it, so that
    they follow their input."""
    jvm = spark.sparkContext._jvm
    where = jvm.org.apache.hadoop.fs.Path(path)
    files = where.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration()).listFiles(where, True)
    found = []
    while files.hasNext():
        status = files.next()
        found.append((status.getPath().toString(), status.getLen(), status.getModificationTime()))
    return tuple(sorted(found))


def join_path(folder: str, name: str) -> str:
    if "://" in folder:
        return folder.rstrip("/") + "/" + name
    return os.path.join(folder, name)
