"""Session construction and shared-folder helpers.

Every job works in UTC: stored timestamps are zone-less (``timestamp_ntz``) and the
UTC/local conversions are explicit in the expressions, so the session zone only
matters for casts; pinning it to UTC keeps those casts identical on every executor.
"""

from __future__ import annotations

import uuid

from pyspark.sql import SparkSession

DEFAULT_CONF = {
    "spark.sql.session.timeZone": "UTC",
    "spark.sql.adaptive.enabled": "true",
    "spark.sql.adaptive.coalescePartitions.enabled": "true",
    "spark.sql.adaptive.skewJoin.enabled": "true",
    "spark.sql.execution.arrow.pyspark.enabled": "true",
    "spark.sql.sources.partitionOverwriteMode": "dynamic",
    "spark.ui.enabled": "false",
    "spark.ui.showConsoleProgress": "false",
}


def build_session(app_name: str = "spanline", master: str | None = None,
                  extra_conf: dict[str, str] | None = None) -> SparkSession:
    """Return a session configured for the interval jobs (UTC, adaptive execution)."""
    builder = SparkSession.builder.appName(app_name)
    if master:
        builder = builder.master(master)
    for key, value in {**DEFAULT_CONF, **(extra_conf or {})}.items():
        builder = builder.config(key, value)
    return builder.getOrCreate()


def checkpoint_root(spark: SparkSession) -> str:
    """The shared folder the cluster names in ``spark.checkpoint.dir``.

    Intermediate tables and stream state live below it, because executors can be
    lost at any time and only a shared folder survives that. The setting is read
    from the session; it is never invented here.
    """
    root = spark.conf.get("spark.checkpoint.dir", None)
    if not root:
        root = spark.sparkContext.getCheckpointDir()
    if not root:
        raise RuntimeError("spark.checkpoint.dir is not set; point it at a shared folder")
    spark.sparkContext.setCheckpointDir(root)
    return root.rstrip("/")


_named_here: set[str] = set()


def scratch_dir(spark: SparkSession, purpose: str) -> str:
    """A new, unique folder below the checkpoint root for one run of one job."""
    folder = f"{checkpoint_root(spark)}/spanline/{purpose}/{uuid.uuid4().hex}"
    _named_here.add(folder)
    return folder


def discard_scratch(spark: SparkSession, folder: str) -> None:
    """Remove a folder of intermediate data; only one that this process got from ``scratch_dir``."""
    if folder not in _named_here:
        raise ValueError(f"not a scratch folder of this run: {folder}")
    path = spark.sparkContext._jvm.org.apache.hadoop.fs.Path(folder)
    path.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration()).delete(path, True)
    _named_here.remove(folder)
