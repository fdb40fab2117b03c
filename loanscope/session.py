"""Session settings and the shared working folder of the jobs."""

from __future__ import annotations

import hashlib
import os
import re
import uuid

from pyspark.sql import SparkSession

WORKSPACE_CONF = "spark.loanscope.workspace"


def build_session(master: str | None = None, app_name: str = "loanscope",
                  shuffle_partitions: int | None = None,
                  extra: dict[str, str] | None = None) -> SparkSession:
    """Create (or reuse) a session with the settings the jobs are tuned for.

    AQE stays on so that shuffle partitions are coalesced and skewed joins
    are split at run time; the session time zone is pinned to UTC so that
    dates and timestamps do not move with the host.
    """
    builder = SparkSession.builder.appName(app_name)
    if master:
        builder = builder.master(master)
    conf = {
        "spark.ui.enabled": "false",
        "spark.ui.showConsoleProgress": "false",
        "spark.sql.adaptive.enabled": "true",
        "spark.sql.adaptive.coalescePartitions.enabled": "true",
        "spark.sql.adaptive.skewJoin.enabled": "true",
        "spark.sql.session.timeZone": "UTC",
        "spark.sql.execution.arrow.pyspark.enabled": "true",
    }
    if shuffle_partitions:
        conf["spark.sql.shuffle.partitions"] = str(shuffle_partitions)
    conf.update(extra or {})
    for key, value in conf.items():
        builder = builder.config(key, value)
    spark = builder.getOrCreate()
    ensure_checkpoint_dir(spark)
    return spark


def _checkpoint_root(spark: SparkSession) -> str | None:
    configured = spark.conf.get("spark.checkpoint.dir", None)
    if configured:
        return configured
    current = spark.sparkContext.getCheckpointDir()
    if current:
        return os.path.dirname(current.rstrip("/"))
    return None


def workspace(spark: SparkSession) -> str:
    """The shared folder where jobs keep models, tables and stream progress.

    Taken from ``spark.loanscope.workspace`` if set, else from the cluster's
    ``spark.checkpoint.dir``, else from the SQL warehouse folder. On a cluster,
    a warehouse on the local disk is refused: executors would not see it.
    """
    explicit = spark.conf.get(WORKSPACE_CONF, None)
    if explicit:
        return explicit.rstrip("/")
    root = _checkpoint_root(spark)
    if root:
        return root.rstrip("/") + "/loanscope"
    warehouse = spark.conf.get("spark.sql.warehouse.dir")
    single = re.match(r"local(\[|$)", spark.sparkContext.master)
    if not single and re.match(r"(file:|/)", warehouse):
        raise ValueError(f"Set {WORKSPACE_CONF} or spark.checkpoint.dir to a folder that all executors share.")
    return warehouse.rstrip("/") + "/loanscope"


def ensure_checkpoint_dir(spark: SparkSession) -> None:
    """Set a checkpoint folder under the workspace only when none is set."""
    if spark.sparkContext.getCheckpointDir():
        return
    root = _checkpoint_root(spark) or (workspace(spark) + "/checkpoints")
    spark.sparkContext.setCheckpointDir(root)


def scope_key(*parts: str) -> str:
    """Short stable key that separates outputs of different inputs."""
    from loanscope import __version__
    text = "|".join([__version__, *parts])
    return hashlib.sha1(text.encode("utf-8")).hexdigest()[:12]


def scoped_path(spark: SparkSession, kind: str, *parts: str) -> str:
    """A stable path for outputs shared by jobs over the same input folder."""
    return f"{workspace(spark)}/{kind}/{scope_key(*parts)}"


def fresh_path(spark: SparkSession, kind: str) -> str:
    """A new, unused path under the workspace, one per call."""
    return f"{workspace(spark)}/{kind}/{uuid.uuid4().hex}"
