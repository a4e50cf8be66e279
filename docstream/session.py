"""Session settings and shared work folders."""

from __future__ import annotations

import os
import re
import shutil
import tempfile
import uuid
from pathlib import Path

from pyspark.sql import DataFrame, SparkSession

# Settings this package relies on. Element names that differ only in case are
# separate keys of a document, so analysis must be case-sensitive.
SESSION_CONF = {
    "spark.sql.caseSensitive": "true",
    "spark.sql.session.timeZone": "UTC",
    "spark.sql.adaptive.enabled": "true",
    "spark.sql.adaptive.skewJoin.enabled": "true",
    # A record takes far longer to convert than to read: parts stay small enough
    # that all cores are busy to the end.
    "spark.sql.adaptive.advisoryPartitionSizeInBytes": "8m",
    # An object that repeats a key is valid JSON; its last value counts.
    "spark.sql.variant.allowDuplicateKeys": "true",
}


def build_session(master: str | None = None, app: str = "docstream", **extra: str) -> SparkSession:
    """Create (or reuse) a session with the settings the jobs expect."""
    builder = SparkSession.builder.appName(app)
    if master:
        builder = builder.master(master)
    conf = dict(SESSION_CONF)
    conf.setdefault("spark.ui.enabled", "false")
    conf.setdefault(
        "spark.sql.streaming.stateStore.providerClass",
        "org.apache.spark.sql.execution.streaming.state.RocksDBStateStoreProvider",
    )
    conf.update(extra)
    for k, v in conf.items():
        builder = builder.config(k, v)
    return builder.getOrCreate()


def apply_job_conf(spark: SparkSession) -> None:
    """Apply the runtime SQL settings the jobs need to an existing session."""
    for k, v in SESSION_CONF.items():
        spark.conf.set(k, v)


def shared_dir(spark: SparkSession) -> str:
    """The cluster-wide folder for checkpoints and intermediate tables.

    Read from ``spark.checkpoint.dir`` (or the context's checkpoint folder). Only
    when neither is set in a local session, where all tasks share one disk, a
    folder is made and registered as the checkpoint folder; a cluster needs the
    setting.
    """
    base = spark.conf.get("spark.checkpoint.dir", None)
    if not base:
        base = spark.sparkContext.getCheckpointDir()
    if not base:
        master = spark.sparkContext.master
        if not re.fullmatch(r"local(\[.*\])?", master):
            raise ValueError(f"set spark.checkpoint.dir to a folder that all machines of {master} share")
        base = tempfile.mkdtemp(prefix="docstream-")
        spark.sparkContext.setCheckpointDir(base)
        base = spark.sparkContext.getCheckpointDir() or base
    return base


def new_work_dir(spark: SparkSession, name: str) -> str:
    """A fresh, uniquely named folder under the shared folder for one job run."""
    base = shared_dir(spark)
    path = f"{base.rstrip('/')}/{name}-{uuid.uuid4().hex[:12]}"
    if path.startswith("file:"):
        os.makedirs(path[len("file:"):], exist_ok=True)
    elif "://" not in path:
        os.makedirs(path, exist_ok=True)
    return path


_SHIPPED: set[str] = set()


def ship_package(spark: SparkSession) -> None:
    """Send this package to the session's Python workers, once per application.

    Workers on other machines, or started in another folder, may not have it.
    """
    application = spark.sparkContext.applicationId
    if application not in _SHIPPED:
        package = Path(__file__).resolve().parent
        if package.is_dir():  # already inside a shipped archive otherwise
            spark.sparkContext.addPyFile(shutil.make_archive(
                f"{tempfile.mkdtemp(prefix='docstream-')}/docstream", "zip", package.parent, package.name))
        _SHIPPED.add(application)


def materialize(df: DataFrame) -> DataFrame:
    """Compute ``df`` once and cut its lineage, for inputs read by several branches.

    Writes a reliable checkpoint under the shared checkpoint folder (which
    survives executor loss), so later stages read it instead of recomputing
    the whole plan once per branch.
    """
    shared_dir(df.sparkSession)
    return df.checkpoint(eager=True)
