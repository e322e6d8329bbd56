"""Session settings and the shared work folder.

Every job in this library reasons in UTC: dates are cut from UTC
timestamps and an ``as_of`` date means midnight UTC. ``use_utc`` pins the
session time zone so that casts between dates and timestamps agree with
that rule wherever the job runs.

Jobs that write (published tables, stream checkpoints, merged copies)
place their output under the folder the cluster names in
``spark.checkpoint.dir``. A session that runs in one process, as in tests,
may leave it unset and gets a fresh private folder; on a cluster, where every
executor has its own disks, a missing setting is an error.
"""

from __future__ import annotations

import os
import re
import tempfile
import uuid

from pyspark.sql import SparkSession

_CHECKPOINT_KEY = "spark.checkpoint.dir"


def use_utc(spark: SparkSession) -> SparkSession:
    """Pin the session time zone to UTC and return the session."""
    if spark.conf.get("spark.sql.session.timeZone", None) != "UTC":
        spark.conf.set("spark.sql.session.timeZone", "UTC")
    return spark


def work_root(spark: SparkSession) -> str:
    """The shared folder for checkpoints and written tables.

    Read from ``spark.checkpoint.dir`` (or the checkpoint folder already
    registered on the context). When neither exists, a session that runs in
    one process gets a new private folder; a cluster session raises.
    """
    root = spark.conf.get(_CHECKPOINT_KEY, None) or spark.sparkContext.getCheckpointDir()
    if not root:
        if not re.match(r"local(\[|$)", spark.sparkContext.master):
            raise ValueError(f"set {_CHECKPOINT_KEY} to a folder that all executors share")
        root = tempfile.mkdtemp(prefix="ledgerline-")
        spark.sparkContext.setCheckpointDir(root)
    elif spark.sparkContext.getCheckpointDir() is None:
        spark.sparkContext.setCheckpointDir(root)
    return root.rstrip("/")


def new_run_dir(spark: SparkSession, name: str) -> str:
    """A folder path, unique to this call, under the shared work root.

    Each run writes to its own folder so that no job ever writes over a
    path it (or another run) is reading.
    """
    return f"{work_root(spark)}/{name}/run-{uuid.uuid4().hex}"


def local_path(path: str) -> str:
    """Strip a ``file:`` scheme so that local helpers can use the path."""
    if path.startswith("file://"):
        return path[len("file://"):]
    if path.startswith("file:"):
        return path[len("file:"):]
    return path


def is_local(path: str) -> bool:
    return "://" not in path or path.startswith("file:")


def table_path(data_dir: str, name: str) -> str:
    """Location of a raw table inside a data folder."""
    return os.path.join(data_dir, f"{name}.parquet") if is_local(data_dir) else f"{data_dir.rstrip('/')}/{name}.parquet"
