"""Output folders in the cluster's shared checkpoint location.

Jobs that write (snapshots, hand-off tables, new table versions) write
under the folder the session names in ``spark.checkpoint.dir``, which a
cluster points at shared storage.  Each run takes a fresh subfolder, so an
earlier output is never overwritten.
"""

from __future__ import annotations

import datetime as dt
import uuid

from pyspark.sql import SparkSession


def shared_dir(spark: SparkSession) -> str:
    """The session's shared checkpoint folder; fails when none is set."""
    path = spark.conf.get("spark.checkpoint.dir", None)
    if not path:
        path = spark.sparkContext.getCheckpointDir()
    if not path:
        raise RuntimeError("set spark.checkpoint.dir to a shared folder before running jobs that write")
    return path.rstrip("/")


def new_folder(spark: SparkSession, name: str) -> str:
    """A fresh, not yet existing output folder named after the job and the moment."""
    stamp = dt.datetime.now(dt.timezone.utc).strftime("%Y%m%dT%H%M%S")
    return f"{shared_dir(spark)}/almanac/{name}/{stamp}-{uuid.uuid4().hex[:10]}"
