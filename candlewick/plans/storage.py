"""Where jobs keep intermediate files: the cluster's shared checkpoint folder."""

from __future__ import annotations

import posixpath
import uuid

from pyspark.sql import SparkSession


def shared_root(spark: SparkSession) -> str:
    """The shared folder named by ``spark.checkpoint.dir``.

    Every executor must reach it, so a machine-local temporary folder is never
    used; a session without the setting is an error.
    """
    d = spark.sparkContext.getCheckpointDir()
    if not d:
        d = spark.conf.get("spark.checkpoint.dir", None)
    if not d:
        raise RuntimeError("spark.checkpoint.dir is not set; jobs need a shared folder for their files")
    return d.rstrip("/")


def new_folder(spark: SparkSession, name: str) -> str:
    """A fresh, unique path under the shared folder (not yet created)."""
    return f"{shared_root(spark)}/candlewick/{name}-{uuid.uuid4().hex}"


def qualified(spark: SparkSession, path: str) -> str:
    """The one full form of a path, however its scheme, slashes or dots are written."""
    jvm = spark.sparkContext._jvm
    p = jvm.org.apache.hadoop.fs.Path(path)
    uri = p.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration()).makeQualified(p).toUri().normalize()
    return f"{uri.getScheme()}://{uri.getAuthority() or ''}{posixpath.normpath(uri.getPath())}"


def path_exists(spark: SparkSession, path: str) -> bool:
    """Whether a file or folder of that name exists in any store that Spark reads."""
    p = spark.sparkContext._jvm.org.apache.hadoop.fs.Path(path)
    return p.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration()).exists(p)


def remove_own_folder(spark: SparkSession, path: str) -> None:
    """Remove a folder that the caller has itself written in the same run."""
    jvm = spark.sparkContext._jvm
    p = jvm.org.apache.hadoop.fs.Path(path)
    p.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration()).delete(p, True)
