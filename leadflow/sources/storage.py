"""Where jobs write, and tables written as immutable versions.

Jobs that write (ingest, snapshots, streams, the report refresh) put their
output under the folder the session names in ``spark.checkpoint.dir``, which
on a cluster must be shared storage that every executor can reach. File
system calls go through Hadoop's ``FileSystem``, so HDFS, object stores and
local paths all work.
"""

from __future__ import annotations

import hashlib
import tempfile

from pyspark.sql import DataFrame, SparkSession

VERSION_PREFIX = "version="


def work_dir(spark: SparkSession) -> str:
    """The session's shared work folder: ``spark.checkpoint.dir``.

    Only a local-mode session without the setting gets a fresh folder of its
    own (which is then also set as its checkpoint folder); on a cluster the
    setting is required, because a machine-local folder is not visible to the
    executors.
    """
    configured = spark.conf.get("spark.checkpoint.dir", None)
    if not configured:
        configured = spark.sparkContext.getConf().get("spark.checkpoint.dir", None)
    if configured:
        return configured.rstrip("/")
    existing = spark.sparkContext.getCheckpointDir()
    if existing:
        return existing.rstrip("/")
    if not spark.sparkContext.master.startswith("local"):
        raise RuntimeError("set spark.checkpoint.dir to a folder on storage shared by the cluster")
    folder = tempfile.mkdtemp(prefix="leadflow-work-")
    spark.sparkContext.setCheckpointDir(folder)
    return spark.sparkContext.getCheckpointDir().rstrip("/")


def job_dir(spark: SparkSession, job: str, source: str) -> str:
    """A folder for one job over one source: ``<work>/leadflow/<job>/<digest of source>``."""
    digest = hashlib.sha1(source.rstrip("/").encode()).hexdigest()[:16]
    return f"{work_dir(spark)}/leadflow/{job}/{digest}"


def _fs_and_path(spark: SparkSession, path: str):
    jvm = spark.sparkContext._jvm
    hpath = jvm.org.apache.hadoop.fs.Path(path)
    return hpath.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration()), hpath


def path_exists(spark: SparkSession, path: str) -> bool:
    fs, hpath = _fs_and_path(spark, path)
    return bool(fs.exists(hpath))


def remove_own_folder(spark: SparkSession, path: str) -> None:
    """Delete a folder the calling job created itself earlier in the same run.

    Only for scratch output a job made under a fresh name of its own; never
    call it on a path that came from an argument, a setting or the data.
    """
    fs, hpath = _fs_and_path(spark, path)
    fs.delete(hpath, True)


def list_children(spark: SparkSession, path: str) -> list[str]:
    """Names of the entries directly under ``path`` (empty if it does not exist)."""
    fs, hpath = _fs_and_path(spark, path)
    if not fs.exists(hpath):
        return []
    return [status.getPath().getName() for status in fs.listStatus(hpath)]


def latest_version(spark: SparkSession, table_dir: str) -> int | None:
    """Number of the newest complete version of a versioned table, or None."""
    numbers = []
    for name in list_children(spark, table_dir):
        if name.startswith(VERSION_PREFIX) and name[len(VERSION_PREFIX):].isdigit():
            if path_exists(spark, f"{table_dir}/{name}/_SUCCESS"):
                numbers.append(int(name[len(VERSION_PREFIX):]))
    return max(numbers) if numbers else None


def version_path(table_dir: str, version: int) -> str:
    return f"{table_dir}/{VERSION_PREFIX}{version:010d}"


def read_latest(spark: SparkSession, table_dir: str) -> DataFrame | None:
    """The newest complete version of a versioned table, or None if there is none."""
    v = latest_version(spark, table_dir)
    return None if v is None else spark.read.parquet(version_path(table_dir, v))


def write_new_version(df: DataFrame, table_dir: str) -> str:
    """Write ``df`` as the next version of a versioned table and return its path.

    A version becomes visible to :func:`read_latest` only once its
    ``_SUCCESS`` marker exists, so readers never see a half-written version
    and a new version may be computed from the previous one.
    """
    spark = df.sparkSession
    current = latest_version(spark, table_dir)
    path = version_path(table_dir, 0 if current is None else current + 1)
    df.write.mode("overwrite").parquet(path)
    return path
