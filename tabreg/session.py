"""Session helpers: a shared work folder and settings the jobs rely on."""

from __future__ import annotations

import tempfile
import uuid

from py4j.protocol import Py4JJavaError
from pyspark.sql import SparkSession

CHECKPOINT_CONF = "spark.checkpoint.dir"


def checkpoint_dir(spark: SparkSession) -> str:
    """The shared folder named by ``spark.checkpoint.dir``.

    On a cluster this must be set to storage every executor can reach. Only a local-mode
    session without the setting gets a fresh folder of its own.
    """
    path = spark.conf.get(CHECKPOINT_CONF, None)
    if not path:
        path = spark.sparkContext.getCheckpointDir()
    if path:
        spark.sparkContext.setCheckpointDir(path)
        return path.rstrip("/")
    master = spark.sparkContext.master
    if not master.startswith("local"):
        raise RuntimeError(
            f"set {CHECKPOINT_CONF} to a folder shared by all executors before running jobs"
        )
    path = tempfile.mkdtemp(prefix="tabreg-checkpoint-")
    spark.conf.set(CHECKPOINT_CONF, path)
    spark.sparkContext.setCheckpointDir(path)
    return path


def work_path(spark: SparkSession, name: str) -> str:
    """A new, unused path under the shared checkpoint folder for one run of one job."""
    base = checkpoint_dir(spark)
    return f"{base}/{name}-{uuid.uuid4().hex[:12]}"


def _file_system(spark: SparkSession, path: str):
    """Hadoop's file system and path object; a path without a scheme is in the default one."""
    hpath = spark.sparkContext._jvm.org.apache.hadoop.fs.Path(path)
    return hpath.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration()), hpath


def path_exists(spark: SparkSession, path: str) -> bool:
    fs, hpath = _file_system(spark, path)
    return fs.exists(hpath)


def written_at(spark: SparkSession, path: str) -> float | None:
    """When a file was written, in seconds since 1970; None if it does not exist."""
    fs, hpath = _file_system(spark, path)
    return fs.getFileStatus(hpath).getModificationTime() / 1000 if fs.exists(hpath) else None


def list_dir(spark: SparkSession, path: str) -> list[str]:
    """Names of the entries of a folder; empty if it does not exist."""
    fs, hpath = _file_system(spark, path)
    if not fs.exists(hpath):
        return []
    return sorted(s.getPath().getName() for s in fs.listStatus(hpath))


def path_is_dir(spark: SparkSession, path: str) -> bool:
    fs, hpath = _file_system(spark, path)
    return fs.exists(hpath) and fs.getFileStatus(hpath).isDirectory()


def create_text(spark: SparkSession, path: str, text: str) -> bool:
    """Write a new text file; False if the file exists, which the file system decides at once."""
    fs, hpath = _file_system(spark, path)
    fs.mkdirs(hpath.getParent())
    try:
        out = fs.create(hpath, False)
    except Py4JJavaError:
        if fs.exists(hpath):
            return False
        raise
    try:
        out.write(bytearray(text.encode()))
    finally:
        out.close()
    return True


def read_text(spark: SparkSession, path: str) -> str:
    fs, hpath = _file_system(spark, path)
    stream = fs.open(hpath)
    try:
        return spark.sparkContext._jvm.org.apache.commons.io.IOUtils.toString(stream, "UTF-8")
    finally:
        stream.close()
