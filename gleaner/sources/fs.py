"""Small file operations on the storage Spark writes to.

Stage markers and table listings live next to data Spark wrote, which on a
cluster is usually a distributed file system or an object store rather
than a local disk.  These helpers go through Hadoop's ``FileSystem`` in the
session's JVM, so any scheme Spark can write (``file:``, ``hdfs:``,
``s3a:``, ...) works the same way.  They only ever create new files.
"""

from __future__ import annotations

from pyspark.sql import SparkSession


def _path(spark: SparkSession, path: str):
    jvm = spark.sparkContext._jvm
    p = jvm.org.apache.hadoop.fs.Path(path)
    return p.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration()), p


def qualified(spark: SparkSession, path: str) -> str:
    """``path`` with the scheme (and authority) of the file system Spark finds it on."""
    fs, p = _path(spark, path)
    return fs.makeQualified(p).toString()


def exists(spark: SparkSession, path: str) -> bool:
    fs, p = _path(spark, path)
    return bool(fs.exists(p))


def is_folder(spark: SparkSession, path: str) -> bool:
    fs, p = _path(spark, path)
    return bool(fs.exists(p)) and bool(fs.getFileStatus(p).isDirectory())


def touch(spark: SparkSession, path: str) -> None:
    """Create an empty file at ``path`` (which must not exist yet); an empty
    object appears whole, also on object stores."""
    fs, p = _path(spark, path)
    fs.create(p, False).close()


def list_names(spark: SparkSession, path: str) -> list[str]:
    """Names of the entries directly under ``path`` (empty if it is absent)."""
    fs, p = _path(spark, path)
    if not fs.exists(p):
        return []
    return sorted(status.getPath().getName() for status in fs.listStatus(p))
