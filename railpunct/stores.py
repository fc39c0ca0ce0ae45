"""Files in the stores that Spark reads, opened by their location as Spark writes it."""

from __future__ import annotations

from pyarrow import fs
from pyspark.sql import SparkSession


def open_store(location: str) -> tuple[fs.FileSystem, str]:
    """The file system of a location and the path in it.

    ``location`` is a local path, ``file:/...`` or a URI of a store that PyArrow
    knows (HDFS, S3, GCS, Azure). Characters of the path stand for themselves.
    """
    scheme, colon, rest = location.partition(":/")
    if not colon:
        return fs.LocalFileSystem(), location
    if scheme == "file":
        return fs.LocalFileSystem(), "/" + rest.lstrip("/")
    authority, _, path = rest.lstrip("/").partition("/")
    store, root = fs.FileSystem.from_uri(f"{scheme}://{authority}/")
    return store, f"{root.rstrip('/')}/{path}"


def exists(spark: SparkSession, path: str) -> bool:
    """Whether a path exists, as Spark sees it."""
    found = spark.sparkContext._jvm.org.apache.hadoop.fs.Path(path)
    return found.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration()).exists(found)
