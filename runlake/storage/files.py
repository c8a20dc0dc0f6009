"""File operations that Spark's readers and writers do not provide, for any Hadoop-compatible file system."""

from __future__ import annotations

from contextlib import closing

from py4j.protocol import Py4JJavaError
from pyspark.sql import SparkSession


def list_names(spark: SparkSession, folder: str) -> list[str]:
    """Return the sorted entry names in a directory, or an empty list if it does not exist."""
    fs, path = _resolve_hadoop_path(spark, folder)
    if not fs.exists(path):
        return []
    # Fetch the listing as one string, "{<folder>/a,<folder>/b}", to avoid a Py4J round trip per entry.
    paths = spark._jvm.org.apache.hadoop.fs.FileUtil.stat2Paths(fs.listStatus(path))
    if not len(paths):
        return []
    listing = spark._jvm.org.apache.commons.lang3.ArrayUtils.toString(paths)[1:-1]
    return sorted(
        f",{listing}".split(f",{paths[0].getParent().toString().rstrip('/')}/")[1:]
    )


def qualify_path(spark: SparkSession, location: str) -> str:
    """Return the fully qualified path, including the scheme, so it resolves the same way in any session."""
    fs, path = _resolve_hadoop_path(spark, location)
    return fs.makeQualified(path).toString()


def exists(spark: SparkSession, location: str) -> bool:
    fs, path = _resolve_hadoop_path(spark, location)
    return fs.exists(path)


def is_file(spark: SparkSession, location: str) -> bool:
    fs, path = _resolve_hadoop_path(spark, location)
    return fs.isFile(path)


def size_in_bytes(spark: SparkSession, location: str) -> int:
    """Return the size of a file, or the total size of all files under a directory."""
    fs, path = _resolve_hadoop_path(spark, location)
    return fs.getContentSummary(path).getLength()


def create_marker(spark: SparkSession, location: str) -> None:
    """Create an empty marker file, failing if it already exists."""
    fs, path = _resolve_hadoop_path(spark, location)
    fs.create(path, False).close()


def write_text(spark: SparkSession, location: str, text: str) -> None:
    """Create or overwrite a small text file. Not atomic: concurrent readers may see partial content."""
    fs, path = _resolve_hadoop_path(spark, location)
    with closing(fs.create(path, True)) as stream:
        stream.write(text.encode())


def read_text(spark: SparkSession, location: str) -> str:
    """Return the contents of a small text file, or an empty string if it is missing or currently unreadable."""
    fs, path = _resolve_hadoop_path(spark, location)
    try:
        with closing(fs.open(path)) as stream:
            return bytes(stream.readAllBytes()).decode()
    except Py4JJavaError:
        return ""


def _resolve_hadoop_path(spark: SparkSession, location: str):
    path = spark._jvm.org.apache.hadoop.fs.Path(location)
    return path.getFileSystem(spark._jsparkSession.sessionState().newHadoopConf()), path
