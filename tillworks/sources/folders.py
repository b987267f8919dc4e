"""File and folder utilities built on the same Hadoop FileSystem API that Spark reads with."""

import re
from collections.abc import Iterator
from contextlib import closing, contextmanager
from datetime import date
from urllib.parse import unquote
from uuid import uuid4

from pyspark.sql import SparkSession

# Spark writes this file last, so a folder without it may be incomplete.
SUCCESS_MARKER = "_SUCCESS"


def _hadoop_class(spark: SparkSession, name: str):
    """Look up a Hadoop class by its fully qualified name, since chained access searches the classpath at every step."""
    return getattr(spark._jvm, f"org.apache.hadoop.fs.{name}")


def _resolve(spark: SparkSession, location: str):
    path = _hadoop_class(spark, "Path")(location)
    return path.getFileSystem(spark._jsc.hadoopConfiguration()), path


def qualify_path(spark: SparkSession, location: str) -> str:
    """Return the location as an absolute path, including its scheme."""
    fs, path = _resolve(spark, location)
    return fs.makeQualified(path).toString()


def exists(spark: SparkSession, location: str) -> bool:
    fs, path = _resolve(spark, location)
    return fs.exists(path)


def file_bytes(spark: SparkSession, uri: str) -> int:
    """Return a file's size in bytes, given its percent-encoded URI as returned by ``DataFrame.inputFiles``."""
    fs, path = _resolve(spark, unquote(uri))
    return fs.getFileStatus(path).getLen()


def is_complete(spark: SparkSession, folder: str) -> bool:
    """Return whether the folder has the ``_SUCCESS`` marker of a completed Spark write."""
    return exists(spark, f"{folder}/{SUCCESS_MARKER}")


def labels(spark: SparkSession, folder: str, key: str) -> list[str]:
    """Return the sorted partition values of the ``key=value`` folders directly inside ``folder``."""
    fs, path = _resolve(spark, folder)
    if not fs.exists(path):
        return []
    partition_filter = _hadoop_class(spark, "GlobFilter")(f"{key}=*")
    names = (
        status.getPath().getName()
        for status in fs.listStatus(path, partition_filter)
        if status.isDirectory()
    )
    return sorted(name.removeprefix(f"{key}=") for name in names)


def load_dates(spark: SparkSession, folder: str) -> list[date]:
    """Return the dates of the ``load_date=`` partitions in ``folder``, skipping invalid dates."""
    dates = []
    for partition_value in labels(spark, folder, "load_date"):
        if re.fullmatch("[0-9]{4}-[0-9]{2}-[0-9]{2}", partition_value):
            try:
                dates.append(date.fromisoformat(partition_value))
            except ValueError:
                continue
    return dates


def iter_non_empty_files(
    spark: SparkSession, folder: str, pattern: str
) -> Iterator[str]:
    """Lazily list the non-empty, non-hidden files in ``folder`` whose names match the regex ``pattern``."""
    fs, path = _resolve(spark, folder)
    statuses = fs.listStatusIterator(path)
    while statuses.hasNext():
        status = statuses.next()
        name = status.getPath().getName()
        if (
            re.search(pattern, name)
            and not name.startswith(("_", "."))
            and status.isFile()
            and status.getLen() > 0
        ):
            yield f"{folder}/{name}"


def escape_glob(location: str) -> str:
    """Escape glob metacharacters in the location, since Spark's readers treat every path as a glob pattern."""
    return re.sub(r"[\\*?\[\]{}]", r"\\\g<0>", location)


def make_folder(spark: SparkSession, folder: str) -> None:
    fs, path = _resolve(spark, folder)
    fs.mkdirs(path)


def write_bytes(spark: SparkSession, location: str, content: bytes) -> None:
    """Write a small new file without starting a Spark job. Fails if the file exists."""
    fs, path = _resolve(spark, location)
    with closing(fs.create(path, False)) as stream:
        stream.write(content)


def write_text(spark: SparkSession, location: str, text: str) -> None:
    write_bytes(spark, location, text.encode())


def _make_unique_folder(spark: SparkSession, parent: str, prefix: str) -> str:
    folder = f"{parent}/{prefix}-{uuid4().hex}"
    make_folder(spark, folder)
    return folder


def make_temp_folder(spark: SparkSession, parent: str, prefix: str) -> str:
    """Create a temporary folder inside ``parent``. Only that folder is deleted when the application exits."""
    folder = _make_unique_folder(spark, parent, prefix)
    fs, path = _resolve(spark, folder)
    fs.deleteOnExit(path)
    return folder


@contextmanager
def temporary(spark: SparkSession, parent: str, prefix: str) -> Iterator[str]:
    """Create a temporary folder inside ``parent``. Only that folder is deleted when the ``with`` block exits."""
    folder = _make_unique_folder(spark, parent, prefix)
    try:
        yield folder
    finally:
        fs, path = _resolve(spark, folder)
        fs.delete(path, True)
