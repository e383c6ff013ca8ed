"""Helpers for small files and markers on any Hadoop-compatible file system."""

import re
from concurrent.futures import ThreadPoolExecutor

from pyspark.sql import SparkSession


def escape_glob(path: str) -> str:
    """Escape glob metacharacters so that Hadoop matches the path literally."""
    return re.sub(r"([*?\[\]{}\\])", r"\\\1", path)


def glob_paths(spark: SparkSession, directory: str, pattern: str) -> list[str]:
    """Return the sorted paths inside ``directory`` that match a glob pattern."""
    fs, path = _resolve(spark, f"{escape_glob(directory)}/{pattern}")
    return sorted(status.getPath().toString() for status in fs.globStatus(path) or ())


def exists(spark: SparkSession, location: str) -> bool:
    """Return whether a file or directory exists at ``location``."""
    fs, path = _resolve(spark, location)
    return fs.exists(path)


def qualify_path(spark: SparkSession, location: str) -> str:
    """Return the fully qualified path, including the file system scheme."""
    fs, path = _resolve(spark, location)
    return fs.makeQualified(path).toString().rstrip("/")


def write_text(spark: SparkSession, location: str, text: str) -> None:
    """Create a small text file, failing if it already exists."""
    fs, path = _resolve(spark, location)
    stream = fs.create(path, False)
    try:
        stream.write(bytearray(text.encode()))
    finally:
        stream.close()


def read_text(spark: SparkSession, location: str) -> str:
    """Return the contents of a small text file."""
    fs, path = _resolve(spark, location)
    stream = fs.open(path)
    try:
        return bytes(stream.readAllBytes()).decode()
    finally:
        stream.close()


def change_extension(
    spark: SparkSession, directory: str, old_ext: str, new_ext: str
) -> None:
    """Change the extension of the part files that Spark has written to ``directory``."""

    def rename(location: str) -> None:
        fs, path = _resolve(spark, location)
        if not fs.rename(
            path, _resolve(spark, location.removesuffix(old_ext) + new_ext)[1]
        ):
            raise OSError(f"could not rename {location}")

    with ThreadPoolExecutor() as pool:
        list(
            pool.map(
                rename, glob_paths(spark, directory, f"part-*{escape_glob(old_ext)}")
            )
        )


def _resolve(spark: SparkSession, location: str):
    path = spark._jvm.org.apache.hadoop.fs.Path(location)
    return path.getFileSystem(spark._jsc.hadoopConfiguration()), path
