"""Small-file I/O and directory listing on any Hadoop-compatible file system."""

from __future__ import annotations

import json
from collections.abc import Sequence

from pyspark.sql import SparkSession

from ebbwatch.errors import InputError

_PARQUET_MAGIC = b"PAR1"


def _get_jvm_class(spark: SparkSession, class_name: str):
    """Look up a JVM class, since PySpark has no Hadoop FileSystem API. Only this module accesses the JVM directly."""
    return getattr(spark._jvm, class_name)


def _get_fs_and_path(spark: SparkSession, path: str):
    hadoop_path = _get_jvm_class(spark, "org.apache.hadoop.fs.Path")(path)
    return (
        hadoop_path.getFileSystem(spark._jsparkSession.sessionState().newHadoopConf()),
        hadoop_path,
    )


def qualify_path(spark: SparkSession, path: str) -> str:
    """Return the fully qualified path, using Spark's default scheme and host where they are omitted."""
    fs, hadoop_path = _get_fs_and_path(spark, path)
    return fs.makeQualified(hadoop_path).toString()


def exists(spark: SparkSession, path: str) -> bool:
    fs, hadoop_path = _get_fs_and_path(spark, path)
    return fs.exists(hadoop_path)


def is_file(spark: SparkSession, path: str) -> bool:
    fs, hadoop_path = _get_fs_and_path(spark, path)
    return fs.isFile(hadoop_path)


def size(spark: SparkSession, path: str) -> int:
    """Return the total size in bytes of a file, or of all files under a directory."""
    fs, hadoop_path = _get_fs_and_path(spark, path)
    return fs.getContentSummary(hadoop_path).getLength()


def require_disjoint_paths(
    spark: SparkSession, output_paths: Sequence[str], protected_paths: Sequence[str]
) -> None:
    """Raise ``InputError`` if overwriting an output would delete another output or one of ``protected_paths``."""
    paths = [
        f"{qualify_path(spark, path).rstrip('/')}/"
        for path in (*output_paths, *protected_paths)
    ]
    for index, output in enumerate(paths[: len(output_paths)]):
        for other in paths[:index] + paths[index + 1 :]:
            if other.startswith(output):
                raise InputError(f"overwriting {output} would destroy {other}")


def list_child_names(spark: SparkSession, path: str) -> list[str]:
    """Return the sorted names of a directory's entries.

    The listing is fetched from the JVM as one string, because a Py4J call per entry would take minutes for a
    long-running stream's directory.
    """
    fs, hadoop_path = _get_fs_and_path(spark, path)
    if not fs.exists(hadoop_path):
        return []
    children = _get_jvm_class(spark, "org.apache.hadoop.fs.FileUtil").stat2Paths(
        fs.listStatus(hadoop_path)
    )
    if not len(children):
        return []
    listing = _get_jvm_class(spark, "org.apache.commons.lang3.ArrayUtils").toString(
        children
    )
    return sorted(
        f",{listing[1:-1]}".split(f",{children[0].toString().rpartition('/')[0]}/")[1:]
    )


def is_parquet_path(spark: SparkSession, path: str) -> bool:
    """Check whether a file, or the first data file under a directory, is Parquet. Globs are checked by extension."""
    if is_file(spark, path):
        fs, hadoop_path = _get_fs_and_path(spark, path)
        stream = fs.open(hadoop_path)
        try:
            return bytes(stream.readNBytes(len(_PARQUET_MAGIC))) == _PARQUET_MAGIC
        finally:
            stream.close()
    visible_names = [
        name
        for name in list_child_names(spark, path)
        if not name.startswith(("_", "."))
    ]
    if visible_names:
        return is_parquet_path(spark, f"{path}/{visible_names[0]}")
    return path.endswith(".parquet") and not exists(spark, path)


def read_json(spark: SparkSession, path: str) -> dict | None:
    """Parse a small JSON file. Return None if it is missing or malformed, e.g. truncated by an interrupted write."""
    fs, hadoop_path = _get_fs_and_path(spark, path)
    if not fs.exists(hadoop_path):
        return None
    stream = fs.open(hadoop_path)
    try:
        return json.loads(bytes(stream.readAllBytes()))
    except json.JSONDecodeError:
        return None
    finally:
        stream.close()


def write_json(spark: SparkSession, path: str, content: dict) -> None:
    fs, hadoop_path = _get_fs_and_path(spark, path)
    text = json.dumps(content)
    stream = fs.create(hadoop_path, True)
    try:
        stream.write(text.encode())
    finally:
        stream.close()
