"""Helpers for small files and directory listings on any Hadoop-compatible file system."""

from __future__ import annotations

import re

from py4j.java_gateway import JavaObject
from pyspark.sql import SparkSession

# Spark's readers skip names that start with these prefixes.
_HIDDEN_PREFIXES = ("_", ".")


def get_fs_and_path(spark: SparkSession, path: str) -> tuple[JavaObject, JavaObject]:
    """Return the Hadoop ``FileSystem`` and ``Path`` objects for ``path``."""
    hadoop_path = getattr(spark._jvm, "org.apache.hadoop.fs.Path")(path)
    return hadoop_path.getFileSystem(spark._jsc.hadoopConfiguration()), hadoop_path


def exists(spark: SparkSession, path: str) -> bool:
    """Return whether a file or folder exists at ``path``."""
    fs, hadoop_path = get_fs_and_path(spark, path)
    return fs.exists(hadoop_path)


def is_hidden_file(spark: SparkSession, path: str) -> bool:
    """Return whether ``path`` is a file with a hidden name, which Spark's readers would treat as empty."""
    fs, hadoop_path = get_fs_and_path(spark, path)
    return hadoop_path.getName().startswith(_HIDDEN_PREFIXES) and fs.isFile(hadoop_path)


def escape_glob(path: str) -> str:
    """Escape glob metacharacters in ``path``, since Spark's readers treat every path as a glob pattern."""
    return re.sub(r"[\\*?\[\]{}]", r"\\\g<0>", path)


def has_glob_match(spark: SparkSession, pattern: str) -> bool:
    """Return whether any file or folder matches the glob ``pattern``."""
    fs, hadoop_path = get_fs_and_path(spark, pattern)
    return bool(fs.globStatus(hadoop_path))


def has_visible_entry(spark: SparkSession, folder: str) -> bool:
    """Return whether ``folder`` has an entry not prefixed with ``_`` or a dot, stopping at the first match."""
    fs, hadoop_path = get_fs_and_path(spark, folder)
    entries = (
        fs.listStatusIterator(hadoop_path) if fs.isDirectory(hadoop_path) else None
    )
    while entries is not None and entries.hasNext():
        if not entries.next().getPath().getName().startswith(_HIDDEN_PREFIXES):
            return True
    return False


def set_modification_time(spark: SparkSession, path: str, millis: int) -> None:
    """Set a file's modification time. Object stores ignore this and set the time when the file is moved."""
    fs, hadoop_path = get_fs_and_path(spark, path)
    fs.setTimes(hadoop_path, millis, -1)


def qualified_path(spark: SparkSession, path: str) -> str:
    """Return the fully qualified ``path``, including scheme and host."""
    fs, hadoop_path = get_fs_and_path(spark, path)
    return fs.makeQualified(hadoop_path).toString()


def is_mounted(spark: SparkSession, path: str) -> bool:
    """Return whether ``path`` is on a locally mounted file system, accessible with ordinary file I/O."""
    return qualified_path(spark, path).startswith("file:")


def absolute_path(spark: SparkSession, path: str) -> str:
    """Return the absolute ``path``, without scheme or host."""
    fs, hadoop_path = get_fs_and_path(spark, path)
    return fs.makeQualified(hadoop_path).toUri().getPath()


def list_names(spark: SparkSession, folder: str) -> list[str]:
    """Return the sorted entry names in ``folder``, or an empty list if it does not exist."""
    fs, hadoop_path = get_fs_and_path(spark, folder)
    statuses = fs.listStatus(hadoop_path) if fs.isDirectory(hadoop_path) else None
    if not statuses:
        return []
    # Fetch all paths as one "{a,b}" string, because a Py4J call per path takes seconds once there are thousands.
    paths = getattr(spark._jvm, "org.apache.hadoop.fs.FileUtil").stat2Paths(statuses)
    joined_paths = getattr(spark._jvm, "org.apache.commons.lang3.ArrayUtils").toString(
        paths
    )
    parent = paths[0].toString().rpartition("/")[0]
    return sorted(f",{joined_paths[1:-1]}".split(f",{parent}/")[1:])


def read_text(spark: SparkSession, path: str) -> str:
    """Read a small UTF-8 file into a string."""
    fs, hadoop_path = get_fs_and_path(spark, path)
    stream = fs.open(hadoop_path)
    try:
        return stream.readAllBytes().decode()
    finally:
        stream.close()


def create_folder(spark: SparkSession, path: str) -> None:
    """Create a folder and any missing parents."""
    fs, hadoop_path = get_fs_and_path(spark, path)
    fs.mkdirs(hadoop_path)


def move(spark: SparkSession, source: str, target: str) -> None:
    """Move a file or folder to ``target``, which must not already exist."""
    fs, source_path = get_fs_and_path(spark, source)
    _, target_path = get_fs_and_path(spark, target)
    if fs.exists(target_path) or not fs.rename(source_path, target_path):
        raise FileExistsError(target)


def create_text(spark: SparkSession, path: str, text: str) -> None:
    """Atomically create a small UTF-8 file."""
    fs, temp_path = get_fs_and_path(spark, f"{path}.draft")
    stream = fs.create(temp_path, False)
    try:
        stream.write(text.encode())
    finally:
        stream.close()
    move(spark, f"{path}.draft", path)
