"""File system helpers that use the cluster's Hadoop configuration."""

import uuid

from py4j.java_gateway import JavaObject
from pyspark.sql import SparkSession

# By default, a file stream ignores files more than a week older than the newest file it has seen.
OF_ANY_AGE = {"maxFileAge": "36500d"}

# Folders written by this process. Only these are eligible for deletion.
_owned_folders: set[str] = set()


def resolve_hadoop_path(
    spark: SparkSession, path: str
) -> tuple[JavaObject, JavaObject]:
    """Return the Hadoop `FileSystem` and `Path` objects for `path`."""
    hadoop_path = spark._jvm.org.apache.hadoop.fs.Path(path)
    return hadoop_path.getFileSystem(spark._jsc.hadoopConfiguration()), hadoop_path


def qualify_path(spark: SparkSession, path: str) -> str:
    """Return `path` as an absolute path with a scheme, as the catalog requires."""
    file_system, hadoop_path = resolve_hadoop_path(spark, path)
    return file_system.makeQualified(hadoop_path).toString()


def exists(spark: SparkSession, path: str) -> bool:
    file_system, hadoop_path = resolve_hadoop_path(spark, path)
    return file_system.exists(hadoop_path)


def size_in_bytes(spark: SparkSession, path: str) -> int:
    file_system, hadoop_path = resolve_hadoop_path(spark, path)
    return file_system.getContentSummary(hadoop_path).getLength()


def list_names(spark: SparkSession, folder: str) -> list[str]:
    """Return the sorted non-hidden names in `folder`, or an empty list if it does not exist."""
    file_system, hadoop_path = resolve_hadoop_path(spark, folder)
    if not file_system.exists(hadoop_path):
        return []
    names = (
        status.getPath().getName() for status in file_system.listStatus(hadoop_path)
    )
    return sorted(name for name in names if not name.startswith(("_", ".")))


def make_folder(spark: SparkSession, folder: str) -> None:
    file_system, hadoop_path = resolve_hadoop_path(spark, folder)
    file_system.mkdirs(hadoop_path)


def note_as_own(folder: str) -> None:
    """Mark `folder` as owned by this process, which must have just created it."""
    _owned_folders.add(folder)


def remove_if_owned(spark: SparkSession, folder: str) -> None:
    """Delete `folder` only if this process created it."""
    if folder in _owned_folders:
        _owned_folders.remove(folder)
        file_system, hadoop_path = resolve_hadoop_path(spark, folder)
        file_system.delete(hadoop_path, True)


def read_text(spark: SparkSession, path: str) -> str:
    file_system, hadoop_path = resolve_hadoop_path(spark, path)
    stream = file_system.open(hadoop_path)
    try:
        return bytes(stream.readAllBytes()).decode()
    finally:
        stream.close()


def staging_path_for(path: str) -> str:
    """Return a unique, hidden staging path in the same folder as `path`."""
    return f"{path.rpartition('/')[0]}/_draft-{uuid.uuid4().hex}"


def publish_atomically(spark: SparkSession, draft: str, path: str) -> None:
    """Atomically rename the staged file or folder `draft` to `path`. Never overwrites."""
    file_system, target = resolve_hadoop_path(spark, path)
    file_system.mkdirs(target.getParent())
    if file_system.exists(target) or not file_system.rename(
        resolve_hadoop_path(spark, draft)[1], target
    ):
        raise FileExistsError(path)


def write_text_atomically(spark: SparkSession, path: str, text: str) -> None:
    """Create a small text file atomically, so readers never see a partial write."""
    staging_path = staging_path_for(path)
    file_system, hadoop_path = resolve_hadoop_path(spark, staging_path)
    stream = file_system.create(hadoop_path, False)
    try:
        stream.write(text.encode())
    finally:
        stream.close()
    publish_atomically(spark, staging_path, path)
