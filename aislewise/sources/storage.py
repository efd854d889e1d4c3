"""Hadoop file system operations that Spark's readers and writers do not provide.

Outputs are committed by atomic rename, the same guarantee Structured Streaming requires of its
checkpoint location. Only data written by the current process is ever deleted.
"""

import json
import uuid
from collections.abc import Callable, Iterator
from contextlib import contextmanager
from typing import Any

from pyspark.sql import SparkSession

# Spark's readers skip names that start with an underscore.
_STAGING = "_staging"


def _get_fs_and_path(spark: SparkSession, location: str):
    path = spark._jvm.org.apache.hadoop.fs.Path(location)
    return path.getFileSystem(spark._jsc.hadoopConfiguration()), path


def qualify_path(spark: SparkSession, location: str) -> str:
    """Return the fully qualified path of ``location``, including the file system scheme."""
    fs, path = _get_fs_and_path(spark, location)
    return fs.makeQualified(path).toString()


def exists(spark: SparkSession, location: str) -> bool:
    """Return whether a file or directory exists at ``location``."""
    fs, path = _get_fs_and_path(spark, location)
    return fs.exists(path)


def is_file(spark: SparkSession, location: str) -> bool:
    """Return whether ``location`` is a file."""
    fs, path = _get_fs_and_path(spark, location)
    return fs.isFile(path)


def size_in_bytes(spark: SparkSession, location: str) -> int:
    """Return the total size of all files at or under ``location``."""
    fs, path = _get_fs_and_path(spark, location)
    return fs.getContentSummary(path).getLength()


def make_dirs(spark: SparkSession, location: str) -> None:
    """Create a directory and its parents if they do not exist."""
    fs, path = _get_fs_and_path(spark, location)
    fs.mkdirs(path)


def make_temp_dir(spark: SparkSession, parent: str) -> str:
    """Create a temporary directory in ``parent`` that is deleted when the application exits."""
    location = f"{parent}/aislewise-{uuid.uuid4().hex}"
    fs, path = _get_fs_and_path(spark, location)
    fs.mkdirs(path)
    fs.deleteOnExit(path)
    return location


def list_visible_names(spark: SparkSession, folder: str) -> list[str]:
    """Return the sorted names in ``folder`` visible to Spark, or ``[]`` if it does not exist."""
    fs, path = _get_fs_and_path(spark, folder)
    if not fs.exists(path):
        return []
    names = (status.getPath().getName() for status in fs.listStatus(path))
    return sorted(name for name in names if not name.startswith(("_", ".")))


def write_json(spark: SparkSession, location: str, content: Any) -> None:
    """Write a small JSON document to a new file."""
    fs, path = _get_fs_and_path(spark, location)
    stream = fs.create(path, False)
    try:
        stream.write(json.dumps(content).encode())
    finally:
        stream.close()


def read_json(spark: SparkSession, location: str) -> Any:
    """Read a small JSON document."""
    fs, path = _get_fs_and_path(spark, location)
    stream = fs.open(path)
    try:
        return json.loads(stream.readAllBytes())
    finally:
        stream.close()


@contextmanager
def working_folder(spark: SparkSession, parent: str, prefix: str) -> Iterator[str]:
    """Yield a uniquely named temporary directory in ``parent``, deleted when the block exits."""
    location = f"{parent}/{prefix}-{uuid.uuid4().hex}"
    fs, path = _get_fs_and_path(spark, location)
    fs.mkdirs(path)
    try:
        yield location
    finally:
        fs.delete(path, True)


def write_new_folder(
    spark: SparkSession, location: str, write: Callable[[str], None]
) -> Callable[[], None]:
    """Call ``write`` with a staging directory, then atomically rename it to ``location``.

    Returns a cleanup callback, which is the only way to delete the new directory.
    """
    fs, target = _get_fs_and_path(spark, location)
    if fs.exists(target):
        raise FileExistsError(f"{location} already exists")
    parent = fs.makeQualified(target).getParent().toString()
    with working_folder(spark, parent, _STAGING) as staging_dir:
        write(f"{staging_dir}/output")
        if fs.exists(target) or not fs.rename(
            _get_fs_and_path(spark, f"{staging_dir}/output")[1], target
        ):
            raise OSError(
                f"could not publish {location}; is another job writing there?"
            )
    return lambda: fs.delete(target, True)


def replace_file(
    spark: SparkSession, folder: str, name: str, write: Callable[[str], None]
) -> None:
    """Stage a single part file with ``write``, then rename it over ``name`` in ``folder``."""
    hadoop = spark._jvm.org.apache.hadoop.fs
    fs, target = _get_fs_and_path(spark, f"{folder}/{name}")
    rename_options = spark.sparkContext._gateway.new_array(hadoop.Options.Rename, 1)
    rename_options[0] = hadoop.Options.Rename.OVERWRITE
    with working_folder(spark, folder, _STAGING) as staging_dir:
        write(f"{staging_dir}/output")
        (part_file,) = list_visible_names(spark, f"{staging_dir}/output")
        file_context = hadoop.FileContext.getFileContext(fs.getUri(), fs.getConf())
        file_context.rename(
            _get_fs_and_path(spark, f"{staging_dir}/output/{part_file}")[1],
            target,
            rename_options,
        )
