"""Inspect directories and create marker files on any file system that Spark can write to."""

import os
import re
from collections.abc import Collection, Iterable
from itertools import combinations, product

from py4j.java_gateway import JavaObject
from pyspark.sql import SparkSession

# Matches the entries Spark writes to an output directory: metadata, data files and checksums. Partition
# directories (column=value) contain the same kinds of entries.
_SPARK_OUTPUT = re.compile(r"\.?(_|part-|spark-staging-)")


def _resolve_hadoop_path(
    spark: SparkSession, location: str
) -> tuple[JavaObject, JavaObject]:
    path = spark._jvm.org.apache.hadoop.fs.Path(location)
    return path.getFileSystem(spark._jsc.hadoopConfiguration()), path


def exists(spark: SparkSession, location: str) -> bool:
    """Return whether a file or directory exists at ``location``."""
    file_system, path = _resolve_hadoop_path(spark, location)
    return file_system.exists(path)


def mark(spark: SparkSession, location: str) -> None:
    """Create an empty marker file and its parent directories, unless the file already exists."""
    file_system, path = _resolve_hadoop_path(spark, location)
    file_system.createNewFile(path)


def _get_status_paths(spark: SparkSession, statuses: JavaObject | None) -> list[str]:
    """Return the paths of a ``FileStatus`` array, fetched in bulk to avoid a JVM call per path."""
    paths = spark._jvm.org.apache.hadoop.fs.FileUtil.stat2Paths(statuses)
    joined_paths = (
        spark._jvm.scala.Predef.genericWrapArray(paths).mkString("\0") if paths else ""
    )
    return joined_paths.split("\0") if joined_paths else []


def list_entry_names(spark: SparkSession, folder: str) -> list[str]:
    """Return the entry names in ``folder``, or an empty list if it does not exist."""
    file_system, path = _resolve_hadoop_path(spark, folder)
    entry_paths = (
        _get_status_paths(spark, file_system.listStatus(path))
        if file_system.exists(path)
        else []
    )
    return [entry_path.rpartition("/")[2] for entry_path in entry_paths]


def require_safe_overwrite(
    spark: SparkSession, location: str, expected: Collection[str] = ()
) -> None:
    """Raise if overwriting ``location`` would delete anything other than previous Spark output.

    This guards against a mistyped path. ``expected`` lists additional entry names to allow.
    """
    for name in list_entry_names(spark, location):
        if _SPARK_OUTPUT.match(name) or name in expected:
            continue
        file_system, path = _resolve_hadoop_path(spark, f"{location}/{name}")
        if "=" not in name or not file_system.isDirectory(path):
            raise FileExistsError(
                f"refusing to replace {location}: {name} was not written by Spark"
            )
        require_safe_overwrite(spark, f"{location}/{name}")


def _canonicalise_path(spark: SparkSession, location: str) -> str:
    """Return the canonical URI of ``location``, with local symlinks resolved and a trailing slash."""
    file_system, path = _resolve_hadoop_path(spark, location)
    uri = file_system.makeQualified(path).toUri()
    resolved_path = (
        os.path.realpath(uri.getPath()) if uri.getScheme() == "file" else uri.getPath()
    )
    return f"{uri.getScheme()}://{uri.getAuthority() or ''}{resolved_path.rstrip('/')}/"


def require_disjoint_paths(
    spark: SparkSession, inputs: Iterable[str], outputs: Iterable[str | None]
) -> None:
    """Raise if an output path equals, contains or is inside an input or another output. Inputs may be globs.

    Raw data written by Spark is indistinguishable from previous output, so jobs call this before writing anything.
    """
    input_paths = set()
    for location in inputs:
        file_system, pattern = _resolve_hadoop_path(spark, location)
        input_paths.update(
            _canonicalise_path(spark, path)
            for path in {
                location,
                *_get_status_paths(spark, file_system.globStatus(pattern)),
            }
        )
    output_paths = [
        _canonicalise_path(spark, location) for location in outputs if location
    ]
    for output_path, other_path in [
        *product(output_paths, input_paths),
        *combinations(output_paths, 2),
    ]:
        if output_path.startswith(other_path) or other_path.startswith(output_path):
            raise ValueError(
                f"refusing to write to {output_path}: it overlaps {other_path}"
            )
