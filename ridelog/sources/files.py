"""File utilities for any Hadoop-compatible file system."""

from __future__ import annotations

import json
import re
from urllib.parse import unquote
from uuid import uuid4

from pyspark.sql import SparkSession


def literal_path(path: str) -> str:
    """Escape glob characters so that Spark's readers treat the path literally."""
    return re.sub(r"([\\*?\[\]{}])", r"\\\1", path)


def path_of_uri(uri: str) -> str:
    """Normalize a file URI reported by Spark, since slashes and percent-encoding can vary."""
    return unquote(uri).replace(":///", ":/", 1)


def resolve_path(spark: SparkSession, path: str):
    """Return the Hadoop `FileSystem` and fully qualified `Path` for a path."""
    sc = spark.sparkContext
    hadoop_path = getattr(sc._jvm, "org.apache.hadoop.fs.Path")(path)
    fs = hadoop_path.getFileSystem(sc._jsc.hadoopConfiguration())
    return fs, fs.makeQualified(hadoop_path)


def qualify_path(spark: SparkSession, path: str) -> str:
    """Return the fully qualified path with its scheme, independent of the working directory."""
    return resolve_path(spark, path)[1].toString()


def glob_paths(spark: SparkSession, folder: str, pattern: str) -> list[str]:
    """List the paths under `folder` that match a glob pattern."""
    fs, glob = resolve_path(spark, f"{literal_path(folder)}/{pattern}")
    return [status.getPath().toString() for status in fs.globStatus(glob) or []]


def exists(spark: SparkSession, path: str) -> bool:
    """Return whether a file or folder exists at `path`."""
    fs, hadoop_path = resolve_path(spark, path)
    return fs.exists(hadoop_path)


def get_folder_stats(spark: SparkSession, folder: str) -> tuple[int, int]:
    """Return the file count and total size in bytes of a folder, including subfolders."""
    fs, hadoop_path = resolve_path(spark, folder)
    summary = fs.getContentSummary(hadoop_path)
    return summary.getFileCount(), summary.getLength()


class VersionLog:
    """A log of numbered JSON manifests in `<root>/_versions` listing each version's data files.

    Data is written to new folders and becomes visible when its manifest is published. Readers
    never see a partial write, and an interrupted job leaves the latest version intact.
    """

    def __init__(self, spark: SparkSession, root: str):
        self._spark = spark
        self._folder = f"{root}/_versions"

    def _locate(self, name: int | str):
        return resolve_path(self._spark, f"{self._folder}/{name}.json")

    def _exists(self, version: int) -> bool:
        fs, path = self._locate(version)
        return fs.exists(path)

    def latest(self) -> int:
        """Return the latest version, or 0 if none. Versions are contiguous, allowing binary search."""
        low, high = 0, 1
        while self._exists(high):
            low, high = high, high * 2
        while high - low > 1:
            mid = (low + high) // 2
            low, high = (mid, high) if self._exists(mid) else (low, mid)
        return low

    def read(self, version: int) -> dict:
        """Read the manifest of the given version."""
        fs, path = self._locate(version)
        stream = fs.open(path)
        try:
            return json.loads(stream.readAllBytes())
        finally:
            stream.close()

    def publish(self, version: int, manifest: dict) -> None:
        """Publish a manifest atomically. Fails if another writer has published this version."""
        fs, target_path = self._locate(version)
        _, staging_path = self._locate(f"draft-{uuid4().hex}")
        stream = fs.create(staging_path, False)
        try:
            stream.write(json.dumps(manifest).encode())
        finally:
            stream.close()
        if fs.exists(target_path) or not fs.rename(staging_path, target_path):
            raise FileExistsError(
                f"another writer has published {target_path.toString()}"
            )
