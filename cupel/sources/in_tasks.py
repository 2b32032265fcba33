"""Helpers for running Python code and accessing files on executors."""

from __future__ import annotations

import io
import zipfile
from pathlib import Path
from threading import Lock
from urllib.parse import quote
from weakref import WeakSet

from pyarrow import fs
from pyspark import SparkContext
from pyspark.sql import SparkSession

from cupel.sources.files import FileSystemClient
from cupel.sources.scratch import new_scratch_path

_PACKAGE_DIR = Path(__file__).resolve().parent.parent

_contexts_with_library: WeakSet[SparkContext] = WeakSet()
_distribution_lock = Lock()


def distribute_library(spark: SparkSession) -> None:
    """Ship this library to the executors, once per application, so they do not need it installed."""
    with _distribution_lock:
        if spark.sparkContext in _contexts_with_library:
            return
        zip_buffer = io.BytesIO()
        with zipfile.ZipFile(zip_buffer, "w", zipfile.ZIP_DEFLATED) as archive:
            for file in _PACKAGE_DIR.rglob("*.py"):
                archive.writestr(
                    file.relative_to(_PACKAGE_DIR.parent).as_posix(), file.read_bytes()
                )
        path = f"{new_scratch_path(spark)}.zip"
        FileSystemClient(spark, path).create(path, zip_buffer.getvalue())
        spark.sparkContext.addPyFile(path)
        _contexts_with_library.add(spark.sparkContext)


def resolve_arrow_file_system(uri: str) -> tuple[fs.FileSystem, str]:
    """Resolve a URI to an Arrow file system and the path within it.

    Arrow supports shared mounts, HDFS, S3, GCS and Azure, using credentials from the environment.
    """
    scheme, _, location = uri.partition(":")
    if scheme == "file":
        return fs.LocalFileSystem(), "/" + location.lstrip("/")
    return fs.FileSystem.from_uri(
        f"{'s3' if scheme == 's3a' else scheme}:{quote(location, '/:@')}"
    )
