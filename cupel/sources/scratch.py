"""Intermediate results, materialized to shared storage so that they survive executor loss."""

from __future__ import annotations

import tempfile
import uuid
from collections.abc import Iterator
from contextlib import contextmanager
from contextvars import ContextVar

from pyspark.sql import DataFrame, Observation, SparkSession
from pyspark.sql.functions import count

from cupel.session import is_local
from cupel.sources.files import FileSystemClient

_CHECKPOINT_DIR_KEY = "spark.checkpoint.dir"
_SCRATCH_FOLDER_NAME = f"cupel-{uuid.uuid4().hex}"

_scoped_scratch_paths: ContextVar[list[str]] = ContextVar("made_in_block")


def get_checkpoint_dir(spark: SparkSession) -> str:
    """The folder named by `spark.checkpoint.dir`. Only a local session may leave it unset."""
    checkpoint_dir = (
        spark.conf.get(_CHECKPOINT_DIR_KEY, None)
        or spark.sparkContext.getCheckpointDir()
    )
    if checkpoint_dir:
        return checkpoint_dir.rstrip("/")
    if not is_local(spark):
        raise RuntimeError(
            f"Set {_CHECKPOINT_DIR_KEY} to a folder that every executor can reach."
        )
    return tempfile.gettempdir()


def new_scratch_path(spark: SparkSession) -> str:
    """Return a unique path on shared storage whose contents last until the application exits."""
    scratch_dir = f"{get_checkpoint_dir(spark)}/{_SCRATCH_FOLDER_NAME}"
    FileSystemClient(spark, scratch_dir).create_temporary_folder(scratch_dir)
    return f"{scratch_dir}/{uuid.uuid4().hex}"


def materialize(df: DataFrame) -> DataFrame:
    """Evaluate `df` eagerly and truncate its lineage, so every later read sees the same rows.

    Unlike a checkpoint, Parquet allows column pruning and gives Spark accurate size statistics,
    so that small results are broadcast and large ones are not.
    """
    spark = df.sparkSession
    path = new_scratch_path(df.sparkSession)
    df.write.option("parquet.enable.dictionary", "false").parquet(path)
    _scoped_scratch_paths.get([]).append(path)
    return spark.read.schema(df.schema).parquet(path)


def materialize_with_count(df: DataFrame) -> tuple[DataFrame, int]:
    """Like `materialize`, but also return the row count observed during the write."""
    observation = Observation()
    materialized = materialize(df.observe(observation, count("*").alias("rows")))
    return materialized, observation.get["rows"]


@contextmanager
def temporary_results(spark: SparkSession) -> Iterator[None]:
    """On exit, delete results materialized in the block so they do not accumulate in long runs."""
    paths: list[str] = []
    token = _scoped_scratch_paths.set(paths)
    try:
        yield
    finally:
        _scoped_scratch_paths.reset(token)
        for path in paths:
            FileSystemClient(spark, path).remove_folder(path)
