"""Scratch storage in the cluster's shared folder, so intermediate results survive executor loss."""

from __future__ import annotations

import re
import tempfile
import uuid
from collections import deque
from collections.abc import Iterator
from contextlib import contextmanager
from contextvars import ContextVar
from functools import cache

from pyspark.sql import DataFrame, SparkSession

from carekin.sources import files

SHARED_FOLDER_SETTING = "spark.checkpoint.dir"
_scope: ContextVar[str | None] = ContextVar("scratch_scope", default=None)


def get_shared_folder(spark: SparkSession) -> str:
    """The folder named by ``spark.checkpoint.dir``, which every executor can reach.

    Only a single-machine session may leave the setting out; it then gets a temporary folder.
    """
    sc = spark.sparkContext
    folder = spark.conf.get(SHARED_FOLDER_SETTING, None) or sc.getCheckpointDir()
    if not folder:
        if not re.fullmatch(r"local(\[.*\])?", sc.master):
            raise RuntimeError(
                f"set {SHARED_FOLDER_SETTING} to a folder that all executors share"
            )
        folder = tempfile.mkdtemp(prefix="carekin-")
    if not sc.getCheckpointDir():
        sc.setCheckpointDir(folder)
    return folder.rstrip("/")


def new_persistent_path(spark: SparkSession, prefix: str) -> str:
    """Return a unique path in the shared folder for data that must outlive the application."""
    return f"{get_shared_folder(spark)}/{prefix}-{uuid.uuid4().hex}"


def new_scratch_path(spark: SparkSession) -> str:
    """Return a unique path, deleted when its ``scratch_scope`` (or else the application) exits."""
    return f"{_get_scratch_folder(spark)}/{uuid.uuid4().hex}"


@contextmanager
def scratch_scope(spark: SparkSession) -> Iterator[None]:
    """Use a new scratch folder within the block and delete it on exit, e.g. per micro-batch."""
    folder = files.ManagedFolder(spark, _get_scratch_folder(spark))
    token = _scope.set(folder.path)
    try:
        yield
    finally:
        _scope.reset(token)
        folder.remove()


@cache
def _get_application_folder(spark: SparkSession, shared: str) -> str:
    folder = files.ManagedFolder(spark, shared)
    folder.remove_at_exit()
    return folder.path


def _get_scratch_folder(spark: SparkSession) -> str:
    return _scope.get() or _get_application_folder(spark, get_shared_folder(spark))


def materialize(
    frame: DataFrame, spark: SparkSession | None = None, **options
) -> DataFrame:
    """Compute ``frame`` once into a scratch table, giving the query planner its actual size.

    The table is read back in ``spark``, which defaults to the DataFrame's own session. ``options``
    are passed to the writer.
    """
    spark = spark or frame.sparkSession
    path = new_scratch_path(spark)
    frame.write.options(**options).parquet(path)
    return spark.read.schema(frame.schema).parquet(path)


class LoopCheckpointer:
    """Checkpoints the state of an iterative job, retaining only the last ``keep`` checkpoints."""

    def __init__(self, spark: SparkSession, keep: int = 1):
        self.spark, self.keep = spark, keep
        self._parent = _get_scratch_folder(spark)
        self._folders = deque()

    def store(self, frame: DataFrame) -> DataFrame:
        self._folders.append(files.ManagedFolder(self.spark, self._parent))
        path = f"{self._folders[-1].path}/state"
        frame.write.parquet(path)
        if len(self._folders) > self.keep:
            self._folders.popleft().remove()
        return self.spark.read.schema(frame.schema).parquet(path)


def checkpoint(frame: DataFrame) -> DataFrame:
    """Truncate the lineage of a loop's state. Cheaper than writing a table if the state is small."""
    get_shared_folder(frame.sparkSession)
    return frame.checkpoint()


@contextmanager
def cached(frame: DataFrame) -> Iterator[DataFrame]:
    """Persist ``frame`` for the duration of the block. Lost partitions are recomputed."""
    try:
        yield frame.persist()
    finally:
        frame.unpersist()
