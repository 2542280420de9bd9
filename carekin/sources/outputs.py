"""Versioned output folders: a rerun atomically replaces the result, an interrupted run does not.

Each run writes its tables to a new subfolder (``v00000001``, ``v00000002``, ...) and then adds a
commit marker. Readers use the latest committed subfolder. Nothing is renamed, overwritten or
deleted, so this is safe on object stores and with concurrent readers.
"""

from __future__ import annotations

import hashlib
import json
import math
import re
from collections.abc import Callable, Iterator
from contextlib import contextmanager
from dataclasses import dataclass

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.types import StructType

from carekin.sources import files, layouts
from carekin.sources.scratch import new_persistent_path

COMPLETE_MARKER = "_COMPLETE"
FAN_IN = 16
_MERGED = "-merged"
_VERSION_NAME = re.compile(r"v(\d+)(?:-(.+))?")


@dataclass(frozen=True)
class Version:
    """The tables written by a single run."""

    spark: SparkSession
    path: str
    number: int = 0
    label: str | None = None

    @property
    def name(self) -> str:
        return self.path.rpartition("/")[2]

    def path_of(self, name: str) -> str:
        return f"{self.path}/{name}"

    def has(self, name: str) -> bool:
        return files.exists(self.spark, self.path_of(name))

    def read(self, name: str) -> DataFrame:
        return layouts.read_parquet(self.spark, self.path_of(name))

    def write(self, name: str, frame: DataFrame) -> DataFrame:
        """Write ``frame`` as a Parquet table and return a DataFrame that reads it back."""
        frame.write.parquet(self.path_of(name))
        return self.spark.read.schema(frame.schema).parquet(self.path_of(name))

    def write_bucketed(
        self, name: str, frame: DataFrame, key: str, buckets: int
    ) -> None:
        layouts.write_bucketed(frame, self.path_of(name), key, buckets)

    def write_partitioned(
        self, name: str, frame: DataFrame, partition_col: str, order: str
    ) -> None:
        layouts.write_partitioned(frame, self.path_of(name), partition_col, order)

    def write_facts(self, name: str, **metadata: object) -> None:
        """Write metadata about this version's tables to a JSON file."""
        files.write_text(self.spark, self.path_of(f"{name}.json"), json.dumps(metadata))

    def has_facts(self, name: str) -> bool:
        return self.has(f"{name}.json")

    def read_facts(self, name: str) -> dict:
        return json.loads(files.read_text(self.spark, self.path_of(f"{name}.json")))

    def write_lines(self, name: str, lines: DataFrame) -> None:
        lines.write.text(self.path_of(name))


class Output:
    """A job's versioned output folder. Defaults to a new path under the shared folder."""

    def __init__(self, spark: SparkSession, folder: str | None = None):
        self.spark = spark
        self.folder = (
            str(folder).rstrip("/") if folder else new_persistent_path(spark, "output")
        )

    def child(self, name: str) -> Output:
        return Output(self.spark, f"{self.folder}/{name}")

    def history(self) -> Iterator[Version]:
        """Iterate over the committed versions, newest first."""
        return (version for version in self._started() if version.has(COMPLETE_MARKER))

    def current(self) -> Version:
        for version in self.history():
            return version
        raise FileNotFoundError(f"{self.folder} holds no complete output")

    def superseded(self) -> list[Version]:
        """Return all versions except the current one, including uncommitted ones."""
        current = self.current()
        return [version for version in self._started() if version != current]

    def find(self, label: str) -> Version | None:
        """Return the latest committed version published under ``label``, if any."""
        candidates = (version for version in self._started() if version.label == label)
        return next(
            (version for version in candidates if version.has(COMPLETE_MARKER)), None
        )

    def append(self, version: Version, name: str, rows: DataFrame) -> DataFrame:
        """Append rows to a table that spans all versions, and return them read back from storage.

        Compaction is tiered: every ``FAN_IN``-th version merges the last ``FAN_IN`` versions, every
        ``FAN_IN``-th of those merges the last ``FAN_IN`` compacted parts, and so on. This limits
        both the number of folders that readers open and the number of times a row is rewritten.
        """
        appended_df = version.write(name, rows)
        if (span := _compaction_span(version.number)) > 1:
            prior_paths = self._appended_parts(name, after=version.number - span)
            compacted_df = self.spark.read.schema(rows.schema).parquet(
                version.path_of(name), *prior_paths
            )
            version.write(f"{name}{_MERGED}", compacted_df.hint("rebalance"))
        return appended_df

    def read_appended(self, name: str, schema: StructType | str) -> DataFrame:
        """Read all committed rows written with ``append``."""
        return self.spark.read.schema(schema).parquet(*self._appended_parts(name))

    @contextmanager
    def publish(self, label: str | None = None) -> Iterator[Version]:
        """Yield a new version and commit it as the current one if the block succeeds."""
        number = max((version.number for version in self._started()), default=0) + 1
        name = f"v{number:08d}-{label}" if label else f"v{number:08d}"
        version = Version(self.spark, f"{self.folder}/{name}", number, label)
        yield version
        files.create_marker(self.spark, version.path_of(COMPLETE_MARKER))

    def save(self, name: str, frame: DataFrame) -> DataFrame:
        """Publish a version containing a single table, and return the stored table."""
        with self.publish() as version:
            return version.write(name, frame)

    def stage(
        self, name: str, inputs: object, build_fn: Callable[[Version], object]
    ) -> Version:
        """Run one stage of a restartable job, unless it already completed with equal ``inputs``."""
        stage_output = self.child(f"stages/{name}")
        if not (version := stage_output.find(to_version_label(inputs))):
            with stage_output.publish(to_version_label(inputs)) as version:
                build_fn(version)
        return version

    def _appended_parts(self, name: str, after: int = 0) -> Iterator[str]:
        max_unread = math.inf
        for version in self._started():
            if after < version.number <= max_unread and version.has(COMPLETE_MARKER):
                is_compacted = version.has(f"{name}{_MERGED}")
                max_unread = version.number - (
                    _compaction_span(version.number) if is_compacted else 1
                )
                yield version.path_of(f"{name}{_MERGED}" if is_compacted else name)

    def _started(self) -> list[Version]:
        matches = map(_VERSION_NAME.fullmatch, files.list_dir(self.spark, self.folder))
        versions = [
            Version(self.spark, f"{self.folder}/{m[0]}", int(m[1]), m[2])
            for m in matches
            if m
        ]
        return sorted(versions, key=lambda version: -version.number)


def to_version_label(value: object) -> str:
    """Hash any value into a path-safe version label."""
    return hashlib.sha256(repr(value).encode()).hexdigest()[:16]


def _compaction_span(version_number: int) -> int:
    """Return the largest power of ``FAN_IN`` that divides ``version_number``."""
    return (
        FAN_IN * _compaction_span(version_number // FAN_IN)
        if version_number % FAN_IN == 0
        else 1
    )
