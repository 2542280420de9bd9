"""Upserts into a Parquet table, with I/O that scales with the change set, not the table size."""

from __future__ import annotations

import json
from collections.abc import Iterable, Sequence
from itertools import islice

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql.functions import col, lit, pmod, row_number, xxhash64
from pyspark.sql.types import StructType

from carekin.operators.frames import get_shuffle_partitions, union_all
from carekin.sources import files
from carekin.sources.outputs import Output, Version

MAX_PENDING_CHANGES = 16
_INDEX = "buckets.json"


class KeyedTable:
    """A merge-on-read table with one row per key, stored as a bucketed snapshot plus a change log.

    Each merge is atomic because it publishes its changed rows as one version of ``output``. The
    first merge, and then one after every ``MAX_PENDING_CHANGES``, compacts the changes into the
    affected buckets and writes an index that maps each bucket to its version folder.

    Rows are bucketed by a hash of the first key column, which must not be null. The bucket count
    is the session's number of shuffle partitions at the time the table was created.
    """

    def __init__(self, output: Output, schema: str, keys: Sequence[str]):
        self.output = output
        self.keys = list(keys)
        self._schema = StructType.fromDDL(f"{schema}, deleted BOOLEAN")
        self.columns = self._schema.names[:-1]

    @property
    def exists(self) -> bool:
        return any(self.output.history())

    def read(self, only: DataFrame | None = None) -> DataFrame:
        """Return the current rows, optionally semi-joined to ``only`` on leading key columns."""
        pending, index = self._state()
        buckets = range(len(index)) if only is None else self._buckets_of(only, index)
        df = self._current(pending, index, buckets)
        return (
            df
            if only is None
            else df.join(only, only.columns, "left_semi")[self.columns]
        )

    def merge(self, upserts: DataFrame, deletes: DataFrame | None = None) -> None:
        """Upsert the rows in ``upserts`` and delete the keys in ``deletes``."""
        with self.output.publish() as version:
            self.write_changes(version, upserts, deletes)

    def write_changes(
        self, version: Version, upserts: DataFrame, deletes: DataFrame | None = None
    ) -> None:
        """Like ``merge``, but write to a version that the caller publishes with other tables."""
        change_dfs = [upserts.selectExpr(*self.columns, "false AS deleted")]
        if deletes is not None:
            change_dfs.append(deletes.selectExpr(*self.keys, "true AS deleted"))
        version.write("changes", union_all(change_dfs))
        pending, index = self._state()
        if not index or len(pending) >= MAX_PENDING_CHANGES:
            self._compact(
                [version, *pending],
                index or [None] * get_shuffle_partitions(version.spark),
            )

    def versions_in_use(self) -> set[str]:
        """Return the names of the version folders still in use. No others are ever read again."""
        pending, index = self._state()
        recent_versions = islice(self.output.history(), len(pending) + 1)
        return {version.name for version in recent_versions} | set(filter(None, index))

    def _state(self) -> tuple[list[Version], list[str | None]]:
        """Return the uncompacted versions and the latest index, where empty buckets are None."""
        pending = []
        for version in self.output.history():
            if version.has(_INDEX):
                return pending, json.loads(
                    files.read_text(version.spark, version.path_of(_INDEX))
                )
            pending.append(version)
        return pending, []

    def _compact(self, pending: list[Version], index: list[str | None]) -> None:
        version = pending[0]
        changed_buckets = self._buckets_of(self._changes(pending), index)
        df = self._current(pending, index, changed_buckets).withColumn(
            "bucket", self._bucket(index)
        )
        snapshot_path = version.path_of("snapshot")
        df.hint("rebalance", "bucket").write.partitionBy("bucket").parquet(
            snapshot_path
        )
        partition_dirs = set(files.list_dir(version.spark, snapshot_path))
        for bucket in changed_buckets:
            index[bucket] = (
                version.name if f"bucket={bucket}" in partition_dirs else None
            )
        files.write_text(version.spark, version.path_of(_INDEX), json.dumps(index))

    def _current(
        self, pending: list[Version], index: list, buckets: Iterable[int]
    ) -> DataFrame:
        """Merge the given buckets with all pending changes. Only the changes are shuffled."""
        non_empty = (bucket for bucket in buckets if index[bucket])
        df = self._stored(
            f"{self.output.folder}/{index[n]}/snapshot/bucket={n}" for n in non_empty
        )
        if pending:
            changes_df = self._changes(pending)
            recency_rank = row_number().over(
                Window.partitionBy(*self.keys).orderBy("age")
            )
            latest_df = changes_df.withColumn("place", recency_rank).filter(
                "place = 1 AND NOT deleted"
            )
            df = union_all([df.join(changes_df, self.keys, "left_anti"), latest_df])
        return df.select(*self.columns)

    def _changes(self, pending: list[Version]) -> DataFrame:
        return union_all(
            self._stored([version.path_of("changes")]).withColumn("age", lit(age))
            for age, version in enumerate(pending)
        )

    def _stored(self, paths: Iterable[str]) -> DataFrame:
        return self.output.spark.read.schema(self._schema).parquet(*paths)

    def _bucket(self, index: list) -> Column:
        key_field = self._schema[self.keys[0]]
        return pmod(
            xxhash64(col(key_field.name).cast(key_field.dataType)), lit(len(index))
        )

    def _buckets_of(self, rows: DataFrame, index: list) -> list[int]:
        if not index:
            return []
        return [
            bucket
            for (bucket,) in rows.select(self._bucket(index)).distinct().collect()
        ]
