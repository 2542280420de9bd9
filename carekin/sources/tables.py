"""A common interface for reading source tables from files or a database."""

from __future__ import annotations

import re
from collections.abc import Iterator, Mapping, Sequence
from dataclasses import dataclass, field
from functools import lru_cache
from itertools import islice
from os import PathLike
from typing import Protocol

from py4j.protocol import Py4JJavaError
from pyspark.errors import PySparkException
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.types import StructType

from carekin.sources import files
from carekin.sources.csv_tables import read_csv
from carekin.sources.database import DEFAULT_NUM_RANGES, Database, equal_width_ranges
from carekin.sources.outputs import COMPLETE_MARKER, Output, Version
from carekin.sources.replicas import Replica
from carekin.sources.schemas import (
    TABLE_SCHEMAS,
    VOCABULARY_TABLES,
    MissingTableError,
    SourceError,
    conform_to_schema,
    get_key_column,
    schema_of,
)


class TableSource(Protocol):
    def read(
        self, spark: SparkSession, table: str, vocabularies: Sequence[int] = ()
    ) -> DataFrame:
        """Read the table, conformed to its declared schema.

        ``vocabularies`` is an optional pushdown filter. The source may drop concepts from other
        vocabularies, and keep only relationships of a known type between two distinct concepts in
        the same vocabulary.
        """

    def stored(self, spark: SparkSession, names: Sequence[str]) -> dict[str, Version]:
        """Map each named result of an earlier job to the committed version holding it, if any."""

    def signature(self, spark: SparkSession, table: str) -> object:
        """Return a fingerprint that changes with the table, so stale results aren't reused."""


Source = str | PathLike | Sequence[str] | TableSource


@dataclass(frozen=True)
class FolderSource:
    """Folders containing ``<table>.parquet``, ``<table>.csv`` or a Parquet folder ``<table>``.

    Folders are searched in order and the first match is used. A job's output folder resolves to its
    current version, so the output of a load, extract or sync job can be the next job's source.
    """

    folders: Sequence[str]

    def read(
        self, spark: SparkSession, table: str, vocabularies: Sequence[int] = ()
    ) -> DataFrame:
        path = self._locate(spark, table)
        if path.endswith(".csv"):
            return conform_to_schema(read_csv(spark, path, schema_of(table)), table)
        if (
            not path.endswith(".parquet")
            and (replica := Replica(Output(spark, path))).state
        ):
            return conform_to_schema(replica.read(), table)
        file_schema = _read_parquet_schema(
            spark, path, files.get_modification_time(spark, path)
        )
        return conform_to_schema(spark.read.schema(file_schema).parquet(path), table)

    def stored(self, spark: SparkSession, names: Sequence[str]) -> dict[str, Version]:
        versions = {}
        for folder in self._places(spark):
            for name in (
                names if files.exists(spark, f"{folder}/{COMPLETE_MARKER}") else ()
            ):
                if name not in versions and files.exists(spark, f"{folder}/{name}"):
                    versions[name] = Version(spark, folder)
        return versions

    def signature(self, spark: SparkSession, table: str) -> object:
        return files.signature(spark, self._locate(spark, table))

    def _locate(self, spark: SparkSession, table: str) -> str:
        for folder in self._places(spark):
            for suffix in (".parquet", ".csv", ""):
                if files.exists(spark, path := f"{folder}/{table}{suffix}"):
                    return path
        raise MissingTableError(
            f"table {table} is missing from {', '.join(self.folders)}"
        )

    def _places(self, spark: SparkSession) -> Iterator[str]:
        for folder in self.folders:
            yield folder.rstrip("/")
            yield from (
                version.path for version in islice(Output(spark, folder).history(), 1)
            )


@dataclass(frozen=True)
class DatabaseSource:
    """A SQL database source, with an optional separate database for the vocabulary tables.

    ``stored_names`` maps logical table names to physical ones where they differ. Tables are read in
    ``ranges`` key ranges with similar row counts, so clustered ids don't cause partition skew.
    Tables in ``append_only`` must only change through inserts with monotonically increasing keys.
    """

    database: Database
    ranges: int = DEFAULT_NUM_RANGES
    stored_names: Mapping[str, str] = field(default_factory=dict)
    vocabulary_database: Database | None = None
    append_only: Sequence[str] = ()

    @classmethod
    def from_settings(
        cls, spark: SparkSession, num_ranges: int = DEFAULT_NUM_RANGES
    ) -> DatabaseSource:
        """Build a source from ``spark.carekin.database.*``, ``.vocabularies.*``, ``.table.*``."""
        table_names = {
            table: spark.conf.get(f"spark.carekin.table.{table}", table)
            for table in TABLE_SCHEMAS
        }
        prefix = "spark.carekin.vocabularies."
        vocabulary_url = spark.conf.get(f"{prefix}url", None)
        vocabulary_db = (
            Database.from_settings(spark, prefix) if vocabulary_url else None
        )
        append_only = re.findall(
            r"\w+", spark.conf.get("spark.carekin.database.appendOnly", "")
        )
        return cls(
            Database.from_settings(spark),
            num_ranges,
            table_names,
            vocabulary_db,
            append_only,
        )

    def read(
        self, spark: SparkSession, table: str, vocabularies: Sequence[int] = ()
    ) -> DataFrame:
        database, name = self._locate(table)
        try:
            split_points = database.key_quantiles(
                spark, name, get_key_column(table), self.ranges
            )
        except (Py4JJavaError, PySparkException) as error:
            db_label = "clinical" if database is self.database else "vocabulary"
            raise SourceError(
                f"table {name} can't be read from the {db_label} database"
            ) from error
        dbtable = (
            f"({self._within(table, vocabularies)}) wanted" if vocabularies else name
        )
        return conform_to_schema(
            database.read(spark, dbtable, get_key_column(table), split_points), table
        )

    def stored(self, spark: SparkSession, names: Sequence[str]) -> dict[str, Version]:
        return {}

    def sync(self, table: str, key: str, output: Output) -> tuple[Replica, DataFrame]:
        """Incrementally sync the table's replica in ``output``; return it and the new rows.

        The maximum key is captured before any range is read. Rows inserted during the sync are
        therefore all deferred to the next run, regardless of when each range is read.
        """
        spark, (database, name) = output.spark, self._locate(table)

        def fetch_new_rows(high_water_mark: int | None) -> DataFrame:
            new_keys_query = (
                f"(SELECT {key} FROM {name} WHERE {key} > {high_water_mark}) newer"
            )
            low, high = database.key_bounds(
                spark, name if high_water_mark is None else new_keys_query, key
            )
            predicate = "1 = 0" if low is None else f"{key} BETWEEN {low} AND {high}"
            predicate += f" OR {key} IS NULL" if high_water_mark is None else ""
            split_points = database.key_quantiles(
                spark, name, key, self.ranges, (low, high)
            )
            df = database.read(
                spark,
                f"(SELECT * FROM {name} WHERE {predicate}) fresh",
                key,
                split_points,
            )
            return conform_to_schema(df, table) if table in TABLE_SCHEMAS else df

        replica = Replica(output.child(table))
        return replica, replica.catch_up(key, fetch_new_rows)

    def key_ranges(
        self, spark: SparkSession, table: str, key: str
    ) -> list[tuple[int, int]]:
        """Return equal-width key ranges, which only require looking up the maximum key."""
        database, name = self._locate(table)
        return equal_width_ranges(database.key_bounds(spark, name, key)[1], self.ranges)

    def read_ranges(
        self, spark: SparkSession, table: str, ranges: list[tuple[int, int]], key: str
    ) -> DataFrame:
        """Read a table by key range. Tables without a declared schema keep their database types."""
        database, name = self._locate(table)
        df = database.read(spark, name, key, [low for low, _ in ranges[1:]])
        return conform_to_schema(df, table) if table in TABLE_SCHEMAS else df

    def signature(self, spark: SparkSession, table: str) -> object:
        """Return the key bounds of an append-only table, otherwise a row count and checksum."""
        if table in self.append_only:
            database, name = self._locate(table)
            return database.key_bounds(spark, name, get_key_column(table))
        df = self.read(spark, table)
        return tuple(
            df.selectExpr("count(*)", "sum(cast(xxhash64(*) AS DECIMAL(28)))").first()
        )

    def _within(self, table: str, vocabularies: Sequence[int]) -> str:
        """Build a query for the concepts in ``vocabularies``, or the valid relationships in them."""
        name, concept_table, type_table = (
            self._locate(t)[1] for t in (table, "concept", "relationship_type")
        )
        predicate = f"vocabulary_id IN ({', '.join(f'{vocab_id:d}' for vocab_id in vocabularies)})"
        if table == "concept":
            return f"SELECT * FROM {name} WHERE {predicate}"
        src_col, dst_col, third_col = schema_of(table).names[:3]
        if third_col == "relationship_id":
            predicate += (
                f" AND link.{third_col} IN (SELECT {third_col} FROM {type_table})"
            )
        return f"""
            SELECT link.* FROM {name} link
            JOIN {concept_table} a ON a.concept_id = link.{src_col}
            JOIN {concept_table} b ON b.concept_id = link.{dst_col}
            WHERE link.{src_col} <> link.{dst_col} AND a.vocabulary_id = b.vocabulary_id AND a.{predicate}
        """

    def _locate(self, table: str) -> tuple[Database, str]:
        database = self.vocabulary_database if table in VOCABULARY_TABLES else None
        return database or self.database, self.stored_names.get(table, table)


def as_source(source: Source) -> TableSource:
    if isinstance(source, (str, PathLike)):
        source = [source]
    return (
        FolderSource(tuple(map(str, source)))
        if isinstance(source, Sequence)
        else source
    )


@lru_cache(maxsize=256)
def _read_parquet_schema(
    spark: SparkSession, path: str, modified_at: int
) -> StructType:
    """Read the schema, cached by path and modification time since a footer read runs a Spark job."""
    return spark.read.parquet(path).schema
