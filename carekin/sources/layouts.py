"""Bucketed and partitioned Parquet tables whose layout is preserved across Spark sessions.

Spark stores bucketing metadata in a catalog. This module stores it in a sidecar file next to the
data, and registers an external table in the catalog only while writing or opening the table.
"""

from __future__ import annotations

import json
import uuid
from collections.abc import Iterator
from contextlib import contextmanager

from pyspark.sql import DataFrame, SparkSession

from carekin.sources import files

_LAYOUT_FILE = "_layout.json"


def write_bucketed(df: DataFrame, path: str, key: str, num_buckets: int) -> None:
    """Write one sorted file per bucket, so joins and aggregations on ``key`` avoid a shuffle."""
    writer = (
        df.repartition(num_buckets, key).write.bucketBy(num_buckets, key).sortBy(key)
    )
    with _temp_table_name(df.sparkSession) as table_name:
        writer.saveAsTable(
            table_name, format="parquet", path=files.qualify_path(df.sparkSession, path)
        )
    _write_layout_metadata(df, path, key=key, buckets=num_buckets)


def write_partitioned(
    df: DataFrame, path: str, partition_col: str, sort_col: str
) -> None:
    """Write sorted files partitioned by ``partition_col``. Large partitions use multiple tasks."""
    sorted_df = df.hint("rebalance", partition_col).sortWithinPartitions(
        partition_col, sort_col
    )
    sorted_df.write.partitionBy(partition_col).parquet(path)
    _write_layout_metadata(df, path)


def read_parquet(spark: SparkSession, path: str) -> DataFrame:
    """Read a table with its saved layout, or as plain Parquet if this module didn't write it."""
    if not files.exists(spark, f"{path}/{_LAYOUT_FILE}"):
        return spark.read.parquet(path)
    layout = json.loads(files.read_text(spark, f"{path}/{_LAYOUT_FILE}"))
    if "buckets" not in layout:
        return spark.read.schema(layout["schema"]).parquet(path)
    ddl = "({schema}) USING parquet CLUSTERED BY ({key}) SORTED BY ({key}) INTO {buckets} BUCKETS"
    location = files.qualify_path(spark, path)
    with _temp_table_name(spark) as table_name:
        spark.sql(
            f"CREATE TABLE {table_name} {ddl.format(**layout)} LOCATION {location!r}"
        )
        return spark.table(table_name)


def _write_layout_metadata(df: DataFrame, path: str, **layout: object) -> None:
    layout_json = json.dumps({"schema": df.schema.toNullable().toDDL(), **layout})
    files.write_text(df.sparkSession, f"{path}/{_LAYOUT_FILE}", layout_json)


@contextmanager
def _temp_table_name(spark: SparkSession) -> Iterator[str]:
    """Yield a unique table name and drop the table on exit. External tables keep their files."""
    table_name = f"carekin_{uuid.uuid4().hex}"
    try:
        yield table_name
    finally:
        spark.sql(f"DROP TABLE IF EXISTS {table_name}")
