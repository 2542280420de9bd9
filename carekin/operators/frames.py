"""Helpers for creating and combining DataFrames and sizing their partitions."""

from __future__ import annotations

from collections.abc import Iterable
from functools import reduce

import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession


def union_all(dfs: Iterable[DataFrame]) -> DataFrame:
    """Union DataFrames by column name, filling missing columns with null."""
    return reduce(lambda acc, df: acc.unionByName(df, allowMissingColumns=True), dfs)


def constant_table(spark: SparkSession, **columns: Iterable) -> DataFrame:
    """Create a small DataFrame of literals, such as rows a report must have even without data."""
    return spark.createDataFrame(
        pa.table({name: list(values) for name, values in columns.items()})
    )


def parallelism(spark: SparkSession) -> int:
    return spark.sparkContext.defaultParallelism


def get_shuffle_partitions(spark: SparkSession) -> int:
    return int(spark.conf.get("spark.sql.shuffle.partitions"))


def repartition_for_fanout(df: DataFrame, *keys: str) -> DataFrame:
    """Repartition before a fan-out, where size-based partitioning would use too few tasks."""
    spark = df.sparkSession
    return df.repartition(max(parallelism(spark), get_shuffle_partitions(spark)), *keys)


def estimate_size_bytes(df: DataFrame) -> int:
    """Return the optimizer's size estimate for a DataFrame, without running a job."""
    return int(str(df._jdf.queryExecution().optimizedPlan().stats().sizeInBytes()))
