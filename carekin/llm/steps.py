"""Spark helpers shared by several operators."""

from __future__ import annotations

from collections.abc import Callable, Iterable, Iterator
from contextlib import ExitStack, contextmanager
from functools import wraps

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import arrow_udf, broadcast, col, count, desc, expr, lit

from carekin.llm.kernels.hashing import BloomFilter
from carekin.llm.kernels.words import iter_slices
from carekin.sources.scratch import new_scratch_path, scratch_scope

SHUFFLE_CLEANUP_CONF = "spark.sql.classic.shuffleDependency.fileCleanup.enabled"
BLOOM_FILTER_CELLS = 1 << 20
NUM_STRIPES = 256


@contextmanager
def workspace(spark: SparkSession) -> Iterator[None]:
    """Clean up the scratch tables and shuffle files created inside the ``with`` block.

    Every step materializes a table, so its shuffle files can be deleted as soon as it finishes.
    This needs the session-wide ``SHUFFLE_CLEANUP_CONF``, which is left unchanged if already set.
    """
    with scratch_scope(spark), ExitStack() as stack:
        if spark.conf.get(SHUFFLE_CLEANUP_CONF, None) is None:
            spark.conf.set(SHUFFLE_CLEANUP_CONF, "true")
            stack.callback(spark.conf.unset, SHUFFLE_CLEANUP_CONF)
        yield


def self_contained(operator: Callable[..., DataFrame]) -> Callable[..., DataFrame]:
    """Decorate an operator to run eagerly in a ``workspace`` and write its result to a scratch table."""

    @wraps(operator)
    def wrapper(df: DataFrame, *args, **kwargs) -> DataFrame:
        spark = df.sparkSession
        path = new_scratch_path(spark)
        with workspace(spark):
            result = operator(df, *args, **kwargs)
            result.write.parquet(path)
        return spark.read.schema(result.schema).parquet(path)

    return wrapper


def per_text(
    kernel: Callable[[pa.Array], pa.Array], kind: str, text_col: Column | str = "text"
) -> Column:
    """Apply ``kernel`` to slices of ``text_col`` as an Arrow UDF with return type ``kind``."""

    def apply_kernel(batches: Iterator[pa.Array]) -> Iterator[pa.Array]:
        for texts in batches:
            for row_slice in iter_slices(texts):
                yield kernel(texts[row_slice])

    return arrow_udf(apply_kernel, kind)(text_col)


def sum_over_partitions(
    df: DataFrame,
    partition_fn: Callable[[Iterable[pa.RecordBatch]], np.ndarray],
    length: int,
    dtype: type = np.float32,
) -> np.ndarray:
    """Sum the vectors that ``partition_fn`` returns for each partition.

    The vectors are split into stripes and reduced on the executors, so the driver collects only
    the total. They are serialized as ``dtype``; with an integer type the sum is exact.
    """
    schema = "start BIGINT, stripe BINARY"
    stripe_width = -(-length // NUM_STRIPES)

    def sum_stripes(batches):
        vector = np.zeros(length, np.result_type(dtype, np.int64))
        for batch in batches:
            for start, stripe in zip(*batch.to_pydict().values()):
                vector[start : start + stripe_width] += np.frombuffer(stripe, dtype)
        return vector

    def with_striped_output(vector_fn):
        def emit_stripes(batches):
            vector = vector_fn(batches).astype(dtype)
            if starts := [
                i
                for i in range(0, length, stripe_width)
                if vector[i : i + stripe_width].any()
            ]:
                stripes = [vector[i : i + stripe_width].tobytes() for i in starts]
                yield pa.record_batch({"start": starts, "stripe": stripes})

        return emit_stripes

    partial_sums = df.mapInArrow(with_striped_output(partition_fn), schema)
    totals = partial_sums.repartition("start").mapInArrow(
        with_striped_output(sum_stripes), schema
    )
    return sum_stripes(totals.toArrow().to_batches())


def select_most_frequent(df: DataFrame, count_col: str, limit: int) -> DataFrame:
    """Return up to ``limit`` rows with the highest ``count_col``, keeping or dropping ties together.

    The cutoff comes from a histogram because a sort with a large limit would end in a single task.
    """
    running_total = F.sum("rows").over(
        Window.partitionBy(lit(0)).orderBy(desc(count_col))
    )
    histogram = df.groupBy(count_col).agg(count("*").alias("rows"))
    over_limit = histogram.withColumn("so_far", running_total).filter(
        f"so_far > {limit:d}"
    )
    return df.filter(
        col(count_col) > (over_limit.agg(F.max(count_col)).first()[0] or 0)
    )


def build_bloom_filter(hashes: DataFrame) -> BloomFilter:
    """Build a Bloom filter of ``BLOOM_FILTER_CELLS`` cells (8 MB) from a single column of hashes.

    The input can be any size. More hashes raise the false positive rate, but there are no false
    negatives.
    """
    nonempty_cells = _build_bloom_cells(hashes).toArrow()
    cells = np.zeros(BLOOM_FILTER_CELLS, np.int64)
    cells[nonempty_cells["cell"].to_numpy()] = nonempty_cells["bits"].to_numpy()
    return BloomFilter(cells.view(np.uint64))


def split_by_bloom_filter(
    df: DataFrame, other_df: DataFrame, hash_col: str
) -> tuple[DataFrame, DataFrame]:
    """Split ``df`` into rows that may match ``other_df`` on ``hash_col`` and rows that cannot.

    Only the possible matches need to be shuffled for a join. The filter is broadcast as a table of
    at most ``BLOOM_FILTER_CELLS`` rows, regardless of the size of ``other_df``.
    """
    cell_expr, bits_expr = _bloom_position_exprs(hash_col)
    cells_df = broadcast(_build_bloom_cells(other_df.selectExpr(hash_col)))
    probed_df = df.selectExpr("*", f"{cell_expr} AS cell", f"{bits_expr} AS own").join(
        cells_df, "cell", "left"
    )
    might_match = expr("bits & own <=> own")
    return probed_df.filter(might_match).select(*df.columns), probed_df.filter(
        ~might_match
    ).select(*df.columns)


def _build_bloom_cells(hashes: DataFrame) -> DataFrame:
    """Return the non-empty cells of the Bloom filter as a ``(cell, bits)`` table."""
    cell_expr, bits_expr = _bloom_position_exprs("hash")
    by_cell = hashes.toDF("hash").groupBy(expr(f"{cell_expr} AS cell"))
    return by_cell.agg(expr(f"bit_or({bits_expr}) AS bits"))


def _bloom_position_exprs(hash_col: str) -> tuple[str, str]:
    """Return SQL expressions for a hash's Bloom filter cell index and bit mask."""
    bit_exprs = (
        f"shiftleft(1L, int(({hash_col} >> {shift}) & 63))"
        for shift in BloomFilter.SHIFTS
    )
    return f"int({hash_col} & {BLOOM_FILTER_CELLS - 1})", " | ".join(bit_exprs)
