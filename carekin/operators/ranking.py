"""Skew-tolerant ranks and running totals within groups of any size."""

from __future__ import annotations

from collections.abc import Mapping, Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import col, row_number, spark_partition_id

from carekin.operators.joins import lookup_join
from carekin.sources.scratch import materialize


def top_per_group(
    df: DataFrame, group_keys: Sequence[str], order_by: Sequence[Column | str], k: int
) -> DataFrame:
    """Return the first ``k`` rows of each group, with a 1-based ``rank``.

    Spark applies the limit in every input partition before the shuffle, so a skewed group sends
    only ``k`` rows per partition to the task that ranks it.
    """
    rank = row_number().over(Window.partitionBy(*group_keys).orderBy(*order_by))
    return df.withColumn("rank", rank).filter(f"rank <= {k:d}")


def with_row_numbers(
    df: DataFrame,
    group_keys: Sequence[str],
    order_by: Sequence[Column | str],
    output_col: str,
) -> DataFrame:
    """Add 1-based row numbers per group as ``output_col``, for groups of any size."""
    return with_running_totals(df, group_keys, order_by, {output_col: "1"}).drop(
        f"all_{output_col}"
    )


def with_running_totals(
    df: DataFrame,
    group_keys: Sequence[str],
    order_by: Sequence[Column | str],
    totals: Mapping[str, str],
    small_groups: bool = False,
) -> DataFrame:
    """Add a running sum and a group total ``all_<name>`` per ``name: expression`` in ``totals``.

    A plain window would process a whole group in one task. Instead, rows are range-partitioned and
    summed within each partition, then offset by the totals of the group's preceding partitions.
    ``order_by`` must be unique within a group. ``small_groups`` skips the range partitioning, for
    callers that know the group size is bounded.
    """
    if small_groups:
        return df.withColumns(_window_totals(group_keys, order_by, totals))

    # Range bounds are sampled, so materialize the partitions to keep them stable across retries.
    partitioned = df.repartitionByRange(*group_keys, *order_by).withColumn(
        "slice", spark_partition_id()
    )
    partitioned = materialize(partitioned)
    keys = [*group_keys, "slice"]

    subtotals = partitioned.groupBy(*keys).agg(
        *(F.expr(f"sum({v}) AS in_{n}") for n, v in totals.items())
    )
    offsets = subtotals.withColumns(
        _window_totals(group_keys, ["slice"], {n: f"in_{n}" for n in totals})
    )
    offsets = offsets.selectExpr(
        *keys,
        *(f"{n} - in_{n} AS before_{n}" for n in totals),
        *(f"all_{n}" for n in totals),
    )

    local_totals = _window_totals(keys, order_by, totals)
    return (
        lookup_join(partitioned, offsets, keys)
        .withColumns(
            {name: col(f"before_{name}") + local_totals[name] for name in totals}
        )
        .drop("slice", *(f"before_{name}" for name in totals))
    )


def _window_totals(
    group_keys: Sequence[str],
    order_by: Sequence[Column | str],
    totals: Mapping[str, str],
) -> dict[str, Column]:
    window = Window.partitionBy(*group_keys).orderBy(*order_by)
    running_window = window.rowsBetween(Window.unboundedPreceding, Window.currentRow)
    full_window = window.rowsBetween(
        Window.unboundedPreceding, Window.unboundedFollowing
    )
    columns = {}
    for name, expr in totals.items():
        columns[name] = F.expr(f"sum({expr})").over(running_window)
        columns[f"all_{name}"] = F.expr(f"sum({expr})").over(full_window)
    return columns
