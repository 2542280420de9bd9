"""Episodes and survival curves. Rows are pre-aggregated by day to bound the size of each window."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import count_if, datediff, desc, expr, product


def merge_into_episodes(
    intervals: DataFrame, keys: Sequence[str], gap_days: int
) -> DataFrame:
    """Merge ``start_date`` to ``end_date`` intervals that are at most ``gap_days`` apart.

    Returns each key's episodes with a 1-based ``episode_no``, dates and a count of ``records``.
    """
    daily = intervals.groupBy(*keys, "start_date").agg(
        expr("max(end_date) AS end_date"), expr("count(*) AS records")
    )
    window = Window.partitionBy(*keys).orderBy("start_date")
    prev_max_end = F.max("end_date").over(
        window.rowsBetween(Window.unboundedPreceding, -1)
    )
    daily = daily.withColumn(
        "after_gap", datediff("start_date", prev_max_end) > gap_days
    )
    daily = daily.withColumn(
        "episode_no", (count_if("after_gap").over(window) + 1).cast("int")
    )
    return daily.groupBy(*keys, "episode_no").agg(
        expr("min(start_date) AS start_date"),
        expr("max(end_date) AS end_date"),
        expr("sum(records) AS records"),
    )


def survival_curves(follow_ups: DataFrame, group_keys: Sequence[str]) -> DataFrame:
    """Compute Kaplan-Meier curves from each follow-up's end ``day`` and ``died`` event flag."""
    daily = follow_ups.groupBy(*group_keys, "day").agg(
        expr("count_if(died) AS deaths"), expr("count_if(NOT died) AS censored")
    )
    window = Window.partitionBy(*group_keys)
    at_risk = expr("sum(deaths + censored)").over(window.orderBy(desc("day")))
    survival = product(expr("1 - deaths / at_risk")).over(window.orderBy("day"))
    points = daily.select(
        *group_keys, "day", at_risk.alias("at_risk"), "deaths", "censored"
    )
    return points.withColumn("survival", survival)
