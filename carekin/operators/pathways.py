"""Treatment pathway mining: a prefix tree of the order in which patients start medications."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import col, expr, lag, lead

from carekin.operators.joins import lookup_join

_BRANCH_KEYS = ["concept_id", "first_step"]


def build_histories(records: DataFrame) -> DataFrame:
    """Return each person's sorted concept ``onsets`` and the matching ``steps``.

    A step lists the concepts first recorded on one day, e.g. '70+512'. With at most one step per
    day, the length of a history is bounded by its date range.
    """
    onsets = records.groupBy("person_id", "concept_id").agg(
        F.min("start_date").alias("onset")
    )
    step = expr("array_join(sort_array(collect_list(concept_id)), '+') AS step")
    steps = onsets.repartition("person_id").groupBy("person_id", "onset").agg(step)
    histories = steps.groupBy("person_id").agg(
        expr("sort_array(collect_list((onset, step))) AS days")
    )
    return histories.selectExpr(
        "person_id", "days.onset AS onsets", "days.step AS steps"
    )


def mine_pathways(
    entries: DataFrame, histories: DataFrame, min_support: int
) -> DataFrame:
    """Return the pathways per ``concept_id`` followed by at least ``min_support`` cohort entries.

    An entry is a ``person_id`` with an ``index_date`` and a ``dead`` flag. Its course is the stored
    history from that date on, and it counts towards every prefix of that course. Courses are
    shuffled once, by first step. Once sorted, a course shares its longest prefix with an adjacent
    row, so only shared prefixes are expanded, unless the course meets ``min_support`` by itself.
    """
    num_prior_steps = "size(filter(onsets, onset -> onset < index_date))"
    entries = lookup_join(entries, histories, "person_id", costly=True)
    treated = entries.filter(
        "element_at(onsets, -1) >= index_date OR index_date IS NULL"
    )
    courses = treated.selectExpr(
        "concept_id",
        "dead",
        f"slice(steps, {num_prior_steps} + 1, size(steps)) AS course",
    )
    courses = courses.withColumn("first_step", expr("hash(course[0])")).repartition(
        *_BRANCH_KEYS
    )
    courses = courses.groupBy(*_BRANCH_KEYS, "course").agg(
        expr("count(*) AS patients"), expr("count_if(dead = 1) AS dead_patients")
    )
    window = Window.partitionBy(*_BRANCH_KEYS).orderBy("course")
    courses = courses.withColumns(
        {"before": lag("course").over(window), "after": lead("course").over(window)}
    )
    shared_length = f"greatest({_common_prefix_length('before')}, {_common_prefix_length('after')}, 0)"
    max_depth = f"if(patients >= {min_support}, size(course), {shared_length})"
    prefixes = courses.selectExpr(
        "*", f"posexplode(slice(course, 1, {max_depth})) AS (place, step)"
    )
    pathway_counts = prefixes.groupBy(
        *_BRANCH_KEYS,
        expr("array_join(slice(course, 1, place + 1), '>') AS pathway"),
        expr("place + 1 AS depth"),
    ).agg(
        expr("sum(patients) AS patients"),
        expr("sum(if(place + 1 = size(course), patients, 0)) AS ended"),
        expr("sum(dead_patients) AS dead_patients"),
    )
    return pathway_counts.filter(col("patients") >= min_support).drop("first_step")


def _common_prefix_length(other_col: str) -> str:
    """Return SQL for the common prefix length of ``course`` and ``other_col`` (null if missing)."""
    step_matches = (
        f"array_append(zip_with(course, {other_col}, (one, two) -> one <=> two), false)"
    )
    return f"int(array_position({step_matches}, false) - 1)"
