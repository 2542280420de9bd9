"""Skew-tolerant joins, for data where one key can account for a large share of the rows."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, GroupedData, SparkSession
from pyspark.sql.functions import (
    broadcast,
    col,
    desc,
    expr,
    monotonically_increasing_id,
    when,
)

from carekin.operators.frames import (
    estimate_size_bytes,
    get_shuffle_partitions,
    repartition_for_fanout,
    union_all,
)
from carekin.sources.scratch import materialize

ROWS_PER_SALT = 100_000
MAX_HOT_KEYS = 20_000
STREAM_SALTS = 32
TILE_ROWS = 10_000
MAX_TILE_TASKS = 100_000


def get_broadcast_threshold(spark: SparkSession) -> int:
    """Return ``spark.sql.autoBroadcastJoinThreshold`` in bytes; negative if disabled."""
    return spark._jsparkSession.sessionState().conf().autoBroadcastJoinThreshold()


def fits_broadcast(df: DataFrame) -> bool:
    """Return whether ``df`` is within the session's broadcast threshold.

    The optimizer overestimates the output of filters and joins, so an estimate above the threshold
    falls back to a bounded row count. The fallback is skipped for array and binary columns, whose
    size can't be inferred from a row count.
    """
    threshold = get_broadcast_threshold(df.sparkSession)
    if threshold < 0:
        return False
    if estimate_size_bytes(df) <= threshold:
        return True
    dtypes = [dtype for _, dtype in df.dtypes]
    if any("array<" in dtype or "binary" in dtype for dtype in dtypes):
        return False
    row_bytes = 16 + sum(128 if dtype == "string" else 8 for dtype in dtypes)
    max_rows = threshold // row_bytes
    return df.limit(max_rows + 1).count() <= max_rows


def lookup_join(
    facts: DataFrame,
    lookup: DataFrame,
    keys: str | Sequence[str],
    how: str = "inner",
    costly: bool = False,
) -> DataFrame:
    """Join a possibly skewed fact table to a lookup table with few rows per key.

    ``lookup`` is broadcast if it is small enough. Otherwise the hot keys are detected and salted,
    which reads ``facts`` twice; set ``costly`` to materialize ``facts`` first. ``how`` may be
    inner, left, left_semi or left_anti.
    """
    keys = [keys] if isinstance(keys, str) else list(keys)
    if fits_broadcast(lookup):
        return facts.join(broadcast(lookup), keys, how)
    if facts.isStreaming:
        return _join_with_all_keys_salted(facts, lookup, keys, how)
    if costly:
        facts = materialize(facts)
    return salted_join(facts, lookup, find_hot_keys(facts, keys), how)


def find_hot_keys(facts: DataFrame, keys: Sequence[str]) -> DataFrame:
    """Return the hot keys and the number of ``salts`` to distribute each one across."""
    return materialize(hot_keys_from_counts(facts.groupBy(*keys).count(), keys))


def hot_keys_from_counts(counts: DataFrame, keys: Sequence[str]) -> DataFrame:
    """Like ``find_hot_keys``, but from a table with a precomputed row ``count`` per key.

    The result is capped at ``MAX_HOT_KEYS`` to bound its broadcast size. A key dropped by the cap
    is joined unsalted, and accounts for less than ``1 / MAX_HOT_KEYS`` of the rows.
    """
    hot_keys = counts.filter(f"count > {ROWS_PER_SALT}").orderBy(desc("count"), *keys)
    salts_expr = f"least(ceil(count / {ROWS_PER_SALT}), {get_shuffle_partitions(counts.sparkSession)})"
    return hot_keys.limit(MAX_HOT_KEYS).selectExpr(*keys, f"int({salts_expr}) AS salts")


def salted_summary_join(
    facts: DataFrame, summary: DataFrame, key: str, how: str = "inner"
) -> DataFrame:
    """Join ``facts`` to their materialized aggregate, using its ``count`` to find keys to salt."""
    if estimate_size_bytes(summary) <= get_broadcast_threshold(facts.sparkSession):
        return facts.join(broadcast(summary), key, how)
    return salted_join(facts, summary, hot_keys_from_counts(summary, [key]), how)


def salted_join(
    facts: DataFrame, lookup: DataFrame, hot_keys: DataFrame, how: str
) -> DataFrame:
    """Join after salting each hot key's fact rows and replicating its lookup rows per salt."""
    keys = hot_keys.drop("salts").columns

    def add_salt(df: DataFrame, salt_expr: str) -> DataFrame:
        with_salt_counts = df.join(broadcast(hot_keys), keys, "left")
        return with_salt_counts.withColumn("salt", expr(salt_expr)).drop("salts")

    # Derive the salt from the input partition id so that task retries route rows deterministically.
    salted_facts = add_salt(facts, "spark_partition_id() % coalesce(salts, 1)")
    replicated_lookup = add_salt(lookup, "explode(sequence(0, coalesce(salts, 1) - 1))")
    return salted_facts.join(replicated_lookup, [*keys, "salt"], how).drop("salt")


def _join_with_all_keys_salted(
    facts: DataFrame, lookup: DataFrame, keys: Sequence[str], how: str
) -> DataFrame:
    """Join with every key salted, since a stream's hot keys can't be detected in advance."""
    salted_facts = facts.withColumn("salt", expr(f"pmod(hash(*), {STREAM_SALTS})"))
    replicated_lookup = lookup.withColumn(
        "salt", expr(f"explode(sequence(0, {STREAM_SALTS - 1}))")
    )
    return salted_facts.join(replicated_lookup, [*keys, "salt"], how).drop("salt")


def tiled_join(
    left: DataFrame, right: DataFrame, keys: Sequence[str], condition: Column
) -> DataFrame:
    """Inner join on ``keys`` and ``condition``, tolerating skew on both sides.

    A hot key is split into tiles of about ``TILE_ROWS`` rows per side, joined by separate tasks.
    The condition is evaluated inside the join, so non-matching pairs are never emitted. Both inputs
    are read twice and must share no column names other than the keys.
    """
    tagged_keys = [
        left.selectExpr(*keys, "1 AS on_left"),
        right.selectExpr(*keys, "1 AS on_right"),
    ]
    part_counts = (
        union_all(tagged_keys)
        .groupBy(*keys)
        .agg(
            expr(f"int(ceil(count(on_left) / {TILE_ROWS})) AS left_parts"),
            expr(f"int(ceil(count(on_right) / {TILE_ROWS})) AS right_parts"),
        )
    )
    hot_keys = materialize(part_counts.filter("left_parts > 1 OR right_parts > 1"))

    def assign_tiles(df: DataFrame, side: str, other_side: str) -> DataFrame:
        return lookup_join(df, hot_keys, keys, "left").selectExpr(
            *df.columns,
            f"pmod(hash({', '.join(df.columns)}), coalesce({side}_parts, 1)) AS {side}_part",
            f"explode(sequence(0, greatest({other_side}_parts, 1) - 1)) AS {other_side}_part",
        )

    tile_cols = ["left_part", "right_part"]
    left_tiles = assign_tiles(left, "left", "right")
    right_tiles = assign_tiles(right, "right", "left").hint("merge")
    return (
        left_tiles.join(right_tiles, [*keys, *tile_cols])
        .filter(condition)
        .drop(*tile_cols)
    )


def group_by_pair_tile(rows: DataFrame, key: str, id_col: str) -> GroupedData:
    """Group rows into bounded tiles so that any two rows with the same ``key`` share a group.

    Each row is hashed on ``id_col`` into a ``part`` of about ``TILE_ROWS`` rows, and each group
    contains the parts ``low`` and ``high``. Pairs within one part belong to the group where the
    two are equal. Reads ``rows`` twice.
    """
    part_counts = rows.groupBy(key).agg(
        expr(f"int(ceil(count(*) / {TILE_ROWS})) AS parts")
    )
    replicated = lookup_join(
        rows, materialize(part_counts.filter("parts > 1")), key, "left"
    ).selectExpr(
        *rows.columns,
        f"pmod(hash({id_col}), nvl(parts, 1)) AS part",
        "explode(sequence(0, nvl(parts, 1) - 1)) AS other_part",
    )
    pair_exprs = "least(part, other_part) AS low", "greatest(part, other_part) AS high"
    tile_cols = key, "low", "high"
    return repartition_for_fanout(
        replicated.selectExpr(*rows.columns, "part", *pair_exprs), *tile_cols
    ).groupBy(*tile_cols)


def group_by_tile(rows: DataFrame, tile: str, num_tiles: int) -> GroupedData:
    """Group rows by the expression ``tile``, in ``[0, num_tiles)``, with one task per tile.

    Tiles are expensive and evenly sized, so they are assigned round-robin rather than by hash.
    """
    with_tile = rows.withColumn("tile", expr(tile)).withColumn(
        "tile", col("tile").cast("bigint")
    )
    return deal(with_tile, "tile", num_tiles).groupBy("task", "tile")


def block_cross_join(
    streamed: DataFrame, buffered: DataFrame, *large_cols: str
) -> DataFrame:
    """Cross join ``streamed`` and ``buffered`` without replicating either through a shuffle.

    Each task keeps one partition of ``buffered`` in memory while scanning one of ``streamed``. The
    ``large_cols`` of ``buffered`` are populated for the first streamed row only, then set to null.
    """
    flagged = streamed.withColumn(
        "is_first", monotonically_increasing_id() % (1 << 33) == 0
    )
    pairs = flagged.crossJoin(buffered.hint("shuffle_replicate_nl"))
    masked_cols = {name: when(col("is_first"), col(name)) for name in large_cols}
    return pairs.withColumns(masked_cols).drop("is_first")


def deal(rows: DataFrame, number: str, count: int) -> DataFrame:
    """Repartition so that each value of ``number``, in ``[0, count)``, gets its own ``task``.

    Values wrap around beyond ``MAX_TILE_TASKS``.
    """
    num_tasks = min(count, MAX_TILE_TASKS)
    return rows.selectExpr("*", f"int({number} % {num_tasks}) AS task").repartitionById(
        num_tasks, "task"
    )
