"""Exact nearest-neighbour search by set overlap, for one patient or many.

Every search returns ``(metric, person_id, rank, neighbour_id, shared, score)``: up to ``k`` other
candidates with the highest positive score, with ties broken by lowest id.
"""

from __future__ import annotations

import math
from collections.abc import Callable, Iterator, Sequence
from functools import partial
from itertools import accumulate

import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import broadcast, col, expr

from carekin.functions.measures import MINIMUM, score_formula
from carekin.operators.features import SetTable, set_size
from carekin.operators.frames import constant_table, parallelism, union_all
from carekin.operators.joins import deal
from carekin.operators.kernels import containment, overlap, prefixes
from carekin.operators.matches import Ranking
from carekin.operators.ranking import with_running_totals
from carekin.sources.scratch import materialize

NEIGHBOURS = 10
# Maximum set entries per task on either side (queries or candidates): 32 MB of keys.
BLOCK_ENTRIES = 4_000_000
# Maximum query entries that a task holds in memory at once, along with their matches.
QUERY_ENTRIES = 1_000_000
# Queries that fill at most this fraction of a block are broadcast to the candidate partitions.
FEW_QUERIES = 1 / 256
# Id-ordered blocks are probed in rounds, with the end of the range growing by this factor.
WAVE_GROWTH = 8


def find_neighbours_for_query(
    query: DataFrame,
    candidates: DataFrame,
    measures: Sequence[str],
    k: int = NEIGHBOURS,
) -> DataFrame:
    """Find the neighbours of the single set in ``query``, if any, in one scan of ``candidates``."""
    ranking = Ranking(measures, k)
    person_id, query_features = query.select("person_id", "features").first() or (0, [])
    in_query = (
        f"feature IN ({', '.join(f'{key}L' for key in query_features)})"
        if query_features
        else "false"
    )
    overlap_expr = f"size(filter(features, feature -> {in_query}))"
    overlaps = candidates.selectExpr("person_id", overlap_expr, "size(features)")
    return ranking.lists_of_one(person_id, len(query_features), overlaps)


def nearest(
    queries: SetTable,
    candidates: SetTable,
    measures: Sequence[str],
    k: int = NEIGHBOURS,
) -> DataFrame:
    """Find the exact nearest neighbours of every query under each of ``measures``.

    Candidates are partitioned into blocks by set size, and each task searches an inverted index of
    one block. A query first probes the block covering its own size, then only the blocks whose
    sizes and ids could improve its results. The search is uncapped and may probe every block.

    Set sizes don't bound the minimum overlap score. When it is the only measure, short sets are
    probed first because they score highest, followed by the rest in id order. Once all of a query's
    top ``k`` have the maximum score, it needs only a containment join and can skip the blocks
    beyond the id of its last match.

    For small query sets, partitioning costs more than it saves, so a single full scan is used.
    """
    ranking = Ranking(measures, k, queries.weighted)
    ranking_with_self = ranking.with_room_for_self()
    order_by_id = [*measures] == [MINIMUM] and not queries.weighted
    num_blocks = max(math.ceil(candidates.entries / BLOCK_ENTRIES), 1)
    cores = parallelism(queries.frame.sparkSession)
    set_cols = ["person_id", "features", *["weights"] * queries.weighted]

    if num_blocks > 1 and queries.entries <= BLOCK_ENTRIES * FEW_QUERIES:
        query_table = queries.frame.select(set_cols).toArrow()
        scan = partial(
            overlap.scan,
            asked=query_table,
            measures=measures,
            k=k + 1,
            entries=BLOCK_ENTRIES,
        )
        scan_matches = candidates.frame.select(set_cols).mapInArrow(
            scan, overlap.MATCH_SCHEMA
        )
        return ranking.lists(scan_matches)

    def search_initial(query_table: pa.Table, block: pa.Table) -> pa.Table:
        if order_by_id:
            return containment.best_matches(query_table, block, k + 1)
        return overlap.best_matches(query_table, block, measures, k + 1)

    def refine(query_table: pa.Table, block: pa.Table) -> pa.Table:
        if order_by_id:
            return prefixes.best_matches(query_table, block, k + 1)
        return overlap.matches_above_thresholds(query_table, block, measures, k + 1)

    def probe_blocks(
        probes: DataFrame,
        block_sets: DataFrame,
        block_count: int,
        search_fn: Callable,
        *extra_cols: str,
    ) -> DataFrame:
        """Search ``block_count`` adjacent blocks, splitting the queries to use all cores."""
        if block_count == 1 and not extra_cols:
            query_counts = {0: queries.count}
        else:
            query_counts = dict(probes.groupBy("block").count().collect())
        parts = _allocate_tasks(
            query_counts, queries.entries / max(queries.count, 1), cores
        )
        block_sets, probes = (_with_tiles(side, parts) for side in (block_sets, probes))
        hashed_tile = "first_tile + pmod(hash(person_id), parts)"
        all_tiles = "explode(sequence(first_tile, first_tile + parts - 1))"
        sides = [
            block_sets.selectExpr(*set_cols, f"{all_tiles} AS tile", "0 AS asks"),
            probes.selectExpr(
                *set_cols, *extra_cols, f"{hashed_tile} AS tile", "1 AS asks"
            ),
        ]
        rows = deal(union_all(sides), "tile", sum(parts.values()))
        rows = rows.selectExpr("*", "2 * tile + asks AS turn").sortWithinPartitions(
            "turn", *extra_cols
        )
        search_partition = partial(
            overlap.search_tiles, search=search_fn, entries=QUERY_ENTRIES
        )
        return rows.mapInArrow(search_partition, overlap.MATCH_SCHEMA)

    order = col("size") > prefixes.SHORT if order_by_id else col("size")
    block_sets, block_stats = _assign_blocks(candidates, num_blocks, [order])
    query_df = queries.frame.withColumn("size", expr(set_size(queries.frame)))
    initial_block = (
        "0L" if order_by_id else "get(filter(extents, e -> e.largest >= size).block, 0)"
    )
    query_df = query_df.withColumn("extents", block_stats).selectExpr(
        "*", f"nvl({initial_block}, 0) AS block"
    )
    num_initial = 1 if order_by_id else num_blocks
    matches = probe_blocks(
        query_df,
        block_sets.filter(f"block < {num_initial}"),
        num_initial,
        search_initial,
    )
    # Probe ranges of blocks: if the first block doesn't resolve a query, one more rarely does.
    for start, end in _iter_block_ranges(num_blocks, order_by_id):
        matches = materialize(ranking_with_self.best(matches))
        range_stats = F.filter(
            "extents", lambda extent: extent.block.between(start, end - 1)
        )
        probes = _remaining_block_probes(
            query_df.withColumn("extents", range_stats), matches, ranking_with_self
        )
        range_sets = block_sets.filter(col("block").between(start, end - 1))
        block_count = min(end, num_blocks) - start
        matches = union_all(
            [matches, probe_blocks(probes, range_sets, block_count, refine, "bars")]
        )
    return ranking.lists(matches)


def find_all_neighbours(sets: SetTable, measure: str, k: int = NEIGHBOURS) -> DataFrame:
    """Return the exact k-NN self-join of ``sets`` as ``(person_id, rank, neighbour_id, score)``."""
    return nearest(sets, sets, [measure], k).drop("metric", "shared")


def _allocate_tasks(
    query_counts: dict[int, int], mean_size: float, cores: int
) -> dict[int, int]:
    """Return the task count per block, aiming for balanced tasks in a multiple of ``cores``."""
    query_counts = dict(sorted(query_counts.items())) or {0: 0}
    parts = {
        block: max(math.ceil(n * mean_size / BLOCK_ENTRIES), 1)
        for block, n in query_counts.items()
    }
    for _ in range(-sum(parts.values()) % cores):
        busiest = max(parts, key=lambda block: query_counts[block] / parts[block])
        parts[busiest] += parts[busiest] < query_counts[busiest]
    return parts


def _with_tiles(rows: DataFrame, parts: dict[int, int]) -> DataFrame:
    """Filter to the blocks in ``parts`` and add each block's ``parts`` and ``first_tile``."""
    if len(parts) == 1:
        ((block, count),) = parts.items()
        return rows.filter(f"block = {block}").selectExpr(
            "*", f"{count}L parts", "0L first_tile"
        )
    *offsets, _ = accumulate(parts.values(), initial=0)
    tiles = constant_table(
        rows.sparkSession, block=parts, parts=parts.values(), first_tile=offsets
    )
    return rows.join(broadcast(tiles), "block")


def _iter_block_ranges(num_blocks: int, order_by_id: bool) -> Iterator[tuple[int, int]]:
    """Yield the half-open range of blocks to search in each round after the initial probe."""
    start, end = (1, WAVE_GROWTH) if order_by_id else (0, num_blocks)
    while num_blocks > max(start, 1):
        yield start, end
        start, end = end, end * WAVE_GROWTH


def _assign_blocks(
    sets: SetTable, num_blocks: int, order: Sequence[Column]
) -> tuple[DataFrame, Column]:
    """Return the sets with a ``block`` column, and an array of each block's size range and min id."""
    if num_blocks == 1:
        single_block_stats = expr(
            "array(struct(0L AS block, double('inf') AS largest))"
        )
        return sets.frame.selectExpr("*", "0L AS block"), single_block_stats
    sized = sets.frame.withColumn("size", expr(set_size(sets.frame)))
    assigned = with_running_totals(
        sized, [], [*order, "person_id"], {"entries": "size(features)"}
    )
    block_expr = f"(entries - 1) DIV {BLOCK_ENTRIES} AS block"
    assigned = materialize(assigned.selectExpr(*sized.columns, block_expr))
    block_stats = [
        "min(size) AS smallest",
        "max(size) AS largest",
        "min(person_id) AS lowest_id",
    ]
    block_stats = assigned.groupBy("block").agg(*map(expr, block_stats))
    block_stats = materialize(
        block_stats.selectExpr("sort_array(collect_list(struct(*))) AS extents")
    )
    return assigned, block_stats.scalar()


def _remaining_block_probes(
    query_df: DataFrame, matches: DataFrame, ranking: Ranking
) -> DataFrame:
    """Return one row per query and remaining block that could improve its top-k results.

    ``bars`` holds the threshold per measure: the k-th best score, or 0 with fewer than k matches.
    """
    kth_matches = (
        expr(
            f"max(if(measure_no = {n}, struct(score, neighbour_id), NULL)) AS last_{n}"
        )
        for n in range(len(ranking.measures))
    )
    kth_matches = (
        matches.filter(f"rank = {ranking.k}").groupBy("person_id").agg(*kth_matches)
    )
    closest_size = "least(greatest(size, e.smallest), e.largest)"
    conditions = []
    for n, measure in enumerate(ranking.measures):
        upper_bound = score_formula(
            measure, f"least(size, {closest_size})", "size", closest_size
        )
        is_final = f"last_{n}.score >= 1 AND last_{n}.neighbour_id < e.lowest_id"
        conditions.append(
            f"nvl({upper_bound} >= last_{n}.score * (1 - 1e-7) AND NOT ({is_final}), true)"
        )
    remaining_blocks = (
        f"filter(extents, e -> e.block != block AND ({' OR '.join(conditions)})).block"
    )
    joined = query_df.join(kth_matches, "person_id", "left")
    thresholds = ", ".join(
        f"nvl(last_{n}.score, 0D)" for n in range(len(ranking.measures))
    )
    query_cols = query_df.drop("extents", "block").columns
    return joined.selectExpr(
        *query_cols,
        f"array({thresholds}) AS bars",
        f"explode({remaining_blocks}) AS block",
    )
