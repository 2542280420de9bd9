"""Exact, independent random walks from many patients, over the graph projected onto its features.

Patients link only to features, so score that flows from a feature to a patient is back at the
features after two steps. Summed over all patients, this gives one sparse feature-to-feature
transition matrix, whose size is bounded by the vocabulary regardless of the population. This
projection (the **fold**) is computed once and can be persisted with the graph. Patient links are
then only needed for the first and last steps of a walk.

A record with n features adds n * n terms to the matrix. The longest records are therefore not
projected, but kept as separate vertices (**relays**), at 2 * n entries each.

For a few walks over a large vocabulary, building the matrix is not worth the cost. These run
stepwise instead: every task holds the scores and propagates them through its share of the records.
"""

from __future__ import annotations

import math
from collections.abc import Callable
from contextlib import ExitStack
from dataclasses import dataclass, replace
from functools import cached_property, partial

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import broadcast, col, desc, expr, lit

from carekin.operators.frames import parallelism, repartition_for_fanout, union_all
from carekin.operators.joins import lookup_join, block_cross_join
from carekin.operators.kernels import slabs, walk_blocks
from carekin.operators.ranking import with_row_numbers
from carekin.operators.walks import (
    DEFAULT_RESTART,
    DEFAULT_STEPS,
    WalkGraph,
    validate_walk_params,
)
from carekin.sources.outputs import Version
from carekin.sources.scratch import materialize, new_scratch_path

# The longest records with more features than this become relays. All others are projected.
LONG_RECORD = 32
MAX_RELAYS = 2_048
# Per-task memory budget: this many scores (128 MB), plus as many matrix weights or a few shards.
BLOCK_CELLS = 16_000_000
LINKS_PER_SHARD = 2_000_000
SHARDS_PER_TASK = 4
MIN_BLOCK_WALKS = 16
# Skip the matrix for up to FEW_WALKS walks, unless it is small anyway (at most FEW_FEATURES wide).
FEW_WALKS = 128
FEW_FEATURES = 2_048
# Combining per-feature walks stores a score per feature pair, which pays off above this ratio
# of starts to features.
BLEND_RATIO = 2
# Pairs of the top BUSY_FEATURES features by degree are summed in memory, SHARDS_PER_SUM shards
# per task.
BUSY_FEATURES = 16_384
SHARDS_PER_SUM = 32
# Limit rows per file: Spark reads thousands of rows per batch, and a bundle is about 0.7 MB.
_BUNDLES_PER_FILE = 32
_BATCH_BYTES = "spark.sql.execution.arrow.maxBytesPerBatch"
_SLOTS = "feature BIGINT, slot INT, leaving DOUBLE"


@dataclass(frozen=True)
class CompactGraph:
    """The feature projection of a ``WalkGraph``, valid only as long as that graph is.

    ``records`` is a materialized table of each person's ``links``, in the arrays ``slots``,
    ``edges``, ``shares`` and ``inflows``. ``matrix`` holds the persisted matrix blocks, with
    ``cells`` weights in total. If ``fold`` doesn't contain the matrix yet, it is written there on
    first use. The records, or only their bundles (packed batches) when there are few walks, are
    likewise written lazily to ``scratch``.
    """

    graph: WalkGraph
    slots: DataFrame
    fold: Version
    scratch: Version
    reused: bool = False

    @classmethod
    def of(cls, graph: WalkGraph, reused: bool = False) -> CompactGraph:
        """Create a compact graph, using the graph's persisted projection if it has one.

        If it is ``reused`` across searches, even a few walks start from the materialized records.
        """
        spark = graph.links.sparkSession
        if fold := graph.fold:
            slots = spark.read.schema(_SLOTS).parquet(fold.path_of("fold_slots"))
        else:
            fold = Version(spark, new_scratch_path(spark))
            slots = fold.write("fold_slots", _assign_feature_slots(graph))
        return cls(graph, slots, fold, Version(spark, new_scratch_path(spark)), reused)

    @cached_property
    def records(self) -> DataFrame:
        return self.scratch.write("records", _records(self.graph, self.slots))

    @cached_property
    def _person_bundles(self) -> DataFrame:
        """Bundles packed directly from the links, which are already ordered by person."""
        links = (
            _join_slots(self.graph, self.slots)
            .drop("edges")
            .sortWithinPartitions("person_id")
        )
        bundles = links.mapInArrow(
            walk_blocks.bundle_links, walk_blocks.PERSON_BUNDLE_SCHEMA
        )
        return _store_bundles(bundles, self.scratch.path_of("bundles"))

    @cached_property
    def _stored(self) -> tuple[DataFrame, dict]:
        if not self.graph.fold:
            write_fold(self.graph, self.fold, self)
        reader = self.slots.sparkSession.read.schema(slabs.MATRIX_BLOCK_SCHEMA)
        return reader.parquet(self.fold.path_of("fold_matrix")), self.fold.read_facts(
            "fold"
        )

    @property
    def features(self) -> int:
        return self.graph.feature_count

    @property
    def relays(self) -> int:
        return self._stored[1]["relays"]

    @property
    def cells(self) -> int:
        return self._stored[1]["cells"]

    @property
    def matrix(self) -> DataFrame:
        return self._stored[0]

    @property
    def links(self) -> DataFrame:
        """The patient-to-feature links, as ``(person_id, slot, edges, share, inflow)``.

        ``slot`` is the feature's index, by descending degree. ``inflow`` is the link's fraction
        of that feature's edges.
        """
        return _explode_links(self.records)

    def walk(
        self,
        starts: DataFrame,
        steps: int = DEFAULT_STEPS,
        restart: float = DEFAULT_RESTART,
    ) -> DataFrame:
        """Run one walk per start and return score matrices (**sheets**) for ``best`` or ``scores``.

        A walk is linear in its first step. So when starts far outnumber features, only one basis
        walk per feature is run, and each start's scores are a linear combination computed on read.
        """
        validate_walk_params(steps, restart)
        few_walks = self._are_few(num_walks := starts.count())
        start_records = self._first_steps(starts, steps, few_walks)
        if few_walks:
            return self._stepwise(start_records, steps, restart)
        if self._walks_in_blocks(num_walks):
            return self._walked(start_records, num_walks, steps, restart)
        unit_vectors = self.matrix.sparkSession.range(self.features).selectExpr(
            "id AS person_id", "array(int(id)) AS slots", "array(1D) AS shares"
        )
        basis = self._walked(unit_vectors, self.features, steps, restart).coalesce(1)
        rows = block_cross_join(
            basis,
            _build_walk_blocks(start_records, num_walks, self.features),
            "records",
        )
        combine_fn = partial(walk_blocks.blend_block, features=self.features)
        return rows.mapInArrow(combine_fn, walk_blocks.SHEET_SCHEMA)

    def reach(
        self,
        starts: DataFrame,
        candidates: DataFrame,
        k: int,
        steps: int = DEFAULT_STEPS,
        restart: float = DEFAULT_RESTART,
    ) -> DataFrame:
        """Run ``walk`` followed by ``best``, without materializing the sheets of blockwise walks.

        They stay in the task that computed them, and the candidates are streamed after the matrix.
        """
        validate_walk_params(steps, restart)
        if not self._walks_in_blocks(num_walks := starts.count()):
            find_top_k = (
                self._best_in_bundles
                if self._are_few(num_walks)
                else self._best_in_shards
            )
            return find_top_k(self.walk(starts, steps, restart), candidates, k)
        shards = materialize(
            self._shards(candidates).selectExpr("records AS candidates")
        )
        start_records = self._first_steps(starts, steps)
        rows, walk_fn = self._blockwise(
            start_records, num_walks, steps, restart, shards
        )
        top_k_fn = partial(walk_blocks.best_after_walk, walk=walk_fn, k=k)
        return _materialize_in_small_batches(
            rows.mapInArrow(top_k_fn, walk_blocks.SCORE_SCHEMA)
        )

    def best(self, sheets: DataFrame, candidates: DataFrame, k: int) -> DataFrame:
        """Return each walk's top ``k`` per partition of the candidates, from materialized sheets.

        Rows are ``(person_id, neighbour_id, score)``.
        """
        find_top_k = (
            self._best_in_bundles if self._hold_few(sheets) else self._best_in_shards
        )
        return find_top_k(sheets, candidates, k)

    def scores(self, sheets: DataFrame, pairs: DataFrame) -> DataFrame:
        """Score ``(person_id, neighbour_id)`` pairs of distinct ids from materialized sheets."""
        neighbour_ids = pairs.selectExpr("neighbour_id AS person_id")
        links = _explode_links(self._records_of(neighbour_ids, self._hold_few(sheets)))
        links = links.selectExpr(
            "person_id AS neighbour_id", "slot", "inflow AS weight"
        )
        sheet_pairs = pairs.join(
            sheets.selectExpr("sheet", "explode(starts) AS person_id"), "person_id"
        )
        pair_links = materialize(
            lookup_join(sheet_pairs, materialize(links), "neighbour_id")
        )
        link_scores = sheets.groupBy("sheet").cogroup(pair_links.groupBy("sheet"))
        link_scores = link_scores.applyInArrow(
            walk_blocks.link_scores, walk_blocks.SCORE_SCHEMA
        )
        return link_scores.groupBy("person_id", "neighbour_id").agg(
            F.sum("score").alias("score")
        )

    def _best_in_shards(
        self, sheets: DataFrame, candidates: DataFrame, k: int
    ) -> DataFrame:
        """Stream the sheets past a few candidate shards per task, to avoid shuffling the sheets."""
        rows = block_cross_join(sheets, self._shards(candidates), "records")
        top_k_fn = partial(walk_blocks.best_candidates, k=k)
        return _materialize_in_small_batches(
            rows.mapInArrow(top_k_fn, walk_blocks.SCORE_SCHEMA)
        )

    def _best_in_bundles(
        self, sheet: DataFrame, candidates: DataFrame, k: int
    ) -> DataFrame:
        """Stream the bundles past a single sheet, each with the non-candidate ids to exclude."""
        bundles = self._person_bundles.selectExpr("*", "ids[0] AS bundle")
        persons = bundles.selectExpr("bundle", "explode(ids) AS person_id")
        excluded = persons.join(
            candidates.select("person_id"), "person_id", "left_anti"
        )
        excluded = materialize(
            excluded.groupBy("bundle").agg(expr("collect_list(person_id) barred"))
        )
        rows = block_cross_join(
            bundles.join(excluded, "bundle", "left"), sheet, "scores"
        )
        top_k_fn = partial(walk_blocks.best_in_bundles, k=k)
        return _materialize_in_small_batches(
            rows.mapInArrow(top_k_fn, walk_blocks.SCORE_SCHEMA)
        )

    def _hold_few(self, sheets: DataFrame) -> bool:
        num_sheets, num_walks = sheets.selectExpr(
            "count(*)", "nvl(sum(size(starts)), 0)"
        ).first()
        return num_sheets <= 1 and self._are_few(num_walks)

    def _are_few(self, num_walks: int) -> bool:
        fits_in_task = 3 * num_walks * self.features <= BLOCK_CELLS
        return num_walks <= FEW_WALKS and self.features > FEW_FEATURES and fits_in_task

    def _walks_in_blocks(self, num_walks: int) -> bool:
        return not self._are_few(num_walks) and num_walks <= BLEND_RATIO * self.features

    def _first_steps(
        self, starts: DataFrame, steps: int, few_walks: bool = False
    ) -> DataFrame:
        """Return the start records, or no rows for a one-step walk, which can't reach a patient."""
        return self._records_of(starts, few_walks).filter(lit(steps > 1))

    def _stepwise(
        self, start_records: DataFrame, steps: int, restart: float
    ) -> DataFrame:
        """Run the walks one step at a time and return a single materialized sheet.

        Each step scans the records once and shuffles one partial sum per task.
        """
        damping = 1 - restart
        schema = walk_blocks.SHEET_SCHEMA
        init_fn = partial(
            walk_blocks.first_sheet, features=self.features, factor=damping**2
        )
        sheets = [
            materialize(
                _group_records(start_records, "shares", 1, 1).mapInArrow(
                    init_fn, schema
                )
            )
        ]
        if steps <= 2 or sheets[0].isEmpty():
            return sheets[0]
        # Model each concept link as a record that moves score from its source slot to its target.
        record_exprs = (
            "array(source, target) slots",
            "array(0D, 1) shares",
            "array(weight, 0) inflows",
        )
        concept_records = _concept_transitions(
            self.graph.concept_links, self.slots
        ).selectExpr(*record_exprs)
        bundles_by_hop = [
            _pack_bundles(concept_records),
            self._person_bundles.drop("ids"),
        ]
        for _ in range(2, steps):
            terms = [sheets[0].withColumn("factor", lit(float(restart)))]
            # Score propagates in one hop over a concept link, and in two hops through a patient.
            for hops, (bundles, sheet) in enumerate(
                zip(bundles_by_hop, reversed(sheets)), 1
            ):
                sums = block_cross_join(bundles, sheet, "scores").mapInArrow(
                    walk_blocks.carry, schema
                )
                terms.append(sums.withColumn("factor", lit(float(damping**hops))))
            total = (
                union_all(terms)
                .repartition(1)
                .mapInArrow(walk_blocks.add_sheets, schema)
            )
            sheets.append(_materialize_in_small_batches(total))
        return sheets[-1]

    def _walked(
        self, start_records: DataFrame, num_walks: int, steps: int, restart: float
    ) -> DataFrame:
        rows, walk_fn = self._blockwise(start_records, num_walks, steps, restart)
        sheets = _materialize_in_small_batches(
            rows.mapInArrow(walk_fn, walk_blocks.SHEET_SCHEMA)
        )
        return sheets.coalesce(parallelism(sheets.sparkSession))

    def _blockwise(
        self,
        start_records: DataFrame,
        num_walks: int,
        steps: int,
        restart: float,
        *trailing_dfs: DataFrame,
    ) -> tuple[DataFrame, Callable]:
        """Return the input rows and the kernel that run a block of walks up to the last step.

        Each task reads the persisted matrix once if it fits in memory, and otherwise once per step.
        """
        passes = max(steps - 2, 1) if self.cells > BLOCK_CELLS else 1
        stream = union_all(
            df.coalesce(1) for df in [*[self.matrix] * passes, *trailing_dfs]
        )
        blocks = _build_walk_blocks(
            start_records, num_walks, 3 * (self.features + self.relays)
        )
        sizes = {"features": self.features, "relays": self.relays, "cells": self.cells}
        walk_fn = partial(
            walk_blocks.walk_block, **sizes, passes=passes, steps=steps, restart=restart
        )
        return block_cross_join(stream.coalesce(1), blocks, "records"), walk_fn

    def _shards(self, candidates: DataFrame) -> DataFrame:
        records = self._records_of(candidates)
        (num_links,) = records.selectExpr("nvl(sum(size(slots)), 1)").first()
        num_shards = math.ceil(num_links / LINKS_PER_SHARD)
        return _group_records(
            records, "inflows", num_shards, math.ceil(num_shards / SHARDS_PER_TASK)
        )

    def _records_of(self, patients: DataFrame, few_walks: bool = False) -> DataFrame:
        """Return the records of ``patients``.

        With ``few_walks``, build them from only those patients' links, unless the graph is reused.
        """
        few_walks = few_walks and not self.reused
        source = self.graph.links if few_walks else self.records
        filtered = source.join(patients.select("person_id"), "person_id", "left_semi")
        return (
            _records(replace(self.graph, links=filtered), self.slots)
            if few_walks
            else filtered
        )


def with_compact_graph(graph: WalkGraph) -> WalkGraph:
    """Return the graph with a persisted projection, for repeated walks from many starts."""
    if graph.fold:
        return graph
    spark = graph.links.sparkSession
    write_fold(graph, fold := Version(spark, new_scratch_path(spark)))
    return replace(graph, fold=fold)


def write_fold(
    graph: WalkGraph, version: Version, begun: CompactGraph | None = None
) -> None:
    """Compute and persist the transition matrix. Neither it nor its slots contain person ids.

    If ``begun`` is given, its records are reused and its slots must already be in ``version``.
    """
    slots = (
        begun.slots
        if begun
        else version.write("fold_slots", _assign_feature_slots(graph))
    )
    records = begun.records if begun else materialize(_records(graph, slots))
    relays, relay_count = _select_relay_persons(records, graph.feature_count)

    short_records = records.join(broadcast(relays), "person_id", "left_anti")
    # Transitions through projected patients use source indices after the features and relays.
    offset = graph.feature_count + relay_count
    both_directions = (
        "stack(2, relay, slot, inflow, slot, relay, share) AS (target, source, weight)"
    )
    entries = [
        _explode_links(
            records.join(broadcast(relays), "person_id"), "relay"
        ).selectExpr(both_directions),
        _concept_transitions(graph.concept_links, slots),
    ]
    if graph.feature_count > BUSY_FEATURES:
        entries.append(
            _sparse_link_product(_explode_links(short_records)).withColumn(
                "source", col("source") + offset
            )
        )
    dense_blocks = _dense_link_product(
        short_records, min(graph.feature_count, BUSY_FEATURES), offset
    )
    matrix = dense_blocks.union(_pack_matrix_blocks(union_all(entries)))
    matrix = _materialize_in_small_batches(
        matrix, partial(version.write, "fold_matrix")
    )
    (num_cells,) = matrix.selectExpr("nvl(sum(cells), 1)").first()
    version.write_facts("fold", relays=relay_count, cells=num_cells)


def _materialize_in_small_batches(
    df: DataFrame, write_fn: Callable = materialize
) -> DataFrame:
    """Materialize ``df`` with 4 MB Arrow batches for wide rows, unless the session sets a size."""
    conf = df.sparkSession.conf
    with ExitStack() as stack:
        if conf.get(_BATCH_BYTES, None) is None:
            conf.set(_BATCH_BYTES, "4m")
            stack.callback(conf.unset, _BATCH_BYTES)
        return write_fn(df)


def _assign_feature_slots(graph: WalkGraph) -> DataFrame:
    numbered = with_row_numbers(
        graph.features, [], [desc("degree"), "feature"], "place"
    )
    return numbered.selectExpr("feature", "int(place - 1) AS slot", "degree AS leaving")


def _join_slots(graph: WalkGraph, slots: DataFrame) -> DataFrame:
    links = lookup_join(graph.links, slots, "feature").repartition(
        graph.partitions, "person_id"
    )
    return links.selectExpr(
        "person_id", "slot", "edges", "share", "edges / leaving AS inflow"
    )


def _records(graph: WalkGraph, slots: DataFrame) -> DataFrame:
    sorted_links = expr(
        "sort_array(collect_list(struct(slot, edges, share, inflow))) AS own"
    )
    records = _join_slots(graph, slots).groupBy("person_id").agg(sorted_links)
    records = records.select(
        "person_id", "own.slot", "own.edges", "own.share", "own.inflow"
    )
    return records.toDF("person_id", "slots", "edges", "shares", "inflows")


def _explode_links(records: DataFrame, id_col: str = "person_id") -> DataFrame:
    inline_expr = "inline(arrays_zip(slots, edges, shares, inflows)) AS (slot, edges, share, inflow)"
    return records.selectExpr(id_col, inline_expr)


def _pack_bundles(records: DataFrame) -> DataFrame:
    """Pack many records into each row and persist them, so a sheet joins with only a few rows."""
    arrays = records.select("slots", "shares", "inflows")
    bundles = arrays.mapInArrow(walk_blocks.bundle, walk_blocks.BUNDLE_SCHEMA)
    return _store_bundles(bundles, new_scratch_path(records.sparkSession))


def _store_bundles(bundles: DataFrame, path: str) -> DataFrame:
    spark = bundles.sparkSession
    bundles.write.option("maxRecordsPerFile", _BUNDLES_PER_FILE).parquet(path)
    return spark.read.schema(bundles.schema).parquet(path).coalesce(parallelism(spark))


def _build_walk_blocks(
    start_records: DataFrame, num_walks: int, cells_per_walk: int
) -> DataFrame:
    target_parallelism = min(
        parallelism(start_records.sparkSession), num_walks // MIN_BLOCK_WALKS
    )
    num_blocks = max(
        target_parallelism, math.ceil(num_walks * cells_per_walk / BLOCK_CELLS), 1
    )
    return _group_records(start_records, "shares", num_blocks, num_blocks)


def _group_records(
    records: DataFrame, weights: str, num_groups: int, num_tasks: int
) -> DataFrame:
    """Hash persons into one row of ``records`` per ``group``, assigned round-robin to tasks."""
    bucketed = records.selectExpr(
        "*", f"int(pmod(xxhash64(person_id), {num_groups})) AS group"
    )
    bucketed = bucketed.withColumn("task", col("group") % num_tasks).repartitionById(
        num_tasks, "task"
    )
    records_agg = expr(f"collect_list(struct(person_id, slots, {weights})) AS records")
    return bucketed.groupBy("task", "group").agg(records_agg)


def _select_relay_persons(records: DataFrame, features: int) -> tuple[DataFrame, int]:
    """Return up to ``MAX_RELAYS`` relays, indexed after the feature slots, and their count."""
    long_records = records.selectExpr("person_id", "size(slots) AS count").filter(
        f"count > {LONG_RECORD}"
    )
    longest = long_records.orderBy(desc("count"), "person_id").limit(MAX_RELAYS)
    slot_expr = (
        f"{features - 1} + row_number() OVER (PARTITION BY 0 ORDER BY person_id)"
    )
    relays = materialize(longest.selectExpr("person_id", f"{slot_expr} AS relay"))
    return relays, relays.count()


def _dense_link_product(records: DataFrame, width: int, offset: int) -> DataFrame:
    """Multiply the link matrix by itself for the first ``width`` slots, returning matrix blocks.

    Each task sums one stripe of targets over one partition of the records. With a single
    partition, the task also packs the blocks, so no partial sums are shuffled.
    """
    (num_links,) = records.selectExpr("nvl(sum(size(slots)), 1)").first()
    num_partitions = math.ceil(num_links / (LINKS_PER_SHARD * SHARDS_PER_SUM))
    tile_size = slabs.TILE_TARGETS
    tiles_per_stripe = max(BLOCK_CELLS // (2 * tile_size * max(width, 1)), 1)
    num_stripes = max(math.ceil(width / (tile_size * tiles_per_stripe)), 1)
    stripe_ids = records.sparkSession.range(
        num_stripes, numPartitions=num_stripes
    ).toDF("stripe")
    rows = block_cross_join(_pack_bundles(records).coalesce(num_partitions), stripe_ids)
    multiply_fn = partial(
        walk_blocks.fold_stripe,
        width=width,
        stripes=num_stripes,
        tile=tile_size,
        offset=offset,
    )
    if num_partitions == 1:
        return rows.mapInArrow(
            partial(walk_blocks.packed, fold=multiply_fn), slabs.MATRIX_BLOCK_SCHEMA
        )
    sums = rows.mapInArrow(multiply_fn, walk_blocks.ENTRY_SCHEMA)
    return _pack_matrix_blocks(
        sums.groupBy("target", "source").agg(F.sum("weight").alias("weight"))
    )


def _pack_matrix_blocks(entries: DataFrame) -> DataFrame:
    tile_key = f"xxhash64(target DIV {slabs.TILE_TARGETS}, source DIV {slabs.TILE_SOURCES}) AS tile"
    tiles = repartition_for_fanout(entries.selectExpr("*", tile_key), "tile").groupBy(
        "tile"
    )
    return tiles.applyInArrow(slabs.pack, slabs.MATRIX_BLOCK_SCHEMA)


def _sparse_link_product(links: DataFrame) -> DataFrame:
    """Compute the entries that ``_dense_link_product`` leaves out, using a self-join.

    Each feature pair is aggregated once and emitted in both directions.
    """
    rare_links = links.filter(f"slot >= {BUSY_FEATURES}").drop("edges")
    other_links = rare_links.toDF("person_id", "other", "other_share", "other_inflow")
    pairs = links.join(other_links.hint("merge"), "person_id").filter("slot <= other")
    sums = pairs.groupBy("slot", "other").agg(
        expr("sum(inflow * other_share) AS forth"),
        expr("sum(other_inflow * share) AS back"),
    )
    both_directions = (
        "stack(2, other, slot, forth, slot, other, if(slot < other, back, 0D))"
    )
    return sums.selectExpr(f"{both_directions} AS (target, source, weight)").filter(
        "weight > 0"
    )


def _concept_transitions(concept_links: DataFrame, slots: DataFrame) -> DataFrame:
    """Convert concept links to ``(target, source, weight)`` matrix entries.

    Dangling concepts (no outgoing edges) have no slot, since any score that reaches them is lost.
    """
    transitions = lookup_join(concept_links, slots, "feature")
    transitions = transitions.selectExpr(
        "target AS feature", "slot AS source", "edges / leaving AS weight"
    )
    return lookup_join(transitions, slots, "feature").selectExpr(
        "slot AS target", "source", "weight"
    )
