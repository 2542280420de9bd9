"""Random walks over the graph, without shuffling edges or patient scores at each step.

Patients link only to features (concepts and ages), never to each other. Their links are therefore
partitioned by patient once, and each step propagates scores from features to patients and back
within a single task. The only state between steps is one row per feature, so it scales with the
vocabulary rather than the population. Hub concepts are pre-aggregated before the shuffle.

Multiple walks run together as separate columns, at little more than the cost of one.
"""

from __future__ import annotations

import itertools
import math
from collections.abc import Sequence
from dataclasses import dataclass, replace

import numpy as np
from pyspark.sql import DataFrame
from pyspark.sql.functions import broadcast, col, expr

from carekin.functions.features import FeatureKeys
from carekin.operators.frames import estimate_size_bytes, parallelism, union_all
from carekin.operators.joins import get_broadcast_threshold, find_hot_keys, salted_join
from carekin.sources.outputs import Version
from carekin.sources.scratch import checkpoint, materialize

DEFAULT_STEPS = 10
DEFAULT_RESTART = 0.15
_STORED_BYTES_PER_PARTITION = 16 << 20
# Spark's default limit on the number of buckets per table.
_MAX_BUCKETS = 100_000
_EXTRAPOLATION_WINDOW = 5


@dataclass(frozen=True)
class WalkScores:
    """Final scores as ``(person_id, ...)`` and ``(feature, ...)``, with one column per walk."""

    patients: DataFrame
    features: DataFrame
    keys: FeatureKeys

    def by_vertex(self) -> DataFrame:
        """Return all scores in one table, keyed by ``vertex_type`` and ``vertex_id``."""
        vertex_exprs = "'patient' AS vertex_type", "person_id AS vertex_id"
        patients = self.patients.selectExpr(*vertex_exprs, "*")
        features = self.features.select(*self.keys.decoded("feature", "vertex"), "*")
        return union_all([patients.drop("person_id"), features.drop("feature")])


@dataclass(frozen=True)
class WalkGraph:
    """A graph with parallel edges merged, cached for random walks. Use it as a context manager.

    ``links`` is ``(person_id, feature, edges, degree, share)``, where ``degree`` is the person's
    edge count and ``share`` is ``edges / degree``. ``concept_links`` is
    ``(feature, target, edges)``, and ``features`` is ``(feature, degree)`` with out-degrees.
    All three are backed by stored tables, so Spark can recompute partitions after executor loss.
    ``fold`` is the version in which ``folded_graph`` stored the matrix for batch walks, if any.
    """

    links: DataFrame
    concept_links: DataFrame
    features: DataFrame
    feature_count: int
    partitions: int
    keys: FeatureKeys
    fold: Version | None = None

    @classmethod
    def build(
        cls, links: DataFrame, concept_edges: DataFrame, keys: FeatureKeys
    ) -> WalkGraph:
        """Build the graph from ``features.patient_links`` and ``graph.concept_edges``."""
        concept_links = concept_edges.selectExpr(
            "src_id AS feature", "dst_id AS target"
        )
        grouped_edges = union_all([keys.keyed(links), concept_links]).groupBy(
            "person_id", "feature", "target"
        )
        return cls._of_merged(
            materialize(grouped_edges.agg(expr("double(count(*)) AS edges"))), keys
        )

    @classmethod
    def from_transitions(cls, transitions: DataFrame, keys: FeatureKeys) -> WalkGraph:
        """Build the graph from stored ``graph.transitions``, whose parallel edges are already merged."""
        patient_links = transitions.filter("src_type = 'patient'").select(
            col("src_id").alias("person_id"),
            keys.key("dst_type", "dst_id").alias("feature"),
            col("edges").cast("double"),
        )
        concept_links = transitions.filter(
            "src_type = 'concept' AND dst_type = 'concept'"
        )
        concept_links = concept_links.selectExpr(
            "src_id AS feature", "dst_id AS target", "double(edges) edges"
        )
        return cls._of_merged(union_all([patient_links, concept_links]), keys)

    @classmethod
    def read(cls, version: Version, keys: FeatureKeys) -> WalkGraph:
        """Load a graph saved by ``write``. The links are bucketed, so they need no shuffle."""
        links = version.read("links").sortWithinPartitions("person_id").persist()
        tables = map(version.read, ["concept_links", "feature_degrees"])
        matrix_version = version if version.has_facts("fold") else None
        return cls(
            links,
            *tables,
            **version.read_facts("walks"),
            keys=keys,
            fold=matrix_version,
        )

    @classmethod
    def _of_merged(cls, merged_edges: DataFrame, keys: FeatureKeys) -> WalkGraph:
        features = materialize(
            merged_edges.groupBy("feature").agg(expr("sum(edges) AS degree"))
        )
        partitions_by_size = math.ceil(
            estimate_size_bytes(merged_edges) / _STORED_BYTES_PER_PARTITION
        )
        num_partitions = min(
            max(parallelism(merged_edges.sparkSession), partitions_by_size),
            _MAX_BUCKETS,
        )
        links = (
            merged_edges.filter("person_id IS NOT NULL")
            .drop("target")
            .repartition(num_partitions, "person_id")
            .selectExpr("*", "sum(edges) OVER (PARTITION BY person_id) AS degree")
            .selectExpr("*", "edges / degree AS share")
        )
        concept_links = merged_edges.filter("target IS NOT NULL").drop("person_id")
        return cls(
            links.persist(),
            concept_links,
            features,
            features.count(),
            num_partitions,
            keys,
        )

    def write(self, version: Version) -> None:
        """Save the graph with its links bucketed and sorted by patient."""
        version.write_bucketed("links", self.links, "person_id", self.partitions)
        version.write("concept_links", self.concept_links)
        version.write("feature_degrees", self.features)
        version.write_facts(
            "walks", feature_count=self.feature_count, partitions=self.partitions
        )

    def __enter__(self) -> WalkGraph:
        return self

    def __exit__(self, *_) -> None:
        self.links.unpersist()

    def reversed(self) -> WalkGraph:
        """Reverse the concept links but keep the original degrees, for averaging over out-neighbours."""
        reversed_links = self.concept_links.selectExpr(
            "target AS feature", "feature AS target", "edges"
        )
        return replace(self, concept_links=reversed_links, fold=None)

    def without(self, persons: DataFrame) -> WalkGraph:
        """Return the graph without the edges of ``persons``, a table of ``person_id``."""
        degree_deltas = self.links.join(persons, "person_id", "left_semi").selectExpr(
            "feature", "-edges"
        )
        degrees = (
            self.features.union(degree_deltas)
            .groupBy("feature")
            .agg(expr("sum(degree) AS degree"))
        )
        remaining_features = materialize(degrees.filter("degree > 0"))
        links = self.links.join(persons, "person_id", "left_anti")
        return replace(
            self,
            links=links,
            features=remaining_features,
            feature_count=remaining_features.count(),
            fold=None,
        )

    def feature_sets(self, patients: DataFrame) -> DataFrame:
        """Return the feature sets of ``patients`` without re-reading or shuffling their records."""
        sets = self.links.groupBy("person_id").agg(
            expr("collect_list(feature) AS features")
        )
        return sets.join(patients, "person_id", "left_semi")

    def patient_degrees(self) -> DataFrame:
        return self.links.select("person_id", "degree").distinct()


def validate_walk_params(steps: int, restart: float) -> None:
    if steps < 1:
        raise ValueError(f"a walk takes at least one step, not {steps}")
    if not 0 <= restart <= 1:
        raise ValueError(
            f"the restart probability must lie between 0 and 1, not {restart}"
        )


def walk(
    graph: WalkGraph,
    patient_seeds: DataFrame,
    steps: int = DEFAULT_STEPS,
    restart: float = DEFAULT_RESTART,
    feature_seeds: DataFrame | None = None,
) -> WalkScores:
    """Run random walks from the seeds, restarting at them with probability ``restart``."""
    validate_walk_params(steps, restart)
    return propagate(graph, patient_seeds, feature_seeds, steps, 1 - restart, restart)


def propagate(
    graph: WalkGraph,
    patient_seeds: DataFrame | None,
    feature_seeds: DataFrame | None,
    steps: int,
    damping: float,
    refill: float,
) -> WalkScores:
    """Propagate the seed scores for ``steps`` iterations, updating all vertices synchronously.

    Seeds have ``person_id`` or ``feature`` first, then one column per walk. A vertex splits its
    score equally over its outgoing edges; a dangling vertex's score is dropped. Its new score is
    ``damping`` times its incoming score plus ``refill`` times its seed score.
    """
    columns = (feature_seeds if patient_seeds is None else patient_seeds).columns[1:]
    propagator = _ScorePropagator(graph, columns, damping)
    restart_template = f"{float(refill)}D * {{0}} AS {{0}}"

    # Each feature row holds its current scores and the scores pending from patients for the next step.
    pending_cols = [f"due_{column}" for column in columns]
    initial_parts = [
        graph.features.selectExpr(
            "*", *_format_each("0D AS {0}", columns + pending_cols)
        )
    ]
    patient_restarts = []
    if feature_seeds is not None:
        initial_parts.append(feature_seeds)
    if patient_seeds is not None:
        initial_parts.append(
            propagator.from_patients(patient_seeds).toDF("feature", *pending_cols)
        )
        patient_restarts.append(
            patient_seeds.selectExpr(
                "person_id", *_format_each(restart_template, columns)
            )
        )
    state = checkpoint(_sum_by_key("feature", initial_parts))
    feature_restarts = state.selectExpr(
        "feature", "degree", *_format_each(restart_template, columns + pending_cols)
    )

    def get_incoming_scores(state: DataFrame, messages: DataFrame) -> list[DataFrame]:
        from_patients = state.selectExpr(
            "feature", *_format_each("due_{0} AS {0}", columns)
        )
        return [feature_restarts, from_patients, propagator.between_concepts(messages)]

    deferred_parts = []
    for step in range(1, steps):
        messages = propagator.per_edge(state)
        parts = get_incoming_scores(state, messages)
        if step == steps - 1:
            # Only the final feature scores need this pass, so defer it until they are read.
            deferred_parts.append(propagator.through_patients(messages))
        elif step > 1 or feature_seeds is not None:
            # Without feature seeds, all feature scores are zero in the first step, so it is skipped.
            parts.append(
                propagator.through_patients(messages).toDF("feature", *pending_cols)
            )
        state = checkpoint(_sum_by_key("feature", parts))

    messages = propagator.per_edge(state)
    feature_scores = _sum_by_key(
        "feature", get_incoming_scores(state, messages) + deferred_parts
    ).select("feature", *columns)
    return WalkScores(
        _sum_by_key("person_id", [propagator.to_patients(messages), *patient_restarts]),
        feature_scores,
        graph.keys,
    )


def converged_walk(
    graph: WalkGraph,
    seeds: DataFrame,
    tolerance: float,
    restart: float = DEFAULT_RESTART,
) -> DataFrame:
    """Run a walk to convergence and return ``(person_id, score)`` with L1 error at most ``tolerance``.

    The residual of an iteration bounds the error regardless of its starting point. Each iteration
    therefore starts from the combination of recent results that minimizes the residual (Anderson
    mixing), which converges in a third of the iterations.
    """
    if not 0 < restart < 1 or tolerance < 1e-12:
        raise ValueError(
            "a walk converges for 0 < restart < 1, to a tolerance of 1e-12 at best"
        )
    damping = 1 - restart
    propagator = _ScorePropagator(graph, ["score"], damping)
    patient_restarts = seeds.selectExpr("person_id", f"{restart}D * score AS score")
    state = feature_restarts = checkpoint(
        _sum_by_key(
            "feature", [graph.features, propagator.from_patients(patient_restarts)]
        )
    )
    # Error in a feature's score can propagate to patients at most every second step.
    error_factor = damping / (1 - damping**2)
    for step in itertools.count():
        recent_steps = range(max(step - _EXTRAPOLATION_WINDOW + 1, 0), step + 1)
        history_cols = _format_each("result_{0}", recent_steps[:-1]) + _format_each(
            "change_{0}", recent_steps[:-1]
        )
        previous_state = state.selectExpr("feature", "score AS start", *history_cols)
        messages = propagator.per_edge(state)
        parts = [
            propagator.through_patients(messages),
            propagator.between_concepts(messages),
            feature_restarts,
            previous_state,
        ]
        step_exprs = f"score AS result_{step}", f"score - start AS change_{step}"
        state = checkpoint(_sum_by_key("feature", parts).selectExpr("*", *step_exprs))

        dot_products = (
            f"sum(change_{m} * change_{n})" for m in recent_steps for n in recent_steps
        )
        residual, *dot_products = state.selectExpr(
            f"sum(abs(change_{step}))", *dot_products
        ).first()
        if not residual or residual * error_factor <= tolerance:
            break
        # Plain iteration is guaranteed to converge at this rate, so fall back to it if mixing is slower.
        if residual <= damping**step:
            mixing_expr = " + ".join(
                f"{w}D * result_{n}"
                for w, n in zip(_extrapolation_weights(dot_products), recent_steps)
            )
            state = state.withColumn("score", expr(f"greatest({mixing_expr}, 0D)"))
    return _sum_by_key(
        "person_id",
        [propagator.to_patients(propagator.per_edge(state)), patient_restarts],
    )


def spread_labels(
    graph: WalkGraph, labels: DataFrame, steps: int, prior: float
) -> DataFrame:
    """Run label propagation and return ``(person_id, value)`` for unlabelled persons.

    Each step averages over neighbours. Persons in ``labels`` are clamped to their ``value``; all
    other vertices start at ``prior``.
    """
    validate_walk_params(steps, restart=0)
    # Averaging is equivalent to propagating (value - prior) * degree on the reversed graph.
    # Labelled persons discard incoming scores and are reset to their seed score at every step.
    degrees = graph.patient_degrees()
    seeds = degrees.join(labels, "person_id")
    seeds = materialize(
        seeds.selectExpr("person_id", f"(value - {prior}D) * degree AS score")
    )
    links = graph.links.join(labels, "person_id", "left")
    links = links.withColumn("edges", expr("if(value IS NULL, edges, 0D)")).drop(
        "value"
    )
    scores = propagate(
        replace(graph.reversed(), links=links), seeds, None, steps, 1, refill=1
    )
    unlabelled = scores.patients.join(labels, "person_id", "left_anti").join(
        degrees, "person_id"
    )
    return unlabelled.selectExpr("person_id", f"{prior}D + score / degree AS value")


class _ScorePropagator:
    """Propagates the score ``columns`` along edges, multiplying by ``damping`` at each hop."""

    def __init__(self, graph: WalkGraph, columns: Sequence[str], damping: float):
        self.graph = graph
        self.columns = columns
        self.damping = f"{float(damping)}D"
        # Broadcast the feature scores if their size, based on the row count, allows; otherwise salt hot keys.
        self.hot = None
        if graph.feature_count * 8 * (len(columns) + 2) > get_broadcast_threshold(
            graph.links.sparkSession
        ):
            self.hot = find_hot_keys(
                union_all([graph.links, graph.concept_links]), ["feature"]
            )

    def from_patients(self, scores: DataFrame) -> DataFrame:
        """Propagate patient ``scores`` to their features."""
        score_exprs = _format_each(
            f"{self.damping} * share * {{0}} AS {{0}}", self.columns
        )
        return self.graph.links.join(scores, "person_id").selectExpr(
            "feature", *score_exprs
        )

    def per_edge(self, state: DataFrame) -> DataFrame:
        """Compute the score each feature sends per edge, used as ``messages`` in the methods below."""
        score_exprs = _format_each(
            f"{self.damping} * {{0}} / degree AS {{0}}", self.columns
        )
        return state.filter("degree > 0").selectExpr("feature", *score_exprs)

    def to_patients(self, messages: DataFrame) -> DataFrame:
        score_exprs = _format_each("edges * {0} AS {0}", self.columns)
        return self._along(self.graph.links, messages).selectExpr(
            "person_id", *score_exprs
        )

    def through_patients(self, messages: DataFrame) -> DataFrame:
        """Propagate scores two hops, from features to patients and back to features."""
        patient_sum_template = "sum(edges * {0}) OVER (PARTITION BY person_id)"
        score_exprs = _format_each(
            f"{self.damping} * share * {patient_sum_template} AS {{0}}", self.columns
        )
        return self._along(self.graph.links, messages).selectExpr(
            "feature", *score_exprs
        )

    def between_concepts(self, messages: DataFrame) -> DataFrame:
        score_exprs = _format_each("edges * {0} AS {0}", self.columns)
        return self._along(self.graph.concept_links, messages).selectExpr(
            "target AS feature", *score_exprs
        )

    def _along(self, links: DataFrame, messages: DataFrame) -> DataFrame:
        if self.hot is None:
            return links.join(broadcast(messages), "feature", "left")
        return salted_join(links, messages, self.hot, "left")


def _format_each(template: str, names: Sequence) -> list[str]:
    return [template.format(name) for name in names]


def _sum_by_key(key: str, parts: Sequence[DataFrame]) -> DataFrame:
    """Union ``parts``, group by ``key`` and sum all other columns."""
    combined = union_all(parts)
    sums = (
        expr(f"coalesce(sum({c}), 0D) AS {c}") for c in combined.columns if c != key
    )
    return combined.groupBy(key).agg(*sums)


def _extrapolation_weights(dot_products: list[float]) -> np.ndarray:
    """Return the weights, summing to 1, of the minimum-norm combination of vectors with these dot products."""
    gram = np.reshape(dot_products, (math.isqrt(len(dot_products)), -1))
    weights = np.linalg.solve(
        gram + 1e-10 * np.diag(gram.diagonal()), np.ones(len(gram))
    )
    return weights / weights.sum()
