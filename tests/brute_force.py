"""Brute-force reference implementations for validating the distributed algorithms."""

from __future__ import annotations

from collections import defaultdict
from collections.abc import Iterable
from fractions import Fraction
from functools import cached_property
from itertools import combinations

import numpy as np

from carekin.plans.graph_sql import (
    GRAPH_VERTICES,
    PATIENT_FEATURES,
    WALK_TRANSITION_WEIGHTS,
)
from tests.comparison import table_to_rows, run_sql


class Population:
    """Patient data from a directory of tables, loaded into Python sets and NumPy arrays."""

    def __init__(self, folder: str):
        self.folder = folder
        self.sets = defaultdict(set)
        for person_id, feature_type, feature_id, _ in self.sql(PATIENT_FEATURES):
            self.sets[person_id].add((feature_type, feature_id))
        self.ids = sorted(self.sets)
        self.features = sorted(set().union(*self.sets.values()))
        self.dead = {id for (id,) in self.sql("SELECT person_id FROM death")} & set(
            self.ids
        )
        self.members = sorted(
            {id for (id,) in self.sql("FROM cohort_list")} & set(self.ids)
        )

    def sql(self, statement: str) -> list[tuple]:
        return table_to_rows(run_sql(self.folder, statement))

    @cached_property
    def matrix(self) -> np.ndarray:
        """Binary feature matrix with one row per patient and one column per feature."""
        feature_index = {feature: i for i, feature in enumerate(self.features)}
        matrix = np.zeros((len(self.ids), len(feature_index)))
        for i, person_id in enumerate(self.ids):
            matrix[i, [feature_index[feature] for feature in self.sets[person_id]]] = 1
        return matrix

    @cached_property
    def vertices(self) -> dict[tuple, int]:
        keys = sorted(row[:2] for row in self.sql(GRAPH_VERTICES))
        return {key: index for index, key in enumerate(keys)}

    @cached_property
    def transitions(self) -> list[tuple]:
        return [
            (row[:2], row[2:4], row[5]) for row in self.sql(WALK_TRANSITION_WEIGHTS)
        ]

    @cached_property
    def _arrays(self) -> list[np.ndarray]:
        edges = (
            (self.vertices[src], self.vertices[dst], w)
            for src, dst, w in self.transitions
        )
        return [np.array(column) for column in zip(*edges)]

    def walk(
        self, person_id: int, steps: int = 10, restart: float = 0.15
    ) -> dict[int, float]:
        src, dst, weight = self._arrays
        initial = np.zeros(len(self.vertices))
        initial[self.vertices["patient", person_id]] = 1
        scores = initial
        for _ in range(steps):
            scores = (1 - restart) * np.bincount(
                dst, scores[src] * weight, len(initial)
            ) + restart * initial
        return {id: float(scores[self.vertices["patient", id]]) for id in self.ids}

    def walk_neighbours(
        self, source_ids, candidates, k: int, **walk_kwargs
    ) -> list[tuple]:
        results = []
        for source_id in source_ids:
            scores = self.walk(source_id, **walk_kwargs)
            reachable = [id for id in candidates if id != source_id and scores[id] > 0]
            top_k = sorted(reachable, key=lambda id: (-float(f"{scores[id]:.8e}"), id))[
                :k
            ]
            results += [
                (source_id, rank, id, scores[id]) for rank, id in enumerate(top_k, 1)
            ]
        return results


def jaccard(a: set, b: set) -> float:
    return len(a & b) / len(a | b)


def neighbours(queries: dict, candidates: dict, measure: str, k: int) -> list[tuple]:
    """Return ``(metric, person_id, rank, neighbour_id, score)`` rows, ranked by exact fractions."""
    results = []
    for person_id, query_set in queries.items():
        ratios = {}
        for candidate_id, candidate_set in candidates.items():
            if candidate_id != person_id and (
                overlap := len(query_set & candidate_set)
            ):
                a, b = len(query_set), len(candidate_set)
                ratio_terms = {
                    "Minimum": (overlap, min(a, b)),
                    "Cosine": (overlap * overlap, a * b),
                    "Jaccard": (overlap, a + b - overlap),
                }
                ratios[candidate_id] = Fraction(*ratio_terms[measure])
        top_k = sorted(ratios, key=lambda id: (-ratios[id], id))[:k]
        power = 0.5 if measure == "Cosine" else 1.0
        results += [
            (measure, person_id, rank, id, ratios[id] ** power)
            for rank, id in enumerate(top_k, 1)
        ]
    return results


def similar_pairs(sets: dict, threshold: float) -> list[tuple]:
    scored = (
        (a, b, jaccard(sets[a], sets[b])) for a, b in combinations(sorted(sets), 2)
    )
    return [
        (a, b, len(sets[a] & sets[b]), score)
        for a, b, score in scored
        if score >= threshold
    ]


def connected_components(vertices: Iterable, edges: Iterable[tuple]) -> set[frozenset]:
    components = {vertex: {vertex} for vertex in vertices}
    for a, b, *_ in edges:
        small, large = sorted((components[a], components[b]), key=len)
        if small is not large:
            large |= small
            components.update(dict.fromkeys(small, large))
    return {
        frozenset(members)
        for members in {id(c): c for c in components.values()}.values()
    }


def auc(labels, scores) -> float:
    labels = np.asarray(labels)
    scores = np.asarray(scores)
    return float(
        (np.sign(scores[labels == 1][:, None] - scores[labels == 0]).mean() + 1) / 2
    )


def group_by_first_column(rows: Iterable[tuple]) -> dict:
    """Map each value of the first column to a sorted list of its rows' remaining columns."""
    groups = defaultdict(list)
    for key, *values in sorted(rows):
        groups[key].append(tuple(values))
    return groups
