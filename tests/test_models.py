from __future__ import annotations

import random
from datetime import date

import numpy as np
import pytest

from carekin.models import medications
from carekin.models import topics as topics_model
from carekin.models.feature_space import multiply_by_matrix
from carekin.operators.features import SetTable
from carekin.plans import learning
from carekin.session import run_concurrently
from carekin.sources.outputs import Output
from tests import brute_force, odd_tables
from tests.comparison import assert_rows_equal, table_to_rows
from tests.odd_tables import row


def test_logistic_model_converges_to_optimum(spark, larger_population, tmp_path):
    population = larger_population
    held_out = np.array(population.ids) % 5 == 0
    x_train = population.matrix[~held_out]
    is_deceased = np.isin(population.ids, list(population.dead))
    weights = np.zeros(x_train.shape[1])
    intercept = 0.0
    for _ in range(600):
        errors = (
            1 / (1 + np.exp(-x_train @ weights - intercept)) - is_deceased[~held_out]
        ) / len(x_train)
        weights -= 3 * (errors @ x_train + 0.01 * weights)
        intercept -= 3 * errors.sum()
    expected = 1 / (1 + np.exp(-population.matrix[held_out] @ weights - intercept))

    scores_df = learning.mortality_logistic_model(spark, population.folder, tmp_path)
    ids, labels, actual = zip(*sorted(table_to_rows(scores_df)))
    assert list(ids) == np.array(population.ids)[held_out].tolist()
    assert list(labels) == is_deceased[held_out].tolist()
    assert np.abs(actual - expected).max() < 0.003
    reported_auc = Output(spark, tmp_path).current().read("auc").first().auc
    assert reported_auc == pytest.approx(brute_force.auc(labels, actual))


def test_logistic_model_handles_single_class_or_empty_training_set(spark, tmp_path):
    def check_case(case) -> None:
        ids, deceased_ids, probability = case
        tables = {
            "person": [row("person", id) for id in ids],
            "death": [row("death", id) for id in deceased_ids],
        }
        source = odd_tables.write(
            tmp_path / str(probability), odd_tables.build() | tables
        )
        assert_rows_equal(
            learning.mortality_logistic_model(spark, source),
            [(-5, int(-5 in deceased_ids), probability)],
        )

    run_concurrently(
        spark,
        check_case,
        [([-5, 1, 2], [1, 2], 1.0), ([-5, 1, 2], [-5], 0.0), ([-5], [-5], None)],
    )


def test_out_of_fold_risk_outperforms_age_baseline(spark, larger_population):
    actual = table_to_rows(
        learning.mortality_cross_validated_risk(spark, larger_population.folder)
    )
    ids, folds, labels, risks = zip(*sorted(actual))
    assert list(ids) == larger_population.ids and list(folds) == [id % 5 for id in ids]
    ages = [min(larger_population.sets[id])[1] for id in ids]
    assert brute_force.auc(labels, risks) >= brute_force.auc(labels, ages) + 0.02


def test_out_of_fold_risk_has_no_label_leakage(spark, odd, tmp_path):
    tables = odd_tables.build()
    tables["death"] = [
        record for record in tables["death"] if record["person_id"] % 5 != 2
    ]

    def compute_fold_risks(source: str) -> list[tuple]:
        fold_df = learning.mortality_cross_validated_risk(spark, source).filter(
            "fold = 2"
        )
        return sorted(table_to_rows(fold_df.select("person_id", "probability")))

    before, after = run_concurrently(
        spark,
        compute_fold_risks,
        [odd, odd_tables.write(tmp_path, odd_tables.shuffle_rows(tables))],
    )
    assert before == after


def test_clusters_converge_and_distances_are_exact(spark, larger_population, tmp_path):
    actual = sorted(
        table_to_rows(
            learning.patient_phenotype_clusters(
                spark, larger_population.folder, tmp_path
            )
        )
    )
    ids, feature_counts, cluster_ids, distances = map(np.array, zip(*actual))
    assert ids.tolist() == larger_population.ids
    assert (feature_counts == larger_population.matrix.sum(axis=1)).all()
    assert 15 <= len(set(cluster_ids)) <= 20
    vectors = larger_population.matrix / np.sqrt(feature_counts)[:, None]
    centroids = np.array(
        [vectors[cluster_ids == n].mean(axis=0) for n in range(cluster_ids.max() + 1)]
    )
    distance_matrix = 1 - 2 * vectors @ centroids.T + (centroids**2).sum(axis=1)
    assert np.allclose(
        distances, distance_matrix[np.arange(len(ids)), cluster_ids], atol=1e-9
    )
    assert (distances <= distance_matrix.min(axis=1) + 1e-6).mean() >= 0.95
    stored_rows = sorted(
        table_to_rows(Output(spark, tmp_path).current().read("centres").drop("feature"))
    )
    assert np.allclose([centres for *_, centres in stored_rows], centroids.T)


def test_single_cluster_centroid_is_population_mean(spark, odd_population):
    clusters_df = learning.patient_phenotype_clusters(
        spark, odd_population.folder, count=1
    )
    vectors = odd_population.matrix / np.sqrt(
        odd_population.matrix.sum(axis=1, keepdims=True)
    )
    distances = ((vectors - vectors.mean(axis=0)) ** 2).sum(axis=1).tolist()
    expected = [
        (id, 0, distance) for id, distance in zip(odd_population.ids, distances)
    ]
    assert_rows_equal(clusters_df.drop("features"), expected)


def test_multiply_by_matrix_handles_millions_of_features(spark):
    matrix_df = spark.range(2_100_000).selectExpr(
        "id AS feature", "array(id / 1024, 1D) AS sums"
    )
    sets_df = spark.sql(
        "VALUES (1L, array(1024L, 2099200L, -1L)) AS sets(person_id, features)"
    )
    assert multiply_by_matrix(sets_df, matrix_df, "sums", 2).first().sums == [2051, 2]


def test_stored_models_apply_to_patients_with_unseen_concepts(
    spark, odd, empty, tmp_path
):
    trainers = [learning.mortality_logistic_model, learning.patient_phenotype_clusters]
    risks_df, clusters_df = run_concurrently(
        spark, lambda job: job(spark, odd, tmp_path / job.__name__), trainers
    )
    tables = odd_tables.build()
    tables["observation"].append(row("observation", 777_777, 5001, 123_456))
    updated_source = odd_tables.write(tmp_path / "later", tables)

    # Patient 5001 is identical to 5000 except for the unseen concept.
    scored_df = learning.apply_mortality_model(
        spark, updated_source, tmp_path / "mortality_logistic_model"
    )
    risk = risks_df.filter("person_id = 5000").first().probability
    assert_rows_equal(
        scored_df.filter("person_id IN (5000, 5001)"), [(5000, risk), (5001, risk)]
    )
    assigned_df = learning.assign_phenotypes(
        spark, updated_source, tmp_path / "patient_phenotype_clusters"
    )
    unchanged, changed = sorted(
        assigned_df.filter("person_id IN (5000, 5001)").collect()
    )
    assert_rows_equal(
        clusters_df.filter("person_id = 5000").drop("features"), [unchanged]
    )
    assert (
        changed.cluster_no == unchanged.cluster_no
        and changed.distance > unchanged.distance
    )

    for job, trainer in zip(
        [learning.apply_mortality_model, learning.assign_phenotypes], trainers
    ):
        assert_rows_equal(job(spark, empty, tmp_path / trainer.__name__), [])


def test_embeddings_are_near_optimal_low_rank_projection(
    spark, larger_population, tmp_path
):
    actual = sorted(
        table_to_rows(
            learning.patient_embeddings(spark, larger_population.folder, tmp_path)
        )
    )
    matrix = larger_population.matrix
    embeddings = np.array([embedding for *_, embedding in actual])
    assert (embeddings**2).sum() >= 0.99 * np.linalg.eigvalsh(matrix @ matrix.T)[
        -16:
    ].sum()
    stored_rows = sorted(
        table_to_rows(
            Output(spark, tmp_path).current().read("directions").drop("feature")
        )
    )
    directions = np.array([values for *_, values in stored_rows])
    assert np.allclose(directions.T @ directions, np.eye(16))
    assert np.allclose(matrix @ directions, embeddings)


def write_ward_tables(output_dir, get_concept_ids) -> str:
    """Write 60 synthetic patients who differ only in diagnoses, in three wards by ID modulo 3."""
    person_concepts = [
        (id, concept) for id in range(60) for concept in get_concept_ids(id)
    ]
    tables = dict.fromkeys(odd_tables.build(), []) | {
        "person": [row("person", id, 1, 1950) for id in range(60)],
        "condition_occurrence": [
            row("condition_occurrence", n, *pair)
            for n, pair in enumerate(person_concepts)
        ],
        "concept": [row("concept", id, vocabulary_id=1) for id in range(100, 400)],
        "concept_ancestor": [
            row("concept_ancestor", c // 100 * 100 + 99, c) for _, c in person_concepts
        ]
        * 2,
    }
    return odd_tables.write(output_dir, tables)


def test_vertex_embeddings_are_similar_for_patients_with_related_codes(spark, tmp_path):
    # No two patients share a diagnosis; only the concept hierarchy connects patients in a ward.
    source = write_ward_tables(tmp_path, lambda id: [100 * (id % 3 + 1) + id])
    embeddings_df = learning.graph_vertex_embeddings(spark, source).filter(
        "vertex_type = 'patient'"
    )
    vectors = np.array(
        [embedding for *_, embedding in sorted(table_to_rows(embeddings_df))]
    )
    assert vectors.shape == (60, 32) and np.allclose((vectors**2).sum(axis=1), 1)
    nearest_neighbours = (vectors @ vectors.T - np.eye(60)).argmax(axis=1)
    assert (nearest_neighbours % 3 == np.arange(60) % 3).mean() >= 0.9


def test_topic_model_recovers_synthetic_phenotypes(spark, tmp_path):
    source = write_ward_tables(
        tmp_path,
        lambda id: [
            100 * (id % 3 + 1) + n for n in random.Random(id).sample(range(12), 8)
        ],
    )
    actual = table_to_rows(
        learning.phenotype_topics(spark, source, count=6, top_concepts=5)
    )
    concepts_by_topic = brute_force.group_by_first_column(
        (topic, id) for element, id, topic, _ in actual if element == "concept"
    )
    topic_mixtures = brute_force.group_by_first_column(
        (id, weight, topic)
        for element, id, topic, weight in actual
        if element == "patient"
    )
    assert len(topic_mixtures) == 60
    for person_id, mixture in topic_mixtures.items():
        assert sum(weight for weight, _ in mixture) == pytest.approx(1)
        assert {concept // 100 for (concept,) in concepts_by_topic[mixture[-1][1]]} == {
            person_id % 3 + 1
        }


def test_topic_model_does_not_subsample_large_populations(spark, monkeypatch):
    def fake_lda(**params):
        raise InterruptedError(params["subsamplingRate"])

    monkeypatch.setattr(topics_model, "LDA", fake_lda)
    with pytest.raises(InterruptedError, match="^1.0$"):
        topics_model.fit_topic_model(
            SetTable(None, 10**9, 10**10, 10), None, count=20, seed=0
        )


def test_recommend_drugs_considers_low_ranked_rules(spark):
    histories = [list(range(40))] * 5 + [[*range(40), 77]] * 2 + [[88]] * 9
    history_df = spark.createDataFrame(
        enumerate(histories), "person_id BIGINT, concepts ARRAY<BIGINT>"
    )
    model = medications.compute_drug_popularity(
        history_df
    ), medications.mine_association_rules(history_df)
    assert_rows_equal(
        medications.recommend_drugs(history_df, *model, n=1).filter("person_id = 0"),
        [(0, 1, 77)],
    )


def check_suggestions(population, recommendations: list[tuple]) -> None:
    exposures_sql = (
        "SELECT person_id, drug_concept_id, drug_exposure_start_date FROM drug_exposure"
    )
    exposures = [
        entry
        for entry in population.sql(exposures_sql)
        if entry[1] and entry[0] in population.ids
    ]
    history_by_person = brute_force.group_by_first_column(
        {(id, drug) for id, drug, start in exposures if start < date(2024, 1, 1)}
    )
    future_exposures = {
        (id, drug) for id, drug, start in exposures if start >= date(2024, 1, 1)
    }
    known_drugs = set().union(*history_by_person.values())
    recs_by_person = brute_force.group_by_first_column(recommendations)
    assert set(recs_by_person) <= set(history_by_person)
    for person_id, history in history_by_person.items():
        candidate_drugs, person_recs = (
            known_drugs - set(history),
            recs_by_person[person_id],
        )
        assert [rank for rank, *_ in person_recs] == list(
            range(1, min(len(candidate_drugs), 10) + 1)
        )
        assert len({(drug,) for _, drug, _ in person_recs} & candidate_drugs) == len(
            person_recs
        )
        assert all(
            hit == ((person_id, drug) in future_exposures)
            for _, drug, hit in person_recs
        )


def test_drug_recommendations_outperform_popularity_baseline(
    spark, larger_population, tmp_path
):
    actual = table_to_rows(
        learning.medication_link_prediction(spark, larger_population.folder, tmp_path)
    )
    check_suggestions(larger_population, actual)
    hits_by_model = dict(
        table_to_rows(
            Output(spark, tmp_path).current().read("hits").select("model", "hits")
        )
    )
    assert (
        sum(hit for *_, hit in actual)
        == hits_by_model["rules"]
        >= 1.5 * hits_by_model["popularity"]
    )


def test_drug_recommendations_do_not_leak_future_exposures(
    spark, odd_population, tmp_path
):
    tables = odd_tables.shuffle_rows(odd_tables.build())
    tables["drug_exposure"] = [
        r for r in tables["drug_exposure"] if r["drug_exposure_start_date"].year < 2024
    ]
    sources = [odd_population.folder, odd_tables.write(tmp_path, tables)]
    with_future, without_future = run_concurrently(
        spark,
        lambda s: table_to_rows(learning.medication_link_prediction(spark, s)),
        sources,
    )
    check_suggestions(odd_population, with_future)
    assert sorted(entry[:3] for entry in with_future) == sorted(
        entry[:3] for entry in without_future
    )
