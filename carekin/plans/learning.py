"""Model training jobs: mortality risk, phenotypes, embeddings and medication recommendations."""

from __future__ import annotations

import logging
from datetime import date
from functools import partial

import numpy as np
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import coalesce, desc, get, lit

from carekin.models import clusters, logistic, medications, topics
from carekin.models.directions import MAX_PASSES, principal_directions
from carekin.models.feature_space import FeatureSpace, multiply_by_matrix
from carekin.models.vertex_vectors import vertex_vectors
from carekin.operators import roc
from carekin.operators.features import IS_MAPPED_CONDITION, SetTable
from carekin.operators.frames import constant_table, union_all
from carekin.operators.patients import DOMAINS, MEDICATION, with_death_flag
from carekin.operators.ranking import top_per_group
from carekin.plans.inputs import AS_OF_YEAR, Inputs
from carekin.session import run_concurrently
from carekin.sources.outputs import Output, Version
from carekin.sources.scratch import cached, materialize
from carekin.sources.tables import Source

LOG = logging.getLogger(__name__)

FOLDS = 5
_FEATURE_COUNT = "bigint(size(features)) AS features"


def mortality_logistic_model(
    spark: SparkSession,
    source: Source,
    output: str | None = None,
    penalty: float = 0.005,
    as_of_year: int = AS_OF_YEAR,
) -> DataFrame:
    """Train and save a logistic mortality model as a k-NN baseline, and score the holdout set.

    Patients whose id is divisible by five are held out. They are scored with the saved model, and
    the holdout AUC is saved alongside it.
    """
    inputs = Inputs(spark, source, as_of_year)
    labelled = _labelled_sets(inputs)
    holdout = labelled.filter("fold = 0")
    training = SetTable.measure(labelled.filter("fold != 0"))
    space = FeatureSpace.of(training.frame)
    with cached(space.indexed(training)) as indexed:
        model = logistic.fit(indexed, space.size, penalty)

    with Output(spark, output).publish() as version:
        version.write(
            "weights", inputs.keys.described(space.table(weight=model.weights))
        )
        version.write("intercept", constant_table(spark, intercept=[model.intercept]))
        scores = version.write("scores", _predict(inputs, holdout, version))
        _report_metrics(version, "auc", _auc_by_fold(scores))
    return scores.select("person_id", "dead", "probability")


def apply_mortality_model(
    spark: SparkSession, source: Source, model: str, as_of_year: int = AS_OF_YEAR
) -> DataFrame:
    """Score a source's patients with the logistic model saved in the output directory ``model``."""
    inputs = Inputs(spark, source, as_of_year)
    return _predict(inputs, inputs.feature_sets(), Output(spark, model).current())


def mortality_cross_validated_risk(
    spark: SparkSession,
    source: Source,
    output: str | None = None,
    penalty: float = 0.0015,
    as_of_year: int = AS_OF_YEAR,
) -> DataFrame:
    """Predict out-of-fold mortality risk for every patient, and save the AUC of each fold."""
    labelled = SetTable.measure(_labelled_sets(Inputs(spark, source, as_of_year)))
    space = FeatureSpace.of(labelled.frame)
    with cached(space.indexed(labelled)) as indexed:
        training_splits = [indexed.filter(f"fold != {fold}") for fold in range(FOLDS)]
        fit = partial(logistic.fit, features=space.size, penalty=penalty, accuracy=0.1)
        models = run_concurrently(spark, fit, training_splits)

    weights = materialize(
        space.table(weights=np.column_stack([model.weights for model in models]))
    )
    weighted_sums = multiply_by_matrix(labelled.frame, weights, "weights", FOLDS)
    intercepts = lit([model.intercept for model in models])
    risk = logistic.probability(get("weights", "fold") + get(intercepts, "fold"))
    # Round off digits that depend on task completion order. Default to 0.5 without training data.
    risk = coalesce(F.round(risk, 6), lit(0.5)).alias("probability")
    scores = weighted_sums.select("person_id", "fold", "dead", risk)
    with Output(spark, output).publish() as version:
        scores = version.write("scores", scores)
        _report_metrics(version, "auc", _auc_by_fold(scores))
    return scores


def patient_phenotype_clusters(
    spark: SparkSession,
    source: Source,
    output: str | None = None,
    count: int = 20,
    seed: int = 0,
    as_of_year: int = AS_OF_YEAR,
) -> DataFrame:
    """Cluster all patients by their features, and save the centroids for assigning new patients."""
    inputs = Inputs(spark, source, as_of_year)
    assigned, centroids = clusters.cluster(
        SetTable.store(inputs.feature_sets()), count, seed
    )
    Output(spark, output).save("centres", inputs.keys.described(centroids))
    return assigned.selectExpr("person_id", _FEATURE_COUNT, "cluster_no", "distance")


def assign_phenotypes(
    spark: SparkSession, source: Source, model: str, as_of_year: int = AS_OF_YEAR
) -> DataFrame:
    """Assign each patient to the nearest centroid saved in the output directory ``model``."""
    centroids = Output(spark, model).current().read("centres")
    if centroids.isEmpty():
        raise ValueError("the stored model was learned from no patients")
    inputs = Inputs(spark, source, as_of_year)
    assigned = clusters.assign(
        materialize(inputs.feature_sets()), inputs.keys.keyed(centroids)
    )
    return assigned.selectExpr(
        "person_id", "nearest AS cluster_no", "distances[nearest] AS distance"
    )


def patient_embeddings(
    spark: SparkSession,
    source: Source,
    output: str | None = None,
    dimensions: int = 16,
    max_passes: int = MAX_PASSES,
    as_of_year: int = AS_OF_YEAR,
) -> DataFrame:
    """Save low-dimensional patient embeddings whose dot products approximate feature overlap."""
    inputs = Inputs(spark, source, as_of_year)
    feature_sets = materialize(inputs.feature_sets())
    directions = principal_directions(feature_sets, dimensions, max_passes=max_passes)
    embeddings = multiply_by_matrix(feature_sets, directions, "directions", dimensions)
    embeddings = embeddings.selectExpr(
        "person_id", _FEATURE_COUNT, "directions AS embedding"
    )
    with Output(spark, output).publish() as version:
        version.write("directions", inputs.keys.described(directions))
        return version.write("embeddings", embeddings)


def graph_vertex_embeddings(
    spark: SparkSession,
    source: Source,
    output: str | None = None,
    dimensions: int = 32,
    steps: int = 3,
    seed: int = 0,
    as_of_year: int = AS_OF_YEAR,
) -> DataFrame:
    """Save unit-length random-walk embeddings of patients, ages and concepts in a shared space.

    Patients with different but related codes get similar embeddings, a relationship that set
    similarity metrics cannot capture.
    """
    with Inputs(spark, source, as_of_year).walk_graph() as graph:
        embeddings = vertex_vectors(graph, dimensions, steps, seed)
        return Output(spark, output).save("embeddings", embeddings)


def phenotype_topics(
    spark: SparkSession,
    source: Source,
    output: str | None = None,
    count: int = 20,
    top_concepts: int = 15,
    seed: int = 0,
    updates: int = topics.UPDATES,
) -> DataFrame:
    """Fit a topic model of overlapping phenotypes, and infer each patient's topic distribution.

    Rows with element 'concept' hold each topic's highest-weighted concepts. Rows with element
    'patient' hold the topic proportions of each patient with records, which sum to 1. The full
    model is saved.
    """
    concept_sets = SetTable.store(
        Inputs(spark, source).concept_sets(DOMAINS, features=IS_MAPPED_CONDITION)
    )
    space = FeatureSpace.of(concept_sets.frame)
    patient_topics, topic_matrix = topics.fit_topic_model(
        concept_sets, space, count, seed, updates
    )
    concepts = space.table(weights=topic_matrix).selectExpr(
        "feature AS concept_id", "weights"
    )
    with Output(spark, output).publish() as version:
        concepts = version.write("topics", concepts)
        patient_topics = version.write("patient_topics", patient_topics)

    explode_expr = "posexplode(weights) AS (topic_no, weight)"
    concept_rows = concepts.selectExpr(
        "'concept' AS element", "concept_id AS element_id", explode_expr
    )
    patient_rows = patient_topics.selectExpr(
        "'patient' AS element", "person_id AS element_id", explode_expr
    )
    order_by = [desc("weight"), "element_id"]
    top_concept_rows = top_per_group(
        concept_rows, ["topic_no"], order_by, top_concepts
    ).drop("rank")
    return union_all([top_concept_rows, patient_rows])


def medication_link_prediction(
    spark: SparkSession,
    source: Source,
    output: str | None = None,
    cut_off: date = date(2024, 1, 1),
    suggestions: int = 10,
) -> DataFrame:
    """Recommend new drugs from each patient's exposures before ``cut_off``; evaluate on the rest.

    The model is saved with its hit count and that of a most-popular-drugs baseline.
    """
    drugs = Inputs(spark, source).concept_sets(
        [MEDICATION],
        concepts=f"{IS_MAPPED_CONDITION} AND start_date < DATE '{cut_off.isoformat()}'",
        later=f"start_date >= DATE '{cut_off.isoformat()}'",
    )
    drugs = materialize(drugs.filter("size(concepts) > 0"))
    history = drugs.drop("later")

    with Output(spark, output).publish() as version:
        popularity = version.write(
            "popularity", medications.compute_drug_popularity(history)
        )
        rules = version.write("rules", medications.mine_association_rules(history))
        rule_recs = medications.recommend_drugs(history, popularity, rules, suggestions)
        popularity_recs = medications.recommend_drugs(
            history, popularity, None, suggestions
        )

        evaluated = version.write("suggestions", _with_hits(rule_recs, drugs))
        baseline = _with_hits(popularity_recs, drugs)
        hits = union_all(
            [_count_hits("rules", evaluated), _count_hits("popularity", baseline)]
        )
        _report_metrics(version, "hits", hits)
    return evaluated


def _labelled_sets(inputs: Inputs) -> DataFrame:
    labelled = with_death_flag(inputs.feature_sets(), inputs["death"])
    return materialize(
        labelled.selectExpr("*", f"int(pmod(person_id, {FOLDS})) AS fold")
    )


def _predict(inputs: Inputs, feature_sets: DataFrame, model: Version) -> DataFrame:
    weights = inputs.keys.keyed(model.read("weights"))
    return logistic.predict(feature_sets, weights, model.read("intercept").first()[0])


def _auc_by_fold(scores: DataFrame) -> DataFrame:
    predictions = scores.selectExpr("fold", "dead AS label", "probability AS score")
    fold_aucs = roc.area(roc.thresholds(predictions, ["fold"]), ["fold"])
    return fold_aucs.select("fold", "positives", "negatives", "auc")


def _with_hits(recommendations: DataFrame, drugs: DataFrame) -> DataFrame:
    hit_expr = "array_contains(later, drug_concept_id) AS hit"
    return recommendations.join(drugs, "person_id").selectExpr(
        *recommendations.columns, hit_expr
    )


def _count_hits(model: str, evaluated: DataFrame) -> DataFrame:
    count_exprs = "count(*) AS suggestions", "count_if(hit) AS hits"
    return evaluated.selectExpr(f"'{model}' AS model", *count_exprs)


def _report_metrics(version: Version, name: str, metrics: DataFrame) -> None:
    """Save and log evaluation metrics, which have one row per fold or per model."""
    for row in version.write(name, metrics).take(FOLDS):
        LOG.info("%s: %s", name, row.asDict())
