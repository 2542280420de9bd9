"""Phenotyping by latent Dirichlet allocation, with patients as documents and concepts as words.

Fits the same model as MLlib's online optimizer given the same settings and seed. That optimizer
processes one patient at a time, which is slow, so its updates are vectorized here.
"""

from __future__ import annotations

from functools import partial

import numpy as np
from pyspark.ml.clustering import LDA
from pyspark.ml.linalg import Vectors
from pyspark.sql import DataFrame, SparkSession

from carekin.models.feature_space import MIN_PARTITIONS, FeatureSpace
from carekin.operators.features import SetTable
from carekin.operators.kernels import mixtures
from carekin.sources.scratch import cached, materialize

UPDATES = 24
# Topic mixtures are initialized from a gamma distribution with this shape and a mean of 1.
_START_SHAPE = 100.0


def fit_topic_model(
    sets: SetTable, space: FeatureSpace, count: int, seed: int, updates: int = UPDATES
) -> tuple[DataFrame, np.ndarray]:
    """Return topic mixtures ``(person_id, weights)`` and a topic matrix whose columns sum to 1."""
    if not sets.count:
        return sets.frame.selectExpr("person_id", "array(0D) AS weights"), np.zeros(
            (0, count)
        )
    lda = LDA(
        featuresCol="vector",
        k=count,
        seed=seed,
        maxIter=updates,
        # Each update samples as many patients as the dataset has, with replacement.
        subsamplingRate=1.0,
        # The default offset suits thousands of mini-batches, not a few large updates.
        learningOffset=1.0,
        optimizeDocConcentration=False,
    )
    spark = sets.frame.sparkSession
    dummy_df = spark.createDataFrame(
        [(Vectors.sparse(space.size, {}),)], ["vector"]
    ).coalesce(1)
    initial_model = lda.fit(dummy_df, {lda.maxIter: 0})
    # The model uses its own seed to infer mixtures, regardless of the estimator's seed.
    initial_mixture = _init_topic_mixture(
        spark, count, initial_model._java_obj.oldLocalModel().seed()
    )
    rows = space.indexed(sets, MIN_PARTITIONS)
    rows = rows.selectExpr(
        "person_id", "indices AS features", "spark_partition_id() AS part"
    )
    with cached(rows):
        topics = _update_topics(initial_model.topicsMatrix().toArray(), lda, rows)
        infer = partial(
            mixtures.mixes,
            weights=_exp_dirichlet_expectation(topics),
            prior=1 / count,
            start=initial_mixture,
        )
        topic_mixtures = materialize(rows.mapInArrow(infer, mixtures.MIXTURE_SCHEMA))
    return topic_mixtures, topics / topics.sum(axis=0)


def _update_topics(topics: np.ndarray, lda: LDA, rows: DataFrame) -> np.ndarray:
    """Apply all online LDA updates. Each makes one pass and sums the expected counts by stripe."""
    spark = rows.sparkSession
    count = lda.getK()
    subsampling_rate = lda.getSubsamplingRate()
    (num_partitions,) = rows.selectExpr("max(part) + 1").first()
    rng = spark._jvm.java.util.Random(lda.getSeed())
    prior = 1 / count
    # Skip the first seed, which MLlib used to initialize the topics.
    rng.nextLong()
    for iteration in range(1, lda.getMaxIter() + 1):
        batch, seed = (
            rows.sample(True, subsampling_rate, rng.nextLong()),
            rng.nextLong(),
        )
        initial_mixtures = [
            _init_topic_mixture(spark, count, seed + i) for i in range(num_partitions)
        ]
        counts = _expected_counts(
            batch,
            weights=_exp_dirichlet_expectation(topics),
            prior=prior,
            starts=initial_mixtures,
        )
        learning_rate = (lda.getLearningOffset() + iteration) ** -lda.getLearningDecay()
        topics = (1 - learning_rate) * topics + learning_rate * (
            counts.reshape(topics.shape) / subsampling_rate + prior
        )
    return topics


def _expected_counts(rows: DataFrame, **model_params) -> np.ndarray:
    partials = rows.mapInArrow(
        partial(mixtures.expected_counts, **model_params), mixtures.COUNT_SCHEMA
    )
    totals = partials.groupBy("stripe").applyInArrow(
        mixtures.add_stripes, mixtures.COUNT_SCHEMA
    )
    return np.frombuffer(
        b"".join(totals.toArrow().sort_by("stripe")["counts"].to_pylist())
    )


def _exp_dirichlet_expectation(topics: np.ndarray) -> np.ndarray:
    return mixtures.exp_digamma(topics) / mixtures.exp_digamma(topics.sum(axis=0))


def _init_topic_mixture(spark: SparkSession, count: int, seed: int) -> np.ndarray:
    """Sample an initial mixture with the RNG that MLlib uses, so a seed gives the same values."""
    jvm = spark._jvm
    seed_ints = spark.sparkContext._gateway.new_array(jvm.int, 2)
    seed_ints[0], seed_ints[1] = np.frombuffer(
        (seed % 2**64).to_bytes(8), ">i4"
    ).tolist()
    rng = getattr(jvm, "org.apache.commons.math3.random.MersenneTwister")(seed_ints)
    rand_basis = getattr(jvm, "breeze.stats.distributions.RandBasis")(rng)
    gamma = getattr(jvm, "breeze.stats.distributions.Gamma")(
        _START_SHAPE, 1 / _START_SHAPE, rand_basis
    )
    return np.array([gamma.draw() for _ in range(count)])
