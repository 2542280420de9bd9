from __future__ import annotations

import random

import numpy as np
from pyspark.ml.clustering import LDA

from carekin.models import topics
from carekin.models.feature_space import FeatureSpace
from carekin.operators.features import SetTable


def test_array_based_lda_updates_match_mllib(spark, monkeypatch):
    rng = random.Random(0)
    mllib_iterations = []
    original_fit = LDA._fit
    rows = [
        (id, rng.sample(range(id % 4, 200, id % 3 + 2), id % 40 + 1))
        for id in range(300)
    ]
    sets = SetTable.store(
        spark.createDataFrame(rows, "person_id BIGINT, features ARRAY<BIGINT>")
    )
    space = FeatureSpace.of(sets.frame)
    lda_params = {
        "subsamplingRate": 1.0,
        "learningOffset": 1.0,
        "optimizeDocConcentration": False,
    }
    mllib_model = LDA(featuresCol="vector", k=5, seed=-7, maxIter=4, **lda_params).fit(
        space.vectors(sets)
    )
    expected_rows = (
        mllib_model.transform(space.vectors(sets)).orderBy("person_id").collect()
    )
    mllib_weights = mllib_model.topicsMatrix().toArray()

    def record_iterations(estimator, dataset):
        mllib_iterations.append(estimator.getMaxIter())
        return original_fit(estimator, dataset)

    monkeypatch.setattr(LDA, "_fit", record_iterations)
    distributions_df, topic_matrix = topics.fit_topic_model(
        sets, space, count=5, seed=-7, updates=4
    )
    np.testing.assert_allclose(
        topic_matrix, mllib_weights / mllib_weights.sum(axis=0), rtol=1e-8
    )
    actual = [row.weights for row in distributions_df.orderBy("person_id").collect()]
    np.testing.assert_allclose(
        actual, [list(row.topicDistribution) for row in expected_rows], rtol=1e-8
    )
    assert not any(mllib_iterations)
