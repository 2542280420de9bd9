"""A persisted inverted index for finding one patient's exact neighbours without a full scan.

The most common features have no posting lists, since those would contain most patients. Instead,
each posting carries its patient's **profile**: a bitmask of the common features. A patient who
shares only common features with the query can reach the top k only by having one of the smallest
sets or lowest ids in their profile, so those few patients (the **leaders**) are stored separately.
"""

from __future__ import annotations

import math
from collections.abc import Sequence
from dataclasses import dataclass

from pyspark.sql import DataFrame
from pyspark.sql.functions import col, desc, expr

from carekin.operators.features import count_patients_per_feature, explode_features
from carekin.operators.frames import estimate_size_bytes, union_all
from carekin.operators.matches import Ranking
from carekin.operators.ranking import top_per_group
from carekin.session import run_concurrently
from carekin.sources.outputs import Version

PROFILE_FEATURES = 16
# Leaders stored per profile and sort order. The index supports any k below this value.
LEADERS = 101
MIN_SHARDS, MAX_SHARDS = 16, 4_096
_BYTES_PER_SHARD = 64 << 20
_PATIENT = ["person_id", "size", "profile"]


@dataclass(frozen=True)
class FeatureIndex:
    """An index over a version's ``feature_sets`` table, stored as ``postings`` and ``leaders``."""

    version: Version

    @classmethod
    def write(cls, version: Version) -> FeatureIndex:
        sets = version.read("feature_sets")
        by_frequency = count_patients_per_feature(sets).orderBy(
            desc("holders"), "feature"
        )
        common_features = [row.feature for row in by_frequency.take(PROFILE_FEATURES)]
        required_shards = math.ceil(estimate_size_bytes(sets) / _BYTES_PER_SHARD)
        shards = min(max(required_shards, MIN_SHARDS), MAX_SHARDS)

        bits = (
            f"if(array_contains(features, {key}L), {2**i}, 0)"
            for i, key in enumerate(common_features)
        )
        patients = sets.selectExpr(
            "*", "size(features) size", f"{' + '.join(bits) or 0} profile"
        )
        postings = explode_features(patients).filter(
            ~col("feature").isin(common_features)
        )
        postings = postings.selectExpr(
            "*", f"{_shard_expr('feature', shards)} AS shard"
        )
        leaders = union_all(
            top_per_group(patients.select(*_PATIENT), ["profile"], order_by, LEADERS)
            for order_by in (["size", "person_id"], ["person_id"])
        )
        writes = [
            lambda: version.write_partitioned("postings", postings, "shard", "feature"),
            lambda: version.write("leaders", leaders),
        ]
        run_concurrently(version.spark, lambda write: write(), writes)
        version.write_facts(
            "index", common=common_features, shards=shards, leaders=LEADERS
        )
        return cls(version)

    def can_list(self, k: int) -> bool:
        return k < self.version.read_facts("index")["leaders"]

    def nearest(self, person_id: int, measures: Sequence[str], k: int) -> DataFrame:
        """Find a patient's ``k`` nearest neighbours from the posting lists of their features.

        Equivalent to ``neighbours.find_neighbours_for_query`` with all patients as candidates.
        """
        if not self.can_list(k):
            raise ValueError(f"the index holds too few leaders to list {k} neighbours")
        metadata = self.version.read_facts("index")
        query_rows = (
            self.version.read("feature_sets")
            .filter(f"person_id = {person_id}L")
            .collect()
        )
        query_features = query_rows[0].features if query_rows else []
        profile = sum(
            2**i for i, key in enumerate(metadata["common"]) if key in query_features
        )

        indexed_features = [
            key for key in query_features if key not in metadata["common"]
        ]
        shards = [
            expr(_shard_expr(f"{key}L", metadata["shards"])) for key in indexed_features
        ]
        postings = self.version.read("postings").filter(col("shard").isin(shards))
        postings = postings.filter(col("feature").isin(indexed_features))
        leaders = self.version.read("leaders").filter(f"rank <= {k + 1:d}")
        candidates = (
            union_all([postings, leaders])
            .groupBy(*_PATIENT)
            .agg(expr("count(feature) hits"))
        )
        overlap_expr = f"hits + bit_count(profile & {profile})"
        overlaps = candidates.selectExpr("person_id", overlap_expr, "size")
        return Ranking(measures, k).lists_of_one(
            person_id, len(query_features), overlaps
        )


def _shard_expr(feature_expr: str, shards: int) -> str:
    return f"int(pmod(xxhash64({feature_expr}), {shards}))"
