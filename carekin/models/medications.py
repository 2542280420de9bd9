"""Next-drug recommendation with an item-to-item model of drug co-occurrence."""

from __future__ import annotations

import math

import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql.functions import desc, expr

from carekin.operators.cooccurrence import frequent_pairs, count_patients_per_concept
from carekin.operators.frames import parallelism, union_all
from carekin.operators.joins import group_by_tile, lookup_join
from carekin.operators.kernels import rule_sums
from carekin.operators.ranking import with_row_numbers, top_per_group
from carekin.sources.scratch import materialize

# Added to a drug's patient count to down-weight rules with low support.
_SHRINKAGE = 10
# Approximate size of a task: its number of rules, and the total number of drugs in its histories.
RULES_PER_SHARD = 4_000_000
TAKEN_DRUGS_PER_PARTITION = 1_000_000
# Confidence has seven decimal places, so at this scale its sums are exact integers.
_CONFIDENCE_SCALE = 10_000_000


def compute_drug_popularity(histories: DataFrame) -> DataFrame:
    """Rank the drugs in ``concepts`` by patient count.

    Returns ``(drug_concept_id, holders, place)``, where place 1 is the most popular.
    """
    drug_counts = count_patients_per_concept(histories, "concepts")
    ranked = with_row_numbers(drug_counts, [], [desc("holders"), "concept_id"], "place")
    return ranked.selectExpr("concept_id AS drug_concept_id", "holders", "place")


def mine_association_rules(histories: DataFrame) -> DataFrame:
    """Return ``(taken, drug_concept_id, confidence)`` for drug pairs shared by multiple patients.

    Confidence is a decimal so that its sums don't depend on summation order.
    """
    baskets = histories.selectExpr(
        "person_id", "concepts AS firsts", "concepts AS seconds"
    )
    return frequent_pairs(baskets, 2, "first != second").selectExpr(
        "first AS taken",
        "second AS drug_concept_id",
        f"cast(together / (first_holders + {_SHRINKAGE}) AS DECIMAL(8,7)) AS confidence",
    )


def recommend_drugs(
    histories: DataFrame, popularity: DataFrame, rules: DataFrame | None, n: int
) -> DataFrame:
    """Return each patient's top ``n`` new drugs, ranked by total confidence, then by popularity.

    Without ``rules`` this is the popularity baseline. For a patient who has taken ``k`` drugs, the
    ``n + k`` most popular always include ``n`` new ones, so no more fallback candidates are needed.
    """
    taken = histories.selectExpr("person_id", "explode(concepts) AS taken")
    drug_ranks = popularity.select("drug_concept_id", "place")
    candidate_ranks = histories.withColumn(
        "place", expr(f"explode(sequence(1L, size(concepts) + {n:d}))")
    )
    popular = lookup_join(candidate_ranks, drug_ranks, "place")
    candidates = [
        taken.selectExpr("person_id", "taken AS drug_concept_id", "true AS known"),
        popular.selectExpr("person_id", "drug_concept_id", "0L AS confidence"),
    ]
    if rules is not None:
        candidates.append(_top_drugs_by_confidence(histories, drug_ranks, rules, n))

    scored = (
        union_all(candidates)
        .repartition("person_id")
        .groupBy("person_id", "drug_concept_id")
        .agg(expr("sum(confidence) AS confidence"), expr("count(known) AS known"))
    )
    new_drugs = lookup_join(
        scored.filter("known = 0"), drug_ranks, "drug_concept_id", costly=True
    )
    ranked = top_per_group(new_drugs, ["person_id"], [desc("confidence"), "place"], n)
    return ranked.select("person_id", "rank", "drug_concept_id")


def _top_drugs_by_confidence(
    histories: DataFrame, drug_ranks: DataFrame, rules: DataFrame, n: int
) -> DataFrame:
    """Return ``(person_id, drug_concept_id, confidence)``: a patient's top ``n`` new drugs per shard.

    Rules are sharded by consequent drug, so a task with one shard and one partition of the
    histories computes complete sums and emits only the top ones. The returned confidence is
    multiplied by ``_CONFIDENCE_SCALE``.
    """
    num_shards = max(math.ceil(rules.count() / RULES_PER_SHARD), 1)
    (num_taken,) = histories.selectExpr("nvl(sum(size(concepts)), 0)").first()
    num_partitions = max(
        math.ceil(num_taken / TAKEN_DRUGS_PER_PARTITION),
        parallelism(rules.sparkSession) // num_shards,
        1,
    )
    num_tiles = num_shards * num_partitions

    self_rules = drug_ranks.selectExpr("drug_concept_id AS taken", "place")
    ranked_rules = union_all(
        [lookup_join(rules, drug_ranks, "drug_concept_id"), self_rules]
    )
    rule_expr = f"struct(place, double(confidence * {_CONFIDENCE_SCALE}) AS units)"
    packed = ranked_rules.groupBy("taken", expr(f"place % {num_shards} AS shard"))
    packed = packed.agg(expr(f"collect_list({rule_expr}) AS rules"))
    packed = packed.selectExpr(
        "taken", "shard", "rules.place AS places", "rules.units AS units"
    )

    def score_tile(partition: pa.Table, shard: pa.Table) -> pa.Table:
        return rule_sums.top_rule_sums(partition, shard, n)

    history_tiles_expr = f"explode(sequence(pmod(hash(person_id), {num_partitions}), {num_tiles - 1}, {num_partitions}))"
    rule_tiles_expr = f"explode(sequence(shard * {num_partitions}, (shard + 1) * {num_partitions} - 1))"
    tiled_histories = group_by_tile(
        histories.select("person_id", "concepts").dropna(),
        history_tiles_expr,
        num_tiles,
    )
    cogrouped = tiled_histories.cogroup(
        group_by_tile(materialize(packed), rule_tiles_expr, num_tiles)
    )
    sums = lookup_join(
        cogrouped.applyInArrow(score_tile, rule_sums.SUM_SCHEMA),
        drug_ranks,
        "place",
        costly=True,
    )
    return sums.selectExpr("person_id", "drug_concept_id", "units AS confidence")
