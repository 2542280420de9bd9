"""Jobs that load and repair the concept vocabularies and compute concept prevalence."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, expr

from carekin.operators.chains import resolve_chain_ends, transitive_closure
from carekin.operators.frames import union_all
from carekin.operators.joins import lookup_join
from carekin.operators.patients import DIAGNOSIS, MEDICATION
from carekin.operators.vocabulary import ancestor_pairs, select_concepts, active_links
from carekin.plans.inputs import Inputs
from carekin.sources.outputs import Output
from carekin.sources.scratch import materialize
from carekin.sources.tables import Source

REPLACEMENT_LINK = "Replaced by"


def vocabulary_concepts(spark: SparkSession, source: Source) -> DataFrame:
    """Return the concepts in the diagnosis, lab, medication, gender and race vocabularies."""
    return select_concepts(Inputs(spark, source)["concept"])


def vocabulary_ancestors(spark: SparkSession, source: Source) -> DataFrame:
    """Return the ancestor pairs within the diagnosis, medication and race vocabularies."""
    return Inputs(spark, source).ancestors()


def vocabulary_relations(spark: SparkSession, source: Source) -> DataFrame:
    """Return named, directed relations in the diagnosis, lab, medication and race vocabularies."""
    return Inputs(spark, source).relations()


def ancestor_closure_rebuild(
    spark: SparkSession, source: Source, output: str | None = None
) -> DataFrame:
    """Rebuild and save the ancestor table from active parent links, and diff it with the old one.

    Each pair's status is 'missing' (only in the new table), 'extra' (only in the old table),
    'same', or 'differs' (the minimum levels of separation do not match).
    """
    inputs = Inputs(spark, source)
    parent_types = inputs["relationship_type"].filter("defines_ancestry = 1")
    closure = transitive_closure(
        active_links(inputs["concept_relationship"], parent_types)
    )
    rebuilt = closure.selectExpr(
        "src AS ancestor_concept_id",
        "dst AS descendant_concept_id",
        # The longest path is undefined because the graph may contain cycles.
        "int(NULL) AS max_levels_of_separation",
        "levels AS min_levels_of_separation",
    )
    rebuilt = Output(spark, output).save("concept_ancestor", rebuilt)

    join_keys = ["ancestor_concept_id", "descendant_concept_id"]
    derived = rebuilt.selectExpr(
        *join_keys, "min_levels_of_separation AS derived_levels"
    )
    stored = (
        inputs["concept_ancestor"]
        .filter("ancestor_concept_id != descendant_concept_id")
        .groupBy(*join_keys)
        .agg(
            expr("min(min_levels_of_separation) AS stored_levels"),
            expr("true AS is_stored"),
        )
    )
    return derived.join(stored, join_keys, "full").selectExpr(
        *join_keys,
        "derived_levels",
        "stored_levels",
        """CASE WHEN is_stored IS NULL THEN 'missing'
                WHEN derived_levels IS NULL THEN 'extra'
                WHEN derived_levels = stored_levels THEN 'same'
                ELSE 'differs' END AS status""",
    )


def retired_concept_remap(
    spark: SparkSession, source: Source, output: str | None = None
) -> DataFrame:
    """Follow replacement links from each retired concept to a current one, and save the mapping.

    Each chain's status is 'resolved', 'dead_end' or 'cycle'. ``clinical_rows`` counts the records
    that use the retired concept, which indicates the impact of remapping it.
    """
    inputs = Inputs(spark, source)
    concept = inputs["concept"]
    retired = concept.filter("invalid_reason IS NOT NULL").select("concept_id")
    targets = concept.selectExpr(
        "concept_id AS dst", "invalid_reason IS NULL AS is_current"
    )

    link_types = inputs["relationship_type"].filter(
        col("relationship_name") == REPLACEMENT_LINK
    )
    links = active_links(inputs["concept_relationship"], link_types)
    successors = (
        lookup_join(links, targets, "dst", "left_semi")
        .groupBy("src")
        .agg(expr("min(dst) AS dst"))
        .join(retired.toDF("src"), "src", "left_semi")
    )
    ends = lookup_join(
        resolve_chain_ends(successors), targets, "dst", "left"
    ).selectExpr(
        "src AS concept_id",
        """CASE WHEN is_current THEN 'resolved'
                WHEN dst IS NULL THEN 'cycle'
                ELSE 'dead_end' END AS status""",
        "if(is_current, dst, NULL) AS current_concept_id",
        "if(is_current, int(hops), NULL) AS hops",
    )
    Output(spark, output).save(
        "concept_mapping", ends.filter("status = 'resolved'").drop("status")
    )

    usage = (
        inputs.records().groupBy("concept_id").agg(expr("count(*) AS clinical_rows"))
    )
    return (
        retired.join(ends, "concept_id", "left")
        .join(usage, "concept_id", "left")
        .fillna({"status": "dead_end", "clinical_rows": 0})
    )


def concept_rollup_prevalence(spark: SparkSession, source: Source) -> DataFrame:
    """Count patients per diagnosis and medication concept, directly and including descendants."""
    inputs = Inputs(spark, source)
    domains = [DIAGNOSIS, MEDICATION]
    kinds = [domain.name for domain in domains]
    concepts = select_concepts(inputs["concept"], kinds).select(
        "concept_id", "vocabulary_id"
    )
    self_pairs = concepts.selectExpr("concept_id", "concept_id AS counted_under")
    ancestors = ancestor_pairs(
        inputs["concept"], inputs["concept_ancestor"], kinds
    ).selectExpr(
        "descendant_concept_id AS concept_id", "ancestor_concept_id AS counted_under"
    )
    hierarchy = materialize(union_all([self_pairs, ancestors]))

    concept_sets = inputs.concept_sets(domains, concepts="true")
    patient_concepts = concept_sets.selectExpr(
        "person_id", "explode(concepts) AS concept_id"
    )
    counts = (
        lookup_join(patient_concepts, hierarchy, "concept_id", costly=True)
        .groupBy("person_id", "counted_under")
        .agg(expr("bool_or(concept_id = counted_under) AS direct"))
        .groupBy(expr("counted_under AS concept_id"))
        .agg(
            expr("count_if(direct) AS direct_patients"),
            expr("count(*) AS total_patients"),
        )
    )
    return concepts.join(counts, "concept_id", "left").fillna(0)
