"""Incrementally updated tables that merge new deliveries by writing only changed rows."""

from __future__ import annotations

from datetime import date

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, expr

from carekin.functions.measures import JACCARD
from carekin.operators.features import SetTable
from carekin.operators.joins import lookup_join
from carekin.operators.neighbours import NEIGHBOURS, find_all_neighbours
from carekin.plans.inputs import AS_OF_YEAR, Inputs, StudyList
from carekin.sources.keyed_table import KeyedTable
from carekin.sources.outputs import Output
from carekin.sources.schemas import schema_of
from carekin.sources.scratch import materialize
from carekin.sources.tables import Source


class ClinicalEdges:
    """Weighted patient-concept edges: record count and date range per domain, person and concept.

    Merged record ids are stored alongside the edges, so deliveries may overlap or be replayed.
    ``merge_action`` is 'inserted' or 'updated', according to the last delivery that affected the
    edge. Edges not modified since the initial load are 'unchanged'.
    """

    KEY = ["domain", "person_id", "concept_id"]
    _SCHEMA = """domain STRING, person_id BIGINT, concept_id BIGINT, records BIGINT,
                 first_date DATE, last_date DATE, merge_action STRING"""
    _RECORD_IDS = "domain STRING, record_id BIGINT, start_date DATE"

    def __init__(self, spark: SparkSession, folder: str | None = None):
        self.table = KeyedTable(Output(spark, folder), self._SCHEMA, self.KEY)

    def read(self) -> DataFrame:
        return self.table.read()

    def merge(self, delivery: DataFrame) -> None:
        """Merge clinical records in the format returned by ``normalize_records``."""
        unseen = self._unseen(delivery.select(*self.KEY, "record_id", "start_date"))
        with self.table.output.publish() as version:
            new_records = self.table.output.append(version, "records", unseen)
            self.table.write_changes(version, self._changed_edges(new_records))

    def _changed_edges(self, new_records: DataFrame) -> DataFrame:
        deltas = new_records.groupBy(*self.KEY).agg(
            expr("count(*) AS added"),
            expr("min(start_date) AS earliest"),
            expr("max(start_date) AS latest"),
        )
        existing = self.table.read(only=deltas.select(*self.KEY))
        return deltas.join(existing, self.KEY, "left").selectExpr(
            *self.KEY,
            "added + coalesce(records, 0) AS records",
            "least(earliest, first_date) AS first_date",
            "greatest(latest, last_date) AS last_date",
            f"""CASE WHEN NOT {self.table.exists} THEN 'unchanged'
                     WHEN records IS NULL THEN 'inserted'
                     ELSE 'updated' END AS merge_action""",
        )

    def _unseen(self, delivery: DataFrame) -> DataFrame:
        if not self.table.exists:
            return delivery.distinct()
        # A redelivered record keeps its date, so only ids in the delivery's date range are read.
        min_date, max_date = delivery.selectExpr(
            "min(start_date)", "max(start_date)"
        ).first()
        merged_ids = self.table.output.read_appended("records", self._RECORD_IDS)
        seen_ids = merged_ids.filter(col("start_date").between(min_date, max_date))
        return delivery.distinct().join(seen_ids, ["domain", "record_id"], "left_anti")


class PatientDeaths:
    """Death flag and dates for every patient, updated from batches of death notices.

    ``merge_action`` reflects the last merge that updated the patient: 'newly_dead', or
    'confirmed' if a death was already recorded. All other patients are 'unchanged'.
    """

    _SCHEMA = "person_id BIGINT, dates ARRAY<DATE>, merge_action STRING"

    def __init__(self, spark: SparkSession, folder: str | None = None):
        self.table = KeyedTable(Output(spark, folder), self._SCHEMA, ["person_id"])

    def read(self) -> DataFrame:
        return self.table.read().selectExpr(
            "person_id",
            "int(size(dates) > 0) AS dead",
            "array_min(dates) AS death_date",
            "size(dates) AS distinct_dates",
            "merge_action",
        )

    def unknown_notices(self) -> DataFrame:
        """Return the distinct notices that were quarantined because they match no patient."""
        return self.table.output.read_appended(
            "unknown_notices", schema_of("death")
        ).distinct()

    def create(self, person: DataFrame, notices: DataFrame) -> None:
        """Create the table from all patients and the initial notices, if it does not exist."""
        if not self.table.exists:
            known = person.select("person_id")
            patients = known.join(self._dates(notices), "person_id", "left").selectExpr(
                "person_id",
                "coalesce(noticed, array()) AS dates",
                "'unchanged' AS merge_action",
            )
            self._publish(patients, notices, known)

    def merge(self, notices: DataFrame) -> None:
        dates = self._dates(notices)
        existing = self.table.read(only=dates.select("person_id"))
        matched = materialize(existing.join(dates, "person_id"))
        upserts = matched.filter("size(array_except(noticed, dates)) > 0").selectExpr(
            "person_id",
            "array_union(dates, noticed) AS dates",
            "if(size(dates) = 0, 'newly_dead', 'confirmed') AS merge_action",
        )
        self._publish(upserts, notices, matched.select("person_id"))

    def _publish(
        self, upserts: DataFrame, notices: DataFrame, known: DataFrame
    ) -> None:
        with self.table.output.publish() as version:
            self.table.write_changes(version, upserts)
            unmatched = lookup_join(notices, known, "person_id", "left_anti")
            self.table.output.append(version, "unknown_notices", unmatched)

    @staticmethod
    def _dates(notices: DataFrame) -> DataFrame:
        return notices.groupBy("person_id").agg(
            expr("collect_set(death_date) AS noticed")
        )


class NeighbourLists:
    """Stored neighbour lists, with a change log for each refresh."""

    KEY = ["person_id", "neighbour_id"]
    _SCHEMA = "person_id BIGINT, rank INT, neighbour_id BIGINT, score DOUBLE"

    def __init__(self, spark: SparkSession, folder: str | None = None):
        self.table = KeyedTable(Output(spark, folder), self._SCHEMA, self.KEY)

    def read(self) -> DataFrame:
        return self.table.read()

    def refresh(self, neighbours: DataFrame) -> DataFrame:
        """Sync the table to exactly match ``neighbours`` and return the stored change log."""
        old = self.read().selectExpr(
            *self.KEY, "rank AS old_rank", "score AS old_score"
        )
        new = neighbours.selectExpr(*self.KEY, "rank AS new_rank", "score AS new_score")
        status = """CASE WHEN old_rank IS NULL THEN 'entered'
                         WHEN new_rank IS NULL THEN 'left'
                         WHEN old_rank != new_rank THEN 'moved'
                         ELSE 'kept' END AS status"""
        with self.table.output.publish() as version:
            log = version.write(
                "log", old.join(new, self.KEY, "full").selectExpr("*", status)
            )
            upserts = log.filter(
                "status IN ('entered', 'moved') OR old_score != new_score"
            )
            upserts = upserts.selectExpr(
                *self.KEY, "new_rank AS rank", "new_score AS score"
            )
            self.table.write_changes(
                version, upserts, deletes=log.filter("status = 'left'")
            )
        return log


def merge_clinical_delivery(
    spark: SparkSession, source: Source, output: str
) -> DataFrame:
    """Merge the clinical tables of a delivery into the stored edge table, and return that table."""
    edges = ClinicalEdges(spark, output)
    edges.merge(Inputs(spark, source).records())
    return edges.read()


def merge_death_notices(spark: SparkSession, source: Source, output: str) -> DataFrame:
    """Merge a delivery's death notices into the stored patient table, creating it if needed."""
    inputs = Inputs(spark, source)
    deaths = PatientDeaths(spark, output)
    if deaths.table.exists:
        deaths.merge(inputs["death"])
    else:
        deaths.create(inputs["person"], inputs["death"])
    return deaths.read()


def refresh_neighbour_lists(
    spark: SparkSession,
    source: Source,
    output: str,
    study_list: StudyList = None,
    records_before: date | None = None,
    measure: str = JACCARD,
    k: int = NEIGHBOURS,
    as_of_year: int = AS_OF_YEAR,
) -> DataFrame:
    """Refresh the stored neighbour lists for a study list and return the change log."""
    inputs = Inputs(spark, source, as_of_year)
    sets = SetTable.store(
        inputs.feature_sets(inputs.members(study_list), before=records_before)
    )
    changes = NeighbourLists(spark, output).refresh(
        find_all_neighbours(sets, measure, k)
    )
    return changes.drop("old_score")
