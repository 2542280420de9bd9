from __future__ import annotations

import uuid
from dataclasses import replace

import pyarrow as pa
import pyarrow.parquet as pq
import pytest
from pyspark.sql import DataFrameReader
from pyspark.sql.functions import spark_partition_id
from carekin.plans.inputs import PATIENT_TABLES, Inputs
from carekin.sources.csv_tables import (
    read_csv,
    register_csv,
    table_name_from_path,
    write_csv,
)
from carekin.sources.database import Database, equal_width_ranges
from carekin.sources.schemas import SourceError, schema_of
from carekin.sources.tables import DatabaseSource
from carekin.sources.text_files import read_study_list
from tests.comparison import assert_rows_equal, assert_tables_equal, table_to_rows
from tests.odd_tables import GREATEST, LEAST, STRANGER


def create_database(spark, folder: str, table_names: dict[str, str]) -> Database:
    """Load tables from `folder` into an embedded Derby database, which opens no network port.

    `table_names` maps each source table to its name in the database.
    """
    url = f"jdbc:derby:memory:clinic{uuid.uuid4().hex};create=true"
    for table, db_table in table_names.items():
        df = Inputs(spark, folder)[table]
        df.toDF(*map(str.upper, df.columns)).write.jdbc(url, db_table)
    return Database(url)


@pytest.fixture(scope="module")
def database(spark, odd) -> Database:
    return create_database(spark, odd, {table: table for table in PATIENT_TABLES})


@pytest.mark.parametrize(
    "path, name",
    [
        ("data/a.csv", "a"),
        ("a-b.csv", "b"),
        ("x.tsv", "tsv"),
        ("dir/", "dir/"),
        ("läb_1.csv", "b_1"),
    ],
)
def test_table_name_from_path(path, name):
    assert table_name_from_path(path) == name


def test_csv_round_trip_preserves_values(spark, odd, tmp_path):
    exposures = Inputs(spark, odd)["drug_exposure"]
    write_csv(exposures.repartition(3), str(tmp_path / "drug_exposure.csv"))
    assert_tables_equal(Inputs(spark, tmp_path)["drug_exposure"], exposures)


def test_csv_columns_are_matched_by_header_and_registered_for_sql(spark, tmp_path):
    path = tmp_path / "2024-list.csv"
    path.write_bytes(b"note,PERSON_ID\r\nfirst,7\r\nblank,\r\n")
    assert register_csv(spark, str(path), schema=schema_of("cohort_list")) == "list"
    assert_rows_equal(
        spark.sql("SELECT person_id, note FROM list"), [(7, "first"), (None, "blank")]
    )
    assert register_csv(spark, str(path), "as text") == "as text"
    assert_rows_equal(spark.sql("SELECT person_id FROM `as text`"), [("7",), (None,)])
    with pytest.raises(SourceError, match="header lacks .*death_date"):
        read_csv(spark, str(path), schema_of("death"))


def test_schema_mismatches_and_missing_tables_raise_descriptive_errors(spark, tmp_path):
    pq.write_table(
        pa.table({"person_id": ["7"], "death_date": [1]}), tmp_path / "death.parquet"
    )
    with pytest.raises(
        SourceError,
        match="person_id is string instead of bigint.*concept_id is missing",
    ):
        Inputs(spark, tmp_path)["death"]
    with pytest.raises(SourceError, match="table person is missing"):
        Inputs(spark, tmp_path)["person"]


def test_narrower_types_and_extra_columns_are_accepted(spark, tmp_path):
    source_table = pa.table({"note": ["x"], "Person_Id": pa.array([7], pa.int32())})
    pq.write_table(source_table, tmp_path / "cohort_list.parquet")
    assert_tables_equal(
        Inputs(spark, tmp_path)["cohort_list"], pa.table({"person_id": [7]})
    )


@pytest.mark.parametrize("greatest", [None, -5, 0, 3, 10, 99, GREATEST])
def test_key_ranges_are_contiguous(greatest):
    ranges = equal_width_ranges(greatest, 10)
    assert ranges[0][0] == 0 and ranges[-1][1] == max(greatest or 0, 0)
    assert all(prev[1] + 1 == curr[0] for prev, curr in zip(ranges, ranges[1:]))


def test_skewed_ids_are_read_in_balanced_partitions(spark, database):
    for table in ("person", "observation"):
        df = Inputs(spark, DatabaseSource(database))[table]
        partition_sizes = [
            size for _, size in df.groupBy(spark_partition_id()).count().collect()
        ]
        assert max(partition_sizes) <= sum(partition_sizes) / 5


def test_quantiles_of_nested_key_clusters_need_few_histogram_queries(
    spark, database, monkeypatch
):
    skewed_key_expr = (
        "id * id + if(id % 2 = 0, 1L << 60, -5) + if(id % 4 = 0, 1L << 40, 0)"
    )
    keys = spark.range(2_000).selectExpr(
        f"if(id = 7, {LEAST}L, {skewed_key_expr}) AS ID"
    )
    keys.write.jdbc(database.url, "bunched")
    queries, original_jdbc = [], DataFrameReader.jdbc

    def record_query(reader, url, table, **options):
        queries.append(table)
        return original_jdbc(reader, url, table, **options)

    monkeypatch.setattr(DataFrameReader, "jdbc", record_query)
    quantiles = database.key_quantiles(spark, "bunched", "id", 10)
    sorted_keys = sorted(table_to_rows(keys))
    assert [sorted_keys.index((q,)) for q in quantiles] == pytest.approx(
        range(200, 2_000, 200), abs=10
    )
    assert len(queries) <= 6 and not any("ORDER BY" in query for query in queries)


def test_credentials_are_read_from_spark_conf_and_hidden_in_repr_and_plan(
    spark, database, capsys
):
    # Dummy password; the test database ignores it.
    for name, value in {
        "url": database.url,
        "user": "app",
        "password": "open-sesame",
    }.items():
        spark.conf.set(f"spark.clinic.{name}", value)
    configured_db = Database.from_settings(spark, "spark.clinic.")
    Inputs(spark, DatabaseSource(configured_db))["person"].explain("extended")
    assert configured_db.properties["password"] == "open-sesame"
    assert (
        "open-sesame"
        not in repr(DatabaseSource(configured_db)) + capsys.readouterr().out
    )
    with pytest.raises(ValueError, match="spark.carekin.database.url"):
        Database.from_settings(spark)


def test_study_list_rejects_non_numeric_ids(spark, tmp_path):
    (tmp_path / "list.txt").write_text("12\ntwelve\n")
    with pytest.raises(Exception, match="not a person id: twelve"):
        read_study_list(spark, str(tmp_path / "list.txt")).collect()
