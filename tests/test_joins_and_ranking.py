from __future__ import annotations

from itertools import accumulate

import pytest

from carekin.operators.joins import fits_broadcast
from carekin.operators.ranking import top_per_group
from carekin.plans import vocabulary


@pytest.fixture
def skewed(spark):
    """Return a skewed DataFrame where two thirds of the rows have key 0 and some keys are null."""
    return spark.range(0, 600, 1, 6).selectExpr(
        "nullif(if(id % 3 = 0, id % 50, 0), 9) AS key", "id"
    )


def get_query_plan(df, capsys) -> str:
    df.explain("formatted")
    return capsys.readouterr().out


def test_fits_broadcast_depends_on_size(spark):
    large_df = spark.range(5_000_000)
    assert not fits_broadcast(large_df)
    assert fits_broadcast(large_df.filter("id % 100000 = 0"))


def test_top_per_group_applies_partial_limit_before_shuffle(skewed, capsys):
    plan = get_query_plan(top_per_group(skewed, ["key"], ["id"], 3), capsys)
    assert "row_number(), 3, Partial" in plan


def test_fits_broadcast_rejects_few_rows_with_large_binary_values(spark):
    few_rows_df = spark.range(10**7).filter("id % 1000000 = 0")
    assert fits_broadcast(few_rows_df)
    assert not fits_broadcast(few_rows_df.selectExpr("binary(repeat('x', int(id)))"))
