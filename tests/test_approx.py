"""Approximate distinct counts against their exact counterparts (within 5%)."""

from __future__ import annotations

import os

import pytest

from roster_engine import queries

DATASETS = ("sf0.001", "odd")


def _close(approx: float, exact: int) -> bool:
    if exact == 0:
        return approx == 0
    return abs(approx - exact) <= 0.05 * exact


@pytest.mark.parametrize("name", DATASETS)
def test_approx_distinct_people(spark, data_dir, name):
    folder = os.path.join(data_dir, name)
    row = queries.approx_distinct_people(spark, folder).collect()
    assert len(row) == 1
    people = queries.distinct_people(spark, folder).count()
    who = queries.total_unique_who(spark, folder).collect()[0][0]
    assert _close(row[0]["people_approx"], people)
    assert _close(row[0]["who_approx"], who)


@pytest.mark.parametrize("name", DATASETS)
def test_approx_unique_volunteers_by_site(spark, data_dir, name):
    folder = os.path.join(data_dir, name)
    approx = {
        (r["date"], r["job_location"]): r["unique_volunteers_approx"]
        for r in queries.approx_unique_volunteers_by_site(spark, folder).collect()
    }
    exact = {
        (r["date"], r["job_location"]): r["unique_volunteers"]
        for r in queries.unique_people_by_site(spark, folder).collect()
    }
    assert approx.keys() == exact.keys()
    for key, value in exact.items():
        assert _close(approx[key], value), key


def test_approx_on_empty_input(spark, scratch_dir):
    from pyspark.sql import functions as F

    from roster_engine.operators import people

    empty = spark.createDataFrame([], "id string, who string")
    row = people.approx_distinct_people(empty).collect()[0]
    assert row["people_approx"] == 0 and row["who_approx"] == 0
    assert empty.where(F.lit(False)).count() == 0
