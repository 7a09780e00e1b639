"""Inputs that change between two runs of one session, and jobs that are run twice."""

from __future__ import annotations

import os

import pytest

from roadfit.operators import geometry
from roadfit.operators.sizing import at_most
from roadfit.plans import national, regional
from roadfit.plans import study as st


def _boundary(spark, folder: str, size: float) -> None:
    ring = [[0.0, 0.0], [size, 0.0], [size, size], [0.0, size], [0.0, 0.0]]
    rows = [(1, "Town", 1, "Polygon", [[ring]], "")]
    schema = ("objectid long, name string, county_id int, geometry_type string, "
              "coordinates array<array<array<array<double>>>>, wkt string")
    spark.createDataFrame(rows, schema).coalesce(1).write.mode("overwrite").parquet(os.path.join(folder, "city_boundary.parquet"))


def test_a_replaced_boundary_is_measured_again(spark, scratch_dir):
    _boundary(spark, scratch_dir, 1.0)
    assert st.boundary_box(spark, scratch_dir) == (0.0, 0.0, 1.0, 1.0)
    _boundary(spark, scratch_dir, 5.0)
    assert st.boundary_box(spark, scratch_dir) == (0.0, 0.0, 5.0, 5.0)


def test_a_grown_table_is_counted_again(spark, scratch_dir):
    path = os.path.join(scratch_dir, "rows")
    spark.range(5).write.parquet(path)
    assert at_most(spark.read.parquet(path), 10)
    spark.range(20).write.mode("append").parquet(path)
    assert not at_most(spark.read.parquet(path), 10)


@pytest.fixture()
def feed(spark, small_dir, scratch_dir):
    """Writes the national feed of the given years into a source folder of its own."""
    events = spark.read.parquet(os.path.join(small_dir, "crash_events.parquet"))

    def write(first: str, last: str) -> int:
        rows = events.where(f"substr(start_time, 1, 4) between '{first}' and '{last}'")
        rows.write.mode("overwrite").parquet(os.path.join(scratch_dir, "crash_events.parquet"))
        return rows.count()

    return write


def test_the_curated_table_follows_the_feed(spark, scratch_dir, feed):
    target = os.path.join(scratch_dir, "curated")
    for years in (("2016", "2018"), ("2016", "2021"), ("2017", "2021")):  # new years, then one that is gone
        n = feed(*years)
        table = national.curate_national_events(spark, scratch_dir, target)
        found = {r[0] for r in table.selectExpr("year(start_time)").distinct().collect()}
        assert table.count() == n and min(found) == int(years[0]) and max(found) == int(years[1])


def test_silver_can_be_written_twice_to_one_place(spark, small_dir, scratch_dir):
    target = os.path.join(scratch_dir, "silver")
    first = regional.conform_regional_silver(spark, small_dir, target).count()
    assert regional.conform_regional_silver(spark, small_dir, target).count() == first
    reports = spark.read.parquet(target + "_drops")
    assert reports.count() == 4 and reports.select("written_at").distinct().count() == 2


@pytest.mark.parametrize("job", [national.classify_study_events, regional.conform_regional_silver, national.read_raw_csv])
def test_a_second_call_leaves_the_first_result(spark, small_dir, job):
    first = job(spark, small_dir)
    n = first.count()
    assert job(spark, small_dir).count() == n
    assert len(first.collect()) == n


def test_extent_of_an_empty_layer(spark, scratch_dir):
    _boundary(spark, scratch_dir, 1.0)
    none = st.boundary(spark, scratch_dir).where("objectid < 0")
    assert geometry.collect_extent(geometry.layer_extent(geometry.polygon_vertices(none))) is None
