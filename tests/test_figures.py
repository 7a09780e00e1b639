"""The quoted figures against the SQL of the reports that they come from."""

from __future__ import annotations

import duckdb
import pytest

from roadfit.plans import census_sql, figures, fitness, national_sql, regional_sql

TABLES = ["crash_events", "regional_crash_2010s", "regional_crash_2020", "fatal_accidents", "street_segments", "city_boundary"]


@pytest.fixture(scope="module")
def found(spark, odd_dir):
    return {(r.figure, r.year): r.value for r in figures.headline_figures(spark, odd_dir).collect()}


def test_figures_equal_their_reports(found, odd_dir):
    con = duckdb.connect()
    for table in TABLES:
        con.execute(f"CREATE VIEW {table} AS SELECT * FROM '{odd_dir}/{table}.parquet'")

    def row(sql: str, where: str = "true") -> dict:
        return con.execute(f"SELECT * FROM ({sql}) WHERE {where}").df().iloc[0].to_dict()

    coverage, recall = row(fitness.COVERAGE_BY_YEAR_SQL, "year IS NULL"), row(census_sql.EVENT_RECALL_SQL)
    names, city = row(national_sql.FILTER_ERROR_SQL), row(fitness.SHARE_BIAS_SQL, "jclass = 'city'")
    want = {name: coverage[name] for name in ("benchmark_n", "candidate_n", "coverage_pct", "missing")}
    want |= {name: names[name] for name in ("name_n", "polygon_n", "wrong_n", "missed_n", "error_pct")}
    want |= {"census_n": recall["benchmark_n"], "matched_n": recall["matched_n"], "pct_missing": recall["pct_missing"], "city_ratio": city["ratio"],
             "candidate_city_pct": city["candidate_pct"], "pct_unflagged": row(regional_sql.UNFLAGGED_SHARE_SQL)["pct_unflagged"]}
    assert {name: found[name, None] for name in want} == pytest.approx(want)
    for year in range(2017, 2021):
        yearly = row(census_sql.SOURCE_AGREEMENT_SQL, f"year = {year}")
        assert (found["regional_fatal", year], found["census_fatal", year]) == (yearly["regional_n"], yearly["census_n"])
    assert len(found) == 47 and found["tdot_n", None] == found["interstate_n", None] + found["state_route_n", None]


def test_one_wrong_value_fails(spark, odd_dir, found):
    stated = [("polygon_n", None, found["polygon_n", None] + 0.2, 0.3), ("census_fatal", 2018, found["census_fatal", 2018], 0.0),
              ("name_n", None, found["name_n", None] + 1, 0.5), ("unknown", None, 1.0, 0.0)]
    published = spark.createDataFrame(stated, "figure string, year int, expected double, tol double")
    passed = {r.check: r.passed for r in figures.verify_published_figures(spark, odd_dir, published).collect()}
    assert passed == {"polygon_n": True, "census_fatal 2018": True, "name_n": False, "unknown": False, "verdict": False}
