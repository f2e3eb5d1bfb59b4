"""The country-by-day grid and its reports are dealt out over tasks by country."""

import datetime as dt

import pytest
from pyspark.sql import functions as F

from tessera.plans import case_reports, epidemics

REPORTS = {
    "case_doubling_time": lambda grid, *_: case_reports.case_doubling_time(grid),
    "corrected_daily_cases": lambda grid, *_: case_reports.corrected_daily_cases(grid),
    "cumulative_cases": lambda grid, *_: case_reports.cumulative_cases(grid),
    "lagged_case_features": lambda grid, *_: case_reports.lagged_case_features(grid),
    "rolling_cases": lambda grid, *_: case_reports.rolling_cases(grid),
    "panel_missing_days": lambda grid, *_: case_reports.panel_missing_days(grid),
    "early_growth_rate": lambda grid, cases, *_: case_reports.early_growth_rate(
        case_reports.cumulative_cases(grid), case_reports.first_case_date(cases)),
    "spine_calendar_grid": lambda grid, *_: grid,
    "positivity_rate": lambda grid, _, *tests: case_reports.positivity_rate(grid, *tests),
    "case_peak_week": lambda grid, *_: case_reports.case_peak_week(grid),
    "epidemic_waves": lambda grid, *_: epidemics.epidemic_waves(case_reports.corrected_daily_cases(grid)),
}


@pytest.fixture(scope="module")
def cases(spark):
    """Three times the countries of one task, with one report each."""
    return spark.range(3 * case_reports.COUNTRIES_PER_TASK).select(
        F.concat(F.lit("Land "), "id").alias("country"), F.lit(dt.date(2020, 3, 1)).alias("date"),
        (F.col("id") + 1).alias("confirmed"))


@pytest.mark.parametrize("name", REPORTS)
def test_no_task_holds_most_countries(spark, cases, name):
    countries = 3 * case_reports.COUNTRIES_PER_TASK
    codes = spark.createDataFrame([("Land 1", "LND", None)], "country string, iso3 string, province string")
    tests = spark.createDataFrame([("LND", dt.date(2020, 3, 1), "tests performed", 5)],
                                  "ISO string, date date, entity string, tests_performed bigint")
    report = REPORTS[name](case_reports.spine_calendar_grid(cases), cases, codes, tests)
    tasks = (report.groupBy(F.spark_partition_id())
             .agg(F.collect_set("country").alias("names")).collect())
    assert len({n for t in tasks for n in t.names}) == countries
    assert max(len(t.names) for t in tasks) < 0.9 * countries
