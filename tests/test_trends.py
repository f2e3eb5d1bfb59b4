"""Peak week and life-expectancy trend on small hand-built tables."""

import datetime as dt

import numpy as np
import pytest

from tessera.plans import case_reports
from tests.compare import normalize

D = dt.date


def rows(df):
    return normalize([tuple(r) for r in df.collect()])


@pytest.fixture(scope="module")
def grid(spark):
    # Three weeks starting Monday 2020-03-02, plus odd rows: a NULL count,
    # a tie between two weeks and a country whose counts are all zero.
    data = []
    week_totals = {"Tie": [5, 9, 9], "Zero": [0, 0, 0], "Drop": [4, -2, None]}
    for country, totals in week_totals.items():
        for w, total in enumerate(totals):
            monday = D(2020, 3, 2) + dt.timedelta(days=7 * w)
            for day in range(7):
                value = total if day == 0 else 0
                data.append((country, monday + dt.timedelta(days=day), value))
    return spark.createDataFrame(data, "country string, date date, confirmed bigint")


def test_case_peak_week(grid):
    got = case_reports.case_peak_week(grid)
    assert got.columns == ["country", "weeks", "peak_week_start", "peak_total",
                           "weeks_to_peak", "range_total", "peak_share"]
    assert rows(got) == normalize([
        ("Tie", 3, D(2020, 3, 9), 9, 1, 23, 9 / 23),
        ("Zero", 3, None, None, None, 0, None),
        ("Drop", 3, D(2020, 3, 2), 4, 0, 2, 2.0),
    ])


def test_tests_per_case_weekly(spark):
    # Week 1: cases and tests on some days; week 2: tests but no cases;
    # week 3: cases but no test report; NULL counts count as 0.
    data = []
    monday = D(2020, 3, 2)
    for day in range(21):
        date = monday + dt.timedelta(days=day)
        week = day // 7
        confirmed = {0: 10, 1: 0, 2: 4}[week] if day % 7 < 2 else None
        tests = {0: 50, 1: 30, 2: None}[week] if day % 7 == 0 else None
        data.append(("A", date, confirmed, tests))
    daily = spark.createDataFrame(
        data, "country string, date date, confirmed bigint, tests bigint")
    got = case_reports.tests_per_case_weekly(daily)
    assert got.columns == ["country", "week_start", "days", "confirmed", "test_days",
                           "tests", "tests_per_case"]
    assert rows(got) == normalize([
        ("A", D(2020, 3, 2), 7, 20, 1, 50, 2.5),
        ("A", D(2020, 3, 9), 7, 0, 1, 30, None),
        ("A", D(2020, 3, 16), 7, 8, 0, None, None),
    ])


def test_tests_reporting_gaps(spark):
    data = [
        ("AAA", D(2020, 4, 1), "tests performed", 10),
        ("AAA", D(2020, 4, 1), "tests performed", 10),   # repeated report
        ("AAA", D(2020, 4, 3), "tests performed", None),  # no count: not a report day
        ("AAA", D(2020, 4, 4), "tests performed", 12),
        ("AAA", D(2020, 4, 20), "tests performed", 30),
        ("AAA", D(2020, 4, 5), "people tested", 7),       # another series
        ("BBB", D(2020, 5, 1), "tests performed", 5),
        (None, D(2020, 5, 1), "tests performed", 5),
    ]
    tests = spark.createDataFrame(
        data, "ISO string, date date, entity string, tests_performed bigint")
    got = case_reports.tests_reporting_gaps(tests)
    assert got.columns == ["ISO", "report_days", "first_report", "last_report",
                           "mean_gap_days", "longest_gap_days", "long_gaps"]
    assert rows(got) == normalize([
        ("AAA", 3, D(2020, 4, 1), D(2020, 4, 20), 9.5, 16, 1),
        ("BBB", 1, D(2020, 5, 1), D(2020, 5, 1), None, None, 0),
    ])


def test_capital_weather_extremes(spark):
    from tessera.plans import weather_reports
    data = [
        ("Tie", "TTT", D(2020, 6, 2), 9.0, 30.0, 3),
        ("Tie", "TTT", D(2020, 6, 1), 7.0, 30.0, 6),   # same top temperature, earlier day
        ("Tie", "TTT", D(2020, 6, 3), 5.0, None, 6),
        ("Tie", "TTT", D(2020, 6, 4), None, -1.5, 0),
        ("Dry", None, D(2020, 6, 1), 4.0, None, 0),
        ("Dry", None, D(2020, 6, 2), 2.0, None, 0),
        ("Blank", "BBB", D(2020, 6, 1), None, None, 0),
    ]
    daily = spark.createDataFrame(data, "country string, iso3 string, date date, "
                                        "max_wind double, Avg_daily_temp double, "
                                        "Number_of_rainy_hours bigint")
    got = weather_reports.capital_weather_extremes(daily)
    assert rows(got) == normalize([
        ("Tie", "TTT", 4, D(2020, 6, 1), 30.0, D(2020, 6, 4), -1.5, D(2020, 6, 2), 9.0,
         D(2020, 6, 1), 6),
        ("Dry", None, 2, None, None, None, None, D(2020, 6, 1), 4.0, None, None),
        ("Blank", "BBB", 1, None, None, None, None, None, None, None, None),
    ])


def test_weekly_case_rank(spark):
    # Two Monday-start weeks. "Tied" and "Same" have equal rates in week one;
    # "NoPop" has no population, "ZeroPop" a population of 0 and "NoCode" no
    # lookup code, so none of them is ranked. A NULL count counts as 0.
    counts = {"Tied": [20, 5], "Same": [10, 40], "Low": [None, 1],
              "NoPop": [7, 7], "ZeroPop": [3, 3], "NoCode": [9, 9]}
    data = []
    for country, (first, second) in counts.items():
        for day in range(14):
            value = (first if day < 7 else second) if day % 7 == 0 else 0
            data.append((country, D(2020, 3, 2) + dt.timedelta(days=day), value))
    grid = spark.createDataFrame(data, "country string, date date, confirmed bigint")
    lookup = spark.createDataFrame(
        [("Tied", "TIE", None), ("Same", "SAM", None), ("Same", "SAM", "Province"),
         ("Low", "LOW", None), ("NoPop", "NOP", None), ("ZeroPop", "ZER", None),
         ("NoCode", None, None)],
        "country string, iso3 string, province string")
    countries = spark.createDataFrame(
        [("Republic of Tied", "TIE", 200000), ("Same", "SAM", 100000),
         ("Low", "LOW", 100000), ("NoPop", "NOP", None), ("ZeroPop", "ZER", 0)],
        "country string, iso3 string, population bigint")
    got = case_reports.weekly_case_rank(grid, lookup, countries)
    assert got.columns == ["country", "week_start", "confirmed", "cases_per_100k", "rank",
                           "countries_ranked", "rank_change"]
    w1, w2 = D(2020, 3, 2), D(2020, 3, 9)
    assert rows(got) == normalize([
        ("Tied", w1, 20, 10.0, 1, 3, None), ("Tied", w2, 5, 2.5, 2, 3, -1),
        ("Same", w1, 10, 10.0, 1, 3, None), ("Same", w2, 40, 40.0, 1, 3, 0),
        ("Low", w1, 0, 0.0, 3, 3, None), ("Low", w2, 1, 1.0, 3, 3, 0),
        ("NoPop", w1, 7, None, None, 3, None), ("NoPop", w2, 7, None, None, 3, None),
        ("ZeroPop", w1, 3, None, None, 3, None), ("ZeroPop", w2, 3, None, None, 3, None),
        ("NoCode", w1, 9, None, None, 3, None), ("NoCode", w2, 9, None, None, 3, None),
    ])


def test_static_feature_case_correlation(spark):
    from tessera.plans import panel_reports

    features = panel_reports.STATIC_FEATURES
    schema = ", ".join(["country_lt string", "iso3 string", "country_countries string"]
                       + [f"{c} {'bigint' if c == 'population' else 'double'}"
                          for c in features])

    def profile(name, code, density, gdp, age):
        values = {c: None for c in features}
        values.update(population_density=density, GDP_per_capita_2019=gdp,
                      median_age_2018=age, Islam_share=5.0)
        return (name, code, name) + tuple(values[c] for c in features)

    cross_section = spark.createDataFrame([
        profile("A", "AAA", 10.0, 1000.0, 30.0),
        profile("A", "AAA", 10.0, 1000.0, 30.0),      # repeated lookup row
        profile("B", "BBB", 20.0, 3000.0, 25.0),
        profile("C", "CCC", 40.0, None, 41.0),        # no GDP
        profile("D", "DDD", 35.0, 2500.0, 38.0),
        profile("E", "EEE", 90.0, 9000.0, 50.0),      # no rate below
        profile("F", None, 70.0, 7000.0, 20.0),       # no code
    ], schema)
    totals = spark.createDataFrame([
        ("A", "AAA", 5.0), ("B", "BBB", 12.0), ("C", "CCC", 30.0), ("D", "DDD", 18.0),
        ("E", "EEE", None),
    ], "country string, code string, cases_per_100k double")
    got = {r["feature"]: (r["n"], r["correlation"]) for r in
           panel_reports.static_feature_case_correlation(cross_section, totals).collect()}
    assert set(got) == set(features)
    rate = np.array([5.0, 12.0, 30.0, 18.0])
    density = np.array([10.0, 20.0, 40.0, 35.0])
    age = np.array([30.0, 25.0, 41.0, 38.0])
    assert got["population_density"][0] == 4
    assert got["population_density"][1] == pytest.approx(np.corrcoef(density, rate)[0, 1])
    assert got["median_age_2018"][1] == pytest.approx(np.corrcoef(age, rate)[0, 1])
    gdp_rate = np.array([5.0, 12.0, 18.0])
    gdp = np.array([1000.0, 3000.0, 2500.0])
    assert got["GDP_per_capita_2019"][0] == 3
    assert got["GDP_per_capita_2019"][1] == pytest.approx(np.corrcoef(gdp, gdp_rate)[0, 1])
    assert got["Islam_share"] == (4, None)        # constant feature
    assert got["Gini_2016"] == (0, None)          # never reported


def test_epidemic_spread_weekly(spark):
    # Range Wednesday 2020-03-04 to Monday 2020-03-16: weeks of 03-02, 03-09
    # and 03-16. "Early" had its first case before the range, "Never" none,
    # "Late" only after the range; two countries start in the week of 03-09.
    from tessera.plans.config import PanelConfig
    cfg = PanelConfig(start=D(2020, 3, 4), end=D(2020, 3, 16))
    firsts = spark.createDataFrame([
        ("Early", D(2020, 2, 20)), ("Mon", D(2020, 3, 9)), ("Sun", D(2020, 3, 15)),
        ("Last", D(2020, 3, 16)), ("Never", None), ("Late", D(2020, 4, 1)),
    ], "country string, first_case_date date")
    got = case_reports.epidemic_spread_weekly(firsts, cfg)
    assert got.columns == ["week_start", "new_countries", "countries_with_cases",
                           "case_countries", "share_with_cases"]
    assert rows(got) == normalize([
        (D(2020, 3, 2), 0, 1, 6, 1 / 6),
        (D(2020, 3, 9), 2, 3, 6, 3 / 6),
        (D(2020, 3, 16), 1, 4, 6, 4 / 6),
    ])


def test_capital_daily_atmosphere(spark):
    from tessera.plans import weather_reports
    schema = ("city string, date date, hour int, temp double, rain double, gust double, "
              "wind double, humidity int, cloud int, pressure double")
    day, night_only, outside = D(2020, 5, 1), D(2020, 5, 2), D(2020, 12, 1)
    weather = spark.createDataFrame([
        ("Cap", day, 0, None, None, None, None, 90, 100, 1000.0),   # night: pressure only
        ("Cap", day, 9, None, None, None, None, 60, 20, 1004.0),
        ("Cap", day, 9, None, None, None, None, 60, 20, 1004.0),    # repeated reading
        ("Cap", day, 12, None, None, None, None, None, 40, None),   # NULL humidity, pressure
        ("Cap", night_only, 21, None, None, None, None, 80, 80, 1010.0),
        ("Cap", outside, 12, None, None, None, None, 50, 50, 1020.0),
        ("Town", day, 12, None, None, None, None, 10, 10, 990.0),   # not a capital
        ("Twin", day, 15, None, None, None, None, 70, 0, 1001.0),
    ], schema)
    countries = spark.createDataFrame([
        ("Capland", "CAP", "Cap"), ("Alpha", "AAA", "Twin"), ("Beta", "BBB", "Twin"),
    ], "country string, iso3 string, capital_city string")
    got = weather_reports.capital_daily_atmosphere(weather, countries)
    assert got.columns == ["country", "iso3", "date", "avg_humidity", "avg_cloud",
                           "avg_pressure", "pressure_range"]
    assert rows(got) == normalize([
        ("Capland", "CAP", day, 60.0, 80 / 3, 3008.0 / 3, 4.0),
        ("Alpha", "AAA", day, 70.0, 0.0, 1001.0, 0.0),
    ])
