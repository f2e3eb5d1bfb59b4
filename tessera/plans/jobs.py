"""Runnable jobs: each takes a session and the folder holding the raw sources.

The folder holds one Parquet dataset per source, named ``<table>.parquet``.
Jobs that store tables write them under a fresh run folder inside the
cluster's shared folder (``spark.checkpoint.dir``) and return what they
stored, read back.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tessera.functions.calendar import compact_date
from tessera.plans import (
    case_reports, epidemics, features, models, panel, panel_reports, quality, staged, static_reports,
    weather_reports)
from tessera.plans.config import DEFAULT
from tessera.session import new_run_dir
from tessera.sources import SourceSet, read_table, store_table, table_exists
from tessera.sources.csv_files import read_csv, store_csv
from tessera.sources.readers import read_source
from tessera.sources.schemas import WEATHER_HISTORY
from tessera.sources.tables import TableExists


def _stored(df: DataFrame, job: str, name: str) -> DataFrame:
    spark = df.sparkSession
    path = store_table(df, f"{new_run_dir(spark, job)}/{name}")
    return read_table(spark, path)


def country_profile(spark: SparkSession, source_dir: str) -> DataFrame:
    """Static country table, stored as a new table and read back."""
    src = SourceSet(spark, source_dir)
    df = features.country_profile(src.lookup_table, src.countries,
                                  src.life_expectancy, src.economies)
    return _stored(df, "country_profile", "country_profile")


def religion_shares(spark: SparkSession, source_dir: str) -> DataFrame:
    """Religion share table, stored as a new table and read back."""
    src = SourceSet(spark, source_dir)
    return _stored(features.religion_shares(src.religions, src.countries),
                   "religion_shares", "religion_shares")


def daily_weather(spark: SparkSession, source_dir: str) -> DataFrame:
    """Daily capital weather, stored as a new table and read back."""
    src = SourceSet(spark, source_dir)
    return _stored(features.daily_weather(src.weather, src.countries),
                   "daily_weather", "daily_weather")


def lazy_panel(src: SourceSet, sort: bool = True) -> DataFrame:
    """The panel as one plan straight from the raw sources, nothing stored.

    The planner cannot size the derived feature tables here, so the case
    rows are shuffled for the joins; ``build_panel`` avoids that.
    """
    return panel.assemble_panel(
        src.covid19_basic_differences, panel.tests_series(src.covid19_tests),
        features.country_profile(src.lookup_table, src.countries,
                                 src.life_expectancy, src.economies),
        features.religion_shares(src.religions, src.countries),
        features.daily_weather(src.weather, src.countries), DEFAULT, sort=sort)


def build_panel(src: SourceSet, sort: bool = True) -> DataFrame:
    """The panel over freshly stored feature tables.

    The three feature tables are small (a row per country or per
    country-day) but derived, and the weather one costs a full pass over the
    readings. Stored once, the planner reads their real size, so each joins
    the case rows by broadcast when it fits the broadcast threshold: the case
    rows are scanned once and never shuffled. A table over the threshold
    falls back to a sort-merge join.
    """
    stages = staged.stored_features(src, new_run_dir(src.spark, "features"))
    return staged.panel_from_stages(src.covid19_basic_differences, src.covid19_tests,
                                    stages, DEFAULT, sort=sort)


def daily_panel(spark: SparkSession, source_dir: str) -> DataFrame:
    """The 24-column panel, stored with its feature tables, returned sorted by country."""
    stored = staged.run_panel_job(spark, source_dir, new_run_dir(spark, "daily_panel"))
    return panel.sort_by_country(stored)


def capital_country_map(spark: SparkSession, source_dir: str) -> DataFrame:
    """One country and code per capital name, and how many countries share the name."""
    return features.capital_country_map(SourceSet(spark, source_dir).countries)


# Weather reports.

def city_daily_weather(spark: SparkSession, source_dir: str) -> DataFrame:
    """Daily weather of every reporting city, by the rules of the capital table."""
    return weather_reports.city_daily_weather(SourceSet(spark, source_dir).weather)


def daytime_temperature(spark: SparkSession, source_dir: str) -> DataFrame:
    """Mean daytime temperature per city and day in the panel range."""
    return weather_reports.daytime_temperature(SourceSet(spark, source_dir).weather)


def rainy_hours(spark: SparkSession, source_dir: str) -> DataFrame:
    """Hours with rain per city and day in the panel range, three per rainy reading."""
    return weather_reports.rainy_hours(SourceSet(spark, source_dir).weather)


def daily_max_gust(spark: SparkSession, source_dir: str) -> DataFrame:
    """Strongest gust per city and day over all readings."""
    return weather_reports.daily_max_gust(SourceSet(spark, source_dir).weather)


def night_only_days(spark: SparkSession, source_dir: str) -> DataFrame:
    """Capital days in range with readings but none in daytime, which the daily table drops."""
    src = SourceSet(spark, source_dir)
    return weather_reports.night_only_days(src.weather, src.countries)


def capital_weather_gaps(spark: SparkSession, source_dir: str) -> DataFrame:
    """Per country, capital days in range with daytime readings, night-only or none."""
    src = SourceSet(spark, source_dir)
    return weather_reports.capital_weather_gaps(src.weather, src.countries)


def capital_daily_atmosphere(spark: SparkSession, source_dir: str) -> DataFrame:
    """Per capital country and day, humidity, cloud cover and air pressure."""
    src = SourceSet(spark, source_dir)
    return weather_reports.capital_daily_atmosphere(src.weather, src.countries)


def capital_temperature_anomaly(spark: SparkSession, source_dir: str) -> DataFrame:
    """Per capital country and day, the temperature against the month's normal."""
    src = SourceSet(spark, source_dir)
    history = read_source(spark, src.path("weather_history"), "weather_history", WEATHER_HISTORY)
    return weather_reports.capital_temperature_anomaly(src.weather, history, src.countries)


def capital_weather_extremes(spark: SparkSession, source_dir: str) -> DataFrame:
    """Per country, the hottest, coldest, windiest and rainiest capital day of the range."""
    src = SourceSet(spark, source_dir)
    return weather_reports.capital_weather_extremes(
        features.daily_weather(src.weather, src.countries))


def weather_monthly_climate(spark: SparkSession, source_dir: str) -> DataFrame:
    """Monthly climate per country from its capital's daily weather."""
    src = SourceSet(spark, source_dir)
    return weather_reports.weather_monthly_climate(
        features.daily_weather(src.weather, src.countries))


def weather_repeated_readings(spark: SparkSession, source_dir: str) -> DataFrame:
    """Slots read more than once, with exact copies and the temperature spread."""
    return weather_reports.weather_repeated_readings(SourceSet(spark, source_dir).weather)


def weather_station_spread(spark: SparkSession, source_dir: str) -> DataFrame:
    """Slots read more than once, with each measure's spread across the readings."""
    return weather_reports.weather_station_spread(SourceSet(spark, source_dir).weather)


def temperature_case_lag_correlation(spark: SparkSession, source_dir: str) -> DataFrame:
    """Per country, correlation of capital temperature with cases 0, 7 and 14 days later."""
    src = SourceSet(spark, source_dir)
    return weather_reports.temperature_case_lag_correlation(
        _grid(src), src.lookup_table, features.daily_weather(src.weather, src.countries))


def humidity_case_lag_correlation(spark: SparkSession, source_dir: str) -> DataFrame:
    """Per country, correlation of capital humidity with cases 0, 7 and 14 days later."""
    src = SourceSet(spark, source_dir)
    return weather_reports.humidity_case_lag_correlation(
        _grid(src), src.lookup_table,
        weather_reports.capital_daily_atmosphere(src.weather, src.countries))


def temperature_quantiles_approx(spark: SparkSession, source_dir: str) -> DataFrame:
    """Approximate median and 90th percentile of temperature per city."""
    return weather_reports.temperature_quantiles_approx(SourceSet(spark, source_dir).weather)


def reporting_cities_approx(spark: SparkSession, source_dir: str) -> DataFrame:
    """Approximate number of distinct reporting cities per date."""
    return weather_reports.reporting_cities_approx(SourceSet(spark, source_dir).weather)


def heavy_hitter_cities(spark: SparkSession, source_dir: str) -> DataFrame:
    """Cities holding an outsized share of all readings, with their reading counts."""
    return weather_reports.heavy_hitter_cities(SourceSet(spark, source_dir).weather)


# Case and testing reports.

def _grid(src: SourceSet) -> DataFrame:
    return case_reports.spine_calendar_grid(src.covid19_basic_differences)


def calendar_features(spark: SparkSession, source_dir: str) -> DataFrame:
    """Weekend flag and season code of every case row."""
    return case_reports.calendar_features(SourceSet(spark, source_dir).covid19_basic_differences)


def spine_calendar_grid(spark: SparkSession, source_dir: str) -> DataFrame:
    """Every case-data country crossed with every day of the range, repeats collapsed."""
    return _grid(SourceSet(spark, source_dir))


def panel_missing_days(spark: SparkSession, source_dir: str) -> DataFrame:
    """Per country, range days without a case row, NULL-count days and zero days."""
    return case_reports.panel_missing_days(_grid(SourceSet(spark, source_dir)))


def cumulative_cases(spark: SparkSession, source_dir: str) -> DataFrame:
    """Running total of confirmed cases per country over the complete grid."""
    return case_reports.cumulative_cases(_grid(SourceSet(spark, source_dir)))


def corrected_daily_cases(spark: SparkSession, source_dir: str) -> DataFrame:
    """Daily counts per country with negative corrections taken off earlier days."""
    return case_reports.corrected_daily_cases(_grid(SourceSet(spark, source_dir)))


def rolling_cases(spark: SparkSession, source_dir: str) -> DataFrame:
    """Trailing seven-day mean of confirmed cases per country over the complete grid."""
    return case_reports.rolling_cases(_grid(SourceSet(spark, source_dir)))


def lagged_case_features(spark: SparkSession, source_dir: str) -> DataFrame:
    """Counts 1, 7 and 14 days earlier and week-over-week growth per country and day."""
    return case_reports.lagged_case_features(_grid(SourceSet(spark, source_dir)))


def negative_count_corrections(spark: SparkSession, source_dir: str) -> DataFrame:
    """Countries with negative daily counts (revisions), with their size and dates."""
    return case_reports.negative_count_corrections(
        SourceSet(spark, source_dir).covid19_basic_differences)


def case_doubling_time(spark: SparkSession, source_dir: str) -> DataFrame:
    """Per country and grid day, days since the case count was last at most half as high."""
    return case_reports.case_doubling_time(_grid(SourceSet(spark, source_dir)))


def case_peak_week(spark: SparkSession, source_dir: str) -> DataFrame:
    """Per country, the week of the range with the most confirmed cases and its share."""
    return case_reports.case_peak_week(_grid(SourceSet(spark, source_dir)))


def first_case_date(spark: SparkSession, source_dir: str) -> DataFrame:
    """First day with a positive count per country, with totals over all its rows."""
    return case_reports.first_case_date(SourceSet(spark, source_dir).covid19_basic_differences)


def epidemic_spread_weekly(spark: SparkSession, source_dir: str) -> DataFrame:
    """Per week of the range, countries with a first case that week and so far."""
    return case_reports.epidemic_spread_weekly(
        case_reports.first_case_date(SourceSet(spark, source_dir).covid19_basic_differences))


def early_growth_rate(spark: SparkSession, source_dir: str) -> DataFrame:
    """Exponential growth rate of cumulative cases over each country's first 30 days."""
    src = SourceSet(spark, source_dir)
    return case_reports.early_growth_rate(
        case_reports.cumulative_cases(_grid(src)),
        case_reports.first_case_date(src.covid19_basic_differences))


def weekday_reporting_effect(spark: SparkSession, source_dir: str) -> DataFrame:
    """Each weekday's share of a country's confirmed cases, to expose weekend dips."""
    return case_reports.weekday_reporting_effect(_grid(SourceSet(spark, source_dir)))


def cases_quantiles_approx(spark: SparkSession, source_dir: str) -> DataFrame:
    """Approximate median and 95th percentile of daily confirmed counts per country."""
    return case_reports.cases_quantiles_approx(
        SourceSet(spark, source_dir).covid19_basic_differences)


def positivity_rate(spark: SparkSession, source_dir: str) -> DataFrame:
    """Confirmed cases per test performed, per country and day."""
    src = SourceSet(spark, source_dir)
    return case_reports.positivity_rate(_grid(src), src.lookup_table, src.covid19_tests)


def tests_per_case_weekly(spark: SparkSession, source_dir: str) -> DataFrame:
    """Tests performed per confirmed case, per country and week of the range."""
    src = SourceSet(spark, source_dir)
    return case_reports.tests_per_case_weekly(
        case_reports.positivity_rate(_grid(src), src.lookup_table, src.covid19_tests))


def tests_fill_forward(spark: SparkSession, source_dir: str) -> DataFrame:
    """Test counts per grid day, days without one filled from the latest earlier figure."""
    src = SourceSet(spark, source_dir)
    return case_reports.tests_fill_forward(_grid(src), src.lookup_table, src.covid19_tests)


def country_period_totals(spark: SparkSession, source_dir: str) -> DataFrame:
    """Cases and tests per country over the range, with cases per 100,000 people."""
    src = SourceSet(spark, source_dir)
    return case_reports.country_period_totals(src.covid19_basic_differences, src.covid19_tests,
                                              src.lookup_table, src.countries)


def top_countries_per_capita(spark: SparkSession, source_dir: str) -> DataFrame:
    """The ten countries with the most cases per 100,000 people."""
    return case_reports.top_countries_per_capita(country_period_totals(spark, source_dir))


def weekly_case_rank(spark: SparkSession, source_dir: str) -> DataFrame:
    """Per country and week, cases per 100,000, the rank among countries and its change."""
    src = SourceSet(spark, source_dir)
    return case_reports.weekly_case_rank(_grid(src), src.lookup_table, src.countries)


def tests_performed_series(spark: SparkSession, source_dir: str) -> DataFrame:
    """The 'tests performed' series, one row per code and day."""
    return case_reports.tests_performed_series(SourceSet(spark, source_dir).covid19_tests)


def tests_double_reported(spark: SparkSession, source_dir: str) -> DataFrame:
    """Country-days reported under more than one testing series."""
    return case_reports.tests_double_reported(SourceSet(spark, source_dir).covid19_tests)


def tests_reporting_gaps(spark: SparkSession, source_dir: str) -> DataFrame:
    """Report days of the testing series per code, with mean and longest gaps."""
    return case_reports.tests_reporting_gaps(SourceSet(spark, source_dir).covid19_tests)


def tests_series_inventory(spark: SparkSession, source_dir: str) -> DataFrame:
    """Which testing series each code reports, over which dates and how often."""
    return case_reports.tests_series_inventory(SourceSet(spark, source_dir).covid19_tests)


# Static-source reports.

def key_crosswalk(spark: SparkSession, source_dir: str) -> DataFrame:
    """Country-level lookup names linked to the attributes table through the code."""
    src = SourceSet(spark, source_dir)
    return static_reports.crosswalk(src.lookup_table, src.countries)


def period_change(spark: SparkSession, source_dir: str) -> DataFrame:
    """Life-expectancy change from 1965 to 2015 per country, the years paired by name."""
    return features.life_change(SourceSet(spark, source_dir).life_expectancy)


def economy_snapshot(spark: SparkSession, source_dir: str) -> DataFrame:
    """Gini of the Gini year beside mortality and GDP per person of the economy year."""
    return features.economy_snapshot(SourceSet(spark, source_dir).economies)


def economy_year_dedup(spark: SparkSession, source_dir: str) -> DataFrame:
    """One economy-year row per country, repeats collapsed."""
    return static_reports.economy_year_dedup(SourceSet(spark, source_dir).economies)


def economy_period_change(spark: SparkSession, source_dir: str) -> DataFrame:
    """Change in GDP per person and under-5 mortality from 2016 to 2019 per country."""
    return static_reports.economy_period_change(SourceSet(spark, source_dir).economies)


def life_expectancy_trend(spark: SparkSession, source_dir: str) -> DataFrame:
    """Least-squares trend of life expectancy per country over all reported years."""
    return static_reports.life_expectancy_trend(SourceSet(spark, source_dir).life_expectancy)


def gdp_per_capita_series(spark: SparkSession, source_dir: str) -> DataFrame:
    """GDP per person for every country and year of the economy source."""
    return static_reports.gdp_per_capita_series(SourceSet(spark, source_dir).economies)


def latest_gini(spark: SparkSession, source_dir: str) -> DataFrame:
    """Most recent reported Gini coefficient per country up to 2019, with its year."""
    return static_reports.latest_gini(SourceSet(spark, source_dir).economies)


def share_of_total(spark: SparkSession, source_dir: str) -> DataFrame:
    """Each religion row's percentage of its country's positive population, long form."""
    return static_reports.religion_share_rows(SourceSet(spark, source_dir).religions)


def religion_totals(spark: SparkSession, source_dir: str) -> DataFrame:
    """Total positive population per country and year of the religion source."""
    return static_reports.religion_totals(SourceSet(spark, source_dir).religions)


def religion_pivot(spark: SparkSession, source_dir: str) -> DataFrame:
    """Religion populations as one row per country and year, a column per label."""
    return static_reports.religion_pivot(SourceSet(spark, source_dir).religions)


def dominant_religion(spark: SparkSession, source_dir: str) -> DataFrame:
    """The religion with the largest share of each country's population."""
    return static_reports.dominant_religion(
        static_reports.religion_share_rows(SourceSet(spark, source_dir).religions))


def religious_diversity(spark: SparkSession, source_dir: str) -> DataFrame:
    """Per country, the Gini-Simpson diversity and effective number of religions."""
    src = SourceSet(spark, source_dir)
    return static_reports.religious_diversity(
        features.religion_shares(src.religions, src.countries))


def share_sum_check(spark: SparkSession, source_dir: str) -> DataFrame:
    """Countries whose religion shares do not add up to about 100 percent."""
    src = SourceSet(spark, source_dir)
    return static_reports.share_sum_check(features.religion_shares(src.religions, src.countries))


def religion_share_trend(spark: SparkSession, source_dir: str) -> DataFrame:
    """Change of each religion's share between the census and projection years."""
    return static_reports.religion_share_trend(SourceSet(spark, source_dir).religions)


def _profile(src: SourceSet) -> DataFrame:
    return features.country_profile(src.lookup_table, src.countries, src.life_expectancy,
                                    src.economies)


def country_features(spark: SparkSession, source_dir: str) -> DataFrame:
    """One row per country-level name with all static features and religion shares."""
    src = SourceSet(spark, source_dir)
    return static_reports.country_features(
        _profile(src), features.religion_shares(src.religions, src.countries))


def static_feature_case_correlation(spark: SparkSession, source_dir: str) -> DataFrame:
    """Across countries, correlation of each static feature with cases per 100,000."""
    src = SourceSet(spark, source_dir)
    cross_section = static_reports.country_features(
        _profile(src), features.religion_shares(src.religions, src.countries))
    totals = case_reports.country_period_totals(src.covid19_basic_differences, src.covid19_tests,
                                                src.lookup_table, src.countries)
    return panel_reports.static_feature_case_correlation(cross_section, totals)


# Data-quality reports.

def source_validation(spark: SparkSession, source_dir: str) -> DataFrame:
    """Per source: rows read, rows missing a key part, rows sharing a key."""
    return quality.source_validation(SourceSet(spark, source_dir))


def unmatched_names(spark: SparkSession, source_dir: str) -> DataFrame:
    """Names and codes that find no partner in the panel's joins, with row counts."""
    return quality.unmatched_names(SourceSet(spark, source_dir))


def name_match_suggestions(spark: SparkSession, source_dir: str) -> DataFrame:
    """Known names close to those that find no partner in the panel's joins."""
    return quality.name_match_suggestions(SourceSet(spark, source_dir))


def coverage_report(spark: SparkSession, source_dir: str) -> DataFrame:
    """Per country, how many panel rows received each kind of feature."""
    src = SourceSet(spark, source_dir)
    return quality.coverage_report(build_panel(src, sort=False), src.covid19_basic_differences)


def distinct_names_approx(spark: SparkSession, source_dir: str) -> DataFrame:
    """Approximate distinct country names per source, to size the name matching."""
    return quality.distinct_names_approx(SourceSet(spark, source_dir))


def name_components(spark: SparkSession, source_dir: str) -> DataFrame:
    """Clusters of names and codes across all sources that denote one country."""
    return quality.name_components(SourceSet(spark, source_dir))


# Panel summaries and models.

def season_weekend_summary(spark: SparkSession, source_dir: str) -> DataFrame:
    """Mean daily confirmed count by season code and weekend flag."""
    return panel_reports.season_weekend_summary(
        build_panel(SourceSet(spark, source_dir), sort=False))


def feature_correlations(spark: SparkSession, source_dir: str) -> DataFrame:
    """Correlation of each panel feature with the confirmed count."""
    return panel_reports.feature_correlations(
        build_panel(SourceSet(spark, source_dir), sort=False))


def weekly_panel(spark: SparkSession, source_dir: str) -> DataFrame:
    """The panel rolled up to country-weeks."""
    return panel_reports.weekly_panel(build_panel(SourceSet(spark, source_dir), sort=False))


def panel_sample(spark: SparkSession, source_dir: str) -> DataFrame:
    """A seeded ten-percent sample of the stored panel."""
    src = SourceSet(spark, source_dir)
    stored = _stored(build_panel(src, sort=False), "panel_sample", "daily_panel")
    return panel_reports.panel_sample(stored)


def infection_model_ols(spark: SparkSession, source_dir: str) -> DataFrame:
    """Least-squares coefficients explaining confirmed counts by panel features."""
    return models.least_squares(build_panel(SourceSet(spark, source_dir), sort=False))


def infection_model_holdout(spark: SparkSession, source_dir: str) -> DataFrame:
    """Least-squares model fitted before October 2020, scored on the days after."""
    return models.least_squares_holdout(build_panel(SourceSet(spark, source_dir), sort=False))


def infection_model_poisson(spark: SparkSession, source_dir: str) -> DataFrame:
    """Poisson regression (log link) of confirmed counts on panel features."""
    return models.poisson_regression(build_panel(SourceSet(spark, source_dir), sort=False))


def country_clusters(spark: SparkSession, source_dir: str) -> DataFrame:
    """Countries grouped into clusters of similar static features."""
    return models.country_clusters(country_features(spark, source_dir))


def feature_imputation(spark: SparkSession, source_dir: str) -> DataFrame:
    """The panel with missing static and weather features filled in."""
    src = SourceSet(spark, source_dir)
    return models.impute_panel(build_panel(src, sort=False), _profile(src),
                               features.religion_shares(src.religions, src.countries))


# Stored, resumable jobs.

def panel_from_sources(spark: SparkSession, source_dir: str) -> DataFrame:
    """Run the staged panel job in a fresh job folder and return the stored panel."""
    return staged.run_panel_job(spark, source_dir, new_run_dir(spark, "panel_from_sources"))


def panel_refresh_upsert(spark: SparkSession, source_dir: str) -> DataFrame:
    """Store the panel of the early case rows, merge the later ones, return the result."""
    return staged.run_refresh_job(spark, source_dir, new_run_dir(spark, "panel_refresh"))


def panel_late_features(spark: SparkSession, source_dir: str) -> DataFrame:
    """Store the panel, then bring in test counts and readings that came later."""
    return staged.run_late_features_job(spark, source_dir, new_run_dir(spark, "late_features"))


def panel_csv_delivery(spark: SparkSession, source_dir: str, first: str = "20200122",
                       last: str = "20201109", path: str | None = None) -> DataFrame:
    """Deliver the panel from ``first`` to ``last`` (yyyyMMdd) as CSV files, read back.

    The files go to the new folder ``path``, by default one in the shared folder.
    """
    days = compact_date(first), compact_date(last)
    if days[0] > days[1]:
        raise ValueError(f"the first day, {first}, is after the last, {last}")
    path = path or f"{new_run_dir(spark, 'panel_csv')}/daily_panel"
    if table_exists(spark, path):
        raise TableExists(f"files already delivered at {path}")
    rows = build_panel(SourceSet(spark, source_dir), sort=False).filter(F.col("date").between(*days))
    return read_csv(spark, store_csv(rows, path), rows.schema)


# Streaming jobs: each drains its stream (files present now) and returns the result.

def _stream_dirs(spark: SparkSession, job: str) -> tuple[str, str]:
    run = new_run_dir(spark, job)
    return f"{run}/out", f"{run}/checkpoint"


def weather_stream_rollup(spark: SparkSession, source_dir: str) -> DataFrame:
    """Daily capital weather maintained from readings arriving as a stream."""
    from tessera.streaming import rollups, sources
    src = SourceSet(spark, source_dir)
    out, ckpt = _stream_dirs(spark, "weather_stream_rollup")
    readings = sources.read_stream(spark, src.path("weather"), "weather")
    return rollups.weather_stream_rollup(readings, src.countries, out, ckpt)


def tests_stream_series(spark: SparkSession, source_dir: str) -> DataFrame:
    """The 'tests performed' series maintained from test reports arriving as a stream."""
    from tessera.streaming import rollups, sources
    src = SourceSet(spark, source_dir)
    out, ckpt = _stream_dirs(spark, "tests_stream_series")
    reports = sources.read_stream(spark, src.path("covid19_tests"), "covid19_tests")
    return rollups.tests_stream_series(reports, out, ckpt)


def cases_stream_weekly_totals(spark: SparkSession, source_dir: str) -> DataFrame:
    """Weekly confirmed totals per country maintained from a stream of case rows."""
    from tessera.streaming import rollups, sources
    src = SourceSet(spark, source_dir)
    out, ckpt = _stream_dirs(spark, "cases_stream_weekly_totals")
    cases = sources.read_stream(spark, src.path("covid19_basic_differences"),
                                "covid19_basic_differences")
    return rollups.cases_stream_weekly_totals(cases, out, ckpt)


def cases_stream_panel(spark: SparkSession, source_dir: str) -> DataFrame:
    """Stored feature tables first, then the case stream enriched against them."""
    from tessera.streaming import enrich, sources
    src = SourceSet(spark, source_dir)
    run = new_run_dir(spark, "cases_stream_panel")
    stages = staged.stored_features(src, f"{run}/features")
    cases = sources.read_stream(spark, src.path("covid19_basic_differences"),
                                "covid19_basic_differences")
    return enrich.cases_stream_panel(cases, src.covid19_tests, stages, f"{run}/out",
                                     f"{run}/checkpoint")


def epidemic_waves(spark: SparkSession, source_dir: str) -> DataFrame:
    """Each country's epidemic curve split into phases of steady growth or decline."""
    return epidemics.epidemic_waves(corrected_daily_cases(spark, source_dir))


def case_fixed_effects(spark: SparkSession, source_dir: str) -> DataFrame:
    """Effects of tests and weather on daily counts, without country and date effects."""
    return epidemics.case_fixed_effects(build_panel(SourceSet(spark, source_dir), sort=False))
