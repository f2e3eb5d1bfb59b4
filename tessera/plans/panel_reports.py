"""Summaries of the panel for modelling."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tessera.functions import week_start
from tessera.plans.case_reports import COUNTRY_PERIOD_TOTALS_SQL
from tessera.plans.static_reports import COUNTRY_FEATURES_SQL
from tessera.sources.schemas import PANEL_COLUMNS

FEATURES = tuple(c for c in PANEL_COLUMNS if c not in ("country", "date", "confirmed"))

# Numeric columns of the country cross-section: profile measures and religion shares.
STATIC_FEATURES = (
    "population_density", "population", "median_age_2018", "life_exp_difference", "Gini_2016",
    "Mortality_under5_2019", "GDP_per_capita_2019", "Islam_share", "Christianity_share",
    "Unaffiliated_Religions_share", "Hinduism_share", "Buddhism_share", "Folk_Religions_share",
    "Other_Religions_share", "Judaism_share")


def season_weekend_summary(panel: DataFrame) -> DataFrame:
    """Mean daily confirmed count per (season, weekend)."""
    return (panel.filter(F.col("confirmed").isNotNull()).groupBy("season", "weekend")
            .agg(F.count(F.lit(1)).alias("panel_rows"),
                 F.sum("confirmed").alias("total_confirmed"))
            .select("season", "weekend", "panel_rows", "total_confirmed",
                    (F.col("total_confirmed") / F.col("panel_rows")).alias("mean_confirmed")))


def _correlations(df: DataFrame, target: str, features) -> DataFrame:
    """Pearson correlation of each of ``features`` with ``target`` over ``df``.

    The rows are unpivoted to (feature, x, y) and grouped by feature: four
    aggregates (count, covariance, two variances) over the rows where both
    values are present, combined per task before one small shuffle of at
    most one row per feature and task. The correlation is NULL with fewer
    than two pairs or a constant side; features without a pair get n = 0.
    """
    y = F.col(target).cast("double")
    pairs = F.explode(F.array(*[
        F.struct(F.lit(name).alias("feature"), F.col(name).cast("double").alias("x"))
        for name in features])).alias("p")
    long = (df.filter(F.col(target).isNotNull())
            .select(y.alias("y"), pairs)
            .select("p.feature", "p.x", "y")
            .filter(F.col("x").isNotNull()))
    stats = long.groupBy("feature").agg(
        F.count(F.lit(1)).alias("n"), F.covar_samp("x", "y").alias("c"),
        F.var_samp("x").alias("vx"), F.var_samp("y").alias("vy"))
    corr = F.when((F.col("n") >= 2) & (F.col("vx") > 0) & (F.col("vy") > 0),
                  F.try_divide(F.col("c"), F.sqrt(F.col("vx") * F.col("vy"))))
    names = df.sparkSession.createDataFrame([(f,) for f in features], "feature string")
    joined = names.join(stats, "feature", "left")
    return joined.select("feature", F.coalesce(F.col("n"), F.lit(0)).cast("bigint").alias("n"),
                         corr.alias("correlation"))


def feature_correlations(panel: DataFrame) -> DataFrame:
    """Pearson correlation of each panel feature with the daily confirmed count."""
    return _correlations(panel, "confirmed", FEATURES)


def static_feature_case_correlation(country_features: DataFrame,
                                    totals: DataFrame) -> DataFrame:
    """Across countries, correlation of each static feature with cases per 100,000.

    ``country_features`` holds the profile with religion shares (one row per
    country-level lookup row), ``totals`` the range totals per case-data
    country as :func:`case_reports.country_period_totals` returns them. Every
    static feature depends only on the country's code, so the two meet on
    the code; exact repeats of a profile row are collapsed first so that a
    repeated lookup row does not count a country twice. Countries without a
    rate (no code or no positive population) are left out. Unlike
    :func:`feature_correlations`, each country counts once however many days
    it reported.
    """
    profile = (country_features.filter(F.col("iso3").isNotNull())
               .select("iso3", *STATIC_FEATURES).distinct())
    rates = totals.filter(F.col("cases_per_100k").isNotNull()).select("code", "cases_per_100k")
    both = rates.join(profile, rates["code"] == profile["iso3"], "inner")
    return _correlations(both, "cases_per_100k", STATIC_FEATURES)


def weekly_panel(panel: DataFrame) -> DataFrame:
    """Panel rows rolled up to country-weeks (weeks start on Monday)."""
    return (panel.filter(F.col("date").isNotNull())
            .groupBy("country", week_start(F.col("date")).alias("week_start"))
            .agg(F.count(F.lit(1)).alias("panel_rows"),
                 F.sum("confirmed").alias("confirmed"),
                 F.sum("tests_performed").alias("tests_performed"),
                 F.avg("Avg_daily_temp").alias("avg_temp"),
                 F.max("max_wind").alias("max_wind"),
                 F.sum("Number_of_rainy_hours").cast("bigint").alias("rainy_hours")))


def panel_sample(panel: DataFrame, fraction: float = 0.1, seed: int = 7) -> DataFrame:
    """Keep each panel row independently with probability ``fraction``.

    The draw hashes the seed, the row's values and, for rows that repeat, the
    number of the repeat. It does not depend on files or partitions. A country's
    share varies around ``fraction`` as independent draws do.
    """
    counted = panel.groupBy(*panel.columns).agg(F.count(F.lit(1)).alias("_times"))
    each = counted.withColumn("_repeat", F.explode(F.sequence(F.lit(1).cast("long"), F.col("_times"))))
    draw = F.pmod(F.xxhash64(F.lit(seed), *panel.columns, "_repeat"), F.lit(1_000_000))
    return each.filter(draw < F.lit(fraction * 1_000_000)).select(*panel.columns)


def _panel_sql_unsorted() -> str:
    from tessera.plans.panel import UNSORTED_PANEL_SQL
    return UNSORTED_PANEL_SQL


SEASON_WEEKEND_SUMMARY_SQL = f"""
SELECT season, weekend, CAST(count(*) AS BIGINT) AS panel_rows,
       CAST(sum(confirmed) AS BIGINT) AS total_confirmed,
       CAST(sum(confirmed) AS DOUBLE) / count(*) AS mean_confirmed
FROM ({_panel_sql_unsorted()}) WHERE confirmed IS NOT NULL GROUP BY season, weekend
"""

WEEKLY_PANEL_SQL = f"""
SELECT country, CAST(date - CAST(isodow(date) - 1 AS INTEGER) AS DATE) AS week_start,
       CAST(count(*) AS BIGINT) AS panel_rows, CAST(sum(confirmed) AS BIGINT) AS confirmed,
       CAST(sum(tests_performed) AS BIGINT) AS tests_performed,
       avg(Avg_daily_temp) AS avg_temp, max(max_wind) AS max_wind,
       CAST(sum(Number_of_rainy_hours) AS BIGINT) AS rainy_hours
FROM ({_panel_sql_unsorted()}) WHERE date IS NOT NULL GROUP BY 1, 2
"""


def _correlations_sql() -> str:
    parts = []
    for name in FEATURES:
        parts.append(f"""
SELECT '{name}' AS feature,
       CAST(count(CASE WHEN {name} IS NOT NULL AND confirmed IS NOT NULL THEN 1 END) AS BIGINT)
           AS n,
       CASE WHEN count(CASE WHEN {name} IS NOT NULL AND confirmed IS NOT NULL THEN 1 END) >= 2
             AND var_samp(CASE WHEN confirmed IS NOT NULL THEN CAST({name} AS DOUBLE) END) > 0
             AND var_samp(CASE WHEN {name} IS NOT NULL THEN CAST(confirmed AS DOUBLE) END) > 0
            THEN corr(CAST(confirmed AS DOUBLE), CAST({name} AS DOUBLE)) END AS correlation
FROM p""")
    return f"WITH p AS ({_panel_sql_unsorted()})" + "\nUNION ALL\n".join(parts)


FEATURE_CORRELATIONS_SQL = _correlations_sql()


def _static_correlations_sql() -> str:
    columns = ", ".join(STATIC_FEATURES)
    parts = []
    for name in STATIC_FEATURES:
        pair = f"{name} IS NOT NULL"
        parts.append(f"""
SELECT '{name}' AS feature, CAST(count(CASE WHEN {pair} THEN 1 END) AS BIGINT) AS n,
       CASE WHEN count(CASE WHEN {pair} THEN 1 END) >= 2
             AND var_samp(CAST({name} AS DOUBLE)) > 0
             AND var_samp(CASE WHEN {pair} THEN cases_per_100k END) > 0
            THEN corr(cases_per_100k, CAST({name} AS DOUBLE)) END AS correlation
FROM c""")
    return f"""WITH f AS (
    SELECT DISTINCT iso3, {columns} FROM ({COUNTRY_FEATURES_SQL}) WHERE iso3 IS NOT NULL
), t AS (
    SELECT code, cases_per_100k FROM ({COUNTRY_PERIOD_TOTALS_SQL}) WHERE cases_per_100k IS NOT NULL
), c AS (SELECT t.cases_per_100k, f.* FROM t JOIN f ON t.code = f.iso3)
""" + "\nUNION ALL\n".join(parts)


STATIC_FEATURE_CASE_CORRELATION_SQL = _static_correlations_sql()
