"""The country-by-day panel: every case row with calendar codes and features."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tessera.functions import season_code, weekend_flag
from tessera.plans.config import DEFAULT, PanelConfig
from tessera.plans.features import COUNTRY_PROFILE_SQL, DAILY_WEATHER_SQL, RELIGION_SHARES_SQL
from tessera.sources.schemas import PANEL_COLUMNS, RELIGION_LABELS, share_column

PROFILE_FEATURES = ("population", "population_density", "GDP_per_capita_2019",
                    "Gini_2016", "life_exp_difference", "median_age_2018",
                    "Mortality_under5_2019")
WEATHER_FEATURES = ("Avg_daily_temp", "max_wind", "Number_of_rainy_hours")


def tests_series(covid19_tests: DataFrame, cfg: PanelConfig = DEFAULT) -> DataFrame:
    """Rows of the one testing series the panel uses, as stored."""
    return (covid19_tests.filter(F.col("entity") == cfg.test_entity)
            .select("ISO", "date", "tests_performed"))


def assemble_panel(cases: DataFrame, tests: DataFrame, profile: DataFrame,
                   shares: DataFrame, weather: DataFrame,
                   cfg: PanelConfig = DEFAULT, sort: bool = True) -> DataFrame:
    """Attach the features to every case row.

    ``cases`` keeps every row. The profile joins on the case-data name and
    supplies the code the other three joins use. The per-country shares join
    before the per-day tables so that the two (code, date) joins run back to
    back on one partitioning. Extra matches repeat a case row; no match
    leaves NULLs. Left outer joins from the case rows commute, so this order
    gives the same rows as any other.
    """
    prof = profile.select(F.col("country_lt").alias("_p_country"), F.col("iso3").alias("_iso3"),
                          *PROFILE_FEATURES)
    shr = shares.select(F.col("iso3").alias("_s_iso3"),
                        *[share_column(label) for label in RELIGION_LABELS])
    tst = tests.select(F.col("ISO").alias("_t_iso3"), F.col("date").alias("_t_date"),
                       "tests_performed")
    wth = weather.select(F.col("iso3").alias("_w_iso3"), F.col("date").alias("_w_date"),
                         *WEATHER_FEATURES)
    df = cases.select("country", "date", "confirmed")
    df = df.join(prof, df["country"] == prof["_p_country"], "left")
    df = df.join(shr, df["_iso3"] == shr["_s_iso3"], "left")
    df = df.join(tst, (df["_iso3"] == tst["_t_iso3"]) & (df["date"] == tst["_t_date"]), "left")
    df = df.join(wth, (df["_iso3"] == wth["_w_iso3"]) & (df["date"] == wth["_w_date"]), "left")
    calendar = {"weekend": weekend_flag(F.col("date")), "season": season_code(F.col("date"))}
    out = df.select(*[calendar[c].alias(c) if c in calendar else F.col(c) for c in PANEL_COLUMNS])
    if sort:
        out = sort_by_country(out)
    return out


def sort_by_country(panel: DataFrame) -> DataFrame:
    """Ascending by country, NULLs first.

    The date is a tiebreaker: the range partitioning of the sort can then
    cut a country holding a large part of the rows into several partitions
    instead of handing all of them to one task.
    """
    return panel.orderBy(F.col("country").asc_nulls_first(), F.col("date").asc_nulls_first())


# Reference SQL (DuckDB dialect) for the panel: what is known per country and
# what is known per country and day, both attached to the case rows.
UNSORTED_PANEL_SQL = f"""
WITH fixed AS (
    SELECT * FROM ({COUNTRY_PROFILE_SQL})
    LEFT JOIN (SELECT * EXCLUDE (country) FROM ({RELIGION_SHARES_SQL})) USING (iso3)
), daily AS (
    SELECT * FROM (SELECT ISO AS iso3, date, tests_performed FROM covid19_tests
                   WHERE entity = 'tests performed')
    FULL JOIN (SELECT * EXCLUDE (country) FROM ({DAILY_WEATHER_SQL})) USING (iso3, date)
)
SELECT cases.country, cases.date,
       coalesce((isodow(cases.date) > 5)::INTEGER, 0) AS weekend,
       coalesce(((month(cases.date) + 9) % 12 // 3)::INTEGER, 3) AS season,
       {", ".join(PANEL_COLUMNS[4:])}
FROM covid19_basic_differences AS cases
LEFT JOIN fixed ON fixed.country_lt = cases.country
LEFT JOIN daily ON daily.iso3 = fixed.iso3 AND daily.date = cases.date
"""

DAILY_PANEL_SQL = f"{UNSORTED_PANEL_SQL} ORDER BY cases.country NULLS FIRST"
