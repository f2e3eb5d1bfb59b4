"""Schemas the jobs rely on.

Each source is declared with the columns the jobs read and their types; a
source may carry more columns, which are ignored. Every column is nullable:
no source declares or enforces a key, so the intended keys below are only
checked by the validation report.
"""

from __future__ import annotations

from pyspark.sql import types as T

SOURCE_SCHEMAS: dict[str, T.StructType] = {
    "lookup_table": T.StructType([
        T.StructField("country", T.StringType()),
        T.StructField("iso3", T.StringType()),
        T.StructField("province", T.StringType()),
    ]),
    "countries": T.StructType([
        T.StructField("country", T.StringType()),
        T.StructField("iso3", T.StringType()),
        T.StructField("capital_city", T.StringType()),
        T.StructField("population", T.LongType()),
        T.StructField("population_density", T.DoubleType()),
        T.StructField("median_age_2018", T.DoubleType()),
    ]),
    "life_expectancy": T.StructType([
        T.StructField("country", T.StringType()),
        T.StructField("iso3", T.StringType()),
        T.StructField("year", T.IntegerType()),
        T.StructField("life_expectancy", T.DoubleType()),
    ]),
    "economies": T.StructType([
        T.StructField("country", T.StringType()),
        T.StructField("year", T.IntegerType()),
        T.StructField("GDP", T.DoubleType()),
        T.StructField("population", T.LongType()),
        T.StructField("gini", T.DoubleType()),
        # The source spells the under-5 mortality column this way.
        T.StructField("mortaliy_under5", T.DoubleType()),
    ]),
    "religions": T.StructType([
        T.StructField("country", T.StringType()),
        T.StructField("year", T.IntegerType()),
        T.StructField("religion", T.StringType()),
        T.StructField("population", T.LongType()),
    ]),
    "weather": T.StructType([
        T.StructField("city", T.StringType()),
        T.StructField("date", T.DateType()),
        T.StructField("hour", T.IntegerType()),
        T.StructField("temp", T.DoubleType()),
        T.StructField("rain", T.DoubleType()),
        T.StructField("gust", T.DoubleType()),
        T.StructField("wind", T.DoubleType()),
        T.StructField("humidity", T.IntegerType()),
        T.StructField("cloud", T.IntegerType()),
        T.StructField("pressure", T.DoubleType()),
    ]),
    "covid19_basic_differences": T.StructType([
        T.StructField("country", T.StringType()),
        T.StructField("date", T.DateType()),
        T.StructField("confirmed", T.LongType()),
    ]),
    "covid19_tests": T.StructType([
        T.StructField("ISO", T.StringType()),
        T.StructField("date", T.DateType()),
        T.StructField("entity", T.StringType()),
        T.StructField("tests_performed", T.LongType()),
    ]),
}

# Intended grain of each source; a NULL province marks a country-level row.
SOURCE_KEYS: dict[str, tuple[str, ...]] = {
    "lookup_table": ("country", "province"),
    "countries": ("iso3",),
    "life_expectancy": ("country", "year"),
    "economies": ("country", "year"),
    "religions": ("country", "year", "religion"),
    "weather": ("city", "date", "hour"),
    "covid19_basic_differences": ("country", "date"),
    "covid19_tests": ("ISO", "date", "entity"),
}

# Key columns allowed to be NULL (a NULL province is the whole country).
NULLABLE_KEY_PARTS: dict[str, tuple[str, ...]] = {"lookup_table": ("province",)}


# Readings from before the range, an optional source that the panel does not need.
WEATHER_HISTORY = T.StructType(SOURCE_SCHEMAS["weather"].fields[:4])


def ddl(schema: T.StructType) -> str:
    """The schema as a DDL string, for messages and SQL casts."""
    return ", ".join(f"{f.name} {f.dataType.simpleString()}" for f in schema.fields)


# Output schemas of the feature tables and the panel, in column order.
COUNTRY_PROFILE_SCHEMA = T.StructType([
    T.StructField("country_lt", T.StringType()),
    T.StructField("iso3", T.StringType()),
    T.StructField("country_countries", T.StringType()),
    T.StructField("population_density", T.DoubleType()),
    T.StructField("population", T.LongType()),
    T.StructField("median_age_2018", T.DoubleType()),
    T.StructField("life_exp_difference", T.DoubleType()),
    T.StructField("Gini_2016", T.DoubleType()),
    T.StructField("Mortality_under5_2019", T.DoubleType()),
    T.StructField("GDP_per_capita_2019", T.DoubleType()),
])

# Religion labels that get a share column, in the feature table's order.
RELIGION_LABELS = (
    "Islam", "Christianity", "Unaffiliated Religions", "Hinduism",
    "Buddhism", "Folk Religions", "Other Religions", "Judaism",
)


def share_column(label: str) -> str:
    """Share column name of a religion label, e.g. 'Folk_Religions_share'."""
    return label.replace(" ", "_") + "_share"


RELIGION_SHARES_SCHEMA = T.StructType(
    [T.StructField("country", T.StringType()), T.StructField("iso3", T.StringType())]
    + [T.StructField(share_column(label), T.DoubleType()) for label in RELIGION_LABELS])

DAILY_WEATHER_SCHEMA = T.StructType([
    T.StructField("country", T.StringType()),
    T.StructField("iso3", T.StringType()),
    T.StructField("date", T.DateType()),
    T.StructField("max_wind", T.DoubleType()),
    T.StructField("Avg_daily_temp", T.DoubleType()),
    T.StructField("Number_of_rainy_hours", T.LongType()),
])

PANEL_COLUMNS = (
    "country", "date", "weekend", "season", "confirmed", "tests_performed",
    "population", "population_density", "GDP_per_capita_2019", "Gini_2016",
    "life_exp_difference", "median_age_2018", "Mortality_under5_2019",
    *sorted(share_column(label) for label in RELIGION_LABELS),
    "Avg_daily_temp", "max_wind", "Number_of_rainy_hours",
)
