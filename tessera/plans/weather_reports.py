"""Reports on the sub-daily weather readings.

Reports start from one aggregation of the readings per city and day (or per
city, or per date), combined per map task before the shuffle, so a busy city
name with many stations costs no more shuffle than a quiet one. Only the
reports on repeated readings shuffle the readings themselves.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from tessera.functions import month_start
from tessera.operators import daily_rollup
from tessera.plans.config import DEFAULT, PanelConfig
from tessera.plans.case_reports import country_codes
from tessera.plans.features import (
    CAPITAL_COUNTRY_MAP_SQL, DAILY_WEATHER_SQL, capital_country_map, capital_readings, city_days)


def city_daily_weather(weather: DataFrame, cfg: PanelConfig = DEFAULT) -> DataFrame:
    """Daily weather of every city, capital or not, by the capital table's rules."""
    return city_days(weather, cfg).select(
        "city", "date", "avg_temp", "max_wind", "rainy_hours", "readings")


def daytime_temperature(weather: DataFrame, cfg: PanelConfig = DEFAULT) -> DataFrame:
    """Mean daytime temperature per city and day in the panel's range."""
    daytime = weather.filter(F.col("hour").isin(*cfg.daytime_hours))
    return (daily_rollup(daytime, start=cfg.start, end=cfg.end,
                         daytime_hours=cfg.daytime_hours)
            .select("city", "date", "avg_temp",
                    F.col("daytime_readings")))


def rainy_hours(weather: DataFrame, cfg: PanelConfig = DEFAULT) -> DataFrame:
    """Hours of rain per city and day in the panel's range (3 per rainy reading)."""
    rolled = weather.filter(F.col("date").between(F.lit(cfg.start), F.lit(cfg.end)))
    return rolled.groupBy("city", "date").agg(
        (F.count_if(F.col("rain") > 0) * F.lit(cfg.hours_per_reading)).cast("bigint")
        .alias("rainy_hours"))


def daily_max_gust(weather: DataFrame) -> DataFrame:
    """Strongest gust per city and day over all readings and dates."""
    return weather.groupBy("city", "date").agg(
        F.max("gust").alias("max_gust"), F.count(F.lit(1)).alias("readings"))


def night_only_days(weather: DataFrame, countries: DataFrame,
                    cfg: PanelConfig = DEFAULT) -> DataFrame:
    """Capital-city days in range with readings but none at daytime hours."""
    daytime = F.col("hour").isin(*cfg.daytime_hours)
    return (capital_readings(weather, countries)
            .filter(F.col("date").between(F.lit(cfg.start), F.lit(cfg.end)))
            .groupBy("city", "date")
            .agg(F.count(F.lit(1)).alias("readings"),
                 F.count_if(daytime).alias("_daytime"),
                 F.array_sort(F.collect_set("hour")).alias("hours"))
            .filter(F.col("_daytime") == 0)
            .select("city", "date", "readings", "hours"))


def capital_weather_gaps(weather: DataFrame, countries: DataFrame,
                         cfg: PanelConfig = DEFAULT) -> DataFrame:
    """Per country: capital days in range with daytime readings, night-only, or none."""
    span = (cfg.end - cfg.start).days + 1
    per_day = daily_rollup(capital_readings(weather, countries), start=cfg.start, end=cfg.end,
                           daytime_hours=cfg.daytime_hours)
    per_city = per_day.groupBy("city").agg(
        F.count_if(F.col("daytime_readings") > 0).alias("days_with_daytime"),
        F.count_if(F.col("daytime_readings") == 0).alias("days_night_only"))
    base = countries.filter(F.col("capital_city").isNotNull()).select("country", "capital_city")
    joined = base.join(per_city, base["capital_city"] == per_city["city"], "left")
    with_day = F.coalesce(F.col("days_with_daytime"), F.lit(0)).cast("bigint")
    night = F.coalesce(F.col("days_night_only"), F.lit(0)).cast("bigint")
    return joined.select(
        "country", "capital_city", with_day.alias("days_with_daytime"),
        night.alias("days_night_only"),
        (F.lit(span) - with_day - night).cast("bigint").alias("days_without_readings"))


def weather_monthly_climate(daily: DataFrame) -> DataFrame:
    """Monthly climate per country from the daily capital weather table."""
    return (daily.groupBy("country", month_start(F.col("date")).alias("month"))
            .agg(F.min("iso3").alias("iso3"), F.count(F.lit(1)).alias("days"),
                 F.avg("Avg_daily_temp").alias("avg_temp"),
                 F.sum("Number_of_rainy_hours").cast("bigint").alias("rainy_hours"),
                 F.max("max_wind").alias("max_wind"))
            .select("country", "iso3", "month", "days", "avg_temp", "rainy_hours", "max_wind"))


def _earliest_extreme(value, largest: bool, positive_only: bool = False):
    """(key, date) of the extreme value, earliest date on a tie, as a ``min`` aggregate."""
    key = -value if largest else value
    keep = value > 0 if positive_only else value.isNotNull()
    return F.min(F.when(keep, F.struct(key.alias("k"), F.col("date").alias("d"))))


def capital_daily_atmosphere(weather: DataFrame, countries: DataFrame,
                             cfg: PanelConfig = DEFAULT) -> DataFrame:
    """Humidity, cloud cover and air pressure per capital country and day.

    The capital days are those of the daily weather table: readings of the
    range, days with at least one daytime reading, capitals matched by name
    with one country per capital. ``avg_humidity`` and ``avg_cloud`` average
    the daytime readings, ``avg_pressure`` and ``pressure_range`` (largest
    minus smallest) use every reading of the day; NULL readings are skipped.
    One aggregation per city and day, combined per map task, before the
    join with the capitals, as in the daily weather table.
    """
    daytime = F.col("hour").isin(*cfg.daytime_hours)
    days = (capital_readings(weather, countries)
            .filter(F.col("date").between(F.lit(cfg.start), F.lit(cfg.end)))
            .groupBy("city", "date")
            .agg(F.avg(F.when(daytime, F.col("humidity"))).alias("avg_humidity"),
                 F.avg(F.when(daytime, F.col("cloud"))).alias("avg_cloud"),
                 F.avg("pressure").alias("avg_pressure"),
                 (F.max("pressure") - F.min("pressure")).alias("pressure_range"),
                 F.count_if(daytime).alias("_daytime"))
            .filter(F.col("_daytime") > 0))
    capitals = capital_country_map(countries)
    return (days.join(capitals, days["city"] == capitals["capital_city"], "inner")
            .select("country", "iso3", "date", "avg_humidity", "avg_cloud", "avg_pressure",
                    "pressure_range"))


def capital_temperature_anomaly(weather: DataFrame, history: DataFrame, countries: DataFrame,
                                cfg: PanelConfig = DEFAULT) -> DataFrame:
    """How far each capital's day was from normal for its calendar month.

    The normal is the mean over all earlier days of that month, in any year
    before the range's, of their daytime mean temperatures; every day weighs the
    same, however many stations report. A capital without earlier readings in a
    month has no normal. Both sides are reduced to one row per city and day, and
    the history to one per city and month, before they meet.
    """
    month = F.month("date").alias("month")
    normal = (capital_readings(history, countries)
              .filter((F.col("date") < F.trunc(F.lit(cfg.start), "year"))
                      & F.col("hour").isin(*cfg.daytime_hours) & F.col("temp").isNotNull())
              .groupBy("city", "date").agg(F.avg("temp").alias("temp"))
              .groupBy("city", month).agg(F.avg("temp").alias("normal_temp"),
                                          F.count(F.lit(1)).alias("normal_days")))
    days = city_days(capital_readings(weather, countries), cfg).select("city", "date", "avg_temp", month)
    capitals = capital_country_map(countries).withColumnRenamed("capital_city", "city")
    return (days.join(normal, ["city", "month"], "left").join(capitals, "city")
            .select("country", "iso3", "date", "avg_temp", "normal_temp",
                    F.coalesce("normal_days", F.lit(0).cast("bigint")).alias("normal_days"),
                    (F.col("avg_temp") - F.col("normal_temp")).alias("temp_anomaly")))


def capital_weather_extremes(daily: DataFrame) -> DataFrame:
    """Per country, the hottest, coldest, windiest and rainiest capital day of the range.

    From the daily capital weather table: the day with the highest and the
    lowest daytime mean temperature, the strongest gust and the most rainy
    hours, each with its value, the earliest such day on a tie. A measure
    with no value on any day gives NULLs; so do rainy hours when no day had
    rain. Each pick is a ``min`` over (value, date) pairs, one aggregation
    per country combined per map task, so no window or sort over a
    country's days is needed.
    """
    temp, wind = F.col("Avg_daily_temp"), F.col("max_wind")
    rain = F.col("Number_of_rainy_hours")
    per_country = daily.groupBy("country").agg(
        F.min("iso3").alias("iso3"), F.count(F.lit(1)).alias("days"),
        _earliest_extreme(temp, largest=True).alias("_hot"),
        _earliest_extreme(temp, largest=False).alias("_cold"),
        _earliest_extreme(wind, largest=True).alias("_wind"),
        _earliest_extreme(rain, largest=True, positive_only=True).alias("_rain"))
    return per_country.select(
        "country", "iso3", F.col("days").cast("bigint").alias("days"),
        F.col("_hot.d").alias("hottest_date"), (-F.col("_hot.k")).alias("max_temp"),
        F.col("_cold.d").alias("coldest_date"), F.col("_cold.k").alias("min_temp"),
        F.col("_wind.d").alias("windiest_date"), (-F.col("_wind.k")).alias("max_wind"),
        F.col("_rain.d").alias("rainiest_date"),
        (-F.col("_rain.k")).cast("bigint").alias("max_rainy_hours"))


def repeated_slots(weather: DataFrame) -> DataFrame:
    """The readings of slots (city, date, hour) that were read more than once.

    Most slots are read once, so combining readings before the shuffle would keep
    a wide row of partial results for each, more than a task's memory holds. Every
    reading is shuffled once as it is, and only those of repeated slots go on.
    """
    readings = F.count(F.lit(1)).over(Window.partitionBy("city", "date", "hour"))
    return weather.withColumn("_readings", readings).filter(F.col("_readings") > 1).drop("_readings")


def weather_repeated_readings(weather: DataFrame) -> DataFrame:
    """Slots (city, date, hour) with several readings, and whether they agree.

    Exact copies are first collapsed over all columns (NULL equal to NULL).
    """
    columns = weather.columns
    copies = repeated_slots(weather).groupBy(*columns).agg(F.count(F.lit(1)).alias("_copies"))
    return (copies.groupBy("city", "date", "hour")
            .agg(F.sum("_copies").alias("readings"),
                 F.count(F.lit(1)).alias("_distinct"),
                 (F.max("temp") - F.min("temp")).alias("temp_spread"))
            .select("city", "date", "hour", "readings",
                    (F.col("readings") - F.col("_distinct")).alias("exact_repeats"),
                    "temp_spread"))


# Measures read at every weather slot, compared across repeated readings.
SLOT_MEASURES = ("temp", "rain", "gust", "wind", "humidity", "cloud", "pressure")


def weather_station_spread(weather: DataFrame,
                           measures: tuple[str, ...] = SLOT_MEASURES) -> DataFrame:
    """Slots read more than once, with the spread of every measure across the readings.

    Several stations can report under one city name; their readings of one
    slot should agree. Per measure, the spread is the largest minus the
    smallest non-NULL value (NULL when none is present), and a measure is
    partly missing when some readings hold it and others do not.
    """
    aggs = [F.count(F.lit(1)).alias("readings")]
    for m in measures:
        aggs += [F.max(m).alias(f"_max_{m}"), F.min(m).alias(f"_min_{m}"),
                 F.count(m).alias(f"_n_{m}")]
    slots = repeated_slots(weather).groupBy("city", "date", "hour").agg(*aggs)
    spreads = {m: (F.col(f"_max_{m}") - F.col(f"_min_{m}")).cast("double") for m in measures}
    disagreeing = sum((F.coalesce(spreads[m], F.lit(0.0)) > 0).cast("int") for m in measures)
    partly = sum(((F.col(f"_n_{m}") > 0) & (F.col(f"_n_{m}") < F.col("readings"))).cast("int")
                 for m in measures)
    return slots.select("city", "date", "hour", "readings",
                        *[spreads[m].alias(f"{m}_spread") for m in measures],
                        disagreeing.alias("measures_disagreeing"),
                        partly.alias("measures_partly_missing"))


def temperature_case_lag_correlation(grid: DataFrame, lookup_table: DataFrame,
                                     daily: DataFrame,
                                     lags: tuple[int, ...] = (0, 7, 14)) -> DataFrame:
    """Per country and lag, correlation of capital temperature with later case counts.

    ``daily`` is the daily weather table; the measure is its daytime mean
    temperature. See :func:`weather_case_lag_correlation`.
    """
    return weather_case_lag_correlation(grid, lookup_table, daily, "Avg_daily_temp", lags)


def humidity_case_lag_correlation(grid: DataFrame, lookup_table: DataFrame,
                                  atmosphere: DataFrame,
                                  lags: tuple[int, ...] = (0, 7, 14)) -> DataFrame:
    """Per country and lag, correlation of capital humidity with later case counts.

    ``atmosphere`` is :func:`capital_daily_atmosphere`'s table; the measure
    is its daytime mean humidity. See :func:`weather_case_lag_correlation`.
    """
    return weather_case_lag_correlation(grid, lookup_table, atmosphere, "avg_humidity", lags)


def weather_case_lag_correlation(grid: DataFrame, lookup_table: DataFrame,
                                 daily: DataFrame, measure: str,
                                 lags: tuple[int, ...] = (0, 7, 14)) -> DataFrame:
    """Per country and lag, correlation of a capital's daily measure with later cases.

    Infections show up in the counts days after exposure, so the measure
    of day d (a column of ``daily``, keyed by ``iso3`` and ``date``) is
    paired with the grid's confirmed count of day d + lag. A case-data name
    takes the least code of its country-level lookup rows, and the measure
    is the daily table's value for that code and day (the mean if several
    capitals share a code). The complete
    grid has one row per day, so a lead of n rows is n days; pairs need
    both values. Pearson correlation from sample covariance and variances,
    NULL with fewer than two pairs or a constant side. The lags are
    unpivoted into rows and the statistics are one aggregation per country
    and lag, combined per task before the shuffle.
    """
    codes = country_codes(lookup_table)
    temps = (daily.filter(F.col("iso3").isNotNull()).groupBy("iso3", "date")
             .agg(F.avg(measure).alias("_measure"))
             .select(F.col("iso3").alias("_t_iso3"), F.col("date").alias("_t_date"), "_measure"))
    w = Window.partitionBy("country").orderBy("date")
    later = grid.select("country", "date",
                        *[F.lead("confirmed", n).over(w).alias(f"_y{n}") for n in lags])
    joined = (later.join(codes, "country", "left")
              .join(temps, (F.col("code") == F.col("_t_iso3"))
                    & (F.col("date") == F.col("_t_date")), "left"))
    pairs = joined.select(
        "country", F.col("_measure").alias("x"),
        F.explode(F.array(*[F.struct(F.lit(n).alias("lag_days"),
                                     F.col(f"_y{n}").cast("double").alias("y"))
                            for n in lags])).alias("_p"))
    both = F.col("x").isNotNull() & F.col("_p.y").isNotNull()
    x = F.when(both, F.col("x"))
    y = F.when(both, F.col("_p.y"))
    stats = pairs.groupBy("country", F.col("_p.lag_days").alias("lag_days")).agg(
        F.count_if(both).alias("n"), F.covar_samp(x, y).alias("_c"),
        F.var_samp(x).alias("_vx"), F.var_samp(y).alias("_vy"))
    corr = F.when((F.col("n") >= 2) & (F.col("_vx") > 0) & (F.col("_vy") > 0),
                  F.col("_c") / F.sqrt(F.col("_vx") * F.col("_vy")))
    return stats.select("country", F.col("lag_days").cast("int").alias("lag_days"),
                        F.col("n").cast("bigint").alias("n"), corr.alias("correlation"))


def temperature_quantiles_approx(weather: DataFrame, accuracy: int = 10000) -> DataFrame:
    """Approximate median and 90th percentile of temperature per city.

    ``percentile_approx`` keeps a mergeable sketch per group whose rank error
    is at most n / accuracy; the returned values are actual readings.
    """
    rows = weather.filter(F.col("temp").isNotNull())
    q = F.percentile_approx("temp", [0.5, 0.9], accuracy)
    return (rows.groupBy("city").agg(F.count("temp").alias("n"), q.alias("_q"))
            .select("city", "n", F.col("_q")[0].alias("p50"), F.col("_q")[1].alias("p90")))


def reporting_cities_approx(weather: DataFrame, rsd: float = 0.01) -> DataFrame:
    """Approximate distinct reporting cities per date (HyperLogLog++), exact readings."""
    return weather.groupBy("date").agg(
        F.approx_count_distinct("city", rsd).cast("bigint").alias("cities_estimate"),
        F.count(F.lit(1)).alias("readings"))


def heavy_hitter_cities(weather: DataFrame, threshold: float = 0.01) -> DataFrame:
    """Cities holding more than ``threshold`` of all readings.

    Counts per city are exact: the aggregation is combined on the map side,
    so it costs one small shuffle of at most one row per city and task. The
    total is a scalar subquery, so the filter needs no join.
    """
    total = weather.select(F.count(F.lit(1))).scalar()
    counts = weather.groupBy("city").agg(F.count(F.lit(1)).alias("readings_estimate"))
    return (counts.filter(F.col("readings_estimate") > total * F.lit(threshold))
            .select("city", "readings_estimate",
                    (F.col("readings_estimate") / total).alias("share_estimate")))


CAPITAL_DAILY_ATMOSPHERE_SQL = f"""
WITH daytime AS (
    SELECT city, date, avg(humidity) AS avg_humidity, avg(cloud) AS avg_cloud
    FROM weather
    WHERE hour IN (6, 9, 12, 15, 18)
      AND date BETWEEN DATE '2020-01-22' AND DATE '2020-11-09'
    GROUP BY city, date
), whole_day AS (
    SELECT city, date, avg(pressure) AS avg_pressure,
           max(pressure) - min(pressure) AS pressure_range
    FROM weather WHERE date BETWEEN DATE '2020-01-22' AND DATE '2020-11-09'
    GROUP BY city, date
)
SELECT c.country, c.iso3, d.date, d.avg_humidity, d.avg_cloud, w.avg_pressure,
       w.pressure_range
FROM daytime d JOIN whole_day w ON d.city = w.city AND d.date = w.date
JOIN ({CAPITAL_COUNTRY_MAP_SQL}) c ON d.city = c.capital_city
"""

CITY_DAILY_WEATHER_SQL = """
SELECT city, date,
       avg(CASE WHEN hour IN (6, 9, 12, 15, 18) THEN temp END) AS avg_temp,
       max(gust) AS max_wind,
       CAST(3 * count(CASE WHEN rain > 0 THEN 1 END) AS BIGINT) AS rainy_hours,
       CAST(count(*) AS BIGINT) AS readings
FROM weather
WHERE date BETWEEN DATE '2020-01-22' AND DATE '2020-11-09'
GROUP BY city, date
HAVING count(CASE WHEN hour IN (6, 9, 12, 15, 18) THEN 1 END) > 0
"""

DAYTIME_TEMPERATURE_SQL = """
SELECT city, date, avg(temp) AS avg_temp, CAST(count(*) AS BIGINT) AS daytime_readings
FROM weather
WHERE hour IN (6, 9, 12, 15, 18) AND date BETWEEN DATE '2020-01-22' AND DATE '2020-11-09'
GROUP BY city, date
"""

RAINY_HOURS_SQL = """
SELECT city, date, CAST(3 * count(CASE WHEN rain > 0 THEN 1 END) AS BIGINT) AS rainy_hours
FROM weather
WHERE date BETWEEN DATE '2020-01-22' AND DATE '2020-11-09'
GROUP BY city, date
"""

DAILY_MAX_GUST_SQL = """
SELECT city, date, max(gust) AS max_gust, CAST(count(*) AS BIGINT) AS readings
FROM weather GROUP BY city, date
"""

NIGHT_ONLY_DAYS_SQL = """
SELECT city, date, CAST(count(*) AS BIGINT) AS readings,
       list_sort(list_distinct(list(hour))) AS hours
FROM weather
WHERE date BETWEEN DATE '2020-01-22' AND DATE '2020-11-09'
  AND city IN (SELECT capital_city FROM countries WHERE capital_city IS NOT NULL)
GROUP BY city, date
HAVING count(CASE WHEN hour IN (6, 9, 12, 15, 18) THEN 1 END) = 0
"""

CAPITAL_WEATHER_GAPS_SQL = """
WITH days AS (
    SELECT city, date,
           count(CASE WHEN hour IN (6, 9, 12, 15, 18) THEN 1 END) AS daytime
    FROM weather
    WHERE date BETWEEN DATE '2020-01-22' AND DATE '2020-11-09'
    GROUP BY city, date
)
SELECT c.country, c.capital_city,
       CAST(count(CASE WHEN d.daytime > 0 THEN 1 END) AS BIGINT) AS days_with_daytime,
       CAST(count(CASE WHEN d.daytime = 0 THEN 1 END) AS BIGINT) AS days_night_only,
       CAST(293 - count(d.date) AS BIGINT) AS days_without_readings
FROM countries c LEFT JOIN days d ON d.city = c.capital_city
WHERE c.capital_city IS NOT NULL
GROUP BY c.country, c.capital_city
"""

WEATHER_REPEATED_READINGS_SQL = """
WITH slots AS (
    SELECT city, date, hour, count(*) AS readings,
           max(temp) - min(temp) AS temp_spread
    FROM weather GROUP BY city, date, hour HAVING count(*) > 1
), distinct_rows AS (
    SELECT city, date, hour, count(*) AS n FROM (
        SELECT DISTINCT city, date, hour, temp, rain, gust, wind, humidity, cloud, pressure
        FROM weather)
    GROUP BY city, date, hour
)
SELECT s.city, s.date, s.hour, CAST(s.readings AS BIGINT) AS readings,
       CAST(s.readings - d.n AS BIGINT) AS exact_repeats, s.temp_spread
FROM slots s JOIN distinct_rows d USING (city, date, hour)
"""


def _monthly_sql() -> str:
    from tessera.plans.features import DAILY_WEATHER_SQL
    return f"""
SELECT country, min(iso3) AS iso3, CAST(date_trunc('month', date) AS DATE) AS month,
       CAST(count(*) AS BIGINT) AS days, avg(Avg_daily_temp) AS avg_temp,
       CAST(sum(Number_of_rainy_hours) AS BIGINT) AS rainy_hours, max(max_wind) AS max_wind
FROM ({DAILY_WEATHER_SQL}) GROUP BY country, date_trunc('month', date)
"""


WEATHER_MONTHLY_CLIMATE_SQL = _monthly_sql()


def _extremes_sql() -> str:
    from tessera.plans.features import DAILY_WEATHER_SQL
    return f"""
SELECT country, min(iso3) AS iso3, CAST(count(*) AS BIGINT) AS days,
       arg_min(date, (-Avg_daily_temp, date)) FILTER (WHERE Avg_daily_temp IS NOT NULL)
           AS hottest_date,
       -min(-Avg_daily_temp) AS max_temp,
       arg_min(date, (Avg_daily_temp, date)) FILTER (WHERE Avg_daily_temp IS NOT NULL)
           AS coldest_date,
       min(Avg_daily_temp) AS min_temp,
       arg_min(date, (-max_wind, date)) FILTER (WHERE max_wind IS NOT NULL) AS windiest_date,
       -min(-max_wind) AS max_wind,
       arg_min(date, (-Number_of_rainy_hours, date)) FILTER (WHERE Number_of_rainy_hours > 0)
           AS rainiest_date,
       CAST(max(Number_of_rainy_hours) FILTER (WHERE Number_of_rainy_hours > 0) AS BIGINT)
           AS max_rainy_hours
FROM ({DAILY_WEATHER_SQL}) GROUP BY country
"""


CAPITAL_WEATHER_EXTREMES_SQL = _extremes_sql()

WEATHER_STATION_SPREAD_SQL = """
SELECT city, date, hour, CAST(count(*) AS BIGINT) AS readings,
       CAST(max(temp) - min(temp) AS DOUBLE) AS temp_spread,
       CAST(max(rain) - min(rain) AS DOUBLE) AS rain_spread,
       CAST(max(gust) - min(gust) AS DOUBLE) AS gust_spread,
       CAST(max(wind) - min(wind) AS DOUBLE) AS wind_spread,
       CAST(max(humidity) - min(humidity) AS DOUBLE) AS humidity_spread,
       CAST(max(cloud) - min(cloud) AS DOUBLE) AS cloud_spread,
       CAST(max(pressure) - min(pressure) AS DOUBLE) AS pressure_spread,
       CAST((coalesce(max(temp) - min(temp), 0) > 0)::INT
            + (coalesce(max(rain) - min(rain), 0) > 0)::INT
            + (coalesce(max(gust) - min(gust), 0) > 0)::INT
            + (coalesce(max(wind) - min(wind), 0) > 0)::INT
            + (coalesce(max(humidity) - min(humidity), 0) > 0)::INT
            + (coalesce(max(cloud) - min(cloud), 0) > 0)::INT
            + (coalesce(max(pressure) - min(pressure), 0) > 0)::INT AS INTEGER)
           AS measures_disagreeing,
       CAST((count(temp) BETWEEN 1 AND count(*) - 1)::INT
            + (count(rain) BETWEEN 1 AND count(*) - 1)::INT
            + (count(gust) BETWEEN 1 AND count(*) - 1)::INT
            + (count(wind) BETWEEN 1 AND count(*) - 1)::INT
            + (count(humidity) BETWEEN 1 AND count(*) - 1)::INT
            + (count(cloud) BETWEEN 1 AND count(*) - 1)::INT
            + (count(pressure) BETWEEN 1 AND count(*) - 1)::INT AS INTEGER)
           AS measures_partly_missing
FROM weather
GROUP BY city, date, hour
HAVING count(*) > 1
"""


def _lag_correlation_sql(daily_sql: str, measure: str) -> str:
    from tessera.plans.case_reports import _CODES_SQL, _GRID_SQL
    both = "x IS NOT NULL AND y IS NOT NULL"
    return f"""
WITH g AS ({_GRID_SQL}),
codes AS ({_CODES_SQL}),
dw AS ({daily_sql}),
temps AS (SELECT iso3, date, avg({measure}) AS temp
          FROM dw WHERE iso3 IS NOT NULL GROUP BY iso3, date),
later AS (
    SELECT country, date, confirmed AS y0,
           lead(confirmed, 7) OVER (PARTITION BY country ORDER BY date) AS y7,
           lead(confirmed, 14) OVER (PARTITION BY country ORDER BY date) AS y14
    FROM g),
pairs AS (
    SELECT l.country, v.lag_days, t.temp AS x,
           CAST(CASE v.lag_days WHEN 0 THEN l.y0 WHEN 7 THEN l.y7 ELSE l.y14 END AS DOUBLE) AS y
    FROM later l
    LEFT JOIN codes c ON c.country = l.country
    LEFT JOIN temps t ON t.iso3 = c.code AND t.date = l.date
    CROSS JOIN (VALUES (0), (7), (14)) v(lag_days))
SELECT country, CAST(lag_days AS INTEGER) AS lag_days,
       CAST(count(*) FILTER (WHERE {both}) AS BIGINT) AS n,
       CASE WHEN count(*) FILTER (WHERE {both}) >= 2
             AND var_samp(x) FILTER (WHERE {both}) > 0
             AND var_samp(y) FILTER (WHERE {both}) > 0
            THEN covar_samp(x, y) FILTER (WHERE {both})
                 / sqrt(var_samp(x) FILTER (WHERE {both}) * var_samp(y) FILTER (WHERE {both}))
       END AS correlation
FROM pairs
GROUP BY country, lag_days
"""


TEMPERATURE_CASE_LAG_CORRELATION_SQL = _lag_correlation_sql(DAILY_WEATHER_SQL, "Avg_daily_temp")
HUMIDITY_CASE_LAG_CORRELATION_SQL = _lag_correlation_sql(CAPITAL_DAILY_ATMOSPHERE_SQL,
                                                         "avg_humidity")

CAPITAL_TEMPERATURE_ANOMALY_SQL = f"""
WITH past AS (
    SELECT city, date, avg(temp) AS temp FROM weather_history
    WHERE date < DATE '2020-01-01' AND hour IN (6, 9, 12, 15, 18) AND temp IS NOT NULL
    GROUP BY city, date)
SELECT day.country, day.iso3, day.date, day.Avg_daily_temp AS avg_temp, avg(past.temp) AS normal_temp,
       count(past.temp) AS normal_days, day.Avg_daily_temp - avg(past.temp) AS temp_anomaly
FROM ({DAILY_WEATHER_SQL}) AS day
JOIN ({CAPITAL_COUNTRY_MAP_SQL}) AS capital
  ON capital.country IS NOT DISTINCT FROM day.country AND capital.iso3 IS NOT DISTINCT FROM day.iso3
LEFT JOIN past ON past.city = capital.capital_city AND month(past.date) = month(day.date)
GROUP BY day.country, day.iso3, day.date, day.Avg_daily_temp
"""
