"""Keyed rollups maintained from streams, late rows included.

A streaming aggregation keeps, per key, the running aggregate in the state
store (checkpointed with the query), and in update mode emits the new value
of every key a micro-batch touched. There is no watermark: a row for an old
day still updates its day, which is what late readings need; the state is
one entry per output row.

The emitted updates are appended to plain Parquet files with the number of
their micro-batch. The current result is the latest value of every key, taken
in one aggregation when it is read. A batch that runs again after a restart
appends the same values under the same number, and the file source's offsets
in the checkpoint make sure no input file is read twice or missed, so the
result neither loses nor double counts a row.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tessera.functions import week_start
from tessera.plans.config import DEFAULT, PanelConfig
from tessera.operators.rollup import daily_rollup
from tessera.plans.features import capital_country_map, capital_readings

BATCH = "_batch"


def append_updates(updates: DataFrame, batch_id: int, path: str) -> None:
    """Add a micro-batch's new values to the Parquet files at ``path``."""
    updates.withColumn(BATCH, F.lit(batch_id).cast("long")).write.mode("append").parquet(path)


def latest_values(updates: DataFrame, keys: list[str]) -> DataFrame:
    """The value of every key in the last micro-batch that has it."""
    values = [c for c in updates.columns if c not in (*keys, BATCH)]
    return (updates.groupBy(*keys).agg(F.max_by(F.struct(*values), BATCH).alias("_latest"))
            .select(*keys, "_latest.*"))


def run_keyed_rollup(aggregated: DataFrame, keys: list[str], out_dir: str,
                     checkpoint_dir: str) -> DataFrame:
    """Run a streaming aggregation until its input is drained; return every key's value."""
    spark, path = aggregated.sparkSession, f"{out_dir}/updates"
    # Readable also where the stream has had no rows so far.
    append_updates(spark.createDataFrame([], aggregated.schema), -1, path)
    query = (aggregated.writeStream.outputMode("update")
             .option("checkpointLocation", checkpoint_dir)
             .foreachBatch(lambda batch, batch_id: append_updates(batch, batch_id, path))
             .trigger(availableNow=True)
             .start())
    query.awaitTermination()
    return latest_values(spark.read.parquet(path), keys)


def weather_day_partials(readings: DataFrame, cfg: PanelConfig = DEFAULT) -> DataFrame:
    """Streaming aggregate per (city, date) in range, with everything a day row needs."""
    return daily_rollup(readings, start=cfg.start, end=cfg.end, daytime_hours=cfg.daytime_hours,
                        hours_per_reading=cfg.hours_per_reading).drop("readings")


def weather_stream_rollup(readings: DataFrame, countries: DataFrame, out_dir: str,
                          checkpoint_dir: str, cfg: PanelConfig = DEFAULT) -> DataFrame:
    """Daily capital weather maintained from a stream of readings."""
    days = run_keyed_rollup(weather_day_partials(capital_readings(readings, countries), cfg),
                           ["city", "date"], out_dir, checkpoint_dir)
    days = days.filter(F.col("daytime_readings") > 0)
    capitals = capital_country_map(countries)
    joined = days.join(capitals, days["city"] == capitals["capital_city"], "inner")
    return joined.select("country", "iso3", "date", "max_wind",
                         F.col("avg_temp").alias("Avg_daily_temp"),
                         F.col("rainy_hours").alias("Number_of_rainy_hours"))


def tests_stream_series(reports: DataFrame, out_dir: str, checkpoint_dir: str,
                        cfg: PanelConfig = DEFAULT) -> DataFrame:
    """The panel's testing series per (code, date) maintained from a stream."""
    agg = (reports.filter((F.col("entity") == cfg.test_entity) & F.col("ISO").isNotNull())
           .groupBy("ISO", "date")
           .agg(F.max("tests_performed").alias("tests_performed"),
                F.count(F.lit(1)).alias("reports")))
    return run_keyed_rollup(agg, ["ISO", "date"], out_dir, checkpoint_dir)


def cases_stream_weekly_totals(cases: DataFrame, out_dir: str, checkpoint_dir: str) -> DataFrame:
    """Weekly confirmed totals per country maintained from a stream of case rows."""
    agg = (cases.filter(F.col("country").isNotNull() & F.col("date").isNotNull())
           .groupBy("country", week_start(F.col("date")).alias("week_start"))
           .agg(F.sum("confirmed").alias("confirmed"), F.count(F.lit(1)).alias("rows")))
    return run_keyed_rollup(agg, ["country", "week_start"], out_dir, checkpoint_dir)


def _weather_sql() -> str:
    from tessera.plans.features import DAILY_WEATHER_SQL
    return DAILY_WEATHER_SQL


# Reference SQL (DuckDB dialect) for the drained streams' results.
WEATHER_STREAM_ROLLUP_SQL = _weather_sql()

TESTS_STREAM_SERIES_SQL = """
SELECT ISO, date, max(tests_performed) AS tests_performed, CAST(count(*) AS BIGINT) AS reports
FROM covid19_tests WHERE entity = 'tests performed' AND ISO IS NOT NULL GROUP BY ISO, date
"""

CASES_STREAM_WEEKLY_TOTALS_SQL = """
SELECT country, CAST(date - CAST(isodow(date) - 1 AS INTEGER) AS DATE) AS week_start,
       CAST(sum(confirmed) AS BIGINT) AS confirmed, CAST(count(*) AS BIGINT) AS rows
FROM covid19_basic_differences WHERE country IS NOT NULL AND date IS NOT NULL
GROUP BY 1, 2
"""
