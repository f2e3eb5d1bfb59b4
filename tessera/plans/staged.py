"""The whole panel job from the raw sources, stage by stage, resumable.

Each stage is stored as its own table in the job's folder. A stage already
stored by an earlier, interrupted run is reused as it is; only missing
stages are built. The panel is built from the stored feature tables, never
from recomputed ones, so a rerun gives the same panel as an uninterrupted
run. No stored table is ever overwritten.
"""

from __future__ import annotations

import datetime as dt
import functools
from collections.abc import Callable
from concurrent.futures import ThreadPoolExecutor

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from tessera.plans import features, panel
from tessera.plans.config import DEFAULT, PanelConfig
from tessera.sources import SourceSet, read_table, store_table, table_exists
from tessera.sources.tables import TableExists

FEATURE_STAGES = ("country_profile", "religion_shares", "daily_weather")


def feature_builders(src: SourceSet, cfg: PanelConfig = DEFAULT,
                     weather: DataFrame | None = None) -> dict[str, Callable[[], DataFrame]]:
    readings = src.weather if weather is None else weather
    return {
        "country_profile": lambda: features.country_profile(
            src.lookup_table, src.countries, src.life_expectancy, src.economies, cfg),
        "religion_shares": lambda: features.religion_shares(src.religions, src.countries, cfg),
        "daily_weather": lambda: features.daily_weather(readings, src.countries, cfg),
    }


def ensure_stage(spark: SparkSession, path: str, build: Callable[[], DataFrame]) -> DataFrame:
    """Read the stage stored at ``path``, building and storing it first if missing."""
    if not table_exists(spark, path):
        store_table(build(), path)
    return read_table(spark, path)


def stored_features(src: SourceSet, job_dir: str, cfg: PanelConfig = DEFAULT,
                    weather: DataFrame | None = None) -> dict[str, DataFrame]:
    """The three feature tables, stored under ``job_dir`` and read back.

    ``weather`` takes the place of the source's readings if given.

    The stages do not depend on each other, so their jobs are submitted
    together from separate threads: the small profile and religion stages
    use the cluster while the pass over the weather readings is running.
    """
    builders = feature_builders(src, cfg, weather)
    for name in ("lookup_table", "countries", "life_expectancy", "economies", "religions",
                 "weather"):
        src.table(name)
    with ThreadPoolExecutor(max_workers=len(builders)) as pool:
        futures = {name: pool.submit(ensure_stage, src.spark, f"{job_dir}/{name}", build)
                   for name, build in builders.items()}
        return {name: future.result() for name, future in futures.items()}


def panel_from_stages(cases: DataFrame, covid19_tests: DataFrame, stages: dict[str, DataFrame],
                      cfg: PanelConfig = DEFAULT, sort: bool = True) -> DataFrame:
    return panel.assemble_panel(cases, panel.tests_series(covid19_tests, cfg),
                                stages["country_profile"], stages["religion_shares"],
                                stages["daily_weather"], cfg, sort=sort)


def run_panel_job(spark: SparkSession, source_dir: str, job_dir: str,
                  cfg: PanelConfig = DEFAULT) -> DataFrame:
    """Store the feature tables and the panel under ``job_dir``; return the stored panel."""
    src = SourceSet(spark, source_dir)
    stages = stored_features(src, job_dir, cfg)
    return ensure_stage(spark, f"{job_dir}/daily_panel",
                        lambda: panel_from_stages(src.covid19_basic_differences,
                                                  src.covid19_tests, stages, cfg, sort=False))


def newest_rows(rows: DataFrame, keys: tuple[str, ...] = ("country", "date"),
                merge: str = "merge") -> DataFrame:
    """For each key, the rows of the last merge that brought any; ``merge`` is dropped.

    Merge 0 is the first load. Only rows of later merges are grouped, and keys
    compare NULL-safely. A key may have several rows in one merge; all stay.
    """
    last = rows.filter(F.col(merge) > 0).groupBy(*[F.col(k).alias(f"_{k}") for k in keys]).agg(
        F.max(merge).alias("_last"))
    same = functools.reduce(Column.__and__, [rows[k].eqNullSafe(last[f"_{k}"]) for k in keys])
    return (rows.join(last, same, "left").filter(F.col(merge) == F.coalesce("_last", F.lit(0)))
            .select(*[c for c in rows.columns if c != merge]))


class PanelTable:
    """The stored panel, kept current as case rows, test counts and readings arrive.

    It is a Parquet folder that only grows: a merge appends the new panel rows
    under its number, and reading leaves out the rows they replace, those with
    the same country and date. Merging the same rows twice gives the same panel
    as merging them once. Merges run one after another, not side by side.
    """

    def __init__(self, spark: SparkSession, path: str, stages: dict[str, DataFrame],
                 covid19_tests: DataFrame, cfg: PanelConfig = DEFAULT):
        self.spark, self.path = spark, path
        self.stages = stages
        self.tests = covid19_tests
        self.cfg = cfg

    def _append(self, cases: DataFrame, merge: int) -> None:
        rows = panel_from_stages(cases, self.tests, self.stages, self.cfg, sort=False)
        rows.withColumn("merge", F.lit(merge)).write.mode("append").parquet(self.path)

    def initial_load(self, cases: DataFrame) -> None:
        if table_exists(self.spark, self.path):
            raise TableExists(f"panel already stored at {self.path}")
        self._append(cases, 0)

    def merge(self, cases: DataFrame) -> None:
        """Put the panel rows of ``cases`` in place of those with the same country and date."""
        last = read_table(self.spark, self.path).agg(F.max("merge")).first()[0]
        self._append(cases, (last or 0) + 1)

    def refresh_days(self, days: DataFrame, cases: DataFrame, covid19_tests: DataFrame,
                     weather: DataFrame, countries: DataFrame) -> None:
        """Build the rows of ``days`` again from everything known by now.

        ``days`` has one row per date with late test counts or readings. The
        other tables are whole; only their rows of these days are used.
        """
        readings = weather.join(days, "date", "left_semi")
        self.tests = covid19_tests
        self.stages = self.stages | {
            "daily_weather": features.daily_weather(readings, countries, self.cfg)}
        self.merge(cases.join(days, "date", "left_semi"))

    def read(self) -> DataFrame:
        return newest_rows(read_table(self.spark, self.path))


def split_first_load(cases: DataFrame, first_until: dt.date = dt.date(2020, 8, 31),
                       batch_from: dt.date = dt.date(2020, 8, 25)):
    """Split case rows into a first load (up to a date, or NULL date) and a later batch."""
    first = cases.filter(F.col("date").isNull() | (F.col("date") <= F.lit(first_until)))
    batch = cases.filter(F.col("date") >= F.lit(batch_from))
    return first, batch


def run_refresh_job(spark: SparkSession, source_dir: str, job_dir: str,
                    cfg: PanelConfig = DEFAULT, merges: int = 1) -> DataFrame:
    """Store the panel of the first load, merge the later batch, return the stored panel."""
    src = SourceSet(spark, source_dir)
    stages = stored_features(src, f"{job_dir}/features", cfg)
    table = PanelTable(spark, f"{job_dir}/daily_panel", stages, src.covid19_tests, cfg)
    first, batch = split_first_load(src.covid19_basic_differences)
    table.initial_load(first)
    for _ in range(merges):
        table.merge(batch)
    return table.read()


def run_late_features_job(spark: SparkSession, source_dir: str, job_dir: str,
                          cfg: PanelConfig = DEFAULT, last_day: dt.date = dt.date(2020, 8, 31),
                          last_hour: int = 9, merges: int = 1) -> DataFrame:
    """Store the panel known at an hour of ``last_day``, then bring in what came later.

    All case rows are there from the start. Test counts after ``last_day`` and
    readings after its ``last_hour`` arrive as one late batch.
    """
    src = SourceSet(spark, source_dir)
    day = F.col("date")
    tests_known = F.coalesce(day <= F.lit(last_day), F.lit(False))
    weather_known = F.coalesce(
        (day < F.lit(last_day)) | ((day == F.lit(last_day)) & (F.col("hour") <= last_hour)), F.lit(False))
    stages = stored_features(src, f"{job_dir}/features", cfg, src.weather.filter(weather_known))
    table = PanelTable(spark, f"{job_dir}/daily_panel", stages,
                       src.covid19_tests.filter(tests_known), cfg)
    table.initial_load(src.covid19_basic_differences)
    days = (src.covid19_tests.filter(~tests_known).select("date")
            .union(src.weather.filter(~weather_known).select("date")).distinct())
    days = read_table(spark, store_table(days, f"{job_dir}/late_days"))
    for _ in range(merges):
        table.refresh_days(days, src.covid19_basic_differences, src.covid19_tests, src.weather,
                           src.countries)
    return table.read()


def _unsorted_panel_sql() -> str:
    from tessera.plans.panel import UNSORTED_PANEL_SQL
    return UNSORTED_PANEL_SQL


# Reference SQL (DuckDB dialect): the stored panel holds the panel's rows.
PANEL_FROM_SOURCES_SQL = _unsorted_panel_sql()
PANEL_REFRESH_UPSERT_SQL = PANEL_FROM_SOURCES_SQL
PANEL_LATE_FEATURES_SQL = PANEL_FROM_SOURCES_SQL
