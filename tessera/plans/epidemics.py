"""Models of the epidemic curves: their phases, and what moves with daily counts."""

from __future__ import annotations

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tessera.operators.phases import LineFits, split_phases
from tessera.session import shared_dir

#: Days in a phase at least, and what each phase adds to the cost of a split.
SHORTEST_PHASE, PHASE_COST = 14, 8.0
#: Features whose effect on daily counts is estimated.
DAILY_FEATURES = ("tests_performed", "Avg_daily_temp", "max_wind", "Number_of_rainy_hours")
#: Groups of countries whose sums are worked out in one task each.
COUNTRY_GROUPS = 16


def epidemic_waves(corrected: DataFrame) -> DataFrame:
    """Phases of steady growth or decline in each country's corrected daily counts.

    A phase is a straight line of ln(1 + count) over at least 14 days; among all
    splits of a country's days the one of least cost counts. ``growth_rate`` is
    the slope per day. Each country's days, one row for each, are split in one
    task, and countries are spread over all tasks.
    """
    def split(days: pd.DataFrame) -> pd.DataFrame:
        days = days.sort_values("date", ignore_index=True)
        values = np.log1p(days["corrected"].to_numpy(np.float64))
        starts = split_phases(values, SHORTEST_PHASE, PHASE_COST)
        ends, fits = [*starts[1:], len(days)], LineFits(values)
        return pd.DataFrame({
            "country": days["country"][0], "phase": range(1, len(starts) + 1),
            "start_date": days["date"][starts].to_numpy(), "end_date": days["date"][[e - 1 for e in ends]].to_numpy(),
            "cases": [days["corrected"][a:b].sum() for a, b in zip(starts, ends)],
            "growth_rate": [fits.slope(a, b) if b - a > 1 else 0.0 for a, b in zip(starts, ends)]})

    return corrected.select("country", "date", "corrected").groupBy("country").applyInPandas(
        split, "country string, phase int, start_date date, end_date date, cases bigint, growth_rate double")


def case_fixed_effects(panel: DataFrame, features: tuple[str, ...] = DAILY_FEATURES) -> DataFrame:
    """How ``features`` go with daily counts once country and date effects are removed.

    One row per feature: ``coefficient`` of the least-squares fit with an effect
    for each country and each date, ``std_error`` clustered by country, and the
    rows and countries used. A coefficient that the rows do not determine is null;
    then all errors are.

    Country effects go by taking each country's means off its rows. What is left
    of the dates, features and counts is summed up as one matrix of products, as
    wide as there are dates, so every task sends a matrix of that size however
    many rows it has read. Its solution removes the date effects exactly. A second
    pass adds up the errors of each country.
    """
    columns = ["confirmed", *features]
    shared_dir(panel.sparkSession)
    rows = (panel.select("country", "date", *[F.col(c).cast("double").alias(c) for c in columns]).dropna()
            .withColumn("part", F.pmod(F.xxhash64("country"), F.lit(COUNTRY_GROUPS))).checkpoint())
    dates = sorted(r.date for r in rows.select("date").distinct().collect())
    used, countries = rows.agg(F.count(F.lit(1)), F.countDistinct("country")).first()
    k, width = len(dates), len(dates) + len(columns)
    centre, spread = np.array(rows.agg(*[F.coalesce(f(c), F.lit(0.0)) for f in (F.avg, F.stddev_pop)
                                         for c in columns]).first()).reshape(2, -1)

    def by_country(part: pd.DataFrame):
        """Rows of (dates, counts, features) of one country after another, less their means."""
        for _, own in part.groupby("country"):
            z = np.zeros((len(own), width))
            z[np.arange(len(own)), np.searchsorted(np.array(dates, "datetime64[D]"),
                                                   own["date"].to_numpy("datetime64[D]"))] = 1
            z[:, k:] = own[columns].to_numpy() - centre
            yield z - z.mean(axis=0)

    def products(part: pd.DataFrame) -> pd.DataFrame:
        total = sum(z.T @ z for z in by_country(part))
        return pd.DataFrame({"total": [total.tobytes()]})

    sums = np.zeros((width, width))
    for row in rows.groupBy("part").applyInPandas(products, "total binary").collect():
        sums += np.frombuffer(row.total).reshape(width, width)
    # Less date effects: what the dates explain of counts and features.
    by_date = np.linalg.pinv(sums[:k, :k], rcond=1e-10, hermitian=True) @ sums[:k, k:]
    left = sums[k:, k:] - sums[k:, :k] @ by_date
    scale = np.where(spread[1:] > 0, spread[1:] * np.sqrt(used), 1)
    values, vectors = np.linalg.eigh(left[1:, 1:] / np.outer(scale, scale))
    known = values > 1e-9
    inverse = (vectors[:, known] / values[known]) @ vectors[:, known].T / np.outer(scale, scale)
    slopes = inverse @ left[1:, 0]
    open_ = (np.abs(vectors[:, ~known]) > 1e-6).any(axis=1)

    def clusters(part: pd.DataFrame) -> pd.DataFrame:
        total = np.zeros((len(features), len(features)))
        for z in by_country(part):
            rest = z[:, k:] - z[:, :k] @ by_date
            score = rest[:, 1:].T @ (rest[:, 0] - rest[:, 1:] @ slopes)
            total += np.outer(score, score)
        return pd.DataFrame({"total": [total.tobytes()]})

    errors = np.full(len(features), None)
    if countries > 1 and not open_.any():
        middle = sum(np.frombuffer(r.total).reshape(len(features), -1)
                     for r in rows.groupBy("part").applyInPandas(clusters, "total binary").collect())
        errors = np.sqrt(np.diag(inverse @ middle @ inverse) * countries / (countries - 1))
    found = [(f, None if o else float(b), None if e is None else float(e), used, countries)
             for f, o, b, e in zip(features, open_, slopes, errors)]
    return panel.sparkSession.createDataFrame(
        found, "feature string, coefficient double, std_error double, rows_used bigint, countries_used bigint")
