"""Sketch-based and sampled queries checked against exact brute-force answers."""

import collections
import math

import pytest

from tessera.plans import jobs, panel_reports
from tessera.sources import SourceSet


def rank_ok(values, v, q):
    n = len(values)
    below = sum(1 for x in values if x < v)
    at_or_below = sum(1 for x in values if x <= v)
    return below <= (q + 0.01) * n and at_or_below >= (q - 0.01) * n and v in values


@pytest.mark.parametrize("dataset", ["sf0.01", "odd"])
def test_temperature_quantiles(spark, data_root, dataset):
    folder = f"{data_root}/{dataset}"
    got = {r.city: r for r in jobs.temperature_quantiles_approx(spark, folder).collect()}
    temps = collections.defaultdict(list)
    for r in SourceSet(spark, folder).weather.select("city", "temp").collect():
        if r.temp is not None:
            temps[r.city].append(r.temp)
    assert set(got) == set(temps)
    for city, values in temps.items():
        assert got[city].n == len(values)
        assert rank_ok(values, got[city].p50, 0.5)
        assert rank_ok(values, got[city].p90, 0.9)


@pytest.mark.parametrize("dataset", ["sf0.01", "odd"])
def test_case_quantiles(spark, data_root, dataset):
    folder = f"{data_root}/{dataset}"
    got = {r.country: r for r in jobs.cases_quantiles_approx(spark, folder).collect()}
    counts = collections.defaultdict(list)
    for r in SourceSet(spark, folder).covid19_basic_differences.collect():
        if r.country is not None and r.confirmed is not None:
            counts[r.country].append(r.confirmed)
    assert set(got) == set(counts)
    for country, values in counts.items():
        assert got[country].n == len(values)
        assert rank_ok(values, got[country].p50, 0.5)
        assert rank_ok(values, got[country].p95, 0.95)


def test_distinct_estimates(spark, odd):
    src = SourceSet(spark, odd)
    cities = collections.defaultdict(set)
    readings = collections.Counter()
    for r in src.weather.select("city", "date").collect():
        cities[r.date].add(r.city)
        readings[r.date] += 1
    for r in jobs.reporting_cities_approx(spark, odd).collect():
        assert abs(r.cities_estimate - len(cities[r.date])) <= 0.05 * len(cities[r.date])
        assert r.readings == readings[r.date]
    for r in jobs.distinct_names_approx(spark, odd).collect():
        names = src.table(r.source).select("country").collect()
        exact = len({x.country for x in names if x.country is not None})
        assert abs(r.names_estimate - exact) <= 0.05 * exact
        assert r.rows == len(names)


def test_heavy_hitters(spark, odd):
    src = SourceSet(spark, odd)
    counts = collections.Counter(r.city for r in src.weather.select("city").collect())
    n = sum(counts.values())
    got = {r.city: r for r in jobs.heavy_hitter_cities(spark, odd).collect()}
    for city, c in counts.items():
        if c > 0.01 * n:
            assert city in got
        if c <= 0.005 * n:
            assert city not in got
    for city, r in got.items():
        assert abs(r.readings_estimate - counts[city]) <= 0.001 * n
        assert math.isclose(r.share_estimate, r.readings_estimate / n)


def test_panel_sample_bounds_and_seed(spark, sf001, tmp_path):
    from tessera.sources import store_table
    panel = jobs.build_panel(SourceSet(spark, sf001), sort=False)
    path = store_table(panel, str(tmp_path / "panel"))
    stored = spark.read.parquet(path)
    sample = panel_reports.panel_sample(stored, 0.1, seed=3)
    again = panel_reports.panel_sample(spark.read.parquet(path), 0.1, seed=3)
    key = lambda r: tuple((v is None, str(v)) for v in r)
    s_rows = sorted((tuple(r) for r in sample.collect()), key=key)
    assert s_rows == sorted((tuple(r) for r in again.collect()), key=key)
    full = collections.Counter(tuple(r) for r in stored.collect())
    kept = collections.Counter(s_rows)
    assert all(kept[r] <= full[r] for r in kept)
    per_country = collections.Counter(r[0] for r in full.elements())
    kept_country = collections.Counter(r[0] for r in kept.elements())
    for country, m in per_country.items():
        assert abs(kept_country[country] - 0.1 * m) <= 3 * math.sqrt(0.09 * m) + 1
