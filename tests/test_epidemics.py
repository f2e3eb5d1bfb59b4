"""Epidemic phases against a search of all splits, fixed effects against dummy variables."""

import datetime as dt

import numpy as np
import pytest

from tessera.operators.phases import LineFits, split_phases
from tessera.plans import epidemics, jobs


def all_splits(start, end, shortest):
    if end - start >= shortest:
        yield [start]
    for cut in range(start + shortest, end - shortest + 1):
        for later in all_splits(cut, end, shortest):
            yield [start, *later]


def cost(values, starts, penalty):
    total = 0.0
    for a, b in zip(starts, [*starts[1:], len(values)]):
        x = np.stack([np.ones(b - a), np.arange(b - a)], axis=1)
        rest = values[a:b] - x @ np.linalg.lstsq(x, values[a:b], rcond=None)[0]
        total += rest @ rest + penalty
    return total


def test_no_other_split_costs_less():
    rng = np.random.default_rng(4)
    for k in range(25):
        values = np.round(np.cumsum(rng.standard_normal(16 + k % 5) * (k % 3)), 1)
        found = split_phases(values, 3, 0.7)
        best = min(all_splits(0, len(values), 3), key=lambda s: (round(cost(values, s, 0.7), 7), len(s), s))
        assert found == best


def test_leaving_starts_out_changes_nothing():
    rng = np.random.default_rng(6)
    for _ in range(5):
        values = np.abs(np.cumsum(np.cumsum(rng.standard_normal(290)) / 20))
        assert split_phases(values, 14, 2.0) == split_phases(values, 14, 2.0, prune=False)


def test_a_phase_length_of_places_is_fitted_at_once(monkeypatch):
    fitted = []
    residual = LineFits.residual
    monkeypatch.setattr(LineFits, "residual", lambda *a: fitted.append(1) or residual(*a))
    split_phases(np.sin(np.arange(293.0) / 20), 14, 0.5)
    assert len(fitted) <= 293 / 14


def test_waves_cover_every_day_once(spark, sf001):
    corrected = jobs.corrected_daily_cases(spark, sf001).toPandas()
    waves = epidemics.epidemic_waves(spark.createDataFrame(corrected)).toPandas()
    total = corrected.groupby("country")["corrected"].sum()
    for country, own in waves.sort_values("phase").groupby("country"):
        assert own["phase"].tolist() == list(range(1, len(own) + 1))
        assert own["start_date"].iloc[0] == dt.date(2020, 1, 22)
        assert own["end_date"].iloc[-1] == dt.date(2020, 11, 9)
        assert [e + dt.timedelta(1) for e in own["end_date"][:-1]] == own["start_date"][1:].tolist()
        assert all((e - s).days >= 13 for s, e in zip(own["start_date"], own["end_date"]))
        assert own["cases"].sum() == total[country]
        if not total[country]:
            assert own["growth_rate"].tolist() == [0]
    assert set(waves["country"]) == set(total.index)


@pytest.mark.parametrize("constant", [False, True])
def test_fixed_effects_match_dummy_variables(spark, constant):
    rng = np.random.default_rng(8)
    names = epidemics.DAILY_FEATURES
    rows = []
    for c in range(12):
        for d in range(25):
            if rng.random() < 0.8:
                x = [float(v) for v in rng.integers(0, 50, 4) + c + d]
                x[3] = float(c) if constant else x[3]  # no change within a country
                y = int(3 * x[0] - x[1] + 40 * c + 9 * d + rng.integers(0, 60))
                rows += [(f"c{c}", dt.date(2020, 3, 1) + dt.timedelta(d), y, *x)] * (1 + (c * d) % 3 // 2)
    odd = [(None, dt.date(2020, 3, 1), 1, 1., 1., 1., 1.), ("c1", None, 1, 1., 1., 1., 1.),
           ("c1", dt.date(2020, 3, 2), None, 1., 1., 1., 1.), ("c1", dt.date(2020, 3, 2), 5, None, 1., 1., 1.)]
    schema = "country string, date date, confirmed long, " + ", ".join(f"{n} double" for n in names)
    got = {r.feature: r for r in epidemics.case_fixed_effects(spark.createDataFrame(rows + odd, schema)).collect()}
    units, days = ([sorted({r[i] for r in rows}) for i in (0, 1)])
    x = np.array([r[3:] for r in rows])
    dummies = np.array([[r[0] == u for u in units] + [r[1] == d for d in days] for r in rows], float)
    y = np.array([r[2] for r in rows], float)
    clear = lambda v: v - dummies @ np.linalg.lstsq(dummies, v, rcond=None)[0]
    x, y = clear(x), clear(y)
    slopes = np.linalg.lstsq(x, y, rcond=1e-9)[0]
    assert {(r.rows_used, r.countries_used) for r in got.values()} == {(len(rows), 12)}
    for i, n in enumerate(names):
        missing = constant and i == 3
        assert got[n].coefficient == (None if missing else pytest.approx(slopes[i], rel=1e-6))
    if constant:
        assert {r.std_error for r in got.values()} == {None}
        return
    e, own = y - x @ slopes, np.array([r[0] for r in rows])
    scores = [x[own == u].T @ e[own == u] for u in units]
    inverse = np.linalg.inv(x.T @ x)
    errors = np.sqrt(np.diag(inverse @ sum(np.outer(s, s) for s in scores) @ inverse) * 12 / 11)
    assert [got[n].std_error for n in names] == pytest.approx(errors.tolist(), rel=1e-6)
    nothing = epidemics.case_fixed_effects(spark.createDataFrame(odd, schema)).collect()
    assert [(r.coefficient, r.std_error, r.rows_used) for r in nothing] == [(None, None, 0)] * 4
