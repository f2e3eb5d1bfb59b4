"""Model queries against direct numpy fits on the same rows."""

import os

import numpy as np
import pytest

from tessera.plans import jobs
from tessera.sources import SourceSet


def test_clusters_and_imputation(spark, odd):
    clusters = jobs.country_clusters(spark, odd)
    assert clusters.filter("cluster IS NOT NULL").count() > 0
    imputed = jobs.feature_imputation(spark, odd)
    panel = jobs.build_panel(SourceSet(spark, odd), sort=False)
    assert imputed.count() == panel.count()
    for column in ("population_density", "Avg_daily_temp", "Islam_share"):
        assert (imputed.filter(f"{column} IS NULL").count()
                <= panel.filter(f"{column} IS NULL").count())
    # Values present in the panel are never changed.
    same = [c for c in ("confirmed", "tests_performed") if c in panel.columns]
    assert imputed.select(same).exceptAll(panel.select(same)).count() == 0


def test_poisson_at_larger_scale(spark, data_root):
    """The estimate of a direct fit, where undamped steps would diverge."""
    got = {r.term: r.coefficient
           for r in jobs.infection_model_poisson(spark, os.path.join(data_root, "sf0.1")).collect()}
    expected = {"intercept": -1.07305, "weekend": -0.53652, "season": 0.04329,
                "log_density": 0.39750, "median_age_2018": 0.11035,
                "Avg_daily_temp": -0.00669, "Number_of_rainy_hours": -0.00530}
    assert got == pytest.approx(expected, abs=2e-5)
