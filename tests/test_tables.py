"""Stored tables with more than one writer, and date bounds given as text."""

import datetime as dt

import pytest

from tessera.plans.config import PanelConfig
from tessera.plans import panel_reports
from tessera.sources import tables


def test_second_writer_does_not_replace_a_table(spark, tmp_path, monkeypatch):
    path = f"{tmp_path}/t"
    tables.store_table(spark.range(3), path)
    # The second writer looked before the first one was done.
    monkeypatch.setattr(tables, "table_exists", lambda *_: False)
    with pytest.raises(tables.TableExists):
        tables.store_table(spark.range(5), path)
    assert spark.read.parquet(path).count() == 3


def test_sample_ignores_file_layout(spark):
    rows = spark.range(4000).selectExpr("id % 1500 as id", "'x' as name")
    one = panel_reports.panel_sample(rows.repartition(1)).groupBy("id").count()
    many = panel_reports.panel_sample(rows.repartition(13)).groupBy("id").count()
    assert sorted(map(tuple, one.collect())) == sorted(map(tuple, many.collect()))
    assert 300 < panel_reports.panel_sample(rows).count() < 500


def test_bounds_as_text():
    assert PanelConfig(start="20200301").start == dt.date(2020, 3, 1)
