"""The resumable job, stored tables that are never overwritten, and the panel merge."""

import pytest
from pyspark.sql import functions as F

from tessera.plans import jobs, staged
from tessera.sources import SourceSet, store_table
from tessera.sources.csv_files import read_csv, store_csv
from tessera.sources.tables import TableExists
from tests.compare import normalize


def rows(df):
    return normalize([tuple(r) for r in df.collect()])


def test_store_table_refuses_overwrite(spark, tmp_path):
    path = str(tmp_path / "t")
    store_table(spark.range(3), path)
    with pytest.raises(TableExists):
        store_table(spark.range(5), path)
    assert spark.read.parquet(path).count() == 3


def test_rerun_reuses_stored_stages(spark, sf001, tmp_path):
    src = SourceSet(spark, sf001)
    job = str(tmp_path / "job")
    # A run that stopped after its first stage.
    builders = staged.feature_builders(src)
    store_table(builders["country_profile"](), f"{job}/country_profile")
    before = sorted(p.stat().st_mtime_ns for p in (tmp_path / "job" / "country_profile").iterdir())
    resumed = staged.run_panel_job(spark, sf001, job)
    after = sorted(p.stat().st_mtime_ns for p in (tmp_path / "job" / "country_profile").iterdir())
    assert before == after
    uninterrupted = staged.run_panel_job(spark, sf001, str(tmp_path / "job2"))
    assert rows(resumed) == rows(uninterrupted)
    assert rows(resumed) == rows(jobs.lazy_panel(src, sort=False))
    # A third run finds everything stored and rebuilds nothing.
    assert rows(staged.run_panel_job(spark, sf001, job)) == rows(uninterrupted)


def test_merge_replaces_keys_and_is_idempotent(spark, odd, tmp_path):
    once = staged.run_refresh_job(spark, odd, str(tmp_path / "a"), merges=1)
    twice = staged.run_refresh_job(spark, odd, str(tmp_path / "b"), merges=2)
    full = jobs.lazy_panel(SourceSet(spark, odd), sort=False)
    assert rows(once) == rows(full)
    assert rows(twice) == rows(full)


def test_newest_rows_null_safe(spark):
    stored = spark.createDataFrame(
        [("a", 1, 10, 0), ("a", 1, 10, 0), ("a", 2, 20, 0), (None, 3, 30, 0), ("b", None, 40, 0),
         ("a", 2, 21, 1), ("a", 2, 22, 1), (None, 3, 31, 1), ("b", 1, 5, 1),
         ("b", 1, 6, 2), ("b", None, 41, 2)], "country string, date int, v int, merge int")
    assert rows(staged.newest_rows(stored)) == normalize(
        [("a", 1, 10), ("a", 1, 10), ("a", 2, 21), ("a", 2, 22), (None, 3, 31), ("b", 1, 6), ("b", None, 41)])
    assert rows(staged.newest_rows(stored.filter("merge = 0"))) == normalize(
        [("a", 1, 10), ("a", 1, 10), ("a", 2, 20), (None, 3, 30), ("b", None, 40)])


def test_merge_adds_its_own_rows_only(spark, odd, tmp_path):
    src = SourceSet(spark, odd)
    stages = staged.stored_features(src, str(tmp_path / "features"))
    table = staged.PanelTable(spark, str(tmp_path / "panel"), stages, src.covid19_tests)
    first, batch = staged.split_first_load(src.covid19_basic_differences)
    table.initial_load(first)
    with pytest.raises(TableExists):
        table.initial_load(first)
    files = lambda: {p.name: p.stat().st_mtime_ns for p in (tmp_path / "panel").glob("*.parquet")}
    before = files()
    table.merge(batch)
    assert before.items() <= files().items()
    added = spark.read.parquet(table.path).filter("merge = 1").drop("merge")
    assert rows(added) == rows(staged.panel_from_stages(batch, src.covid19_tests, stages, sort=False))
    merged = rows(table.read())
    table.merge(batch)
    table.merge(batch.limit(0))
    assert rows(table.read()) == merged


@pytest.mark.parametrize("merges", [1, 2])
def test_late_tests_and_readings_reach_the_stored_panel(spark, odd, tmp_path, merges):
    late = staged.run_late_features_job(spark, odd, str(tmp_path / "job"), merges=merges)
    assert rows(late) == rows(jobs.lazy_panel(SourceSet(spark, odd), sort=False))


def test_csv_delivery_returns_the_panel(spark, odd, tmp_path):
    path = str(tmp_path / "csv")
    delivered = jobs.panel_csv_delivery(spark, odd, "20200301", "20200831", path)
    expected = jobs.lazy_panel(SourceSet(spark, odd), sort=False).filter(
        "date between '2020-03-01' and '2020-08-31'")
    assert delivered.dtypes == expected.dtypes
    assert rows(delivered) == rows(expected)
    with pytest.raises(TableExists):
        jobs.panel_csv_delivery(spark, odd, "20200301", "20200831", path)
    for first, last in (("20200230", "20200301"), ("2020-01-22", "20200301"), ("2020122", "20200301"),
                        ("20200302", "20200301")):
        with pytest.raises(ValueError):
            jobs.panel_csv_delivery(spark, odd, first, last, str(tmp_path / "never"))
    assert not (tmp_path / "never").exists()


def test_csv_keeps_every_text_and_number(spark, tmp_path):
    texts = [None, "", " ", " a ", '"', '""', 'a"b', "a,b", "a\nb", "a\r\nb", "\r", "\n", "\\", 'a\\"b', "\\N",
             "NULL", "#a", "é", "\tx\t", "a\\", ",", "'"]
    df = spark.createDataFrame([(t, i / 3, t) for i, t in enumerate(texts)], "a string, x double, b string")
    back = read_csv(spark, store_csv(df, str(tmp_path / "csv")), df.schema)
    assert sorted(map(tuple, back.collect()), key=lambda r: r[1]) == list(map(tuple, df.collect()))
    with pytest.raises(ValueError):
        store_csv(df.select("a"), str(tmp_path / "one"))
