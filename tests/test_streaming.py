"""Streams fed in several files, with late rows and a restart between them."""

import os

import pytest
from pyspark.sql import functions as F

from tessera.plans import staged
from tessera.sources import SourceSet
from tessera.streaming import enrich, rollups, sources
from tests.compare import normalize


def rows(df):
    return normalize([tuple(r) for r in df.collect()])


def write_parts(df, folder, parts, which):
    """Write the rows of ``which`` parts as separate files, oldest first."""
    for i in which:
        (df.filter(F.col("_part") == i).drop("_part").coalesce(1)
         .write.parquet(os.path.join(folder, f"part{i}")))
        for name in os.listdir(os.path.join(folder, f"part{i}")):
            if name.endswith(".parquet"):
                os.rename(os.path.join(folder, f"part{i}", name),
                          os.path.join(folder, f"{i:03d}-{name}"))


@pytest.fixture(scope="module")
def src(spark, sf001):
    return SourceSet(spark, sf001)


def split(df, parts=4):
    # A hash of the row spreads every day over all files, so later files
    # carry late rows for days already seen.
    return df.withColumn("_part", F.pmod(F.xxhash64(*df.columns), F.lit(parts)))


def test_tests_and_weekly_streams(spark, src, tmp_path):
    for name, run, expected_sql in [
        ("covid19_tests", lambda s, o, c: rollups.tests_stream_series(s, o, c),
         rollups.TESTS_STREAM_SERIES_SQL),
        ("covid19_basic_differences", lambda s, o, c: rollups.cases_stream_weekly_totals(s, o, c),
         rollups.CASES_STREAM_WEEKLY_TOTALS_SQL),
    ]:
        feed = str(tmp_path / name)
        os.makedirs(feed)
        data = split(src.table(name), 3)
        out, ckpt = str(tmp_path / f"{name}-out"), str(tmp_path / f"{name}-ckpt")
        write_parts(data, feed, 3, [0])
        run(sources.read_stream(spark, feed, name), out, ckpt)
        write_parts(data, feed, 3, [1, 2])
        final = run(sources.read_stream(spark, feed, name, 1), out, ckpt)
        from tests.compare import duckdb_rows
        _, expected = duckdb_rows(src.folder, expected_sql)
        assert rows(final) == normalize(expected)


def test_case_stream_panel_emits_each_row_once(spark, src, tmp_path):
    feed = str(tmp_path / "cases")
    os.makedirs(feed)
    data = split(src.covid19_basic_differences, 3)
    stages = staged.stored_features(src, str(tmp_path / "features"))
    out, ckpt = str(tmp_path / "out"), str(tmp_path / "ckpt")
    write_parts(data, feed, 3, [0, 1])
    enrich.cases_stream_panel(sources.read_stream(spark, feed, "covid19_basic_differences"),
                              src.covid19_tests, stages, out, ckpt)
    write_parts(data, feed, 3, [2])
    final = enrich.cases_stream_panel(
        sources.read_stream(spark, feed, "covid19_basic_differences"),
        src.covid19_tests, stages, out, ckpt)
    expected = staged.panel_from_stages(src.covid19_basic_differences, src.covid19_tests,
                                        stages, sort=False)
    assert final.count() == expected.count()
    assert rows(final) == rows(expected)


def test_latest_values_after_a_repeated_batch(spark, tmp_path):
    path = str(tmp_path / "updates")
    for batch, changes in [(0, [("a", 1), (None, 1)]), (1, [("a", 2)]), (1, [("a", 2)]), (2, []),
                           (3, [(None, None), ("c", 1)])]:
        rollups.append_updates(spark.createDataFrame(changes, "k string, v bigint"), batch, path)
    assert rows(rollups.latest_values(spark.read.parquet(path), ["k"])) == normalize(
        [("a", 2), (None, None), ("c", 1)])


def test_stream_without_rows(spark, src, tmp_path):
    os.makedirs(tmp_path / "feed")
    feed = sources.read_stream(spark, str(tmp_path / "feed"), "covid19_tests")
    assert rollups.tests_stream_series(feed, str(tmp_path / "out"), str(tmp_path / "ckpt")).count() == 0
