"""Reports on weather slots that were read more than once."""

import datetime as dt

import pytest

from tessera.plans import weather_reports

COLUMNS = "city string, date date, hour int, temp double, rain double, gust double, wind double, " \
          "humidity int, cloud int, pressure double"


@pytest.mark.parametrize("report", [weather_reports.weather_station_spread,
                                    weather_reports.weather_repeated_readings])
def test_slots_read_once_are_not_aggregated(spark, capsys, report):
    day, rest = dt.date(2020, 3, 1), (0.0, 9.0, 4.0, 80, 10, 1010.0)
    rows = [("Aa", day, 6, 1.5, *rest), ("Aa", day, 6, 4.0, *rest), ("Aa", day, 6, 4.0, *rest),
            ("Aa", day, 9, 2.0, *rest), ("Bb", day, 6, 3.0, *rest)]
    found = report(spark.createDataFrame(rows, COLUMNS))
    assert [(r.city, r.hour, r.readings, r.temp_spread) for r in found.collect()] == [("Aa", 6, 3, 2.5)]
    found.explain()
    before_shuffle = capsys.readouterr().out.rpartition("Exchange")[2]
    assert "Scan" in before_shuffle and "Aggregate" not in before_shuffle
