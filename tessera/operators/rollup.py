"""Roll sub-daily readings up to days."""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

DAYTIME_HOURS = (6, 9, 12, 15, 18)
HOURS_PER_READING = 3


def daily_rollup(readings: DataFrame, *, key: str = "city", date: str = "date",
                 hour: str = "hour", temp: str = "temp", rain: str = "rain",
                 gust: str = "gust", start: dt.date | None = None,
                 end: dt.date | None = None,
                 daytime_hours: tuple[int, ...] = DAYTIME_HOURS,
                 hours_per_reading: int = HOURS_PER_READING) -> DataFrame:
    """One row per (key, date) with readings between ``start`` and ``end``.

    Columns: ``avg_temp`` (mean non-NULL temperature at daytime hours),
    ``max_wind`` (largest gust at any hour), ``rainy_hours`` (readings with
    rain > 0 times the hours each reading covers), ``daytime_readings`` and
    ``readings``. Every reading counts, repeats included. All measures come
    from one aggregation over one scan, combined per map task before the
    shuffle, so a key holding a large part of the rows still sends at most
    one partial row per day from each task.
    """
    rows = readings
    if start is not None and end is not None:
        rows = rows.filter(F.col(date).between(F.lit(start), F.lit(end)))
    elif start is not None:
        rows = rows.filter(F.col(date) >= F.lit(start))
    elif end is not None:
        rows = rows.filter(F.col(date) <= F.lit(end))
    daytime = F.col(hour).isin(*daytime_hours)
    return rows.groupBy(key, date).agg(
        F.avg(F.when(daytime, F.col(temp))).alias("avg_temp"),
        F.max(gust).alias("max_wind"),
        (F.count_if(F.col(rain) > 0) * F.lit(hours_per_reading)).cast("bigint")
        .alias("rainy_hours"),
        F.count_if(daytime).alias("daytime_readings"),
        F.count(F.lit(1)).alias("readings"),
    )
