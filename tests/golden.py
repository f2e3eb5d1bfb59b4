"""A small hand-built data set with known feature tables and panel.

All names, codes and figures are made up for the tests. Each row exercises
one rule, noted beside it.
"""

from __future__ import annotations

import datetime as dt

from tessera.sources.schemas import SOURCE_SCHEMAS

D = dt.date

ROWS = {
    "lookup_table": [
        ("Alfa", "AAA", None),          # named differently elsewhere
        ("Alfa", "AAA", "North"),       # province row: never in the profile
        ("Bravo", "BBB", None),
        ("Charlie", "CCC", None),       # missing from countries
        ("Ship", None, None),           # kept with no code
    ],
    "countries": [
        ("Republic of Alfa", "AAA", "Alfaville", 1000, 12.3456, 40.5),
        ("Bravo", "BBB", "Bravoton", 500, 7.0, None),
    ],
    "life_expectancy": [
        ("Alfa Rep.", "AAA", 1965, 60.25),
        ("Alfa Rep.", "AAA", 1990, 70.0),
        ("Alfa Rep.", "AAA", 2015, 78.756),
        ("Bravo", None, 1965, 58.0),     # no code in the earlier year: no change
        ("Bravo", "BBB", 2015, 70.0),
        ("Charlie", "OLD", 1965, 55.0),  # paired by name; the later code wins
        ("Charlie", "CCC", 2015, 53.5),
    ],
    "economies": [
        ("Republic of Alfa", 2016, 900000.0, 290, 31.456, 5.0),
        ("Republic of Alfa", 2019, 1000000.0, 300, 35.0, 4.567),
        ("Republic of Alfa", 2019, 1000000.0, 300, 35.0, 4.567),  # repeated row
        ("Bravo", 2019, 5000.0, 500, None, 9.0),                  # no 2016 row
        ("Charlie", 2016, 100.0, 10, 40.0, 21.0),
        ("Charlie", 2019, 100.0, 0, None, 20.0),                  # zero divisor
    ],
    "religions": [
        ("Republic of Alfa", 2020, "Christianity", 600),
        ("Republic of Alfa", 2020, "Islam", 200),
        ("Republic of Alfa", 2020, "Judaism", 0),
        ("Republic of Alfa", 2020, "Unlisted", 100),
        ("Republic of Alfa", 2010, "Hinduism", 999),
        ("Bravo", 2020, "Islam", 0),
        ("Echo", 2020, "Buddhism", 30),
        ("Echo", 2020, "Buddhism", 10),
        ("Echo", 2020, "Hinduism", 25),
        ("Echo", 2020, "Folk Religions", 20),
        ("Echo", 2020, "Other Religions", 9),
        ("Echo", 2020, "Unaffiliated Religions", 6),
        ("All Countries", 2020, "Islam", 5000),
    ],
    "weather": [
        ("Alfaville", D(2020, 1, 21), 12, 1.0, 1.0, 99.0),
        ("Alfaville", D(2020, 1, 22), 3, -10.0, 0.5, 40.0),
        ("Alfaville", D(2020, 1, 22), 6, 1.0, 0.0, 9.0),
        ("Alfaville", D(2020, 1, 22), 18, 4.0, 0.1, 12.0),
        ("Alfaville", D(2020, 3, 1), 21, 5.0, 2.0, 20.0),
        ("Alfaville", D(2020, 11, 9), 12, None, None, 7.0),
        ("Alfaville", D(2020, 11, 10), 12, 3.0, 0.0, 5.0),
        ("Bravoton", D(2020, 6, 6), 9, 25.0, 0.0, 3.0),
        ("Elsewhere", D(2020, 6, 6), 9, 30.0, 0.0, 4.0),
    ],
    "covid19_basic_differences": [
        ("Alfa", D(2020, 1, 22), None),
        ("Alfa", D(2020, 3, 1), 5),
        ("Alfa", D(2020, 11, 9), -2),
        ("Alfa", D(2020, 11, 10), 7),
        ("Bravo", D(2020, 6, 6), 3),
        ("Charlie", D(2020, 6, 5), 1),
        ("Ship", D(2020, 2, 29), 9),
        ("Unknown", None, 0),
    ],
    "covid19_tests": [
        ("AAA", D(2020, 3, 1), "tests performed", 100),
        ("AAA", D(2020, 3, 1), "people tested", 80),
        ("BBB", D(2020, 6, 6), "people tested", 40),
        (None, D(2020, 2, 29), "tests performed", 11),
    ],
}


def frames(spark, rows=None):
    """The golden sources as DataFrames with the declared schemas."""
    rows = rows or ROWS
    out = {}
    for name, data in rows.items():
        schema = SOURCE_SCHEMAS[name]
        width = len(data[0]) if data else len(schema.fields)
        padded = [tuple(r) + (None,) * (len(schema.fields) - width) for r in data]
        out[name] = spark.createDataFrame(padded, schema)
    return out


def write_sources(spark, folder: str, rows=None) -> str:
    """Store the golden sources as ``<folder>/<table>.parquet``."""
    for name, df in frames(spark, rows).items():
        df.coalesce(1).write.parquet(f"{folder}/{name}.parquet")
    return folder
