"""Parameters of the panel job: years, date range, labels and filters, with their defaults."""

from __future__ import annotations

import dataclasses
import datetime as dt

from tessera.functions.calendar import compact_date
from tessera.operators.rollup import DAYTIME_HOURS, HOURS_PER_READING
from tessera.sources.schemas import RELIGION_LABELS


@dataclasses.dataclass(frozen=True)
class PanelConfig:
    life_from_year: int = 1965
    life_to_year: int = 2015
    gini_year: int = 2016
    economy_year: int = 2019
    religion_year: int = 2020
    religion_excluded: str = "All Countries"
    religion_labels: tuple[str, ...] = RELIGION_LABELS
    daytime_hours: tuple[int, ...] = DAYTIME_HOURS
    hours_per_reading: int = HOURS_PER_READING
    # Weather is limited to the span of the case data; the case rows are not.
    # Both bounds may also be given as text, yyyyMMdd.
    start: dt.date | str = dt.date(2020, 1, 22)
    end: dt.date | str = dt.date(2020, 11, 9)
    test_entity: str = "tests performed"

    def __post_init__(self):
        for name in ("start", "end"):
            if isinstance(bound := getattr(self, name), str):
                object.__setattr__(self, name, compact_date(bound))


DEFAULT = PanelConfig()
