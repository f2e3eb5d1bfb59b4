"""Column expressions shared by the jobs; all are built-in Spark functions."""

from tessera.functions.calendar import (
    compact_date, month_start, season_code, week_start, weekday_number,
    weekend_flag)
from tessera.functions.numeric import percent_of, ratio, round2
from tessera.functions.ordering import first_by_key, nulls_last_key

__all__ = [
    "compact_date", "month_start", "season_code", "week_start",
    "weekday_number", "weekend_flag", "percent_of", "ratio", "round2",
    "first_by_key", "nulls_last_key",
]
