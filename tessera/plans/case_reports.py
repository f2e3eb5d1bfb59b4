"""Reports on the daily case rows and the testing series.

Several of them work on the complete country-by-day grid: every country of
the case data crossed with every date of the panel's range. The grid is
generated per country with ``sequence`` and ``explode`` (a generator, not a
join), then added up with the case rows per country and date.
Windows over the grid are partitioned by country, and a country never holds
more grid rows than the range has days.
"""

from __future__ import annotations

import math

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from tessera.functions import ratio, season_code, week_start, weekday_number, weekend_flag
from tessera.plans.config import DEFAULT, PanelConfig

#: Countries whose grid days one task holds on average.
COUNTRIES_PER_TASK = 500


def calendar_features(cases: DataFrame) -> DataFrame:
    """Weekend flag and season code for every case row."""
    return cases.select("country", "date", "confirmed",
                        weekend_flag(F.col("date")).alias("weekend"),
                        season_code(F.col("date")).alias("season"))


def spine_calendar_grid(cases: DataFrame, cfg: PanelConfig = DEFAULT) -> DataFrame:
    """One row per case-data country and date of the range, repeats collapsed.

    Rows are dealt out by country, ``COUNTRIES_PER_TASK`` to a task on average.
    Grid rows compress so well that tasks sized by shuffled bytes would hold
    millions of them, and every window over a country sorts its task's rows.
    """
    named = cases.filter(F.col("country").isNotNull())
    countries = named.agg(F.approx_count_distinct("country")).first()[0]
    tasks = max(math.ceil(countries / COUNTRIES_PER_TASK), 1)
    days = named.select("country").distinct().repartition(tasks, "country").select(
        "country", F.explode(F.sequence(F.lit(cfg.start), F.lit(cfg.end), F.expr("INTERVAL 1 DAY"))).alias("date"),
        F.lit(None).cast("bigint").alias("confirmed"), F.lit(None).cast("boolean").alias("_reported"))
    reported = (named.filter(F.col("date").between(F.lit(cfg.start), F.lit(cfg.end)))
                .select("country", "date", "confirmed", F.lit(True).alias("_reported")))
    return (days.unionByName(reported).groupBy("country", "date")
            .agg(F.sum("confirmed").alias("confirmed"), F.count("_reported").alias("reported_rows"))
            .repartition(tasks, "country"))


def _by_date(country: str = "country") -> Window:
    return Window.partitionBy(country).orderBy("date")


def cumulative_cases(grid: DataFrame) -> DataFrame:
    """Running total of the grid's confirmed per country, NULL counted as 0."""
    w = _by_date().rowsBetween(Window.unboundedPreceding, Window.currentRow)
    return grid.select("country", "date", "confirmed",
                       F.sum(F.coalesce(F.col("confirmed"), F.lit(0))).over(w)
                       .cast("bigint").alias("cumulative_confirmed"))


def corrected_daily_cases(grid: DataFrame) -> DataFrame:
    """Daily counts with negative corrections taken off the days before them.

    A correction takes back the latest cases, so the corrected running total is
    the least one from that day on, and never below 0. No corrected count is
    negative, and a country's counts still add up to its reported total.
    """
    later = _by_date().rowsBetween(Window.currentRow, Window.unboundedFollowing)
    least = F.min("cumulative_confirmed").over(later)
    totals = cumulative_cases(grid).withColumn(
        "corrected_total", F.greatest(least, F.lit(0).cast("bigint")))
    before = F.lag("corrected_total", 1, 0).over(_by_date())
    return totals.select("country", "date", F.col("confirmed").alias("reported"),
                         (F.col("corrected_total") - before).alias("corrected"), "corrected_total")


def rolling_cases(grid: DataFrame, days: int = 7) -> DataFrame:
    """Trailing mean over the last ``days`` grid dates, NULL counted as 0."""
    w = _by_date().rowsBetween(-(days - 1), Window.currentRow)
    filled = F.coalesce(F.col("confirmed"), F.lit(0)).cast("double")
    return grid.select("country", "date", F.avg(filled).over(w).alias("avg7"),
                       F.count(F.lit(1)).over(w).cast("int").alias("days_in_window"))


def panel_missing_days(grid: DataFrame) -> DataFrame:
    """Per country, days of the range with no case row, told apart from zero counts.

    ``missing_days`` have no row at all; ``null_count_days`` have rows whose
    counts are all NULL; ``zero_count_days`` report 0. The longest run of
    consecutive missing days uses gaps and islands: along a country's dates,
    a missing day minus the number of missing days so far is the same for
    every day of one run. The window runs over at most the range's days per
    country, and both aggregations combine partial rows before the shuffle.
    """
    absent = F.col("reported_rows") == 0
    so_far = F.sum(absent.cast("int")).over(
        _by_date().rowsBetween(Window.unboundedPreceding, Window.currentRow)).cast("int")
    keyed = grid.select("country", "date", "confirmed", absent.alias("_absent"),
                        F.when(absent, F.date_sub(F.col("date"), so_far)).alias("_run"))
    per_run = keyed.groupBy("country", "_run").agg(
        F.count(F.lit(1)).alias("_days"),
        F.count_if(F.col("_absent")).alias("_missing"),
        F.count_if(~F.col("_absent") & F.col("confirmed").isNull()).alias("_null"),
        F.count_if(F.col("confirmed") == 0).alias("_zero"),
        F.min(F.when(F.col("_absent"), F.col("date"))).alias("_first"),
        F.max(F.when(F.col("_absent"), F.col("date"))).alias("_last"))
    return per_run.groupBy("country").agg(
        F.sum("_days").cast("bigint").alias("grid_days"),
        F.sum("_missing").cast("bigint").alias("missing_days"),
        F.sum("_null").cast("bigint").alias("null_count_days"),
        F.sum("_zero").cast("bigint").alias("zero_count_days"),
        F.min("_first").alias("first_missing_date"),
        F.max("_last").alias("last_missing_date"),
        F.coalesce(F.max(F.when(F.col("_run").isNotNull(), F.col("_days"))), F.lit(0))
        .cast("bigint").alias("longest_missing_run"))


def lagged_case_features(grid: DataFrame, lags: tuple[int, ...] = (1, 7, 14),
                         days: int = 7) -> DataFrame:
    """Earlier counts and week-over-week growth per country and grid day.

    Models of daily counts use the recent past as inputs. On the complete
    grid one row is one day, so a lag of n rows is n calendar days; a lag
    keeps a NULL count NULL. ``cases_7d`` and ``cases_prev_7d`` sum the last
    ``days`` days and the ``days`` before them (NULL counted as 0), and the
    growth ratio is their quotient once both windows are full, NULL for a
    zero earlier week. Windows are partitioned by country and never hold
    more rows than the range has days.
    """
    w = _by_date()
    filled = F.coalesce(F.col("confirmed"), F.lit(0))
    recent = F.sum(filled).over(w.rowsBetween(-(days - 1), Window.currentRow))
    earlier = F.sum(filled).over(w.rowsBetween(-(2 * days - 1), -days))
    full = F.count(F.lit(1)).over(w.rowsBetween(-(2 * days - 1), Window.currentRow)) == 2 * days
    return grid.select(
        "country", "date", "confirmed",
        *[F.lag("confirmed", n).over(w).alias(f"confirmed_lag{n}") for n in lags],
        recent.cast("bigint").alias("cases_7d"),
        earlier.cast("bigint").alias("cases_prev_7d"),
        F.when(full, F.try_divide(recent.cast("double"), earlier.cast("double")))
        .alias("weekly_growth_ratio"))


def negative_count_corrections(cases: DataFrame) -> DataFrame:
    """Countries whose daily counts include negative values, and how large they are.

    Daily counts are differences of cumulative totals, so a revision shows
    up as a negative day. Per country: how many such rows, their sum, the
    largest single one, the first and last date, and the share of the
    positive counts they cancel. One aggregation with map-side combining.
    """
    c = F.col("confirmed")
    negative = c < 0
    per_country = (cases.filter(F.col("country").isNotNull()).groupBy("country")
                   .agg(F.count_if(negative).alias("correction_rows"),
                        F.sum(F.when(negative, c)).alias("correction_total"),
                        F.min(F.when(negative, c)).alias("largest_correction"),
                        F.min(F.when(negative, F.col("date"))).alias("first_correction_date"),
                        F.max(F.when(negative, F.col("date"))).alias("last_correction_date"),
                        F.sum(F.when(c > 0, c)).alias("_positive")))
    return (per_country.filter(F.col("correction_rows") > 0)
            .select("country", "correction_rows", "correction_total", "largest_correction",
                    "first_correction_date", "last_correction_date",
                    F.try_divide(-F.col("correction_total").cast("double"),
                                 F.col("_positive").cast("double"))
                    .alias("share_of_positive")))


def case_doubling_time(grid: DataFrame) -> DataFrame:
    """Days since the case count was last at most half its current level.

    The level of a day is the peak of the running total of confirmed cases
    so far (NULL counted as 0), so revisions downwards do not make it fall.
    ``doubling_days`` is the day minus the latest day whose level was at most
    half of it; NULL when the level is 0 or was never that low on the grid.

    The level never falls along the dates, so the days at or below a value
    form a prefix, and the match is an as-of lookup: each day enters once as
    an anchor (its level) and once as a probe (half its level), sorted by
    value with anchors before probes on ties, and the last anchor date
    before a probe is the answer. One window per country over at most twice
    the range's days; no pairs of days are formed.
    """
    w = _by_date().rowsBetween(Window.unboundedPreceding, Window.currentRow)
    running = F.sum(F.coalesce(F.col("confirmed"), F.lit(0))).over(w)
    levels = (grid.select("country", "date", running.alias("_cum"))
              .select("country", "date", F.max("_cum").over(w).cast("bigint").alias("level")))
    anchor = F.struct(F.col("level").cast("double").alias("_value"), F.lit(0).alias("_kind"),
                      F.col("date").alias("_anchor"))
    probe = F.struct((F.col("level").cast("double") / 2).alias("_value"), F.lit(1).alias("_kind"),
                     F.lit(None).cast("date").alias("_anchor"))
    order = Window.partitionBy("country").orderBy("_value", "_kind", "_anchor") \
        .rowsBetween(Window.unboundedPreceding, Window.currentRow)
    matched = (levels.select("country", "date", "level", F.inline(F.array(anchor, probe)))
               .select("*", F.last("_anchor", ignorenulls=True).over(order).alias("_match"))
               .filter(F.col("_kind") == 1))
    days = F.when(F.col("level") > 0, F.datediff(F.col("date"), F.col("_match")))
    return matched.select("country", "date", "level", days.cast("int").alias("doubling_days"))


def case_peak_week(grid: DataFrame) -> DataFrame:
    """Per country, the week of the range with the most confirmed cases.

    Weeks start on Monday; a week's total sums the grid's counts with NULL
    as 0, so the first and last week of the range may be partial. The peak
    is the largest weekly total, the earliest such week on a tie, and is
    NULL when no week has a positive total. ``weeks_to_peak`` counts weeks
    from the country's first week of the range, ``peak_share`` is the peak's
    share of all cases over the range (NULL for a total of 0). Two
    aggregations, both combined per map task; the second sees at most one
    row per week of the range per country.
    """
    weekly = (grid.groupBy("country", week_start(F.col("date")).alias("week_start"))
              .agg(F.sum(F.coalesce(F.col("confirmed"), F.lit(0))).alias("total")))
    per_country = weekly.groupBy("country").agg(
        F.count(F.lit(1)).alias("weeks"), F.min("week_start").alias("_first"),
        F.sum("total").alias("range_total"),
        F.min(F.struct((-F.col("total")).alias("neg"), F.col("week_start").alias("w")))
        .alias("_peak"))
    peak_total = -F.col("_peak.neg")
    positive = peak_total > 0
    return per_country.select(
        "country", F.col("weeks").cast("bigint").alias("weeks"),
        F.when(positive, F.col("_peak.w")).alias("peak_week_start"),
        F.when(positive, peak_total).cast("bigint").alias("peak_total"),
        F.when(positive, (F.datediff(F.col("_peak.w"), F.col("_first")) / 7).cast("int"))
        .alias("weeks_to_peak"),
        F.col("range_total").cast("bigint").alias("range_total"),
        F.when(positive, ratio(peak_total, F.col("range_total"))).alias("peak_share"))


def first_case_date(cases: DataFrame, cfg: PanelConfig = DEFAULT) -> DataFrame:
    """First date with a positive count per country, with totals over all rows."""
    first = F.min(F.when(F.col("confirmed") > 0, F.col("date")))
    return (cases.filter(F.col("country").isNotNull()).groupBy("country")
            .agg(first.alias("first_case_date"),
                 F.sum("confirmed").alias("total_confirmed"),
                 F.countDistinct("date").alias("reported_days"))
            .select("country", "first_case_date",
                    F.datediff(F.col("first_case_date"), F.lit(cfg.start)).cast("int")
                    .alias("days_from_start"),
                    "total_confirmed", "reported_days"))


def epidemic_spread_weekly(first_cases: DataFrame, cfg: PanelConfig = DEFAULT) -> DataFrame:
    """How many countries had reported a case, week by week over the range.

    ``first_cases`` holds one row per case-data country as
    :func:`first_case_date` returns it. For each Monday-start week that
    overlaps the range, ``new_countries`` counts the countries whose first
    positive count falls in that week, ``countries_with_cases`` those whose
    first positive count is on or before the week's Sunday (earlier dates
    included), and ``share_with_cases`` divides that by every case-data
    country, including those that never report a positive count. The
    countries are first reduced to one row per first-case week, so the
    running count over the weeks runs on at most one row per week.
    """
    first_week = week_start(F.col("first_case_date"))
    by_week = (first_cases.groupBy(first_week.alias("week_start"))
               .agg(F.count(F.lit(1)).alias("countries"),
                    F.count("first_case_date").alias("first_cases")))
    range_weeks = first_cases.sparkSession.range(1).select(F.explode(F.sequence(
        week_start(F.lit(cfg.start)), week_start(F.lit(cfg.end)), F.expr("INTERVAL 1 WEEK")))
        .alias("week_start"), F.lit(True).alias("_in_range"))
    weeks = by_week.join(range_weeks, "week_start", "full")
    running = (Window.orderBy(F.col("week_start").asc_nulls_first())
               .rowsBetween(Window.unboundedPreceding, Window.currentRow))
    everything = Window.partitionBy()
    new = F.coalesce(F.col("first_cases"), F.lit(0))
    counted = weeks.select(
        "week_start", "_in_range", new.alias("new_countries"),
        F.sum(new).over(running).alias("countries_with_cases"),
        F.sum(F.coalesce(F.col("countries"), F.lit(0))).over(everything).alias("case_countries"))
    return counted.filter(F.col("_in_range")).select(
        "week_start", F.col("new_countries").cast("bigint").alias("new_countries"),
        F.col("countries_with_cases").cast("bigint").alias("countries_with_cases"),
        F.col("case_countries").cast("bigint").alias("case_countries"),
        ratio(F.col("countries_with_cases"), F.col("case_countries")).alias("share_with_cases"))


def early_growth_rate(cumulative: DataFrame, first_cases: DataFrame,
                      days: int = 30) -> DataFrame:
    """Least-squares slope of ln(cumulative cases) over the first ``days`` days.

    The fit is one aggregation per country (``regr_slope``).
    """
    firsts = first_cases.filter(F.col("first_case_date").isNotNull()) \
        .select(F.col("country").alias("_f_country"), "first_case_date")
    joined = cumulative.join(firsts, cumulative["country"] == firsts["_f_country"], "inner")
    x = F.datediff(F.col("date"), F.col("first_case_date")).cast("double")
    points = joined.filter(
        (F.col("date") >= F.col("first_case_date"))
        & (F.col("date") <= F.date_add(F.col("first_case_date"), days - 1))
        & (F.col("cumulative_confirmed") > 0)
    ).select("country", x.alias("x"), F.log(F.col("cumulative_confirmed").cast("double"))
             .alias("y"))
    fits = points.groupBy("country").agg(
        F.count(F.lit(1)).alias("n"), F.regr_slope("y", "x").alias("growth_rate"))
    return (fits.filter(F.col("n") >= 2)
            .select("country", F.col("n").cast("int").alias("points"), "growth_rate")
            .withColumn("doubling_days",
                        F.when(F.col("growth_rate") > 0,
                               F.lit(math.log(2)) / F.col("growth_rate"))))


def weekday_reporting_effect(grid: DataFrame) -> DataFrame:
    """Each weekday's share of a country's confirmed cases over the grid."""
    per_day = (grid.groupBy("country", weekday_number(F.col("date")).alias("weekday"))
               .agg(F.sum(F.coalesce(F.col("confirmed"), F.lit(0))).cast("bigint")
                    .alias("confirmed")))
    total = F.sum("confirmed").over(Window.partitionBy("country"))
    return per_day.select("country", F.col("weekday").cast("int").alias("weekday"),
                          "confirmed", ratio(F.col("confirmed"), total).alias("share"))


def cases_quantiles_approx(cases: DataFrame, accuracy: int = 10000) -> DataFrame:
    """Approximate median and 95th percentile of daily counts per country."""
    rows = cases.filter(F.col("country").isNotNull() & F.col("confirmed").isNotNull())
    q = F.percentile_approx("confirmed", [0.5, 0.95], accuracy)
    return (rows.groupBy("country").agg(F.count(F.lit(1)).alias("n"), q.alias("_q"))
            .select("country", "n", F.col("_q")[0].cast("bigint").alias("p50"),
                    F.col("_q")[1].cast("bigint").alias("p95")))


def country_codes(lookup_table: DataFrame) -> DataFrame:
    """Least code of each country-level lookup name."""
    return (lookup_table.filter(F.col("province").isNull())
            .groupBy("country").agg(F.min("iso3").alias("code")))


def tests_per_code_day(covid19_tests: DataFrame, cfg: PanelConfig = DEFAULT,
                       how: str = "sum") -> DataFrame:
    """The panel's testing series summed (or maximised) per code and date."""
    rows = covid19_tests.filter(F.col("entity") == cfg.test_entity)
    agg = F.sum("tests_performed") if how == "sum" else F.max("tests_performed")
    return rows.groupBy("ISO", "date").agg(agg.alias("tests"))


def positivity_rate(grid: DataFrame, lookup_table: DataFrame, covid19_tests: DataFrame,
                    cfg: PanelConfig = DEFAULT) -> DataFrame:
    """Confirmed cases per test performed on every grid row."""
    codes = country_codes(lookup_table).withColumnRenamed("country", "_c_country")
    tests = tests_per_code_day(covid19_tests, cfg).withColumnRenamed("date", "_t_date")
    df = grid.join(codes, grid["country"] == codes["_c_country"], "left")
    df = df.join(tests, (df["code"] == tests["ISO"]) & (df["date"] == tests["_t_date"]), "left")
    return df.select("country", "date", "confirmed", "tests",
                     ratio(F.col("confirmed"), F.col("tests")).alias("positivity"))


def tests_per_case_weekly(daily: DataFrame) -> DataFrame:
    """Tests performed per confirmed case, per country and Monday-start week.

    ``daily`` holds the grid's rows with the day's tests, as
    :func:`positivity_rate` returns them. A week sums the confirmed counts
    (NULL as 0) and the tests of the days that have a test report; the
    ratio is NULL when the week has no test report or no positive case
    total. If tests follow cases, the ratio stays level; a falling ratio
    means cases are found with fewer tests each. One aggregation per
    country-week, combined per map task.
    """
    weekly = daily.groupBy("country", week_start(F.col("date")).alias("week_start")).agg(
        F.count(F.lit(1)).alias("days"),
        F.sum(F.coalesce(F.col("confirmed"), F.lit(0))).alias("confirmed"),
        F.count("tests").alias("test_days"), F.sum("tests").alias("tests"))
    return weekly.select(
        "country", "week_start", F.col("days").cast("int").alias("days"),
        F.col("confirmed").cast("bigint").alias("confirmed"),
        F.col("test_days").cast("int").alias("test_days"),
        F.col("tests").cast("bigint").alias("tests"),
        F.when(F.col("confirmed") > 0, ratio(F.col("tests"), F.col("confirmed")))
        .alias("tests_per_case"))


def tests_fill_forward(grid: DataFrame, lookup_table: DataFrame, covid19_tests: DataFrame,
                       cfg: PanelConfig = DEFAULT) -> DataFrame:
    """Latest earlier (or same-day) test report of the country's code on each grid row.

    An as-of join written as a union: grid rows and report rows of the same
    country are ordered by date (reports first on a tie) and each grid row
    takes the last report seen, with a running ``last(..., ignorenulls)``.
    """
    codes = country_codes(lookup_table)
    reports = (covid19_tests.filter((F.col("entity") == cfg.test_entity)
                                    & F.col("tests_performed").isNotNull())
               .groupBy("ISO", "date").agg(F.max("tests_performed").alias("_value")))
    country_reports = (codes.join(reports, codes["code"] == reports["ISO"], "inner")
                       .select("country", "date", F.lit(0).alias("_order"),
                               F.col("_value"), F.col("date").alias("_report_date")))
    grid_rows = grid.select("country", "date", F.lit(1).alias("_order"),
                            F.lit(None).cast("bigint").alias("_value"),
                            F.lit(None).cast("date").alias("_report_date"))
    both = grid_rows.unionByName(country_reports)
    w = (Window.partitionBy("country").orderBy("date", "_order")
         .rowsBetween(Window.unboundedPreceding, Window.currentRow))
    filled = both.select(
        "country", "date", "_order",
        F.last("_value", ignorenulls=True).over(w).alias("tests_filled"),
        F.last("_report_date", ignorenulls=True).over(w).alias("report_date"))
    return filled.filter(F.col("_order") == 1).select("country", "date", "tests_filled",
                                                     "report_date")


def country_period_totals(cases: DataFrame, covid19_tests: DataFrame, lookup_table: DataFrame,
                          countries: DataFrame, cfg: PanelConfig = DEFAULT) -> DataFrame:
    """Cases and tests per country over the panel's range, with cases per 100,000."""
    in_range = F.col("date").between(F.lit(cfg.start), F.lit(cfg.end))
    totals = (cases.filter(F.col("country").isNotNull()).groupBy("country")
              .agg(F.coalesce(F.sum(F.when(in_range, F.col("confirmed"))), F.lit(0))
                   .cast("bigint").alias("total_confirmed")))
    codes = country_codes(lookup_table).withColumnRenamed("country", "_c_country")
    tests = (covid19_tests.filter((F.col("entity") == cfg.test_entity) & in_range)
             .groupBy("ISO").agg(F.sum("tests_performed").alias("total_tests")))
    pops = (countries.filter(F.col("iso3").isNotNull()).groupBy("iso3")
            .agg(F.max("population").alias("population")))
    df = totals.join(codes, totals["country"] == codes["_c_country"], "left")
    df = df.join(tests, df["code"] == tests["ISO"], "left")
    df = df.join(pops, df["code"] == pops["iso3"], "left")
    per_100k = F.try_divide(F.col("total_confirmed").cast("double") * F.lit(100000.0),
                            F.col("population").cast("double"))
    return df.select("country", "code", "total_confirmed", "total_tests", "population",
                     per_100k.alias("cases_per_100k"))


def top_countries_per_capita(totals: DataFrame, k: int = 10) -> DataFrame:
    """The ``k`` countries with the most cases per 100,000 people.

    ``orderBy(...).limit(k)`` plans as a top-k per partition followed by one
    merge of k rows per partition; the rank is numbered on those k rows only.
    """
    top = (totals.filter(F.col("cases_per_100k").isNotNull())
           .orderBy(F.col("cases_per_100k").desc(), F.col("country").asc())
           .limit(k))
    w = Window.orderBy(F.col("cases_per_100k").desc(), F.col("country").asc())
    return top.select(F.row_number().over(w).cast("int").alias("rank"), "country",
                      "cases_per_100k", "total_confirmed", "population")


def weekly_case_rank(grid: DataFrame, lookup_table: DataFrame,
                     countries: DataFrame) -> DataFrame:
    """Per country and Monday-start week, cases per 100,000 and the week's rank.

    A week sums the grid's counts with NULL as 0. The population comes from
    the country's lookup code, as in :func:`country_period_totals`; without
    a code or a positive population the rate and the rank are NULL. Countries
    are ranked within the week by rate, highest first, and equal rates share
    a rank. ``rank_change`` is last week's rank minus this week's, so a
    positive value means the country climbed. The grid is first reduced to
    one row per country and week (combined per map task), so both windows
    see at most weeks x countries rows.
    """
    weekly = (grid.groupBy("country", week_start(F.col("date")).alias("week_start"))
              .agg(F.sum(F.coalesce(F.col("confirmed"), F.lit(0))).alias("confirmed")))
    codes = country_codes(lookup_table).withColumnRenamed("country", "_c_country")
    pops = (countries.filter(F.col("iso3").isNotNull()).groupBy("iso3")
            .agg(F.max("population").alias("population")))
    people = (codes.join(pops, codes["code"] == pops["iso3"], "inner")
              .select("_c_country", "population"))
    rated = (weekly.join(people, weekly["country"] == people["_c_country"], "left")
             .select("country", "week_start", F.col("confirmed").cast("bigint").alias("confirmed"),
                     F.try_divide(F.col("confirmed").cast("double") * F.lit(100000.0),
                                  F.col("population").cast("double")).alias("cases_per_100k")))
    rate = F.col("cases_per_100k")
    in_week = Window.partitionBy("week_start", rate.isNull()).orderBy(rate.desc())
    ranked = rated.select(
        "country", "week_start", "confirmed", "cases_per_100k",
        F.when(rate.isNotNull(), F.rank().over(in_week)).cast("int").alias("rank"),
        F.count(rate).over(Window.partitionBy("week_start")).cast("int")
        .alias("countries_ranked"))
    by_week = Window.partitionBy("country").orderBy("week_start")
    return ranked.withColumn(
        "rank_change", (F.lag("rank").over(by_week) - F.col("rank")).cast("int"))


def tests_performed_series(covid19_tests: DataFrame, cfg: PanelConfig = DEFAULT) -> DataFrame:
    """Rows of the panel's testing series, as stored."""
    return (covid19_tests.filter(F.col("entity") == cfg.test_entity)
            .select("ISO", "date", "tests_performed"))


def tests_double_reported(covid19_tests: DataFrame, cfg: PanelConfig = DEFAULT) -> DataFrame:
    """Code-days reported under at least two testing series."""
    tp = F.when(F.col("entity") == cfg.test_entity, F.col("tests_performed"))
    return (covid19_tests.filter(F.col("ISO").isNotNull()).groupBy("ISO", "date")
            .agg(F.array_sort(F.collect_set("entity")).alias("entities"),
                 F.count(F.lit(1)).alias("rows"), F.sum(tp).alias("tests_performed"))
            .filter(F.size("entities") >= 2))


def tests_reporting_gaps(covid19_tests: DataFrame, cfg: PanelConfig = DEFAULT,
                         long_gap_days: int = 7) -> DataFrame:
    """How often each code reports the panel's testing series, and its longest silences.

    The panel fills a missing test count with the latest earlier report, so
    the gaps between reports bound how stale a filled value can be. A
    report day is a date with at least one non-NULL count of the series.
    Per code: report days, first and last one, the mean and the longest gap
    in days between consecutive report days, and how many gaps exceed
    ``long_gap_days``. Report days are collapsed per code and date first
    (combined per map task), so the window over a code never holds more
    rows than it has distinct dates.
    """
    days = (covid19_tests.filter((F.col("entity") == cfg.test_entity) & F.col("ISO").isNotNull()
                                 & F.col("date").isNotNull()
                                 & F.col("tests_performed").isNotNull())
            .groupBy("ISO", "date").agg(F.count(F.lit(1)).alias("_n")))
    gap = F.datediff(F.col("date"), F.lag("date").over(Window.partitionBy("ISO").orderBy("date")))
    gaps = days.select("ISO", "date", gap.alias("_gap"))
    return gaps.groupBy("ISO").agg(
        F.count(F.lit(1)).cast("bigint").alias("report_days"),
        F.min("date").alias("first_report"), F.max("date").alias("last_report"),
        F.avg("_gap").alias("mean_gap_days"),
        F.max("_gap").cast("int").alias("longest_gap_days"),
        F.count_if(F.col("_gap") > long_gap_days).cast("bigint").alias("long_gaps"))


def tests_series_inventory(covid19_tests: DataFrame) -> DataFrame:
    """Per code and series: rows, date span, distinct days, NULL counts and totals."""
    per_series = covid19_tests.groupBy("ISO", "entity").agg(
        F.count(F.lit(1)).alias("rows"), F.min("date").alias("first_date"),
        F.max("date").alias("last_date"), F.countDistinct("date").alias("reported_days"),
        F.count_if(F.col("tests_performed").isNull()).alias("null_counts"),
        F.sum("tests_performed").alias("total_tests"))
    others = F.count(F.lit(1)).over(Window.partitionBy("ISO")) - F.lit(1)
    return per_series.select("*", others.cast("bigint").alias("other_series"))


# Reference SQL (DuckDB dialect) for the exact reports above.
_GRID_SQL = """
SELECT n.country, g.date,
       CAST(c.confirmed AS BIGINT) AS confirmed,
       CAST(coalesce(c.reported_rows, 0) AS BIGINT) AS reported_rows
FROM (SELECT DISTINCT country FROM covid19_basic_differences WHERE country IS NOT NULL) n
CROSS JOIN (SELECT CAST(d AS DATE) AS date
            FROM generate_series(DATE '2020-01-22', DATE '2020-11-09', INTERVAL 1 DAY) t(d)) g
LEFT JOIN (SELECT country, date, sum(confirmed) AS confirmed, count(*) AS reported_rows
           FROM covid19_basic_differences
           WHERE date BETWEEN DATE '2020-01-22' AND DATE '2020-11-09'
           GROUP BY country, date) c
       ON c.country = n.country AND c.date = g.date
"""

SPINE_CALENDAR_GRID_SQL = _GRID_SQL

PANEL_MISSING_DAYS_SQL = f"""
WITH g AS ({_GRID_SQL}),
runs AS (
    SELECT country, date - CAST(row_number() OVER (PARTITION BY country ORDER BY date) AS INTEGER)
           AS island
    FROM g WHERE reported_rows = 0),
longest AS (
    SELECT country, max(n) AS longest
    FROM (SELECT country, island, count(*) AS n FROM runs GROUP BY country, island)
    GROUP BY country)
SELECT g.country,
       CAST(count(*) AS BIGINT) AS grid_days,
       CAST(count(*) FILTER (WHERE reported_rows = 0) AS BIGINT) AS missing_days,
       CAST(count(*) FILTER (WHERE reported_rows > 0 AND confirmed IS NULL) AS BIGINT)
           AS null_count_days,
       CAST(count(*) FILTER (WHERE confirmed = 0) AS BIGINT) AS zero_count_days,
       min(date) FILTER (WHERE reported_rows = 0) AS first_missing_date,
       max(date) FILTER (WHERE reported_rows = 0) AS last_missing_date,
       CAST(coalesce(any_value(l.longest), 0) AS BIGINT) AS longest_missing_run
FROM g LEFT JOIN longest l ON l.country = g.country
GROUP BY g.country
"""

LAGGED_CASE_FEATURES_SQL = f"""
SELECT country, date, confirmed,
       lag(confirmed, 1) OVER (PARTITION BY country ORDER BY date) AS confirmed_lag1,
       lag(confirmed, 7) OVER (PARTITION BY country ORDER BY date) AS confirmed_lag7,
       lag(confirmed, 14) OVER (PARTITION BY country ORDER BY date) AS confirmed_lag14,
       CAST(sum(coalesce(confirmed, 0)) OVER (PARTITION BY country ORDER BY date
            ROWS BETWEEN 6 PRECEDING AND CURRENT ROW) AS BIGINT) AS cases_7d,
       CAST(sum(coalesce(confirmed, 0)) OVER (PARTITION BY country ORDER BY date
            ROWS BETWEEN 13 PRECEDING AND 7 PRECEDING) AS BIGINT) AS cases_prev_7d,
       CASE WHEN count(*) OVER (PARTITION BY country ORDER BY date
                 ROWS BETWEEN 13 PRECEDING AND CURRENT ROW) = 14
            THEN CAST(sum(coalesce(confirmed, 0)) OVER (PARTITION BY country ORDER BY date
                      ROWS BETWEEN 6 PRECEDING AND CURRENT ROW) AS DOUBLE)
                 / nullif(sum(coalesce(confirmed, 0)) OVER (PARTITION BY country ORDER BY date
                      ROWS BETWEEN 13 PRECEDING AND 7 PRECEDING), 0)
       END AS weekly_growth_ratio
FROM ({_GRID_SQL})
"""

NEGATIVE_COUNT_CORRECTIONS_SQL = """
SELECT country,
       CAST(count(*) FILTER (WHERE confirmed < 0) AS BIGINT) AS correction_rows,
       sum(confirmed) FILTER (WHERE confirmed < 0) AS correction_total,
       min(confirmed) FILTER (WHERE confirmed < 0) AS largest_correction,
       min(date) FILTER (WHERE confirmed < 0) AS first_correction_date,
       max(date) FILTER (WHERE confirmed < 0) AS last_correction_date,
       -CAST(sum(confirmed) FILTER (WHERE confirmed < 0) AS DOUBLE)
           / nullif(sum(confirmed) FILTER (WHERE confirmed > 0), 0) AS share_of_positive
FROM covid19_basic_differences
WHERE country IS NOT NULL
GROUP BY country
HAVING count(*) FILTER (WHERE confirmed < 0) > 0
"""

CASE_DOUBLING_TIME_SQL = f"""
WITH g AS ({_GRID_SQL}),
cum AS (
    SELECT country, date,
           sum(coalesce(confirmed, 0)) OVER (PARTITION BY country ORDER BY date
               ROWS BETWEEN UNBOUNDED PRECEDING AND CURRENT ROW) AS running
    FROM g),
lv AS (
    SELECT country, date,
           CAST(max(running) OVER (PARTITION BY country ORDER BY date
                ROWS BETWEEN UNBOUNDED PRECEDING AND CURRENT ROW) AS BIGINT) AS level
    FROM cum)
SELECT a.country, a.date, a.level,
       CASE WHEN a.level > 0 THEN
           CAST(a.date - (SELECT max(b.date) FROM lv b
                          WHERE b.country = a.country
                            AND CAST(b.level AS DOUBLE) <= CAST(a.level AS DOUBLE) / 2)
                AS INTEGER)
       END AS doubling_days
FROM lv a
"""

CALENDAR_FEATURES_SQL = """
SELECT country, date, confirmed,
       CAST(CASE WHEN isodow(date) IN (6, 7) THEN 1 ELSE 0 END AS INTEGER) AS weekend,
       CAST(CASE WHEN month(date) IN (3, 4, 5) THEN 0 WHEN month(date) IN (6, 7, 8) THEN 1
                 WHEN month(date) IN (9, 10, 11) THEN 2 ELSE 3 END AS INTEGER) AS season
FROM covid19_basic_differences
"""

CUMULATIVE_CASES_SQL = f"""
SELECT country, date, confirmed,
       CAST(sum(coalesce(confirmed, 0)) OVER (PARTITION BY country ORDER BY date
            ROWS BETWEEN UNBOUNDED PRECEDING AND CURRENT ROW) AS BIGINT) AS cumulative_confirmed
FROM ({_GRID_SQL})
"""

CORRECTED_DAILY_CASES_SQL = f"""
WITH running AS ({CUMULATIVE_CASES_SQL}),
kept AS (
    SELECT day.country, day.date, day.confirmed,
           greatest(0, min(later.cumulative_confirmed)) AS total
    FROM running AS day JOIN running AS later
      ON later.country = day.country AND later.date >= day.date
    GROUP BY ALL)
SELECT country, date, CAST(confirmed AS BIGINT) AS reported,
       CAST(total - lag(total, 1, 0) OVER (PARTITION BY country ORDER BY date) AS BIGINT) AS corrected,
       CAST(total AS BIGINT) AS corrected_total
FROM kept
"""

ROLLING_CASES_SQL = f"""
SELECT country, date,
       avg(CAST(coalesce(confirmed, 0) AS DOUBLE)) OVER w AS avg7,
       CAST(count(*) OVER w AS INTEGER) AS days_in_window
FROM ({_GRID_SQL})
WINDOW w AS (PARTITION BY country ORDER BY date ROWS BETWEEN 6 PRECEDING AND CURRENT ROW)
"""

FIRST_CASE_DATE_SQL = """
SELECT country, min(CASE WHEN confirmed > 0 THEN date END) AS first_case_date,
       CAST(min(CASE WHEN confirmed > 0 THEN date END) - DATE '2020-01-22' AS INTEGER)
           AS days_from_start,
       CAST(sum(confirmed) AS BIGINT) AS total_confirmed,
       CAST(count(DISTINCT date) AS BIGINT) AS reported_days
FROM covid19_basic_differences WHERE country IS NOT NULL GROUP BY country
"""

EPIDEMIC_SPREAD_WEEKLY_SQL = f"""
WITH f AS ({FIRST_CASE_DATE_SQL}),
weeks AS (
    SELECT CAST(w AS DATE) AS week_start
    FROM generate_series(
        CAST(DATE '2020-01-22' - CAST(isodow(DATE '2020-01-22') - 1 AS INTEGER) AS DATE),
        CAST(DATE '2020-11-09' - CAST(isodow(DATE '2020-11-09') - 1 AS INTEGER) AS DATE),
        INTERVAL 7 DAY) t(w)
), counted AS (
    SELECT w.week_start,
           (SELECT count(*) FROM f
            WHERE f.first_case_date BETWEEN w.week_start AND w.week_start + 6) AS new_countries,
           (SELECT count(*) FROM f WHERE f.first_case_date <= w.week_start + 6)
               AS countries_with_cases,
           (SELECT count(*) FROM f) AS case_countries
    FROM weeks w
)
SELECT week_start, CAST(new_countries AS BIGINT) AS new_countries,
       CAST(countries_with_cases AS BIGINT) AS countries_with_cases,
       CAST(case_countries AS BIGINT) AS case_countries,
       CAST(countries_with_cases AS DOUBLE) / NULLIF(CAST(case_countries AS DOUBLE), 0)
           AS share_with_cases
FROM counted
"""

EARLY_GROWTH_RATE_SQL = f"""
WITH cum AS ({CUMULATIVE_CASES_SQL}),
firsts AS ({FIRST_CASE_DATE_SQL}),
pts AS (
    SELECT c.country, CAST(c.date - f.first_case_date AS DOUBLE) AS x,
           ln(CAST(c.cumulative_confirmed AS DOUBLE)) AS y
    FROM cum c JOIN firsts f ON c.country = f.country
    WHERE f.first_case_date IS NOT NULL AND c.date >= f.first_case_date
      AND c.date <= f.first_case_date + 29 AND c.cumulative_confirmed > 0
)
SELECT country, CAST(count(*) AS INTEGER) AS points, regr_slope(y, x) AS growth_rate,
       CASE WHEN regr_slope(y, x) > 0 THEN ln(2) / regr_slope(y, x) END AS doubling_days
FROM pts GROUP BY country HAVING count(*) >= 2
"""

WEEKDAY_REPORTING_EFFECT_SQL = f"""
WITH per_day AS (
    SELECT country, CAST(isodow(date) - 1 AS INTEGER) AS weekday,
           CAST(sum(coalesce(confirmed, 0)) AS BIGINT) AS confirmed
    FROM ({_GRID_SQL}) GROUP BY country, isodow(date)
)
SELECT country, weekday, confirmed,
       CAST(confirmed AS DOUBLE) / NULLIF(sum(confirmed) OVER (PARTITION BY country), 0)
           AS share
FROM per_day
"""

_CODES_SQL = """
SELECT country, min(iso3) AS code FROM lookup_table WHERE province IS NULL GROUP BY country
"""

POSITIVITY_RATE_SQL = f"""
SELECT g.country, g.date, g.confirmed, CAST(t.tests AS BIGINT) AS tests,
       CAST(g.confirmed AS DOUBLE) / NULLIF(CAST(t.tests AS DOUBLE), 0) AS positivity
FROM ({_GRID_SQL}) g
LEFT JOIN ({_CODES_SQL}) c ON g.country = c.country
LEFT JOIN (SELECT ISO, date, sum(tests_performed) AS tests FROM covid19_tests
           WHERE entity = 'tests performed' GROUP BY ISO, date) t
       ON t.ISO = c.code AND t.date = g.date
"""

TESTS_PER_CASE_WEEKLY_SQL = f"""
SELECT country, CAST(date - CAST(isodow(date) - 1 AS INTEGER) AS DATE) AS week_start,
       CAST(count(*) AS INTEGER) AS days,
       CAST(sum(coalesce(confirmed, 0)) AS BIGINT) AS confirmed,
       CAST(count(tests) AS INTEGER) AS test_days,
       CAST(sum(tests) AS BIGINT) AS tests,
       CASE WHEN sum(coalesce(confirmed, 0)) > 0
            THEN CAST(sum(tests) AS DOUBLE) / sum(coalesce(confirmed, 0)) END AS tests_per_case
FROM ({POSITIVITY_RATE_SQL})
GROUP BY 1, 2
"""

TESTS_FILL_FORWARD_SQL = f"""
WITH grid AS ({_GRID_SQL}),
codes AS ({_CODES_SQL}),
reports AS (
    SELECT ISO, date, max(tests_performed) AS v FROM covid19_tests
    WHERE entity = 'tests performed' AND tests_performed IS NOT NULL GROUP BY ISO, date
), latest AS (
    SELECT g.country, g.date, max(r.date) AS report_date
    FROM grid g LEFT JOIN codes c ON g.country = c.country
    LEFT JOIN reports r ON r.ISO = c.code AND r.date <= g.date
    GROUP BY g.country, g.date
)
SELECT l.country, l.date, CAST(r.v AS BIGINT) AS tests_filled, l.report_date
FROM latest l LEFT JOIN codes c ON l.country = c.country
LEFT JOIN reports r ON r.ISO = c.code AND r.date = l.report_date
"""

COUNTRY_PERIOD_TOTALS_SQL = f"""
WITH totals AS (
    SELECT country,
           CAST(coalesce(sum(CASE WHEN date BETWEEN DATE '2020-01-22' AND DATE '2020-11-09'
                                  THEN confirmed END), 0) AS BIGINT) AS total_confirmed
    FROM covid19_basic_differences WHERE country IS NOT NULL GROUP BY country
), tests AS (
    SELECT ISO, sum(tests_performed) AS total_tests FROM covid19_tests
    WHERE entity = 'tests performed' AND date BETWEEN DATE '2020-01-22' AND DATE '2020-11-09'
    GROUP BY ISO
), pops AS (
    SELECT iso3, max(population) AS population FROM countries
    WHERE iso3 IS NOT NULL GROUP BY iso3
)
SELECT t.country, c.code, t.total_confirmed, CAST(s.total_tests AS BIGINT) AS total_tests,
       p.population,
       CAST(t.total_confirmed AS DOUBLE) * 100000.0 / NULLIF(CAST(p.population AS DOUBLE), 0)
           AS cases_per_100k
FROM totals t LEFT JOIN ({_CODES_SQL}) c ON t.country = c.country
LEFT JOIN tests s ON s.ISO = c.code
LEFT JOIN pops p ON p.iso3 = c.code
"""

TOP_COUNTRIES_PER_CAPITA_SQL = f"""
SELECT CAST(row_number() OVER (ORDER BY cases_per_100k DESC, country ASC) AS INTEGER) AS rank,
       country, cases_per_100k, total_confirmed, population
FROM ({COUNTRY_PERIOD_TOTALS_SQL}) WHERE cases_per_100k IS NOT NULL
ORDER BY cases_per_100k DESC, country ASC LIMIT 10
"""

WEEKLY_CASE_RANK_SQL = f"""
WITH wk AS (
    SELECT country, CAST(date - CAST(isodow(date) - 1 AS INTEGER) AS DATE) AS week_start,
           sum(coalesce(confirmed, 0)) AS confirmed
    FROM ({_GRID_SQL}) g GROUP BY 1, 2
), pops AS (
    SELECT iso3, max(population) AS population FROM countries
    WHERE iso3 IS NOT NULL GROUP BY iso3
), rated AS (
    SELECT w.country, w.week_start, CAST(w.confirmed AS BIGINT) AS confirmed,
           CAST(w.confirmed AS DOUBLE) * 100000.0 / NULLIF(CAST(p.population AS DOUBLE), 0)
               AS cases_per_100k
    FROM wk w LEFT JOIN ({_CODES_SQL}) c ON w.country = c.country
    LEFT JOIN pops p ON p.iso3 = c.code
), ranked AS (
    SELECT *,
           CASE WHEN cases_per_100k IS NOT NULL THEN
               rank() OVER (PARTITION BY week_start, cases_per_100k IS NULL
                            ORDER BY cases_per_100k DESC) END AS rnk,
           count(cases_per_100k) OVER (PARTITION BY week_start) AS countries_ranked
    FROM rated
)
SELECT country, week_start, confirmed, cases_per_100k, CAST(rnk AS INTEGER) AS rank,
       CAST(countries_ranked AS INTEGER) AS countries_ranked,
       CAST(lag(rnk) OVER (PARTITION BY country ORDER BY week_start) - rnk AS INTEGER)
           AS rank_change
FROM ranked
"""

TESTS_PERFORMED_SERIES_SQL = """
SELECT ISO, date, tests_performed FROM covid19_tests WHERE entity = 'tests performed'
"""

TESTS_DOUBLE_REPORTED_SQL = """
SELECT ISO, date, list_sort(list_distinct(list(entity))) AS entities,
       CAST(count(*) AS BIGINT) AS rows,
       CAST(sum(CASE WHEN entity = 'tests performed' THEN tests_performed END) AS BIGINT)
           AS tests_performed
FROM covid19_tests WHERE ISO IS NOT NULL
GROUP BY ISO, date HAVING count(DISTINCT entity) >= 2
"""

TESTS_SERIES_INVENTORY_SQL = """
SELECT ISO, entity, CAST(count(*) AS BIGINT) AS rows, min(date) AS first_date,
       max(date) AS last_date, CAST(count(DISTINCT date) AS BIGINT) AS reported_days,
       CAST(count(*) - count(tests_performed) AS BIGINT) AS null_counts,
       CAST(sum(tests_performed) AS BIGINT) AS total_tests,
       CAST(count(*) OVER (PARTITION BY ISO) - 1 AS BIGINT) AS other_series
FROM covid19_tests GROUP BY ISO, entity
"""

TESTS_REPORTING_GAPS_SQL = """
WITH d AS (
    SELECT DISTINCT ISO, date FROM covid19_tests
    WHERE entity = 'tests performed' AND ISO IS NOT NULL AND date IS NOT NULL
      AND tests_performed IS NOT NULL),
g AS (SELECT ISO, date, date - lag(date) OVER (PARTITION BY ISO ORDER BY date) AS gap FROM d)
SELECT ISO, CAST(count(*) AS BIGINT) AS report_days, min(date) AS first_report,
       max(date) AS last_report, avg(gap) AS mean_gap_days,
       CAST(max(gap) AS INTEGER) AS longest_gap_days,
       CAST(count(*) FILTER (WHERE gap > 7) AS BIGINT) AS long_gaps
FROM g GROUP BY ISO
"""

CASE_PEAK_WEEK_SQL = f"""
WITH g AS ({_GRID_SQL}),
wk AS (
    SELECT country, CAST(date - CAST(isodow(date) - 1 AS INTEGER) AS DATE) AS week_start,
           sum(coalesce(confirmed, 0)) AS total
    FROM g GROUP BY 1, 2),
pk AS (
    SELECT country, count(*) AS weeks, min(week_start) AS first_week,
           sum(total) AS range_total,
           arg_min(week_start, (-total, week_start)) AS peak_week,
           max(total) AS peak
    FROM wk GROUP BY country)
SELECT country, CAST(weeks AS BIGINT) AS weeks,
       CASE WHEN peak > 0 THEN peak_week END AS peak_week_start,
       CAST(CASE WHEN peak > 0 THEN peak END AS BIGINT) AS peak_total,
       CASE WHEN peak > 0 THEN CAST((peak_week - first_week) / 7 AS INTEGER) END AS weeks_to_peak,
       CAST(range_total AS BIGINT) AS range_total,
       CASE WHEN peak > 0 THEN CAST(peak AS DOUBLE) / nullif(range_total, 0) END AS peak_share
FROM pk
"""
