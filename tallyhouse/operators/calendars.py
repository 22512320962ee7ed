"""The Gregorian calendar dimension and fiscal calendars."""

from collections.abc import Sequence
from datetime import date

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from tallyhouse.functions.dates import (
    is_leap_year,
    month_start,
    week_end,
    week_number,
    week_start,
)
from tallyhouse.functions.logic import ColumnOrName, as_column
from tallyhouse.operators.intervals import explode_days
from tallyhouse.settings import DateRange

FISCAL_PERIOD = ("fiscal_year", "fiscal_period")

# Years without year-specific entries differ only in where the nearest leap day falls. These four years, beyond the
# valid date range, cover every case: a leap year, the year after one, a year not adjacent to one, and the year before.
REFERENCE_YEARS = (10004, 10005, 10006, 10007)

FISCAL_PERIODS_SQL = """
    WITH ends AS (
        SELECT periv, 0 AS bdatj, month AS bumon, 31 AS butag, month AS poper, 0 AS reljr
        FROM (SELECT periv, explode(sequence(1, 12)) AS month FROM {variants} WHERE xkale <> '' AND periv IS NOT NULL)
        UNION ALL
        SELECT periv, bdatj, bumon, butag, poper, reljr
        FROM {period_ends} SEMI JOIN (SELECT periv FROM {variants} WHERE coalesce(xkale, '') = '') USING (periv)
        WHERE bumon >= 1 AND butag IS NOT NULL
    ), dated AS (
        -- An end that its month does not have, such as 29 February in most years, is the month's last day.
        SELECT *, add_months(make_date(year, 1, 1), bumon - 1) AS month_start,
            least(month_start + (greatest(butag, 0) - 1), last_day(month_start), make_date(year, 12, 31), :last)
                AS valid_to
        FROM (
            -- A period may reach into the years on either side of those that are asked for.
            SELECT *, explode(array_distinct(flatten(
                transform(concat(:years, own_years), year -> sequence(year - 2, year + 2))
            ))) AS year
            FROM (
                -- The years whose periods can begin or end on a day that a year's own entry sets.
                SELECT *, array_distinct(flatten(collect_set(
                    if(bdatj BETWEEN 1 AND 9999, sequence(bdatj - 2, bdatj + 2), NULL)
                ) OVER (PARTITION BY periv))) AS own_years
                FROM ends
            )
        )
        WHERE bdatj = 0 OR bdatj = year AND year <= 9999
    ), runs AS (
        -- A year's own entry sorts before an every-year entry for the same day, which leaves that one empty.
        SELECT periv, year + reljr AS fiscal_year, poper AS fiscal_period,
            greatest(lag(valid_to) OVER in_order + 1, make_date(year, 1, 1), :first) AS valid_from, valid_to, own_years
        FROM dated
        WINDOW in_order AS (PARTITION BY periv ORDER BY year, bumon, butag, bdatj = 0)
    )
    SELECT *, min(valid_from) OVER period AS period_start, max(valid_to) OVER period AS period_end
    FROM runs
    WHERE valid_from <= valid_to AND fiscal_year IS NOT NULL AND fiscal_period IS NOT NULL
    WINDOW period AS (PARTITION BY periv, fiscal_year, fiscal_period)
"""


def calendar_attributes(day: ColumnOrName) -> dict[str, Column]:
    """Return the calendar attributes of ``day``, keyed by column name. Fact tables can add these without a join."""
    day = as_column(day)
    year = F.year(day)
    half = F.when(F.month(day) <= 6, 1).when(F.month(day) > 6, 2)
    quarter_start = F.trunc(day, "quarter")
    return {
        "cal_year": year,
        "half": half,
        "cal_quarter": F.quarter(day),
        "cal_month": F.month(day),
        "cal_week": week_number(day),
        "iso_week": F.weekofyear(day),
        "date_key": year * 10000 + F.month(day) * 100 + F.dayofmonth(day),
        "year_week": (year * 100 + week_number(day)).cast("string"),
        "week_start": week_start(day),
        "week_end": week_end(day),
        "month_start": month_start(day),
        "month_end": F.last_day(day),
        "day_name": F.date_format(day, "EEEE"),
        "month_name": F.date_format(day, "MMMM"),
        "day_of_week": F.dayofweek(day),
        "day_of_month": F.dayofmonth(day),
        "day_of_quarter": F.datediff(day, quarter_start) + 1,
        "day_of_half": F.datediff(day, F.make_date(year, half * 6 - 5, F.lit(1))) + 1,
        "day_of_year": F.dayofyear(day),
        "is_weekend": F.dayofweek(day).isin(1, 7),
        "is_leap_year": is_leap_year(day),
        "is_month_start": F.dayofmonth(day) == 1,
        "is_month_end": day == F.last_day(day),
        "is_quarter_start": day == quarter_start,
        "is_quarter_end": day == F.last_day(F.add_months(quarter_start, 2)),
        "is_year_start": F.dayofyear(day) == 1,
        "is_year_end": F.dayofyear(F.date_add(day, 1)) == 1,
    }


def calendar_days(spark: SparkSession, date_range: DateRange) -> DataFrame:
    """Build the date dimension: one row per ``cal_date`` in ``date_range``, with all calendar attributes."""
    days = spark.range((date_range.last - date_range.first).days + 1)
    days = days.select(
        F.date_add(F.lit(date_range.first), F.col("id").cast("int")).alias("cal_date")
    )
    return days.withColumns(calendar_attributes("cal_date"))


def period_number() -> Column:
    """Combine fiscal year and period into a single yyyyppp number that sorts in period order."""
    return F.col("fiscal_year") * 1000 + F.col("fiscal_period")


def fiscal_periods(
    variants: DataFrame, period_ends: DataFrame, date_range: DateRange
) -> DataFrame:
    """Return the date intervals (``valid_from`` to ``valid_to``) of each variant's periods within ``date_range``.

    A variant either follows calendar months (``xkale``) or lists the end date of each period, for a specific
    year (``bdatj``) or for every year (0). A period that crosses a calendar year boundary is split into two
    intervals, which share ``period_start`` and ``period_end``.
    """
    years = range(date_range.first.year, date_range.last.year + 1)
    return _fiscal_period_intervals(variants, period_ends, years, *date_range).drop(
        "own_years"
    )


def fiscal_rules(variants: DataFrame, period_ends: DataFrame) -> DataFrame:
    """Encode :func:`fiscal_periods` for all years as one ``rule`` per variant, interval and overlapping ``month``.

    Years around a variant's year-specific entries get their own rules; all others use the :data:`REFERENCE_YEARS`.
    Dates are stored as day numbers relative to the start of the rule's year.
    """
    year = F.year("valid_from")
    prev_year_end = F.date_sub(F.trunc("valid_from", "year"), 1)
    date_cols = ("valid_from", "valid_to", "period_start", "period_end")
    rule = F.struct(
        year.alias("year"),
        F.when(year.isin(*REFERENCE_YEARS), F.col("own_years")).alias("except_years"),
        _reference_year("valid_from").alias("model_year"),
        (F.col("fiscal_year") - year).alias("year_shift"),
        "fiscal_period",
        *(F.datediff(name, prev_year_end).alias(name) for name in date_cols),
        "month",
    )
    months = F.explode(F.sequence(F.month("valid_from"), F.month("valid_to")))
    intervals = _fiscal_period_intervals(
        variants, period_ends, REFERENCE_YEARS, None, None
    )
    intervals = intervals.filter(
        year.isin(*REFERENCE_YEARS) | F.array_contains("own_years", year)
    )
    return intervals.withColumn("month", months).select("periv", rule.alias("rule"))


def apply_fiscal_rules(
    df: DataFrame,
    rules: DataFrame,
    key: str,
    day: ColumnOrName,
    how: str,
    boundary_cols: Sequence[str] = (),
) -> DataFrame:
    """Join ``rules`` on ``key`` to add the fiscal year and period of ``day``.

    Use ``boundary_cols`` to also add the period's start or end date.
    """
    rule = F.col("_rule")
    year = F.year(day)
    day_of_year = F.dayofyear(day)
    join_condition = (
        (F.col(key) == F.col("_rule_key"))
        & (rule["model_year"] == _reference_year(day))
        & (rule["month"] == F.month(day))
        & day_of_year.between(rule["valid_from"], rule["valid_to"])
        & ((rule["year"] == year) | ~F.array_contains(rule["except_years"], year))
    )
    fiscal_cols = {
        "fiscal_year": year + rule["year_shift"],
        "fiscal_period": rule["fiscal_period"],
    }
    fiscal_cols |= {
        name: F.date_add(day, rule[name] - day_of_year) for name in boundary_cols
    }
    joined = df.join(
        rules.select(F.col(key).alias("_rule_key"), F.col("rule").alias("_rule")),
        join_condition,
        how,
    )
    return joined.withColumns(fiscal_cols).drop("_rule_key", "_rule")


def fiscal_days(periods: DataFrame, date_range: DateRange) -> DataFrame:
    """Build the fiscal date dimension from :func:`fiscal_periods`, with one row per variant and day.

    Fiscal weeks start at 1 on the first day of the fiscal year and increment each Sunday.
    """
    year_start = F.min("valid_from").over(Window.partitionBy("periv", "fiscal_year"))
    period = F.col("fiscal_period")
    weeks_elapsed = F.datediff(week_start("cal_date"), week_start("year_start")) / 7
    return explode_days(
        periods.withColumn("year_start", year_start), date_range, "cal_date"
    ).select(
        "periv",
        "cal_date",
        *FISCAL_PERIOD,
        F.least(F.ceil(period / 3).cast("int"), F.lit(4)).alias("fiscal_quarter"),
        F.when(period <= 6, 1).otherwise(2).alias("fiscal_half"),
        (weeks_elapsed.cast("int") + 1).alias("fiscal_week"),
        "period_start",
        "period_end",
    )


def _fiscal_period_intervals(
    variants: DataFrame,
    period_ends: DataFrame,
    years: Sequence[int],
    start_date: date | None,
    end_date: date | None,
) -> DataFrame:
    sql_params = {"years": F.lit(list(years)), "first": start_date, "last": end_date}
    return variants.sparkSession.sql(
        FISCAL_PERIODS_SQL, sql_params, variants=variants, period_ends=period_ends
    )


def _reference_year(day: ColumnOrName) -> Column:
    year = F.year(day)
    leap_candidate = year + 1 - F.pmod(year + 1, F.lit(4))
    skips_leap_day = (leap_candidate % 100 == 0) & (leap_candidate % 400 != 0)
    return F.when(skips_leap_day, REFERENCE_YEARS[2]).otherwise(
        REFERENCE_YEARS[0] + F.pmod(year, F.lit(4))
    )
