"""The calendar, fiscal calendar and holiday dimensions."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tallyhouse.functions.logic import fill_null
from tallyhouse.operators.calendars import (
    calendar_attributes,
    calendar_days,
    fiscal_days,
)
from tallyhouse.operators.joins import filter_not_null
from tallyhouse.plans.context import Context
from tallyhouse.plans.dimensions.partners import with_partner
from tallyhouse.plans.sales.items import SALE, get_current_items
from tallyhouse.settings import DEFAULTS, Settings

HOLIDAY_ATTRIBUTES = ("day_name", "cal_quarter", "iso_week")


def calendar_dimension(
    spark: SparkSession, data_dir: str, settings: Settings = DEFAULTS
) -> DataFrame:
    """Publish the calendar dimension and return its main attributes with daily journal posting counts."""
    context = Context(spark, data_dir, settings)
    calendar = context.publish(
        "calendar_dimension", calendar_days(spark, settings.calendar_span)
    )
    posting_counts = (
        context.table("journal_lines").groupBy(F.col("budat").alias("cal_date")).count()
    )
    return calendar.join(posting_counts, "cal_date", "left").select(
        "cal_date",
        "cal_year",
        "half",
        "cal_quarter",
        "cal_month",
        "cal_week",
        "week_start",
        "month_end",
        "day_name",
        "month_name",
        "day_of_week",
        "day_of_quarter",
        "day_of_half",
        "day_of_year",
        "is_weekend",
        "is_leap_year",
        "is_quarter_end",
        fill_null("count", 0).alias("postings"),
    )


def fiscal_calendar(
    spark: SparkSession, data_dir: str, settings: Settings = DEFAULTS
) -> DataFrame:
    """Publish the fiscal year, period, quarter, half and week for each date and fiscal year variant."""
    context = Context(spark, data_dir, settings)
    return context.publish(
        "fiscal_calendar",
        fiscal_days(context.lookups.variant_periods, settings.calendar_span),
    )


def holiday_calendar(holidays: DataFrame) -> DataFrame:
    """Return one row per ``country`` and ``holiday_date``, concatenating the names of holidays on the same date."""
    holiday_names = F.array_join(F.sort_array(F.collect_set("ltext")), "; ")
    holiday_dates = (
        filter_not_null(holidays, ["land1", "datum", "ltext"])
        .groupBy(F.col("land1").alias("country"), F.col("datum").alias("holiday_date"))
        .agg(holiday_names.alias("holiday_name"))
    )
    return _with_day_attributes(holiday_dates, "holiday_date")


def with_holidays(df: DataFrame, calendar: DataFrame, date_col: str) -> DataFrame:
    """Left join holiday names on ``country`` and ``date_col``, and add the weekday, quarter and ISO week."""
    holiday_names = calendar.select(
        "country", F.col("holiday_date").alias(date_col), "holiday_name"
    )
    return _with_day_attributes(
        df.join(holiday_names, ["country", date_col], "left"), date_col
    )


def holiday_enrichment(
    spark: SparkSession, data_dir: str, settings: Settings = DEFAULTS
) -> DataFrame:
    """Publish the holiday calendar and return daily order item counts by customer country, enriched with holidays."""
    context = Context(spark, data_dir, settings)
    calendar = context.publish(
        "holiday_calendar", holiday_calendar(context.lookups.table("holidays"))
    )
    sales = get_current_items(context, SALE).filter(F.col("erdat").isNotNull())
    counts_by_customer = sales.groupBy("kunnr", "erdat").count()
    counts_by_country = (
        with_partner(
            counts_by_customer,
            context.table("business_partners"),
            "kunnr",
            country="land1",
        )
        .groupBy("country", F.col("erdat").alias("order_date"))
        .agg(F.sum("count").alias("item_count"))
    )
    return with_holidays(counts_by_country, calendar, "order_date")


def _with_day_attributes(df: DataFrame, date_col: str) -> DataFrame:
    attributes = calendar_attributes(date_col)
    return df.withColumns({name: attributes[name] for name in HOLIDAY_ATTRIBUTES})
