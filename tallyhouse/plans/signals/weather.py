"""Temperatures by customer postcode, from observations, falling back to forecasts and then historical estimates.

Readings are aggregated or deduplicated per grid cell before being joined to the postcodes in that cell.
"""

from datetime import date, datetime, timedelta
from functools import partial

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from tallyhouse.functions.dates import utc_date
from tallyhouse.functions.logic import explode_literals
from tallyhouse.functions.parsing import parse_compact_date, parse_value
from tallyhouse.operators.changes import (
    EPOCH,
    high_water_mark,
    get_latest_records,
    replace_by_key,
)
from tallyhouse.operators.joins import filter_not_null
from tallyhouse.operators.quality import require_unique
from tallyhouse.operators.series import MONTH, WEEK
from tallyhouse.operators.spatial import points_in_cells
from tallyhouse.plans.context import Context
from tallyhouse.plans.signals.places import LOCATION_KEY, postcode_centroids
from tallyhouse.session import run_concurrently
from tallyhouse.settings import DEFAULTS, DateRange, Settings
from tallyhouse.sinks.folders import materialize
from tallyhouse.sinks.layout import ByTime, Layout
from tallyhouse.sources.delimited import ARRIVAL_ORDER
from tallyhouse.sources.feeds import JsonFeed

WEATHER_FEED = JsonFeed(
    "weather",
    "creation_time string, lon double, lat double, forecast array<struct<time: string, temperature: string>>",
)
TEMPERATURE_TYPE = "decimal(9,4)"
GRID_CELL_KEY = ("west", "south")
CELL_DEGREES = 0.25
LOCATION_DATE_KEY = [*LOCATION_KEY, "weather_date"]
MONTHLY_LAYOUT = Layout(ByTime("weather_date", "month"))

# The hour of a day's last model run, and the hours at which a complete day's forecast ends.
LAST_RUN_HOUR = 18
LAST_FORECAST_HOURS = (21, 23)
ESTIMATE_WEEKS = 13


def parse_model_runs(feed_lines: DataFrame) -> DataFrame:
    """Parse the weather feed into one row per grid cell and model run, with a ``created`` timestamp."""
    return WEATHER_FEED.records(feed_lines).withColumn(
        "created", parse_value("creation_time", "timestamp")
    )


def parse_model_readings(feed_lines: DataFrame) -> DataFrame:
    """Explode the feed into one row per grid cell, model run and forecast time.

    A run without readings yields one row with null time and temperature.
    """
    return (
        parse_model_runs(feed_lines)
        .select("*", F.posexplode_outer("forecast").alias("index", "reading"))
        .select(
            F.col("lon").alias("west"),
            F.col("lat").alias("south"),
            "created",
            parse_value("reading.time", "timestamp").alias("time"),
            parse_value("reading.temperature", TEMPERATURE_TYPE).alias("temperature"),
            F.struct(*ARRIVAL_ORDER, (-F.col("index")).alias("precedence")).alias(
                "delivery"
            ),
        )
    )


def aggregate_daily_observations(
    readings: DataFrame, places: DataFrame, cutoff_date: date
) -> DataFrame:
    """Compute daily observed min and max temperatures per location, up to and including ``cutoff_date``.

    A reading counts as an observation when its time equals the creation time of its model run.
    """
    observations = readings.filter(
        (F.col("time") == F.col("created")) & (utc_date("time") <= F.lit(cutoff_date))
    )
    grouped = observations.groupBy(
        *GRID_CELL_KEY, utc_date("time").alias("weather_date")
    )
    daily_by_cell = grouped.agg(*_min_max_temperatures("temperature", "temperature"))
    daily_by_location = (
        points_in_cells(places, daily_by_cell, CELL_DEGREES)
        .groupBy(*LOCATION_DATE_KEY)
        .agg(*_min_max_temperatures("min_temp", "max_temp"))
    )
    return daily_by_location.withColumn("value_type", F.lit("OBSERVED"))


def aggregate_daily_forecasts(
    readings: DataFrame, places: DataFrame, issue_date: date, cutoff_date: date
) -> DataFrame:
    """Compute daily forecast min and max temperatures per location for dates after ``cutoff_date``.

    Each hour uses the latest model run from ``issue_date``. Days whose forecast ends early are dropped.
    """
    order_by = ["created", "delivery"]
    forecasts = readings.filter(
        (utc_date("created") == F.lit(issue_date))
        & (utc_date("time") > F.lit(cutoff_date))
    )
    hourly_forecasts = points_in_cells(
        places,
        get_latest_records(forecasts, [*GRID_CELL_KEY, "time"], order_by),
        CELL_DEGREES,
    )
    last_hour = F.floor(F.pmod(F.unix_seconds(F.max("time")), F.lit(86_400)) / 3_600)
    return (
        get_latest_records(hourly_forecasts, [*LOCATION_KEY, "time"], order_by)
        .groupBy(*LOCATION_KEY, utc_date("time").alias("weather_date"))
        .agg(
            *_min_max_temperatures("temperature", "temperature"),
            last_hour.alias("last_hour"),
        )
        .filter(F.col("last_hour").isin(*LAST_FORECAST_HOURS))
        .select(
            *LOCATION_DATE_KEY,
            "min_temp",
            "max_temp",
            F.lit("FORECAST").alias("value_type"),
        )
    )


def combine_observations_and_forecasts(
    readings: DataFrame, places: DataFrame, latest_run_time: datetime
) -> DataFrame:
    """Union observations through the last complete day of model runs with forecasts for later days."""
    issue_date = latest_run_time.date()
    cutoff_date = (
        issue_date
        if latest_run_time.hour == LAST_RUN_HOUR
        else issue_date - timedelta(days=1)
    )
    readings = filter_not_null(readings, ["temperature"])
    places = places.select(*LOCATION_KEY, "lon", "lat")
    return aggregate_daily_observations(readings, places, cutoff_date).unionByName(
        aggregate_daily_forecasts(readings, places, issue_date, cutoff_date)
    )


def estimated_days(history: DataFrame, date_range: DateRange) -> DataFrame:
    """Impute each location's missing dates in ``date_range`` from its mean temperatures for the same month and day."""
    target_yyyymmdd = (
        F.col("year") * 10000
        + F.month("weather_date") * 100
        + F.dayofmonth("weather_date")
    )
    return (
        history.withColumn(
            "year",
            explode_literals(range(date_range.first.year, date_range.last.year + 1)),
        )
        .withColumn("day", parse_compact_date(target_yyyymmdd))
        .filter(F.col("day").between(*date_range))
        .groupBy(*LOCATION_KEY, "day")
        .agg(
            *map(_avg_temperature, ("min_temp", "max_temp")),
            F.bool_or(F.col("day") == F.col("weather_date")).alias("is_known"),
        )
        .filter(~F.col("is_known"))
        .select(
            *LOCATION_KEY, "day", "avg_min_temp", "avg_max_temp", F.lit("ESTIMATED")
        )
        .toDF(*history.columns)
    )


def weather_daily_refresh(
    spark: SparkSession, data_dir: str, settings: Settings = DEFAULTS
) -> DataFrame:
    """Upsert daily temperatures for each customer postcode, estimating missing dates up to thirteen weeks ahead.

    Estimates also use the stored history, so the feed only needs the model runs for days that are not yet complete.
    """
    context = Context(spark, data_dir, settings)
    dataset = context.dataset("weather_daily")
    readings = parse_model_readings(context.table("feed_lines"))
    get_latest_run_time = partial(
        high_water_mark, parse_model_runs(context.table("feed_lines")), "created"
    )
    latest_run_time, places = run_concurrently(
        spark,
        [get_latest_run_time, partial(postcode_centroids, spark, data_dir, settings)],
    )
    latest_run_time = latest_run_time or EPOCH
    relevant_readings = readings.filter(
        (F.col("time") == F.col("created"))
        | (utc_date("created") == F.lit(latest_run_time.date()))
    )
    history = incoming = materialize(
        combine_observations_and_forecasts(
            materialize(relevant_readings), places, latest_run_time
        )
    )
    if dataset.tables:
        existing = dataset.read("weather_daily").filter(
            F.col("value_type") != "ESTIMATED"
        )
        history = replace_by_key(existing, incoming, LOCATION_DATE_KEY)
    horizon = WEEK.start_of(settings.key_date) + timedelta(weeks=ESTIMATE_WEEKS)
    upserts = incoming.unionByName(
        estimated_days(history, DateRange(MONTH.start_of(settings.yesterday), horizon))
    )
    require_unique(upserts, LOCATION_DATE_KEY)
    with dataset.update() as update:
        update.merge(
            "weather_daily",
            upserts,
            MONTHLY_LAYOUT,
            partial(replace_by_key, keys=LOCATION_DATE_KEY),
        )
    return dataset.read("weather_daily")


def aggregate_weekly_temperatures(days: DataFrame) -> DataFrame:
    """Compute overall and mean daily min and max temperatures by location and week (starting Monday)."""
    grouped = days.groupBy(
        *LOCATION_KEY, F.trunc("weather_date", "week").alias("week_start")
    )
    day_count = F.count("*").cast("int").alias("day_count")
    return grouped.agg(
        day_count,
        *_min_max_temperatures("min_temp", "max_temp"),
        *map(_avg_temperature, ("min_temp", "max_temp")),
    )


def weather_weekly(
    spark: SparkSession, data_dir: str, settings: Settings = DEFAULTS
) -> DataFrame:
    """Refresh the daily temperatures and publish them at the weekly grain used for demand planning."""
    weekly_temperatures = aggregate_weekly_temperatures(
        weather_daily_refresh(spark, data_dir, settings)
    )
    return Context(spark, data_dir, settings).publish(
        "weather_weekly", weekly_temperatures
    )


def _min_max_temperatures(min_col: str, max_col: str) -> list[Column]:
    return [F.min(min_col).alias("min_temp"), F.max(max_col).alias("max_temp")]


def _avg_temperature(temperature: str) -> Column:
    return F.avg(temperature).cast(TEMPERATURE_TYPE).alias(f"avg_{temperature}")
