"""Exchange rate tables by day, by fiscal period and by validity interval."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tallyhouse.functions.logic import explode_literals
from tallyhouse.functions.measures import safe_divide
from tallyhouse.operators.calendars import FISCAL_PERIOD
from tallyhouse.operators.currency import daily_rates, decimal_factors, factor_intervals
from tallyhouse.operators.intervals import explode_days
from tallyhouse.plans.context import Context
from tallyhouse.plans.lookups import Lookups
from tallyhouse.settings import DEFAULTS, Settings


def daily_exchange_rates(
    spark: SparkSession, data_dir: str, settings: Settings = DEFAULTS
) -> DataFrame:
    """Publish daily rates per rate type and currency pair, along with each currency's decimal adjustment factor."""
    context = Context(spark, data_dir, settings)
    lookups = context.lookups
    dataset = context.dataset("daily_exchange_rates")
    tables = {
        "rates": daily_rates(
            lookups.table("quotes"), lookups.table("factors"), settings.rate_span
        ),
        "decimal_factors": decimal_factors(lookups.table("currency_decimals")),
    }
    with dataset.update() as update:
        update.replace_all(tables)
    return dataset.read("rates")


def corporate_exchange_rates(
    spark: SparkSession, data_dir: str, settings: Settings = DEFAULTS
) -> DataFrame:
    """Publish daily rates from the corporate currency, forward-filling the last quote across the calendar span.

    These rates are used to convert opportunities with future close dates.
    """
    context = Context(spark, data_dir, settings)
    return context.publish("corporate_exchange_rates", corporate_rates(context.lookups))


def corporate_rates(lookups: Lookups) -> DataFrame:
    """Return the exchange rate from the corporate currency per ``target_currency`` and ``rate_date``."""
    settings = lookups.settings
    rates = daily_rates(
        lookups.table("quotes"), lookups.table("factors"), settings.calendar_span
    )
    filtered_rates = rates.filter(
        (F.col("kurst") == settings.rate_type)
        & (F.col("fcurr") == settings.corporate_currency)
    )
    return filtered_rates.select(
        F.col("tcurr").alias("target_currency"), "rate_date", "rate"
    )


def period_rates(lookups: Lookups) -> DataFrame:
    """Compute the closing, maximum and average rate per company, reporting currency and fiscal period.

    Days without a rate are excluded.
    """
    periods = lookups.company_periods.withColumn(
        "target_currency", explode_literals(lookups.settings.currencies)
    )
    period_days = explode_days(periods, lookups.settings.rate_span, "day")
    return (
        lookups.with_rate(period_days, "waers", "day", F.col("target_currency"))
        .filter(F.col("rate").isNotNull())
        .groupBy("bukrs", "target_currency", *FISCAL_PERIOD)
        .agg(
            F.count("*").cast("int").alias("rate_days"),
            F.max_by("rate", "day").alias("closing_rate"),
            F.max("rate").alias("max_rate"),
            safe_divide(F.sum("rate"), F.count("*")).alias("avg_rate"),
        )
    )


def period_exchange_rates(
    spark: SparkSession, data_dir: str, settings: Settings = DEFAULTS
) -> DataFrame:
    """Return closing, maximum and average rates per company and fiscal period for financial statement translation."""
    return period_rates(Context(spark, data_dir, settings).lookups)


def currency_factor_intervals(
    spark: SparkSession, data_dir: str, settings: Settings = DEFAULTS
) -> DataFrame:
    """Return contiguous validity intervals of the scale factor between stored amounts, per currency pair."""
    lookups = Context(spark, data_dir, settings).lookups
    factors = lookups.table("factors").filter(F.col("kurst") == settings.rate_type)
    return factor_intervals(factors, lookups.table("currency_decimals")).drop("kurst")
