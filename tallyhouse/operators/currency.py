"""Exchange rates and currency decimals from the ERP's quotes and factors."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tallyhouse.functions.logic import fill_null
from tallyhouse.functions.money import RATE_TYPE
from tallyhouse.functions.parsing import parse_compact_date
from tallyhouse.operators.intervals import explode_days, with_valid_to
from tallyhouse.operators.joins import filter_not_null
from tallyhouse.settings import DateRange

# Rate type, source currency and target currency.
CURRENCY_PAIR_KEY = ("kurst", "fcurr", "tcurr")
STORED_DECIMALS = 2

RATE_INTERVALS_SQL = """
    WITH changes AS (
        SELECT kurst, fcurr, tcurr, valid_from, ukurs, valid_from AS quote_date, NULL AS ffact, NULL AS tfact
        FROM {quotes}
        UNION ALL
        SELECT kurst, fcurr, tcurr, valid_from, NULL, NULL, coalesce(ffact, 1), coalesce(tfact, 1)
        FROM {factors}
    ), in_force AS (
        SELECT kurst, fcurr, tcurr, valid_from,
            coalesce(lead(valid_from) OVER so_far - 1, DATE '9999-12-31') AS valid_to,
            last(ukurs, true) OVER so_far AS ukurs, last(quote_date, true) OVER so_far AS quote_date,
            last(ffact, true) OVER so_far AS ffact, last(tfact, true) OVER so_far AS tfact
        FROM changes
        WINDOW so_far AS (PARTITION BY kurst, fcurr, tcurr ORDER BY valid_from)
    )
    -- The rate is one exact division, so that it is rounded only once.
    SELECT kurst, fcurr, tcurr, valid_from, valid_to, quote_date,
        try_cast(try_divide(
            CAST(if(ukurs > 0, ukurs, 1) * tfact AS DECIMAL(19, 5)),
            CAST(if(ukurs < 0, -ukurs, 1) * ffact AS DECIMAL(19, 5))
        ) AS DECIMAL(18, 9)) AS rate
    FROM in_force
    WHERE valid_from <= valid_to AND ukurs IS NOT NULL AND ffact IS NOT NULL
"""


def decimal_factors(decimals: DataFrame) -> DataFrame:
    """Return the ``decimal_factor`` that scales stored amounts to actual amounts, per listed currency (``waers``)."""
    factor = F.pow(F.lit(10), STORED_DECIMALS - fill_null("currdec", 0)).cast(
        "decimal(12,9)"
    )
    return filter_not_null(decimals, ["waers"]).select(
        "waers", factor.alias("decimal_factor")
    )


def with_valid_from(df: DataFrame) -> DataFrame:
    """Add ``valid_from`` to quotes or factors by decoding the ERP's inverted date (99999999 minus yyyymmdd)."""
    valid_from = parse_compact_date(99_999_999 - F.col("gdatu").try_cast("long"))
    return filter_not_null(
        df.withColumn("valid_from", valid_from), [*CURRENCY_PAIR_KEY, "valid_from"]
    )


def rate_intervals(quotes: DataFrame, factors: DataFrame) -> DataFrame:
    """Return each currency pair's ``rate`` and ``quote_date`` per interval with a constant quote and factor.

    A rate exists once both a quote and a factor entry are in effect, and the last interval is open-ended. A
    negative quote is an indirect quotation, so the reciprocal of its absolute value is used.
    """
    return quotes.sparkSession.sql(
        RATE_INTERVALS_SQL,
        quotes=_filter_valid_quotes(quotes),
        factors=with_valid_from(factors),
    )


def daily_rates(
    quotes: DataFrame, factors: DataFrame, date_range: DateRange
) -> DataFrame:
    """Return one rate per currency pair and ``rate_date``, with an identity rate of 1 for each source currency."""
    pair_rates = rate_intervals(quotes, factors).filter(
        F.col("fcurr") != F.col("tcurr")
    )
    identity_cols = {
        "valid_from": F.lit(date_range.first),
        "valid_to": F.lit(date_range.last),
        "rate": F.lit(1).cast(RATE_TYPE),
    }
    identity_pairs = (
        _filter_valid_quotes(quotes)
        .select("kurst", "fcurr", F.col("fcurr").alias("tcurr"))
        .distinct()
    )
    intervals = pair_rates.unionByName(
        identity_pairs.withColumns(identity_cols), allowMissingColumns=True
    )
    return explode_days(intervals, date_range, "rate_date").select(
        *CURRENCY_PAIR_KEY, "rate_date", "rate", "quote_date"
    )


def factor_intervals(factors: DataFrame, decimals: DataFrame) -> DataFrame:
    """Return each factor entry's validity interval and the scale between stored amounts of its two currencies."""
    intervals = with_valid_to(
        with_valid_from(factors).select(
            *CURRENCY_PAIR_KEY, "valid_from", "ffact", "tfact"
        ),
        CURRENCY_PAIR_KEY,
    )
    for currency_col, decimals_col in (
        ("fcurr", "from_decimals"),
        ("tcurr", "to_decimals"),
    ):
        lookup = decimals.select(
            F.col("waers").alias(currency_col), F.col("currdec").alias(decimals_col)
        )
        intervals = intervals.join(lookup, currency_col, "left").withColumn(
            decimals_col, fill_null(decimals_col, STORED_DECIMALS)
        )
    decimal_shift = F.pow(F.lit(10), F.col("to_decimals") - F.col("from_decimals"))
    factor = F.try_divide(decimal_shift * fill_null("ffact", 1), fill_null("tfact", 1))
    return intervals.select(
        *CURRENCY_PAIR_KEY,
        "valid_from",
        "valid_to",
        "from_decimals",
        "to_decimals",
        factor.alias("factor"),
    )


def _filter_valid_quotes(quotes: DataFrame) -> DataFrame:
    return with_valid_from(quotes.filter(F.col("ukurs") != 0))
