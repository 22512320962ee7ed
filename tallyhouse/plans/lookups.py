"""Enrich fact tables with currency decimal factors, exchange rates and fiscal periods."""

from collections.abc import Sequence
from dataclasses import replace
from datetime import date
from functools import cached_property

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tallyhouse.functions.logic import ColumnOrName, as_column
from tallyhouse.functions.money import RATE_TYPE, currency_column_name
from tallyhouse.operators.calendars import (
    apply_fiscal_rules,
    fiscal_periods,
    fiscal_rules,
    period_number,
)
from tallyhouse.operators.currency import decimal_factors, rate_intervals
from tallyhouse.operators.intervals import join_on_day
from tallyhouse.operators.joins import (
    broadcast_if_small,
    input_size_bytes,
    filter_not_null,
)
from tallyhouse.settings import Settings
from tallyhouse.sinks.folders import materialize

# Source name and columns of each ERP configuration table. They arrive unioned into a single table.
SETTINGS_TABLES = {
    "companies": ("t001", ["bukrs", "waers", "periv", "land1"]),
    "fiscal_variants": ("t009", ["periv", "xkale"]),
    "period_ends": ("t009b", ["periv", "bdatj", "bumon", "butag", "poper", "reljr"]),
    "currency_decimals": ("tcurx", ["waers", "currdec"]),
    "quotes": ("tcurr", ["kurst", "fcurr", "tcurr", "gdatu", "ukurs"]),
    "factors": ("tcurf", ["kurst", "fcurr", "tcurr", "gdatu", "ffact", "tfact"]),
    "units": ("t006", ["msehi", "dimid", "zaehl", "nennr", "exp10", "addko"]),
    "holidays": ("holiday", ["land1", "datum", "ltext"]),
    "borders": ("border", ["land1", "ring"]),
}


class Lookups:
    """Lookups derived from the ERP configuration tables. They never drop or duplicate fact rows unless documented.

    Lookup tables are broadcast when small enough, to avoid shuffling the fact table. Larger ones fall back to
    shuffle joins.
    """

    def __init__(
        self,
        config_entries: DataFrame,
        settings: Settings,
        rules: DataFrame | None = None,
    ) -> None:
        """``rules`` is an optional materialized copy of :attr:`company_rules`, used to avoid recomputing them."""
        self.settings = settings
        self._entries = config_entries
        self._stored_rules = rules

    def with_stored_rules(self) -> "Lookups":
        """Return a copy with the fiscal rules materialized, for jobs that reuse them across many steps."""
        return Lookups(self._entries, self.settings, materialize(self.company_rules))

    def table(self, name: str) -> DataFrame:
        """Return the configuration table registered as ``name`` in :data:`SETTINGS_TABLES`."""
        tabname, columns = SETTINGS_TABLES[name]
        return self._entries.filter(F.col("tabname") == tabname).select(*columns)

    def per_company(self, df: DataFrame) -> DataFrame:
        """Broadcast ``df`` if it is small enough, assuming at most one row per company and fiscal period."""
        year_count = 2 * self.settings.calendar_years + 1
        return broadcast_if_small(df, self._bytes * year_count)

    def with_decimal_factor(self, df: DataFrame, currency_column: str) -> DataFrame:
        """Add the ``decimal_factor`` for ``currency_column``, defaulting to 1 for unlisted currencies."""
        factors = decimal_factors(self.table("currency_decimals")).withColumnRenamed(
            "waers", "_currency"
        )
        joined = df.join(
            broadcast_if_small(factors, self._bytes),
            F.col(currency_column) == F.col("_currency"),
            "left",
        )
        default_factor = F.lit(1).cast(factors.schema["decimal_factor"].dataType)
        return joined.withColumn(
            "decimal_factor", F.coalesce("decimal_factor", default_factor)
        ).drop("_currency")

    def with_rate(
        self,
        df: DataFrame,
        source_currency: ColumnOrName,
        date_column: ColumnOrName,
        target_currency: Column | str,
        output_column: str = "rate",
    ) -> DataFrame:
        """Add the exchange rate from ``source_currency`` to ``target_currency`` (a code or a column) as of ``date_column``.

        The rate is 1 if the currencies are equal and null if no rate is quoted.
        """
        rates = self._rates.withColumnRenamed("rate", output_column)
        if isinstance(target_currency, str):
            rates = rates.filter(F.col("tcurr") == target_currency)
            target_currency = F.lit(target_currency)
        join_keys = {"fcurr": source_currency, "tcurr": target_currency}
        joined = join_on_day(
            df,
            rates,
            join_keys,
            date_column,
            self.settings.calendar_span,
            "left",
            self._bytes,
        )
        return joined.withColumn(
            output_column,
            F.when(
                as_column(source_currency) == target_currency, F.lit(1).cast(RATE_TYPE)
            ).otherwise(F.col(output_column)),
        )

    def with_rates(
        self, df: DataFrame, source_currency: ColumnOrName, date_column: ColumnOrName
    ) -> DataFrame:
        """Add one exchange rate column per reporting currency, such as ``rate_eur``."""
        for currency in self.settings.currencies:
            df = self.with_rate(
                df,
                source_currency,
                date_column,
                currency,
                currency_column_name("rate", currency),
            )
        return df

    def with_fiscal_period(
        self,
        df: DataFrame,
        date_column: str,
        how: str = "left",
        also: Sequence[str] = (),
    ) -> DataFrame:
        """Add the fiscal year and period of ``date_column`` for company ``bukrs``, with no limit on the date range.

        Args:
            how: Join type. 'inner' drops rows without a fiscal period.
            also: Extra columns to add: ``period_start``, ``period_end`` or both.
        """
        return apply_fiscal_rules(
            df, self._broadcast_rules, "bukrs", date_column, how, also
        )

    def periods_around(self, as_of_date: date) -> DataFrame:
        """Return :attr:`company_periods` for the three years before and after ``as_of_date``."""
        return Lookups(
            self._entries, replace(self.settings, key_date=as_of_date, calendar_years=3)
        ).company_periods

    def period_holding(self, as_of_date: date, output_column: str) -> DataFrame:
        """Return the number of the fiscal period containing ``as_of_date`` for each company that has one."""
        companies = self.table("companies").select(
            "bukrs", F.lit(as_of_date).alias("day")
        )
        periods = self.with_fiscal_period(companies, "day", "inner")
        return broadcast_if_small(
            periods.select("bukrs", period_number().alias(output_column)), self._bytes
        )

    def through_period_of(self, df: DataFrame, as_of_date: date) -> DataFrame:
        """Filter to rows in or before their company's fiscal period containing ``as_of_date``."""
        with_cutoff = df.join(self.period_holding(as_of_date, "_last_period"), "bukrs")
        return with_cutoff.filter(period_number() <= F.col("_last_period")).drop(
            "_last_period"
        )

    @cached_property
    def variant_periods(self) -> DataFrame:
        """The date ranges of each fiscal variant's periods within the calendar span."""
        return fiscal_periods(
            self.table("fiscal_variants"),
            self.table("period_ends"),
            self.settings.calendar_span,
        )

    @cached_property
    def company_periods(self) -> DataFrame:
        """:attr:`variant_periods` for each company, with its currency."""
        return self.variant_periods.join(
            filter_not_null(self.table("companies"), ["bukrs"]), "periv"
        )

    @cached_property
    def company_rules(self) -> DataFrame:
        """Per-company rules for mapping any date to a fiscal period."""
        if self._stored_rules is not None:
            return self._stored_rules
        rules = fiscal_rules(self.table("fiscal_variants"), self.table("period_ends"))
        return rules.join(self.table("companies"), "periv").select("bukrs", "rule")

    @cached_property
    def _broadcast_rules(self) -> DataFrame:
        return self.per_company(self.company_rules)

    @cached_property
    def _rates(self) -> DataFrame:
        rates = rate_intervals(self.table("quotes"), self.table("factors"))
        return rates.filter(F.col("kurst") == self.settings.rate_type).drop(
            "kurst", "quote_date"
        )

    @cached_property
    def _bytes(self) -> float:
        return input_size_bytes(self._entries)
