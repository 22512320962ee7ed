"""Shared job settings. Jobs use ``Settings.key_date`` as "today" and never read the system clock."""

import calendar
import re
from dataclasses import dataclass
from datetime import date, datetime, timedelta
from decimal import Decimal
from typing import NamedTuple

SOURCE_SYSTEMS = ("erp", "crm", "ad_server", "email", "web", "ad_platforms")


class DateRange(NamedTuple):
    """An inclusive date range."""

    first: date
    last: date


def month_end(day: date) -> date:
    """Return the last day of the month containing ``day``."""
    return day.replace(day=calendar.monthrange(day.year, day.month)[1])


def shift_months(day: date, months: int) -> date:
    """Shift ``day`` by whole months, clamping to the last day of the target month."""
    year, month = divmod(day.year * 12 + day.month - 1 + months, 12)
    return date(year, month + 1, min(day.day, calendar.monthrange(year, month + 1)[1]))


@dataclass(frozen=True)
class Settings:
    """Reporting and output settings for a run, validated on construction.

    Attributes:
        key_date: The as-of date that reports treat as today.
        output_dir: The root directory for output tables. Incremental jobs resume from the state stored
            there. If unset, each call is a trial run in a new directory under ``spark.checkpoint.dir``.
        arrived_before: Exclusive cutoff on the arrival time of source rows, used to replay an earlier run.
        from_replicas: Whether sales and CRM reports read the replicas under ``output_dir`` instead of rebuilding
            the current state from the change log and the extracts.
        sources: The :data:`SOURCE_SYSTEMS` that the replica run and the marketing run load and report on.
        hierarchy_date: Each hierarchy uses its latest extract on or before this date. Defaults to the key date.
        languages: Language keys for localised reports, which repeat each row once per language.
        group_currency: The target currency for single-currency reports.
        corporate_currency: The currency of CRM amounts, also used by cash and advertising reports.
        currencies: The target currencies for multi-currency reports.
        rate_type: The exchange rate type used for conversions.
        leading_ledger: The ledger that financial reports read.
        calendar_years: The number of years that calendars cover before and after the key date.
        rate_history_years: The number of years of history in daily exchange rate tables.
        late_penalty_percent: The percentage of a late payment that vendors may charge as a penalty.
        merge_key_digits: The number of trailing digits dropped from a document number to get its replica partition.
            A merge rewrites only the partitions it changes, so aim for about 1 GB each.
        merge_buckets: The number of hash partitions for merged tables with non-sequential keys.
        max_custom_fields: The maximum number of custom fields per object. CRM extracts that exceed it are rejected.
        max_category_bytes: The maximum size of the category list, which is sent with every matcher request.
    """

    key_date: date = date(2025, 7, 1)
    output_dir: str | None = None
    arrived_before: datetime | None = None
    from_replicas: bool = False
    sources: tuple[str, ...] = SOURCE_SYSTEMS
    hierarchy_date: date | None = None
    languages: tuple[str, ...] = ("E", "D")
    group_currency: str = "EUR"
    corporate_currency: str = "USD"
    currencies: tuple[str, ...] = ("EUR", "USD")
    rate_type: str = "M"
    leading_ledger: str = "0L"
    calendar_years: int = 20
    rate_history_years: int = 10
    late_penalty_percent: Decimal | float = 1.5
    merge_key_digits: int = 6
    merge_buckets: int = 4
    max_custom_fields: int | None = None
    max_category_bytes: int = 4 * 1024 * 1024

    def __post_init__(self) -> None:
        for day in (self.key_date, self.current_extract):
            if type(day) is not date:
                raise ValueError(f"{day!r} is not a date")
        if self.output_dir is not None and not self.output_dir.strip():
            raise ValueError("output_dir must not be blank")
        if (
            self.arrived_before is not None
            and getattr(self.arrived_before, "tzinfo", None) is None
        ):
            raise ValueError("arrived_before must be a moment with a time zone")
        if self.from_replicas and not self.output_dir:
            raise ValueError(
                "from_replicas needs the output_dir that holds the replicas"
            )
        if not set(self.sources) <= set(SOURCE_SYSTEMS):
            raise ValueError(
                f"sources must be among {SOURCE_SYSTEMS}, not {self.sources!r}"
            )
        if self.late_penalty_percent < 0:
            raise ValueError("late_penalty_percent must not be negative")
        for name in ("languages", "currencies", "sources"):
            values = getattr(self, name)
            if isinstance(values, str) or not values or len(set(values)) != len(values):
                raise ValueError(
                    f"{name} must list at least one value and none twice, not {values!r}"
                )
        for currency in (
            self.group_currency,
            self.corporate_currency,
            *self.currencies,
        ):
            if not re.fullmatch(r"[A-Z][A-Z0-9]{2,4}", currency):
                raise ValueError(f"{currency!r} is not a currency code")
        for name in (
            "calendar_years",
            "rate_history_years",
            "merge_key_digits",
            "merge_buckets",
            "max_category_bytes",
        ):
            if getattr(self, name) < 1:
                raise ValueError(f"{name} must be at least 1")

    @property
    def current_extract(self) -> date:
        """The inclusive cutoff date for selecting the current hierarchy extract."""
        return self.hierarchy_date or self.key_date

    @property
    def yesterday(self) -> date:
        """The last complete day before the key date."""
        return self.ago(days=1)

    def ago(self, months: int = 0, days: int = 0) -> date:
        """Return the key date minus the given months and days."""
        return shift_months(self.key_date, -months) - timedelta(days=days)

    @property
    def calendar_span(self) -> DateRange:
        """The date range covered by calendars, from the start of a year to the end of a month."""
        start_date = date(self.key_date.year - self.calendar_years, 1, 1)
        return DateRange(
            start_date, month_end(shift_months(self.key_date, 12 * self.calendar_years))
        )

    @property
    def rate_span(self) -> DateRange:
        """The date range covered by daily exchange rate tables."""
        return DateRange(self.ago(months=12 * self.rate_history_years), self.key_date)


DEFAULTS = Settings()
