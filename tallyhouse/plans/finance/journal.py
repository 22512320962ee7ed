"""Shared journal constants, predicates and line-level transformations for financial reports."""

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from tallyhouse.functions.logic import is_set
from tallyhouse.functions.money import (
    AMOUNT_TYPE,
    CREDIT,
    converted,
    currency_column_name,
    apply_debit_credit_sign,
    scale_stored_amount,
)
from tallyhouse.operators.calendars import FISCAL_PERIOD
from tallyhouse.plans.context import Context
from tallyhouse.plans.lookups import Lookups
from tallyhouse.settings import DEFAULTS, Settings

LINE_KEY = ("belnr", "bukrs", "buzei")

# Account types (koart).
CUSTOMER = "D"
VENDOR = "K"
MATERIAL = "M"
GENERAL_LEDGER = "S"
# General ledger account types (glaccount_type).
BALANCE_SHEET_ACCOUNTS = ("X",)
PROFIT_AND_LOSS_ACCOUNTS = ("P", "N")
STATEMENT_ACCOUNTS = BALANCE_SHEET_ACCOUNTS + PROFIT_AND_LOSS_ACCOUNTS


def is_parked() -> Column:
    """Return whether a line's document has been entered but not posted."""
    return F.col("bstat").eqNullSafe("V")


def is_open() -> Column:
    """Return whether a customer or vendor line has no clearing date yet."""
    return F.col("augdt").isNull()


def is_instalment() -> Column:
    """Return whether a line is a partial payment of the invoice it references."""
    return F.col("rebzt").eqNullSafe("Z")


def net_due_date() -> Column:
    """Return the baseline date plus the longest payment term.

    A customer credit without an invoice reference is due immediately.
    """
    is_due_immediately = (
        (F.col("koart") == CUSTOMER) & (F.col("shkzg") == CREDIT) & ~is_set("rebzg")
    )
    term_days = F.when(is_due_immediately, 0).otherwise(
        F.coalesce("zbd3t", "zbd2t", "zbd1t", F.lit(0))
    )
    return F.date_add(F.coalesce("zfbdt", "bldat"), term_days)


def with_amount(journal: DataFrame, lookups: Lookups) -> DataFrame:
    """Add ``amount`` in company currency, scaled to the currency's decimal places and negative for credits."""
    return lookups.with_decimal_factor(journal, "hwaer").withColumn(
        "amount", scale_stored_amount(apply_debit_credit_sign("dmbtr"))
    )


def leading_ledger_lines(context: Context) -> DataFrame:
    """Return the leading ledger's lines with their ``amount``, including parked lines."""
    journal = context.table("journal_lines")
    return with_amount(
        journal.filter(F.col("rldnr") == context.settings.leading_ledger),
        context.lookups,
    )


def posted_lines(context: Context) -> DataFrame:
    """Return the leading ledger's posted lines with their ``amount``, the input to most financial reports."""
    return leading_ledger_lines(context).filter(~is_parked())


def statement_lines(
    lines: DataFrame,
    lookups: Lookups,
    account_types: tuple[str, ...] = STATEMENT_ACCOUNTS,
) -> DataFrame:
    """Filter to unreversed lines of the given account types and add their fiscal period."""
    eligible_lines = lines.filter(
        ~is_set("xreversal") & F.col("glaccount_type").isin(*account_types)
    )
    return lookups.with_fiscal_period(
        eligible_lines, "budat", "inner", also=["period_end"]
    )


def enrich_journal_lines(lines: DataFrame, lookups: Lookups) -> DataFrame:
    """Return journal lines with their signed amount, fiscal period and amount in group currency."""
    currency = lookups.settings.group_currency
    return lookups.with_rate(
        lookups.with_fiscal_period(lines, "budat"), "hwaer", "budat", currency
    ).select(
        *LINE_KEY,
        "racct",
        "koart",
        "budat",
        "hwaer",
        F.col("amount").cast(AMOUNT_TYPE),
        *FISCAL_PERIOD,
        converted("amount").alias(currency_column_name("amount", currency)),
    )


def accounting_documents(
    spark: SparkSession, data_dir: str, settings: Settings = DEFAULTS
) -> DataFrame:
    """Return the leading ledger's posted lines with fiscal periods and signed, scaled and converted amounts."""
    context = Context(spark, data_dir, settings)
    return enrich_journal_lines(posted_lines(context), context.lookups)


def partner_items(lines: DataFrame) -> DataFrame:
    """Filter to customer and vendor lines and derive their clearing status and net and cash-discount due dates."""
    has_first_term = F.col("zbd1t").isNotNull()
    has_second_term = F.col("zbd2t").isNotNull()
    items = lines.filter(F.col("koart").isin(CUSTOMER, VENDOR)).withColumn(
        "net_due", net_due_date()
    )
    first_discount_due = F.when(
        has_first_term | has_second_term, F.date_add("zfbdt", "zbd1t")
    )
    second_discount_due = F.when(has_second_term, F.date_add("zfbdt", "zbd2t"))
    return items.select(
        *LINE_KEY,
        "koart",
        F.when(F.col("koart") == CUSTOMER, F.col("kunnr"))
        .otherwise(F.col("lifnr"))
        .alias("partner_id"),
        F.when(is_set("augbl"), "cleared").otherwise("open").alias("item_state"),
        F.col("amount").cast(AMOUNT_TYPE),
        "net_due",
        first_discount_due.otherwise(F.col("net_due")).alias("discount1_due"),
        second_discount_due.otherwise(F.col("net_due")).alias("discount2_due"),
    )


def payment_due_dates(
    spark: SparkSession, data_dir: str, settings: Settings = DEFAULTS
) -> DataFrame:
    """Return open and cleared customer and vendor items with their net and cash-discount due dates."""
    return partner_items(posted_lines(Context(spark, data_dir, settings)))
