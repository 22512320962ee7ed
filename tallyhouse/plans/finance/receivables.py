"""Accounts receivable reports: aging, invoice payment status and cash application."""

from collections.abc import Sequence
from datetime import date

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from tallyhouse.functions.dates import month_start
from tallyhouse.functions.logic import explode_literals, holds, fill_null
from tallyhouse.functions.measures import safe_divide, total_amount, sum_cents
from tallyhouse.functions.money import (
    AMOUNT_TYPE,
    converted,
    convert_to_cents,
    currency_column_name,
)
from tallyhouse.operators.joins import join_lookup, union_all
from tallyhouse.plans.context import Context
from tallyhouse.plans.dimensions.partners import with_partner
from tallyhouse.plans.finance.journal import (
    BALANCE_SHEET_ACCOUNTS,
    CUSTOMER,
    GENERAL_LEDGER,
    LINE_KEY,
    posted_lines,
    is_instalment,
    is_open,
    net_due_date,
)
from tallyhouse.plans.lookups import Lookups
from tallyhouse.settings import DEFAULTS, Settings

# Document types (blart) and the special G/L indicator (umskz) for bad debt.
CUSTOMER_INVOICE, CUSTOMER_RECEIPT = "RV", "DZ"
BAD_DEBT = "D"

DOUBTFUL_AFTER_DAYS = 90
RECEIPT_DAY_KEY = ("bukrs", "hwaer", "receipt_date")


def customer_lines(lines: DataFrame, key_date: date) -> DataFrame:
    """Return customer lines posted before ``key_date`` with their due date and, for open items, days in arrears."""
    receivables = lines.filter(
        (F.col("koart") == CUSTOMER) & (F.col("budat") < F.lit(key_date))
    )
    days_in_arrears = F.when(is_open(), F.datediff(F.lit(key_date), "due_date"))
    return receivables.withColumn("due_date", net_due_date()).withColumn(
        "days_in_arrears", days_in_arrears
    )


def aging_buckets() -> dict[str, Column]:
    """Return each aging bucket's predicate over :func:`customer_lines`. Buckets overlap."""
    days_in_arrears = F.col("days_in_arrears")
    return {
        "receivable": is_open(),
        "not_due": days_in_arrears <= 0,
        "overdue": days_in_arrears > 0,
        "doubtful": days_in_arrears > DOUBTFUL_AFTER_DAYS,
        "cleared_late": F.col("augdt") > F.col("due_date"),
        "cleared_on_time": F.col("augdt") <= F.col("due_date"),
        "bad_debt": F.col("umskz") == BAD_DEBT,
    }


def accounts_receivable_lines(
    spark: SparkSession, data_dir: str, settings: Settings = DEFAULTS
) -> DataFrame:
    """Return customer lines with a flag per aging bucket, for drilling down from the aging report."""
    lines = customer_lines(
        posted_lines(Context(spark, data_dir, settings)), settings.key_date
    )
    flags = (
        holds(condition).alias(f"is_{name}")
        for name, condition in aging_buckets().items()
    )
    return lines.select(
        *LINE_KEY,
        "hwaer",
        "kunnr",
        F.col("amount").cast(AMOUNT_TYPE),
        "due_date",
        "days_in_arrears",
        *flags,
    )


def age_receivables(lines: DataFrame, partners: DataFrame, key_date: date) -> DataFrame:
    """Aggregate :func:`customer_lines` into :func:`aging_buckets` by company and customer."""
    buckets = aging_buckets()
    customer_totals = (
        customer_lines(lines, key_date)
        .groupBy("bukrs", "hwaer", "kunnr")
        .agg(
            *(
                total_amount("amount", condition).alias(name)
                for name, condition in buckets.items()
            ),
            F.max(F.when(buckets["overdue"], F.col("days_in_arrears"))).alias(
                "max_days_in_arrears"
            ),
        )
    )
    with_names = with_partner(customer_totals, partners, "kunnr", customer_name="name1")
    return with_names.select(
        "bukrs", "hwaer", "kunnr", "customer_name", *buckets, "max_days_in_arrears"
    )


def receivables_aging(
    spark: SparkSession, data_dir: str, settings: Settings = DEFAULTS
) -> DataFrame:
    """Return each customer's receivables as of the key date: not due, overdue, doubtful, and paid late or on time."""
    context = Context(spark, data_dir, settings)
    return age_receivables(
        posted_lines(context), context.table("business_partners"), settings.key_date
    )


def payment_status(lines: DataFrame, key_date: date) -> DataFrame:
    """Return customer invoice lines with their remaining balance after instalments and days overdue or paid late."""
    receivables = lines.filter(F.col("koart") == CUSTOMER)
    instalments = (
        receivables.filter(is_instalment())
        .groupBy("bukrs", F.col("rebzg").alias("belnr"))
        .agg(F.sum("amount").alias("instalments"))
    )
    invoices = receivables.filter(F.col("blart") == CUSTOMER_INVOICE).withColumn(
        "due_date", net_due_date()
    )
    days_overdue = F.datediff(F.lit(key_date), "due_date")
    days_late = F.datediff("augdt", "due_date")
    remaining = F.when(
        is_open(), F.col("amount") + fill_null("instalments", 0)
    ).otherwise(0)
    return join_lookup(invoices, instalments, ["bukrs", "belnr"]).select(
        *LINE_KEY,
        "kunnr",
        "hwaer",
        "bldat",
        "budat",
        "due_date",
        F.col("amount").cast(AMOUNT_TYPE).alias("original"),
        remaining.cast(AMOUNT_TYPE).alias("remaining"),
        holds(is_open() & (days_overdue > 0)).alias("is_overdue"),
        holds(is_open() & (days_overdue > DOUBTFUL_AFTER_DAYS)).alias("is_doubtful"),
        F.when(is_open() & (days_overdue > 0), days_overdue).alias("days_overdue"),
        F.when(days_late > 0, days_late).alias("days_late"),
        F.datediff("augdt", "bldat").alias("days_to_payment"),
    )


def invoice_payment_status(
    spark: SparkSession, data_dir: str, settings: Settings = DEFAULTS
) -> DataFrame:
    """Return each customer invoice's remaining balance and whether it is overdue, doubtful or was paid late."""
    lines = posted_lines(Context(spark, data_dir, settings))
    return payment_status(lines, settings.key_date).drop("hwaer", "bldat", "budat")


def daily_payments(invoices: DataFrame, lookups: Lookups) -> DataFrame:
    """Aggregate :func:`payment_status` by company, invoice date and reporting currency."""
    converted_invoices = _convert_to_reporting_currencies(
        invoices, "budat", ("original", "remaining"), lookups
    )
    return converted_invoices.groupBy(
        "bukrs", F.col("bldat").alias("invoice_date"), "target_currency"
    ).agg(
        *_invoice_totals(),
        F.bool_or(F.col("rate").isNull()).alias("incomplete"),
        *_payment_speed_metrics(),
    )


def payments_daily(
    spark: SparkSession, data_dir: str, settings: Settings = DEFAULTS
) -> DataFrame:
    """Return daily invoiced, remaining, overdue and doubtful amounts and payment speed per reporting currency."""
    context = Context(spark, data_dir, settings)
    return daily_payments(
        payment_status(posted_lines(context), settings.key_date), context.lookups
    )


def cash_receipts(lines: DataFrame) -> DataFrame:
    """Return one row per customer receipt, with its total ``cash`` and its lowest customer number as ``payer``."""
    is_cash = (F.col("koart") == GENERAL_LEDGER) & F.col("glaccount_type").isin(
        *BALANCE_SHEET_ACCOUNTS
    )
    customer_id = F.when(F.col("koart") == CUSTOMER, F.col("kunnr"))
    return (
        lines.filter(F.col("blart") == CUSTOMER_RECEIPT)
        .groupBy(
            "bukrs",
            F.col("belnr").alias("receipt_no"),
            "hwaer",
            F.col("budat").alias("receipt_date"),
        )
        .agg(
            total_amount("amount", is_cash).alias("cash"),
            F.min(customer_id).alias("payer"),
        )
    )


def apply_receipts(lines: DataFrame) -> DataFrame:
    """Return one row per cash application.

    An application is either a line of another document cleared by the receipt, or an instalment line on the receipt.
    """
    clearing = F.struct(
        F.col("augbl").alias("receipt_no"),
        F.lit("clearing").alias("application_type"),
        F.col("amount").alias("applied"),
        F.col("belnr").alias("invoice_no"),
    )
    instalment = F.struct(
        F.col("belnr").alias("receipt_no"),
        F.lit("instalment").alias("application_type"),
        (-F.col("amount")).alias("applied"),
        F.col("rebzg").alias("invoice_no"),
    )
    application_structs = F.array(
        F.when(F.col("augbl") != F.col("belnr"), clearing),
        F.when((F.col("blart") == CUSTOMER_RECEIPT) & is_instalment(), instalment),
    )
    candidates = lines.filter(F.col("koart") == CUSTOMER).select(
        *LINE_KEY,
        "kunnr",
        "budat",
        F.col("hwaer").alias("line_currency"),
        F.inline(application_structs),
    )
    matches_currency_and_date = (F.col("line_currency") == F.col("hwaer")) & (
        F.col("budat") == F.col("receipt_date")
    )
    join_condition = (
        F.col("application_type") == "clearing"
    ) | matches_currency_and_date
    candidates = candidates.filter(F.col("receipt_no").isNotNull())
    return join_lookup(
        candidates,
        cash_receipts(lines),
        ["bukrs", "receipt_no"],
        "inner",
        condition=join_condition,
    ).select(
        *LINE_KEY,
        "application_type",
        F.col("applied").cast(AMOUNT_TYPE),
        F.struct("receipt_no", "hwaer", "receipt_date", "cash").alias("receipt"),
        F.struct("invoice_no", "kunnr").alias("invoice"),
    )


def applied_receivables(
    spark: SparkSession, data_dir: str, settings: Settings = DEFAULTS
) -> DataFrame:
    """Publish every cash application, with the receipt and the invoice as struct columns."""
    context = Context(spark, data_dir, settings)
    return context.publish("applied_receivables", apply_receipts(posted_lines(context)))


def daily_applications(
    receipts: DataFrame, applications: DataFrame, lookups: Lookups
) -> DataFrame:
    """Sum cash received and applied per day, using a union rather than a join to avoid double-counting receipts."""
    applied_amounts = applications.select(
        "bukrs", "receipt.hwaer", "receipt.receipt_date", "application_type", "applied"
    )
    daily_totals = (
        union_all([receipts, applied_amounts])
        .groupBy(*RECEIPT_DAY_KEY)
        .agg(
            F.count("receipt_no").alias("receipts"),
            F.count("application_type").alias("applications"),
            total_amount("cash").alias("received"),
            total_amount("applied").alias("applied"),
        )
    )
    currency = lookups.settings.corporate_currency
    converted_cols = {
        currency_column_name(name, currency): converted(name)
        for name in ("received", "applied")
    }
    return (
        lookups.with_rate(daily_totals, "hwaer", "receipt_date", currency)
        .withColumns(converted_cols)
        .drop("rate")
    )


def applied_receivables_daily(
    spark: SparkSession, data_dir: str, settings: Settings = DEFAULTS
) -> DataFrame:
    """Return customer cash received and applied per company and day."""
    context = Context(spark, data_dir, settings)
    applications = applied_receivables(spark, data_dir, settings)
    return daily_applications(
        cash_receipts(posted_lines(context)), applications, context.lookups
    )


def monthly_payments(
    invoices: DataFrame, receipts: DataFrame, applications: DataFrame, lookups: Lookups
) -> DataFrame:
    """Aggregate :func:`payment_status` and :func:`cash_receipts` by company, customer, month and reporting currency.

    The inputs are unioned rather than joined to avoid fan-out.
    """
    applied_amounts = applications.select("bukrs", "receipt.*", "applied").drop("cash")
    receipt_totals = (
        union_all([receipts, applied_amounts])
        .groupBy("bukrs", "receipt_no", "hwaer", F.col("receipt_date").alias("budat"))
        .agg(
            F.min("payer").alias("kunnr"),
            total_amount("cash").alias("received"),
            total_amount("applied").alias("applied"),
        )
    )
    transactions = union_all(
        [
            invoices.withColumn("day", F.col("bldat")),
            receipt_totals.withColumn("day", F.col("budat")),
        ]
    )
    converted_transactions = _convert_to_reporting_currencies(
        transactions, "budat", ("original", "remaining", "received", "applied"), lookups
    )
    return converted_transactions.groupBy(
        "bukrs", "kunnr", month_start("day").alias("month_start"), "target_currency"
    ).agg(
        *_invoice_totals(),
        *_payment_speed_metrics(),
        F.count("receipt_no").alias("receipt_count"),
        sum_cents("received").alias("received"),
        sum_cents("applied").alias("applied"),
        F.bool_or(F.col("rate").isNull()).alias("incomplete"),
    )


def customer_payment_metrics(
    spark: SparkSession, data_dir: str, settings: Settings = DEFAULTS
) -> DataFrame:
    """Return each customer's monthly invoiced, open and overdue amounts, payment speed and cash received."""
    context = Context(spark, data_dir, settings)
    lines = posted_lines(context)
    invoices = payment_status(lines, settings.key_date)
    monthly_metrics = monthly_payments(
        invoices, cash_receipts(lines), apply_receipts(lines), context.lookups
    )
    leading_cols = ["bukrs", "kunnr", "month_start", "target_currency", "customer_name"]
    with_names = with_partner(
        monthly_metrics,
        context.table("business_partners"),
        "kunnr",
        customer_name="name1",
    )
    return with_names.select(
        *leading_cols, *monthly_metrics.drop(*leading_cols).columns
    )


def _convert_to_reporting_currencies(
    df: DataFrame, date_col: str, amount_cols: Sequence[str], lookups: Lookups
) -> DataFrame:
    per_currency = df.withColumn(
        "target_currency", explode_literals(lookups.settings.currencies)
    )
    with_rates = lookups.with_rate(
        per_currency, "hwaer", date_col, F.col("target_currency")
    )
    return with_rates.withColumns(
        {name: convert_to_cents(name) for name in amount_cols}
    )


def _invoice_totals() -> list[Column]:
    return [
        F.count("belnr").alias("invoice_count"),
        sum_cents("original").alias("original"),
        sum_cents("remaining").alias("remaining"),
        sum_cents("remaining", F.col("is_overdue")).alias("overdue"),
        sum_cents("remaining", F.col("is_doubtful")).alias("doubtful"),
    ]


def _payment_speed_metrics() -> list[Column]:
    closed_share = safe_divide(F.count("days_to_payment"), F.count("belnr"))
    return [
        closed_share.alias("closed_share"),
        F.avg("days_to_payment").alias("mean_days_to_payment"),
    ]
