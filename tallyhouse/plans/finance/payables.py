"""Accounts payable reports: vendor balances, payment speed and cash discount utilization.

Payables are credits in the journal; these reports show them as positive amounts.
"""

from datetime import date, timedelta
from decimal import Decimal

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tallyhouse.functions.logic import holds
from tallyhouse.functions.measures import safe_divide, total_amount, sum_cents
from tallyhouse.functions.money import (
    AMOUNT_TYPE,
    CREDIT,
    convert_to_cents,
    currency_column_name,
    scale_stored_amount,
)
from tallyhouse.operators.calendars import FISCAL_PERIOD
from tallyhouse.operators.joins import union_all
from tallyhouse.operators.series import running_total
from tallyhouse.plans.context import Context
from tallyhouse.plans.dimensions.partners import with_partner
from tallyhouse.plans.finance.journal import (
    LINE_KEY,
    MATERIAL,
    VENDOR,
    posted_lines,
    is_instalment,
    is_open,
    is_parked,
    leading_ledger_lines,
    net_due_date,
)
from tallyhouse.plans.inventory.valuation import daily_cost_of_goods
from tallyhouse.plans.lookups import Lookups
from tallyhouse.plans.procurement.purchases import (
    REJECTION_MOVEMENT_TYPES,
    purchase_order_history,
)
from tallyhouse.settings import DEFAULTS, Settings

# Document types (blart), payment blocks (zlspr) and the transaction key (ktosl) for discounts received.
PURCHASE_INVOICE = "RE"
VENDOR_PAYMENTS = ("KZ", "ZP")
PAYMENT_BLOCKS = ("A", "B")
DISCOUNT_RECEIVED = "SKE"
# Special G/L indicator (umskz) for down payments.
DOWN_PAYMENT = "A"

UPCOMING_DAYS = 14


def payable_lines(lines: DataFrame, lookups: Lookups) -> DataFrame:
    """Return vendor lines, including parked ones, with their due date, status flags and amount in group currency."""
    currency = lookups.settings.group_currency
    return lookups.with_rate(
        lines.filter(F.col("koart") == VENDOR), "hwaer", "budat", currency
    ).select(
        *LINE_KEY,
        "hwaer",
        "lifnr",
        "budat",
        net_due_date().alias("due_date"),
        "augdt",
        is_parked().alias("is_parked"),
        is_instalment().alias("is_instalment"),
        holds(F.col("zlspr").isin(*PAYMENT_BLOCKS)).alias("is_blocked"),
        (-F.col("amount")).cast(AMOUNT_TYPE).alias("payable"),
        convert_to_cents(-F.col("amount")).alias(
            currency_column_name("payable", currency)
        ),
    )


def accounts_payable_lines(
    spark: SparkSession, data_dir: str, settings: Settings = DEFAULTS
) -> DataFrame:
    """Publish every vendor line with its due date and status, for drilling down from the payables overview."""
    context = Context(spark, data_dir, settings)
    return context.publish(
        "accounts_payable_lines",
        payable_lines(leading_ledger_lines(context), context.lookups),
    )


def summarize_payables(
    payables: DataFrame, partners: DataFrame, settings: Settings
) -> DataFrame:
    """Aggregate :func:`payable_lines` by company and vendor.

    ``overdue`` includes all amounts due before the key date, paid or not; ``open_overdue`` is the unpaid portion.
    """
    key_date = F.lit(settings.key_date)
    due_date = F.col("due_date")
    is_posted = ~F.col("is_parked")
    upcoming_cutoff = F.lit(settings.key_date + timedelta(days=UPCOMING_DAYS))
    buckets = {
        "overdue": is_posted & (due_date < key_date),
        "not_due": is_posted & (due_date >= key_date),
        "open_overdue": is_posted & is_open() & (due_date < key_date),
        "upcoming": is_posted & is_open() & due_date.between(key_date, upcoming_cutoff),
        "paid_late": is_posted & (F.col("augdt") > due_date),
        "instalments": is_posted & F.col("is_instalment"),
        "parked": ~is_posted,
    }
    group_payable_col, group_overdue_col = (
        currency_column_name(name, settings.group_currency)
        for name in ("payable", "overdue")
    )
    vendor_totals = payables.groupBy("bukrs", "hwaer", "lifnr").agg(
        *(
            total_amount("payable", condition).alias(name)
            for name, condition in buckets.items()
        ),
        F.count_distinct(F.when(~is_posted, F.col("belnr"))).alias("parked_count"),
        F.count_if(is_posted & F.col("is_blocked")).alias("blocked_count"),
        sum_cents(group_payable_col, buckets["overdue"]).alias(group_overdue_col),
    )
    with_names = with_partner(vendor_totals, partners, "lifnr", vendor_name="name1")
    return with_names.select(
        "bukrs",
        "hwaer",
        "lifnr",
        "vendor_name",
        *buckets,
        "parked_count",
        "blocked_count",
        group_overdue_col,
    )


def accounts_payable_overview(
    spark: SparkSession, data_dir: str, settings: Settings = DEFAULTS
) -> DataFrame:
    """Return each vendor's overdue, upcoming, late, parked and blocked payables as of the key date."""
    partners = Context(spark, data_dir, settings).table("business_partners")
    return summarize_payables(
        accounts_payable_lines(spark, data_dir, settings), partners, settings
    )


def summarize_vendor_accounts(
    lines: DataFrame, history: DataFrame, penalty_percent: Decimal | float
) -> DataFrame:
    """Aggregate journal lines and purchase history into payables metrics per company, currency and vendor."""
    is_receipt = F.col("event_type") == "receipt"
    paid_late_amount = F.when(F.col("augdt") > net_due_date(), -F.col("amount"))
    discount_offered = F.when(
        F.col("shkzg") == CREDIT, scale_stored_amount("skfbt") * F.col("zbd1p") / 100
    )
    vendor_lines = lines.filter(F.col("koart") == VENDOR).withColumns(
        {
            "discount_offered": discount_offered,
            "down_payments": F.when(F.col("umskz") == DOWN_PAYMENT, F.col("amount")),
            "paid_late": paid_late_amount,
            "potential_penalty": paid_late_amount
            * F.lit(Decimal(str(penalty_percent)) / 100),
        }
    )
    is_return = F.col("bwart").isin(*REJECTION_MOVEMENT_TYPES)
    goods_receipts = history.filter(is_receipt).select(
        "bukrs",
        F.col("currency").alias("hwaer"),
        "lifnr",
        F.when(~is_return, F.col("amount")).alias("purchases"),
        F.when(is_return, -F.col("amount")).alias("returns"),
    )
    metrics = (
        "purchases",
        "returns",
        "discount_offered",
        "down_payments",
        "paid_late",
        "potential_penalty",
    )
    by_vendor = union_all([vendor_lines, goods_receipts]).groupBy(
        "bukrs", "hwaer", "lifnr"
    )
    return by_vendor.agg(*(total_amount(metric).alias(metric) for metric in metrics))


def vendor_account_summary(
    spark: SparkSession, data_dir: str, settings: Settings = DEFAULTS
) -> DataFrame:
    """Summarize each vendor's purchases, returns, discounts, down payments and potential late-payment penalties."""
    lines = posted_lines(Context(spark, data_dir, settings))
    history = purchase_order_history(spark, data_dir, settings)
    return summarize_vendor_accounts(lines, history, settings.late_penalty_percent)


def turnover_by_period(lines: DataFrame, lookups: Lookups) -> DataFrame:
    """Divide each period's purchases by the mean of its opening and closing balances of open purchase invoices."""
    is_purchase = (F.col("koart") == MATERIAL) & F.col("ebeln").isNotNull()
    is_payable = (
        (F.col("koart") == VENDOR) & (F.col("blart") == PURCHASE_INVOICE) & is_open()
    )
    period_totals = (
        _filter_periods_to_date(lines.filter(is_purchase | is_payable), lookups)
        .groupBy("bukrs", "hwaer", *FISCAL_PERIOD)
        .agg(
            total_amount("amount", is_purchase).alias("purchases"),
            total_amount(-F.col("amount"), is_payable).alias("period_payables"),
        )
    )
    closing_balance = running_total(
        "period_payables", ["bukrs", "hwaer"], FISCAL_PERIOD
    ).cast(AMOUNT_TYPE)
    balances = period_totals.withColumns(
        {
            "opening": (closing_balance - F.col("period_payables")).cast(AMOUNT_TYPE),
            "closing": closing_balance,
        }
    )
    return balances.withColumn(
        "turnover", 2 * safe_divide("purchases", F.col("opening") + F.col("closing"))
    )


def payables_turnover(
    spark: SparkSession, data_dir: str, settings: Settings = DEFAULTS
) -> DataFrame:
    """Return the accounts payable turnover ratio per company and fiscal period."""
    context = Context(spark, data_dir, settings)
    return turnover_by_period(posted_lines(context), context.lookups)


def compute_dpo(
    lines: DataFrame, daily_cogs: DataFrame, lookups: Lookups, key_date: date
) -> DataFrame:
    """Compute DPO as cumulative due payables divided by the period's cost of goods sold, times its length in days."""
    is_due_or_instalment = (net_due_date() < F.lit(key_date)) | is_instalment()
    payables = (
        _filter_periods_to_date(lines.filter(F.col("koart") == VENDOR), lookups)
        .groupBy("bukrs", *FISCAL_PERIOD)
        .agg(total_amount(-F.col("amount"), is_due_or_instalment).alias("payables"))
        .withColumn(
            "payables",
            running_total("payables", ["bukrs"], FISCAL_PERIOD).cast(AMOUNT_TYPE),
        )
    )
    cogs = (
        lookups.with_fiscal_period(
            daily_cogs, "budat", "inner", also=["period_start", "period_end"]
        )
        .groupBy("bukrs", *FISCAL_PERIOD)
        .agg(
            total_amount("cogs").alias("cogs"),
            F.max(F.datediff("period_end", "period_start") + 1).alias("period_days"),
        )
    )
    payables_with_cogs = payables.join(cogs, ["bukrs", *FISCAL_PERIOD])
    return payables_with_cogs.withColumn(
        "dpo", safe_divide("payables", "cogs") * F.col("period_days")
    )


def days_payable_outstanding(
    spark: SparkSession, data_dir: str, settings: Settings = DEFAULTS
) -> DataFrame:
    """Return days payable outstanding (DPO) per company and fiscal period."""
    context = Context(spark, data_dir, settings)
    cogs = daily_cost_of_goods(
        context.table("stock_movements"),
        context.table("material_master"),
        context.lookups,
    )
    return compute_dpo(posted_lines(context), cogs, context.lookups, settings.key_date)


def discounts_taken(lines: DataFrame) -> DataFrame:
    """Compare the discount received on each vendor payment with the discounts offered on invoices it cleared in time.

    Both sides are aggregated per payment before the join to avoid double-counting a discount across invoices.
    """
    payments = (
        lines.filter(
            F.col("blart").isin(*VENDOR_PAYMENTS)
            & (F.col("ktosl") == DISCOUNT_RECEIVED)
        )
        .groupBy("bukrs", "belnr")
        .agg(total_amount(-F.col("amount")).alias("received"))
        .filter(F.col("received") != 0)
    )
    is_within_discount_period = F.col("augdt") < F.date_add("zfbdt", "zbd1t")
    invoices = (
        lines.filter(
            (F.col("koart") == VENDOR)
            & (F.col("shkzg") == CREDIT)
            & is_within_discount_period
        )
        .withColumn("hundredths", scale_stored_amount("skfbt") * F.col("zbd1p"))
        .filter(F.col("hundredths") != 0)
        .groupBy("bukrs", F.col("augbl").alias("belnr"))
        .agg(
            F.min("lifnr").alias("lifnr"),
            F.count("*").alias("invoice_count"),
            (F.sum("hundredths").cast("double") / 100).alias("target_total"),
        )
    )
    return payments.join(invoices, ["bukrs", "belnr"]).select(
        "bukrs",
        "belnr",
        "lifnr",
        "invoice_count",
        "received",
        "target_total",
        safe_divide("target_total", "invoice_count").alias("target_mean"),
        safe_divide("received", "target_total").alias("utilization"),
    )


def cash_discount_utilization(
    spark: SparkSession, data_dir: str, settings: Settings = DEFAULTS
) -> DataFrame:
    """Return the share of the available cash discount taken on each vendor payment."""
    return discounts_taken(posted_lines(Context(spark, data_dir, settings)))


def _filter_periods_to_date(lines: DataFrame, lookups: Lookups) -> DataFrame:
    with_periods = lookups.with_fiscal_period(lines, "budat", "inner")
    return lookups.through_period_of(with_periods, lookups.settings.yesterday)
