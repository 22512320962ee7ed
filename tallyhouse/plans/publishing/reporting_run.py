"""Nightly ERP pipeline that builds and publishes reporting tables from raw change data."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tallyhouse.functions.measures import total_amount
from tallyhouse.operators.calendars import fiscal_days
from tallyhouse.operators.joins import union_all
from tallyhouse.plans.context import Context
from tallyhouse.plans.finance.journal import posted_lines, enrich_journal_lines
from tallyhouse.plans.inventory.snapshots import store_monthly_snapshots
from tallyhouse.plans.lookups import Lookups
from tallyhouse.plans.publishing.runs import Model, publish_stages
from tallyhouse.plans.sales.items import get_current_items
from tallyhouse.plans.sales.orders import evaluate_order_items
from tallyhouse.settings import DEFAULTS, Settings
from tallyhouse.sinks.dataset import Update

SOURCES = (
    "config_entries",
    "sales_doc_log",
    "journal_lines",
    "stock_movements",
    "material_master",
)


def _write_fiscal_calendar(context: Context, update: Update) -> None:
    fiscal_calendar = fiscal_days(
        context.lookups.variant_periods, context.settings.calendar_span
    )
    update.replace_all(
        {
            "fiscal_calendar": fiscal_calendar,
            "company_rules": context.lookups.company_rules,
        }
    )


def _write_sales_items(context: Context, update: Update) -> None:
    update.replace("sales_items", get_current_items(context))


def _write_accounting_documents(context: Context, update: Update) -> None:
    company_rules = context.dataset("fiscal_calendar").read("company_rules")
    lookups = Lookups(context.table("config_entries"), context.settings, company_rules)
    update.replace(
        "accounting_documents", enrich_journal_lines(posted_lines(context), lookups)
    )


def _write_order_to_cash(context: Context, update: Update) -> None:
    update.replace(
        "order_to_cash",
        evaluate_order_items(context.dataset("sales_items").read("sales_items")),
    )


DIMENSIONS = (Model("fiscal_calendar", _write_fiscal_calendar, ("fiscal_period",)),)
CURRENT_STATE = (Model("sales_items", _write_sales_items, ("menge",)),)
REPORTS = (
    Model(
        "accounting_documents",
        _write_accounting_documents,
        ("abs(amount)",),
        needs=("fiscal_calendar",),
    ),
    Model("order_to_cash", _write_order_to_cash, ("ordered",), needs=("sales_items",)),
    Model("stock_monthly_snapshots", store_monthly_snapshots, ("quantity",)),
)
STAGES = (DIMENSIONS, CURRENT_STATE, REPORTS)


def erp_reporting_run(
    spark: SparkSession,
    data_dir: str,
    settings: Settings = DEFAULTS,
    run_name: str | None = None,
) -> DataFrame:
    """Publish the core ERP tables, resuming if interrupted, and return each table's row count and control total.

    Runs with identical settings count as the same run. Pass a new ``run_name`` to rebuild for the same key date.
    """
    context = Context(spark, data_dir, settings)
    for source in SOURCES:
        context.table(source)
    publish_stages(context, STAGES, run_name)
    return union_all(
        _compute_control_totals(context, model) for stage in STAGES for model in stage
    )


def _compute_control_totals(context: Context, model: Model) -> DataFrame:
    control_total = total_amount(F.expr(*model.control_totals)).alias("control_total")
    return model.stored(context).agg(
        F.lit(model.name).alias("model"), F.count("*").alias("row_count"), control_total
    )
