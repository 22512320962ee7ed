"""Scheduled pipeline that updates the ERP and CRM replicas and builds reports from them."""

from collections.abc import Callable
from dataclasses import replace

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tallyhouse.functions.measures import sum_or_zero
from tallyhouse.operators.joins import union_all
from tallyhouse.plans.context import Context
from tallyhouse.plans.crm.activities import activity_effectiveness
from tallyhouse.plans.crm.cases import case_management
from tallyhouse.plans.crm.leads import lead_funnel
from tallyhouse.plans.crm.opportunities import opportunity_overview
from tallyhouse.plans.publishing.runs import Load, Model, publish_enabled_sources
from tallyhouse.plans.replication import crm, erp
from tallyhouse.plans.sales.billing import billing_lines, delivery_performance
from tallyhouse.plans.sales.orders import sales_order_details
from tallyhouse.settings import DEFAULTS, Settings
from tallyhouse.sinks.dataset import Dataset, Update


def _merge_sales_items(context: Context, dataset: Dataset) -> None:
    erp.merge_landed_changes(
        dataset, context.whole_table("sales_doc_log"), erp.SALES_LOG, context.settings
    )


def _merge_crm_objects(context: Context, dataset: Dataset) -> None:
    crm.replicate_extracts(
        dataset, context.whole_table("crm_records"), context.settings
    )


def _make_report_model(
    job: Callable[[SparkSession, str, Settings], DataFrame],
    replica_name: str,
    *control_totals: str
) -> Model:
    def write(context: Context, update: Update) -> None:
        settings = replace(
            context.settings, output_dir=context.output_dir, from_replicas=True
        )
        update.replace(job.__name__, job(context.spark, context.data_dir, settings))

    return Model(job.__name__, write, control_totals, needs=(replica_name,))


REPLICA_LOADS = {
    "erp": [Load(erp.REPLICA, _merge_sales_items)],
    "crm": [Load(crm.REPLICA, _merge_crm_objects)],
}
REPORTS = (
    _make_report_model(sales_order_details, erp.REPLICA, "open_quantity", "net_value"),
    _make_report_model(delivery_performance, erp.REPLICA, "quantity", "delay_days"),
    _make_report_model(billing_lines, erp.REPLICA, "net_value", "rebate"),
    _make_report_model(lead_funnel, crm.REPLICA, "leads", "response_hours"),
    _make_report_model(opportunity_overview, crm.REPLICA, "open_count", "won_count"),
    _make_report_model(case_management, crm.REPLICA, "open_count", "resolution_days"),
    _make_report_model(
        activity_effectiveness, crm.REPLICA, "target_count", "activity_count"
    ),
)


def replica_reporting_run(
    spark: SparkSession,
    data_dir: str,
    settings: Settings = DEFAULTS,
    run_name: str | None = None,
) -> DataFrame:
    """Merge new changes into the ERP and CRM replicas, then publish the sales and CRM reports from the replicas only.

    Returns each report's row count and two control totals. A report is rebuilt when its replica or the settings
    change. Pass a new ``run_name`` to force a rebuild, for example after correcting exchange rates.
    """
    context = Context(spark, data_dir, settings)
    reports = publish_enabled_sources(context, REPLICA_LOADS, REPORTS, run_name)
    return union_all(_compute_control_totals(context, report) for report in reports)


def _compute_control_totals(context: Context, report: Model) -> DataFrame:
    first_total, second_total = (
        sum_or_zero(column).cast("decimal(38,6)") for column in report.control_totals
    )
    totals = report.stored(context).agg(
        F.lit(report.name), F.count("*"), first_total, second_total
    )
    return totals.toDF("model", "row_count", "first_total", "second_total")
