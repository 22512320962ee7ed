"""Financial statements: journal rollups over the account, cost-centre and profit-centre hierarchies.

The journal is always aggregated by account or centre before it is joined to a hierarchy, so the fan-out to
ancestors, languages and periods without postings applies to totals rather than individual lines.
"""

from collections.abc import Sequence
from functools import partial

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tallyhouse.functions.logic import fill_null
from tallyhouse.functions.measures import total_amount
from tallyhouse.functions.money import (
    AMOUNT_TYPE,
    CENTS_TYPE,
    convert_to_cents,
    currency_column_name,
)
from tallyhouse.operators.calendars import FISCAL_PERIOD
from tallyhouse.operators.hierarchies import build_member_bridge
from tallyhouse.operators.joins import join_lookup
from tallyhouse.operators.series import fill_fiscal_periods, running_total
from tallyhouse.plans.context import Context
from tallyhouse.plans.dimensions.materials import localize
from tallyhouse.plans.dimensions.trees import (
    COST_CENTERS,
    PROFIT_CENTERS,
    STATEMENT,
    current_trees,
    explode_hierarchy_members,
)
from tallyhouse.plans.finance.journal import (
    BALANCE_SHEET_ACCOUNTS,
    PROFIT_AND_LOSS_ACCOUNTS,
    STATEMENT_ACCOUNTS,
    posted_lines,
    statement_lines,
)
from tallyhouse.plans.lookups import Lookups
from tallyhouse.session import run_concurrently
from tallyhouse.settings import DEFAULTS, Settings
from tallyhouse.sinks.folders import materialize

COMPANY_KEY = ("bukrs", "hwaer")
CENTER_COLUMNS = ("prctr", "rcntr")

# Maps each profit component to its statement node and the sign that makes its normal balance positive.
PROFIT_NODES = {
    "revenue": ("REVENUE", -1),
    "cogs": ("COGS", 1),
    "expenses": ("EXPENSES", 1),
    "other_income": ("OTHER_INCOME", -1),
}


def account_totals(lines: DataFrame, detail_cols: Sequence[str] = ()) -> DataFrame:
    """Sum statement lines by company, account, fiscal period and any ``detail_cols``."""
    grouped = lines.groupBy(
        *COMPANY_KEY, "racct", *detail_cols, *FISCAL_PERIOD, "period_end"
    )
    return grouped.agg(total_amount("amount").alias("amount"))


def join_ancestor_nodes(df: DataFrame, trees: DataFrame) -> DataFrame:
    """Join to the hierarchy bridge on ``hier_type`` and ``member``, repeating each row per ancestor ``node``."""
    return join_lookup(
        df,
        build_member_bridge(df, trees, "hier_type"),
        ["hier_type", "member"],
        "inner",
    )


def roll_up_accounts(
    totals: DataFrame,
    tree: DataFrame,
    lookups: Lookups,
    detail_cols: Sequence[str] = (),
) -> DataFrame:
    """Roll up :func:`account_totals` to non-root statement nodes, filling gaps after each series' first period.

    ``cumulative`` is not reset between fiscal years.
    """
    series_keys = [*COMPANY_KEY, "node", *detail_cols]
    node_totals = (
        join_ancestor_nodes(
            totals.select("*", explode_hierarchy_members(STATEMENT)), tree
        )
        .filter(F.col("node") != F.col("root_node"))
        .groupBy(*series_keys, *FISCAL_PERIOD)
        .agg(total_amount("amount").alias("amount"))
    )
    periods = lookups.per_company(
        totals.select("bukrs", *FISCAL_PERIOD, "period_end").distinct()
    )
    gap_filled = fill_fiscal_periods(node_totals, series_keys, periods, "bukrs")
    return gap_filled.withColumn(
        "cumulative",
        running_total("amount", series_keys, FISCAL_PERIOD).cast(AMOUNT_TYPE),
    )


def translate_at_closing_rate(
    statement: DataFrame, lookups: Lookups, detail_cols: Sequence[str] = ()
) -> DataFrame:
    """Convert each period's amount to group currency at the closing rate and add a running total of the results."""
    settings = lookups.settings
    series_keys = [*COMPANY_KEY, "node", *detail_cols]
    amount_col, cumulative_col = (
        currency_column_name(name, settings.group_currency)
        for name in ("amount", "cumulative")
    )
    closing_date = F.least("period_end", F.lit(settings.key_date))
    return (
        lookups.with_rate(statement, "hwaer", closing_date, settings.group_currency)
        .withColumn(amount_col, convert_to_cents("amount"))
        .withColumn(
            cumulative_col,
            running_total(fill_null(amount_col, 0), series_keys, FISCAL_PERIOD).cast(
                CENTS_TYPE
            ),
        )
        .select(
            *series_keys,
            *FISCAL_PERIOD,
            "amount",
            "cumulative",
            amount_col,
            cumulative_col
        )
    )


def financial_statement(
    spark: SparkSession, data_dir: str, settings: Settings = DEFAULTS
) -> DataFrame:
    """Publish each company's period and cumulative amounts per node of the statement hierarchy."""
    context = Context(spark, data_dir, settings)
    totals, tree = _statement_inputs(context, STATEMENT_ACCOUNTS)
    statement = roll_up_accounts(totals, tree, context.lookups).join(
        tree.select("node", "parent", "depth"), "node"
    )
    columns = [
        *COMPANY_KEY,
        "node",
        *FISCAL_PERIOD,
        "parent",
        "depth",
        "amount",
        "cumulative",
    ]
    return context.publish("financial_statement", statement.select(*columns))


def balance_sheet(
    spark: SparkSession, data_dir: str, settings: Settings = DEFAULTS
) -> DataFrame:
    """Publish the balance sheet per node, period and language, in local and group currency."""
    context = Context(spark, data_dir, settings)
    totals, tree = _statement_inputs(context, BALANCE_SHEET_ACCOUNTS)
    balances = translate_at_closing_rate(
        roll_up_accounts(totals, tree, context.lookups), context.lookups
    )
    with_labels = balances.join(
        localize(tree.select("node", "texts"), settings.languages, "node_text"), "node"
    )
    leading_cols = [*COMPANY_KEY, "node", "spras", *FISCAL_PERIOD, "node_text"]
    return context.publish(
        "balance_sheet",
        with_labels.select(*leading_cols, *balances.drop(*leading_cols).columns),
    )


def profit_and_loss(
    spark: SparkSession,
    data_dir: str,
    settings: Settings = DEFAULTS,
    nodes: Sequence[str] = (),
) -> DataFrame:
    """Publish profit and loss per node, centre and period, in local and group currency. Income is negative.

    If given, ``nodes`` filters the returned rows; the full report is still published.
    """
    context = Context(spark, data_dir, settings)
    totals, tree = _statement_inputs(context, PROFIT_AND_LOSS_ACCOUNTS, CENTER_COLUMNS)
    statement = roll_up_accounts(totals, tree, context.lookups, CENTER_COLUMNS)
    report = context.publish(
        "profit_and_loss",
        translate_at_closing_rate(statement, context.lookups, CENTER_COLUMNS),
    )
    return report.filter(F.col("node").isin(*nodes)) if nodes else report


def derive_profit(totals: DataFrame, tree: DataFrame) -> DataFrame:
    """Compute gross and net profit per profit centre from :func:`account_totals`.

    A profit is null if any of its components is missing. Rows with a null gross profit are dropped.
    """
    component_aggs = (
        F.sum(F.when(F.col("node") == node, sign * F.col("amount")))
        .cast(AMOUNT_TYPE)
        .alias(component)
        for component, (node, sign) in PROFIT_NODES.items()
    )
    gross = F.col("revenue") - F.col("cogs")
    net = gross - F.col("expenses") + F.col("other_income")
    return (
        join_ancestor_nodes(
            totals.filter(F.col("prctr").isNotNull()).select(
                "*", explode_hierarchy_members(STATEMENT)
            ),
            tree,
        )
        .filter(F.col("node").isin(*(node for node, _ in PROFIT_NODES.values())))
        .groupBy(*COMPANY_KEY, "prctr", *FISCAL_PERIOD)
        .agg(*component_aggs)
        .withColumns(
            {
                "gross_profit": gross.cast(AMOUNT_TYPE),
                "net_profit": net.cast(AMOUNT_TYPE),
            }
        )
        .filter(F.col("gross_profit").isNotNull())
    )


def gross_and_net_profit(
    spark: SparkSession, data_dir: str, settings: Settings = DEFAULTS
) -> DataFrame:
    """Return revenue, costs, gross profit and net profit per company, profit centre and fiscal period."""
    return derive_profit(
        *_statement_inputs(
            Context(spark, data_dir, settings), PROFIT_AND_LOSS_ACCOUNTS, ["prctr"]
        )
    )


def center_totals(lines: DataFrame) -> DataFrame:
    """Sum lines per company and fiscal period, separately by cost centre and by profit centre."""
    return (
        lines.select(
            *COMPANY_KEY,
            *FISCAL_PERIOD,
            "amount",
            explode_hierarchy_members(COST_CENTERS, PROFIT_CENTERS)
        )
        .filter(F.col("member").isNotNull())
        .groupBy("hier_type", "member", *COMPANY_KEY, *FISCAL_PERIOD)
        .agg(F.sum("amount").alias("amount"), F.count("*").alias("line_count"))
    )


def roll_up_centers(totals: DataFrame, trees: DataFrame) -> DataFrame:
    """Roll up :func:`center_totals` to all ancestor nodes, including roots. Each centre is counted once per node."""
    return (
        join_ancestor_nodes(totals, trees)
        .groupBy("hier_type", "node", *COMPANY_KEY, *FISCAL_PERIOD)
        .agg(
            total_amount("amount").alias("amount"),
            F.sum("line_count").alias("line_count"),
            F.count("*").alias("center_count"),
        )
    )


def center_amounts_rollup(
    spark: SparkSession, data_dir: str, settings: Settings = DEFAULTS
) -> DataFrame:
    """Roll up all posted amounts to every node of the cost-centre and profit-centre hierarchies."""
    context = Context(spark, data_dir, settings)
    lines = context.lookups.with_fiscal_period(posted_lines(context), "budat", "inner")
    return roll_up_centers(
        *_load_totals_and_trees(
            context, center_totals(lines), COST_CENTERS, PROFIT_CENTERS
        )
    )


def center_profit_and_loss(
    spark: SparkSession, data_dir: str, settings: Settings = DEFAULTS
) -> DataFrame:
    """Roll up profit and loss to every node of the cost-centre and profit-centre hierarchies."""
    context = Context(spark, data_dir, settings)
    lines = statement_lines(
        posted_lines(context), context.lookups, PROFIT_AND_LOSS_ACCOUNTS
    )
    return roll_up_centers(
        *_load_totals_and_trees(
            context, center_totals(lines), COST_CENTERS, PROFIT_CENTERS
        )
    )


def _statement_inputs(
    context: Context, account_types: tuple[str, ...], detail_cols: Sequence[str] = ()
) -> list[DataFrame]:
    lines = statement_lines(posted_lines(context), context.lookups, account_types)
    return _load_totals_and_trees(
        context, account_totals(lines, detail_cols), STATEMENT
    )


def _load_totals_and_trees(
    context: Context, totals: DataFrame, *hierarchy_types: str
) -> list[DataFrame]:
    """Materialize the totals, which several steps reuse, while resolving the hierarchies concurrently."""
    return run_concurrently(
        context.spark,
        [
            partial(materialize, totals),
            partial(current_trees, context, *hierarchy_types),
        ],
    )
