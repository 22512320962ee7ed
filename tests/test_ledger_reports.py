"""Tests for fiscal periods, financial statements and payment metrics against hand-calculated results."""

from datetime import date

import pytest

from tallyhouse.plans.context import Context
from tallyhouse.plans.dimensions.trees import hierarchy_flatten, hierarchy_prune
from tallyhouse.plans.finance.payables import (
    days_payable_outstanding,
    payables_turnover,
)
from tallyhouse.plans.finance.receivables import (
    customer_payment_metrics,
    payments_daily,
)
from tallyhouse.plans.finance.statements import (
    balance_sheet,
    center_amounts_rollup,
    center_profit_and_loss,
    financial_statement,
    gross_and_net_profit,
    profit_and_loss,
)
from tallyhouse.settings import Settings
from tests.builders import COMPANY_CONFIG, factor, make_df, make_exchange_rate, values

USD_RATE_CONFIG = [
    make_exchange_rate("EUR", "USD", "2025-01-10", 1.1),
    factor("EUR", "USD", "2020-01-01"),
]


def make_hierarchy(kind, **leaf_codes):
    leaves = (
        {"node": name, "parent": "root", "ranges": [{"valfrom": code, "valto": code}]}
        for name, code in leaf_codes.items()
    )
    return [node | {"hier_type": kind} for node in ({"node": "root"}, *leaves)]


def line(amount, **fields):
    return {"dmbtr": abs(amount), "shkzg": "H" if amount < 0 else "S"} | fields


def test_fiscal_period_lookup_supports_any_year(spark, sources):
    period_ends = [
        (0, 2, 29, 2, -1),
        (0, 8, 31, 1, 0),
        (0, 12, 31, 2, 0),
        (1980, 1, 15, 2, -1),
        (1980, 2, 29, 9, 0),
    ]
    columns = ("bdatj", "bumon", "butag", "poper", "reljr")
    entries = [{"tabname": "t001", "bukrs": "1000"}, {"tabname": "t009"}]
    entries += [
        {"tabname": "t009b"} | dict(zip(columns, period_end, strict=True))
        for period_end in period_ends
    ]
    lookups = Context(
        spark,
        sources(config_entries=[entry | {"periv": "V"} for entry in entries]),
        Settings(),
    ).lookups
    expected = [
        ("1899-12-01", 1899, 2, "1899-09-01", "1900-02-28"),
        ("1979-10-01", 1979, 2, "1979-09-01", "1980-01-15"),
        ("1980-02-01", 1980, 9, "1980-01-16", "1980-02-29"),
        ("1982-12-31", 1982, 2, "1982-09-01", "1983-02-28"),
        ("1999-12-31", 1999, 2, "1999-09-01", "2000-02-29"),
        ("2050-03-01", 2050, 1, "2050-03-01", "2050-08-31"),
        ("2100-02-28", 2099, 2, "2099-09-01", "2100-02-28"),
        ("2400-02-29", 2399, 2, "2399-09-01", "2400-02-29"),
    ]
    dates_df = make_df(
        "bukrs string, day date", *(("1000", row[0]) for row in expected)
    )
    periods_df = lookups.with_fiscal_period(
        dates_df, "day", also=["period_start", "period_end"]
    )
    assert values(periods_df.drop("bukrs")) == expected


def test_balance_sheet_includes_postings_outside_calendar_range(spark, sources):
    lines = [line(1000, budat="1999-12-31"), line(5), line(20, budat="2050-01-01")]
    balance_sheet_df = balance_sheet(
        spark,
        sources(
            config_entries=COMPANY_CONFIG,
            journal_lines=lines,
            hierarchy_nodes=make_hierarchy("FSV", cash="100"),
        ),
    )
    assert values(
        balance_sheet_df.filter("spras = 'E'"), "fiscal_year", "cumulative"
    ) == [(1999, 1000), (2025, 1005), (2050, 1025)]


def test_financial_statement_uses_latest_extract_as_of_key_date(spark, sources):
    extracts = {"2025-06-01": "old", "2025-07-01": "cash", "2025-08-01": "future"}
    nodes = [
        node | {"extract_date": day}
        for day, name in extracts.items()
        for node in make_hierarchy("FSV", **{name: "100"})
    ]
    data = sources(
        config_entries=COMPANY_CONFIG, journal_lines=[line(5)], hierarchy_nodes=nodes
    )
    assert values(
        financial_statement(spark, data, Settings(key_date=date(2025, 7, 2))),
        "node",
        "amount",
    ) == [("cash", 5)]


def test_hierarchy_prune_updates_flattened_table(spark, sources, settings, stored):
    data = sources(hierarchy_nodes=make_hierarchy("FSV", EXPENSES="600"))
    assert set(values(hierarchy_flatten(spark, data, settings), "node")) == {
        "root",
        "EXPENSES",
    }
    hierarchy_prune(spark, data, settings)
    assert set(
        values(stored("hierarchy_flatten").read("hierarchy_flatten"), "node", "is_leaf")
    ) == {("root", True)}


def test_gross_and_net_profit_require_all_components(spark, sources):
    postings = {
        "a": {"4": -1000, "5": 600, "6": 150, "7": -30},
        "b": {"4": -80, "5": 50},
        "c": {"4": -10},
    }
    lines = [
        line(amount, racct=account, prctr=profit_center, glaccount_type="P")
        for profit_center, amounts_by_account in postings.items()
        for account, amount in amounts_by_account.items()
    ]
    nodes = make_hierarchy("FSV", REVENUE="4", COGS="5", EXPENSES="6", OTHER_INCOME="7")
    profits_df = gross_and_net_profit(
        spark,
        sources(
            config_entries=COMPANY_CONFIG, journal_lines=lines, hierarchy_nodes=nodes
        ),
    )
    assert values(profits_df, "prctr", "revenue", "gross_profit", "net_profit") == [
        ("a", 1000, 400, 280),
        ("b", 80, 30, None),
    ]


def test_profit_and_loss_converts_each_period_at_its_closing_rate(spark, sources):
    lines = [
        line(-100, glaccount_type="P"),
        line(-50, glaccount_type="N", budat="2025-02-03"),
        line(999),
    ]
    config = [
        *COMPANY_CONFIG,
        *USD_RATE_CONFIG,
        make_exchange_rate("EUR", "USD", "2025-02-28", 1.2),
    ]
    data = sources(
        config_entries=config,
        journal_lines=lines,
        hierarchy_nodes=make_hierarchy("FSV", sales="100"),
    )
    report_df = profit_and_loss(spark, data, Settings(group_currency="USD"))
    assert values(report_df, "fiscal_period", "cumulative", "cumulative_usd") == [
        (1, -100, -110),
        (2, -150, -170),
    ]


def test_center_rollups_aggregate_all_postings_or_only_profit_and_loss(spark, sources):
    lines = [
        line(10, rcntr="x", glaccount_type="P"),
        line(5, rcntr="x"),
        line(-2, rcntr="y", glaccount_type="P"),
        line(7),
    ]
    data = sources(
        config_entries=COMPANY_CONFIG,
        journal_lines=lines,
        hierarchy_nodes=make_hierarchy("COST", east="x", west="y"),
    )
    columns = ("node", "amount", "line_count", "center_count")
    assert values(center_amounts_rollup(spark, data), *columns) == [
        ("east", 15, 2, 1),
        ("root", 13, 3, 2),
        ("west", -2, 1, 1),
    ]
    assert values(center_profit_and_loss(spark, data), "node", "amount") == [
        ("east", 10),
        ("root", 8),
        ("west", -2),
    ]


def test_turnover_divides_purchases_by_average_open_payables(spark, sources):
    invoice = {"koart": "K", "blart": "RE"}
    purchase = {"koart": "M", "ebeln": "1"}
    february = {"budat": "2025-02-01"}
    lines = [
        line(-100, **invoice),
        line(300, **purchase),
        line(-200, **invoice, **february),
        line(800, **purchase, **february),
    ]
    lines += [
        line(-77, **invoice, augdt="2025-01-20"),
        line(5, **purchase, budat="2025-07-01"),
    ]
    turnover_df = payables_turnover(
        spark, sources(config_entries=COMPANY_CONFIG, journal_lines=lines)
    )
    assert values(turnover_df, "fiscal_period", "opening", "closing", "turnover") == [
        (1, 0, 100, 6),
        (2, 100, 300, 4),
    ]


def test_days_payable_outstanding_divides_due_payables_by_daily_cogs(spark, sources):
    lines = [
        line(-100, koart="K"),
        line(-50, koart="K", budat="2025-02-01"),
        line(-999, koart="K", zfbdt="2025-07-01"),
    ]
    goods_issue = {
        "matnr": "M",
        "bwart": "601",
        "shkzg": "H",
        "menge": 20,
        "budat": "2025-02-10",
    }
    material = {
        "valuations": [{"werks": "P", "month_start": "2025-01-01", "stprs": 15}]
    }
    data = sources(
        config_entries=COMPANY_CONFIG,
        journal_lines=lines,
        stock_movements=[goods_issue],
        material_master=[material],
    )
    assert values(days_payable_outstanding(spark, data)) == [
        ("1000", 2025, 2, 150, 300, 28, 14)
    ]


def test_invoices_and_receipts_are_combined_without_fan_out(spark, sources):
    invoice = {"koart": "D", "blart": "RV", "kunnr": "c"}
    receipt = {"blart": "DZ", "belnr": "paid", "budat": "2025-01-25"}
    lines = [
        line(amount, **invoice, augdt="2025-01-25", augbl="paid")
        for amount in (100, 50)
    ]
    lines += [
        line(10.05, **invoice),
        line(148, **receipt),
        line(-150, **receipt, koart="D", kunnr="c", augbl="paid"),
    ]
    lines += [line(9, blart="DZ", budat="2025-01-02")]
    data = sources(
        config_entries=USD_RATE_CONFIG,
        journal_lines=lines,
        business_partners=[{"partner_id": "c", "name1": "Acme"}],
    )
    closed_share = pytest.approx(2 / 3)
    assert values(payments_daily(spark, data).filter("target_currency = 'USD'")) == [
        (
            "1000",
            "2025-01-15",
            "USD",
            3,
            176.06,
            11.06,
            11.06,
            11.06,
            False,
            closed_share,
            10,
        )
    ]
    assert values(
        customer_payment_metrics(spark, data)
        .filter("target_currency = 'USD'")
        .drop("bukrs", "month_start")
    ) == [
        (None, "USD", None, 0, 0, 0, 0, 0, None, None, 1, 0, 0, True),
        (
            "c",
            "USD",
            "Acme",
            3,
            176.06,
            11.06,
            11.06,
            11.06,
            closed_share,
            10,
            1,
            162.8,
            165,
            False,
        ),
    ]
