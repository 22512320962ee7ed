"""Tests for the ledger, financial statements, receivables and payables against hand-calculated results."""

import pytest

from tallyhouse.plans.finance.balances import (
    period_balances_load,
    period_balances_refresh,
)
from tallyhouse.plans.finance.journal import accounting_documents, payment_due_dates
from tallyhouse.plans.finance.payables import (
    accounts_payable_overview,
    cash_discount_utilization,
    vendor_account_summary,
)
from tallyhouse.plans.finance.receivables import (
    applied_receivables_daily,
    invoice_payment_status,
    receivables_aging,
)
from tallyhouse.plans.finance.statements import balance_sheet, financial_statement
from tallyhouse.settings import Settings
from tests.builders import COMPANY_CONFIG, factor, make_exchange_rate, values


def node(name, parent, *ranges):
    return {
        "node": name,
        "parent": parent,
        "ranges": [{"valfrom": low, "valto": high} for low, high in ranges],
    }


def test_document_amounts_are_signed_scaled_and_converted(spark, sources):
    jpy_config = [
        {"tabname": "tcurx", "waers": "JPY"},
        make_exchange_rate("JPY", "CHF", "2025-01-01", 0.6),
        factor("JPY", "CHF", "2020-01-01", 100),
    ]
    lines = [
        {"dmbtr": 12.34, "hwaer": "JPY", "shkzg": "H"},
        {"dmbtr": 5, "hwaer": "JPY", "budat": "2024-12-31", "bukrs": "unknown"},
        {"bstat": "V"},
        {"rldnr": "2L"},
    ]
    data_dir = sources(config_entries=COMPANY_CONFIG + jpy_config, journal_lines=lines)
    documents_df = accounting_documents(spark, data_dir, Settings(group_currency="CHF"))
    assert values(documents_df, "amount", "fiscal_period", "amount_chf") == [
        (-1234, 1, pytest.approx(-7.404)),
        (500, None, None),
    ]


def test_only_unreferenced_customer_credits_are_due_immediately(spark, sources):
    terms = {"zfbdt": "2025-01-01", "zbd1t": 10, "zbd3t": 30, "shkzg": "H"}
    lines = [
        terms | {"koart": "D", "rebzg": ""},
        terms | {"koart": "D", "rebzg": "9"},
        terms | {"koart": "K", "zfbdt": None},
    ]
    assert values(
        payment_due_dates(spark, sources(journal_lines=lines)),
        "belnr",
        "net_due",
        "discount1_due",
        "discount2_due",
    ) == [
        ("1", "2025-01-01", "2025-01-11", "2025-01-01"),
        ("2", "2025-01-31", "2025-01-11", "2025-01-31"),
        ("3", "2025-02-14", None, "2025-02-14"),
    ]


def test_aging_bucket_boundaries(spark, sources):
    amounts_by_due_date = {
        "2025-07-01": 1,
        "2025-06-30": 10,
        "2025-04-02": 100,
        "2025-04-01": 1000,
    }
    lines = [
        {"koart": "D", "zfbdt": due_date, "dmbtr": amount}
        for due_date, amount in amounts_by_due_date.items()
    ]
    aging_df = receivables_aging(
        spark,
        sources(
            journal_lines=[*lines, {"koart": "D", "budat": "2025-07-01", "dmbtr": 7}]
        ),
    )
    assert values(
        aging_df, "receivable", "not_due", "overdue", "doubtful", "max_days_in_arrears"
    ) == [
        (1111, 1, 1110, 1000, 91),
    ]


def test_partial_payments_reduce_outstanding_balance(spark, sources):
    partial_payment = {
        "koart": "D",
        "blart": "DZ",
        "shkzg": "H",
        "rebzt": "Z",
        "rebzg": "invoice",
        "dmbtr": 30,
    }
    lines = [
        {"belnr": "invoice", "koart": "D", "blart": "RV", "dmbtr": 100},
        partial_payment,
        partial_payment,
        partial_payment | {"bukrs": "2"},
    ]
    assert values(
        invoice_payment_status(spark, sources(journal_lines=lines)),
        "original",
        "remaining",
    ) == [(100, 40)]


def test_receipt_clearing_multiple_invoices_is_counted_once(spark, sources):
    lines = [
        {"belnr": "receipt", "blart": "DZ", "dmbtr": 100},
        {
            "belnr": "receipt",
            "blart": "DZ",
            "koart": "D",
            "shkzg": "H",
            "dmbtr": 90,
            "augbl": "receipt",
        },
        {
            "belnr": "receipt",
            "blart": "DZ",
            "koart": "D",
            "shkzg": "H",
            "dmbtr": 10,
            "rebzt": "Z",
        },
        *(
            {"blart": "RV", "koart": "D", "dmbtr": 45, "augbl": "receipt"}
            for _ in range(2)
        ),
    ]
    daily_df = applied_receivables_daily(spark, sources(journal_lines=lines))
    assert values(daily_df, "receipts", "applications", "received", "applied") == [
        (1, 3, 100, 100)
    ]


def test_overdue_payables_include_paid_and_exclude_parked_invoices(spark, sources):
    invoice = {"koart": "K", "shkzg": "H"}
    lines = [
        invoice | {"dmbtr": 1, "augdt": "2025-02-01"},
        invoice | {"dmbtr": 10, "zfbdt": "2025-07-15", "zlspr": "A"},
        invoice | {"dmbtr": 100, "zfbdt": "2025-07-16"},
        *(
            invoice | {"dmbtr": 1000, "belnr": "parked", "bstat": "V", "zlspr": "A"}
            for _ in range(2)
        ),
    ]
    overview_df = accounts_payable_overview(spark, sources(journal_lines=lines))
    metric_columns = (
        "overdue",
        "open_overdue",
        "not_due",
        "upcoming",
        "parked",
        "parked_count",
        "blocked_count",
    )
    assert values(overview_df, *metric_columns) == [(1, 0, 110, 10, 2000, 1, 1)]


def test_vendor_summary_separates_penalties_returns_and_down_payments(spark, sources):
    invoice = {
        "koart": "K",
        "lifnr": "v",
        "shkzg": "H",
        "dmbtr": 200,
        "skfbt": 150,
        "zbd1p": 2,
    }
    stock_movement = {"ebeln": "po", "ebelp": "10"}
    data_dir = sources(
        journal_lines=[
            invoice | {"augdt": "2025-01-16"},
            {"koart": "K", "lifnr": "v", "umskz": "A", "dmbtr": 40},
        ],
        purchase_items=[{"ebeln": "po", "lifnr": "v"}],
        stock_movements=[
            stock_movement | {"dmbtr": 90},
            stock_movement | {"dmbtr": 15, "bwart": "122", "shkzg": "H"},
        ],
    )
    summary_df = vendor_account_summary(
        spark, data_dir, Settings(late_penalty_percent=5)
    )
    assert values(summary_df) == [("1000", "EUR", "v", 90, 15, 3, 40, 200, 10)]


def test_cash_discount_requires_payment_strictly_before_deadline(spark, sources):
    invoice = {
        "koart": "K",
        "shkzg": "H",
        "augbl": "paid",
        "zfbdt": "2025-01-01",
        "zbd1t": 10,
        "skfbt": 100,
        "zbd1p": 2,
    }
    lines = [
        invoice | {"augdt": clearing_date}
        for clearing_date in ("2025-01-09", "2025-01-10", "2025-01-11")
    ]
    lines.append(
        {"belnr": "paid", "blart": "KZ", "ktosl": "SKE", "shkzg": "H", "dmbtr": 3}
    )
    utilization_df = cash_discount_utilization(spark, sources(journal_lines=lines))
    assert values(
        utilization_df, "invoice_count", "received", "target_total", "utilization"
    ) == [(2, 3, 4, 0.75)]


def test_overlapping_ranges_do_not_double_count_accounts(spark, sources):
    nodes = [
        node("root", None),
        node("assets", "root", ("100", "199")),
        node("cash", "assets", ("100", "100"), ("1", "2")),
    ]
    lines = [
        {"dmbtr": 5, "budat": "2024-12-01"},
        {"dmbtr": 9, "racct": "900"},
        {"dmbtr": 7, "xreversal": "1"},
    ]
    statement_df = financial_statement(
        spark,
        sources(
            config_entries=COMPANY_CONFIG, hierarchy_nodes=nodes, journal_lines=lines
        ),
    )
    assert values(statement_df, "node", "fiscal_year", "amount", "cumulative") == [
        ("assets", 2024, 5, 5),
        ("assets", 2025, 0, 5),
        ("cash", 2024, 5, 5),
        ("cash", 2025, 0, 5),
    ]


def test_movements_are_translated_at_period_closing_rate(spark, sources):
    rates = [
        factor("USD", "EUR", "2020-01-01"),
        make_exchange_rate("USD", "EUR", "2025-02-28", 2),
        make_exchange_rate("USD", "EUR", "2025-03-31", 3),
    ]
    rates.append(make_exchange_rate("USD", "EUR", "2025-07-02", 100))
    lines = [
        {"dmbtr": 10, "hwaer": "USD", "budat": f"2025-0{month}-01"}
        for month in (1, 2, 3, 7)
    ]
    nodes = [node("root", None), node("cash", "root", ("100", "100"))]
    balance_sheet_df = balance_sheet(
        spark,
        sources(
            config_entries=COMPANY_CONFIG + rates,
            hierarchy_nodes=nodes,
            journal_lines=lines,
        ),
    )
    translated = values(
        balance_sheet_df.filter("spras = 'D'"),
        "fiscal_period",
        "amount_eur",
        "cumulative_eur",
    )
    assert translated == [(1, None, 0), (2, 20, 20), (3, 30, 50), (7, 30, 80)]


def test_refresh_includes_late_postings_only_within_lookback_window(
    spark, sources, settings, stored, failing_write
):
    lines = [
        {"racct": "early", "budat": "2025-03-10", "dmbtr": 1},
        {"racct": "recent", "budat": "2025-05-01", "dmbtr": 7},
    ]
    period_balances_refresh(
        spark, sources(config_entries=COMPANY_CONFIG, journal_lines=lines), settings
    )
    lines += [
        {"racct": "early", "budat": "2025-03-31", "dmbtr": 10},
        {"racct": "recent", "budat": "2025-04-01", "dmbtr": 100},
        {"racct": "recent", "budat": "2025-05-02", "dmbtr": 7, "shkzg": "H"},
    ]
    data_dir = sources(config_entries=COMPANY_CONFIG, journal_lines=lines)
    columns = ("racct", "fiscal_period", "amount")
    with failing_write("period_balances"), pytest.raises(InterruptedError):
        period_balances_refresh(spark, data_dir, settings)
    initial_load = stored("period_balances")
    assert values(initial_load.read("period_balances"), *columns) == [
        ("early", 3, 1),
        ("early", 5, 0),
        ("recent", 5, 7),
    ]

    for _ in range(2):
        refreshed_df = period_balances_refresh(spark, data_dir, settings)
        assert values(refreshed_df, *columns) == [
            ("early", 3, 1),
            ("early", 4, 0),
            ("recent", 4, 100),
        ]
    assert set(initial_load.read("period_balances", ["2025003"]).inputFiles()) < set(
        refreshed_df.inputFiles()
    )
    assert values(period_balances_load(spark, data_dir, settings), *columns)[0] == (
        "early",
        3,
        11,
    )


def test_refresh_retains_series_starting_in_net_zero_period(spark, sources, settings):
    lines = [
        {"racct": "netted", "budat": "2025-03-10", "dmbtr": 5, "shkzg": debit_credit}
        for debit_credit in "SH"
    ]
    assert period_balances_refresh(
        spark, sources(config_entries=COMPANY_CONFIG, journal_lines=lines), settings
    ).isEmpty()
    data_dir = sources(
        config_entries=COMPANY_CONFIG,
        journal_lines=[*lines, {"racct": "new", "budat": "2025-06-01", "dmbtr": 1}],
    )
    refreshed_df = period_balances_refresh(spark, data_dir, settings)
    assert values(refreshed_df, "racct", "fiscal_period", "amount") == [
        ("netted", 6, 0),
        ("new", 6, 1),
    ]
