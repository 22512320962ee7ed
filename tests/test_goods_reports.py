"""Tests for inventory, procurement, invoice and CRM case reports against hand-calculated results."""

from decimal import Decimal

import pytest

from tallyhouse.plans.crm.cases import case_management
from tallyhouse.plans.dimensions.materials import unit_conversion
from tallyhouse.plans.inventory.availability import stock_vs_demand
from tallyhouse.plans.inventory.movements import goods_movement_lines
from tallyhouse.plans.inventory.valuation import group_stock_value, material_ledger
from tallyhouse.plans.procurement.purchases import po_open_schedule, purchase_documents
from tallyhouse.plans.procurement.vendors import group_vendor_spend, vendor_scorecard
from tallyhouse.plans.sales.nested import nested_invoices
from tests.builders import COMPANY_CONFIG, factor, make_exchange_rate, values

CURRENCY_DECIMALS = [
    {"tabname": "tcurx", "waers": "JPY"},
    {"tabname": "tcurx", "waers": "KWD", "currdec": 3},
]
JPY_RATE_CONFIG = [
    make_exchange_rate("JPY", "EUR", "2025-01-01", 0.6),
    factor("JPY", "EUR", "2020-01-01", 100),
]


def make_valuation(month, plant="P", **fields):
    return {"werks": plant, "month_start": f"2025-{month:02d}-01"} | fields


def item(doc_number, doc_category, **fields):
    return {
        "vbeln": doc_number,
        "posnr": "10",
        "vbtyp": doc_category,
        "matnr": "M",
        "werks": "P",
    } | fields


def test_material_ledger_applies_currency_decimals_and_forward_fills_months(
    spark, sources
):
    valuations = [
        make_valuation(5, "Osaka", stprs=12.34),
        make_valuation(7, "Osaka", verpr=1),
        make_valuation(7, "Hawalli", stprs=12.34),
    ]
    movements = [
        {"werks": "Osaka", "waers": "JPY"},
        {"werks": "Hawalli", "waers": "KWD"},
    ]
    data = sources(
        config_entries=CURRENCY_DECIMALS,
        material_master=[{"valuations": valuations}],
        stock_movements=movements,
    )
    assert values(
        material_ledger(spark, data),
        "waers",
        "month_start",
        "standard_cost",
        "moving_average",
    ) == [
        ("JPY", "2025-05-01", 1234, None),
        ("JPY", "2025-06-01", 1234, None),
        ("JPY", "2025-07-01", 1234, 100),
        ("KWD", "2025-07-01", 1.234, None),
    ]


def test_weeks_without_movements_are_revalued_in_group_currency(spark, sources):
    material = {
        "mhdhb": 30,
        "batches": [{"charg": "old", "hsdat": "2025-01-01"}],
        "valuations": [make_valuation(6, stprs=2), make_valuation(7, stprs=3)],
    }
    base_movement = {"matnr": "M", "waers": "JPY", "budat": "2025-06-18"}
    movements = [
        base_movement | {"menge": 10, "dmbtr": 25, "charg": "old"},
        base_movement | {"menge": 4, "dmbtr": 8, "shkzg": "H", "budat": "2025-06-22"},
        base_movement | {"bwart": "651", "dmbtr": 999},
    ]
    data = sources(
        config_entries=COMPANY_CONFIG + CURRENCY_DECIMALS + JPY_RATE_CONFIG,
        material_master=[material],
        stock_movements=movements,
    )
    columns = (
        "week_end",
        "fiscal_period",
        "book_value",
        "obsolete_value",
        "stock_value",
        "stock_eur",
    )
    assert values(group_stock_value(spark, data), *columns) == [
        ("2025-06-21", 6, 2500, 2500, 2000, pytest.approx(12)),
        ("2025-06-28", 6, 1700, 2500, 1200, pytest.approx(7.2)),
        ("2025-07-05", 7, 1700, 2500, 1800, pytest.approx(10.8)),
    ]


def test_goods_movements_are_deduplicated_and_signed_for_any_year(spark, sources):
    movement = {
        "mblnr": "1",
        "budat": "1999-01-02",
        "shkzg": "H",
        "menge": 3,
        "dmbtr": 1.5,
        "waers": "JPY",
        "insmk": "X",
    }
    lines_df = goods_movement_lines(
        spark, sources(config_entries=CURRENCY_DECIMALS, stock_movements=[movement] * 2)
    )
    assert values(lines_df, *lines_df.columns[-8:]) == [
        ("QualityInspection", -3, -150, 1999, 1, 1, 0, "1999-01-02")
    ]


def test_unit_conversion_preserves_precision_for_large_weights(spark, sources):
    units = [
        {"msehi": "KG", "zaehl": 1, "nennr": 1},
        {"msehi": "LB", "zaehl": 45359237, "nennr": 1, "exp10": -8},
    ]
    units = [unit | {"tabname": "t006", "dimid": "MASS"} for unit in units]
    materials = [
        {"matnr": sign, "ntgew": f"{sign}1234567890.123", "gewei": "LB"}
        for sign in "+-"
    ]
    converted_rows = unit_conversion(
        spark, sources(config_entries=units, material_master=materials)
    ).collect()
    assert {row.converted for row in converted_rows} == {
        Decimal("559990575.206791"),
        Decimal("-559990575.206791"),
    }


def test_vendor_spend_is_net_of_credits_and_converted_at_order_date_rate(
    spark, sources
):
    purchases = [
        {
            "ebeln": "1",
            "lifnr": "v",
            "matnr": "M",
            "menge": 10,
            "netpr": 5,
            "waers": "JPY",
        },
        {"ebeln": "2", "lifnr": "v", "bukrs": "2000", "retpo": "X"},
    ]
    base_line = {"ebeln": "1", "ebelp": "10", "hwaer": "JPY", "budat": "2025-03-01"}
    lines = [
        base_line | {"blart": "RE", "dmbtr": 60},
        base_line | {"blart": "KG", "dmbtr": 10, "shkzg": "H"},
    ]
    data = sources(
        config_entries=[
            *CURRENCY_DECIMALS,
            *JPY_RATE_CONFIG,
            make_exchange_rate("JPY", "EUR", "2025-02-01", 9),
        ],
        purchase_items=purchases,
        journal_lines=[
            *lines,
            {"ebeln": "2", "ebelp": "10", "blart": "RE", "dmbtr": 7},
        ],
        material_master=[{"valuations": [make_valuation(1, stprs=4.5)]}],
    )
    assert values(
        vendor_scorecard(spark, data), "waers", "spend", "price_variance"
    ) == [("EUR", 7, 0), ("JPY", 5000, 500)]
    assert values(
        group_vendor_spend(spark, data).drop("lifnr", "vendor_name", "country")
    ) == [
        ("2025-01-01", "EUR", 2, 3, pytest.approx(37), pytest.approx(3), False),
        ("2025-01-01", "USD", 2, 3, 0, 0, True),
    ]
    assert values(purchase_documents(spark, data), "ebeln", "is_return") == [
        ("1", False),
        ("2", True),
    ]


def test_returns_negate_scheduled_but_not_open_quantity(spark, sources):
    schedule = [{"menge": 10, "wemng": 4, "wamng": 7}, {"menge": 2, "wemng": 3}]
    purchase = {
        "retpo": "X",
        "schedule": schedule,
        "confirmations": [{"menge": 5}, {"menge": 6}],
    }
    schedule_df = po_open_schedule(spark, sources(purchase_items=[purchase]))
    columns = (
        "entry_no",
        "scheduled",
        "pending",
        "open_quantity",
        "in_transit",
        "confirmed",
    )
    assert values(schedule_df, *columns) == [
        (1, -10, -6, 6, 3, 11),
        (2, -2, 1, 0, None, 11),
    ]


def test_shortfall_is_pending_demand_minus_unrestricted_stock(spark, sources):
    sales_items = [
        item("order", "C", menge=10),
        item("delivery", "J", menge=3, vgbel="order", vgpos="10"),
        item("back", "H", menge=9),
    ]
    material = {
        "stocks": [{"werks": "P", "labst": 1, "speme": 50}, {"werks": "P", "labst": 4}]
    }
    report_df = stock_vs_demand(
        spark, sources(sales_doc_log=sales_items, material_master=[material])
    )
    assert values(report_df, "pending", "unrestricted", "shortfall") == [(7, 5, 2)]


def test_nested_invoices_include_lines_with_order_details(spark, sources):
    sales_items = [
        item("order", "C", erdat="2025-01-02"),
        item(
            "bill",
            "M",
            posnr="20",
            menge=1,
            netpr=5,
            aubel="gone",
            aupos="10",
            erdat="2025-02-02",
        ),
        item(
            "bill",
            "M",
            menge=2,
            netpr=10,
            mwsbp=3.8,
            aubel="order",
            aupos="10",
            erdat="2025-02-01",
        ),
    ]
    expected_lines = [
        ("10", "M", 20, 3.8, "order", "2025-01-02"),
        ("20", "M", 5, 0, None, None),
    ]
    assert values(nested_invoices(spark, sources(sales_doc_log=sales_items))) == [
        ("bill", "2025-02-02", 2, 25, 3.8, 28.8, expected_lines)
    ]


def test_case_management_reports_open_case_age_and_queued_cases_as_unassigned(
    spark, sources
):
    base_case = {"object_name": "Case", "created_at": "2025-06-21 23:00"}
    cases = [
        base_case | {"is_closed": False, "owner_id": "00G1", "status": "Escalated"},
        base_case
        | {"is_closed": True, "owner_id": "0051", "closed_at": "2025-06-24 01:00"},
        base_case,
    ]
    assert values(case_management(spark, sources(crm_records=cases))) == [
        (None, None, "2025-06-01", 3, 1, 1, 1, 1, 1, 10, 3)
    ]
