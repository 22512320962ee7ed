"""Procurement and inventory tests with hand-calculated expected results."""

from dataclasses import replace
from datetime import date

import pytest

from tallyhouse.plans.inventory.availability import slow_moving_stock
from tallyhouse.plans.inventory.movements import classify_movements, stock_class
from tallyhouse.plans.inventory.snapshots import (
    build_snapshots,
    refresh_snapshots,
    stock_monthly_snapshots,
    stock_snapshots_refresh,
    stock_weekly_snapshots,
)
from tallyhouse.plans.inventory.valuation import inventory_by_plant, inventory_turns
from tallyhouse.plans.procurement.purchases import purchase_flow, vendor_invoice_flow
from tallyhouse.plans.procurement.vendors import (
    sustainable_sourcing,
    vendor_performance,
)
from tallyhouse.sources.tables import read_table
from tests.builders import make_df, values


def receipt(order, menge, **fields):
    return {"ebeln": order, "ebelp": "10", "menge": menge, **fields}


def make_valuation(month, **fields):
    return {"werks": "P", "month_start": f"2025-{month:02d}-01", **fields}


def test_delivery_tolerances_are_inclusive(spark, sources):
    received = {"at limit": 95, "below": 94.999, "excess": 110.001}
    items = [
        {"ebeln": name, "menge": 100, "untto": 5, "uebto": 10, "elikz": "X"}
        for name in received
    ]
    data = sources(
        purchase_items=[
            *items,
            {"ebeln": "open", "schedule": [{"eindt": "2025-06-30"}]},
            {"pstyp": "2"},
        ],
        stock_movements=[receipt(name, menge) for name, menge in received.items()],
        journal_lines=[
            receipt(name, 100, blart="RE") for name in ("at limit", "excess")
        ],
    )
    assert values(
        vendor_performance(spark, data),
        "ebeln",
        "in_full",
        "invoice_accurate",
        "past_due",
    ) == [
        ("at limit", True, True, False),
        ("below", False, None, False),
        ("excess", True, False, False),
        ("open", None, None, True),
    ]


def test_purchase_flow_prorates_totals_and_deduplicates_receipts(spark, sources):
    item = {
        "ebeln": "po",
        "menge": 8,
        "netpr": 10,
        "assignments": [{"menge": 2}, {"menge": 6}],
    }
    movements = [
        receipt("po", 5, mblnr="a"),
        receipt("po", 5, mblnr="a"),
        receipt("po", 1, mblnr="b", bwart="102", shkzg="H"),
    ]
    flow = purchase_flow(
        spark, sources(purchase_items=[item], stock_movements=movements)
    )
    assert values(flow, "entry_no", "order_value", "received", "last_receipt") == [
        (1, 20, 1, "b"),
        (2, 60, 3, "b"),
    ]


def test_unmatched_invoices_and_assignments_are_retained(spark, sources):
    assignments = [
        {"zekkn": "1", "kostl": "first"},
        {"zekkn": "1", "kostl": "again"},
        {"zekkn": "2", "menge": 4},
        {},
    ]
    lines = [
        receipt("po", 1, blart="RE", zekkn=assignment_no, dmbtr=9)
        for assignment_no in ("1", None)
    ]
    flow = vendor_invoice_flow(
        spark,
        sources(
            purchase_items=[{"ebeln": "po", "assignments": assignments}],
            journal_lines=lines,
        ),
    )
    assert values(flow, "origin", "cost_center", "amount") == [
        ("assignment", None, 4),
        ("both", "first", 9),
        ("invoice", None, 9),
    ]


def test_sourcing_uses_esg_score_as_of_order_date(spark, sources):
    loads = [(20250301, None), (20250101, 4), (20250101, 5), (20250230, 6)]
    vendor = {
        "partner_id": "v",
        "esg_scores": [
            {"load_date": day, "esg_ranking_score": score} for day, score in loads
        ],
    }
    items = [
        {"lifnr": "v", "bedat": day}
        for day in ("2024-12-31", "2025-02-28", "2025-03-01", "2025-07-02")
    ]
    sourcing = sustainable_sourcing(
        spark, sources(purchase_items=items, business_partners=[vendor])
    )
    scores = [row[1:] for row in values(sourcing, "bedat", "esg_score", "valid_to")]
    assert scores == [
        (None, None),
        (4, "2025-02-28"),
        (None, "2025-07-01"),
        (None, None),
    ]


def test_stock_class_precedence_is_stock_type_then_transfer_then_owner(spark):
    cases = [
        ("3", "321", "S", "K", "Blocked"),
        ("Q", "651", "S", "K", "Unrestricted"),
        ("F", "651", "S", "K", "BlockedReturns"),
        ("", "321", "H", None, "QualityInspection"),
        (None, "321", "S", "K", "Unrestricted"),
        (None, "101", "S", "K", "VendorManaged"),
    ]
    movements = make_df(
        "insmk string, bwart string, shkzg string, sobkz string, expected string",
        *cases,
    )
    assert all(
        row.expected == row.found
        for row in movements.withColumn("found", stock_class()).collect()
    )


def test_stock_class_uses_stock_status_when_present(spark):
    schema = "bstaus_sg string, sobkz string, shkzg string, menge int, dmbtr int"
    movements = make_df(
        schema,
        *(
            (status, owner, "S", n, 0)
            for n, (status, owner) in enumerate(["AK", "A ", "DK"])
        ),
    )
    actual = values(classify_movements(movements), "quantity", "stock_class")
    assert actual == [(0, "VendorManaged"), (1, "Unrestricted"), (2, "Blocked")]


def test_balance_carries_forward_through_weeks_without_movements(spark, sources):
    movements = [
        ("2025-06-14", "S"),
        ("2025-06-29", "H"),
        ("2025-07-05", "H"),
        ("2025-07-06", "S"),
    ]
    data = sources(
        stock_movements=[
            {"budat": day, "shkzg": side, "menge": 2} for day, side in movements
        ]
    )
    assert values(
        stock_weekly_snapshots(spark, data), "week_end", "moved_quantity", "quantity"
    ) == [
        ("2025-06-14", 2, 2),
        ("2025-06-21", 0, 2),
        ("2025-06-28", 0, 2),
        ("2025-07-05", -4, -2),
    ]


def test_raw_materials_are_consumed_by_production(spark, sources):
    goods_issues = [
        {
            "matnr": "M",
            "budat": "2025-06-30",
            "shkzg": "H",
            "bwart": movement_type,
            "menge": menge,
        }
        for movement_type, menge in (("601", 1), ("261", 5))
    ]
    data = sources(
        stock_movements=[*goods_issues, {"bwart": "651"}],
        material_master=[{"mtart": "ROH"}],
    )
    monthly_rows = values(
        stock_monthly_snapshots(spark, data),
        "month_end",
        "on_hand",
        "issued",
        "consumed",
    )
    assert monthly_rows == [("2025-06-30", -6, 1, 5), ("2025-07-31", -6, 0, 0)]


def test_incremental_refresh_matches_full_rebuild_after_long_gap(
    spark, small_data, stored
):
    movements = classify_movements(read_table(spark, small_data, "stock_movements"))
    key_date = date(2024, 3, 6)
    full = stored("full")
    incremental = stored("incremental")
    build_snapshots(full, movements, key_date)
    build_snapshots(incremental, movements, date(2023, 12, 13))
    refresh_snapshots(incremental, movements, date(2024, 3, 1), key_date)
    for grain in ("week", "month"):
        assert values(incremental.read(grain)) == values(full.read(grain)) != []


def test_snapshot_refresh_is_atomic_across_grains_and_idempotent(
    spark, sources, settings, stored, failing_write
):
    movements = [
        {"budat": "2025-05-31"},
        {"budat": "2025-05-31", "menge": 10},
        {"budat": "2025-06-01", "menge": 100},
    ]
    stock_snapshots_refresh(spark, sources(stock_movements=movements[:1]), settings)
    data = sources(stock_movements=movements)
    with failing_write("week"), pytest.raises(InterruptedError):
        stock_snapshots_refresh(spark, data, settings)
    assert values(stored("stock_snapshots_refresh").read("month"), "quantity") == [
        1,
        1,
        1,
    ]
    for _ in range(2):
        assert values(
            stock_snapshots_refresh(spark, data, settings).filter("grain = 'month'"),
            "quantity",
        ) == [1, 101, 101]


def test_price_forward_fill_ignores_prices_after_key_date(spark, sources, settings):
    prices = [
        make_valuation(5, stprs=None),
        make_valuation(6, stprs=2),
        make_valuation(6, stprs=3),
        make_valuation(7, stprs=9),
    ]
    material = {
        "valuations": prices,
        "mhdhb": 10,
        "batches": [{"charg": "b", "hsdat": "2025-06-19"}],
    }
    data = sources(
        material_master=[material],
        stock_movements=[
            {"matnr": "M", "charg": "b", "budat": "2025-05-30", "menge": 4}
        ],
    )
    stock = inventory_by_plant(
        spark, data, replace(settings, key_date=date(2025, 6, 30))
    )
    weekly_rows = [
        row[1:]
        for row in values(
            stock, "week_end", "unit_price", "stock_value", "obsolete_quantity"
        )
    ]
    assert weekly_rows == [(None, 0, 4)] + [(2, 8, 4)] * 5


def test_inventory_turns_use_previous_two_months(spark, sources):
    material = {
        "valuations": [
            make_valuation(5, stprs=2, salk3=100),
            make_valuation(6, salk3=300),
        ]
    }
    goods_issues = [
        {"matnr": "M", "budat": day, "bwart": "601", "shkzg": "H", "menge": 50}
        for day in ("2025-05-02", "2025-07-31")
    ]
    turns = inventory_turns(
        spark, sources(material_master=[material], stock_movements=goods_issues)
    )
    monthly_rows = [
        row[1:] for row in values(turns, "month_end", "cogs", "average_value", "turns")
    ]
    assert monthly_rows == [(100, None, 0), (0, 50, 0), (100, 200, 0.5)]


def test_usage_exactly_at_threshold_is_not_slow_moving(spark, sources):
    def make_movements(plant, consumed_qty):
        return [
            {"matnr": "M", "werks": plant, "menge": 1.12},
            {
                "matnr": "M",
                "werks": plant,
                "bwart": "261",
                "shkzg": "H",
                "menge": consumed_qty,
            },
        ]

    data = sources(
        material_master=[{"mtart": "ROH"}],
        stock_movements=make_movements("at", 0.42) + make_movements("below", 0.419),
    )
    assert values(slow_moving_stock(spark, data), "werks", "is_slow") == [
        ("at", False),
        ("below", True),
    ]
