"""Order-to-cash tests with hand-calculated expected results."""

from tallyhouse.plans.sales.billing import (
    billed_revenue_by_period,
    billing_lines,
    delivery_performance,
    document_flow,
)
from tallyhouse.plans.sales.nested import nested_order_metrics, nested_orders
from tallyhouse.plans.sales.orders import (
    one_touch_orders,
    order_pricing,
    order_to_cash,
    partner_roles,
)
from tests.builders import COMPANY_CONFIG, make_product_node, values


def order(doc_id, menge=10, **fields):
    return {"vbeln": doc_id, "posnr": "10", "vbtyp": "C", "menge": menge, **fields}


def delivery(doc_id, order_id, menge=10, **fields):
    return order(
        doc_id, menge, **{"vbtyp": "J", "vgbel": order_id, "vgpos": "10"} | fields
    )


def invoice(doc_id, order_id=None, menge=10, **fields):
    return order(
        doc_id,
        menge,
        **{"vbtyp": "M", "aubel": order_id, "aupos": "10", "vgpos": "10"} | fields,
    )


def test_split_deliveries_and_invoices_do_not_fan_out(spark, sources):
    dates = {"lfdat": "2025-01-10", "podat": "2025-01-10"}
    log = [
        order("split", erdat="2025-01-01", bmeng=8),
        *(delivery(f"d{n}", "split", 5, **dates) for n in range(2)),
        *(invoice(f"i{n}", "split", menge) for n, menge in enumerate((3, 3, 4))),
        order("unproven"),
        delivery("d2", "unproven", 5, **dates),
        delivery("d3", "unproven", 5, lfdat="2025-01-10"),
        order("untouched", None),
        delivery("d4", "deleted order"),
    ]
    result = order_to_cash(spark, sources(sales_doc_log=log))
    assert values(
        result,
        "vbeln",
        "delivered",
        "billed",
        "on_time",
        "in_full",
        "is_open",
        "fill_rate",
        "cycle_days",
    ) == [
        ("split", 10, 10, True, True, False, 80, 9),
        ("unproven", 10, 0, False, True, True, None, None),
        ("untouched", 0, 0, False, False, True, None, None),
    ]


def test_order_with_duplicate_change_record_is_still_one_touch(spark, sources):
    def make_document_flow(name):
        return [order(name), delivery(f"d {name}", name), invoice(f"i {name}", name)]

    log = [
        row
        for name in ("resent", "reflagged", "delivery changed", "invoice changed")
        for row in make_document_flow(name)
    ]
    log += [
        order("resent"),
        order("reflagged", operation_flag="U"),
        delivery("d delivery changed", "delivery changed", recordstamp="2025-02-01"),
        invoice("i invoice changed", "invoice changed", recordstamp="2025-02-01"),
    ]
    assert values(one_touch_orders(spark, sources(sales_doc_log=log)), "vbeln") == [
        "invoice changed",
        "resent",
    ]


def test_price_without_conditions_is_null_not_zero(spark, sources):
    conditions = [
        {"koaid": "B", "krech": "C", "kschl": "PB00", "kinak": "Y", "kwert": 5},
        *({"koaid": "A", "kinak": "", "kwert": -1.5} for _ in range(2)),
        {"koaid": "B", "kfkiv": "X", "kwert": None},
    ]
    result = order_pricing(
        spark,
        sources(
            sales_doc_log=[order("1", conditions=conditions), order("2", conditions=[])]
        ),
    )
    assert values(result) == [("1", "10", None, None, 5, -3, None)]


def test_partner_name_matches_selected_partner(spark, sources):
    entries = [
        {"parvw": "AG", "kunnr": "1"},
        {"parvw": "AG", "posnr": "000000", "kunnr": "2"},
        {"posnr": "10"},
    ]
    partners = [
        {"partner_id": "1", "name1": "Zed"},
        {"partner_id": "2", "name1": "Abe"},
    ]
    roles = partner_roles(
        spark,
        sources(
            sales_doc_log=[order("o", partners=entries)], business_partners=partners
        ),
    )
    assert values(roles, "posnr", "sold_to", "sold_to_name") == [
        ("000000", "2", "Abe"),
        ("10", None, None),
    ]


def test_late_return_has_negative_delay_and_value(spark, sources):
    log = [
        delivery(
            "d",
            "missing",
            2,
            vbtyp="T",
            netpr=3,
            lfdat="2025-01-10",
            podat="2025-01-12",
        )
    ]
    result = delivery_performance(spark, sources(sales_doc_log=log))
    assert values(result) == [("d", "10", True, -2, -6, -2, None, False, False)]


def test_document_flow_excludes_chains_with_deleted_documents(spark, sources):
    log = [order("o"), delivery("kept", "o"), delivery("gone", "o", operation_flag="D")]
    log += [
        invoice("i1", vgbel="kept"),
        invoice("i2", vgbel="gone"),
        invoice("i3", vgbel="o"),
    ]
    assert values(
        document_flow(spark, sources(sales_doc_log=log)), "invoice_doc", "order_doc"
    ) == [("i1", "o")]


def test_billing_week_is_split_at_month_boundary(spark, sources):
    days = [None, None, "2025-01-26", "2025-01-31", "2025-02-01"]
    result = billing_lines(
        spark,
        sources(
            sales_doc_log=[invoice(str(n), erdat=day) for n, day in enumerate(days)]
        ),
    )
    counts = [
        row[1:]
        for row in values(
            result, "billing_date", "year_items", "month_items", "week_items"
        )
    ]
    assert counts == [(2, 2, 2), (2, 2, 2), (3, 2, 2), (3, 2, 2), (3, 1, 1)]


def test_revenue_nets_credits_and_flags_missing_rates(spark, sources):
    sale = {
        "bukrs": "1000",
        "matnr": "M",
        "erdat": "2025-01-05",
        "netpr": 1.5,
        "waerk": "EUR",
    }
    data = sources(
        config_entries=COMPANY_CONFIG,
        hierarchy_nodes=[
            make_product_node("1", 1, "family"),
            make_product_node("12", 2, "range"),
        ],
        material_master=[{"matnr": "M", "prdha": "12"}],
        sales_doc_log=[
            invoice("1", **sale),
            invoice("2", menge=2, vbtyp="O", **sale),
            invoice("3", **sale | {"waerk": "XXX"}),
        ],
    )
    assert values(billed_revenue_by_period(spark, data)) == [
        ("1000", 2025, 1, None, "1", 3, 12, True)
    ]


def test_order_fulfillment_requires_all_lines_fulfilled(spark, sources):
    log = [
        order("o", posnr="20", lfdat="2025-08-01"),
        order("o", lfdat="2025-01-10"),
        delivery("d", "o", 11, podat="2025-01-09"),
    ]
    assert values(
        nested_orders(spark, sources(sales_doc_log=log)),
        "lines_on_time",
        "fulfilled_date",
        "order_lines",
    ) == [
        (
            1,
            None,
            [
                ("10", None, None, False, False, "2025-01-09", True),
                ("20", None, None, False, False, None, None),
            ],
        )
    ]


def test_order_with_two_material_types_is_counted_once(spark, sources):
    fields = {"erdat": "2025-01-05", "netpr": 1, "waerk": "EUR"}
    log = [
        order("a", matnr="M", **fields),
        order("a", posnr="20", lifsk="01", **fields),
        order("b", **fields),
    ]
    metrics = nested_order_metrics(
        spark, sources(sales_doc_log=log, material_master=[{"matnr": "M"}])
    )
    assert values(metrics) == [
        ("2025-01-01", "-1", "EUR", 2, 3, 30, False, 0.5, 15),
        ("2025-01-01", "-1", "USD", 2, 3, 0, True, 0.5, 0),
    ]
