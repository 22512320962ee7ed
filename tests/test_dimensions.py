"""Tests for calendars, exchange rates, hierarchies and master data against hand-calculated results."""

from dataclasses import replace
from datetime import date

from pyspark.sql import functions as F

from tallyhouse.operators.hierarchies import build_member_bridge, with_paths
from tallyhouse.operators.intervals import join_on_day
from tallyhouse.plans.dimensions.calendars import fiscal_calendar, holiday_enrichment
from tallyhouse.plans.dimensions.materials import (
    production_order_statuses,
    unit_conversion,
)
from tallyhouse.plans.dimensions.partners import party_master
from tallyhouse.plans.dimensions.rates import (
    currency_factor_intervals,
    daily_exchange_rates,
)
from tallyhouse.plans.dimensions.trees import hierarchy_prune
from tallyhouse.settings import DateRange
from tests.builders import factor, make_df, make_exchange_rate, values


def period_end(year, month, day, period, year_shift=0):
    entry = {"tabname": "t009b", "periv": "V", "bdatj": year}
    return entry | {"bumon": month, "butag": day, "poper": period, "reljr": year_shift}


def test_fiscal_periods_use_configured_end_dates(spark, sources, settings):
    period_ends = [
        period_end(0, 2, 29, 1),
        period_end(0, 12, 25, 2),
        period_end(0, 12, 31, 1, 1),
        period_end(2026, 12, 25, 9),
    ]
    data_dir = sources(
        config_entries=[
            {"tabname": "t009", "periv": "V"},
            *period_ends,
            period_end(2026, 12, 31, None),
        ]
    )
    calendar_df = fiscal_calendar(spark, data_dir, replace(settings, calendar_years=2))
    rows_by_date = {
        row[0]: row[1:]
        for row in values(
            calendar_df,
            "cal_date",
            "fiscal_year",
            "fiscal_period",
            "period_end",
            "fiscal_week",
        )
    }
    assert rows_by_date["2024-02-29"][:3] == (2024, 1, "2024-02-29")
    assert rows_by_date["2024-12-26"] == (2025, 1, "2025-02-28", 1)
    assert rows_by_date["2024-12-29"] == (2025, 1, "2025-02-28", 2)
    assert rows_by_date["2025-03-01"][:2] == (2025, 2)
    assert rows_by_date["2026-03-01"][:2] == (2026, 9)
    assert "2026-12-26" not in rows_by_date


def test_factor_change_splits_exchange_rate_interval(spark, sources):
    entries = [
        make_exchange_rate("JPY", "EUR", "2025-06-26", -3),
        make_exchange_rate("JPY", "EUR", "2025-06-29", 0),
        make_exchange_rate("JPY", "EUR", "2025-06-31", 9),
        make_exchange_rate("JPY", "EUR", "2025-07-01", 2),
        factor("JPY", "EUR", "2025-06-28", None, None),
        factor("JPY", "EUR", "2025-06-30", 100),
    ]
    rates_df = daily_exchange_rates(spark, sources(config_entries=entries))
    assert values(
        rates_df.filter("tcurr = 'EUR'"), "rate_date", "rate", "quote_date"
    ) == [
        ("2025-06-28", 0.333333333, "2025-06-26"),
        ("2025-06-29", 0.333333333, "2025-06-26"),
        ("2025-06-30", 0.003333333, "2025-06-26"),
        ("2025-07-01", 0.02, "2025-07-01"),
    ]
    assert values(rates_df.filter("tcurr = 'JPY'"), "rate") == [1] * 3654


def test_currency_factor_is_scaled_by_power_of_ten(spark, sources):
    decimals = [
        {"tabname": "tcurx", "waers": "JPY", "currdec": 0},
        {"tabname": "tcurx", "waers": "KWD", "currdec": 3},
    ]
    factors = [
        factor("JPY", "KWD", "2020-01-01", 100, 2),
        factor("JPY", "KWD", "2021-01-01", 1, 0),
    ]
    intervals_df = currency_factor_intervals(
        spark, sources(config_entries=decimals + factors)
    )
    assert values(intervals_df, "valid_to", "factor") == [
        ("2020-12-31", 50_000),
        ("9999-12-31", None),
    ]


def test_interval_join_matches_dates_outside_date_range(spark):
    intervals_df = make_df(
        "key int, valid_from date, valid_to date, label string",
        (1, "1950-01-01", "1959-12-31", "old"),
        (1, "1960-01-01", "2099-12-31", "long"),
        (1, "2100-01-01", "9999-12-31", "open"),
    )
    df = make_df(
        "id int, day date",
        *(
            (1, day)
            for day in (None, "1949-12-31", "1959-12-31", "2025-03-01", "2100-01-01")
        ),
    )
    joined_df = join_on_day(
        df,
        intervals_df,
        {"key": "id"},
        "day",
        DateRange(date(2025, 1, 1), date(2025, 12, 31)),
    )
    assert [label for _, label in values(joined_df, "day", "label")] == [
        None,
        None,
        "old",
        "long",
        "open",
    ]


def test_same_day_holidays_do_not_double_count_volume(spark, sources):
    data_dir = sources(
        config_entries=[
            {"tabname": "holiday", "land1": "DE", "datum": "2025-01-01", "ltext": name}
            for name in "bA"
        ],
        business_partners=[{"partner_id": "c", "land1": "DE"}],
        sales_doc_log=[
            {
                "vbeln": "1",
                "posnr": "1",
                "vbtyp": "C",
                "kunnr": "c",
                "erdat": "2025-01-01",
            }
        ],
    )
    assert values(holiday_enrichment(spark, data_dir)) == [
        ("DE", "2025-01-01", 1, "A; b", "Wednesday", 1, 1)
    ]


def test_resolves_deep_hierarchies_and_excludes_cycles(spark):
    chain = [
        ("t", f"n{depth}", f"n{depth - 1}" if depth else None) for depth in range(150)
    ]
    cycle = [("t", f"r{i}", f"r{(i + 1) % 7}") for i in range(7)]
    unreachable = [
        ("t", "self", "self"),
        ("t", "under ring", "r0"),
        ("t", "orphan", ""),
        ("u", "other tree", "n0"),
    ]
    tree_df = with_paths(
        make_df(
            "scope string, node string, parent string", *chain, *cycle, *unreachable
        ),
        "scope",
    )
    assert values(tree_df, "depth", "path") == [
        (depth, [f"n{n}" for n in range(depth + 1)]) for depth in range(150)
    ]


def test_member_bridge_matches_ranges_lexicographically(spark):
    bounds = [
        ("10", "2"),
        ("", "1"),
        ("15", "15"),
        ("2", "10"),
        ("1", None),
        ("a", "ö"),
        ("150", "159"),
    ]
    codes = ["", "1", "10", "100", "15", "155", "2", "20", "9", "z", "öö", None]
    schema = "scope int, path array<string>, ranges array<struct<valfrom: string, valto: string>>"
    tree_df = make_df(
        schema,
        *(
            (1, [f"{low}..{high}"], [{"valfrom": low, "valto": high}] * 2)
            for low, high in bounds
        ),
    )
    bridge_df = build_member_bridge(
        make_df("scope int, member string", *((1, code) for code in codes * 2)),
        tree_df,
        "scope",
    )
    expected = [
        (code, f"{low}..{high}")
        for code in codes[:-1]
        for low, high in bounds
        if high and low <= code <= high
    ]
    assert values(bridge_df, "member", "node") == sorted(expected)


def test_hierarchy_pruning_is_idempotent(spark, sources, settings):
    parents = {"root": None, "kept": "root", "EXPENSES": "root", "below": "EXPENSES"}
    data_dir = sources(
        hierarchy_nodes=[
            {"node": node, "parent": parent} for node, parent in parents.items()
        ]
    )
    for _ in range(2):
        assert values(
            hierarchy_prune(spark, data_dir, settings), "node", "descendants"
        ) == [("kept", 0), ("root", 1)]


def test_units_are_converted_via_base_unit(spark, sources):
    def make_unit(name, dimension, numerator=1, denominator=1, **fields):
        return {
            "tabname": "t006",
            "msehi": name,
            "dimid": dimension,
            "zaehl": numerator,
            "nennr": denominator,
            **fields,
        }

    units = [
        make_unit("KG", "MASS"),
        make_unit("MG", "MASS", exp10=-6),
        make_unit("BAD", "MASS", 1, 0),
    ]
    units += [
        make_unit("GC", "TEMP", addko=273.15),
        make_unit("FA", "TEMP", 5, 9, addko=255.372222),
    ]
    materials = [
        {"matnr": "boiling", "tempb": 212, "tempu": "FA"},
        {"matnr": "huge", "ntgew": "9876543210.987", "gewei": "KG"},
        {"matnr": "mismatch", "ntgew": 1, "gewei": "GC"},
        {"matnr": "tie", "ntgew": -2.5, "gewei": "MG"},
        {"matnr": "unusable", "ntgew": 1, "gewei": "BAD"},
    ]
    assert values(
        unit_conversion(
            spark, sources(config_entries=units, material_master=materials)
        ),
        "matnr",
        "outcome",
        "converted",
    ) == [
        ("boiling", "ok", 100),
        ("huge", "ok", 9876543210.987),
        ("mismatch", "dimension_mismatch", None),
        ("tie", "ok", -0.000003),
        ("unusable", "unknown_unit", None),
    ]


def test_blank_master_fields_fall_back_to_latest_open_ended_address(spark, sources):
    addresses = [
        {"date_from": "2024-01-01", "date_to": "2024-12-31", "city": "closed"},
        {"date_from": None, "date_to": "9999-12-31", "city": "undated"},
        {
            "date_from": "2020-01-01",
            "date_to": "9999-12-31",
            "city": "first",
            "street": "",
            "house_num": "7",
        },
        {"date_from": "2020-01-01", "date_to": "9999-12-31", "city": "second"},
    ]
    parties_df = party_master(
        spark,
        sources(business_partners=[{"ort01": "", "regio": "", "addresses": addresses}]),
    )
    assert values(parties_df, "city", "area", "address_line") == [
        ("first", "Other", "7")
    ]


def test_production_items_have_one_row_per_status_with_text(spark):
    orders_df = make_df(
        "order_id int, status_codes array<string>",
        (1, ["REL", "CNF", None, "???"]),
        (2, ["REL"]),
    )
    items_df = make_df("order_id int, item_no int", (1, 10), (1, 10), (3, 10))
    texts_df = make_df("status_code string", ("REL",), ("CNF",)).withColumn(
        "status_text", F.lower("status_code")
    )
    assert values(
        production_order_statuses(orders_df, items_df, texts_df), "status_text"
    ) == ["cnf", "cnf", "rel", "rel"]
