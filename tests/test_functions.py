"""Tests for column expressions, using Python's decimal, datetime and csv modules as references."""

import csv
import io
import json
from datetime import date, timedelta
from decimal import ROUND_HALF_UP, Decimal, localcontext

import pytest
from hypothesis import example, given, settings
from hypothesis import strategies as st
from pyspark.sql import functions as F

from tallyhouse.functions import masking
from tallyhouse.functions.dates import (
    met_deadline,
    utc_date,
    week_end,
    week_number,
    week_start,
    whole_hours_between,
)
from tallyhouse.functions.lists import (
    deduplicate_by_field,
    sum_entries,
    get_localized_text,
)
from tallyhouse.functions.logic import decode, is_set
from tallyhouse.functions.money import convert_to_cents
from tallyhouse.functions.parsing import (
    parse_compact_date,
    parse_json_object,
    parse_value,
    split_csv,
    strip_white_space,
)
from tests.builders import make_df, values

pytestmark = pytest.mark.usefixtures("spark")
few_examples = settings(max_examples=15, deadline=None, database=None, derandomize=True)


def applied(column_fn, *texts):
    df = make_df("n int, text string", *enumerate(texts))
    return [value for _, value in values(df.select("n", column_fn(F.col("text"))))]


@few_examples
@given(
    st.lists(
        st.tuples(
            st.decimals(-(10**18), 10**18, places=9), st.decimals(0, 10**4, places=9)
        ),
        min_size=20,
    )
)
@example(
    [
        (Decimal("1"), Decimal("0.004999999")),
        (Decimal("-1"), Decimal("0.005")),
        (Decimal("0.5"), Decimal("0.01")),
    ]
)
def test_convert_to_cents_rounds_only_once(pairs):
    df = make_df(
        "n int, amount decimal(35,9), rate decimal(18,9)",
        *((n, *pair) for n, pair in enumerate(pairs)),
    )
    with localcontext(prec=60):
        expected = [
            (amount * rate).quantize(Decimal("0.01"), ROUND_HALF_UP)
            for amount, rate in pairs
        ]
    assert [
        cents
        for _, cents in sorted(df.select("n", convert_to_cents("amount")).collect())
    ] == expected


@few_examples
@given(
    st.lists(
        st.lists(st.text('ab ,"ö\\✨', max_size=6), min_size=2, max_size=5), min_size=20
    )
)
def test_split_csv_round_trip(records):
    buffer = io.StringIO()
    csv.writer(buffer).writerows(records)
    assert applied(split_csv, *buffer.getvalue().splitlines()) == records


def test_split_csv_returns_empty_field_for_unterminated_quote():
    assert applied(split_csv, 'a,"b,c') == [["a", ""]]


def test_split_csv_preserves_long_quoted_field():
    text = 'x",' * 200_000
    assert applied(split_csv, '1,"' + text.replace('"', '""') + '",2') == [
        ["1", text, "2"]
    ]


def test_truncated_json_parses_to_null_fields():
    def parse_name(text):
        return parse_json_object(text, "name string, metrics struct<clicks: string>")[
            "name"
        ]

    document = json.dumps(
        {"name": "a", "metrics": {"clicks": "3"}, "actions": [{"value": 1}]}
    )
    assert applied(
        parse_name, *(document[:end] for end in range(len(document) + 1))
    ) == [None] * len(document) + ["a"]


@pytest.mark.parametrize(
    ("data_type", "zone", "texts", "expected"),
    [
        (
            "boolean",
            "UTC",
            ["1", "0", "TRUE", "False", "yes", ""],
            [True, False, True, False, None, None],
        ),
        (
            "long",
            "UTC",
            ["12", "-3", "1.5", "n/a", "9" * 20],
            [12, -3, None, None, None],
        ),
        (
            "date",
            "UTC",
            ["2024-02-29", "2025-02-29", "2025"],
            ["2024-02-29", None, None],
        ),
        (
            "timestamp",
            "-06:00",
            ["2025-01-01 23:30:00.25", "2025-01-01"],
            ["2025-01-02 05:30:00.250000", None],
        ),
        (
            "timestamp",
            "Europe/Berlin",
            ["2025-07-01 12:00:00", "2025-07-01 25:00:00"],
            ["2025-07-01 10:00:00", None],
        ),
    ],
)
def test_parse_value_returns_null_for_invalid_input(data_type, zone, texts, expected):
    assert applied(lambda text: parse_value(text, data_type, zone), *texts) == expected


def test_parse_compact_date_returns_null_for_invalid_dates():
    assert (
        applied(parse_compact_date, "20240229", "20230229", "99999999", "0", None)
        == ["2024-02-29"] + [None] * 4
    )


def test_strips_only_leading_and_trailing_whitespace():
    assert applied(strip_white_space, "\u00a0 a \t b\u2003\n", "  ") == ["a \t b", ""]


def test_weeks_start_on_sunday():
    days = [date(2022, 12, 20) + timedelta(days=n) for n in range(800)]
    weeks_df = make_df("day date", *zip(days)).select(
        "day", week_number("day"), week_start("day"), week_end("day")
    )
    for day, week_num, start, end in weeks_df.collect():
        assert week_num == int(day.strftime("%U"))
        assert start.isoweekday() == 7 and start <= day <= end == start + timedelta(
            days=6
        )


def test_utc_date_and_whole_hours_handle_pre_epoch_timestamps():
    df = make_df(
        "a timestamp, b timestamp", ("1969-12-31 23:59:59.5", "1969-12-31 22:00")
    )
    assert values(df.select(utc_date("a"), whole_hours_between("a", "b"))) == [
        ("1969-12-31", -1)
    ]


def test_met_deadline_is_null_for_pending_future_deadline():
    df = make_df(
        "n int, actual date, deadline date",
        (1, "2025-06-01", "2025-06-01"),
        (2, None, "2025-07-02"),
        (3, None, "2025-07-01"),
        (4, "2025-06-01", None),
    )
    result_df = df.select("n", met_deadline("actual", "deadline", date(2025, 7, 1)))
    assert values(result_df) == [(1, True), (2, None), (3, False), (4, False)]


def test_is_set_and_decode():
    assert applied(is_set, "X", " ", "", None) == [True, True, False, False]
    assert applied(lambda code: decode(code, {"A": 1}, 0), "A", "a", None) == [1, 0, 0]


def test_array_lookup_and_deduplication_use_first_entry_per_key():
    entries = [
        {"spras": "D", "txt": "1"},
        None,
        {"spras": "E", "txt": None},
        {"spras": "E", "txt": "4"},
        {"txt": "5"},
    ]
    df = make_df(
        "n int, texts array<struct<spras: string, txt: string>>",
        (1, entries),
        (2, None),
    )
    result_df = df.select(
        "n",
        get_localized_text("texts", "E"),
        get_localized_text("texts", "D"),
        deduplicate_by_field("texts", "spras")["spras"],
        sum_entries("texts", lambda entry: entry["txt"].cast("int"), "long"),
    )
    assert values(result_df) == [
        (1, None, "1", ["D", "E"], 10),
        (2, None, None, None, None),
    ]


# The email addresses below are synthetic.
@pytest.mark.parametrize(
    ("rule", "texts", "expected"),
    [
        (
            masking.first_four,
            ["12345", "1234", "", "😀😀😀😀😀", None],
            ["1234XXXXX", "XXXXX", "XXXXX", "😀😀😀😀XXXXX", None],
        ),
        (masking.last_four, ["12345", "1234", None], ["XXXXX2345", "XXXXX", None]),
        (
            masking.email_domain,
            ["a@b.example", "a@b@c", "ab", "a@", None],
            ["XXXXX@b.example", "XXXXX", "XXXXX", "XXXXX@", None],
        ),
        (masking.mask_with_constant(""), ["a", None], ["", ""]),
        (masking.always_null, ["a"], [None]),
    ],
)
def test_masking_rules(rule, texts, expected):
    assert applied(rule, *texts) == expected
