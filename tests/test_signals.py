"""Location, weather and search interest tests with hand-calculated expected results."""

from dataclasses import replace
from datetime import date

import pytest

from tallyhouse.operators.quality import DuplicateKeyError
from tallyhouse.operators.spatial import points_in_cells, points_in_polygons
from tallyhouse.plans.signals import weather
from tests.builders import make_feed_lines, make_df, values


def ring(*vertices):
    return [{"lon": lon, "lat": lat} for lon, lat in (*vertices, vertices[0])]


def make_model_run(creation_hour, *readings):
    forecast = [
        {"time": f"{time}:00:00", "temperature": temperature}
        for time, temperature in readings
    ]
    return {
        "creation_time": f"{creation_hour}:00:00",
        "lon": 1,
        "lat": 1,
        "forecast": forecast,
    }


@pytest.fixture
def weather_data(sources):
    feature = {"lon": 1.1, "lat": 1.1, "tags": [{"key": "postcode", "value": "123"}]}
    runs = [
        make_model_run(
            "2023-07-03 12", ("2023-07-03 12", 10.0), ("2023-07-03 15", 99.0)
        ),
        make_model_run("2024-07-03 12", ("2024-07-03 12", 11.5)),
        make_model_run(
            "2025-07-01 00",
            ("2025-07-01 00", 5.0),
            ("2025-07-01 21", 1.0),
            ("2025-07-03 18", 50.0),
        ),
        make_model_run(
            "2025-07-01 06", ("2025-07-01 00", None), ("2025-07-01 21", 7.0)
        ),
    ]
    return sources(
        config_entries=[
            {"tabname": "border", "land1": "DE", "ring": ring((0, 0), (9, 0), (0, 9))}
        ],
        business_partners=[
            {"land1": "DE", "pstlz": "123"},
            {"land1": "FR", "pstlz": "123"},
        ],
        feed_lines=make_feed_lines("places", "p", "2025-01-01", feature)
        + make_feed_lines("weather", "w", "2025-07-01", *runs),
    )


def test_points_on_polygon_boundary_or_in_concavity_are_excluded(spark):
    concave_ring = ring((0, 0), (8, 0), (8, 8), (6, 8), (4, 4), (2, 8), (0, 8))
    polygons = make_df(
        "name string, ring array<struct<lon: double, lat: double>>",
        ("a", concave_ring),
        ("none", None),
    )
    inside = [(1, 4), (4, 3.9), (7, 4), (7, 7)]
    outside = [
        (0, 3),
        (4, 0),
        (4, 4),
        (5, 6),
        (4, 5),
        (8, 8),
        (-1, 4),
        (4, 8),
    ]
    points = make_df("lon double, lat double", *inside, *outside)
    assert values(points_in_polygons(points, polygons, "name"), "lon", "lat") == inside


def test_points_in_cells_supports_unaligned_cells(spark):
    cells = make_df(
        "west double, south double, cell string",
        (-0.25, -0.25, "aligned"),
        (-0.3, -0.3, "shifted"),
    )
    points = make_df("lon double, lat double", (-0.1, -0.1), (-0.25, -0.1), (0, -0.1))
    assert values(points_in_cells(points, cells, 0.25), "lon", "cell") == [
        (-0.25, "shifted"),
        (-0.1, "aligned"),
        (-0.1, "shifted"),
    ]


def test_days_are_classified_as_observed_forecast_or_estimated(
    spark, weather_data, settings
):
    for _ in range(2):
        daily_df = weather.weather_daily_refresh(spark, weather_data, settings)
        assert values(
            daily_df, "weather_date", "min_temp", "max_temp", "value_type"
        ) == [
            ("2023-07-03", 10, 10, "OBSERVED"),
            ("2024-07-03", 11.5, 11.5, "OBSERVED"),
            ("2025-07-01", 5, 7, "FORECAST"),
            ("2025-07-03", 10.75, 10.75, "ESTIMATED"),
        ]


def test_duplicate_day_aborts_refresh(
    spark, weather_data, settings, stored, monkeypatch
):
    monkeypatch.setattr(weather, "estimated_days", lambda known_df, span: known_df)
    with pytest.raises(DuplicateKeyError):
        weather.weather_daily_refresh(spark, weather_data, settings)
    assert stored("weather_daily").tables == []


def test_estimates_use_stored_history_after_feed_is_truncated(
    spark, weather_data, sources, settings
):
    weather.weather_daily_refresh(spark, weather_data, settings)
    next_year_df = weather.weather_daily_refresh(
        spark, sources(), replace(settings, key_date=date(2026, 7, 1))
    )
    estimates = values(
        next_year_df.filter("year(weather_date) = 2026"), "weather_date", "min_temp"
    )
    assert estimates == [("2026-07-01", 5), ("2026-07-03", 10.75)]
