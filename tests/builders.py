"""Test data builders with valid defaults, so tests override only the relevant fields."""

from __future__ import annotations

import json
from datetime import datetime, timedelta

from tripline.schemas import (
    DROPOFF_TIME_COLUMNS,
    PICKUP_TIME_COLUMNS,
    YELLOW_TRIPS_SCHEMA,
)

NOON = datetime(2020, 3, 2, 12)
HEADER = ",".join(YELLOW_TRIPS_SCHEMA.names)


def seconds_after_noon(seconds: float) -> datetime:
    """Return the timestamp ``seconds`` after ``NOON``."""
    return NOON + timedelta(seconds=seconds)


def trip(
    pickup: datetime | None = NOON, minutes: float | None = 10, **changes: object
) -> dict:
    """Build a raw trip record compatible with every service's schema."""
    dropoff = None if minutes is None else (pickup or NOON) + timedelta(minutes=minutes)
    return {
        "file_month": f"{pickup or NOON:%Y-%m}",
        **dict.fromkeys(PICKUP_TIME_COLUMNS.values(), pickup),
        **dict.fromkeys(DROPOFF_TIME_COLUMNS.values(), dropoff),
        "vendorid": 1,
        "pulocationid": 1,
        "dolocationid": 2,
        "passenger_count": 1,
        "payment_type": 1,
        "trip_distance": 2.0,
        "fare_amount": 10.0,
        "total_amount": 12.5,
        "file_layout": "fhvhv",
        "dispatching_base_num": "B00009",
        **changes,
    }


def make_trip_csv_line(**changes: str) -> str:
    """Build one line of a yellow-trip CSV file."""
    fields = trip(**changes)
    return ",".join(str(fields.get(name, "")) for name in YELLOW_TRIPS_SCHEMA.names)


def ride(seconds: float = 0, **changes: object) -> str:
    """Build the JSON payload of a ride message with a pickup time ``seconds`` after ``NOON``."""
    epoch_millis = (seconds_after_noon(seconds) - datetime(1970, 1, 1)) // timedelta(
        milliseconds=1
    )
    fields = {
        "PULocationID": 1,
        "DOLocationID": 2,
        "trip_distance": 2.0,
        "total_amount": 10.0,
    }
    return json.dumps({**fields, "tpep_pickup_datetime": epoch_millis, **changes})


def make_api_ride(
    pickup: str | None = "2020-03-02 12:00:00", **changes: object
) -> dict:
    """Build a record as returned by the ride API."""
    return {
        "vendor_name": "VTS",
        "Trip_Pickup_DateTime": pickup,
        "Total_Amt": 10.0,
        **changes,
    }
