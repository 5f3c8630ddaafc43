"""Edge-case rows for every rule. All test data here is synthetic, including the corrupted text."""

from __future__ import annotations

import json
from datetime import datetime
from pathlib import Path

import pyarrow as pa
import pyarrow.parquet as pq

from tests.builders import (
    HEADER,
    NOON,
    seconds_after_noon,
    make_api_ride,
    ride,
    trip,
    make_trip_csv_line,
)

# New York DST transitions: the first local time does not exist and the second is ambiguous.
DST_GAP_TIME = datetime(2020, 3, 8, 2, 30)
DST_OVERLAP_TIME = datetime(2020, 11, 1, 1, 30)

TRIPS = [
    {"file_month": "2020-03", "file_layout": "fhv"},
    *[trip()] * 3,
    trip(file_month="2020-04"),
    trip(file_month="2020-05", fare_amount=11.0, total_amount=13.5),
    trip(fare_amount=-10.0, total_amount=-12.5),
    trip(minutes=None, total_amount=99.0),
    trip(pickup=None),
    trip(pickup=None, file_month="2020-08"),
    trip(seconds_after_noon(1), pulocationid=1, dolocationid=23),
    trip(seconds_after_noon(1), pulocationid=12, dolocationid=3, file_month="2020-04"),
    trip(
        seconds_after_noon(59.5), minutes=1 / 30, total_amount=None, payment_type=None
    ),
    trip(
        seconds_after_noon(100),
        minutes=-5,
        pulocationid=None,
        dolocationid=None,
        payment_type=9,
    ),
    trip(
        seconds_after_noon(200),
        pulocationid=0,
        dolocationid=2**40,
        passenger_count=11,
        vendorid=2**40,
    ),
    trip(
        seconds_after_noon(300),
        fare_amount=3.0,
        trip_distance=0.5,
        store_and_fwd_flag=' "a",b\\ ',
    ),
    trip(
        seconds_after_noon(400),
        fare_amount=100.0,
        trip_distance=40.0,
        store_and_fwd_flag="",
    ),
    trip(
        seconds_after_noon(500),
        fare_amount=2.6745,
        tip_amount=0.0005,
        total_amount=-0.0005,
        extra=-0.0,
    ),
    trip(
        seconds_after_noon(600), fare_amount=1e7, trip_distance=1e-7, tolls_amount=1e16
    ),
    trip(seconds_after_noon(600 + 659), pulocationid=2),
    trip(seconds_after_noon(600 + 660), pulocationid=2),
    trip(seconds_after_noon(600 - 659), pulocationid=2),
    trip(DST_GAP_TIME, dispatching_base_num="b 70000 "),
    trip(DST_OVERLAP_TIME, minutes=45, dispatching_base_num="B12x"),
    trip(
        datetime(2020, 12, 31, 23, 59, 59, 999999),
        dispatching_base_num=" ",
        file_layout="fhv",
    ),
    trip(
        datetime(1969, 12, 31, 23, 59, 30),
        file_month="2019-01",
        dispatching_base_num=None,
    ),
]

UPLOADS = {
    "odd name+%20[1]=a.csv": [
        HEADER.upper(),
        make_trip_csv_line(
            vendorid=" +2 ",
            passenger_count="2.0",
            trip_distance=".5",
            total_amount="1e2",
        ),
        make_trip_csv_line(
            vendorid="1.5", passenger_count="", trip_distance="NaN", total_amount="1d"
        ),
        make_trip_csv_line(
            store_and_fwd_flag=' "N', ratecodeid="1e1", fare_amount="0x10", extra="1_0"
        ),
        make_trip_csv_line(tpep_pickup_datetime=f" {DST_GAP_TIME} ", pulocationid="٣"),
        make_trip_csv_line() + ",surplus,values",
        "#1",
        "",
    ],
    "bad times.csv": [
        HEADER,
        make_trip_csv_line(tpep_pickup_datetime="2019-02-29 00:00:00"),
        make_trip_csv_line(
            tpep_dropoff_datetime="2019-02-28T00:00:00", vendorid="99999999999999999999"
        ),
        HEADER,
    ],
    "_other/columns:é.csv": [
        "Total_Amount,total_amount,note,,VendorID",
        "1.5,2.5,x,,7,8",
        "3",
    ],
    "only a header.csv": [HEADER],
}

MALFORMED_JSON = [
    None,
    "",
    "null",
    "7",
    "[]",
    "{",
    '{"total_amount": 50} junk',
    "{'a': 1}",
]


def _dropoff_json(seconds: float, **changes: object) -> str:
    fields = {
        "VendorID": "1",
        "payment_type": "1",
        "tpep_dropoff_datetime": str(seconds_after_noon(seconds)),
    }
    return json.dumps(fields | changes)


def _pickup_json(seconds: float, location_id: object = 7) -> str:
    return json.dumps(
        {
            "PULocationID": location_id,
            "tpep_pickup_datetime": str(seconds_after_noon(seconds)),
        }
    )


def _green_trip_json(seconds: float, **changes: object) -> str:
    route = {"PULocationID": "7", "DOLocationID": "8"}
    return json.dumps(
        {**route, "lpep_dropoff_datetime": str(seconds_after_noon(seconds)), **changes}
    )


def _versioned_ride_json(**changes: object) -> str:
    return json.dumps({"passenger_count": 1, "trip_distance": 2, **changes})


# Records by topic, as (seconds after noon, key, value[, schema version]).
MESSAGES = {
    "rides": [
        (0, None, "{}"),
        (0, "k", f" {ride(total_amount=40)}\n"),
        (0, None, ride(15, total_amount="39.99", PULocationID="7.0", DOLocationID=1.5)),
        (
            0,
            None,
            ride(9.999, total_amount="n/a", PULocationID=None, trip_distance=[1]),
        ),
        (0, None, ride(10, total_amount={"a": 1}, pulocationid=9, PULocationID=True)),
        (0, None, ride(tpep_pickup_datetime="1583634600000.9")),
        (0, None, ride(tpep_pickup_datetime="soon")),
        (0, None, ride(tpep_pickup_datetime=-5)),
        (0, None, ride(tpep_pickup_datetime=253_370_764_800_000)),
    ],
    "rides_csv": [
        (0, "1", f"1, {NOON}"),
        (0, "x", f"x, {DST_GAP_TIME}, , , , , , surplus"),
        (0, "1", f"1,{NOON}"),
    ],
    "ride_dropoffs": [
        (0, "7", _dropoff_json(0)),
        (60, "7", _dropoff_json(0, VendorID=None)),
        (120.001, "07", _dropoff_json(0, VendorID=2)),
        (135, "7", _dropoff_json(0, payment_type=" 1")),
        (129, "7", _dropoff_json(0, tpep_dropoff_datetime="noon")),
        (130, None, _dropoff_json(0, payment_type=None)),
        (-2e9, "7", _dropoff_json(0)),
    ],
    "ride_pickups": [
        (1200, None, _pickup_json(659)),
        (1200.001, "7", _pickup_json(-659, "7.0")),
        (0, "7", _pickup_json(660)),
        (-2e9, "7", _pickup_json(0)),
    ],
    "green_rides": [
        (
            0,
            None,
            _green_trip_json(
                0, VendorID=" 1.0 ", fare_amount=2.5, store_and_fwd_flag=""
            ),
        ),
        (
            0,
            None,
            _green_trip_json(
                300, lpep_pickup_datetime=str(DST_GAP_TIME), PULocationID=7
            ),
        ),
        (
            0,
            None,
            _green_trip_json(601, lpep_pickup_datetime="", passenger_count="one"),
        ),
    ],
    "rides_versioned": [
        (0, "1", _versioned_ride_json(vendor_id="1", pu_location_id=5), 1),
        (0, "1", _versioned_ride_json(vendor_id=1), 1),
        (0, "1", _versioned_ride_json(vendorId="1", pu_location_id=None), 2),
        (0, "1", _versioned_ride_json(vendorId="1", pu_location_id="5"), 2),
        (0, "1", _versioned_ride_json(vendorId="1", passenger_count="1"), 2),
        (0, "1", _versioned_ride_json(vendorId="1", trip_distance=None), 2),
        (0, "1", "{", 3),
    ],
}

PAGES = {
    "rides": [
        [
            make_api_ride(Tip_Amt="1.005", Fare_Amt="n/a", vendor_name=None),
            7,
            None,
            [],
            {},
        ],
        [
            make_api_ride(
                str(DST_GAP_TIME), Start_Lat=0, Start_Lon=0, End_Lat=0, End_Lon=0
            )
        ],
        {"error": "try later"},
        [
            make_api_ride("2018-12-31 23:59:59", Payment_Type="Credit"),
            make_api_ride(None),
        ],
        [],
        [make_api_ride("2020-12-31 23:59:59")],
    ],
    "products": [
        {
            "products": [
                {},
                {"brand": None},
                {"brand": "N/A", "price": 1.005, "tags": ["é", None]},
            ]
        },
        {
            "products": [
                {"brand": 'a"\\\n', "price": "3", "reviews": [{}], "dimensions": None},
                1,
            ]
        },
        {"products": None},
        [{"brand": "not wrapped"}],
    ],
    "accidents": [
        [{"severity": "slight", "casualties": [{"mode": None}, {}], "vehicles": None}]
    ],
    "line_status": [
        [{"name": " A ", "lineStatuses": [{}, {"statusSeverity": 1}]}, {"name": "B"}]
    ],
    "air_quality": [{"currentForecast": [{"forecastSummary": " a\n\U0001f600 "}, "x"]}],
}


def _station_row(
    station_id: str,
    snapshot_day: int,
    modified_day: int | None,
    label: str | None,
    *properties,
) -> tuple:
    modified_at = modified_day and datetime(2020, 1, modified_day)
    return (
        station_id,
        datetime(2021, 2, snapshot_day),
        modified_at,
        label,
        None,
        0.0,
        list(properties),
    )


STATIONS = [
    *[_station_row("odd", 1, 5, "a, b ,", ("NbDocks", " 900 "), ("NbDocks", "901.0"))]
    * 2,
    _station_row(
        "odd", 2, 4, "stale", ("NbBikes", None), ("NbBikes", "2"), (None, "x")
    ),
    _station_row("odd", 3, 5, "changed"),
    _station_row(
        "Odd",
        1,
        None,
        None,
        ("ContactPhone", "０１２３４５６７８９"),
        ("ContactPhone", None),
    ),
    _station_row(
        "Odd", 3, 1, " x ", ("NbDocks", "999"), ("NbDocks", "1.5"), ("nbdocks", "998")
    ),
]

RETAIL = [
    (None,) * 8,
    ("c1", "ß", ' a,"b"\r\nc\\ ', " +4 ", "1e1", "2019-02-29 00:00:00", None, "ÿ"),
    ("", "", "", "2.0", ".5", str(DST_GAP_TIME), "", ""),
    ("C1", "1", None, None, "1", None, None, "x"),
    ("1", None, None, "1", "1", None, None, "x"),
    ("1", "1", "x", "2.5", "Infinity", None, None, "x"),
]

RUNS = [
    (-1, "odd", "flow", "SUCCESS", datetime(2020, 12, 25), datetime(2020, 12, 28)),
    (-2, "odd", "flow", "FAILED", datetime(2020, 12, 25), datetime(2020, 12, 25)),
    (-3, "odd", "flow", "success", datetime(2020, 12, 27), datetime(2020, 12, 26)),
    (-4, "odd", "flow", "KILLED", datetime(2020, 12, 28), datetime(2020, 12, 29)),
    (-5, "odd", "flow", "RUNNING", datetime(2021, 1, 1), None),
]

URLS = [
    None,
    "no scheme",
    "http://a.example/b c",
    "file:///tmp/x",
    "HTTP://user@A_b.example:80?xutm_source=1&utm_source=a%20b&utm_source=c#utm_source=d",
    "https://é.example/a/#?utm_source=x",
    "https://a.example/?utm_source=",
]


def _build_edge_case_tables() -> dict[str, list]:
    lines = [
        (file_name, line_no, "2020-03", NOON, text)
        for file_name, file_lines in UPLOADS.items()
        for line_no, text in enumerate(file_lines, 1)
    ]
    malformed_records = [(0, "7", text) for text in MALFORMED_JSON]
    messages = [
        (topic, 99, 2**33 - 4 + offset, seconds_after_noon(seconds), *rest)
        for topic, records in MESSAGES.items()
        for offset, (seconds, *rest) in enumerate(records + malformed_records)
    ]
    pages = [
        (-load_id, page_no, resource, NOON, body)
        for load_id, (resource, payloads) in enumerate(PAGES.items(), 1)
        for page_no, body in enumerate([*map(json.dumps, payloads), *MALFORMED_JSON], 1)
    ]
    return {
        **dict.fromkeys(("yellow_trips", "green_trips", "fhv_trips"), TRIPS),
        "landing_lines": lines,
        "ride_messages": messages,
        "api_pages": pages,
        "bike_points": STATIONS,
        "retail_transactions": RETAIL,
        "flow_runs": RUNS,
        "pages": [(-page_id, url) for page_id, url in enumerate(URLS, 1)],
    }


def copy_with_edge_cases(sample_dir: Path, output_dir: Path) -> str:
    """Copy a sample data directory, appending the edge-case rows to its tables."""
    edge_cases_by_table = _build_edge_case_tables()
    for path in sample_dir.glob("*.parquet"):
        table = pq.read_table(path)
        rows = [
            row if isinstance(row, dict) else dict(zip(table.column_names, row))
            for row in edge_cases_by_table.get(path.stem, [])
        ]
        edge_case_table = pa.Table.from_pylist(rows, table.schema)
        pq.write_table(
            pa.concat_tables([table, edge_case_table]), output_dir / path.name
        )
    return str(output_dir)
