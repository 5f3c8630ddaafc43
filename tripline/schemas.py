"""Schemas of the raw inputs. All timestamps are timezone-naive and interpreted as UTC."""

from __future__ import annotations

from pyspark.sql.types import (
    ArrayType,
    DataType,
    DateType,
    DecimalType,
    DoubleType,
    LongType,
    StringType,
    StructField,
    StructType,
    TimestampNTZType,
)

TEXT = StringType()
LONG = LongType()
NUMBER = DoubleType()
TIME = TimestampNTZType()
DATE = DateType()
MONEY = DecimalType(18, 3)


def layout(**columns: DataType) -> StructType:
    """Build a schema of nullable columns in the given order."""
    return StructType(
        [StructField(name, data_type) for name, data_type in columns.items()]
    )


def get_column_types(schema: StructType) -> dict[str, DataType]:
    """Return a mapping of column names to types that can be unpacked into ``layout``."""
    return {field.name: field.dataType for field in schema}


YELLOW_TRIPS_SCHEMA = layout(
    vendorid=LONG,
    tpep_pickup_datetime=TIME,
    tpep_dropoff_datetime=TIME,
    passenger_count=LONG,
    trip_distance=NUMBER,
    ratecodeid=LONG,
    store_and_fwd_flag=TEXT,
    pulocationid=LONG,
    dolocationid=LONG,
    payment_type=LONG,
    fare_amount=NUMBER,
    extra=NUMBER,
    mta_tax=NUMBER,
    tip_amount=NUMBER,
    tolls_amount=NUMBER,
    improvement_surcharge=NUMBER,
    total_amount=NUMBER,
    congestion_surcharge=NUMBER,
)

GREEN_TRIPS_SCHEMA = layout(
    vendorid=LONG,
    lpep_pickup_datetime=TIME,
    lpep_dropoff_datetime=TIME,
    store_and_fwd_flag=TEXT,
    ratecodeid=LONG,
    pulocationid=LONG,
    dolocationid=LONG,
    passenger_count=LONG,
    trip_distance=NUMBER,
    fare_amount=NUMBER,
    extra=NUMBER,
    mta_tax=NUMBER,
    tip_amount=NUMBER,
    tolls_amount=NUMBER,
    ehail_fee=NUMBER,
    improvement_surcharge=NUMBER,
    total_amount=NUMBER,
    payment_type=LONG,
    trip_type=LONG,
    congestion_surcharge=NUMBER,
)

HIGH_VOLUME_TRIPS_SCHEMA = layout(
    hvfhs_license_num=TEXT,
    dispatching_base_num=TEXT,
    pickup_datetime=TIME,
    dropoff_datetime=TIME,
    pulocationid=LONG,
    dolocationid=LONG,
    sr_flag=LONG,
)

METERED_TRIP_SCHEMAS = {"green": GREEN_TRIPS_SCHEMA, "yellow": YELLOW_TRIPS_SCHEMA}
PICKUP_TIME_COLUMNS = {
    "green": "lpep_pickup_datetime",
    "yellow": "tpep_pickup_datetime",
    "fhv": "pickup_datetime",
}
DROPOFF_TIME_COLUMNS = {
    "green": "lpep_dropoff_datetime",
    "yellow": "tpep_dropoff_datetime",
    "fhv": "dropoff_datetime",
}

ZONES_SCHEMA = layout(locationid=LONG, borough=TEXT, zone=TEXT, service_zone=TEXT)

PAYMENT_TYPES_SCHEMA = layout(payment_type=LONG, description=TEXT)

MESSAGES_SCHEMA = layout(
    topic=TEXT,
    partition_id=LONG,
    msg_offset=LONG,
    record_time=TIME,
    msg_key=TEXT,
    msg_value=TEXT,
    schema_version=LONG,
)

API_PAGES_SCHEMA = layout(
    load_id=LONG, page_no=LONG, resource=TEXT, fetched_at=TIME, body=TEXT
)

RETAIL_LINES_SCHEMA = layout(
    invoiceno=TEXT,
    stockcode=TEXT,
    description=TEXT,
    quantity=TEXT,
    unitprice=TEXT,
    invoicedate=TEXT,
    customerid=TEXT,
    country=TEXT,
)

RAW_TABLE_SCHEMAS = {
    "yellow_trips": layout(file_month=TEXT, **get_column_types(YELLOW_TRIPS_SCHEMA)),
    "green_trips": layout(file_month=TEXT, **get_column_types(GREEN_TRIPS_SCHEMA)),
    "fhv_trips": layout(
        file_month=TEXT,
        file_layout=TEXT,
        **get_column_types(HIGH_VOLUME_TRIPS_SCHEMA),
        affiliated_base_number=TEXT,
    ),
    "taxi_zones": ZONES_SCHEMA,
    "zone_extracts": layout(**get_column_types(ZONES_SCHEMA), extracted_at=TIME),
    "payment_types": PAYMENT_TYPES_SCHEMA,
    "landing_lines": layout(
        file_name=TEXT, line_no=LONG, file_month=TEXT, arrived_at=TIME, line_text=TEXT
    ),
    "ride_messages": MESSAGES_SCHEMA,
    "api_pages": API_PAGES_SCHEMA,
    "bike_points": layout(
        station_id=TEXT,
        fetched_at=TIME,
        modified_at=TIME,
        common_name=TEXT,
        lat=NUMBER,
        lon=NUMBER,
        additional_properties=ArrayType(layout(key=TEXT, value=TEXT)),
    ),
    "retail_transactions": RETAIL_LINES_SCHEMA,
    "flow_runs": layout(
        run_id=LONG,
        flow_namespace=TEXT,
        flow_name=TEXT,
        run_state=TEXT,
        started_at=TIME,
        ended_at=TIME,
    ),
}
