"""Ride message schemas, decoders and helpers for replaying recorded topics."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tripline.functions.parsing import parse_epoch_millis, parse_time
from tripline.schemas import GREEN_TRIPS_SCHEMA, NUMBER, TEXT, TIME, LONG, layout
from tripline.session import is_local_mode, new_scratch_path
from tripline.sources.dataset import get_table_path
from tripline.streaming.codecs import MessageSchema, decode_json
from tripline.streaming.runs import StreamRun
from tripline.streaming.topics import FolderTopic

POSITION_COLUMNS = ("partition_id", "msg_offset")

# The pickup time is in epoch milliseconds.
RIDE_SCHEMA = layout(
    PULocationID=LONG,
    DOLocationID=LONG,
    trip_distance=NUMBER,
    total_amount=NUMBER,
    tpep_pickup_datetime=TEXT,
)

DROPOFF_SCHEMA = layout(VendorID=TEXT, payment_type=TEXT, tpep_dropoff_datetime=TIME)

PICKUP_SCHEMA = layout(PULocationID=LONG, tpep_pickup_datetime=TIME)

DELIMITED_RIDE_SCHEMA = layout(
    vendor_id=LONG,
    tpep_pickup_datetime=TIME,
    tpep_dropoff_datetime=TIME,
    passenger_count=LONG,
    trip_distance=NUMBER,
    payment_type=LONG,
    total_amount=NUMBER,
)

# Green rides use the trip file schema, with mixed-case ID field names and timestamps as strings.
_SOURCE_FIELD_NAMES = {
    n.lower(): n for n in ("VendorID", "RatecodeID", "PULocationID", "DOLocationID")
}
GREEN_RIDE_SCHEMA = layout(
    **{
        _SOURCE_FIELD_NAMES.get(field.name, field.name): (
            TEXT if field.dataType == TIME else field.dataType
        )
        for field in GREEN_TRIPS_SCHEMA
    }
)

_COMMON_RIDE_FIELDS = {"passenger_count": LONG, "trip_distance": NUMBER}

RIDE_SCHEMAS_BY_VERSION = {
    1: MessageSchema({"vendor_id": TEXT, **_COMMON_RIDE_FIELDS}),
    2: MessageSchema(
        {"vendorId": TEXT, **_COMMON_RIDE_FIELDS, "pu_location_id": LONG},
        defaults={"pu_location_id": None},
        renames={"vendorId": "vendor_id"},
    ),
    3: MessageSchema(
        {"vendorId": LONG, **_COMMON_RIDE_FIELDS}, renames={"vendorId": "vendor_id"}
    ),
}

CURRENT_RIDE_SCHEMA = MessageSchema(
    {"vendor_id": TEXT, **_COMMON_RIDE_FIELDS, "pu_location_id": LONG},
    defaults={"pu_location_id": None},
)


def decode_rides(records: DataFrame) -> DataFrame:
    """Decode the ``RIDE_SCHEMA`` fields, parsing the pickup time into ``pickup_datetime``."""
    pickup_time = parse_epoch_millis(F.col("tpep_pickup_datetime"))
    rides = decode_json(records, RIDE_SCHEMA).withColumn("pickup_datetime", pickup_time)
    return rides.drop("tpep_pickup_datetime")


def decode_green_rides(records: DataFrame) -> DataFrame:
    """Decode the ``GREEN_RIDE_SCHEMA`` fields and add the parsed ``pickup_timestamp``."""
    pickup_time = parse_time(F.col("lpep_pickup_datetime"))
    return decode_json(records, GREEN_RIDE_SCHEMA).withColumn(
        "pickup_timestamp", pickup_time
    )


def get_recorded_topic(spark: SparkSession, data_dir: str, name: str) -> FolderTopic:
    """Return the named topic from the message log in ``data_dir``."""
    return FolderTopic(spark, get_table_path(data_dir, "ride_messages"), name)


def create_backfill_run(spark: SparkSession, label: str) -> tuple[str, StreamRun]:
    """Return a new output directory and a run config that processes all available data and stops."""
    output_dir = new_scratch_path(spark, label)
    # Each state partition commits its own files, so one partition per core works best in local mode.
    num_partitions = (
        spark.sparkContext.defaultParallelism if is_local_mode(spark) else None
    )
    return output_dir, StreamRun(f"{output_dir}/checkpoint", partitions=num_partitions)
