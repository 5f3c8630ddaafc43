"""Publishing trip tables as messages."""

from __future__ import annotations

import json
import logging
from functools import partial, reduce
from operator import and_

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import BinaryType

from tripline.functions.avro import from_avro, get_spark_types, to_avro
from tripline.functions.times import epoch_millis
from tripline.plans.streams.messages import RIDE_SCHEMA
from tripline.schemas import LONG, layout, get_column_types
from tripline.session import run_concurrently, new_scratch_path
from tripline.sources.dataset import read_table
from tripline.sources.tables import store
from tripline.streaming.codecs import encode_messages
from tripline.streaming.topics import FolderTopic, Topic

log = logging.getLogger(__name__)


def _build_avro_schema(name: str, **fields: str) -> str:
    avro_fields = [
        {"name": field, "type": avro_type} for field, avro_type in fields.items()
    ]
    return json.dumps({"type": "record", "name": name, "fields": avro_fields})


RIDE_KEY_SCHEMA = _build_avro_schema("RideKey", vendor_id="int")
RIDE_VALUE_SCHEMA = _build_avro_schema(
    "Ride",
    vendor_id="int",
    passenger_count="int",
    trip_distance="float",
    payment_type="int",
    total_amount="float",
)


def publish_rides(
    trips: DataFrame, topic: Topic, key: str | None = None, value_format: str = "json"
) -> None:
    """Publish each yellow trip as a ``json`` or ``delimited`` message, optionally keyed by a column."""
    renamed = trips.withColumnsRenamed(
        {name.lower(): name for name in RIDE_SCHEMA.names}
    )
    rides = renamed.withColumn(
        "tpep_pickup_datetime", epoch_millis(F.col("tpep_pickup_datetime"))
    )
    topic.publish(encode_messages(rides, key, RIDE_SCHEMA.names, value_format))


def publish_avro(trips: DataFrame, topic: Topic, misfits: str) -> int:
    """Publish yellow trips as Avro, keyed by vendor, and return the number of rejected trips.

    The schema has no nullable fields and uses 32-bit integers. Trips that do not conform to it are
    written to the quarantine table at ``misfits``, overwriting its contents.
    """
    trips = trips.withColumnRenamed("vendorid", "vendor_id")
    fields = {
        name: F.col(name).try_cast(data_type)
        for name, data_type in get_spark_types(RIDE_VALUE_SCHEMA).items()
    }
    is_valid = reduce(and_, (value.isNotNull() for value in fields.values()))
    messages = (
        trips.filter(is_valid)
        .withColumns(fields)
        .select(
            to_avro(F.struct("vendor_id"), RIDE_KEY_SCHEMA).alias("msg_key"),
            to_avro(F.struct(*fields), RIDE_VALUE_SCHEMA).alias("msg_value"),
        )
    )
    _, rejected_count = run_concurrently(
        trips.sparkSession,
        [
            partial(topic.publish, messages),
            lambda: store(trips.filter(~is_valid), misfits).count(),
        ],
    )
    if rejected_count:
        log.warning(
            "%d trips do not fit the Avro schema; they are in %s",
            rejected_count,
            misfits,
        )
    return rejected_count


def decode_avro_rides(records: DataFrame) -> DataFrame:
    """Decode binary records into ``key`` and ``ride`` structs, which are null if decoding fails."""
    return records.withColumns(
        {
            "key": from_avro(F.col("msg_key"), RIDE_KEY_SCHEMA),
            "ride": from_avro(F.col("msg_value"), RIDE_VALUE_SCHEMA),
        }
    )


def publish_trips_to_topic(spark: SparkSession, data_dir: str) -> DataFrame:
    """Publish all yellow trips as JSON, then read the messages back and decode them."""
    topic = FolderTopic(spark, new_scratch_path(spark, "topics"), "rides")
    publish_rides(read_table(spark, data_dir, "yellow_trips"), topic)
    payload_schema = layout(
        **get_column_types(RIDE_SCHEMA) | {"tpep_pickup_datetime": LONG}
    )
    renames = {name: name.lower() for name in payload_schema.names} | {
        "tpep_pickup_datetime": "pickup_millis"
    }
    return (
        topic.read()
        .withColumn("ride", F.from_json("msg_value", payload_schema))
        .select("topic", "msg_key", "msg_value", "ride.*")
        .withColumnsRenamed(renames)
    )


def publish_avro_rides(spark: SparkSession, data_dir: str) -> DataFrame:
    """Publish the yellow trips as Avro and return the hex-encoded messages with decoded fields."""
    output_dir = new_scratch_path(spark, "avro-rides")
    topic = FolderTopic(spark, f"{output_dir}/topic", "rides_avro")
    publish_avro(
        read_table(spark, data_dir, "yellow_trips"), topic, f"{output_dir}/misfits"
    )
    return decode_avro_rides(topic.read(BinaryType())).select(
        F.lower(F.hex("msg_key")).alias("key_hex"),
        F.lower(F.hex("msg_value")).alias("value_hex"),
        "ride.*",
    )
