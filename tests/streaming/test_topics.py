import json
import struct
from datetime import UTC
from pathlib import Path
from unittest.mock import Mock

from pyspark.sql.types import BinaryType

from tests.builders import NOON, ride, trip
from tests.support import as_multiset, create_data_dir, make_df
from tripline.plans.streams import publishing
from tripline.schemas import YELLOW_TRIPS_SCHEMA
from tripline.sources import files
from tripline.streaming.topics import KafkaTopic, from_kafka_records, to_kafka_records

NOON_MILLIS = json.loads(ride())["tpep_pickup_datetime"]


def test_published_trips_round_trip_with_explicit_null_fields(spark, tmp_path):
    trips = [trip(total_amount=0.1 + 0.2)] * 2 + [{"file_month": "2020-03"}]
    messages_df = publishing.publish_trips_to_topic(
        spark, create_data_dir(tmp_path, yellow_trips=trips)
    )
    assert as_multiset(messages_df.drop("msg_value")) == as_multiset(
        [("rides", None, 1, 2, 2.0, 0.1 + 0.2, NOON_MILLIS)] * 2
        + [("rides", *[None] * 6)]
    )
    field_names = [json.loads(row.msg_value).keys() for row in messages_df.collect()]
    assert field_names == [json.loads(ride()).keys()] * 3


def test_publish_supports_message_key_and_delimited_format(spark, output):
    trips_df = make_df(
        spark, YELLOW_TRIPS_SCHEMA, [trip(vendorid=4, dolocationid=None)]
    )
    publishing.publish_rides(trips_df, output, key="vendorid", value_format="delimited")
    messages = output.read().select("msg_key", "msg_value").collect()
    assert messages == [("4", f"1, , 2.0, 12.5, {NOON_MILLIS}")]


def test_offsets_increase_without_listing_log_and_after_offset_file_truncation(
    spark, output, monkeypatch
):
    def publish(value):
        output.publish(
            make_df(spark, "msg_key string, msg_value string", [(None, value)])
        )

    publish("a")
    with monkeypatch.context() as patch:
        for func_name in ("list_folder", "any_entry"):
            patch.setattr(
                files, func_name, Mock(side_effect=AssertionError("the log was listed"))
            )
        publish("b")
    (offset_file,) = Path(output.path).glob("_next_offset*")
    files.write_text(spark, str(offset_file), offset_file.read_text()[:2])
    publish("c")
    offsets = [row.msg_offset for row in output.read().orderBy("msg_value").collect()]
    assert len(offsets) == 3 and offsets == sorted(set(offsets))


def test_avro_rides_round_trip(spark, tmp_path):
    trips = [trip(vendorid=2, passenger_count=-1), trip(total_amount=None)]
    messages_df = publishing.publish_avro_rides(
        spark, create_data_dir(tmp_path, yellow_trips=trips)
    )
    expected_value = (
        b"\x04\x01" + struct.pack("<f", 2.0) + b"\x02" + struct.pack("<f", 12.5)
    )
    assert messages_df.collect() == [("04", expected_value.hex(), 2, -1, 2.0, 1, 12.5)]


def test_trips_violating_avro_schema_are_quarantined(spark, output, target):
    trips_df = make_df(
        spark,
        YELLOW_TRIPS_SCHEMA,
        [trip(), trip(vendorid=2**31), trip(payment_type=None)],
    )
    assert publishing.publish_avro(trips_df, output, target) == 2
    assert publishing.decode_avro_rides(output.read(BinaryType())).first().key == (1,)


def test_converts_from_and_to_kafka_records(spark):
    schema = """key binary, value binary, topic string, partition int, offset bigint,
        timestamp timestamp, headers array<struct<key: string, value: binary>>"""
    headers = [("schema_version", b"1"), ("schema_version", b"2")]
    kafka_df = make_df(
        spark, schema, [(None, b"{}", "t", 3, 7, NOON.replace(tzinfo=UTC), headers)]
    )
    records_df = from_kafka_records(kafka_df)
    assert records_df.collect() == [
        ("t", 3, 7, NOON, None, "{}", 2, {"schema_version": "2"})
    ]
    assert to_kafka_records(records_df).collect() == [(None, "{}", headers[1:])]


def test_kafka_start_options(spark):
    topic = KafkaTopic(spark, "broker.example:9092", "rides")
    assert topic.start_options("latest") == {"startingOffsets": "latest"}
    assert topic.start_options(NOON)["startingTimestamp"] == str(NOON_MILLIS)
