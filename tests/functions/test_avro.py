import json
import struct

import pytest
from pyspark.sql import functions as F

from tests.support import evaluate_expression, make_df
from tripline.functions.avro import from_avro, to_avro


def make_record_schema(**fields):
    field_specs = [
        {"name": name, "type": avro_type} for name, avro_type in fields.items()
    ]
    return json.dumps({"type": "record", "name": "Test", "fields": field_specs})


def encode_varint(number):
    remaining = 2 * number if number >= 0 else -2 * number - 1
    octets = []
    while remaining >= 128:
        remaining, low_bits = divmod(remaining, 128)
        octets.append(low_bits + 128)
    return bytes([*octets, remaining])


def test_encoding_matches_avro_spec_and_round_trips(spark):
    schema = make_record_schema(a="int", b="float", c="long", d="double")
    ints = [0, -1, 2, 63, 64, -65, 2**31 - 1, -(2**31)]
    records = [(n, n % 7 / 4, n * 2**32, n / 3) for n in ints]
    df = make_df(spark, "a int, b float, c bigint, d double", records)
    encoded_df = df.select(to_avro(F.struct(*df.columns), schema).alias("payload"))
    results = encoded_df.select(
        "payload", from_avro(F.col("payload"), schema)
    ).collect()
    assert results == [
        (
            encode_varint(a)
            + struct.pack("<f", b)
            + encode_varint(c)
            + struct.pack("<d", d),
            (a, b, c, d),
        )
        for a, b, c, d in records
    ]


def test_from_avro_returns_null_unless_payload_is_exactly_one_record(spark):
    payloads = [b"\x04", None, b"", b"\x80", b"\x04\x00", b"\xff\xff\xff\xff\x7f"]
    decoded = evaluate_expression(
        spark,
        from_avro(F.col("value"), make_record_schema(a="int")),
        "binary",
        payloads,
    )
    assert decoded == [(2,), *[None] * 5]


def test_rejects_unsupported_field_types(spark):
    with pytest.raises(ValueError, match="spark-avro"):
        from_avro(F.col("value"), make_record_schema(a=["null", "int"]))
