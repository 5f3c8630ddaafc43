"""Avro binary encoding for flat numeric records, without the optional ``spark-avro`` package.

Encoding and decoding are vectorized over Arrow batches. For other schemas, use
``pyspark.sql.avro.functions``, which has the same signatures.
"""

from __future__ import annotations

import json

import numpy as np
import pyarrow as pa
from pyspark.sql import Column
from pyspark.sql import functions as F

# Avro type -> (Spark type, little-endian NumPy dtype).
_AVRO_TYPES = {
    "int": ("int", "<i4"),
    "long": ("bigint", "<i8"),
    "float": ("float", "<f4"),
    "double": ("double", "<f8"),
}
# Maximum varint length for each integer type, at 7 data bits per byte.
_MAX_VARINT_BYTES = {"int": 5, "long": 10}


def _fields(avro_schema: str) -> dict[str, str]:
    fields = {
        field["name"]: field["type"] for field in json.loads(avro_schema)["fields"]
    }
    unsupported = [
        name for name, avro_type in fields.items() if str(avro_type) not in _AVRO_TYPES
    ]
    if unsupported:
        raise ValueError(
            f"fields that are not plain numbers need spark-avro: {unsupported}"
        )
    return fields


def get_spark_types(avro_schema: str) -> dict[str, str]:
    """Return the Spark type of each field in an Avro record schema."""
    return {
        name: _AVRO_TYPES[avro_type][0]
        for name, avro_type in _fields(avro_schema).items()
    }


def _encode_field(values: np.ndarray, avro_type: str) -> tuple[np.ndarray, np.ndarray]:
    """Return a byte matrix with one row per encoded value, and a mask of the bytes in use."""
    if avro_type not in _MAX_VARINT_BYTES:
        byte_matrix = values.astype(_AVRO_TYPES[avro_type][1])[:, None].view(np.uint8)
        return byte_matrix, np.ones(byte_matrix.shape, dtype=bool)
    signed = values.astype(np.int64)
    zigzag = ((signed << 1) ^ (signed >> 63)).view(np.uint64)
    shifted = zigzag[:, None] >> (
        7 * np.arange(_MAX_VARINT_BYTES[avro_type], dtype=np.uint64)
    )
    byte_mask = shifted > 0
    byte_mask[:, 0] = True
    return (shifted & 127).astype(np.uint8) | (
        (shifted > 127).astype(np.uint8) << 7
    ), byte_mask


def to_avro(record: Column, avro_schema: str) -> Column:
    """Encode a struct as Avro binary. Every schema field must be present and non-null."""
    fields = _fields(avro_schema)

    @F.arrow_udf("binary")
    def encode(records: pa.Array) -> pa.Array:
        encoded = [
            _encode_field(records.field(name).to_numpy(), avro_type)
            for name, avro_type in fields.items()
        ]
        byte_matrix, byte_mask = (np.hstack(arrays) for arrays in zip(*encoded))
        offsets = np.append(0, byte_mask.sum(axis=1).cumsum()).astype(np.int32)
        buffers = [None, pa.py_buffer(offsets), pa.py_buffer(byte_matrix[byte_mask])]
        return pa.Array.from_buffers(pa.binary(), len(records), buffers)

    return encode(record)


def _decode_field(
    data: np.ndarray, positions: np.ndarray, avro_type: str
) -> tuple[np.ndarray, np.ndarray]:
    """Return the value at each position and the next position, which is out of bounds if invalid."""
    dtype = np.dtype(_AVRO_TYPES[avro_type][1])
    width = _MAX_VARINT_BYTES.get(avro_type, dtype.itemsize)
    byte_matrix = data.take(positions[:, None] + np.arange(width), mode="clip")
    if avro_type not in _MAX_VARINT_BYTES:
        return byte_matrix.view(dtype)[:, 0], positions + width
    is_last_byte = byte_matrix < 128
    length = is_last_byte.argmax(axis=1) + 1
    bit_groups = np.where(
        np.arange(width) < length[:, None], byte_matrix & 127, 0
    ).astype(np.uint64)
    zigzag = (bit_groups << (7 * np.arange(width, dtype=np.uint64))).sum(axis=1)
    values = (zigzag >> 1).astype(np.int64) ^ -(zigzag & 1).astype(np.int64)
    is_valid = is_last_byte.any(axis=1) & (values.astype(dtype) == values)
    return values.astype(dtype), np.where(is_valid, positions + length, len(data))


def from_avro(payload: Column, avro_schema: str) -> Column:
    """Decode Avro binary to a struct, or null unless it is exactly one record of the schema."""
    fields = _fields(avro_schema)

    @F.arrow_udf(
        ", ".join(
            f"`{name}` {spark_type}"
            for name, spark_type in get_spark_types(avro_schema).items()
        )
    )
    def decode(payloads: pa.Array) -> pa.Array:
        packed = pa.concat_arrays([payloads.fill_null(b"").cast(pa.large_binary())])
        offsets = np.frombuffer(packed.buffers()[1], np.int64, len(packed) + 1)
        data = np.append(np.frombuffer(packed.buffers()[2], np.uint8), np.uint8(0))
        positions, columns = offsets[:-1], []
        for avro_type in fields.values():
            values, positions = _decode_field(data, positions, avro_type)
            columns.append(pa.array(values))
        return pa.StructArray.from_arrays(
            columns, list(fields), mask=pa.array(positions != offsets[1:])
        )

    return decode(payload)
