"""Encode and decode the wire format of requests and other broker records.

A frame consists of a zero magic byte, a four-byte big-endian schema ID, and the record's fields in
Avro binary encoding. A string is a zigzag varint length prefix followed by that many UTF-8 bytes.
A double is eight little-endian bytes. A nullable field starts with a union branch byte: 0 if it is
null, or 2 if a value follows.
"""

from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql.types import StructField, StructType

REQUEST_SCHEMA_ID = 7
HEADER_BYTES = 5
DOUBLE_BYTES = 8
NULL_BRANCH, VALUE_BRANCH = b"\x00", b"\x02"
_MAX_VARINT_BYTES = 5
_VARINT_CONTINUATION_BIT = 0x80
_VARINT_PAYLOAD_MASK = 0x7F

# Bit layout of an IEEE 754 double.
_FRACTION_BITS = 52
_EXPONENT_MASK = 0x7FF
_EXPONENT_BIAS = 1023


def build_frame_header(schema_id: int) -> bytes:
    """Return the frame header: the magic byte followed by the schema ID."""
    return b"\x00" + schema_id.to_bytes(4, "big")


def is_string_field(field: StructField) -> bool:
    """Return True for a string field and False for a double. Raise ``ValueError`` for other types."""
    if (type_name := field.dataType.simpleString()) not in ("string", "double"):
        raise ValueError(
            f"a frame carries strings and doubles, but {field.name} is of type {type_name}"
        )
    return type_name == "string"


def _reverse_bytes(double_bytes: Column) -> Column:
    return F.concat(
        *(F.substring(double_bytes, pos, 1) for pos in range(DOUBLE_BYTES, 0, -1))
    )


def _encode_string(text: Column) -> Column:
    zigzag = F.octet_length(text).cast("long") * 2
    hex_bytes = []
    for index in range(_MAX_VARINT_BYTES):
        remaining = F.shiftright(zigzag, 7 * index)
        byte = remaining.bitwiseAND(_VARINT_PAYLOAD_MASK) + F.when(
            remaining > _VARINT_PAYLOAD_MASK, _VARINT_CONTINUATION_BIT
        ).otherwise(0)
        hex_byte = F.lpad(F.hex(byte), 2, "0")
        hex_bytes.append(F.when(remaining > 0, hex_byte) if index else hex_byte)
    return F.concat(F.unhex(F.concat_ws("", *hex_bytes)), text.cast("binary"))


def _encode_double(number: Column) -> Column:
    bits = F.reflect(F.lit("java.lang.Double"), F.lit("doubleToLongBits"), number).cast(
        "long"
    )
    return F.unhex(
        F.regexp_replace(
            F.lpad(F.hex(bits), 16, "0"), "(..)" * DOUBLE_BYTES, "$8$7$6$5$4$3$2$1"
        )
    )


def encode_frame(text: Column, schema_id: int = REQUEST_SCHEMA_ID) -> Column:
    """Encode ``text`` as a single-field frame, using the shortest possible length prefix."""
    return F.concat(F.lit(build_frame_header(schema_id)), _encode_string(text))


def encode_record(schema: StructType, schema_id: int) -> Column:
    """Encode the columns in ``schema`` as a frame. Return null if a required field is null."""
    parts = [F.lit(build_frame_header(schema_id))]
    for field in schema:
        value = F.col(field.name)
        encoded = (
            _encode_string(value) if is_string_field(field) else _encode_double(value)
        )
        encoded_union = F.when(value.isNull(), F.lit(NULL_BRANCH)).otherwise(
            F.concat(F.lit(VALUE_BRANCH), encoded)
        )
        parts.append(encoded_union if field.nullable else encoded)
    return F.concat(*parts)


def get_header_error(
    frame: Column, schema_id: int | None = REQUEST_SCHEMA_ID
) -> Column:
    """Validate the frame header against ``schema_id``. Return an error code, or null if it is valid."""
    size = F.coalesce(F.length(frame), F.lit(0))
    expected = b"" if schema_id is None else build_frame_header(schema_id)
    return (
        F.when(size == 0, "empty")
        .when(
            (size < HEADER_BYTES) | (F.substring(frame, 1, 1) != F.lit(b"\x00")),
            "bad_header",
        )
        .when(F.substring(frame, 1, HEADER_BYTES) != F.lit(expected), "unknown_schema")
    )


def read_length_prefix(frame: Column, offset: Column | int = HEADER_BYTES) -> Column:
    """Read five bytes at ``offset`` as a big-endian long, for :func:`decode_string_span`.

    Short frames are padded with continuation bytes, so a truncated varint remains unterminated.
    """
    padded = F.concat(
        F.substring(frame, offset + 1, _MAX_VARINT_BYTES),
        F.lit(bytes([_VARINT_CONTINUATION_BIT] * _MAX_VARINT_BYTES)),
    )
    return F.conv(F.hex(F.substring(padded, 1, _MAX_VARINT_BYTES)), 16, 10).cast("long")


def decode_string_span(
    length_prefix: Column, offset: Column | int = HEADER_BYTES
) -> Column:
    """Return the string's ``(offset, size)``, or null if its length varint is unterminated or negative."""
    span, zigzag = None, F.lit(0).cast("long")
    for index in range(_MAX_VARINT_BYTES):
        byte = F.shiftright(length_prefix, 8 * (_MAX_VARINT_BYTES - 1 - index))
        zigzag = zigzag + F.shiftleft(byte.bitwiseAND(_VARINT_PAYLOAD_MASK), 7 * index)
        is_last = byte.bitwiseAND(_VARINT_CONTINUATION_BIT) == 0
        start = F.lit(offset + index + 1)
        size = F.shiftright(zigzag, 1)
        candidate_span = F.when(
            zigzag % 2 == 0, F.struct(start.alias("offset"), size.alias("size"))
        )
        span = (
            F.when(is_last, candidate_span)
            if span is None
            else span.when(is_last, candidate_span)
        )
    return span


def decode_string(frame: Column, span: Column) -> Column:
    """Decode the string at ``span``. Return null if it is truncated or is not valid UTF-8."""
    raw = frame.substr(span["offset"] + 1, span["size"].try_cast("int"))
    in_bounds = span["offset"] + span["size"] <= F.length(frame)
    return F.when(in_bounds, F.try_validate_utf8(raw.cast("string")))


def read_double_bits(frame: Column, offset: Column) -> Column:
    """Read eight bytes at ``offset`` as a long, for :func:`bits_to_double`. Return null if truncated."""
    hex_digits = F.hex(_reverse_bytes(F.substring(frame, offset + 1, DOUBLE_BYTES)))
    return F.when(
        offset + DOUBLE_BYTES <= F.length(frame),
        F.conv(hex_digits, 16, -10).cast("long"),
    )


def bits_to_double(bits: Column) -> Column:
    """Convert an IEEE 754 bit pattern to a double. Scaling by a power of two loses no precision."""
    exponent = F.shiftright(bits, _FRACTION_BITS).bitwiseAND(_EXPONENT_MASK)
    fraction = bits.bitwiseAND(2**_FRACTION_BITS - 1)
    scale = F.pow(2.0, F.greatest(exponent, F.lit(1)) - _EXPONENT_BIAS - _FRACTION_BITS)
    magnitude = (
        F.when(
            exponent == _EXPONENT_MASK,
            F.when(fraction == 0, float("inf")).otherwise(float("nan")),
        )
        .when(exponent == 0, fraction * scale)
        .otherwise((fraction + 2**_FRACTION_BITS) * scale)
    )
    return F.when(bits < 0, -magnitude).otherwise(magnitude)
