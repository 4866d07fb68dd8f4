"""Tests for framed Avro records against a plain Python reference decoder. The corrupt frames are synthetic."""

import random
import struct
from io import BytesIO

import pyarrow.parquet as pq

from tests.awkward_tables import EDGE_CASE_FRAMES
from tests.support import (
    to_multiset,
    crashes_before,
    write_parquet_file,
    frame,
    raises_injected_crash,
)
from warmjoin import Log, schemas
from warmjoin.functions.frames import encode_record
from warmjoin.operators.records import decode_frames
from warmjoin.streaming.landing import TOPICS, ingest_topics

LAYOUTS = {"events": (41, "ss"), "requests": (42, "s"), "responses": (43, "sdd")}


def read_field(stream: BytesIO, field_type: str):
    if field_type == "d":
        return {
            b"\0": lambda: None,
            b"\2": lambda: struct.unpack("<d", stream.read(8))[0],
        }[stream.read(1)]()
    varint_bytes = [stream.read(1)[0]]
    while varint_bytes[-1] > 127:
        varint_bytes.append(stream.read(1)[0])
    size, is_negative = divmod(
        sum(byte % 128 << 7 * index for index, byte in enumerate(varint_bytes)), 2
    )
    if (
        is_negative
        or len(varint_bytes) > 5
        or len(utf8_bytes := stream.read(size)) < size
    ):
        raise ValueError
    return utf8_bytes.decode()


def decode_payload(topic: str, data: bytes | None) -> tuple:
    """Decode a frame into (address, eventtype, lat, lng, error)."""
    schema_id, field_types = LAYOUTS.get(topic, (None, ""))
    if not data or len(data) < 5 or data[0] or int.from_bytes(data[1:5]) != schema_id:
        error = (
            "empty"
            if not data
            else "bad_header" if len(data) < 5 or data[0] else "unknown_schema"
        )
        return None, None, None, None, error
    stream = BytesIO(data[5:])
    try:
        values = [read_field(stream, field_type) for field_type in field_types]
    except (LookupError, ValueError, struct.error):
        return None, None, None, None, "bad_value"
    return (
        (values[0], None, *values[1:], None)
        if topic == "responses"
        else (*values, *[None] * 4)[:5]
    )


def test_double_encoding_round_trips(spark):
    rng = random.Random(0)
    fields = schemas.as_struct(TOPICS[2].fields)
    doubles = [
        None,
        0.0,
        -0.0,
        5e-324,
        -1.7976931348623157e308,
        float("inf"),
        float("-inf"),
        float("nan"),
    ]
    doubles += [struct.unpack("<d", rng.randbytes(8))[0] for _ in range(300)]
    rows = [("ä" * n, value, doubles[-n]) for n, value in enumerate(doubles)]
    frames_df = frame(spark, rows, TOPICS[2].fields).select(
        encode_record(fields, 43).alias("frame")
    )
    decoded_rows = decode_frames(frames_df, fields, 43).collect()
    assert repr([row[1:] for row in decoded_rows]) == repr(
        [(*row, None) for row in rows]
    )
    assert repr(
        [decode_payload("responses", row.frame)[2:4] for row in decoded_rows]
    ) == repr([row[1:] for row in rows])


def test_incremental_topic_ingestion_is_exactly_once_after_crash(
    spark, sample_tables, tmp_path
):
    sample_rows = [
        tuple(row.values())
        for row in pq.read_table(f"{sample_tables}/topic_records.parquet").to_pylist()
    ]
    response = b"\0\0\0\0\x2b\2a\2" + struct.pack("<d", 1.5) + b"\0"
    frames = [data and data.replace(b"\7", b"\x2a", 1) for data in EDGE_CASE_FRAMES]
    frames += [response[:size] for size in range(len(response) + 1)] + [
        response[:-1] + b"\4",
        response + b"more",
    ]
    edge_case_rows = [
        (-1, sample_rows[0][1], topic, 0, n, None, data)
        for topic in (*LAYOUTS, "other")
        for n, data in enumerate(frames)
    ]
    (input_dir := tmp_path / "topic_records.parquet").mkdir()

    write_parquet_file(
        input_dir / "0.parquet", sample_rows, schemas.TABLES["topic_records"]
    )
    with crashes_before("quarantine/batch_id=0"), raises_injected_crash():
        ingest_topics(spark, str(tmp_path), str(tmp_path / "out"))
    write_parquet_file(
        input_dir / "1.parquet", edge_case_rows, schemas.TABLES["topic_records"]
    )
    ingested_df = ingest_topics(spark, str(tmp_path), str(tmp_path / "out"))

    expected = [
        (*row[2:5], row[1], row[5], *decode_payload(row[2], row[6]))
        for row in sample_rows + edge_case_rows
    ]
    assert ingested_df.columns[5:] == ["address", "eventtype", "lat", "lng", "error"]
    assert to_multiset(ingested_df) == to_multiset(expected)
    quarantined_df = (
        Log(spark, str(tmp_path / "out/quarantine")).read().select("frame", "reason")
    )
    assert to_multiset(quarantined_df) == to_multiset(
        (row[6], error)
        for row, (*_, error) in zip(sample_rows + edge_case_rows, expected)
        if error
    )
