"""Tests for decoding raw records. The corrupt lines and frames are synthetic."""

from tests.support import ts_at, to_multiset, frame, encode_request_frame
from warmjoin.operators.records import (
    decode_records,
    decode_requests,
    encode_requests,
    quarantine,
)
from warmjoin.schemas import EVENT_FIELDS

VALID_LINE = '{"address":"a","eventtype":"f"}'

VALID_LINES = {
    VALID_LINE: ("a", "f"),
    '\n{ "eventtype": "", "x": {"address": 1}, "\\u0061ddress": "\\u00fc\\n" } ': (
        "ü\n",
        "",
    ),
    '{"address":"5","eventtype":"null","big":1e999}': ("5", "null"),
}

INVALID_LINES = {
    None: "empty",
    " \t\r\n": "empty",
    "null": "malformed",
    f"[{VALID_LINE}]": "malformed",
    VALID_LINE[:-1]: "malformed",
    VALID_LINE + VALID_LINE: "malformed",
    VALID_LINE + "]": "malformed",
    VALID_LINE + ",1": "malformed",
    VALID_LINE.replace('"', "'"): "malformed",
    VALID_LINE.replace("}", ",}"): "malformed",
    '{"Address":"a","eventtype":"f"}': "missing_field",
    '{"address":5,"eventtype":null}': "missing_field",
    '{"address":5,"eventtype":"f"}': "wrong_type",
    '{"address":"a","eventtype":{}}': "wrong_type",
}

HEADER = b"\0\0\0\0\7"

FRAMES = {
    encode_request_frame(""): ("", None),
    encode_request_frame("Mühle") + b"\xff": ("Mühle", None),
    HEADER + b"\x82\x80\x80\x80\0a": ("a", None),
    None: (None, "empty"),
    b"": (None, "empty"),
    HEADER[:4]: (None, "bad_header"),
    VALID_LINE.encode(): (None, "bad_header"),
    b"\0\0\0\1\7\2a": (None, "unknown_schema"),
    HEADER: (None, "bad_string"),
    HEADER + b"\x80": (None, "bad_string"),
    HEADER + b"\1a": (None, "bad_string"),
    HEADER + b"\4a": (None, "bad_string"),
    HEADER + b"\x82\x80\x80\x80\x80\0a": (None, "bad_string"),
    HEADER + b"\xfe\xff\xff\xff\x7fa": (None, "bad_string"),
    encode_request_frame(b"\xed\xa0\x80"): (None, "bad_string"),
}


def test_each_line_is_decoded_or_quarantined_with_reason(spark):
    lines_df = frame(
        spark, [(line,) for line in [*VALID_LINES, *INVALID_LINES]], "line STRING"
    )
    valid_df, quarantined_df = quarantine(
        decode_records(lines_df, "line", EVENT_FIELDS)
    )
    assert {
        row.line: (row.address, row.eventtype) for row in valid_df.collect()
    } == VALID_LINES
    assert {row.line: row.reason for row in quarantined_df.collect()} == INVALID_LINES


def test_each_frame_decodes_to_address_or_error(spark):
    decoded_df = decode_requests(
        frame(spark, [(raw,) for raw in FRAMES], "frame BINARY")
    )
    assert {
        row.frame: (row.address, row.error) for row in decoded_df.collect()
    } == FRAMES


def test_request_encoding_round_trips(spark):
    cache_misses = [
        (seq, ts_at(seq), text)
        for seq, text in enumerate(["", " ", "\0", "📍" * 40, "ü" * 9000])
    ]
    requests_df = encode_requests(
        frame(spark, cache_misses, "id BIGINT, ts TIMESTAMP_NTZ, key STRING"),
        "key",
        "id",
    )
    assert to_multiset(
        decode_requests(requests_df).select("seq", "ts", "address")
    ) == to_multiset(cache_misses)
