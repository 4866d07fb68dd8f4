"""Tests for column expressions against known values and plain Python. All addresses are synthetic."""

import math
import re
from datetime import datetime

import pytest
from hypothesis import given
from hypothesis import settings as hypothesis_settings
from hypothesis import strategies as st
from pyspark.sql import functions as F

from tests.support import frame, encode_request_frame, settings
from warmjoin.functions import addresses
from warmjoin.functions.coordinates import (
    EARTH_RADIUS_M,
    distance_m,
    is_valid_coordinate,
)
from warmjoin.functions.frames import encode_frame
from warmjoin.functions.keys import (
    normalize_key,
    qualify_query,
    compute_shard_id,
    unqualify_query,
)
from warmjoin.functions.numbers import parse_double
from warmjoin.functions.times import truncate_to_hour
from warmjoin.schemas import COORDINATES_SCHEMA

TEXT_COLUMN = "text"


def evaluate_expression(spark, expression, inputs) -> list:
    df = frame(spark, [(text,) for text in inputs], "text STRING")
    return [row[0] for row in df.select(expression).collect()]


def assert_maps(spark, expression, expected: dict) -> None:
    assert (
        dict(zip(expected, evaluate_expression(spark, expression, expected)))
        == expected
    )


def test_normalize_key_changes_only_case_and_ascii_whitespace(spark):
    expected = {
        " Große\t\tStraße\r\n1 ": "große straße 1",
        "\x0bÄ\x0cÖ": "ä ö",
        "a\xa0b": "a\xa0b",
        "U\u0308": "u\u0308",
        " \n": "",
        None: None,
    }
    assert_maps(spark, normalize_key(TEXT_COLUMN), expected)


@hypothesis_settings(max_examples=4, deadline=None, database=None, derandomize=True)
@given(st.lists(st.text(" \t\n\xa0aBÄß,1", max_size=12), min_size=30, max_size=60))
def test_normalize_key_is_idempotent(spark, inputs):
    expected = [re.sub(r"[ \t\n]+", " ", text).strip(" ").lower() for text in inputs]
    assert (
        evaluate_expression(spark, normalize_key(normalize_key(TEXT_COLUMN)), inputs)
        == expected
    )


def test_qualify_and_unqualify_query_round_trip(spark):
    inputs = ["", " Weg 1 ", "Weg 1,Germany", "📍"]
    assert evaluate_expression(spark, qualify_query(TEXT_COLUMN), inputs) == [
        text + ",Germany" for text in inputs
    ]
    assert (
        evaluate_expression(spark, unqualify_query(qualify_query(TEXT_COLUMN)), inputs)
        == inputs
    )


def test_unqualify_query_strips_only_exact_suffix(spark):
    inputs = ["Weg,germany", "Weg,Germany ", "Weg,Germany 2"]
    assert (
        evaluate_expression(spark, unqualify_query(F.col(TEXT_COLUMN)), inputs)
        == inputs
    )


def test_keys_are_distributed_across_all_shards(spark):
    assert set(
        evaluate_expression(
            spark, compute_shard_id(TEXT_COLUMN, 16), map(str, range(500))
        )
    ) == set(range(16))


def test_parse_double_accepts_only_finite_decimal_numbers(spark):
    valid_cases = {" 50.5 ": 50.5, "+5E1": 50.0, "-007": -7.0, "1e-999": 0.0}
    invalid_inputs = [
        None,
        "",
        "50,5",
        "50.",
        ".5",
        "1e999",
        "NaN",
        "Infinity",
        "5d",
        "0x1p3",
        "7\n",
        "\t7",
        "٥",
    ]
    assert_maps(
        spark,
        parse_double(F.col(TEXT_COLUMN)),
        valid_cases | dict.fromkeys(invalid_inputs),
    )


def test_encode_frame_uses_shortest_length_prefix(spark):
    inputs = ["", "ü", *("x" * size for size in (63, 64, 8191, 8192, 2**20))]
    assert evaluate_expression(spark, encode_frame(F.col(TEXT_COLUMN)), inputs) == [
        encode_request_frame(text) for text in inputs
    ]


def test_distance_m_computes_great_circle_distance(spark):
    pairs = [
        (50.0, 10.0, 50.0, 10.0),
        (0.0, 179.5, 0.0, -179.5),
        (20.0, 10.0, -20.0, -170.0),
    ]
    points_df = frame(spark, pairs, "a DOUBLE, b DOUBLE, c DOUBLE, d DOUBLE")
    distances = [
        row[0] for row in points_df.select(distance_m(*points_df.columns)).collect()
    ]
    assert distances == pytest.approx(
        [0, math.pi * EARTH_RADIUS_M / 180, math.pi * EARTH_RADIUS_M]
    )


def test_is_valid_coordinate_checks_inclusive_bounds(spark):
    points_df = frame(
        spark,
        [(-90.0, 180.0), (90.1, 0.0), (None, 0.0), (math.nan, 0.0)],
        COORDINATES_SCHEMA,
    )
    assert [row[0] for row in points_df.select(is_valid_coordinate()).collect()] == [
        True,
        False,
        False,
        False,
    ]


def test_truncate_to_hour_ignores_dst_in_session_time_zone(spark):
    with settings(spark, {"spark.sql.session.timeZone": "Europe/Berlin"}):
        dst_gap_df = frame(spark, [(datetime(2024, 3, 31, 2, 30),)], "ts TIMESTAMP_NTZ")
        assert dst_gap_df.select(truncate_to_hour("ts")).first()[0] == datetime(
            2024, 3, 31, 2
        )


def test_address_variants_parse_to_same_components(spark):
    variants = [
        "Mühlstraße 2, 22222 Neudorf",
        "MU\u0308HLSTR.\xa02,\t22222 NEUDORF,Germany",
        "?",
    ]
    simplified = evaluate_expression(
        spark, addresses.simplify_address(TEXT_COLUMN), variants
    )
    components = F.array(
        addresses.extract_street(TEXT_COLUMN),
        addresses.extract_postcode(TEXT_COLUMN),
        addresses.extract_town(TEXT_COLUMN),
    )
    assert evaluate_expression(spark, components, simplified) == [
        ["muhlstr", "22222", "neudorf"]
    ] * 2 + [[None] * 3]
