"""Validation and conversion of raw records. Invalid records are flagged and never fail the job."""

from collections.abc import Sequence
from functools import reduce
from operator import or_

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import StructField, StructType

from warmjoin.functions import frames
from warmjoin.functions.numbers import parse_double
from warmjoin.schemas import ADDRESS, as_struct

ERROR = "error"

# Spark type names allowed for optional JSON fields.
_STRING_TYPE_PATTERN = "^(VOID|STRING)"
_NUMERIC_TYPE_PATTERN = "^(VOID|BIGINT|DECIMAL|DOUBLE)"


def _with_column_no_inline(
    rows: DataFrame, output_col: str, value: Column
) -> DataFrame:
    """Add an expensive column. The generator stops Spark from inlining it into downstream filters."""
    return rows.select("*", F.explode(F.array(value)).alias(output_col))


def key_by(rows: DataFrame, key: Column, output_col: str = "record_key") -> DataFrame:
    """Add the key used to cache and route each record, keeping the record's columns."""
    return rows.withColumn(output_col, key)


def decode_records(
    lines: DataFrame,
    json_col: str,
    required_fields: Sequence[str],
    optional_fields: Sequence[StructField] = (),
) -> DataFrame:
    """Parse each line as exactly one strict JSON object whose ``required_fields`` are strings.

    ``optional_fields`` are strings or numbers that may be null or missing. Adds all these fields and
    ``error``: null, or the first of ``empty``, ``malformed``, ``missing_field`` and ``wrong_type``
    that applies. The fields of an invalid line are null.
    """
    line = F.col(json_col)
    # Spark's parser stops after the first value. Parse ``[<line>, <hash of line>]`` to detect
    # trailing content: the hash is the second element only if nothing follows the object.
    sentinel = F.xxhash64(line)
    wrapped = F.concat(
        F.lit("["), line, F.lit(","), sentinel.cast("string"), F.lit("]")
    )
    parsed = _with_column_no_inline(lines, "_json", F.try_parse_json(wrapped))
    is_single_value = F.try_variant_get("_json", "$[1]", "bigint").eqNullSafe(sentinel)

    def get_field_type(name: str) -> Column:
        return F.coalesce(
            F.schema_of_variant(F.try_variant_get("_json", f"$[0].{name}", "variant")),
            F.lit("VOID"),
        )

    typed = parsed.withColumn("_kinds", F.array(*map(get_field_type, required_fields)))
    type_mismatches = (
        ~get_field_type(f.name).rlike(
            _STRING_TYPE_PATTERN if frames.is_string_field(f) else _NUMERIC_TYPE_PATTERN
        )
        for f in optional_fields
    )
    error = (
        F.when(line.isNull() | line.rlike(r"\A[ \t\r\n]*\z"), "empty")
        .when(~(is_single_value & line.rlike(r"\A[ \t\r\n]*\{")), "malformed")
        .when(F.array_contains("_kinds", "VOID"), "missing_field")
        .when(
            reduce(
                or_, type_mismatches, F.size(F.array_remove("_kinds", "STRING")) > 0
            ),
            "wrong_type",
        )
    )
    is_valid = F.col(ERROR).isNull()
    field_types = dict.fromkeys(required_fields, "string") | {
        f.name: f.dataType.simpleString() for f in optional_fields
    }
    field_exprs = {
        f: F.when(is_valid, F.try_variant_get("_json", f"$[0].{f}", dtype))
        for f, dtype in field_types.items()
    }
    validated = _with_column_no_inline(typed, ERROR, error)
    return validated.withColumns(field_exprs).select(
        *lines.columns, *field_types, ERROR
    )


def _decode_field(rows: DataFrame, field: StructField) -> DataFrame:
    """Decode one field of ``frame`` at offset ``_at``, then advance the offset, or null it on error."""
    frame = F.col("frame")
    offset = F.col("_at")
    value = F.col(field.name)
    union_branch = F.substring(frame, offset + 1, 1)
    rows = rows.withColumn(
        "_from",
        (
            F.when(union_branch == F.lit(frames.VALUE_BRANCH), offset + 1)
            if field.nullable
            else offset
        ),
    )
    start = F.col("_from")
    if frames.is_string_field(field):
        rows = rows.withColumn("_raw", frames.read_length_prefix(frame, start))
        rows = rows.withColumn("_raw", frames.decode_string_span(F.col("_raw"), start))
        decoded = frames.decode_string(frame, F.col("_raw"))
        end = F.col("_raw.offset") + F.col("_raw.size")
    else:
        rows = rows.withColumn("_raw", frames.read_double_bits(frame, start))
        decoded = frames.bits_to_double(F.col("_raw"))
        end = start + frames.DOUBLE_BYTES
    next_offset = F.when(value.isNotNull(), end.cast("int"))
    if field.nullable:
        next_offset = next_offset.when(
            union_branch == F.lit(frames.NULL_BRANCH), offset + 1
        )
    return _with_column_no_inline(rows, field.name, decoded).withColumn(
        "_at", next_offset
    )


def decode_frames(
    records: DataFrame, schema: StructType | str, schema_id: int
) -> DataFrame:
    """Decode each record's ``frame`` into the ``schema`` fields, which are all null if ``error`` is set.

    The errors are ``empty``, ``bad_header``, ``unknown_schema`` and ``bad_value``. Trailing bytes
    after a complete record are ignored.
    """
    schema, header_error = as_struct(schema), frames.get_header_error(
        F.col("frame"), schema_id
    )
    decoded = reduce(
        _decode_field,
        schema,
        records.withColumn("_at", F.when(header_error.isNull(), frames.HEADER_BYTES)),
    )
    is_valid = F.col("_at").isNotNull()
    error = F.when(~is_valid, F.coalesce(header_error, F.lit("bad_value"))).alias(ERROR)
    return decoded.select(
        *records.columns,
        *(F.when(is_valid, F.col(f)).alias(f) for f in schema.names),
        error,
    )


def decode_requests(
    requests: DataFrame, schema_id: int = frames.REQUEST_SCHEMA_ID
) -> DataFrame:
    """Decode the ``address`` from each request's ``frame``, setting ``error`` on failure.

    The errors are ``empty``, ``bad_header``, ``unknown_schema`` and ``bad_string``.
    """
    frame = F.col("frame")
    header_error = frames.get_header_error(frame, schema_id)
    with_span = requests.withColumn("_count", frames.read_length_prefix(frame))
    with_span = with_span.withColumn(
        "_span", frames.decode_string_span(F.col("_count"))
    )
    address = F.when(header_error.isNull(), frames.decode_string(frame, F.col("_span")))
    error = F.when(
        F.col(ADDRESS).isNull(), F.coalesce(header_error, F.lit("bad_string"))
    )
    return _with_column_no_inline(with_span, ADDRESS, address).select(
        *requests.columns, ADDRESS, error.alias(ERROR)
    )


def encode_requests(
    misses: DataFrame, key: str, seq_col: str, schema_id: int = frames.REQUEST_SCHEMA_ID
) -> DataFrame:
    """Encode each row as a request log record, omitting the event payload."""
    return misses.select(
        F.col(seq_col).alias("seq"),
        "ts",
        F.col(key).alias("record_key"),
        frames.encode_frame(F.col(key), schema_id).alias("frame"),
    )


def quarantine(decoded: DataFrame) -> tuple[DataFrame, DataFrame]:
    """Split decoded records into valid records and invalid records with their ``reason``."""
    is_valid = F.col(ERROR).isNull()
    invalid = decoded.filter(~is_valid).withColumnRenamed(ERROR, "reason")
    return decoded.filter(is_valid).drop(ERROR), invalid


def coerce_fields(rows: DataFrame, numeric_cols: Sequence[str]) -> DataFrame:
    """Convert string columns to doubles, setting ``failed`` where a non-null value cannot be parsed."""
    converted = {name: parse_double(F.col(name)) for name in numeric_cols}
    parse_failures = (
        F.col(name).isNotNull() & number.isNull() for name, number in converted.items()
    )
    return rows.withColumns({**converted, "failed": reduce(or_, parse_failures)})
