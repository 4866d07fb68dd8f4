"""Avro logs that are written and read with an explicit record schema."""

import json
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.types import StructField

from warmjoin.functions.coordinates import is_complete
from warmjoin.schemas import as_struct
from warmjoin.sources.store import Log

# The class ships with Spark; only the short name "avro" needs the spark-avro package.
AVRO_FORMAT = "org.apache.spark.sql.avro.AvroFileFormat"

# Maps each supported Spark type to its Avro type.
_AVRO_TYPES = {
    "boolean": "boolean",
    "int": "int",
    "bigint": "long",
    "double": "double",
    "string": "string",
    "binary": "bytes",
    "timestamp_ntz": {"type": "long", "logicalType": "local-timestamp-micros"},
}


@dataclass(frozen=True)
class RecordSchema:
    """A flat record schema. ``NOT NULL`` fields are required; the others default to null."""

    name: str
    ddl: str

    @property
    def fields(self) -> list[str]:
        """All field names, in schema order."""
        return as_struct(self.ddl).fieldNames()

    @property
    def required(self) -> list[str]:
        """The names of the non-nullable fields."""
        return [field.name for field in as_struct(self.ddl) if not field.nullable]

    def to_json(self) -> str:
        """Return the Avro schema as a JSON string."""
        fields = [_avro_field(field) for field in as_struct(self.ddl)]
        return json.dumps({"type": "record", "name": self.name, "fields": fields})


def _avro_field(field: StructField) -> dict:
    avro_type = _AVRO_TYPES[field.dataType.simpleString()]
    if field.nullable:
        return {"name": field.name, "type": ["null", avro_type], "default": None}
    return {"name": field.name, "type": avro_type}


def avro_log(spark: SparkSession, path: str, schema: RecordSchema) -> Log:
    """Return a log backed by Avro files. Appending a null in a required field fails."""
    options = {"avroSchema": schema.to_json()}
    return Log(spark, path, schema.ddl, file_format=AVRO_FORMAT, options=options)


def write_avro(
    df: DataFrame,
    path: str,
    schema: RecordSchema,
    position_col: str,
    among: Column | None = None,
) -> DataFrame:
    """Append new rows that conform to ``schema``, and return the rows with a null in a required field.

    A row is new if its ``position_col`` exceeds the log's high-water mark. ``among`` filters the
    records used to compute that mark, for example to a single source.
    """
    is_valid = is_complete(schema.required)
    valid_df = df.filter(is_valid).select(schema.fields)
    avro_log(df.sparkSession, path, schema).append_newer(valid_df, position_col, among)
    return df.filter(~is_valid)


def read_avro(spark: SparkSession, path: str, schema: RecordSchema) -> DataFrame:
    """Read a log using ``schema``. Optional fields missing from a file's writer schema are null."""
    return avro_log(spark, path, schema).read()
