"""File extract and load: Parquet, delimited text and JSON lines under declared schemas.

Text formats lose information with default options, so the reader and writer
here pin them down: timestamps keep microseconds, quoted fields may span
lines, surrounding spaces are kept, and a malformed record is kept whole in a
corrupt-record column instead of being dropped or half-filled silently.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.types import StringType, StructField, StructType

CORRUPT_COLUMN = "_corrupt_record"
# Timestamp layout for text files: ISO date and time with microseconds.
TIMESTAMP_FORMAT = "yyyy-MM-dd'T'HH:mm:ss.SSSSSS"

_TEXT_OPTIONS = {
    "timestampNTZFormat": TIMESTAMP_FORMAT,
    "timestampFormat": TIMESTAMP_FORMAT,
    "dateFormat": "yyyy-MM-dd",
}
_CSV_OPTIONS = {
    **_TEXT_OPTIONS,
    "header": "true",
    "quote": '"',
    "escape": '"',
    "multiLine": "true",
    "ignoreLeadingWhiteSpace": "false",
    "ignoreTrailingWhiteSpace": "false",
    "nullValue": "",
}
# A null is written as nothing and an empty string as "". On reading, only an
# unquoted empty field is null (the null marker is a character text never
# holds), so nulls and empty strings both survive a round trip.
_CSV_WRITE_OPTIONS = {**_CSV_OPTIONS, "emptyValue": '""'}
_CSV_READ_OPTIONS = {**_CSV_OPTIONS, "nullValue": "\u0000", "emptyValue": ""}


def extract(spark: SparkSession, path: str, fmt: str, schema: StructType | None = None) -> DataFrame:
    """Read ``path`` as ``parquet``, ``csv`` or ``json`` (JSON lines).

    Text formats need a declared ``schema``; rows that do not fit it keep
    their raw text in ``_corrupt_record`` (null for good rows).
    """
    if fmt == "parquet":
        reader = spark.read
        return (reader.schema(schema) if schema is not None else reader).parquet(path)
    if schema is None:
        raise ValueError(f"reading {fmt} needs a declared schema")
    with_corrupt = StructType([*schema.fields, StructField(CORRUPT_COLUMN, StringType(), True)])
    reader = (
        spark.read.schema(with_corrupt)
        .option("mode", "PERMISSIVE")
        .option("columnNameOfCorruptRecord", CORRUPT_COLUMN)
    )
    if fmt == "csv":
        return reader.options(**_CSV_READ_OPTIONS).csv(path)
    if fmt == "json":
        return reader.options(**_TEXT_OPTIONS).json(path)
    raise ValueError(f"unknown format {fmt}")


def load(df: DataFrame, path: str, fmt: str = "parquet", mode: str = "overwrite") -> None:
    """Write ``df`` to ``path``, replacing (``overwrite``) or adding to (``append``) it."""
    writer = df.write.mode(mode)
    if fmt == "parquet":
        writer.parquet(path)
    elif fmt == "csv":
        writer.options(**_CSV_WRITE_OPTIONS).csv(path)
    elif fmt == "json":
        writer.options(**_TEXT_OPTIONS).json(path)
    else:
        raise ValueError(f"unknown format {fmt}")
