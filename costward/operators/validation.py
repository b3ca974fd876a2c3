"""Validation of files from a landing listing or from arrival notifications."""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from costward.functions.reshape import derive_columns
from costward.functions.verdicts import (
    OK,
    status_code,
    validation_message,
    validation_reason,
)

FILE_KEY_COLUMNS = ("bucket_name", "object_key", "size_bytes")

# The fields read from each entry of a notification's Records array. The bucket name and object key
# are read as variants, because Spark would otherwise coerce any JSON value to a string.
RECORD_SCHEMA = """
    struct<s3: struct<
        bucket: struct<name: variant>,
        object: struct<key: variant, size: bigint, eTag: string>
    >>
"""
_STRICT_JSON_OPTIONS = {"allowSingleQuotes": "false", "allowNonNumericNumbers": "false"}


def with_validation_result(files: DataFrame) -> DataFrame:
    """Add ``status_code`` and ``reason`` to rows with a bucket name, an object key and a size."""
    reason = _validation_reason()
    return files.withColumns({"status_code": status_code(reason), "reason": reason})


def with_validation_message(results: DataFrame) -> DataFrame:
    return results.withColumn(
        "message", validation_message(F.col("reason"), F.col("object_key"))
    )


def is_accepted() -> Column:
    """Return a predicate that is true for files that pass validation."""
    return _validation_reason() == OK


def extract_first_records(events: DataFrame) -> DataFrame:
    """Return one row per event, replacing ``payload`` with the fields of its first record."""
    first_record = F.get(_parse_records(F.col("payload")), 0)
    return events.select("*", derive_columns(first_record, _extract_file_fields)).drop(
        "payload"
    )


def explode_records(events: DataFrame) -> DataFrame:
    """Return one row per record with its ``record_index``, or one null row if an event has none."""
    records = F.posexplode_outer(_parse_records(F.col("payload"))).alias(
        "record_index", "_record"
    )
    return (
        events.select("*", records)
        .fillna({"record_index": 0})
        .withColumns(_extract_file_fields(F.col("_record")))
        .drop("payload", "_record")
    )


def _validation_reason() -> Column:
    return validation_reason(*map(F.col, FILE_KEY_COLUMNS))


def _parse_records(payload: Column) -> Column:
    """Parse a payload into typed records, or return null if it is not valid JSON.

    A single malformed entry nulls the whole typed array. A payload that does not match the schema
    falls back to per-entry parsing, so that a bad record does not affect the others.
    """

    def parse_entry(text: Column, variant: Column) -> Column:
        # The text alone cannot distinguish a JSON object from a string containing serialized JSON.
        return F.when(
            F.to_json(variant).startswith("{"), F.from_json(text, RECORD_SCHEMA)
        )

    fallback = F.zip_with(
        _entries(payload, "string"), _entries(payload, "variant"), parse_entry
    )
    return F.when(
        _is_valid_json(payload), F.coalesce(_entries(payload, RECORD_SCHEMA), fallback)
    )


def _is_valid_json(payload: Column) -> Column:
    """Check that the payload is exactly one JSON value.

    Spark ignores trailing text after a complete value. To detect it, the payload is wrapped in a
    two-element array that ends with its own hash, a sentinel that trailing text cannot forge.
    """
    sentinel = F.sha2(payload, 256)
    envelope = F.concat(F.lit("["), payload, F.lit(',"'), sentinel, F.lit('"]'))
    return (
        F.get(F.from_json(envelope, "array<string>", _STRICT_JSON_OPTIONS), 1)
        == sentinel
    )


def _entries(payload: Column, entry_type: str) -> Column:
    """Return a valid payload's Records array, or null unless all entries match ``entry_type``."""
    schema = f"Records array<{entry_type}>, misfit string"
    parsed = F.array(
        F.from_json(payload, schema, {"columnNameOfCorruptRecord": "misfit"})
    )
    return F.get(F.filter(parsed, lambda message: message["misfit"].isNull()), 0)[
        "Records"
    ]


def _extract_file_fields(record: Column) -> dict[str, Column]:
    s3_object = record["s3"]["object"]
    return {
        "bucket_name": _string_or_null(record["s3"]["bucket"]["name"]),
        "object_key": _string_or_null(s3_object["key"]),
        "size_bytes": s3_object["size"],
        "etag": s3_object["eTag"],
    }


def _string_or_null(value: Column) -> Column:
    return F.when(F.schema_of_variant(value) == "STRING", value.cast("string"))
