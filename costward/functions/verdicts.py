"""Validation rules that check a file's name and size without reading it."""

from pyspark.sql import Column
from pyspark.sql import functions as F

CSV_SUFFIX = ".csv"

OK = "ok"
INVALID_TYPE = "invalid_type"
EMPTY = "empty"
MALFORMED_EVENT = "malformed_event"

# Status codes and messages returned to the file's sender.
ACCEPTED_STATUS = 200
REJECTED_STATUS = 400
INVALID_TYPE_MESSAGE = "Invalid file type: "
EMPTY_MESSAGE = "Empty file: "
PASSED_MESSAGE = "Validation passed."


def has_csv_suffix(key: Column) -> Column:
    """Return whether the key ends in exactly ``.csv``; ``.CSV`` and ``.csv.gz`` do not match."""
    return key.endswith(CSV_SUFFIX)


def is_nonempty(size: Column) -> Column:
    """Return whether the file size is nonzero. A header-only file counts as non-empty."""
    return size != 0


def validation_reason(bucket: Column, key: Column, size: Column) -> Column:
    """Return the reason code of the first failed rule, or ``ok``."""
    return (
        F.when(bucket.isNull() | key.isNull() | size.isNull(), MALFORMED_EVENT)
        .when(~has_csv_suffix(key), INVALID_TYPE)
        .when(~is_nonempty(size), EMPTY)
        .otherwise(OK)
    )


def status_code(reason: Column) -> Column:
    return F.when(reason == OK, ACCEPTED_STATUS).otherwise(REJECTED_STATUS)


def validation_message(reason: Column, key: Column) -> Column:
    """Return the response message for the sender, or null for a malformed event."""
    return (
        F.when(reason == OK, PASSED_MESSAGE)
        .when(reason == INVALID_TYPE, F.concat(F.lit(INVALID_TYPE_MESSAGE), key))
        .when(reason == EMPTY, F.concat(F.lit(EMPTY_MESSAGE), key))
    )


def response_body(message: Column) -> Column:
    """Serialize ``message`` as a JSON string literal."""
    return F.to_json(message.cast("variant"))
