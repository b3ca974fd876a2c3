"""Parse uploads with different column layouts, resolving columns by header name.

Each file's header is reduced to a few field positions, which are joined to its lines across
partitions. A file is never collected in one task, so it can be any length.
"""

from collections.abc import Callable, Mapping, Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from costward.functions.csv_text import csv_fields, lower_case
from costward.functions.numbers import parse_number
from costward.functions.reshape import derive_columns
from costward.operators.cleaning import null_if_missing, select_core
from costward.operators.joins import Lookup
from costward.operators.validation import is_accepted
from costward.schema import CORE_COLUMNS, CORE_TYPES

_LINE_KEY = ("file_id", "line_no")


def build_file_lookup(files: DataFrame) -> Lookup:
    """Build a lookup that prunes by ``file_id``, so joins on recent files skip older lines."""
    return Lookup(files, ["file_id"], prune_by=["file_id"])


def get_header_lines(lines: DataFrame) -> DataFrame:
    """Return each file's lowest-numbered line as ``header_line_no`` and ``header_text``.

    Line numbers are aggregated without the text, and then only the matching lines are fetched.
    """
    header_keys = Lookup(
        lines.groupBy("file_id").agg(F.min("line_no").alias("line_no")), _LINE_KEY
    )
    headers = header_keys.attach_to(lines.select(*_LINE_KEY, "line_text"), "left_semi")
    return headers.toDF("file_id", "header_line_no", "header_text")


def parse_headers(files: DataFrame) -> DataFrame:
    """Replace ``header_text`` with the parsed header metadata.

    Adds ``layout`` (the lowercase column names), ``missing_columns`` (the missing core columns,
    sorted) and ``loadable``, which is true if none are missing.
    """
    column_names = csv_fields(F.col("header_text"))
    return (
        files.withColumn("header_text", lower_case(F.col("header_text")))
        .select("*", derive_columns(column_names, lambda fields: {"layout": fields}))
        .withColumn(
            "missing_columns", F.array_except(F.lit(sorted(CORE_COLUMNS)), "layout")
        )
        .withColumn("loadable", F.size("missing_columns") == 0)
        .drop("header_text")
    )


def get_accepted_files(uploads: DataFrame, lines: DataFrame) -> DataFrame:
    """Return the uploads that pass validation, with their layouts. Empty files have no columns."""
    return parse_headers(
        uploads.filter(is_accepted()).join(get_header_lines(lines), "file_id", "left")
    )


def split_data_lines(
    files: DataFrame,
    lines: DataFrame,
    extract_columns: Callable[[Column], Mapping[str, Column]] = lambda fields: {},
    keep: Sequence[Column | str] = (),
) -> DataFrame:
    """Return the non-empty lines after the headers of ``files``, with each file's ``keep`` columns.

    Adds the columns that ``extract_columns`` derives from a line's array of fields, and
    ``surplus_fields``, the line's field count minus the header's.
    """

    def build_columns(fields: Column) -> dict[str, Column]:
        return {
            "surplus_fields": F.size(fields) - F.col("_header_width"),
            **extract_columns(fields),
        }

    header_width = F.size("layout").alias("_header_width")
    return (
        build_file_lookup(
            files.select("file_id", "header_line_no", header_width, *keep)
        )
        .attach_to(lines.filter(F.col("line_text") != ""))
        .filter(F.col("line_no") > F.col("header_line_no"))
        .select("*", derive_columns(csv_fields(F.col("line_text")), build_columns))
    )


def parse_provider_records(
    files: DataFrame, lines: DataFrame, keep: Sequence[str] = ()
) -> DataFrame:
    """Parse typed core columns from lines of loadable files whose field count matches the header.

    Records include ``file_id``, ``line_no`` and the file's ``keep`` columns. Empty fields and
    unparseable numbers become null.
    """
    well_formed = _extract_core_fields(files, lines, keep).filter(
        F.col("surplus_fields") == 0
    )
    records = select_core(well_formed, keep=["file_id", "line_no", *keep])
    string_columns = [name for name, dtype in CORE_TYPES.items() if dtype == "string"]
    return records.withColumns(
        {name: null_if_missing(name, "string") for name in string_columns}
    )


def find_malformed_lines(files: DataFrame, lines: DataFrame) -> DataFrame:
    """Return the lines of loadable files with the wrong field count or an unparseable number."""
    field_count_diff = F.col("surplus_fields")
    parse_errors = [
        F.when((F.col(name) != "") & parse_number(F.col(name), dtype).isNull(), name)
        for name, dtype in sorted(CORE_TYPES.items())
        if dtype != "string"
    ]

    def build_error_columns(column_name: Column) -> dict[str, Column]:
        reason = (
            F.when(field_count_diff < 0, "too_few_fields")
            .when(field_count_diff > 0, "too_many_fields")
            .when(column_name.isNotNull(), "bad_number")
        )
        return {"reason": reason, "column_name": column_name}

    first_invalid_column = F.when(field_count_diff == 0, F.coalesce(*parse_errors))
    return (
        _extract_core_fields(files, lines)
        .select(
            "file_id",
            "line_no",
            derive_columns(first_invalid_column, build_error_columns),
            "line_text",
        )
        .filter(F.col("reason").isNotNull())
    )


def _extract_core_fields(
    files: DataFrame, lines: DataFrame, keep: Sequence[str] = ()
) -> DataFrame:
    """Split the lines of loadable files and extract each core column as a string."""
    indexes = F.transform(
        F.lit(list(CORE_COLUMNS)),
        lambda name: F.array_position("layout", name).cast("int") - 1,
    )

    def extract_raw_values(fields: Column) -> dict[str, Column]:
        return {
            name: F.get(fields, F.get("_indexes", i))
            for i, name in enumerate(CORE_COLUMNS)
        }

    return split_data_lines(
        files.filter("loadable"),
        lines,
        extract_raw_values,
        [indexes.alias("_indexes"), *keep],
    )
