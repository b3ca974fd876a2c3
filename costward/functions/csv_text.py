"""Parse individual CSV lines with a variable number of fields.

Spark's ``from_csv`` requires a fixed schema and does not report a line's field count, but each
landing file can have a different layout.
"""

from string import ascii_lowercase, ascii_uppercase

from pyspark.sql import Column
from pyspark.sql import functions as F

# Possessive quantifiers keep matching linear and non-recursive on lines of any length.
_QUOTED_TEXT = r'(?:[^"]++|"")*+'
_FIELD_AFTER_COMMA = rf',((?:"{_QUOTED_TEXT}"?+)?+[^,]*+)'
_QUOTED_FIELD = rf'(?s)\A"({_QUOTED_TEXT})"?+(.*)'


def csv_fields(line: Column) -> Column:
    """Split a comma-separated ``line`` into an array of unquoted fields.

    A field that starts with a double quote runs to the closing quote, or to the end of the line if
    there is none, and escapes embedded quotes by doubling them. Other quotes, backslashes and
    spaces are treated literally. An empty or null line returns an empty array.
    """
    raw_fields = F.regexp_extract_all(
        F.concat(F.lit(","), line), F.lit(_FIELD_AFTER_COMMA)
    )
    return (
        F.when(line.contains('"'), F.transform(raw_fields, _unquote))
        .when(line != "", F.split(line, ","))
        .otherwise(F.array().cast("array<string>"))
    )


def format_csv_line(fields: Column) -> Column:
    """Join fields with commas, quoting only those that contain a comma or a double quote."""

    def quote_if_needed(field: Column) -> Column:
        quoted = F.concat(
            F.lit('"'), F.replace(field, F.lit('"'), F.lit('""')), F.lit('"')
        )
        return F.when(field.rlike('[,"]'), quoted).otherwise(field)

    return F.array_join(F.transform(fields, quote_if_needed), ",")


def lower_case(name: Column) -> Column:
    """Lowercase ``name`` with an ASCII fast path, as ``lower`` takes seconds to load Unicode data."""
    is_ascii = F.octet_length(name) == F.length(name)
    ascii_lowered = F.translate(name, ascii_uppercase, ascii_lowercase)
    return F.when(is_ascii, ascii_lowered).otherwise(F.lower(name))


def _unquote(field: Column) -> Column:
    unescaped = F.replace(
        F.regexp_extract(field, _QUOTED_FIELD, 1), F.lit('""'), F.lit('"')
    )
    after_closing_quote = F.regexp_extract(field, _QUOTED_FIELD, 2)
    return F.when(
        field.startswith('"'), F.concat(unescaped, after_closing_quote)
    ).otherwise(field)
