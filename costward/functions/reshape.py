"""Generator expressions."""

from collections.abc import Callable, Mapping

from pyspark.sql import Column
from pyspark.sql import functions as F


def unpivot_cases(
    label: str, cases: Mapping[str | float, Mapping[str, Column]]
) -> Column:
    """Turn a row into one row per case, holding the case's key as ``label`` and its columns."""
    rows = [_struct({label: F.lit(key), **columns}) for key, columns in cases.items()]
    return F.inline(F.array(*rows))


def derive_columns(
    value: Column, derive: Callable[[Column], Mapping[str, Column]]
) -> Column:
    """The columns that ``derive`` makes of ``value``, which is evaluated only once per row.

    This is for values as costly as a parse. Catalyst pushes a filter below a plain projection by
    copying the projected expression into each of the filter's terms, but it leaves filters on a
    generator's output where they are.
    """
    return F.inline_outer(
        F.transform(F.array(value), lambda item: _struct(derive(item)))
    )


def _struct(columns: Mapping[str, Column]) -> Column:
    return F.struct(*(value.alias(name) for name, value in columns.items()))
